"""Tests for source mixing: per-source target sizes and document resampling at integer and fractional rates."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_sorted_rows
from tillwatch.llm import queries
from tillwatch.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    mix_sources,
    compute_sampling_rates,
)

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHT_SCHEMA = "source STRING, weight DOUBLE"


def test_document_size_counts_words_split_on_ascii_whitespace(spark):
    texts = [None, "", " a\tb\x0bc\xa0d ", "w " * 200_000]
    sizes = compute_document_sizes(
        spark.createDataFrame([(0, text, None) for text in texts], DOCUMENT_SCHEMA)
    )
    assert_rows_equal(sizes.select("size"), [(0,), (0,), (3,), (200_000,)])


def test_assigns_weights_to_sources_in_code_point_order(spark):
    sources = spark.createDataFrame(
        [(name,) for name in (None, "😀", "\uffff", "a", "a", "Z")], "source STRING"
    )
    assert_rows_equal(
        assign_cyclic_weights(sources, (3, 1, 2)),
        [("Z", 3.0), ("a", 1.0), ("\uffff", 2.0), ("😀", 3.0), (None, 1.0)],
    )


@pytest.mark.parametrize(
    ("share", "targets"),
    [(1.0, [20.0, 600.0, 780.0, 0.0, 0.0]), (9.0, [20.0, 600.0, 2000.0, 0.0, 0.0])],
)
def test_redistributes_shortfall_from_capped_sources(spark, share, targets):
    sizes = {"tiny": 10, "small": 300, None: 1000, "empty": 0, "unweighted": 90}
    weights = [
        ("tiny", 3.0),
        ("small", 1.0),
        (None, 1.0),
        ("empty", 5.0),
        ("absent", 5.0),
        ("unweighted", None),
    ]
    sizes_df = spark.createDataFrame(
        [(0, *row) for row in sizes.items()],
        "doc_id BIGINT, source STRING, size BIGINT",
    )
    rates = compute_sampling_rates(
        sizes_df, spark.createDataFrame(weights, WEIGHT_SCHEMA), share, max_repeats=2
    )
    assert_rows_equal(
        rates.select("source", "source_size", "target"),
        [(*row, target) for row, target in zip(sizes.items(), targets)],
    )


def test_resampling_matches_rates_and_is_deterministic(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id",
        "'two words' AS text",
        "if(id < 3000, NULL, 'rare') AS source",
        "'mine' AS copies",
        "0 AS row",
    )
    weights = spark.createDataFrame([(None, 3.0), ("rare", 5.0)], WEIGHT_SCHEMA)
    mixed_docs = mix_sources(docs, weights, max_repeats=3)
    rows = collect_sorted_rows(mixed_docs)
    assert mixed_docs.columns == docs.columns and rows == collect_sorted_rows(
        mix_sources(docs.repartition(3), weights, max_repeats=3)
    )
    repeat_histogram = Counter(
        (row[2], copies) for row, copies in Counter(rows).items()
    )
    assert repeat_histogram == pytest.approx(
        {(None, 1): 1500, ("rare", 2): 500, ("rare", 3): 500}, abs=15
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c", "x"), (2, None, "x")]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    assert_rows_equal(
        mix_sources(docs, assign_cyclic_weights(docs, [1]), share=2), rows * 2
    )
    assert (
        mix_sources(docs.limit(0), assign_cyclic_weights(docs.limit(0), [1])).count()
        == 0
    )


def test_sample_corpus_mix_is_within_tolerance_of_targets(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir)
    source_totals = (
        mix.groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        1.5 * sum(row.source_size for row in source_totals)
    )
    assert [row.taken for row in source_totals] == pytest.approx(
        [row.target for row in source_totals], rel=0.05
    )
    assert mix.filter("taken > 2 * size").isEmpty()
