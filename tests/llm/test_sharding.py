"""Tests that shard assignment is balanced, stable when the shard set changes, and free of Python UDFs."""

from collections import Counter

import pytest

from tests.comparing import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tillwatch.llm import queries
from tillwatch.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(range(64))
    assert set(Counter(lookup_table).values()) == {
        TABLE_SIZE // 64,
        TABLE_SIZE // 64 + 1,
    }
    assert lookup_table == build_lookup_table([*reversed(range(64)), 3])


def test_removing_shard_remaps_few_slots_of_other_shards():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    assert (
        sum(old != new and old != 17 for old, new in zip(before, after))
        < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), (range(8), 7), ([0], 49), ([0], 1), ([0], 2**31 - 1)]
)
def test_build_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_shards_with_broadcast_lookup(spark):
    sharded = assign_shards(
        spark.range(20_000).toDF("doc_id"), range(8), table_size=1009
    )
    lookup_table = build_lookup_table(range(8), 1009)
    assert not any(
        node in get_physical_plan(sharded)
        for node in ("Python", "Arrow", "RDD", "hashpartitioning")
    )
    rows = sharded.collect()
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    assert Counter(row.shard for row in rows) == pytest.approx(
        dict.fromkeys(range(8), 2500), rel=0.08
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "a"), (1, "a"), (1, ""), (None, None), (None, "x" * 2_000_000), (2, "b")],
    ],
)
def test_write_shards_preserves_all_rows(spark, tmp_path, rows):
    schema = "doc_id BIGINT, text STRING, shard STRING, SLOT STRING"
    docs = spark.createDataFrame([(*row, "old", "old") for row in rows], schema)
    sharded = write_shards(docs, str(tmp_path / "shards"), range(4), table_size=101)
    assert sharded.columns == ["doc_id", "text", "slot", "shard"]
    assert_rows_equal(sharded.select("doc_id", "text"), rows)
    assert len(set(collect_sorted_rows(sharded.select("doc_id", "shard")))) == len(
        {doc_id for doc_id, _ in rows}
    )


def test_sharding_preserves_sample_corpus(spark, sample_dir):
    sharded = queries.document_shards(spark, sample_dir)
    assert_rows_equal(
        sharded.drop("slot", "shard"),
        collect_sorted_rows(queries.read_table(spark, sample_dir, "documents")),
    )
