"""Tests for pipeline stages on synthetic and edge-case rows, and for queries with a SQL equivalent."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.made_up import random_prose, random_words
from tillwatch.llm import queries
from tillwatch.plain_sql import load_statement
from tillwatch.session import checkpoint_to_parquet

# The last four column names deliberately collide with the operators' internal columns.
DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING, score INT, label INT, size INT, kept INT"
CLEAN = range(200)
JUNK = range(200, 260)
TOXIC = range(260, 320)
COPIES = range(320, 340)
ODD = (-1, -2, None)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [random_prose(rng, rng.randint(60, 300)) for _ in CLEAN]
    texts += [
        " ".join(word.upper() + "###" for word in random_words(rng, 100)) for _ in JUNK
    ]
    # "Zorblat" is a placeholder for a toxic term.
    texts += [
        random_prose(rng, 50) + " Zorblat. " + random_prose(rng, 50) + " Zorblat."
        for _ in TOXIC
    ]
    texts += [texts[i] + " More." * (i % 2) for i in range(len(COPIES))]
    rows = [
        *enumerate(texts),
        (50, texts[50]),
        (-1, None),
        (-2, ""),
        (None, random_prose(rng, 99)),
    ]
    rows = [
        (doc_id, text, rng.choice(["a", "b", None]), None, 1, 2, 3)
        for doc_id, text in rows
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in range(COPIES.start)
    ]
    spark.createDataFrame(
        labels, "doc_id BIGINT, quality INT, toxic INT"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return data_dir


def test_each_stage_removes_only_its_target_rows(spark, corpus_dir):
    docs = original = queries.read_table(spark, corpus_dir, "documents")
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_parquet(stage(spark, docs, corpus_dir))
        assert docs.schema == original.schema and set(collect_sorted_rows(docs)) <= set(
            collect_sorted_rows(original)
        )
        id_counts[name] = Counter(
            row[0] for row in collect_sorted_rows(docs) if row[0] not in ODD
        )
    assert id_counts["quality"] == Counter([*CLEAN, *TOXIC, *COPIES, 50])
    assert id_counts["toxicity"] == Counter([*CLEAN, *COPIES, 50])
    assert id_counts["near_duplicates"] == Counter(CLEAN)
    assert max(id_counts["mixing"].values()) == 2 and id_counts[
        "mixing"
    ].total() == pytest.approx(1.5 * len(CLEAN), rel=0.05)

    packed = corpus_pipeline.run(spark, corpus_dir).filter("start = 0")
    assert (
        Counter(row.doc_id for row in packed.collect() if row.doc_id not in ODD)
        == id_counts["mixing"]
    )


def test_empty_corpus_produces_no_sequences(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, corpus_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.near_duplicates, queries.top_quantized_matches],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert (
        assert_matches_sql(
            query(spark, sample_dir), load_statement(query.__name__), sample_dir
        )
        > 0
    )
