"""Tests that near-duplicate clustering matches a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_rows_equal
from tests.llm.made_up import DOCUMENT_SCHEMA, create_documents_df, random_words
from tillwatch.llm.minhash import MinHash
from tillwatch.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in map(str.split, texts)
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= 75 * len(shingles[a] | shingles[b]):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def generate_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate edit chains, star clusters and templated texts with similarities above and below the threshold."""

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        replacements = dict(
            zip(rng.sample(range(len(words)), num_edits), random_words(rng, num_edits))
        )
        return [replacements.get(i, word) for i, word in enumerate(words)]

    chain = [random_words(rng, 100)]
    star_centre = random_words(rng, 100)
    template = random_words(rng, 80)
    for _ in range(40):
        chain.append(replace_random_words(chain[-1], 2))
    texts = (
        chain
        + [star_centre] * 5
        + [replace_random_words(star_centre, rng.randint(1, 4)) for _ in range(150)]
    )
    texts += [template + random_words(rng, rng.randint(5, 40)) for _ in range(80)]
    for base in (
        template * rng.randrange(2) + random_words(rng, rng.randint(8, 120))
        for _ in range(40)
    ):
        texts += [replace_random_words(base, rng.randint(0, 3)) for _ in range(4)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("block_size", "broadcast_keys"), [(8, 0), (256, 10_000)])
def test_clusters_match_brute_force(
    spark, configure, monkeypatch, block_size, broadcast_keys
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 500,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    monkeypatch.setattr(
        "tillwatch.llm.near_duplicates._MAX_BROADCAST_KEYS", broadcast_keys
    )
    texts = generate_near_duplicate_texts(random.Random(block_size))
    assert_rows_equal(
        cluster_near_duplicates(
            create_documents_df(spark, texts), block_size=block_size
        ),
        brute_force_clusters(texts),
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(0), 150_000))
    rows = [
        (1, None, 0, 1),
        (2, None, 0, 2),
        (3, " \n", 0, 3),
        (4, "Two words", 1, 4),
        (5, "\ttwo  WORDS\r", 1, 4),
        (6, "words two", 1, 6),
        (7, "é", 1, 7),
        (8, "É", 1, 8),
        (10, "a b c d e f g h", 4, -9),
        (-9, "a b c d e f g", 3, -9),
        (11, "b c d e f g h i j", 5, 11),
        (12, long_text, 149_996, 12),
        (13, long_text + " more", 149_997, 12),
        (
            14,
            long_text[: len(long_text) // 2].rsplit(" ", 1)[0],
            long_text[: len(long_text) // 2].count(" ") - 4,
            14,
        ),
        (15, "same row", 1, 15),
        (15, "same row", 1, 15),
        (15, "same id", 1, 15),
        (16, "same id", 1, 15),
        (None, "two words", 1, None),
    ]
    docs = spark.createDataFrame(
        [row[:2] for row in rows], DOCUMENT_SCHEMA
    ).withColumns({"kept": lit(0), "row": lit(0)})
    expected_clusters = [
        (doc_id, num_shingles, cluster_id, doc_id == cluster_id)
        for doc_id, _, num_shingles, cluster_id in rows
    ]
    assert_rows_equal(cluster_near_duplicates(docs), expected_clusters)
    expected_deduplicated = {
        (doc_id, text, 0, 0)
        for doc_id, text, _, cluster_id in rows
        if doc_id == cluster_id and text != "same id"
    }
    assert_rows_equal(drop_near_duplicates(docs), list(expected_deduplicated))


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(("common", "surviving"), [(150, 2000), (60, 0)])
def test_bayesian_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    common, surviving
):
    minhash = MinHash()
    num_pairs = 2000
    num_exclusive = (200 - common) // 2
    unions = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 200), np.uint64)
    sets = np.concatenate([unions[:, :-num_exclusive], unions[:, num_exclusive:]])
    sketches = minhash.sketches(
        sets.ravel(), np.arange(2 * num_pairs + 1) * sets.shape[1]
    )
    assert (sketches[:num_pairs] == sketches[num_pairs:]).mean() == pytest.approx(
        common / 200, abs=0.005
    )
    left_indices, _ = minhash.survivors(
        sketches,
        np.arange(num_pairs),
        num_pairs + np.arange(num_pairs),
        minhash.required_matches(),
    )
    assert len(left_indices) == surviving


def test_higher_miss_probability_uses_fewer_hashes_and_prunes_earlier():
    strict = MinHash()
    loose = MinHash(miss_probability=0.01)
    assert (
        loose.hashes < strict.hashes
        and loose.required_matches()[0] > strict.required_matches()[0]
    )
    assert (1 - 0.75**strict.band_rows) ** strict.bands <= strict.miss_probability / 2
