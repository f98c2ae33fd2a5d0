"""Test helpers for synthetic documents and embeddings."""

import random
import string

import numpy as np
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
LABEL_SCHEMA = "doc_id BIGINT, label INT"
_vocabulary_rng = random.Random(0)
VOCABULARY = [
    "".join(
        _vocabulary_rng.choices(
            string.ascii_lowercase, k=_vocabulary_rng.randint(2, 11)
        )
    )
    for _ in range(3000)
]


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Sample `num_words` words from the vocabulary with replacement."""
    return rng.choices(VOCABULARY, k=num_words)


def random_prose(rng: random.Random, num_words: int) -> str:
    """Generate a text of `num_words` random words, split into sentences."""
    return (
        " ".join(
            word + "." * (rng.random() < 0.1) for word in random_words(rng, num_words)
        ).capitalize()
        + "."
    )


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def create_embeddings_df(
    spark: SparkSession, vectors: np.ndarray | list, element_type: str = "DOUBLE"
) -> DataFrame:
    """Create an embeddings DataFrame with sequential IDs starting at 0."""
    rows = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    return spark.createDataFrame(
        list(enumerate(rows)), f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    )


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    """Return (query_id, rank, vec_id, score) for each query's top `k` neighbours by inner product, excluding itself."""
    results = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1).tolist()
        top_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results
