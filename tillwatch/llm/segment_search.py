"""Exact top-k search pruned by segment statistics (Hwang, Han and Ahn, "A fast nearest neighbor search", 2012).

Split two vectors into segments of length n. Within a segment, their squared distance is at least n times the sum of
the squared differences of their means and of their standard deviations. These statistics preserve the norm, so the
lower bound on distance gives an upper bound on the inner product: the sum of n * (mean_a * mean_b + std_a * std_b).
Shorter segments give tighter bounds but cost more, so they are applied only to candidates not pruned by longer ones.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, forall, transform

from tillwatch.llm.vectors import BLOCK_SIZE, is_finite, search_in_blocks

_REFINEMENT = 4
_TRIALS_PER_RESULT = 4
_ROUNDING_MARGIN = 1e-9
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def quantize(vectors_df: DataFrame, scale: float) -> DataFrame:
    """Quantize each component x of `embedding` to floor(scale * x), dropping vectors with a non-finite component."""
    quantized = transform(
        "embedding", lambda component: floor(component.cast("double") * float(scale))
    )
    return vectors_df.filter(is_finite("embedding")).withColumn("embedding", quantized)


def exact_top_k(
    queries_df: DataFrame, vectors_df: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each query's exact top `k` vectors by inner product, with the output schema of `search_in_blocks`.

    Components and `score` are integers, and the score is clamped to the int64 range. Vectors that are null or
    contain a null are excluded, while zero vectors are included. Other columns are ignored.
    """
    return search_in_blocks(
        _filter_valid_vectors(queries_df),
        _filter_valid_vectors(vectors_df),
        k,
        SegmentIndex,
        block_size,
    )


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute segment means and standard deviations, scaled so their inner product bounds that of the vectors."""
    num_vectors, dimensions = vectors.shape
    padded = np.zeros(
        (num_vectors, math.ceil(dimensions / segment_length) * segment_length)
    )
    padded[:, :dimensions] = vectors
    segments = padded.reshape(
        num_vectors, padded.shape[1] // segment_length, segment_length
    )
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


class SegmentIndex:
    """Multi-level segment statistics for a block of integer vectors, from four segments down to segment length two."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.longest = np.linalg.norm(vectors.astype(float), axis=1).max()
        self.levels = {}
        segment_length = vectors.shape[1]
        while segment_length > 2:
            segment_length = max(2, math.ceil(segment_length / _REFINEMENT))
            self.levels[segment_length] = segment_statistics(vectors, segment_length)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top-`k` candidates that remain after pruning.

        At each level, the candidates with the highest upper bounds are scored exactly to raise the pruning threshold.
        """
        max_score = self.longest * np.linalg.norm(query.astype(float))
        candidates = np.arange(len(self.vectors))
        threshold = -math.inf
        num_trials = _TRIALS_PER_RESULT * k
        for segment_length, statistics in self.levels.items():
            if len(candidates) <= num_trials:
                break
            if len(candidates) < len(statistics):
                statistics = statistics.take(candidates, axis=0)
            upper_bounds = (
                statistics @ segment_statistics(query[None], segment_length)[0]
                + _ROUNDING_MARGIN * max_score
            )
            top_candidates = candidates[
                np.argpartition(upper_bounds, -num_trials)[-num_trials:]
            ]
            threshold = max(
                threshold, np.sort(self._scores(top_candidates, query, max_score))[-k]
            )
            candidates = candidates[np.maximum(upper_bounds, _LOWEST) >= threshold]
        scores = self._scores(candidates, query, max_score)
        return candidates[scores >= threshold], scores[scores >= threshold]

    def _scores(
        self, row_indices: np.ndarray, query: np.ndarray, max_score: float
    ) -> np.ndarray:
        vectors = self.vectors.take(row_indices, axis=0)
        if max_score < _HIGHEST / 2:
            return vectors @ query
        return np.clip(
            vectors.astype(object) @ query.astype(object), _LOWEST, _HIGHEST
        ).astype(np.int64)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select("vec_id", col("embedding").cast("array<bigint>"))
    return df.filter(forall("embedding", lambda component: component.isNotNull()))
