"""Approximate nearest neighbour search with QALSH (Huang et al., "Query-aware locality-sensitive hashing", 2015).

Each hash function is a random projection stored as a sorted array. A vector collides with the query if it falls in
a window centred on the query's projection, and it is scored exactly once its collision count reaches a threshold.
Widening the windows is equivalent to rehashing at a larger radius without rebuilding the index (virtual rehashing).
"""

import math
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists

from tillwatch.llm.vectors import BLOCK_SIZE, is_finite, search_in_blocks

# Window half-width, in radii. Near this value, collisions best separate vectors inside and outside the radius.
_HALF_WINDOW = 1.6
_INITIAL_RADIUS = 0.5
_RADIUS_GROWTH = 2.0
_DIAMETER = 2.0
_PAGES = 255


def approximate_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    projections: int = 96,
    miss_probability: float = 0.03,
    seed: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each query's approximate top `k` vectors by inner product, in the `search_in_blocks` output schema.

    All vectors are indexed, with no training step. For any dataset, a true neighbour is missed with probability at
    most `miss_probability` over the random projections; more projections leave fewer candidates to verify. `score`
    is the exact inner product of the original vectors in double precision. Null, empty and zero vectors are
    excluded, as are vectors with a null or non-finite component. Other columns are ignored.
    """
    threshold = collision_threshold(projections, miss_probability)
    build_index = partial(
        CollisionIndex, projections=projections, threshold=threshold, seed=seed
    )
    return search_in_blocks(
        _filter_valid_vectors(queries),
        _filter_valid_vectors(vectors),
        k,
        build_index,
        block_size,
    )


def collision_threshold(projections: int, miss_probability: float) -> int:
    """Return the highest collision threshold that keeps the miss rate within the radius at most `miss_probability`."""
    if not 0 < miss_probability < 1 or projections < 1:
        raise ValueError(
            "miss_probability must lie between 0 and 1, and there must be a projection"
        )
    hit_prob = math.erf(_HALF_WINDOW / math.sqrt(2))
    pmf = (
        math.comb(projections, n) * hit_prob**n * (1 - hit_prob) ** (projections - n)
        for n in range(projections)
    )
    return sum(
        cumulative_prob <= miss_probability for cumulative_prob in accumulate(pmf)
    )


class CollisionIndex:
    """LSH index of sorted random projections for one block of vectors.

    An extra component maps all vectors onto the unit sphere, reducing maximum inner product search to nearest
    neighbour search (Neyshabur and Srebro, 2015). Windows expand by whole pages of a sorted array. The index stores
    each vector's page number in every array, so collision counting needs one byte per vector and projection.
    """

    def __init__(
        self, vectors: np.ndarray, projections: int, threshold: int, seed: int
    ):
        n_vectors, n_dims = vectors.shape
        self.vectors, self.threshold = vectors, threshold
        self.longest = _l2_norms(vectors).max()
        scaled = vectors / self.longest
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))]
        )
        self.directions = np.random.default_rng(seed).standard_normal(
            (projections, n_dims + 1)
        )
        projected = self.directions @ augmented.T
        order = projected.argsort(axis=1)
        page_size = math.ceil(n_vectors / _PAGES)
        self.pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(self.pages, order, np.arange(n_vectors) // page_size, axis=1)
        self.into_window = np.empty_like(self.pages)
        self.inside = np.empty(order.shape, bool)
        page_breaks = np.take_along_axis(
            projected, order[:, page_size::page_size], axis=1
        )
        # Shift the sorted arrays into disjoint ranges and concatenate them, so one searchsorted call covers them all.
        max_extent = (
            np.linalg.norm(self.directions, axis=1).max() + _HALF_WINDOW * _DIAMETER
        )
        self.shifts = 2 * max_extent * np.arange(projections)
        self.page_breaks = (page_breaks + self.shifts[:, None]).ravel()
        self.array_starts = page_breaks.shape[1] * np.arange(projections)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Expand the search radius until it contains `k` verified vectors, then return their indices and scores."""
        query_norm = _l2_norms(query[None])[0]
        centres = self.directions[:, :-1] @ (query / query_norm) + self.shifts
        unverified = np.ones(len(self.vectors), bool)
        indices = np.empty(0, np.int64)
        scores = np.empty(0)
        radius, stop_radius = 0.0, _DIAMETER
        while radius < stop_radius:
            radius = min(max(_INITIAL_RADIUS, radius * _RADIUS_GROWTH), stop_radius)
            candidates = np.flatnonzero(
                unverified & self._collides_often(centres, radius)
            )
            unverified[candidates] = False
            indices = np.concatenate([indices, candidates])
            scores = np.concatenate(
                [
                    scores,
                    np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query),
                ]
            )
            if len(indices) >= k:
                kth_score = np.partition(scores, -k)[-k]
                indices = indices[scores >= kth_score]
                scores = scores[scores >= kth_score]
                stop_radius = math.sqrt(
                    2 - 2 * np.clip(kth_score / query_norm / self.longest, -1, 1)
                )
        return indices, scores

    def _collides_often(self, centres: np.ndarray, radius: float) -> np.ndarray | bool:
        """Return a mask of the vectors that reach the collision threshold.

        Page offsets below the window wrap around as uint8, so a single comparison checks both bounds.
        """
        if radius >= _DIAMETER:
            return True
        bounds = centres + _HALF_WINDOW * np.array([[-radius], [radius]])
        first, last = (
            self.page_breaks.searchsorted(bounds) - self.array_starts
        ).astype(np.uint8)[:, :, None]
        np.less_equal(
            np.subtract(self.pages, first, out=self.into_window),
            last - first,
            out=self.inside,
        )
        return (
            self.inside.view(np.uint8).sum(
                axis=0, dtype=np.min_scalar_type(len(centres))
            )
            >= self.threshold
        )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute row-wise L2 norms, rescaling to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max()
    return max_abs * np.linalg.norm(vectors / max_abs, axis=1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select("vec_id", col("embedding").cast("array<double>"))
    return df.filter(
        is_finite("embedding") & exists("embedding", lambda component: component != 0)
    )
