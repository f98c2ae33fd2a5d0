"""MinHash signatures and sequential Bayesian candidate pruning (Satuluri and Parthasarathy, "BayesLSH", 2012)."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from tillwatch.llm.arrays import GOLDEN_GAMMA, mix64


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for a given Jaccard similarity threshold.

    Two texts are similar if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `min_percent`. The false negative rate is at most `miss_probability`, and far lower above the threshold. This
    error budget is split evenly between LSH banding (`band_rows` hashes per band) and the sequential test, which
    compares `batch` hashes at a time.
    """

    min_percent: int = 75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_rows: int = 5
    batch: int = 32

    def __post_init__(self):
        if not (0 < self.min_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_percent must lie between 0 and 100, and miss_probability between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """Number of bands needed for a pair at the threshold to collide in at least one, within the error budget."""
        collision_probability = (self.min_percent / 100) ** self.band_rows
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-collision_probability)
        )

    @property
    def hashes(self) -> int:
        """Signature length: enough hashes for all bands, rounded up to a multiple of the batch size."""
        return self.batch * math.ceil(self.bands * self.band_rows / self.batch)

    def sketches(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a signature per shingle set, with each minimum hash reduced to 16 bits. Empty sets get zeros."""
        multipliers = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
                np.uint32
            )
            | 1
        )
        values = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        hashed = np.empty_like(values)
        minima = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=hashed), starts)
            for multiplier in multipliers
        ]
        signatures = np.zeros((len(offsets) - 1, self.hashes), "<u2")
        signatures[non_empty] = (np.column_stack(minima) * GOLDEN_GAMMA) >> 48
        return signatures

    def buckets(self, signature: Column | str) -> Column:
        """Hash each band of a binary signature and return the array of LSH bucket ids."""
        width = 2 * self.band_rows
        bands = (
            xxhash64(lit(band), substring(signature, 1 + band * width, width))
            for band in range(self.bands)
        )
        return array(*bands)

    def required_matches(self) -> list[int]:
        """Return the minimum cumulative number of matching hashes a candidate pair needs after each batch.

        Under a uniform prior, m matches among n hashes give the similarity a Beta(m + 1, n - m + 1) posterior. Its
        mass above the threshold t equals P(X <= m) for X ~ Binomial(n + 1, t). Pruning when that mass is below e
        drops a similar pair with probability less than e / (1 - t) per batch.
        """
        threshold = self.min_percent / 100
        hash_counts = range(self.batch, self.hashes + 1, self.batch)
        epsilon = self.miss_probability / 2 * (1 - threshold) / len(hash_counts)
        return [
            sum(mass < epsilon for mass in accumulate(_binomial_pmf(n + 1, threshold)))
            for n in hash_counts
        ]

    def survivors(
        self,
        signatures: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        thresholds: list[int],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter pairs of row indices into `signatures` to those that meet `required_matches` after every batch."""
        matches = np.zeros(len(left), np.int64)
        for hashes, min_matches in zip(
            np.split(signatures, len(thresholds), axis=1), thresholds
        ):
            matches += np.count_nonzero(hashes[left] == hashes[right], axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def suffices(self, intersection_size, left_size, right_size):
        """Check whether the intersection and set sizes meet the Jaccard threshold. Takes scalars, arrays or columns."""
        return 100 * intersection_size >= self.min_percent * (
            left_size + right_size - intersection_size
        )

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two full shingle sets meet the Jaccard threshold. An empty set never matches."""
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return intersection_size > 0 and self.suffices(
            intersection_size, len(left), len(right)
        )


def _binomial_pmf(n: int, p: float) -> list[float]:
    return [
        math.exp(math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p))
        for k in range(n + 1)
    ]
