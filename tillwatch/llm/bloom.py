"""Exact set membership using a Bloom filter cascade (Larisch et al., "CRLite", 2017).

The first filter contains the member keys. The second contains the first filter's false positives from a known
universe of keys, the third contains the members that are false positives of the second, and so on until none remain.
A key in that universe is a member if and only if it passes an odd number of consecutive levels.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or

from tillwatch.llm.arrays import counts_to_offsets, segment_sums, mix64
from tillwatch.session import checkpoint_to_parquet

_LATER_LEVEL_PROBES = 6
_MAX_LEVELS = 64

Level = tuple[np.ndarray, int]


@dataclass(frozen=True)
class BloomCascade:
    """A broadcast Bloom filter cascade. Each level is a bit array of 64-bit words and its number of probes per key."""

    levels: Broadcast

    @classmethod
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, max_bytes: int = 2**28
    ) -> Self:
        """Build a cascade that is exact for the keys in `universe_df`.

        Both inputs must have a single column, `key`, of distinct strings. The cascade uses a few bytes per member
        regardless of key length, and barely grows with the universe. Raises ValueError if it would exceed
        `max_bytes` (around 100 million members by default) or `_MAX_LEVELS` levels.
        """
        broadcast = universe_df.sparkSession.sparkContext.broadcast
        included_df, excluded_df = members_df, universe_df
        levels: list[Level] = []
        while num_keys := included_df.count():
            num_probes = (
                _LATER_LEVEL_PROBES
                if levels
                else math.ceil(math.log2(2 + universe_df.count() / num_keys))
            )
            num_words = math.ceil(num_keys * num_probes / math.log(2) / 64)
            if (
                8 * (num_words + sum(len(bits) for bits, _ in levels)) > max_bytes
                or len(levels) == _MAX_LEVELS
            ):
                raise ValueError(
                    f"the cascade does not fit {max_bytes} bytes and {_MAX_LEVELS} levels"
                )
            levels.append(
                (
                    _build_filter_bits(included_df, len(levels), num_words, num_probes),
                    num_probes,
                )
            )
            false_positives_df = excluded_df.filter(
                _passes_all_levels(broadcast(list(levels)))
            )
            if len(levels) == 1:
                false_positives_df = false_positives_df.join(
                    members_df, "key", "left_anti"
                )
            included_df, excluded_df = (
                checkpoint_to_parquet(false_positives_df),
                included_df,
            )
        return cls(broadcast(levels))

    def members(self, keys: Column | str) -> Column:
        """Filter the array column `keys` to members of the set. All keys must come from the universe."""
        levels = self.levels

        @arrow_udf("array<string>")
        def filter_members(key_lists: pa.Array) -> pa.Array:
            flat_keys = key_lists.flatten()
            is_member = _count_levels_passed(flat_keys, levels.value) % 2 == 1
            counts = segment_sums(
                is_member,
                counts_to_offsets(key_lists.value_lengths().fill_null(0).to_numpy()),
            )
            return pa.ListArray.from_arrays(
                counts_to_offsets(counts), flat_keys.filter(is_member)
            )

        return filter_members(keys)


def _hash_keys(keys: pa.Array) -> np.ndarray:
    digests = map(
        xxhash.xxh3_128_digest, keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def _probe_positions(
    digests: np.ndarray, depth: int, num_words: int, num_probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and single-bit mask for each key and probe at level `depth`."""
    salts = np.arange(num_probes, dtype=np.uint64) + np.uint64(depth << 32)
    positions = mix64(digests[:, :1] + mix64(digests[:, 1:] + salts)) % np.uint64(
        64 * num_words
    )
    return (positions >> 6).astype(np.int64), np.uint64(1) << (positions & 63)


def _build_filter_bits(
    keys_df: DataFrame, depth: int, num_words: int, num_probes: int
) -> np.ndarray:
    def compute_bit_masks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, masks = _probe_positions(
                _hash_keys(batch["key"]), depth, num_words, num_probes
            )
            yield pa.record_batch(
                {"word": word_indices.ravel(), "mask": masks.ravel().view(np.int64)}
            )

    masks_df = keys_df.mapInArrow(compute_bit_masks, "word BIGINT, mask BIGINT")
    merged_masks = masks_df.groupBy("word").agg(bit_or("mask").alias("mask")).toArrow()
    bits = np.zeros(num_words, np.uint64)
    bits[merged_masks["word"].to_numpy()] = (
        merged_masks["mask"].to_numpy().view(np.uint64)
    )
    return bits


def _count_levels_passed(keys: pa.Array, levels: list[Level]) -> np.ndarray:
    encoded_keys = keys.dictionary_encode()
    digests = _hash_keys(encoded_keys.dictionary)
    pass_counts = np.zeros(len(digests), np.int64)
    active_indices = np.arange(len(digests))
    for depth, (bits, num_probes) in enumerate(levels):
        word_indices, masks = _probe_positions(
            digests[active_indices], depth, len(bits), num_probes
        )
        active_indices = active_indices[(bits[word_indices] & masks).all(axis=1)]
        pass_counts[active_indices] += 1
    return pass_counts[encoded_keys.indices.to_numpy()]


def _passes_all_levels(levels: Broadcast) -> Column:
    @arrow_udf("boolean")
    def passes_filters(keys: pa.Array) -> pa.Array:
        return pa.array(_count_levels_passed(keys, levels.value) == len(levels.value))

    return passes_filters("key")
