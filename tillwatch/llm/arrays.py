"""Helpers for the NumPy and Arrow code that runs inside Spark tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# SplitMix64 constants: 2^64 divided by the golden ratio, and the two mixing multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 4 MB, unless the session already sets a limit.

    The JVM and Python each hold several off-heap copies of a batch. With Spark's default, long texts use
    a few hundred megabytes per executor core.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2**22))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 hash in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to one segment ID per element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each segment."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each segment in place and return a mask of the first occurrence of each value within its segment."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to at most `max_size`. An oversized row gets its own chunk."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunk_texts(texts: pa.Array, chunk_bytes: int = 2**19) -> Iterator[slice]:
    """Group whole texts into slices of about `chunk_bytes` bytes to keep intermediate arrays small."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def segments_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of `values` into one Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Pack each row of `matrix` into one Arrow binary value."""
    return segments_to_binary(
        np.ascontiguousarray(matrix), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return values.buffers()[2][offsets[0] : offsets[-1]], offsets - offsets[0]
