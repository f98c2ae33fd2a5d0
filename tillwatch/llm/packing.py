"""Pack documents into fixed-length training sequences using multiway differencing.

Each task tokenizes its own documents and packs them in pools of bounded size. A pool of a few thousand documents
already packs almost perfectly, so tokens are never shuffled and the job is a single pass over the corpus.
"""

import math
import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
    when,
)

from tillwatch.llm.arrays import (
    segments_to_binary,
    limit_arrow_batches,
    counts_to_offsets,
    counts_to_segment_ids,
    chunk_by_size,
    chunk_texts,
)
from tillwatch.llm.differencing import partition_balanced
from tillwatch.llm.tokens import Encoder

PIECE_SCHEMA = (
    "doc_id BIGINT, occurrence BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT, ids BINARY"
)
_IDS_PER_TASK = 2**33
_MIN_TASK_BYTES = 2**19
_TOKENS_PER_BATCH = 2**20


class Span(NamedTuple):
    """A contiguous range of tokens within one document."""

    document: int
    start: int
    length: int


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.005,
    pool_bytes: int = 2**23,
) -> DataFrame:
    """Tokenize `docs`, split them into pieces, and pack the pieces into sequences of at most `capacity` tokens.

    Each document is encoded as the token ids of its full `text` followed by `end_id`; null or empty text yields only
    `end_id`. Every token belongs to exactly one piece. Each output row is a piece, with its document's `doc_id` and
    `doc_tokens`, its `start` in the document, its `length`, its `sequence_id`, its `offset` in that sequence (pieces
    are contiguous), and its `ids` as little-endian uint32 values.

    Duplicate rows and rows with a null id are packed normally and distinguished by `occurrence`, a unique row number.
    Other columns are ignored, and empty input produces empty output. The tokenizer file is read on the driver. The
    result depends only on which rows share a partition, so task retries are deterministic.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive and max_padding must not be negative"
        )
    limit_arrow_batches(docs.sparkSession)
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves it and its word cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache = tokenizer_broadcast.value
        next_row = next_sequence = TaskContext.get().partitionId() * _IDS_PER_TASK
        for pool in _iter_pools(batches, pool_bytes):
            if "encoder" not in worker_cache:
                worker_cache["encoder"] = Encoder(worker_cache["definition"])
            token_ids, offsets = worker_cache["encoder"].encode(pool["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            windows = fill_windows(doc_tokens.tolist(), capacity, max_padding)
            yield from _iter_piece_batches(
                pool["doc_id"], token_ids, doc_tokens, windows, next_row, next_sequence
            )
            next_row = next_row + len(pool)
            next_sequence = next_sequence + len(windows)
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return (
        _coalesce_small_partitions(texts)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, PIECE_SCHEMA)
    )


def fill_windows(
    doc_tokens: list[int], capacity: int, max_padding: float
) -> list[list[Span]]:
    """Bin-pack documents of the given lengths into context windows of at most `capacity` tokens.

    Long documents are first split into full windows. The remainders are balanced across the minimum number of
    windows that could hold them, and windows are added whenever one overflows. Once padding reaches `max_padding`
    times their token count, the small remaining overflow is split off and moved to the least-full windows instead.
    If `max_padding` is infinite, a document that fits in one window is never split.
    """
    full_windows, spans = [], []
    for doc_index, length in enumerate(doc_tokens):
        remainder = length % capacity
        full_windows += [
            [Span(doc_index, start, capacity)]
            for start in range(0, length - remainder, capacity)
        ]
        if remainder:
            spans.append(Span(doc_index, length - remainder, remainder))
    lengths = [span.length for span in spans]
    num_tokens = _count_tokens(spans)
    num_windows = math.ceil(num_tokens / capacity)
    while True:
        windows = [
            [spans[index] for index in sorted(part)]
            for part in partition_balanced(lengths, num_windows)
        ]
        overflow = sum(max(0, _count_tokens(window) - capacity) for window in windows)
        if (
            overflow == 0
            or (
                padding_budget := num_tokens * (1 + max_padding)
                - num_windows * capacity
            )
            <= 0
        ):
            return full_windows + _redistribute_overflow(windows, capacity)
        num_windows += math.ceil(min(padding_budget, overflow) / capacity)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate `pieces` into one row per sequence, with `sequence_id`, `tokens` (unpadded length) and `ids`.

    The ids are right-padded to `capacity` with `pad_id`, unless the token count is a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )
    padded = rpad("ids", 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("tokens") == 1, col("ids")).otherwise(padded)
    )


def _coalesce_small_partitions(df: DataFrame) -> DataFrame:
    """Coalesce small partitions: each task adds up to a window of padding, significant only with few documents."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return df.coalesce(min(max(1, estimated_bytes // _MIN_TASK_BYTES), 2**31 - 1))


def _iter_pools(
    batches: Iterable[pa.RecordBatch], pool_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into pools of at most `pool_bytes` of text, regardless of input batch boundaries."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        pools = [rows[chunk] for chunk in chunk_texts(rows["text"], pool_bytes)]
        yield from pools[:-1]
        pending = pools[-1:]
    yield from pending


def _count_tokens(spans: list[Span]) -> int:
    return sum(span.length for span in spans)


def _redistribute_overflow(
    windows: list[list[Span]], capacity: int
) -> list[list[Span]]:
    """Move overflowing tokens to the least-full windows. Assumes the total free capacity is sufficient."""

    def move_tokens(source: list[Span], target: list[Span], num_tokens: int) -> None:
        while source and num_tokens > 0:
            doc_index, start, length = source.pop()
            num_moved = min(num_tokens, length)
            if num_moved < length:
                source.append(Span(doc_index, start, length - num_moved))
            target.append(Span(doc_index, start + length - num_moved, num_moved))
            num_tokens -= num_moved

    overflow = []
    for window in windows:
        move_tokens(window, overflow, _count_tokens(window) - capacity)
    for window in sorted(windows, key=_count_tokens):
        move_tokens(overflow, window, capacity - _count_tokens(window))
    return windows


def _iter_piece_batches(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_tokens: np.ndarray,
    windows: list[list[Span]],
    first_row: int,
    first_sequence: int,
) -> Iterator[pa.RecordBatch]:
    doc_index, start, length = np.array(
        [span for window in windows for span in window], np.int64
    ).T
    span_counts = np.array([len(window) for window in windows])
    window = counts_to_segment_ids(span_counts)
    packed_offsets = counts_to_offsets(length)[:-1]
    metadata = pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "occurrence": first_row + doc_index,
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_index],
            "sequence_id": first_sequence + window,
            "offset": packed_offsets
            - packed_offsets[counts_to_offsets(span_counts)[window]],
        }
    )
    source_offsets = counts_to_offsets(doc_tokens)[doc_index] + start
    for chunk in chunk_by_size(length, _TOKENS_PER_BATCH):
        packed = np.concatenate(
            [
                token_ids[pos : pos + size]
                for pos, size in zip(source_offsets[chunk], length[chunk])
            ]
        )
        yield metadata[chunk].append_column(
            "ids",
            segments_to_binary(packed.astype("<u4"), counts_to_offsets(length[chunk])),
        )
