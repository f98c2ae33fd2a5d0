"""Executor-side steps of near-duplicate detection, operating on Arrow batches.

Documents are compared within tiles: bounded-size groups that Spark shuffles into the same partition. Candidate
pairs are only materialised inside these tasks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillwatch.llm.arrays import (
    rows_to_binary,
    counts_to_offsets,
    counts_to_segment_ids,
    chunk_by_size,
    concat_ranges,
    get_bytes_and_offsets,
    segment_sums,
    mix64,
    chunk_texts,
)
from tillwatch.llm.minhash import MinHash
from tillwatch.llm.words import shingle_sets

Batches = Iterable[pa.RecordBatch]


def compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `sketch` and 128-bit shingle set digest (as two 64-bit columns)."""

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch, shingles, offsets in _iter_shingled_batches(batches, minhash):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": _hash_shingle_sets(shingles, offsets),
                    "second_digest": _hash_shingle_sets(mix64(shingles), offsets),
                    "sketch": rows_to_binary(minhash.sketches(shingles, offsets)),
                }
            )

    schema = "doc_id BIGINT, n_shingles BIGINT, digest BIGINT, second_digest BIGINT, sketch BINARY"
    return texts.mapInArrow(compute_batch_signatures, schema)


def build_shingle_postings(
    texts: DataFrame, minhash: MinHash, max_doc_freq: int
) -> DataFrame:
    """Build an inverted index for each chunk of texts, with one row per `shingle`.

    `uses` is the document frequency within the chunk. `holders` is the posting list, with each document's `doc_id`,
    `n_shingles` and `digest`; it is empty if `uses` exceeds `max_doc_freq`. `mark` is the XOR of the documents' hashes.
    """

    def build_batch_postings(batches: Batches) -> Batches:
        for batch, shingles, offsets in _iter_shingled_batches(batches, minhash):
            ids = batch["doc_id"].to_numpy()
            sizes = np.diff(offsets)
            digests = _hash_shingle_sets(shingles, offsets)
            distinct, doc_freqs = np.unique(shingles, return_counts=True)
            doc_indices = counts_to_segment_ids(sizes)[np.argsort(shingles)]
            checksums = np.bitwise_xor.reduceat(
                mix64((ids + digests).view(np.uint64))[doc_indices],
                counts_to_offsets(doc_freqs)[:-1],
            )
            docs = pa.StructArray.from_arrays(
                [ids, sizes, digests], ["doc_id", "n_shingles", "digest"]
            )
            is_rare = doc_freqs <= max_doc_freq
            postings = pa.ListArray.from_arrays(
                counts_to_offsets(doc_freqs * is_rare),
                docs.take(doc_indices[np.repeat(is_rare, doc_freqs)]),
            )
            yield pa.record_batch(
                {
                    "shingle": distinct.view(np.int64),
                    "uses": doc_freqs,
                    "mark": checksums.view(np.int64),
                    "holders": postings,
                }
            )

    posting_type = "STRUCT<doc_id: BIGINT, n_shingles: BIGINT, digest: BIGINT>"
    return texts.mapInArrow(
        build_batch_postings,
        f"shingle BIGINT, uses BIGINT, mark BIGINT, holders ARRAY<{posting_type}>",
    )


def screen_tiles(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Run the Bayesian test on pairs within each `tile` of `signatures` that differ in both `label` and `block`.

    Pairs are skipped if `reach`, the upper bound on their shared shingles, is too small for their `n_shingles`.
    Both documents of a passing pair are returned as `doc_id` and `label`, with a new `tile` key derived from their
    two `parcel` values. Output is deduplicated, so a document appears once for all its matches in a parcel.
    """
    min_matches = minhash.required_matches()

    def screen_batches(batches: Batches) -> Batches:
        for batch in _align_batches_to_tiles(batches):
            sketches = np.frombuffer(
                get_bytes_and_offsets(batch["sketch"])[0], "<u2"
            ).reshape(len(batch), -1)
            parcels, sizes, max_overlap = (
                batch[name].to_numpy() for name in ("parcel", "n_shingles", "reach")
            )
            for left, right in _iter_candidate_pairs(batch, unlike=["label", "block"]):
                can_match = minhash.suffices(
                    np.minimum(max_overlap[left], max_overlap[right]),
                    sizes[left],
                    sizes[right],
                )
                left, right = minhash.survivors(
                    sketches, left[can_match], right[can_match], min_matches
                )
                candidates = pa.table(
                    {
                        "tile": np.tile(parcels[left] + parcels[right], 2),
                        "row": np.append(left, right),
                    }
                )
                for deduped in (
                    candidates.group_by(["tile", "row"], use_threads=False)
                    .aggregate([])
                    .to_batches()
                ):
                    yield batch.select(["doc_id", "label"]).take(
                        deduped["row"]
                    ).append_column("tile", deduped["tile"])

    return (
        _partition_by_tile(signatures)
        .mapInArrow(screen_batches, "doc_id BIGINT, label BIGINT, tile BIGINT")
        .distinct()
    )


def link_tiles(
    texts: DataFrame, minhash: MinHash, order_by: Column | str = "label"
) -> DataFrame:
    """Cluster the labels of similar texts within each `tile` using union-find.

    Pairs go through the Bayesian test and then, unless already connected, an exact comparison of their shingle sets.
    Returns each non-root `label` with its `tile` and `root`, the first label in its component by `order_by`.
    """
    min_matches = minhash.required_matches()

    def cluster_batches(batches: Batches) -> Batches:
        for batch in _align_batches_to_tiles(batches):
            doc_shingles, sketches = [], []
            for _, shingles, offsets in _iter_shingled_batches([batch], minhash):
                doc_shingles += np.split(shingles, offsets[1:-1])
                sketches.append(minhash.sketches(shingles, offsets))
            sketches, parents = np.concatenate(sketches), list(range(len(batch)))
            for pairs in _iter_candidate_pairs(batch, unlike=["label"]):
                for left, right in np.column_stack(
                    minhash.survivors(sketches, *pairs, min_matches)
                ).tolist():
                    left_root = _find_root(parents, left)
                    right_root = _find_root(parents, right)
                    if left_root != right_root and minhash.similar(
                        doc_shingles[left], doc_shingles[right]
                    ):
                        parents[max(left_root, right_root)] = min(left_root, right_root)
            roots = batch["label"].take(
                [_find_root(parents, row) for row in range(len(batch))]
            )
            yield batch.select(["tile", "label"]).append_column("root", roots)

    partitioned = _partition_by_tile(texts, order_by, "label").select(
        "tile", "label", "text"
    )
    return partitioned.mapInArrow(
        cluster_batches, "tile BIGINT, label BIGINT, root BIGINT"
    ).filter("label != root")


def _iter_shingled_batches(
    batches: Batches, minhash: MinHash
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            yield batch[chunk], *shingle_sets(
                batch["text"][chunk], minhash.shingle_words
            )


def _hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(shingles, offsets).view(np.int64)


def _partition_by_tile(df: DataFrame, *order_by: Column | str) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", *order_by)


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch rows so that no tile spans multiple batches. The input must be sorted by tile."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch]) if pending else batch
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _iter_candidate_pairs(
    batch: pa.RecordBatch, unlike: list[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of index pairs for rows that share a tile and differ in every column of `unlike`."""
    tiles = batch["tile"].to_numpy()
    indices = np.arange(len(batch))
    pair_counts = np.searchsorted(tiles, tiles, "right") - indices - 1
    for chunk in chunk_by_size(pair_counts, 2**17):
        left = np.repeat(indices[chunk], pair_counts[chunk])
        right = concat_ranges(indices[chunk] + 1, pair_counts[chunk])
        for values in (batch[name].to_numpy() for name in unlike):
            is_different = values[left] != values[right]
            left = left[is_different]
            right = right[is_different]
        yield left, right


def _find_root(parents: list[int], row: int) -> int:
    while parents[row] != row:
        parents[row] = row = parents[parents[row]]
    return row
