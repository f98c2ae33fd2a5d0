"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    segment_sums,
    mix64,
    sort_segments,
)


def _make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps `separators` to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


WHITESPACE_TRANSLATION = _make_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _make_translation_table(
    string.whitespace + string.punctuation
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def join_lines(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return `texts` as concatenated, newline-terminated UTF-8 and each text's offset. Nulls are treated as empty."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b"\n")
    )
    return data.to_pybytes(), offsets


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, as byte spans of `data`. Text i contains words `offsets[i]:offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION) -> Self:
        """Lowercase A-Z in `texts` and split them into words.

        `WHITESPACE_TRANSLATION` splits on ASCII whitespace. `PUNCTUATION_TRANSLATION` also splits on ASCII punctuation.
        """
        data, text_offsets = join_lines(texts)
        data = data.translate(translation) + b" " * 8
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
        )
        starts = np.ascontiguousarray(boundaries[::2])
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.span_hashes(self.starts, self.lengths)

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash the full contents of each span, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_blocks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_blocks + lengths.astype(np.uint64) * GOLDEN_GAMMA)
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            uint64_view[starts[span_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        )
        hashes[long_spans] += segment_sums(
            mix64(tail_blocks - byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
            counts_to_offsets(tail_counts),
        )
        return hashes


def shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles and each text's offset. Shorter non-empty texts yield one shingle."""
    text_starts = counts_to_offsets(word_counts + width - 1)
    padded = np.zeros(text_starts[-1] + width, np.uint64)
    padded[concat_ranges(text_starts[:-1], word_counts)] = word_hashes
    window_hashes = np.zeros(text_starts[-1], np.uint64)
    for shift in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[shift : shift + len(window_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(
        window_hashes[concat_ranges(text_starts[:-1], shingle_counts)]
    ), counts_to_offsets(shingle_counts)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `shingles` of each text in ascending order, and each text's offset."""
    words = WordSpans.of(texts)
    hashes, offsets = shingles(words.hashes(), words.counts, width)
    is_first_occurrence = sort_segments(hashes, offsets)
    return hashes[is_first_occurrence], counts_to_offsets(
        segment_sums(is_first_occurrence, offsets)
    )
