"""Document quality scoring based on language-agnostic features of the full text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillwatch.llm.additive import AdditiveModel, fit_additive_model
from tillwatch.llm.arrays import (
    rows_to_binary,
    counts_to_segment_ids,
    get_bytes_and_offsets,
    segment_sums,
    sort_segments,
    chunk_texts,
)
from tillwatch.llm.training import sample_labelled_texts
from tillwatch.llm.words import WordSpans, join_lines, shingles

FEATURES = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "beyond_ascii",
    "short_words",
    "words_ending_in_symbol",
    "words_starting_with_symbol",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "repeated_passages",
    "unfinished_lines",
)
_PASSAGE_WORDS = 10
_PRIOR = 0.9

_SYMBOL, _LOWER, _CAPITAL, _DIGIT, _MARK, _SPACE, _LINE_END, _BEYOND_ASCII = range(8)
_ASCII_CHAR_CLASSES = {
    **dict.fromkeys(string.ascii_lowercase, _LOWER),
    **dict.fromkeys(string.ascii_uppercase, _CAPITAL),
    **dict.fromkeys(string.digits, _DIGIT),
    **dict.fromkeys(".,;:?'\"()-", _MARK),
    **dict.fromkeys(string.whitespace, _SPACE),
    "\n": _LINE_END,
}
_BYTE_CLASS_TABLE = bytes(
    _ASCII_CHAR_CLASSES.get(chr(byte), _SYMBOL) if byte < 128 else _BEYOND_ASCII
    for byte in range(256)
)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> AdditiveModel:
    """Fit a quality classifier on at most `max_rows` rows of `docs`, selected by `sample_labelled_texts`.

    Only the `FEATURES` of those texts are collected to the driver. With no labels, every text is classified as good.
    """

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return rows_to_binary(extract_text_features(texts))

    examples = sample_labelled_texts(docs, labels, max_rows).select(
        "draw", "label", extract_features("text").alias("values")
    )
    examples = examples.toArrow().sort_by("draw")
    features = np.frombuffer(
        get_bytes_and_offsets(examples["values"].combine_chunks())[0]
    ).reshape(-1, len(FEATURES))
    return fit_additive_model(features, examples["label"].to_numpy(), _PRIOR)


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability that `text` is high quality, based only on the full text. Null is treated as empty."""

    @arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return quality(text)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows whose text scores at least `min_score`, without modifying or deduplicating them."""
    return docs.filter(quality_score(model) >= min_score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All but the first three are fractions of its bytes, words or lines."""
    chunk_features = [
        _extract_chunk_features(texts[chunk]) for chunk in chunk_texts(texts)
    ]
    return np.concatenate([np.zeros((0, len(FEATURES))), *chunk_features])


def _extract_chunk_features(texts: pa.Array) -> np.ndarray:
    data, offsets = join_lines(texts)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    byte_counts = np.diff(offsets)
    words = WordSpans.of(texts)
    hashes = words.hashes()
    line_ends = np.flatnonzero(byte_classes == _LINE_END)
    line_offsets = np.searchsorted(line_ends, offsets)

    def byte_fraction(byte_class: int) -> np.ndarray:
        return (
            np.diff(
                np.searchsorted(np.flatnonzero(byte_classes == byte_class), offsets)
            )
            / byte_counts
        )

    def duplicate_ngram_fraction(n: int) -> np.ndarray:
        ngrams, ngram_offsets = shingles(hashes, words.counts, n)
        return _segment_means(~sort_segments(ngrams, ngram_offsets), ngram_offsets)

    text_indices = counts_to_segment_ids(words.counts)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    is_first = sort_segments(hashes.copy(), words.offsets)
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_repeats,
        text_indices[is_first],
        np.diff(np.flatnonzero(is_first), append=len(hashes)) - 1,
    )
    features = {
        "words": words.counts,
        "word_length": _segment_means(words.lengths, words.offsets),
        "line_length": byte_counts / np.diff(line_offsets),
        "capitals": byte_fraction(_CAPITAL),
        "digits": byte_fraction(_DIGIT),
        "sentence_marks": byte_fraction(_MARK),
        "symbols": byte_fraction(_SYMBOL),
        "beyond_ascii": byte_fraction(_BEYOND_ASCII),
        "short_words": _segment_means(words.lengths <= 3, words.offsets),
        "words_ending_in_symbol": _segment_means(
            byte_classes[words.starts + words.lengths - 1] == _SYMBOL, words.offsets
        ),
        "words_starting_with_symbol": _segment_means(
            byte_classes[words.starts] == _SYMBOL, words.offsets
        ),
        "repeated_words": _segment_means(~is_first, words.offsets),
        "commonest_word": top_word_repeats / np.maximum(1, words.counts),
        "doubled_words": _segment_means(repeats_previous, words.offsets),
        "repeated_triples": duplicate_ngram_fraction(3),
        "repeated_passages": duplicate_ngram_fraction(_PASSAGE_WORDS),
        "unfinished_lines": _segment_means(
            byte_classes[line_ends - 1] != _MARK, line_offsets
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(values, offsets) / np.maximum(1, np.diff(offsets))
