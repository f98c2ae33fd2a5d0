"""Document toxicity scoring with a factorization machine over the hashed terms of the full text.

Terms are words and word prefixes. Prefixes let the model generalise to other inflections of a word. Term counts are
aggregated across the cluster, and the model keeps the terms most strongly associated with toxic documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, log, lower, size, when

from tillwatch.llm.arrays import counts_to_offsets, counts_to_segment_ids, chunk_texts
from tillwatch.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from tillwatch.llm.training import collect_within_budget, sample_labelled_texts
from tillwatch.llm.words import PUNCTUATION_TRANSLATION, WordSpans
from tillwatch.session import checkpoint_to_parquet

_STEM_BYTES = (4, 5, 6, 7, 8)
_TERM_BITS = 40
_PREFILTER_BITS = 20
_PRIOR = 0.1
# Minimum likelihood-ratio (G-test) statistic for selecting a term, corresponding to a p-value of about 1e-4.
_MIN_EVIDENCE = 15
# Cap on the length-normalised term frequency that one text contributes. Rounding to 1/16 keeps the sums exact.
_MOST_USES, _SIXTEENTHS = 4, 16
# BM25 term frequency saturation: the standard k1 and b, and the assumed average document length.
_SATURATION = 1.2
_LENGTH_EFFECT = 0.75
_TYPICAL_WORDS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed `terms` in ascending order and the factorization `machine` that uses them as feature columns."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    rank: int = 4,
    max_terms: int = 8192,
    max_rows: int = 40_000,
    max_entries: int = 2_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on at most `max_rows` documents selected by `sample_labelled_texts`.

    Duplicate texts count once. The model has at most `max_terms` terms with `rank` factors each, and is trained on
    as many texts as fit in `max_entries` nonzero term matrix entries. Without labels, no text is classified as toxic.
    """
    texts_df = sample_labelled_texts(docs_df, labels_df, max_rows)
    examples_df = checkpoint_to_parquet(
        texts_df.groupBy(lower("text").alias("text"), "label").agg(
            F.min("draw").alias("draw")
        )
    )
    terms = _select_toxic_terms(examples_df, max_terms)

    @arrow_udf("array<struct<column: bigint, value: double>>")
    def vectorize(texts: pa.Array) -> pa.Array:
        matrix = build_term_matrix(texts, terms)
        pairs = pa.StructArray.from_arrays(
            [matrix.columns, matrix.values], ["column", "value"]
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(matrix.rows, minlength=matrix.count)), pairs
        )

    vectors_df = examples_df.select("draw", "label", vectorize("text").alias("entries"))
    sample = collect_within_budget(vectors_df, size("entries"), max_entries)
    entries = sample["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    matrix = SparseRows(
        len(sample),
        counts_to_segment_ids(entries.value_lengths().to_numpy()),
        columns,
        values,
    )
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            matrix, sample["label"].to_numpy(), len(terms), _PRIOR, rank
        ),
    )


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that the full `text` is toxic, based only on the text. Nulls are treated as empty."""

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.machine.probabilities(build_term_matrix(texts, model.terms))
        )

    return toxicity(lower(text))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, unchanged and including duplicates."""
    return docs_df.filter(toxicity_score(model) < threshold)


def build_term_matrix(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Build a sparse document-term matrix of BM25-style weights, which are between 0 and 1 and lower in longer texts."""
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[terms >> (_TERM_BITS - _PREFILTER_BITS)] = True
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for chunk in chunk_texts(texts):
        words = WordSpans.of(texts[chunk], PUNCTUATION_TRANSLATION)
        rows, candidate_terms, counts = _count_terms(words, prefilter)
        columns = np.minimum(np.searchsorted(terms, candidate_terms), len(terms) - 1)
        in_vocabulary = terms[columns] == candidate_terms
        rows = rows[in_vocabulary]
        columns = columns[in_vocabulary]
        counts = counts[in_vocabulary]
        damping = _SATURATION * (
            1 - _LENGTH_EFFECT + _LENGTH_EFFECT * words.counts[rows] / _TYPICAL_WORDS
        )
        parts.append((chunk.start + rows, columns, counts / (counts + damping)))
    return SparseRows(len(texts), *map(np.concatenate, zip(*parts)))


def _count_terms(
    words: WordSpans, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, term and count. `prefilter` is a mask indexed by a term's leading bits."""
    text_indices = counts_to_segment_ids(words.counts)
    term_groups = [(text_indices, ~words.hashes())]
    for prefix_length in _STEM_BYTES:
        long_words = np.flatnonzero(words.lengths >= prefix_length)
        term_groups.append(
            (
                text_indices[long_words],
                words.span_hashes(
                    words.starts[long_words], np.full(len(long_words), prefix_length)
                ),
            )
        )
    rows, hashes = map(np.concatenate, zip(*term_groups))
    terms = (hashes >> (64 - _TERM_BITS)).view(np.int64)
    if prefilter is not None:
        is_candidate = prefilter[terms >> (_TERM_BITS - _PREFILTER_BITS)]
        rows = rows[is_candidate]
        terms = terms[is_candidate]
    pairs, counts = np.unique(rows << _TERM_BITS | terms, return_counts=True)
    return pairs >> _TERM_BITS, pairs & (2**_TERM_BITS - 1), counts


def _aggregate_term_usage(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of each term's frequency in toxic and clean texts, a few megabytes of text at a time."""
    for block in (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"], 2**22)
    ):
        term_batches = []
        for sub_block in (block[chunk] for chunk in chunk_texts(block["text"])):
            words = WordSpans.of(sub_block["text"], PUNCTUATION_TRANSLATION)
            text_indices, terms, counts = _count_terms(words)
            normalised_tf = (
                2 * counts / (1 + words.counts[text_indices] / _TYPICAL_WORDS)
            )
            capped_tf = (
                np.rint(np.minimum(normalised_tf, _MOST_USES) * _SIXTEENTHS)
                / _SIXTEENTHS
            )
            toxic_tf = capped_tf * sub_block["label"].to_numpy()[text_indices]
            term_batches.append(
                pa.record_batch(
                    {"term": terms, "toxic": toxic_tf, "clean": capped_tf - toxic_tf}
                )
            )
        by_term = pa.Table.from_batches(term_batches).group_by(
            "term", use_threads=False
        )
        sums = by_term.aggregate([("toxic", "sum"), ("clean", "sum")])
        yield from sums.rename_columns(
            {"toxic_sum": "toxic", "clean_sum": "clean"}
        ).to_batches()


def _select_toxic_terms(examples_df: DataFrame, max_terms: int) -> np.ndarray:
    """Select the top `max_terms` terms overrepresented in toxic documents by G-test, and return them sorted by hash."""
    toxic_rate = examples_df.agg(avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        return np.zeros(0, np.int64)
    partial_counts_df = examples_df.select("text", "label").mapInArrow(
        _aggregate_term_usage, "term BIGINT, toxic DOUBLE, clean DOUBLE"
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")

    def compute_g_component(observed: Column, class_rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / ((toxic + clean) * class_rate))
        ).otherwise(0.0)

    g_statistic = compute_g_component(toxic, toxic_rate) + compute_g_component(
        clean, 1 - toxic_rate
    )
    significant_df = counts_df.filter(
        (toxic > (toxic + clean) * toxic_rate) & (g_statistic >= _MIN_EVIDENCE)
    )
    return np.sort(
        significant_df.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )
