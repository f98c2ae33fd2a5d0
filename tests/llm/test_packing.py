"""Tests that packing preserves all tokens, respects sequence capacity and keeps padding low."""

import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.made_up import DOCUMENT_SCHEMA, create_documents_df, random_prose
from tillwatch.llm import queries
from tillwatch.llm.differencing import partition_balanced
from tillwatch.llm.packing import (
    fill_windows,
    pack_documents,
    build_padded_sequences,
    resolve_tokenizer_path,
)
from tillwatch.llm.tokens import Encoder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "It's ~ 12 ~~ ΟΔΟΣ é ́x\x1cy\xa0z\x85",
    "a <|endoftext|> b<|endoftext|>",
    "字" * 300,
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path(queries.VOCABULARY_FILE)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("count", "totals"), [(2, [14, 16]), (3, [8, 11, 11]), (9, [4, 5, 6, 7, 8])]
)
def test_partition_balanced_matches_textbook_example(count, totals):
    sizes = [8, 7, 6, 5, 4]
    assert (
        sorted(
            sum(sizes[i] for i in partition)
            for partition in partition_balanced(sizes, count)
        )
        == totals
    )


@given(
    st.lists(st.integers(1, 70), max_size=40),
    st.integers(1, 30),
    st.sampled_from([0, 0.05, math.inf]),
)
@settings(deadline=None)
def test_assigns_each_token_to_exactly_one_window(lengths, capacity, max_padding):
    windows = fill_windows(lengths, capacity, max_padding)
    tokens = [
        [(doc, start + i) for doc, start, length in window for i in range(length)]
        for window in windows
    ]
    assert all(0 < len(window) <= capacity for window in tokens)
    assert sorted(sum(tokens, [])) == [
        (doc, pos) for doc, length in enumerate(lengths) for pos in range(length)
    ]
    if max_padding == math.inf:
        assert sum(map(len, windows)) == sum(
            math.ceil(length / capacity) for length in lengths
        )
    else:
        assert len(windows) <= sum(lengths) * (1 + max_padding) / capacity + 1


def test_window_count_increases_until_documents_fit():
    assert len(fill_windows([6] * 10, 10, math.inf)) == 10
    assert len(fill_windows([6] * 10, 10, 0)) == 6


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text())
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert encoder.by_word == by_word
    for texts in (
        [None],
        [random_prose(random.Random(1), 900)],
        EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[::-1],
    ):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            encode_text(tokenizer, text) for text in texts
        ]


def test_edge_case_rows_round_trip_through_padded_sequences(spark, vocabulary):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS
            + [random_prose(rng, rng.randint(1, 30)) for _ in range(60)]
            + [random_prose(rng, 30_000)]
        )
    )
    rows += [rows[10], rows[10], (None, "no id")]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"ids": lit("x"), "offset": lit(-1)}
    )
    pieces = pack_documents(docs, vocabulary, end_id=1, capacity=64, pool_bytes=2000)
    sequences = {
        row.sequence_id: row for row in build_padded_sequences(pieces, 0, 64).collect()
    }
    assert all(
        len(row.ids) == 4 * (row.tokens if row.tokens.bit_count() == 1 else 64)
        for row in sequences.values()
    )
    reconstructed = defaultdict(list)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.start):
        sequence = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        reconstructed[piece.doc_id, piece.occurrence] += sequence[
            piece.offset : piece.offset + piece.length
        ].tolist()
    actual = [(doc_id, ids) for (doc_id, _), ids in reconstructed.items()]
    expected = [(doc_id, [*encode_text(tokenizer, text), 1]) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_packing_is_independent_of_row_order_within_partition(spark, vocabulary):
    docs = create_documents_df(
        spark, [random_prose(random.Random(seed), 10) for seed in range(40)]
    ).coalesce(1)
    packed = [
        collect_sorted_rows(pack_documents(df, vocabulary, 1, 64))
        for df in (docs, docs.sortWithinPartitions("text"))
    ]
    assert packed[0] == packed[1]
    assert pack_documents(create_documents_df(spark, []), vocabulary, 1).count() == 0


def test_handles_small_partitions_and_invalid_utf8(spark, vocabulary):
    docs = spark.range(0, 20, 1, 20).selectExpr(
        "id AS doc_id", "string(X'61FF62') AS text"
    )
    assert (
        pack_documents(docs, vocabulary, 1).select("sequence_id").distinct().count()
        == 1
    )


def test_packs_sample_corpus_with_low_padding_and_no_shuffle(
    spark, sample_dir, vocabulary
):
    tokenizer = Tokenizer.from_file(vocabulary)
    result = queries.packed_pieces(spark, sample_dir)
    texts = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    token_ids = {
        doc_id: np.array([*encode_text(tokenizer, text), 1], "<u4")
        for doc_id, text in texts
    }
    pieces = result.collect()
    sequence_lengths = defaultdict(int)
    doc_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.doc_tokens == len(token_ids[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == doc_offsets[piece.doc_id]
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : doc_offsets[piece.doc_id]].tobytes()
        )
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)
    assert "Exchange" not in get_physical_plan(result)
