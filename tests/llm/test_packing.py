"""Tests that sequence packing preserves every document's token IDs and adds little padding."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jamcast.llm import queries, tokenising
from jamcast.llm.packing import (
    OpenWindows,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_documents,
)
from jamcast.llm.tokenising import TOKEN_DTYPE, Encoder
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, generate_words
from tests.support import read_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "the",
    "é",
    "😀",
    "12",
    ".",
    "\0",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.resolve_tokenizer_path())


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(file, monkeypatch):
    monkeypatch.setattr(tokenising, "MAX_KNOWN_WORDS", 50)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            max_size=5,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids.tolist()
            for token_ids in encoder.encode(pa.array(texts, pa.string()))
        ] == expected

    assert_token_ids_match()


@pytest.mark.parametrize(
    "max_gap, emitted, merged",
    [
        (10, [[7, 2], [10], [6, 3]], [[5, 4], [5]]),
        (0, [[7, 2, 1], [6, 4], [10]], [[3, 4, 3], [2]]),
    ],
)
def test_best_fit_packing_produces_expected_windows(max_gap, emitted, merged):
    def get_piece_lengths(windows):
        return [[len(piece.ids) for piece in window.pieces] for window in windows]

    windows = OpenWindows(PackingConfig(length=10, max_gap=max_gap))
    id_counter = count()
    pieces = [
        Piece(0, size, 0, np.zeros(size, TOKEN_DTYPE))
        for size in (6, 7, 2, 5, 13, 4, 5)
    ]
    actual_emitted = get_piece_lengths(
        window
        for piece in pieces
        for window in windows.place(piece, id_counter, limit=2)
    )
    assert len(windows.windows) <= 2
    assert (actual_emitted, get_piece_lengths(windows.merge())) == (emitted, merged)


def test_token_ids_round_trip_through_packed_sequences(spark, tokenizer):
    texts = {
        doc_id: " ".join(generate_words(doc_id, doc_id * 7 % 40))
        for doc_id in range(200)
    }
    texts |= {None: "no id", 500: None, 501: " ".join(generate_words(1, 30_000))}
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(spark, list(texts.items()))
    )
    pieces_df = pack_documents(
        docs_df,
        queries.resolve_tokenizer_path(),
        PackingConfig(length=96, end_id=7, open_windows=4, max_gap=2),
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 96, pad_id=9).collect()
    }

    tokens_by_doc = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        sequence_tokens = np.frombuffer(sequences[piece.sequence_id].ids, TOKEN_DTYPE)
        tokens_by_doc[piece.doc_id] += sequence_tokens[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for doc_id, text in texts.items()
    }
    for sequence in sequences.values():
        n_tokens = sum(sequence.piece_lengths)
        assert np.frombuffer(sequence.ids, TOKEN_DTYPE)[n_tokens:].tolist() == [9] * (
            96 - n_tokens
        ) * (n_tokens.bit_count() > 1)
    assert sum(sum(row.piece_lengths) < 94 for row in sequences.values()) <= 1


def test_handles_duplicate_rows_and_empty_input(spark):
    pieces = pack_documents(
        create_documents_df(spark, [(1, "a")] * 3), queries.resolve_tokenizer_path()
    ).collect()
    assert sorted((row.doc_id, row.offset, row.length) for row in pieces) == [
        (1, 0, 2),
        (1, 2, 2),
        (1, 4, 2),
    ]
    assert (
        pack_documents(
            create_documents_df(spark, []), queries.resolve_tokenizer_path()
        ).collect()
        == []
    )


def test_query_packs_every_token_once_with_little_padding(spark, sample_dir, tokenizer):
    tokens_by_doc = {
        row["doc_id"]: np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        for row in read_rows(sample_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda row: row.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1024
    assert sequence_lengths.total() / (1024 * len(sequence_lengths)) > 0.99
