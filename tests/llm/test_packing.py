from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm import queries, tokens
from ledgerspark.llm.packing import (
    Chunk,
    assemble_sequences,
    split_into_chunks,
    pack_sequences,
    pack_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    count_shuffles,
    with_conflicting_columns,
)


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_to_bytes(tokenizer, text, end_id):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    ).tobytes()


def validate_sequence_lengths(pieces):
    """Check that every sequence is filled without gaps, and return how far."""
    filled = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == filled[piece.sequence_id]
        filled[piece.sequence_id] += piece.length
    return list(filled.values())


def test_the_sample_documents_are_packed_whole_with_little_padding(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    tokenizer = tokens.load_tokenizer(tokenizer_path())
    docs = queries.read(spark, data_dir, "documents").collect()
    ids = {
        doc.doc_id: encode_to_bytes(tokenizer, doc.text, queries.END_ID) for doc in docs
    }
    packed = queries.sequence_packing(spark, data_dir)
    pieces = sorted(packed.collect())
    covered = Counter()
    for piece in pieces:
        assert (piece.start, 4 * piece.doc_tokens) == (
            covered[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        covered[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][4 * piece.start : 4 * covered[piece.doc_id]]
        )
    assert covered == {doc_id: len(own) // 4 for doc_id, own in ids.items()}
    lengths = validate_sequence_lengths(pieces)
    assert (
        max(lengths) <= 2048
        and sum(lengths) > 0.98 * 2048 * len(lengths)
        and count_shuffles(packed) == 0
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_odd_rows_survive_the_round_trip_through_sequences(spark, name, by_word):
    texts = [*EDGE_CASE_TEXTS, "It's <|endoftext|>x ΟΔΟΣ ́a\x1fb"]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, (None, "no id"), (3, "x")),
        "ids",
        "start",
        "offset",
    )
    packed = pack_documents(
        docs, tokenizer_path(name), end_id=7, capacity=100, by_word=by_word
    ).cache()
    pieces = packed.collect()
    sequences = assemble_sequences(packed, pad_id=9, capacity=100).collect()
    assert max(validate_sequence_lengths(pieces)) <= 100
    for _, length, ids in sequences:
        assert ids[4 * length :] == bytes([9, 0, 0, 0]) * (
            0 if length.bit_count() == 1 else 100 - length
        )

    contents = {row.sequence_id: row.ids for row in sequences}
    rebuilt = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        rebuilt[piece.doc_id] += contents[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
    tokenizer = tokens.load_tokenizer(tokenizer_path(name))
    expected = {
        doc_id: encode_to_bytes(tokenizer, text, 7)
        for doc_id, text in [*enumerate(texts), (None, "no id")]
    }
    assert rebuilt == expected | {3: expected[3] * 2}


@patch.multiple(tokens, SLICE_BYTES=500, WORDS_PER_CALL=7, MAX_REMEMBERED_WORDS=100)
def test_forgetting_words_changes_no_id():
    tokenizer = tokens.load_tokenizer(tokenizer_path())
    texts = pa.array([generate_text(Random(seed), 60) for seed in range(30)])
    by_word, whole = (
        kind(tokenizer).encode(texts)
        for kind in (tokens.WordEncoder, tokens.TextEncoder)
    )
    assert [ids.tolist() for ids in by_word] == [ids.tolist() for ids in whole]


def test_words_are_encoded_like_whole_texts_whatever_their_characters():
    random = Random(1)
    parts = [
        *"aZÉßÿ×İΣ漢9'.,!$-_ \n\x1c\x85\xa0\u0301",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = pa.array(
        ["".join(random.choices(parts, k=random.randint(0, 6))) for _ in range(20_000)]
    )
    tokenizer = tokens.load_tokenizer(tokenizer_path())
    by_word, whole = (
        kind(tokenizer).encode(texts)
        for kind in (tokens.WordEncoder, tokens.TextEncoder)
    )
    assert [ids.tolist() for ids in by_word] == [ids.tolist() for ids in whole]


def test_a_vocabulary_that_minds_case_is_not_applied_by_word():
    tokenizer = tokens.load_tokenizer(tokenizer_path())
    assert tokens.supports_word_encoding(tokenizer)
    tokenizer.normalizer = None
    assert not tokens.supports_word_encoding(tokenizer)


@pytest.mark.parametrize(
    "options", [{"by_word": True}, {"capacity": 0}, {"tolerance": -0.1}]
)
def test_impossible_options_are_refused_before_any_task_runs(spark, options):
    with pytest.raises(ValueError, match="word by word|capacity"):
        pack_documents(
            spark.sql("select 1 as doc_id, 'x' as text"),
            tokenizer_path("byte_bpe_50k.json"),
            7,
            **options,
        )


def test_a_sequence_of_class_k_takes_k_pieces():
    pieces = [
        Chunk(0, 0, length, length, b"") for length in (50, 30, 34, 100, 26, 33, 40, 10)
    ]
    sequences = [
        [piece.length for piece in sequence]
        for sequence in pack_sequences(pieces, capacity=100)
    ]
    assert sequences == [[50, 34], [100], [30, 26, 33], [40, 10]]


@settings(database=None, deadline=None)
@given(st.integers(1, 10_000), st.integers(1, 3_000), st.floats(0, 1))
def test_cuts_keep_the_padding_within_the_tolerance(doc_tokens, capacity, tolerance):
    lengths = [
        length for _, length in split_into_chunks(doc_tokens, capacity, tolerance)
    ]
    assert sum(lengths) == doc_tokens and 0 < min(lengths) <= max(lengths) <= capacity
    assert (
        sum(capacity // (capacity // length) - length for length in lengths)
        <= tolerance * doc_tokens
    )


def test_an_empty_table_stays_empty(spark):
    assert queries.pack_training_chunks(create_documents_df(spark, [])).isEmpty()
