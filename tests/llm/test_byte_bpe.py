"""Test byte-level BPE encoding against tiktoken, and lossless round-trip decoding."""

import hashlib
import random
import string
import struct

import pytest
from pyspark.sql import functions as F

from gavelwatch.llm import jobs
from gavelwatch.llm.byte_bpe import decode_ids, encode_documents, make_word_encoder
from gavelwatch.llm.vocabularies import ByteBpeVocabulary
from gavelwatch.sources.frames import create_small_dataframe
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    write_documents,
)
from tests.support import get_physical_plan, settings

SINGLE_BYTES = tuple(bytes([byte]) for byte in range(256))
TINY_VOCAB = ByteBpeVocabulary((*SINGLE_BYTES, b"bc", b"aa", b"ab", b"aaa"))


def test_digests_match_tiktoken_ids_and_original_text(spark, tmp_path, byte_ids):
    def build_expected_row(doc_id, text):
        ids = byte_ids(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result_df = jobs.encode_and_decode(
        spark, write_documents(tmp_path, make_edge_case_rows())
    )
    assert get_physical_plan(result_df).count("- Exchange ") == 0
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        build_expected_row(*row[:2]) for row in make_edge_case_rows()
    )


def test_token_ids_are_independent_of_batch_size_and_shared_words(
    spark, byte_vocabulary, byte_ids
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = encode_documents(
            documents(spark, make_edge_case_rows()),
            byte_vocabulary,
            max_shared_words=40,
        ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (row[0], byte_ids(row[1])) for row in make_edge_case_rows()
    )


def test_very_long_words_match_tiktoken(spark, byte_vocabulary, byte_ids):
    rng = random.Random(0)
    alphabets = (
        string.ascii_letters,
        string.punctuation,
        string.digits,
        "".join(map(chr, range(0x4E00, 0x6000))),
    )
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=4000)))
        for doc_id, alphabet in enumerate(alphabets)
    ]
    actual = encode_documents(documents(spark, rows), byte_vocabulary).collect()
    assert sorted(actual) == [(doc_id, byte_ids(text)) for doc_id, text in rows]


def test_every_piece_encodes_to_its_own_id(spark, byte_vocabulary):
    pieces_df = create_small_dataframe(
        spark, enumerate(byte_vocabulary.pieces), "id INT, piece BINARY"
    ).repartition(2)
    actual = pieces_df.select(
        "id", make_word_encoder(byte_vocabulary)(F.col("piece"))
    ).collect()
    assert all(ids == [rank] for rank, ids in actual)


def test_merges_lowest_rank_first_then_leftmost(spark):
    encoded_df = encode_documents(
        documents(spark, [(1, "abc"), (2, "aaa"), (3, "aaaaa"), (4, "aab")]), TINY_VOCAB
    )
    assert dict(encoded_df.collect()) == {
        1: [97, 256],
        2: [259],
        3: [257, 259],
        4: [257, 98],
    }


def test_decode_returns_raw_bytes_and_skips_invalid_ids(spark):
    ids_df = create_small_dataframe(
        spark, [[[0xC3, 256]], [[]], [None], [[97, None, -1, 260, 0]]], "ids ARRAY<INT>"
    )
    assert [
        row[0] for row in ids_df.select(decode_ids(F.col("ids"), TINY_VOCAB)).collect()
    ] == [b"\xc3bc", b"", None, b"a\0"]


def test_invalid_utf8_encodes_as_replacement_character(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    corrupted_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert encode_documents(corrupted_df, TINY_VOCAB).first().ids == list("a�".encode())


def test_empty_input(spark):
    assert encode_documents(documents(spark, []), TINY_VOCAB).collect() == []


def test_rejects_vocabulary_with_unreachable_piece():
    with pytest.raises(ValueError, match="Not a BPE vocabulary"):
        make_word_encoder(ByteBpeVocabulary((*SINGLE_BYTES, b"xyz")))
