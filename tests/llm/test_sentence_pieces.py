"""Tests that encoding and decoding match the SentencePiece library."""

import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gavelwatch.llm import jobs, varints
from gavelwatch.llm.sentence_pieces import (
    PieceModel,
    decode_ids,
    encode_documents,
    build_word_table,
)
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    write_documents,
)

SPECIAL_TOKEN_ROWS = [
    (300, "a▁b ▁ c▁"),
    (301, "▁"),
    (302, " lead" + " " * 40 + "x "),
    (303, "<s> </s> <0x41>"),
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from("ab  ▁\n\r;{)..,1é日😀\x00")) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_words_are_segmented_independently(piece_model, texts):
    encoded = piece_model.encoder()(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [piece_model.processor.encode(text) for text in texts]


@given(st.lists(st.lists(st.integers(0, 2**40) | st.integers(0, 300))))
def test_varints_round_trip(lists):
    flat = np.array(sum(lists, []), np.int64)
    offsets = np.cumsum([0, *map(len, lists)])
    decoded_values, decoded_offsets = varints.unpack(varints.pack(flat, offsets))
    assert (decoded_values.tolist(), decoded_offsets.tolist()) == (
        flat.tolist(),
        offsets.tolist(),
    )


@pytest.mark.parametrize("common_bytes", [0, 5000])
def test_both_join_paths_match_sentencepiece_ids(
    spark, as_if_huge, piece_model, common_bytes
):
    rows = (
        make_edge_case_rows()
        + SPECIAL_TOKEN_ROWS
        + [(400, "one hot " + "x" * 300)] * 60
    )
    encoded_df = encode_documents(
        documents(spark, rows), piece_model, begin=False, common_bytes=common_bytes
    )
    expected = [
        (row[0], piece_model.processor.encode(row[1] or "", add_eos=True))
        for row in rows
    ]
    assert to_sorted_tuples(encoded_df.collect()) == to_sorted_tuples(expected)


def test_word_table_has_one_row_per_distinct_word(spark, piece_model):
    words_df = build_word_table(
        documents(spark, [(1, "to be  or"), (2, "to▁be "), (3, None)]), piece_model
    )
    assert sorted(words_df.select("word", "occurrences").collect()) == [
        (" ", 1),
        ("  or", 1),
        (" be", 2),
        (" to", 2),
    ]


def test_decoding_random_ids_matches_sentencepiece(spark, piece_model):
    rng = random.Random(1)
    space_id = piece_model.processor.piece_to_id("▁")
    id_pools = [range(3), range(259), [space_id, 259, 35], range(32000)]
    id_lists = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randrange(7))]
        for _ in range(2000)
    ]
    ids_df = spark.createDataFrame(
        pa.table({"ids": pa.array([*id_lists, None], pa.list_(pa.int32()))})
    )
    for ids, text in ids_df.select(
        "ids", decode_ids(F.col("ids"), piece_model)
    ).collect():
        assert text == (None if ids is None else piece_model.processor.decode(ids))


def test_multibyte_character_split_by_control_id_is_not_reassembled(spark, piece_model):
    char_byte_ids = [
        [piece_model.processor.piece_to_id(f"<0x{byte:02X}>") for byte in char.encode()]
        for char in "é日😀"
    ]
    id_lists = [
        ids[:i] + special_ids + ids[i:]
        for ids in char_byte_ids
        for i in range(len(ids) + 1)
        for special_ids in ([1], [2, 1], [0])
    ]
    ids_df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    decoded = ids_df.select("ids", decode_ids(F.col("ids"), piece_model)).collect()
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        (ids, piece_model.processor.decode(ids)) for ids in id_lists
    )


def test_encode_and_align_jobs_match_sentencepiece_ids(spark, tmp_path, piece_model):
    rows = [(1, "Café 日本  😀"), (2, None)]
    data_dir = write_documents(tmp_path, rows)
    ids = [piece_model.processor.encode(text or "") for _, text in rows]
    assert sorted(jobs.encode_pieces(spark, data_dir).collect()) == [
        (1, [1, *ids[0], 2]),
        (2, [1, 2]),
    ]
    assert [
        row.b_ids for row in sorted(jobs.align_documents(spark, data_dir).collect())
    ] == ids


def test_round_trip_job_digests_match_sentencepiece(spark, tmp_path, piece_model):
    rows = make_edge_case_rows() + SPECIAL_TOKEN_ROWS
    expected = []
    for doc_id, text, *_ in rows:
        ids = piece_model.processor.encode(text or "", add_bos=True, add_eos=True)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            piece_model.processor.decode(ids).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    actual_df = jobs.encode_and_decode_pieces(spark, write_documents(tmp_path, rows))
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_and_null_or_empty_text(spark, piece_model, rows):
    encoded_df = encode_documents(documents(spark, rows), piece_model)
    assert sorted(encoded_df.collect()) == [(doc_id, [1, 2]) for doc_id, _ in rows]


def test_rejects_model_with_piece_spanning_words(piece_model, tmp_path):
    # The model file is a protobuf message, so appending a synthetic entry for field 1 adds a piece.
    piece = "of▁the".encode()
    (tmp_path / "wide.model").write_bytes(
        piece_model.content + bytes([10, len(piece) + 2, 10, len(piece)]) + piece
    )
    with pytest.raises(ValueError, match="across words"):
        PieceModel.load("wide.model", str(tmp_path))
