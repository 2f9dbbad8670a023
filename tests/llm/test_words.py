"""Tests that splitting texts into distinct words is lossless and does not change tokenization."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from gavelwatch.llm import vocabularies
from gavelwatch.llm.words import Words, each_alone, iter_text_blocks
from tests.llm.corpus import EDGE_CASE_TEXTS

NON_NULL_EDGE_CASE_TEXTS = [text or "" for text in EDGE_CASE_TEXTS]
TEXTS_STRATEGY = st.lists(
    st.text(
        st.sampled_from(sorted(set("".join(NON_NULL_EDGE_CASE_TEXTS))) + [" "] * 20)
        | st.characters(codec="utf-8")
    )
)


@pytest.fixture(scope="module")
def encoders(byte_vocabulary, word_vocabulary, byte_ids, word_ids):
    return [
        (byte_vocabulary.encoder(), byte_ids),
        (word_vocabulary.encoder(), word_ids),
    ]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(texts=TEXTS_STRATEGY)
@example(texts=NON_NULL_EDGE_CASE_TEXTS)
def test_word_splitting_round_trips_and_matches_full_text_encoding(encoders, texts):
    column = pa.array(["sliced away"] * 11 + texts)[11:]
    words = Words.of(column)
    assert [
        "".join(parts) for parts in words.expand(each_alone(words.distinct)).to_pylist()
    ] == texts
    for encode, reference_encode in encoders:
        assert encode(column).to_pylist() == [reference_encode(text) for text in texts]


def test_other_tokenizer_files_fall_back_to_full_text_encoding(byte_ids):
    encode = vocabularies.load_vocabulary("byte_bpe_50k.json").encoder()
    assert encode(pa.array(NON_NULL_EDGE_CASE_TEXTS[:9])).to_pylist() == [
        byte_ids(text) for text in NON_NULL_EDGE_CASE_TEXTS[:9]
    ]


def test_blocks_preserve_all_rows_without_splitting_texts():
    texts = ["x" * size for size in (0, 5000, 10, 400, 400, 400, 0, 0)]
    batches = [
        pa.record_batch({"text": texts}),
        pa.record_batch({"text": pa.array([], pa.string())}),
    ]
    blocks = [block["text"].to_pylist() for block in iter_text_blocks(batches, 1000)]
    assert sum(blocks, []) == texts and len(blocks) > 2 and all(blocks)
