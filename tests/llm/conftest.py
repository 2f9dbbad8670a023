"""Tokenizer fixtures: vocabularies loaded by gavelwatch and the upstream reference encoders."""

import os
from pathlib import Path

import pytest
import tiktoken
import tokenizers

from gavelwatch.llm import vocabularies
from gavelwatch.llm.sentence_pieces import PieceModel


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel.load()


@pytest.fixture(scope="session")
def byte_vocabulary():
    return vocabularies.load_vocabulary(vocabularies.BYTE_BPE)


@pytest.fixture(scope="session")
def word_vocabulary():
    return vocabularies.load_vocabulary(vocabularies.WORD_BPE)


@pytest.fixture(scope="session")
def byte_ids(byte_vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabularies.BYTE_SPLIT_PATTERN,
        mergeable_ranks=byte_vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def word_ids():
    tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], vocabularies.WORD_BPE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
