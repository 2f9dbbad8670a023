"""Load public tokenizer files and use them to encode blocks of texts.

Files are read on the driver and their contents are serialized with the tasks, so executors need no local copy.
"""

import base64
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from gavelwatch.llm.words import Words, map_by_pattern, to_python_strings

BYTE_BPE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_BYTE_BPE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"

# Pre-tokenization patterns that the byte-level and word-level vocabularies apply before BPE merges.
BYTE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Preprocessing config of a tokenizer that lowercases, drops whitespace and encodes each word independently.
_WORDWISE_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": WORD_SPLIT_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Latin, Greek and Cyrillic letters. The preprocessing above maps each one the same way at any position in a word.
PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x530))
    if letter.isalpha() and len(letter.lower()) == 1
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

Encoder = Callable[[pa.Array], pa.ListArray]


class Vocabulary(Protocol):
    """A fixed tokenizer that can be serialized and sent to executors."""

    @property
    def size(self) -> int:
        """The vocabulary size: the maximum token ID plus one."""

    def encoder(self) -> Encoder:
        """Build a function that encodes non-null texts as token IDs. Call this once per task."""


@dataclass(frozen=True)
class ByteBpeVocabulary:
    """A byte-level BPE vocabulary. A token's index in ``pieces`` is both its merge rank and its ID."""

    pieces: tuple[bytes, ...]

    @property
    def size(self) -> int:
        return len(self.pieces)

    @property
    def ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces)}

    def encoder(self) -> Encoder:
        encoding = tiktoken.Encoding(
            "bytes",
            pat_str=BYTE_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        def encode(texts: pa.Array) -> pa.ListArray:
            words = Words.of(texts)
            return words.expand(
                pa.array(
                    map(encoding.encode_ordinary, to_python_strings(words.distinct)),
                    TOKEN_IDS_TYPE,
                )
            )

        return encode


@dataclass(frozen=True)
class HuggingFaceTokenizer:
    """A ``tokenizers`` tokenizer stored as JSON. Output matches that library with ``add_special_tokens=False``."""

    content: str

    @property
    def size(self) -> int:
        return tokenizers.Tokenizer.from_str(self.content).get_vocab_size()

    def encoder(self) -> Encoder:
        tokenizer = tokenizers.Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_full_texts(texts: pa.Array) -> pa.ListArray:
            encodings = (
                tokenizer.encode(text, add_special_tokens=False)
                for text in to_python_strings(texts)
            )
            return pa.array((encoding.ids for encoding in encodings), TOKEN_IDS_TYPE)

        config = json.loads(self.content)
        is_wordwise = all(
            config[name] == expected
            for name, expected in _WORDWISE_TOKENIZER_CONFIG.items()
        )
        return (
            _make_wordwise_encoder(tokenizer, encode_full_texts)
            if is_wordwise
            else encode_full_texts
        )


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def load_vocabulary(
    name: str, folder: str | None = None
) -> ByteBpeVocabulary | HuggingFaceTokenizer:
    """Load a ``.tiktoken`` rank file or a ``.json`` tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    path = tokenizer_path(name, folder)
    if path.suffix == ".json":
        return HuggingFaceTokenizer(path.read_text(encoding="utf-8"))
    pieces = {
        int(rank): base64.b64decode(piece)
        for piece, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return ByteBpeVocabulary(tuple(pieces[rank] for rank in range(len(pieces))))


def _make_wordwise_encoder(
    tokenizer: tokenizers.Tokenizer, base_encoder: Encoder
) -> Encoder:
    """Build an equivalent of ``base_encoder`` that encodes each distinct word once, passing plain words directly to the model."""
    translation_table = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )[0][0]
        for letter in PLAIN_LETTERS
    }
    added_patterns = [
        rf"\Q{token.content}\E"
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    tokenize = tokenizer.model.tokenize

    def encode_plain_words(words: pa.Array) -> pa.ListArray:
        lowercased = pc.ascii_lower(
            pc.ascii_ltrim_whitespace(words)
        ).dictionary_encode()
        normalized = (
            word if word.isascii() else word.translate(translation_table)
            for word in to_python_strings(lowercased.dictionary)
        )
        return pa.array(
            ([token.id for token in tokenize(word)] for word in normalized),
            TOKEN_IDS_TYPE,
        ).take(lowercased.indices)

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        return words.expand(
            map_by_pattern(
                words.distinct,
                rf"\s*[{PLAIN_LETTERS}]+",
                encode_plain_words,
                base_encoder,
            )
        )

    # A special token spans several words, so texts that contain one are encoded without splitting.
    return lambda texts: (
        map_by_pattern(
            texts,
            f"(?is).*({'|'.join(added_patterns)}).*",
            base_encoder,
            encode_by_word,
        )
        if added_patterns
        else encode_by_word(texts)
    )
