"""Byte-level BPE as Spark expressions: encoding applies ranked merges, decoding concatenates token pieces.

Running the merge loop on every word occurrence is far too expensive, and joining encoded words back to their
documents would shuffle every word. Instead, each block of texts is dictionary-encoded into one row: its distinct
words, and its texts as indices into them. Spark encodes the words and looks up the indices. Words shared by
many blocks are encoded only once, in a first pass. The texts themselves are never shuffled.
"""

import base64
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavelwatch.llm.expressions import large_literal, let
from gavelwatch.llm.frames import materialize_large, sanitize_text
from gavelwatch.llm.vocabularies import BYTE_SPLIT_PATTERN, ByteBpeVocabulary
from gavelwatch.llm.words import (
    Words,
    map_by_pattern,
    each_alone,
    list_array,
    to_python_strings,
    iter_text_blocks,
)
from gavelwatch.operators.skew import task_count
from gavelwatch.sources.scratch import release

# During merging, token ``id`` is represented by the four UTF-8 bytes of code point ``_SYMBOL_BASE_CODE_POINT + id``.
# A token pair is then a slice of the byte array, and ``replace`` applies a merge across the whole word.
_SYMBOL_BASE_CODE_POINT = 0x10000
_SYMBOL_BYTES = 4

# Spark map lookups are linear scans, so the rank map is hash-bucketed into this many small maps.
_RANK_BUCKETS = 2**15

# Shared words are sent to every task. These limits cap the words and their token ids at 85 MB.
MAX_SHARED_WORDS = 500_000
_MAX_SHARED_WORD_BYTES = 32

# Spark holds all of a block's token ids in memory at once, so blocks are smaller than in other modules.
_BLOCK_BYTES = 8 * 2**20

_LONG_WORD_THRESHOLD = 200

_BLOCK_SCHEMA = "words ARRAY<STRUCT<word BINARY, ids ARRAY<INT>>>, texts ARRAY<STRUCT<doc_id BIGINT, codes ARRAY<INT>>>"


def encode_documents(
    docs: DataFrame,
    vocabulary: ByteBpeVocabulary,
    max_shared_words: int = MAX_SHARED_WORDS,
) -> DataFrame:
    """Tokenize each row of ``docs`` into ``(doc_id, ids)``, encoding each split-pattern match independently.

    There are no special tokens. A null or empty text yields no token ids, and long texts are not truncated.
    Null document ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty
    output. ``max_shared_words`` only controls which pass encodes a word; it never changes the result.
    """
    texts_df = docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
    encode_word = make_word_encoder(vocabulary)
    shared = _encode_shared_words(
        texts_df, encode_word(F.col("word")), max_shared_words
    )
    joinable = {pair for piece in vocabulary.pieces for pair in pairwise(piece)}
    encoded_words = F.transform(
        "words", lambda entry: F.coalesce(entry.ids, encode_word(entry.word))
    )

    def encode_texts(ids_by_code: Column) -> Column:
        def lookup_ids(text: Column) -> Column:
            return F.flatten(F.transform(text.codes, lambda code: ids_by_code[code]))

        return F.transform(
            "texts",
            lambda text: F.struct(
                text.doc_id.alias("doc_id"), lookup_ids(text).alias("ids")
            ),
        )

    return texts_df.mapInArrow(
        partial(_build_block_rows, shared, joinable), _BLOCK_SCHEMA
    ).select(F.inline(let(encoded_words, encode_texts)))


def make_word_encoder(vocabulary: ByteBpeVocabulary) -> Callable[[Column], Column]:
    """Build an encoder from a non-empty byte array to token ids. The lowest-ranked pair merges first, left to right."""
    ranks = vocabulary.ranks
    pairs = [
        _ids_to_symbols(*_find_last_merge(piece, ranks)) for piece in vocabulary.pieces
    ]
    buckets: list[dict[str, int]] = [{} for _ in range(_RANK_BUCKETS)]
    for rank, pair in enumerate(pairs):
        if pair:
            buckets[zlib.crc32(pair.encode()) % _RANK_BUCKETS][pair] = rank
    rank_map = large_literal(buckets, "ARRAY<MAP<STRING, INT>>")
    pair_by_rank = large_literal(pairs, "ARRAY<STRING>")
    symbol_by_rank = large_literal(
        [_ids_to_symbols(rank) for rank in range(vocabulary.size)], "ARRAY<STRING>"
    )

    def symbol_offsets(symbols: Column, skip_last_bytes: int = 0) -> Column:
        return F.sequence(
            F.lit(1),
            F.greatest(F.length(symbols) - skip_last_bytes, F.lit(1)),
            F.lit(_SYMBOL_BYTES),
        )

    def rank_at(symbols: Column, start: Column) -> Column:
        pair = F.substring(symbols, start, 2 * _SYMBOL_BYTES)
        return rank_map[F.crc32(pair).bitwiseAND(_RANK_BUCKETS - 1)][
            pair.cast("string")
        ]

    def build_state(symbols: Column) -> Column:
        min_rank = F.array_min(
            F.transform(
                symbol_offsets(symbols, _SYMBOL_BYTES),
                lambda start: rank_at(symbols, start),
            )
        )
        return F.struct(symbols.alias("symbols"), min_rank.alias("rank"))

    def merge_best_pair(state: Column, _: Column) -> Column:
        merged = F.replace(
            state.symbols.cast("string"),
            pair_by_rank[state.rank],
            symbol_by_rank[state.rank],
        )
        return F.when(state.rank.isNull(), state).otherwise(
            let(merged.cast("binary"), build_state)
        )

    def extract_ids(state: Column) -> Column:
        return F.transform(
            symbol_offsets(state.symbols),
            lambda start: F.ascii(
                F.substring(state.symbols, start, _SYMBOL_BYTES).cast("string")
            )
            - _SYMBOL_BASE_CODE_POINT,
        )

    def encode_word(word: Column) -> Column:
        byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        unmerged = F.translate(
            F.decode(word, "ISO-8859-1"),
            bytes(range(256)).decode("latin-1"),
            _ids_to_symbols(*byte_ids),
        )
        # Single-byte tokens have no merge pair, so the first iteration merges nothing and only finds the lowest rank.
        initial_state = F.struct(
            unmerged.cast("binary").alias("symbols"), F.lit(byte_ids[0]).alias("rank")
        )
        return F.aggregate(
            F.array_repeat(F.lit(0), F.length(word)),
            initial_state,
            merge_best_pair,
            extract_ids,
        ).alias("ids")

    return encode_word


def decode_ids(ids: Column, vocabulary: ByteBpeVocabulary) -> Column:
    """Decode an array of token ids to bytes, which may not be valid UTF-8.

    Returns null for a null array. Null and out-of-vocabulary ids are skipped.
    """
    return _concat_pieces(ids, vocabulary.pieces).alias("decoded")


def pack_ids(ids: Column, vocabulary: ByteBpeVocabulary) -> Column:
    """Serialize an array of token ids as little-endian unsigned 32-bit integers, the token file format."""
    return _concat_pieces(
        ids, [token.to_bytes(4, "little") for token in range(vocabulary.size)]
    ).alias("packed")


def _concat_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    # The casts only reinterpret bytes; ``array_join`` is the only way to concatenate an array in linear time.
    piece_lookup = large_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "ARRAY<BINARY>"
    ).cast("ARRAY<STRING>")
    return F.array_join(
        F.transform(ids, lambda token: F.get(piece_lookup, token)), ""
    ).cast("binary")


def _ids_to_symbols(*ids: int) -> str:
    return "".join(chr(_SYMBOL_BASE_CODE_POINT + token) for token in ids)


def _find_last_merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Return the ids of the two pieces that merge into ``piece``, or an empty tuple for a single byte."""
    parts = [bytes([byte]) for byte in piece]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(left + right, len(ranks)), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank > ranks[piece]:
            raise ValueError(
                f"Not a BPE vocabulary: no merges of lower rank lead to {piece!r}"
            )
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return tuple(ranks[part] for part in parts) if len(parts) == 2 else ()


def _encode_shared_words(texts_df: DataFrame, ids_col: Column, limit: int) -> pa.Table:
    """Return ``(word, ids)`` for up to ``limit`` of the words that occur in the most blocks."""
    word_levels_df = materialize_large(
        texts_df.mapInArrow(_extract_distinct_words, "word BINARY")
        .filter(F.length("word") <= _MAX_SHARED_WORD_BYTES)
        .groupBy("word")
        .agg(F.ceil(4 * F.log2(F.count("*"))).alias("level"))
        .filter("level > 0")
    )
    level_counts = sorted(
        word_levels_df.groupBy("level").count().collect(), reverse=True
    )
    top_levels = level_counts[
        : bisect_right(list(accumulate(count for _, count in level_counts)), limit)
    ]
    top_words_df = word_levels_df.filter(
        F.col("level").isin([level for level, _ in top_levels])
    )
    shared = (
        top_words_df.repartition(task_count(texts_df.sparkSession))
        .select("word", ids_col)
        .toArrow()
    )
    release(word_levels_df)
    return shared


def _pretokenize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    find_matches = regex.compile(BYTE_SPLIT_PATTERN).findall

    def split_with_regex(words: pa.Array) -> pa.ListArray:
        return pa.array(
            map(find_matches, to_python_strings(words)), pa.list_(pa.string())
        )

    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        yield block, Words.of(block["text"]).split(
            lambda distinct: map_by_pattern(
                distinct, r" ?\pL+", each_alone, split_with_regex
            )
        )


def _split_long_words(words: Words, joinable: set[tuple[int, int]]) -> Words:
    """Split long words between bytes that are never adjacent in a piece, since each merge scans the whole word."""

    def split_word(word: str) -> list[str]:
        char_pairs = enumerate(pairwise(map(str.encode, word)), start=1)
        split_points = [
            i for i, (left, right) in char_pairs if (left[-1], right[0]) not in joinable
        ]
        return [
            word[start:stop] for start, stop in pairwise([0, *split_points, len(word)])
        ]

    def split_words(long_words: pa.Array) -> pa.ListArray:
        return pa.array(
            map(split_word, to_python_strings(long_words)), pa.list_(pa.string())
        )

    if (
        pc.binary_length(words.distinct).to_numpy().max(initial=0)
        <= _LONG_WORD_THRESHOLD
    ):
        return words
    return words.split(
        lambda distinct: map_by_pattern(
            distinct, f"(?s).{{1,{_LONG_WORD_THRESHOLD}}}", each_alone, split_words
        )
    )


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, words in _pretokenize_blocks(batches):
        yield pa.record_batch({"word": words.distinct.cast(pa.binary())})


def _build_block_rows(
    shared: pa.Table, joinable: set[tuple[int, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_single_row(**fields: pa.Array) -> pa.ListArray:
        entries = pa.record_batch(fields).to_struct_array()
        return list_array([0, len(entries)], entries)

    for block, matches in _pretokenize_blocks(batches):
        words = _split_long_words(matches, joinable)
        distinct = words.distinct.cast(pa.binary())
        # Build the hash table on the block's words, which are the smaller side of the lookup.
        block_indices = pc.index_in(shared["word"], distinct)
        shared_indices = np.full(len(distinct), -1)
        shared_indices[block_indices.drop_null().to_numpy()] = np.flatnonzero(
            block_indices.is_valid()
        )
        ids = (
            shared["ids"]
            .take(pa.array(shared_indices, mask=shared_indices < 0))
            .combine_chunks()
        )
        texts = to_single_row(doc_id=block["doc_id"], codes=words.codes)
        yield pa.record_batch(
            {"words": to_single_row(word=distinct, ids=ids), "texts": texts}
        )
