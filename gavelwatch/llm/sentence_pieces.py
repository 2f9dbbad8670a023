"""SentencePiece encoding using a lookup table of distinct words, and decoding.

A model marks every space, and the start of a text, with U+2581. If no piece has a marker after another character, a
text splits into *marked words* (a run of markers plus the characters up to the next marker) that can be tokenized
independently. Each distinct word in the corpus is therefore tokenized once, and its ids are joined back by position.
A newline or punctuation mark also starts a word if no piece joins it to the preceding character, which halves the table.

The join is split by word frequency. The most common words are broadcast, up to a fixed byte budget, which also
removes the hot keys from the shuffle. Only occurrences of the remaining words go through a shuffle join. The raw
texts are never shuffled: they are dictionary-encoded to under two bytes per word until the ids are joined back.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gavelwatch.llm import varints
from gavelwatch.llm.frames import materialize_large, sanitize_text
from gavelwatch.llm.vocabularies import TOKEN_IDS_TYPE, Encoder, tokenizer_path
from gavelwatch.llm.words import (
    Words,
    byte_view,
    gather_lists,
    concat_segments,
    list_array,
    list_offsets,
    iter_numbered_blocks,
    lengths_to_offsets,
    to_python_strings,
    iter_text_blocks,
)
from gavelwatch.operators.skew import salted_join, task_count
from gavelwatch.sources.scratch import scratch_scope

PIECE_BPE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Size limits for the broadcast table (words plus ids) and for any single word in it.
COMMON_WORDS_BUDGET_BYTES = 24 * 2**20
_MAX_COMMON_WORD_BYTES = 256

# Bytes of text per block. A task holds the distinct words of one block at a time.
_BLOCK_BYTES = 4 * 2**20

# Approximate words per section. Ids are assembled one section at a time, and a longer text is never split.
_SECTION_WORDS = 50_000

# Batch sizes for tokenizing words and decoding ids.
_WORDS_PER_CALL = 2_000
_DECODE_BATCH_IDS = 2**18

_BREAKS, _SHIELD = b"\n!,.:;?", "\n"

# Any normalisation beyond marking spaces would change this text.
_PROBE_TEXT = " A  ﬁ\té "

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model that can be sent to executors."""

    content: bytes

    @classmethod
    def load(cls, name: str = PIECE_BPE, folder: str | None = None) -> "PieceModel":
        """Load a model, raising ValueError if it cannot tokenize words independently."""
        model = cls(tokenizer_path(name, folder).read_bytes())
        if model.processor.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(
            " ", SPACE_MARKER
        ):
            raise ValueError(
                f"{name} changes a text in other ways than by marking its start and its spaces"
            )
        if any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER)
            for piece in to_python_strings(model.pieces)
        ):
            raise ValueError(f"{name} has pieces that reach across words")
        return model

    def __getstate__(self) -> dict:
        """Pickle only the model bytes. Tasks rebuild the cached properties lazily."""
        return {"content": self.content}

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def pieces(self) -> pa.Array:
        return pa.array(
            self.processor.id_to_piece(list(range(self.processor.get_piece_size())))
        )

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The decoded bytes of each token id, with markers replaced by spaces. BOS and EOS decode to empty bytes."""
        processor = self.processor

        def token_to_bytes(token_id: int, piece: str) -> bytes:
            if processor.is_byte(token_id):
                return bytes.fromhex(piece[3:-1])
            if processor.is_control(token_id) or processor.is_unknown(token_id):
                return processor.decode([token_id]).encode()
            return piece.replace(SPACE_MARKER, " ").encode()

        return pa.array(
            [
                token_to_bytes(token_id, piece)
                for token_id, piece in enumerate(to_python_strings(self.pieces))
            ],
            pa.binary(),
        )

    @cached_property
    def is_continuation(self) -> np.ndarray:
        """A mask of the token ids that are UTF-8 continuation bytes."""
        return np.array(
            [b"\x80" <= token < b"\xc0" for token in self.token_bytes.to_pylist()]
        )

    @cached_property
    def _is_break(self) -> np.ndarray:
        """A byte-pair lookup table, true where the second byte is in _BREAKS and no piece contains the pair."""
        is_joined = np.zeros((256, 256), bool)
        data, offsets = byte_view(self.pieces)
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        is_joined[data[inner_positions - 1], data[inner_positions]] = True
        is_joined[ord(" ")] |= is_joined[SPACE_MARKER.encode()[-1]]
        supports_sentinel = (
            self.processor.is_byte(self.processor.encode(_SHIELD)[-1])
            and ord(_SHIELD) not in data
        )
        return ~is_joined & np.isin(np.arange(256), list(_BREAKS)) & supports_sentinel

    def words(self, texts: pa.Array) -> Words:
        """Split non-null texts into marked words, with each marker written as a space. An empty text has no words."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARKER, " "), 0, 0, " "
        )
        data, offsets = byte_view(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_space = data == ord(" ")
        is_boundary = is_space & ~np.roll(is_space, 1)
        candidates = np.flatnonzero((data <= max(_BREAKS)) & ~is_space)
        is_boundary[candidates] = self._is_break[data[candidates - 1], data[candidates]]
        return Words.cut(data, offsets, np.append(is_boundary, True))

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        SentencePiece prepends a marker to any non-empty text, which replaces the word's own leading marker. A word
        without one is prefixed with a sentinel (_SHIELD) that never merges, and both extra tokens are then dropped.
        """
        processor = self.processor
        chunks = [pa.array([], TOKEN_IDS_TYPE)]
        marker_ids = [processor.piece_to_id(SPACE_MARKER)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = to_python_strings(words.slice(start, _WORDS_PER_CALL))
            encoded = processor.encode(
                [word[1:] if word[0] == " " else _SHIELD + word for word in batch],
                num_threads=1,
            )
            token_ids = [
                (ids or marker_ids) if word[0] == " " else ids[2:]
                for word, ids in zip(batch, encoded, strict=True)
            ]
            chunks.append(pa.array(token_ids, TOKEN_IDS_TYPE))
        return pa.concat_arrays(chunks)

    def encoder(self) -> Encoder:
        """Return a task-local encoder that tokenizes each distinct word in a block once and adds no BOS or EOS ids."""

        def encode(texts: pa.Array) -> pa.ListArray:
            words = self.words(texts)
            return words.expand(self.segment(words.distinct))

        return encode


@dataclass(frozen=True)
class _CommonWords:
    """The broadcast part of a word table. It is sent compressed, and each Python worker decompresses it once, in place."""

    shared: Broadcast

    @classmethod
    def broadcast(cls, words: DataFrame) -> "_CommonWords":
        by_frequency = words.toArrow().sort_by(
            [("occurrences", "descending"), ("word", "ascending")]
        )
        return cls(
            words.sparkSession.sparkContext.broadcast(
                {"deflated": _compress_table(by_frequency.drop("occurrences"))}
            )
        )

    @property
    def columns(self) -> dict[str, pa.Array]:
        if "deflated" in self.shared.value:
            self.shared.value.update(
                _decompress_table(self.shared.value.pop("deflated"))
            )
        return self.shared.value

    def ranks(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's 1-based rank, or 0 if it is not common. The hash table is built on the smaller, input side."""
        indices = pc.index_in(self.columns["word"], distinct_words)
        ranks = np.zeros(len(distinct_words), np.int32)
        ranks[indices.drop_null()] = np.flatnonzero(indices.is_valid()) + 1
        return ranks


def build_word_table(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``(word, occurrences, ids)`` for each distinct marked word, pre-aggregating per block before the shuffle."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words = model.words(block["text"])
            yield pa.record_batch(
                {
                    "word": words.distinct,
                    "seen": np.bincount(words.codes.flatten().to_numpy()),
                }
            )

    @F.arrow_udf("ARRAY<INT>")
    def segment(words: pa.Array) -> pa.Array:
        return model.segment(words)

    partial_counts = docs.select(sanitize_text()).mapInArrow(
        count_words, "word STRING, seen BIGINT"
    )
    return (
        partial_counts.groupBy("word")
        .agg(F.sum("seen").alias("occurrences"))
        .withColumn("ids", segment("word"))
    )


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    *,
    begin: bool = True,
    end: bool = True,
    common_bytes: int = COMMON_WORDS_BUDGET_BYTES,
) -> DataFrame:
    """Return ``(doc_id, ids)`` for every row, exactly matching the sentencepiece library's encoding of the full ``text``.

    A null or empty text gets only the BOS and EOS ids. Texts and words are never truncated. Duplicate rows and null
    ``doc_id`` values are preserved, other columns are ignored, and empty input produces empty output.
    ``common_bytes`` only controls which words are broadcast or shuffled; equally frequent words take the same path.
    """

    @F.arrow_udf("BINARY")
    def pack_ids(ids: pa.Array) -> pa.Array:
        return varints.pack(ids.flatten().to_numpy(), list_offsets(ids))

    def assemble_section(section: pa.Table, rare_words: pa.Table) -> pa.Table:
        return _expand_word_codes(
            _decompress_table(section["texts"][0].as_py()),
            common_words.columns["ids"],
            rare_words,
            bos_eos_ids,
        )

    spark = docs.sparkSession
    bos_eos_ids = [[model.processor.bos_id()] * begin, [model.processor.eos_id()] * end]
    with scratch_scope() as retain:
        word_table = materialize_large(build_word_table(docs, model))
        is_common = _is_common_word(word_table, common_bytes)
        common_words = _CommonWords.broadcast(word_table.filter(is_common))
        sections = retain(
            materialize_large(_dictionary_encode_words(docs, model, common_words))
        )
        rare_occurrences = sections.selectExpr(
            "section", "posexplode(rare) AS (slot, word)"
        )
        rare_lookup = word_table.filter(~is_common).select(
            "word", pack_ids("ids").alias("ids")
        )
        rare_ids = retain(
            materialize_large(
                salted_join(rare_occurrences, rare_lookup, ["word"], "inner").drop(
                    "word"
                )
            )
        )
    n_tasks = task_count(spark)
    grouped_texts, grouped_rare_ids = (
        df.repartition(n_tasks, "section").groupBy("section")
        for df in (sections.drop("rare"), rare_ids)
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids ARRAY<INT>"
    return grouped_texts.cogroup(grouped_rare_ids).applyInArrow(
        assemble_section, schema
    )


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text, matching the sentencepiece library. Null input returns null.

    The leading marker and the BOS and EOS ids are dropped. Each invalid UTF-8 byte becomes U+FFFD, as does each
    byte of a character interrupted by BOS or EOS. An out-of-vocabulary id raises an error.
    """

    @F.arrow_udf("STRING")
    def decode(id_lists: pa.Array) -> pa.Array:
        batch_slices = _slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_IDS
        )
        return pa.concat_arrays(
            [decode_batch(id_lists[batch_slice]) for batch_slice in batch_slices]
        )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        token_bytes = model.token_bytes
        has_marker = pc.starts_with(model.pieces, SPACE_MARKER).to_numpy(
            zero_copy_only=False
        )
        flat_ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        is_nonempty = (pc.binary_length(token_bytes).to_numpy() > 0)[flat_ids]
        # 0xFF is never valid in UTF-8, so substituting it stops an interrupted character from being rejoined.
        is_interrupted = model.is_continuation[flat_ids] & ~np.roll(is_nonempty, 1)
        content = concat_segments(
            token_bytes.take(
                np.where(
                    is_interrupted, model.processor.piece_to_id("<0xFF>"), flat_ids
                )
            ),
            offsets,
        )
        nonempty_indices = np.flatnonzero(is_nonempty)
        starts_with_marker = np.append(has_marker[flat_ids[nonempty_indices]], False)[
            np.searchsorted(nonempty_indices, offsets[:-1])
        ]
        content = pc.if_else(
            starts_with_marker, pc.binary_replace_slice(content, 0, 1, b""), content
        )
        return pc.if_else(id_lists.is_valid(), _decode_utf8(content), None)

    return decode(ids)


def _is_common_word(word_table: DataFrame, budget_bytes: int) -> Column:
    """Return a predicate selecting the most frequent short words whose total size fits in ``budget_bytes``."""
    is_short = F.octet_length("word") <= _MAX_COMMON_WORD_BYTES
    tier = F.floor(8 * F.log2("occurrences"))
    total_bytes = F.sum(F.octet_length("word") + 4 * F.size("ids") + 8)
    for level, tier_bytes in sorted(
        word_table.filter(is_short).groupBy(tier).agg(total_bytes).collect(),
        reverse=True,
    ):
        budget_bytes -= tier_bytes
        if budget_bytes < 0:
            return is_short & (tier > level)
    return is_short


def _dictionary_encode_words(
    docs: DataFrame, model: PieceModel, common_words: _CommonWords
) -> DataFrame:
    """Return one row per ``section``, with its encoded ``texts`` and their ``rare`` words in order of occurrence.

    Each text is stored as its id and one code per word: a common word's 1-based rank, or 0 for the next rare word.
    """

    def encode_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_numbered_blocks(batches, _BLOCK_BYTES):
            words = model.words(block["text"])
            ranks = common_words.ranks(words.distinct)
            for row_slice in _slice_by_size(
                words.codes.value_lengths().to_numpy(), _SECTION_WORDS
            ):
                texts = words.codes[row_slice]
                word_indices = texts.flatten().to_numpy()
                codes = varints.pack(ranks[word_indices], list_offsets(texts))
                compressed = _compress_table(
                    pa.table({"doc_id": block["doc_id"][row_slice], "codes": codes})
                )
                rare_words = words.distinct.take(word_indices[ranks[word_indices] == 0])
                yield pa.record_batch(
                    {
                        "section": [block_id + row_slice.start],
                        "texts": [compressed],
                        "rare": list_array([0, len(rare_words)], rare_words),
                    }
                )

    return docs.select("doc_id", sanitize_text()).mapInArrow(
        encode_sections, "section BIGINT, texts BINARY, rare ARRAY<STRING>"
    )


def _expand_word_codes(
    texts: dict[str, pa.Array],
    common_ids: pa.Array,
    rare_words: pa.Table,
    bos_eos_ids: list[list[int]],
) -> pa.Table:
    """Replace each word code in a section with its token ids, and wrap each text in the two lists of ``bos_eos_ids``."""
    codes, offsets = varints.unpack(texts["codes"])
    rare_ids, rare_offsets = varints.unpack(
        rare_words.sort_by("slot")["ids"].combine_chunks()
    )
    is_rare = codes == 0
    lookup_parts = [
        pa.array(bos_eos_ids, TOKEN_IDS_TYPE),
        list_array(rare_offsets, rare_ids),
        common_ids.take(codes[~is_rare] - 1),
    ]
    indices = 1 + np.where(
        is_rare, np.cumsum(is_rare), len(rare_words) + np.cumsum(~is_rare)
    )
    with_bos_eos = np.insert(
        indices,
        np.column_stack([offsets[:-1], offsets[1:]]).ravel(),
        np.tile([0, 1], len(offsets) - 1),
    )
    index_lists = list_array(offsets + 2 * np.arange(len(offsets)), with_bos_eos)
    ids = gather_lists(
        pa.concat_arrays([part.cast(TOKEN_IDS_TYPE) for part in lookup_parts]),
        index_lists,
    )
    return pa.table({"doc_id": texts["doc_id"], "ids": ids})


def _slice_by_size(lengths: np.ndarray, target_size: int) -> list[slice]:
    """Return slices of consecutive rows whose lengths sum to roughly ``target_size``."""
    starts = np.unique(
        lengths_to_offsets(lengths)[:-1] // target_size, return_index=True
    )[1]
    return [slice(*span) for span in pairwise([*starts, len(lengths)])]


def _compress_table(table: pa.Table) -> bytes:
    """Serialize a table as Arrow IPC with zstd, whose entropy coding shrinks codes that lightweight shuffle compression cannot."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _decompress_table(content: bytes) -> dict[str, pa.Array]:
    table = pa.ipc.open_stream(content).read_all()
    return {name: table[name].combine_chunks() for name in table.column_names}


def _decode_utf8(content: pa.Array) -> pa.Array:
    try:
        return content.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [
                _INVALID_BYTE_PATTERN.sub("�", row.decode(errors="surrogateescape"))
                for row in to_python_strings(content)
            ]
        )
