"""Align the tokens of two tokenizers, for cross-tokenizer distillation or label transfer.

Both tokenizations cover the same bytes. Given their token-byte incidence matrices A and B, ``A @ B.T`` holds the
number of bytes shared by each pair of tokens: the *overlaps*. Token boundaries common to both tokenizations split a
text into *groups* of overlapping tokens. Given the token-group incidence matrices G and H, ``G @ H.T`` holds the
*links*, all token pairs within a group. Repeated ids within a group are collapsed into one row, weighted by their
count: two tokenizations of a long periodic text may never share a boundary, and this counts its links without
enumerating them.

Both tokenizers end a token wherever spaces follow a word, so the matrices are block-diagonal by word. Each task
therefore multiplies them only for the distinct words in a block of texts, then maps the results back to the texts.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gavelwatch.llm import varints
from gavelwatch.llm.frames import materialize_large, sanitize_text
from gavelwatch.llm.sparse_rows import SparseRows
from gavelwatch.llm.vocabularies import (
    PLAIN_LETTERS,
    TOKEN_IDS_TYPE,
    Encoder,
    tokenizer_path,
)
from gavelwatch.llm.words import (
    Words,
    map_by_pattern,
    byte_view,
    gather_lists,
    concat_segments,
    list_array,
    list_offsets,
    may_follow_space,
    iter_numbered_blocks,
    lengths_to_offsets,
    segment_sums,
    to_python_strings,
    iter_text_blocks,
)
from gavelwatch.operators.skew import lookup_join, task_count
from gavelwatch.sources.scratch import scratch_scope

BYTE_LEVEL_BPE = "byte_bpe_50k.json"

# Array columns of an alignment; see ``align_documents``. Columns of token positions map to the id column they index.
ARRAY_COLUMNS = {
    "a_ids": None,
    "b_ids": None,
    "a_group_sizes": None,
    "b_group_sizes": None,
    "overlap_a": "a_ids",
    "overlap_b": "b_ids",
    "overlap_bytes": None,
    "link_a": "a_ids",
    "link_b": "b_ids",
    "link_count": None,
}

# Size columns reported by ``score_links``, each mapped to the array column whose length it holds.
SIZE_COLUMNS = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_group_sizes"}

# Bytes of text per block. Words are aligned and id pairs are counted one block at a time.
_BLOCK_BYTES = 6 * 2**20

# Matrices are built for this many bytes of words at a time, so that they fit in the CPU cache.
_MATRIX_BYTES = 2**18

# Byte-level vocabularies map printable bytes to the same code point, and all other bytes to U+0100 onwards.
_ESCAPED_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_ESCAPE_CODE_POINTS = {byte: 256 + index for index, byte in enumerate(_ESCAPED_BYTES)}

_PAIR_COUNT_FIELDS = (
    "slot_steps BINARY",
    "times BINARY",
    "pairs ARRAY<STRUCT<slot: BIGINT, a_id: INT, b_id: INT, documents: BIGINT>>",
)


class ByteTokenizer(Protocol):
    """A tokenizer whose tokens decode to a space followed by the text.

    Tokenization must restart wherever spaces follow a word, so that words can be encoded independently.
    """

    def encoder(self) -> Encoder:
        """Return a function that encodes non-null texts as token ids."""

    @property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by id."""


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level tokenizer from the ``tokenizers`` library. Prepends a space and encodes special tokens as plain text."""

    content: str

    @classmethod
    def load(
        cls, name: str = BYTE_LEVEL_BPE, folder: str | None = None
    ) -> "ByteLevelTokenizer":
        return cls(tokenizer_path(name, folder).read_text(encoding="utf-8"))

    def encoder(self) -> Encoder:
        tokenizer = self._tokenizer
        tokenize = self._tokenizer.model.tokenize

        def encode_plain_words(words: pa.Array) -> pa.ListArray:
            escaped_words = (
                word.encode().decode("latin-1").translate(_ESCAPE_CODE_POINTS)
                for word in to_python_strings(words)
            )
            return pa.array(
                (
                    [token.id for token in tokenize(escaped)]
                    for escaped in escaped_words
                ),
                TOKEN_IDS_TYPE,
                size=len(words),
            )

        def encode_other_words(words: pa.Array) -> pa.ListArray:
            encodings = (
                tokenizer.encode(word, add_special_tokens=False)
                for word in to_python_strings(words)
            )
            return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)

        def encode(texts: pa.Array) -> pa.ListArray:
            words = Words.of(_prepend_space(texts))
            return words.expand(
                map_by_pattern(
                    words.distinct,
                    f" [{PLAIN_LETTERS}]+",
                    encode_plain_words,
                    encode_other_words,
                )
            )

        return encode

    @cached_property
    def token_bytes(self) -> pa.Array:
        code_point_to_byte = {
            code_point: byte for byte, code_point in _ESCAPE_CODE_POINTS.items()
        }
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return pa.array(
            [token.translate(code_point_to_byte).encode("latin-1") for token in tokens],
            pa.binary(),
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def __getstate__(self) -> dict:
        """Pickle only ``content``. Each task rebuilds the cached properties lazily."""
        return {"content": self.content}


@dataclass(frozen=True)
class Alignment:
    """A dictionary-encoded alignment of texts within a task.

    ``words`` holds the ``ARRAY_COLUMNS`` of each distinct word, and ``codes`` holds each text's indices into ``words``.
    """

    words: pa.RecordBatch
    codes: pa.ListArray

    @classmethod
    def of(cls, texts: pa.Array, a: ByteTokenizer, b: ByteTokenizer) -> "Alignment":
        """Align non-null texts. A text gets an empty alignment if either tokenizer fails to round-trip any of its words."""
        data, offsets = byte_view(_prepend_space(texts))
        space_positions = np.flatnonzero(data == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_positions] = ~may_follow_space(data, space_positions)
        is_boundary[offsets[1:] - 1] = False
        words = Words.cut(data, offsets, is_boundary)

        unprefixed = pc.binary_replace_slice(words.distinct, 0, 1, "")
        token_bytes = (a.token_bytes, b.token_bytes)
        encoded = pa.record_batch(
            {
                "text": unprefixed,
                "a": a.encoder()(unprefixed),
                "b": b.encoder()(unprefixed),
            }
        )
        aligned = pa.concat_batches(
            _align_tokens(
                *_filter_lossless_tokens(
                    chunk["text"], (chunk["a"], chunk["b"]), token_bytes
                )
            )
            for chunk in iter_text_blocks([encoded], _MATRIX_BYTES)
        )
        is_lossless = (
            words.totals(aligned["a_ids"].value_lengths().to_numpy() == 0) == 0
        )
        return cls(
            aligned,
            pc.if_else(is_lossless, words.codes, pa.scalar([], words.codes.type)),
        )

    def sizes(self, name: str) -> np.ndarray:
        """Return the length of the array column ``name`` for each text."""
        return segment_sums(self._lengths(name), list_offsets(self.codes))

    def array(self, name: str) -> pa.ListArray:
        """Return the array column ``name`` for each text."""
        gathered = gather_lists(self.words[name], self.codes)
        if ARRAY_COLUMNS[name] is None:
            return gathered
        token_offsets = lengths_to_offsets(self._lengths(ARRAY_COLUMNS[name]))
        text_offsets = list_offsets(self.codes)
        word_starts = token_offsets[:-1] - np.repeat(
            token_offsets[text_offsets[:-1]], np.diff(text_offsets)
        )
        positions = gathered.flatten().to_numpy() + np.repeat(
            word_starts, self._lengths(name)
        )
        return _to_int_list_array(list_offsets(gathered), positions)

    def written_groups(self) -> pa.Array:
        """Format each text's groups as decimal ids, such as ``a1,a2|b1;a3|b2,b3``; empty if it has no tokens."""
        id_lists = [self.words[name] for name in ("a_ids", "b_ids")]
        sizes = np.column_stack(
            [self.words[name].flatten() for name in ("a_group_sizes", "b_group_sizes")]
        ).ravel()
        is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        ends = np.cumsum(sizes) - 1
        # Each token is followed by a delimiter: a comma, unless the token ends one side of a group.
        ids = np.empty(len(is_b), np.int32)
        delimiter_codes = np.zeros(len(is_b), np.int8)
        ids[~is_b], ids[is_b] = (side.flatten() for side in id_lists)
        delimiter_codes[ends[0::2]], delimiter_codes[ends[1::2]] = 1, 2
        tokens = pc.binary_join_element_wise(
            pa.array(ids).cast(pa.string()),
            pa.array(list(",|;")).take(delimiter_codes),
            "",
        )
        words = concat_segments(tokens, sum(map(list_offsets, id_lists)))
        return pc.ascii_rtrim(
            concat_segments(words.take(self.codes.flatten()), list_offsets(self.codes)),
            ";",
        )

    def linked_pairs(self) -> tuple[np.ndarray, pa.ListArray]:
        """Return the distinct id pairs, one per row, and each text's links as indices into those pairs."""
        word_indices = np.repeat(
            np.arange(len(self.words)), self.words["link_a"].value_lengths()
        )

        def get_linked_ids(name: str) -> np.ndarray:
            ids = self.words[ARRAY_COLUMNS[name]]
            return ids.flatten().to_numpy()[
                list_offsets(ids)[word_indices] + self.words[name].flatten().to_numpy()
            ]

        pairs = np.column_stack([get_linked_ids("link_a"), get_linked_ids("link_b")])
        encoded = pa.array(pairs.view(np.int64).ravel()).dictionary_encode()
        pairs_per_word = list_array(list_offsets(self.words["link_a"]), encoded.indices)
        return encoded.dictionary.to_numpy().view(np.int32).reshape(
            -1, 2
        ), gather_lists(pairs_per_word, self.codes)

    def _lengths(self, name: str) -> np.ndarray:
        return (
            self.words[name].value_lengths().to_numpy()[self.codes.flatten().to_numpy()]
        )


def align_documents(docs: DataFrame, a: ByteTokenizer, b: ByteTokenizer) -> DataFrame:
    """Return ``doc_id`` and the token alignment of ``text`` for every row, without a shuffle.

    * ``a_ids``, ``b_ids``: the token ids.
    * ``a_group_sizes``, ``b_group_sizes``: the number of tokens in each group, in order.
    * ``overlap_a``, ``overlap_b``, ``overlap_bytes``: zero-based positions of overlapping tokens, and the number
      of bytes they share.
    * ``link_a``, ``link_b``, ``link_count``: positions of tokens in the same group. If an id repeats within a group,
      only its first position is listed, and the count (otherwise 1) is the number of links the entry represents.

    All arrays are empty if the text is null, empty, or does not round-trip through both tokenizers, for example
    because it contains U+2581. Texts are never truncated. Duplicate rows and null ``doc_id`` values are preserved,
    other columns are ignored, and empty input gives empty output.
    """
    columns = (
        f"{name} ARRAY<{'BIGINT' if name == 'link_count' else 'INT'}>"
        for name in ARRAY_COLUMNS
    )
    return _map_aligned_blocks(
        docs, a, b, lambda aligned: list(map(aligned.array, ARRAY_COLUMNS)), columns
    ).drop("block")


def count_linked_pairs(
    docs: DataFrame, a: ByteTokenizer, b: ByteTokenizer
) -> DataFrame:
    """Count the documents that link each id pair at least once, as ``(a_id, b_id, documents, is_best)``.

    ``is_best`` flags the pairs with the highest count for each ``a_id``, including ties. Use this table to map one
    vocabulary to the other. Duplicate rows are counted separately.
    """
    return _aggregate_pair_counts(
        _map_aligned_blocks(docs, a, b, _count_block_pairs, _PAIR_COUNT_FIELDS)
    )


def score_links(
    docs: DataFrame,
    a: ByteTokenizer,
    b: ByteTokenizer,
    derived: Mapping[str, Callable[[Alignment], pa.Array]] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``SIZE_COLUMNS``, and scores for how common its links are across the corpus.

    ``n_links`` is the number of links, ``n_best`` the number whose pair is ``is_best`` in ``count_linked_pairs``, and
    ``count_sum`` the sum of the document counts of all links. All three are 0 for a row without tokens. ``derived``
    adds columns, keyed by ``name TYPE``, that are computed from the alignments in the same pass. Pairs are counted
    and looked up once per block rather than per link, and intermediate rows store only their distinct pairs
    instead of the full alignment.
    """
    derived = derived or {}

    def compute_metrics(aligned: Alignment) -> list[pa.Array]:
        derived_arrays = (derive(aligned) for derive in derived.values())
        return [
            *map(aligned.sizes, SIZE_COLUMNS.values()),
            *derived_arrays,
            *_count_block_pairs(aligned),
        ]

    def score_block(rows: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("slot")
        (slot_deltas, offsets), (link_counts, _) = (
            varints.unpack(rows[name].combine_chunks())
            for name in ("slot_steps", "times")
        )
        prefix_sums = lengths_to_offsets(slot_deltas)
        slots = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
        weights = {
            "n_best": counts["is_best"].to_numpy()[slots],
            "count_sum": counts["documents"].to_numpy()[slots],
        }
        for name, weight in {"n_links": 1, **weights}.items():
            rows = rows.append_column(
                name, [segment_sums(link_counts * weight, offsets)]
            )
        return rows.drop_columns(["block", "slot_steps", "times"])

    columns = [
        *(f"{name} BIGINT" for name in SIZE_COLUMNS),
        *derived,
        *_PAIR_COUNT_FIELDS,
    ]
    with scratch_scope() as track:
        blocks = track(
            materialize_large(_map_aligned_blocks(docs, a, b, compute_metrics, columns))
        )
        block_pairs = blocks.selectExpr("block", "inline(pairs)").drop("documents")
        pair_counts = track(
            materialize_large(
                lookup_join(
                    block_pairs,
                    _aggregate_pair_counts(blocks),
                    ["a_id", "b_id"],
                    "inner",
                ).drop("a_id", "b_id")
            )
        )
    n_partitions = task_count(docs.sparkSession)
    rows, counts = (
        df.repartition(n_partitions, "block").groupBy("block")
        for df in (blocks.drop("pairs"), pair_counts)
    )
    passthrough_ddl = blocks.drop(
        "block", "slot_steps", "times", "pairs"
    ).schema.toDDL()
    return rows.cogroup(counts).applyInArrow(
        score_block,
        f"{passthrough_ddl}, n_links BIGINT, n_best BIGINT, count_sum BIGINT",
    )


def _map_aligned_blocks(
    docs: DataFrame,
    a: ByteTokenizer,
    b: ByteTokenizer,
    compute_columns: Callable[[Alignment], list[pa.Array]],
    columns: Iterable[str],
) -> DataFrame:
    """Align each block and return every row's ``block``, ``doc_id`` and the ``columns`` from ``compute_columns``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        ", ".join(["block BIGINT", f"doc_id {id_type}", *columns])
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_numbered_blocks(batches, _BLOCK_BYTES):
            arrays = compute_columns(Alignment.of(block["text"], a, b))
            yield pa.record_batch(
                [pa.repeat(block_id, len(block)), block["doc_id"], *arrays],
                schema.names,
            )

    return docs.select("doc_id", sanitize_text()).mapInArrow(align_partition, schema)


@dataclass(frozen=True)
class _TokenBatch:
    """The flattened token ids of a batch of texts, with their byte lengths and per-text offsets."""

    ids: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def by_group(self, groups: np.ndarray, n_groups: int) -> SparseRows:
        """Build the token-group incidence matrix, collapsing repeated ids in a group into their first occurrence."""
        _, first_indices, counts = np.unique(
            groups << 32 | self.ids, return_index=True, return_counts=True
        )
        weights = np.zeros(len(groups), np.int64)
        weights[first_indices] = counts
        return SparseRows.assigning(groups, weights, n_groups)

    def places(self, token_indices: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Convert batch-level token indices, segmented by text with ``offsets``, to positions within each text."""
        return _to_int_list_array(
            offsets, token_indices - np.repeat(self.offsets[:-1], np.diff(offsets))
        )


def _filter_lossless_tokens(
    texts: pa.Array, ids: tuple[pa.Array, ...], token_bytes: tuple[pa.Array, ...]
) -> Iterator[_TokenBatch]:
    """Yield each tokenizer's tokens, dropping those of texts that are empty or fail to round-trip through either."""
    expected = _prepend_space(texts).cast(pa.binary())
    decoded = [
        vocab.take(id_lists.flatten())
        for id_lists, vocab in zip(ids, token_bytes, strict=True)
    ]
    is_valid = pc.binary_length(texts).to_numpy() > 0
    for id_lists, pieces in zip(ids, decoded, strict=True):
        is_valid &= pc.equal(
            concat_segments(pieces, list_offsets(id_lists)), expected
        ).to_numpy(zero_copy_only=False)
    for id_lists, pieces in zip(ids, decoded, strict=True):
        counts = id_lists.value_lengths().to_numpy()
        token_mask = np.repeat(is_valid, counts)
        lengths = pc.binary_length(pieces).to_numpy()
        yield _TokenBatch(
            id_lists.flatten().to_numpy()[token_mask],
            lengths[token_mask],
            lengths_to_offsets(counts * is_valid),
        )


def _align_tokens(a: _TokenBatch, b: _TokenBatch) -> pa.RecordBatch:
    """Compute the ``ARRAY_COLUMNS``. A group starts at each ``a`` token that shares no ``b`` token with the previous one."""
    overlaps = (
        SparseRows.covering(a.lengths) @ SparseRows.covering(b.lengths).transposed()
    )
    first_b = overlaps.columns[overlaps.starts[:-1]]
    last_b = overlaps.columns[overlaps.starts[1:] - 1]
    groups_before = lengths_to_offsets(first_b > np.append(-1, last_b)[:-1])
    a_groups = groups_before[1:] - 1
    b_groups = np.empty(len(b.ids), np.int64)
    overlap_rows = overlaps.rows()
    b_groups[overlaps.columns] = a_groups[overlap_rows]

    n_groups = int(groups_before[-1])
    links = a.by_group(a_groups, n_groups) @ b.by_group(b_groups, n_groups).transposed()
    group_offsets, overlap_offsets, link_offsets = (
        starts[a.offsets] for starts in (groups_before, overlaps.starts, links.starts)
    )
    arrays = [
        *(_to_int_list_array(side.offsets, side.ids) for side in (a, b)),
        *(
            _to_int_list_array(group_offsets, np.bincount(groups))
            for groups in (a_groups, b_groups)
        ),
        a.places(overlap_rows, overlap_offsets),
        b.places(overlaps.columns, overlap_offsets),
        _to_int_list_array(overlap_offsets, overlaps.values),
        a.places(links.rows(), link_offsets),
        b.places(links.columns, link_offsets),
        list_array(link_offsets, links.values),
    ]
    return pa.record_batch(arrays, list(ARRAY_COLUMNS))


def _count_block_pairs(aligned: Alignment) -> list[pa.Array]:
    """Return each text's distinct id pairs (``slot_steps``) and the number of links for each pair (``times``).

    The first row also holds the block's ``pairs`` dictionary, which assigns each pair a slot. Texts reference
    pairs by slot, sorted ascending and delta-encoded.
    """
    pairs, pair_indices = aligned.linked_pairs()
    keys = pair_indices.value_parent_indices().to_numpy() << 32 | pair_indices.flatten()
    (unique_keys, key_counts), link_counts = (
        np.unique(keys, return_counts=True),
        aligned.array("link_count").flatten().to_numpy(),
    )
    np.add.at(
        key_counts,
        np.searchsorted(unique_keys, keys[link_counts > 1]),
        link_counts[link_counts > 1] - 1,
    )
    offsets = np.searchsorted(unique_keys, np.arange(len(pair_indices) + 1) << 32)
    slots = unique_keys & 0xFFFFFFFF
    doc_counts = np.bincount(slots)
    used_slots = np.flatnonzero(doc_counts)
    block_pairs = pa.StructArray.from_arrays(
        [used_slots, *pairs[used_slots].T, doc_counts[used_slots]],
        ["slot", "a_id", "b_id", "documents"],
    )
    return [
        varints.pack(np.minimum(np.diff(unique_keys, prepend=0), slots), offsets),
        varints.pack(key_counts, offsets),
        list_array(
            np.append(0, np.full(len(pair_indices), len(block_pairs))), block_pairs
        ),
    ]


def _aggregate_pair_counts(blocks: DataFrame) -> DataFrame:
    """Sum the pair counts across blocks and flag the most frequent pairs for each ``a_id``.

    The maximum counts are safe to broadcast because there is at most one per vocabulary entry.
    """
    pairs = blocks.selectExpr("inline(pairs)")
    counts = materialize_large(
        pairs.groupBy("a_id", "b_id").agg(F.sum("documents").alias("documents"))
    )
    max_counts = F.broadcast(
        counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    )
    return counts.join(max_counts, "a_id").selectExpr(
        "a_id", "b_id", "documents", "documents = highest AS is_best"
    )


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(texts, 0, 0, " ")


def _to_int_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return list_array(offsets, values.astype(np.int32))
