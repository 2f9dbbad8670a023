"""Tests for token alignment against a reference implementation that compares byte ranges of full-text encodings."""

import hashlib
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from gavelwatch.llm import jobs
from gavelwatch.llm.sparse_rows import SparseRows
from gavelwatch.llm.token_alignment import (
    Alignment,
    ByteLevelTokenizer,
    align_documents,
    count_linked_pairs,
    score_links,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    write_documents,
)


@pytest.fixture(scope="module")
def byte_level():
    return ByteLevelTokenizer.load()


@pytest.fixture(scope="module")
def library_ids(byte_level):
    tokenizer = tokenizers.Tokenizer.from_str(byte_level.content)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(f" {text}", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def plain_groups(library_ids, byte_vocabulary, piece_model):
    """Return a reference function that computes a text's alignment groups.

    Each group is a pair of lists of ``(position, id, start, end)``.
    """
    processor = piece_model.processor

    def get_piece_bytes(token_id):
        piece = processor.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        if not text:
            return []
        ids = (library_ids(text), processor.encode(text))
        token_bytes = (
            [byte_vocabulary.pieces[token_id] for token_id in ids[0]],
            list(map(get_piece_bytes, ids[1])),
        )
        if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
            return []
        ends = [list(accumulate(map(len, side))) for side in token_bytes]
        boundaries = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in boundaries]
        for side in (0, 1):
            for position, (token_id, piece, end) in enumerate(
                zip(ids[side], token_bytes[side], ends[side], strict=True)
            ):
                groups[bisect_left(boundaries, end)][side].append(
                    (position, token_id, end - len(piece), end)
                )
        return groups

    return compute_groups


def to_sparse_rows(dense):
    rows, columns = np.nonzero(dense)
    return SparseRows(
        np.searchsorted(rows, np.arange(len(dense) + 1)),
        columns,
        dense[rows, columns],
        dense.shape[1],
    )


@given(st.integers(0, 10**6), st.integers(0, 7), st.integers(0, 7), st.integers(0, 7))
def test_sparse_matmul_matches_dense(seed, height, inner, width):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(-4, 4, (n_rows, inner)).clip(0) for n_rows in (height, width)
    )
    actual = to_sparse_rows(left) @ to_sparse_rows(right).transposed()
    expected = to_sparse_rows(left @ right.T)
    for field in ("starts", "columns", "values", "width"):
        np.testing.assert_array_equal(getattr(actual, field), getattr(expected, field))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from("ast1'.  \n\t\x1c\x85\xa0 ᠎é日")) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_word_level_alignment_matches_full_text_ids(
    byte_level, piece_model, plain_groups, texts
):
    aligned = Alignment.of(pa.array(texts, pa.string()), byte_level, piece_model)
    for side, name in enumerate(("a_ids", "b_ids")):
        expected = [
            [token[1] for group in plain_groups(text) for token in group[side]]
            for text in texts
        ]
        assert aligned.array(name).to_pylist() == expected


def first_places(tokens):
    first_positions = {}
    return [
        first_positions.setdefault(token_id, position)
        for position, token_id, *_ in tokens
    ]


def test_counts_links_in_large_group_without_materializing_them(
    spark, byte_level, piece_model, plain_groups
):
    texts = [unit * 100_000 for unit in ("a", "ha", "er", "an", "=")]
    expected = [sum(len(a) * len(b) for a, b in plain_groups(text)) for text in texts]
    scored = sorted(
        score_links(
            documents(spark, list(enumerate(texts))), byte_level, piece_model
        ).collect()
    )
    assert [row.n_links for row in scored] == expected and max(expected) > 2**32


def test_groups_overlaps_and_links_match_reference(
    spark, byte_level, piece_model, plain_groups
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a marker ▁ in the text",
        "1234567890" * 9,
        generate_text(1, 300, "de"),
        generate_text(2, 200, "ru"),
    ]
    aligned = align_documents(
        documents(spark, list(enumerate(texts))), byte_level, piece_model
    ).collect()
    assert len(aligned) == len(texts)
    for row in aligned:
        groups = plain_groups(texts[row.doc_id])
        pairs = [pair for group in groups for pair in product(*group)]
        overlaps = [(a[0], b[0], min(a[3], b[3]) - max(a[2], b[2])) for a, b in pairs]
        assert [row.a_ids, row.b_ids] == [
            [token[1] for group in groups for token in group[side]] for side in (0, 1)
        ]
        assert list(zip(row.a_group_sizes, row.b_group_sizes)) == [
            (len(a), len(b)) for a, b in groups
        ]
        links = Counter(
            pair for group in groups for pair in product(*map(first_places, group))
        )
        assert list(zip(zip(row.link_a, row.link_b), row.link_count)) == sorted(
            links.items()
        )
        assert list(zip(row.overlap_a, row.overlap_b, row.overlap_bytes)) == [
            link for link in overlaps if link[2] > 0
        ]


def test_align_tokenizers_job_matches_brute_force(
    spark, as_if_huge, tmp_path, plain_groups
):
    rows = [
        *make_edge_case_rows(),
        (300, "un▁spellable"),
        *[(301, generate_text(3, 40))] * 20,
    ]
    doc_groups = [
        [
            [[token[1] for token in side] for side in group]
            for group in plain_groups(row[1])
        ]
        for row in rows
    ]
    doc_links = [
        [pair for group in groups for pair in product(*group)] for groups in doc_groups
    ]
    counts = Counter(pair for links in doc_links for pair in set(links))
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    expected = []
    for row, groups, links in zip(rows, doc_groups, doc_links, strict=True):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        scores = sum(counts[pair] == max_counts[pair[0]] for pair in links), sum(
            counts[pair] for pair in links
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        expected.append((row[0], *sizes, len(groups), len(links), *scores, digest))
    actual_df = jobs.align_tokenizers(spark, write_documents(tmp_path, rows))
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(expected)


def test_counts_documents_per_pair_across_blocks_and_marks_all_ties_as_best(
    spark, byte_level, piece_model, plain_groups
):
    texts = ["the the the", "the 2024", "2024", "the"]
    counts_df = count_linked_pairs(
        documents(spark, list(enumerate(texts))), byte_level, piece_model
    )
    doc_pairs = [
        {(a[1], b[1]) for group in plain_groups(text) for a, b in product(*group)}
        for text in texts
    ]
    expected = Counter(pair for pairs in doc_pairs for pair in pairs)
    assert sorted(counts_df.collect()) == sorted(
        (*pair, count, True) for pair, count in expected.items()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_and_null_or_empty_text(spark, byte_level, piece_model, rows):
    scored_df = score_links(documents(spark, rows), byte_level, piece_model)
    assert sorted(scored_df.collect()) == [
        (doc_id, 0, 0, 0, 0, 0, 0) for doc_id, _ in rows
    ]
