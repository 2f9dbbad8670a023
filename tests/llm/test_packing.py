"""Tests that sequence packing places each token exactly once, respects capacity limits and packs efficiently."""

import math
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from gavelwatch.llm import jobs, packing
from gavelwatch.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
)
from gavelwatch.sources.frames import create_small_dataframe
from tests.llm.corpus import documents, to_sorted_tuples, make_edge_case_rows


def lengths_by_sequence(packed_rows):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return list(sequences.values())


def test_pieces_match_reference_ids_and_split_only_at_token_limit(spark, word_ids):
    rows = [
        *make_edge_case_rows(),
        *((n_words, "a " * n_words) for n_words in (4094, 4095, 4096, 8191)),
    ]
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*word_ids(text), 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    packed = jobs.packing_layout(documents(spark, rows)).collect()
    assert to_sorted_tuples(row[:5] for row in packed) == to_sorted_tuples(expected)
    assert max(map(sum, lengths_by_sequence(packed))) == 4096


def test_sample_sequence_count_is_near_optimal(spark, small_dir):
    sequences = lengths_by_sequence(jobs.pack_documents(spark, small_dir).collect())
    assert len(sequences) <= math.ceil(sum(map(sum, sequences)) / 4096) + 1


@pytest.mark.parametrize("misfit", [packing.residual_norm, packing.dot_product])
@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(100),
        SequenceCapacity(100, documents=3),
        SequenceCapacity(100, attention=2500),
    ],
)
def test_respects_capacity_limits_regardless_of_partitioning(spark, capacity, misfit):
    lengths = np.random.default_rng(0).integers(1, 51, 900)
    rows = [(doc_id, 0, length, -1) for doc_id, length in enumerate(lengths)]
    pieces = create_small_dataframe(
        spark, rows, "doc_id BIGINT, piece INT, length BIGINT, offset BIGINT"
    )
    packed, repacked = (
        pack_pieces(pieces.repartition(n), capacity, misfit, shard_pieces=300).collect()
        for n in (1, 4)
    )
    assert sorted(packed) == sorted(repacked) and len(packed) == 900

    loads = np.array(
        [
            (sum(sequence), len(sequence), np.square(sequence).sum())
            for sequence in lengths_by_sequence(packed)
        ]
    )
    assert (loads <= capacity.limits).all()
    assert len(loads) <= 1.25 * (loads.sum(axis=0) / capacity.limits).max()


def test_packing_matches_brute_force_best_fit(spark):
    limits = np.array([100, 4, 3000])
    lengths = np.random.default_rng(1).integers(1, 51, 200)
    demands = np.column_stack([lengths, np.ones(200), lengths**2])
    usage = demands.sum(axis=0) / limits
    weights, loads, expected = (usage / usage.max()) ** 16, [], []
    for doc_id in sorted(range(200), key=lambda doc_id: -lengths[doc_id]):
        residuals = [(limits - load - demands[doc_id]) / limits for load in loads]
        candidates = [
            (round(weights @ residual**2, 12), i)
            for i, residual in enumerate(residuals)
            if residual.min() >= 0
        ]
        _, sequence_id = min(candidates, default=(0, len(loads)))
        loads += [np.zeros(3)] * (sequence_id == len(loads))
        expected.append(
            (doc_id, 0, lengths[doc_id], sequence_id, loads[sequence_id][0])
        )
        loads[sequence_id] += demands[doc_id]
    pieces = create_small_dataframe(
        spark, [row[:3] for row in expected], "doc_id BIGINT, piece INT, length BIGINT"
    )
    assert sorted(
        pack_pieces(pieces.repartition(3), SequenceCapacity(*limits)).collect()
    ) == sorted(expected)


def test_duplicate_ids_pack_identically_regardless_of_partitioning(spark):
    pieces = spark.range(300).selectExpr(
        "greatest(id, 200) AS doc_id", "0 AS piece", "10L AS length", "id % 150 tag"
    )
    results = [
        pack_pieces(
            pieces.repartition(n), SequenceCapacity(100), shard_pieces=20
        ).collect()
        for n in (1, 4)
    ]
    assert sorted(results[0]) == sorted(results[1])


def test_skewed_duplicate_rows_are_distributed_across_shards(spark):
    pieces = spark.range(900).selectExpr(
        "greatest(id, 300) AS doc_id", "0 AS piece", "10L AS length"
    )
    packed = pack_pieces(pieces, SequenceCapacity(100), shard_pieces=50).collect()
    assert (
        len(packed) == 900
        and max(Counter(row.sequence_id >> 32 for row in packed).values()) <= 100
    )


def test_best_fit_picks_tightest_sequence_and_breaks_ties_by_lowest_id():
    sequences, offsets = best_fit_decreasing(
        np.array([7, 7, 4, 4, 2, 1]), SequenceCapacity(10), packing.residual_norm
    )
    assert (sequences.tolist(), offsets.tolist()) == (
        [0, 1, 2, 2, 2, 0],
        [0, 0, 0, 4, 8, 7],
    )


def test_assembled_sequences_preserve_document_tokens_and_offsets(
    spark, word_vocabulary, word_ids
):
    texts = {1: "one two three", 2: "four", 3: None, 4: "five six"}
    capacity = SequenceCapacity(tokens=5)
    pieces = split_into_pieces(
        documents(spark, list(texts.items())), word_vocabulary, 1, capacity
    )
    sequences = assemble_sequences(pack_pieces(pieces, capacity)).collect()
    assert sorted(row.doc_ids for row in sequences) == [[1, 3], [4, 2]]
    for row in sequences:
        doc_tokens = [[*word_ids(texts[doc_id]), 1] for doc_id in row.doc_ids]
        assert (row.ids, row.offsets) == (
            sum(doc_tokens, []),
            [0, *accumulate(map(len, doc_tokens[:-1]))],
        )


def test_rejects_oversized_piece_and_non_positive_capacity():
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        best_fit_decreasing(np.array([11]), SequenceCapacity(10), packing.residual_norm)
    with pytest.raises(ValueError, match="positive"):
        SequenceCapacity(documents=0)


def test_empty_input(spark):
    assert jobs.packing_layout(documents(spark, [])).collect() == []
