"""Test fingerprints against a plain integer-sum reference and check their algebraic properties."""

import hashlib
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavelwatch.llm import fingerprints
from gavelwatch.llm.fingerprints import (
    compare_versions,
    fingerprint,
    estimate_similarity,
    update_fingerprint,
)
from gavelwatch.sources.frames import create_small_dataframe
from tests.llm.corpus import documents, to_sorted_tuples, make_edge_case_rows


def brute_force_fingerprint(text):
    lanes = [0] * 192
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.shake_128(paragraph.encode()).digest(272)
        signs = [
            1 if bit == "1" else -1 for bit in f"{int.from_bytes(digest[256:]):0128b}"
        ]
        lanes = [
            (a + b) % 2**32
            for a, b in zip(
                lanes, [*struct.unpack("<64I", digest[:256]), *signs], strict=True
            )
        ]
    return struct.pack("<192I", *lanes)


def evaluate_expression(spark, pairs, expression):
    return [
        row[0]
        for row in create_small_dataframe(spark, pairs, "a STRING, b STRING")
        .select(expression)
        .collect()
    ]


def test_fingerprints_are_sums_of_paragraph_vectors(spark):
    actual = fingerprints.fingerprint_documents(
        documents(spark, make_edge_case_rows())
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (row[0], brute_force_fingerprint(row[1])) for row in make_edge_case_rows()
    )
    assert fingerprints.fingerprint_documents(documents(spark, [])).collect() == []


def test_fingerprint_ignores_paragraph_order_but_not_content_or_duplicates(spark):
    pairs = [
        ("x\ny\nx", "y\n\nx\nx\n"),
        (None, "\n"),
        ("x\ny", "x\ny\nx"),
        ("x y", "y x"),
        ("x\n" * 2**16, ""),
    ]
    assert evaluate_expression(spark, pairs, fingerprint("a") == fingerprint("b")) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_incremental_update_matches_full_recompute(spark):
    update_expr = update_fingerprint(fingerprint("a"), F.lit("old"), "b")
    actual = evaluate_expression(
        spark,
        [("one\nold\ntwo", "new\nnew"), ("old", None), (None, "old")],
        update_expr,
    )
    assert actual == [
        brute_force_fingerprint("one\nnew\ntwo\nnew"),
        brute_force_fingerprint(""),
        brute_force_fingerprint(""),
    ]


def test_similarity_estimates_paragraph_dice_coefficient(spark):
    def make_text(start):
        return "\n".join(f"line {i}" for i in range(start, start + 20))

    for shift, dice in ((0, 1), (5, 0.75), (10, 0.5), (20, 0)):
        pairs = [(make_text(100 * i), make_text(100 * i + shift)) for i in range(50)]
        estimates = evaluate_expression(
            spark, pairs, estimate_similarity(fingerprint("a"), fingerprint("b"))
        )
        assert (
            np.mean(estimates) == pytest.approx(dice, abs=0.05 if shift else 0)
            and 0 <= min(estimates) <= max(estimates) <= 1
        )


def test_compare_versions_matches_individual_fingerprints(spark):
    pairs = [("x\ny\nz", "x\nw\nz\nz"), (None, None), ("", "x"), ("x", None)]
    similarities = evaluate_expression(
        spark, pairs, estimate_similarity(fingerprint("a"), fingerprint("b"))
    )
    expected = [
        [(brute_force_fingerprint(a), 1), (brute_force_fingerprint(b), dice)]
        for (a, b), dice in zip(pairs, similarities, strict=True)
    ]
    assert evaluate_expression(
        spark, pairs, compare_versions("a", "b")
    ) == expected and similarities[1:] == [1, 0, 0]
