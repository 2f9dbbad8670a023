"""Test metric calculations against known values."""

import pytest

from gavelwatch.functions.metrics import decision
from gavelwatch.operators import evaluation
from gavelwatch.operators.validation import validate_table
from gavelwatch.sources.frames import create_small_dataframe

SCORES_SCHEMA = "run INT, score DOUBLE, outcome INT"


def test_precision_recall_and_f1_match_confusion_counts(spark):
    cases = {
        (86, 75, 14, 302): (0.534, 0.860, 0.659),
        (19, 2, 81, 375): (0.905, 0.190, 0.314),
        (16, 90, 5, 286): (0.151, 0.762, 0.252),
        (0, 0, 3, 4): (0, 0, 0),
        (0, 0, 0, 4): (0, 0, 0),
    }
    cell_examples = [(0.9, 1), (0.9, 0), (0.4, 1), (0.4, 0)]
    rows = [
        (run, *cell_examples[cell])
        for run, counts in enumerate(cases)
        for cell, n in enumerate(counts)
        for _ in range(n)
    ]
    scores_df = create_small_dataframe(spark, rows, SCORES_SCHEMA).selectExpr(
        "*", "0.4D AS threshold"
    )
    actual = {
        tuple(row[1:5]): tuple(row[5:])
        for row in evaluation.compute_confusion_metrics(scores_df, ["run"]).collect()
    }
    assert actual == {
        counts: pytest.approx(metrics, abs=5e-4) for counts, metrics in cases.items()
    }


def test_cross_entropy_and_focal_loss(spark):
    cases = {
        (0.9, 1): (0.105361, 0.000790),
        (0.1, 0): (0.105361, 0.000790),
        (0.5, 1): (0.693147, 0.129965),
        (0.1, 1): (2.302585, 1.398820),
        (0.0, 1): (100, 75),
        (1.0, 0): (100, 75),
        (1.0, 1): (0, 0),
    }
    scores_df = create_small_dataframe(
        spark, [(0, *case) for case in cases], SCORES_SCHEMA
    )
    rows = evaluation.measure_losses(scores_df, ["score", "outcome"]).collect()
    actual = {
        (row.score, row.outcome): (row.cross_entropy, row.focal_loss) for row in rows
    }
    assert actual == {
        case: pytest.approx(losses, abs=1e-6) for case, losses in cases.items()
    }


def test_decision_is_positive_only_strictly_above_threshold(spark):
    scores_df = create_small_dataframe(
        spark, [(0.4,), (0.4000001,), (float("nan"),), (None,)], "score DOUBLE"
    )
    assert [row.decision for row in scores_df.selectExpr(decision(0.4)).collect()] == [
        0,
        1,
        None,
        None,
    ]


def test_validate_table_handles_arbitrary_schema(spark):
    rows = [
        (1.0, None, "x"),
        (1.0, "x", None),
        (3.0, "", "nan"),
        (10.0, "a", "b"),
        *[(float("nan"), None, None)] * 3,
    ]
    df = create_small_dataframe(
        spark, rows, "`unit.price` DOUBLE, `it's` STRING, note STRING"
    )
    report = {row.column_name: row for row in validate_table(df, "prices").collect()}
    price = report["unit.price"]
    assert (price.row_count, price.duplicate_rows, price.missing_count) == (7, 2, 3)
    assert (price.minimum, price.q1, price.median, price.q3, price.maximum) == (
        1,
        1,
        2,
        4.75,
        10,
    )
    assert (
        report["it's"].missing_count,
        report["note"].missing_count,
        report["note"].median,
    ) == (4, 4, None)
    assert validate_table(df.select("note"), "notes").first().duplicate_rows == 3
