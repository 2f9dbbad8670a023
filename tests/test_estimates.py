"""Test that approximate aggregates stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from gavelwatch.plans import estimates
from tests.support import run_sql


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def bids(data_dir):
    query = """
        SELECT *, epoch_ms(time)::DATE AS day,
            CASE outcome WHEN 1 THEN 'bot' WHEN 0 THEN 'human' ELSE 'unlabelled' END AS class_name
        FROM bids LEFT JOIN (SELECT DISTINCT bidder_id, outcome FROM bidder_labels) USING (bidder_id) ORDER BY time"""
    return run_sql(data_dir, query).to_pandas()


def assert_is_quantile(estimate, values, p):
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1


def test_numeric_summary(spark, data_dir):
    rows = estimates.approx_numeric_summary(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == ["bid_id", "outcome", "time"]
    for row in rows:
        values = (
            run_sql(data_dir, f"SELECT {row.column_name} FROM {row.table_name}")[0]
            .drop_null()
            .to_numpy()
        )
        assert (row.value_count, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_is_quantile(estimate, values, p)


def test_gap_quantiles(spark, data_dir, bids):
    gaps = bids.groupby("bidder_id").time.diff()
    rows = estimates.approx_gap_quantiles(spark, data_dir).collect()
    assert len(rows) == 21
    for row in rows:
        values = gaps[bids.class_name == row.class_name].dropna()
        assert row.gap_count == len(values)
        assert_is_quantile(row.gap, values, row.percent / 100)


def test_cardinality(spark, data_dir, bids):
    rows = estimates.approx_cardinality(spark, data_dir).collect()
    assert len(rows) == 7 * bids.day.nunique()
    for row in rows:
        for estimate, day_mask in (
            (row.day_distinct, bids.day == row.day),
            (row.running_distinct, bids.day <= row.day),
        ):
            exact = bids[row.column_name][day_mask].nunique()
            assert abs(estimate - exact) <= max(0.05 * exact, 2) and (
                estimate == 0
            ) == (exact == 0)


def test_bidder_diversity(spark, data_dir, bids):
    result_pdf = (
        estimates.approx_bidder_diversity(spark, data_dir)
        .toPandas()
        .set_index("bidder_id")
        .sort_index()
    )
    assert result_pdf.total_bids.equals(bids.groupby("bidder_id").size())
    for column in ("device", "auction", "ip", "url"):
        exact = bids.groupby("bidder_id")[column].nunique()
        estimate = result_pdf[f"{column}s"]
        assert ((estimate - exact).abs() <= np.maximum(0.05 * exact, 1)).all()
        assert (estimate == 0).equals(exact == 0)


def test_heavy_hitters(spark, data_dir, bids):
    result_pdf = (
        estimates.approx_heavy_hitters(spark, data_dir)
        .toPandas()
        .set_index(["column_name", "value"])
    )
    exact = pd.concat(
        {
            column: bids[column].value_counts()
            for column in ("bidder_id", "auction", "device", "ip", "url")
        }
    )
    assert set(exact[exact >= 0.005 * len(bids)].index) <= set(result_pdf.index)
    assert set(result_pdf.index) <= set(exact[exact >= 0.004 * len(bids)].index)
    assert (
        result_pdf.estimated_rows - exact[result_pdf.index]
    ).abs().max() <= 0.001 * len(bids)
