"""Test that the number of tasks scales with the number of bids."""

import pytest

from gavelwatch.plans import profiling, profiling_sql
from gavelwatch.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, run_sql, settings


@pytest.mark.parametrize("least_rows", ["8", "1000000"])
def test_bid_velocity_scales_beyond_session_shuffle_partitions(
    spark, odd_dir, least_rows
):
    bid_count = read_table(spark, odd_dir, "bids").filter("auction IS NOT NULL").count()
    max_task_rows = bid_count // 20 + 1
    with settings(
        spark,
        {
            "spark.gavelwatch.maxTaskRows": str(max_task_rows),
            "spark.gavelwatch.minTaskRows": least_rows,
        },
    ):
        actual_df = profiling.auction_bid_velocity(spark, odd_dir)
        assert get_physical_plan(actual_df).count(", 20), REPARTITION_BY_NUM") == 3
        assert_same_rows(
            actual_df, run_sql(odd_dir, profiling_sql.AUCTION_BID_VELOCITY)
        )
