"""Test that skew handling distributes hot keys across tasks without changing results."""

import pytest

from gavelwatch.operators import skew
from gavelwatch.operators.bloom import bloom_prefilter
from gavelwatch.operators.components import connected_components
from gavelwatch.operators.features import keep_earliest
from gavelwatch.operators.labels import filter_labelled
from gavelwatch.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    add_lag_columns,
)
from gavelwatch.operators.quantiles import compute_exact_quantiles
from gavelwatch.operators.sequences import get_earliest_bids
from gavelwatch.operators.skew import lookup_join, repeat_rows
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, settings

ROWS = 12_000
WINDOW = "OVER (PARTITION BY key ORDER BY time, id)"

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def many_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which two thirds of the rows share the same key and time."""
    return spark.range(0, ROWS, numPartitions=24).selectExpr(
        "if(id % 3 > 0, 'hot', string(id % 500)) AS key",
        "if(id % 3 > 0, 5L, id * 7919 % 100) AS time",
        "id",
        "if(id % 5 = 0, NULL, id % 11) AS value",
    )


def largest_task_share(df):
    partition_sizes = (
        df.selectExpr("spark_partition_id() AS task", "*")
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(partition_sizes.to_pylist()) / sum(partition_sizes.to_pylist())


@pytest.mark.usefixtures("many_tasks")
def test_lag_columns_match_window_with_hot_key_split_across_partitions(skewed):
    actual_df = add_lag_columns(
        skewed, ["key"], ["time", "id"], ["value"], numbered=True
    ).drop("slice")
    expected_df = skewed.selectExpr(
        "*",
        f"bigint(row_number() {WINDOW}) AS pos",
        f"lag(value) {WINDOW} AS previous_value",
    )
    assert_same_rows(actual_df, expected_df)
    assert largest_task_share(expected_df) > 0.66 > 0.3 > largest_task_share(actual_df)


@pytest.mark.usefixtures("many_tasks")
def test_duplicate_rows_are_distributed_across_partitions(skewed):
    duplicates_df = skewed.selectExpr(
        "key", "time", "if(key = 'hot' AND id BETWEEN 10 AND 11900, 10L, id) AS id"
    )
    actual_df = add_lag_columns(
        duplicates_df, ["key"], ["time", "id"], ["id"], numbered=True
    ).drop("slice")
    expected_df = duplicates_df.selectExpr(
        "*", f"bigint(row_number() {WINDOW}) AS pos", f"lag(id) {WINDOW} AS previous_id"
    )
    assert_same_rows(actual_df, expected_df)
    assert largest_task_share(actual_df) < 0.3


def test_lags_and_row_numbers_are_correct_across_thousands_of_slices(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "task_count", lambda _: skew.MAX_SHARES)
    df = spark.range(600_000).selectExpr("'hot' AS key", "id")
    lagged_df = add_lag_columns(df, ["key"], ["id"], ["id"], numbered=True)
    checks = (
        "max(slice) > 32768",
        "bool_and(pos = id + 1)",
        "bool_and(nvl(previous_id, -1) = id - 1)",
    )
    assert all(lagged_df.selectExpr(*checks).collect()[0])


def test_running_totals_and_row_numbers(skewed):
    df = skewed.fillna(0)
    assert_same_rows(
        add_running_totals(df, ["key"], ["time", "id"], ["value"]),
        df.selectExpr(
            "*",
            f"sum(value) {WINDOW} AS value_so_far",
            "sum(value) OVER (PARTITION BY key) AS value_total",
        ),
    )
    assert_same_rows(
        add_row_numbers(df, ["key"], ["time", "id"], "place"),
        df.selectExpr("*", f"bigint(row_number() {WINDOW}) AS place"),
    )


def test_exact_quantiles_match_builtin_percentile(skewed):
    quantiles = {"least": 0.0, "third": 1 / 3, "median": 0.5, "greatest": 1.0}
    expected_df = skewed.selectExpr(
        "key",
        *(
            f"percentile(id, {p!r}D) OVER (PARTITION BY key) AS {name}"
            for name, p in quantiles.items()
        ),
    )
    assert_same_rows(
        compute_exact_quantiles(skewed, ["key"], "id", quantiles),
        expected_df.distinct(),
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_salted_lookup_join_matches_unsalted_join(skewed, how, hot_key):
    fact_df = skewed.selectExpr(f"if(key = 'hot', {hot_key}, key) AS key", "value")
    dim_df = (
        skewed.select("key")
        .distinct()
        .where("key NOT LIKE '1%'")
        .selectExpr("key", "length(key) AS size")
    )
    joined_df = lookup_join(fact_df, dim_df, ["key"], how)
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", how))
    if how == "left":
        assert largest_task_share(joined_df) < 0.35


def test_lookup_join_broadcasts_only_below_size_threshold(spark):
    fact_df = spark.range(5)
    dim_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    for threshold, is_broadcast in (("200000", True), ("50000", False)):
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "1",
                "spark.gavelwatch.broadcastBytes": threshold,
            },
        ):
            assert (
                "BroadcastHashJoin"
                in get_physical_plan(lookup_join(fact_df, dim_df, ["id"]))
            ) == is_broadcast


def test_repeat_rows_numbers_every_copy(spark):
    df = spark.sql(
        "VALUES ('a', 1L), ('b', 16L), ('c', 17L), ('d', 1000L) AS t(key, n)"
    )
    expected_df = df.selectExpr("*", "explode(sequence(1L, n)) AS copy_no")
    assert_same_rows(repeat_rows(df, "n", ["key"]), expected_df)


@pytest.mark.parametrize("max_len", [3, 1200])
def test_keep_earliest_matches_row_number_filter(skewed, max_len):
    bids_df = skewed.selectExpr("key AS bidder_id", "id AS bid_id", "time")
    earliest_df = keep_earliest(bids_df, max_len)
    ranked_df = bids_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY bidder_id ORDER BY time, bid_id) AS pos"
    )
    assert_same_rows(earliest_df, ranked_df.where(f"pos <= {max_len}"))


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    chain_edges = spark.range(400).selectExpr(
        "concat('c', hash(id)) AS a", "concat('c', hash(id + 1)) AS b"
    )
    star_edges = spark.range(600).selectExpr("concat('s', id) AS a", "'s hub' AS b")
    other_edges = spark.sql("VALUES ('p1', 'p2'), ('p2', 'p1'), ('lone', 'lone')")
    with settings(spark, {"spark.gavelwatch.minTaskRows": "100"}):
        components = connected_components(
            chain_edges.union(star_edges).union(other_edges)
        ).toPandas()
    component_summaries = components.groupby("component").node.agg(
        lambda nodes: (len(nodes), *{node[0] for node in nodes})
    )
    assert sorted(component_summaries) == [(2, "p"), (401, "c"), (601, "s")]


@pytest.mark.parametrize("one_in", [2, 20])
def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, one_in):
    df = spark.range(60_000).selectExpr("id", "int(id % 20000) AS key")
    filtered_df = bloom_prefilter(
        df, spark.range(0, 20_000, one_in).toDF("key"), ["key"]
    )
    match_count, filtered_count = filtered_df.selectExpr(
        f"count_if(key % {one_in} = 0)", "count(*)"
    ).first()
    assert (
        match_count == 60_000 // one_in and filtered_count - match_count < 0.02 * 60_000
    )
    assert filtered_df.columns == df.columns and "Python" not in get_physical_plan(
        filtered_df
    )


@pytest.mark.parametrize("most_bytes", [0, 1000])
def test_undersized_bloom_filter_has_no_false_negatives(spark, most_bytes):
    keys_df = spark.range(0, 9000, 3)
    with settings(spark, {"spark.gavelwatch.bloomBytes": most_bytes}):
        assert_same_rows(
            lookup_join(spark.range(9000), keys_df, ["id"], "left_semi"), keys_df
        )


def test_bids_are_filtered_before_shuffle(spark, small_dir):
    def get_max_shuffle_records(plan):
        metric = plan.metrics().get("shuffleRecordsWritten")
        child_counts = (
            get_max_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )
        return max([metric.get().value() if metric.isDefined() else 0, *child_counts])

    bids_df = read_table(spark, small_dir, "bids")
    labels_df = materialize(
        bids_df.groupBy("bidder_id")
        .count()
        .where("count < 20")
        .selectExpr("bidder_id", "1D AS outcome")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for filtered_df in (
            filter_labelled(bids_df, labels_df),
            get_earliest_bids(bids_df, labels_df),
        ):
            row_count = len(filtered_df.collect())
            assert (
                row_count
                <= get_max_shuffle_records(
                    filtered_df._jdf.queryExecution().executedPlan()
                )
                < 1.3 * row_count
                < bids_df.count() / 4
            )
