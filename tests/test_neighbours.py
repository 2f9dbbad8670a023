"""Tests for nearest-neighbour search against a brute-force reference, and for the SMOTE oversampling that uses it."""

import numpy as np
import pyarrow as pa
import pytest

from gavelwatch.config import FEATURES
from gavelwatch.functions import distances
from gavelwatch.functions.arrow import StepBatch, to_list_array
from gavelwatch.operators import neighbours
from gavelwatch.operators.pivot_index import build_index
from gavelwatch.operators.scaling import Scaler
from gavelwatch.operators.smote import synthesize_bots
from gavelwatch.plans import preparation
from gavelwatch.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    load_scaled_tensor,
    settings,
    column_to_tensor,
)

SCALE = (4e11, 1e6, 300, 20, 500, 5, 0.2, 0.2)
SCALER = Scaler(FEATURES, (0.0,) * 8, SCALE)


def brute_force_knn(ids, points, k=5):
    rows = []
    for query_id, point in zip(ids, points, strict=True):
        distances = np.sqrt(np.square(points - point).sum(axis=(1, 2)))
        nearest = sorted(
            (d, other_id)
            for d, other_id in zip(distances, ids, strict=True)
            if other_id != query_id
        )[:k]
        rows += [
            (query_id, np.int32(rank), other_id, d)
            for rank, (d, other_id) in enumerate(nearest, start=1)
        ]
    return pa.table(
        list(zip(*rows, strict=True)), ["bidder_id", "rank", "neighbour_id", "distance"]
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Return a DataFrame of 150 variable-length sequences (50 duplicates), their IDs, and a padded, scaled array."""
    rng = np.random.default_rng(0)
    upper_bounds = [10**9, 10**6, 900, 60, 2000, 15, 2, 2]
    lengths = rng.lognormal(2, 1, 100).clip(1, 60).astype(int)
    steps = [
        rng.integers(0, upper_bounds, (length, 8)) + np.eye(8)[0] * 1.7e12
        for length in lengths
    ]
    steps += [steps[0]] * 50
    ids = [f"u{i}" for i in rng.permutation(len(steps))]
    table = pa.table(
        {"bidder_id": ids, "steps": [sequence.tolist() for sequence in steps]}
    )
    df = materialize(
        spark.createDataFrame(table).selectExpr("*", "size(steps) AS length")
    )
    return (
        df,
        ids,
        np.stack(
            [np.pad(sequence, ((0, 60 - len(sequence)), (0, 0))) for sequence in steps]
        )
        / SCALE,
    )


def generate_bot_sequences(num_bots):
    """Generate bot sequences of 20 to 40 steps, each clustered around its own device, country and auction."""
    rng = np.random.default_rng(num_bots)
    lengths = rng.integers(20, 41, num_bots)
    centroids = np.repeat(
        rng.uniform(0, [0, 0, 12, 12, 12, 0, 0, 0], (num_bots, 8)) + np.eye(8)[0] * 4,
        lengths,
        axis=0,
    )
    return StepBatch(
        (centroids + rng.normal(0, 0.1, centroids.shape)) * SCALE,
        np.cumsum([0, *lengths]),
    )


def batch_to_dataframe(spark, batch):
    steps = pa.ListArray.from_arrays(
        batch.offsets.astype(np.int32), to_list_array(batch.steps)
    )
    table = pa.table(
        {"bidder_id": [f"u{i}" for i in range(len(batch))], "steps": steps}
    )
    return materialize(spark.createDataFrame(table))


@pytest.mark.parametrize(("block_rows", "cell_rows"), [(150, 32), (20, 2), (4, 32)])
def test_exact_search_matches_brute_force(crowd, block_rows, cell_rows):
    df, ids, points = crowd
    neighbours_df = neighbours.find_nearest_neighbours(
        df, SCALE, block_rows=block_rows, cell_rows=cell_rows
    )
    assert_same_rows(neighbours_df, brute_force_knn(ids, points))
    assert "Cartesian" not in get_physical_plan(
        neighbours_df
    ) and "NestedLoop" not in get_physical_plan(neighbours_df)


def test_exact_search_matches_brute_force_when_most_cells_are_pruned(spark):
    batch = generate_bot_sequences(600)
    neighbours_df = neighbours.find_nearest_neighbours(
        batch_to_dataframe(spark, batch), SCALE, block_rows=100, cell_rows=4
    )
    assert_same_rows(
        neighbours_df,
        brute_force_knn([f"u{i}" for i in range(600)], batch.dense(40) / SCALE),
    )


def test_search_tasks_receive_steps_as_packed_binary(spark, monkeypatch):
    original_closest = distances.closest

    def checked_closest(queries, candidates, weights, k):
        if any(
            len(table) and table["steps"].type != pa.binary()
            for table in (queries, candidates)
        ):
            raise TypeError("The steps are not packed")
        return original_closest(queries, candidates, weights, k)

    monkeypatch.setattr(distances, "closest", checked_closest)
    batch = generate_bot_sequences(60)
    neighbours_df = neighbours.find_nearest_neighbours(
        batch_to_dataframe(spark, batch), SCALE, block_rows=20, cell_rows=4
    )
    assert_same_rows(
        neighbours_df,
        brute_force_knn([f"u{i}" for i in range(60)], batch.dense(40) / SCALE),
    )


def test_candidate_fraction_halves_with_ten_times_as_many_bots(spark):
    def compute_candidate_fraction(num_bots):
        batch = generate_bot_sequences(num_bots)
        index, _ = build_index(
            batch_to_dataframe(spark, batch), 1 / np.array(SCALE), num_bots
        )
        points = (batch.dense(40) / SCALE).reshape(num_bots, -1)
        radii = np.array(
            [
                np.sort(np.linalg.norm(points - point, axis=1))[5]
                for point in points[:50]
            ]
        )
        assert index.sizes.sum() == num_bots
        return (
            index.in_reach(batch.take(np.arange(50)), radii) @ index.sizes
        ).mean() / num_bots

    assert compute_candidate_fraction(10_000) < compute_candidate_fraction(1_000) / 2


def test_lower_bounds_are_valid_and_sketch_prefilter_is_tight(crowd):
    df, ids, points = crowd
    weights = 1 / np.array(SCALE)
    index, indexed_df = build_index(df, weights, len(ids), cell_rows=1)
    table = indexed_df.toArrow()
    points = points[
        [ids.index(bidder_id) for bidder_id in table["bidder_id"].to_pylist()]
    ]
    cells = table["cell"].to_numpy()
    batch = StepBatch.from_arrow(table["steps"], 8)
    candidates = pa.table({"sketch": distances.sketches(batch, weights), "cell": cells})
    for i, point in enumerate(points):
        exact_distances = np.sqrt(np.square(points - point).sum(axis=(1, 2)))
        radius = np.sort(exact_distances)[5]
        query = (
            candidates[i : i + 1]
            .append_column("radius", [[radius]])
            .append_column("cells", [[np.unique(cells)]])
        )
        _, is_candidate = distances.prefilter_by_radius(query, candidates, 8)
        assert index.in_reach(batch, exact_distances)[:, cells[i]].all()
        assert (
            is_candidate[exact_distances <= radius].all()
            and not is_candidate[exact_distances > 1.02 * radius + 1].any()
        )


def test_approximate_search_has_high_recall_and_exact_distances(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    exact_pdf = preparation.bot_neighbours(spark, data_dir).toPandas()
    approx_pdf = preparation.approx_bot_neighbours(spark, data_dir).toPandas()
    assert (approx_pdf.groupby("bidder_id").neighbour_id.nunique() == 5).all() and len(
        approx_pdf
    ) == len(exact_pdf)
    kth_distance = approx_pdf.bidder_id.map(
        exact_pdf.groupby("bidder_id").distance.max()
    )
    assert (approx_pdf.distance <= kth_distance * (1 + 1e-12)).mean() >= 0.8
    assert approx_pdf.distance.sum() <= 1.05 * exact_pdf.distance.sum()
    matched_pdf = approx_pdf.merge(exact_pdf, on=["bidder_id", "neighbour_id"])
    np.testing.assert_allclose(matched_pdf.distance_x, matched_pdf.distance_y)


def test_smote_interpolates_between_neighbouring_bots(spark, tiny_dir):
    ids, outcomes, lengths, points = load_scaled_tensor(tiny_dir)
    bot_indices = np.flatnonzero(outcomes == 1)
    neighbours_pdf = brute_force_knn(
        [ids[i] for i in bot_indices], points[bot_indices]
    ).to_pandas()
    table = preparation.synthetic_bots(spark, tiny_dir).toArrow()
    synthetic_pdf = table.drop_columns("features").to_pandas()

    assert sorted(synthetic_pdf.sample_no) == list(
        range(1, len(ids) - 2 * len(bot_indices) + 1)
    )
    assert len(
        synthetic_pdf.merge(neighbours_pdf.rename(columns={"bidder_id": "parent_id"}))
    ) == len(synthetic_pdf)
    assert (
        synthetic_pdf.weight.between(0, 1, inclusive="left").all()
        and synthetic_pdf.weight.is_unique
    )
    parent_idx, neighbour_idx = (
        synthetic_pdf[id_col].map(ids.index).to_numpy()
        for id_col in ("parent_id", "neighbour_id")
    )
    interpolated = points[parent_idx] + synthetic_pdf.weight.to_numpy()[
        :, None, None
    ] * (points[neighbour_idx] - points[parent_idx])
    np.testing.assert_allclose(
        column_to_tensor(table, "features"), interpolated, atol=1e-9
    )
    assert (
        synthetic_pdf.length == np.maximum(lengths[parent_idx], lengths[neighbour_idx])
    ).all()


def test_smote_output_is_unchanged_with_large_data_plans(crowd, request):
    sequences_df = crowd[0].selectExpr("*", "int(length > 18) AS outcome")
    expected = synthesize_bots(sequences_df, SCALER).toArrow()
    assert expected.num_rows > 50
    request.getfixturevalue("as_if_huge")
    assert_same_rows(synthesize_bots(sequences_df.repartition(3), SCALER), expected)


def test_smote_supports_approximate_neighbours(spark, crowd):
    sequences_df = crowd[0].selectExpr(
        "*", "int(int(substring(bidder_id, 2)) < 70) AS outcome"
    )
    with settings(spark, {"spark.gavelwatch.exactNeighbours": "false"}):
        sampled_pairs = (
            synthesize_bots(sequences_df, SCALER)
            .select("parent_id", "neighbour_id")
            .collect()
        )
    neighbours_df = neighbours.find_nearest_neighbours(
        sequences_df.where("outcome = 1"), SCALE, exact=False
    )
    assert len(sampled_pairs) == 10 and set(sampled_pairs) <= set(
        neighbours_df.select("bidder_id", "neighbour_id").collect()
    )


@pytest.mark.parametrize(("bots", "expected"), [(1, 0), (2, 146), (100, 0)])
def test_smote_requires_two_bots_and_fewer_bots_than_humans(crowd, bots, expected):
    sequences_df = crowd[0].selectExpr(
        "*", f"int(int(substring(bidder_id, 2)) < {bots}) AS outcome"
    )
    assert synthesize_bots(sequences_df, SCALER).toArrow().num_rows == expected


def test_prepared_datasets_have_no_train_test_leakage(spark, odd_dir, tmp_path):
    report_pdf = (
        preparation.prepare_training_set(spark, odd_dir, str(tmp_path))
        .toPandas()
        .set_index("set_name")
    )
    datasets = {
        name: preparation.read_training_set(spark, str(tmp_path), name).toArrow()
        for name in report_pdf.index
    }
    for name, table in datasets.items():
        features = column_to_tensor(table)
        outcomes = table["outcome"].to_numpy()
        expected_stats = [
            (outcomes == 0).sum(),
            outcomes.sum(),
            table["bidder_id"].null_count,
            features.mean(),
            features.std(),
        ]
        assert report_pdf.loc[name].tolist() == pytest.approx(expected_stats, abs=1e-9)

    # Merchandise is constant in these tables, so only seven of the eight features have non-zero variance.
    assert report_pdf.loc["train", ["cell_mean", "cell_std"]].tolist() == pytest.approx(
        [0, (7 / 8) ** 0.5], abs=1e-9
    )
    assert (
        report_pdf.bots["balanced"]
        == report_pdf.humans["balanced"]
        == report_pdf.humans["humans"]
        > report_pdf.bots["train"]
    )
    lineage = datasets["balanced"].select(["bidder_id", "parent_id", "neighbour_id"])
    source_ids = {
        bidder_id for column in lineage.columns for bidder_id in column.to_pylist()
    }
    assert source_ids - {None} == set(datasets["train"]["bidder_id"].to_pylist())
    assert source_ids.isdisjoint(datasets["test"]["bidder_id"].to_pylist())
