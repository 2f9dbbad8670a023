"""Test external models and the review queue against reference formulas on inputs built with DuckDB."""

import shutil

import numpy as np
import pyarrow as pa
import pytest

from gavelwatch.models.external import (
    CHANNELS_FIRST_SHAPE,
    FLAT_SHAPE,
    STEPS_FIRST_SHAPE,
    ExternalModel,
    to_input_layout,
    extract_bot_scores,
    load_onnx_model,
)
from gavelwatch.models.passes import SCORING_WAVES, repartition_for_scoring
from gavelwatch.plans import serving
from gavelwatch.plans.inputs_sql import (
    LABELLED_STEPS_CTE,
    padded_steps_cte,
    scaled,
    sequences,
)
from gavelwatch.plans.maintenance_sql import MERGED_LABELS
from gavelwatch.sources.store import get_output_store
from gavelwatch.sources.tables import read_tables
from tests import dense
from tests.marketplace import write_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    settings,
    column_to_tensor,
)

ROSTER_INPUTS = f"""
WITH {LABELLED_STEPS_CTE}, {padded_steps_cte("roster_steps", "score_roster", "training_codes", "history")},
{scaled("scaled_roster", "roster_steps")}
SELECT bidder_id, length, steps FROM score_roster JOIN {sequences("scaled_roster")} USING (bidder_id)
"""

WEIGHTS = np.random.default_rng(0).normal(size=STEPS_FIRST_SHAPE) / 100


@pytest.fixture(scope="module")
def roster(odd_dir):
    return run_sql(odd_dir, ROSTER_INPUTS)


@pytest.fixture(scope="module")
def served(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("served"))
    return serving.predict_with_external_models(spark, odd_dir, output_dir), output_dir


def make_expected_predictions(model_name, roster, scores, threshold):
    columns = {
        "model_name": [model_name] * len(roster),
        "bidder_id": roster["bidder_id"],
        "length": roster["length"],
    }
    return pa.table(
        {
            **columns,
            "prediction": scores,
            "decision": (scores > threshold).astype(np.int32),
        }
    )


def build_onnx_linear_model(weights, axes=("batch", *FLAT_SHAPE), label_first=False):
    """Build an ONNX model that multiplies flattened inputs by ``weights``, encoding the protobuf field by field."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_message(*fields):
        return b"".join(
            (
                encode_varint(8 * tag) + encode_varint(value)
                if isinstance(value, int)
                else encode_varint(8 * tag + 2) + encode_varint(len(value)) + value
            )
            for tag, value in fields
        )

    def encode_value_info(name, dims, element_type=1):
        shape = encode_message(
            *(
                (
                    1,
                    encode_message(
                        (1, dim) if isinstance(dim, int) else (2, dim.encode())
                    ),
                )
                for dim in dims
            )
        )
        return encode_message(
            (1, name),
            (2, encode_message((1, encode_message((1, element_type), (2, shape))))),
        )

    num_classes = weights.size // FLAT_SHAPE[0]
    nodes = [
        (1, encode_message((1, b"x"), (2, b"flat"), (4, b"Flatten"))),
        (1, encode_message((1, b"flat"), (1, b"w"), (2, b"y"), (4, b"MatMul"))),
        (
            1,
            encode_message(
                (1, b"y"),
                (2, b"label"),
                (4, b"ArgMax"),
                (5, encode_message((1, b"axis"), (3, 1), (20, 2))),
            ),
        ),
    ]
    outputs = [(12, encode_value_info(b"label", [axes[0], 1], 7))] * label_first + [
        (12, encode_value_info(b"y", [axes[0], num_classes]))
    ]
    initializer = encode_message(
        (1, FLAT_SHAPE[0]),
        (1, num_classes),
        (2, 1),
        (8, b"w"),
        (9, weights.astype("<f4").tobytes()),
    )
    graph = encode_message(
        *nodes,
        (2, b"g"),
        (5, initializer),
        (11, encode_value_info(b"x", axes)),
        *outputs,
    )
    return encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))


def test_flat_and_recurrent_networks_match_numpy_reference(
    spark, odd_dir, roster, served
):
    tensors = dense.read_stored_tensors(odd_dir)

    def apply_layer(name, x):
        return tensors[f"{name}.weight"] @ x + tensors[f"{name}.bias"]

    def apply_head(features):
        return 1 / (
            1
            + np.exp(
                -apply_layer("head2", np.maximum(apply_layer("head1", features), 0))[0]
            )
        )

    def mean_hidden_state(steps):
        states = [np.zeros(32)]
        for step in steps:
            states.append(
                np.tanh(
                    apply_layer("embed", step) + apply_layer("attn_out", states[-1])
                )
            )
        return np.mean(states[1:], axis=0)

    flat_scores = np.array(
        [
            apply_head(np.tanh(apply_layer("down", steps.ravel())))
            for steps in column_to_tensor(roster)
        ]
    )
    recurrent_scores = np.array(
        [apply_head(mean_hidden_state(steps)) for steps in column_to_tensor(roster)]
    )
    expected = [
        make_expected_predictions("flat", roster, flat_scores, 0.4),
        make_expected_predictions("recurrent", roster, recurrent_scores, 0.5),
    ]
    assert_same_rows(served[0], pa.concat_tables(expected), rtol=1e-7)

    flat_section = (
        get_output_store(spark, served[1], "external_predictions")
        .latest()
        .section("flat")
    )
    assert spark.read.csv(
        f"{flat_section.path}/predictions.csv", header=True
    ).count() == len(roster)
    expected_summary = [
        (flat_scores > 0.4).sum(),
        (flat_scores <= 0.4).sum(),
        0,
        flat_scores.mean(),
        flat_scores.max(),
        flat_scores.min(),
    ]
    assert list(flat_section.read("summary").first()) == pytest.approx(expected_summary)


def test_linear_model_scores_match_across_input_shapes(spark, odd_dir, roster, served):
    models = [
        ExternalModel(
            "nested",
            STEPS_FIRST_SHAPE,
            0.1,
            lambda: lambda x: np.einsum("ijk,jk->i", x, WEIGHTS),
            batch_size=2,
        ),
        ExternalModel(
            "column", FLAT_SHAPE, 0.1, lambda: lambda x: x @ WEIGHTS.reshape(-1, 1)
        ),
        ExternalModel(
            "channels",
            CHANNELS_FIRST_SHAPE,
            0.1,
            lambda: lambda x: np.einsum("ikj,jk,c->ic", x, WEIGHTS, [-1, 1]),
        ),
    ]
    inputs = read_tables(spark, odd_dir, "bids", "score_roster")
    scores = (column_to_tensor(roster) * WEIGHTS).sum(axis=(1, 2))
    expected = pa.concat_tables(
        make_expected_predictions(model.name, roster, scores, 0.1) for model in models
    )
    assert_same_rows(
        serving.score_with_models(*inputs, models, f"{served[1]}/preparation"),
        expected,
        rtol=1e-7,
    )


def test_predicts_with_onnx_model_file(spark, odd_dir, roster, served, tmp_path):
    (tmp_path / "linear.onnx").write_bytes(build_onnx_linear_model(WEIGHTS))
    actual_df = serving.predict_with_onnx(
        spark, odd_dir, str(tmp_path / "linear.onnx"), f"{served[1]}/preparation"
    )
    assert_same_rows(
        actual_df,
        make_expected_predictions(
            "linear", roster, (column_to_tensor(roster) * WEIGHTS).sum(axis=(1, 2)), 0.4
        ),
        atol=1e-4,
    )


@pytest.mark.parametrize("bidders", [1, 7])
@pytest.mark.parametrize(
    ("axes", "weights"),
    [
        (("batch", "steps", 8), WEIGHTS),
        ((1, 500, 8), WEIGHTS),
        ((3, 4000), WEIGHTS),
        (("batch", 8, "steps"), WEIGHTS.T),
        ((32, 1, 8, 500), WEIGHTS.T),
        (("batch", 50, 80), np.stack([-WEIGHTS, WEIGHTS], axis=-1)),
    ],
    ids=[
        "open steps",
        "batch of one",
        "batch of three",
        "channels",
        "image",
        "two classes",
    ],
)
def test_onnx_scores_match_across_input_layouts(axes, weights, bidders):
    steps = np.random.default_rng(1).normal(size=(bidders, *STEPS_FIRST_SHAPE))
    shape, predict = load_onnx_model(
        build_onnx_linear_model(weights, axes, label_first=True)
    )
    np.testing.assert_allclose(
        predict(to_input_layout(steps, shape)),
        (steps * WEIGHTS).sum(axis=(1, 2)),
        atol=1e-4,
    )


def test_rejects_ambiguous_input_and_output_shapes():
    with pytest.raises(ValueError, match="only one axis"):
        load_onnx_model(build_onnx_linear_model(WEIGHTS, ("batch", "rows", "columns")))
    with pytest.raises(ValueError, match="for 4 bidders"):
        extract_bot_scores(np.zeros((4, 3)), 4)


@pytest.mark.parametrize(
    ("name", "shape", "fault"),
    [("../up", FLAT_SHAPE, "folder"), ("short", (64, 8), "4000 values")],
)
def test_rejects_invalid_model_name_or_shape(name, shape, fault):
    with pytest.raises(ValueError, match=fault):
        ExternalModel(name, shape, 0.5, lambda: np.sum)


def test_scoring_partition_count_depends_on_cores_not_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        plan = get_physical_plan(repartition_for_scoring(spark.range(10)))
    assert (
        f"RoundRobinPartitioning({SCORING_WAVES * spark.sparkContext.defaultParallelism})"
        in plan
    )
