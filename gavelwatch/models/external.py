"""Externally trained models of any architecture, treated as black boxes with a name, input shape and threshold."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from gavelwatch.config import FEATURES, MAX_LEN
from gavelwatch.models.layers import Tensors, bot_probability, linear
from gavelwatch.models.passes import repartition_for_scoring
from gavelwatch.operators.scaling import Scaler, scale_and_pad
from gavelwatch.operators.sequences import flatten_sequences
from gavelwatch.sources.files import escape_glob

FLAT_SHAPE = (MAX_LEN * len(FEATURES),)
STEPS_FIRST_SHAPE = (MAX_LEN, len(FEATURES))
CHANNELS_FIRST_SHAPE = (len(FEATURES), MAX_LEN)

# Limit the model file size, since it is broadcast to every executor.
MAX_FILE_BYTES = 512 * 2**20

_ONNX_FLOAT_DTYPES = {
    "tensor(float16)": np.float16,
    "tensor(float)": np.float32,
    "tensor(double)": np.float64,
}

# Takes inputs of shape (bidders, *input_shape). Returns either one score or a (human, bot) pair per bidder.
PredictFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ExternalModel:
    """A user-supplied model that scores scaled, padded sequences.

    Attributes:
        name: Name of the model's output folder. May contain only letters, digits, ``_``, ``-`` and non-leading dots.
        input_shape: Layout of a bidder's 4,000 values. These are step-major, as in FLAT_SHAPE or STEPS_FIRST_SHAPE,
            except with CHANNELS_FIRST_SHAPE (used by convolutions), which is feature-major. Size-1 axes may be added.
        threshold: Score above which a bidder is classified as a bot.
        load: Factory for the predict function. It is called once per Python worker, so it may be slow.
        batch_size: Maximum number of bidders per call to the predict function.
    """

    name: str
    input_shape: tuple[int, ...]
    threshold: float
    load: Callable[[], PredictFn]
    batch_size: int = 256

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^\W_][\w.-]*", self.name):
            raise ValueError(f"{self.name!r} cannot name a folder")
        if math.prod(self.input_shape) != FLAT_SHAPE[0]:
            raise ValueError(
                f"{self.name} takes {self.input_shape}, but a sequence has {FLAT_SHAPE[0]} values"
            )

    @classmethod
    def from_onnx(
        cls, spark: SparkSession, path: str, name: str, threshold: float
    ) -> "ExternalModel":
        """Load an ONNX model from shared storage. Requires ``onnxruntime``.

        The model must have a single input whose first axis is the batch. Any axis may be static or dynamic.
        Scores are read from the first floating-point output.
        """
        size_error_expr = (
            "raise_error('The model file is too large to be sent to every executor')"
        )
        files_df = spark.read.format("binaryFile").load(escape_glob(path))
        model_bytes = bytes(
            files_df.selectExpr(
                f"if(length <= {MAX_FILE_BYTES}, content, {size_error_expr})"
            ).first()[0]
        )
        broadcast_model = spark.sparkContext.broadcast(model_bytes)
        return cls(
            name,
            load_onnx_model(model_bytes)[0],
            threshold,
            lambda: load_onnx_model(broadcast_model.value)[1],
        )

    def score(self, sequences: DataFrame, scaler: Scaler) -> DataFrame:
        """Replace the ``steps`` column with ``score``. Rows are repartitioned first to avoid shuffling the padding."""
        load, shape = self.load, self.input_shape

        def make_predict_fn() -> PredictFn:
            predict = load()
            return lambda steps: extract_bot_scores(
                predict(to_input_layout(steps, shape)), len(steps)
            )

        score_udf = predict_batch_udf(
            make_predict_fn,
            return_type=DoubleType(),
            batch_size=self.batch_size,
            input_tensor_shapes=[[*STEPS_FIRST_SHAPE]],
        )
        repartitioned_df = repartition_for_scoring(sequences.drop("bid_ids"))
        return (
            flatten_sequences(scale_and_pad(repartitioned_df, scaler))
            .withColumn("score", score_udf("features"))
            .drop("features")
        )


def to_input_layout(steps: np.ndarray, input_shape: Sequence[int]) -> np.ndarray:
    """Convert a batch of shape (bidders, *STEPS_FIRST_SHAPE) to the layout given by ``input_shape``."""
    is_channels_first = (
        tuple(size for size in input_shape if size != 1) == CHANNELS_FIRST_SHAPE
    )
    return np.ascontiguousarray(
        steps.swapaxes(1, 2) if is_channels_first else steps
    ).reshape(len(steps), *input_shape)


def extract_bot_scores(output: np.ndarray, n_bidders: int) -> np.ndarray:
    """Extract one bot score per bidder from a model's output. Raise ValueError if the number of scores doesn't match."""
    scores = np.asarray(output, np.float64)
    if scores.shape == (n_bidders, 2):
        return scores[:, 1]
    if scores.size != n_bidders:
        raise ValueError(
            f"A model returned scores of shape {scores.shape} for {n_bidders} bidders"
        )
    return scores.reshape(n_bidders)


def load_onnx_model(model_bytes: bytes) -> tuple[tuple[int, ...], PredictFn]:
    """Return an ONNX model's input shape and predict function. It is single-threaded, as Spark runs one task per core."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )
    model_input, *extra_inputs = session.get_inputs()
    output_names = [
        output.name
        for output in session.get_outputs()
        if output.type in _ONNX_FLOAT_DTYPES
    ][:1]
    if (
        extra_inputs
        or model_input.type not in _ONNX_FLOAT_DTYPES
        or not model_input.shape
        or not output_names
    ):
        raise ValueError(
            "An ONNX model must take one batch of floating-point numbers, and return one"
        )
    fixed_batch_size, *axes = (
        size if isinstance(size, int) and size > 0 else None
        for size in model_input.shape
    )

    def predict(inputs: np.ndarray) -> np.ndarray:
        (output,) = session.run(
            output_names,
            {model_input.name: inputs.astype(_ONNX_FLOAT_DTYPES[model_input.type])},
        )
        return extract_bot_scores(output, len(inputs))

    def predict_in_fixed_batches(inputs: np.ndarray) -> np.ndarray:
        """Predict in fixed-size batches, padding the last with repeated rows whose scores are dropped."""
        batches = np.resize(
            inputs,
            (
                math.ceil(len(inputs) / fixed_batch_size),
                fixed_batch_size,
                *inputs.shape[1:],
            ),
        )
        return np.concatenate([predict(batch) for batch in batches])[: len(inputs)]

    return _resolve_dynamic_axes(axes), (
        predict_in_fixed_batches if fixed_batch_size else predict
    )


def build_flat_model(tensors: Tensors, threshold: float) -> ExternalModel:
    """Build a model that applies ``tanh(down(x))`` to the flattened sequence, followed by a classification head."""

    def predict(inputs: np.ndarray) -> np.ndarray:
        return bot_probability(tensors, np.tanh(linear(tensors, "down", inputs)))

    return ExternalModel("flat", FLAT_SHAPE, threshold, lambda: predict)


def build_recurrent_model(tensors: Tensors, threshold: float) -> ExternalModel:
    """Build an RNN, ``h = tanh(embed(x) + attn_out(h))``, whose mean hidden state feeds a classification head."""

    def predict(inputs: np.ndarray) -> np.ndarray:
        state = state_sum = np.zeros((len(inputs), len(tensors["embed.bias"])))
        for step in inputs.swapaxes(0, 1):
            state = np.tanh(
                linear(tensors, "embed", step) + linear(tensors, "attn_out", state)
            )
            state_sum = state_sum + state
        return bot_probability(tensors, state_sum / inputs.shape[1])

    return ExternalModel("recurrent", STEPS_FIRST_SHAPE, threshold, lambda: predict)


def _resolve_dynamic_axes(axes: list[int | None]) -> tuple[int, ...]:
    """Infer the size of a dynamic axis from the static axes and the number of values in a sequence."""
    if axes.count(None) > 1:
        raise ValueError(
            "Besides the batch only one axis may be open, or steps cannot be told from features"
        )
    return tuple(
        size or FLAT_SHAPE[0] // math.prod(filter(None, axes)) for size in axes
    )
