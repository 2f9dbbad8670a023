"""Feature standardisation to zero mean and unit standard deviation.

Models treat padding as data, so the statistics include it by default. Its contribution is added in
closed form: if real steps make up a fraction f of all steps and have mean m and variance v, then
with zero padding the mean is f m and the variance is f v + f (1 - f) m^2.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelwatch.config import FEATURES, MAX_LEN
from gavelwatch.functions.sql import array, double, to_columns, comma_join
from gavelwatch.operators.sequences import pad_sequences
from gavelwatch.sources.frames import create_small_dataframe

ALL_FEATURES = "all"


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each feature."""

    features: tuple[str, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]

    @classmethod
    def from_frame(cls, statistics: DataFrame) -> "Scaler":
        """Load a scaler from a table with one row per feature. Features without data are left unscaled."""
        rows = sorted(statistics.collect(), key=lambda row: row.feature_index)
        return cls(
            tuple(row.feature for row in rows),
            tuple(row.mean or 0.0 for row in rows),
            tuple(row.scale or 1.0 for row in rows),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scaler as a DataFrame that ``from_frame`` can load."""
        rows = zip(
            self.features, range(len(self.features)), self.mean, self.scale, strict=True
        )
        return create_small_dataframe(
            spark, rows, "feature STRING, feature_index INT, mean DOUBLE, scale DOUBLE"
        )

    @property
    def padding(self) -> tuple[float, ...]:
        """The scaled values of an all-zero padding step."""
        return tuple(
            (0.0 - mean) / scale
            for mean, scale in zip(self.mean, self.scale, strict=True)
        )

    def scaled(self, values: Sequence[str]) -> list[str]:
        """Return SQL expressions that scale ``values``, one per feature."""
        return [
            f"({value} - {double(mean)}) / {double(scale)}"
            for value, mean, scale in zip(values, self.mean, self.scale, strict=True)
        ]


def compute_feature_statistics(
    steps: DataFrame, features: Sequence[str] = FEATURES, max_len: int = MAX_LEN
) -> DataFrame:
    """Compute each feature's mean and population standard deviation (1 if zero), with and without padding."""
    # Averaging a constant feature can introduce rounding error, which a scale of 1 would leave in the output.
    moments = array(f"""named_struct(
            'feature', '{name}',
            'feature_index', {index},
            'm', if(min({name}) = max({name}), min({name}), avg({name})),
            'v', var_pop({name}))""" for index, name in enumerate(features))
    return (
        steps.selectExpr(
            f"try_divide(count(*), count_if(pos = 1) * {max_len}) AS f",
            f"{moments} AS moments",
        )
        .selectExpr("f", "inline(moments)")
        .selectExpr("*", "f * v + f * (1 - f) * m * m AS padded_v")
        .selectExpr(
            "feature",
            "feature_index",
            "f * m AS mean",
            "if(padded_v = 0, 1D, sqrt(padded_v)) AS scale",
            "m AS real_mean",
            "if(v = 0, 1D, sqrt(v)) AS real_scale",
        )
    )


def fit_scaler(
    steps: DataFrame,
    features: Sequence[str] = FEATURES,
    max_len: int = MAX_LEN,
    *,
    include_padding: bool = True,
) -> Scaler:
    """Fit a scaler in one pass over the unpadded steps."""
    statistics = compute_feature_statistics(steps, features, max_len)
    if not include_padding:
        statistics = statistics.selectExpr(
            "feature", "feature_index", "real_mean AS mean", "real_scale AS scale"
        )
    return Scaler.from_frame(statistics)


def scale_steps(steps: DataFrame, scaler: Scaler) -> DataFrame:
    """Scale the feature columns of a table of steps."""
    scaled_exprs = dict(
        zip(scaler.features, scaler.scaled(scaler.features), strict=True)
    )
    return steps.selectExpr(
        *(f"{scaled_exprs.get(name, name)} AS {name}" for name in steps.columns)
    )


def scale_sequences(sequences: DataFrame, scaler: Scaler) -> DataFrame:
    """Scale the real steps of each sequence. Any later padding must use ``scaler.padding``."""
    step_expr = array(
        scaler.scaled([f"step[{index}]" for index in range(len(scaler.features))])
    )
    return sequences.withColumn(
        "steps", F.expr(f"transform(steps, step -> {step_expr})")
    )


def scale_and_pad(
    sequences: DataFrame, scaler: Scaler, max_len: int = MAX_LEN
) -> DataFrame:
    """Scale sequences and pad them to ``max_len``, producing the exact input of a neural network."""
    return pad_sequences(scale_sequences(sequences, scaler), scaler.padding, max_len)


def mean_pool(
    steps: DataFrame, keys: Sequence[str], scaler: Scaler, max_len: int = MAX_LEN
) -> DataFrame:
    """Compute each sequence's mean scaled step: ``pooled`` with padding and ``real_pooled`` without.

    Scaling is linear, so it is applied to the means instead of to every step.
    """
    pooled = scaler.scaled(
        [f"sum(double({name})) / {max_len}" for name in scaler.features]
    )
    real_pooled = scaler.scaled(
        [f"sum(double({name})) / count(*)" for name in scaler.features]
    )
    return steps.groupBy(*keys).agg(
        *to_columns(
            "int(count(*)) AS length",
            f"{array(pooled)} AS pooled",
            f"{array(real_pooled)} AS real_pooled",
        )
    )


def compute_cell_statistics(
    scaled_steps: DataFrame, cells_per_feature: int, scaler: Scaler, weight: str = "1"
) -> DataFrame:
    """Compute the count, mean and population standard deviation of scaled cells, per feature and overall.

    ``cells_per_feature`` is the number of steps including padding. A real step counts ``weight`` times.
    """
    padding_count = f"({cells_per_feature} - nvl(sum({weight}), 0))"

    def power_sum_expr(name: str, padding: float, power: int) -> str:
        weighted_term = " * ".join([weight, *[name] * power])
        return f"nvl(sum({weighted_term}), 0D) + {padding_count} * {double(padding**power)} AS {name}_{power}"

    def stack_row_expr(label: str, names: Sequence[str]) -> str:
        sums = (" + ".join(f"{name}_{power}" for name in names) for power in (1, 2))
        return comma_join([f"'{label}'", f"{cells_per_feature * len(names)}L", *sums])

    feature_paddings = zip(scaler.features, scaler.padding, strict=True)
    rows = [
        *(stack_row_expr(name, [name]) for name in scaler.features),
        stack_row_expr(ALL_FEATURES, scaler.features),
    ]
    return (
        scaled_steps.selectExpr(
            *(
                power_sum_expr(*pair, power)
                for pair in feature_paddings
                for power in (1, 2)
            )
        )
        .selectExpr(
            f"stack({len(rows)}, {comma_join(rows)}) AS (feature, cell_count, total, squares)"
        )
        .selectExpr("*", "try_divide(total, cell_count) AS mean")
        .selectExpr(
            "feature",
            "cell_count",
            "mean",
            "sqrt(abs(try_divide(squares, cell_count) - mean * mean)) AS std",
        )
    )
