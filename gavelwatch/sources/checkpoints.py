"""Models as tables: a ``checkpoints`` row that describes one, and its ``checkpoint_tensors``."""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gavelwatch.functions.sql import text
from gavelwatch.sources.frames import create_small_dataframe

# Weights are sent to every task, so a checkpoint is limited to this many tensor elements (64 MB as doubles).
MAX_CELLS = 8_000_000


@dataclass(frozen=True)
class ModelCard:
    """Model metadata: type, expected inputs and evaluation metrics on held-out bidders."""

    model_type: str
    threshold: float
    n_steps: int
    features: tuple[str, ...]
    architecture: str | None = None
    metrics: dict[str, float | None] = field(default_factory=dict)

    @classmethod
    def from_frame(cls, checkpoints: DataFrame, model_type: str) -> "ModelCard":
        """Load the model card for a model type. The architecture and metrics columns are optional."""
        rows = checkpoints.filter(f"model_type = {text(model_type)}").take(2)
        if len(rows) != 1:
            raise ValueError(f"Expected exactly one checkpoint of type {model_type}")
        row = rows[0].asDict()
        return cls(
            model_type,
            row["threshold"],
            row["n_steps"],
            tuple(row["features"]),
            row.get("architecture"),
            row.get("metrics") or {},
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model card to a single-row DataFrame that ``from_frame`` can load."""
        features = list(self.features)
        metrics = list(self.metrics.items())
        return create_small_dataframe(
            spark,
            [
                (
                    self.model_type,
                    self.threshold,
                    len(features),
                    self.n_steps,
                    features,
                    self.architecture,
                    metrics,
                )
            ],
            "model_type STRING, threshold DOUBLE, input_dim INT, n_steps INT, features ARRAY<STRING>, "
            "architecture STRING, metrics MAP<STRING, DOUBLE>",
        )


def load_tensors(tensors_df: DataFrame, model_type: str) -> dict[str, np.ndarray]:
    """Load a model's tensors keyed by name, preserving their stored precision."""
    checked_cells_expr = f"""
        if(sum(size(cells)) OVER (PARTITION BY model_type) <= {MAX_CELLS},
           cells,
           raise_error('The checkpoint is too large to be sent to every task')) AS cells"""
    arrow_table = (
        tensors_df.filter(f"model_type = {text(model_type)}")
        .selectExpr("tensor_name", "shape", checked_cells_expr)
        .toArrow()
    )
    return {
        name.as_py(): cells.values.to_numpy().reshape(shape.as_py()).copy()
        for name, shape, cells in zip(*arrow_table.columns, strict=True)
    }


def tensors_to_dataframe(
    spark: SparkSession, model_type: str, tensors: dict[str, np.ndarray]
) -> DataFrame:
    """Convert tensors to the format ``load_tensors`` reads: one row per tensor, flattened in row-major order."""
    return spark.createDataFrame(
        pa.table(
            {
                "tensor_name": list(tensors),
                "model_type": [model_type] * len(tensors),
                "shape": pa.array(
                    [tensor.shape for tensor in tensors.values()], pa.list_(pa.int32())
                ),
                "cells": [tensor.ravel() for tensor in tensors.values()],
            }
        )
    )
