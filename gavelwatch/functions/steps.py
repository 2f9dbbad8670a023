"""SQL expressions over sequences. A sequence is an array of steps, each an array of feature values."""

from collections.abc import Sequence

from gavelwatch.functions.sql import array, double

EMPTY_STEPS = "CAST(array() AS ARRAY<ARRAY<DOUBLE>>)"


def step_vector(features: Sequence[str]) -> str:
    """Assemble feature columns into a step vector."""
    return array(f"double({feature})" for feature in features)


def step_columns(step: str, features: Sequence[str]) -> list[str]:
    """Expand a step vector into one column per feature."""
    return [f"{step}[{index}] AS {feature}" for index, feature in enumerate(features)]


def pad_steps(steps: str, padding: Sequence[float], max_len: int) -> str:
    """Right-pad a sequence to ``max_len`` steps with the ``padding`` vector."""
    return f"concat({steps}, array_repeat({array(map(double, padding))}, {max_len} - size({steps})))"


def unflatten_steps(values: str, width: int) -> str:
    """Reshape a flat array into steps of ``width`` values; the inverse of ``flatten``."""
    placeholders = f"array_repeat(0, int(size({values}) DIV {width}))"
    return f"transform({placeholders}, (slot, index) -> slice({values}, index * {width} + 1, {width}))"


def interpolate_steps(start: str, end: str, weight: str, width: int) -> str:
    """Compute ``start + weight * (end - start)`` element-wise, zero-padding the shorter sequence."""
    interpolated = array(
        f"nvl(x[{index}], 0D) + {weight} * (nvl(z[{index}], 0D) - nvl(x[{index}], 0D))"
        for index in range(width)
    )
    return f"zip_with({start}, {end}, (x, z) -> {interpolated})"
