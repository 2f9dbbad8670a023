"""Helpers for building expressions with Spark higher-order functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions within or across lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def large_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested constant from a single JSON string, which the optimizer constant-folds into a literal."""
    return F.from_json(
        F.lit(json.dumps(value, ensure_ascii=False, separators=(",", ":"))), data_type
    )
