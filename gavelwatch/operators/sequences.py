"""Convert bid histories into model inputs.

Two layouts are used, and neither stores padding:

* *steps*: one row per retained bid, with ``pos`` and a column per feature;
* *sequences*: one row per bidder, with ``length`` and ``steps``, an array of feature arrays.

The median bidder fills only 1/40 of a sequence, so padding is added only on output, by
``pad_sequences``. Statistics, distances and models account for it without ever storing it.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelwatch.config import CATEGORIES, FEATURES, MAX_LEN
from gavelwatch.functions.arrow import StepBatch
from gavelwatch.functions.bids import utc_hour
from gavelwatch.functions.sql import array, to_columns
from gavelwatch.functions.steps import (
    EMPTY_STEPS,
    pad_steps,
    step_columns,
    step_vector,
    unflatten_steps,
)
from gavelwatch.operators.bloom import bloom_prefilter
from gavelwatch.operators.encoding import encode, fill_missing
from gavelwatch.operators.features import add_step_features, keep_earliest
from gavelwatch.operators.skew import (
    SkewReference,
    SharedSample,
    fits_broadcast,
    salted_join,
    size_in_bytes,
)
from gavelwatch.session import small_batches
from gavelwatch.sources.scratch import materialize

# The bid columns needed to build a sequence.
SEQUENCE_INPUT_COLUMNS = ("bidder_id", "bid_id", "time", *CATEGORIES)

ZERO_STEP = (0.0,) * len(FEATURES)


def get_earliest_bids(
    bids: DataFrame, bidders: DataFrame, max_len: int = MAX_LEN
) -> DataFrame:
    """Return the earliest bids of ``bidders`` (one row per bidder), with their columns added and nulls filled.

    A small bidder table is broadcast to filter the log before the shuffle. A large one is applied as a
    Bloom filter and joined after the per-bidder limit, where the join reuses that shuffle and has no hot keys.
    """
    projected_bids = fill_missing(bids.selectExpr(*SEQUENCE_INPUT_COLUMNS))
    if fits_broadcast(bids.sparkSession, size_in_bytes(bidders)):
        return keep_earliest(
            projected_bids.join(F.broadcast(bidders), "bidder_id"), max_len
        )
    return keep_earliest(
        bloom_prefilter(projected_bids, bidders, ["bidder_id"]), max_len
    ).join(bidders, "bidder_id")


def encode_bid_steps(
    earliest_bids: DataFrame, dictionary: DataFrame, like: SkewReference | None = None
) -> DataFrame:
    """Encode the output of ``get_earliest_bids`` as steps.

    Flags compare the raw strings, so two different unseen values do not count as a repeat.
    """
    return encode(add_step_features(earliest_bids), dictionary, like=like)


def sample_bid_log(bids: DataFrame) -> SharedSample:
    """Return a sample of the bid log that all operations in a job share for hot key detection."""
    return SharedSample.of(bids.select(*SEQUENCE_INPUT_COLUMNS))


def build_steps(
    bids: DataFrame,
    bidders: DataFrame,
    dictionary: DataFrame,
    max_len: int = MAX_LEN,
    like: SkewReference | None = None,
) -> DataFrame:
    """Build the encoded steps for ``bidders``."""
    return encode_bid_steps(
        get_earliest_bids(bids, bidders, max_len),
        dictionary,
        like or sample_bid_log(bids),
    )


def collect_sequences(
    steps: DataFrame, keys: Sequence[str] = ("bidder_id",)
) -> DataFrame:
    """Aggregate steps into sequences. ``bid_ids`` lets late-arriving bids be merged without rereading the log."""
    sorted_steps_expr = f"sort_array(collect_list(struct(pos, bid_id, {step_vector(FEATURES)} AS step))) AS ordered"
    return (
        steps.groupBy(*keys)
        .agg(*to_columns(sorted_steps_expr))
        .selectExpr(
            *keys,
            "size(ordered) AS length",
            "ordered.step AS steps",
            "ordered.bid_id AS bid_ids",
        )
    )


def collect_bidder_sequences(bidders: DataFrame, steps: DataFrame) -> DataFrame:
    """Add a sequence to ``bidders`` (one row per bidder). Bidders without steps get an empty sequence."""
    return bidders.join(collect_sequences(steps), "bidder_id", "left").selectExpr(
        *bidders.columns,
        "nvl(length, 0) AS length",
        f"nvl(steps, {EMPTY_STEPS}) AS steps",
    )


def build_roster_sequences(
    bids: DataFrame, roster: DataFrame, dictionary: DataFrame, max_len: int = MAX_LEN
) -> DataFrame:
    """Build one sequence per distinct roster bidder, including bidders without bids."""
    bidders = roster.select("bidder_id").distinct()
    return collect_bidder_sequences(
        bidders, build_steps(bids, bidders, dictionary, max_len)
    )


def expand_to_roster_rows(roster: DataFrame, bidder_results: DataFrame) -> DataFrame:
    """Join results computed once per bidder back to the roster, preserving its duplicate rows."""
    return salted_join(roster.select("bidder_id"), bidder_results, ["bidder_id"])


def pad_sequences(
    sequences: DataFrame, padding: Sequence[float] = ZERO_STEP, max_len: int = MAX_LEN
) -> DataFrame:
    """Right-pad every sequence to ``max_len`` steps."""
    return sequences.withColumn("steps", F.expr(pad_steps("steps", padding, max_len)))


def explode_steps(
    sequences: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Explode padded or unpadded sequences into steps. ``is_real`` is false for padding."""
    passthrough_columns = [
        name for name in sequences.columns if name not in ("steps", "bid_ids")
    ]
    return sequences.selectExpr(
        *passthrough_columns, "posexplode(steps) AS (index, step)"
    ).selectExpr(
        *passthrough_columns,
        "index + 1 AS pos",
        "index < length AS is_real",
        *step_columns("step", features),
    )


def flatten_sequences(sequences: DataFrame) -> DataFrame:
    """Replace ``steps`` with ``features``, a flat array of their values in step order."""
    return sequences.selectExpr("* EXCEPT (steps)", "flatten(steps) AS features")


def unflatten_sequences(
    flattened_df: DataFrame, width: int = len(FEATURES)
) -> DataFrame:
    """Reshape ``features`` back into ``steps``; the inverse of ``flatten_sequences``."""
    return flattened_df.selectExpr(
        "* EXCEPT (features)", f"{unflatten_steps('features', width)} AS steps"
    )


def pack_steps(sequences: DataFrame, width: int = len(FEATURES)) -> DataFrame:
    """Serialize ``steps`` to binary, which Spark copies as one block instead of value by value.

    Models and other consumers that read steps as a ``StepBatch`` accept either form.
    """

    @F.arrow_udf("BINARY")
    def pack(steps: pa.Array) -> pa.Array:
        return StepBatch.from_arrow(steps, width).packed()

    return sequences.withColumn("steps", pack("steps"))


def materialize_packed(sequences: DataFrame, width: int = len(FEATURES)) -> DataFrame:
    """Materialize ``pack_steps`` for reuse across passes. Already packed sequences are returned unchanged."""
    if ("steps", "binary") in sequences.dtypes:
        return sequences
    with small_batches(sequences.sparkSession):
        return materialize(pack_steps(sequences, width))


def select_features(sequences: DataFrame, features: Sequence[str]) -> DataFrame:
    """Project unscaled steps onto a subset of the standard features and, if requested, the UTC ``hour``."""
    feature_exprs = {name: f"step[{index}]" for index, name in enumerate(FEATURES)}
    feature_exprs["hour"] = f"double({utc_hour(feature_exprs['time'])})"
    step_expr = array(feature_exprs[name] for name in features)
    return sequences.withColumn(
        "steps", F.expr(f"transform(steps, step -> {step_expr})")
    )
