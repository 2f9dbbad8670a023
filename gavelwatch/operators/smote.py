"""Generate synthetic bots by interpolating between neighbouring real ones (SMOTE; Chawla et al., 2002).

Interpolation commutes with scaling, so synthetic sequences are built from unscaled, unpadded ones
and then processed like real sequences. Only the neighbour search needs the scaler.
"""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelwatch.config import BOT, EXACT_NEIGHBOURS_CONF, SEED
from gavelwatch.functions.arrow import StepBatch, to_list_array
from gavelwatch.functions.draws import random_choice, random_fraction
from gavelwatch.functions.sql import to_columns
from gavelwatch.functions.steps import interpolate_steps
from gavelwatch.operators.labels import get_class_sizes, filter_by_class
from gavelwatch.operators.neighbours import NUM_NEIGHBOURS, find_nearest_neighbours
from gavelwatch.operators.sampling import shuffle_within_classes
from gavelwatch.operators.scaling import Scaler
from gavelwatch.operators.sequences import materialize_packed
from gavelwatch.operators.skew import lookup_join, task_count
from gavelwatch.sources.scratch import materialize

# Fewer synthetic bots than this do not justify the overhead of a separate task or output file.
_MIN_DRAWS_PER_TASK = 400

# A pair of real bots is fetched once per roughly _DRAWS_PER_PAIR draws; a task holds _CHUNK_SIZE bots at a time.
_DRAWS_PER_PAIR = 16
_CHUNK_SIZE = 64

# Maps a batch of sequences to one feature vector per sequence.
SummaryFn = Callable[[StepBatch], np.ndarray]


def synthesize_bots(
    sequences: DataFrame,
    scaler: Scaler,
    *,
    k: int = NUM_NEIGHBOURS,
    seed: int = SEED,
    summary: SummaryFn | None = None,
) -> DataFrame:
    """Generate enough synthetic bots to balance the classes of a materialized table of sequences.

    Returns ``(sample_no, parent_id, neighbour_id, weight, length, steps)``, with no rows if there
    are fewer than two bots or at least as many bots as humans. If the class is too large for exact
    search, a session setting enables approximate nearest neighbours.

    If ``summary`` is given, each bot's steps are reduced to an ``inputs`` array in the task that generates them. The
    synthetic steps, many times the size of the real ones, are then never accumulated or shuffled.
    """
    spark = sequences.sparkSession
    exact = spark.conf.get(*EXACT_NEIGHBOURS_CONF).lower() != "false"
    width = len(scaler.features)
    human_count, bot_count = get_class_sizes(sequences)
    synthetic_count = max(human_count - bot_count, 0) if bot_count > 1 else 0
    bots = (
        filter_by_class(sequences, BOT)
        if synthetic_count
        else sequences.filter("false")
    )
    packed_bots = materialize_packed(
        bots.select("bidder_id", "outcome", "length", "steps"), width
    )

    parents = shuffle_within_classes(packed_bots, "parent", seed)
    neighbour_pairs = materialize(
        find_nearest_neighbours(packed_bots, scaler.scale, k, exact=exact)
        .join(parents, "bidder_id")
        .selectExpr(
            "place", "bigint(rank) AS rank", "bidder_id AS parent_id", "neighbour_id"
        )
    )
    num_neighbours = max(min(k, bot_count - 1), 1)
    num_tasks = min(task_count(spark), synthetic_count // _MIN_DRAWS_PER_TASK + 1)
    draws = spark.range(1, synthetic_count + 1, numPartitions=num_tasks).selectExpr(
        "id AS sample_no",
        f"{random_choice('id', 'parent', seed, max(bot_count, 1))} AS place",
        f"{random_choice('id', 'neighbour', seed, num_neighbours)} AS rank",
        f"{random_fraction('id', 'weight', seed)} AS weight",
    )
    sampled_pairs = lookup_join(draws, neighbour_pairs, ["place", "rank"], "inner")

    step_bytes = 8 * width + 24
    bots_bytes = packed_bots.selectExpr(
        f"nvl(sum(octet_length(bidder_id) + length * {step_bytes}), 0)"
    ).collect()[0][0]
    if summary:
        bucket_expr = f"sample_no DIV {max(bot_count, 1) * num_neighbours * _DRAWS_PER_PAIR} AS portion"
        grouped_draws = sampled_pairs.selectExpr("*", bucket_expr).groupBy(
            "parent_id", "neighbour_id", "portion"
        )
        pairs = materialize(
            grouped_draws.agg(
                *to_columns(
                    "sort_array(collect_list(struct(sample_no, weight))) AS draws"
                )
            )
        )
        repartitioned_pairs = pairs.repartition(
            num_tasks, "parent_id", "neighbour_id", "portion"
        )
        return _summarise_draws(
            _attach_pair_steps(
                repartitioned_pairs, packed_bots, bots_bytes, like=pairs
            ),
            width,
            summary,
        )
    return _attach_pair_steps(
        sampled_pairs, bots, bots_bytes, like=sampled_pairs
    ).selectExpr(
        "sample_no",
        "parent_id",
        "neighbour_id",
        "weight",
        "greatest(size(parent_steps), size(neighbour_steps)) AS length",
        f"{interpolate_steps('parent_steps', 'neighbour_steps', 'weight', width)} AS steps",
    )


def _attach_pair_steps(
    pairs: DataFrame, bots: DataFrame, bots_bytes: int, like: DataFrame
) -> DataFrame:
    """Join ``parent_steps`` and ``neighbour_steps`` from ``bots``, a table of size ``bots_bytes``."""
    for role in ("parent", "neighbour"):
        steps = bots.selectExpr(f"bidder_id AS {role}_id", f"steps AS {role}_steps")
        pairs = lookup_join(
            pairs, steps, [f"{role}_id"], "inner", dimension_bytes=bots_bytes, like=like
        )
    return pairs


def _summarise_draws(pairs: DataFrame, width: int, summary: SummaryFn) -> DataFrame:
    """Return one summarised row per entry in each pair's ``draws``. Both bots' steps must be packed."""

    @F.arrow_udf("ARRAY<ARRAY<DOUBLE>>")
    def compute_inputs(
        parents: pa.Array, neighbours: pa.Array, weights: pa.Array
    ) -> pa.Array:
        chunks = batched(
            _interpolate_pairs(parents, neighbours, weights, width), _CHUNK_SIZE
        )
        summaries = to_list_array(
            np.vstack([summary(StepBatch.of(chunk)) for chunk in chunks])
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(weights.value_lengths())).astype(np.int32), summaries
        )

    length_expr = f"int(greatest(length(parent_steps), length(neighbour_steps)) DIV {8 * width}) AS length"
    # Every pair has draws, but with a plain inline Spark may add a non-empty check that evaluates the UDF twice.
    return (
        pairs.withColumn(
            "inputs", compute_inputs("parent_steps", "neighbour_steps", "draws.weight")
        )
        .selectExpr(
            "parent_id",
            "neighbour_id",
            length_expr,
            "inline_outer(arrays_zip(draws, inputs))",
        )
        .select(
            "draws.sample_no",
            "parent_id",
            "neighbour_id",
            "draws.weight",
            "length",
            "inputs",
        )
    )


def _interpolate_pairs(
    parents: pa.Array, neighbours: pa.Array, weights: pa.Array, width: int
) -> Iterator[np.ndarray]:
    """Yield the interpolated steps for each weight of each pair, matching ``interpolate_steps``."""
    for *packed_pair, pair_weights in zip(
        parents, neighbours, weights.to_pylist(), strict=True
    ):
        parent, neighbour = (
            np.frombuffer(packed_steps.as_buffer()) for packed_steps in packed_pair
        )
        x, z = np.zeros((2, max(len(parent), len(neighbour))))
        x[: len(parent)], z[: len(neighbour)] = parent, neighbour
        for weight in pair_weights:
            yield (x + weight * (z - x)).reshape(-1, width)
