"""Stratified splits, folds, oversampling and class weights, with exact counts and deterministic sampling.

Every function takes one row per bidder, with ``bidder_id`` and ``outcome``, and scans it several
times, so pass a materialized table.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavelwatch.config import BOT, HUMAN, SEED
from gavelwatch.functions.draws import random_bits, random_choice
from gavelwatch.functions.sql import double, to_columns, comma_join
from gavelwatch.operators.labels import get_class_sizes, filter_by_class
from gavelwatch.operators.ordering import add_row_numbers

TEST_SHARE = Fraction(1, 5)
NUM_FOLDS = 5

# Random oversampling draws 500 bots for every 103 real ones.
OVERSAMPLING_FACTOR = Fraction(500, 103)


def compute_holdout_sizes(
    human_count: int, bot_count: int, share: Fraction = TEST_SHARE
) -> tuple[int, int]:
    """Return the number of humans and bots in the holdout set.

    Rows are allocated in proportion to class size. A leftover row goes to the class with the larger
    remainder, and to the bots on a tie.
    """
    total = human_count + bot_count
    if not total:
        return 0, 0
    holdout_size = math.ceil(total * share)
    holdout_bots = math.floor(
        Fraction(holdout_size * bot_count, total) + Fraction(1, 2)
    )
    return holdout_size - holdout_bots, holdout_bots


def shuffle_within_classes(
    bidders: DataFrame, purpose: str, seed: int = SEED
) -> DataFrame:
    """Return each bidder's random sort key (``draw``) and 1-based rank by it within their class (``place``)."""
    randomized_df = bidders.selectExpr(
        "bidder_id", "outcome", f"{random_bits('bidder_id', purpose, seed)} AS draw"
    )
    return add_row_numbers(randomized_df, ["outcome"], ["draw", "bidder_id"], "place")


def assign_split(
    bidders: DataFrame, share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column, 'train' or 'test', stratified by class."""
    test_humans, test_bots = compute_holdout_sizes(*get_class_sizes(bidders), share)
    split_index = _split_index(
        bidders, {HUMAN: [test_humans + 1], BOT: [test_bots + 1]}, "split", seed
    )
    return bidders.withColumn(
        "split", F.when(split_index == 0, "test").otherwise("train")
    )


def assign_folds(
    bidders: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column, stratified by class."""
    human_count, bot_count = get_class_sizes(bidders)
    # Leftover humans go to early folds and leftover bots to late ones, which balances the fold sizes.
    start_ranks = {
        HUMAN: [
            math.ceil(Fraction(human_count * fold, folds)) + 1
            for fold in range(1, folds)
        ],
        BOT: [
            math.floor(Fraction(bot_count * fold, folds)) + 1
            for fold in range(1, folds)
        ],
    }
    return bidders.withColumn(
        "fold", _split_index(bidders, start_ranks, "fold", seed) + 1
    )


def add_class_weights(bidders: DataFrame) -> DataFrame:
    """Add ``weight``: 1 for humans, and for bots the value that gives both classes equal total weight."""
    human_count, bot_count = get_class_sizes(bidders)
    bot_weight = human_count / bot_count if human_count and bot_count else 1.0
    return bidders.selectExpr(
        "*", f"if(outcome = {BOT}, {double(bot_weight)}, 1D) AS weight"
    )


def draw_copies(
    training: DataFrame, factor: Fraction = OVERSAMPLING_FACTOR, seed: int = SEED
) -> DataFrame:
    """Add ``copies``: 1 for a human, and for a bot the number of times it is sampled with replacement."""
    bots = filter_by_class(training, BOT)
    bot_count = bots.count()
    counts_by_rank = (
        training.sparkSession.range(math.ceil(bot_count * factor))
        .selectExpr(f"{random_choice('id', 'copy', seed, max(bot_count, 1))} AS place")
        .groupBy("place")
        .agg(*to_columns("count(*) AS picks"))
    )
    sampled_bots = (
        shuffle_within_classes(bots, "copy", seed)
        .join(counts_by_rank, "place")
        .select("bidder_id", "picks")
    )
    return training.join(sampled_bots, "bidder_id", "left").selectExpr(
        *training.columns, f"if(outcome = {BOT}, nvl(picks, 0L), 1L) AS copies"
    )


def explode_copies(copies_df: DataFrame) -> DataFrame:
    """Explode the output of ``draw_copies`` into one row per copy, numbered in ``copy_no``."""
    return copies_df.filter("copies > 0").selectExpr(
        "* EXCEPT (copies)", "explode(sequence(1L, copies)) AS copy_no"
    )


def _split_index(
    bidders: DataFrame, start_ranks: dict[int, list[int]], purpose: str, seed: int
) -> Column:
    """Return a bidder's 0-based split index, given the per-class ranks at which later splits start.

    Only the sort keys at those boundaries are collected. Each row compares its own sort key with
    them, so the rest of the row is neither shuffled nor joined.
    """
    is_boundary = " OR ".join(
        f"outcome = {outcome} AND place IN ({comma_join(map(str, ranks))})"
        for outcome, ranks in start_ranks.items()
    )
    boundaries = (
        shuffle_within_classes(bidders, purpose, seed)
        .filter(is_boundary)
        .selectExpr("outcome", "draw", "hex(bidder_id)")
    )
    draw_expr = random_bits("bidder_id", purpose, seed)
    boundary_checks = (
        f"int(outcome = {outcome} AND ({draw_expr} > {draw}L OR {draw_expr} = {draw}L AND hex(bidder_id) >= '{hex_id}'))"
        for outcome, draw, hex_id in boundaries.collect()
    )
    return F.expr(" + ".join(["0", *boundary_checks]))
