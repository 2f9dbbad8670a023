"""Training data preparation jobs: train/test splitting and class imbalance handling."""

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.config import BOT, MAX_LEN
from gavelwatch.models.training import TrainingData
from gavelwatch.operators import sampling
from gavelwatch.operators.labels import get_active_labelled_bidders, filter_by_class
from gavelwatch.operators.neighbours import find_nearest_neighbours
from gavelwatch.operators.scaling import (
    ALL_FEATURES,
    Scaler,
    compute_cell_statistics,
    scale_and_pad,
    scale_sequences,
)
from gavelwatch.operators.sequences import (
    flatten_sequences,
    pad_sequences,
    explode_steps,
)
from gavelwatch.operators.smote import synthesize_bots
from gavelwatch.plans.inputs import LabelledLog, load_sequences_and_scaler
from gavelwatch.session import map_concurrently
from gavelwatch.sources.frames import union_all
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.store import get_output_store
from gavelwatch.sources.tables import read_tables

__all__ = [
    "approx_bot_neighbours",
    "bot_neighbours",
    "class_weights",
    "prepare_training_set",
    "random_oversample",
    "stratified_split",
    "synthetic_bots",
]


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, stratified 80/20 train/test split of the labelled bidders that have bids."""
    return sampling.assign_split(_materialize_labelled_bidders(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a class weight to each labelled bidder with bids so bots and humans contribute equally to the loss."""
    return sampling.add_class_weights(_materialize_labelled_bidders(spark, data_dir))


def random_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample training bots with replacement and return each bidder's copy count; the test split is unchanged.

    The oversampled training set, with one row per copy, is written to ``training``.
    """
    bidders = stratified_split(spark, data_dir)
    test_bidders = bidders.filter("split = 'test'").selectExpr("*", "1L AS copies")
    with get_output_store(spark, output_dir, "oversampled").publish() as version:
        copy_counts = version.write(
            "copies",
            sampling.draw_copies(bidders.filter("split = 'train'")).unionByName(
                test_bidders
            ),
        )
        version.write(
            "training", sampling.explode_copies(copy_counts.filter("split = 'train'"))
        )
    return copy_counts


def bot_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each labelled bot's five exact nearest neighbours among bots, by distance over the full sequence."""
    sequences, scaler = load_sequences_and_scaler(spark, data_dir)
    return find_nearest_neighbours(filter_by_class(sequences, BOT), scaler.scale)


def approx_bot_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each labelled bot's five approximate nearest neighbours among bots, at near-linear cost in the bot count."""
    sequences, scaler = load_sequences_and_scaler(spark, data_dir)
    return find_nearest_neighbours(
        filter_by_class(sequences, BOT), scaler.scale, exact=False
    )


def synthetic_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate enough synthetic bots with SMOTE to balance the classes, as scaled and flattened sequences."""
    sequences, scaler = load_sequences_and_scaler(spark, data_dir)
    return flatten_sequences(scale_and_pad(synthesize_bots(sequences, scaler), scaler))


def prepare_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write model inputs without train/test leakage, and return the counts and cell statistics of each dataset.

    The datasets are ``train``, ``test``, ``humans`` (from the training split) and ``balanced`` (the
    training split plus synthetic bots). Load them with ``read_training_set``. The category dictionary and
    scaler are also stored, so a model trained externally on these datasets can be served by ``score_with_models``.
    """
    log = LabelledLog.read(spark, data_dir)
    data = TrainingData.split(log.stored_sequences())
    datasets = {
        "train": data.training,
        "test": data.test,
        "humans": data.humans,
        "balanced": data.examples().filter("split = 'train'"),
    }
    with get_output_store(spark, output_dir, "training_set").publish() as version:
        version.write("scaler", data.scaler.to_frame(spark).coalesce(1))
        version.write("dictionary", log.dictionary)

        def write_and_summarize(name: str) -> DataFrame:
            return _summarize_training_set(
                name,
                version.write(name, scale_sequences(datasets[name], data.scaler)),
                data.scaler,
            )

        return union_all(map_concurrently(spark, write_and_summarize, datasets))


def read_training_set(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a dataset written by ``prepare_training_set``, restoring its scaled padding from the stored scaler."""
    version = get_output_store(spark, output_dir, "training_set").latest()
    return pad_sequences(
        version.read(name), Scaler.from_frame(version.read("scaler")).padding
    )


def _materialize_labelled_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        get_active_labelled_bidders(
            *read_tables(spark, data_dir, "bids", "bidder_labels")
        )
    )


def _summarize_training_set(
    name: str, scaled_sequences: DataFrame, scaler: Scaler
) -> DataFrame:
    counts = scaled_sequences.selectExpr(
        "count_if(outcome = 0)", "count_if(outcome = 1)", "count_if(bidder_id IS NULL)"
    )
    human_count, bot_count, synthetic_count = counts.collect()[0]
    return (
        compute_cell_statistics(
            explode_steps(scaled_sequences), (human_count + bot_count) * MAX_LEN, scaler
        )
        .filter(f"feature = '{ALL_FEATURES}'")
        .selectExpr(
            f"'{name}' AS set_name",
            f"{human_count}L AS humans",
            f"{bot_count}L AS bots",
            f"{synthetic_count}L AS synthetic",
            "mean AS cell_mean",
            "std AS cell_std",
        )
    )
