"""Input loading and preparation shared across jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.operators.encoding import fit_dictionary
from gavelwatch.operators.labels import filter_labelled, get_labelled_bidders
from gavelwatch.operators.scaling import Scaler, fit_scaler
from gavelwatch.operators.sequences import (
    build_steps,
    collect_sequences,
    sample_bid_log,
    explode_steps,
)
from gavelwatch.operators.skew import SharedSample
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.store import Version
from gavelwatch.sources.tables import read_tables


@dataclass(frozen=True)
class LabelledLog:
    """The bid log, its sample, the labels and a materialized encoding dictionary fitted on labelled bidders' bids."""

    bids: DataFrame
    sample: SharedSample
    labels: DataFrame
    dictionary: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, output_version: Version | None = None
    ) -> "LabelledLog":
        """Build a ``LabelledLog`` from the bid and label tables in ``data_dir``."""
        return cls.of(
            *read_tables(spark, data_dir, "bids", "bidder_labels"), output_version
        )

    @classmethod
    def of(
        cls,
        bids_df: DataFrame,
        labels_df: DataFrame,
        output_version: Version | None = None,
    ) -> "LabelledLog":
        """Build a ``LabelledLog``, fitting the encoding dictionary and writing it to ``output_version`` if given."""
        sample = sample_bid_log(bids_df)
        dictionary_df = fit_dictionary(filter_labelled(bids_df, labels_df, sample))
        return cls(
            bids_df,
            sample,
            labels_df,
            (
                output_version.write("dictionary", dictionary_df)
                if output_version
                else materialize(dictionary_df)
            ),
        )

    def steps(self) -> DataFrame:
        """Return the sequence steps of all labelled bidders, with their ``outcome``."""
        return build_steps(
            self.bids,
            get_labelled_bidders(self.labels),
            self.dictionary,
            like=self.sample,
        )

    def sequences(self) -> DataFrame:
        """Return one sequence per labelled bidder with at least one bid."""
        return collect_sequences(self.steps(), ["bidder_id", "outcome"])

    def stored_sequences(self) -> DataFrame:
        """Materialize ``sequences`` without ``bid_ids``, for jobs that read them multiple times."""
        return materialize(self.sequences().drop("bid_ids"))


def load_sequences_and_scaler(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scaler]:
    """Return the materialized labelled sequences and a scaler fitted on all of them."""
    sequences_df = LabelledLog.read(spark, data_dir).stored_sequences()
    return sequences_df, fit_scaler(explode_steps(sequences_df))
