"""Select evaluation rows from experiment score logs and compare runs."""

from pyspark.sql import DataFrame

from gavelwatch.config import AUTOENCODER, CLASSIFIER
from gavelwatch.functions import metrics
from gavelwatch.functions.sql import to_columns, safe_divide
from gavelwatch.operators.bidders import count_bids_per_bidder
from gavelwatch.operators.evaluation import ranking_quality
from gavelwatch.operators.labels import attach_labels, with_outcome
from gavelwatch.operators.skew import lookup_join, size_in_bytes

_ACTIVITY_BAND_EXPR = """
    CASE
        WHEN total_bids IS NULL THEN '0'
        WHEN total_bids < 10 THEN '1-9'
        WHEN total_bids < 100 THEN '10-99'
        WHEN total_bids <= 500 THEN '100-500'
        ELSE '501+'
    END"""

_CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def get_final_epoch_scores(
    scores: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Return the scores of each run's final epoch. If ``runs`` is given, keep only those runs and add their columns."""
    final_epochs = scores.groupBy("run_id").agg(*to_columns("max(epoch) AS epoch"))
    if runs is None:
        return lookup_join(scores, final_epochs, ["run_id", "epoch"], "inner")
    final_epochs = final_epochs.join(runs, "run_id")
    return lookup_join(
        scores,
        final_epochs,
        ["run_id", "epoch"],
        "inner",
        dimension_bytes=size_in_bytes(runs),
    )


def get_labelled_test_scores(
    scores: DataFrame, runs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the final-epoch test rows that have a score and a labelled bidder, with their ``outcome``."""
    is_scored_test_row = f"split = 'test' AND {metrics.HAS_SCORE}"
    return attach_labels(
        get_final_epoch_scores(scores, runs).filter(is_scored_test_row),
        labels,
        "inner",
        like=scores.filter(is_scored_test_row),
    )


def rank_runs(labelled_scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Return all runs with their F1, best F1, AUC and rank. These are null for runs without usable scores."""
    return runs.join(
        ranking_quality(labelled_scores, ["run_id"]), "run_id", "left"
    ).selectExpr(
        "run_id",
        "run_name",
        "f1",
        "best_f1",
        "best_threshold",
        "auc",
        "if(f1 IS NULL, NULL, rank() OVER (ORDER BY f1 DESC NULLS LAST)) AS rank",
    )


def compare_model_types(labelled_scores: DataFrame) -> DataFrame:
    """Compare each classifier run with each autoencoder run on the bidders that both have scored.

    Bidders with the same outcome and the same predictions in every run are aggregated first, so runs
    are paired once per prediction pattern rather than once per bidder.
    """

    def collect_predictions(model_type: str) -> str:
        prediction_expr = f"if(model_type = '{model_type}', struct(run_id, {metrics.IS_FLAGGED} AS flagged), NULL)"
        return f"sort_array(collect_set({prediction_expr})) AS {model_type}s"

    unpivot_expr = f"stack(2, '{CLASSIFIER}', c.flagged, a.flagged, '{AUTOENCODER}', a.flagged, c.flagged)"
    return (
        labelled_scores.groupBy("bidder_id", "outcome")
        .agg(
            *to_columns(
                collect_predictions(CLASSIFIER), collect_predictions(AUTOENCODER)
            )
        )
        .groupBy("outcome", "classifiers", "autoencoders")
        .agg(*to_columns("count(*) AS bidders"))
        .selectExpr("*", "explode(classifiers) AS c")
        .selectExpr("*", "explode(autoencoders) AS a")
        .selectExpr(
            "c.run_id AS classifier_run_id",
            "a.run_id AS autoencoder_run_id",
            f"{unpivot_expr} AS (model_type, flagged, rival_flagged)",
            "if(outcome = 1, bidders, 0) AS bots",
            "if(outcome = 0, bidders, 0) AS humans",
        )
        .groupBy("classifier_run_id", "autoencoder_run_id", "model_type")
        .agg(
            *to_columns(
                "sum(if(flagged, bots, 0)) AS tp",
                "sum(if(flagged, humans, 0)) AS fp",
                "sum(if(flagged, 0, bots)) AS fn",
                "sum(if(flagged, 0, humans)) AS tn",
                "sum(if(flagged AND NOT rival_flagged, bots, 0)) AS only_caught",
            )
        )
        .selectExpr("* EXCEPT (only_caught)", *metrics.RATES, "only_caught")
    )


def audit_split_leakage(final_scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Count, per run, the bidders present in both the train and test splits, and the test rows affected."""
    split_counts = final_scores.groupBy("run_id", "bidder_id").agg(
        *to_columns(
            "count_if(split = 'train') AS trained", "count_if(split = 'test') AS tested"
        )
    )
    return (
        with_outcome(split_counts, labels)
        .selectExpr("*", "trained > 0 AND tested > 0 AS is_leaked")
        .groupBy("run_id")
        .agg(
            *to_columns(
                "sum(trained) AS train_rows",
                "sum(tested) AS test_rows",
                "count_if(is_leaked) AS leaked_bidders",
                "count_if(is_leaked AND outcome = 1) AS leaked_bots",
                "sum(if(is_leaked, tested, 0)) AS leaked_test_rows",
            )
        )
        .selectExpr("*", "try_divide(leaked_test_rows, test_rows) AS leaked_share")
    )


def compute_confusion_by_activity(
    labelled_scores: DataFrame, bids: DataFrame
) -> DataFrame:
    """Compute confusion counts, recall and false alarm rate per run, bucketed by each bidder's bid count."""
    return (
        labelled_scores.groupBy("run_id", "bidder_id")
        .agg(*to_columns(*metrics.CONFUSION_COUNTS))
        .join(count_bids_per_bidder(bids), "bidder_id", "left")
        .selectExpr("*", f"{_ACTIVITY_BAND_EXPR} AS band")
        .groupBy("run_id", "band")
        .agg(
            *to_columns(
                *(f"sum({column}) AS {column}" for column in _CONFUSION_COLUMNS)
            )
        )
        .selectExpr(
            "*",
            f"{metrics.RECALL} AS recall",
            f"{safe_divide('fp', 'fp + tn')} AS false_alarm_rate",
        )
    )
