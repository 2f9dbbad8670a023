"""Semi-supervised learning from unlabelled bidders using class-balanced self-training (Lee, 2013; Zou et al., 2018).

Each round pseudo-labels every unlabelled bidder with the current model and refits, moving the decision boundary into
low-density regions. Pseudo-labels are weighted by model confidence, and each class's total pseudo-label weight is
capped at a fixed share, so neither their number nor their class imbalance overwhelms the true labels.
"""

from pyspark.sql import DataFrame

from gavelwatch.config import BOT, HUMAN
from gavelwatch.functions.sql import double
from gavelwatch.models.classifier import SummaryClassifier
from gavelwatch.models.linear import probability, fit_logistic_path

# Total pseudo-label weight relative to total true-label weight, for each round.
PSEUDO_LABEL_WEIGHTS = (0.1, 0.3, 0.5)


def self_train(
    baseline: SummaryClassifier, labelled: DataFrame, unlabelled: DataFrame
) -> SummaryClassifier:
    """Refine a model fitted to materialized ``(example_id, outcome, inputs)`` rows with materialized unlabelled rows."""
    model = baseline
    labelled_weight = labelled.count()
    weighted_labelled = labelled.selectExpr(
        "example_id", "outcome", "inputs", "1D AS weight"
    )
    for weight_ratio in PSEUDO_LABEL_WEIGHTS:
        scored = unlabelled.selectExpr(
            "example_id", "inputs", f"{probability(model.tensors['terms'])} AS score"
        )
        pseudo_labelled = scored.selectExpr(
            "*", "int(score > 0.5D) AS outcome", "abs(2 * score - 1) AS certainty"
        )
        certainty_by_class = dict(
            pseudo_labelled.groupBy("outcome").sum("certainty").collect()
        )
        human_scale, bot_scale = (
            double(
                weight_ratio
                * labelled_weight
                / 2
                / (certainty_by_class.get(outcome) or 1)
            )
            for outcome in (HUMAN, BOT)
        )
        weight_expr = f"certainty * least(if(outcome = {BOT}, {bot_scale}, {human_scale}), 1D) AS weight"
        combined = weighted_labelled.union(
            pseudo_labelled.selectExpr("example_id", "outcome", "inputs", weight_expr)
        )
        model = SummaryClassifier(
            {"terms": fit_logistic_path(combined, "example_id")[-1]}
        )
    return model
