"""SQL expressions for losses and classification metrics over the ``score`` and ``outcome`` columns."""

from gavelwatch.functions.sql import double, safe_divide

# Focal loss parameters (Lin et al., 2017). The same alpha applies to both classes.
FOCAL_ALPHA = 0.75
FOCAL_GAMMA = 2

# Cap on the loss, which would otherwise be infinite for a fully confident wrong prediction.
MAX_CROSS_ENTROPY = 100.0

# Class weight of bots relative to humans in the weighted loss of logged runs.
BOT_LOSS_WEIGHT = 18.35

# Train/test loss gaps at which a model is reported as slightly overfit and as overfit.
SLIGHT_OVERFIT_GAP = 0.05
OVERFIT_GAP = 0.15

# Spark treats NaN as greater than any number, so it must be excluded before any comparison.
HAS_SCORE = "(score IS NOT NULL AND NOT isnan(score))"

IS_FLAGGED = "(score > threshold)"

# ln(0) is null and `least` ignores nulls, so the cap applies in that case.
CROSS_ENTROPY = f"least(0D - if(outcome = 1, ln(score), log1p(-score)), {double(MAX_CROSS_ENTROPY)})"
FOCAL_LOSS = f"{double(FOCAL_ALPHA)} * pow(1 - exp(-{CROSS_ENTROPY}), {FOCAL_GAMMA}) * {CROSS_ENTROPY}"
IS_CORRECT = "int(int(score > 0.5D) = outcome)"

CONFUSION_COUNTS = (
    f"count_if(outcome = 1 AND {IS_FLAGGED}) AS tp",
    f"count_if(outcome = 0 AND {IS_FLAGGED}) AS fp",
    f"count_if(outcome = 1 AND NOT {IS_FLAGGED}) AS fn",
    f"count_if(outcome = 0 AND NOT {IS_FLAGGED}) AS tn",
)

PRECISION = safe_divide("tp", "tp + fp")
RECALL = safe_divide("tp", "tp + fn")
F1 = safe_divide("2 * tp", "2 * tp + fp + fn")
RATES = (f"{PRECISION} AS precision", f"{RECALL} AS recall", f"{F1} AS f1")

_GAP = "abs(train_loss - test_loss)"
LOSS_GAP = f"{_GAP} AS gap"
OVERFIT_VERDICT = f"""
    CASE
        WHEN {_GAP} < {double(SLIGHT_OVERFIT_GAP)} THEN 'none'
        WHEN {_GAP} < {double(OVERFIT_GAP)} THEN 'slight'
        WHEN {_GAP} IS NOT NULL THEN 'overfit'
    END AS verdict"""


def decision(threshold: float) -> str:
    """Predict 1 (bot) if the score is strictly above the threshold, else 0; null if the score is null or NaN."""
    return f"if({HAS_SCORE}, int(score > {double(threshold)}), NULL) AS decision"
