"""DuckDB SQL reference queries for the evaluation jobs."""

from gavelwatch.plans.inputs_sql import BID_COUNTS_CTE, LABELLED_CTE

_SCORES_CTE = f"""{LABELLED_CTE},
scores AS (
    SELECT * REPLACE (if(isnan(score), NULL, score) AS score)
    FROM run_scores JOIN experiment_runs USING (run_id) LEFT JOIN labelled USING (bidder_id)
),
final AS (SELECT * FROM scores QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)),
judged AS (SELECT * FROM final WHERE split = 'test' AND score IS NOT NULL AND outcome IS NOT NULL)"""

_CONFUSION_COUNTS_SQL = """
    count(*) FILTER (outcome = 1 AND score > threshold) AS tp,
    count(*) FILTER (outcome = 0 AND score > threshold) AS fp,
    count(*) FILTER (outcome = 1 AND score <= threshold) AS fn,
    count(*) FILTER (outcome = 0 AND score <= threshold) AS tn"""

_METRICS_SQL = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

_CURVE_CTE = f"""
curve AS (
    SELECT *, {_METRICS_SQL} FROM (
        SELECT DISTINCT run_id, model_type, score AS threshold,
            count(*) FILTER (outcome = 1) OVER whole - count(*) FILTER (outcome = 1) OVER upto AS tp,
            count(*) FILTER (outcome = 0) OVER whole - count(*) FILTER (outcome = 0) OVER upto AS fp,
            count(*) FILTER (outcome = 1) OVER upto AS fn, count(*) FILTER (outcome = 0) OVER upto AS tn
        FROM judged WINDOW whole AS (PARTITION BY run_id), upto AS (PARTITION BY run_id ORDER BY score)
    )
)"""


def _with_losses(source: str) -> str:
    return f"""(
    SELECT *, 0.75 * (1 - exp(-b)) ** 2 * b AS focal FROM (
        SELECT *, CASE WHEN p < exp(-100) THEN 100 ELSE -ln(p) END AS b
        FROM (SELECT *, CASE outcome WHEN 1 THEN score WHEN 0 THEN 1 - score END AS p FROM {source})
        WHERE model_type = 'classifier'
    ))"""


THRESHOLD_DECISIONS = f"""
WITH {_SCORES_CTE}
SELECT DISTINCT run_id, bidder_id, split, score, threshold, (score > threshold)::INT AS decision FROM final
"""

PREDICTION_SUMMARY = f"""
WITH {_SCORES_CTE}
SELECT run_id, count(*) FILTER (score > threshold) AS flagged, count(*) FILTER (score <= threshold) AS not_flagged,
    count(*) - count(score) AS missing, avg(score) AS mean_score, max(score) AS max_score, min(score) AS min_score
FROM final GROUP BY run_id
"""

LOSS_METRICS = f"""
WITH {_SCORES_CTE}
SELECT run_id, epoch, split, count(*) AS row_count, avg(b) AS cross_entropy,
    avg(if(outcome = 1, 18.35, 1) * b) AS weighted_cross_entropy, avg(focal) AS focal_loss,
    avg(((score > 0.5) = (outcome = 1))::INT) AS accuracy
FROM {_with_losses("scores")} WHERE b IS NOT NULL GROUP BY ALL
"""

OVERFIT_GAP = f"""
WITH {_SCORES_CTE}
SELECT *, CASE WHEN gap < 0.05 THEN 'none' WHEN gap < 0.15 THEN 'slight' WHEN gap >= 0.15 THEN 'overfit' END AS verdict
FROM (
    SELECT run_id, epoch, avg(focal) FILTER (split = 'train') AS train_loss,
        avg(focal) FILTER (split = 'test') AS test_loss, abs(train_loss - test_loss) AS gap
    FROM {_with_losses("final")} GROUP BY run_id, epoch
)
"""

THRESHOLD_SWEEP = f"""
WITH {_SCORES_CTE},
tried AS (
    SELECT run_id, score, outcome,
        unnest(if(model_type = 'classifier', [0.3, 0.4, 0.5, 0.6, 0.7], [0.5, 0.7, 0.9, 1.1, 1.3, 1.5]))::DOUBLE
            AS threshold
    FROM judged
)
SELECT *, {_METRICS_SQL} FROM (SELECT run_id, threshold, {_CONFUSION_COUNTS_SQL} FROM tried GROUP BY run_id, threshold)
"""

PRECISION_RECALL_CURVE = f"WITH {_SCORES_CTE}, {_CURVE_CTE} SELECT * FROM curve"

CLASS_REPORT = f"""
WITH {_SCORES_CTE},
counts AS (SELECT run_id, {_CONFUSION_COUNTS_SQL} FROM judged GROUP BY run_id),
classes AS (
    SELECT run_id, row_name, tp + fn AS support, {_METRICS_SQL}, (tp + tn) / (tp + fp + fn + tn) AS accuracy
    FROM (
        SELECT run_id, 'bot' AS row_name, tp, fp, fn, tn FROM counts
        UNION ALL SELECT run_id, 'human', tn, fn, fp, tp FROM counts
    )
)
SELECT * FROM classes
UNION ALL
SELECT run_id, 'macro', sum(support)::BIGINT, avg(precision), avg(recall), avg(f1), max(accuracy)
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', sum(support)::BIGINT, sum(support * precision) / sum(support),
    sum(support * recall) / sum(support), sum(support * f1) / sum(support), max(accuracy)
FROM classes GROUP BY run_id
"""

ERROR_SEPARATION = f"""
WITH {_SCORES_CTE}
SELECT run_id, count(*) FILTER (outcome = 0) AS humans, count(*) FILTER (outcome = 1) AS bots,
    avg(score) FILTER (outcome = 0) AS human_mean, stddev_pop(score) FILTER (outcome = 0) AS human_std,
    avg(score) FILTER (outcome = 1) AS bot_mean, stddev_pop(score) FILTER (outcome = 1) AS bot_std,
    bot_mean / nullif(human_mean, 0) AS ratio
FROM judged WHERE model_type = 'autoencoder' GROUP BY run_id
"""

ERROR_HISTOGRAM = f"""
WITH {_SCORES_CTE},
ranges AS (
    SELECT run_id, outcome, min(score) - if(min(score) = max(score), 0.5, 0) AS low,
        max(score) + if(min(score) = max(score), 0.5, 0) AS high
    FROM judged WHERE model_type = 'autoencoder' GROUP BY run_id, outcome
),
counted AS (
    SELECT run_id, outcome, least(floor((50 * (score - low)) / (high - low)), 49)::INT AS bin, count(*) AS n
    FROM judged JOIN ranges USING (run_id, outcome) GROUP BY ALL
)
SELECT run_id, outcome, bin, low + bin * (high - low) / 50 AS lower_edge,
    low + (bin + 1) * (high - low) / 50 AS upper_edge, coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counted USING (run_id, outcome, bin)
"""

MODEL_COMPARISON = f"""
WITH {_SCORES_CTE},
once AS (SELECT DISTINCT * FROM judged),
paired AS (
    SELECT own.*, rival.score > rival.threshold AS rival_flags,
        if(own.model_type = 'classifier', own.run_id, rival.run_id) AS classifier_run_id,
        if(own.model_type = 'classifier', rival.run_id, own.run_id) AS autoencoder_run_id
    FROM once own JOIN once rival ON own.bidder_id = rival.bidder_id AND own.model_type != rival.model_type
)
SELECT * EXCLUDE (only_caught), {_METRICS_SQL}, only_caught FROM (
    SELECT classifier_run_id, autoencoder_run_id, model_type, {_CONFUSION_COUNTS_SQL},
        count(*) FILTER (outcome = 1 AND score > threshold AND NOT rival_flags) AS only_caught
    FROM paired GROUP BY ALL
)
"""

EXPERIMENT_LEADERBOARD = f"""
WITH {_SCORES_CTE}, {_CURVE_CTE},
own AS (SELECT run_id, {_METRICS_SQL} FROM (SELECT run_id, {_CONFUSION_COUNTS_SQL} FROM judged GROUP BY run_id)),
best AS (
    SELECT run_id, f1 AS best_f1, threshold AS best_threshold
    FROM curve QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold) = 1
),
ranked AS (
    SELECT run_id, outcome,
        rank() OVER (PARTITION BY run_id ORDER BY score) + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2 AS place
    FROM judged
),
areas AS (
    SELECT run_id, (sum(outcome * place) - sum(outcome) * (sum(outcome) + 1) / 2)
        / nullif(sum(outcome) * sum(1 - outcome), 0) AS auc
    FROM ranked GROUP BY run_id
)
SELECT run_id, run_name, f1, best_f1, best_threshold, auc,
    if(f1 IS NULL, NULL, 1 + (SELECT count(*) FROM own other WHERE other.f1 > own.f1))::INT AS rank
FROM experiment_runs LEFT JOIN own USING (run_id) LEFT JOIN best USING (run_id) LEFT JOIN areas USING (run_id)
"""

ERRORS_BY_BID_COUNT = f"""
WITH {_SCORES_CTE}, {BID_COUNTS_CTE}
SELECT *, coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(fp / nullif(fp + tn, 0), 0) AS false_alarm_rate
FROM (
    SELECT run_id,
        CASE WHEN total_bids > 500 THEN '501+' WHEN total_bids >= 100 THEN '100-500'
            WHEN total_bids >= 10 THEN '10-99' WHEN total_bids >= 1 THEN '1-9' ELSE '0' END AS band,
        {_CONFUSION_COUNTS_SQL}
    FROM judged LEFT JOIN bid_counts USING (bidder_id) GROUP BY ALL
)
"""

SPLIT_LEAKAGE = f"""
WITH {_SCORES_CTE}
SELECT *, leaked_test_rows / nullif(test_rows, 0) AS leaked_share FROM (
    SELECT run_id, count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
        count(DISTINCT bidder_id) FILTER (is_leaked) AS leaked_bidders,
        count(DISTINCT bidder_id) FILTER (is_leaked AND outcome = 1) AS leaked_bots,
        count(*) FILTER (is_leaked AND split = 'test') AS leaked_test_rows
    FROM (SELECT *, count(DISTINCT split) OVER (PARTITION BY run_id, bidder_id) = 2 AS is_leaked FROM final)
    GROUP BY run_id
)
"""
