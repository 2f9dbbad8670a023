"""Reference queries for the jobs whose output can be fully expressed in SQL."""

from gavelwatch.plans import (
    evaluation,
    evaluation_sql,
    ingestion,
    ingestion_sql,
    maintenance,
    maintenance_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scaling,
    scaling_sql,
    sequences,
    sequences_sql,
    validation,
    validation_sql,
)
from gavelwatch.streaming import results_sql
from gavelwatch.streaming.bursts import stream_bid_bursts
from gavelwatch.streaming.ingestion import stream_ingest_bid_files
from gavelwatch.streaming.sequences import stream_sequences
from gavelwatch.streaming.summaries import (
    stream_auction_activity,
    stream_bidder_profile,
    stream_validation_counts,
)

REFERENCE_QUERIES = {
    ingestion.ingest_bid_files: ingestion_sql.ACCEPTED_BIDS,
    ingestion.ingest_bidder_files: ingestion_sql.ACCEPTED_BIDDERS,
    validation.inspect_tables: validation_sql.TABLE_SHAPES,
    validation.validate_tables: validation_sql.VALIDATION_REPORT,
    validation.duplicate_bids: validation_sql.DUPLICATE_BIDS,
    validation.profile_csv_files: ingestion_sql.CSV_PROFILES,
    sequences.labelled_bids: sequences_sql.LABELLED_BIDS,
    sequences.bids_with_labels: sequences_sql.BIDS_WITH_LABELS,
    sequences.category_dictionary: sequences_sql.CATEGORY_DICTIONARY,
    sequences.encode_bids: sequences_sql.ENCODED_BIDS,
    sequences.dictionary_drift: sequences_sql.DICTIONARY_DRIFT,
    sequences.bid_features: sequences_sql.BID_FEATURES,
    sequences.earliest_bids: sequences_sql.EARLIEST_BIDS,
    sequences.build_labelled_sequences: sequences_sql.LABELLED_SEQUENCES,
    sequences.sequence_build_report: sequences_sql.SEQUENCE_BUILD_REPORT,
    sequences.roster_sequences: sequences_sql.ROSTER_SEQUENCES,
    profiling.category_cardinality: profiling_sql.CATEGORY_CARDINALITY,
    profiling.class_balance: profiling_sql.CLASS_BALANCE,
    profiling.gap_stats: profiling_sql.GAP_STATS,
    profiling.repeat_rates: profiling_sql.REPEAT_RATES,
    profiling.sequence_length_stats: profiling_sql.SEQUENCE_LENGTH_STATS,
    profiling.truncation_coverage: profiling_sql.TRUNCATION_COVERAGE,
    profiling.hour_of_day_profile: profiling_sql.HOUR_OF_DAY_PROFILE,
    profiling.bidder_profile: profiling_sql.BIDDER_PROFILE,
    profiling.bidder_rhythm: profiling_sql.BIDDER_TIMING_STATS,
    profiling.feature_separation: profiling_sql.FEATURE_SEPARATION,
    profiling.bot_share_per_auction: profiling_sql.BOT_SHARE_PER_AUCTION,
    profiling.auction_bid_velocity: profiling_sql.AUCTION_BID_VELOCITY,
    profiling.ip_reuse: profiling_sql.IP_REUSE,
    profiling.shared_ip_groups: profiling_sql.SHARED_IP_GROUPS,
    scaling.scaler_statistics: scaling_sql.SCALER_STATISTICS,
    scaling.scaled_step_matrix: scaling_sql.SCALED_STEP_MATRIX,
    scaling.flat_scaled_roster: scaling_sql.FLAT_SCALED_ROSTER,
    scaling.position_encoded_steps: scaling_sql.POSITION_ENCODED_STEPS,
    scaling.mean_pooled_sequences: scaling_sql.MEAN_POOLED_SEQUENCES,
    scaling.scaling_check: scaling_sql.SCALING_CHECK,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    preparation.bot_neighbours: preparation_sql.BOT_NEIGHBOURS,
    evaluation.threshold_decisions: evaluation_sql.THRESHOLD_DECISIONS,
    evaluation.prediction_summary: evaluation_sql.PREDICTION_SUMMARY,
    evaluation.loss_metrics: evaluation_sql.LOSS_METRICS,
    evaluation.overfit_gap: evaluation_sql.OVERFIT_GAP,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_CURVE,
    evaluation.class_report: evaluation_sql.CLASS_REPORT,
    evaluation.error_separation: evaluation_sql.ERROR_SEPARATION,
    evaluation.error_histogram: evaluation_sql.ERROR_HISTOGRAM,
    evaluation.model_comparison: evaluation_sql.MODEL_COMPARISON,
    evaluation.experiment_leaderboard: evaluation_sql.EXPERIMENT_LEADERBOARD,
    evaluation.errors_by_bid_count: evaluation_sql.ERRORS_BY_BID_COUNT,
    evaluation.split_leakage_audit: evaluation_sql.SPLIT_LEAKAGE,
    maintenance.extend_category_dictionary: maintenance_sql.EXTENDED_DICTIONARY,
    maintenance.upsert_sequence_store: maintenance_sql.MERGED_SEQUENCES,
    maintenance.merge_label_updates: maintenance_sql.MERGED_LABELS,
    stream_ingest_bid_files: results_sql.FILE_INGESTION_COUNTS,
    stream_validation_counts: results_sql.DAILY_VALIDATION_COUNTS,
    stream_bidder_profile: results_sql.BIDDER_PROFILES,
    stream_auction_activity: results_sql.HOURLY_AUCTION_ACTIVITY,
    stream_bid_bursts: results_sql.BID_BURSTS,
    stream_sequences: results_sql.EARLIEST_STEPS,
}
