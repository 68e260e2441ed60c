"""Check that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from adoptgauge.queries import (
    behaviour,
    behaviour_sql,
    features,
    features_sql,
    intake,
    intake_sql,
    modelling,
    modelling_sql,
    monitoring,
    monitoring_sql,
    runs,
    runs_sql,
    scores,
    scores_sql,
    segments,
    segments_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    intake.curate_raw_tables: intake_sql.CURATION_REPORT,
    intake.activity_timeline: intake_sql.ACTIVITY_TIMELINE,
    intake.raw_quality_report: intake_sql.COLUMN_PROFILE,
    intake.orphan_customer_ids: intake_sql.ORPHAN_IDS,
    intake.resent_rows_report: intake_sql.RESENT_ROWS,
    intake.late_arrival_profile: intake_sql.ARRIVAL_DELAYS,
    intake.delivery_volume_check: intake_sql.DELIVERY_VOLUMES,
    intake.approx_heavy_customers: intake_sql.HEAVY_CUSTOMERS,
    intake.customer_master_upsert: intake_sql.CUSTOMER_MASTER,
    intake.customer_attribute_history: intake_sql.ATTRIBUTE_HISTORY,
    intake.trade_corrections_merge: intake_sql.CURRENT_ORDERS,
    features.build_features: features_sql.DELIVERY_FEATURES,
    features.rolling_features: features_sql.TRAILING_FEATURES,
    features.rolling_features_backfill: features_sql.TRAILING_FEATURES_OF_ALL_DAYS,
    features.auth_features: features_sql.AUTH_FEATURES,
    features.feature_consistency_audit: features_sql.BROKEN_FEATURE_RULES,
    behaviour.session_summary: behaviour_sql.SESSION_SUMMARY,
    behaviour.customer_recency: behaviour_sql.CUSTOMER_RECENCY,
    behaviour.channel_migration: behaviour_sql.CHANNEL_MIGRATION,
    behaviour.trade_digital_share: behaviour_sql.TRADE_DIGITAL_SHARE,
    behaviour.ticket_resolution_routes: behaviour_sql.RESOLUTION_ROUTES,
    behaviour.webinar_login_uplift: behaviour_sql.WEBINAR_UPLIFT,
    behaviour.sign_in_failure_bursts: behaviour_sql.FAILURE_BURSTS,
    scores.score_customers: scores_sql.CUSTOMER_SCORES,
    scores.late_data_restatement: scores_sql.RESTATED_SCORES,
    scores.scores_without_repeats: scores_sql.DEDUPLICATED_SCORES,
    scores.rescore_history: scores_sql.HISTORY_SCORES,
    scores.score_breakdown: scores_sql.SCORE_BREAKDOWN,
    scores.score_formula_comparison: scores_sql.FORMULA_COMPARISON,
    scores.score_window_comparison: scores_sql.WINDOW_COMPARISON,
    scores.score_change_attribution: scores_sql.SCORE_CHANGE_ATTRIBUTION,
    scores.score_stats_series: scores_sql.SCORE_STATISTICS,
    scores.score_histogram: scores_sql.SCORE_HISTOGRAM,
    scores.score_percentile_ranks: scores_sql.PERCENTILE_RANKS,
    scores.top_score_movers: scores_sql.TOP_MOVERS,
    scores.score_by_branch_cohort: scores_sql.SCORE_BY_BRANCH_COHORT,
    modelling.scaler_fit: modelling_sql.SCALER,
    modelling.feature_correlation: modelling_sql.FEATURE_CORRELATION,
    modelling.silhouette_squared_series: modelling_sql.DAILY_SQUARED_SILHOUETTE,
    modelling.relabel_history: modelling_sql.RELABELLED_HISTORY,
    modelling.align_segment_ids: modelling_sql.SEGMENT_ALIGNMENT,
    modelling.model_agreement: modelling_sql.MODEL_AGREEMENT,
    modelling.segment_outliers: modelling_sql.SEGMENT_OUTLIERS,
    modelling.segment_borders: modelling_sql.SEGMENT_BOUNDARIES,
    segments.assign_segments: segments_sql.ASSIGNED_SEGMENTS,
    segments.hysteresis_replay: segments_sql.HYSTERESIS_REPLAY,
    segments.hysteresis_delta_sweep: segments_sql.DELTA_SWEEP,
    segments.current_segments_upsert: segments_sql.CURRENT_SEGMENTS,
    segments.export_segment_changes: segments_sql.SEGMENT_CHANGES,
    segments.segment_transitions: segments_sql.SEGMENT_TRANSITIONS,
    segments.segment_spells: segments_sql.SEGMENT_SPELLS,
    segments.segment_retention: segments_sql.SEGMENT_RETENTION,
    segments.segment_profiles: segments_sql.SEGMENT_PROFILES,
    monitoring.monitor_metrics: monitoring_sql.LATEST_DAY_POINTS,
    monitoring.metrics_backfill_merge: monitoring_sql.MERGED_POINTS,
    monitoring.dashboard_series: monitoring_sql.DASHBOARD_SERIES,
    monitoring.evaluate_alarms: monitoring_sql.ALARM_STATES,
    monitoring.alarm_episodes: monitoring_sql.ALARM_EPISODES,
    monitoring.psi_series: monitoring_sql.SCORE_PSI,
    monitoring.churn_series: monitoring_sql.SEGMENT_CHURN,
    monitoring.aligned_churn_series: monitoring_sql.ALIGNED_CHURN,
    monitoring.feature_drift_psi: monitoring_sql.FEATURE_PSI,
    monitoring.branch_drift_alarms: monitoring_sql.BRANCH_DRIFT,
    monitoring.history_completeness: monitoring_sql.HISTORY_COMPLETENESS,
    runs.backfill_days: runs_sql.BACKFILLED_ASSIGNMENTS,
    serving.serve_scores_table: serving_sql.SCORE_DISTRIBUTION,
    serving.serve_segments_view: serving_sql.SEGMENT_SIZES,
    serving.segments_preview: serving_sql.SEGMENTS_PREVIEW,
    streams.stream_curate_events: streams_sql.CURATED_EVENTS,
    streams.stream_channel_activity: streams_sql.CHANNEL_ACTIVITY,
    streams.stream_trailing_logins: streams_sql.TRAILING_LOGINS,
    streams.stream_visit_sessions: streams_sql.VISITS,
    streams.stream_login_auth_match: streams_sql.SIGN_IN_MATCHES,
    streams.stream_customer_scores: streams_sql.LIVE_SCORES,
    streams.stream_ticket_upsert: streams_sql.CURRENT_TICKETS,
    streams.stream_segment_assignment: streams_sql.LATEST_ASSIGNMENTS,
    streams.stream_alarm_states: streams_sql.REPORTED_ALARM_STATES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, dataset, query):
    assert_matches_sql(query(spark, dataset), dataset, SQL_BY_QUERY[query])
