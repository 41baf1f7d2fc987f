"""Every job with a SQL statement of its result gives the same rows as DuckDB running that statement.

Run on the smallest scale and on the copy of the tables with nulls, repeated
rows and repeated keys.
"""

import pytest

from tests.compare import assert_same, duck
from wattsight.plans import episodes, fault_jobs, forecast_reports, grid_jobs, point_jobs, qos_jobs, store_jobs, training_sets
from wattsight.streaming import audit, classify, latest, rollup

JOBS = {
    "qos_knn_scorecard": (qos_jobs.qos_knn_scorecard, qos_jobs.QOS_KNN_SCORECARD_SQL),
    "knn_regress": (qos_jobs.knn_regress, qos_jobs.KNN_REGRESS_SQL),
    "qos_scan": (qos_jobs.qos_scan, qos_jobs.QOS_SCAN_SQL),
    "qos_feature_prep": (qos_jobs.qos_feature_prep, qos_jobs.QOS_FEATURE_PREP_SQL),
    "normalize_bandwidth": (qos_jobs.normalize_bandwidth, qos_jobs.NORMALIZE_BANDWIDTH_SQL),
    "parse_time_of_day": (qos_jobs.parse_time_of_day, qos_jobs.PARSE_TIME_OF_DAY_SQL),
    "format_time_of_day": (qos_jobs.format_time_of_day, qos_jobs.FORMAT_TIME_OF_DAY_SQL),
    "coerce_numeric": (qos_jobs.coerce_numeric, qos_jobs.COERCE_NUMERIC_SQL),
    "fill_missing_zero": (qos_jobs.fill_missing_zero, qos_jobs.FILL_MISSING_ZERO_SQL),
    "standard_scale": (qos_jobs.standard_scale, qos_jobs.STANDARD_SCALE_SQL),
    "one_hot_application": (qos_jobs.one_hot_application, qos_jobs.ONE_HOT_APPLICATION_SQL),
    "qos_validation": (qos_jobs.qos_validation, qos_jobs.QOS_VALIDATION_SQL),
    "train_test_split": (qos_jobs.train_test_split, qos_jobs.TRAIN_TEST_SPLIT_SQL),
    "validation_split": (qos_jobs.validation_split, qos_jobs.VALIDATION_SPLIT_SQL),
    "kfold_assign": (qos_jobs.kfold_assign, qos_jobs.KFOLD_ASSIGN_SQL),
    "sample_index": (qos_jobs.sample_index, qos_jobs.SAMPLE_INDEX_SQL),
    "latest_forecasts": (forecast_reports.latest_forecasts, forecast_reports.LATEST_FORECASTS_SQL),
    "model_scorecard": (forecast_reports.model_scorecard, forecast_reports.MODEL_SCORECARD_SQL),
    "best_model": (forecast_reports.best_model, forecast_reports.BEST_MODEL_SQL),
    "metric_series": (forecast_reports.metric_series, forecast_reports.METRIC_SERIES_SQL),
    "test_split_scorecard": (forecast_reports.test_split_scorecard, forecast_reports.TEST_SPLIT_SCORECARD_SQL),
    "actual_vs_predicted": (forecast_reports.actual_vs_predicted, forecast_reports.ACTUAL_VS_PREDICTED_SQL),
    "prediction_preview": (forecast_reports.prediction_preview, forecast_reports.PREDICTION_PREVIEW_SQL),
    "prediction_timeline": (forecast_reports.prediction_timeline, forecast_reports.PREDICTION_TIMELINE_SQL),
    "forecast_metrics_by_application": (
        forecast_reports.forecast_metrics_by_application,
        forecast_reports.FORECAST_METRICS_BY_APPLICATION_SQL,
    ),
    "forecast_metrics_by_hour": (forecast_reports.forecast_metrics_by_hour, forecast_reports.FORECAST_METRICS_BY_HOUR_SQL),
    "reading_dedup": (grid_jobs.reading_dedup, grid_jobs.READING_DEDUP_SQL),
    "neutral_current": (grid_jobs.neutral_current, grid_jobs.NEUTRAL_CURRENT_SQL),
    "assemble_reading_vector": (grid_jobs.assemble_reading_vector, grid_jobs.ASSEMBLE_READING_VECTOR_SQL),
    "rule_fault_label": (grid_jobs.rule_fault_label, grid_jobs.RULE_FAULT_LABEL_SQL),
    "augment_faults": (grid_jobs.augment_faults, grid_jobs.AUGMENT_FAULTS_SQL),
    "minmax_scale": (grid_jobs.minmax_scale, grid_jobs.MINMAX_SCALE_SQL),
    "reading_validation": (grid_jobs.reading_validation, grid_jobs.READING_VALIDATION_SQL),
    "meter_data_quality": (grid_jobs.meter_data_quality, grid_jobs.METER_DATA_QUALITY_SQL),
    "late_readings": (grid_jobs.late_readings, grid_jobs.LATE_READINGS_SQL),
    "latest_reading_per_meter": (grid_jobs.latest_reading_per_meter, grid_jobs.LATEST_READING_PER_METER_SQL),
    "meter_fault_counts": (grid_jobs.meter_fault_counts, grid_jobs.METER_FAULT_COUNTS_SQL),
    "rule_model_confusion": (grid_jobs.rule_model_confusion, grid_jobs.RULE_MODEL_CONFUSION_SQL),
    "batch_fault_scoring": (fault_jobs.batch_fault_scoring, fault_jobs.BATCH_FAULT_SCORING_SQL),
    "classifier_accuracy": (fault_jobs.classifier_accuracy, fault_jobs.CLASSIFIER_ACCURACY_SQL),
    "classifier_cross_entropy": (fault_jobs.classifier_cross_entropy, fault_jobs.CLASSIFIER_CROSS_ENTROPY_SQL),
    "classifier_confusion": (fault_jobs.classifier_confusion, fault_jobs.CLASSIFIER_CONFUSION_SQL),
    "training_class_balance": (fault_jobs.training_class_balance, fault_jobs.TRAINING_CLASS_BALANCE_SQL),
    "label_rule_agreement": (fault_jobs.label_rule_agreement, fault_jobs.LABEL_RULE_AGREEMENT_SQL),
    "fault_label_one_hot": (fault_jobs.fault_label_one_hot, fault_jobs.FAULT_LABEL_ONE_HOT_SQL),
    "fault_training_matrix": (fault_jobs.fault_training_matrix, fault_jobs.FAULT_TRAINING_MATRIX_SQL),
    "grid_points_scan": (point_jobs.grid_points_scan, point_jobs.GRID_POINTS_SCAN_SQL),
    "latest_reading": (point_jobs.latest_reading, point_jobs.LATEST_READING_SQL),
    "stored_prediction_audit": (point_jobs.stored_prediction_audit, point_jobs.STORED_PREDICTION_AUDIT_SQL),
    "store_fault_share": (point_jobs.store_fault_share, point_jobs.STORE_FAULT_SHARE_SQL),
    "audit_reward_summary": (point_jobs.audit_reward_summary, point_jobs.AUDIT_REWARD_SUMMARY_SQL),
    "stream_fault_classification": (classify.stream_fault_classification, grid_jobs.STREAM_FAULT_CLASSIFICATION_SQL),
    "fault_alerts": (classify.fault_alerts, grid_jobs.FAULT_ALERTS_SQL),
    "stream_fault_counts": (classify.stream_fault_counts, grid_jobs.STREAM_FAULT_COUNTS_SQL),
    "stream_latest_reading": (latest.stream_latest_reading, grid_jobs.STREAM_LATEST_READING_SQL),
    "stream_model_audit": (audit.stream_model_audit, point_jobs.STREAM_MODEL_AUDIT_SQL),
    "grid_store_upsert": (store_jobs.grid_store_upsert, grid_jobs.STREAM_FAULT_CLASSIFICATION_SQL),
    "forecast_coverage": (forecast_reports.forecast_coverage, forecast_reports.FORECAST_COVERAGE_SQL),
    "bandwidth_shortfall": (qos_jobs.bandwidth_shortfall, qos_jobs.BANDWIDTH_SHORTFALL_SQL),
    "detection_threshold_tuning": (point_jobs.detection_threshold_tuning, point_jobs.DETECTION_THRESHOLD_TUNING_SQL),
    "fault_episodes": (episodes.fault_episodes, episodes.FAULT_EPISODES_SQL),
    "store_reconciliation": (grid_jobs.store_reconciliation, grid_jobs.STORE_RECONCILIATION_SQL),
    "feed_training_set": (training_sets.feed_training_set, training_sets.FEED_TRAINING_SET_SQL),
    "meter_hourly_rollup": (rollup.meter_hourly_rollup, rollup.METER_HOURLY_ROLLUP_SQL),
    "stored_model_confusion": (point_jobs.stored_model_confusion, point_jobs.STORED_MODEL_CONFUSION_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_small(spark, small_tables, name):
    job, sql = JOBS[name]
    assert_same(job(spark, small_tables), duck(small_tables), sql)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_odd_rows(spark, odd_tables, name):
    job, sql = JOBS[name]
    assert_same(job(spark, odd_tables), duck(odd_tables), sql)
