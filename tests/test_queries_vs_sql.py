"""Each job against its SQL statement run on DuckDB over the same tables."""

import pytest

from conftest import assert_same_rows
from ledgerlens.plans import encode_jobs, history_jobs, model_jobs, op_jobs, prepare, profile_jobs, trans_jobs
from ledgerlens.streaming import jobs as streaming_jobs

CASES = {
    "amount_profile": (trans_jobs.amount_profile, trans_jobs.AMOUNT_PROFILE_SQL),
    "distinct_counts": (trans_jobs.distinct_counts, trans_jobs.DISTINCT_COUNTS_SQL),
    "null_profile": (trans_jobs.null_profile, trans_jobs.NULL_PROFILE_SQL),
    "value_count": (trans_jobs.value_count, trans_jobs.VALUE_COUNT_SQL),
    "last_event_time": (trans_jobs.last_event_time, trans_jobs.LAST_EVENT_TIME_SQL),
    "first_day_of_category": (trans_jobs.first_day_of_category, trans_jobs.FIRST_DAY_OF_CATEGORY_SQL),
    "stats_after_day": (trans_jobs.stats_after_day, trans_jobs.STATS_AFTER_DAY_SQL),
    "stats_after_hour": (trans_jobs.stats_after_hour, trans_jobs.STATS_AFTER_HOUR_SQL),
    "stats_by_weekday": (trans_jobs.stats_by_weekday, trans_jobs.STATS_BY_WEEKDAY_SQL),
    "trans_category_fill": (trans_jobs.trans_category_fill, trans_jobs.TRANS_CATEGORY_FILL_SQL),
    "amount_pivot": (trans_jobs.amount_pivot, trans_jobs.AMOUNT_PIVOT_SQL),
    "last_seen_pivot": (trans_jobs.last_seen_pivot, trans_jobs.LAST_SEEN_PIVOT_SQL),
    "dedup_rows": (trans_jobs.dedup_rows, trans_jobs.DEDUP_ROWS_SQL),
    "timed_trans_log": (trans_jobs.timed_trans_log, trans_jobs.TIMED_TRANS_LOG_SQL),
    "timed_op_log": (op_jobs.timed_op_log, op_jobs.TIMED_OP_LOG_SQL),
    "activity_profile": (op_jobs.activity_profile, op_jobs.ACTIVITY_PROFILE_SQL),
    "ip_set_overlap": (op_jobs.ip_set_overlap, op_jobs.IP_SET_OVERLAP_SQL),
    "ip_risk_exposure": (op_jobs.ip_risk_exposure, op_jobs.IP_RISK_EXPOSURE_SQL),
    "day_set_overlap": (op_jobs.day_set_overlap, op_jobs.DAY_SET_OVERLAP_SQL),
    "payment_context": (history_jobs.payment_context, history_jobs.PAYMENT_CONTEXT_SQL),
    "user_history": (history_jobs.user_history, history_jobs.USER_HISTORY_SQL),
    "account_groups": (history_jobs.account_groups, history_jobs.ACCOUNT_GROUPS_SQL),
    "user_documents": (op_jobs.user_documents, op_jobs.USER_DOCUMENTS_SQL),
    "term_counts": (op_jobs.term_counts, op_jobs.TERM_COUNTS_SQL),
    "token_vocabulary": (op_jobs.token_vocabulary, op_jobs.TOKEN_VOCABULARY_SQL),
    "tfidf_weights": (op_jobs.tfidf_weights, op_jobs.TFIDF_WEIGHTS_SQL),
    "fill_missing": (profile_jobs.fill_missing, profile_jobs.FILL_MISSING_SQL),
    "replace_sentinel": (profile_jobs.replace_sentinel, profile_jobs.REPLACE_SENTINEL_SQL),
    "decode_ordinals": (profile_jobs.decode_ordinals, profile_jobs.DECODE_ORDINALS_SQL),
    "ordinal_quarantine": (profile_jobs.ordinal_quarantine, profile_jobs.ORDINAL_QUARANTINE_SQL),
    "label_encode": (profile_jobs.label_encode, profile_jobs.LABEL_ENCODE_SQL),
    "encode_string_columns": (profile_jobs.encode_string_columns, profile_jobs.ENCODE_STRING_COLUMNS_SQL),
    "segment_users": (profile_jobs.segment_users, profile_jobs.SEGMENT_USERS_SQL),
    "column_missing_report": (profile_jobs.column_missing_report, profile_jobs.COLUMN_MISSING_REPORT_SQL),
    "union_splits": (profile_jobs.union_splits, profile_jobs.UNION_SPLITS_SQL),
    "attach_labels": (profile_jobs.attach_labels, profile_jobs.ATTACH_LABELS_SQL),
    "label_distribution": (profile_jobs.label_distribution, profile_jobs.LABEL_DISTRIBUTION_SQL),
    "prepare_tables": (profile_jobs.prepare_tables, prepare.PREPARE_TABLES_SQL),
    "cross_keys": (profile_jobs.cross_keys, profile_jobs.CROSS_KEYS_SQL),
    "product_features": (profile_jobs.product_features, profile_jobs.PRODUCT_FEATURES_SQL),
    "profile_ratios": (profile_jobs.profile_ratios, profile_jobs.PROFILE_RATIOS_SQL),
    "frequency_encode": (profile_jobs.frequency_encode, profile_jobs.FREQUENCY_ENCODE_SQL),
    "load_raw_tables": (profile_jobs.load_raw_tables, profile_jobs.LOAD_RAW_TABLES_SQL),
    "stratified_folds": (encode_jobs.stratified_folds, encode_jobs.STRATIFIED_FOLDS_SQL),
    "target_encode_oof": (encode_jobs.target_encode_oof, encode_jobs.TARGET_ENCODE_OOF_SQL),
    "target_encode_holdout": (encode_jobs.target_encode_holdout, encode_jobs.TARGET_ENCODE_HOLDOUT_SQL),
    "cross_key_target_encoding": (encode_jobs.cross_key_target_encoding, encode_jobs.CROSS_KEY_TARGET_ENCODING_SQL),
    "score_auc": (encode_jobs.score_auc, encode_jobs.SCORE_AUC_SQL),
    "trans_feature_block": (model_jobs.trans_feature_block, model_jobs.TRANS_FEATURE_BLOCK_SQL),
    "log_ratios": (model_jobs.log_ratios, model_jobs.LOG_RATIOS_SQL),
    "streaming_amount_profile": (streaming_jobs.streaming_amount_profile, streaming_jobs.STREAMING_AMOUNT_PROFILE_SQL),
    "streaming_daily_activity": (streaming_jobs.streaming_daily_activity, streaming_jobs.STREAMING_DAILY_ACTIVITY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    """The small table copy with nulls, repeated rows and repeated keys."""
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name", ["amount_profile", "stats_after_hour", "prepare_tables", "tfidf_weights",
                                  "cross_key_target_encoding"])
def test_job_matches_sql_at_sf001(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf001), sql, sf001)
