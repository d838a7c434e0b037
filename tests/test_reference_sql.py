"""Each query with an exact answer against its reference SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from arborist.plans import census, census_audit, census_sql, credit, credit_sql, furniture, furniture_sql, order_risk, order_risk_sql
from arborist.streaming import census as census_stream
from tests.conftest import diff, duck, same_rows

PAIRS = {
    "parse_census_lines": (census.parse_census_lines, census_sql.PARSE_CENSUS_LINES_SQL),
    "census_quarantine": (census.census_quarantine, census_sql.QUARANTINED_LINES_SQL),
    "census_row_counts": (census.census_row_counts, census_sql.ROW_COUNTS_SQL),
    "census_class_balance": (census.census_class_balance, census_sql.CLASS_BALANCE_SQL),
    "census_data_quality": (census.census_data_quality, census_sql.DATA_QUALITY_SQL),
    "census_train_test_overlap": (census.census_train_test_overlap, census_sql.TRAIN_TEST_OVERLAP_SQL),
    "census_numeric_summary": (census.census_numeric_summary, census_sql.NUMERIC_SUMMARY_SQL),
    "age_value_counts": (census.age_value_counts, census_sql.AGE_VALUE_COUNTS_SQL),
    "census_field_value_counts": (census.census_field_value_counts, census_sql.FIELD_VALUE_COUNTS_SQL),
    "census_distinct_values": (census.census_distinct_values, census_sql.DISTINCT_VALUES_SQL),
    "census_category_mapping": (census.census_category_mapping, census_sql.CATEGORY_MAPPING_SQL),
    "census_income_rate_by_value": (census.census_income_rate_by_value, census_sql.INCOME_RATE_BY_VALUE_SQL),
    "census_category_drift": (census.census_category_drift, census_sql.CATEGORY_DRIFT_SQL),
    "census_max_bins": (census.census_max_bins, census_sql.MAX_BINS_SQL),
    "census_feature_slots": (census.census_feature_slots, census_sql.FEATURE_SLOTS_SQL),
    "census_unseen_categories": (census.census_unseen_categories, census_sql.UNSEEN_CATEGORIES_SQL),
    "census_feature_vectors": (census.census_feature_vectors, census_sql.FEATURE_VECTORS_SQL),
    "census_request_feature_vectors": (census.census_request_feature_vectors, census_sql.REQUEST_FEATURE_VECTORS_SQL),
    "census_requests_rejected": (census.census_requests_rejected, census_sql.REQUESTS_REJECTED_SQL),
    "census_spelling_variants": (census_audit.census_spelling_variants, census_sql.SPELLING_VARIANTS_SQL),
    "census_population_estimates": (census_audit.census_population_estimates, census_sql.POPULATION_ESTIMATES_SQL),
    "stream_census_class_counts": (census_stream.stream_census_class_counts, census_sql.STREAM_CLASS_COUNTS_SQL),
    "stream_request_volume_hourly": (census_stream.stream_request_volume_hourly, census_sql.REQUEST_VOLUME_HOURLY_SQL),
    "furniture_label_index": (furniture.furniture_label_index, furniture_sql.FURNITURE_LABEL_INDEX_SQL),
    "furniture_stratified_split": (furniture.furniture_stratified_split, furniture_sql.FURNITURE_STRATIFIED_SPLIT_SQL),
    "furniture_split_except_remainder": (furniture.furniture_split_except_remainder, furniture_sql.FURNITURE_SPLIT_EXCEPT_REMAINDER_SQL),
    "furniture_height_by_shape": (furniture.furniture_height_by_shape, furniture_sql.FURNITURE_HEIGHT_BY_SHAPE_SQL),
    "hand_rest_one_hot": (furniture.hand_rest_one_hot, furniture_sql.HAND_REST_ONE_HOT_SQL),
    "credit_stratified_split": (credit.credit_stratified_split, credit_sql.CREDIT_STRATIFIED_SPLIT_SQL),
    "credit_class_balance": (credit.credit_class_balance, credit_sql.CREDIT_CLASS_BALANCE_SQL),
    "credit_payment_status_counts": (credit.credit_payment_status_counts, credit_sql.CREDIT_PAYMENT_STATUS_COUNTS_SQL),
    "credit_status_transitions": (credit.credit_status_transitions, credit_sql.CREDIT_STATUS_TRANSITIONS_SQL),
    "order_risk_table": (order_risk.order_risk_table, order_risk_sql.ORDER_RISK_TABLE_SQL),
    "order_risk_split_counts": (order_risk.order_risk_split_counts, order_risk_sql.ORDER_RISK_SPLIT_COUNTS_SQL),
    "order_risk_entry": (order_risk.order_risk_entry, order_risk_sql.ORDER_RISK_CONFUSION_SQL),
    "order_risk_stump": (order_risk.order_risk_stump, order_risk_sql.ORDER_RISK_STUMP_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder_name} tables not present")
    query, sql = PAIRS[name]
    got = query(spark, folder).collect()
    want = duck(folder, sql)
    assert len(got) == len(want), diff(got, want)
    assert same_rows(got, want), diff(got, want)
