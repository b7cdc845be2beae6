"""Every job with expected-result SQL returns the same rows as DuckDB over the same tables.

Run on the smallest scale and on the table copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest
from compare import compare, duckdb_rows

from farelane.plans import customers as customer_jobs
from farelane.plans import customers_sql
from farelane.plans import legs as leg_jobs
from farelane.plans import legs_sql
from farelane.plans import purchases as purchase_jobs
from farelane.plans import purchases_sql

CASES = {
    "read_purchases": (purchase_jobs.read_purchases_job, purchases_sql.READ_PURCHASES_SQL),
    "purchase_timestamp": (purchase_jobs.purchase_timestamp, purchases_sql.PURCHASE_TIMESTAMP_SQL),
    "trailing_window": (purchase_jobs.trailing_window, purchases_sql.TRAILING_WINDOW_SQL),
    "paid_purchases": (purchase_jobs.paid_purchases, purchases_sql.PAID_PURCHASES_SQL),
    "ticket_price": (purchase_jobs.ticket_price, purchases_sql.TICKET_PRICE_SQL),
    "leg_value": (purchase_jobs.leg_value, purchases_sql.LEG_VALUE_SQL),
    "unfold_legs": (purchase_jobs.unfold_legs, purchases_sql.UNFOLD_LEGS_SQL),
    "unfold_legs_duplicate_return": (
        purchase_jobs.unfold_legs_duplicate_return,
        purchases_sql.UNFOLD_LEGS_DUPLICATE_RETURN_SQL,
    ),
    "place_pseudonyms": (purchase_jobs.place_pseudonyms, purchases_sql.PLACE_PSEUDONYMS_SQL),
    "carrier_pseudonyms": (purchase_jobs.carrier_pseudonyms, purchases_sql.CARRIER_PSEUDONYMS_SQL),
    "customer_pseudonyms": (purchase_jobs.customer_pseudonyms, purchases_sql.CUSTOMER_PSEUDONYMS_SQL),
    "prepare_legs": (purchase_jobs.prepare_legs, purchases_sql.PREPARE_LEGS_SQL),
    "customer_features": (purchase_jobs.customer_features, purchases_sql.CUSTOMER_FEATURES_SQL),
    "repurchase_from_raw": (purchase_jobs.repurchase_from_raw, purchases_sql.REPURCHASE_FROM_RAW_SQL),
    "raw_segment_profile": (purchase_jobs.raw_segment_profile, purchases_sql.RAW_SEGMENT_PROFILE_SQL),
    "customer_rfm": (leg_jobs.customer_rfm, legs_sql.CUSTOMER_RFM_SQL),
    "customer_ticket_stats": (leg_jobs.customer_ticket_stats, legs_sql.CUSTOMER_TICKET_STATS_SQL),
    "customer_diversity": (leg_jobs.customer_diversity, legs_sql.CUSTOMER_DIVERSITY_SQL),
    "mean_purchase_gap": (leg_jobs.mean_purchase_gap, legs_sql.MEAN_PURCHASE_GAP_SQL),
    "min_purchase_gap": (leg_jobs.min_purchase_gap, legs_sql.MIN_PURCHASE_GAP_SQL),
    "legs_customer_features": (leg_jobs.legs_customer_features, legs_sql.LEGS_CUSTOMER_FEATURES_SQL),
    "repurchase_rules": (leg_jobs.repurchase_rules, legs_sql.REPURCHASE_RULES_SQL),
    "top_customers": (leg_jobs.top_customers, legs_sql.TOP_CUSTOMERS_SQL),
    "route_key": (leg_jobs.route_key_job, legs_sql.ROUTE_KEY_SQL),
    "coerce_columns": (leg_jobs.coerce_columns, legs_sql.COERCE_COLUMNS_SQL),
    "calendar_features": (leg_jobs.calendar_features, legs_sql.CALENDAR_FEATURES_SQL),
    "history_features": (leg_jobs.history_features, legs_sql.HISTORY_FEATURES_SQL),
    "days_since_previous": (leg_jobs.days_since_previous, legs_sql.DAYS_SINCE_PREVIOUS_SQL),
    "labelled_rows": (leg_jobs.labelled_rows, legs_sql.LABELLED_ROWS_SQL),
    "top_routes": (leg_jobs.top_routes, legs_sql.TOP_ROUTES_SQL),
    "keep_top_routes": (leg_jobs.keep_top_routes, legs_sql.KEEP_TOP_ROUTES_SQL),
    "customer_snapshot": (leg_jobs.customer_snapshot, legs_sql.CUSTOMER_SNAPSHOT_SQL),
    "cap_rows": (leg_jobs.cap_rows, legs_sql.CAP_ROWS_SQL),
    "encode_categories": (leg_jobs.encode_categories, legs_sql.ENCODE_CATEGORIES_SQL),
    "encode_route_label": (leg_jobs.encode_route_label, legs_sql.ENCODE_ROUTE_LABEL_SQL),
    "stratified_split": (leg_jobs.stratified_split, legs_sql.STRATIFIED_SPLIT_SQL),
    "classification_report": (leg_jobs.classification_report, legs_sql.CLASSIFICATION_REPORT_SQL),
    "prediction_accuracy": (leg_jobs.prediction_accuracy, legs_sql.PREDICTION_ACCURACY_SQL),
    "report_by_segment": (leg_jobs.report_by_segment, legs_sql.REPORT_BY_SEGMENT_SQL),
    "rmse": (leg_jobs.rmse, legs_sql.RMSE_SQL),
    "majority_baseline": (leg_jobs.majority_baseline, legs_sql.MAJORITY_BASELINE_SQL),
    "attach_segment": (leg_jobs.attach_segment, legs_sql.ATTACH_SEGMENT_SQL),
    "purchase_pseudonyms": (purchase_jobs.purchase_pseudonyms, purchases_sql.PURCHASE_PSEUDONYMS_SQL),
    "route_flows": (leg_jobs.route_flows, legs_sql.ROUTE_FLOWS_SQL),
    "repurchase_backtest": (purchase_jobs.repurchase_backtest, purchases_sql.REPURCHASE_BACKTEST_SQL),
    "audit_purchases": (purchase_jobs.audit_purchases, purchases_sql.AUDIT_PURCHASES_SQL),
    "iqr_outliers": (customer_jobs.iqr_outliers, customers_sql.IQR_OUTLIERS_SQL),
    "robust_scale": (customer_jobs.robust_scale, customers_sql.ROBUST_SCALE_SQL),
    "sanitize_features": (customer_jobs.sanitize_features, customers_sql.SANITIZE_FEATURES_SQL),
    "count_non_finite": (customer_jobs.count_non_finite, customers_sql.COUNT_NON_FINITE_SQL),
    "repurchase_flags": (customer_jobs.repurchase_flags, customers_sql.REPURCHASE_FLAGS_SQL),
    "segment_medians": (customer_jobs.segment_medians, customers_sql.SEGMENT_MEDIANS_SQL),
    "name_segments": (customer_jobs.name_segments, customers_sql.NAME_SEGMENTS_SQL),
    "segment_profile": (customer_jobs.segment_profile, customers_sql.SEGMENT_PROFILE_SQL),
    "label_segments": (customer_jobs.label_segments, customers_sql.LABEL_SEGMENTS_SQL),
    "segment_sizes": (customer_jobs.segment_sizes, customers_sql.SEGMENT_SIZES_SQL),
    "segment_box_stats": (customer_jobs.segment_box_stats, customers_sql.SEGMENT_BOX_STATS_SQL),
    "segment_pair_bins": (customer_jobs.segment_pair_bins, customers_sql.SEGMENT_PAIR_BINS_SQL),
    "segment_density": (customer_jobs.segment_density, customers_sql.SEGMENT_DENSITY_SQL),
    "sample_inliers": (customer_jobs.sample_inliers, customers_sql.SAMPLE_INLIERS_SQL),
    "segment_repurchase_summary": (
        customer_jobs.segment_repurchase_summary,
        customers_sql.SEGMENT_REPURCHASE_SUMMARY_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, tables_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{tables_root}/{folder}"
    problems = compare(job(spark, data_dir), duckdb_rows(data_dir, sql))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spread_history_matches_expected_sql(spark, tables_root, folder):
    """Long histories spread over many tasks give the same rows as the per-customer windows."""
    from farelane.operators import history as hist
    from farelane.sources import read_trip_legs

    data_dir = f"{tables_root}/{folder}"
    spread = hist.history_features(read_trip_legs(spark, data_dir), hot_rows=50, block_rows=7)
    problems = compare(spread, duckdb_rows(data_dir, legs_sql.HISTORY_FEATURES_SQL))
    assert not problems, "\n".join(problems)
