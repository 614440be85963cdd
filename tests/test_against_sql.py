"""Tests that each job expressible in SQL matches its DuckDB reference query."""

import pytest

from tests.compare import assert_same_rows
from tillmart.plans import (
    estimates,
    estimates_sql,
    landing,
    landing_sql,
    ledger,
    ledger_sql,
    loads,
    loads_sql,
    marts,
    marts_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)

EXPECTED_SQL_BY_JOB = {
    loads.daily_sales_load: loads_sql.LOAD_REPORT,
    loads.files_to_customer_mart: loads_sql.LANDED_CUSTOMER_ROWS,
    loads.files_to_sales_team_mart: loads_sql.LANDED_SALES_TEAM_ROWS,
    loads.files_to_customer_months: loads_sql.LANDED_CUSTOMER_MONTHLY,
    loads.files_to_incentive_mart: loads_sql.INCENTIVES_WITH_LANDED_SALES,
    loads.files_to_partitioned_export: loads_sql.LANDED_SELLER_EXPORT,
    loads.resume_interrupted_load: loads_sql.RESUMED_LOAD,
    loads.overlapping_load_runs: loads_sql.OVERLAPPING_LOADS,
    landing.landing_manifest: landing_sql.MANIFEST,
    landing.classify_landing_files: landing_sql.FILE_STATUSES,
    landing.header_layout_census: landing_sql.HEADER_LAYOUTS,
    landing.conform_sales_files: landing_sql.CONFORMED_SALES,
    landing.conform_sales_files_lenient: landing_sql.PERMISSIVE_SALES,
    landing.rejected_sales_lines: landing_sql.REJECTED_LINES,
    landing.extra_column_values: landing_sql.EXTRA_VALUES,
    landing.infer_file_column_types: landing_sql.COLUMN_TYPES,
    landing.rejoin_multiline_records: landing_sql.MULTILINE_RECORDS,
    landing.duplicate_file_deliveries: landing_sql.DUPLICATE_FILES,
    landing.quarantine_rejected_files: landing_sql.QUARANTINED_LINES,
    ledger.ledger_in_flight_files: ledger_sql.IN_FLIGHT_FILES,
    ledger.ledger_file_states: ledger_sql.FILE_STATES,
    ledger.finalize_run: ledger_sql.CLOSED_LEDGER,
    ledger.archive_done_files: ledger_sql.FILE_DESTINATIONS,
    marts.enrich_sales: marts_sql.ENRICHED_SALES,
    marts.customer_monthly_mart: marts_sql.CUSTOMER_MONTHLY,
    marts.customer_daily_mart: marts_sql.CUSTOMER_DAILY,
    marts.customer_month_shares: marts_sql.CUSTOMER_MONTH_SHARES,
    marts.sales_team_incentive_mart: marts_sql.SELLER_INCENTIVES,
    marts.incentive_restatement: marts_sql.INCENTIVE_CORRECTIONS,
    marts.mart_reconciliation: marts_sql.RECONCILIATION,
    marts.sales_team_partitioned_mart: marts_sql.SALES_TEAM_ROWS,
    marts.month_end_store_statement: marts_sql.MONTH_END_STATEMENT,
    marts.late_partition_refresh: marts_sql.REFRESHED_PARTITIONS,
    marts.customer_monthly_upsert: marts_sql.MERGED_CUSTOMER_MONTHLY,
    marts.sales_person_csv_export: marts_sql.SELLER_EXPORT,
    marts.publish_mart_snapshots: marts_sql.SNAPSHOT_METRICS,
    marts.release_parked_sales: marts_sql.DEFERRED_AND_RELEASED,
    quality.unmatched_sales_keys: quality_sql.UNMATCHED_KEYS,
    quality.dimension_key_audit: quality_sql.JOIN_KEY_AUDIT,
    quality.line_total_check: quality_sql.INVALID_LINE_TOTALS,
    quality.distinct_sales_rows: quality_sql.DEDUPLICATED_SALES,
    quality.sales_column_profile: quality_sql.COLUMN_PROFILE,
    quality.late_arrival_report: quality_sql.LATE_ARRIVALS,
    quality.missing_store_days: quality_sql.SALES_DATE_GAPS,
    quality.store_day_anomalies: quality_sql.DAILY_VOLUME_OUTLIERS,
    quality.list_price_audit: quality_sql.PRICE_DEVIATIONS,
    quality.sales_outside_valid_dates: quality_sql.DATE_VIOLATIONS,
    reports.store_monthly_growth: reports_sql.STORE_GROWTH,
    reports.store_daily_running_totals: reports_sql.RUNNING_TOTALS,
    reports.sales_subtotals: reports_sql.SUBTOTALS,
    reports.payment_mode_mix: reports_sql.PAYMENT_MIX,
    reports.sales_person_home_store: reports_sql.HOME_STORES,
    reports.top_customers_per_store_month: reports_sql.TOP_CUSTOMERS,
    reports.manager_chain_sales: reports_sql.TEAM_SALES,
    reports.customer_value_scores: reports_sql.RFM_SCORES,
    reports.customer_cohort_retention: reports_sql.COHORT_RETENTION,
    reports.dormant_customers: reports_sql.DORMANT_CUSTOMERS,
    reports.customer_identity_groups: reports_sql.IDENTITY_GROUPS,
    reports.product_revenue_classes: reports_sql.ABC_CLASSES,
    reports.basket_product_pairs: reports_sql.PRODUCT_PAIRS,
    reports.frequent_product_sets: reports_sql.FREQUENT_ITEMSETS,
    reports.match_returns_to_purchases: reports_sql.RETURNS_WITH_PURCHASES,
    estimates.approx_heavy_keys: estimates_sql.HEAVY_HITTERS,
    estimates.product_price_elasticity: estimates_sql.PRICE_ELASTICITY,
}
parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, data_dir, job):
    tables_dir = str(data_dir / "sf0.001")
    assert_same_rows(job(spark, tables_dir), tables_dir, EXPECTED_SQL_BY_JOB[job])


@parametrize_jobs
def test_matches_sql_on_edge_cases_without_broadcast_joins(
    spark, odd_tables, no_broadcast, job
):
    assert_same_rows(job(spark, odd_tables), odd_tables, EXPECTED_SQL_BY_JOB[job])
