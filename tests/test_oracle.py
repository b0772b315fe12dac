"""Every batch job agrees with its DuckDB statement on the sample tables,
and returns the documented column types."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duckdb_rows
from tillstar.operators import duckdb_sql as star_sql
from tillstar.plans import duckdb_sql as report_sql
from tillstar.plans import jobs
from tillstar.sources import duckdb_sql as drop_sql

MONEY = "decimal(10,2)"
SUM = "decimal(20,2)"

# job, statement, column types
CASES = {
    "load_customer_dim": (jobs.load_customer_dim, star_sql.LOAD_CUSTOMER_DIM_SQL,
                          "bigint string string"),
    "load_product_dim": (jobs.load_product_dim, star_sql.LOAD_PRODUCT_DIM_SQL,
                         f"bigint string {MONEY} bigint string bigint string"),
    "load_sales_facts": (jobs.load_sales_facts, star_sql.LOAD_SALES_FACTS_SQL,
                         f"bigint int int bigint bigint int {MONEY}"),
    "load_sales_facts_line_grain": (jobs.load_sales_facts_line_grain, star_sql.LOAD_SALES_FACTS_LINE_GRAIN_SQL,
                                    f"bigint bigint int int bigint int {MONEY}"),
    "date_dimension": (jobs.date_dimension, star_sql.DATE_DIMENSION_SQL, "int date string boolean int int int"),
    "time_dimension": (jobs.time_dimension, star_sql.TIME_DIMENSION_SQL, "int int int int"),
    "transaction_rejects": (jobs.transaction_rejects, star_sql.TRANSACTION_REJECTS_SQL, "bigint bigint string"),
    "skipped_master_rows": (jobs.skipped_master_rows, star_sql.SKIPPED_MASTER_ROWS_SQL,
                            "string bigint bigint string"),
    "enrich_transactions": (jobs.enrich_transactions_job, star_sql.ENRICH_TRANSACTIONS_SQL,
                            f"bigint bigint timestamp_ntz bigint string {MONEY} string string int bigint string"),
    "feed_constraint_audit": (jobs.feed_constraint_audit, star_sql.FEED_CONSTRAINT_AUDIT_SQL,
                              "string string bigint"),
    "master_data_conflicts": (jobs.master_data_conflicts, star_sql.MASTER_DATA_CONFLICTS_SQL,
                              "string string bigint"),
    "order_pair_counts": (jobs.order_pair_counts, star_sql.ORDER_PAIR_COUNTS_SQL, "bigint bigint bigint"),
    "product_affinity": (jobs.product_affinity, star_sql.PRODUCT_AFFINITY_SQL, "string string bigint"),
    "product_affinity_approx": (jobs.product_affinity_approx, star_sql.PRODUCT_AFFINITY_SQL, "string string bigint"),
    "top_products_day_type": (jobs.top_products_day_type, report_sql.TOP_PRODUCTS_DAY_TYPE_SQL,
                              f"string int string {SUM}"),
    "top_products_day_type_by_year": (jobs.top_products_day_type_by_year,
                                      report_sql.TOP_PRODUCTS_DAY_TYPE_BY_YEAR_SQL,
                                      f"int int string int string {SUM}"),
    "store_quarterly_growth": (jobs.store_quarterly_growth, report_sql.STORE_QUARTERLY_GROWTH_SQL,
                               f"bigint string int {SUM} {SUM} double"),
    "store_quarterly_growth_by_year": (jobs.store_quarterly_growth_by_year,
                                       report_sql.STORE_QUARTERLY_GROWTH_BY_YEAR_SQL,
                                       f"bigint string int int {SUM} {SUM} double"),
    "supplier_contribution": (jobs.supplier_contribution, report_sql.SUPPLIER_CONTRIBUTION_SQL,
                              f"bigint string bigint string string {SUM}"),
    "seasonal_sales": (jobs.seasonal_sales, report_sql.SEASONAL_SALES_SQL, f"string string {SUM}"),
    "seasonal_sales_2019": (jobs.seasonal_sales_2019, report_sql.SEASONAL_SALES_2019_SQL, f"string string {SUM}"),
    "monthly_volatility": (jobs.monthly_volatility, report_sql.MONTHLY_VOLATILITY_SQL,
                           f"string string int {SUM} {SUM} double"),
    "revenue_rollup": (jobs.revenue_rollup, report_sql.REVENUE_ROLLUP_SQL, f"string string string {SUM}"),
    "half_year_sales": (jobs.half_year_sales, report_sql.HALF_YEAR_SALES_SQL,
                        f"string {SUM} {SUM} bigint bigint {SUM} bigint"),
    "daily_product_sales": (jobs.daily_product_sales, report_sql.DAILY_PRODUCT_SALES_SQL,
                            f"bigint date {SUM} bigint bigint"),
    "product_daily_average": (jobs.product_daily_average, report_sql.PRODUCT_DAILY_AVERAGE_SQL,
                              f"bigint bigint {SUM} double"),
    "revenue_spikes": (jobs.revenue_spikes, report_sql.REVENUE_SPIKES_SQL,
                       f"bigint string date {SUM} double string"),
    "store_quarterly_sales": (jobs.store_quarterly_sales, report_sql.STORE_QUARTERLY_SALES_SQL,
                              f"string int {SUM}"),
    "report_reconciliation": (jobs.report_reconciliation, report_sql.REPORT_RECONCILIATION_SQL,
                              "string decimal(38,2) decimal(38,2) boolean"),
    "ingest_customer_csv": (jobs.ingest_customer_csv, drop_sql.INGEST_CUSTOMER_CSV_SQL,
                            "string bigint bigint string string"),
    "ingest_product_csv": (jobs.ingest_product_csv, drop_sql.INGEST_PRODUCT_CSV_SQL,
                           f"string bigint bigint string {MONEY} bigint string bigint string"),
    "ingest_transaction_csv": (jobs.ingest_transaction_csv, drop_sql.INGEST_TRANSACTION_CSV_SQL,
                               "string bigint bigint timestamp_ntz bigint int bigint int"),
    "ingest_transaction_csv_strict": (jobs.ingest_transaction_csv_strict, drop_sql.INGEST_TRANSACTION_CSV_STRICT_SQL,
                                      "string bigint bigint timestamp_ntz bigint int bigint int"),
    "rejected_csv_lines": (jobs.rejected_csv_lines, drop_sql.REJECTED_CSV_LINES_SQL,
                           "string bigint string string string"),
    "csv_file_accounting": (jobs.csv_file_accounting, drop_sql.CSV_FILE_ACCOUNTING_SQL,
                            "string string bigint bigint bigint bigint"),
    "etl_load_star": (jobs.etl_load_star, report_sql.ETL_LOAD_STAR_SQL, "string bigint"),
    "etl_load_star_quoted": (jobs.etl_load_star_quoted, report_sql.ETL_LOAD_STAR_QUOTED_SQL, "string bigint"),
    "ingest_product_csv_quoted": (jobs.ingest_product_csv_quoted, drop_sql.INGEST_PRODUCT_CSV_QUOTED_SQL,
                                  f"string bigint bigint string {MONEY} bigint string bigint string"),
    "incremental_sales_load": (jobs.incremental_sales_load, report_sql.INCREMENTAL_SALES_LOAD_SQL,
                               f"bigint int int bigint bigint int {MONEY}"),
    "basket_size_distribution": (jobs.basket_size_distribution, report_sql.BASKET_SIZE_DISTRIBUTION_SQL,
                                 "bigint bigint bigint bigint"),
    "arrival_delay_profile": (jobs.arrival_delay_profile, report_sql.ARRIVAL_DELAY_PROFILE_SQL, "string bigint int"),
    "revenue_by_gender": (jobs.revenue_by_gender, report_sql.REVENUE_BY_GENDER_SQL,
                          f"int string bigint bigint {SUM}"),
    "warehouse_constraint_audit": (jobs.warehouse_constraint_audit, report_sql.WAREHOUSE_CONSTRAINT_AUDIT_SQL,
                                   "string string bigint"),
    "export_report_tsv": (jobs.export_report_tsv, report_sql.EXPORT_REPORT_TSV_SQL, "bigint string"),
    "replay_quarantine": (jobs.replay_quarantine, report_sql.REPLAY_QUARANTINE_SQL, f"bigint int int bigint bigint int {MONEY}"),
    "product_dimension_history": (jobs.product_dimension_history, report_sql.PRODUCT_DIMENSION_HISTORY_SQL,
                                  f"bigint int bigint bigint string {MONEY} bigint string bigint string"),
    "supplier_consolidation": (jobs.supplier_consolidation, report_sql.SUPPLIER_CONSOLIDATION_SQL,
                               f"bigint string bigint bigint {SUM}"),
    "store_day_revenue_by_year": (jobs.store_day_revenue_by_year, report_sql.STORE_DAY_REVENUE_BY_YEAR_SQL,
                                  f"bigint date int {SUM} bigint double"),
    "customer_cohort_retention": (jobs.customer_cohort_retention, report_sql.CUSTOMER_COHORT_RETENTION_SQL,
                                  "date int bigint bigint double"),
    "customer_value_scores": (jobs.customer_value_scores, report_sql.CUSTOMER_VALUE_SCORES_SQL,
                              f"bigint date bigint {SUM} int int int"),
    "run_reports": (jobs.run_reports, report_sql.RUN_REPORTS_SQL, "string bigint string"),
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, data_root, sample, name):
    job, sql, types = CASES[name]
    sf_dir = f"{data_root}/{sample}"
    df = job(spark, sf_dir)
    cols, want = duckdb_rows(sf_dir, sql)
    assert df.columns == cols
    assert [f.dataType.simpleString() for f in df.schema.fields] == types.split()
    assert_same_rows([tuple(r) for r in df.collect()], want)


@pytest.mark.parametrize("name", ["ingest_product_csv_quoted", "etl_load_star_quoted", "rejected_csv_lines"])
def test_quoted_lines_of_the_larger_sample(spark, data_root, name):
    """The larger sample holds quoted names with commas."""
    job, sql, _ = CASES[name]
    sf_dir = f"{data_root}/sf0.1"
    _, want = duckdb_rows(sf_dir, sql)
    assert_same_rows([tuple(r) for r in job(spark, sf_dir).collect()], want)
