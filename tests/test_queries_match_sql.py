"""Test each SQL-expressible query against its reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.settings import LARGE_SCALE_SETTINGS, session_settings
from txnlens.queries import (
    cleaning,
    cleaning_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    models,
    models_sql,
    profiles,
    profiles_sql,
    spending,
    spending_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)

SQL_BY_QUERY = {
    deliveries.csv_scan: deliveries_sql.CSV_SCAN,
    deliveries.csv_rejected_lines: deliveries_sql.CSV_REJECTED_LINES,
    deliveries.csv_line_counts: deliveries_sql.CSV_LINE_COUNTS,
    deliveries.csv_infer_schema: deliveries_sql.CSV_INFER_SCHEMA,
    deliveries.csv_required_columns: deliveries_sql.CSV_REQUIRED_COLUMNS,
    deliveries.csv_round_trip: deliveries_sql.CSV_ROUND_TRIP,
    cleaning.null_counts: cleaning_sql.NULL_COUNTS,
    cleaning.fill_missing_zero: cleaning_sql.FILL_MISSING_ZERO,
    cleaning.drop_incomplete_rows: cleaning_sql.DROP_INCOMPLETE_ROWS,
    cleaning.parse_currency: cleaning_sql.PARSE_CURRENCY,
    cleaning.invalid_amounts: cleaning_sql.INVALID_AMOUNTS,
    cleaning.keep_numeric_rows: cleaning_sql.KEEP_NUMERIC_ROWS,
    cleaning.parse_timestamp: cleaning_sql.PARSE_TIMESTAMP,
    cleaning.require_transaction_date: cleaning_sql.REQUIRE_TRANSACTION_DATE,
    cleaning.sort_by_timestamp: cleaning_sql.SORT_BY_TIMESTAMP,
    cleaning.select_by_type: cleaning_sql.SELECT_BY_TYPE,
    spending.volume_over_time: spending_sql.VOLUME_OVER_TIME,
    spending.daily_volume: spending_sql.DAILY_VOLUME,
    spending.spending_by_calendar: spending_sql.SPENDING_BY_CALENDAR,
    spending.client_total_spending: spending_sql.CLIENT_TOTAL_SPENDING,
    spending.top_clients: spending_sql.TOP_CLIENTS,
    spending.category_spending: spending_sql.CATEGORY_SPENDING,
    spending.amount_quantiles: spending_sql.AMOUNT_QUANTILES,
    spending.amount_histogram: spending_sql.AMOUNT_HISTOGRAM,
    spending.amount_density: spending_sql.AMOUNT_DENSITY,
    spending.threshold_anomalies: spending_sql.THRESHOLD_ANOMALIES,
    spending.export_threshold_anomalies: spending_sql.EXPORT_THRESHOLD_ANOMALIES,
    spending.client_anomaly_summary: spending_sql.CLIENT_ANOMALY_SUMMARY,
    profiles.schema_overview: profiles_sql.SCHEMA_OVERVIEW,
    profiles.summary_statistics: profiles_sql.SUMMARY_STATISTICS,
    profiles.numeric_histograms: profiles_sql.NUMERIC_HISTOGRAMS,
    profiles.numeric_densities: profiles_sql.NUMERIC_DENSITIES,
    profiles.box_stats: profiles_sql.BOX_STATS,
    profiles.box_outliers: profiles_sql.BOX_OUTLIERS,
    profiles.box_stats_by_target: profiles_sql.BOX_STATS_BY_TARGET,
    profiles.correlation_matrix: profiles_sql.CORRELATION_MATRIX,
    profiles.target_distribution: profiles_sql.TARGET_DISTRIBUTION,
    profiles.categorical_value_counts: profiles_sql.CATEGORICAL_VALUE_COUNTS,
    features.client_spending_stats: features_sql.CLIENT_SPENDING_STATS,
    features.client_transaction_count: features_sql.CLIENT_TRANSACTION_COUNT,
    features.merchant_spending_stats: features_sql.MERCHANT_SPENDING_STATS,
    features.merchant_transaction_count: features_sql.MERCHANT_TRANSACTION_COUNT,
    features.client_merchant_enrichment: features_sql.CLIENT_MERCHANT_ENRICHMENT,
    features.rolling_average: features_sql.ROLLING_AVERAGE,
    features.transaction_frequency: features_sql.TRANSACTION_FREQUENCY,
    features.calendar_parts: features_sql.CALENDAR_PARTS,
    features.weekend_flag: features_sql.WEEKEND_FLAG,
    features.holiday_flag: features_sql.HOLIDAY_FLAG,
    features.days_since_start: features_sql.DAYS_SINCE_START,
    features.amount_zscore: features_sql.AMOUNT_ZSCORE,
    features.category_codes: features_sql.CATEGORY_CODES,
    features.features_from_history: features_sql.FEATURES_FROM_HISTORY,
    upkeep.upsert_amendments: upkeep_sql.UPSERT_AMENDMENTS,
    upkeep.refresh_spending_stats: upkeep_sql.REFRESH_SPENDING_STATS,
    upkeep.merge_fraud_verdicts: upkeep_sql.MERGE_FRAUD_VERDICTS,
    upkeep.verdict_quality: upkeep_sql.VERDICT_QUALITY,
    upkeep.merchant_fraud_rates: upkeep_sql.MERCHANT_FRAUD_RATES,
    evaluation.regression_metrics: evaluation_sql.REGRESSION_METRICS,
    evaluation.contamination_flag: evaluation_sql.CONTAMINATION_FLAG,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    models.export_fraud_labels: models_sql.EXPORT_FRAUD_LABELS,
    models.minority_neighbours: models_sql.MINORITY_NEIGHBOURS,
    streams.stream_preprocess: streams_sql.STREAM_PREPROCESS,
    streams.stream_daily_volume: streams_sql.STREAM_DAILY_VOLUME,
    streams.stream_spending_stats: streams_sql.STREAM_SPENDING_STATS,
    streams.stream_rolling_average: streams_sql.STREAM_ROLLING_AVERAGE,
    streams.stream_threshold_alerts: streams_sql.STREAM_THRESHOLD_ALERTS,
    streams.stream_verdict_join: streams_sql.STREAM_VERDICT_JOIN,
}

SETTINGS_BY_DATASET = {
    "sample_tables": {},
    "awkward_tables": LARGE_SCALE_SETTINGS,
    "empty_tables": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def results(request, spark):
    """Return the tables directory and a future per query; small queries run faster concurrently."""
    tables_dir = request.getfixturevalue(request.param)

    def run_query(query):
        return query(spark, tables_dir).toArrow()

    with session_settings(
        spark, SETTINGS_BY_DATASET[request.param]
    ), ThreadPoolExecutor(6) as pool:
        return tables_dir, {
            query: pool.submit(run_query, query) for query in SQL_BY_QUERY
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(results, query):
    tables_dir, futures = results
    assert_matches_sql(futures[query].result(), SQL_BY_QUERY[query], tables_dir)
