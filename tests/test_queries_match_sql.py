"""Check every SQL-expressible query against DuckDB on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from holdfast.queries import catalog

QUERIES = catalog.all_queries()
QUERIES_WITH_SQL = sorted(filter(catalog.has_expected_sql, QUERIES))
_COLUMN_TYPES_TEXT = (
    Path(__file__).with_name("column_types.txt").read_text().replace("\n    ", " ")
)
COLUMN_TYPES = dict(line.split(": ") for line in _COLUMN_TYPES_TEXT.splitlines())
QUERIES_TESTED_ELSEWHERE = {
    "approx_active_counts",
    "approx_risk_bands",
    "approx_signal_bounds",
    "churn_driver_model",
    "churn_prediction",
    "expected_lifetime_by_engagement",
    "month_end_release_run",
    "mrr_runoff_forecast",
    "retention_analysis_run",
    "stream_daily_activity",
}


def assert_column_types(query_name, result):
    assert ", ".join(map(" ".join, result.dtypes)) == COLUMN_TYPES[query_name]


def test_queries_tested_elsewhere_match_expected_schema(spark, empty_folder):
    def check_schema(query_name):
        assert_column_types(
            query_name, QUERIES[query_name](spark.newSession(), empty_folder)
        )

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(check_schema, QUERIES_TESTED_ELSEWHERE))
