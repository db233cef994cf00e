"""Tests that larger inputs get more tasks rather than larger tasks. All test data is synthetic."""

import math
from pathlib import Path

import pytest

from holdfast import session
from holdfast.queries import catalog
from holdfast.session import INITIAL_PARTITIONS, SHUFFLE_PARTITIONS, TASK_DEFAULTS

LARGEST_INPUTS = {
    "stream_daily_activity": "account_events",
    "activity_from_events": "account_events",
    "recon_events_vs_export": "account_events",
    "inactivity_churn": "account_events",
    "activity_enriched": "customer_monthly_raw",
    "clean_activity": "customer_monthly_raw",
    "recon_mrr_series": "customer_monthly_raw",
    "quality_issue_log": "customer_monthly_raw",
    "category_counts": "customer_monthly_raw",
    "churn_by_dimension": "customer_monthly_raw",
    "churn_driver_model": "customer_monthly_raw",
}


@pytest.fixture
def narrow(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(SHUFFLE_PARTITIONS, "1")
    return isolated_spark


def test_tuning_scales_partitions_to_largest_table_and_preserves_explicit_config(
    narrow,
):
    narrow.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    for num_splits in (40, 5):
        session.tune_task_sizes(narrow, num_splits * session.SPLIT_BYTES)
    assert narrow.conf.get(INITIAL_PARTITIONS) == "40"
    assert narrow.conf.get("spark.sql.files.maxPartitionBytes") == "1m"


def test_small_table_leaves_session_config_unchanged(narrow):
    session.tune_task_sizes(narrow, session.SPLIT_BYTES)
    assert not any(
        narrow.conf.get(key, None) for key in (INITIAL_PARTITIONS, *TASK_DEFAULTS)
    )


@pytest.mark.parametrize("name", LARGEST_INPUTS)
def test_query_tunes_task_sizes_from_input_size(narrow, odd_folder, monkeypatch, name):
    input_bytes = Path(odd_folder, f"{LARGEST_INPUTS[name]}.parquet").stat().st_size
    monkeypatch.setattr(session, "SPLIT_BYTES", math.ceil(input_bytes / 3))
    catalog.all_queries()[name](narrow, odd_folder)
    assert int(narrow.conf.get(INITIAL_PARTITIONS)) >= 3
    assert {key: narrow.conf.get(key) for key in TASK_DEFAULTS} == TASK_DEFAULTS
