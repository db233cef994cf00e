"""Tests that unsplittable files are not sorted or hashed in one task. All test data is synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdfast.plans.exports import Exports
from holdfast.queries import catalog
from holdfast.sources import inputs
from holdfast.sources.schemas import ACTIVITY_EXPORT, EVENT_LOG, SCHEMAS
from tests import test_scale
from tests.support import collect_sorted_tuples, write_inputs

REPARTITIONING_QUERIES = [
    "activity_from_events",
    "recon_events_vs_export",
    "inactivity_churn",
    "activity_enriched",
    "clean_activity",
    "cleaning_report",
    "recon_mrr_series",
    "quality_issue_log",
    "duplicate_key_report",
    "category_counts",
    "churn_by_dimension",
    "churn_driver_model",
]

plan_of = test_scale.plan_of
session = test_scale.session


@pytest.fixture
def crowded(monkeypatch):
    """Lower the thresholds so every file counts as large and a few rows trigger a repartition."""
    monkeypatch.setattr(inputs, "SPLIT_BYTES", 0)
    monkeypatch.setattr(inputs, "CROWDED_TASK_ROWS", 10)
    monkeypatch.setattr(inputs, "SPREAD_TASK_ROWS", 500)
    monkeypatch.setattr(inputs, "RUN_ROWS", 8)


def test_row_group_of_duplicates_repartitions_evenly_without_loss(
    session, tmp_path, crowded, plan_of
):
    event_rows = [{"event_id": 1, "customer_id": "A"}] * 3000 + [{"event_id": 2}] * 1000
    events_df = inputs.read_repartitioned(
        session, write_inputs(tmp_path, account_events=event_rows), EVENT_LOG
    )
    partition_sizes = dict(events_df.groupBy(F.spark_partition_id()).count().collect())
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 750
    assert collect_sorted_tuples(events_df.groupBy("customer_id").count()) == [
        (None, 1000),
        ("A", 3000),
    ]
    assert events_df.schema == SCHEMAS[EVENT_LOG]
    assert test_scale.get_scanned_columns(plan_of(events_df.select("customer_id"))) == {
        "customer_id"
    }


@pytest.mark.parametrize("count", [0, 10])
def test_input_within_task_row_limit_is_not_shuffled(
    session, tmp_path, crowded, plan_of, count
):
    input_dir = write_inputs(tmp_path, account_events=[{"event_id": 1}] * count)
    assert "Exchange" not in plan_of(
        inputs.read_repartitioned(session, input_dir, EVENT_LOG)
    )


def test_bucketed_exports_are_not_repartitioned(session, odd_folder, crowded):
    exports = Exports(session, odd_folder).bucketed()
    assert exports.spread_rows(ACTIVITY_EXPORT) is exports.raw_activity


@pytest.fixture
def small_files(odd_folder, tmp_path, crowded, monkeypatch):
    """Write the monthly export as files that each fit in one split but together exceed it."""
    pq.write_table(
        pq.read_table(f"{odd_folder}/customers_raw.parquet"),
        tmp_path / "customers_raw.parquet",
    )
    activity_table = pq.read_table(f"{odd_folder}/{ACTIVITY_EXPORT}.parquet")
    export_dir = tmp_path / f"{ACTIVITY_EXPORT}.parquet"
    export_dir.mkdir()
    for offset in range(0, len(activity_table), 100):
        pq.write_table(
            activity_table.slice(offset, 100), export_dir / f"part-{offset}.parquet"
        )
    monkeypatch.setattr(
        inputs, "SPLIT_BYTES", max(f.stat().st_size for f in export_dir.iterdir())
    )
    monkeypatch.setattr(inputs, "CROWDED_TASK_ROWS", len(activity_table) - 1)
    monkeypatch.setattr(inputs, "SPREAD_TASK_ROWS", len(activity_table) // 5 + 1)
    return str(tmp_path)


@pytest.fixture
def one_task(spark):
    """Return a session configured to read all files in one task and use one shuffle partition."""
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    isolated_spark.conf.set("spark.sql.files.minPartitionNum", "1")
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "1")
    return isolated_spark


def test_partition_count_is_capped_to_avoid_sort_unless_tasks_exceed_row_limit(
    one_task, small_files, plan_of, monkeypatch
):
    monkeypatch.setattr(inputs, "STREAMED_PARTITIONS", 2)
    result_df = catalog.all_queries()["churn_driver_model"](one_task, small_files)
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan_of(result_df)) == ["2"]
    monkeypatch.setattr(inputs, "CROWDED_TASK_ROWS", inputs.SPREAD_TASK_ROWS)
    assert (
        inputs.read_repartitioned(
            one_task, small_files, ACTIVITY_EXPORT
        ).rdd.getNumPartitions()
        == 5
    )
