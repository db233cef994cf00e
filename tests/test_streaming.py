"""Tests for late data, duplicates and restarts in the streaming jobs. All data is synthetic."""

import shutil
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast import cli
from holdfast.operators.frames import create_local_frame
from holdfast.sources.deliveries import Deliveries
from holdfast.sources.versions import CorruptTableError, VersionStore
from holdfast.streaming.daily_activity import DailyActivity
from holdfast.streaming.final_window import FinalWindowSignals
from holdfast.streaming.inactivity_spells import InactivitySpells
from holdfast.streaming.job import PeriodAggregationJob
from holdfast.streaming.monthly_mrr import MonthlyMrr
from holdfast.streaming.quality_monitor import QualityMonitor
from tests.support import (
    make_arrow_table,
    get_data_file_mtimes,
    month,
    collect_sorted_tuples,
)


class StreamJobHarness:
    """Write input files and restart the job for each delivery, as a scheduler would."""

    def __init__(self, spark, folder, kind, *job_args):
        self.spark, self.folder = spark, folder
        self.new_job = lambda: kind(spark, f"{folder}/job", *job_args)

    def deliver(self, **tables):
        for table in self.new_job().inputs:
            table_dir = self.folder / f"{table}.parquet"
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table, tables.get(table, [])),
                table_dir / f"{uuid.uuid4()}.parquet",
            )

    def run(self, job=None, **tables):
        job = job or self.new_job()
        self.deliver(**tables)
        streams = [
            Deliveries.under(self.spark, str(self.folder), name).stream()
            for name in job.inputs
        ]
        return job.catch_up(*streams)

    def run_and_stop_before_commit(self, **tables):
        """Fail after writing the batch but before committing it, so the next run replays it."""
        job = self.new_job()
        original_write_batch = job.write_batch

        def write_then_fail(batch_df, batch_id):
            original_write_batch(batch_df, batch_id)
            raise OSError("stopped")

        job.write_batch = write_then_fail
        with pytest.raises(StreamingQueryException, match="stopped"):
            self.run(job, **tables)
        return job.result()


def day(day_offset: int) -> date:
    return date(2024, 1, 1) + timedelta(day_offset)


def event(event_id: int, day_offset: int, customer: str = "A", **overrides) -> dict:
    timestamp = datetime(2024, 1, 1, event_id % 24) + timedelta(day_offset)
    fields = {"customer_id": customer, "event_ts": timestamp, "received_ts": timestamp}
    return {"event_id": event_id, "event_type": "login", **fields, **overrides}


def test_daily_activity_counts_late_and_redelivered_events_once(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, DailyActivity)
    charge = event(1, 400, event_type="charge", amount=Decimal("9.50"))
    harness.run_and_stop_before_commit(account_events=[charge, event(2, 400, "B")])
    result_df = harness.run(
        account_events=[charge, event(3, 0), event(4, 0, event_ts=None)]
    )
    assert collect_sorted_tuples(result_df) == [
        (day(0), 1, 1, 0, 0, 1),
        (day(400), 2, 1, 0, Decimal("9.50"), 2),
    ]


def test_reader_sees_previous_result_until_batch_commits(spark, tmp_path, monkeypatch):
    harness = StreamJobHarness(spark, tmp_path, DailyActivity)
    previous_rows = collect_sorted_tuples(harness.run(account_events=[event(1, 0)]))
    original_commit = VersionStore.commit
    snapshots = []

    def read_then_commit(*args):
        snapshots.append(collect_sorted_tuples(harness.new_job().result()))
        original_commit(*args)

    monkeypatch.setattr(VersionStore, "commit", read_then_commit)
    assert collect_sorted_tuples(
        harness.run(account_events=[event(2, 0)]), "events"
    ) == [(2,)]
    assert snapshots == [previous_rows, previous_rows]


@pytest.mark.parametrize("kind", cli.STREAM_JOBS.values())
def test_restart_with_extra_or_missing_file_returns_all_rows_or_fails(
    spark, tmp_path, kind
):
    schema = "customer_id string, month_start date, mrr double"
    published_df = create_local_frame(spark, [("A", month("2024-01"), 5.0)], schema)
    harness = StreamJobHarness(
        spark, tmp_path, kind, *[published_df] * (kind is MonthlyMrr)
    )
    row = {"customer_id": "A", "month_start": "2024-01-01", "mrr": "7"}
    initial_df = harness.run(
        account_events=[event(1, 0), event(2, 50)],
        customer_monthly_raw=[row],
        monthly_updates=[row | {"update_id": 1, "exported_at": datetime(2025, 1, 1)}],
    )
    expected = collect_sorted_tuples(initial_df)
    data_files = list(map(Path, get_data_file_mtimes(tmp_path / "job")))
    for file in data_files:
        (file.parent / "_note").write_text("x")
    assert expected and collect_sorted_tuples(harness.run()) == expected

    result_files = [Path(urlparse(file).path) for file in initial_df.inputFiles()]
    result_files[0].unlink()
    if issubclass(kind, PeriodAggregationJob):
        assert collect_sorted_tuples(harness.run()) == expected
        Path(
            max(get_data_file_mtimes(harness.new_job().state.versions.folder))
        ).unlink()
    with pytest.raises(CorruptTableError):
        harness.run()


def test_restart_from_checkpoint_fails_when_tables_are_missing(spark, tmp_path):
    StreamJobHarness(spark, tmp_path, InactivitySpells).run(
        account_events=[event(1, 0)]
    )
    shutil.copytree(
        tmp_path / "job" / "progress", tmp_path / "other" / "job" / "progress"
    )
    with pytest.raises(FileNotFoundError):
        StreamJobHarness(spark, tmp_path / "other", InactivitySpells).run()


def test_late_login_splits_or_removes_inactivity_period(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, InactivitySpells)
    logins = [event(23, 0), event(24, 31), event(3, 100), event(4, 40, "B")]
    assert collect_sorted_tuples(
        harness.run_and_stop_before_commit(account_events=logins)
    ) == [
        ("A", day(0), day(31), 31),
        ("A", day(31), day(100), 69),
        ("B", day(40), None, 60),
    ]
    late_logins = [event(5, 1), event(6, 65), event(47, 70, "B")]
    assert collect_sorted_tuples(harness.run(account_events=late_logins)) == [
        ("A", day(31), day(65), 34),
        ("A", day(65), day(100), 35),
    ]


def test_final_window_ignores_old_months_but_applies_higher_priority_duplicate(
    spark, tmp_path
):
    def make_row(month_number: int, mrr: str) -> dict:
        return {
            "customer_id": "A",
            "month_start": f"2024-0{month_number}-01",
            "mrr": mrr,
        }

    harness = StreamJobHarness(spark, tmp_path, FinalWindowSignals)
    first_batch = [
        make_row(2, "90"),
        make_row(3, "30"),
        make_row(5, "30"),
        make_row(7, "30"),
    ]
    columns = ("tenure_months", "last_month", "final_mrr", "low_adoption")
    interrupted_df = harness.run_and_stop_before_commit(
        customer_monthly_raw=first_batch
    )
    assert collect_sorted_tuples(interrupted_df, *columns) == [
        (4, month("2024-07"), 30.0, False)
    ]
    second_batch = [
        make_row(1, "99"),
        make_row(2, "10"),
        make_row(3, "15") | {"adoption_rate": "30"},
        make_row(5, "60"),
    ]
    result_df = harness.run(customer_monthly_raw=second_batch)
    assert collect_sorted_tuples(result_df, *columns) == [
        (5, month("2024-07"), 25.0, True)
    ]


def test_monthly_mrr_excludes_superseded_versions(spark, tmp_path):
    def make_update(update_id: int, export_day: int, year_month: str, mrr: str) -> dict:
        metadata = {
            "update_id": update_id,
            "exported_at": datetime(2025, 1, export_day),
        }
        return metadata | {
            "customer_id": "A",
            "month_start": f"{year_month}-01",
            "mrr": mrr,
        }

    rows = [
        ("A", month("2024-11"), 5.0),
        ("A", month("2024-12"), 10.0),
        ("B", month("2024-12"), 1.0),
    ]
    published_df = create_local_frame(
        spark, rows, "customer_id string, month_start date, mrr double"
    )
    harness = StreamJobHarness(spark, tmp_path, MonthlyMrr, published_df)
    first_batch = [
        make_update(1, 5, "2024-12", "20"),
        make_update(2, 5, "2025-01", "7"),
    ]
    harness.run_and_stop_before_commit(monthly_updates=first_batch)
    result_df = harness.run(
        monthly_updates=[
            make_update(3, 4, "2024-12", "99"),
            make_update(4, 6, "2025-01", "8"),
        ]
    )
    assert collect_sorted_tuples(result_df) == [
        (month("2024-11"), 5.0, 1, 5.0, 0, 0),
        (month("2024-12"), 21.0, 2, 11.0, 0, 1),
        (month("2025-01"), 8.0, 1, 0.0, 1, 0),
    ]


def test_quality_monitor_detects_duplicates_across_batches_but_not_across_feeds(
    spark, tmp_path
):
    base_update = {"update_id": 1, "exported_at": datetime(2025, 1, 2, 23)}
    harness = StreamJobHarness(spark, tmp_path, QualityMonitor)
    percent_update = base_update | {"adoption_rate": "41.7"}
    harness.run_and_stop_before_commit(monthly_updates=[percent_update])
    harness.deliver(monthly_updates=[percent_update], customer_updates=[base_update])
    path_args = ["--input", str(tmp_path), "--output", f"{tmp_path}/job"]
    assert cli.main(["stream", "quality_monitor", *path_args]) == 0

    counts = {row.issue: tuple(row[2:]) for row in harness.new_job().result().collect()}
    assert len(counts) == 12
    assert counts["duplicate_monthly_rows"] == (2, 1) and counts[
        "adoption_as_percent"
    ] == (2, 2)
    assert counts["duplicate_customer_rows"] == (1, 0) and counts["nps_missing"] == (
        1,
        1,
    )
