"""Tests for upserting the update feeds into the cleaned tables. All test data is synthetic."""

import shutil
from datetime import datetime

import pytest
from holdfast.operators import cleaning
from holdfast.plans.clean_store import UpdatedTable
from tests.support import (
    get_data_file_mtimes,
    make_input_df,
    month,
    collect_sorted_tuples,
)


def update(update_id: int, export_day: int, **values) -> dict:
    return {
        "update_id": update_id,
        "exported_at": datetime(2025, 1, export_day),
        **values,
    }


def test_stale_or_replayed_update_does_not_overwrite_newer_record(spark, tmp_path):
    table = UpdatedTable.of_customers(spark, str(tmp_path))
    export_rows = [
        {"customer_id": customer_id, "seats": "1", "country": "X"}
        for customer_id in "AB"
    ]
    table.load_once(
        cleaning.clean_customers(make_input_df(spark, "customers_raw", export_rows))
    )
    first_batch = [
        update(1, 9, customer_id="A", seats="2"),
        update(2, 9, customer_id="C", seats="2"),
    ]
    second_batch = [
        update(3, 8, customer_id="A", seats="3"),
        update(4, 9, customer_id=" C", seats="4"),
    ]
    for batch in (first_batch, second_batch, first_batch):
        table.apply(make_input_df(spark, "customer_updates", batch))
    assert collect_sorted_tuples(
        table.with_history(), "customer_id", "seats", "country", "update_id", "action"
    ) == [
        ("A", 2, None, 1, "updated"),
        ("B", 1, "X", None, "kept"),
        ("C", 4, None, 4, "inserted"),
    ]


def test_month_partitions_without_updates_are_not_rewritten(spark, tmp_path):
    table = UpdatedTable.of_activity(spark, str(tmp_path))
    export_rows = [
        {"customer_id": "A", "month_start": day, "mrr": "1"}
        for day in ("2024-01-01", "2024-02-01")
    ]
    table.load_once(
        cleaning.clean_activity(
            make_input_df(spark, "customer_monthly_raw", export_rows)
        )
    )
    [january_partition] = tmp_path.glob("*/month_start=2024-01-01")
    mtimes_before = get_data_file_mtimes(january_partition)
    batch = [
        update(1, 2, customer_id="A", month_start="15/02/2024", mrr="2"),
        update(2, 2, customer_id=None, month_start="2024-01-01", mrr="9"),
    ]
    assert table.apply(make_input_df(spark, "monthly_updates", batch)) == ["2024-02-01"]
    assert mtimes_before and get_data_file_mtimes(january_partition) == mtimes_before
    assert collect_sorted_tuples(table.cleaned(), "month_start", "mrr") == [
        (month("2024-01"), 1),
        (month("2024-02"), 2),
    ]


def test_upsert_handles_mistyped_year(spark, tmp_path):
    row = {"customer_id": "A", "month_start": "0224-03-01"}
    table = UpdatedTable.of_activity(spark, str(tmp_path))
    table.load_once(
        cleaning.clean_activity(make_input_df(spark, "customer_monthly_raw", [row]))
    )
    table.apply(make_input_df(spark, "monthly_updates", [update(1, 2, mrr="5", **row)]))
    merged_rows = collect_sorted_tuples(
        table.with_history(), "month_start", "mrr", "action"
    )
    assert merged_rows == [(month("0224-03"), 5.0, "updated")]
