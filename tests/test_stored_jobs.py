"""Tests for the release, quarantine and customer history jobs. All data is synthetic."""

import logging
from datetime import datetime

import pytest

from holdfast import cli
from holdfast.operators import reconcile
from holdfast.operators.frames import create_local_frame
from holdfast.plans.exports import Exports
from holdfast.plans.history_store import HISTORY, HistoryStore
from holdfast.plans.releases import ReleaseStore
from holdfast.sources.warehouse import Warehouse
from tests.support import (
    get_data_file_mtimes,
    make_input_df,
    collect_rows,
    collect_sorted_tuples,
    write_inputs,
)
from tests.test_updates import update

UPSERT_QUERIES = {
    "clean_customers": "customer_upsert",
    "clean_activity": "activity_upsert",
}
UPSERTED_TABLE_SQL = {
    table: f"-- uses: {query}\nSELECT * EXCLUDE (update_id, action) FROM {query}"
    for table, query in UPSERT_QUERIES.items()
}


def test_changes_are_counted_by_key_with_a_tolerance_for_doubles(spark):
    schema = "id int, figure double, label string"
    before = [
        (1, 1.0, "a"),
        (2, 1.0, "a"),
        (3, None, None),
        (4, 1.0, "a"),
        (5, 1.0, "a"),
        (6, 0.0, "a"),
    ]
    after = [
        (1, 1.005, "a"),
        (2, 1.006, "a"),
        (3, None, None),
        (4, None, "a"),
        (5, 1.0, None),
    ]
    tables = create_local_frame(spark, before, schema), create_local_frame(
        spark, [*after, (7, None, None)], schema
    )
    assert collect_sorted_tuples(reconcile.count_changes(*tables, ["id"], 0.005)) == [
        (6, 6, 1, 1, 3)
    ]


def test_quarantine_preserves_raw_values_of_dropped_rows(spark, tmp_path):
    retained_row = {
        "customer_id": "A",
        "signup_date": "2024-01-01",
        "seats": "20000",
        "nps_score": " low ",
    }
    dropped_rows = [
        ("conflict", retained_row | {"signup_date": "2024-02-01", "_source": "crm"}),
        ("missing_key", {"customer_id": " n/a ", "country": "X"}),
        *[("repeat", retained_row)] * 2,
    ]
    monthly_rows = [
        {"customer_id": "A", "month_start": start, "mrr": "$1"}
        for start in ("05/03/2024", "3")
    ]
    rows = [retained_row, *(row for _, row in dropped_rows)]
    input_dir = write_inputs(
        tmp_path / "in", customers_raw=rows, customer_monthly_raw=monthly_rows
    )
    csv_dir = Exports(spark, input_dir).copy_as_csv(str(tmp_path / "csv")).folder
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for folder in (input_dir, csv_dir):
        assert (
            cli.main(["quarantine", "--input", folder, "--output", warehouse.folder])
            == 0
        )
        quarantined = collect_rows(
            warehouse.read("customers_dropped").orderBy("reason")
        )
        actual = [
            {name: value for name, value in row.items() if value} for row in quarantined
        ]
        assert actual == [row | {"reason": reason} for reason, row in dropped_rows]
    assert collect_sorted_tuples(
        warehouse.read("customers_kept"), "customer_id", "seats"
    ) == [("A", None)]
    assert collect_sorted_tuples(warehouse.read("customers_lost_values")) == [
        ("A", "n/a", "impossible", "seats", "20000"),
        ("A", "n/a", "unreadable", "nps_score", "low"),
    ]
    assert collect_sorted_tuples(
        warehouse.read("activity_dropped"), "month_start", "reason"
    ) == [("3", "missing_key")]
    assert collect_sorted_tuples(warehouse.read("activity_lost_values")) == [
        ("A", "2024-03", "unreadable", "mrr", "$1")
    ]


def test_history_orders_late_arriving_updates_chronologically(spark, tmp_path):
    def make_plan_update(update_id: int, export_day: int, plan_tier: str) -> dict:
        return update(update_id, export_day, customer_id="A", plan_tier=plan_tier)

    base_row = {"customer_id": "A", "plan_tier": "growth"}
    noop_update = make_plan_update(1, 9, "Growth")
    input_dir = write_inputs(
        tmp_path / "in", customers_raw=[base_row], customer_updates=[noop_update]
    )
    assert (
        cli.main(["history", "--input", input_dir, "--output", f"{tmp_path}/out"]) == 0
    )
    history = HistoryStore(spark, f"{tmp_path}/out")
    assert history.warehouse.read(HISTORY).count() == 1

    for batch in (
        [make_plan_update(3, 5, "Business")],
        [make_plan_update(2, 5, "Starter"), noop_update],
    ):
        history.apply(make_input_df(spark, "customer_updates", batch))
    columns = ("valid_from", "valid_to", "is_current", "plan_tier", "plan_move")
    periods = collect_rows(history.publish().orderBy("period_number").select(*columns))
    assert [tuple(period.values()) for period in periods] == [
        (None, datetime(2025, 1, 5), False, "Growth", None),
        (datetime(2025, 1, 5), datetime(2025, 1, 9), False, "Business", "upgrade"),
        (datetime(2025, 1, 9), None, True, "Growth", "downgrade"),
    ]
