"""End-to-end pipeline tests on CSV exports: running, resuming, reconciliation and the CLI."""

import csv
import json
import logging
import re
import shutil
from pathlib import Path

import pytest

from holdfast import cli
from holdfast.plans import publish, reconciliation
from holdfast.plans.exports import EXPORT_TABLES, Exports
from holdfast.queries import reconciliation as checks
from holdfast.queries import runs
from holdfast.sources.warehouse import Warehouse
from tests.odd_inputs import MONTHS
from tests.support import (
    get_data_file_mtimes,
    expected_rows,
    collect_rows,
    collect_sorted_tuples,
    write_inputs,
)

TABLES = [
    "activity_enriched",
    "channel_value",
    "churn_by_channel",
    "churn_by_plan",
    "churn_reasons",
    "cohort_retention_matrix",
    "customer_features",
    "kpi_summary",
    "monthly_trend",
    "risk_scores",
    "risk_summary",
    "survival_table",
    "yearly_growth",
]


@pytest.fixture(scope="module")
def expected(odd_folder):
    return {name: expected_rows(name, odd_folder) for name in TABLES}


@pytest.fixture(scope="module")
def cleaning_counts(odd_folder):
    rows = expected_rows("cleaning_report", odd_folder)
    return {
        table: [row for row in rows if row["table_name"] == table]
        for table in EXPORT_TABLES
    }


@pytest.fixture(scope="module")
def csv_folder(spark, odd_folder, tmp_path_factory):
    return (
        Exports(spark, odd_folder)
        .copy_as_csv(str(tmp_path_factory.mktemp("csv")))
        .folder
    )


@pytest.fixture(scope="module")
def first_run(spark, csv_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("published"))
    return folder, collect_sorted_tuples(
        publish.run_analysis(spark, csv_folder, folder)
    )


@pytest.fixture
def published(spark, first_run, tmp_path):
    """Return a copy of the first run's warehouse that tests can safely modify."""
    return Warehouse(spark, str(shutil.copytree(first_run[0], tmp_path / "published")))


def write_consistent_inputs(folder: Path) -> str:
    """Write valid synthetic exports in which adoption and revenue are negatively correlated."""
    months, customers, activity = MONTHS[-4:], [], []
    for i in range(12):
        account = {"customer_id": f"A-{i}"}
        plan = ["Starter", "Growth", "Business", "Enterprise"][i % 4]
        customers.append(
            account
            | {"signup_date": str(months[0]), "plan_tier": plan, "tenure_months": "4"}
        )
        signals = {"mrr": 900 - 50 * i, "adoption_rate": i / 16, "nps_score": i / 2}
        for tenure, month in enumerate(months):
            values = signals | {"month_start": month, "tenure_month": tenure}
            activity.append(
                account | {name: str(value) for name, value in values.items()}
            )
    return write_inputs(folder, customers_raw=customers, customer_monthly_raw=activity)


def test_reports_are_written_in_sorted_order(published):
    rates = [
        row["churn_pct"] for row in collect_rows(published.read("churn_by_channel"))
    ]
    assert rates == sorted(rates, reverse=True)
    for name in ("monthly_trend", "survival_table", "cohort_retention_matrix"):
        periods = [row[0] for row in published.read(name).collect()]
        assert periods == sorted(periods)


def test_run_parses_each_csv_export_once(
    spark, csv_folder, first_run, tmp_path, monkeypatch
):
    input_folder = shutil.copytree(csv_folder, tmp_path / "in")
    original_parsed_once = Exports.parsed_once

    def parse_and_truncate_files(exports):
        parsed = original_parsed_once(exports)
        for file in get_data_file_mtimes(input_folder):
            Path(file).write_bytes(b"")
        return parsed

    monkeypatch.setattr(Exports, "parsed_once", parse_and_truncate_files)
    assert (
        collect_sorted_tuples(
            publish.run_analysis(spark, str(input_folder), f"{tmp_path}/out")
        )
        == first_run[1]
    )


def test_all_failed_checks_are_written_to_logged_path(spark, sample_folder, caplog):
    summary = checks.reconcile_layers(spark.newSession(), sample_folder)
    failure_counts = dict(
        collect_sorted_tuples(summary.filter("failed > 0"), "check_group", "failed")
    )
    del failure_counts[reconciliation.OVERALL]
    assert max(failure_counts.values()) > reconciliation.PREVIEW_ROWS
    log_matches = re.findall(
        r"(\w+): (\d+) of \d+ checks failed; all are listed in (.*)", caplog.text
    )
    assert {group: int(count) for group, count, _ in log_matches} == failure_counts
    [path] = {path for *_, path in log_matches}
    assert (
        dict(spark.read.parquet(path).groupBy("check_group").count().collect())
        == failure_counts
    )


def test_resume_rebuilds_tables_when_input_changes(spark, empty_folder, published):
    summary = publish.run_analysis(spark, empty_folder, published.folder, resume=True)
    assert collect_sorted_tuples(summary, "table_name", "action") == [
        (name, "built") for name in TABLES
    ]


def test_empty_tables_are_written_and_listed(spark, empty_folder):
    summary = runs.retention_analysis_run(spark, empty_folder)
    expected_counts = dict.fromkeys(TABLES, 0) | {"churn_by_plan": 4, "kpi_summary": 16}
    assert (
        dict(collect_sorted_tuples(summary, "table_name", "row_count"))
        == expected_counts
    )


def test_reconciliation_passes_for_valid_tables_and_fails_after_tampering(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    cli_args = [
        "--input",
        write_consistent_inputs(tmp_path / "in"),
        "--output",
        warehouse.folder,
    ]
    assert cli.main(["run", *cli_args, "--format", "csv"]) == 0
    assert cli.main(["reconcile", *cli_args]) == 0

    table = warehouse.read("survival_table")
    warehouse.write(
        "survival_table",
        spark.createDataFrame(collect_sorted_tuples(table)[:-1], table.schema),
    )
    assert cli.main(["reconcile", *cli_args]) == 1
    failures = collect_sorted_tuples(warehouse.read(reconciliation.FAILURES))
    assert [group for group, _ in failures] == ["recon_survival"] * 2
    assert json.loads(failures[0][1]) == {
        "tenure_month": 3,
        "measure": "at_risk",
        "recomputed": 12,
        "outcome": "only_recomputed",
    }


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", "--input", str(tmp_path), "--output", str(tmp_path)])
    assert "input missing" in capsys.readouterr().err
