"""Tests that query log messages are consistent with the query results."""

import logging

import pytest

from holdfast.queries import catalog

QUERIES = catalog.all_queries()


@pytest.fixture
def run(spark, sample_folder, caplog):
    def run_and_capture_logs(name):
        with caplog.at_level(logging.INFO, "holdfast"):
            return QUERIES[name](spark, sample_folder).collect(), caplog.messages

    return run_and_capture_logs


def test_ingestion_logs_preview_of_three_customers(run):
    _, log = run("ingest_raw_exports")
    assert len(log) == 3 and all(
        line.startswith("customer preview: customer_id=") for line in log
    )


def test_inconsistent_churn_dates_log_warning(run, caplog):
    rows, log = run("churn_date_crosscheck")
    failure_counts = [
        sum(row[check] is False for row in rows) for check in ("agrees", "in_period")
    ]
    assert log == [
        "churn dates: {} disagree with activity, {} are outside the period".format(
            *failure_counts
        )
    ]
    assert caplog.records[0].levelno == logging.WARNING


def test_account_list_logs_coverage(run):
    rows, log = run("active_account_list")
    assert log == [f"account list: active={len(rows)}, with_band={len(rows)}"]


def test_numeric_summary_logs_rounded_values(run):
    rows, log = run("numeric_summary")
    for row, line in zip(rows, log, strict=True):
        assert line.startswith(
            f"summary: measure={row.measure}, n={row.n}, mean={round(row.mean, 2)},"
        )


def test_churn_prediction_logs_evaluation_metrics(run):
    rows, [line] = run("churn_prediction")
    labels = [row[2] for row in rows if row[2] is not None]
    assert (
        f"examples={len(labels)}, cancellations={sum(labels)}, estimated_roc_auc=0."
        in line
    )


def test_cohort_reconciliation_logs_mismatch_count_and_first_five_cells(run):
    rows, (count_line, *cell_lines) = run("recon_cohort_cells")
    mismatched_cells = sorted(row[:2] for row in rows if not row.ok)
    assert count_line == f"cohort cells that disagree: {len(mismatched_cells)}"
    for cell, line in zip(mismatched_cells[:5], cell_lines, strict=True):
        assert line.startswith("cohort cell: cohort={}, tenure_month={},".format(*cell))


def test_risk_score_reconciliation_logs_coverage_and_max_difference(run):
    rows, [line] = run("recon_risk_scores")
    published = [row for row in rows if row.published is not None]
    diffs = [
        abs(row.published - row.recomputed)
        for row in published
        if row.recomputed is not None
    ]
    metrics = f"published_accounts={len(published)}, covered={len(diffs)}, largest_gap={max(diffs)}"
    assert line == f"risk scores: {metrics}"
