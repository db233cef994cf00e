"""Tests that SQL reports match the published results they reproduce."""

import pytest

from holdfast.plans import sql_layer
from holdfast.plans.exports import Exports
from tests.support import (
    assert_same_rows,
    collect_rows,
    collect_sorted_tuples,
    write_inputs,
)


@pytest.fixture(scope="module")
def session(spark):
    return spark.newSession()


@pytest.fixture(scope="module", autouse=True)
def layer(session, odd_folder):
    return sql_layer.PublishedSqlLayer(Exports(session, odd_folder))


def test_gross_retention_deducts_contraction_and_churn(layer):
    row = layer.report("revenue_retention").first()
    assert row.gross_retention_pct == pytest.approx(
        100 + row.contraction_pp + row.churn_pp
    )


def test_publishing_is_idempotent_and_leaves_only_four_views(
    session, layer, odd_folder
):
    before = collect_rows(layer.report("view_totals"))
    sql_layer.PublishedSqlLayer(Exports(session, odd_folder))
    assert_same_rows(collect_rows(layer.report("view_totals")), before)
    assert {view.name for view in session.catalog.listTables()} == {
        row["view_name"] for row in before
    }


def test_unknown_report_raises_value_error(layer):
    with pytest.raises(ValueError, match="monthly_trend"):
        layer.report("weather")


@pytest.mark.parametrize("name", sql_layer.REPORTS)
def test_report_declares_all_required_columns(spark, layer, odd_folder, name):
    other_session = spark.newSession()
    standalone_df = sql_layer.SqlLayer(Exports(other_session, odd_folder)).report(name)
    assert_same_rows(collect_rows(standalone_df), collect_rows(layer.report(name)))
    assert other_session.catalog.listTables() == []


@pytest.mark.parametrize(
    "name, order",
    [
        ("monthly_trend", lambda row: row.month_start),
        ("survival_curve", lambda row: row.tenure_month),
        ("cohort_grid", lambda row: (row.cohort, row.tenure_month)),
        ("cohort_retention", lambda row: (row.cohort, row.tenure_month)),
        ("cohort_averages", lambda row: row.tenure_month),
        ("deal_quality", lambda row: row.signup_cohort),
        ("deal_quality_by_half_year", lambda row: (int(row.period[3:]), row.period)),
        ("churn_by_plan", lambda row: -round(row.churn_pct, 6)),
        ("channel_value", lambda row: -round(row.churn_pct, 6)),
        ("revenue_at_risk", lambda row: "LMH".index(row.risk_band[0])),
    ],
)
def test_reports_have_expected_sort_order(layer, name, order):
    rows = layer.report(name).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=order)


def test_channel_with_null_ltv_has_null_ltv_rank(spark, tmp_path):
    rows = [
        {
            "customer_id": name,
            "acquisition_channel": name,
            "mrr_at_signup": mrr,
            "tenure_months": "1",
        }
        for name, mrr in (("A", "20"), ("B", "10"), ("C", None))
    ]
    exports = Exports(spark, write_inputs(tmp_path, customers_raw=rows))
    ranks = collect_sorted_tuples(
        sql_layer.SqlLayer(exports).report("channel_value"),
        "acquisition_channel",
        "ltv_rank",
    )
    assert ranks == [("A", 2), ("B", 1), ("C", None)]
