"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from holdfast.joins import broadcast_if_small
from holdfast.operators import cleaning, events
from holdfast.plans.exports import Exports
from holdfast.queries import catalog
from holdfast.sources.inputs import read_input

QUERIES = catalog.all_queries()
PLAN_SHAPES = [
    "business_rule_violations",
    "churn_by_channel",
    "churn_reasons",
    "cohort_retention_matrix",
    "dashboard_cube",
    "inactivity_churn",
    "km_survival",
    "kpi_headline",
    "like_for_like_churn",
    "mrr_bridge",
    "net_revenue_retention",
    "onboarding_activation",
    "onboarding_check_by_channel",
    "order_cohort_retention",
    "quality_issue_log",
    "recon_survival",
    "risk_backtest",
    "sql_headline_kpis",
]


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with AQE and auto-broadcast disabled to plan as if all tables were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Return a helper that captures a DataFrame's plan after any checkpoint and write plans."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def explain_and_checkpoint(df):
        df.explain()
        return checkpoint(df)

    def explain_and_write(df):
        df.explain()
        return write(df)

    def capture_plans(df) -> str:
        df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)
    monkeypatch.setattr(df_class, "write", property(explain_and_write))
    return capture_plans


def get_scanned_columns(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the total shuffle records written by its exchanges."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@pytest.mark.parametrize("name", PLAN_SHAPES)
def test_no_cross_joins_forced_broadcasts_or_python_workers(
    session, sample_folder, plan_of, name
):
    plan = plan_of(QUERIES[name](session, sample_folder))
    assert "FileScan" in plan
    assert not re.search("Cartesian|NestedLoop|BroadcastExchange|Python|InPandas", plan)


@pytest.mark.parametrize(
    "name, unread",
    [
        ("survival_table", {"mrr", "adoption_rate", "churn_reason"}),
        ("monthly_trend", {"adoption_rate", "churn_reason", "_source"}),
        ("inactivity_churn", {"note", "amount", "received_ts"}),
        ("onboarding_activation", {"note", "amount", "received_ts"}),
        ("channel_value", {"mrr", "churn_reason"}),
        ("sql_survival_curve", {"mrr", "churn_reason"}),
        ("sql_cohort_grid", {"mrr", "plan_tier", "churn_reason"}),
        ("sql_churn_by_plan", {"churn_reason"}),
        ("sql_deal_quality", {"churn_reason"}),
        ("sql_deal_quality_by_half_year", {"churn_reason"}),
        ("sql_headline_kpis", {"adoption_rate", "last_login_date"}),
        ("recon_plan_churn", {"churn_reason"}),
        ("recon_survival", {"mrr", "churn_reason"}),
        ("recon_cohort_cells", {"mrr", "churn_reason"}),
    ],
)
def test_unused_columns_are_pruned(session, sample_folder, plan_of, name, unread):
    scanned_columns = get_scanned_columns(
        plan_of(QUERIES[name](session, sample_folder))
    )
    assert "customer_id" in scanned_columns and not scanned_columns & unread


@pytest.mark.parametrize(
    "name",
    [
        "km_survival",
        "pre_churn_trajectory",
        "sql_survival_curve",
        "sql_warning_signals",
    ],
)
def test_unbounded_tables_are_not_broadcast_despite_small_size_estimates(
    spark, sample_folder, plan_of, name
):
    plan = plan_of(QUERIES[name](spark.newSession(), sample_folder))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_survival_reconciliation_scans_each_export_once(
    session, sample_folder, plan_of
):
    plan = plan_of(QUERIES["recon_survival"](session, sample_folder))
    assert (
        plan.count("customers_raw.parquet")
        == plan.count("customer_monthly_raw.parquet")
        == 1
    )


def test_tenure_shuffles_each_table_once(session, sample_folder, plan_of):
    assert plan_of(Exports(session, sample_folder).tenures()).count("Exchange") == 2


@pytest.mark.parametrize("name", ["clean_activity", "kpi_headline", "kpi_summary"])
def test_fact_table_is_not_checkpointed(session, sample_folder, monkeypatch, name):
    df_class, row_counts = type(session.range(0)), [0]
    checkpoint = df_class.checkpoint

    def count_and_checkpoint(df):
        row_counts.append(df.count())
        return checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", count_and_checkpoint)
    QUERIES[name](session, sample_folder)
    assert max(row_counts) < Exports(session, sample_folder).raw_activity.count() / 5


def test_keys_are_broadcast_only_within_size_limit(spark, plan_of):
    df, keys_df = spark.range(1000), spark.range(100)
    assert "Broadcast" in plan_of(df.join(broadcast_if_small(keys_df), "id"))
    assert "Broadcast" not in plan_of(
        df.join(broadcast_if_small(keys_df, limit=1000), "id")
    )


def test_login_filter_is_pushed_down(session, sample_folder, plan_of):
    plan = plan_of(QUERIES["approx_active_counts"](session, sample_folder))
    assert "EqualTo(event_type,login)" in plan


def test_revenue_retention_shuffles_only_the_two_compared_months(
    session, larger_folder
):
    row_count = read_input(session, larger_folder, "customer_monthly_raw").count()
    assert (
        0
        < count_shuffled_rows(QUERIES["net_revenue_retention"](session, larger_folder))
        < row_count / 4
    )


def test_hot_key_is_partially_aggregated_before_shuffle(session, larger_folder):
    hot_key = {"customer_id": F.lit("A"), "month_start": F.lit("2024-01-01")}
    skewed_df = read_input(session, larger_folder, "customer_monthly_raw").withColumns(
        hot_key
    )
    assert 0 < count_shuffled_rows(cleaning.clean_activity(skewed_df)) <= 8


def test_skewed_user_events_are_partially_aggregated_before_shuffle(
    session, larger_folder
):
    hot_key = {
        "customer_id": F.lit("A"),
        "user_id": F.lit(1),
        "event_type": F.lit("login"),
    }
    skewed_df = read_input(session, larger_folder, "account_events").withColumns(
        hot_key
    )
    assert (
        0
        < count_shuffled_rows(events.monthly_activity(skewed_df))
        < skewed_df.count() / 100
    )
