"""Reconcile the published tables against the SQL layer, measure by measure.

Each check compares a published table with values recomputed from the `SqlLayer` views.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import format_month
from holdfast.functions.measures import max_where, total
from holdfast.joins import join_large
from holdfast.operators import (
    cleaning,
    cohorts,
    integrity,
    kpis,
    reconcile,
    risk,
    trends,
)
from holdfast.operators.frames import (
    union_with_label,
    alias_columns,
    combine_summaries,
    create_local_frame,
)
from holdfast.operators.reconcile import COUNT_TOLERANCE
from holdfast.plans import publish, sql_layer
from holdfast.plans.concurrency import map_concurrently
from holdfast.plans.exports import Exports
from holdfast.plans.reporting import log, log_rows
from holdfast.plans.sql_layer import SqlLayer
from holdfast.sources.scratch import checkpoint
from holdfast.sources.warehouse import Warehouse

OVERALL = "overall"
FAILURES = "reconciliation_failures"
PREVIEW_ROWS = 20

# Maximum absolute difference between published and recomputed values, in each measure's unit.
MONEY_TOLERANCE = 1.0
KPI_TOLERANCES = {
    "total_customers": COUNT_TOLERANCE,
    "churned_customers": COUNT_TOLERANCE,
    "active_customers": COUNT_TOLERANCE,
    "latest_mrr": MONEY_TOLERANCE,
    "arr_run_rate": MONEY_TOLERANCE,
    "arpu": MONEY_TOLERANCE,
}
BAND_TOLERANCES = {
    "customers": COUNT_TOLERANCE,
    "total_mrr": MONEY_TOLERANCE,
    "avg_adoption": 0.005,
    "avg_nps": 0.02,
}
NRR_TOLERANCE = 0.15
COHORT_CELL_TOLERANCE = 0.6
SCORE_TOLERANCE = 0.01

# These groups log metrics on their results, so they already return checkpointed DataFrames.
_CHECKPOINTED_GROUPS = ("recon_cohort_cells", "recon_risk_scores")


def check_headline_kpis(kpi_table: DataFrame, layer: SqlLayer) -> DataFrame:
    """Compare displayed and recomputed KPIs, and check that monthly churn sums to the total."""
    kpi_exprs = {
        name: max_where("number", F.col("kpi") == name) for name in KPI_TOLERANCES
    }
    kpi_exprs["monthly_churn_total"] = kpi_exprs["churned_customers"]
    recomputed = combine_summaries(
        layer.report("headline_kpis").select(*KPI_TOLERANCES),
        layer.report("monthly_trend").agg(
            total("churned_this_month").alias("monthly_churn_total")
        ),
    )
    tolerances = {**KPI_TOLERANCES, "monthly_churn_total": COUNT_TOLERANCE}
    published = kpis.parse_display_values(kpi_table).agg(*alias_columns(kpi_exprs))
    nrr = layer.view(sql_layer.NRR_VIEW).agg(
        F.lit("nrr_pct").alias("measure"),
        F.round(F.max("nrr_pct"), 1).alias("published"),
        F.max("nrr_pct").alias("recomputed"),
    )
    kpi_checks = reconcile.compare(published, recomputed, [], tolerances)
    return kpi_checks.unionByName(reconcile.with_outcome(nrr, NRR_TOLERANCE))


def check_survival(survival_table: DataFrame, layer: SqlLayer) -> DataFrame:
    """Compare survival counts based on active months with those based on maximum tenure month."""
    published = survival_table.withColumnsRenamed(
        {"at_risk_subscribed": "at_risk", "cancelled_this_month": "cancellations"}
    )
    recomputed = layer.report("survival_curve")
    tolerances = dict.fromkeys(["at_risk", "cancellations"], COUNT_TOLERANCE)
    return reconcile.compare(published, recomputed, ["tenure_month"], tolerances)


def check_plan_churn(churn_by_plan: DataFrame, layer: SqlLayer) -> DataFrame:
    """Compare churn by plan, matching plan tiers case-insensitively."""
    recomputed = layer.report("churn_by_plan")
    tolerances = dict.fromkeys(["customers", "churned", "churn_pct"], COUNT_TOLERANCE)
    return reconcile.compare(
        churn_by_plan, recomputed, ["plan_tier"], tolerances, ignore_case=True
    )


def check_mrr_series(monthly_mrr: DataFrame, raw_activity: DataFrame) -> DataFrame:
    """Compare published MRR with MRR that includes conflicting rows for a customer-month."""
    all_versions = trends.revenue_by_month(cleaning.distinct_activity(raw_activity))
    published, recomputed = (
        df.withColumn("period", format_month("month_start"))
        for df in (monthly_mrr, all_versions)
    )
    return reconcile.compare_series(
        published, recomputed, "period", "mrr", MONEY_TOLERANCE
    )


def check_cohort_cells(matrix: DataFrame, layer: SqlLayer) -> DataFrame:
    """Compare each non-null cohort matrix cell with retention computed by calendar month."""
    keys = ["cohort", "tenure_month"]
    recomputed = layer.report("cohort_retention")
    cells = (
        cohorts.unpivot_cohort_matrix(matrix)
        .withColumnRenamed("retention_pct", "published")
        .join(
            recomputed.select(*keys, F.col("retention_pct").alias("recomputed")),
            keys,
            "left",
        )
    )
    checks = checkpoint(
        reconcile.with_outcome(cells, COHORT_CELL_TOLERANCE).drop("outcome")
    )
    mismatches = checks.filter("NOT ok")
    log.info("cohort cells that disagree: %d", mismatches.count())
    log_rows("cohort cell", mismatches.orderBy(*keys), limit=5)
    return checks


def check_cohort_eligibility(grid: DataFrame) -> DataFrame:
    """Check observed cohort counts at each milestone month against the calendar-based counts."""
    cohort_counts = cohorts.count_eligible_cohorts(grid)
    return cohort_counts.withColumn("ok", F.col("by_calendar") == F.col("observed"))


def check_risk_bands(risk_summary: DataFrame, layer: SqlLayer) -> DataFrame:
    """Compare account counts, MRR and mean signals per risk band to catch an inverted weight."""
    recomputed = layer.report("revenue_at_risk")
    return reconcile.compare(risk_summary, recomputed, ["risk_band"], BAND_TOLERANCES)


def check_risk_scores(risk_scores: DataFrame, layer: SqlLayer) -> DataFrame:
    """Compare each account's risk score and band across the two layers."""
    view = layer.view(sql_layer.RISK_VIEW)
    published = risk_scores.selectExpr(
        "customer_id", "risk_score AS published", "risk_band"
    )
    recomputed = view.selectExpr(
        "customer_id", "risk_score AS recomputed", "risk_band AS sql_band"
    )
    checks = checkpoint(
        reconcile.with_outcome(
            published.join(recomputed, "customer_id", "full"), SCORE_TOLERANCE
        )
        .withColumn("same_band", F.col("risk_band") == F.col("sql_band"))
        .drop("risk_band", "sql_band")
    )
    coverage = checks.agg(
        F.count("published").alias("published_accounts"),
        F.count("same_band").alias("covered"),
        F.max(F.abs(F.col("published") - F.col("recomputed"))).alias("largest_gap"),
    )
    log_rows("risk scores", coverage)
    return checks


def check_band_order(risk_summary: DataFrame, layer: SqlLayer) -> DataFrame:
    """Check in both layers that high risk means lower adoption, lower NPS and higher total MRR."""
    summaries = {
        "published": risk_summary,
        "sql": layer.report("revenue_at_risk"),
    }
    increasing = {"avg_adoption": False, "avg_nps": False, "total_mrr": True}
    checks = {
        name: reconcile.check_monotonicity(
            df, "risk_band", risk.LOW_RISK, risk.HIGH_RISK, increasing
        )
        for name, df in summaries.items()
    }
    return union_with_label(checks, "layer")


def check_clean_tables(
    features: DataFrame, activity: DataFrame, layer: SqlLayer
) -> DataFrame:
    """Run post-cleaning checks on the published tables; only the view retains reported tenure."""
    view = layer.view(sql_layer.CUSTOMER_VIEW)
    reported_tenure = view.select("customer_id", "tenure_months")
    customers = join_large(
        features.drop("tenure_months"), reported_tenure, "customer_id", "left"
    )
    # The checks scan customers three times, so materialise the join to avoid recomputing it.
    materialise = layer.exports.buckets.store if layer.exports.buckets else checkpoint
    return integrity.post_clean_checks(
        materialise(customers.select(*integrity.CHECKED_COLUMNS)), activity
    )


def _check_groups(
    layer: SqlLayer, warehouse: Warehouse
) -> dict[str, Callable[[], DataFrame]]:
    read = warehouse.read
    view = layer.view
    exports = layer.exports
    features = read(publish.FEATURES)
    activity = read(publish.ACTIVITY)
    return {
        "post_clean_checks": lambda: check_clean_tables(features, activity, layer),
        "recon_mrr_series": lambda: check_mrr_series(
            read("monthly_trend"), exports.raw_activity
        ),
        "recon_headline_kpis": lambda: check_headline_kpis(read("kpi_summary"), layer),
        "recon_cohort_cells": lambda: check_cohort_cells(
            read("cohort_retention_matrix"), layer
        ),
        "recon_cohort_eligibility": lambda: check_cohort_eligibility(
            cohorts.cohort_grid(
                view(sql_layer.CUSTOMER_VIEW), view(sql_layer.MONTHLY_VIEW)
            )
        ),
        "recon_survival": lambda: check_survival(read("survival_table"), layer),
        "recon_plan_churn": lambda: check_plan_churn(read("churn_by_plan"), layer),
        "recon_risk_scores": lambda: check_risk_scores(
            read(publish.RISK_SCORES), layer
        ),
        "recon_risk_bands": lambda: check_risk_bands(read("risk_summary"), layer),
        "risk_band_order_check": lambda: check_band_order(read("risk_summary"), layer),
    }


def _summarise_check_groups(
    results: Mapping[str, DataFrame],
) -> list[tuple[str, int, int, bool]]:
    """Return (name, check count, failure count, passed) per group, using a single aggregation."""
    outcomes = union_with_label(
        {name: checks.select("ok") for name, checks in results.items()}, "group"
    )
    counts = dict.fromkeys(results, (0, 0))
    for name, checked, failed in reconcile.tally(outcomes, "group").collect():
        counts[name] = checked, failed
    return [
        (name, checked, failed, failed == 0)
        for name, (checked, failed) in counts.items()
    ]


def reconcile_layers(
    exports: Exports, warehouse: Warehouse, report_warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all checks on the published tables and return one row per group plus an `overall` row.

    Failed checks and their values are written to `reconciliation_failures` in `report_warehouse`
    (default: `warehouse`). Each failing group logs its failure count, that path and a preview.
    """
    spark = exports.spark
    layer = sql_layer.PublishedSqlLayer(
        exports.bucketed(), shared_reports=["revenue_at_risk"]
    )
    groups = _check_groups(layer, warehouse)

    def run_group(name: str) -> DataFrame:
        checks = groups[name]()
        return checks if name in _CHECKPOINTED_GROUPS else checkpoint(checks)

    results = map_concurrently(spark, groups, run_group)
    summaries = _summarise_check_groups(results)
    failures = [checks.filter("NOT ok").drop("ok") for checks in results.values()]
    row_json = F.to_json(F.struct("*")).alias("check")
    json_failures = {
        name: failed_df.select(row_json) for name, failed_df in zip(groups, failures)
    }
    report_warehouse = report_warehouse or warehouse
    report_warehouse.write(FAILURES, union_with_label(json_failures, "check_group"))
    for (name, checked, failed, _), failed_df in zip(summaries, failures):
        if failed:
            path = report_warehouse.path(FAILURES)
            log.warning(
                "%s: %d of %d checks failed; all are listed in %s",
                name,
                failed,
                checked,
                path,
            )
            log_rows(f"{name} preview", failed_df, PREVIEW_ROWS, logging.WARNING)
    _, checked, failed, passed = zip(*summaries)
    return create_local_frame(
        spark,
        [*summaries, (OVERALL, sum(checked), sum(failed), all(passed))],
        "check_group string, checks bigint, failed bigint, passed boolean",
    )
