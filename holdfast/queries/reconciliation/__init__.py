"""Reconcile published results against the SQL layer, as individual checks or a full suite."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import cohorts, kpis, risk, segments, trends
from holdfast.plans import reconciliation
from holdfast.plans.exports import Exports
from holdfast.plans.publish import AnalysisRun
from holdfast.plans.sql_layer import SqlLayer
from holdfast.sources.schemas import ACTIVITY_EXPORT
from holdfast.sources.scratch import new_persistent_path
from holdfast.sources.warehouse import Warehouse


def _scores_and_layer(spark: SparkSession, folder: str) -> tuple[DataFrame, SqlLayer]:
    exports = Exports(spark, folder).cleaned_once()
    return exports.scored(), SqlLayer(exports)


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the analysis, run all checks, and return pass/fail results per group and overall.

    The table of failed checks persists after the application exits; its path is logged.
    """
    exports = Exports(spark, folder).bucketed().cleaned_once()
    warehouse = Warehouse.temporary(spark)
    AnalysisRun(exports, warehouse).run()
    report_warehouse = Warehouse(spark, new_persistent_path(spark, "reconciliation"))
    return reconciliation.reconcile_layers(exports, warehouse, report_warehouse)


def recon_headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the displayed headline KPIs with values recomputed from the views."""
    exports = Exports(spark, folder).cleaned_once(
        [*kpis.CUSTOMER_INPUTS, "tenure_months"], ["mrr"]
    )
    published = Warehouse.temporary(spark).write("kpi_summary", exports.kpi_summary())
    return reconciliation.check_headline_kpis(published, SqlLayer(exports))


def recon_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compare survival counts by tenure month across the two layers."""
    exports = Exports(spark, folder).cleaned_once(["status"], ["tenure_month"])
    return reconciliation.check_survival(exports.survival_table(), SqlLayer(exports))


def recon_plan_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Compare churn by plan across the two layers, including tiers missing from either."""
    exports = Exports(spark, folder)
    plan_churn = segments.churn_by_plan(
        exports.customers("plan_tier", "status", "mrr_at_signup")
    )
    return reconciliation.check_plan_churn(plan_churn, SqlLayer(exports))


def recon_mrr_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compare MRR after deduplicating by key with MRR after dropping only exact duplicates."""
    exports = Exports(spark, folder)
    monthly_mrr = trends.revenue_by_month(exports.activity("mrr"))
    return reconciliation.check_mrr_series(
        monthly_mrr, exports.spread_rows(ACTIVITY_EXPORT)
    )


def recon_cohort_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each published cohort matrix cell with retention computed by calendar month."""
    exports = Exports(spark, folder).cleaned_once(["signup_date"], ["tenure_month"])
    matrix = cohorts.cohort_matrix(exports.cohort_grid())
    published = Warehouse.temporary(spark).write("cohort_retention_matrix", matrix)
    return reconciliation.check_cohort_cells(published, SqlLayer(exports))


def recon_cohort_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Check observed cohort counts at each milestone month against the calendar-based counts."""
    return reconciliation.check_cohort_eligibility(Exports(spark, folder).cohort_grid())


def recon_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compare account counts, MRR, adoption and NPS per risk band across the two layers."""
    scores, layer = _scores_and_layer(spark, folder)
    return reconciliation.check_risk_bands(risk.band_summary(scores), layer)


def recon_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each account's risk score across the two layers."""
    scores, layer = _scores_and_layer(spark, folder)
    return reconciliation.check_risk_scores(scores, layer)


def risk_band_order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check in both layers that high risk means lower adoption, lower NPS and higher total MRR."""
    scores, layer = _scores_and_layer(spark, folder)
    return reconciliation.check_band_order(risk.band_summary(scores), layer)
