"""Headline KPIs and growth trends."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import acquisition, kpis, trends
from holdfast.plans.exports import Exports
from holdfast.sources.scratch import checkpoint
from holdfast.sources.warehouse import Warehouse

_DEAL_COLUMNS = ("signup_date", "plan_tier", "mrr_at_signup", "seats", "seats_current")


def kpi_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of headline KPIs: customers, churn, latest MRR, run rate and averages."""
    exports = Exports(spark, folder)
    totals = checkpoint(kpis.activity_totals(exports.activity("mrr")))
    customers = exports.customers(*kpis.CUSTOMER_INPUTS)
    return kpis.compute_headline_kpis(*kpis.build_kpi_inputs(customers, totals))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sixteen headline KPIs with their numeric value, display string and unit."""
    return Exports(spark, folder).kpi_summary()


def kpi_numeric_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the KPI table and parse its display strings back into numbers."""
    kpi_table = Warehouse.temporary(spark).write(
        "kpi_summary", kpi_summary(spark, folder)
    )
    return kpis.parse_display_values(kpi_table)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, growth, and active, new and churned customer counts by month."""
    return Exports(spark, folder).monthly_trend()


def growth_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Report peak revenue, subsequent declines, and whether revenue is declining or stalled."""
    return trends.growth_diagnosis(monthly_trend(spark, folder))


def replacement_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether new customers offset churned customers over the last six months."""
    return trends.replacement_arithmetic(monthly_trend(spark, folder))


def yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare new business with churn for each year, by customer count and revenue."""
    columns = ("signup_date", "status", "churn_date", "mrr_at_signup")
    return trends.yearly_growth(Exports(spark, folder).customers(*columns))


def deal_quality_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return new customer counts and deal sizes by signup month."""
    return acquisition.deal_quality_by_cohort(
        Exports(spark, folder).customers(*_DEAL_COLUMNS)
    )


def early_vs_late_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Compare deal size, seats and plan mix between the earliest and latest signups."""
    return acquisition.compare_signup_periods(
        Exports(spark, folder).customers(*_DEAL_COLUMNS)
    )
