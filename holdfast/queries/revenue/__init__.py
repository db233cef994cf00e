"""Recurring revenue queries: net revenue retention (NRR) and MRR movements."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import revenue
from holdfast.plans.exports import Exports


def net_revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return twelve-month NRR, broken down into expansion, contraction and churn."""
    return revenue.net_revenue_retention(Exports(spark, folder).activity("mrr"))


def nrr_by_month_and_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return twelve-month NRR by month and plan."""
    exports = Exports(spark, folder)
    return revenue.nrr_by_month(
        exports.customers("plan_tier"), exports.activity("mrr"), "plan_tier"
    )


def mrr_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down monthly MRR change into new, reactivation, expansion, contraction and churn."""
    return revenue.mrr_bridge(Exports(spark, folder).activity("mrr"))
