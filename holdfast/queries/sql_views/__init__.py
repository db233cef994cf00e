"""SQL layer views and reports exposed as individual queries."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans import sql_layer
from holdfast.plans.exports import Exports
from holdfast.sources.warehouse import Warehouse


def _report(spark: SparkSession, folder: str, report_name: str) -> DataFrame:
    return sql_layer.SqlLayer(Exports(spark, folder)).report(report_name)


def sql_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four views, run every SQL report, and list each view's size and revenue."""
    return sql_layer.run(Exports(spark, folder), Warehouse.temporary(spark))


def sql_customer_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers cleaned according to the SQL layer's conventions."""
    return sql_layer.SqlLayer(Exports(spark, folder)).view(sql_layer.CUSTOMER_VIEW)


def sql_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the survival curve, defining tenure as the maximum tenure month reached."""
    return _report(spark, folder, "survival_curve")


def sql_cohort_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention by cohort and reported tenure month, flagging observable cells."""
    return _report(spark, folder, "cohort_grid")


def sql_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk scores and tercile bands, using a final window based on reported tenure."""
    return sql_layer.SqlLayer(Exports(spark, folder)).view(sql_layer.RISK_VIEW)


def sql_revenue_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise accounts, revenue and mean signal values by risk tercile."""
    return _report(spark, folder, "revenue_at_risk")


def sql_headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline KPIs as a single row, using reported tenure."""
    return _report(spark, folder, "headline_kpis")


def sql_warning_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise behaviour and seats around the last reported tenure month, by churn flag."""
    return _report(spark, folder, "warning_signals")


def sql_churn_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer churn and revenue churn by plan, including discontinued plans."""
    return _report(spark, folder, "churn_by_plan")


def sql_channel_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return churn and value by channel, deriving lifetime value from reported tenure."""
    return _report(spark, folder, "channel_value")


def sql_deal_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise deals won per month, imputing missing seat counts from revenue."""
    return _report(spark, folder, "deal_quality")


def sql_deal_quality_by_half_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare deal quality by half year, using the first half year as the baseline."""
    return _report(spark, folder, "deal_quality_by_half_year")
