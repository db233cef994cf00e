"""Customer retention queries: cohort and survival analysis."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import cohorts, survival
from holdfast.plans.exports import Exports


def cohort_retention_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention by signup cohort and tenure month, flagging cells not yet observable."""
    return Exports(spark, folder).cohort_grid()


def cohort_retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot cohort retention to one row per signup month and one column per tenure month."""
    return cohorts.cohort_matrix(cohort_retention_grid(spark, folder))


def cohort_average_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean retention at each milestone month across the cohorts that have reached it."""
    return cohorts.average_retention(cohort_retention_grid(spark, folder))


def survival_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers at risk, cancellations and the cancellation rate by tenure month."""
    return Exports(spark, folder).survival_table()


def survival_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise milestone retention, the peak churn month, early churn and churn at renewal."""
    return survival.summarise_milestones(survival_table(spark, folder))


def survival_window_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of signups lost in each three-month tenure window."""
    return survival.survival_drops_by_window(survival_table(spark, folder))


def churn_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Return churned customers' median tenure and the share lost within three and six months."""
    return survival.churn_timing(Exports(spark, folder).tenures())


def km_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Kaplan-Meier survival curves, overall and by plan, billing cycle and channel."""
    accounts = Exports(spark, folder).tenures(*survival.CURVE_DIMENSIONS)
    return survival.kaplan_meier_curves(accounts)
