"""Integrity checks between the cleaned customer and activity tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import calendar_months_between
from holdfast.functions.measures import is_true, null_to_zero, total
from holdfast.joins import join_large
from holdfast.operators.features import ACTIVE, CHURNED
from holdfast.operators.frames import explode_records, combine_summaries
from holdfast.sources.scratch import checkpoint

# The columns of the customer master that `post_clean_checks` reads.
CHECKED_COLUMNS = (
    "customer_id",
    "mrr_at_signup",
    "status",
    "churn_date",
    "tenure_months",
)


def activity_date_ranges(activity: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each customer's monthly row count, first and last month, and any `extra_aggs`."""
    return activity.groupBy("customer_id").agg(
        F.count("*").alias("activity_months"),
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        *extra_aggs,
    )


def _period(df: DataFrame, start_col: str, end_col: str) -> Column:
    """Return the `first` and `last` month of the reporting period as a scalar subquery."""
    return df.agg(
        F.struct(F.min(start_col).alias("first"), F.max(end_col).alias("last"))
    ).scalar()


def rule_violations(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Return one row per customer and violated business rule."""
    status = F.col("status")
    churn_date = F.col("churn_date")
    rules = {
        "active_with_churn_date": (status == ACTIVE) & F.isnotnull(churn_date),
        "churned_without_date": (status == CHURNED) & F.isnull(churn_date),
        "tenure_below_one": F.col("tenure_months") < 1,
        "churn_before_period": churn_date < F.col("_period.first"),
        "churn_after_period": churn_date > F.col("_period.last"),
    }
    rule_results = explode_records(
        {"rule": F.lit(rule), "broken": condition} for rule, condition in rules.items()
    )
    return (
        customers.withColumn("_period", _period(activity, "month_start", "month_start"))
        .select("customer_id", rule_results, "status", "churn_date", "tenure_months")
        .filter("broken")
        .drop("broken")
    )


def match_accounts(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each customer ID's activity summary and source: `customers`, `activity` or `both`."""
    master_ids = customers.select("customer_id", F.lit(True).alias("_known"))
    activity_ranges = activity_date_ranges(activity, F.sum("mrr").alias("mrr_total"))
    found_in = (
        F.when(F.isnull("_known"), "activity")
        .when(F.isnull("activity_months"), "customers")
        .otherwise("both")
    )
    return master_ids.join(activity_ranges, "customer_id", "full").select(
        "customer_id",
        found_in.alias("found_in"),
        null_to_zero("activity_months").alias("activity_months"),
        "first_month",
        "last_month",
        null_to_zero("mrr_total").alias("mrr_total"),
    )


def _check_churn_dates(customers: DataFrame, activity_ranges: DataFrame) -> DataFrame:
    month_offset = calendar_months_between("churn_date", "last_month") - 1
    in_period = F.col("churn_date").between(
        F.col("_period.first"), F.col("_period.last")
    )
    return (
        join_large(
            customers.filter(F.col("status") == CHURNED),
            activity_ranges,
            "customer_id",
            "left",
        )
        .withColumn("_period", _period(activity_ranges, "first_month", "last_month"))
        .select(
            "customer_id",
            "churn_date",
            F.col("last_month").alias("last_active_month"),
            month_offset.alias("months_off"),
            is_true(month_offset == 0).alias("agrees"),
            is_true(in_period).alias("in_period"),
        )
    )


def churn_date_crosscheck(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Check whether each churned customer cancelled in the month after its last active month.

    A date parsed with day and month swapped can still be valid, so only this check detects it.
    """
    return _check_churn_dates(customers, checkpoint(activity_date_ranges(activity)))


def _tenure_differs() -> Column:
    return ~F.equal_null("tenure_months", null_to_zero("activity_months"))


def tenure_mismatches(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Return customers whose reported tenure differs from their number of active months."""
    activity_ranges = activity_date_ranges(
        activity, (F.max("tenure_month").cast("bigint") + 1).alias("reached")
    )
    gap_months = (
        calendar_months_between("last_month", "first_month")
        + 1
        - F.col("activity_months")
    )
    return (
        join_large(customers, activity_ranges, "customer_id", "left")
        .filter(_tenure_differs())
        .select(
            "customer_id",
            F.col("tenure_months").alias("reported"),
            null_to_zero("activity_months").cast("int").alias("rebuilt"),
            F.col("reached").alias("tenure_reached"),
            null_to_zero(gap_months).cast("int").alias("gap_months"),
        )
    )


def post_clean_checks(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Run seven integrity checks on the stored clean tables, without assuming unique keys."""
    activity_key_counts = activity.groupBy("customer_id", "month_start").agg(
        F.count("*").alias("rows")
    )
    activity_ranges = checkpoint(
        activity_key_counts.groupBy("customer_id").agg(
            F.sum("rows").alias("activity_months"),
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count_if(F.col("rows") > 1).alias("repeated"),
        )
    )
    customer_key_counts = customers.groupBy("customer_id").agg(
        F.count("*").alias("master_rows")
    )
    key_stats = customer_key_counts.join(activity_ranges, "customer_id", "full").agg(
        total("master_rows").alias("customer_rows"),
        total("activity_months").alias("activity_rows"),
        F.count("activity_months").alias("activity_ids"),
        F.count_if(F.col("master_rows") > 1).alias("duplicate_customer_ids"),
        total("repeated").alias("duplicate_activity_keys"),
        F.count_if(F.isnull("master_rows")).alias("orphan_activity_ids"),
    )
    value_stats = join_large(customers, activity_ranges, "customer_id", "left").agg(
        F.count_if(F.col("mrr_at_signup") < 0).alias("negative_mrr_left"),
        F.count_if(_tenure_differs()).alias("tenure_differs"),
    )
    churn_date_stats = _check_churn_dates(customers, activity_ranges).agg(
        F.count("*").alias("churned"),
        F.count_if(~F.col("agrees")).alias("churn_month_mismatches"),
        F.count_if(~F.col("in_period")).alias("churn_dates_out_of_range"),
    )
    total_col_by_check = {
        "duplicate_customer_ids": "customer_rows",
        "negative_mrr_left": "customer_rows",
        "tenure_differs": "customer_rows",
        "duplicate_activity_keys": "activity_rows",
        "orphan_activity_ids": "activity_ids",
        "churn_month_mismatches": "churned",
        "churn_dates_out_of_range": "churned",
    }
    checks = explode_records(
        {"check_name": F.lit(check), "checked": total_col, "violations": check}
        for check, total_col in total_col_by_check.items()
    )
    results = combine_summaries(key_stats, value_stats, churn_date_stats).select(checks)
    return results.withColumn("ok", F.col("violations") == 0)
