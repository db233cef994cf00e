"""Retention facts derived from the product and billing event log.

The log may be heavily skewed towards one account. Events are therefore first reduced on keys that
include the user or event ID, and an account's rows are only colocated once their count is bounded
by the number of months. Rows with the same `event_id` are exact duplicates, so `distinct` counts
each event once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import (
    format_month,
    truncate_to_month,
    calendar_months_between,
)
from holdfast.functions.measures import flag, total
from holdfast.operators import reconcile
from holdfast.operators.features import SILENT_MONTHS
from holdfast.operators.frames import explode_records, alias_columns
from holdfast.sources.scratch import checkpoint

LOGIN = "login"
CHARGE = "charge"
TICKET = "ticket"
SURVEY = "survey"
MONEY = "decimal(18,2)"
# Log2 of the number of HLL sketch buckets, which gives a standard error of 0.8%.
SKETCH_BITS = 14
# Each month's per-task sketches are first merged into this many intermediate groups.
MERGE_BUCKETS = 256
SHARED_MEASURES = ("mrr", "seats", "active_users", "support_tickets", "nps_score")


def is_type(event_type: str) -> Column:
    """Return a predicate that matches `event_type` exactly."""
    return F.col("event_type") == event_type


def _valid_events_with_month(events: DataFrame) -> DataFrame:
    """Drop events with a null customer ID or timestamp, and add the event month."""
    valid_df = events.filter("customer_id IS NOT NULL AND event_ts IS NOT NULL")
    return valid_df.withColumn("month_start", truncate_to_month("event_ts"))


def monthly_activity(events: DataFrame) -> DataFrame:
    """Build the customer-month fact table, assigning late-arriving events by event time."""
    is_response = is_type(SURVEY) & F.isnotnull("score")
    # Keep `event_id` only for summed or ordered events, so a user's logins deduplicate early.
    facts = _valid_events_with_month(events).select(
        "customer_id",
        "month_start",
        "event_type",
        F.when(
            is_type(CHARGE) | is_type(TICKET) | is_response, F.col("event_id")
        ).alias("event_id"),
        F.when(is_type(LOGIN), F.col("user_id")).alias("user_id"),
        *alias_columns(
            {name: F.when(is_type(CHARGE), F.col(name)) for name in ("amount", "seats")}
        ),
        *alias_columns(
            {name: F.when(is_response, F.col(name)) for name in ("event_ts", "score")}
        ),
    )
    survey_response = F.when(
        F.isnotnull("score"), F.struct("event_ts", "event_id", "score")
    )
    monthly_df = (
        facts.distinct()
        .groupBy("customer_id", "month_start")
        .agg(
            total("amount").cast(MONEY).alias("mrr"),
            F.max("seats").alias("seats"),
            F.count("user_id").alias("active_users"),
            F.count_if(is_type(TICKET)).alias("support_tickets"),
            F.max(survey_response)["score"].alias("nps_score"),
        )
    )
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    return monthly_df.withColumn("first_month", first_month).select(
        "customer_id",
        "month_start",
        calendar_months_between("month_start", "first_month").alias("tenure_month"),
        "mrr",
        "seats",
        "active_users",
        F.try_divide("active_users", "seats").alias("adoption_rate"),
        "support_tickets",
        "nps_score",
    )


def account_lifecycles(
    events: DataFrame, inactive_months: int = SILENT_MONTHS
) -> DataFrame:
    """Summarise logins per account, flagging churn if the last `inactive_months` have none."""
    logins = _valid_events_with_month(events).filter(is_type(LOGIN))
    accounts = checkpoint(
        logins.select("event_id", "customer_id", "month_start", "user_id")
        .distinct()
        .groupBy("customer_id")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count_distinct("month_start").cast("int").alias("active_months"),
            F.count("*").alias("logins"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    end_month = accounts.agg(F.max("last_month")).scalar()
    has_churned = calendar_months_between(end_month, "last_month") >= inactive_months
    return accounts.select(
        "customer_id",
        "first_month",
        "last_month",
        "active_months",
        (calendar_months_between("last_month", "first_month") + 1).alias("span_months"),
        "logins",
        "users",
        flag(has_churned).alias("churn_flag"),
        F.when(has_churned, F.add_months("last_month", 1)).alias("churn_date"),
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(column, SKETCH_BITS)


def estimated_active_counts(events: DataFrame) -> DataFrame:
    """Estimate the distinct accounts and users with logins by month, quarter, year and overall.

    HLL sketches are built once by month and then merged for the longer periods.
    """
    sketches = (
        events.filter(is_type(LOGIN) & F.isnotnull("event_ts"))
        .withColumn("merge_group", F.spark_partition_id() % MERGE_BUCKETS)
        .groupBy(truncate_to_month("event_ts").alias("month"), "merge_group")
        .agg(
            distinct_sketch("customer_id").alias("active_accounts"),
            distinct_sketch("user_id").alias("active_users"),
        )
    )
    periods = {
        "month": format_month("month"),
        "quarter": F.date_format("month", "yyyy-'Q'Q"),
        "year": F.date_format("month", "yyyy"),
        "all": F.lit("all"),
    }
    grains = explode_records(
        {"grain": F.lit(grain), "period": period} for grain, period in periods.items()
    )
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name))
        for name in sketches.columns[2:]
    }
    return (
        sketches.select(grains, *estimates)
        .groupBy("grain", "period")
        .agg(*alias_columns(estimates))
    )


def find_activity_mismatches(
    event_activity: DataFrame, export_activity: DataFrame
) -> DataFrame:
    """Return the mismatches between two customer-month tables covering the same accounts.

    A month present on only one side is reported once, as measure `row`.
    """
    join_keys = ["customer_id", "month_start"]
    measures = F.struct(
        *[F.col(name).cast("double").alias(name) for name in SHARED_MEASURES]
    )
    logged_df = event_activity.select(*join_keys, measures.alias("logged"))
    joined_df = logged_df.join(
        export_activity.select(*join_keys, measures.alias("exported")),
        join_keys,
        "full",
    )

    in_log = F.isnotnull("logged")
    in_export = F.isnotnull("exported")
    pairs = {"row": (in_log.cast("double"), in_export.cast("double"))}
    for name in SHARED_MEASURES:
        values = F.col(f"logged.{name}"), F.col(f"exported.{name}")
        pairs[name] = tuple(F.when(in_log & in_export, value) for value in values)
    comparisons = explode_records(
        {"measure": F.lit(name), "from_events": left, "from_export": right}
        for name, (left, right) in pairs.items()
    )
    match_status = reconcile.outcome(
        F.col("from_events"), F.col("from_export"), reconcile.COUNT_TOLERANCE
    )
    return joined_df.select(*join_keys, comparisons).filter(
        match_status != reconcile.MATCH
    )
