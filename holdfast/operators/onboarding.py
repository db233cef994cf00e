"""Account onboarding and activation metrics from the product event log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.measures import is_true, total
from holdfast.joins import join_skewed
from holdfast.operators.events import LOGIN, TICKET, is_type
from holdfast.operators.features import CHURNED, seat_estimate
from holdfast.sources.scratch import checkpoint

ONBOARDING_DAYS = 90
# An account is activated once more than this percentage of its seats have been used.
ACTIVATION_PCT = 30
CUSTOMER_INPUTS = ("signup_date", "seats", "seats_current", "status", "churn_date")


def compute_activation_metrics(
    customers: DataFrame, events: DataFrame, days: int = ONBOARDING_DAYS
) -> DataFrame:
    """Compute logins, users, tickets and activation day per customer with a signup date and events.

    Only the first `days` from signup count. To limit skew, events are pre-aggregated by user and
    ticket, so even a very busy account adds only one row per day to its window partition.
    """
    valid_events = events.dropna(subset=["customer_id", "event_ts"]).withColumn(
        "date", F.to_date("event_ts")
    )
    actor = F.when(is_type(LOGIN), F.col("user_id")).when(
        is_type(TICKET), F.col("event_id")
    )
    # Checkpoint so that skewed join partitions can be measured and split.
    actor_dates = checkpoint(
        valid_events.groupBy("customer_id", "event_type", actor.alias("actor")).agg(
            F.collect_set("date").alias("dates")
        )
    )
    churned_early = (F.col("status") == CHURNED) & (
        F.datediff("churn_date", "signup_date") < days
    )
    accounts = checkpoint(
        customers.filter(F.isnotnull("signup_date")).select(
            "customer_id",
            "signup_date",
            seat_estimate().cast("long").alias("seats"),
            is_true(churned_early).alias("left_early"),
        )
    )

    days_since_signup = F.transform(
        "dates", lambda date: F.datediff(date, "signup_date")
    )
    days_in_window = F.sort_array(
        F.filter(days_since_signup, lambda day: day.between(0, days - 1))
    )
    is_login, is_ticket = (
        is_type(event_type) & F.isnotnull("day") for event_type in (LOGIN, TICKET)
    )
    is_new_user = is_login & F.isnotnull("actor") & (F.col("earlier_days") == 0)
    daily_metrics = (
        join_skewed(actor_dates, accounts, "customer_id")
        .select("*", F.posexplode_outer(days_in_window).alias("earlier_days", "day"))
        .groupBy(*accounts.columns, "day")
        .agg(
            F.bool_or(is_login).alias("has_login"),
            F.count_if(is_new_user).alias("users"),
            F.count_if(is_ticket).alias("tickets"),
        )
    )

    def find_first_day(condition):
        return F.min(F.when(condition, F.col("day")))

    cumulative_users = F.sum("users").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    is_activated = (F.col("seats") >= 1) & (
        100 * cumulative_users > ACTIVATION_PCT * F.col("seats")
    )
    last_event_date = actor_dates.agg(F.max(F.array_max("dates"))).scalar()
    metrics = (
        daily_metrics.withColumn("is_activated", is_activated)
        .groupBy("customer_id", "signup_date", "left_early")
        .agg(
            find_first_day(F.col("has_login")).alias("first_login_day"),
            find_first_day(F.col("tickets") > 0).alias("first_ticket_day"),
            F.count_if("has_login").cast("int").alias("login_days"),
            total("users").alias("users"),
            total("tickets").alias("tickets"),
            find_first_day(F.col("is_activated")).alias("activation_day"),
        )
        .withColumn(
            "is_complete", F.datediff(last_event_date, "signup_date") >= days - 1
        )
    )
    return metrics.select(*metrics.drop("left_early").columns, "left_early")
