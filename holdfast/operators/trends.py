"""Monthly and yearly growth metrics.

The windows here are unpartitioned because they run over aggregates with one row per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import truncate_to_month
from holdfast.functions.measures import mean_where, null_to_zero, percent_change, total
from holdfast.operators.features import CHURNED
from holdfast.operators.frames import explode_records

RECENT_MONTHS = 6
# Revenue within this percentage of its peak is classified as stalled.
STALL_BAND_PCT = 2.0


def _signups_and_cancellations(customers: DataFrame) -> DataFrame:
    """Return one row per signup or cancellation event, excluding events with a null date."""
    churn_date = F.when(F.col("status") == CHURNED, F.col("churn_date"))
    events = explode_records(
        [
            {"day": "signup_date", "is_signup": F.lit(True)},
            {"day": churn_date, "is_signup": F.lit(False)},
        ]
    )
    return customers.select("*", events).filter(F.isnotnull("day"))


def revenue_by_month(activity: DataFrame) -> DataFrame:
    """Aggregate MRR and active customers for each month with activity."""
    return activity.groupBy("month_start").agg(
        total("mrr").alias("mrr"), F.count("*").alias("active_customers")
    )


def _previous(column: Column | str) -> Column:
    return F.lag(column).over(Window.orderBy("month_start"))


def with_growth(series: DataFrame) -> DataFrame:
    """Add the percentage change in MRR from the previous month present in the series."""
    return series.withColumn("mom_growth_pct", percent_change("mrr", _previous("mrr")))


def monthly_trend(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Return MRR, growth and active, new and churned customers for each month with activity."""
    return monthly_trend_from_revenue(customers, revenue_by_month(activity))


def monthly_trend_from_revenue(
    customers: DataFrame, monthly_revenue: DataFrame
) -> DataFrame:
    """Build `monthly_trend` from a precomputed `revenue_by_month` result."""
    event_counts = (
        _signups_and_cancellations(customers)
        .groupBy(truncate_to_month("day").alias("month_start"))
        .agg(
            F.count_if("is_signup").alias("won"),
            F.count_if(~F.col("is_signup")).alias("lost"),
        )
    )
    series = monthly_revenue.join(event_counts, "month_start", "left")
    return with_growth(
        series.select(
            "month_start",
            "mrr",
            "active_customers",
            null_to_zero("won").alias("new_customers"),
            null_to_zero("lost").alias("churned_this_month"),
            null_to_zero(F.col("won") - F.col("lost")).alias("net_new_customers"),
        )
    )


def yearly_growth(customers: DataFrame) -> DataFrame:
    """Compare new business with churn for each year, by customer count and MRR."""
    is_signup = F.col("is_signup")
    return (
        _signups_and_cancellations(customers)
        .groupBy(F.year("day").alias("year"))
        .agg(
            F.count_if(is_signup).alias("new_customers"),
            total("mrr_at_signup", where=is_signup).alias("mrr_added"),
            F.count_if(~is_signup).alias("churned"),
            total("mrr_at_signup", where=~is_signup).alias("mrr_lost"),
        )
        .selectExpr(
            "*",
            "new_customers - churned AS net_new_customers",
            "mrr_added - mrr_lost AS net_mrr_change",
        )
    )


def _months_from_end() -> Column:
    return F.row_number().over(Window.orderBy(F.desc("month_start")))


def _at_peak(column: str, metric: Column) -> Column:
    """Aggregate to the value of `column` in the month where `metric` peaks (earliest on ties)."""
    return F.min_by(column, F.struct(-metric, "month_start"))


def growth_diagnosis(
    trend: DataFrame,
    months: int = RECENT_MONTHS,
    stall_band_pct: float = STALL_BAND_PCT,
) -> DataFrame:
    """Summarise peak MRR, the post-peak trend and early versus recent growth in one row.

    The first decline after the peak is not counted, since every peak is followed by one.
    """
    rounded_mrr = F.round("mrr", 2)
    active = F.col("active_customers")
    annotated = trend.withColumns(
        {
            "_from_start": F.row_number().over(Window.orderBy("month_start")),
            "_from_end": _months_from_end(),
            "_fell": rounded_mrr < _previous(rounded_mrr),
            "_previous_month": _previous("month_start"),
            "peak_month": _at_peak("month_start", rounded_mrr).over(
                Window.partitionBy()
            ),
        }
    )
    after_peak = F.col("_previous_month") > F.col("peak_month")
    peak_mrr = _at_peak("mrr", rounded_mrr)
    last_mrr = F.max_by("mrr", "month_start")
    change = percent_change(last_mrr, peak_mrr)
    trend_label = F.when(change <= -stall_band_pct, "declining").when(
        change >= stall_band_pct, "growing"
    )
    return annotated.groupBy("peak_month").agg(
        peak_mrr.alias("peak_mrr"),
        last_mrr.alias("last_mrr"),
        change.alias("end_vs_peak_pct"),
        trend_label.otherwise("stalled").alias("trend"),
        F.count_if(after_peak).cast("int").alias("changes_after_peak"),
        F.count_if(after_peak & F.col("_fell")).cast("int").alias("falls_after_peak"),
        mean_where("mom_growth_pct", F.col("_from_start") <= months + 1).alias(
            "early_growth_pct"
        ),
        mean_where("mom_growth_pct", F.col("_from_end") <= months).alias(
            "late_growth_pct"
        ),
        _at_peak("month_start", active).alias("active_peak_month"),
        F.max(active).alias("active_peak"),
        percent_change(F.max_by(active, "month_start"), F.max(active)).alias(
            "active_vs_peak_pct"
        ),
    )


def replacement_arithmetic(trend: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Summarise recent new and churned customers and the annualised gap to peak MRR in one row."""
    is_recent = F.col("_from_end") <= months
    added = total("new_customers", where=is_recent)
    lost = total("churned_this_month", where=is_recent)
    return (
        trend.withColumn("_from_end", _months_from_end())
        .agg(
            F.min(F.when(is_recent, F.col("month_start"))).alias("from_month"),
            F.max("month_start").alias("to_month"),
            added.alias("added"),
            lost.alias("lost"),
            (added - lost).alias("net"),
            ((F.max("mrr") - F.max_by("mrr", "month_start")) * 12).alias(
                "annual_gap_to_peak"
            ),
        )
        .filter(F.isnotnull("to_month"))
    )
