"""Headline KPIs as numeric values and formatted display text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.display import NOT_AVAILABLE, format_metric, parse_figure
from holdfast.functions.measures import max_where, null_to_zero, percent, total
from holdfast.operators import features, quality, trends
from holdfast.operators.frames import explode_records, combine_summaries

# The customer master columns required to compute the KPIs.
CUSTOMER_INPUTS = ("signup_date", "status", "churn_date", "mrr_at_signup", "nps_score")


@dataclass(frozen=True)
class Kpi:
    """Display format for a KPI. `month` names a date column to append in parentheses."""

    name: str
    unit: str
    decimals: int = 0
    signed: bool = False
    month: str | None = None

    def display(self) -> Column:
        """Format the column named after this KPI as display text."""
        text = format_metric(F.col(self.name), self.unit, self.decimals, self.signed)
        if self.month:
            text = F.concat(text, F.date_format(self.month, " (MMM yyyy)"))
        return F.coalesce(text, F.lit(NOT_AVAILABLE))


KPIS = (
    Kpi("total_customers", "Customers"),
    Kpi("churned_customers", "Customers"),
    Kpi("active_customers", "Customers"),
    Kpi("logo_churn_pct", "%", decimals=1),
    Kpi("latest_mrr", "USD"),
    Kpi("arr_run_rate", "USD"),
    Kpi("arpu", "USD"),
    Kpi("mrr_lost", "USD"),
    Kpi("peak_mrr", "USD", month="peak_month"),
    Kpi("end_vs_peak_pct", "%", decimals=1, signed=True),
    Kpi("survival_month_6", "%"),
    Kpi("survival_month_12", "%"),
    Kpi("avg_nps", "Score (0-10)", decimals=2),
    Kpi("avg_tenure_months", "Months", decimals=1),
    Kpi("quality_issues", "Categories"),
    Kpi("rows_removed", "Rows"),
)


def build_kpi_inputs(
    customers: DataFrame, totals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return customers with their tenure, and monthly revenue, from stored `activity_totals`."""
    tenures = totals.filter(F.isnotnull("customer_id")).selectExpr(
        "customer_id", "int(customer_months) AS tenure_months_calc"
    )
    monthly_revenue = totals.filter(F.isnotnull("month_start")).selectExpr(
        "month_start", "mrr", "customer_months AS active_customers"
    )
    return features.with_tenure_from_summary(customers, tenures), monthly_revenue


def activity_totals(activity: DataFrame) -> DataFrame:
    """Aggregate the fact table in one pass to the per-customer and per-month totals for the KPIs."""
    keys = ("customer_id", "month_start")
    return activity.groupingSets([[key] for key in keys], *keys).agg(
        total("mrr").alias("mrr"), F.count("*").alias("customer_months")
    )


def _customer_kpis(accounts: DataFrame) -> DataFrame:
    is_churned = F.col("churn_flag") == 1
    return accounts.agg(
        F.count("*").alias("total_customers"),
        F.count_if(is_churned).alias("churned_customers"),
        F.count_if(~is_churned).alias("active_customers"),
        percent(F.count_if(is_churned), F.count("*")).alias("logo_churn_pct"),
        total("mrr_at_signup", where=is_churned).alias("mrr_lost"),
        F.avg("mrr_at_signup").alias("avg_signup_mrr"),
        F.avg("nps_score").alias("avg_nps"),
        F.avg("tenure_months").alias("avg_tenure_months"),
    )


def _revenue_kpis(monthly_revenue: DataFrame) -> DataFrame:
    latest_customers = null_to_zero(F.max_by("active_customers", "month_start"))
    latest_mrr = null_to_zero(F.max_by("mrr", "month_start"))
    return monthly_revenue.agg(
        F.max("month_start").alias("latest_month"),
        latest_customers.alias("latest_customers"),
        latest_mrr.alias("latest_mrr"),
        (latest_mrr * 12).alias("arr_run_rate"),
        F.try_divide(latest_mrr, latest_customers).alias("arpu"),
        null_to_zero(F.min_by("mrr", "month_start")).alias("first_month_mrr"),
    )


def compute_headline_kpis(accounts: DataFrame, monthly_revenue: DataFrame) -> DataFrame:
    """Return one row of KPIs; `monthly_revenue` is `trends.revenue_by_month` or the monthly trend."""
    return combine_summaries(_customer_kpis(accounts), _revenue_kpis(monthly_revenue))


def summary(
    accounts: DataFrame, trend: DataFrame, survival: DataFrame, raw_row_count: int
) -> DataFrame:
    """Return the sixteen published KPIs; `raw_row_count` is the total across both exports."""
    tenure_month = F.col("tenure_month")
    metrics = combine_summaries(
        compute_headline_kpis(accounts, trend),
        trends.growth_diagnosis(trend).select(
            "peak_month", "peak_mrr", "end_vs_peak_pct"
        ),
        trend.agg(total("active_customers").alias("customer_months")),
        survival.agg(
            max_where("retention_pct", tenure_month == 6).alias("survival_month_6"),
            max_where("retention_pct", tenure_month == 12).alias("survival_month_12"),
        ),
    ).withColumns(
        {
            "quality_issues": F.lit(quality.count_issue_kinds()),
            "rows_removed": raw_row_count
            - F.col("total_customers")
            - F.col("customer_months"),
        }
    )
    return metrics.select(
        explode_records(
            {
                "kpi": F.lit(kpi.name),
                "number": F.col(kpi.name).cast("double"),
                "display": kpi.display(),
                "unit": F.lit(kpi.unit),
            }
            for kpi in KPIS
        )
    )


def parse_display_values(kpi_table: DataFrame) -> DataFrame:
    """Replace each KPI's number with the rounded value parsed from its display text."""
    return kpi_table.select(
        "kpi", "display", parse_figure(F.col("display")).alias("number"), "unit"
    )
