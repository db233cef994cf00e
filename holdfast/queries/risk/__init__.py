"""Churn risk queries: warning signals, risk scores and account watchlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import evidence, features, risk, signals
from holdfast.operators.quantiles import approximate_quantiles
from holdfast.plans.exports import Exports
from holdfast.plans.publish import FEATURES, RISK_SCORES
from holdfast.plans.reporting import log_rows
from holdfast.sources.scratch import checkpoint
from holdfast.sources.warehouse import Warehouse

ACCOUNT_LIST_COLUMNS = (
    "customer_id",
    *features.SEGMENT_ATTRIBUTES,
    "signup_cohort",
    "tenure_months",
    "mrr_at_signup",
    "arpu",
    "lifetime_value",
    "final_adoption",
    "final_nps",
    "final_tickets",
    "engagement_band",
    "risk_band",
)


def warning_signal_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare churned and retained customers on final-window behaviour and discount."""
    return signals.compare_signals(Exports(spark, folder).accounts("discount_pct"))


def warning_signal_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of each warning signal for churned and retained customers."""
    return signals.signal_distribution(Exports(spark, folder).accounts())


def pre_churn_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly behaviour, with customers aligned on their last active month."""
    exports = Exports(spark, folder)
    activity = exports.activity("seats", *features.FINAL_SIGNALS.values())
    return signals.pre_churn_trajectory(exports.customers("status"), activity)


def risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every active account and assign it to one of three risk bands."""
    scored = Exports(spark, folder).scored(*risk.ACCOUNT_ATTRIBUTES)
    return Warehouse.temporary(spark).write(RISK_SCORES, scored)


def risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise accounts and recurring revenue by risk band."""
    return risk.band_summary(Exports(spark, folder).scored())


def risk_signal_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each risk signal's weight, scaling bounds and number of clipped values."""
    return risk.signal_bounds(Exports(spark, folder).active_base())


def risk_score_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each signal's contribution to each active account's risk score."""
    return risk.score_contributions(Exports(spark, folder).active_base())


def risk_top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 200 active accounts by descending risk score."""
    return risk.top_accounts(Exports(spark, folder).scored(*risk.ACCOUNT_ATTRIBUTES))


def active_account_list(spark: SparkSession, folder: str) -> DataFrame:
    """List active accounts' value, engagement and risk band from the feature and score tables."""
    exports = Exports(spark, folder)
    warehouse = Warehouse.temporary(spark)
    features_df = features.customer_features(exports.customers(), exports.signals())
    customers = warehouse.write(FEATURES, features_df)
    scores = warehouse.write(RISK_SCORES, risk.risk_scores(customers))
    accounts = risk.attach_bands(customers, scores).select(*ACCOUNT_LIST_COLUMNS)
    counts = accounts.agg(
        F.count("*").alias("active"), F.count("risk_band").alias("with_band")
    )
    log_rows("account list", counts)
    return accounts


def renewal_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """List annual contracts renewing within 90 days of the period end, with their churn risk."""
    exports = Exports(spark, folder)
    as_of_date = F.last_day(features.latest_month(exports.activity("month_start")))
    return risk.renewal_watchlist(
        exports.scored("plan_tier", "billing_cycle", "signup_date"), as_of_date
    )


def risk_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute risk bands as of six months ago and report subsequent churn per band."""
    exports = Exports(spark, folder)
    customers = exports.customers("discount_pct", "status", "churn_date")
    return risk.backtest(customers, exports.signals())


def recommendation_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current metrics supporting the six predefined retention recommendations."""
    columns = ("mrr_at_signup", "discount_pct", *evidence.SEGMENT_TOPICS)
    accounts = checkpoint(Exports(spark, folder).accounts(*columns))
    band_summary = risk.band_summary(risk.score_and_band(risk.active_base(accounts)))
    return evidence.recommendation_evidence(accounts, band_summary)


def approx_signal_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each signal's 5th and 95th percentiles, with at most 0.05% rank error."""
    return risk.estimated_signal_bounds(Exports(spark, folder).active_base())


def approx_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute risk scores and bands from approximate percentiles to minimise data scans."""
    active_accounts = Exports(spark, folder).active_base()
    scored = risk.score_and_band(active_accounts, quantiles=approximate_quantiles)
    return scored.select("customer_id", "final_mrr", "risk_score", "risk_band")
