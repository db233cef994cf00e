"""Current metrics supporting the predefined retention recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators import risk, segments, signals, survival
from holdfast.operators.frames import reindex, create_local_frame, union_by_name

SEGMENT_TOPICS = ("billing_cycle", "acquisition_channel")
TOPICS = (
    "first_90_days",
    "first_renewal",
    *SEGMENT_TOPICS,
    "discounting",
    "save_programme",
)


def recommendation_evidence(accounts: DataFrame, risk_summary: DataFrame) -> DataFrame:
    """Return one row per topic with a metric, a comparison value and the relevant segment.

    `accounts` is read several times and should be stored or checkpointed.
    """
    milestones = survival.summarise_milestones(
        survival.survival_table(accounts)
    ).selectExpr(
        """stack(2,
            'first_90_days', early_share_pct, first_month_churn_pct,
            'first_renewal', renewal_peak_pct, peak_churn_pct
        ) AS (topic, figure, comparison)"""
    )
    segment_churn = segments.churn_by_dimension(accounts, SEGMENT_TOPICS)
    worst_segments = segments.segment_extremes(segment_churn).selectExpr(
        "dimension AS topic",
        "worst_segment AS subject",
        "worst_churn_pct AS figure",
        "best_churn_pct AS comparison",
    )
    discounting = signals.compare_signals(accounts, ["discount_pct"]).selectExpr(
        "'discounting' AS topic", "churned_mean AS figure", "active_mean AS comparison"
    )
    at_risk = risk_summary.filter(F.col("risk_band") == risk.HIGH_RISK).selectExpr(
        "'save_programme' AS topic",
        "total_mrr AS figure",
        "share_of_active_mrr AS comparison",
    )
    topics = create_local_frame(accounts.sparkSession, zip(TOPICS), "topic string")
    return reindex(
        union_by_name([worst_segments, milestones, discounting, at_risk]), topics
    )
