"""Reports that answer recurring business questions from the published tables."""

from pyspark.sql import DataFrame

from holdfast.operators import (
    acquisition,
    cohorts,
    evidence,
    revenue,
    risk,
    segments,
    signals,
    survival,
    trends,
)
from holdfast.plans.concurrency import map_concurrently
from holdfast.plans.publish import ACTIVITY, FEATURES, RISK_SCORES, Builders
from holdfast.sources.warehouse import Warehouse


def _builders_by_question(warehouse: Warehouse) -> dict[str, Builders]:
    read = warehouse.read
    customers = read(FEATURES)
    activity = read(ACTIVITY)
    trend = read("monthly_trend")
    survival_curve = read("survival_table")
    return {
        "Is the business growing?": {
            "growth_diagnosis": lambda: trends.growth_diagnosis(trend),
            "replacement_arithmetic": lambda: trends.replacement_arithmetic(trend),
            "early_vs_late_signups": lambda: acquisition.compare_signup_periods(
                customers
            ),
        },
        "When do customers leave?": {
            "survival_milestones": lambda: survival.summarise_milestones(
                survival_curve
            ),
            "survival_window_drops": lambda: survival.survival_drops_by_window(
                survival_curve
            ),
            "cohort_average_retention": lambda: cohorts.average_retention(
                cohorts.cohort_grid(customers, activity)
            ).orderBy("tenure_month"),
        },
        "Which customers leave?": {
            "segment_extremes": lambda: segments.segment_extremes(
                segments.churn_by_dimension(customers)
            ),
        },
        "What shows before they leave?": {
            "warning_signal_comparison": lambda: signals.compare_signals(customers),
        },
        "Does the existing base hold its revenue?": {
            "net_revenue_retention": lambda: revenue.net_revenue_retention(activity),
        },
        "Which accounts need attention first?": {
            "risk_top_accounts": lambda: risk.top_accounts(read(RISK_SCORES)),
        },
        "What should be done?": {
            "recommendation_evidence": lambda: evidence.recommendation_evidence(
                customers, read("risk_summary")
            ),
        },
    }


def publish_findings(warehouse: Warehouse) -> dict[str, dict[str, DataFrame]]:
    """Write the findings to a run's warehouse and return them keyed by question and table name."""
    questions = _builders_by_question(warehouse)
    builders = {
        name: build for reports in questions.values() for name, build in reports.items()
    }
    tables = map_concurrently(
        warehouse.spark, builders, lambda name: warehouse.write(name, builders[name]())
    )
    return {
        question: {name: tables[name] for name in questions[question]}
        for question in questions
    }
