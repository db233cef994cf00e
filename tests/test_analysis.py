"""Hand-calculated test cases for the most error-prone analysis rules."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from holdfast.operators import (
    cleaning,
    cohorts,
    features,
    integrity,
    kpis,
    purchases,
    reconcile,
    revenue,
    segments,
    survival,
    trends,
)
from holdfast.operators.frames import (
    round_numeric,
    combine_summaries,
    create_local_frame,
)
from tests.support import make_input_df, month, collect_rows, collect_sorted_tuples


def make_revenue_df(spark, **histories: dict):
    rows = [
        (customer_id, month(year_month), mrr)
        for customer_id, history in histories.items()
        for year_month, mrr in history.items()
    ]
    return create_local_frame(
        spark, rows, "customer_id string, month_start date, mrr double"
    )


def tenures(spark, *rows):
    return create_local_frame(spark, rows, "tenure_months int, churn_flag int")


def compute_revenue_trend(spark, *revenues):
    rows = [
        (date(2024, month_num, 1), mrr, 5, 2, 3)
        for month_num, mrr in enumerate(revenues, 1)
    ]
    schema = """
        month_start date, mrr double,
        active_customers bigint, new_customers bigint, churned_this_month bigint
    """
    return trends.with_growth(create_local_frame(spark, rows, schema))


def test_features_use_recomputed_tenure_last_three_rows_and_lifetime_adoption(spark):
    defaults = {"mrr_at_signup": "100", "tenure_months": "99", "seats_current": "4"}
    raw_customers = [
        defaults | {"customer_id": "A"},
        defaults | {"customer_id": "B", "seats": "0"},
    ]
    adoption = {"2023-01": "1", "2023-02": "0.1", "2023-06": None, "2024-01": "0.1"}
    raw_activity = [
        {"customer_id": "A", "month_start": f"{year_month}-01", "adoption_rate": rate}
        for year_month, rate in adoption.items()
    ]
    features_df = features.customer_features(
        cleaning.clean_customers(make_input_df(spark, "customers_raw", raw_customers)),
        cleaning.clean_activity(
            make_input_df(spark, "customer_monthly_raw", raw_activity)
        ),
    )
    columns = (
        "tenure_months",
        "lifetime_value",
        "arpu",
        "final_adoption",
        "engagement_band",
    )
    assert collect_sorted_tuples(features_df, "customer_id", *columns) == [
        ("A", 4, 400.0, 25.0, 0.1, "Medium (30-45%)"),
        ("B", 0, 0.0, None, None, None),
    ]


def test_headline_revenue_uses_only_latest_month(spark):
    activity = make_revenue_df(
        spark, A={"2024-01": 10.0, "2024-02": 30.0}, B={"2024-02": None}
    )
    accounts = tenures(spark, (2, 0)).selectExpr(
        "*", "10D AS mrr_at_signup", "7D AS nps_score"
    )
    metrics = kpis.compute_headline_kpis(
        accounts, trends.revenue_by_month(activity)
    ).first()
    assert (metrics.latest_mrr, metrics.arpu, metrics.first_month_mrr) == (
        30.0,
        15.0,
        10.0,
    )


def test_post_peak_declines_exclude_initial_drop_from_peak(spark):
    diagnosis = trends.growth_diagnosis(
        compute_revenue_trend(spark, 50.0, 100.0, 90.0, 100.001, 95.0)
    ).first()
    assert (diagnosis.peak_month, diagnosis.trend) == (month("2024-02"), "declining")
    assert (diagnosis.changes_after_peak, diagnosis.falls_after_peak) == (2, 1)


def test_replacement_uses_last_six_months_and_all_time_peak(spark):
    row = trends.replacement_arithmetic(
        compute_revenue_trend(spark, 100.0, *[90.0] * 7)
    ).first()
    assert tuple(row) == (month("2024-03"), month("2024-08"), 12, 18, -6, 120.0)


def test_censored_customers_lower_signup_share_but_not_survival(spark):
    accounts = tenures(spark, (0, 1), (1, 0), (1, 0), (3, 1), (4, 1))
    assert collect_sorted_tuples(survival.survival_table(accounts)) == [
        (0, 4, 0, 0.0, 80.0),
        (1, 2, 0, 0.0, 40.0),
        (2, 2, 1, 50.0, 40.0),
        (3, 1, 1, 100.0, 20.0),
    ]
    curve = survival.kaplan_meier_curves(accounts, dimensions=())
    assert collect_sorted_tuples(curve, "tenure_month", "survival_pct") == [
        (0, 100),
        (1, 100),
        (2, 50),
        (3, 0),
    ]


@pytest.mark.parametrize(
    "months, median", [((1, 2, 9), 2.0), ((1, 1, 4, 9), 2.5), ((3, 3), 3.0)]
)
def test_median_tenure_from_histogram_is_exact(spark, months, median):
    accounts = tenures(spark, (20, 0), *[(tenure, 1) for tenure in months])
    assert survival.churn_timing(accounts).first().median_tenure_months == median


def test_retention_is_zero_for_churned_cohorts_and_null_for_unobserved_months(spark):
    signups = [("gone", date(2024, 1, 9)), ("young", date(2024, 3, 9))]
    customers = create_local_frame(
        spark, signups, "customer_id string, signup_date date"
    )
    activity = make_revenue_df(spark, gone={"2024-01": 1.0}, unknown={"2024-03": 1.0})
    grid = cohorts.cohort_grid(
        customers, activity.withColumn("tenure_month", F.lit(0)), max_tenure=3
    )
    assert collect_sorted_tuples(cohorts.cohort_matrix(grid, max_tenure=3)) == [
        ("2024-01", 100.0, 0.0, 0.0, None),
        ("2024-03", 0.0, None, None, None),
    ]
    assert collect_sorted_tuples(cohorts.average_retention(grid, [1, 3])) == [
        (1, 1, 0.0),
        (3, 0, None),
    ]


def test_net_revenue_retention_includes_churned_and_excludes_new_customers(spark):
    activity = make_revenue_df(
        spark,
        grew={"2023-05": 40.0, "2024-05": 60.0},
        shrank={"2023-05": 30.0, "2024-05": 25.0},
        lost={"2023-05": 30.0, "2024-04": 99.0},
        new={"2024-05": 500.0},
    )
    row = revenue.net_revenue_retention(activity).first()
    assert row[2:] == (3, 2, 100.0, 85.0, 85.0, 20.0, -5.0, 15.0, -30.0)
    assert revenue.net_revenue_retention(activity, months=6).isEmpty()


def test_mrr_bridge_fills_missing_months(spark):
    activity = make_revenue_df(
        spark, A={"2024-01": 10.0, "2024-02": 7.0, "2024-05": 4.0}
    )
    assert [row[1:] for row in collect_sorted_tuples(revenue.mrr_bridge(activity))] == [
        (0, 10, 0, 0, 0, 0, 10),
        (10, 0, 0, 0, -3, 0, 7),
        (7, 0, 0, 0, 0, -7, 0),
        (0, 0, 0, 0, 0, 0, 0),
        (0, 0, 4, 0, 0, 0, 4),
    ]


def test_derives_activity_and_customers_from_purchases(spark):
    rows = [
        (1, date(2024, 1, 9), 5.0),
        (1, date(2024, 3, 9), None),
        (2, date(2024, 9, 1), 2.0),
    ]
    purchases_df = purchases.standardise(
        create_local_frame(spark, rows, "c int, d date, a double"), *"cda"
    )
    activity = purchases.monthly_activity(purchases_df)
    assert collect_sorted_tuples(activity, "customer_id", "tenure_month", "mrr") == [
        (1, 0, 5),
        (1, 2, 0),
        (2, 0, 2),
    ]
    assert collect_sorted_tuples(purchases.infer_customers(activity)) == [
        (1, month("2024-01"), 5.0, "Churned", month("2024-04")),
        (2, month("2024-09"), 2.0, "Active", None),
    ]


def test_unlisted_plan_is_omitted_but_counts_toward_total_losses(spark):
    rows = [
        ("Growth", "Churned", 30.0),
        ("Pilot", "Churned", 10.0),
        (None, "Churned", 99.0),
    ]
    customers = create_local_frame(
        spark, rows, "plan_tier string, status string, mrr_at_signup double"
    )
    plans = segments.churn_by_plan(customers, ["Starter", "Growth"])
    assert collect_sorted_tuples(
        plans, "plan_tier", "share_of_all_losses", "churn_rank", "loss_rank"
    ) == [
        ("Growth", 75.0, 1, 1),
        ("Starter", 0.0, None, 2),
    ]


def test_post_clean_checks_detect_integrity_violations(spark):
    schema = """
        customer_id string, mrr_at_signup double, tenure_months int, status string, churn_date date
    """
    rows = [
        ("A", -1.0, 2, "Churned", month("2024-09")),
        ("A", 1.0, None, "Active", None),
    ]
    activity = make_revenue_df(spark, A={"2024-01": 1.0}, stray={"2024-01": 1.0})
    checks = integrity.post_clean_checks(
        create_local_frame(spark, rows, schema), activity.union(activity)
    )
    assert collect_sorted_tuples(checks) == [
        ("churn_dates_out_of_range", 1, 1, False),
        ("churn_month_mismatches", 1, 1, False),
        ("duplicate_activity_keys", 4, 2, False),
        ("duplicate_customer_ids", 2, 1, False),
        ("negative_mrr_left", 2, 1, False),
        ("orphan_activity_ids", 2, 1, False),
        ("tenure_differs", 2, 1, False),
    ]


def test_compare_distinguishes_mismatches_from_missing_rows(spark):
    schema = "tier string, x double"
    published = create_local_frame(
        spark, [("a", 1.0), ("b", 1.0), ("c", 1.0), ("e", None)], schema
    )
    recomputed = create_local_frame(
        spark, [("A", 1.51), ("B", 1.52), ("D", 1.0)], schema
    )
    checks = reconcile.compare(
        published, recomputed, ["tier"], {"x": 0.51}, ignore_case=True
    )
    outcomes = ["match", "mismatch", "only_published", "only_recomputed", "match"]
    assert collect_sorted_tuples(checks, "tier", "outcome") == list(
        zip("ABCDE", outcomes)
    )
    assert collect_sorted_tuples(reconcile.tally(checks)) == [(5, 3)]


def test_round_numeric_only_rounds_numeric_columns(spark):
    summary = combine_summaries(
        create_local_frame(spark, [(1.006, "1.006")], "x double, y string"),
        spark.range(0),
    )
    assert collect_rows(round_numeric(summary)) == [
        {"x": 1.01, "y": "1.006", "id": None}
    ]
