"""Small operator tests with hand-calculated expected values. All test data is synthetic."""

from datetime import date, datetime, timedelta

import pytest

from holdfast.operators import (
    acquisition,
    cleaning,
    dashboard,
    describe,
    events,
    evidence,
    features,
    onboarding,
    peers,
    purchases,
    quality,
    revenue,
    signals,
    survival,
)
from holdfast.operators.frames import create_local_frame
from tests.support import make_input_df, month, collect_sorted_tuples

PURCHASE_SCHEMA = "customer_id int, day date, amount double"


@pytest.fixture(scope="module")
def raw_customers(spark):
    base_row = {
        "customer_id": "A",
        "plan_tier": "growth ",
        "region": "EMEA",
        "status": "Active",
    }
    rows = [
        *[base_row | {"mrr_at_signup": "$5", "seats": "20000", "nps_score": "7"}] * 2,
        {
            "customer_id": " A",
            "plan_tier": "Growth",
            "region": "Europe",
            "mrr_at_signup": "-1",
        },
        {
            "customer_id": "B",
            "status": "churned",
            "churn_date": "31/02/2024",
            "seats": "n/a",
        },
    ]
    return make_input_df(spark, "customers_raw", rows)


def accounts(spark, signed_tenures):
    rows = [(abs(months), int(months < 0)) for months in signed_tenures]
    return create_local_frame(spark, rows, "tenure_months int, churn_flag int")


def test_audit_issue_counts_include_duplicate_rows(raw_customers):
    audit_df = quality.audit_export(raw_customers, quality.CUSTOMER_AUDIT)
    assert dict(collect_sorted_tuples(audit_df, "issue", "rows_affected")) == {
        "duplicate_customer_rows": 1,
        "plan_tier_untidy": 2,
        "mrr_not_numeric": 3,
        "seats_not_numeric": 2,
        "churn_date_slashed": 1,
        "active_without_reason": 2,
        "nps_missing": 2,
        "last_login_missing": 4,
        "negative_mrr": 1,
        "huge_seats": 2,
    }


def test_profiles_raw_customer_data(raw_customers):
    assert ("seats", 4, 2, 50.0, 0, 1) in collect_sorted_tuples(
        quality.profile_missing_values(raw_customers)
    )
    assert collect_sorted_tuples(
        quality.find_duplicate_customer_keys(raw_customers)
    ) == [("A", "n/a", 3, 2, True)]
    assert ("region", 2, ["EMEA", "Europe"], 2, 2, 1) in collect_sorted_tuples(
        quality.profile_labels(raw_customers)
    )
    assert ("plan_tier", 3, 4, 3, 20, 7) in collect_sorted_tuples(
        quality.profile_text_columns(raw_customers)
    )
    parse_failures = collect_sorted_tuples(
        quality.profile_parse_failures(raw_customers, cleaning.CUSTOMER_PARSERS)
    )
    assert ("churn_date", 1, 0, 1, 1, 0, None, None) in parse_failures
    assert ("mrr_at_signup", 3, 3, 0, 0, 2, None, None) in parse_failures


def test_deal_quality_by_cohort_and_signup_period(spark):
    rows = [
        (date(2023, 6, 1), "Starter", 100.0, 2, 9),
        (date(2023, 6, 30), None, 300.0, None, 6),
        (date(2023, 7, 1), "Growth", None, None, None),
        (date(2024, 7, 1), "Starter", 50.0, 1, 1),
        (None, "Starter", 999.0, 9, 9),
    ]
    schema = """signup_date date, plan_tier string, mrr_at_signup double, seats int,
        seats_current int"""
    customers_df = create_local_frame(spark, rows, schema)
    assert collect_sorted_tuples(acquisition.deal_quality_by_cohort(customers_df)) == [
        ("2023-06", 2, 200, 4, 50),
        ("2023-07", 1, None, None, 0),
        ("2024-07", 1, 50, 1, 100),
    ]
    assert collect_sorted_tuples(acquisition.compare_signup_periods(customers_df)) == [
        ("H1 2023", 2, 200, 4, 50, None),
        ("H2 2024", 1, 50, 1, 100, -75),
    ]


def test_compares_signals_of_churned_and_retained_customers(spark):
    rows = [(1, 1.0), (1, 3.0), (1, None), (0, 4.0), (0, 8.0), (0, 12.0)]
    df = create_local_frame(spark, rows, "churn_flag int, nps double")
    assert collect_sorted_tuples(signals.compare_signals(df, ["nps"])) == [
        ("nps", 2, 3, 2, 8, -6, -75)
    ]
    assert collect_sorted_tuples(signals.signal_distribution(df, ["nps"])) == [
        ("nps", 0, 3, 8, 4, 4, 6, 8, 10, 12),
        ("nps", 1, 2, 2, pytest.approx(2**0.5), 1, 1.5, 2, 2.5, 3),
    ]


def test_category_ranking_includes_nulls(spark):
    df = create_local_frame(spark, zip(["b", "a", None, None]), "plan string")
    counts = collect_sorted_tuples(
        describe.category_counts(df, ["plan"]), "position", "label", "customers"
    )
    assert counts == [(1, "n/a", 2), (2, "a", 1), (3, "b", 1)]


def test_value_ranges_include_mistyped_future_month(spark):
    rows = [
        (month("2024-01"), 0.3),
        (month("2024-01"), 0.1 + 0.2),
        (month("2042-01"), None),
    ]
    activity_df = create_local_frame(
        spark, rows, "month_start date, adoption_rate double"
    )
    customers_df = create_local_frame(
        spark, [(None, 0)], "signup_date date, tenure_months int"
    )
    assert collect_sorted_tuples(describe.value_ranges(customers_df, activity_df)) == [
        ("adoption_rate", 2, 1, None, None, 0.3, 0.1 + 0.2, 2, 2),
        ("month_start", 3, 0, month("2024-01"), month("2042-01"), None, None, 2, 1),
        ("signup_date", 0, 1, None, None, None, None, 0, 0),
        ("tenure_months", 1, 0, None, None, 0, 0, 1, 1),
    ]


def test_survival_curve_milestones_and_drops(spark):
    # Tenure in months for ten customers; negative values mark churned customers.
    survival_df = survival.survival_table(
        accounts(spark, [-1, -3, 4, 4, -5, 7, -13, 14, 14, 14])
    )
    assert collect_sorted_tuples(survival.summarise_milestones(survival_df)) == [
        (80, 50, 40, 10, 25, 12, 4, 50, 25)
    ]
    assert collect_sorted_tuples(survival.survival_drops_by_window(survival_df)) == [
        (0, 3, 2, 20, False),
        (3, 6, 3, 30, True),
        (6, 9, 1, 10, False),
        (9, 12, 0, 0, False),
    ]


def test_evidence_for_each_recommendation(spark):
    rows = [
        (1, 1, "Churned", "Monthly", "Events", 20.0, 1.0),
        (13, 1, "Churned", "Monthly", "Web", 10.0, 1.0),
        (14, 0, "Active", "Monthly", "Web", 0.0, 1.0),
        (14, 0, "Active", "Monthly", "Web", 6.0, 1.0),
        (14, 0, "Active", "Annual", "Web", None, 1.0),
    ]
    schema = """tenure_months int, churn_flag int, status string, billing_cycle string,
        acquisition_channel string, discount_pct double, mrr_at_signup double"""
    risk_bands = [("High risk", 70.0, 35.0), ("Low risk", 130.0, 65.0)]
    risk_summary_df = create_local_frame(
        spark,
        risk_bands,
        "risk_band string, total_mrr double, share_of_active_mrr double",
    )
    evidence_df = evidence.recommendation_evidence(
        create_local_frame(spark, rows, schema), risk_summary_df
    )
    assert collect_sorted_tuples(evidence_df) == [
        ("acquisition_channel", "Events", 100, 25),
        ("billing_cycle", "Monthly", 50, 0),
        ("discounting", None, 15, 3),
        ("first_90_days", None, 50, 20),
        ("first_renewal", None, 25, 25),
        ("save_programme", None, 70, 35),
    ]


def test_nrr_by_month_excludes_new_customers(spark):
    january = month("2024-01")
    february = month("2024-02")
    rows = [
        *[("A", january, 10.0), ("B", january, 30.0), ("X", january, 5.0)],
        *[("A", february, 20.0), ("C", february, 99.0)],
    ]
    activity_df = create_local_frame(
        spark, rows, "customer_id string, month_start date, mrr double"
    )
    customers_df = create_local_frame(
        spark, zip("ABC", "PPP"), "customer_id string, plan_tier string"
    )
    assert collect_sorted_tuples(
        revenue.nrr_by_month(customers_df, activity_df, "plan_tier", months=1)
    ) == [
        (february, "P", 2, 1, 40, 20, 50),
        (february, "n/a", 1, 0, 5, 0, 0),
    ]


def make_event_log(spark, rows):
    columns = ("event_id", "customer_id", "event_ts", "event_type", "user_id")
    return make_input_df(
        spark, "account_events", [dict(zip(columns, row)) for row in rows]
    )


def test_account_churns_after_six_inactive_months(spark):
    rows = [
        *[(1, "A", datetime(2024, 1, 5), "login", 7)] * 2,
        (2, "A", datetime(2024, 3, 31), "login", 7),
        (3, "A", datetime(2024, 9, 1), "ticket", 8),
        (4, "B", datetime(2024, 4, 1), "login", None),
        (5, "C", datetime(2024, 9, 1), "login", 9),
    ]
    assert collect_sorted_tuples(
        events.account_lifecycles(make_event_log(spark, rows))
    )[:2] == [
        ("A", month("2024-01"), month("2024-03"), 2, 3, 2, 1, 1, month("2024-04")),
        ("B", month("2024-04"), month("2024-04"), 1, 1, 1, 0, 0, None),
    ]


def test_activation_requires_more_than_30_percent_of_seats(spark):
    signup_ts = datetime(2024, 1, 1)
    event_specs = [
        *[
            ("A", day, "login", user_id)
            for day, user_id in ((-1, 9), (2, 1), (2, 2), (5, 3), (6, 1))
        ],
        *[("A", 7, "login", None), ("A", 89, "login", 4), ("A", 90, "login", 5)],
        *[("A", 3, "ticket", 1), ("B", -5, "charge", None)],
    ]
    event_rows = [
        (event_id, customer_id, signup_ts + timedelta(day), *rest)
        for event_id, (customer_id, day, *rest) in enumerate(event_specs)
    ]
    customer_rows = [
        ("A", signup_ts.date(), None, 10, "Churned", date(2024, 3, 31)),
        ("B", date(2024, 1, 3), 5, 5, "Churned", date(2024, 4, 1)),
        ("C", signup_ts.date(), 5, 5, "Active", None),
    ]
    base_schema = "customer_id string, signup_date date, seats int, seats_current int, status string"
    customers_df = create_local_frame(
        spark, customer_rows, f"{base_schema}, churn_date date"
    )
    assert collect_sorted_tuples(
        onboarding.compute_activation_metrics(
            customers_df, make_event_log(spark, event_rows + event_rows)
        ).drop("signup_date")
    ) == [
        ("A", 2, 3, 5, 4, 1, 89, True, False),
        ("B", None, None, 0, 0, 0, None, False, True),
    ]


def test_yearly_cohorts_include_years_without_purchases(spark):
    yearly_purchases = [
        (1, 2020, 10.0),
        (2, 2020, 30.0),
        (1, 2021, 20.0),
        (2, 2023, 5.0),
    ]
    rows = [
        (customer_id, date(year, 6, 1), amount)
        for customer_id, year, amount in yearly_purchases
    ]
    assert collect_sorted_tuples(
        purchases.yearly_cohorts(create_local_frame(spark, rows, PURCHASE_SCHEMA))
    ) == [
        (2020, 0, 2, 2, 40, 100, None),
        (2020, 1, 2, 1, 20, 50, 50),
        (2020, 2, 2, 0, 0, 0, 0),
        (2020, 3, 2, 1, 5, 50, None),
    ]


@pytest.mark.parametrize("last_day, lapsed, growth", [(30, 0, None), (31, 1, -50)])
def test_incomplete_last_month_is_excluded_from_growth_and_churn(
    spark, last_day, lapsed, growth
):
    rows = [
        (1, date(2024, 1, 9), 10.0),
        (2, date(2024, 2, 9), 20.0),
        (2, date(2024, 7, last_day), 10.0),
    ]
    trend_df = purchases.monthly_trend(create_local_frame(spark, rows, PURCHASE_SCHEMA))
    assert collect_sorted_tuples(
        trend_df, "month_start", "churned_this_month", "mom_growth_pct", "is_complete"
    ) == [
        (month("2024-01"), 0, None, True),
        (month("2024-02"), lapsed, 100, True),
        (month("2024-07"), 0, growth, last_day == 31),
    ]


def test_like_for_like_churn_controls_for_account_size(spark):
    # Half of the small accounts churn and none of the large ones do, regardless of billing cycle.
    rows = [
        *[("Monthly", "small", 1, 1), ("Monthly", "small", 1, 0)] * 2,
        *[("Annual", "small", 1, 1), ("Annual", "small", 1, 0), ("Annual", None, 6, 0)],
    ]
    df = create_local_frame(
        spark, rows, "billing string, size string, tenure_months int, churn_flag int"
    )
    assert collect_sorted_tuples(peers.like_for_like_churn(df, ["billing", "size"]))[
        :2
    ] == [
        ("billing", "Annual", 8, 1, 1, 1, 0.5),
        ("billing", "Monthly", 4, 2, 2, 1, 2),
    ]


def test_cube_subtotals_average_source_rows_and_stay_distinct_from_literal_all_label(
    spark,
):
    january = month("2024-01")
    customer_rows = [
        {"customer_id": customer_id, "acquisition_channel": "all"}
        for customer_id in "AB"
    ]
    customer_rows[0] |= {"signup_date": "2024-01-09", "status": "Churned"}
    customers_df = cleaning.clean_customers(
        make_input_df(spark, "customers_raw", customer_rows)
    )
    activity_rows = [
        (customer_id, january, mrr, None, None, mrr)
        for customer_id, mrr in zip("ABX", (1.0, 2.0, 9.0))
    ]
    base_schema = (
        "customer_id string, month_start date, mrr double, adoption_rate double"
    )
    activity_df = create_local_frame(
        spark, activity_rows, f"{base_schema}, support_tickets int, nps_score double"
    )
    cube_df = dashboard.build_cube(
        features.enrich_activity(customers_df, activity_df), ["acquisition_channel"]
    )
    assert collect_sorted_tuples(cube_df.drop("month_start")) == [
        (0, "all", 2, 3, 1, 1, 1, None, None, 1.5),
        (0, "n/a", 1, 9, 0, 0, 0, None, None, 9),
        (1, "all", 3, 12, 1, 1, 1, None, None, 4),
    ]
