"""Tests for cleaning and deduplication. All test data is synthetic."""

from datetime import date

import pytest

from holdfast.operators import cleaning
from holdfast.operators.dedup import keep_latest, deduplicate_by_min_text
from holdfast.operators.frames import alias_columns, create_local_frame
from holdfast.plans.exports import Exports
from tests.support import (
    assert_same_rows,
    make_input_df,
    month,
    collect_rows,
    collect_sorted_tuples,
)


def customers(spark, *rows):
    return make_input_df(
        spark, "customers_raw", [{"customer_id": "A"} | row for row in rows]
    )


def activity(spark, *rows):
    key = {"customer_id": "A", "month_start": "2024-03-01"}
    return make_input_df(spark, "customer_monthly_raw", [key | row for row in rows])


def collect_metrics(assessment):
    return assessment.rows.agg(*alias_columns(assessment.measures)).first().asDict()


def test_deduplicate_by_min_text_orders_by_code_point_with_nulls_last(spark):
    rows = [
        *[(1, None, "a"), (1, "\U0010ffff", "b")],
        *[(2, "\U0001f600", "a"), (2, "～", "b")],
        *[(3, "a", None), (3, "a", "z"), (3, "a\0", "a")],
        *[(4, None, None), (4, None, None)],
    ]
    deduplicated = deduplicate_by_min_text(
        create_local_frame(spark, rows, "k int, x string, `y.z` string"), ["k"]
    )
    assert sorted(map(tuple, deduplicated.collect())) == [
        (1, "\U0010ffff", "b", 2),
        (2, "～", "b", 2),
        (3, "a", "z", 3),
        (4, None, None, 2),
    ]


def test_keeps_latest_version_and_treats_null_as_oldest(spark):
    rows = [(1, "z", None), (1, "a", -1), (2, "b", 1), (2, None, 2)]
    df = create_local_frame(spark, rows, "k int, value string, version int")
    assert collect_sorted_tuples(keep_latest(df, ["k"], ["version"])) == [
        (1, "a", -1),
        (2, None, 2),
    ]


def test_deduplication_prefers_earliest_parsed_signup_over_min_text(spark):
    raw = customers(
        spark,
        {"signup_date": "01/01/2024", "country": "smallest text"},
        {"signup_date": "2023-06-01", "country": "earliest", "customer_id": " A "},
        {"signup_date": "0000-00-00", "country": "unreadable"},
        {"customer_id": "a", "country": "another id"},
        {"customer_id": " n/a ", "country": "no id"},
    )
    cleaned = cleaning.clean_customers(raw, ["country"])
    assert collect_sorted_tuples(cleaned) == [("A", "earliest"), ("a", "another id")]


def test_labels_are_normalised_and_free_text_is_only_trimmed(spark):
    row = {"plan_tier": "  starter ", "region": "emea", "company_size": "unknown"}
    raw = customers(
        spark, row | {"status": "PAST due-now", "churn_reason": " too  DEAR "}
    )
    cleaned = cleaning.clean_customers(raw, [*row, "status", "churn_reason"])
    assert collect_sorted_tuples(cleaned) == [
        ("A", "Starter", "Europe", "UNKNOWN", "Past Due-now", "too  DEAR")
    ]


def test_invalid_values_become_null_and_are_reported(spark):
    columns = ["seats", "mrr_at_signup", "signup_date", "churn_date", "nps_score"]
    raw = customers(
        spark,
        dict(zip(columns, ["10000.5", "-$1", "2024-02-02", "01/02/2024", "declined"])),
        dict(
            zip(columns, ["10000.4", "0", "2024-02-02", "02/02/2024", "NA"]),
            customer_id="B",
        ),
        {"customer_id": "B"},
    )
    signup_date = date(2024, 2, 2)
    assert collect_sorted_tuples(cleaning.clean_customers(raw, columns)) == [
        ("A", None, None, signup_date, None, None),
        ("B", 10000, 0.0, signup_date, signup_date, None),
    ]
    assert collect_metrics(cleaning.assess_customers(raw)) == {
        "rows_in": 3,
        "missing_key": 0,
        "repeats_removed": 1,
        "rows_out": 2,
        "unreadable_values": 1,
        "impossible_values": 3,
        "impossible_mrr_at_signup": 1,
        "impossible_seats": 1,
        "impossible_churn_date": 1,
    }


def test_activity_is_deduplicated_by_month_across_date_formats(spark):
    raw = activity(
        spark,
        {"mrr": "1", "nps_score": "not kept"},
        {
            "month_start": "15/03/2024",
            "mrr": "-2",
            "adoption_rate": "50",
            "seats": "many",
        },
        {"month_start": "2024-03"},
        {"customer_id": None},
    )
    cleaned = cleaning.clean_activity(raw, ["mrr", "adoption_rate"])
    assert collect_sorted_tuples(cleaned) == [("A", month("2024-03"), -2.0, 0.5)]
    assert collect_metrics(cleaning.assess_activity(raw)) == {
        "rows_in": 4,
        "missing_key": 2,
        "repeats_removed": 1,
        "rows_out": 1,
        "unreadable_values": 1,
        "impossible_values": 0,
    }


def test_helper_columns_are_dropped(spark):
    assert (
        "_source"
        not in cleaning.strip_text_columns(customers(spark, {"_source": "crm"})).columns
    )


@pytest.mark.parametrize(
    "table, column", [("customers", "seats"), ("activity", "tenure_month")]
)
def test_column_pruning_preserves_values(spark, odd_folder, table, column):
    read_table = getattr(Exports(spark, odd_folder), table)
    pruned = read_table(column)
    assert_same_rows(
        collect_rows(pruned), collect_rows(read_table().select(*pruned.columns))
    )


@pytest.mark.parametrize("limit", [0, 2**20])
def test_account_subset_matches_full_cleaning_with_and_without_broadcast(
    spark, odd_folder, limit
):
    exports = Exports(spark, odd_folder)
    customer_ids = ["A-1", "A-1", "A-2", "a-2", "A-3 ", "n/a", None]
    accounts = create_local_frame(spark, zip(customer_ids), "customer_id string")
    actual = cleaning.clean_activity_for_accounts(
        exports.raw_activity, accounts, broadcast_limit=limit
    )
    expected = [
        row
        for row in collect_rows(exports.activity())
        if row["customer_id"] in customer_ids
    ]
    assert expected
    assert_same_rows(collect_rows(actual), expected)


def test_cleaning_is_invariant_to_row_order_and_duplicates(spark, odd_folder):
    exports = Exports(spark, odd_folder)
    cleaners = (cleaning.clean_customers, cleaning.clean_activity)
    for raw, clean in zip(exports.raw_tables().values(), cleaners):
        assert_same_rows(
            collect_rows(clean(raw.union(raw).repartition(5))), collect_rows(clean(raw))
        )
