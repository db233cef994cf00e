from datetime import date

import pytest
from pyspark.sql import functions as F

from holdfast.operators import risk
from holdfast.operators.frames import create_local_frame
from holdfast.plans.exports import Exports
from tests.odd_inputs import MISSING_MONTH, MONTHS
from tests.support import collect_sorted_tuples


def accounts(spark, column_ddl: str, values):
    return create_local_frame(
        spark,
        zip("abcdefghijklmnopqrstuv", values),
        f"customer_id string, {column_ddl}",
    )


def scores(df):
    return [
        score for _, score in collect_sorted_tuples(df, "customer_id", "risk_score")
    ]


def test_signals_are_clipped_and_nulls_score_neutral(spark):
    signals_df = accounts(
        spark, "x double", [-1000.0, *map(float, range(1, 20)), 1000.0, None]
    )
    actual = scores(risk.with_score(signals_df, {"x": -2.0}))
    assert (
        actual[:2] == [0.0, 0.0]
        and actual[10] == -1.0
        and actual[-3:] == [-2.0, -2.0, -1.0]
    )


@pytest.mark.parametrize("values", [[0.3, 0.1 + 0.2, 0.3], [None, None]])
def test_constant_or_all_null_signal_scores_neutral(spark, values):
    assert set(
        scores(risk.with_score(accounts(spark, "x double", values), {"x": 1.0}))
    ) == {0.5}


def test_quantile_bands_preserve_ties_and_equal_bands_split_them(spark):
    scored_df = accounts(
        spark, "risk_score double", [1.0, 1.0, 2.0, 2.0, 3.0, 3.0, 4.0]
    )

    def get_band_initials(df):
        return "".join(
            band[0] for _, band in collect_sorted_tuples(df, "customer_id", "risk_band")
        )

    assert get_band_initials(risk.with_quantile_bands(scored_df)) == "LLLLMMH"
    assert get_band_initials(risk.with_equal_bands(scored_df)) == "LLLMMHH"


def test_top_accounts_break_ties_by_id(spark):
    top_df = risk.top_accounts(
        accounts(spark, "risk_score double", [1.0, 3.0, 2.0, 2.0]), count=2
    )
    assert collect_sorted_tuples(top_df) == [(1, "b", 3.0), (2, "c", 2.0)]


def test_renewals_fall_after_today_and_at_least_a_year_after_signup(spark):
    signups = [
        date(2020, 2, 29),
        date(2023, 12, 31),
        date(2025, 1, 5),
        date(2024, 3, 31),
        None,
    ]
    passthrough = dict.fromkeys(
        ["plan_tier", "final_mrr", "risk_score", "risk_band"], F.lit(0)
    )
    scored_df = accounts(spark, "signup_date date", signups).withColumns(
        {"billing_cycle": F.lit("Annual"), **passthrough}
    )
    watchlist_df = risk.renewal_watchlist(scored_df, F.lit(date(2024, 12, 31)))
    assert [row[:4] for row in collect_sorted_tuples(watchlist_df)] == [
        ("a", date(2025, 2, 28), 5, 59),
        ("d", date(2025, 3, 31), 1, 90),
    ]


def test_backtest_is_empty_without_active_accounts_at_cutoff(spark, odd_folder):
    exports = Exports(spark, odd_folder)
    months_back = MONTHS[::-1].index(MISSING_MONTH)
    assert risk.backtest(exports.customers(), exports.activity(), months_back).isEmpty()
