"""Check that approximate queries match exact results within their stated error bounds."""

import math

import pytest

from holdfast.operators.risk import RISK_BANDS, WEIGHTS
from holdfast.queries import events, streams
from tests.support import expected_rows, collect_rows

RANK_ERROR = 0.001


@pytest.fixture(params=["larger", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def get_quantile_bounds(values: list[float], probability: float) -> tuple[float, float]:
    count = len(values)
    lower_rank = math.floor((probability - RANK_ERROR) * count)
    upper_rank = math.ceil((probability + RANK_ERROR) * count) + 1
    return tuple(
        values[min(max(rank, 1), count) - 1] for rank in (lower_rank, upper_rank)
    )


def get_sorted_signal_values(accounts: list[dict]) -> dict[str, list[float]]:
    return {
        name: sorted(row[name] for row in accounts if row[name] is not None)
        for name in WEIGHTS
    }


def assert_counts_close(actual, expected, approx_columns: set[str]):
    def index_by_exact_columns(rows):
        return {
            tuple(row[name] for name in row if name not in approx_columns): row
            for row in rows
        }

    actual_by_key = index_by_exact_columns(actual)
    expected_by_key = index_by_exact_columns(expected)
    assert (
        len(actual) == len(expected) and actual_by_key.keys() == expected_by_key.keys()
    )
    for key, row in expected_by_key.items():
        for name in approx_columns:
            assert actual_by_key[key][name] == pytest.approx(row[name], rel=0.05, abs=2)


def test_approx_active_counts_are_within_tolerance(spark, folder):
    actual = collect_rows(events.approx_active_counts(spark, folder))
    expected = expected_rows("exact_active_counts", folder)
    assert_counts_close(actual, expected, {"active_accounts", "active_users"})


def test_daily_activity_is_exact_except_for_active_accounts(spark, folder):
    actual = collect_rows(streams.stream_daily_activity(spark, folder))
    assert_counts_close(
        actual, expected_rows("exact_daily_activity", folder), {"active_accounts"}
    )
