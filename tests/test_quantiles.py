from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.operators import quantiles
from holdfast.operators.frames import create_local_frame
from holdfast.sources.scratch import checkpoint

PROBABILITIES = [0.0, 0.05, Fraction(1, 3), 0.95, 1.0]


@pytest.fixture(scope="module")
def columns():
    rng, size = np.random.default_rng(3), 60_001
    return {
        "spread": rng.lognormal(0, 8, size) * rng.choice([-1, 1], size),
        "a_third_tied": np.where(rng.random(size) < 0.4, 0.25, rng.random(size)),
        "constant": np.full(size, 7.0),
        "whole": rng.integers(0, 25, size),
    }


@pytest.fixture(scope="module")
def frame(spark, columns):
    return checkpoint(spark.createDataFrame(pa.table(columns)).repartition(7))


def assert_exact_quantiles(actual, columns):
    for name, values in columns.items():
        expected = np.quantile(values, list(map(float, PROBABILITIES)))
        assert actual[name] == pytest.approx(expected, rel=1e-9), name


@pytest.mark.parametrize("sort_limit", [quantiles.SORT_LIMIT, 100])
def test_exact_quantiles_match_numpy(frame, columns, sort_limit):
    actual = quantiles.exact_quantiles(
        frame, list(columns), PROBABILITIES, sort_limit=sort_limit
    )
    assert_exact_quantiles(actual, columns)


def test_quantiles_remain_exact_with_low_sketch_accuracy(frame, columns, monkeypatch):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 50)
    assert_exact_quantiles(
        quantiles.exact_quantiles(frame, list(columns), PROBABILITIES, sort_limit=20),
        columns,
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6), max_size=12
    )
)
def test_exact_quantiles_handle_small_inputs_with_ties_and_nulls(spark, values):
    df = create_local_frame(spark, zip([*values, float("nan")]), "x double")
    actual = quantiles.exact_quantiles(df, ["x"], [0.05, 0.5], sort_limit=1)["x"]
    non_null = [value for value in values if value is not None]
    assert actual == (
        pytest.approx(np.quantile(non_null, [0.05, 0.5])) if non_null else [None, None]
    )


def test_approximate_quantiles_are_within_rank_error(frame, columns):
    actual = quantiles.approximate_quantiles(frame, list(columns), [0.05, 0.95])
    rank_error = 2 / quantiles.SKETCH_ACCURACY
    for name, values in columns.items():
        for estimate, probability in zip(actual[name], [0.05, 0.95]):
            lower, upper = np.quantile(
                values, [probability - rank_error, probability + rank_error]
            )
            assert lower <= estimate <= upper
