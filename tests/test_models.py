"""Validate models and forecasts against brute-force results and holdout months."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast.operators import forecast, models
from holdfast.operators.frames import create_local_frame
from holdfast.plans.exports import Exports
from holdfast.queries import models as queries
from tests.support import (
    assert_same_rows,
    expected_rows,
    month,
    collect_rows,
    collect_sorted_tuples,
)

SIGNALS = [
    "adoption_rate",
    "support_tickets",
    "nps_score",
    "tenure_month",
    "discount_pct",
]


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def add_months(start_date: date, months: int) -> date:
    year, month_index = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month_index + 1, 1)


def customer_months(folder: str) -> list[dict]:
    """Return known customers' monthly rows. The churn label `left` is None in the latest month."""
    customers = {
        row["customer_id"]: row for row in expected_rows("clean_customers", folder)
    }
    activity = expected_rows("clean_activity", folder)
    latest_month = max((row["month_start"] for row in activity), default=None)
    rows = [
        customers[row["customer_id"]] | row
        for row in activity
        if row["customer_id"] in customers
    ]
    for row in rows:
        last_active_month = (
            row["status"] == "Churned"
            and row["churn_date"]
            and add_months(row["churn_date"], -1)
        )
        row["left"] = (
            None
            if row["month_start"] == latest_month
            else int(last_active_month == row["month_start"])
        )
        row["held_out"] = add_months(row["month_start"], 7) > latest_month
    return rows


def roc_auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    churned = np.array(labels) == 1
    return (ranks[churned].mean() - (churned.sum() + 1) / 2) / (~churned).sum()


def test_odds_ratios_are_null_without_training_data(spark, empty_folder):
    rows = collect_sorted_tuples(queries.churn_driver_model(spark, empty_folder))
    assert len(rows) == 8 and {row[1:] for row in rows} == {(None, 0, 0)}


@pytest.mark.parametrize(
    "estimator", [models.maximum_likelihood, models.ridge_regression]
)
def test_fit_handles_separable_collinear_and_constant_features(spark, estimator):
    rows = [(int(x > 4), x, 2 * x, 1.0) for x in map(float, range(10))]
    train_df = create_local_frame(
        spark, rows, f"{models.OUTCOME} int, x double, twice double, one double"
    )
    model = models.LogisticModel.fit(train_df, ["x", "twice", "one"], estimator())
    assert model.odds_ratio("one") is None
    assert all(
        0 <= prob <= 1 for (prob,) in train_df.select(model.probability()).collect()
    )


def test_predictions_do_not_leak_future_data(spark, sample_folder):
    exports = Exports(spark, sample_folder)
    cutoff = month("2024-08")
    customers = exports.customers()
    activity = exports.activity()
    is_after_cutoff = F.col("month_start") > cutoff
    perturbed_activity = activity.withColumn(
        "adoption_rate", F.when(is_after_cutoff, 0.0).otherwise(F.col("adoption_rate"))
    )
    perturbed_customers = customers.withColumn(
        "status",
        F.when(F.col("churn_date") > cutoff, "Active").otherwise(F.col("status")),
    )

    def collect_through_cutoff(predictions):
        return collect_rows(predictions.where(~is_after_cutoff).drop(models.OUTCOME))

    assert_same_rows(
        collect_through_cutoff(
            models.predict_churn(perturbed_customers, perturbed_activity)
        ),
        collect_through_cutoff(models.predict_churn(customers, activity)),
    )


def test_state_without_observed_transitions_is_absorbing(spark):
    rows = [
        ("A", month("2024-01"), 0.1),
        ("A", month("2024-02"), 0.9),
        ("B", month("2024-01"), 0.1),
    ]
    activity = create_local_frame(
        spark, rows, "customer_id string, month_start date, adoption_rate double"
    )
    assert collect_sorted_tuples(forecast.expected_lifetimes(activity)) == [
        ("high", 0, None, 1, 100.0, 24.0),
        ("low", 2, 50.0, 0, 50.0, 12.0),
    ]
