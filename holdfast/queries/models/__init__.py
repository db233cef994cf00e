"""Churn models and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import forecast, models
from holdfast.plans.exports import Exports
from holdfast.plans.reporting import log_rows


def _model_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    exports = Exports(spark, folder)
    return exports.customers(*models.CUSTOMER_INPUTS), exports.activity(
        *models.ACTIVITY_INPUTS
    )


def churn_driver_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each risk signal's odds ratio for next-month churn."""
    return models.odds_ratios(*_model_inputs(spark, folder))


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each account's next-month churn probability for the holdout months."""
    predictions = models.predict_churn(*_model_inputs(spark, folder))
    log_rows("held-out months", models.evaluate_predictions(predictions))
    return predictions


def expected_lifetime_by_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate expected account lifetime by engagement level."""
    return forecast.expected_lifetimes(Exports(spark, folder).activity("adoption_rate"))


def mrr_runoff_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast how much current MRR is retained in each of the next twelve months."""
    exports = Exports(spark, folder)
    return forecast.mrr_runoff(exports.customers("status"), exports.activity("mrr"))
