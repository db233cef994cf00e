"""Logistic regression models of next-month churn, fitted with Spark ML."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import calendar_months_between
from holdfast.functions.measures import flag, total
from holdfast.joins import join_large
from holdfast.operators import features
from holdfast.operators.acquisition import ENTRY_PLAN
from holdfast.operators.frames import alias_columns, create_local_frame
from holdfast.operators.segments import PLAN_TIERS
from holdfast.operators.survival import EARLY_MONTHS
from holdfast.sources.scratch import checkpoint

OUTCOME = "cancelled_next_month"
INTERCEPT = "intercept"
CUSTOMER_INPUTS = (
    "signup_date",
    "plan_tier",
    "billing_cycle",
    "discount_pct",
    "status",
    "churn_date",
)
ACTIVITY_INPUTS = ("tenure_month", "adoption_rate", "support_tickets", "nps_score")

HOLDOUT_MONTHS = 7
# Just enough L2 regularisation to keep the predictive model finite when terms are collinear.
RIDGE_PENALTY = 1e-3
# Probabilities that match to this many decimals are treated as ties when estimating ROC AUC.
RANKING_DECIMALS = 5


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients by term, with training set counts. Constant terms have no coefficient."""

    coefficients: Mapping[str, float]
    examples: int
    cancellations: int

    @classmethod
    def fit(
        cls, examples: DataFrame, terms: Sequence[str], estimator: Estimator
    ) -> "LogisticModel":
        """Fit on stored or checkpointed examples; skip fitting unless both classes are present."""
        variation_checks = {term: F.min(term) < F.max(term) for term in terms}
        stats = examples.agg(
            F.count("*"), total(OUTCOME), *alias_columns(variation_checks)
        ).first()
        count, cancellations = stats[:2]
        varying_terms = [term for term in terms if stats[term]]
        if not (varying_terms and 0 < cancellations < count):
            return cls({}, count, cancellations)
        vectors = VectorAssembler(
            inputCols=varying_terms, outputCol="features"
        ).transform(examples)
        fitted = estimator.fit(vectors)
        coefficients = dict(zip(varying_terms, fitted.coefficients.toArray().tolist()))
        return cls({**coefficients, INTERCEPT: fitted.intercept}, count, cancellations)

    def odds_ratio(self, term: str) -> float | None:
        """Return the churn odds ratio per unit of `term`, or None if not fitted or on overflow."""
        try:
            return math.exp(self.coefficients[term])
        except (KeyError, OverflowError):
            return None

    def probability(self) -> Column:
        """Return the predicted probability, or the smoothed base rate if no model was fitted."""
        if not self.coefficients:
            return F.lit((self.cancellations + 1) / (self.examples + 2))
        weighted_terms = [
            F.lit(weight) if term == INTERCEPT else F.col(term) * weight
            for term, weight in self.coefficients.items()
        ]
        return 1 / (1 + F.exp(-sum(weighted_terms)))


def maximum_likelihood() -> Estimator:
    """Return an unpenalised IRLS estimator, which converges in about eight passes."""
    return GeneralizedLinearRegression(family="binomial", labelCol=OUTCOME)


def ridge_regression() -> Estimator:
    """Return an L-BFGS estimator using cached blocks: less precise, far cheaper for many terms."""
    return LogisticRegression(labelCol=OUTCOME, regParam=RIDGE_PENALTY, tol=1e-5)


def _labelled_customer_months(
    customers: DataFrame, activity: DataFrame, terms: Mapping[str, Column | str]
) -> DataFrame:
    """Return known customers' monthly rows with model terms and a label, null in the latest month.

    Rows are checkpointed before unknown IDs are dropped, as those may determine the latest month.
    """
    churns_next_month = (features.churn_flag() == 1) & (
        calendar_months_between("churn_date", "month_start") == 1
    )
    known_customers = customers.select(
        "customer_id", *CUSTOMER_INPUTS, F.lit(True).alias("is_known")
    )
    labelled = checkpoint(
        join_large(activity, known_customers, "customer_id", "left").select(
            "customer_id",
            "month_start",
            "is_known",
            flag(churns_next_month).alias(OUTCOME),
            *alias_columns(terms),
        )
    )
    return (
        labelled.filter("is_known")
        .withColumn(
            "months_to_end",
            calendar_months_between(features.latest_month(labelled), "month_start"),
        )
        .withColumn(OUTCOME, F.when(F.col("months_to_end") > 0, F.col(OUTCOME)))
    )


def odds_ratios(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Estimate each churn signal's unpenalised odds ratio from examples with no missing values.

    Under perfect separation a term has no finite estimate, so its reported ratio is just extreme.
    """
    terms = {
        **{name: name for name in (*ACTIVITY_INPUTS, "discount_pct")},
        "annual": flag(F.col("billing_cycle") == features.ANNUAL),
        "starter": flag(F.col("plan_tier") == ENTRY_PLAN),
    }
    activity_inputs = activity.select("customer_id", "month_start", *ACTIVITY_INPUTS)
    examples = _labelled_customer_months(customers, activity_inputs, terms).dropna(
        subset=[OUTCOME, *terms]
    )
    model = LogisticModel.fit(examples, list(terms), maximum_likelihood())
    return create_local_frame(
        customers.sparkSession,
        [
            (term, model.odds_ratio(term), model.examples, model.cancellations)
            for term in (*terms, INTERCEPT)
        ],
        "term string, odds_ratio double, examples bigint, cancellations bigint",
    )


def _clip(column: str, low: float, high: float) -> Column:
    return F.when(
        F.isnotnull(column), F.least(F.greatest(column, F.lit(low)), F.lit(high))
    )


def _with_trailing_means(activity: DataFrame) -> DataFrame:
    """Clip the monthly signals to their plausible ranges and add their trailing means."""
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    trailing_window = customer_window.rowsBetween(
        1 - features.FINAL_WINDOW_MONTHS, Window.currentRow
    )
    signals = {
        "adoption": _clip("adoption_rate", 0.0, 1.0),
        "tickets": _clip("support_tickets", 0.0, 10.0),
        "nps": _clip("nps_score", 0.0, 10.0),
    }
    return activity.select(
        "customer_id", "month_start", *alias_columns(signals)
    ).withColumns(
        {
            "months_active": F.row_number().over(customer_window),
            **{f"recent_{name}": F.avg(name).over(trailing_window) for name in signals},
        }
    )


def _predictors() -> dict[str, Column]:
    """Build features without look-ahead, imputing null signals with a trailing mean or default."""
    age = F.greatest(
        calendar_months_between("month_start", "signup_date") + 1, "months_active"
    )
    is_annual = F.col("billing_cycle") == features.ANNUAL
    predictors = {
        "log_age": F.log(age),
        "is_new": flag(age <= EARLY_MONTHS),
        "annual": flag(is_annual),
        "renewal_due": flag(is_annual & (age % 12 == 0)),
        "discount": F.coalesce(_clip("discount_pct", 0.0, 100.0), F.lit(0.0)),
        **{
            f"on_{tier.lower()}": flag(F.col("plan_tier") == tier)
            for tier in PLAN_TIERS
        },
    }
    for name, default in {"adoption": 0.5, "tickets": 0.0, "nps": 7.0}.items():
        predictors[f"{name}_lately"] = F.coalesce(f"recent_{name}", F.lit(default))
        predictors[f"{name}_now"] = F.coalesce(name, f"recent_{name}", F.lit(default))
    return predictors


def predict_churn(
    customers: DataFrame, activity: DataFrame, holdout_months: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Train on earlier months and predict churn probability for each row in the holdout months."""
    predictors = _predictors()
    examples = _labelled_customer_months(
        customers, _with_trailing_means(activity), predictors
    )
    is_holdout = F.col("months_to_end") < holdout_months
    model = LogisticModel.fit(
        examples.filter(~is_holdout), list(predictors), ridge_regression()
    )
    return examples.filter(is_holdout).select(
        "customer_id",
        "month_start",
        OUTCOME,
        model.probability().alias("churn_probability"),
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Summarise labelled predictions in one row: ROC AUC and predicted versus observed churn rate.

    AUC is estimated from a histogram of binned probabilities to avoid sorting the predictions.
    """
    bins = (
        predictions.filter(F.isnotnull(OUTCOME))
        .groupBy(
            F.floor(F.col("churn_probability") * 10**RANKING_DECIMALS).alias("bin")
        )
        .agg(
            F.sum(OUTCOME).alias("left"),
            F.sum(1 - F.col(OUTCOME)).alias("stayed"),
            F.sum("churn_probability").alias("expected"),
        )
    )
    negatives_below = F.sum("stayed").over(Window.orderBy("bin")) - F.col("stayed") / 2
    positives = total("left")
    negatives = total("stayed")
    concordant_pairs = F.sum(F.col("left") * F.col("outranked"))
    return bins.withColumn("outranked", negatives_below).agg(
        (positives + negatives).alias("examples"),
        positives.alias("cancellations"),
        F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "estimated_roc_auc"
        ),
        F.try_divide(F.sum("expected"), positives + negatives).alias(
            "mean_probability"
        ),
        F.try_divide(positives, positives + negatives).alias("observed_rate"),
    )
