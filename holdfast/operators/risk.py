"""An explainable churn risk score.

Each signal is clipped to its 5th and 95th percentiles and min-max scaled to 0-1, so that neither
its units nor outliers dominate the score. The score is the weighted sum of the scaled signals.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.bands import bucketize, ordinal_encode
from holdfast.functions.dates import calendar_months_between
from holdfast.functions.measures import (
    THRESHOLD_DECIMALS,
    round_for_comparison,
    percent,
    total,
)
from holdfast.joins import join_large
from holdfast.operators import features
from holdfast.operators.frames import explode_records
from holdfast.operators.quantiles import (
    Quantiles,
    count_values,
    exact_quantiles,
    approx_quantiles_agg,
)
from holdfast.operators.ranking import with_ntile
from holdfast.sources.scratch import checkpoint
from holdfast.sources.warehouse import store_with_metrics

# `exact_quantiles` or `approximate_quantiles`.
QuantileMethod = Callable[..., Quantiles]

# Signal weights. A negative weight means that higher values reduce risk.
WEIGHTS = {
    "final_adoption": -2.0,
    "final_tickets": 1.0,
    "final_nps": -1.2,
    "final_mrr": 1.0,
    "tenure_months": -0.8,
    "discount_pct": 0.6,
}
CLIP_PROBABILITIES = (0.05, 0.95)
# Scaled value used for missing or constant signals.
NEUTRAL = 0.5
RISK_BANDS = ("Low risk", "Medium risk", "High risk")
LOW_RISK, _, HIGH_RISK = RISK_BANDS

# Account attributes included in the published table alongside the signals.
ACCOUNT_ATTRIBUTES = (
    "plan_tier",
    "region",
    "industry",
    "acquisition_channel",
    "billing_cycle",
    "company_size",
    "signup_date",
)
SIGNAL_COLUMNS = (
    "tenure_months",
    "final_mrr",
    "final_adoption",
    "final_tickets",
    "final_nps",
    "discount_pct",
)


@dataclass(frozen=True)
class Scale:
    """Signal weights, with clipping bounds fitted to a population of accounts."""

    weights: Mapping[str, float]
    bounds: Quantiles

    @classmethod
    def fit(
        cls,
        accounts: DataFrame,
        weights: Mapping[str, float] = WEIGHTS,
        quantiles: QuantileMethod = exact_quantiles,
        counts: Mapping[str, int] | None = None,
    ) -> "Scale":
        """Fit the clipping bounds. `accounts` must be stored or checkpointed."""
        return cls(
            weights, quantiles(accounts, list(weights), CLIP_PROBABILITIES, counts)
        )

    def scaled(self, signal: str) -> Column:
        """Clip the signal to its bounds and scale it to 0-1."""
        low, high = self.bounds[signal]
        if low is None or round(low, THRESHOLD_DECIMALS) == round(
            high, THRESHOLD_DECIMALS
        ):
            return F.lit(NEUTRAL)
        clipped = F.least(F.greatest(signal, F.lit(low)), F.lit(high))
        # `greatest` and `least` skip nulls, so check for null on the unclipped value.
        return F.when(F.isnull(signal), NEUTRAL).otherwise(
            (clipped - low) / (high - low)
        )

    def score(self) -> Column:
        """Return the risk score, rounded so that equivalent accounts get equal scores."""
        first, *rest = [
            self.scaled(signal) * weight for signal, weight in self.weights.items()
        ]
        return F.round(sum(rest, first), THRESHOLD_DECIMALS)


def active_base(accounts: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Select the non-churned accounts with their signals and the given attributes."""
    return accounts.filter("churn_flag = 0").select(
        "customer_id", *attributes, *SIGNAL_COLUMNS
    )


def _score_and_count(
    accounts: DataFrame, weights: Mapping[str, float], quantiles: QuantileMethod
) -> tuple[DataFrame, int]:
    """Return the scored accounts and their row count.

    The input is stored in a columnar format and counted during the write, so later passes read
    only the signal columns.
    """
    count_exprs = {signal: count_values(signal) for signal in weights} | {
        "_rows": F.count("*")
    }
    stored, counts = store_with_metrics(accounts, count_exprs)
    score = Scale.fit(stored, weights, quantiles, counts).score()
    return stored.withColumn("risk_score", score), counts["_rows"]


def with_score(
    accounts: DataFrame,
    weights: Mapping[str, float] = WEIGHTS,
    quantiles: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Add `risk_score` using bounds fitted to these accounts. The result is cheap to reread."""
    return _score_and_count(accounts, weights, quantiles)[0]


def with_quantile_bands(
    scored: DataFrame,
    labels: Sequence[str] = RISK_BANDS,
    quantiles: QuantileMethod = exact_quantiles,
    counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add `risk_band` by binning scores at quantiles, so that equal scores share a band."""
    probabilities = [Fraction(i, len(labels)) for i in range(1, len(labels))]
    edges = quantiles(scored, ["risk_score"], probabilities, counts)["risk_score"]
    return scored.withColumn("risk_band", bucketize(F.col("risk_score"), edges, labels))


def with_equal_bands(
    scored: DataFrame, labels: Sequence[str] = RISK_BANDS
) -> DataFrame:
    """Add `risk_band_id` and `risk_band` for equal-sized bands, breaking ties by customer ID."""
    banded = with_ntile(
        scored, ["risk_score", "customer_id"], len(labels), "risk_band_id"
    )
    return banded.withColumn("risk_band", F.elt("risk_band_id", *map(F.lit, labels)))


def score_and_band(
    accounts: DataFrame,
    weights: Mapping[str, float] = WEIGHTS,
    quantiles: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Add `risk_score` and `risk_band`; `quantiles` selects the exact or approximate method."""
    scored, row_count = _score_and_count(accounts, weights, quantiles)
    return with_quantile_bands(
        scored, quantiles=quantiles, counts={"risk_score": row_count}
    )


def risk_scores(accounts: DataFrame) -> DataFrame:
    """Build the published table of scored active accounts."""
    return score_and_band(active_base(accounts, ACCOUNT_ATTRIBUTES))


def _pct_of_total(metric: str) -> Column:
    """Return each band's percentage of the total. The global window has only one row per band."""
    return percent(metric, F.sum(metric).over(Window.partitionBy()))


def band_summary(scored: DataFrame) -> DataFrame:
    """Aggregate account counts, MRR and signal means by risk band."""
    bands = scored.groupBy("risk_band").agg(
        F.count("*").alias("customers"),
        total("final_mrr").alias("total_mrr"),
        F.avg("risk_score").alias("avg_score"),
        F.avg("final_adoption").alias("avg_adoption"),
        F.avg("final_nps").alias("avg_nps"),
        F.avg("final_tickets").alias("avg_tickets"),
    )
    return bands.withColumn("share_of_active_mrr", _pct_of_total("total_mrr"))


def signal_bounds(
    accounts: DataFrame, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Return each signal's weight, exact bounds, and counts of missing and clipped values."""
    stored = checkpoint(accounts.select(*weights))
    scaler = Scale.fit(stored, weights)

    def build_signal_stats(signal: str) -> dict[str, Column]:
        low, high = (F.lit(bound).cast("double") for bound in scaler.bounds[signal])
        rounded_value, rounded_low, rounded_high = (
            F.round(column, THRESHOLD_DECIMALS) for column in (signal, low, high)
        )
        return {
            "signal": F.lit(signal),
            "weight": F.lit(float(weights[signal])),
            "n": F.count(signal),
            "missing": F.count_if(F.isnull(signal)),
            "lo": low,
            "hi": high,
            "below_lo": F.count_if(rounded_value < rounded_low),
            "above_hi": F.count_if(rounded_value > rounded_high),
        }

    return stored.agg(explode_records(map(build_signal_stats, weights)))


def estimated_signal_bounds(
    accounts: DataFrame, signals: Sequence[str] = tuple(WEIGHTS)
) -> DataFrame:
    """Estimate each signal's bounds with a single-pass sketch, without materializing the input."""
    sketches = explode_records(
        {
            "signal": F.lit(name),
            "n": F.count(name),
            "bounds": approx_quantiles_agg(name, CLIP_PROBABILITIES),
        }
        for name in signals
    )
    return accounts.agg(sketches).selectExpr(
        "signal", "n", "bounds[0] AS lo", "bounds[1] AS hi"
    )


def score_contributions(
    accounts: DataFrame, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Return score contributions, with one row per account and signal.

    Rank 1 is the signal that raises the score most relative to neutral. Signals are sorted in an
    array within each account's row to avoid a shuffle.
    """
    stored = checkpoint(accounts)
    scaler = Scale.fit(stored, weights)
    drivers = [
        F.struct(
            round_for_comparison((NEUTRAL - F.col(f"_{signal}")) * weight).alias(
                "relief"
            ),
            F.lit(signal).alias("signal"),
            F.col(signal).cast("double").alias("signal_value"),
            F.round(f"_{signal}", THRESHOLD_DECIMALS).alias("scaled"),
            F.round(F.col(f"_{signal}") * weight, THRESHOLD_DECIMALS).alias(
                "contribution"
            ),
        )
        for signal, weight in weights.items()
    ]
    return (
        stored.withColumns({f"_{signal}": scaler.scaled(signal) for signal in weights})
        .select(
            "customer_id",
            F.posexplode(F.sort_array(F.array(*drivers))).alias("place", "part"),
        )
        .selectExpr("customer_id", "part.*", "place + 1 AS driver_rank")
        .drop("relief")
    )


def top_accounts(scored: DataFrame, count: int = 200) -> DataFrame:
    """Rank the top `count` accounts by descending risk. The limit is applied before the window."""
    order_by = [F.desc("risk_score"), F.asc("customer_id")]
    position = F.row_number().over(Window.orderBy(*order_by))
    return (
        scored.orderBy(*order_by).limit(count).select(position.alias("position"), "*")
    )


def attach_bands(accounts: DataFrame, scored: DataFrame) -> DataFrame:
    """Left join the active accounts to their risk bands from the scored table."""
    bands = scored.select("customer_id", "risk_band")
    return join_large(accounts.filter("churn_flag = 0"), bands, "customer_id", "left")


def renewal_watchlist(
    scored: DataFrame, as_of_date: Column, days: int = 90
) -> DataFrame:
    """Return the scored annual contracts due for renewal within `days` days of `as_of_date`."""

    def get_anniversary(years: Column) -> Column:
        return F.add_months("signup_date", years * 12)

    years = F.greatest(F.year("_today") - F.year("signup_date"), F.lit(1))
    renewal_number = F.when(get_anniversary(years) > F.col("_today"), years).otherwise(
        years + 1
    )
    return (
        scored.filter(F.col("billing_cycle") == features.ANNUAL)
        .withColumn("_today", as_of_date)
        .withColumn("renewal_number", renewal_number)
        .withColumn("renewal_date", get_anniversary(F.col("renewal_number")))
        .select(
            "customer_id",
            "renewal_date",
            "renewal_number",
            F.datediff("renewal_date", "_today").alias("days_to_renewal"),
            "plan_tier",
            "final_mrr",
            "risk_score",
            "risk_band",
        )
        .filter(F.col("days_to_renewal") <= days)
    )


def backtest(customers: DataFrame, activity: DataFrame, months: int = 6) -> DataFrame:
    """Score accounts active `months` ago on point-in-time data and report later churn by band."""
    cutoff = F.add_months(features.latest_month(activity), -months)
    accounts = features.with_behaviour(
        customers, activity.filter(F.col("month_start") <= cutoff)
    )
    months_to_churn = calendar_months_between("churn_date", "last_month")
    has_churned = (F.col("churn_flag") == 1) & months_to_churn.between(1, months)
    cohort = accounts.filter(F.col("last_month") == cutoff).select(
        *WEIGHTS, has_churned.alias("has_left")
    )
    bands = (
        score_and_band(cohort)
        .groupBy("risk_band")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("has_left").alias("churned"),
            percent(F.count_if("has_left"), F.count("*")).alias("churn_pct"),
            total("final_mrr").alias("mrr_at_cutoff"),
            total("final_mrr", where=F.col("has_left")).alias("mrr_lost"),
        )
    )
    return bands.withColumn(
        "lift", F.try_divide(_pct_of_total("churned"), _pct_of_total("customers"))
    )


def band_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the risk band transition for every account scored in either table."""
    old = before.selectExpr(
        "customer_id", "risk_score AS old_score", "risk_band AS old_band"
    )
    new = after.selectExpr(
        "customer_id", "risk_score AS new_score", "risk_band AS new_band"
    )
    band_delta = ordinal_encode("new_band", RISK_BANDS) - ordinal_encode(
        "old_band", RISK_BANDS
    )
    movement = (
        F.when(F.isnull("old_band"), "entered")
        .when(F.isnull("new_band"), "left")
        .when(band_delta > 0, "up")
        .when(band_delta < 0, "down")
        .otherwise("same")
    )
    return old.join(new, "customer_id", "full").withColumn("movement", movement)
