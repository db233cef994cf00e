"""Segment churn compared with peer accounts that match on all other dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.display import NOT_AVAILABLE
from holdfast.functions.measures import total
from holdfast.joins import join_large
from holdfast.operators.frames import explode_records
from holdfast.sources.scratch import checkpoint

DIMENSIONS = ("plan_tier", "billing_cycle", "acquisition_channel", "company_size")


def like_for_like_churn(
    accounts: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compare each segment's cancellations with those expected at peer and overall churn rates.

    Peers are at risk in the same tenure month and match on all other dimensions. A ratio above 1
    means excess churn. Accounts are pre-aggregated by segments and tenure before exploding months.
    """
    month = F.explode(F.sequence(F.lit(1), "tenure_months")).alias("month")
    strata = checkpoint(
        accounts.filter("tenure_months > 0")
        .fillna(NOT_AVAILABLE, list(dimensions))
        .groupBy(*dimensions, "tenure_months")
        .agg(F.count("*").alias("customers"), F.sum("churn_flag").alias("churned"))
        .select("*", month)
        .groupBy(*dimensions, "month")
        .agg(
            F.sum("customers").alias("at_risk"),
            total("churned", where=F.col("month") == F.col("tenure_months")).alias(
                "leaving"
            ),
        )
    )
    memberships = explode_records(
        {
            "dimension": F.lit(dimension),
            "segment": F.col(dimension),
            "others": F.array(*[other for other in dimensions if other != dimension]),
        }
        for dimension in dimensions
    )
    segments = strata.select("month", "at_risk", "leaving", memberships)
    peer_keys = ["dimension", "others", "month"]
    churn_rate = F.sum("leaving") / F.sum("at_risk")
    peer_rates = segments.groupBy(peer_keys).agg(churn_rate.alias("peer_rate"))
    return (
        join_large(segments, peer_rates, peer_keys)
        .groupBy("dimension", "segment")
        .agg(
            F.sum("at_risk").alias("months_at_risk"),
            F.sum("leaving").alias("cancelled"),
            F.sum(F.col("at_risk") * F.col("peer_rate")).alias("expected"),
        )
        .withColumns(
            {
                "adjusted_ratio": F.try_divide("cancelled", "expected"),
                "crude_ratio": F.try_divide(
                    F.expr("cancelled / months_at_risk"),
                    strata.agg(churn_rate).scalar(),
                ),
            }
        )
    )
