"""Numeric bucketing and ordinal encoding."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(
    value: Column, edges: Sequence[float], labels: Sequence[str | None]
) -> Column:
    """Return the value's bucket label, using `edges` as inclusive upper bounds. Null stays null.

    Requires one more label than edges: the last label is for values above all edges.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    bucket = F.when(F.isnull(value), None)
    for edge, label in zip(edges, labels):
        bucket = bucket.when(value <= edge, label)
    return bucket.otherwise(labels[-1])


def ordinal_encode(label: Column | str, labels: Sequence[str]) -> Column:
    """Return the 1-based position of `label` in `labels`, or null if it is not listed."""
    map_args = [
        F.lit(item)
        for ordinal, name in enumerate(labels, 1)
        for item in (name, ordinal)
    ]
    return F.try_element_at(F.create_map(*map_args), label)
