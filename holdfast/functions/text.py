"""Null marker handling and label normalization."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that the source systems use for missing values. Matching is case-sensitive.
NULL_MARKERS = ("", "n/a", "N/A", "NA", "null", "None")

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


@cache
def blank_to_null(name: str) -> Column:
    """Replace null markers with null, leaving other values untrimmed."""
    return F.expr(
        f"IF(trim({quoted(name)}) IN ({_NULL_MARKERS_SQL}), NULL, {quoted(name)})"
    )


@cache
def strip_to_null(name: str) -> Column:
    """Trim surrounding spaces and replace null markers with null."""
    return F.trim(blank_to_null(name))


def map_labels(label: Column, aliases: Mapping[str, str]) -> Column:
    """Map the labels in `aliases` to their canonical values, leaving the others unchanged."""
    mapped = label
    for alias, canonical in aliases.items():
        mapped = F.when(label == alias, canonical).otherwise(mapped)
    return mapped
