"""Logging helpers for jobs. Only a bounded number of rows is collected to the driver."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

log = logging.getLogger("holdfast")


def format_metrics(metrics: Mapping) -> str:
    """Format metrics as comma-separated `name=value` pairs."""
    return ", ".join(f"{name}={value}" for name, value in metrics.items())


def log_rows(
    title: str, df: DataFrame, limit: int = 20, level: int = logging.INFO
) -> None:
    """Log the first `limit` rows of a DataFrame, one per line."""
    for row in df.take(limit):
        log.log(level, "%s: %s", title, format_metrics(row.asDict()))
