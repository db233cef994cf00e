"""Helpers for building small document tables, and edge cases that every operator must handle."""

from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.frames import create_local_frame

# Synthetic test data: null, empty, blank, duplicate, unusual and very long texts.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "12 + 34 = 46"),
    (905, "the same row comes twice in the table"),
    (905, "the same row comes twice in the table"),
    (None, "a text without an id"),
    (906, "\0İß 中文 \U0001f600 é  "),
    (907, " ".join(f"word{i % 997} of the text" for i in range(30_000))),
    (908, "x" * 300_000),
]
# Names that operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "block bucket fields fingerprint first host ids key label length node number paths place root "
    "row salt score signatures spans statistics"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows with extra conflicting columns."""
    return with_conflicting_columns(
        create_local_frame(spark, rows, "doc_id long, text string").coalesce(3)
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def naive_component_ids(ids: Sequence, has_edge) -> list:
    """Return the smallest ID in each node's connected component by checking all index pairs."""
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    nodes = [
        (label, node_id) for label, node_id in zip(labels, ids) if node_id is not None
    ]
    return [
        min(
            (node_id for node_label, node_id in nodes if node_label == label),
            default=None,
        )
        for label in labels
    ]
