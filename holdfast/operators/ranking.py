"""Compute row numbers, ranks and ntiles without moving a large table to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.joins import join_large
from holdfast.sources.scratch import checkpoint

# Tables of up to this many rows are ranked with a plain window function.
MAX_SINGLE_TASK_ROWS = 200_000


def _with_global_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global row number, `_position`, from 1 to `_total`.

    `order_by` must define a total order, which keeps partitions balanced. Rows are
    range-partitioned and sorted once. Each position is the row number within its partition plus
    the row counts of preceding partitions, so only those counts pass through a single task.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    preceding_rows = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.min("_slot").alias("_first_slot"))
        .select(
            "_range",
            (preceding_rows + 1 - F.col("_first_slot")).alias("_shift"),
            F.sum("_rows").over(Window.partitionBy()).alias("_total"),
        )
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    joined = partitioned.join(F.broadcast(offsets), "_range")
    return joined.withColumn("_position", F.col("_slot") + F.col("_shift"))


def _with_first_position(numbered: DataFrame, key: str) -> DataFrame:
    """Add `_first`, the minimum `_position` among rows with the same non-null key.

    The key may be heavily skewed, so the join key also includes the range partition ID.
    """
    min_position = F.min(F.min("_position")).over(Window.partitionBy(key))
    first_positions = numbered.groupBy(key, "_range").agg(min_position.alias("_first"))
    return join_large(numbered, first_positions, [key, "_range"], "left")


def with_ranks(
    df: DataFrame,
    metrics: Mapping[str, Column],
    key: str,
    one_task_rows: int = MAX_SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add an ascending SQL RANK column for each metric; null values get a null rank.

    `key` must uniquely identify each row. Negate a metric to rank in descending order.
    """
    ranked = checkpoint(df)
    is_small = ranked.count() <= one_task_rows
    for name, metric in metrics.items():
        columns = ranked.columns
        order_by = F.asc_nulls_last("_figure")
        rows = ranked.withColumn("_figure", metric)
        if is_small:
            rank = F.rank().over(Window.orderBy(order_by))
            rows = rows.withColumn("_first", F.when(F.isnotnull("_figure"), rank))
        else:
            rows = _with_first_position(
                _with_global_position(rows, [order_by, key]), "_figure"
            )
        ranked = rows.select(*columns, F.col("_first").cast("int").alias(name))
    return ranked


def with_position_in_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    output_col: str,
    one_task_rows: int = MAX_SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add a 1-based row number within groups of any size. `order_by` must be a total order."""
    rows = checkpoint(df)
    if rows.count() <= one_task_rows:
        position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
        return rows.withColumn(output_col, position.cast("int"))
    numbered = _with_first_position(
        _with_global_position(rows, [group_col, *order_by]), group_col
    )
    position = (F.col("_position") - F.col("_first") + 1).cast("int")
    return numbered.select(*df.columns, position.alias(output_col))


def with_ntile(
    df: DataFrame, order_by: Sequence[Column | str], num_tiles: int, output_col: str
) -> DataFrame:
    """Add a 1-based SQL NTILE column. Tile sizes differ by at most one, larger tiles first."""
    tile = F.lit(1)
    for tile_number in range(1, num_tiles):
        tile_end = F.expr(
            f"{tile_number} * (_total DIV {num_tiles}) + least({tile_number}, _total % {num_tiles})"
        )
        tile = tile + (F.col("_position") > tile_end).cast("int")
    return _with_global_position(df, order_by).select(
        *df.columns, tile.alias(output_col)
    )
