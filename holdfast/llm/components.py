"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and every step is checkpointed. Each node's minimum neighbour is
computed with partial aggregation and joined back from a checkpoint, using a skew join to spread
the edges of high-degree nodes across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.joins import join_skewed
from holdfast.sources.scratch import checkpoint


def _edge_struct(src_col: str, dst_col: str):
    return F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("other"))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    min_neighbour = F.least(F.min("other"), "node").alias("smallest")
    return checkpoint(
        edges.groupBy("node").agg(min_neighbour, F.count("*").alias("degree"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no output row. Duplicate edges, self-loops and edges with a null endpoint are
    ignored.
    """
    src_col, dst_col = edges.columns
    oriented = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    while True:
        oriented = checkpoint(oriented.filter("node > other").distinct())
        bidirectional = oriented.select(
            F.inline(
                F.array(_edge_struct("node", "other"), _edge_struct("other", "node"))
            )
        )
        neighbour_stats = _aggregate_neighbours(bidirectional)
        if not neighbour_stats.filter("smallest < node AND degree > 1").count():
            return oriented.withColumnRenamed("other", "root")

        large_stars = checkpoint(
            join_skewed(
                bidirectional.filter("other > node"), neighbour_stats, "node"
            ).select(F.col("other").alias("node"), F.col("smallest").alias("other"))
        )
        oriented = join_skewed(
            large_stars, _aggregate_neighbours(large_stars), "node"
        ).select(
            F.inline(
                F.array(
                    _edge_struct("node", "smallest"), _edge_struct("other", "smallest")
                )
            )
        )
