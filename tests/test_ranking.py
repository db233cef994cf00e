"""Compare range-partitioned ranking operators with standard window functions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.operators import ranking
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame in which half the scores are tied.

    Partition coalescing is disabled so the range partitions are not merged into one.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    score_expr = (
        "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 7 > 0 THEN hash(id) % 40 END AS score"
    )
    return session.range(500).selectExpr(
        "id", score_expr, "string(least(id % 5, 2)) AS team"
    )


@pytest.mark.parametrize("count", [0, 1, 2, 7, 500])
def test_with_ntile_matches_window_ntile(rows, count):
    subset = rows.filter(F.col("id") < count)
    expected = subset.withColumn("tile", F.ntile(3).over(Window.orderBy("score", "id")))
    assert collect_sorted_tuples(
        ranking.with_ntile(subset, ["score", "id"], 3, "tile")
    ) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("one_task_rows", [0, ranking.MAX_SINGLE_TASK_ROWS])
def test_with_ranks_matches_brute_force_ranking(rows, one_task_rows):
    rank_exprs = {"up": F.col("score"), "down": -F.col("score")}
    ranked = ranking.with_ranks(rows, rank_exprs, "id", one_task_rows).collect()
    scores = [row.score for row in ranked if row.score is not None]
    assert len(ranked) == 500
    for row in ranked:
        if row.score is None:
            assert (row.up, row.down) == (None, None)
        else:
            assert row.up == 1 + sum(score < row.score for score in scores)
            assert row.down == 1 + sum(score > row.score for score in scores)


@pytest.mark.parametrize("one_task_rows", [0, ranking.MAX_SINGLE_TASK_ROWS])
def test_row_numbers_restart_in_each_group(rows, one_task_rows):
    order_by = [F.desc("score"), "id"]
    numbered = ranking.with_position_in_group(
        rows, "team", order_by, "place", one_task_rows
    )
    row_number = F.row_number().over(Window.partitionBy("team").orderBy(*order_by))
    assert collect_sorted_tuples(numbered) == collect_sorted_tuples(
        rows.withColumn("place", row_number)
    )


def test_large_group_stays_distributed_across_partitions(rows):
    single_group = rows.withColumn("team", F.lit("all"))
    numbered = ranking.with_position_in_group(
        single_group, "team", ["id"], "place", one_task_rows=0
    )
    partition_sizes = Counter(
        row.task
        for row in numbered.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) <= 250
