"""Compare salted joins with standard joins."""

import pytest
from pyspark.sql import functions as F

from holdfast.joins import BROADCAST_LIMIT_BYTES, join_large, join_skewed, look_up
from holdfast.session import SHUFFLE_PARTITIONS
from tests.support import collect_sorted_tuples

ROW_COUNT = 1800


@pytest.fixture(scope="module")
def tables(spark):
    """Return skewed join inputs, with AQE disabled so Spark does not split skewed partitions.

    A third of the left rows share one hot key and another third have a null key.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(SHUFFLE_PARTITIONS, "24")
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    left = session.range(ROW_COUNT, numPartitions=16).selectExpr(
        key_expr, "'x' AS salt", "id"
    )
    right = session.range(1000).selectExpr(
        "int(id DIV 2) AS key", "'x' AS salt", "-id AS value"
    )
    return left, right


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(tables, how):
    salted, unsalted = (
        join(*tables, ["key", "salt"], how) for join in (join_skewed, join_large)
    )
    assert salted.dtypes == unsalted.dtypes
    assert collect_sorted_tuples(salted) == collect_sorted_tuples(unsalted)


def test_salting_spreads_hot_key_across_partitions(tables):
    def get_max_partition_rows(join):
        partition_ids = join(*tables, "key", "left").select(
            F.spark_partition_id().alias("task")
        )
        return partition_ids.groupBy("task").count().agg(F.max("count")).first()[0]

    assert get_max_partition_rows(join_large) >= ROW_COUNT / 3
    assert get_max_partition_rows(join_skewed) < ROW_COUNT / 5


@pytest.mark.parametrize(
    "limit, join", [(BROADCAST_LIMIT_BYTES, "Broadcast"), (0, "SortMerge")]
)
def test_lookup_matches_left_join_with_and_without_broadcast(
    tables, capsys, limit, join
):
    df, lookup_df = tables[0], tables[1].drop("salt")
    actual = look_up(df, lookup_df, "key", limit)
    actual.explain()
    assert join in capsys.readouterr().out
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        join_large(df, lookup_df, "key", "left")
    )


def test_salted_join_returns_no_rows_for_empty_input(tables):
    left, right = tables
    assert join_skewed(left.limit(0), right, "key").count() == 0


def test_rejects_join_types_that_would_duplicate_unmatched_right_rows(tables):
    with pytest.raises(ValueError):
        join_skewed(*tables, "key", "full")
