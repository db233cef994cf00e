"""Join helpers that choose a strategy without relying on the planner's size estimates.

Spark estimates table sizes from file sizes. The exports compress so well that it would treat a
fact table with millions of rows as small enough to broadcast.
"""

import math
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 2**20
# Per-value memory overhead in a broadcast hash table.
_BYTES_PER_VALUE = 48
# Hash buckets per task. Salting replicates at most about 1/16 of a table with uniform keys.
_SLOTS_PER_TASK = 16
# The Bloom filter uses one 64-bit word per four keys, capped at a size that is safe to broadcast.
# Above 32 keys per word, its false positive rate is too high to filter out most rows.
_MAX_WORDS = 2**20
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32


def _key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    # Cast to a common type, because equal numbers of different widths hash differently.
    common_types = left.select(*keys).union(right.select(*keys)).dtypes
    return F.xxhash64(*[F.col(name).cast(dtype) for name, dtype in common_types])


def join_large(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the input, never broadcasting either.

    A side that was last grouped by the join keys is not shuffled again.
    """
    return left.join(right.hint("merge"), on if isinstance(on, str) else list(on), how)


def join_skewed(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left `join_large`, salting skewed left-side keys, including null.

    Left keys are first counted per hash bucket, so they should be materialized or cheap to read.
    Buckets above the average row count per task are split across tasks, and their right rows are
    replicated. The salt comes from the source partition ID, which is stable across task retries.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins can be salted")
    keys = [on] if isinstance(on, str) else list(on)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    bucket = F.pmod(
        _key_hash(left, right, keys), F.lit(_SLOTS_PER_TASK * num_partitions)
    ).cast("int")
    counts = dict(left.groupBy(bucket).count().collect())
    rows_per_task = math.ceil(sum(counts.values()) / num_partitions)
    salt_factors = {
        bucket_id: math.ceil(n / rows_per_task)
        for bucket_id, n in counts.items()
        if n > rows_per_task
    }
    if not salt_factors:
        return join_large(left, right, keys, how)

    num_salts = F.coalesce(
        F.map_from_arrays(F.lit([*salt_factors]), F.lit([*salt_factors.values()]))[
            bucket
        ],
        F.lit(1),
    )
    salt_col = f"salt_{uuid.uuid4().hex}"
    salted_left = left.withColumn(salt_col, F.spark_partition_id() % num_salts)
    replicated_right = right.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_large(salted_left, replicated_right, [*keys, salt_col], how).drop(
        salt_col
    )


def fits_broadcast(keys: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Scan stored or checkpointed keys to check whether they fit within the broadcast limit."""
    sizes = [
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        + _BYTES_PER_VALUE
        for name in keys.columns
    ]
    return (keys.agg(F.sum(sum(sizes))).first()[0] or 0) <= limit


def broadcast_if_small(
    keys: DataFrame, limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if `keys` fits within the limit, otherwise a sort-merge hint."""
    return keys.hint("broadcast" if fits_broadcast(keys, limit) else "merge")


def sift(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for the materialized `keys`.

    Broadcasts a Bloom filter of the keys, so `rows` is not shuffled. Only the possible matches then
    need an exact join, regardless of the number of keys.
    """
    num_keys = keys.count()
    if num_keys > _MOST_KEYS_PER_WORD * _MAX_WORDS:
        return rows, rows.limit(0)
    key_hash = _key_hash(rows, keys, keys.columns)
    word_index = F.pmod(
        key_hash, F.lit(min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS))
    )
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    ]
    one = F.lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_contain, "semi"), rows.join(
        bloom_filter, might_contain, "anti"
    )


def look_up(
    rows: DataFrame, table: DataFrame, on: str, limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Left-join skewed rows to a materialized table, broadcasting if it fits and salting if not."""
    if fits_broadcast(table, limit):
        return rows.join(F.broadcast(table), on, "left")
    return join_skewed(rows, table, on, "left")
