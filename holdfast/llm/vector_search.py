"""Exact top-k inner product search using vector-approximation files (Weber et al., 1998).

The index is a table of blocks. Each block quantises every dimension into equal-frequency cells and
stores one byte per component. A search scans those bytes to bound each distance, defined as the
negated inner product. It then reads exact vectors in order of lower bound, and stops when the k-th
best distance is below the next bound. Each task reuses that distance across blocks, so later blocks
are mostly pruned and emit few rows. Spark merges the per-task results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.joins import join_large
from holdfast.llm import runtime
from holdfast.llm.ragged import Ragged, offsets_to_row_ids, concat_ranges
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import checkpoint
from holdfast.sources.warehouse import store

SCALE = 256
NUM_CELLS = 64
BLOCK_VALUES = 2**18
QUERY_BLOCK_VALUES = 2**17

_TILES_PER_TASK = 4
# The join holds all query blocks of one tile in memory.
_BUNDLES_PER_TILE = 64
_BOUNDS_BATCH_SIZE = 2**19
_READ_BATCH_SIZE = 8
_UNREAD = np.iinfo(np.int64).max
_BLOCK_SCHEMA = "block long, dimensions long, ids binary, marks binary, cells binary, vectors binary"


def quantise(embedding: Column | str, scale: int = SCALE) -> Column:
    """Quantise each component to `floor(scale * x)`; return null if any is null or non-finite."""
    values = (F.col(embedding) if isinstance(embedding, str) else embedding).cast(
        "array<double>"
    )
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    return F.when(is_finite, F.transform(values, lambda value: F.floor(value * scale)))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each row to `dimensions`.

    Components missing from either vector do not contribute to an inner product.
    """
    rows = Ragged.from_lists(vectors)
    matrix = np.zeros((len(vectors), rows.lengths.max(initial=dimensions)), np.int64)
    matrix[offsets_to_row_ids(rows.offsets), concat_ranges(0, rows.lengths)] = (
        rows.values
    )
    return matrix[:, :dimensions]


def build_index_block(table: pa.Table) -> dict:
    """Build one index block. In each dimension, cell c spans `marks[c]` to `marks[c + 1]`."""
    list_array = table["vector"].combine_chunks()
    vectors = _to_matrix(
        list_array, int(list_array.value_lengths().to_numpy().max(initial=1))
    )
    ordered = np.sort(vectors, axis=0)
    marks = np.vstack(
        [ordered[np.arange(NUM_CELLS) * len(vectors) // NUM_CELLS], ordered[-1:]]
    ).T
    cells = [
        np.searchsorted(row[:-1], values, "right") - 1
        for row, values in zip(marks, vectors.T)
    ]
    min_dtype = np.min_scalar_type(min(vectors.min(), -1 - vectors.max()))
    return {
        "dimensions": vectors.shape[1],
        "ids": table["vec_id"].to_numpy().tobytes(),
        "marks": marks.tobytes(),
        "cells": np.column_stack(cells).astype(np.uint8).tobytes(),
        "vectors": vectors.astype(min_dtype).tobytes(),
    }


def _build_index_row(table: pa.Table) -> pa.Table:
    return pa.Table.from_pylist(
        [{"block": table["block"][0].as_py(), **build_index_block(table)}]
    )


@dataclass(frozen=True)
class Block:
    """An index block, with each vector's cell represented by its centre and half-widths."""

    ids: np.ndarray
    centres: np.ndarray
    half_sides: np.ndarray
    vectors: np.ndarray

    @classmethod
    def load(
        cls, dimensions: int, ids: bytes, marks: bytes, cells: bytes, vectors: bytes
    ) -> "Block":
        """Deserialise a block from the columns of an index row."""
        boundaries = np.frombuffer(marks, np.int64).astype(float)
        cell_idx = np.frombuffer(cells, np.uint8).reshape(-1, dimensions)
        cell_idx = cell_idx + np.arange(dimensions) * (NUM_CELLS + 1)
        low = boundaries[cell_idx]
        high = boundaries[cell_idx + 1]
        # Widen cells by more than the worst-case rounding error so the bounds stay valid.
        slack = (np.abs(low) + np.abs(high)) * (dimensions + 4) * np.finfo(float).eps
        exact = np.frombuffer(vectors, f"i{len(vectors) // len(cells)}").reshape(
            -1, dimensions
        )
        return cls(
            np.frombuffer(ids, np.int64),
            (low + high) / 2,
            (high - low) / 2 + slack,
            exact,
        )

    def candidates(self, query_ids: np.ndarray, queries: np.ndarray, top_k: np.ndarray):
        """Find the (query, vector) pairs that the cell bounds cannot prune.

        Returns (query indices, vector indices, lower bounds), sorted by query and then lower bound.
        """
        midpoint = -queries.astype(float) @ self.centres.T
        margin = np.abs(queries.astype(float)) @ self.half_sides.T
        lower = midpoint - margin
        is_self = query_ids[:, None] == self.ids
        thresholds = top_k[:, -1].astype(float)
        is_unbounded = top_k[:, -1] == _UNREAD
        upper = np.where(
            is_self[is_unbounded], np.inf, midpoint[is_unbounded] + margin[is_unbounded]
        )
        kth = min(top_k.shape[1], len(self.ids)) - 1
        thresholds[is_unbounded] = np.partition(upper, kth)[:, kth]
        rows, columns = np.nonzero((lower <= thresholds[:, None]) & ~is_self)
        order = np.lexsort((lower[rows, columns], rows))
        return rows[order], columns[order], lower[rows, columns][order]

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, top_k: np.ndarray):
        """Find each query's k nearest neighbours in this block.

        Returns (query indices, vector ids, inner products, number of exact vector reads).

        `top_k` holds each query's k smallest distances from earlier blocks and is updated in place.
        Vectors beyond the k-th distance are dropped; ties are kept because a smaller id may win
        the tie-break.
        """
        k = top_k.shape[1]
        rows, columns, lower = self.candidates(query_ids, queries, top_k)
        ends = np.searchsorted(rows, np.arange(len(queries)), "right")
        cursors = np.append(0, ends[:-1])
        distances = np.full(len(rows), _UNREAD)
        best = np.hstack([top_k, init_top_k_distances(len(queries), _READ_BATCH_SIZE)])
        pending = np.flatnonzero(cursors < ends)
        while len(pending):
            counts = np.minimum(ends[pending] - cursors[pending], _READ_BATCH_SIZE)
            batch = concat_ranges(cursors[pending], counts)
            distances[batch] = -_inner_products(
                queries[rows[batch]], self.vectors[columns[batch]]
            )
            best[rows[batch], concat_ranges(k, counts)] = distances[batch]
            best[pending] = np.sort(best[pending])
            cursors[pending] += counts
            pending = pending[cursors[pending] < ends[pending]]
            pending = pending[lower[cursors[pending]] <= best[pending, k - 1]]
        top_k[:] = best[:, :k]

        hits = np.flatnonzero(distances <= best[rows, k - 1])
        hits = hits[np.lexsort((self.ids[columns[hits]], distances[hits], rows[hits]))]
        hits = hits[concat_ranges(0, np.bincount(rows[hits])) < k]
        num_reads = int((distances != _UNREAD).sum())
        return rows[hits], self.ids[columns[hits]], -distances[hits], num_reads


def init_top_k_distances(num_queries: int, k: int) -> np.ndarray:
    """Initialise each query's top-k distances with the `_UNREAD` sentinel."""
    return np.full((num_queries, k), _UNREAD)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    if np.abs(np.einsum("ij,ij->i", left, right, dtype=float)).max() >= 0.999 * 2**63:
        raise OverflowError(
            "an inner product does not fit in 64 bits; use a smaller scale"
        )
    return np.einsum("ij,ij->i", left, right)


def _assign_blocks(vectors: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Checkpoint valid rows and hash them evenly into blocks. Return the rows and block count."""
    valid_df = checkpoint(
        vectors.select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("vector").cast("array<long>").alias("vector"),
            F.monotonically_increasing_id().alias("row"),
        ).filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    )
    num_rows, dimensions = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_blocks = max(1, math.ceil(num_rows * (dimensions or 1) / block_values))
    return (
        valid_df.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(num_blocks))),
        num_blocks,
    )


def build_index(vectors: DataFrame, block_values: int = BLOCK_VALUES) -> DataFrame:
    """Index every `vec_id` and integer `vector`, in blocks of about `block_values` components.

    Rows with a null id, a null vector or a null component are skipped. The index is a Parquet
    table in the shared scratch directory; it can be written elsewhere and searched later.
    """
    runtime.prepare(vectors.sparkSession)
    assigned, _ = _assign_blocks(vectors, block_values)
    return store(
        assigned.drop("row")
        .groupBy("block")
        .applyInArrow(_build_index_row, _BLOCK_SCHEMA)
    )


def _pair_blocks_with_queries(
    index: DataFrame, query_blocks: DataFrame, num_query_blocks: int
) -> DataFrame:
    """Cross join the index blocks with the query blocks.

    The join is partitioned into a grid of tiles, so each side is replicated only about sqrt(tasks)
    times.
    """
    num_tiles = _TILES_PER_TASK * get_shuffle_partitions(index.sparkSession)
    num_cols = min(
        num_query_blocks,
        max(math.isqrt(num_tiles), num_query_blocks // _BUNDLES_PER_TILE),
    )
    num_rows = max(1, min(index.count(), num_tiles // num_cols))

    def replicate(
        blocks: DataFrame, axis: tuple[str, int], other_axis: tuple[str, int]
    ) -> DataFrame:
        replica = F.explode(F.sequence(F.lit(0), F.lit(other_axis[1] - 1))).alias(
            other_axis[0]
        )
        return blocks.select(
            "*", (F.col("block") % axis[1]).alias(axis[0]), replica
        ).drop("block")

    row_axis = ("tile_row", num_rows)
    col_axis = ("tile_column", num_cols)
    keys = [row_axis[0], col_axis[0]]
    return join_large(
        replicate(index, row_axis, col_axis),
        replicate(query_blocks, col_axis, row_axis),
        keys,
    ).drop(*keys)


def search(
    index: DataFrame, queries: DataFrame, k: int, block_values: int = QUERY_BLOCK_VALUES
) -> DataFrame:
    """Return each query row's top k by inner product: query_id, 1-based rank, vec_id and score.

    Queries use the same schema and null filtering as indexed vectors. Vectors with the query's own
    id are excluded, and ties are broken by the smaller id. If there are fewer than k candidates,
    all are returned. Duplicate rows are treated independently, and shorter vectors are
    zero-padded.
    """
    runtime.prepare(queries.sparkSession)
    assigned, num_blocks = _assign_blocks(queries, block_values)
    query_list = F.collect_list(F.struct("row", "vec_id", "vector")).alias("queries")
    pairs = _pair_blocks_with_queries(
        index, assigned.groupBy("block").agg(query_list), num_blocks
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(2 * _BUNDLES_PER_TILE)
        def get_top_k_distances(query_rows: tuple[int, ...]) -> np.ndarray:
            return init_top_k_distances(len(query_rows), k)

        for batch in batches:
            for index_row, query_block in zip(
                batch.drop_columns("queries").to_pylist(), batch["queries"]
            ):
                block = Block.load(**index_row)
                top_k = get_top_k_distances(
                    tuple(query_block.values.field("row").to_pylist())
                )
                chunk_size = max(1, _BOUNDS_BATCH_SIZE // len(block.ids))
                for start in range(0, len(query_block), chunk_size):
                    chunk = slice(start, start + chunk_size)
                    keys, ids, vectors = query_block.values[chunk].flatten()
                    matrix = _to_matrix(vectors, index_row["dimensions"])
                    rows, vec_ids, scores, _ = block.nearest(
                        ids.to_numpy(), matrix, top_k[chunk]
                    )
                    result = [keys.take(rows), ids.take(rows), vec_ids, scores]
                    yield pa.record_batch(
                        result, names=["row", "query_id", "vec_id", "score"]
                    )

    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return (
        pairs.mapInArrow(
            scan_blocks, "row long, query_id long, vec_id long, score long"
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )
