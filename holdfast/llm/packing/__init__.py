"""Pack tokenized documents into as few training sequences as possible.

Chunks of equal length are interchangeable, so the whole corpus is solved as one bin packing
instance over its length histogram: dominant sets are fixed first and the rest is packed by best
fit. Spark then numbers the chunks of each length and assigns them to the slots of that plan.
"""

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.joins import join_large
from holdfast.llm import bpe, runtime
from holdfast.llm.packing.patterns import PackingPattern, best_fit, reduce_instance
from holdfast.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from holdfast.sources.scratch import checkpoint

CAPACITY = 1024
EOS_TOKEN_ID = 2

_PLACEMENT_COLUMNS = (
    "length first_number end_number first_sequence pieces first_offset".split()
)


def split_documents(
    docs: DataFrame,
    codec: bpe.Codec,
    capacity: int = CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and split the token ids into chunks.

    Returns one row per chunk: doc_id, piece (the chunk index), start, length and packed_ids.
    Only documents longer than `capacity` are split, and all chunks but the first are full. Null or
    empty text yields a single one-token chunk. Null or duplicate `doc_id`s get no special handling.
    """

    def split_into_chunks(ids: Ragged) -> pa.Array:
        doc_lengths = ids.lengths + 1
        counts = -(-doc_lengths // capacity)
        indices = concat_ranges(0, counts)
        ends = (
            np.repeat(doc_lengths - (counts - 1) * capacity, counts)
            + indices * capacity
        )
        lengths = np.minimum(ends, capacity)
        tokens = Ragged(
            np.insert(ids.values, ids.offsets[1:], eos_token_id),
            lengths_to_offsets(lengths),
        )
        fields = [
            indices.astype(np.int32),
            ends - lengths,
            lengths,
            bpe.pack_token_ids(tokens),
        ]
        chunks = pa.StructArray.from_arrays(
            fields, ["piece", "start", "length", "packed_ids"]
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), chunks)

    return_type = (
        "array<struct<piece: int, start: long, length: long, packed_ids: binary>>"
    )
    return docs.select(
        "doc_id",
        F.inline_outer(
            bpe.map_token_batches(docs, codec, split_into_chunks, return_type)
        ),
    )


def _build_placements(
    spark: SparkSession, patterns: Sequence[PackingPattern]
) -> DataFrame:
    """Map chunk number ranges to sequences and offsets, with one row per pattern and length."""
    rows, assigned, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, num_chunks in pattern.contents:
            first_number = assigned[length]
            assigned[length] += num_chunks * pattern.sequences
            rows.append(
                (
                    length,
                    first_number,
                    assigned[length],
                    sequence_id,
                    num_chunks,
                    offset,
                )
            )
            offset += num_chunks * length
        sequence_id += pattern.sequences
    row_type = pa.struct([(name, pa.int64()) for name in _PLACEMENT_COLUMNS])
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, row_type)))


def _add_row_number_by_length(chunks: DataFrame, total_rows: int) -> DataFrame:
    """Add a 0-based row number per length. Salting limits window partitions to about √total_rows."""
    salt = F.pmod(
        F.xxhash64("row.doc_id", "row.piece"), F.lit(math.isqrt(total_rows) + 1)
    )
    salted = chunks.withColumn("salt", salt)
    prior_rows = F.sum(F.count("*")).over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.count("*")
    salt_offsets = salted.groupBy("length", "salt").agg(prior_rows.alias("earlier"))
    window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece", "stored_at"
    )
    row_number = F.col("earlier") + F.row_number().over(window) - 1
    return join_large(salted, salt_offsets, ["length", "salt"]).withColumn(
        "number", row_number
    )


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a 0-based `sequence_id` and an `offset` in that sequence, without gaps.

    `is_dominant` marks sequences fixed by the reduction step. The input needs `doc_id`, `piece` and
    a `length` from 1 to `capacity`; any other length raises ValueError. Ties are broken by id,
    regardless of partitioning, and each duplicate row gets its own slot. Empty input yields no rows.
    """
    checkpointed = checkpoint(
        chunks.select(
            F.col("length").cast("long").alias("length"),
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("stored_at"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(checkpointed.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    dominant, remaining = reduce_instance(counts, capacity)
    # Safe to broadcast: at most four patterns per length, each with under √(2 × capacity) distinct lengths.
    placements = F.broadcast(
        _build_placements(chunks.sparkSession, dominant + best_fit(remaining, capacity))
    )

    assigned = (
        _add_row_number_by_length(checkpointed, sum(counts.values()))
        .join(placements, "length")
        .filter("number >= first_number AND number < end_number")
    )
    sequence_id = F.expr("first_sequence + (number - first_number) DIV pieces")
    placement = F.struct(
        sequence_id.alias("sequence_id"),
        F.expr("first_offset + (number - first_number) % pieces * length").alias(
            "offset"
        ),
        (sequence_id < sum(pattern.sequences for pattern in dominant)).alias(
            "is_dominant"
        ),
    )
    temp_col = runtime.unique_column_name(chunks, "place")
    return runtime.with_struct_fields(
        assigned.select("row.*", placement.alias(temp_col)), F.col(temp_col)
    ).drop(temp_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `packed_ids` and its chunks' `doc_ids` and `offsets`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "packed_ids")))
    concatenated_ids = F.aggregate(
        "parts.packed_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("packed_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
