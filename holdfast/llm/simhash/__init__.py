"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Documents are first deduplicated by fingerprint. Two fingerprints within the Hamming radius differ
in at most `radius` bit blocks, so they share a bucket for some combination of blocks (Manku et al.,
2007). Each bucket has one shard, or several if it is oversized, and each shard is indexed by one
BK-tree. A shard's fingerprints are searched in its own tree and in the trees of the bucket's other
shards, using a broadcast join if their measured size allows and a shuffle join otherwise. This
preserves connectivity without any task emitting all pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from holdfast.functions.text import quoted
from holdfast.joins import fits_broadcast, join_large, join_skewed, look_up
from holdfast.llm import runtime
from holdfast.llm.components import connected_components
from holdfast.llm.ragged import Ragged, iter_chunk_slices, concat_ranges, find_runs
from holdfast.llm.simhash import bk_trees
from holdfast.llm.texts import SPACE, Texts
from holdfast.sources.scratch import checkpoint

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
SHARD_SIZE = 2048

# Target upper bound on the average number of unrelated fingerprints per bucket.
_TARGET_BUCKET_SIZE = 256
_MAX_BUCKET_MASKS = 128
_NODE_BATCH_SIZE = 2**16
# Lowercases A-Z and maps tab, line feed, vertical tab, form feed and carriage return to a space.
_NORMALISATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def fingerprints_of(texts: Texts, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash: the bits set in over half of its shingles' XXH64 hashes."""
    lowercased = np.frombuffer(
        texts.utf8.values.tobytes().translate(_NORMALISATION_TABLE), np.uint8
    )
    normalised = Ragged(lowercased, texts.utf8.offsets).squeeze(SPACE)
    starts, ends = find_runs(normalised.values != SPACE, normalised.offsets)
    word_offsets = np.searchsorted(starts, normalised.offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words = concat_ranges(word_offsets[:-1], shingle_counts)
    last_words = (
        first_words
        + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
        - 1
    )

    content = normalised.values.tobytes()
    spans = zip(starts[first_words].tolist(), ends[last_words].tolist())
    hashes = np.array(
        [xxh64_intdigest(content[start:end], SEED) for start, end in spans], "<u8"
    )
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")
    )


def _compute_fingerprint(docs: DataFrame, shingle_words: int) -> Column:
    compute = partial(fingerprints_of, shingle_words=shingle_words)
    return runtime.map_text_batches(docs.sparkSession, compute, "long", "text").alias(
        "fingerprint"
    )


def build_bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius match under at least one."""
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63")
    num_blocks = radius + 1
    while (
        num_fingerprints
        > _TARGET_BUCKET_SIZE * 2 ** (64 * (num_blocks - radius) / num_blocks)
        and math.comb(num_blocks + 1, radius) <= _MAX_BUCKET_MASKS
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(i, 64, num_blocks)) for i in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def build_shard_trees(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Build one BK-tree per bucket shard, each with up to roughly `shard_size` fingerprints."""
    masks = build_bucket_masks(fingerprints.count(), radius)
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(buckets)).alias("bucket")
    )
    shard_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    oversized_buckets = checkpoint(shard_counts.filter("shards > 1"))

    @F.arrow_udf("array<int>")
    def compute_parents(nodes: pa.Array) -> pa.Array:
        return bk_trees.build_trees(Ragged.from_lists(nodes)).to_lists()

    return (
        look_up(bucketed, oversized_buckets, "bucket")
        .groupBy(
            "bucket",
            "shards",
            F.pmod(F.xxhash64("fingerprint"), "shards").alias("shard"),
        )
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("nodes"))
        .filter(F.isnotnull("shard") | (F.size("nodes") > 1))
        .withColumn("parents", compute_parents("nodes"))
    )


def build_shard_pairs(sharded_trees: DataFrame) -> DataFrame:
    """Pair each shard's fingerprints, as `probes`, with every later tree in the same bucket.

    The input must be materialised. Pairs are partitioned by both shard numbers, so no single task
    processes a whole bucket.
    """
    pair_keys = ["bucket", "home", "shard"]
    probes = (
        sharded_trees.filter("shard < shards - 1")
        .selectExpr("bucket", "shards", "shard AS home", "nodes AS probes")
        .selectExpr(
            "bucket",
            "home",
            "explode(sequence(home + 1, shards - 1)) AS shard",
            "probes",
        )
        .repartition(*pair_keys)
    )
    if fits_broadcast(sharded_trees):
        return probes.join(F.broadcast(sharded_trees), ["bucket", "shard"])
    trees = sharded_trees.filter("shard > 0").selectExpr(
        "*", "explode(sequence(0, shard - 1)) AS home"
    )
    return join_large(probes, trees, pair_keys)


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = RADIUS, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within the radius.

    The input fingerprints must be distinct and materialised.
    """
    runtime.prepare(fingerprints.sparkSession)
    trees = checkpoint(build_shard_trees(fingerprints, radius, shard_size))
    searches = trees.select("nodes", "parents", F.col("nodes").alias("probes"))
    sharded_trees = trees.filter(F.isnotnull("shard"))
    if sharded_trees.count():
        searches = searches.union(
            build_shard_pairs(sharded_trees).select(searches.columns)
        )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(
                batch["nodes"].value_lengths().to_numpy(), _NODE_BATCH_SIZE
            ):
                columns = map(Ragged.from_lists, batch[rows].columns)
                edges = bk_trees.find_spanning_edges(*columns, radius)
                yield pa.record_batch(list(edges), names=["fingerprint", "near"])

    return searches.mapInArrow(search_trees, "fingerprint long, near long")


def _with_group_representative(
    fingerprinted: DataFrame, row_key: Column, radius: int, shard_size: int
) -> DataFrame:
    """Map each distinct `fingerprint` to `first`, the smallest key in its connected component."""
    nodes = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(F.min(row_key).alias("first"))
    )
    roots = connected_components(find_near_duplicate_edges(nodes, radius, shard_size))
    labelled = checkpoint(
        join_large(
            nodes, roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    min_keys = checkpoint(labelled.groupBy("root").agg(F.min("first").alias("first")))
    return join_skewed(labelled.drop("first"), min_keys, "root").select(
        "fingerprint", "first"
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Text is tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    words forms a single shingle. Null and blank texts have fingerprint zero and are matched like
    any other. Tied bits resolve to 0. Duplicate rows are preserved, and a component with only null
    ids has a null `component_id`.
    """
    fingerprinted = checkpoint(
        docs.select("doc_id", _compute_fingerprint(docs, shingle_words))
    )
    groups = _with_group_representative(
        fingerprinted, F.col("doc_id"), radius, shard_size
    )
    joined = join_skewed(fingerprinted, groups, "fingerprint")
    return joined.select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def deduplicate(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return the row with the smallest id in each `near_duplicates` component, unchanged.

    Null ids sort last. If several rows have the same id and text, only one is kept.
    """
    key = F.struct(
        F.isnull("doc_id").alias("unknown"), "doc_id", F.xxhash64("text").alias("text")
    )
    fingerprinted = docs.select(
        key.alias("key"), _compute_fingerprint(docs, shingle_words)
    )
    groups = _with_group_representative(fingerprinted, F.col("key"), radius, SHARD_SIZE)
    key_col = runtime.unique_column_name(docs, "key")
    min_keys = groups.select(F.col("first").alias(key_col)).distinct()
    representatives = join_large(
        docs.withColumn(key_col, key), min_keys, key_col, "left_semi"
    )
    sort_cols = [quoted(column) for column in docs.columns if column != "text"]
    row_num = F.row_number().over(
        Window.partitionBy(key_col).orderBy(F.struct(*sort_cols).cast("string"))
    )
    return (
        representatives.withColumn(key_col, row_num)
        .filter(F.col(key_col) == 1)
        .drop(key_col)
    )
