"""Near-duplicate document detection using SpotSigs fingerprints (Theobald et al., 2008).

Stopwords indicate natural-language prose, so they serve as anchors. A spot signature is an anchor
plus the chain of content words after it, and a fingerprint is the set of a text's signatures. Short
navigation menus have no anchors and so do not affect the fingerprint. Longer lists and tables
produce a signature at every word.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.measures import is_true
from holdfast.joins import join_large, join_skewed
from holdfast.llm import runtime
from holdfast.llm.common_words import COMMON_WORDS
from holdfast.llm.components import connected_components
from holdfast.llm.ragged import Ragged, offsets_to_row_ids, find_runs
from holdfast.llm.texts import (
    KEY_BITS,
    CharacterMap,
    RollingHasher,
    Texts,
    lower_case,
    hash_combine,
    tally,
    word_hashes,
)
from holdfast.sources.scratch import checkpoint

THRESHOLD = 0.8

_IN_WORD, _BETWEEN_WORDS = 1, 2
_EPSILON = 1e-9
_BUCKET_KEYS = ["signature", "partition"]
_char_classes = CharacterMap(
    lambda character: _IN_WORD if character.isalnum() else _BETWEEN_WORDS
)


@dataclass(frozen=True)
class SpotSigsConfig:
    """SpotSigs parameters.

    A chain takes every `distance`-th content word after an anchor, up to `chain_length` words.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    distance: int = 1
    chain_length: int = 2
    longest_gap: int = 8

    def signatures_of(self, texts: Texts) -> Ragged:
        """Return the sorted, distinct signature hashes of each text.

        Words are case-insensitive alphanumeric runs. Chains are truncated at the end of the text.
        Every word is treated as an anchor in a run of more than `longest_gap` words without one,
        and in a text where no content word follows an anchor. As a result, only texts with no words
        have no signatures.
        """
        starts, ends = find_runs(
            _char_classes(texts.code_points) == _IN_WORD, texts.offsets
        )
        words = RollingHasher(lower_case(texts.code_points))(starts, ends)
        row_ids = offsets_to_row_ids(np.searchsorted(starts, texts.offsets))
        is_content = pd.Index(word_hashes(self.anchors)).unique().get_indexer(words) < 0
        content = np.append(words[is_content], np.uint64(0))
        next_content_idx = is_content.cumsum()
        content_end = np.bincount(row_ids[is_content], minlength=len(texts)).cumsum()[
            row_ids
        ]

        is_spot = ~is_content & (next_content_idx < content_end)
        has_spot = np.bincount(row_ids[is_spot], minlength=len(texts)) > 0
        gap_ids = (~is_content).cumsum() + row_ids
        in_long_gap = (
            is_content & (np.bincount(gap_ids, is_content) > self.longest_gap)[gap_ids]
        )
        spots = np.flatnonzero(is_spot | in_long_gap | ~has_spot[row_ids])
        chain = []
        for step in range(1, self.chain_length + 1):
            indices = next_content_idx[spots] + step * self.distance - 1
            chain.append(content[np.where(indices < content_end[spots], indices, -1)])
        rows, signatures, _ = tally(row_ids[spots], hash_combine(words[spots], *chain))
        return Ragged(signatures, np.searchsorted(rows, np.arange(len(texts) + 1)))

    def fingerprints(self, spark: SparkSession, **texts: Column | str) -> Column:
        """Compute a struct with the signatures of each named text column in a single pass.

        Null texts are treated as empty.
        """
        field_names = list(texts)

        def compute_signatures(*batches: Texts) -> pa.Array:
            columns = [self.signatures_of(batch).to_lists() for batch in batches]
            return pa.StructArray.from_arrays(columns, field_names)

        return_type = ", ".join(f"{name} array<long>" for name in field_names)
        return runtime.map_text_batches(
            spark, compute_signatures, return_type, *texts.values()
        )


def fingerprint(
    docs: DataFrame, config: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Add `signatures` for each row's full text. Equal texts get equal signatures in any table."""
    return runtime.with_struct_fields(
        docs, config.fingerprints(docs.sparkSession, signatures="text")
    )


def format_signatures(signatures: Column | str) -> Column:
    """Concatenate the signatures into one string of fixed-width hexadecimal values."""
    return F.array_join(
        F.transform(
            signatures, lambda signature: F.lpad(F.hex(signature), KEY_BITS // 4, "0")
        ),
        "",
    )


def length_partition(signatures: Column | str, threshold: float = THRESHOLD) -> Column:
    """Partition sets by size so that matching sets fall in the same or adjacent partitions."""
    size = F.greatest(F.size(signatures), F.lit(1))
    return F.floor(F.log(size) / math.log(1 / threshold + _EPSILON))


def jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Compute the Jaccard similarity of two sets. Two empty sets have similarity 1.

    Skips the comparison and returns null if the set sizes alone rule out reaching the threshold.
    """
    sizes = F.size(left), F.size(right)
    # Aggregate over a single-element array so the intersection is computed once and used twice.
    overlap = F.array(F.size(F.array_intersect(left, right)))
    jaccard = F.aggregate(
        overlap, F.lit(0.0), lambda _, shared: shared / (sum(sizes) - shared)
    )
    passes_length_filter = F.least(*sizes) / F.greatest(*sizes) >= threshold
    return F.when(sum(sizes) == 0, 1.0).when(passes_length_filter, jaccard)


def is_match(
    left: Column | str, right: Column | str, threshold: float = THRESHOLD
) -> Column:
    """Check whether two sets meet the Jaccard similarity threshold.

    Sets more than one length partition apart are not compared.
    """
    partition_gap = F.abs(
        length_partition(left, threshold) - length_partition(right, threshold)
    )
    return (partition_gap <= 1) & is_true(
        jaccard_similarity(left, right, threshold) >= threshold
    )


def _build_inverted_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Build a prefix-filtered inverted index keyed by signature and length partition.

    A match shares at least n = ceil(threshold * size) signatures, so a set's n - 1 most frequent
    ones can be pruned without losing a match. Each set is also indexed in the next larger length
    partition.
    """
    postings = sets.select(
        "node",
        F.ceil(F.size("signatures") * threshold - _EPSILON).alias("least_shared"),
        length_partition("signatures", threshold).alias("home"),
        F.explode("signatures").alias("signature"),
    )
    shared_signatures = checkpoint(
        postings.groupBy("signature").count().where("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "signature")
    partitions = F.explode(F.array("home", F.col("home") + 1)).alias("partition")
    return checkpoint(
        join_skewed(postings, shared_signatures, "signature")
        .withColumn("place", F.row_number().over(frequency_window))
        .where("place >= least_shared")
        .select("node", "signature", partitions)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    ordered = [
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ]
    pairs = checkpoint(pairs.where("node != other").select(ordered).distinct())
    other_sets = sets.select(
        F.col("node").alias("other"), F.col("signatures").alias("theirs")
    )
    joined = join_large(join_skewed(pairs, other_sets, "other"), sets, "node")
    return checkpoint(
        joined.where(is_match("signatures", "theirs", threshold)).select(
            "node", "other"
        )
    )


def _with_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = join_skewed(nodes, connected_components(edges), "node", "left")
    return checkpoint(labelled.withColumn("root", F.coalesce("root", "node")))


def _find_match_edges(sets: DataFrame, threshold: float) -> DataFrame:
    """Return edges that give the same connected components as all matching pairs.

    The first pass compares each set only with the smallest node in each of its buckets, which
    clusters near-duplicates. The second pass compares only the sets outside a bucket's largest
    component with the sets in that bucket's other components.
    """
    postings = _build_inverted_index(sets, threshold)
    min_nodes = checkpoint(
        postings.groupBy(_BUCKET_KEYS).agg(F.min("node").alias("other"))
    )
    initial_edges = _verify_candidate_pairs(
        join_skewed(postings, min_nodes, _BUCKET_KEYS), sets, threshold
    )

    labelled = _with_roots(postings, initial_edges)
    sizes = labelled.groupBy(*_BUCKET_KEYS, "root").count()
    largest = sizes.groupBy(_BUCKET_KEYS).agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    remaining = join_skewed(labelled, checkpoint(largest), _BUCKET_KEYS).where(
        "root != largest"
    )
    members = labelled.withColumnsRenamed({"node": "other", "root": "other_root"})
    candidates = join_skewed(members, checkpoint(remaining), _BUCKET_KEYS).where(
        "root != other_root"
    )
    return initial_edges.union(_verify_candidate_pairs(candidates, sets, threshold))


def near_duplicates(
    fingerprinted: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its connected component.

    Documents are connected if their similarity is at least the threshold. Identical fingerprints,
    including empty ones, share a component and are compared only once. The output has one row per
    input row; a component with only null ids has a null `class_id`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    node = F.unhex(F.md5(F.col("signatures").cast("string"))).alias("node")
    docs = checkpoint(fingerprinted.select("doc_id", "signatures", node))
    sets = checkpoint(docs.drop("doc_id").dropDuplicates(["node"]))
    members = _with_roots(docs.drop("signatures"), _find_match_edges(sets, threshold))
    class_ids = checkpoint(
        members.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    )
    return join_skewed(members, class_ids, "root").select("doc_id", "class_id")
