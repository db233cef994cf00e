"""Query entry points for the corpus operators, each taking a SparkSession and an input directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import (
    bpe,
    extraction,
    language,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
    spans,
    spotsigs,
    vector_search,
)
from holdfast.sources.inputs import read_input
from holdfast.sources.scratch import checkpoint

TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5


def _is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. A null ID belongs to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def load_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> bpe.Codec:
    """Load the corpus tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return bpe.Codec.load(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def build_packing_manifest(docs: DataFrame, codec: bpe.Codec) -> DataFrame:
    """Return each document chunk's packed position, with a checksum instead of its token IDs."""
    chunks = packing.split_documents(docs, codec).withColumn(
        "ids_crc32", F.crc32("packed_ids")
    )
    return packing.pack(chunks.drop("packed_ids"))


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token training sequence."""
    return build_packing_manifest(
        read_input(spark, input_dir, "documents"), load_codec(spark)
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify the language of every document, holding out one fifth from training."""
    docs = read_input(spark, input_dir, "documents").withColumn(
        "held_out", _is_in_fold(5, 0)
    )
    model = language.fit(docs.filter(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def spot_signature_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose spot signatures are at least 80% similar."""
    return spotsigs.near_duplicates(
        spotsigs.fingerprint(read_input(spark, input_dir, "documents"))
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one third from training."""
    docs = read_input(spark, input_dir, "documents").withColumn(
        "held_out", _is_in_fold(3, 1)
    )
    features_df = checkpoint(
        quality.with_statistics(docs).select("doc_id", "held_out", "statistics")
    )
    model = quality.fit(
        features_df, read_input(spark, input_dir, "labels").filter(~_is_in_fold(3, 1))
    )
    return quality.classify(features_df, model).drop("statistics")


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its group."""
    groups = simhash.near_duplicates(read_input(spark, input_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every fiftieth embedding."""
    vector = vector_search.quantise("embedding").alias("vector")
    vectors = read_input(spark, input_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return vector_search.search(
        vector_search.build_index(vectors), queries, NUM_NEIGHBOURS
    )


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the positions of passwords, tokens and keys in each document, without their values."""
    scanned_df = secret_scan.scan(
        read_input(spark, input_dir, "documents"), whole_matches=True
    )
    return spans.report(scanned_df, secret_scan.RULES)


def page_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_input(spark, input_dir, "pages")
    articles = extraction.extract(pages, extraction.learn_host_paths(pages))
    return articles.select("page_id", "url", "text", "n_chars")


def personal_data_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the positions of PII in each document, without the matched values."""
    docs = read_input(spark, input_dir, "documents")
    return spans.report(pii.scan(docs, pii.fit_unlabelled(docs)), pii.rules.RULE_KINDS)


def token_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    docs = read_input(spark, input_dir, "documents")
    return bpe.encode_and_decode(docs, load_codec(spark).with_lexicon(docs)).select(
        "doc_id",
        F.expr("length(packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


QUERIES = (
    page_articles,
    document_languages,
    document_quality,
    near_duplicate_groups,
    spot_signature_classes,
    secret_findings,
    personal_data_findings,
    token_round_trip,
    packed_sequences,
    nearest_embeddings,
)
