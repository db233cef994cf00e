"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input directory. All but the last
preserve the input schema. The two classifiers are trained on the labelled documents in the input
directory, so a stage can also be applied to new, unlabelled documents.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import language, pii, quality, queries, simhash
from holdfast.session import build_session
from holdfast.sources.inputs import read_input
from holdfast.sources.warehouse import Warehouse


def identify_language(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that are null, have no letters, or do not clearly match one known language."""
    return language.filter_by_language(
        docs, language.fit(read_input(spark, input_dir, "documents"))
    )


def filter_quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents with a low-quality probability above 0.5. Keep all if there are no labels."""
    stats_df = quality.with_statistics(read_input(spark, input_dir, "documents"))
    return quality.filter_by_quality(
        docs, quality.fit(stats_df, read_input(spark, input_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return simhash.deduplicate(docs)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Replace each PII span with a placeholder. No documents are dropped."""
    return pii.redact(docs, pii.fit_unlabelled(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 1,024 tokens."""
    return queries.build_packing_manifest(docs, queries.load_codec(spark))


STAGES = [
    ("language_id", identify_language),
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each stage writes a Parquet table that the next one reads.

    Tables are named after their stage and written to `output`, or to the shared scratch directory.
    """
    warehouse = Warehouse(spark, output) if output else Warehouse.temporary(spark)
    docs = read_input(spark, input_dir, "documents")
    for name, stage in STAGES:
        docs = warehouse.write(name, stage(spark, docs, input_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder of `documents` and `labels`"
    )
    parser.add_argument("--output", required=True, help="folder for each stage's table")
    args = parser.parse_args()
    run(build_session(), args.input, args.output)
