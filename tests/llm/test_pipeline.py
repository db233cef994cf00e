"""Test the corpus pipeline end to end: each stage takes effect and clean documents are kept."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from holdfast.sources.warehouse import Warehouse
from tests.llm.support import EDGE_CASE_ROWS, read_rows
from tests.llm.test_packing import assert_contiguous, expected_pieces
from tests.llm.test_pii import naive_findings
from tests.llm.test_simhash import naive_groups

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_corpus(folder, sample_folder, **tables):
    for table in ("documents", "labels"):
        schema = pq.read_schema(f"{sample_folder}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(table, []), schema),
            folder / f"{table}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(sample_folder, tmp_path_factory):
    edge_cases = [
        {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_ROWS if doc_id
    ]
    tables = {
        table: read_rows(sample_folder, table) for table in ("documents", "labels")
    }
    tables["documents"] += edge_cases
    return write_corpus(tmp_path_factory.mktemp("corpus"), sample_folder, **tables)


@pytest.fixture(scope="module")
def stages(spark, corpus, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("stages"))
    packed_df = corpus_pipeline.run(spark, corpus, output_dir)
    tables = {
        name: Warehouse(spark, output_dir).read(name) for name in STAGE_NAMES[:-1]
    }
    assert {str(table.dtypes) for table in tables.values()} == {
        str(spark.read.parquet(f"{corpus}/documents.parquet").dtypes)
    }
    return {name: table.collect() for name, table in tables.items()} | {
        "packing": packed_df.collect()
    }


def ids(rows):
    return {row["doc_id"] for row in rows}


def test_drops_documents_with_undetermined_language(corpus, stages):
    dropped_ids = ids(read_rows(corpus, "documents")) - ids(stages["language_id"])
    assert (
        dropped_ids >= {901, 902, 903, 904}
        and len({doc_id for doc_id in dropped_ids if doc_id < 900}) <= 1
    )


def test_quality_filter_drops_only_low_quality_documents(corpus, stages):
    labels = [
        row
        for row in read_rows(corpus, "labels")
        if row["doc_id"] in ids(stages["language_id"])
    ]
    retained_ids = ids(stages["quality"])
    assert retained_ids <= ids(stages["language_id"])
    assert {(row["quality"], row["doc_id"] in retained_ids) for row in labels} == {
        (1, True),
        (0, False),
    }


def test_deduplication_keeps_first_document_per_group(stages):
    first_ids = {
        first_id
        for *_, first_id in naive_groups([row[:2] for row in stages["quality"]])
    }
    assert sorted(row.doc_id for row in stages["near_duplicates"]) == sorted(first_ids)
    assert len(first_ids) < len(stages["quality"])


def test_redacts_pii_and_leaves_other_documents_unchanged(stages):
    pairs = list(
        zip(
            sorted(stages["near_duplicates"]),
            sorted(stages["personal_data"]),
            strict=True,
        )
    )
    assert {
        (bool(naive_findings(before.text)), before == after) for before, after in pairs
    } == {
        (True, False),
        (False, True),
    }
    redacted_rows = [after for before, after in pairs if before != after]
    assert all(
        not naive_findings(row.text) and row.n_chars == len(row.text)
        for row in redacted_rows
    )


def test_packs_redacted_documents(stages, tokenizer):
    expected = [
        piece[:4]
        for row in stages["personal_data"]
        for piece in expected_pieces(tokenizer, row.doc_id, row.text, 1024)
    ]
    assert sorted(row[:4] for row in stages["packing"]) == sorted(expected)
    assert_contiguous(stages["packing"], 1024)


def test_empty_corpus_produces_empty_output(spark, sample_folder, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, sample_folder)).count() == 0
    )
