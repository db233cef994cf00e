"""Test the runtime helpers shared by all operators."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm import queries, runtime
from holdfast.llm.__main__ import main
from holdfast.llm.automata import pack_states
from holdfast.llm.components import connected_components
from holdfast.llm.texts import SPACE, RollingHasher, Texts
from holdfast.operators.frames import create_local_frame
from tests.llm.support import read_rows
from tests.support import collect_sorted_tuples


@settings(deadline=None)
@given(st.lists(st.text(" ab", max_size=8), max_size=5))
def test_squeeze_removes_leading_and_repeated_spaces(strings):
    squeezed = (
        Texts.of(strings).utf8.squeeze(SPACE).to_binary().cast(pa.string()).to_pylist()
    )
    suffixes = [" " * (text.endswith(" ") and bool(text.split())) for text in strings]
    assert squeezed == [
        " ".join(text.split()) + suffix for text, suffix in zip(strings, suffixes)
    ]


def test_rolling_hashes_match_iff_substrings_are_equal():
    text = "".join(random.Random(1).choices("ab\U0001f600", k=60))
    starts, ends = np.triu_indices(len(text) + 1)
    hashes = RollingHasher(Texts.of([text]).code_points)(starts, ends).tolist()
    substrings = [text[start:end] for start, end in zip(starts, ends)]
    assert len(set(hashes)) == len(set(substrings)) == len(set(zip(hashes, substrings)))


def test_pack_states_preserves_exact_transitions():
    rng = random.Random(2)
    states = [
        {
            label: rng.randrange(200)
            for label in rng.sample(range(255), rng.choice((0, 1, 1, 3, 40)))
        }
        for _ in range(200)
    ]
    table, offsets = pack_states(states)
    for offset, transitions in zip(offsets, states):
        labels = [
            label for label in range(255) if table.labels[offset + label] == label
        ]
        actual = {label: table.targets[offset + label] for label in labels}
        assert actual == {
            label: offsets[target] for label, target in transitions.items()
        }


def test_text_chunks_keep_rows_intact_and_limit_row_count():
    strings = ["x" * 5000, *[""] * 70_000, "y" * 600, "z" * 600]
    chunks = [
        texts.strings
        for (texts,) in runtime.iter_text_chunks([pa.array(strings)], 1000)
    ]
    assert pa.concat_arrays(chunks).to_pylist() == strings
    assert len(chunks[0]) == 1 and max(map(len, chunks)) <= 1000


def test_invalid_utf8_bytes_are_replaced(spark):
    # Deliberately corrupted for the test.
    corrupt_df = spark.range(1).select(
        F.expr("CAST(X'61FF62' AS STRING)").alias("text")
    )
    identity_col = runtime.map_text_batches(
        spark, lambda texts: texts.strings, "string", "text"
    )
    assert corrupt_df.select(identity_col).first()[0] == "a�b"


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(3).sample(range(100), 100)
    star_edges = [(999, leaf) for leaf in range(500, 800)]
    edges = [
        *zip(path, path[1:]),
        *star_edges,
        *star_edges[:5],
        (300, 300),
        (None, 301),
        (401, 400),
    ]
    components_df = connected_components(
        create_local_frame(spark, edges, "one long, other long")
    )
    assert collect_sorted_tuples(components_df) == [
        *[(node, 0) for node in range(1, 100)],
        (401, 400),
        *[(node, 500) for node in [*range(501, 800), 999]],
    ]


def test_cli_writes_query_output(spark, sample_folder, tmp_path, capsys):
    main(["secret_findings", "--input", sample_folder, "--output", str(tmp_path)])
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert output_df.count() == len(read_rows(sample_folder, "documents"))


@pytest.mark.parametrize(
    "query", [queries.packed_sequences, queries.near_duplicate_groups]
)
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, sample_folder, query
):
    result_df = query(spark, sample_folder)
    expected = sorted(result_df.collect())
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    assert sorted(result_df.collect()) == expected


def test_scan_plan_reads_two_columns_with_one_udf_and_no_shuffle(
    spark, sample_folder, capsys
):
    queries.secret_findings(spark, sample_folder).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
