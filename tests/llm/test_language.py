"""Test language identification against a naive parser and on held-out documents."""

import random
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import language, queries
from holdfast.llm.language import (
    BLOCK_BYTES,
    LanguageModel,
    SuffixAutomaton,
    normalise_texts,
)
from holdfast.llm.texts import Texts
from holdfast.operators.frames import create_local_frame
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

LABELLED_SCHEMA = "lang string, text string"
ENGLISH = "the quick brown fox jumps over the lazy dog and then it sleeps in the sun"
GERMAN = (
    "der schnelle braune fuchs springt über den faulen hund und schläft in der sonne"
)


def build_language_model(**references):
    return LanguageModel(
        {lang: SuffixAutomaton.of(text.encode()) for lang, text in references.items()}
    )


def naive_phrase_count(text: bytes, reference: bytes) -> int:
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        block_end = min(len(text), start - start % BLOCK_BYTES + BLOCK_BYTES)
        while end < block_end and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None, max_examples=150)
@given(
    reference=st.text("abé ", max_size=60),
    strings=st.lists(st.text("abcé ", max_size=40), min_size=1, max_size=4),
    repeats=st.sampled_from([1, 40]),
)
def test_phrase_counts_match_naive_longest_match_parser(reference, strings, repeats):
    strings = [text * repeats for text in strings]
    counts = build_language_model(only=reference).phrase_counts(Texts.of(strings).utf8)
    expected = [
        naive_phrase_count(text.encode(), reference.encode()) for text in strings
    ]
    assert counts[:, 0].tolist() == expected


def test_normalisation_lowercases_and_strips_non_letters():
    normalised = normalise_texts(
        Texts.of(["  ÜBER!! den 12 Hund", "?!", "हिन्दी"])
    ).to_binary()
    assert [text.decode() for text in normalised.to_pylist()] == [
        "über den hund",
        "",
        "हिन्दी",
    ]


def test_prediction_does_not_truncate_long_text():
    texts = Texts.of([f"{ENGLISH} " * 300 + f"{GERMAN} " * 900])
    assert (
        build_language_model(de=GERMAN, en=ENGLISH)
        .predict(texts)[0]["lang_pred"]
        .as_py()
        == "de"
    )


def test_tie_returns_first_language_with_half_score():
    [prediction] = (
        build_language_model(aa=ENGLISH, bb=ENGLISH)
        .predict(Texts.of(["the dog"]))
        .to_pylist()
    )
    assert (prediction["lang_pred"], prediction["score"]) == ("aa", 0.5)


def test_low_phrase_cost_of_tiny_reference_does_not_bias_prediction():
    [prediction] = (
        build_language_model(aa="e", en=ENGLISH)
        .predict(Texts.of(["the brown dog sleeps"]))
        .to_pylist()
    )
    assert prediction["lang_pred"] == "en"


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        ("en", ENGLISH),
        ("de", GERMAN),
        ("de", GERMAN),
        (None, "x"),
        ("xx", None),
        ("yy", "1"),
    ]
    model = language.fit(
        with_conflicting_columns(create_local_frame(spark, rows, LABELLED_SCHEMA))
    )
    assert list(model.automata) == ["de", "en"]

    docs = documents(spark, EDGE_CASE_ROWS)
    predictions = collect_sorted_tuples(
        language.identify(docs, model), "doc_id", "lang_pred", "score"
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (n, "und", 0.0) for n in range(901, 905)
    ]
    assert {lang for doc_id, lang, _ in predictions if doc_id in (905, 907)} == {"en"}

    filtered_df = language.filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_tuples(filtered_df, "doc_id")] == [
        None,
        905,
        905,
        906,
        907,
        908,
    ]
    assert language.identify(documents(spark, []), model).count() == 0


def test_empty_training_set_predicts_undetermined(spark):
    model = language.fit(create_local_frame(spark, [], LABELLED_SCHEMA))
    predictions_df = language.identify(documents(spark, [(1, ENGLISH)]), model)
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_reference_sample_is_bounded_and_ignores_order_and_duplicates(spark):
    rows = [
        ("en", f"{ENGLISH[index % 50 :]} {'z' * (index // 50)}") for index in range(400)
    ]
    baseline, reordered = (
        language.fit(
            create_local_frame(spark, labelled, LABELLED_SCHEMA), reference_bytes=768
        ).automata["en"]
        for labelled in (rows, rows[::-1] + rows[:100])
    )
    assert (
        baseline.phrase_bits <= 10
        and baseline.targets.tolist() == reordered.targets.tolist()
    )


def test_filter_drops_gibberish_and_unknown_languages_but_keeps_held_out_text(
    spark, larger_folder
):
    docs = [
        doc for doc in read_rows(larger_folder, "documents") if len(doc["text"]) > 1000
    ]
    labelled_rows = [
        (doc["lang"], doc["text"]) for doc in docs if doc["lang"] in ("de", "en")
    ]
    model = language.fit(create_local_frame(spark, labelled_rows[::2], LABELLED_SCHEMA))

    def compute_retention_rate(texts):
        filtered_df = language.filter_by_language(
            documents(spark, enumerate(texts)), model
        )
        return filtered_df.count() / len(texts)

    # Synthetic gibberish.
    noise = "".join(random.Random(2).choices(string.ascii_lowercase + "    ", k=2000))
    assert compute_retention_rate([noise]) == 0
    assert (
        compute_retention_rate([doc["text"] for doc in docs if doc["lang"] == "es"])
        <= 0.02
    )
    assert compute_retention_rate([text for _, text in labelled_rows[1::2]]) >= 0.99


def test_held_out_accuracy(spark, larger_folder):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(larger_folder, "documents")
    }
    predictions = queries.document_languages(spark, larger_folder).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(is_correct) == pytest.approx(len(labels) / 5, rel=0.2)
    assert sum(is_correct) >= 0.98 * len(is_correct)
