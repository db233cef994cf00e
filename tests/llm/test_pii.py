"""Test PII detection and redaction. All names, numbers and addresses are synthetic."""

import hashlib
import math
import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm import pii, queries, spans
from holdfast.llm.pii import examples, rules, semi_crf, windows
from holdfast.llm.pii.lattice import MAX_ENTITY_TOKENS, Lattice
from holdfast.llm.spans import Span
from holdfast.llm.texts import Texts
from holdfast.operators.frames import create_local_frame
from holdfast.sources.inputs import read_input
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, read_rows
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    *"a@.-_ +()é0",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "4111 1111 ",
    "1111",
    "+1 (555) ",
]
SEGMENTS = [(0, 1), (0, 2), (1, 2), (1, 4), (2, 3), (3, 4), (4, 5)]


def naive_findings(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card(value):
        weighted = [
            digit * (1 + index % 2)
            for index, digit in enumerate(extract_digits(value)[::-1])
        ]
        return (
            13 <= len(weighted) <= 19
            and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
        )

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in checks.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def enumerate_labellings(scores, transitions):
    """Yield (score, labelled segments, adjacent label pairs) for each non-overlapping labelling."""
    for kinds in product([None, 0, 1], repeat=len(SEGMENTS)):
        labelling = [
            (segment, kind) for segment, kind in enumerate(kinds) if kind is not None
        ]
        steps = [
            (SEGMENTS[b][0] - SEGMENTS[a][1], x, y)
            for (a, x), (b, y) in zip(labelling, labelling[1:])
        ]
        if all(gap >= 0 for gap, *_ in steps):
            adjacent_pairs = [(x, y) for gap, x, y in steps if gap == 0]
            score = sum(scores[pair] for pair in labelling) + sum(
                transitions[pair] for pair in adjacent_pairs
            )
            yield score, labelling, adjacent_pairs


def findings(model, *strings):
    return pii.detect_pii(Texts.of(strings), model)


@pytest.fixture(scope="module")
def model(spark, larger_folder):
    return pii.fit_unlabelled(read_input(spark, larger_folder, "documents"))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_rules_match_naive_regexes(text):
    assert [span[:3] for span in rules.find_by_rule(text)] == naive_findings(text)


@pytest.mark.parametrize("seed", range(12))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 2, (len(SEGMENTS), 2))
    transitions = -rng.exponential(2, (2, 2))
    labellings = list(enumerate_labellings(scores, transitions))
    starts, ends = np.array(SEGMENTS).T

    segments, kinds = np.nonzero(scores > 0)
    best_path = semi_crf.viterbi_decode(
        starts[segments], ends[segments], kinds, scores[segments, kinds], transitions
    )
    assert list(zip(segments[best_path], kinds[best_path])) == max(labellings)[1]

    normaliser = sum(math.exp(score) for score, *_ in labellings)
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for score, labelling, adjacent_pairs in labellings:
        for table, pairs in (
            (marginals, labelling),
            (transition_counts, adjacent_pairs),
        ):
            for pair in pairs:
                table[pair] += math.exp(score) / normaliser
    actual = semi_crf.forward_backward(
        np.zeros_like(starts), starts, ends, scores, transitions
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_segments_respect_max_length_and_sentence_boundaries():
    strings = ["ask J. Doe, at x@y.org today. Then\nGo", "1 " * 20]
    lattice = Lattice(Texts.of(strings), [[], []])
    candidates = {
        strings[row][start:end]
        for row, start, end in zip(*lattice.spans(slice(None)))
        if not row
    }
    assert candidates == {
        *("J", "Doe", "x@y.org", "Then", "Go"),
        *("J. Doe", "Doe, at x@y.org", "J. Doe, at x@y.org"),
    }
    assert (lattice.lasts - lattice.firsts).max() + 1 == MAX_ENTITY_TOKENS


@settings(deadline=None)
@given(st.lists(st.text("Aa1@.+( \n", max_size=12), min_size=1, max_size=3))
def test_features_are_independent_of_batching(strings):
    def extract_features(batch):
        texts = Texts.of(batch)
        return Lattice(texts, rules.find_in_batch(texts)).features().T.tolist()

    assert sorted(extract_features(strings)) == sorted(
        row for text in strings for row in extract_features([text])
    )


def test_model_detects_entities_not_covered_by_rules(model):
    text = (
        "Please contact Laura Whitfield at 12 Baker Street or call (415) 555-0132, born on "
        "4 March 1984, SSN 078-05-1120. Order 123456 of version 2.10.4 left on 2024-01-15."
    )
    assert {
        span.kind: text[span.start : span.end] for span in findings(model, text)[0]
    } == {
        "name": "Laura Whitfield",
        "address": "12 Baker Street",
        "phone": "(415) 555-0132",
        "birth_date": "4 March 1984",
        "national_id": "078-05-1120",
    }


@pytest.mark.parametrize(
    "text, expected",
    [
        ("my name is john smith and i need help", "my name is [NAME] and i need help"),
        (
            "she lives at 12 baker street with a cat",
            "she lives at [ADDRESS] with a cat",
        ),
        ("姓名: 王伟", "姓名: [NAME]"),
        ("مرحبا اسمي محمد علي", "مرحبا اسمي [NAME]"),
        ("please contact our office, it is open at 12 every day", None),
        ("今天天气很好，我们去公园散步。", None),
        ("الطقس جميل اليوم في المدينة", None),
    ],
)
def test_detects_entities_without_capitalisation(model, text, expected):
    assert pii.mask_pii(text, findings(model, text)[0]) == (expected or text)


@pytest.mark.parametrize(
    "form, parts, gap",
    [
        ("ask for {} at the desk", "ada bo cy dee eli fay gus hal", " "),
        ("请找{}办理手续", "赵 钱 孙 李 周 吴 郑 王", ""),
        ("कृपया {} से मिलें", "सीता गीता रवि मीना राजू अनु हरि उमा", " "),
    ],
)
def test_learns_labelled_spans_without_capitalisation(spark, form, parts, gap):
    *names, held_out_name = map(gap.join, product(parts.split(), repeat=2))
    start = form.index("{")
    rows = [
        (form.format(name), [Span("clerk", start, start + len(name))]) for name in names
    ]
    fitted_model = pii.fit(
        spark.createDataFrame(rows, f"text string, spans {spans.SPANS_TYPE}")
    )
    [detected] = findings(fitted_model, form.format(held_out_name))
    assert [span[:3] for span in detected] == [
        ("clerk", start, start + len(held_out_name))
    ]


def test_marginals_stay_finite_when_every_token_is_a_candidate():
    starts = np.arange(pii.MAX_EXAMPLE_LENGTH)
    scores = np.zeros((len(starts), 9))
    transitions = np.zeros((9, 9))
    marginals, _ = semi_crf.forward_backward(
        0 * starts, starts, starts + 1, scores, transitions
    )
    assert np.allclose(marginals, 0.1)


def test_held_out_precision_and_recall(model, sample_folder):
    passages = [
        doc["text"][:150].rpartition(" ")[0]
        for doc in read_rows(sample_folder, "documents")
    ]
    held_out = [
        examples.inject_synthetic_phrases(text, 10**6 + seed)
        for seed, text in enumerate(passages * 4)
    ]
    expected = {
        (row, *span[:3]) for row, (_, labels) in enumerate(held_out) for span in labels
    }
    predictions = enumerate(findings(model, *(text for text, _ in held_out)))
    actual = {(row, *span[:3]) for row, detected in predictions for span in detected}
    assert len(expected & actual) >= 0.92 * len(expected) and len(
        expected & actual
    ) >= 0.97 * len(actual)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "@a", "a@b.", "+1", "A ", "+1 ("]
)
def test_pathological_texts_take_linear_time(model, unit):
    start_time = time.process_time()
    findings(model, "@ 1.1.1." + unit * 30_000)
    assert time.process_time() - start_time < 5


def test_masking_merges_overlapping_spans():
    detected = [Span("card", 4, 9), Span("phone", 2, 6), Span("ip", 9, 10)]
    assert spans.mask_spans("0123456789ab", detected) == "01[PHONE][IP]ab"


def test_masks_card_immediately_after_another_number():
    text = "10.0.0.1 4111111111111111"
    detected = rules.find_by_rule(text)
    assert len(detected) == 1 and pii.mask_pii(text, detected) == "[IP] [CARD]"


def test_scans_and_redacts_edge_case_rows(spark, model):
    pii_text = f"{'filler ' * 50_000}\U0001f600 jo@mail.example, 10.0.0.1 and 4111 1111 1111 1111"
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, pii_text)]).withColumn(
        "n_chars", F.length("text")
    )
    kinds = pii.scan(docs, model).select("doc_id", "spans.kind").collect()
    expected = [
        (1, ["email", "ip", "card"]),
        *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert sort_rows(kinds) == sort_rows(expected)

    redacted_df = pii.redact(docs, model)
    assert redacted_df.dtypes == docs.dtypes
    redacted_text = f"{'filler ' * 50_000}\U0001f600 [EMAIL], [IP] and [CARD]"
    assert sort_rows(
        redacted_df.select("doc_id", "text", "n_chars").collect()
    ) == sort_rows(
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in [*EDGE_CASE_ROWS, (1, redacted_text)]
    )


def test_learns_new_entity_type_from_labelled_examples(spark):
    rows = [
        (f"badge B-{n:04} in room {n}", [Span("badge", 6, 12)._asdict()])
        for n in range(60)
    ]
    edge_cases = [
        (None, None),
        ("no spans", None),
        ("plain words", [Span("badge", 0, 5)._asdict()]),
    ]
    fitted_model = pii.fit(
        spark.createDataFrame(
            rows + edge_cases, f"text string, spans {spans.SPANS_TYPE}"
        )
    )
    assert [
        span[:3] for span in findings(fitted_model, "Room 12, badge B-7731")[0]
    ] == [("badge", 15, 21)]


def test_learns_sparse_spans_from_long_texts(spark):
    filler = "then we walked on to Room 7 and sat down " * 200
    rows = [
        (
            f"{filler}badge B-{n:04} {filler}",
            [Span("badge", len(filler) + 6, len(filler) + 12)],
        )
        for n in range(30)
    ]
    fitted_model = pii.fit(
        spark.createDataFrame(rows, f"text string, spans {spans.SPANS_TYPE}"), 60
    )
    [detected] = findings(fitted_model, "Room 12, badge B-7731")
    assert [span[:3] for span in detected] == [("badge", 15, 21)]


@settings(deadline=None)
@given(
    st.text("ab \U0001f600", max_size=90),
    st.sets(st.integers(0, 90)),
    st.integers(1, 30),
)
def test_windows_preserve_text_and_do_not_split_spans(text, offsets, size):
    boundaries = sorted(offset for offset in offsets if offset <= len(text))
    labels = [Span("kind", *pair) for pair in zip(boundaries[::2], boundaries[1::2])]
    span_texts = [text[span.start : span.end] for span in labels]
    chunks = windows.split_into_windows(text, labels, size)
    assert "".join(chunk for chunk, _ in chunks) == text
    assert [
        chunk[span.start : span.end]
        for chunk, chunk_spans in chunks
        for span in chunk_spans
    ] == span_texts
    assert all(len(chunk) <= size or chunk in span_texts for chunk, _ in chunks)


def test_empty_training_set_falls_back_to_rules(spark):
    empty_model = pii.fit(
        create_local_frame(spark, [], f"text string, spans {spans.SPANS_TYPE}")
    )
    assert findings(empty_model, "Mr. John Doe, 10.0.0.1") == [[Span("ip", 14, 22)]]


def test_query_summarises_every_document_with_few_false_positives(spark, larger_folder):
    docs = sorted(read_rows(larger_folder, "documents"), key=lambda doc: doc["doc_id"])
    rows = collect_sorted_tuples(queries.personal_data_findings(spark, larger_folder))
    false_positives = 0
    for doc, (*summary, all_spans) in zip(docs, rows, strict=True):
        expected_spans = naive_findings(doc["text"])
        serialised_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        ]
        counts = [
            [span[0] for span in expected_spans].count(kind)
            for kind in rules.RULE_KINDS
        ]
        assert summary == [
            doc["doc_id"],
            *counts,
            hashlib.sha256(",".join(serialised_spans).encode()).hexdigest(),
        ]
        assert set(serialised_spans) <= set(all_spans.split(","))
        false_positives += bool(all_spans and not expected_spans)
    assert false_positives <= 0.002 * len(docs)
