"""Test secret scanning. All credentials are fake and grant no access."""

import hashlib
import re
import time
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries, secret_scan
from holdfast.llm.secret_scan import find_secrets
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, read_rows
from tests.support import collect_sorted_tuples

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *"=: \"'\né(",
    "token",
    "API_KEY",
    "ſecret",
    "AKIA",
    "ABCD1234",
    "0123456789ab",
    "abc",
]


def naive_findings(text, whole_matches=False):
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    findings = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def literals(text):
    return [
        text[span.start : span.end] for span in find_secrets(text) if not span.by_rule
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_rule_findings_match_reference_regexes(text):
    assert [span[:3] for span in find_secrets(text) if span.by_rule] == naive_findings(
        text
    )


@pytest.mark.parametrize(
    "text",
    [
        'db_pass = "q7!Rv#2mZ"',
        "export DB_PWD=q7!Rv#2mZ",
        "smtp:\n  passphrase: q7!Rv#2mZ\n",
        '{"clientCredentials": "q7!Rv#2mZ", "user": "someone"}',
        "$config['auth'] => 'q7!Rv#2mZ',",
        "signingKey := `q7!Rv#2mZ`",
        'PASSWORD: str = "q7!Rv#2mZ"',
        'os.environ["ACCESS_KEY"] = """q7!Rv#2mZ"""',
        "<Password>q7!Rv#2mZ</Password>",
        '<add key="MailPassword" value="q7!Rv#2mZ"/>',
        "- name: DB_PASSWORD\n  value: q7!Rv#2mZ",
        "define('DB_PASSWORD', 'q7!Rv#2mZ');",
        'client.setPassword("q7!Rv#2mZ")',
        "tool --user me --password q7!Rv#2mZ",
        'url = "Server=db;Uid=me;Pwd=q7!Rv#2mZ;"',
        "it's said é\U0001f600 that x = 'q7!Rv#2mZ'; y = x; self.z = y\nlogin(pwd=self.z)",
        "RAW=q7!Rv#2mZ\nDB_PASS=${RAW}",
        "RAW = q7!Rv#2mZ\nDB_PASS = $(RAW)",
        "app.raw=q7!Rv#2mZ\ndb.pass=${app.raw}",
        "[main]\nraw = q7!Rv#2mZ\npwd = %(raw)s",
        "DATABASE_URL=postgres://app:q7!Rv#2mZ@db.example:5432/main",
        'raw = "q7!Rv#2mZ"\nurl = f"redis://:{raw}@cache.example"',
        '#define WIFI_PASS "q7!Rv#2mZ"',
        "FROM base\nENV DB_PASS q7!Rv#2mZ\n",
        "curl -H 'Authorization: Bearer q7!Rv#2mZ' api.example",
        "shared: &login q7!Rv#2mZ\ndb:\n  pwd: *login\n",
        "tls:\n  private_key: |\n    q7!Rv#2mZ\n  port: 443\n",
    ],
)
def test_detects_literal_in_each_supported_syntax(text):
    assert literals(text) == ["q7!Rv#2mZ"]


def test_detects_all_parts_of_concatenated_secret():
    text = 'a = "k9X"\nb = "2mQ" "7w"\nother = "Zk29Lm0x"\nc = a + b\npwd = f"{c}!z"'
    assert literals(text) == ["k9X", "2mQ", "7w", "!z"]


def test_augmented_assignment_keeps_previous_value():
    assert literals('x = "k9X!"\nx += "2mQ7"\npwd = x') == ["k9X!", "2mQ7"]


def test_variable_resolves_to_latest_preceding_assignment():
    assert literals(
        'x = "Old1!value"\nx = "New2!value"\npwd = x\nx = "Late3!value"'
    ) == ["New2!value"]


@pytest.mark.parametrize(
    "text",
    [
        'def connect():\n    return login(pwd=RAW)\n\nRAW = "q7!Rv#2mZ"\nRAW = "Late3!value"',
        "db.pass=${first}\nfirst=${second}\nsecond=q7!Rv#2mZ",
        'resource "db" "main" {\n  pwd = local.raw\n}\nlocals {\n  raw = "q7!Rv#2mZ"\n}',
    ],
)
def test_resolves_forward_references(text):
    assert literals(text) == ["q7!Rv#2mZ"]


def test_single_assignments_resolve_in_any_order():
    lines = ['a = "k9X"', 'b = a + "2mQ"', 'pwd = f"{b}7w!z"', 'other = "Zk29Lm0x"']
    for permutation in permutations(lines):
        assert sorted(literals("\n".join(permutation))) == ["2mQ", "7w!z", "k9X"]


def test_circular_references_preserve_literals():
    assert literals('a = b + "q7!Rv#2mZ"\nb = a\npwd = b') == ["q7!Rv#2mZ"]
    assert literals("pwd = a\na = pwd") == []


@pytest.mark.parametrize(
    "text",
    [
        'colour = "q7!Rv#2mZ"',
        'password_file = "/etc/app/login.txt"',
        'password_label = "Type it twice!"',
        'pwd = "<your password>"',
        'pwd = "${FROM_VAULT}"',
        "pwd = $(FROM_VAULT2)",
        "pwd = %(from_vault2)s",
        'pwd = "********"',
        "pwd = read_password2()",
        "pwd = settings.database_login",
        'public_key = "q7!Rv#2mZ"',
        'compass = "N45!E12"',
        "postgres://user:password@db.example",
        "https://db.example:8080/people/a1b2c3@mail.example",
        "Authorization: Bearer $LOGIN",
        "description: |\n  q7!Rv#2mZ",
        'if pwd == "q7!Rv#2mZ":',
        "The key: patience, and the pass: Hannibal's.",
    ],
)
def test_ignores_non_secret_assignments(text):
    assert literals(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        *(
            "a",
            "a:",
            "a=",
            "a.",
            "-",
            " ",
            '="',
            "<a",
            "set.",
            "x=x+x\n",
            "x='${",
            "(' ",
            "a: \n",
        ),
        *("://a:", "ENV ", "a: |\n ", "a: &", "a=$(", "a=%(a.", "x+=x\n"),
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets('x = "k9X!2mQ"\npwd' + unit * (100_000 // len(unit)))
    assert time.process_time() - start_time < 5


def test_scan_and_redact_handle_edge_case_rows(spark):
    text_with_secrets = (
        f"{'filler ' * 50_000}é token = {'ab12' * 6} and pwd='q7!Rv#2mZ'"
    )
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, text_with_secrets)])
    kinds = secret_scan.scan(docs_df).select("doc_id", "spans.kind").collect()
    expected = [
        (1, ["assign", "hex", "literal"]),
        *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert sort_rows(kinds) == sort_rows(expected)

    redacted_df = secret_scan.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected_text = f"{'filler ' * 50_000}é token = [SECRET] and pwd='[SECRET]'"
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        [*EDGE_CASE_ROWS, (1, expected_text)]
    )
    assert secret_scan.scan(documents(spark, [])).count() == 0


def test_scans_text_without_assignment_operator(spark):
    lines = [
        f'{directive} DB_PASS "q7!Rv#2mZ"' for directive in ("#define", "ENV", "setenv")
    ]
    findings = (
        secret_scan.scan(documents(spark, enumerate(lines)))
        .select("spans.kind")
        .collect()
    )
    assert [row.kind for row in findings] == [["literal"]] * len(lines)


def test_query_returns_findings_digest_for_every_document(spark, larger_folder):
    def build_expected_row(doc):
        findings = naive_findings(doc["text"], whole_matches=True)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in findings
        )
        counts = [
            [span[0] for span in findings].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )

    expected = sorted(map(build_expected_row, read_rows(larger_folder, "documents")))
    assert any(row[1] for row in expected)
    assert (
        collect_sorted_tuples(queries.secret_findings(spark, larger_folder)) == expected
    )


def test_query_assignment_span_starts_at_variable_name(spark, tmp_path):
    text = f"é Token = '{'ab12' * 6}' and secret=short"
    documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    formatted_spans = "assign:2:35,hex:11:35"
    expected = (
        1,
        1,
        0,
        1,
        hashlib.sha256(formatted_spans.encode()).hexdigest(),
        formatted_spans,
    )
    assert collect_sorted_tuples(queries.secret_findings(spark, str(tmp_path))) == [
        expected
    ]
