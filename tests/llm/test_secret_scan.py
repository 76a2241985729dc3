import hashlib
import re

import pytest

from tablecast.llm.queries import secret_report
from tablecast.llm.secret_scan import BASE_RULES, BlobLedger, Rule
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, with_clashing_columns

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
# All credentials in these tests are fake.
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "MADEUP0" * 2
TEXTS_WITH_SECRETS = [
    f'😀é API_KEY\' : "{HEX}" and {ACCESS}, not {ACCESS[:-1]} or {HEX[1:]}',
    "token=secret: swallowed-by-the-short-match ſecret=not-folded-like-s",
    f"\ufeff{HEX}{ACCESS}\ufeff {HEX}",
    f"{HEX} " * 30_000,
]


def reference_secret_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_spans(rows: list[dict]) -> list[list[tuple]]:
    return [[tuple(secret.values()) for secret in row["secrets"]] for row in rows]


@pytest.fixture
def ledger(spark, tmp_path) -> BlobLedger:
    return BlobLedger(spark, str(tmp_path / "ledger"))


def test_report_matches_regex_reference(spark, medium_dir, corpus):
    report_df = secret_report(spark, medium_dir)
    for row, document in zip(collect_sorted(report_df), corpus, strict=True):
        spans = reference_secret_spans(document["text"], whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        assert list(row.values())[1:] == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]
    assert not re.search(
        "Python|Arrow", report_df._jdf.queryExecution().executedPlan().toString()
    )


def test_reported_assignment_span_starts_at_keyword(spark, documents, tmp_path):
    documents([f"😀 token = '{HEX}' {ACCESS}"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    serialized_spans = "assign:2:27,hex:11:27,access:29:47"
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    assert secret_report(spark, str(tmp_path)).first()[1:] == (
        1,
        1,
        1,
        digest,
        serialized_spans,
    )


def test_handles_edge_case_and_duplicate_texts(ledger, documents, as_on_a_cluster):
    texts = [*EDGE_CASE_TEXTS, *TEXTS_WITH_SECRETS, *[TEXTS_WITH_SECRETS[0]] * 50]
    findings_df = ledger.find_secrets(
        with_clashing_columns(documents(texts), "blob", "secrets"),
        ["doc_id", "blob", "a.b"],
    )
    assert extract_spans(collect_sorted(findings_df)) == [
        reference_secret_spans(text) for text in texts
    ]


def test_detects_known_credential_formats(ledger, documents):
    cases = {
        "private_key": (
            "",
            "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
            " and more",
        ),
        "jwt": ("(", "eyJmadeup00.eyJmadeup00.signature0", ")"),
        "github": ("", "ghp_" + "X" * 36, ""),
        "slack": ("", "xoxb-" + "X" * 20, ""),
        "bearer": ("Bearer ", "X" * 32, "\n"),
        "url_login": ("ftp://someone:", "madeup", "@example.org"),
    }
    findings_df = ledger.find_secrets(
        documents(list(map("".join, cases.values()))), ["doc_id"]
    )
    expected = [
        [(kind, len(prefix), len(prefix + secret))]
        for kind, (prefix, secret, _) in cases.items()
    ]
    assert extract_spans(collect_sorted(findings_df)) == expected


def test_scans_only_new_content_rule_pairs(spark, frame, tmp_path):
    def scan(rules, history):
        ledger = BlobLedger(spark, str(tmp_path), rules)
        findings_df = ledger.find_secrets(
            frame("revision long, path string, text string", history),
            ["revision", "path"],
        )
        return extract_spans(collect_sorted(findings_df, "revision")), sum(
            len(entry.rules) for entry in ledger.entries().collect()
        )

    history = [(1, "a", HEX), (2, "a", "fixed"), (3, None, HEX)]
    hex_spans = [("hex", 0, 16)]
    assert scan(BASE_RULES, history) == ([hex_spans, [], hex_spans], 2 * 3)
    history += [(4, "a", HEX), (5, "b", "new")]
    assert (
        scan(BASE_RULES, history)
        == scan(BASE_RULES, history)
        == ([hex_spans, [], hex_spans, hex_spans, []], 3 * 3)
    )
    assert scan([*BASE_RULES[:2], Rule("hex", "fix")], history) == (
        [[], [("hex", 0, 3)], [], [], []],
        3 * 4,
    )


def test_redaction_replaces_only_merged_secret_spans(ledger, documents):
    texts = [*EDGE_CASE_TEXTS, *TEXTS_WITH_SECRETS, TEXTS_WITH_SECRETS[0]]
    docs_df = with_clashing_columns(
        documents(texts, [*range(len(texts) - 1), None]), "blob"
    )
    expected = []
    for text in texts:
        secret_indices = {
            i
            for _, start, end in reference_secret_spans(text)
            for i in range(start, end)
        }
        chars = (
            char if i not in secret_indices else "" if i - 1 in secret_indices else "#"
            for i, char in enumerate(text or "")
        )
        expected.append(text and "".join(chars))
    redacted_df = ledger.redact(docs_df, placeholder="#")
    assert (
        redacted_df.columns == docs_df.columns
        and [row["text"] for row in collect_sorted(redacted_df)] == expected
    )


def test_empty_table(ledger, documents):
    assert (
        ledger.find_secrets(documents([]), ["doc_id"]).collect()
        == ledger.redact(documents([])).collect()
        == []
    )
