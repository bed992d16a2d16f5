"""All addresses and numbers in these tests are synthetic or are published examples from the relevant standards."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyloom.llm import jobs
from skyloom.llm.pii import find_pii, find_spans, redact
from tests.llm.conftest import EDGE_CASE_ROWS, sort_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+-_ (9é",
    "0",
    "255",
    "256",
    "1.2",
    "x@y.z",
    "4111111111111111",
    "+1 555 0100",
    " test ",
    "1.2.3.4",
]


def reference_is_valid(kind, value):
    digits = [int(char) for char in value if char.isdigit()][::-1]
    luhn_sum = sum(
        sum(map(int, str(digit * (1 + position % 2))))
        for position, digit in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if reference_is_valid(kind, match[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_common_pii_types_match_reference_patterns(text):
    assert [
        span[:3] for span in find_spans(text) if span.kind in REFERENCE_PATTERNS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("BE68 5390 0754 7034 BIC", [("iban", "BE68 5390 0754 7034")]),
        ("pay GB83 WEST 1234 5698 7654 32 now", []),
        ("card 4111-1111-1111-1112", []),
        ("SSN: 123-45-6789", [("ssn", "123-45-6789")]),
        ("part 123-45-6789", []),
        ("SSN: 666-45-6789", []),
        ("routing number 123456780", [("routing", "123456780")]),
        ("routing number 123456789", []),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        ("from 2001:db8::7334 at 12:30:45", [("ipv6", "2001:db8::7334")]),
    ],
)
def test_filters_matches_by_validators_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_spans(text)
    ] == expected


def test_only_words_in_context_window_affect_score():
    texts = [
        f"{prefix} 4111 1111 1111 1111"
        for prefix in ("visa", "visa" + " blah" * 20, "invoice")
    ]
    assert [find_spans(text)[0].score for text in texts] == [1.0, 0.75, 0.55]


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a.", "+1 ", "0.", "A1:", "a@"])
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 200_000 + ".1.1.1@")
    assert time.process_time() - start_time < 10


def test_spans_use_code_point_offsets_and_edge_case_rows_have_no_pii(documents):
    pii_df = find_pii(documents([*EDGE_CASE_ROWS, (1, "🙂é ann@mail.invalid")]))
    assert sort_rows(
        (doc_id, [span[:3] for span in spans]) for doc_id, spans in pii_df.collect()
    ) == sort_rows(
        [*[(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS], (1, [("email", 3, 19)])]
    )
    assert find_pii(documents([])).isEmpty()


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(documents):
    redacted_df = redact(
        documents([*EDGE_CASE_ROWS, (1, "at root@192.0.2.1, or +44 20 7946 0000.")])
    )
    assert sort_rows(redacted_df.select("doc_id", "text")) == sort_rows(
        [*EDGE_CASE_ROWS, (1, "at [EMAIL], or [PHONE].")]
    )


def test_job_matches_reference_patterns(spark, sample):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    report_df = jobs.personal_data_report(spark, str(sample)).drop("spans", "max_score")
    assert sort_rows(report_df) == sort_rows(build_expected_row(*row) for row in rows)
