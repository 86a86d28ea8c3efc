"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import random
import re

from fourfold.llm import queries
from fourfold.llm.personal_data import BASE_RECOGNIZERS, RECOGNIZERS, find_personal_data
from tests.llm.support import make_documents, sort_nulls_first, make_edge_case_rows
from tests.support import collect_sorted_rows


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def brute_force(text: str | None) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, _: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) < 256,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_recognizer_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "1",
        "25",
        "007",
        "4111",
        "999",
        ".",
        ".",
        " ",
        "-",
        "+1",
        "(",
        "@",
        "a.b",
        "_",
        "é",
    ]
    rows = make_edge_case_rows(
        "😀 a@b.c_d@e.f order 4111 1111 1111 1111 version 0010.0.0.1.2.3.4.5 +1 (614) 555-8001",
        "256.1.1.1.1 4111 1111 1111 1112 +12345678",
        *("".join(rng.choices(fragments, k=200)) for _ in range(500)),
    )
    actual = collect_sorted_rows(
        find_personal_data(make_documents(spark, rows), BASE_RECOGNIZERS),
        "doc_id",
        "spans",
    )
    assert {span.kind for _, spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert [
        (doc_id, [span[:3] for span in spans]) for doc_id, spans in actual
    ] == sort_nulls_first((doc_id, brute_force(text)) for doc_id, text in rows)


def test_checksum_validation_and_context_scoring(spark):
    expected = {
        "see 10.1.2.3": [("ip", 0.6)],
        "Server 10.1.2.3": [("ip", 0.95)],
        "version 10.1.2.3": [("ip", 0.4)],
        "GB82 WEST 1234 5698 7654 32 is the account": [("iban", 1.0)],
        "GB83 WEST 1234 5698 7654 32": [],
        "SSN: 123-45-6789": [("ssn", 0.65)],
        "part 123-45-6789": [],
        "SSN: 666-45-6789": [],
    }
    actual = collect_sorted_rows(
        find_personal_data(make_documents(spark, enumerate(expected))),
        "doc_id",
        "spans",
    )
    assert [[(span.kind, span.score) for span in spans] for _, spans in actual] == list(
        expected.values()
    )


def test_iban_span_ends_at_country_specific_length(spark):
    expected = {
        "BE68 5390 0754 7034 BIC GEBABEBB": "<PERSONAL> BIC GEBABEBB",
        "BE68539007547034 EUR 2024": "<PERSONAL> EUR 2024",
        "BE68 5390 0754 7034 NO93 8601 1117 947": "<PERSONAL> <PERSONAL>",
        "DE89 37040044 0532013000": "<PERSONAL>",
        "BE69 5390 0754 7034 BIC": "BE69 5390 0754 7034 BIC",
    }
    iban_recognizers = [
        recognizer for recognizer in RECOGNIZERS if recognizer.kind == "iban"
    ]
    result = find_personal_data(
        make_documents(spark, enumerate(expected)), iban_recognizers
    )
    assert collect_sorted_rows(result, "doc_id", "redacted") == list(
        enumerate(expected.values())
    )


def test_long_texts_are_fully_scanned_and_redacted(spark):
    prefix = f"{'a' * 400_000} {'1' * 400_000}.2.3.4 "
    result = find_personal_data(
        make_documents(spark, [(1, f"{prefix}😀 me@1.2.3.4!")])
    ).first()
    assert [span.kind for span in result.spans] == ["email", "ip"]
    assert result.redacted == f"{prefix}😀 <PERSONAL>!"


def test_empty_table(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_corpus(spark, medium_tables):
    docs = collect_sorted_rows(
        queries.read_table(spark, medium_tables, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, ",".join("{}:{}:{}".format(*span) for span in brute_force(text)))
        for doc_id, text in docs
    ]
    report = queries.personal_data_findings(spark, medium_tables)
    assert collect_sorted_rows(report, "doc_id", "spans") == expected
