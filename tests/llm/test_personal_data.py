"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

import random

from shelfspark.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, count_row_occurrences
from tests.support.plans import get_physical_plan

BASIC_KINDS = ("email", "ip", "card", "phone")


def collect_findings(spark, texts: list[str]) -> list[list]:
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    return [row.findings for row in sorted(rows)]


def test_basic_pii_matches_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"a_@.-+ (é𝔘\n019",
        "a@b.c",
        "255",
        "256.",
        "1.2.",
        "0001.",
        "+1 555",
        "4111 1111 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "+4111 1111 1117",
        "1.2.3.99999999999",
    ]
    seen_kinds = set()
    for text, findings in zip(texts, collect_findings(spark, texts)):
        basic_findings = [
            (f.kind, f.start, f.end) for f in findings if f.kind in BASIC_KINDS
        ]
        assert basic_findings == brute_force.find_basic_pii(text), text
        seen_kinds.update(kind for kind, _, _ in basic_findings)
    assert seen_kinds == set(BASIC_KINDS)


def test_validates_other_pii_kinds_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "SSN: 219-09-9999": [("ssn", "219-09-9999")],
        "part 219-09-9999": [],
        "SSN: 666-09-9999": [],
        "social insurance no. 046 454 286": [("sin", "046 454 286")],
        "social insurance no. 046 454 287": [],
        "(403) 555-0199 is my phone": [("local_phone", "(403) 555-0199")],
        "phone about order 403-555-0199": [],
        "call +1 (403) 555-0199": [("phone", "+1 (403) 555-0199")],
        'api_key = "0a1b2c3d4e5f6a7b8c"': [("secret", "0a1b2c3d4e5f6a7b8c")],
        "commit 0a1b2c3d4e5f6a7b8c by a monkey": [],
    }
    results = collect_findings(spark, list(cases))
    matches = [
        [(f.kind, text[f.start : f.end]) for f in findings]
        for text, findings in zip(cases, results)
    ]
    assert dict(zip(cases, matches)) == cases


def test_context_adjusts_score_without_suppressing_basic_pii(spark):
    prefixes = ["card ", "", "invoice ", "card" + "." * 40]
    results = collect_findings(
        spark, [prefix + "4111111111111111" for prefix in prefixes]
    )
    assert [[f.score for f in findings] for findings in results] == [
        [0.95],
        [0.6],
        [0.25],
        [0.6],
    ]


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    n = 200_000
    texts = [
        "a" * n + " @",
        "1" * n,
        "1 " * n,
        "x@" + "a." * n + "b",
        "+1" + "(" * n,
        "é a@b.c" * 20_000,
    ]
    results = collect_findings(spark, texts)
    assert [len(findings) for findings in results] == [0, 0, 0, 1, 0, 20_000]
    assert (results[-1][-1].start, results[-1][-1].end) == (
        len(texts[-1]) - 5,
        len(texts[-1]),
    )


def test_masking_merges_overlaps_and_preserves_edge_case_rows(spark):
    text = "𝔘 a@b.org, +4111 1111 1117 and 10.0.0.1"
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, text)])
    expected_df = documents(spark, [*EDGE_CASE_ROWS, (1, "𝔘 #, # and #")])
    masked_df = mask_personal_data(docs, "#")
    assert count_row_occurrences(masked_df, *docs.columns) == count_row_occurrences(
        expected_df, *docs.columns
    )
    assert "Python" not in get_physical_plan(masked_df)


def test_edge_case_rows_and_empty_input_have_no_findings(spark):
    assert count_row_occurrences(
        find_personal_data(documents(spark, EDGE_CASE_ROWS)), "findings"
    ) == {((),): len(EDGE_CASE_ROWS)}
    assert find_personal_data(documents(spark, [])).collect() == []
