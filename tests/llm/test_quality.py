import random
from collections import Counter

import pytest

from shelfspark.llm.quality import (
    extract_domain,
    fit_prior,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_row_occurrences,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "#\n", " \n", "𝔘\t"]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(200)
    ]
    rows.append((800, "again " * 50_000))
    expected = Counter(
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows
    )
    assert (
        count_row_occurrences(
            evaluate_quality(documents(spark, rows)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_document_exactly_at_threshold_passes(spark):
    repeated_text = generate_text(1, 15)
    cases = [
        (generate_text(2, 20), ()),
        (generate_text(2, 19), ("too_short",)),
        (None, ("too_short",)),
        (f"{repeated_text} {generate_text(3, 70)} {repeated_text}", ()),
        (f"{repeated_text} {generate_text(3, 69)} {repeated_text}", ("repetitive",)),
        (generate_text(4, 20) + "##", ()),
        (generate_text(4, 20) + "###", ("symbols",)),
        (generate_text(5, 20) + "\nx" * 3, ()),
        (generate_text(5, 20) + "\nx" * 4, ("duplicate_lines",)),
        (generate_text(6, 20) + "x" * 600, ("long_words",)),
    ]
    result_df = evaluate_quality(
        documents(spark, [(i, text, None) for i, (text, _) in enumerate(cases)])
    )
    assert count_row_occurrences(
        result_df, "doc_id", "failed_rules", "kept", "host_failure_rate"
    ) == {
        (i, failed_rules, not failed_rules, None): 1
        for i, (_, failed_rules) in enumerate(cases)
    }


def test_drops_passing_documents_only_from_large_low_quality_hosts(spark):
    host_stats = {f"fair{i}": (i % 5, 30) for i in range(30)} | {
        "spam": (75, 100),
        "new": (3, 4),
    }
    pages = [
        (host, i < n_failed)
        for host, (n_failed, n_docs) in host_stats.items()
        for i in range(n_docs)
    ]
    rows = [
        (i, "stub" if should_fail else generate_text(i, 30), host)
        for i, (host, should_fail) in enumerate(pages)
    ]
    rows.append(rows[0])
    docs = documents(spark, rows)
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    expected = [
        (i, *CLASHING_COLUMNS)
        for i, text, host in rows
        if text != "stub" and host != "spam"
    ]
    assert count_row_occurrences(filtered_df, "doc_id", *CLASHING_COLUMNS) == Counter(
        expected
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = random.Random(2)
    samples = [(rng.randint(1, 60), rng.betavariate(2, 8)) for _ in range(4000)]
    host_stats = [
        (n_docs, sum(rng.random() < rate for _ in range(n_docs)))
        for n_docs, rate in samples
    ]
    prior = fit_prior(spark.createDataFrame(host_stats, "n_docs long, n_failed long"))
    assert (prior.alpha, prior.beta) == pytest.approx((2, 8), rel=0.15)


def test_extracts_hosts_from_urls(spark):
    urls = [
        "https://WWW.Example.org/a",
        "http://example.org:80/b?c",
        "no url at all",
        None,
    ]
    docs = documents(spark, [(i, "text", url) for i, url in enumerate(urls)])
    assert count_row_occurrences(
        evaluate_quality(docs, host=extract_domain("source")), "host"
    ) == {("example.org",): 2, (None,): 2}


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(documents(spark, [])).collect() == []
