import random
from collections import Counter

import pytest

from shelfspark.llm.decontamination import decontaminate, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_row_occurrences,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "spans")
# Synthetic benchmark items.
QUESTION = "Which planet is closest to the Sun, and how long is its year?"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, QUESTION.upper()),
    (3, "a b a"),
    (4, "É b"),
    (5, "?!"),
    (6, None),
    (None, "one"),
    (7, "x"),
    (8, generate_text(906, 25)),
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 600])
def test_contamination_matches_brute_force_with_one_or_multiple_automata(
    spark, automaton_bytes
):
    rng = random.Random(1)
    fragments = ["a ", "A,", "b ", "b--\n", "É ", "é ", "ab ", "𝔘", "_"]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(fragments, k=i % 40))) for i in range(300)
    ]
    rows += [
        (800, "𝔘é… " + QUESTION.replace(" ", " *\n ")),
        (801, " ".join(QUESTION.split()[:9])),
    ]
    docs = documents(spark, rows)
    result_df = find_contamination(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS), automaton_bytes=automaton_bytes
    )
    assert count_row_occurrences(result_df, *RESULT_COLUMNS) == Counter(
        brute_force.contamination(rows, BENCHMARK_ITEMS)
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = documents(spark, [(i, "b a") for i in range(20)])
    result_df = find_contamination(
        docs, make_benchmark_df(spark, [(1, "a b"), (2, "a x b")])
    )
    assert count_row_occurrences(result_df, "n_hit") == {(0,): 20}


def test_drops_documents_containing_benchmark_question_or_answer(spark):
    answer = "Mercury, whose year lasts 88 days"
    benchmark_df = spark.createDataFrame(
        [("q1", QUESTION, answer)], ["item_id", "question", "answer"]
    )
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (907, f"Quiz: {QUESTION}"), (None, answer.lower())]
    )
    clean_df = decontaminate(docs, benchmark_df, fields=("question", "answer"))
    assert clean_df.columns == docs.columns
    expected = Counter((*row, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS)
    assert (
        count_row_occurrences(clean_df, "doc_id", "text", *CLASHING_COLUMNS) == expected
    )


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert count_row_occurrences(result_df, *RESULT_COLUMNS) == {(1, 2, 0, (), ()): 1}
    assert (
        decontaminate(
            documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
