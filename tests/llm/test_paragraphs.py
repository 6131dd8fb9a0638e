from collections import Counter

import pytest

from shelfspark.llm.minhash import ShingleSets
from shelfspark.llm.paragraphs import MIN_WORDS, Bands
from shelfspark.llm.paragraphs import (
    compute_paragraph_removals,
    remove_repeated_paragraphs,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    count_row_occurrences,
)


def test_tuned_lsh_bands_reach_target_recall_at_threshold():
    bands = Bands.tuned(0.8, recall=0.99, max_hashes=96)
    assert bands == Bands(count=16, length=6)
    assert Bands(15, 6).recall(0.8) < 0.99 <= bands.recall(0.8)
    tokenized_texts = [generate_text(seed, 54).encode().split() for seed in range(3000)]
    full_keys = bands.keys(ShingleSets.of_words(tokenized_texts, 5))
    truncated_keys = bands.keys(
        ShingleSets.of_words([words[:44] for words in tokenized_texts], 5)
    )
    assert (full_keys == truncated_keys).any(axis=1).mean() >= 0.985
    with pytest.raises(ValueError, match="recall"):
        Bands.tuned(0.1, recall=0.999, max_hashes=8)


def test_removals_match_brute_force(spark):
    boilerplate = generate_text(1, 100)
    words = generate_text(2, 104).split()
    rows = EDGE_CASE_ROWS + [
        (
            i,
            f"{generate_text(100 + i, 25)}\n\n{replace_random_words(boilerplate, i, 1)}\nBye",
        )
        for i in range(60)
    ]
    rows += [
        (100, " ".join(words)),
        (101, "intro\r\n" + " ".join(words[:94]).replace("a", "A")),
        (102, " ".join(words[30:])),
        (
            103,
            "\n".join(
                [generate_text(3, MIN_WORDS), generate_text(4, MIN_WORDS - 1)] * 2
            ),
        ),
        (
            104,
            "\n".join([generate_text(3, MIN_WORDS), generate_text(4, MIN_WORDS - 1)]),
        ),
    ]
    result_df = compute_paragraph_removals(
        documents(spark, rows), passage_words=None, block_bytes=10_000
    )
    expected = brute_force.deduplicate_paragraphs(rows, MIN_WORDS)
    assert count_row_occurrences(result_df, "doc_id", "text") == Counter(expected)
    assert count_row_occurrences(
        result_df.filter("doc_id = 101"), "removals.first_doc_id"
    ) == {((100,),): 1}


def test_removes_line_wrapped_near_duplicates_and_keeps_isolated_short_lines(spark):
    def wrap_text(text, words_per_line, separator="\n"):
        words = text.split()
        return separator.join(
            " ".join(words[i : i + words_per_line])
            for i in range(0, len(words), words_per_line)
        )

    text = f"{generate_text(1, 39)} middle {generate_text(2, 39)}"
    short_line = generate_text(3, 13)
    variant_a, variant_b, variant_c = (
        text.replace("middle", word) for word in ("one", "two", "three")
    )
    at_minimum = wrap_text(generate_text(4, MIN_WORDS), 5)
    below_minimum = wrap_text(generate_text(5, MIN_WORDS - 1), 5)
    unique_text = wrap_text(generate_text(6, 60), 8)
    cases = [
        (f"{wrap_text(text, 8)}\n\n{short_line}\n\n{at_minimum}\n\n{below_minimum}",)
        * 2,
        (wrap_text(variant_a, 11), ""),
        (variant_b, ""),
        (wrap_text(variant_c, 6, "\r\n\r\n"), ""),
        (
            f"{unique_text}\n\n{wrap_text(variant_a, 7)}\n\nBye",
            f"{unique_text}\n\n\nBye",
        ),
        (
            f"{generate_text(7, 30)}\n{at_minimum}\n{generate_text(8, 30)}",
            f"{generate_text(7, 30)}\n{generate_text(8, 30)}",
        ),
        (f"{short_line}\n{generate_text(9, 30)}\n{below_minimum}",) * 2,
    ]
    rows, expected = (list(enumerate(texts)) for texts in zip(*cases))
    result_df = compute_paragraph_removals(documents(spark, rows))
    assert count_row_occurrences(result_df, "doc_id", "text") == Counter(expected)
    assert brute_force.deduplicate_paragraphs(rows, MIN_WORDS) == expected


def test_removes_embedded_duplicate_passage_from_all_but_first_document(spark):
    rows = []
    passages = [generate_text(seed, 50 + seed) for seed in range(40)]
    for i in range(120):
        passage = passages[i % 40] if i < 80 else passages[i % 40].replace(" ", "\n")
        rows.append(
            (i, f"{generate_text(100 + i, i)} {passage} {generate_text(300 + i, 30)}")
        )
    text_by_id = dict(
        compute_paragraph_removals(documents(spark, rows + EDGE_CASE_ROWS[:8]))
        .select("doc_id", "text")
        .collect()
    )
    assert all(text_by_id[i] == text for i, text in rows[:40] + EDGE_CASE_ROWS[:8])
    for i, text in rows[40:]:
        assert text_by_id[i].startswith(generate_text(100 + i, i)) and text_by_id[
            i
        ].endswith(generate_text(300 + i, 30))
        assert len(text_by_id[i].split()) <= i + 30 + 2 * 10


def test_keeps_lsh_collision_below_threshold_and_preserves_other_columns(spark):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    rows = [
        (1, " ".join(words_a)),
        (2, " ".join(words_b)),
        (3, " ".join(words_b[:83])),
        (4, None),
    ]
    docs = documents(spark, [*rows, (5, "a\n" + " ".join(words_a[:84]) + "\nb")])
    expected_df = documents(spark, [*rows, (5, "a\nb")])
    result_df = remove_repeated_paragraphs(docs, passage_words=None)
    assert count_row_occurrences(result_df, *docs.columns) == count_row_occurrences(
        expected_df, *docs.columns
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_paragraph_removals(documents(spark, [])).collect() == []
