"""Check similarity matching against brute force, with texts above and below the short-text limit."""

import random
from itertools import combinations

import pytest

from shelfspark.operators import similarity as matching
from shelfspark.operators.similarity import find_best_matches, find_similar_pairs
from tests.support.plans import get_physical_plan
from tests.support.rows import make_df, values

SCHEMA = "id int, words array<string>, brand int"


def generate_text_variants(seed: int, n_texts: int) -> list[tuple]:
    vocabulary = [f"w{i}" for i in range(70)]
    base_texts = [
        random.Random(size).sample(vocabulary, size)
        for size in (0, 2, 4, 7, 11, 21, 42)
    ]
    rng = random.Random(seed)
    texts = []
    for i in range(n_texts):
        keep_probability = rng.choice([0.5, 0.8, 1.0])
        sampled_words = {
            word for word in rng.choice(base_texts) if rng.random() < keep_probability
        }
        words = sorted(sampled_words | set(rng.sample(vocabulary, rng.randrange(2))))
        texts.append((i, rng.sample(words, len(words)), rng.randrange(2)))
    return texts


def similarity(a: tuple, b: tuple) -> float:
    return len(set(a[1]) & set(b[1])) / max(1, len(set(a[1]) | set(b[1])))


@pytest.mark.parametrize("threshold", [0.6, 0.75, 1.0])
def test_finds_each_similar_pair_once(spark, threshold):
    texts = generate_text_variants(1, 250)
    expected = [
        (a[0], b[0], similarity(a, b))
        for a, b in combinations(texts, 2)
        if a[2] == b[2] and similarity(a, b) >= threshold
    ]
    assert (
        values(find_similar_pairs(make_df(spark, SCHEMA, texts), threshold, ["brand"]))
        == expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_finds_best_match_for_each_text(spark, threshold):
    texts = generate_text_variants(2, 200)
    catalogue = generate_text_variants(3, 30)
    expected = []
    for text in texts:
        best_match = min(
            catalogue, key=lambda entry: (-similarity(text, entry), entry[0])
        )
        if similarity(text, best_match) >= threshold:
            expected.append((text[0], best_match[0], similarity(text, best_match)))
    matches = find_best_matches(
        make_df(spark, SCHEMA, texts), make_df(spark, SCHEMA, catalogue), threshold
    )
    assert values(matches) == expected


@pytest.fixture
def n_candidates(monkeypatch) -> list[int]:
    """Record the number of candidate pairs generated by each search."""
    counts, original_scorer = [], matching._measured

    def record_candidate_count(candidates, *args):
        counts.append(candidates.count())
        return original_scorer(candidates, *args)

    monkeypatch.setattr(matching, "_measured", record_candidate_count)
    return counts


def test_long_text_matching_scales_linearly_with_small_vocabulary(spark, n_candidates):
    rng = random.Random(1)
    vocabulary = [f"w{word_id}" for word_id in range(300)]
    keys_per_text = matching._choose_lsh_params(0.5)[0]
    rows_processed = []
    for n_texts in (1000, 2000):
        sides = [
            [(i, rng.sample(vocabulary, 12), 0) for i in range(n_texts)]
            for _ in range(2)
        ]
        assert (
            find_best_matches(
                *(make_df(spark, SCHEMA, side) for side in sides), 0.5
            ).count()
            == 0
        )
        rows_processed.append(2 * n_texts * keys_per_text + n_candidates[-1])
    assert rows_processed[1] < 2.05 * rows_processed[0]


def test_long_text_matching_has_high_recall_at_threshold(spark):
    rng = random.Random(2)
    vocabulary = [f"w{word_id}" for word_id in range(300)]
    unions = [rng.sample(vocabulary, 16) for _ in range(1500)]
    texts = make_df(
        spark, SCHEMA, [(i, words[:12], 0) for i, words in enumerate(unions)]
    )
    catalogue = make_df(
        spark, SCHEMA, [(i, words[4:], 0) for i, words in enumerate(unions)]
    )
    matches = values(find_best_matches(texts, catalogue, 0.5))
    assert all(row == (row[0], row[0], 0.5) for row in matches)
    assert len(matches) >= 0.995 * len(unions)


def test_identical_texts_are_deduplicated_before_scoring(spark, n_candidates):
    texts = [(i, list("abcd" if i < 600 else "abc"), 0) for i in range(603)]
    pairs = find_similar_pairs(make_df(spark, SCHEMA, texts), 0.75).distinct()
    assert values(pairs.groupBy("similarity").count()) == [
        (0.75, 600 * 3),
        (1.0, 179_700 + 3),
    ]
    assert n_candidates == [1]


def test_subsets_and_lsh_bands_are_never_broadcast(spark, monkeypatch):
    plans, original_scorer = [], matching._measured

    def record_plan(candidates, *args):
        plans.append(get_physical_plan(candidates))
        return original_scorer(candidates, *args)

    monkeypatch.setattr(matching, "_measured", record_plan)
    find_best_matches(
        make_df(spark, SCHEMA, generate_text_variants(2, 40)),
        make_df(spark, SCHEMA, generate_text_variants(3, 40)),
        0.5,
    )
    assert "Join" in plans[0]
    assert "Broadcast" not in plans[0]


def test_short_and_long_texts_match_at_threshold(spark):
    texts = make_df(
        spark, SCHEMA, [(1, list("abcdefghij"), 0), (2, list("ABCDEFGHIJKL"), 0)]
    )
    entries = [("long", list("abcdefghijklmnopqrst")), ("short", list("ABCDEF"))]
    catalogue = make_df(spark, "id string, words array<string>", entries)
    assert values(find_best_matches(texts, catalogue, 0.5)) == [
        (1, "long", 0.5),
        (2, "short", 0.5),
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_pairs(make_df(spark, SCHEMA, []), 0)
