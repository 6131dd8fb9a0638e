import os
import random
from collections import Counter

import numpy as np
import pytest

from shelfspark.llm import batches, bwt
from shelfspark.llm.repeats import compute_repeat_removals, remove_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    count_row_occurrences,
)

RESULT_COLUMNS = ("doc_id", "n_bytes", "spans", "kept")


@pytest.mark.parametrize("seed", range(25))
def test_merged_bwt_has_correct_suffix_order_and_lcp_array(seed):
    rng = random.Random(seed)
    end_marker = bytes([bwt.END_MARKER])
    depth = 6
    shards = [
        b"".join(
            bytes(rng.choices(b"\x00a", k=rng.randint(0, 25))) + end_marker
            for _ in range(3)
        )
        for _ in range(rng.randint(1, 5))
    ]
    text = b"".join(shards)
    starts = np.cumsum([0, *map(len, shards)])
    transforms = [
        bwt.transform(np.frombuffer(shard, np.uint8), start + np.arange(len(shard)))
        for shard, start in zip(shards, starts)
    ]
    merged, lcp = bwt.merge(transforms, depth)

    assert sorted(merged.positions) == list(range(len(text)))
    assert bytes(merged.symbols) == bytes(text[p - 1] for p in merged.positions)
    suffixes = [
        text[p : text.index(end_marker, p) + 1][:depth] for p in merged.positions
    ]
    assert suffixes == sorted(suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair).rstrip(end_marker))
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]


def make_overlapping_rows() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_text(1, 30)
    template = generate_text(2, 120)
    long_text = dict(EDGE_CASE_ROWS)[910]
    rows = EDGE_CASE_ROWS + [
        (i, f"{generate_text(100 + i, 8)} {passage} {generate_text(200 + i, 8)}")
        for i in range(60)
    ]
    rows += [(100 + i, replace_random_words(template, i, 3)) for i in range(30)]
    rows += [(200 + i, template) for i in range(10)]
    rows += [
        (300 + i, "".join(rng.choices(["a" * 20, "ab" * 9, "é"], k=20)))
        for i in range(20)
    ]
    return rows + [
        (950, long_text[25_000:35_000]),
        (400, long_text[-60:]),
        (401, generate_text(3, 20) * 3),
    ]


@pytest.mark.parametrize("sizes", [{}, {"routing_bytes": 40_000, "merge_bytes": 3000}])
def test_removals_match_brute_force_regardless_of_partitioning(spark, sizes):
    rows = make_overlapping_rows()
    removals_df = compute_repeat_removals(documents(spark, rows), **sizes)
    assert count_row_occurrences(removals_df, *RESULT_COLUMNS) == Counter(
        brute_force.find_repeated_spans(rows)
    )


def test_custom_length_matches_brute_force_when_all_partitions_are_oversized(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("abc", k=i))) for i in range(70)]
    removals_df = compute_repeat_removals(
        documents(spark, rows), length=9, merge_bytes=16
    )
    assert count_row_occurrences(removals_df, *RESULT_COLUMNS) == Counter(
        brute_force.find_repeated_spans(rows, 9)
    )


def test_heavily_duplicated_rows_do_not_cause_skew(spark, monkeypatch):
    original_map_groups = batches.map_groups

    def map_groups_with_size_limit(df, key, function, schema):
        def apply_with_size_check(group):
            if group.nbytes > 50_000:
                raise MemoryError(f"A {key} has {group.nbytes} bytes")
            return function(group)

        return original_map_groups(df, key, apply_with_size_check, schema)

    monkeypatch.setattr(batches, "map_groups", map_groups_with_size_limit)
    text = generate_text(1, 200)
    rows = [
        (1, text[:300]),
        *[(2, text)] * 300,
        *[(None, f"{text} {generate_text(2, 20)}")] * 300,
    ]
    removals_df = compute_repeat_removals(
        documents(spark, rows), routing_bytes=10_000, merge_bytes=10_000
    )
    assert count_row_occurrences(removals_df, *RESULT_COLUMNS) == Counter(
        brute_force.find_repeated_spans(rows)
    )


def test_removes_50_byte_repeats_from_later_documents_and_keeps_49_byte_repeats(spark):
    repeated_text = "".join(f"{i:02}" for i in range(25))
    input_rows = [
        (1, f"<{repeated_text}é"),
        (2, f"[{repeated_text}]"),
        (3, f"[{repeated_text[1:]}]"),
        (4, f"{repeated_text}è!"),
        (5, None),
    ]
    expected_rows = [input_rows[0], (2, "[]"), (3, "["), (4, "�!"), input_rows[4]]
    input_rows.append((6, f"({repeated_text[1:]})"))
    expected_rows.append(input_rows[-1])
    docs_df = documents(spark, input_rows)
    assert count_row_occurrences(
        remove_repeats(docs_df), *docs_df.columns
    ) == count_row_occurrences(documents(spark, expected_rows), *docs_df.columns)


def test_empty_input_returns_no_rows(spark):
    assert compute_repeat_removals(documents(spark, [])).collect() == []
