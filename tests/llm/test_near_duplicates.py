from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfspark.llm import similar_sets
from shelfspark.llm.minhash import ShingleSets, SimilarityConfig
from shelfspark.llm.near_duplicates import (
    _find_candidate_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from shelfspark.llm.neighbours import label_components, link_neighbours
from shelfspark.llm.rows import scratch_tables
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    count_row_occurrences,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")
FOUR_GRAM_SIMILARITY = SimilarityConfig(width=4)


def test_minhash_estimates_jaccard_similarity():
    words = generate_text(1, 300).encode().split()
    signatures = ShingleSets.of_words(
        [words[:200], words[100:], words[:160]], 1
    ).min_hashes(4000)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(1 / 3, abs=0.03)
    assert np.mean(signatures[0] == signatures[2]) == pytest.approx(0.8, abs=0.03)


def test_finds_edges_across_partition_and_batch_boundaries(
    spark, configure, many_partitions
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    nodes_df = spark.range(60).select(col("id").alias("key"), col("id").alias("node"))

    def pair_keys_three_apart(batch):
        keys = batch["key"].to_numpy()
        left_indexes = np.flatnonzero(keys[3:] - keys[:-3] == 3)
        return left_indexes, left_indexes + 3

    with scratch_tables() as materialize:
        edges = link_neighbours(
            nodes_df, pair_keys_three_apart, 3, materialize
        ).collect()
    assert set(map(tuple, edges)) == {(node + 3, node) for node in range(57)}


def test_components_match_brute_force_at_threshold_and_for_transitive_chains(spark):
    rows = list(EDGE_CASE_ROWS)
    for pair in range(200):
        # Compare 100 shingles with their first 80 (exactly at the threshold) or 79 (just below).
        words = generate_text(pair, 103).split()
        rows += [
            (2 * pair, " ".join(words[: 83 - pair % 2])),
            (2 * pair + 1, "\n".join(words)),
        ]
    words = generate_text(5000, 400).split()
    rows += [(700 - step, " ".join(words[8 * step :][:103])) for step in range(30)]
    result_df = find_near_duplicates(documents(spark, rows), FOUR_GRAM_SIMILARITY)
    assert count_row_occurrences(result_df, *RESULT_COLUMNS) == Counter(
        brute_force.near_duplicates(rows, 4)
    )


@pytest.mark.parametrize("few_blocks", [0, 100])
def test_large_candidate_group_matches_brute_force_with_or_without_splitting(
    spark, monkeypatch, few_blocks
):
    monkeypatch.setattr(similar_sets, "_FEW_BLOCKS", few_blocks)
    template = generate_text(1, 150)
    rows = [(i, replace_random_words(template, i, 1 + i % 7)) for i in range(200)]
    rows += [
        (300 + i, replace_random_words(text, 1000 + i, 1)) for i, text in rows[:40]
    ]
    rows += [(400 + i, rows[3][1]) for i in range(100)]
    result_df = find_near_duplicates(
        documents(spark, rows), FOUR_GRAM_SIMILARITY, block_bytes=30_000
    )
    expected = brute_force.near_duplicates(rows, 4)
    assert 20 < len({component for _, _, component in expected}) < 150
    assert count_row_occurrences(result_df, *RESULT_COLUMNS) == Counter(expected)


def test_variants_of_one_document_skip_pairwise_block_comparison(spark, monkeypatch):
    monkeypatch.delattr(similar_sets, "_meetings")
    template = generate_text(1, 150)
    rows = [
        (i, replace_random_words(template, i, 3 if i % 2 else 8)) for i in range(300)
    ] + [(999, template)]
    result_df = find_near_duplicates(
        documents(spark, rows), FOUR_GRAM_SIMILARITY, block_bytes=20_000
    )
    assert count_row_occurrences(result_df, *RESULT_COLUMNS) == Counter(
        brute_force.near_duplicates(rows, 4)
    )


def test_small_clusters_sharing_a_template_are_split_before_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr(similar_sets, "_meetings")
    pages = [
        f"{generate_text(1, 100)} {generate_text(100 + page, 30)}"
        for page in range(100)
    ]
    rows = [(i, f"{pages[i % 100]} ending{i}") for i in range(300)]
    result_df = find_near_duplicates(
        documents(spark, rows), FOUR_GRAM_SIMILARITY, block_bytes=10_000
    )
    assert count_row_occurrences(result_df, *RESULT_COLUMNS) == {
        (i, 128, i % 100): 1 for i in range(300)
    }


def test_finds_distant_pair_among_dissimilar_documents_sharing_a_passage(spark):
    # The first and last documents share 96 of 120 distinct shingles, exactly at the threshold.
    passage, last_id = generate_text(7, 99), 1000
    rows = [
        (i, f"{passage} {generate_text(100 + i, 60 if i % last_id else 12)}")
        for i in range(last_id + 1)
    ]
    result_df = find_near_duplicates(
        documents(spark, rows).orderBy("doc_id"), FOUR_GRAM_SIMILARITY
    )
    assert count_row_occurrences(
        result_df.filter("n_members > 1"), *RESULT_COLUMNS
    ) == {(0, 108, 0): 1, (last_id, 108, 0): 1}


@pytest.mark.parametrize("n_labels", [4, 5, 6, 7])
@pytest.mark.parametrize("n_rows", [16, 17, 100])
def test_connects_similar_rows_with_long_common_prefix_at_any_distance(
    n_labels, n_rows
):
    rng = np.random.default_rng(1)
    keys = np.arange(n_rows) * 256 ** (7 - n_labels) // 256
    sketches = [rng.bytes(36) for _ in range(n_rows - 1)]
    batch = pa.record_batch({"key": keys, "sketch": [*sketches, sketches[0]]})
    assert label_components(n_rows, *_find_candidate_pairs(16, 42, batch))[-1] == 0


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (950, replace_random_words(generate_text(910, 40_000), 1, 100)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    retained_rows = set(EDGE_CASE_ROWS) - {(904, "ONE"), (None, generate_text(907, 60))}
    expected = {(*row, *CLASHING_COLUMNS): 1 for row in retained_rows}
    assert (
        count_row_occurrences(deduplicated_df, "doc_id", "text", *CLASHING_COLUMNS)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
