from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from shelfspark.llm import mixing
from shelfspark.llm.mixing import (
    MixConfig,
    allocate_copies,
    cyclic_weights,
    mix,
    named_weights,
)
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    count_row_occurrences,
)

RECIPE = MixConfig(cyclic_weights([3, 1, 2]), volume=1.5, max_epochs=2)


def make_uniform_docs(words_by_source: dict) -> list[tuple]:
    sources = [
        source
        for source, n_words in words_by_source.items()
        for _ in range(n_words // 10)
    ]
    return [(i, "word " * 10, source) for i, source in enumerate(sources)]


def test_redistributes_excess_until_no_source_exceeds_epoch_cap(spark, many_partitions):
    # In code point order the weights are B 3, a 1, é 2, null 3; the budget is 1.5 * 2000 words.
    # B is capped immediately and null after one redistribution; the remaining 1800 are split 1:2.
    docs = documents(
        spark, make_uniform_docs({"a": 700, "B": 100, None: 500, "é": 700})
    )
    by_source = allocate_copies(docs, RECIPE).groupBy("source", "source_size", "target")
    totals = by_source.agg(F.sum(col("size") * col("copies"))).collect()
    assert {row[0]: tuple(row[1:]) for row in totals} == {
        "B": (100, 200.0, 200),
        "a": (700, 600.0, 600),
        "é": (700, 1200.0, 1200),
        None: (500, 1000.0, 1000),
    }


def test_inclusion_probability_scales_with_preference_and_caps_at_one(spark):
    sizes = [1] * 3000 + [3] * 3000 + [100] * 5
    docs = documents(spark, [(i, "w " * size) for i, size in enumerate(sizes)])
    config = MixConfig(
        named_weights({"web": 1}), volume=0.3, preference=lambda size: size
    )
    inclusion_rates = dict(
        allocate_copies(docs, config).groupBy("size").agg(avg("copies")).collect()
    )
    assert inclusion_rates[100] == 1
    assert 2.2 < inclusion_rates[3] / inclusion_rates[1] < 3.5


def test_edge_case_allocation_approximates_targets_and_matches_mix(spark, monkeypatch):
    rows = (
        EDGE_CASE_ROWS
        + [(i, "w " * (i % 37), f"s{i % 3}") for i in range(300)]
        + [(7000, "", "void")]
    )
    docs = documents(spark, rows)
    allocations = allocate_copies(docs, RECIPE).collect()
    assert len(allocations) == len(rows)
    by_source = defaultdict(list)
    for row in allocations:
        assert 0 <= row.copies <= (2 if row.size else 0)
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        sampled_words = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_words - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )

    monkeypatch.setattr(mixing, "_BROADCAST_BYTES", 0)
    mixed_df = mix(docs.repartition(5), RECIPE)
    assert mixed_df.columns == docs.columns
    expected = [
        (row.doc_id, *CLASHING_COLUMNS)
        for row in allocations
        for _ in range(row.copies)
    ]
    assert count_row_occurrences(mixed_df, "doc_id", *CLASHING_COLUMNS) == Counter(
        expected
    )


def test_rows_tied_at_cutoff_are_partially_sampled(spark, many_partitions):
    duplicate_rows = [(1, "w " * 10, "repeated")] * 100
    null_id_rows = [(None, f"w{i} " * 10, None) for i in range(100)]
    docs = documents(
        spark, duplicate_rows + null_id_rows + make_uniform_docs({"distinct": 1000})
    )
    config = MixConfig(named_weights({}, others=1), volume=1.37)
    sources = ("repeated", None, "distinct")
    assert count_row_occurrences(allocate_copies(docs, config), "source", "copies") == {
        (source, copies): n_rows
        for source in sources
        for copies, n_rows in [(1, 63), (2, 37)]
    }
    row_counts = count_row_occurrences(mix(docs, config), "source", "text")
    assert Counter(source for source, _ in row_counts.elements()) == dict.fromkeys(
        sources, 137
    )
    assert (
        count_row_occurrences(mix(docs.repartition(5), config), "source", "text")
        == row_counts
    )


def test_excludes_zero_weight_source_even_when_others_are_capped(spark):
    docs = documents(spark, make_uniform_docs({"wanted": 50, "other": 500}))
    assert count_row_occurrences(
        mix(docs, MixConfig(named_weights({"wanted": 1}))), "source"
    ) == {("wanted",): 10}


def test_empty_input_returns_no_rows(spark):
    assert mix(documents(spark, []), RECIPE).collect() == []


def test_config_rejects_zero_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixConfig(named_weights({}), max_epochs=0)
