import random
from itertools import accumulate

from pyspark.sql.functions import col, lit

from shelfspark.llm import rows as row_tools
from shelfspark.llm.columns import (
    SPANS_TYPE,
    merge_spans,
    running_totals,
    remove_byte_spans,
)
from tests.llm.corpora import documents, positions_to_spans, count_row_occurrences


def test_running_totals_carry_across_blocks(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 1000)]
    df = spark.createDataFrame([(array,) for array in arrays], "numbers array<int>")
    actual = [row[0] for row in df.select(running_totals(col("numbers"))).collect()]
    assert actual == [list(accumulate(array)) for array in arrays]


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    rng = random.Random(1)
    data = bytes(range(200, 250))
    starts_per_case = [rng.choices(range(40), k=rng.randint(0, 8)) for _ in range(200)]
    cases = [
        [(start, start + rng.randint(1, 9)) for start in starts]
        for starts in starts_per_case
    ]
    df = spark.createDataFrame([(case,) for case in cases], f"spans {SPANS_TYPE}")
    actual = df.select(
        merge_spans("spans"), remove_byte_spans(lit(data), merge_spans("spans"))
    ).collect()
    for case, (merged_spans, remaining_bytes) in zip(cases, actual):
        positions = {position for span in case for position in range(*span)}
        assert tuple(map(tuple, merged_spans)) == positions_to_spans(positions)
        assert remaining_bytes == bytes(
            byte for i, byte in enumerate(data) if i not in positions
        )


def test_exclude_rows_is_exact_with_saturated_bitmap(spark, monkeypatch):
    keyed_df = row_tools.select_with_row_key(
        documents(spark, [(i, "text") for i in [None, *range(500)]])
    )
    rejected_df = keyed_df.filter("doc_id % 2 = 0 OR doc_id IS NULL")
    assert row_tools.split_by_key_bitmap(keyed_df, rejected_df)[0].count() == 251
    monkeypatch.setattr(row_tools, "_SIEVE_WORDS", 1)
    assert row_tools.split_by_key_bitmap(keyed_df, rejected_df)[0].count() > 400
    assert count_row_occurrences(
        row_tools.exclude_rows(keyed_df, rejected_df), "doc_id"
    ) == {(i,): 1 for i in range(1, 500, 2)}
