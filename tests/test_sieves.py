import pytest
from pyspark.sql.functions import col

from shelfspark.operators import sieves
from tests.support.rows import make_df, values


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 5).select(col("id").cast("int"))
    candidates_df, unmatched_df = sieves.split_by_candidate_keys(
        spark.range(200_000), keys_df, ["id"]
    )
    assert candidates_df.filter("id % 5 = 0").count() == 40_000
    assert 200_000 - unmatched_df.count() == candidates_df.count() < 44_000


@pytest.mark.parametrize("max_words", [1, 1000])
@pytest.mark.parametrize("removed", [[], [None, 1, *range(300)]])
def test_anti_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, max_words, removed
):
    monkeypatch.setattr(sieves, "_MAX_WORDS", max_words)
    keys = [None, 0, *range(400), 399]
    left_df, right_df = (
        make_df(spark, "key int", zip(side)) for side in (keys, removed)
    )
    result_df = sieves.without_rare_keys_in(left_df, right_df, ["key"])
    assert values(result_df) == [
        (key,) for key in keys if key is None or key not in removed
    ]
