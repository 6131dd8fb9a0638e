import random

import pytest

from shelfspark.sources import stored_tables
from shelfspark.sources.stored_tables import AppendTable, KeyedTable
from tests.support.faults import stopped_at_marker
from tests.support.rows import make_df, values


@pytest.mark.parametrize(("n_rows", "bucket_rows"), [(10, 1000), (100, 4)])
def test_merge_applies_upserts_and_deletes_before_and_after_compaction(
    spark, tmp_path, n_rows, bucket_rows
):
    rng = random.Random(1)
    table = KeyedTable(
        spark, str(tmp_path), ["key"], bucket_rows=bucket_rows, rewrite_after=2
    )
    expected = dict.fromkeys(range(n_rows), 0)
    table.start(make_df(spark, "key int, value int", expected.items()))
    for batch_id in range(1, 6):
        rows = [(key, batch_id, rng.random() < 0.4) for key in rng.sample(range(15), 6)]
        table.merge(
            make_df(spark, "key int, value int, gone boolean", rows),
            f"{batch_id}",
            "gone",
        )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in rows
        }
        remaining = sorted(row for row in expected.items() if row[1] is not None)
        assert values(table.read()) == remaining
    lookup_keys = make_df(spark, "key int", zip([*range(8), 3, 999]))
    assert values(table.read_keys(lookup_keys)) == [
        row for row in remaining if row[0] < 8
    ]


def test_interrupted_merge_preserves_table_and_retry_is_idempotent(spark, tmp_path):
    def make_batch(value):
        return make_df(spark, "key int, value string", [(1, value)])

    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.start(make_batch("old"))
    with stopped_at_marker(1):
        table.merge(make_batch("lost"), "a/b_c")

    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    reopened.start(make_batch("started twice"))
    assert values(reopened.read()) == [(1, "old")]
    reopened.merge(make_batch("new"), "a/b_c")
    reopened.merge(make_batch("replayed"), "a/b_c")
    assert values(reopened.read()) == [(1, "new")]
    assert reopened.labels() == ["start", "a/b_c"]


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2), "first")
    with stopped_at_marker(1):
        table.append(spark.range(2, 4), "second")
    table.append(spark.range(2, 4), "second")
    assert values(table.append(spark.range(9), "first")) == [(0,), (1,)]
    assert values(table.read()) == [(0,), (1,), (2,), (3,)]


def test_appends_are_compacted_and_labels_preserved(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "_MARKERS_PER_FOLDER", 4)
    table = AppendTable(spark, str(tmp_path), rewrite_after=2)
    for batch_id in [*range(10), 0]:
        assert values(
            table.append(spark.range(batch_id, batch_id + 1, 1, 1), f"{batch_id}")
        ) == [(batch_id,)]
    reopened = AppendTable(spark, str(tmp_path))
    assert reopened.labels() == [f"{batch_id}" for batch_id in range(10)]
    assert values(reopened.read()) == list(zip(range(10)))
    assert len(reopened.read().inputFiles()) <= 3
