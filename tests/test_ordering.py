"""Check window scans, as-of joins and quantiles against plain Python when groups span partitions."""

import math
import random
import statistics

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfspark.operators import ordering
from shelfspark.operators.quantiles import exact_median, exact_quartiles
from tests.support.rows import make_df, values

pytestmark = pytest.mark.usefixtures("many_partitions")

GROUPS = [None, "a", "b", "z", *["hot"] * 6]


def test_skewed_group_spans_partitions_with_consecutive_row_numbers(spark):
    rng = random.Random(1)
    rows = [(rng.choice(GROUPS) or "", rng.random()) for _ in range(1000)]
    partitioned_df = ordering.range_partition_and_sort(
        make_df(spark, "g string, v double", rows), "g", "v"
    )
    sizes = [
        row["count"]
        for row in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < len(rows) / 4
    expected = [(*row, row_number) for row_number, row in enumerate(sorted(rows), 1)]
    assert (
        values(ordering.add_row_numbers(partitioned_df, "n"), "g", "v", "n") == expected
    )


def test_window_scans_propagate_across_all_null_partitions(spark):
    rng = random.Random(2)
    rows = [
        (n, rng.choice(GROUPS), rng.randint(-3, 3), n if rng.random() < 0.02 else None)
        for n in range(400)
    ]
    result_df = ordering.apply_window_scans(
        ordering.range_partition_and_sort(
            make_df(spark, "n int, g string, w int, rare int", rows), "g", "n"
        ),
        ["g"],
        earlier=ordering.previous_non_null("rare"),
        later=ordering.next_non_null("rare"),
        before=ordering.sum_preceding_rows("w"),
        elsewhere=ordering.sum_other_rows("w"),
    )

    def compute_expected_row(n, group):
        other_rows = [row for row in rows if row[1] == group and row[0] != n]
        non_null_values = [row[3] for row in other_rows if row[3] is not None]
        return (
            n,
            max((value for value in non_null_values if value < n), default=None),
            min((value for value in non_null_values if value > n), default=None),
            sum(row[2] for row in other_rows if row[0] < n),
            sum(row[2] for row in other_rows),
        )

    actual = values(result_df, "n", "earlier", "later", "before", "elsewhere")
    assert actual == [compute_expected_row(n, group) for n, group, _, _ in rows]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_includes_events_with_equal_timestamps(spark, forward):
    rng = random.Random(3)
    rows, events = (
        [(n, rng.choice(GROUPS), rng.randrange(30)) for n in range(size)]
        for size in (200, 40)
    )
    left_df, events_df = (
        make_df(spark, "n int, g string, t int", side) for side in (rows, events)
    )
    joined_df = ordering.as_of_join(
        left_df, events_df, ["g"], ("t", "n"), ("t", "n"), forward
    )

    def find_nearest_event_id(group, time):
        group_events = [(t, n) for n, g, t in events if g is not None and g == group]
        if forward:
            return min(
                (event for event in group_events if event[0] >= time),
                default=(None, None),
            )[1]
        return max(
            (event for event in group_events if event[0] <= time), default=(None, None)
        )[1]

    assert values(joined_df, "n", "event.n") == [
        (n, find_nearest_event_id(g, t)) for n, g, t in rows
    ]


def test_medians_and_quartiles_are_exact(spark):
    rng = random.Random(4)
    groups = {
        name: [rng.choice([0.5, rng.gauss(0, 1)]) for _ in range(size)]
        for name, size in {None: 4, "one": 1, "two": 2, "odd": 7, "hot": 600}.items()
    }
    rows = [(name, value) for name, group in groups.items() for value in [*group, None]]
    df = make_df(spark, "g string, v double", [*rows, ("only nulls", None)])
    assert dict(exact_median(df, ["g"], "v").collect()) == {
        name: statistics.median(group) for name, group in groups.items()
    }
    assert {
        row.g: (row.q1, row.q3) for row in exact_quartiles(df, ["g"], "v").collect()
    } == {
        name: tuple(sorted(group)[math.ceil(len(group) * p) - 1] for p in (0.25, 0.75))
        for name, group in groups.items()
    }
