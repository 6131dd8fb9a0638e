"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Intermediate column names used by the operators, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "row version size copies weight host kept spans findings removals node label digest start "
    "content page _key _word _bits _slice _row"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, so that different seeds share no word sequences."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzäéñ"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark: SparkSession, **columns: pa.Array) -> DataFrame:
    """Create a multi-partition DataFrame with the given columns plus ``CLASHING_COLUMNS``."""
    n_rows = len(next(iter(columns.values())))
    extra_columns = {
        name: pa.array([name] * n_rows, pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    rows = [(*row, "web")[:3] for row in rows]
    return table(
        spark,
        doc_id=pa.array([row[0] for row in rows], pa.int64()),
        text=pa.array([row[1] for row in rows], pa.string()),
        source=pa.array([row[2] for row in rows], pa.string()),
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, "one"),
    (904, "ONE"),
    (905, "Émile ÉMILE 𝔘𝔘 \x00 漢字。 x\r\n\r\n  y"),
    (906, generate_text(906, 60)),
    (906, generate_text(906, 60)),
    (907, generate_text(907, 60)),
    (907, generate_text(908, 60)),
    (None, generate_text(907, 60)),
    (None, None),
    (-(2**62), generate_text(909, 30)),
    (910, generate_text(910, 40_000)),
]


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, converting arrays and structs to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns).collect()))


def positions_to_spans(positions: Iterable[int]) -> tuple[tuple[int, int], ...]:
    """Merge consecutive positions into half-open ``(start, end)`` spans."""
    positions = set(positions)
    starts = sorted(p for p in positions if p - 1 not in positions)
    return tuple(
        zip(starts, sorted(p + 1 for p in positions if p + 1 not in positions))
    )
