"""Split the change feed into incremental loads, resuming from a table's high watermark."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from shelfspark.sources.stored_tables import KeyedTable

_WATERMARK_PREFIX = "through-change-"


def get_high_watermark(table: KeyedTable) -> int | None:
    """Return the highest ``change_id`` loaded into the table via ``iter_pending_loads``, if any."""
    watermarks = [
        label.removeprefix(_WATERMARK_PREFIX)
        for label in table.labels()
        if label.startswith(_WATERMARK_PREFIX)
    ]
    return max(map(int, watermarks), default=None)


def iter_pending_loads(
    feed: DataFrame, table: KeyedTable, n_loads: int
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the table's unprocessed changes as up to ``n_loads`` loads, in arrival order.

    Each load is paired with its merge label. The label records the load's last ``change_id``, so
    the rows and the watermark are committed atomically.
    """

    def changes_after(change_id: int | None) -> DataFrame:
        return feed if change_id is None else feed.filter(col("change_id") > change_id)

    watermark = get_high_watermark(table)
    quantiles = [(index + 1) / n_loads for index in range(n_loads)]
    stats = changes_after(watermark).agg(
        percentile_approx("change_id", quantiles), F.max("change_id")
    )
    bounds, max_change_id = stats.first()
    if max_change_id is None:
        return
    for upper_bound in sorted(
        {bound for bound in bounds[:-1] if bound < max_change_id} | {max_change_id}
    ):
        yield changes_after(watermark).filter(
            col("change_id") <= upper_bound
        ), f"{_WATERMARK_PREFIX}{upper_bound}"
        watermark = upper_bound
