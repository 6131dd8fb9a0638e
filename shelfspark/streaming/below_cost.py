"""Streaming alerts for listings priced below cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.functions.money import margin
from shelfspark.operators.changes import snapshot_as_changes, change_position
from shelfspark.operators.joins import lookup
from shelfspark.operators.listings import get_listings
from shelfspark.sources.schemas import LISTING_KEY
from shelfspark.sources.storage import staged
from shelfspark.sources.stored_tables import KeyedTable
from shelfspark.streaming.batches import foreach_batch


class BelowCostAlerts:
    """Maintains one alert per item and store currently priced below cost, with its start time.

    A late change event can split a run of loss states in two, so a listing's alert is recomputed on
    every change. This needs only its latest non-loss state and the loss states after it, so no
    others are retained.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.folder = job_dir
        self.states = KeyedTable(
            spark, f"{job_dir}/states", [*LISTING_KEY, "position"], LISTING_KEY
        )
        self.alerts = KeyedTable(spark, f"{job_dir}/alerts", LISTING_KEY)

    def start(self, inventory: DataFrame) -> None:
        """Initialize alerts from the inventory snapshot, unless already initialized."""
        snapshot = _select_loss_states(
            snapshot_as_changes(get_listings(inventory, "cost", "retail"))
        )
        # An initial non-loss state neither starts nor ends a loss run, so it need not be stored.
        self._handle(snapshot.filter("losing"), "snapshot")

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Build the stream writer for inventory change events."""
        return foreach_batch(_select_loss_states(changes), self.folder, self._handle)

    def read(self) -> DataFrame:
        """Return the open alerts. ``losing_since`` is null if the loss dates from the snapshot."""
        return self.alerts.read()

    def _handle(self, states: DataFrame, label: str) -> None:
        committed_labels = self.states.labels()
        if label in committed_labels:
            return
        all_states = (
            states.unionByName(self.states.read_keys(states))
            if committed_labels
            else states
        )
        with staged(
            states.sparkSession, _mark_outdated(all_states.distinct())
        ) as history:
            self.alerts.merge(_get_latest_loss_runs(history), label, remove_if="closed")
            self.states.merge(history, label, remove_if="outdated")


def _select_loss_states(changes: DataFrame) -> DataFrame:
    is_below_cost = (
        ~col("deleted") & (col("retail") > 0) & (col("cost") > col("retail"))
    )
    return changes.select(
        *LISTING_KEY,
        change_position().alias("position"),
        is_below_cost.eqNullSafe(True).alias("losing"),
        "cost",
        "retail",
    )


def _mark_outdated(states: DataFrame) -> DataFrame:
    """Flag states that precede their listing's latest non-loss state as ``outdated``."""
    non_loss_states = states.filter(~col("losing"))
    latest_non_loss = non_loss_states.groupBy(*LISTING_KEY).agg(
        F.max("position").alias("sound")
    )
    is_outdated = (col("position") < col("sound")).eqNullSafe(True)
    return (
        lookup(states, latest_non_loss, LISTING_KEY)
        .withColumn("outdated", is_outdated)
        .drop("sound")
    )


def _get_latest_loss_runs(history: DataFrame) -> DataFrame:
    """Aggregate each listing's loss states into one alert, ``closed`` if they are all outdated."""
    run_start = F.min(when(~col("outdated"), col("position")))
    cost, retail = (max_by(name, "position") for name in ("cost", "retail"))
    losses = history.filter("losing").groupBy(*LISTING_KEY)
    return losses.agg(
        cost.alias("cost"),
        retail.alias("retail"),
        margin(cost, retail).alias("margin"),
        run_start["changed_at"].alias("losing_since"),
        run_start.isNull().alias("closed"),
    )
