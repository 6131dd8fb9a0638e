"""Resolve references from one item to another, such as its deposit or its single unit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfspark.functions.barcodes import PLACEHOLDER_KEY, lookup_key
from shelfspark.operators.audit import first_per_lookup_key
from shelfspark.operators.graphs import follow_links
from shelfspark.operators.joins import lookup, with_keys_in
from shelfspark.sources.storage import checkpoint


def resolve_linked_item_chains(report: DataFrame) -> DataFrame:
    """Find the terminal item for each code whose ``linked_item`` is another known code.

    Codes are matched by the audit's lookup key. ``loops`` flags chains that run into a cycle.
    """
    nodes = checkpoint(
        first_per_lookup_key(report)
        .filter(col("lookup_key") != PLACEHOLDER_KEY)
        .select("lookup_key", lookup_key("linked_item"), "name")
        .toDF("node", "target", "name")
    )
    valid_targets = nodes.select(col("node").alias("target"))
    links = with_keys_in(
        nodes.select("node", "target").dropna(), valid_targets, ["target"]
    )
    end_names = nodes.select("node", "name").toDF("end", "end_name")
    return lookup(links.join(follow_links(links), "node"), end_names, ["end"]).select(
        col("node").alias("lookup_key"),
        col("target").alias("next_key"),
        col("end").alias("end_key"),
        "end_name",
        "hops",
        col("end").isNull().alias("loops"),
    )
