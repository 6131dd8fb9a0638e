"""Registry of built-in queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans.audit import queries as audit
from shelfspark.plans.audit import steps as audit_steps
from shelfspark.plans.history import queries as history
from shelfspark.plans.matching import queries as matching
from shelfspark.plans.models import queries as models
from shelfspark.plans.movement import queries as movement
from shelfspark.plans.pricing import queries as pricing
from shelfspark.plans.quality import queries as quality
from shelfspark.plans.report import steps as report_steps
from shelfspark.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    audit,
    quality,
    movement,
    pricing,
    history,
    matching,
    models,
    streaming,
    report_steps,
    audit_steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
