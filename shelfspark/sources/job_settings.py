"""Persist a long-running job's initial as-of date and stores in its job directory.

The job's tables depend on these settings, so on restart the saved values override any new ones.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import SparkSession

from shelfspark.settings import Store
from shelfspark.sources.storage import write_if_absent


def get_or_init_date(spark: SparkSession, job_dir: str, as_of: date) -> date:
    """Return the job's saved date, initializing it to ``as_of`` on the first run."""
    return date.fromisoformat(
        write_if_absent(spark, f"{job_dir}/settings/as_of", as_of.isoformat())
    )


def get_or_init_stores(
    spark: SparkSession, job_dir: str, stores: Sequence[Store]
) -> list[Store]:
    """Return the job's saved stores, initializing them to ``stores`` on the first run."""
    stores_json = write_if_absent(
        spark, f"{job_dir}/settings/stores", json.dumps(list(map(asdict, stores)))
    )
    return [Store(**fields) for fields in json.loads(stores_json)]
