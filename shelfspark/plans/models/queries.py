"""Model jobs: each trains on a directory of tables, saves the model and scores all examples."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators.tax import decode_tax
from shelfspark.plans.models import examples
from shelfspark.settings import REPORTED_STORES, SNAPSHOT_DATE
from shelfspark.sources.storage import new_work_dir
from shelfspark.sources.tables import Tables


def sub_dept_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sub-department for every item."""
    df = examples.sub_dept_examples(Tables(spark, data_dir).inventory)
    return examples.SUB_DEPT_LEARNER.train_and_score(
        df, new_work_dir(spark, "sub-dept-model")
    )


def tax_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a tax status for every listing in the reported stores."""
    tables = Tables(spark, data_dir)
    df = examples.build_tax_examples(
        tables.inventory,
        decode_tax(tables.tax_links, tables.tax_labels),
        [store.store_id for store in REPORTED_STORES],
    )
    return examples.TAX_LEARNER.train_and_score(df, new_work_dir(spark, "tax-model"))


def retail_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a retail price for every listing that has a cost."""
    df = examples.retail_examples(Tables(spark, data_dir).inventory)
    return examples.RETAIL_LEARNER.train_and_score(
        df, new_work_dir(spark, "retail-model")
    )


def zero_mover_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's probability of being a zero mover from its features."""
    df = examples.build_zero_mover_examples(
        Tables(spark, data_dir).inventory, SNAPSHOT_DATE
    )
    return examples.ZERO_MOVER_LEARNER.train_and_score(
        df, new_work_dir(spark, "risk-model")
    )
