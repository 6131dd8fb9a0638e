"""Tests for model accuracy on held-out items and for edge-case behaviour."""

import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from shelfspark.plans.models import examples, queries
from shelfspark.settings import SNAPSHOT_DATE
from shelfspark.sources.schemas import INVENTORY
from shelfspark.statements import render_statement
from tests.support.comparison import assert_same_rows, run_duckdb_query
from tests.support.rows import at, make_df, make_listing, values, write_tables

pytestmark = pytest.mark.filterwarnings("error:The regression had not converged")


def test_sub_dept_classifier_meets_accuracy_threshold(spark, sample_dir):
    scored_pdf = queries.sub_dept_classifier(spark, sample_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf.held_out & scored_pdf.sub_dept.notna()]
    assert (test_pdf.predicted_sub_dept == test_pdf.sub_dept).mean() >= 0.85
    assert set(scored_pdf.predicted_sub_dept) <= set(
        scored_pdf.sub_dept[~scored_pdf.held_out].dropna()
    )
    assert scored_pdf.confidence.between(0, 1).all()
    assert (
        len(scored_pdf)
        == run_duckdb_query(render_statement("attach_stores"), sample_dir).num_rows
    )


def test_tax_classifier_is_accurate_and_predicts_only_labels_seen_per_store(
    spark, sample_dir
):
    scored_pdf = queries.tax_status_classifier(spark, sample_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf.held_out]
    train_pdf = scored_pdf[~scored_pdf.held_out]
    assert (test_pdf.predicted_tax == test_pdf.tax).mean() >= 0.85
    seen_in_training = set(zip(train_pdf.store_id, train_pdf.tax))
    assert set(zip(scored_pdf.store_id, scored_pdf.predicted_tax)) <= seen_in_training
    assert scored_pdf.confidence.between(0, 1).all()


def test_retail_model_median_relative_error_is_within_tolerance(spark, sample_dir):
    scored_pdf = queries.retail_price_model(spark, sample_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf.held_out & (scored_pdf.retail > 0)]
    assert (test_pdf.predicted_retail / test_pdf.retail - 1).abs().median() <= 0.045
    assert (
        np.isfinite(scored_pdf.predicted_retail) & (scored_pdf.predicted_retail > 0)
    ).all()


def test_risk_ranks_zero_movers_higher_and_is_calibrated(spark, sample_dir):
    scored_pdf = queries.zero_mover_risk(spark, sample_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf.held_out]
    is_zero_mover = test_pdf.zero_mover == "Yes"
    ranked_higher = np.greater.outer(
        test_pdf.risk[is_zero_mover].to_numpy(),
        test_pdf.risk[~is_zero_mover].to_numpy(),
    )
    assert ranked_higher.mean() >= 0.65
    assert test_pdf.risk.mean() == pytest.approx(is_zero_mover.mean(), abs=0.05)
    assert scored_pdf.risk.between(0, 1).all()


@pytest.mark.parametrize(
    ("learner", "build", "label", "other_label"),
    [
        (examples.SUB_DEPT_LEARNER, examples.sub_dept_examples, "sub_dept", "999"),
        (examples.RETAIL_LEARNER, examples.retail_examples, "retail", 999.0),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    odd, tmp_path, learner, build, label, other_label
):
    examples_df = build(odd.inventory)
    perturbed_label = when(col("held_out"), other_label).otherwise(col(label))
    perturbed_df = examples_df.withColumn(label, perturbed_label).repartition(3)
    assert_same_rows(
        learner.train_and_score(perturbed_df, str(tmp_path / "changed")).drop(label),
        learner.train_and_score(examples_df, str(tmp_path / "usual")).drop(label),
    )


def test_sales_data_does_not_leak_into_zero_mover_features(odd):
    def collect_features(inventory_df):
        examples_df = examples.build_zero_mover_examples(inventory_df, SNAPSHOT_DATE)
        return values(examples_df, "item_pk", "item_cpk", "clues")

    unsold_overrides = {
        "last_sold_at": lit(None).cast("timestamp_ntz"),
        "discontinued": lit(True),
    }
    assert collect_features(
        odd.inventory.withColumns(unsold_overrides)
    ) == collect_features(odd.inventory)


def test_store_without_training_rows_gets_null_prediction(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        inventory=[make_listing(1), make_listing(5), make_listing(5, store_id=9)],
    )
    scored_df = queries.tax_status_classifier(spark, data_dir)
    assert values(scored_df, "store_id", "predicted_tax", "confidence") == [
        (9, None, None),
        (12, "", 1.0),
        (12, "", 1.0),
    ]


def test_models_fit_on_single_training_row(spark, tmp_path):
    rows = [
        make_listing(1, cost=2.0, retail=3.0),
        make_listing(5, cost=4.0, brand="unseen"),
    ]
    data_dir = write_tables(tmp_path, inventory=rows)
    scored_df = queries.retail_price_model(spark, data_dir)
    assert dict(values(scored_df, "item_pk", "predicted_retail")) == pytest.approx(
        {1: 3.0, 5: 6.0}
    )
    assert values(queries.zero_mover_risk(spark, data_dir), "risk") == [(1.0,), (1.0,)]


def test_rows_with_identical_features_get_average_prediction(spark, tmp_path):
    rows = [
        make_listing(1, cost=1.0, retail=2.0, last_sold_at=at("2024-01-01")),
        make_listing(2, cost=1.0, retail=8.0),
    ]
    data_dir = write_tables(tmp_path, inventory=rows)
    predicted_prices = values(
        queries.retail_price_model(spark, data_dir), "item_pk", "predicted_retail"
    )
    assert dict(predicted_prices) == pytest.approx({1: 4.0, 2: 4.0})
    risk_scores = values(queries.zero_mover_risk(spark, data_dir), "item_pk", "risk")
    assert dict(risk_scores) == pytest.approx({1: 0.5, 2: 0.5})


def test_empty_training_set_returns_all_items_with_null_predictions(spark, tmp_path):
    inventory_df = make_df(
        spark, INVENTORY, [make_listing(5, sub_dept="1"), make_listing(6)]
    )
    examples_df = examples.sub_dept_examples(inventory_df)
    scored_df = examples.SUB_DEPT_LEARNER.train_and_score(
        examples_df, str(tmp_path / "model")
    )
    assert values(scored_df, "predicted_sub_dept", "confidence") == [(None, None)] * 2


@pytest.mark.parametrize("retail", [0.1, 30.0])
def test_extreme_costs_yield_finite_positive_retail_predictions(
    spark, tmp_path, retail
):
    extreme_rows = [
        make_listing(5, cost=sys.float_info.max),
        make_listing(10, cost=5e-324),
    ]
    data_dir = write_tables(
        tmp_path, inventory=[make_listing(1, cost=2.0, retail=retail), *extreme_rows]
    )
    predictions = values(
        queries.retail_price_model(spark, data_dir), "predicted_retail"
    )
    assert all(0 < prediction <= sys.float_info.max for (prediction,) in predictions)


def test_regression_warns_when_not_converged(odd, tmp_path):
    single_step_learner = replace(examples.RETAIL_LEARNER, max_steps=1)
    with pytest.warns(RuntimeWarning, match="not converged after 1 steps"):
        single_step_learner.train(
            examples.retail_examples(odd.inventory), str(tmp_path / "model")
        )
