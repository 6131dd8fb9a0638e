"""Three Spark MLlib learners with a common interface for training, saving and scoring.

An example is a row with ``held_out`` and ``clues``, an array of hashed categorical features such as
"brand = Acme". Features are hashed into a fixed-size vector, so model size doesn't grow with the
catalogue, features unseen in training are handled safely, and scoring needs no shuffle.
"""

import math
import sys
import warnings
from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import chain

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    avg,
    col,
    concat,
    create_map,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    size,
    sqrt,
    stddev_pop,
    transform,
    trim,
    try_element_at,
)

from shelfspark.functions.text import ColumnOrName, as_column, empty_if_null, words
from shelfspark.sources.storage import checkpoint

HOLD_OUT_EVERY = 5
# A regression stops once an iteration (one pass over the data) improves the loss by less than this.
TOLERANCE = 1e-4
MAX_ITERATIONS = 300


def held_out() -> Column:
    """Flag items in the holdout set, which is excluded from training to measure accuracy."""
    return (col("item_pk") % HOLD_OUT_EVERY == 0).alias("held_out")


def clue(name: str, value: ColumnOrName | None = None) -> Column:
    """Hash ``value`` (by default the column ``name``) into a single categorical feature."""
    text = as_column(name if value is None else value).cast("string")
    return F.hash(lit(name), lower(trim(empty_if_null(text))))


def word_features(name: str) -> Column:
    """Tokenize a column and return an array with one hashed feature per word."""
    return transform(words(name), lambda word: F.hash(lit(f"word of {name}"), word))


class Learner(ABC):
    """Base class for learners that train on non-holdout examples and can score any example."""

    def train(self, examples: DataFrame, path: str) -> bool:
        """Fit a model and save it to a new directory. Return False if there is no training data."""
        target = self._target().alias("target")
        train_df = examples.filter(~col("held_out")).select("clues", target).dropna()
        n_examples = train_df.count()
        if n_examples:
            self._fit(train_df, n_examples).save(path)
        return n_examples > 0

    def score(self, examples: DataFrame, path: str) -> DataFrame:
        """Apply a saved model, replacing the ``clues`` column with its predictions."""
        model = PipelineModel.load(path)
        predictions = self._with_outputs(model.transform(examples), model)
        return predictions.select(*examples.drop("clues").columns, *self._outputs())

    def train_and_score(self, examples: DataFrame, path: str) -> DataFrame:
        """Train and save a model, then score all examples. Outputs are null if none was trained."""
        examples = checkpoint(examples)
        if self.train(examples, path):
            return self.score(examples, path)
        null_outputs = {
            name: lit(None).cast(dtype) for name, dtype in self._outputs().items()
        }
        return examples.drop("clues").withColumns(null_outputs)

    @abstractmethod
    def _target(self) -> Column:
        """Return the target expression. Examples with a null target are excluded from training."""

    @abstractmethod
    def _fit(self, train_df: DataFrame, n_examples: int) -> PipelineModel:
        """Fit a model that predicts ``target`` from ``clues``."""

    @abstractmethod
    def _outputs(self) -> dict[str, str]:
        """Return the names and types of the columns that scoring adds."""

    @abstractmethod
    def _with_outputs(self, predictions: DataFrame, model: PipelineModel) -> DataFrame:
        """Add the output columns to the model's raw predictions."""


def _build_hashing_tf(n_features: int) -> HashingTF:
    return HashingTF(inputCol="clues", outputCol="features", numFeatures=n_features)


def _fit_regression(
    regression: LinearRegression | LogisticRegression,
    n_features: int,
    train_df: DataFrame,
) -> PipelineModel:
    model = Pipeline(stages=[_build_hashing_tf(n_features), regression]).fit(train_df)
    if model.stages[-1].summary.totalIterations >= regression.getMaxIter():
        message = (
            f"The regression had not converged after {regression.getMaxIter()} steps"
        )
        warnings.warn(f"{message}; raise max_steps", RuntimeWarning, stacklevel=2)
    return model


@dataclass(frozen=True)
class LabelLearner(Learner):
    """Naive Bayes classifier for a string label. Outputs ``predicted_<label>`` and ``confidence``.

    If ``per`` names a numeric grouping column, such as the store, each group has its own classes,
    and predictions are restricted to the labels seen for that group in training.
    """

    label: str
    per: str | None = None
    n_features: int = 2**15
    smoothing: float = 0.3

    def _scope(self) -> Column:
        return col(self.per).cast("string") if self.per else lit("")

    def _target(self) -> Column:
        return concat(self._scope(), lit(":"), self.label)

    def _fit(self, train_df: DataFrame, n_examples: int) -> PipelineModel:
        indexer = StringIndexer(
            inputCol="target", outputCol="class", stringOrderType="alphabetAsc"
        )
        bayes = NaiveBayes(
            labelCol="class",
            smoothing=self.smoothing,
            probabilityCol="",
            predictionCol="",
        )
        return Pipeline(
            stages=[indexer, _build_hashing_tf(self.n_features), bayes]
        ).fit(train_df)

    def _outputs(self) -> dict[str, str]:
        return {f"predicted_{self.label}": "string", "confidence": "double"}

    def _with_outputs(self, predictions: DataFrame, model: PipelineModel) -> DataFrame:
        scopes, labels = zip(
            *(name.split(":", 1) for name in model.stages[0].labelsArray[0])
        )
        # Classes are sorted alphabetically, so each scope's classes are contiguous.
        class_ranges = create_map(
            *chain.from_iterable(
                (lit(scope), lit([scopes.index(scope), scopes.count(scope)]))
                for scope in dict.fromkeys(scopes)
            )
        )
        offset, n_classes = (
            try_element_at(class_ranges, self._scope())[i] for i in (0, 1)
        )
        log_odds = F.slice(vector_to_array(col("rawPrediction")), offset + 1, n_classes)
        predicted_index = (
            offset + array_position("log_odds", col("best")).cast("int") - 1
        )
        # Features are correlated, so apply temperature scaling to avoid overconfident predictions.
        temperature = sqrt(greatest(size("clues"), lit(1)))
        softmax_denominator = aggregate(
            "log_odds",
            lit(0.0),
            lambda acc, logit: acc + exp((logit - col("best")) / temperature),
        )
        return (
            predictions.withColumn("log_odds", log_odds)
            .withColumn("best", array_max("log_odds"))
            .withColumn(
                f"predicted_{self.label}", get(lit(list(labels)), predicted_index)
            )
            .withColumn("confidence", 1 / softmax_denominator)
        )


@dataclass(frozen=True)
class RiskLearner(Learner):
    """Logistic regression that outputs ``risk``, the probability that the label is 'Yes'.

    ``shrinkage`` is the ridge (L2) penalty on the summed loss. It shrinks the coefficients of rare
    features toward zero, and has less effect on features with more examples.
    """

    label: str
    n_features: int = 2**16
    shrinkage: float = 10.0
    tolerance: float = TOLERANCE
    max_steps: int = MAX_ITERATIONS

    def _target(self) -> Column:
        return (col(self.label) == "Yes").cast("double")

    def _fit(self, train_df: DataFrame, n_examples: int) -> PipelineModel:
        regression = LogisticRegression(
            labelCol="target",
            family="binomial",
            regParam=self.shrinkage / n_examples,
            standardization=False,
            tol=self.tolerance,
            maxIter=self.max_steps,
        )
        return _fit_regression(regression, self.n_features, train_df)

    def _outputs(self) -> dict[str, str]:
        return {"risk": "double"}

    def _with_outputs(self, predictions: DataFrame, model: PipelineModel) -> DataFrame:
        return predictions.withColumn("risk", vector_to_array(col("probability"))[1])


@dataclass(frozen=True)
class MarkupLearner(Learner):
    """Ridge regression on the log markup, ``log(retail / cost)``. Outputs ``predicted_retail``.

    Mistyped prices and per-case costs would skew a least-squares fit, so the target is clipped to
    within ``max_deviations`` standard deviations of the mean.
    """

    n_features: int = 2**16
    shrinkage: float = 10.0
    max_deviations: float = 2.0
    tolerance: float = TOLERANCE
    max_steps: int = MAX_ITERATIONS

    def _target(self) -> Column:
        return log("retail") - log("cost")

    def _fit(self, train_df: DataFrame, n_examples: int) -> PipelineModel:
        mean, stddev = train_df.agg(avg("target"), stddev_pop("target")).first()
        max_delta = self.max_deviations * stddev
        clipped = least(
            greatest("target", lit(mean - max_delta)), lit(mean + max_delta)
        )
        regression = LinearRegression(
            labelCol="target",
            solver="l-bfgs",
            regParam=self.shrinkage * stddev / n_examples,
            standardization=False,
            tol=self.tolerance,
            maxIter=self.max_steps,
        )
        return _fit_regression(
            regression, self.n_features, train_df.withColumn("target", clipped)
        )

    def _outputs(self) -> dict[str, str]:
        return {"predicted_retail": "double"}

    def _with_outputs(self, predictions: DataFrame, model: PipelineModel) -> DataFrame:
        capped = least(col("cost") * exp("prediction"), lit(sys.float_info.max))
        return predictions.withColumn(
            "predicted_retail", greatest(capped, lit(math.ulp(0.0)))
        )
