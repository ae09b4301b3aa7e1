"""Spark ML estimator configurations and a common interface for fitting and scoring them."""

import json
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bagframe.concurrency import run_concurrently
from bagframe.domain import CLASSES, LOWER, PROBABILITY_COLUMNS, SEED, UPPER


@dataclass(frozen=True)
class Learner:
    """An estimator and its hyperparameters, overridable with JSON in the ``spark.bagframe.model.<name>`` config."""

    name: str
    estimator: type[Estimator]
    defaults: Mapping[str, object]
    pinned: Mapping[str, object] = field(default_factory=dict)

    def pin(self, **settings: object) -> "Learner":
        """Return a copy with settings that the session config cannot override, for hyperparameter search."""
        return replace(self, pinned={**self.pinned, **settings})

    def with_node_cache(self) -> "Learner":
        """Enable node ID caching for a random forest, to avoid traversing each tree from the root at every level.

        The resulting trees are identical. The cache is cheap to recompute, so checkpointing is disabled.
        """
        if self.estimator is not RandomForestClassifier:
            return self
        return replace(
            self,
            defaults={"cacheNodeIds": True, "checkpointInterval": -1, **self.defaults},
        )

    def settings(self, spark: SparkSession) -> dict[str, object]:
        return {
            **self.defaults,
            **json.loads(spark.conf.get(f"spark.bagframe.model.{self.name}", "{}")),
            **self.pinned,
        }

    def all_settings(self, spark: SparkSession) -> dict[str, object]:
        """Return ``settings`` merged with Spark ML's defaults."""
        return {
            param.name: value
            for param, value in self.estimator(**self.settings(spark))
            .extractParamMap()
            .items()
        }

    def fit(self, df: DataFrame, weight: Column, positive: int | None = None) -> Model:
        """Fit a classifier that predicts ``y`` from ``features``: multiclass, or one-vs-rest if ``positive`` is set.

        The class count is set in the label metadata, so the model also scores classes missing from the training data.
        """
        if positive is None and self.estimator is GBTClassifier:
            return self._fit_chain(df, weight)
        label_expr, n_classes = (
            ("y", len(CLASSES)) if positive is None else (f"y = {positive}", 2)
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        label = F.expr(f"double({label_expr})").alias("label", metadata=label_metadata)
        estimator = self.estimator(**self.settings(df.sparkSession), weightCol="weight")
        model = estimator.fit(df.select("features", label, weight.alias("weight")))
        if (
            isinstance(estimator, LogisticRegression)
            and model.summary.totalIterations >= estimator.getMaxIter()
        ):
            warnings.warn(
                "The logistic regression ran out of iterations before it converged",
                stacklevel=2,
            )
        return model

    def _fit_chain(self, df: DataFrame, weight: Column) -> PipelineModel:
        """Fit two binary models, lower vs. rest and upper vs. middle, as ``GBTClassifier`` is binary only."""
        non_lower_df = df.filter(col("y") != LOWER)
        stages = ((df, LOWER), (df if non_lower_df.isEmpty() else non_lower_df, UPPER))
        fit_tasks = [
            partial(self.fit, stage_df, weight, positive)
            for stage_df, positive in stages
        ]
        return PipelineModel(run_concurrently(df.sparkSession, fit_tasks))


# On 40,000 households, doubling the number of trees improved either model's held-out macro F1 by less than 0.003.
FOREST = Learner(
    "forest",
    RandomForestClassifier,
    {
        "numTrees": 20,
        "maxDepth": 10,
        "minInstancesPerNode": 10,
        "featureSubsetStrategy": "0.2",
        "seed": SEED,
    },
)
BOOSTED_TREES = Learner(
    "boostedTrees",
    GBTClassifier,
    {
        "maxIter": 100,
        "maxDepth": 2,
        "stepSize": 0.5,
        "minInstancesPerNode": 20,
        "featureSubsetStrategy": "0.25",
        "seed": SEED,
    },
)

# Spark standardises the features. The small L2 penalty keeps the optimum unique when features are duplicated.
LOGISTIC = Learner(
    "logistic",
    LogisticRegression,
    {"family": "multinomial", "regParam": 0.01, "maxIter": 1_000},
)


def get_tree_learner(name: str) -> Learner:
    learners_by_name = {learner.name: learner for learner in (FOREST, BOOSTED_TREES)}
    if name not in learners_by_name:
        raise ValueError(f"The model is one of {sorted(learners_by_name)}, not {name}")
    return learners_by_name[name]


def feature_array(expressions: Sequence[str]) -> Column:
    """Build the feature array in single precision, which rounds off differences caused by summation order."""
    float_exprs = [f"float({expr})" for expr in expressions]
    # A single lambda stops Spark from generating one method for all features, which would be too large for the JIT.
    # The remaining expressions are still compiled.
    float_exprs[:1] = [
        f"transform(array({expr}), value -> value)[0]" for expr in float_exprs[:1]
    ]
    return F.expr(f"array({', '.join(float_exprs)})")


def feature_vector(expressions: Sequence[str]) -> Column:
    """Return ``feature_array`` as a Spark ML vector, which takes twice the space."""
    return array_to_vector(feature_array(expressions))


def select_features(
    df: DataFrame, names: Sequence[str], subset: Sequence[str]
) -> DataFrame:
    """Slice the ``features`` vector, whose elements correspond to ``names``, to the features in ``subset``."""
    if list(subset) == list(names):
        return df
    slicer = VectorSlicer(
        inputCol="all_features",
        outputCol="features",
        indices=[names.index(name) for name in subset],
    )
    return slicer.transform(df.withColumnRenamed("features", "all_features")).drop(
        "all_features"
    )


def get_stages(model: Model) -> list[Model]:
    """Return the stages of a pipeline model, or a list containing just the model otherwise."""
    return model.stages if isinstance(model, PipelineModel) else [model]


def with_scores(model: Model, df: DataFrame, output_col: str) -> DataFrame:
    """Add the model's class probabilities as an array column."""
    first, *rest = get_stages(model)
    if not rest:
        return first.transform(df).select(
            *df.columns, vector_to_array(col("probability")).alias(output_col)
        )
    scored_df = with_scores(rest[0], with_scores(first, df, "_lower"), "_upper")
    return scored_df.selectExpr(
        *df.columns,
        f"array(_lower[1], _lower[0] * _upper[0], _lower[0] * _upper[1]) as {output_col}",
    )


def to_probability_columns(df: DataFrame, scores_col: str) -> DataFrame:
    """Replace an array column of three scores with the columns ``p0``, ``p1`` and ``p2``."""
    probability_exprs = (
        f"{scores_col}[{code}] as {name}"
        for code, name in enumerate(PROBABILITY_COLUMNS)
    )
    return df.selectExpr("*", *probability_exprs).drop(scores_col)


def with_probabilities(model: Model, df: DataFrame) -> DataFrame:
    return to_probability_columns(with_scores(model, df, "scores"), "scores")


def ranked_importances(model: Model, names: Sequence[str]) -> list[tuple[str, float]]:
    """Return a tree model's normalised impurity-based feature importances, descending, with ties broken by name."""
    importances = sum(stage.featureImportances.toArray() for stage in get_stages(model))
    named_importances = zip(
        names, (importances / (importances.sum() or 1)).tolist(), strict=True
    )
    return sorted(named_importances, key=lambda item: (-item[1], item[0]))
