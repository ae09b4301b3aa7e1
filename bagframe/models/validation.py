"""Cross-validation grouped by household, fitting all folds and configurations concurrently on one cached table."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from bagframe.concurrency import run_concurrently
from bagframe.domain import CLASS_CODES, N_FOLDS
from bagframe.evaluation import metrics
from bagframe.models import shared_passes
from bagframe.models.learners import Learner
from bagframe.models.shared_passes import SharedRecipe
from bagframe.settings import FIT_ROWS_PER_CORE, SHARED_PASS_ROWS
from bagframe.sources.tables import create_local_dataframe
from bagframe.sources.workspace import checkpoint

# Each partition shuffles its own statistics for every tree node. In smaller partitions these exceed the data size.
ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class Fold:
    """The training and held-out rows of one fold, both with ``features`` and ``y``."""

    number: int
    training: DataFrame
    held_out: DataFrame
    class_sizes: Sequence[int]


# Fits on a fold's training rows and returns its held-out rows with their scores.
Recipe = Callable[[Fold], DataFrame]


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is kept, so a lost executor only causes recomputation."""
    try:
        yield frame.persist(level)
    finally:
        frame.unpersist()


def num_training_partitions(n_rows: int) -> int:
    return 1 + math.ceil(n_rows / ROWS_PER_PARTITION)


def repartition_for_training(
    rows: DataFrame, key: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort by key. Spark ML samples by row position, so the layout must depend only on the data."""
    return rows.repartition(num_training_partitions(n_rows), *key).sortWithinPartitions(
        *key
    )


def _max_rows_in_memory(spark: SparkSession) -> int:
    return FIT_ROWS_PER_CORE.get(spark) * spark.sparkContext.defaultParallelism


@contextmanager
def cached_for_fitting(rows: DataFrame, n_rows: int) -> Iterator[DataFrame]:
    """Cache rows without repartitioning, and convert the ``features*`` columns of type ``array<float>`` to vectors.

    Every fit makes its own copy of the data and scans it repeatedly. To leave memory for that copy, a large table
    is cached on disk in single precision and converted to double precision on read.
    """
    feature_types = {
        name: dtype for name, dtype in rows.dtypes if name.startswith("features")
    }
    vector_cols = {
        name: array_to_vector(col(name))
        for name, dtype in feature_types.items()
        if dtype == "array<float>"
    }
    if n_rows * len(feature_types) <= _max_rows_in_memory(rows.sparkSession):
        with cached(rows.withColumns(vector_cols)) as cached_df:
            yield cached_df
    else:
        with cached(rows, StorageLevel.DISK_ONLY) as cached_df:
            yield cached_df.withColumns(vector_cols)


def cached_training_table(
    rows: DataFrame, key: Sequence[str], n_rows: int
) -> AbstractContextManager[DataFrame]:
    """Repartition rows for training, convert features to vectors, and cache them until the ``with`` block ends."""
    return cached_for_fitting(repartition_for_training(rows, key, n_rows), n_rows)


def max_parallel_steps(spark: SparkSession, n_rows: int) -> int:
    """Return how many steps can run concurrently if each holds ``n_rows`` rows in memory (at least one)."""
    return max(1, _max_rows_in_memory(spark) // max(1, n_rows))


def tune_learner_memory(learner: Learner, spark: SparkSession, n_rows: int) -> Learner:
    """Enable the learner's node cache for speed, unless ``n_rows`` already exceeds the memory budget."""
    return (
        learner.with_node_cache() if n_rows <= _max_rows_in_memory(spark) else learner
    )


def _max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Limit concurrent fits by available cores and memory, since each fit holds a binned copy of the rows."""
    return min(
        2
        + 2 * spark.sparkContext.defaultParallelism // num_training_partitions(n_rows),
        max_parallel_steps(spark, n_rows),
    )


def cleanup_shuffle_files(fold: Fold) -> None:
    """Free the shuffle files of completed fits on a large fold. For a forest, they are larger than the input data.

    Spark ML keeps no handle to them, and Spark removes them only after a garbage collection.
    """
    spark = fold.training.sparkSession
    if sum(fold.class_sizes) > FIT_ROWS_PER_CORE.get(spark):
        spark._jvm.System.gc()


@dataclass(frozen=True)
class CrossValidation:
    """The cached dataset and its folds, valid within the ``cross_validation`` context.

    ``in_shared_passes`` is set only for large tables. It trains recipes together if all of them support it.
    """

    rows: DataFrame
    folds: Sequence[Fold]
    concurrent_fits: int
    in_shared_passes: (
        Callable[[Sequence[Fold], Sequence[SharedRecipe]], DataFrame] | None
    ) = None

    def shared_scores(self, *recipes: Recipe) -> DataFrame | None:
        """Return all rows with ``y_true`` and one ``scores_<i>`` per recipe, or None if they cannot share passes."""
        if not (self.in_shared_passes and recipes):
            return None
        if not all(
            isinstance(recipe, SharedRecipe) and all(map(recipe.suits, self.folds))
            for recipe in recipes
        ):
            return None
        return self.in_shared_passes(self.folds, recipes).withColumnRenamed(
            "y", "y_true"
        )

    def held_out(self, *recipes: Recipe) -> list[DataFrame]:
        """Return the out-of-fold scores of all rows for each recipe, with the label as ``y_true``."""
        if (shared_df := self.shared_scores(*recipes)) is not None:
            score_cols = [f"scores_{idx}" for idx in range(len(recipes))]
            score_dfs = [
                shared_df.withColumn("scores", col(name)).drop(*score_cols)
                for name in score_cols
            ]
            return [recipe.finish(df) for recipe, df in zip(recipes, score_dfs)]
        if self.in_shared_passes:
            self.rows.count()

        def fit_and_score(recipe: Recipe, fold: Fold) -> DataFrame:
            scored_df = checkpoint(
                recipe(fold)
                .drop("features", "signal_bonus")
                .withColumnRenamed("y", "y_true")
            )
            cleanup_shuffle_files(fold)
            return scored_df

        jobs = [
            partial(fit_and_score, recipe, fold)
            for recipe in recipes
            for fold in self.folds
        ]
        scored_dfs = run_concurrently(
            self.rows.sparkSession, jobs, at_most=self.concurrent_fits
        )
        return [
            union_all(fold_dfs) for fold_dfs in batched(scored_dfs, len(self.folds))
        ]


@contextmanager
def cross_validation(rows: DataFrame, key: str) -> Iterator[CrossValidation]:
    """Cache rows with ``fold``, ``y`` and ``features``. Rows with a null ``y`` are scored but not used for training.

    Features fitted per fold are passed as ``features_0``, ``features_1``, ... instead, indexed by held-out fold.
    """
    counts = {
        (row.fold, row.y): row.n
        for row in rows.groupBy("fold", "y").agg(count("*").alias("n")).collect()
    }
    if len({fold for fold, _ in counts}) < N_FOLDS:
        raise ValueError(
            f"Cross-validation needs at least {N_FOLDS} labelled households"
        )
    non_feature_cols = [
        column for column in rows.columns if not column.startswith("features")
    ]

    def build_fold(df: DataFrame, fold_idx: int) -> Fold:
        fold_df = (
            df
            if "features" in df.columns
            else df.selectExpr(*non_feature_cols, f"features_{fold_idx} as features")
        )
        train_class_sizes = [
            sum(n for (fold, y), n in counts.items() if fold != fold_idx and y == code)
            for code in CLASS_CODES
        ]
        return Fold(
            fold_idx,
            fold_df.filter(f"fold != {fold_idx} and y is not null"),
            fold_df.filter(f"fold = {fold_idx}"),
            train_class_sizes,
        )

    n_rows = sum(counts.values())
    is_large = n_rows > SHARED_PASS_ROWS.get(rows.sparkSession)
    in_shared_passes = partial(shared_passes.held_out, rows, key) if is_large else None
    with cached_training_table(rows, ["fold", key], n_rows) as cached_df:
        # Shared passes do not depend on row order, so a large table is materialised only when a recipe needs it.
        if not is_large:
            cached_df.count()
        folds = [build_fold(cached_df, fold_idx) for fold_idx in range(N_FOLDS)]
        yield CrossValidation(
            cached_df,
            folds,
            _max_concurrent_fits(rows.sparkSession, n_rows),
            in_shared_passes,
        )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def compare_predictions(
    predictions: Sequence[DataFrame], settings: Iterable[Sequence], schema: str
) -> DataFrame:
    """Score each predictions DataFrame and flag the best one, breaking ties by input order.

    ``settings`` has one row of the given schema per DataFrame, describing the configuration that produced it.
    """
    combined_df = union_all(
        [
            df.selectExpr(f"{idx} as place", "y_true", "y_pred")
            for idx, df in enumerate(predictions)
        ]
    )
    metrics_df = metrics.score(combined_df, ["place"]).select(
        "place", "class_rows", "confusion", *metrics.F1_COLUMNS
    )
    indexed_settings = [(idx, *setting) for idx, setting in enumerate(settings)]
    results_df = create_local_dataframe(
        combined_df.sparkSession, indexed_settings, f"place int, {schema}"
    ).join(metrics_df, "place")
    return metrics.with_best_flag(results_df, "place").drop("place")


def build_settings_table(
    spark: SparkSession, learner: Learner, class_weights: Sequence[float]
) -> DataFrame:
    """Build a name/value table of a model's training settings, to be saved with its results."""
    settings = {
        "model": learner.name,
        "class_weights": class_weights,
        **learner.settings(spark),
    }
    return create_local_dataframe(
        spark, zip(settings, map(str, settings.values())), "name string, value string"
    )
