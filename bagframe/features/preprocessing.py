"""Fit a feature set on training data, save the fitted state, and apply it to new data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from bagframe.concurrency import run_concurrently
from bagframe.domain import CLASSES
from bagframe.features.feature_sets import FEATURE_SETS, FeatureSet
from bagframe.features.households import aggregate_households
from bagframe.features.members import build_household_join, with_household_statistics
from bagframe.functions.aggregates import household_class
from bagframe.functions.classes import class_code, ordinal_code
from bagframe.functions.weights import signal_bonus, build_weighting_schemes
from bagframe.operators.columns import existing_columns
from bagframe.operators.counts import repartition_small_input
from bagframe.operators.encoding import (
    UNSEEN_CODE,
    CategoryMap,
    fit_ordinal_codes,
    compute_target_stats,
    encoded_name,
    fit_target_encodings,
)
from bagframe.operators.joins import Join
from bagframe.operators.limits import ClipImputeParams, fit_limits
from bagframe.sources import files
from bagframe.sources.sinks import write_table
from bagframe.sources.tables import create_local_dataframe
from bagframe.sources.workspace import checkpoint

STATE_SCHEMA = (
    "kind string, feature string, category string, value double, n_rows bigint"
)

# Values of ``kind`` in the saved state: those with one row per category, and those that only hold metadata.
CATEGORY_KINDS = ("code", "target")
DESCRIPTIVE_KINDS = ("feature_set", "feature", "dropped")


def _require_inputs(feature_set: FeatureSet, persons: DataFrame, *also: str) -> None:
    if missing := sorted(
        {"row_id", "bag_id", *also, *feature_set.inputs}.difference(persons.columns)
    ):
        raise ValueError(f"Feature set {feature_set.name} needs the columns {missing}")


def assemble(
    feature_set: FeatureSet, persons: DataFrame, labelled: bool = False
) -> DataFrame:
    """Run the stateless steps: aggregate to household level, or join household statistics onto each person.

    If ``labelled`` is true, household-level output also includes the household's class as ``y``.
    """
    _require_inputs(feature_set, persons)
    if not feature_set.per_household:
        return with_household_statistics(persons, feature_set.household_statistics)
    statistics = {"n_rows": "n_rows", **feature_set.household_statistics}
    return checkpoint(
        aggregate_households(
            persons, statistics, [household_class()] if labelled else []
        )
    )


@dataclass(frozen=True)
class TrainingRows:
    """Training rows with ``y``, both after the household join (``assembled``) and before it (``categorical``).

    Category counts are computed on ``categorical``, and ``join`` turns it into ``assembled``. Categories are
    encoded before the join to avoid shuffling strings.
    """

    feature_set: FeatureSet
    assembled: DataFrame
    categorical: DataFrame
    join: Join | None = None

    @classmethod
    def of(cls, feature_set: FeatureSet, train: DataFrame) -> "TrainingRows":
        _require_inputs(feature_set, train, "label")
        persons = (
            train.drop(*feature_set.dropped)
            .withColumn("y", class_code())
            .withColumn("signal_bonus", signal_bonus())
            .withColumn("weight", build_weighting_schemes()["class_signal"])
        )
        if feature_set.per_household or not feature_set.household_statistics:
            assembled = assemble(feature_set, persons, labelled=True)
            return cls(feature_set, assembled, assembled)
        members = repartition_small_input(persons)
        join = build_household_join(persons, feature_set.household_statistics)
        return cls(feature_set, join(members), members, join)


@dataclass(frozen=True)
class Preprocessor:
    """A feature set and the state fitted for it on the training data."""

    feature_set: FeatureSet
    global_mean: float | None
    categories: CategoryMap
    limits: ClipImputeParams

    @classmethod
    def fit(cls, feature_set: FeatureSet, train: DataFrame) -> "Preprocessor":
        """Fit ordinal codes and target encodings, then fit caps and medians on the resulting features."""
        return cls.fit_transform(TrainingRows.of(feature_set, train))[0]

    @classmethod
    def fit_transform(
        cls, training: TrainingRows, *other_dfs: DataFrame
    ) -> tuple["Preprocessor", *tuple[DataFrame, ...]]:
        """Fit a preprocessor and return it with the training features, followed by the features of ``other_dfs``.

        The training features include the ID columns, the targets and, at person level, ``signal_bonus``.
        Missing target encodings are imputed with the median encoding in training rows and the global target mean
        in new rows. ``other_dfs`` must already be assembled; their features are derived concurrently with fitting
        the caps and medians.
        """
        encoder = cls.fit_categories(training)

        def fit_on_training() -> tuple["Preprocessor", DataFrame]:
            features_df = checkpoint(encoder._derive_training(training))
            return encoder._fit_limits(features_df), features_df

        def derive_features(df: DataFrame) -> DataFrame:
            return checkpoint(
                encoder._derive(
                    df, training.feature_set.id_columns, encoder.global_mean
                )
            )

        actions = [fit_on_training, *(partial(derive_features, df) for df in other_dfs)]
        (fitted, train_features), *other_features = run_concurrently(
            training.assembled.sparkSession, actions
        )
        return fitted, *map(fitted._limit, [train_features, *other_features])

    @classmethod
    def fit_categories(cls, training: TrainingRows) -> "Preprocessor":
        """Fit only the ordinal codes and target encodings, leaving caps and medians empty."""
        feature_set = training.feature_set
        target_stats, global_mean = compute_target_stats(
            training.categorical, [*feature_set.coded, *feature_set.target_encoded]
        )
        is_coded = col("feature").isin(list(feature_set.coded))
        encodings = fit_target_encodings(target_stats.filter(~is_coded), global_mean)
        mapping_df = encodings.selectExpr(
            "feature", "category", "n_rows", "encoding as value"
        )
        if feature_set.coded:
            mapping_df = mapping_df.unionByName(
                fit_ordinal_codes(target_stats.filter(is_coded)).withColumnRenamed(
                    "code", "value"
                )
            )
        return cls(
            feature_set,
            global_mean,
            CategoryMap.measure(checkpoint(mapping_df)),
            ClipImputeParams(),
        )

    def _derive_training(self, training: TrainingRows) -> DataFrame:
        carried = existing_columns(
            training.assembled,
            [*self.feature_set.id_columns, *self.feature_set.targets, "signal_bonus"],
        )
        return self._derive(
            training.categorical, carried, unseen_encoding=None, join=training.join
        )

    def _fit_limits(self, features_df: DataFrame) -> "Preprocessor":
        feature_set = self.feature_set
        return replace(
            self,
            limits=fit_limits(
                features_df, feature_set.features, feature_set.capped, feature_set.flags
            ),
        )

    def transform(
        self, persons: DataFrame, carried: Sequence[str] = (), fill: bool = True
    ) -> DataFrame:
        """Compute features, passing through the ``carried`` columns (the IDs by default). Labels are not read."""
        return self.finish(assemble(self.feature_set, persons), carried, fill)

    def finish(
        self, assembled: DataFrame, carried: Sequence[str] = (), fill: bool = True
    ) -> DataFrame:
        """Apply the fitted steps of ``transform`` to rows that are already assembled."""
        return self._limit(
            self._derive(
                assembled, carried or self.feature_set.id_columns, self.global_mean
            ),
            fill,
        )

    def _derive(
        self,
        df: DataFrame,
        carried: Sequence[str],
        unseen_encoding: float | None,
        join: Join | None = None,
    ) -> DataFrame:
        feature_set = self.feature_set
        code_columns = {column: f"{column}_code" for column in feature_set.coded}
        encoding_columns = {
            column: encoded_name(column) for column in feature_set.target_encoded
        }
        default_encoding = lit(unseen_encoding).cast("double")
        encoded_df = self.categories.attach(
            df, code_columns | encoding_columns, feature_set.row_key
        ).withColumns(
            {
                column: ordinal_code(column, levels)
                for column, levels in feature_set.ordinal.items()
            }
            | {
                column: expr(f"coalesce({code}, {UNSEEN_CODE})")
                for column, code in code_columns.items()
            }
            | {
                encoding: coalesce(encoding, default_encoding)
                for encoding in encoding_columns.values()
            }
        )
        feature_exprs = (
            f"double({feature_set.formulas.get(name, name)}) as {name}"
            for name in feature_set.features
        )
        return (join(encoded_df) if join else encoded_df).selectExpr(
            *carried, *feature_exprs
        )

    def _limit(self, features_df: DataFrame, fill: bool = True) -> DataFrame:
        return features_df.withColumns(
            {
                name: self.limits.applied(name, fill)
                for name in self.feature_set.features
            }
        )

    def save(self, folder: str) -> None:
        """Write the state as a new version. Readers use the previous version until the write completes."""
        spark = self.categories.table.sparkSession
        feature_set = self.feature_set
        ordinal = {"label": CLASSES, **feature_set.ordinal}
        constants = [
            ("feature_set", feature_set.name, "", None),
            *(
                ("feature", name, "", float(index))
                for index, name in enumerate(feature_set.features)
            ),
            *(("dropped", column, "", None) for column in feature_set.dropped),
            *(
                ("ordinal", name, level, float(code))
                for name in ordinal
                for code, level in enumerate(ordinal[name])
            ),
            *(
                ("default", column, "", self.global_mean)
                for column in feature_set.target_encoded
            ),
            *(("cap", name, "", cap) for name, cap in self.limits.caps.items()),
            *(
                ("median", name, "", median)
                for name, median in self.limits.medians.items()
            ),
        ]
        kind = when(col("feature").isin(list(feature_set.coded)), "code").otherwise(
            "target"
        )
        state = create_local_dataframe(
            spark, [(*constant, None) for constant in constants], STATE_SCHEMA
        ).coalesce(1)
        version = (files.latest_version(spark, folder) or 0) + 1
        write_table(
            state.unionByName(self.categories.table.withColumn("kind", kind)),
            folder,
            f"version={version}",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preprocessor":
        """Load the latest saved state. Raise ``ValueError`` if its features differ from the current definition."""
        state = read_state(spark, folder)
        is_category_row = col("kind").isin(*CATEGORY_KINDS)
        constants: dict[str, dict[str, float | None]] = {}
        for row in state.filter(~is_category_row).collect():
            constants.setdefault(row.kind, {})[row.feature] = row.value
        (name,) = constants["feature_set"]
        feature_set = FEATURE_SETS[name]
        if mismatched := sorted(set(constants["feature"]) ^ set(feature_set.features)):
            raise ValueError(
                f"The state in {folder} and feature set {name} disagree on the features {mismatched}"
            )
        global_mean = next(iter(constants["default"].values()))
        limits = ClipImputeParams(constants.get("cap", {}), constants["median"])
        return cls(
            feature_set,
            global_mean,
            CategoryMap.measure(state.filter(is_category_row)),
            limits,
        )


def training_features(feature_set: FeatureSet, train: DataFrame) -> DataFrame:
    """Return only the training features, for experiments that do not transform other data."""
    return Preprocessor.fit_transform(TrainingRows.of(feature_set, train))[1]


def read_state(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest fully written version of the state."""
    version = files.latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"{folder} holds no completely saved state")
    return spark.read.schema(STATE_SCHEMA).parquet(f"{folder}/version={version}")
