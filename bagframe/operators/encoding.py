"""Ordinal, frequency and target encoding of categorical columns.

Fitted encodings are kept as DataFrames of (``feature``, ``category``, ...), because the cardinality of write-in
answers and interviewer ids grows with the data.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from bagframe.domain import N_FOLDS
from bagframe.operators.counts import value_counts
from bagframe.operators.joins import LookupTable, estimate_row_bytes
from bagframe.operators.ordering import report_rank, with_running_totals
from bagframe.settings import BROADCAST_BYTES
from bagframe.sources.workspace import checkpoint

# Weight of the global mean, in rows, when smoothing a category's target mean.
SMOOTHING = 10

UNSEEN_CODE = -1

# Only short categories qualify for the frequent-category broadcast, so that a row limit also bounds its size.
IS_SHORT_CATEGORY = "octet_length(category) <= 256"


def encoded_name(column: str) -> str:
    return f"{column}_target_enc"


@dataclass(frozen=True)
class CategoryMap:
    """A materialised lookup table of (``feature``, ``category``, ``value``, ``n_rows``) and its size per feature.

    ``n_rows`` is the category's frequency in the data it was fitted on. ``widest`` is each feature's maximum row
    size in bytes among its short categories.
    """

    table: DataFrame
    n_bytes: Mapping[str, int]
    widest: Mapping[str, int]

    @classmethod
    def measure(cls, materialised_df: DataFrame) -> "CategoryMap":
        table = materialised_df.select("feature", "category", "value", "n_rows").filter(
            "category is not null"
        )
        row_bytes = estimate_row_bytes(table)
        sizes = (
            table.groupBy("feature")
            .agg(F.sum(row_bytes), F.max(when(expr(IS_SHORT_CATEGORY), row_bytes)))
            .collect()
        )
        return cls(
            table,
            {name: total for name, total, _ in sizes},
            {name: max_bytes or 1 for name, _, max_bytes in sizes},
        )

    def attach(
        self, df: DataFrame, output_cols: Mapping[str, str], row_key: str = "row_id"
    ) -> DataFrame:
        """Add the encoded value of each input column in ``output_cols`` under its output name; null if unseen.

        As many columns as fit share one broadcast, joined last to keep their values out of any shuffle. For the other
        columns, the most frequent categories are broadcast and only rows with a rarer category are shuffled.
        """
        broadcast_limit = BROADCAST_BYTES.get(df.sparkSession)
        small_cols, large_cols = {}, {}
        for column in sorted(output_cols, key=lambda column: self._size([column])):
            (
                small_cols
                if self._size([*small_cols, column]) <= broadcast_limit
                else large_cols
            )[column] = output_cols[column]
        joined_df = (
            self._attach_large(df, large_cols, row_key, broadcast_limit)
            if large_cols
            else df
        )
        joined_df = _join_category_values(
            joined_df,
            self._entries(small_cols),
            self._size(small_cols),
            small_cols,
            row_key,
        )
        return joined_df.withColumns(
            {
                output_col: col(output_col)["value"]
                for output_col in output_cols.values()
            }
        ).select(*(f"`{column}`" for column in df.columns), *output_cols.values())

    def _size(self, columns: Iterable[str]) -> int:
        return sum(self.n_bytes.get(column, 0) for column in columns)

    def _entries(self, columns: Iterable[str]) -> DataFrame:
        return self.table.filter(col("feature").isin(list(columns)))

    def _attach_large(
        self,
        df: DataFrame,
        output_cols: Mapping[str, str],
        row_key: str,
        broadcast_limit: int,
    ) -> DataFrame:
        lookup_df = self._entries(output_cols)
        max_row_bytes = max(self.widest.get(column, 1) for column in output_cols)
        frequent_df = (
            lookup_df.filter(IS_SHORT_CATEGORY)
            .orderBy(desc("n_rows"))
            .limit(max(broadcast_limit, 0) // max_row_bytes)
        )
        joined_df = _join_category_values(
            df, checkpoint(frequent_df), broadcast_limit, output_cols, row_key
        )
        is_resolved = expr(
            " and ".join(
                f"({name} is null or {output_col} is not null)"
                for name, output_col in output_cols.items()
            )
        )
        unmatched_df = checkpoint(
            joined_df.filter(~is_resolved).drop(*output_cols.values())
        )
        for column, output_col in output_cols.items():
            unmatched_df = _join_category_values(
                unmatched_df,
                self._entries([column]),
                self._size([column]),
                {column: output_col},
                row_key,
            )
        return joined_df.filter(is_resolved).unionByName(unmatched_df)


def _join_category_values(
    df: DataFrame,
    lookup_df: DataFrame,
    n_bytes: int,
    output_cols: Mapping[str, str],
    row_key: str,
) -> DataFrame:
    """Join each category's value, wrapped in a struct to distinguish a null value from an unmatched category."""
    entries_df = lookup_df.select(_key(col("feature"), "category"), struct("value"))
    for column, output_col in output_cols.items():
        join_key = f"_{column}_key"
        keyed_df = df.withColumn(join_key, _key(lit(column), column))
        df = (
            LookupTable(entries_df.toDF(join_key, output_col), [join_key], n_bytes)
            .join(keyed_df, row_key=row_key)
            .drop(join_key)
        )
    return df


def _key(feature: Column, category_col: str) -> Column:
    return concat(feature, lit("="), col(category_col).cast("string"))


def category_counts(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows`` and any extra aggregates per feature and category. Null is included as a category."""
    return value_counts(df, columns, "string", also=extra_aggs).withColumnRenamed(
        "value", "category"
    )


def fit_ordinal_codes(counts_df: DataFrame) -> DataFrame:
    """Add ``code`` to materialised category counts: the 0-based rank within each feature, in code point order."""
    categories_df = counts_df.filter("category is not null").withColumn("seen", lit(1))
    ranked_df = with_running_totals(categories_df, ["feature"], ["category"], ["seen"])
    return ranked_df.selectExpr(
        "feature", "category", "n_rows", "seen_through - 1 as code"
    )


def compare_codes(splits_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare the ordinal codes fitted on the train split with those fitted on the test split alone."""
    split_counts = [
        expr(f"count_if(split = '{split}') as {split}_rows")
        for split in ("train", "test")
    ]
    categories_df = checkpoint(
        category_counts(splits_df, columns, *split_counts)
        .filter("category is not null")
        .selectExpr(
            "*", "int(train_rows > 0) as in_train", "int(test_rows > 0) as in_test"
        )
    )
    return (
        with_running_totals(
            categories_df, ["feature"], ["category"], ["in_train", "in_test"]
        )
        .selectExpr(
            "feature",
            "category",
            f"int(if(train_rows > 0, in_train_through - 1, {UNSEEN_CODE})) as train_code",
            f"int(if(test_rows > 0, in_test_through - 1, {UNSEEN_CODE})) as test_own_code",
            "train_rows",
            "test_rows",
        )
        .withColumn(
            "codes_differ", expr("test_rows > 0 and train_code != test_own_code")
        )
    )


def compute_target_stats(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, float | None]:
    """Return checkpointed category counts with ``n_labelled`` and ``sum_y``, and the global mean ``y``, in one scan."""
    stats_df = checkpoint(
        category_counts(
            df, columns, count("y").alias("n_labelled"), F.sum("y").alias("sum_y")
        )
    )
    return (
        stats_df,
        stats_df.selectExpr("try_divide(sum(sum_y), sum(n_labelled))").first()[0],
    )


def fit_target_encodings(stats_df: DataFrame, global_mean: float | None) -> DataFrame:
    """Compute each category's smoothed mean ``y``. Rarer categories are shrunk further towards the global mean."""
    return (
        stats_df.filter("category is not null")
        .selectExpr(
            "feature", "category", "n_rows", "try_divide(sum_y, n_labelled) as mean_y"
        )
        .withColumn("global_mean", lit(global_mean).cast("double"))
        .withColumn(
            "encoding",
            expr(
                f"(n_rows * mean_y + {SMOOTHING} * global_mean) / (n_rows + {SMOOTHING})"
            ),
        )
    )


def with_frequency_encodings(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_freq``: the value's relative frequency among non-null values in ``train_df``, or 0 if unseen."""
    counts_df = category_counts(train_df, columns).withColumn("value", col("n_rows"))
    non_null_counts = train_df.agg(*(count(column) for column in columns)).first()
    joined_df = CategoryMap.measure(checkpoint(counts_df)).attach(
        df, {column: f"{column}_freq" for column in columns}
    )
    return joined_df.withColumns(
        {
            f"{column}_freq": expr(
                f"if({column} is null, null, zeroifnull(try_divide({column}_freq, {total})))"
            )
            for column, total in zip(columns, non_null_counts)
        }
    )


class OutOfFoldEncoder:
    """Out-of-fold target encoder that fits all folds in one pass over rows with ``fold`` and ``y``.

    Out-of-fold statistics are the totals minus the fold's own contribution. These are integers, so a fold's labels
    cannot leak into its encodings, even through rounding error.
    """

    def __init__(self, labelled: DataFrame, columns: Sequence[str]):
        self._columns = columns
        per_fold_aggs = [
            expr(_per_fold_array_sql("count_if(fold = {fold})")).alias("fold_rows"),
            expr(_per_fold_array_sql("sum(if(fold = {fold}, y, 0))")).alias(
                "fold_sums"
            ),
            expr(_per_fold_array_sql("sum(if(fold = {fold}, y * y, 0))")).alias(
                "fold_squares"
            ),
        ]
        self._sums = checkpoint(
            category_counts(
                labelled, columns, F.sum("y").alias("sum_y"), *per_fold_aggs
            )
        )
        out_of_fold_mean_sql = "try_divide(sum(sum_y - fold_sums[{fold}]), sum(n_rows - fold_rows[{fold}]))"
        self._prior_by_fold = self._sums.selectExpr(
            _per_fold_array_sql(out_of_fold_mean_sql)
        ).first()[0]

    def _priors(self) -> Column:
        return lit(self._prior_by_fold).cast("array<double>")

    def _encodings(self, smoothing: Column) -> Column:
        def encode_out_of_fold(prior: Column, fold: Column) -> Column:
            sum_y = col("sum_y") - get("fold_sums", fold)
            n_rows = col("n_rows") - get("fold_rows", fold)
            return (sum_y + smoothing * prior) / (n_rows + smoothing)

        return when(isnull("category"), self._priors()).otherwise(
            transform(self._priors(), encode_out_of_fold)
        )

    def attach(self, df: DataFrame, row_key: str = "row_id") -> DataFrame:
        """Add ``<column>_target_enc`` as an array whose k-th element was fitted without fold k."""
        encodings_df = self._sums.select(
            "feature",
            "category",
            "n_rows",
            self._encodings(lit(SMOOTHING)).alias("value"),
        )
        output_cols = {column: encoded_name(column) for column in self._columns}
        encoded_df = CategoryMap.measure(checkpoint(encodings_df)).attach(
            df, output_cols, row_key
        )
        priors = self._priors()
        return encoded_df.withColumns(
            {
                output_col: coalesce(output_col, priors)
                for output_col in output_cols.values()
            }
        )

    def compare_smoothings(self, smoothings: Sequence[int]) -> DataFrame:
        """Compute the held-out MSE of each feature's encoding per smoothing value, with the prior as a baseline.

        The error is derived from the sums per category and fold, so no rows need to be encoded.
        """

        def mean_squared_error(estimates_col: str) -> Column:
            fold_error_sql = "fold_squares[fold] - 2 * estimate * fold_sums[fold] + fold_rows[fold] * estimate * estimate"
            errors_sql = f"transform({estimates_col}, (estimate, fold) -> if(fold_rows[fold] = 0, 0D, {fold_error_sql}))"
            return expr(
                f"sum(aggregate({errors_sql}, 0D, (total, error) -> total + error)) / sum(n_rows)"
            )

        errors_df = (
            self._sums.withColumn("smoothing", explode(lit(list(smoothings))))
            .withColumns(
                {
                    "encodings": self._encodings(col("smoothing")),
                    "priors": self._priors(),
                }
            )
            .groupBy("feature", "smoothing")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                mean_squared_error("encodings").alias("mse"),
                mean_squared_error("priors").alias("baseline_mse"),
            )
        )
        return errors_df.withColumn(
            "is_best",
            report_rank(F.round("mse", 9), "smoothing", within=["feature"]) == 1,
        )


def _per_fold_array_sql(agg_template: str) -> str:
    return (
        f"array({', '.join(agg_template.format(fold=fold) for fold in range(N_FOLDS))})"
    )
