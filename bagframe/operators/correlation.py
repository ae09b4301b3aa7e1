"""Pearson correlations of many column pairs in one scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from bagframe.operators.counts import repartition_small_input
from bagframe.sources.tables import create_local_dataframe

# Detect constant columns with min and max, because floating-point error can make their variance nonzero.
_CORRELATION_SQL = """
    if(min(a) < max(a) and min(b) < max(b),
       least(1D, greatest(-1D, try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b))))),
       null)
"""


def pairwise_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the correlation ``r`` of each column pair over the ``n`` rows where both columns are non-null.

    ``r`` is null if either column is constant. A pair listed in both orders is computed once.
    """
    columns = sorted({column for pair in pairs for column in pair})
    column_indices = {pair: tuple(sorted(map(columns.index, pair))) for pair in pairs}
    pair_ids = {
        pair: first * len(columns) + second
        for pair, (first, second) in column_indices.items()
    }
    pairs_df = create_local_dataframe(
        df.sparkSession,
        [(*pair, pair_id) for pair, pair_id in pair_ids.items()],
        "feature_a string, feature_b string, pair int",
    )
    values_sql = ", ".join(f"double(`{column}`)" for column in columns)
    pair_ids_sql = ", ".join(map(str, sorted(set(pair_ids.values()))))
    correlations_df = (
        repartition_small_input(df)
        .selectExpr(f"cast(array({values_sql}) as array<double>) as values")
        .selectExpr(
            "values", f"explode(cast(array({pair_ids_sql}) as array<int>)) as pair"
        )
        .selectExpr(
            "pair",
            f"values[pair div {len(columns)}] as a",
            f"values[pair % {len(columns)}] as b",
        )
        .filter("a is not null and b is not null")
        .groupBy("pair")
        .agg(count("*").alias("n"), expr(_CORRELATION_SQL).alias("r"))
    )
    return pairs_df.join(correlations_df, "pair", "left").selectExpr(
        "feature_a",
        "feature_b",
        "zeroifnull(n) as n",
        "if(feature_a = feature_b, signum(r), r) as r",
    )
