"""Suffix array and longest common prefix (LCP) construction on DataFrames by prefix doubling (Manber and Myers, 1993).

Each row represents one symbol of a sequence and the suffix starting there. ``pos`` is its offset in ``doc``,
``remaining`` is the length of the suffix, including that symbol, and ``length`` is the length of the whole sequence.
One ``doc`` may contain several sequences.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    when,
)

from bagframe.llm.groups import with_group_aggregates
from bagframe.operators.ordering import with_position
from bagframe.sources.workspace import Scratch

SUFFIX_KEY = ["doc", "pos"]

# End-of-sequence sentinel. Ranks are never negative, so it sorts before any symbol.
END = -1


def with_rank(df: DataFrame, keys: Sequence[str], least_rows: int = 1) -> DataFrame:
    """Replace the key columns with an order-preserving ``rank``, dropping keys with fewer than ``least_rows`` rows."""

    def assign_ranks(groups: DataFrame) -> DataFrame:
        frequent_groups = groups.filter(col("n_rows") >= least_rows).drop("n_rows")
        return frequent_groups.orderBy(*keys).withColumn(
            "rank", monotonically_increasing_id()
        )

    return with_group_aggregates(
        df, keys, SUFFIX_KEY, [count("*").alias("n_rows")], assign_ranks
    ).drop(*keys)


def build_suffix_array(symbols: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``position``, each suffix's index in the suffix array, to rows whose symbols are encoded as ``rank``.

    ``rank`` is replaced with ``ranks``, the ranks of the suffix's first 1, 2, 4, ... symbols. A sequence is finished
    once the prefix length covers it, so later iterations process only the few long sequences. Each rank refines the
    previous one, so the arrays sort in suffix order even though their lengths differ.
    """
    prefix_length = 1
    ranked_df = symbols.withColumn("ranks", array().cast("array<long>"))
    finished_dfs = []
    while True:
        lead_rank = lead("rank", prefix_length).over(
            Window.partitionBy("doc").orderBy("pos")
        )
        second_half = when(col("remaining") > prefix_length, lead_rank).otherwise(END)
        paired_df = ranked_df.withColumns(
            {"ranks": array_append("ranks", col("rank")), "second_half": second_half}
        )
        paired_df = scratch.store(paired_df.withColumnRenamed("rank", "first_half"))
        finished_dfs.append(paired_df.filter(col("length") <= prefix_length))
        pending_df = paired_df.filter(col("length") > prefix_length)
        if pending_df.isEmpty():
            suffixes = reduce(DataFrame.unionByName, finished_dfs).drop(
                "first_half", "second_half"
            )
            return scratch.store(with_position(suffixes, ["ranks", *SUFFIX_KEY]))
        prefix_length = 2 * prefix_length
        ranked_df = with_rank(pending_df, ["first_half", "second_half"])


def _extend_lcp(pairs: DataFrame) -> DataFrame:
    """Extend ``lcp`` by the longest power-of-two prefix length at which ``ranks`` and ``other_ranks`` match."""
    match_count_expr = "size(filter(zip_with(ranks, other_ranks, (own, other) -> own = other), same -> same))"
    return (
        pairs.withColumn(
            "step", expr(f"shiftleft(1L, greatest({match_count_expr}, 0)) div 2")
        )
        .withColumn("lcp", expr("least(lcp + step, most)"))
        .withColumn("may_go_on", expr("step > 1 and lcp < most"))
        .drop("ranks", "other_ranks", "step")
    )


def with_lcp(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace ``ranks`` with ``lcp``, the length of each suffix's longest common prefix with its predecessor.

    Comparing the ranks of two adjacent suffixes gives the most significant bit of the LCP. Pairs that may share a
    longer prefix advance by that many symbols and compare ranks again, which gives the next set bit.
    """
    predecessors = suffixes.selectExpr(
        "position + 1 as position",
        "doc as other_doc",
        "pos as other_pos",
        "remaining as most",
        "ranks as other_ranks",
    )
    pairs = suffixes.join(predecessors, "position", "left").withColumns(
        {"lcp": lit(0), "most": expr("least(remaining, zeroifnull(most))")}
    )
    finished_dfs = []
    while True:
        pairs = scratch.store(_extend_lcp(pairs))
        finished_dfs.append(pairs.filter("not may_go_on"))
        pending_df = pairs.filter("may_go_on")
        if (min_lcp := pending_df.agg(F.min("lcp")).first()[0]) is None:
            return reduce(DataFrame.unionByName, finished_dfs).drop(
                "other_doc", "other_pos", "most", "may_go_on"
            )
        rank_lookup = suffixes.filter(col("length") > min_lcp).selectExpr(
            "doc", "bigint(pos) as ahead", "ranks"
        )
        pairs = (
            pending_df.withColumns(
                {"ahead": expr("pos + lcp"), "other_ahead": expr("other_pos + lcp")}
            )
            .join(rank_lookup, ["doc", "ahead"])
            .join(
                rank_lookup.toDF("other_doc", "other_ahead", "other_ranks"),
                ["other_doc", "other_ahead"],
            )
            .drop("ahead", "other_ahead")
        )
