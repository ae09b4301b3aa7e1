"""Select the best root-to-leaf paths in reply trees using only DataFrame operations.

Ancestors are resolved by pointer jumping: each self-join doubles the distance covered, so a depth of 1,000 takes ten
iterations. The iterations carry only ids and sums, never texts or arrays. Only the selected branches are then expanded
into turns, and their roles and texts are joined back from the input on a content hash.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    first,
    isnull,
    lit,
    nanvl,
    row_number,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from bagframe.llm.groups import with_group_aggregates
from bagframe.operators.joins import HotKeys, LookupTable, estimate_row_bytes
from bagframe.operators.ordering import top_k_per_group, with_position
from bagframe.sources.workspace import Scratch

NODE_KEY = ["tree", "message_id"]
TURN_KEY = ["conv_id", "branch", "branch_score", "turn"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert a flat log (``conv_id``, ``turn``, ``role``, ``text``) to messages, each replying to the previous row.

    Duplicate rows are kept. Rows with a null turn sort last, and ties are broken by role and then by text.
    Message ids are consecutive within a conversation. Conversations too large for one task are numbered using
    range partitioning.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    sort_order = [asc_nulls_last("turn"), "role", "text"]
    position = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy(*sort_order))
        .cast("long")
        - 1
    )
    if (hot_keys := HotKeys(turns, ["conv_id"])).any():
        regular_df, skewed_df = hot_keys.separate(turns)
        numbered_df = regular_df.withColumn("position", position).unionByName(
            with_position(skewed_df, ["conv_id", *sort_order])
        )
    else:
        numbered_df = turns.withColumn("position", position)
    return numbered_df.selectExpr(
        "conv_id",
        "position + 1 as message_id",
        "nullif(position, 0) as parent_id",
        "role",
        "text",
        "0D as score",
    )


def _tree_key() -> Column:
    """Encode ``conv_id`` as a null-safe join key."""
    return to_json(array("conv_id")).alias("tree")


def _content_hash() -> Column:
    """Return a 64-bit hash identifying a role and text within a tree. Null flags are added as xxhash64 skips nulls."""
    return xxhash64(isnull("role"), "role", isnull("text"), "text").alias("digest")


def _nodes(messages: DataFrame) -> DataFrame:
    """Deduplicate to one row per message, replacing its role and text with a ``digest``."""
    score = nanvl(zeroifnull(col("score").cast("double")), lit(0.0)).alias("score")
    return (
        messages.filter("message_id is not null")
        .select(
            "conv_id",
            "message_id",
            struct(score, "parent_id", _content_hash()).alias("version"),
        )
        .groupBy("conv_id", "message_id")
        .agg(F.max("version").alias("best"))
        .select(_tree_key(), "conv_id", "message_id", "best.*")
    )


def _build_jump_tables(edges: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Build the pointer-jumping tables.

    In table k, ``up`` is each message's 2^k-th ancestor, or null past the root. ``depth`` and ``total`` are the length
    and score sum of the path from the message up to, but excluding, that ancestor.
    """
    jump_tables, n_unresolved = [edges], None
    while True:
        current_df = jump_tables[-1]
        prev_n_unresolved = n_unresolved
        n_unresolved, n_bytes = current_df.agg(
            count("up"), F.sum(estimate_row_bytes(current_df))
        ).first()
        # In a tree, every iteration resolves at least one message to its root. If none does, the rest lead into a cycle.
        if n_unresolved in (0, prev_n_unresolved):
            return jump_tables
        ancestors = LookupTable(
            current_df.toDF("tree", "up", "further", "depth_above", "total_above"),
            ["tree", "up"],
            n_bytes,
        )
        next_df = ancestors.join(
            current_df.filter("up is not null"), row_key="message_id"
        ).selectExpr(
            *NODE_KEY,
            "further",
            "depth + zeroifnull(depth_above)",
            "total + zeroifnull(total_above)",
        )
        jump_tables.append(
            scratch.store(current_df.filter("up is null").union(next_df))
        )


def _expand_paths(leaves: DataFrame, jump_tables: Sequence[DataFrame]) -> DataFrame:
    """Return one row per message on the path from each leaf to its root.

    Jumps are applied longest first, and each path enters at the first jump that fits its depth. Its row count roughly
    doubles per iteration, so the total number of rows processed is about twice the length of the path.
    """
    path_nodes = leaves.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        node_expr = "struct(message_id, depth)"
        ancestor_expr = f"struct(up as message_id, depth - {2**level} as depth)"
        expand_expr = f"inline(if(depth > {2**level}, array({node_expr}, {ancestor_expr}), array({node_expr})))"
        path_nodes = (
            path_nodes.unionByName(
                leaves.filter(col("depth").between(2**level + 1, 2 ** (level + 1)))
            )
            .join(
                jump_table.filter("up is not null").select(*NODE_KEY, "up"),
                NODE_KEY,
                "left",
            )
            .selectExpr("tree", "branch", "branch_score", expand_expr)
        )
    return path_nodes.unionByName(leaves.filter("depth = 1"))


def _join_texts_by_tree(turns: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach roles and texts to the turns in a single shuffle, leaving the result partitioned by ``conv_id``."""
    combined_df = turns.unionByName(texts, allowMissingColumns=True).repartition(
        "conv_id"
    )
    texts_first_window = (
        Window.partitionBy("conv_id", "digest")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    content_columns = (
        first(name).over(texts_first_window).alias(name) for name in ("role", "text")
    )
    return combined_df.select(*TURN_KEY, *content_columns).filter("turn is not null")


def _join_texts_by_message(turns: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach roles and texts for trees too large for one task, even if all their messages have the same content."""
    join_keys = ["tree", "digest"]
    distinct_texts = texts.select(_tree_key(), "digest", "role", "text").dropDuplicates(
        join_keys
    )
    joined_df = with_group_aggregates(
        turns.select("*", _tree_key()),
        join_keys,
        ["turn"],
        refine=lambda groups: groups.join(distinct_texts, join_keys),
    )
    return joined_df.select(*TURN_KEY, "role", "text")


def select_best_branches(
    messages: DataFrame,
    per_tree: int = 1,
    aggregate_turns: Callable[[DataFrame], DataFrame] = lambda turns: turns,
) -> DataFrame:
    """Return the turns of the top ``per_tree`` root-to-leaf paths for each ``conv_id``.

    Messages have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. Paths are ranked by highest mean score, then greatest length, then lowest leaf id. The result has
    ``conv_id``, ``branch`` (1-based rank), ``branch_score``, ``turn`` (0-based), ``role`` and ``text``.

    ``aggregate_turns`` is applied separately to the turns of regular trees and to those of very large (skewed) trees.
    It can group the former by ``conv_id`` without shuffling their texts again.

    A message whose parent is null or missing is a root, and a missing score defaults to 0. Rows with the same ids are
    deduplicated by keeping the highest score, then the highest parent id and digest. A null ``conv_id`` is treated as
    a regular tree. Messages with a null id, and those whose ancestors form a cycle, are excluded from all paths.
    """
    with Scratch(messages.sparkSession) as scratch:
        nodes = scratch.store(_nodes(messages))
        edges = nodes.selectExpr(
            *NODE_KEY, "parent_id as up", "1L as depth", "score as total"
        )
        *jump_tables, root_paths = _build_jump_tables(edges, scratch)
        parents = edges.selectExpr("tree", "up as message_id").distinct()
        leaves = (
            root_paths.filter("up is null")
            .drop("up")
            .join(parents, NODE_KEY, "left_anti")
        )
        sort_order = [desc("branch_score"), desc("depth"), "message_id"]
        scored_leaves = leaves.withColumn(
            "branch_score", col("total") / col("depth")
        ).drop("total")
        top_leaves = scratch.store(
            top_k_per_group(scored_leaves, ["tree"], sort_order, per_tree, "branch")
        )
        path_nodes = (
            _expand_paths(top_leaves, jump_tables)
            .join(nodes, NODE_KEY)
            .withColumn("turn", col("depth") - 1)
        )
        turns = scratch.keep(path_nodes.select(*TURN_KEY, "digest"))

    texts = messages.select("conv_id", _content_hash(), "role", "text")
    if not (hot_keys := HotKeys(texts, ["conv_id"])).any():
        return aggregate_turns(_join_texts_by_tree(turns, texts))
    regular_dfs, skewed_dfs = zip(hot_keys.separate(turns), hot_keys.separate(texts))
    return aggregate_turns(_join_texts_by_tree(*regular_dfs)).unionByName(
        aggregate_turns(_join_texts_by_message(*skewed_dfs))
    )
