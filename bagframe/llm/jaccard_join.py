"""Exact Jaccard similarity self-join on word n-grams (shingles), followed by connected-components clustering.

1. Count shingles across the corpus. A shingle unique to one document only contributes to its set size, and
   documents with too many unique shingles are pruned because they cannot match anything.
2. Deduplicate sets that have the same size and the same shared (non-unique) shingles, keyed by ``twins``. This
   covers exact duplicates and pages that differ only in a serial number.
3. Partition the sets into cells of bounded size, co-locating similar ones. By prefix filtering, a set only needs to
   probe cells where a smaller set has one of its rarest shingles. Heavily probed cells are split across tasks.
4. Each task indexes its cell in an R-tree of count vectors (``count_tree``) and emits connectivity and per-set
   link counts. Matching pairs are never shuffled.
"""

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    struct,
)

from bagframe.llm.arrays import lengths_to_offsets, concat_ranges
from bagframe.llm.components import connected_components
from bagframe.llm.corpus import Corpus, total_text_bytes, unwrap_row
from bagframe.llm.count_tree import TOKEN_GROUPS, join_cell
from bagframe.llm.groups import with_group_aggregates
from bagframe.llm.tally import COUNT_AGGREGATOR, Entries, aggregate_blocks
from bagframe.llm.words import WHITESPACE_LOWERCASE_TABLE, TokenizedTexts, window_hashes
from bagframe.operators.ordering import with_running_totals
from bagframe.settings import IntSetting
from bagframe.sources.workspace import Scratch

# Capacity of one R-tree, in shingles plus coordinates. A task's probe side is about PROBE_TO_BUILD_RATIO times as large.
CELL_SHINGLES = IntSetting("spark.bagframe.llm.cellShingles", 131_072)
PROBE_TO_BUILD_RATIO = 2

SHINGLE_WORDS, SIMILAR_PERCENT = 5, 75
PROFILE_SCHEMA = (
    "doc long, n_shingles long, n_shared long, twins binary, shared array<long>"
)


def _shingle_sets(words: TokenizedTexts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, along with the per-text offsets."""
    counts = np.maximum(words.window_counts(length), words.counts > 0)
    offsets = lengths_to_offsets(counts)
    shingles = np.empty(offsets[-1], np.uint64)
    windows = window_hashes(words.hashes(), length)[words.window_starts(length)]
    shingles[concat_ranges(offsets[:-1], words.window_counts(length))] = windows
    for n_words in range(1, length):
        short_rows = np.flatnonzero(words.counts == n_words)
        shingles[offsets[short_rows]] = words.hashes_of_windows(
            words.bounds[short_rows], n_words
        )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


class _ShingleProfiler:
    """Compute set sizes and a dedup key for each match candidate, emitting shared shingles once per key and block."""

    def __init__(self, length: int, percent: int, block: pa.Table):
        self._docs, self._percent = block["doc"], percent
        shingles, self._bounds = _shingle_sets(
            TokenizedTexts(block["text"], WHITESPACE_LOWERCASE_TABLE), length
        )
        self.entries = Entries.to_count(shingles)

    def conclude(self, totals: np.ndarray) -> pa.Table:
        is_shared = totals > 1
        shingles = self.entries.hashes[is_shared]
        counts = totals[is_shared]
        offsets = lengths_to_offsets(is_shared)[self._bounds]
        sizes = np.diff(self._bounds)
        n_shared = np.diff(offsets)
        dedup_keys = [None] * len(sizes)
        sorted_shingles = [None] * len(sizes)
        seen = set()
        for row in np.flatnonzero(
            (sizes > 0) & (100 * n_shared >= self._percent * sizes)
        ):
            row_slice = slice(offsets[row], offsets[row + 1])
            dedup_keys[row] = hashlib.blake2b(
                shingles[row_slice].tobytes() + sizes[row].tobytes(), digest_size=16
            ).digest()
            if dedup_keys[row] not in seen:
                seen.add(dedup_keys[row])
                sorted_shingles[row] = shingles[row_slice][
                    np.argsort(counts[row_slice], kind="stable")
                ].view(np.int64)
        return pa.table(
            {
                "doc": self._docs,
                "n_shingles": sizes,
                "n_shared": n_shared,
                "twins": pa.array(dedup_keys, pa.binary()),
                "shared": pa.array(sorted_shingles, pa.list_(pa.int64())),
            }
        )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    first_values = (
        first(name, ignorenulls=True).alias(name)
        for name in ("n_shingles", "n_shared", "shared")
    )
    return (
        profiles.filter("twins is not null")
        .groupBy("twins")
        .agg(F.min("doc").alias("doc"), count("*").alias("copies"), *first_values)
        .withColumns(
            {"min_hash": array_min("shared"), "weight": col("n_shared") + TOKEN_GROUPS}
        )
    )


def _prefix_length(numerator: int, denominator: int) -> Column:
    """Return the prefix-filter length: how many of the rarest ``shared`` shingles must intersect any overlap of this fraction."""
    return expr(
        f"int(n_shared - (n_shingles * {numerator} + {denominator - 1}) div {denominator} + 1)"
    )


def _assign_cells(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Assign each ``doc`` to (``cell``, ``task``) groups on the build side (``resides``), probe side (``visits``) or both."""
    capacity = CELL_SHINGLES.get(sets.sparkSession)
    probe_prefix_len = _prefix_length(percent, 100)
    index_prefix_len = _prefix_length(2 * percent, 100 + percent)
    sort_cols = ["min_hash", "n_shingles", "doc"]
    cumulative_weights = with_running_totals(
        sets.filter(index_prefix_len > 0).select(*sort_cols, "weight"),
        [],
        sort_cols,
        ["weight"],
    )
    build_cells = scratch.store(
        cumulative_weights.selectExpr(
            "doc", f"(weight_through - weight) div {capacity} as cell"
        )
    )

    size_and_doc = struct("n_shingles", "doc")
    inverted_index = (
        sets.select(
            "doc",
            "n_shingles",
            F.slice("shared", 1, greatest(index_prefix_len, lit(0))).alias("prefix"),
        )
        .join(build_cells, "doc")
        .withColumn("shingle", explode("prefix"))
        .groupBy("shingle", "cell")
        .agg(
            F.min(size_and_doc).alias("smallest"), F.max("n_shingles").alias("largest")
        )
    )
    probes = sets.withColumn("shingle", explode(F.slice("shared", 1, probe_prefix_len)))
    probe_cells = scratch.store(
        with_group_aggregates(
            probes,
            ["shingle"],
            ["doc"],
            refine=lambda shingles: shingles.join(inverted_index, "shingle"),
        )
        .filter(
            (col("smallest") < size_and_doc)
            & (100 * col("largest") >= percent * col("n_shingles"))
        )
        .select("doc", "weight", "cell")
        .distinct()
    )

    n_tasks = ceil(F.sum("weight") / (PROBE_TO_BUILD_RATIO * capacity)).alias("n_tasks")
    assignments = probe_cells.withColumn("is_home", lit(False)).union(
        build_cells.selectExpr("doc", "0L", "cell", "true")
    )
    task_ids_sql = (
        "if(is_home, sequence(0L, n_tasks - 1), array(pmod(xxhash64(doc), n_tasks)))"
    )
    return (
        with_group_aggregates(
            assignments,
            ["cell"],
            ["doc"],
            [n_tasks],
            lambda cells: cells.filter("n_tasks > 0"),
        )
        .withColumn("task", explode(expr(task_ids_sql)))
        .groupBy("doc", "cell", "task")
        .agg(
            bool_or("is_home").alias("resides"),
            bool_or(~col("is_home")).alias("visits"),
        )
    )


def _cluster_documents(
    texts: DataFrame, shingle_words: int, percent: int, count_all: bool = True
) -> DataFrame:
    """Return ``n_shingles``, ``component`` and ``n_links`` for every ``doc``."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the similarity lies between 1 and 100 percent"
        )
    with Scratch(texts.sparkSession) as scratch:
        make_profiler = partial(_ShingleProfiler, shingle_words, percent)
        profiles = scratch.store(
            aggregate_blocks(
                texts,
                total_text_bytes(texts),
                COUNT_AGGREGATOR,
                make_profiler,
                PROFILE_SCHEMA,
            )
        )
        sets = scratch.store(_deduplicate_sets(profiles))
        links = scratch.store(
            _assign_cells(sets, percent, scratch)
            .join(sets.select("doc", "n_shingles", "copies", "shared"), "doc")
            .groupBy("cell", "task")
            .applyInArrow(
                lambda members: join_cell(members, percent, count_all),
                "doc long, leader long, n_links long",
            )
        )
        components = connected_components(
            links.selectExpr("doc as node", "leader as other"), scratch
        )

        duplicates_match_sql = (
            f"100 * n_shared >= {percent} * (2 * n_shingles - n_shared)"
        )
        linked_sets = (
            sets.join(components.withColumnRenamed("node", "doc"), "doc", "left")
            .join(
                links.groupBy("doc").agg(F.sum("n_links").alias("n_links")),
                "doc",
                "left",
            )
            .selectExpr(
                "twins",
                "coalesce(component, doc) as component",
                f"zeroifnull(n_links) + if({duplicates_match_sql}, copies - 1, 0) as n_links",
            )
            .filter("n_links > 0")
        )
        members = profiles.filter("twins is not null").select("doc", "twins")
        linked_docs = with_group_aggregates(
            members,
            ["twins"],
            ["doc"],
            refine=lambda groups: groups.join(linked_sets, "twins"),
        )
        return scratch.keep(
            profiles.select("doc", "n_shingles")
            .join(linked_docs, "doc", "left")
            .selectExpr(
                "doc",
                "n_shingles",
                "coalesce(component, doc) as component",
                "zeroifnull(n_links) as n_links",
            )
        )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle; a null or blank text has no shingles and matches nothing. Shingles are compared by
    64-bit hash.

    Adds ``n_shingles``, ``n_links`` (the number of directly linked documents) and ``component_id`` (the smallest id in
    the connected component). Rows with the same id and text count as one document. Other columns pass through.
    """
    corpus = Corpus.of(documents)
    clusters = corpus.with_id(
        _cluster_documents(corpus.texts, shingle_words, percent),
        "component",
        "component_id",
    )
    return corpus.annotate(
        clusters,
        **{name: col(name) for name in ("n_shingles", "component_id", "n_links")},
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` cluster: the earliest document, with its original columns."""
    corpus = Corpus.of(documents)
    duplicates = _cluster_documents(
        corpus.texts, shingle_words, percent, count_all=False
    ).filter("doc != component")
    return unwrap_row(corpus.documents.join(duplicates, "doc", "left_anti"))
