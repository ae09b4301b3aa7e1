"""URL filtering by allow and block rules on host and path, without joining the pages to the rules.

Each URL expands to a few candidate rule keys: every host suffix combined with every path prefix. The candidate
keys of all pages form the universe over which Bloom filter cascades give exact membership tests.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    translate,
    xxhash64,
)

from bagframe.llm.bloom_cascade import BloomCascade
from bagframe.llm.corpus import unwrap_row, wrap_row
from bagframe.llm.workers import text_udf
from bagframe.operators.columns import assert_rows
from bagframe.settings import IntSetting
from bagframe.sources.workspace import Scratch, checkpoint

# Number of rules applied in one pass over the pages. The broadcast filters take under ten bytes per rule.
RULES_PER_PASS = IntSetting("spark.bagframe.llm.rulesPerPass", 10_000_000)

ALLOW, BLOCK = "allow", "block"
BEST_MATCH_TYPE = "struct<rule: string, verdict: string>"

# For any universe size, the first filter is sized for at most this many false positives, or its key count if larger.
TARGET_FALSE_POSITIVES = 1_000
MIN_BITS_PER_KEY = 12


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lower-cased host (first ``://`` up to ``/``, ``?`` or ``#``) and the path (up to ``?`` or ``#``)."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _normalize_rules(rules: DataFrame) -> DataFrame:
    complete_rules = rules.filter("host != '' and verdict is not null").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & ~col("host").contains("/")
        & col("path").rlike("^(/|$)")
    )
    return (
        assert_rows(
            complete_rules,
            is_valid,
            "A rule needs a host without /, a path that starts with /, and allow or block",
        )
        .groupBy("host", "path")
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
        .withColumn("key", concat("host", "path"))
    )


def _candidate_rule_keys(max_host_labels: int, path_lengths: Sequence[int]) -> Column:
    """Build keys from ``host`` and ``path``, limited to the rules' depths and lengths to bound the keys per URL."""

    def keys_for_host_suffix(n_labels: int) -> Column:
        host = substring_index("host", ".", -n_labels)
        return transform(
            lit(list(path_lengths)), lambda length: concat(host, left("path", length))
        )

    return array_distinct(
        concat(*map(keys_for_host_suffix, range(1, max_host_labels + 1)))
    )


def _bits_per_key(n_keys: int, universe_size: int) -> int:
    inverse_fp_rate = max(1.0, universe_size / max(n_keys, TARGET_FALSE_POSITIVES))
    return max(
        MIN_BITS_PER_KEY, math.ceil(math.log(inverse_fp_rate) / math.log(2) ** 2)
    )


def _precedence(match: dict) -> tuple[int, int]:
    return len(match["rule"]), len(match["rule"].partition("/")[0])


def _update_best_match(pages: DataFrame, rules: DataFrame, bits_per_key: int) -> Column:
    """Return the highest-precedence match among a page's current ``winner`` and its ``keys`` found in ``rules``.

    A second cascade, whose universe is just the rule keys, identifies the blocking rules.
    """
    rule_cascade = BloomCascade.build(
        rules.select("key"), pages.select(explode("keys").alias("key")), bits_per_key
    )
    blocking_cascade = BloomCascade.build(
        rules.filter("blocks").select("key"), rules.select("key")
    )
    broadcast_cascades = pages.sparkSession.sparkContext.broadcast(
        (rule_cascade, blocking_cascade)
    )

    def longest_rule(
        _: pa.Array, keys: pa.Array, current_matches: pa.Array
    ) -> pa.Array:
        is_rule, is_blocking = (
            cascade.contains for cascade in broadcast_cascades.value
        )
        matched_indices = np.flatnonzero(is_rule(keys.flatten()))
        best_matches = current_matches.to_pylist()
        page_indices = np.repeat(
            np.arange(len(keys)), pc.list_value_length(keys).to_numpy()
        )[matched_indices]
        matched_keys = keys.flatten().take(matched_indices)
        for page_index, key, is_blocked in zip(
            page_indices, matched_keys.to_pylist(), is_blocking(matched_keys)
        ):
            match = {"rule": key, "verdict": BLOCK if is_blocked else ALLOW}
            best_matches[page_index] = max(
                best_matches[page_index] or match, match, key=_precedence
            )
        return pa.array(best_matches, current_matches.type)

    return text_udf(longest_rule, BEST_MATCH_TYPE, slice_bytes=64 << 10)(
        "host", "keys", "winner"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` to pages that have a ``url`` column.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a prefix of the
    page's path. The longest rule wins, with ties going to the longer host. If no rule matches, ``rule`` is null
    and the verdict is ``default``. A null URL, or one without ``://``, has an empty host and path.

    Rules without a host or verdict are ignored, a null path matches every path, and a rule listed with both
    verdicts blocks. Each page is evaluated independently and keeps its other columns; either table may be empty.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict is {ALLOW} or {BLOCK}")
    host, path = parse_host_and_path(col("row.url"))
    df = wrap_row(pages).withColumns(
        {"host": host, "path": path, "winner": lit(None).cast(BEST_MATCH_TYPE)}
    )
    with Scratch(pages.sparkSession) as scratch:
        normalized_rules = scratch.store(_normalize_rules(rules))
        n_rules, max_host_labels, path_lengths = normalized_rules.agg(
            count("*"),
            F.max(size(split("host", "[.]"))),
            sort_array(collect_set(F.length("path"))),
        ).first()
        n_passes = math.ceil(n_rules / RULES_PER_PASS.get(pages.sparkSession))
        for pass_index in range(n_passes):
            df = (checkpoint(df) if pass_index else df).withColumn(
                "keys", _candidate_rule_keys(max_host_labels, path_lengths)
            )
            bits_per_key = _bits_per_key(
                n_rules // n_passes, df.count() * max_host_labels * len(path_lengths)
            )
            best_match = _update_best_match(
                df,
                normalized_rules.filter(pmod(xxhash64("key"), n_passes) == pass_index),
                bits_per_key,
            )
            df = df.withColumn("winner", best_match).drop("keys")
    verdict = coalesce("winner.verdict", lit(default))
    return unwrap_row(
        df, host=col("host"), path=col("path"), rule=col("winner.rule"), verdict=verdict
    )
