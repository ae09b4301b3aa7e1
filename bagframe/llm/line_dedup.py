"""Deduplicate runs of consecutive lines using only DataFrame operations.

Each distinct line gets an id, and a suffix array is built over the id sequences. A unique line cannot be part of a
duplicate run, so it only acts as a separator. All occurrences of a run are adjacent in the suffix array, forming an
interval whose longest common prefix (LCP) is at least the run's length. The earliest is kept and the rest are removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from bagframe.llm.corpus import Corpus, unwrap_row
from bagframe.llm.groups import with_group_aggregates
from bagframe.llm.suffix_array import (
    SUFFIX_KEY,
    build_suffix_array,
    with_lcp,
    with_rank,
)
from bagframe.operators.ordering import with_running_totals
from bagframe.sources.workspace import Scratch

MIN_LINES, MIN_CHARS = 3, 50
RUNS_TYPE = "array<struct<start: int, end: int>>"


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position in the document, its length and a 128-bit hash."""
    non_blank_lines = array_remove(transform(split("text", "\n"), _trim_line), "")
    return texts.select("doc", posexplode(non_blank_lines).alias("pos", "line")).select(
        *SUFFIX_KEY,
        length("line").alias("chars"),
        *(
            xxhash64(lit(seed), "line").alias(name)
            for seed, name in enumerate(("high", "low"))
        ),
    )


def _find_repeated_lines(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the repeated lines, with ``fewest``: the minimum length at which a run starting there can be removed."""
    doc_window = Window.partitionBy("doc").orderBy("pos")
    sequence_window = Window.partitionBy("doc", "sequence")
    chars_by_run_length = {
        n: F.sum("chars").over(doc_window.rowsBetween(0, n - 1))
        for n in range(1, min_lines)
    }
    min_run_length = coalesce(
        *(when(chars >= min_chars, n) for n, chars in chars_by_run_length.items()),
        lit(min_lines),
    )
    return (
        with_rank(lines, ["high", "low"], least_rows=2)
        .withColumns(
            {
                "sequence": col("pos") - row_number().over(doc_window),
                "fewest": min_run_length,
            }
        )
        .withColumns(
            {
                "remaining": F.max("pos").over(sequence_window) - col("pos") + 1,
                "length": count("*").over(sequence_window),
            }
        )
        .drop("sequence", "chars")
    )


def _find_duplicate_runs(
    suffixes: DataFrame, min_lines: int, scratch: Scratch
) -> DataFrame:
    """Return the ``start`` and ``end`` of every occurrence of a run except the first.

    A longer run is covered by its sub-runs of ``min_lines`` lines, so deeper LCP intervals can be skipped.
    """
    start_flags = {
        f"opens_{depth}": (col("lcp") < depth).cast("int")
        for depth in range(1, min_lines + 1)
    }
    with_interval_ids = with_running_totals(
        suffixes.withColumns(start_flags), [], ["position"], list(start_flags)
    )
    interval_members = (
        with_interval_ids.select(
            "*",
            posexplode(array(*(f"{name}_through" for name in start_flags))).alias(
                "level", "interval"
            ),
        )
        .filter("level + 1 between fewest and remaining")
        .select(*SUFFIX_KEY, "level", "interval", "lcp")
    )
    aggregates = [
        F.min(struct(*SUFFIX_KEY)).alias("earliest"),
        expr("min(lcp) filter (where lcp > level) as shared"),
    ]
    occurrences = with_group_aggregates(
        scratch.store(interval_members),
        ["level", "interval"],
        SUFFIX_KEY,
        aggregates,
        lambda intervals: intervals.dropna(subset="shared"),
    )
    duplicates = occurrences.filter(struct(*SUFFIX_KEY) != col("earliest"))
    return duplicates.selectExpr("doc", "pos as start", "int(pos + shared) as end")


def _merge_runs(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted ``runs`` array per document."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("doc", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "lines"
            )
        )
        .groupBy("doc")
        .agg(sort_array(collect_list("lines")).alias("runs"))
    )


def _with_duplicate_runs(
    documents: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the wrapped rows with ``runs`` and, if there are any, ``lines`` and ``filled`` (non-blank line numbers)."""
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    corpus = Corpus.of(documents)
    with Scratch(documents.sparkSession) as scratch:
        lines = scratch.store(_hash_lines(corpus.texts))
        suffixes = with_lcp(
            build_suffix_array(
                _find_repeated_lines(lines, min_lines, min_chars), scratch
            ),
            scratch,
        )
        runs = _merge_runs(_find_duplicate_runs(suffixes, min_lines, scratch))
        doc_stats = scratch.keep(
            lines.groupBy("doc")
            .agg(count("*").alias("n_lines"))
            .join(runs, "doc", "left")
        )
    non_blank_indices = array_compact(
        transform("lines", lambda line, i: when(_trim_line(line) != "", i))
    )
    n_removed = aggregate(
        "runs", lit(0).cast("long"), lambda acc, run: acc + run["end"] - run["start"]
    )
    return (
        corpus.rows.join(doc_stats, "doc", "left")
        .withColumn("runs", coalesce("runs", array().cast(RUNS_TYPE)))
        .withColumns({"n_lines": zeroifnull("n_lines"), "n_removed": n_removed})
        # Use explode so the text is split only once; a plain column would be re-evaluated inside every lambda.
        .withColumn(
            "lines", explode(array(when(size("runs") > 0, split("row.text", "\n"))))
        )
        .withColumn("filled", explode(array(non_blank_indices)))
    )


def _removed_runs() -> Column:
    """Convert the runs to original line numbers, which include blank lines."""
    return expr(
        "transform(runs, run -> struct(filled[run.start] as start, filled[run.end - 1] + 1 as end))"
    )


def _deduplicated_text() -> Column:
    removed_indices = flatten(
        transform(_removed_runs(), lambda run: sequence(run["start"], run["end"] - 1))
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), removed_indices
    )
    retained_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return when(col("n_removed") > 0, retained_text).otherwise(col("row.text"))


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove from ``text`` each run of lines that also starts earlier and reaches ``min_lines`` or ``min_chars``.

    This removes repeated paragraphs and menus but keeps a lone "Yes." or closing bracket. Lines are trimmed before
    comparison. Blank lines do not break a run and are removed only if they fall inside one.

    Adds ``n_lines`` (before removal) and ``n_lines_removed``, both excluding blank lines, and ``removed_runs``
    (zero-based line numbers, end exclusive). Null or empty text is unchanged. Rows with the same id and text count
    as one document and are not deduplicated against each other. Other columns pass through.
    """
    return unwrap_row(
        _with_duplicate_runs(documents, min_lines, min_chars),
        text=_deduplicated_text(),
        n_lines=col("n_lines"),
        n_lines_removed=col("n_removed"),
        removed_runs=_removed_runs(),
    )


def drop_repeated_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop documents whose lines are all removed."""
    annotated = _with_duplicate_runs(documents, min_lines, min_chars)
    return unwrap_row(
        annotated.filter("n_removed = 0 or n_removed < n_lines"),
        text=_deduplicated_text(),
    )
