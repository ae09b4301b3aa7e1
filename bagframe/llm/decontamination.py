"""Detect benchmark text in training documents, so that a model is not evaluated on its own training data."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, lit, octet_length, size

from bagframe.llm.arrays import (
    SPANS_TYPE,
    flatten_spans,
    merge_spans,
    find_run_starts,
    split_spans_by_row,
)
from bagframe.llm.corpus import total_text_bytes, unwrap_row, wrap_row
from bagframe.llm.words import ALPHANUMERIC_LOWERCASE_TABLE, TokenizedTexts
from bagframe.llm.workers import text_udf
from bagframe.llm.wu_manber import PatternSet
from bagframe.operators.ordering import with_running_totals
from bagframe.settings import IntSetting
from bagframe.sources.workspace import checkpoint

# Bytes of benchmark text to search for in each pass over the documents. The broadcast index is about 20x this size.
BENCHMARK_BYTES = IntSetting("spark.bagframe.llm.benchmarkBytes", 8 << 20)

MATCHES_TYPE = f"struct<n_words: bigint, spans: {SPANS_TYPE}, item_ids: array<string>>"


class BenchmarkIndex:
    """An index of the word n-grams in a batch of benchmark items.

    Each pattern length has its own Wu-Manber tables, so short items do not reduce the shift distance for longer ones.
    """

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = np.array(items["item_id"].to_pylist(), object)
        words = TokenizedTexts(items["text"], ALPHANUMERIC_LOWERCASE_TABLE)
        starts = {
            length: words.bounds[:-1][words.counts == length]
            for length in range(1, window)
        }
        starts[window] = words.window_starts(window)
        self._pattern_sets = [
            PatternSet(words, indices, length)
            for length, indices in starts.items()
            if len(indices)
        ]

    def extend(self, texts: pa.Array, prior_matches: pa.StructArray) -> pa.StructArray:
        """Search the texts for the indexed items and merge the results with the matches from earlier passes."""
        words = TokenizedTexts(texts, ALPHANUMERIC_LOWERCASE_TABLE)
        # Leave a gap after each text so that spans do not merge across text boundaries.
        padded_offsets = words.bounds + np.arange(len(words.bounds))
        _, prior_spans, prior_ids = prior_matches.flatten()
        spans = [flatten_spans(prior_spans, padded_offsets)]
        id_sets = [set(ids or ()) for ids in prior_ids.to_pylist()]
        for pattern_set in self._pattern_sets:
            starts, patterns = pattern_set.search(words)
            rows = words.text_of(starts)
            spans.append((starts + rows, starts + rows + pattern_set.length))
            for run_start, run_end in pairwise([*find_run_starts(rows), len(rows)]):
                id_sets[rows[run_start]].update(
                    self._item_ids[pattern_set.holders(patterns[run_start:run_end])]
                )
        merged = split_spans_by_row(
            *merge_spans(*map(np.concatenate, zip(*spans))), padded_offsets
        )
        item_ids = pa.array(map(sorted, id_sets), pa.list_(pa.string()))
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), merged, item_ids], ["n_words", "spans", "item_ids"]
        )


def _split_benchmark(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield the benchmark in batches, one per pass. A batch may exceed ``BENCHMARK_BYTES`` by less than one item."""
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    ).distinct()
    max_bytes = BENCHMARK_BYTES.get(benchmark.sparkSession)
    if total_text_bytes(items) <= max_bytes:
        yield items.filter("text != ''").toArrow()
        return
    sized_df = items.filter("text != ''").withColumn("size", octet_length("text"))
    cumulative_df = with_running_totals(sized_df, [], ["item_id", "text"], ["size"])
    parts_df = checkpoint(
        cumulative_df.selectExpr(
            "item_id", "text", f"(size_through - size) div {max_bytes} as part"
        )
    )
    for (part,) in sorted(parts_df.select("part").distinct().collect()):
        yield parts_df.filter(col("part") == part).toArrow()


def _add_index_matches(df: DataFrame, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = df.sparkSession.sparkContext.broadcast(index)

    def find_benchmark_windows(texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
        return broadcast_index.value.extend(texts, prior_matches)

    return df.withColumn(
        "found", text_udf(find_benchmark_windows, MATCHES_TYPE)("row.text", "found")
    )


def _with_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window has at least one word")
    df = wrap_row(documents).withColumn("found", lit(None).cast(MATCHES_TYPE))
    for pass_index, items in enumerate(_split_benchmark(benchmark)):
        # Checkpoint between passes so that the workers hold only one index at a time.
        df = _add_index_matches(
            checkpoint(df) if pass_index else df, BenchmarkIndex(items, window)
        )
    return df


def _is_contaminated() -> Column:
    return size("found.spans") > 0


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Flag documents that share ``window`` consecutive words with any benchmark item (``item_id``, ``text``).

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Items shorter than
    ``window`` must match in full, and items with no words are ignored. The documents are never shuffled.

    Adds ``n_words``, ``hit_spans`` (zero-based, end-exclusive word offsets), ``n_hit`` (the number of words in those
    spans), ``item_ids`` (sorted distinct strings, with a null id as the empty string) and ``contaminated``. Each row
    is checked independently of its id. Null or empty texts are never flagged, and an empty benchmark flags nothing.
    """
    n_hit = aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return unwrap_row(
        _with_benchmark_matches(documents, benchmark, window),
        n_words=col("found.n_words"),
        hit_spans=col("found.spans"),
        n_hit=n_hit,
        item_ids=col("found.item_ids"),
        contaminated=_is_contaminated(),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the input columns unchanged."""
    return unwrap_row(
        _with_benchmark_matches(documents, benchmark, window).filter(
            ~_is_contaminated()
        )
    )
