"""Exact substring deduplication, finding repeated passages by doubling the window length.

A window can repeat only if every shorter window inside it does. Short windows are therefore counted over the whole
corpus, and only the segments in which they all repeat advance to the next level, where the window length doubles.
This continues until no segments remain or the requested length is reached. A longer repeat consists of repeated
windows of that length, so no further levels are needed. Only the first level scans the full text.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, coalesce, lit

from bagframe.llm.arrays import (
    SPANS_TYPE,
    lengths_to_offsets,
    flatten_spans,
    merge_spans,
    find_run_starts,
    split_spans_by_row,
)
from bagframe.llm.corpus import Corpus, total_text_bytes
from bagframe.llm.tally import (
    COUNT_AGGREGATOR,
    MIN_AGGREGATOR,
    Entries,
    aggregate_blocks,
)
from bagframe.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    to_utf8_bytes,
    window_hashes,
)
from bagframe.llm.workers import text_udf
from bagframe.sources.workspace import Scratch

# In a large corpus nearly all windows shorter than this repeat, so counting them would prune nothing.
MIN_WINDOW = 4

# A segment of a document's text. ``start`` is its word offset in the document.
SEGMENT_SCHEMA = "doc long, start long, text string"


def doubling_lengths(window: int) -> list[int]:
    """Return the window length for each level, e.g. ``[5, 10, 20]``."""
    half = (window + 1) // 2
    return [*doubling_lengths(half), window] if half >= MIN_WINDOW else [window]


class _RepeatedSegmentFilter:
    """Trims segments to the ranges in which every window repeats and that are long enough for the next level."""

    def __init__(self, length: int, next_length: int, segments: pa.Table):
        self._length = length
        self._next_length = next_length
        self._stretches = segments
        self._words = TokenizedTexts(segments["text"], WHITESPACE_TABLE)
        self._windows = self._words.window_starts(length)
        self.entries = Entries.to_count(
            window_hashes(self._words.hashes(), length)[self._windows]
        )

    def conclude(self, counts: np.ndarray) -> pa.Table:
        words = self._words
        repeated_windows = self._windows[counts > 1]
        starts, ends = merge_spans(repeated_windows, repeated_windows + 1)
        ends += self._length - 1
        is_long_enough = ends - starts >= self._next_length
        starts, ends = starts[is_long_enough], ends[is_long_enough]
        rows = words.text_of(starts)
        texts = [
            words.data[start:end]
            for start, end in zip(words.starts[starts], words.ends[ends - 1])
        ]
        return pa.table(
            {
                "doc": self._stretches["doc"].take(rows),
                "start": self._stretches["start"].to_numpy()[rows]
                + starts
                - words.bounds[rows],
                "text": pa.array(texts, pa.string()),
            }
        )


class _DuplicateWindowFinder:
    """Finds the first occurrence of each window and returns the word spans covered by all other occurrences."""

    def __init__(self, length: int, segments: pa.Table):
        self._length = length
        self._stretches = segments.sort_by(
            [("doc", "ascending"), ("start", "ascending")]
        )
        self._words = TokenizedTexts(self._stretches["text"], WHITESPACE_TABLE)
        self._windows = self._words.window_starts(length)
        hashes, secondary_hashes = (
            window_hashes(self._words.hashes(seed=seed), length)[self._windows]
            for seed in (0, 1)
        )
        docs = np.repeat(
            self._stretches["doc"].to_numpy(), self._words.window_counts(length)
        )
        self.entries = Entries(hashes, secondary_hashes, docs)

    def conclude(self, min_docs: np.ndarray) -> pa.Table:
        _, first_in_block = np.unique(self.entries.hashes, return_index=True)
        first_occurrences = first_in_block[
            min_docs[first_in_block] == self.entries.values[first_in_block]
        ]
        duplicates = np.delete(self._windows, first_occurrences)

        # Segments may overlap, so map the duplicates to offsets in the concatenated documents before merging them.
        docs = self._stretches["doc"].to_numpy()
        starts = self._stretches["start"].to_numpy()
        first_rows = find_run_starts(docs)
        doc_offsets = lengths_to_offsets(
            np.maximum.reduceat(starts + self._words.counts, first_rows) + 1
        )
        shifts = (
            doc_offsets[np.searchsorted(docs[first_rows], docs)]
            + starts
            - self._words.bounds[:-1]
        )
        duplicates += shifts[self._words.text_of(duplicates)]
        spans = split_spans_by_row(
            *merge_spans(duplicates, duplicates + self._length), doc_offsets
        )
        return pa.table({"doc": docs[first_rows], "spans": spans})


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    segments = texts.selectExpr("doc", "0L as start", "text")
    n_bytes = total_text_bytes(texts)
    with Scratch(texts.sparkSession) as scratch:
        for lengths in pairwise(doubling_lengths(window)):
            segments = scratch.store(
                aggregate_blocks(
                    segments,
                    n_bytes,
                    COUNT_AGGREGATOR,
                    partial(_RepeatedSegmentFilter, *lengths),
                    SEGMENT_SCHEMA,
                )
            )
            n_bytes = total_text_bytes(segments)
            if not n_bytes:
                break
        spans = aggregate_blocks(
            segments,
            n_bytes,
            MIN_AGGREGATOR,
            partial(_DuplicateWindowFinder, window),
            f"doc long, spans {SPANS_TYPE}",
        )
        return scratch.keep(spans)


def _cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words in each text's spans, along with their trailing whitespace."""
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    encoded_texts = to_utf8_bytes(texts)
    cleaned_bytes = []
    starts, ends = flatten_spans(spans, words.bounds)
    byte_ranges = np.stack(
        [words.starts[starts], np.append(words.starts, len(words.data))[ends]], axis=1
    )
    for text, text_offset, (low, high) in zip(
        encoded_texts,
        words.text_starts,
        pairwise(np.searchsorted(starts, words.bounds)),
    ):
        boundaries = [
            0,
            *(byte_ranges[low:high] - text_offset).ravel().tolist(),
            len(text),
        ]
        cleaned_bytes.append(
            b"".join(
                text[start:end]
                for start, end in zip(boundaries[0::2], boundaries[1::2])
            )
        )
    cleaned_texts = pa.array(
        cleaned_bytes, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return pa.StructArray.from_arrays(
        [cleaned_texts, pa.array(words.counts)], ["text", "n_words"]
    )


def remove_repeated_substrings(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that also starts at an earlier position.

    Words are split on ASCII whitespace and compared without normalization. An earlier position is one in an earlier
    document or earlier in the same document. All windows are evaluated against the original input, and the remaining
    text keeps its formatting.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (0-based word offsets, end exclusive).
    Null texts and texts shorter than the window are left unchanged. Rows with the same id and text count as one
    document, so they are not duplicates of each other. Other columns pass through.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    corpus = Corpus.of(documents)
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    cleaned = text_udf(_cut_words, "text string, n_words long")("row.text", "spans")
    return corpus.annotate(
        _find_repeated_spans(corpus.texts, window),
        text=cleaned["text"],
        n_words=cleaned["n_words"],
        n_removed=aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed_spans=spans,
    )
