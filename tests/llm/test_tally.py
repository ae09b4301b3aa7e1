from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id

from bagframe.llm.corpus import total_text_bytes
from bagframe.llm.groups import with_group_aggregates
from bagframe.llm.tally import COUNT_AGGREGATOR, Entries, aggregate_blocks
from bagframe.llm.words import WHITESPACE_TABLE, TokenizedTexts
from tests.helpers import get_physical_plan
from tests.llm.corpora import split_words


class WordCounts:
    def __init__(self, block):
        self.words = TokenizedTexts(block["text"], WHITESPACE_TABLE)
        self.entries = Entries.to_count(self.words.hashes())

    def conclude(self, totals):
        word_strings = self.words.spelled(np.arange(len(totals))).cast(pa.string())
        return pa.table({"word": word_strings, "total": totals.astype(np.int64)})


@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(["a" * 8, "a", "\0", " ", "\n"])).map("".join)
    )
)
@settings(deadline=None)
def test_tokens_and_hashes_match_whitespace_split(texts):
    texts += ["x" * 64 + "a", "x" * 64 + "b"]
    words = TokenizedTexts(pa.array(texts), WHITESPACE_TABLE)
    expected = list(map(split_words, texts))
    flat_words = [word.encode() for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spelled(np.arange(len(flat_words))).to_pylist() == flat_words
    assert (
        len(set(flat_words))
        == len(set(words.hashes()))
        == len(set(zip(flat_words, words.hashes())))
    )


def test_aggregate_blocks_returns_total_per_occurrence_and_shuffles_texts_once(
    spark, in_many_pieces
):
    texts_df = spark.range(9000).selectExpr(
        "id as doc", "concat('everywhere w', id % 7, ' w', id % 1000) as text"
    )
    counts_df = aggregate_blocks(
        texts_df,
        total_text_bytes(texts_df),
        COUNT_AGGREGATOR,
        WordCounts,
        "word string, total long",
    )
    expected = Counter(word for row in texts_df.collect() for word in row.text.split())
    assert Counter(counts_df.collect()) == {
        (word, total): total for word, total in expected.items()
    }
    final_plan = get_physical_plan(counts_df).partition("Initial Plan")[0]
    assert (final_plan.count("ReusedExchange"), final_plan.count("- Exchange")) == (
        1,
        3,
    )


def test_skewed_key_is_split_across_partitions_with_correct_aggregates(
    spark, in_many_pieces
):
    skewed_df = spark.range(3000).selectExpr("id", "greatest(id, 2000) as key")
    joined_df = with_group_aggregates(
        skewed_df, ["key"], ["id"], [count("*").alias("size")]
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.size for row in rows) == {2001: 2001, 1: 999}
    assert len({row.task for row in rows if row.key == 2000}) > 1
