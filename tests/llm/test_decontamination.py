import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bagframe.llm import jobs
from bagframe.llm.decontamination import drop_contaminated, find_contamination
from bagframe.llm.words import ALPHANUMERIC_LOWERCASE_TABLE, TokenizedTexts
from bagframe.llm.wu_manber import PatternSet
from bagframe.sources.tables import create_local_dataframe
from tests.helpers import get_physical_plan, read_input
from tests.llm.corpora import (
    make_documents_df,
    fold_case,
    generate_text,
    collect_and_check_rows,
    sha256,
    make_documents_with_edge_cases,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold_case(text))


def build_brute_force_matcher(items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )

    def search(text):
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        return len(words), sorted(hit_positions), sorted(item_ids)

    return search


@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=60), min_size=2, max_size=5),
    st.integers(1, 6),
)
@settings(deadline=None)
def test_pattern_search_finds_every_occurrence(texts, length):
    patterns = texts[0] + ["a"] * length
    documents = texts[1:]
    pattern_words = TokenizedTexts(
        pa.array([" ".join(patterns)]), ALPHANUMERIC_LOWERCASE_TABLE
    )
    document_words = TokenizedTexts(
        pa.array(map(" ".join, documents)), ALPHANUMERIC_LOWERCASE_TABLE
    )
    flat_words = [word for document in documents for word in document]
    expected = [
        pos
        for pos in document_words.window_starts(length)
        if "".join(flat_words[pos : pos + length]) in "".join(patterns)
    ]
    match_starts, _ = PatternSet(
        pattern_words, pattern_words.window_starts(length), length
    ).search(document_words)
    assert np.sort(match_starts).tolist() == expected


def test_multi_pass_search_matches_brute_force_on_edge_cases(spark, in_many_pieces):
    rng = random.Random(2)
    texts = [
        generate_text(rng, n_words) for n_words in (1, 2, 3, 9, 10, 11, 30, 30, 50)
    ] + ["Ünï code, ÉTÉ été"]
    items = [
        *enumerate(texts, start=5),
        (None, texts[4]),
        (100, texts[6]),
        (5, texts[0]),
        (1, None),
        (2, "?!"),
    ]
    excerpts = [
        " ".join(text.split()[skip:]) for text in texts for skip in (0, 1, 2, 20, 21)
    ]
    texts_with_excerpts = [
        f"{generate_text(rng, 60)} {excerpt.upper().replace(' ', ',  ')}. {generate_text(rng, 3)}"
        for excerpt in excerpts
    ]
    documents = make_documents_with_edge_cases(
        [*texts_with_excerpts, *texts, f"{generate_text(rng, 200_000)} {texts[8]}"]
    )
    search = build_brute_force_matcher(items)
    benchmark_df = create_local_dataframe(spark, items, ITEMS_SCHEMA)
    for row in collect_and_check_rows(
        find_contamination(make_documents_df(spark, documents), benchmark_df),
        len(documents),
    ):
        hit_positions = [
            pos
            for span in row["hit_spans"]
            for pos in range(span["start"], span["end"])
        ]
        assert (row["n_words"], hit_positions, row["item_ids"]) == search(row["text"])
        assert (row["n_hit"], row["contaminated"]) == (
            len(hit_positions),
            bool(hit_positions),
        )


def test_drop_contaminated_keeps_clean_rows_without_shuffle(spark):
    documents_df = make_documents_df(
        spark, [(1, "Is the sky blue?"), (2, "the sky is blue"), (3, None)]
    )
    clean_df = drop_contaminated(
        documents_df, create_local_dataframe(spark, [(1, "the sky blue")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]
    assert "Exchange" not in get_physical_plan(clean_df)


@pytest.mark.parametrize(
    ("documents", "items"), [([], [(1, "word")]), ([(1, "word")], [])]
)
def test_handles_empty_documents_or_benchmark(spark, documents, items):
    result_df = find_contamination(
        make_documents_df(spark, documents),
        create_local_dataframe(spark, items, ITEMS_SCHEMA),
    )
    assert [(row.n_words, row.contaminated) for row in result_df.collect()] == [
        (1, False)
    ] * len(documents)


def test_job_matches_brute_force(spark, text_dir):
    search = build_brute_force_matcher(
        [(row["item_id"], row["text"]) for row in read_input(text_dir, "benchmark")]
    )
    matches = sorted(
        (row["doc_id"], *search(row["text"]))
        for row in read_input(text_dir, "documents")
    )
    expected = [
        (doc_id, n_words, len(hits), len(ids), sha256(",".join(ids)), bool(hits))
        for doc_id, n_words, hits, ids in matches
    ]
    assert sorted(jobs.decontamination(spark, text_dir).collect()) == expected
    assert any(row[-1] for row in expected)
