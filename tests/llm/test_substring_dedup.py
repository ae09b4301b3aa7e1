import random

import pytest

from bagframe.llm import jobs
from bagframe.llm.substring_dedup import doubling_lengths, remove_repeated_substrings
from tests.helpers import read_input
from tests.llm.corpora import (
    make_documents_df,
    sort_distinct_documents,
    generate_text,
    collect_and_check_rows,
    sha256,
    split_words,
    make_documents_with_edge_cases,
)


def brute_force_substring_dedup(documents, window):
    seen, remaining_words = set(), {}
    for document in sort_distinct_documents(documents):
        words, removed = split_words(document[1]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining_words[document] = [
            word for pos, word in enumerate(words) if pos not in removed
        ]
    return remaining_words


def generate_overlapping_texts():
    rng = random.Random(1)
    source_words = generate_text(rng, 120).replace("w1", "é" * 40).split()
    texts = []
    for _ in range(60):
        start = rng.randrange(100)
        length = rng.choice([6, 19, 20, 21, 45])
        excerpt = rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + length]
        )
        texts.append(
            f"{generate_text(rng, rng.randrange(4))} {excerpt} {generate_text(rng, rng.randrange(4))}"
        )
    return [
        *texts,
        "a " * 90,
        generate_text(rng, 4000, vocabulary=2),
        generate_text(rng, 40_000) * 2,
    ]


@pytest.mark.parametrize("window", [20, 7, 1])
def test_matches_brute_force_on_edge_cases(spark, in_many_pieces, window):
    documents = make_documents_with_edge_cases(generate_overlapping_texts())
    expected = brute_force_substring_dedup(documents, window)
    for row in collect_and_check_rows(
        remove_repeated_substrings(make_documents_df(spark, documents), window),
        len(documents),
    ):
        expected_words = expected[row["doc_id"], row["original"]]
        assert split_words(row["text"]) == expected_words
        assert (
            row["n_words"]
            == len(split_words(row["original"]))
            == row["n_removed"] + len(expected_words)
        )
        assert row["n_removed"] or row["text"] == row["original"]


def test_preserves_whitespace_in_remaining_text(spark):
    documents = [(1, "one two three"), (2, "zero\n\none  two\tthree four\n five")]
    row = (
        remove_repeated_substrings(make_documents_df(spark, documents), window=3)
        .filter("doc_id = 2")
        .first()
    )
    assert (row.text, row.removed_spans) == ("zero\n\nfour\n five", [(1, 4)])


@pytest.mark.parametrize(
    "documents", [[], [(1, None)], [(1, generate_text(random.Random(0), 50))]]
)
def test_input_without_duplicates_is_unchanged(spark, documents):
    rows = collect_and_check_rows(
        remove_repeated_substrings(make_documents_df(spark, documents)), len(documents)
    )
    assert [(row["doc_id"], row["text"]) for row in rows] == documents


def test_window_lengths_at_most_double_each_step():
    assert [doubling_lengths(window) for window in (3, 20, 50)] == [
        [3],
        [5, 10, 20],
        [4, 7, 13, 25, 50],
    ]


def test_job_matches_brute_force(spark, text_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_input(text_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(remaining_words),
            sha256(" ".join(remaining_words)),
        )
        for (doc_id, text), remaining_words in brute_force_substring_dedup(
            documents, 20
        ).items()
    ]
    assert sorted(jobs.substring_dedup(spark, text_dir).collect()) == expected
