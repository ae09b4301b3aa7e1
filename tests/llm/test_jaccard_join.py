import random
from itertools import combinations

import numpy as np
import pytest

from bagframe.llm import jobs
from bagframe.llm.components import connected_components
from bagframe.llm.count_tree import TOKEN_GROUPS, CountTree
from bagframe.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from bagframe.sources.tables import create_local_dataframe
from bagframe.sources.workspace import Scratch
from tests.helpers import read_input
from tests.llm.corpora import (
    make_documents_df,
    fold_case,
    sort_distinct_documents,
    generate_text,
    collect_and_check_rows,
    split_words,
    make_documents_with_edge_cases,
)


def brute_force_jaccard_clusters(documents, length=5, percent=75):
    documents = sort_distinct_documents(documents)
    word_lists = [split_words(fold_case(text)) for _, text in documents]
    shingle_sets = [
        {
            " ".join(words[pos : pos + length])
            for pos in range(max(len(words) - length + 1, bool(words)))
        }
        for words in word_lists
    ]
    roots, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return {
        row: (len(shingle_sets[index]), documents[roots[index]][0], n_links[index])
        for index, row in enumerate(documents)
    }


def generate_near_duplicate_texts():
    """Generate clusters of texts by successive random edits, so that many pairs are near the similarity threshold."""
    rng = random.Random(8)
    texts = []
    for n_words, n_members in [(70, 120), (30, 25), (12, 15), (400, 6), (30_000, 2)]:
        cluster = [generate_text(rng, n_words).split()]
        while len(cluster) < n_members:
            words = list(rng.choice(cluster))
            for pos in rng.choices(range(len(words)), k=rng.randint(0, 3)):
                words[pos : pos + rng.randint(0, 1)] = generate_text(
                    rng, rng.randint(0, 1)
                ).split()
            cluster.append(words)
        texts += map(" ".join, cluster)
    template = generate_text(rng, 10)
    short_template = generate_text(rng, 8)
    variants = [
        f"{prefix} serial{number}"
        for prefix in (template, short_template)
        for number in range(4)
    ]
    return [
        *texts,
        *variants,
        short_template,
        *[template] * 40,
        "One two",
        "one\nTWO",
        "two one",
        "É",
        "é",
        "a " * 9,
        "a " * 30,
    ]


@pytest.mark.parametrize(("length", "percent"), [(5, 75), (2, 90)])
def test_matches_brute_force_on_edge_cases(spark, in_many_pieces, length, percent):
    documents = make_documents_with_edge_cases(generate_near_duplicate_texts())
    expected = brute_force_jaccard_clusters(documents, length, percent)
    for row in collect_and_check_rows(
        group_near_duplicates(make_documents_df(spark, documents), length, percent),
        len(documents),
    ):
        assert (row["n_shingles"], row["component_id"], row["n_links"]) == expected[
            row["doc_id"], row["text"]
        ]


def test_count_tree_prunes_dissimilar_sets_and_keeps_similar_ones():
    points = np.random.default_rng(0).multinomial(
        300, [1 / TOKEN_GROUPS] * TOKEN_GROUPS, size=200
    )
    points[150] = points[7]
    tree = CountTree(points, points.sum(axis=1), np.arange(100), percent=75)
    assert [
        (member, list(candidates))
        for member, candidates in tree.candidates(np.arange(200))
    ] == [(7, [150])]


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(9).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    with Scratch(spark) as scratch:
        component_by_node = dict(
            connected_components(
                create_local_dataframe(spark, edges, "node long, other long"), scratch
            ).collect()
        )
    assert component_by_node == dict.fromkeys(range(1, 20), 0) | dict.fromkeys(
        range(101, 201), 100
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (4, "a b c"),
        (2, "a b c d"),
        (2, "a b c d"),
        (3, "a b"),
        (5, None),
        (6, ""),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df, shingle_words=1)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 3, 5, 6]


def test_drop_near_duplicates_matches_brute_force_clusters(spark):
    documents = list(enumerate(generate_near_duplicate_texts()))
    deduplicated_rows = drop_near_duplicates(
        make_documents_df(spark, documents)
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        {
            component_id
            for _, component_id, _ in brute_force_jaccard_clusters(documents).values()
        }
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, text_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_input(text_dir, "documents")
    ]
    expected = [
        (doc_id, *result)
        for (doc_id, _), result in brute_force_jaccard_clusters(documents).items()
    ]
    assert sorted(jobs.jaccard_join(spark, text_dir).collect()) == expected
