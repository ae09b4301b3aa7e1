import random
import re
from itertools import pairwise
from os.path import commonprefix

import pytest

from bagframe.llm import jobs
from bagframe.llm.line_dedup import (
    MIN_CHARS,
    MIN_LINES,
    drop_repeated_lines,
    remove_repeated_lines,
)
from bagframe.llm.suffix_array import build_suffix_array, with_lcp
from bagframe.sources.tables import create_local_dataframe
from bagframe.sources.workspace import Scratch
from tests.helpers import get_physical_plan, read_input
from tests.llm.corpora import (
    make_documents_df,
    sort_distinct_documents,
    collect_and_check_rows,
    make_documents_with_edge_cases,
)


def brute_force_line_dedup(documents, min_lines, min_chars):
    """Check every run of lines and return each document's deduplicated text and number of non-blank lines removed."""
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(documents):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for first in range(len(non_blank)):
            for last in range(first, len(non_blank)):
                run = tuple(line for _, line in non_blank[first : last + 1])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed.update(range(non_blank[first][0], non_blank[last][0] + 1))
                seen.add(run)
        deduplicated_text = (
            "\n".join(line for index, line in enumerate(lines) if index not in removed)
            if removed
            else text
        )
        results[doc_id, text] = deduplicated_text, sum(
            index in removed for index, _ in non_blank
        )
    return results


def test_suffix_array_is_sorted_with_exact_lcp(spark):
    rng = random.Random(4)
    sequences = [rng.choices((3, 8), k=rng.randint(1, 15)) for _ in range(25)] + [
        [3] * 16,
        [3] * 7,
        [8],
    ]
    symbols = [
        (doc, pos, symbol, len(sequence) - pos, len(sequence))
        for doc, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    with Scratch(spark) as scratch:
        symbols_df = create_local_dataframe(
            spark, symbols, "doc long, pos int, rank long, remaining int, length int"
        )
        suffix_array = (
            with_lcp(build_suffix_array(symbols_df, scratch), scratch)
            .orderBy("position")
            .collect()
        )
    suffixes = [sequences[row.doc][row.pos :] for row in suffix_array]
    assert [row.position for row in suffix_array] == list(range(len(symbols)))
    assert suffixes == sorted(suffixes)
    assert [row.lcp for row in suffix_array] == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(suffixes)),
    ]


def test_matches_brute_force_on_edge_cases(spark, in_many_pieces):
    rng = random.Random(5)
    lines = [
        "}",
        "Yes.",
        " Yes.\r",
        "",
        "\t",
        "é" * 9,
        "é" * 10,
        "a fairly long line",
        *map(str, range(12)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 16))) for _ in range(120)]
    documents = make_documents_with_edge_cases(
        [*texts, "x\n" * 13, "y" * 300_000 + "\nonce\n" + "y" * 300_000]
    )
    expected = brute_force_line_dedup(documents, 3, 10)
    for row in collect_and_check_rows(
        remove_repeated_lines(
            make_documents_df(spark, documents), min_lines=3, min_chars=10
        ),
        len(documents),
    ):
        assert (row["text"], row["n_lines_removed"]) == expected[
            row["doc_id"], row["original"]
        ]
        assert all(
            before["end"] < after["start"]
            for before, after in pairwise(row["removed_runs"])
        )


def test_drop_repeated_lines_drops_only_emptied_documents_without_python_udfs(spark):
    documents_df = make_documents_df(
        spark,
        [(1, "a\nb"), (2, "a\n\nb\n"), (3, "c\na\nb\nd"), (4, None), (5, ""), (6, "a")],
    )
    deduplicated_df = drop_repeated_lines(documents_df, min_lines=2)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, "a\nb"),
        (3, "c\nd"),
        (4, None),
        (5, ""),
        (6, "a"),
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(deduplicated_df))


@pytest.mark.parametrize("documents", [[], [(1, "one\ntwo")]])
def test_input_without_duplicates_is_unchanged(spark, documents):
    assert [
        row[:2]
        for row in remove_repeated_lines(
            make_documents_df(spark, documents), min_lines=1
        ).collect()
    ] == documents


def test_job_matches_brute_force(spark, sample_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_input(sample_dir, "documents")
    ]
    expected = [
        (doc_id, *result)
        for (doc_id, _), result in brute_force_line_dedup(
            documents, MIN_LINES, MIN_CHARS
        ).items()
    ]
    assert (
        sorted(
            jobs.line_dedup(spark, sample_dir)
            .select("doc_id", "text", "n_lines_removed")
            .collect()
        )
        == expected
    )
