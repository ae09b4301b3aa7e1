"""Compare each text job that can be expressed in SQL with its reference query."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bagframe.llm import jobs, jobs_sql
from tests.helpers import assert_same_rows, run_sql

EXPECTED_SQL_BY_JOB = {
    jobs.substring_dedup: jobs_sql.SUBSTRING_DEDUP,
    jobs.decontamination: jobs_sql.DECONTAMINATION,
    jobs.url_filter: jobs_sql.URL_FILTER,
    jobs.line_dedup: jobs_sql.LINE_DEDUP,
    jobs.jaccard_join: jobs_sql.JACCARD_JOIN,
}


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory) -> str:
    """Write synthetic tables built from a few fragments, so they contain many kinds of duplicates and unusual characters."""
    rng = random.Random(21)
    data_dir = tmp_path_factory.mktemp("tangled")

    def generate_strings(fragments, max_fragments, n_rows):
        return [
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(n_rows)
        ]

    words = [
        "a",
        "A",
        "É",
        "é",
        "İ",
        "😀",
        "x-y",
        "7",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
        "w" * 30,
    ]
    separators = [" "] * 8 + ["\n", "\n", "\r\n", "\n \n", "\t", "\x0b", "\x0c"]
    passages = generate_strings(
        [word + separator for word in words for separator in separators], 25, 30
    )
    hosts = [
        "example.com",
        "WWW.example.com",
        "a.www.Example.com",
        "myexample.com",
        "net",
        ".net",
        "É.net",
        "net.",
        "",
    ]
    suffixes = generate_strings(
        ["/en/", "/es/", "/fr", "/EN/", "/", "?", "#", "://", "\n", ":80"], 3, 400
    )
    urls = [
        rng.choice(["a://", "://", ""]) + rng.choice(hosts) + suffix
        for suffix in suffixes
    ]
    columns = {
        ("documents", "doc_id", "text"): generate_strings(passages + words[:5], 5, 300),
        ("benchmark", "item_id", "text"): [*passages[:8], passages[0], "", "É 😀"],
        ("pages", "page_id", "url"): urls,
    }
    for (table, key, column), values in columns.items():
        ids = rng.sample(range(-500, 500), len(values) + 1)
        pq.write_table(
            pa.table({key: ids, column: [*values, None]}), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
@pytest.mark.parametrize("tables", ["text_dir", "tangled_dir"])
def test_job_matches_reference_sql(request, spark, tables, job):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        job(spark, data_dir),
        run_sql(
            EXPECTED_SQL_BY_JOB[job], data_dir, ["documents", "benchmark", "pages"]
        ),
    )
