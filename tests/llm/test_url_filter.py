import random
import re

import pyarrow as pa
import pytest

from bagframe.llm import jobs
from bagframe.llm.bloom_cascade import BloomCascade
from bagframe.llm.url_filter import apply_url_rules
from bagframe.sources.tables import create_local_dataframe
from tests.helpers import get_physical_plan, read_input
from tests.llm.corpora import fold_case

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "url string, host int, keys string, winner string"


def brute_force_url_filter(url, rules, default="allow"):
    _, separator, rest = (url or "").partition("://")
    host, slash, path = (
        re.split("[?#]", rest)[0].partition("/") if separator else ("", "", "")
    )
    host, path = fold_case(host), slash + path
    matching_rules = [
        (
            len(rule_host + (path_prefix or "")),
            len(rule_host),
            verdict,
            rule_host + (path_prefix or ""),
        )
        for rule_host, path_prefix, verdict in rules
        if rule_host
        and verdict
        and f".{host}".endswith(f".{rule_host}")
        and path.startswith(path_prefix or "")
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_bloom_cascade_eliminates_false_positives(spark):
    universe = [f"key {number}" for number in range(3000)]
    key_dfs = (
        create_local_dataframe(spark, zip(keys), "key string")
        for keys in (universe[::10], universe * 2)
    )
    cascade = BloomCascade.build(*key_dfs, bits_per_key=4)
    assert cascade.levels[0].admits(pa.array(universe)).sum() > 400
    assert len(cascade.levels) > 3
    assert cascade.contains(pa.array(universe)).tolist() == [
        number % 10 == 0 for number in range(3000)
    ]


def test_multi_pass_filter_matches_brute_force_on_edge_cases(spark, in_many_pieces):
    rng = random.Random(3)

    def generate_host():
        return ".".join(rng.choices(["a", "ba", "c", "é"], k=rng.randint(1, 4)))

    paths = ["", "/", "/e", "/en", "/en/", "/en/x", "/é/"]
    rules = [
        (generate_host(), rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(45)
    ]
    rules += [
        ("d", None, "allow"),
        ("e", "/", "allow"),
        ("e", "/", "block"),
        (None, "/", "block"),
        ("f", "/", None),
    ]
    suffixes = ["", "?/en", "#x"]
    urls = [
        f"http://{generate_host().upper()}{rng.choice(paths)}{rng.choice(suffixes)}"
        for _ in range(400)
    ]
    urls += [
        None,
        "",
        "a/en/",
        "://",
        "x://d",
        "x://e/",
        "x://f/",
        "x://a?u=y://c/",
        "x://" + "c." * 50_000 + "a/en/",
    ]
    pages_df = create_local_dataframe(
        spark, [(url, 1, "kept", "kept") for url in urls * 2], PAGES_SCHEMA
    )
    rows = apply_url_rules(
        pages_df, create_local_dataframe(spark, rules, RULES_SCHEMA), default="block"
    ).collect()
    assert len(rows) == 2 * len(urls)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == brute_force_url_filter(
            row.url, rules, "block"
        )
        assert row["keys"] == row.winner == "kept"


@pytest.mark.parametrize(
    ("urls", "rules"), [([], jobs.URL_RULES), (["http://a.net/es/"], [])]
)
def test_handles_empty_urls_or_rules(spark, urls, rules):
    result_df = apply_url_rules(
        create_local_dataframe(spark, zip(urls), "url string"),
        create_local_dataframe(spark, rules, RULES_SCHEMA),
    )
    assert [(row.rule, row.verdict) for row in result_df.collect()] == [
        (None, "allow")
    ] * len(urls)


def test_malformed_rule_raises_error(spark):
    with pytest.raises(Exception, match="A rule needs"):
        apply_url_rules(
            create_local_dataframe(spark, [], "url string"),
            create_local_dataframe(spark, [("a", "/", "deny")], RULES_SCHEMA),
        )


def test_job_matches_brute_force_without_join(spark, text_dir):
    expected = [
        (row["page_id"], *brute_force_url_filter(row["url"], jobs.URL_RULES))
        for row in read_input(text_dir, "pages")
    ]
    result_df = jobs.url_filter(spark, text_dir)
    assert sorted(result_df.collect()) == sorted(expected)
    assert not re.search("Join|Exchange|html", get_physical_plan(result_df))
