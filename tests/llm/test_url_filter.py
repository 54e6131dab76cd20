"""Test trie-based URL filtering against brute-force matching of every rule. All URLs are synthetic."""

import random

import pytest

from playmix.llm import jobs, jobs_sql
from playmix.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from tests.helpers import assert_same_rows, values
from tests.llm.helpers import frame, read_rows, run_sql, write_corpus

CASES = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.net/x": ("", "", None, ALLOW),
    "http://example.net": ("example.net", "", None, ALLOW),
    "http://example.net?a=/en/": ("example.net", "", None, ALLOW),
    "http://example.net/en": ("example.net", "/en", "net/", BLOCK),
    "HTTP://WWW.Example.NET/en/A#b?c": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "http://internet/": ("internet", "/", None, ALLOW),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
    "://É.org/fr/\nx://example.com/de/": (
        "É.org",
        "/fr/\nx://example.com/de/",
        "org/fr/",
        ALLOW,
    ),
    "x://"
    + "a." * 50_000
    + "net"
    + "/b" * 50_000: ("a." * 50_000 + "net", "/b" * 50_000, "net/", BLOCK),
}


def test_production_rules_match_expected_verdicts_and_sql_reference(
    spark, small_dir, tmp_path
):
    edge_cases = [(i - len(CASES), url) for i, url in enumerate(CASES)]
    data_dir = write_corpus(tmp_path, pages=read_rows(small_dir, "pages") + edge_cases)
    result = jobs.filter_urls(spark, data_dir)
    assert [
        row[1:] for row in values(result.filter("page_id < 0"), *result.columns)
    ] == list(CASES.values())
    assert_same_rows(result, run_sql(data_dir, jobs_sql.URL_VERDICTS_SQL))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "html" not in plan


@pytest.mark.parametrize("trie_chars", [10**6, 150])
def test_random_rules_match_brute_force_with_single_or_multiple_tries(
    spark, trie_chars
):
    rng = random.Random(1)

    def generate_host(max_labels: int) -> str:
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))

    def generate_path(max_segments: int) -> str:
        return "".join(
            rng.choices(["/", "/x", "/xy", "/a"], k=rng.randint(0, max_segments))
        )

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), generate_host(3), generate_path(2))
        for _ in range(70)
    ]
    url_parts = [(generate_host(4), generate_path(4)) for _ in range(1500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_match = max(
            ((len(r.host + r.path), r.verdict == BLOCK) for r in matching_rules),
            default=(None, True),
        )
        expected.append(best_match)
    pages = frame(
        spark,
        "pages",
        [(i, f"http://{host}{path}") for i, (host, path) in enumerate(url_parts)],
    )
    actual = values(
        apply_url_rules(pages, iter(rules), BLOCK, trie_chars),
        "page_id",
        "rule",
        "verdict",
    )
    assert [
        (rule and len(rule), verdict == BLOCK) for _, rule, verdict in actual
    ] == expected


def test_handles_duplicate_rows_and_column_collisions(spark):
    pages = frame(
        spark, "pages", [(None, "http://a.net/")] * 2, "row", "best", "host", "verdict"
    )
    result = apply_url_rules(pages, [Rule(ALLOW, "A.net"), Rule(BLOCK, "a.NET", None)])
    assert sorted(result.columns) == sorted({*pages.columns, "path", "rule"})
    assert (
        values(result, "row", "best", "host", "verdict")
        == [("mine", "mine", "a.net", BLOCK)] * 2
    )
    assert values(apply_url_rules(pages, []), "rule", "verdict") == [(None, ALLOW)] * 2
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages, [Rule("deny", "net")])
