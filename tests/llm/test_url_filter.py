"""Test the URL trie against a linear scan of all rules. All URLs are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from depotlens.llm import url_filter
from depotlens.llm.queries import CRAWL_RULES
from depotlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_trie,
    evaluate_urls,
    longest_match,
)
from depotlens.operators.frames import literal_frame

CASES = [
    (
        "https://WWW.Example.org/es/1?x=/en/#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    ("http://example.org/en/19/", "example.org", "/en/19/", "example.org/en/1", BLOCK),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", ALLOW),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
    ("http://example.org?next=http://example.com/de/", "example.org", "", None, ALLOW),
    (
        "://É.com/de/\n" + "x" * 50_000,
        "É.com",
        "/de/\n" + "x" * 50_000,
        "com/de/",
        BLOCK,
    ),
    ("http://example.com/de", "example.com", "/de", None, ALLOW),
    ("example.com/de/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


@pytest.mark.parametrize("block_size", [10**6, 20])
def test_urls_match_expected_rules_with_single_or_multiple_tries(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr(url_filter, "CHARACTERS_PER_TRIE", block_size)
    urls_df = literal_frame(spark, [case[:1] for case in CASES * 2], "url string")
    result_df = evaluate_urls(
        urls_df.withColumns({"host": lit(0), "match": lit(0)}), CRAWL_RULES
    )
    assert (
        Counter(result_df.drop("match").collect()) == Counter(CASES * 2)
        and "match" in result_df.columns
    )
    assert evaluate_urls(urls_df, [], default=BLOCK).select(
        "rule", "verdict"
    ).distinct().collect() == [(None, BLOCK)]


def test_trie_lookup_matches_linear_scan():
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randrange(4)))
        return host, "".join(
            "/" + rng.choice(["", "x", "xy", "y"]) for _ in range(rng.randrange(4))
        )

    for _ in range(50):
        rules = [
            UrlRule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path())
            for _ in range(40)
        ]
        trie = build_trie(rules)
        for host, path in (generate_host_and_path() for _ in range(100)):
            matches = [
                (
                    len(rule.host + rule.path),
                    len(rule.host),
                    rule.verdict == BLOCK,
                    rule.verdict,
                    rule.host + rule.path,
                )
                for rule in rules
                if (not rule.host or f".{host}".endswith(f".{rule.host}"))
                and path.startswith(rule.path)
            ]
            assert (longest_match(trie, host + path) or ())[-2:] == max(
                matches, default=()
            )[-2:]


@pytest.mark.parametrize(
    "rule", [("deny", "org", "/"), (BLOCK, "org/x", ""), (BLOCK, "org", "x")]
)
def test_rejects_malformed_rules(rule):
    with pytest.raises(ValueError):
        build_trie([UrlRule(*rule)])
