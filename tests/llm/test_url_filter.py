import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from salesmart.llm.url_filter import filter_allowed_pages, classify_urls
from salesmart.session import create_small_dataframe
from tests.llm import corpus
from tests.support import NO_BROADCAST, assert_rows_equal, settings

RULE_DDL = "host string, path string, verdict string"


def create_pages_df(spark, urls):
    return corpus.with_conflicting_columns(
        create_small_dataframe(spark, [(url,) for url in urls], "url string")
    )


def random_host_and_path(rng):
    """Generate a host and path from a small set of segments to produce nested rules and near matches."""
    host = ".".join(rng.choices(["a", "b", "ab", "a-b", "é", ""], k=rng.randint(1, 4)))
    path = "".join(
        rng.choices(["/", "/x", "/xy", "/😀", "/\uffff"], k=rng.randint(0, 3))
    )
    return host, path


def brute_force_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if rule_host
        and f".{host}".endswith(f".{rule_host}")
        and path.startswith(rule_path)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_nested_rules_across_many_ranges_match_brute_force(spark):
    rng = random.Random(0)
    rules = [
        (*random_host_and_path(rng), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = [
        "http://{}{}?q=/x#/x".format(*random_host_and_path(rng)) for _ in range(2000)
    ]
    urls += ["https://A.B/x"] * 1000 + [f"http://a.b/x{'/y' * 100_000}"]
    urls += [
        None,
        "",
        "a.b/x",
        "://",
        "x://a?://b/x",
        "http://a#/x",
        "http://É/x",
        "ftp://a\n/x",
    ]
    with settings(spark, NO_BROADCAST):
        rules_df = create_small_dataframe(
            spark, [*rules, (None, "/", "block"), ("a", "/x", None)], RULE_DDL
        )
        rows = classify_urls(
            create_pages_df(spark, urls), rules_df, bare_host=False
        ).collect()
    actual = [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows]
    assert_rows_equal(actual, [brute_force_verdict(url, rules) for url in urls])
    corpus.assert_conflicting_columns_preserved(rows)


def test_userinfo_port_and_trailing_dot_do_not_bypass_rules(spark):
    rules = [("Bad.test", None, "block"), ("ok.bad.test", "", "allow")]
    rules_df = create_small_dataframe(spark, rules, RULE_DDL)
    blocked = ["http://bad.test", "http://me@BAD.test:8080/", "http://www.bad.test./a"]
    allowed = [
        "http://notbad.test/",
        "http://bad.test@good.test/",
        "http://ok.bad.test:1/",
        None,
    ]
    pages_df = create_pages_df(spark, blocked + allowed).selectExpr(
        "*", "1 AS verdict", "2 AS host"
    )
    allowed_df = filter_allowed_pages(pages_df, rules_df)
    assert allowed_df.columns == pages_df.columns
    assert_rows_equal(
        allowed_df.select("url", "verdict", "host"), [(url, 1, 2) for url in allowed]
    )


def test_handles_empty_tables(spark):
    rules_df = create_small_dataframe(spark, [("a", "/", "allow")], RULE_DDL)
    assert classify_urls(create_pages_df(spark, []), rules_df).collect() == []
    classified_df = classify_urls(
        create_pages_df(spark, ["http://a/"]), rules_df.limit(0), default="block"
    )
    assert_rows_equal(classified_df.select("rule", "verdict"), [(None, "block")])


def test_unknown_verdict_raises(spark):
    with pytest.raises(SparkRuntimeException, match="verdict"):
        classify_urls(
            create_pages_df(spark, []),
            create_small_dataframe(spark, [("a", "/", "deny")], RULE_DDL),
        )
