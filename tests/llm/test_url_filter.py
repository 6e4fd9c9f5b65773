"""Tests for URL rules and host reputation. All URLs are made up."""

import random

import numpy as np
import pytest

from strandloom.llm import queries
from strandloom.llm.url_filter import compute_host_reputation, judge_urls
from strandloom.llm.url_rules import RULE_SCHEMA, Rule, apply_url_rules
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    uses_python_udf,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

OUTCOMES_SCHEMA = "url string, bad boolean"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "http://WWW.Example.com/en/a?b",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/#x",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.example.com/en/#x",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=http://a.net/es/", "example.com", "", None, "allow"),
        (
            "://net/fr/\n" + "x" * 50_000,
            "net",
            "/fr/\n" + "x" * 50_000,
            "net/fr/",
            "block",
        ),
        ("ftp://É.net/es", "É.net", "/es", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [(row[0], "old") for row in expected], "url string, host string")
    )
    verdicts_df = judge_urls(
        pages_df, table(spark, [], OUTCOMES_SCHEMA), queries.URL_RULES
    )
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert [verdicts_df.first()[name] for name in CONFLICTING_COLUMNS] == [
        "kept"
    ] * len(CONFLICTING_COLUMNS)
    assert not uses_python_udf(verdicts_df)


def test_host_bad_rate_shrinks_towards_domain_and_suffix(spark):
    host_counts = {f"h{n}.good{n % 4}.org": (1 + n % 3, 40) for n in range(12)}
    host_counts |= {f"h{n}.spam.co.uk": (38 - n, 40) for n in range(5)}
    host_counts |= {
        "once.good0.org": (1, 1),
        "often.good0.org": (900, 1_000),
        "fine.shop.co.uk": (0, 40),
    }
    outcomes = [
        (f"http://{host}/{n}", n < bad)
        for host, (bad, total) in host_counts.items()
        for n in range(total)
    ]
    query_hosts = [
        *host_counts,
        "new.spam.co.uk",
        "new.good0.org",
        "user@Often.good0.org.:80",
        "10.0.0.1",
    ]
    verdicts_df = judge_urls(
        table(spark, [(f"https://{host}/",) for host in query_hosts], "url string"),
        table(
            spark,
            [*outcomes, ("http://once.good0.org/", None), (None, None)],
            OUTCOMES_SCHEMA,
        ),
    )
    by_host = {row.host: row for row in verdicts_df.collect()}
    blocked = {host for host, row in by_host.items() if row.verdict == "block"}
    assert blocked == {
        *(f"h{n}.spam.co.uk" for n in range(5)),
        "often.good0.org",
        "user@often.good0.org.:80",
    }
    assert by_host["new.good0.org"].bad_rate < 0.5 < by_host["new.spam.co.uk"].bad_rate
    assert by_host["new.good0.org"].bad_rate < by_host["once.good0.org"].bad_rate < 0.75
    assert by_host["often.good0.org"].bad_rate == pytest.approx(0.9, abs=0.01)
    assert (by_host["new.spam.co.uk"].domain, by_host["10.0.0.1"].domain) == (
        "spam.co.uk",
        "10.0.0.1",
    )
    assert all(0 <= row.bad_rate_floor < row.bad_rate < 1 for row in by_host.values())


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [
        Rule("allow", "a.org", "/x"),
        Rule("block", "org", "/xyz"),
        Rule("allow", "org", "/xyz"),
    ]
    pages_df = table(spark, [("http://a.org/xyz",), ("http://a.org/xy",)], "url string")
    verdicts_df = judge_urls(pages_df, table(spark, [], OUTCOMES_SCHEMA), rules)
    assert_same_rows(
        verdicts_df.select("rule", "verdict"),
        [("org/xyz", "block"), ("a.org/x", "allow")],
    )


def reference_rule_match(rules, host, path):
    matches = [
        (
            -len(rule_host + path_prefix),
            verdict != "block",
            rule_host + path_prefix,
            verdict,
        )
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host.lower()}") and path.startswith(path_prefix)
    ]
    return min(matches)[2:] if matches else (None, None)


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_rule_table_matches_brute_force(spark, set_limits, broadcast_rows):
    set_limits(broadcast_rows=broadcast_rows)
    rng = random.Random(2)

    def random_host_and_path(suffixes):
        host = ".".join(
            [
                *rng.choices(["a", "b", "ab", "é"], k=rng.randint(0, 3)),
                rng.choice(suffixes),
            ]
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(["com", "ORG"]))
        for _ in range(300)
    ]
    urls = [random_host_and_path(["com", "org", "net"]) for _ in range(600)] + [
        ("a.b.com", "/xy")
    ] * 300
    urls += [
        ("", ""),
        ("com", ""),
        ("a." * 20_000 + "com", "/" + "x" * 50_000),
        ("listed.net", "/x"),
    ]
    edge_cases = [
        ("block", None, "/"),
        (None, "net", "/"),
        ("maybe", "net", "/"),
        ("block", "listed.net", None),
    ]
    rules_df = with_conflicting_columns(
        table(spark, rules + rules[:50] + edge_cases, RULE_SCHEMA)
    )
    verdicts_df = apply_url_rules(
        table(spark, urls, "host string, path string"), rules_df
    )
    valid_rules = [*rules, ("block", "listed.net", "/")]
    assert_same_rows(
        verdicts_df, [(*url, *reference_rule_match(valid_rules, *url)) for url in urls]
    )


def test_blocklist_supports_many_rules_per_host(spark):
    blocklist_df = spark.range(200_000).selectExpr(
        "'block' AS verdict", "'files.org' AS host", "'/' || id || '/' AS path"
    )
    expected = [
        ("http://eu.files.org/199999/a", "files.org/199999/", "block"),
        ("http://files.org/200000/", None, "allow"),
        (None, None, "allow"),
    ]
    pages_df = table(spark, [row[:1] for row in expected], "url string")
    verdicts_df = judge_urls(pages_df, table(spark, [], OUTCOMES_SCHEMA), blocklist_df)
    assert_same_rows(verdicts_df.select("url", "rule", "verdict"), expected)
    assert not uses_python_udf(verdicts_df)


def test_handles_long_rule_lists_and_empty_inputs(spark):
    urls_df = table(spark, [("h7.org", "/")], "host string, path string")
    rules = [Rule("block", f"h{n}.org") for n in range(100)]
    assert_same_rows(
        apply_url_rules(urls_df, rules), [("h7.org", "/", "h7.org/", "block")]
    )
    assert_same_rows(
        apply_url_rules(urls_df, table(spark, [], RULE_SCHEMA)),
        [("h7.org", "/", None, None)],
    )
    assert apply_url_rules(urls_df.limit(0), rules).collect() == []


def reference_posteriors(counts):
    """Compute each name's posterior (alpha, beta) from (bad, labelled) page counts keyed by DNS label tuple."""
    if () in counts:
        bad, total = counts[()]
        return {(): (bad + 1, total - bad + 1)}
    counts_by_parent = {
        name[1:]: [
            child_counts
            for other, child_counts in counts.items()
            if other[1:] == name[1:]
        ]
        for name in counts
    }
    excess_chi2 = normalizer = 0
    for siblings in counts_by_parent.values():
        bad, total = np.array(siblings).T
        pooled_rate = bad.sum() / total.sum()
        dof = len(siblings) - 1
        excess_chi2 += (
            np.sum((bad - total * pooled_rate) ** 2 / total)
            / (pooled_rate * (1 - pooled_rate))
            - dof
        )
        normalizer += total.sum() - total @ total / total.sum() - dof
    correlation = np.clip((excess_chi2 + 1) / (normalizer + 10), 0.001, 0.5)

    def to_effective_counts(raw_counts):
        return np.array(raw_counts) / (1 + max(raw_counts[1] - 1, 0) * correlation)

    parent_posteriors = reference_posteriors(
        {
            name: sum(map(to_effective_counts, siblings))
            for name, siblings in counts_by_parent.items()
        }
    )
    posteriors = {}
    for name, (bad, total) in counts.items():
        (alpha, beta), (effective_bad, effective_total) = parent_posteriors[
            name[1:]
        ], to_effective_counts((bad, total))
        prior = (alpha - effective_bad) / (alpha + beta - effective_total)
        posteriors[name] = (1 / correlation - 1) * np.array([prior, 1 - prior]) + (
            bad,
            total - bad,
        )
    return posteriors


def test_posteriors_match_recursive_reference(spark):
    rng = random.Random(1)
    host_counts = {
        (f"h{n}", f"d{n % 6}", ("org", "net")[n % 2]): (rng.randint(1, 9), 10 + n)
        for n in range(24)
    }
    outcomes = [
        (f"http://{'.'.join(name)}/", n < bad)
        for name, (bad, total) in host_counts.items()
        for n in range(total)
    ]
    expected = [
        (".".join(name), a / (a + b))
        for name, (a, b) in reference_posteriors(host_counts).items()
    ]
    assert_same_rows(
        compute_host_reputation(table(spark, outcomes, OUTCOMES_SCHEMA)).select(
            "site", "bad_rate"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        judge_urls(
            table(spark, [], "url string"), table(spark, [], OUTCOMES_SCHEMA)
        ).collect()
        == []
    )


def test_query_uses_labels_to_classify_every_page(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verdicts = queries.url_verdicts(spark, data_dir).collect()
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    assert_same_rows(pages_df.select("page_id"), [(row.page_id,) for row in verdicts])
    assert any(row.bad_pages for row in verdicts) and {
        row.verdict for row in verdicts
    } == {"allow", "block"}
