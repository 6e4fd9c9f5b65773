"""Longest-match allow/block rules for URLs, from a short rule list or a full blocklist.

A short list compiles to a single CASE expression. A blocklist is joined in two steps: each suffix of a URL's
host looks up the lengths of that host's rule paths, then each path prefix of one of those lengths looks up
its rule. A URL is therefore joined only to rules that match it, however many rules its host has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import Literal

from pyspark.sql import DataFrame

from strandloom.functions.sql import exprs, quoted
from strandloom.llm.corpus import store, store_with_metric
from strandloom.llm.groups import GroupTable
from strandloom.runtime.limits import BROADCAST_ROWS, row_weight_sql

RULE_SCHEMA = "verdict string, host string, path string"

# Maximum number of rules to inline in a CASE expression; larger rule sets are joined.
_MAX_INLINE_RULES = 64


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def condition(self) -> str:
        host_matches = f"endswith('.' || host, {quoted('.' + self.host.lower())})"
        return f"{host_matches} AND startswith(path, {quoted(self.path)})"


def _longest_match_sql(rules: Sequence[Rule], field: str) -> str:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    cases = " ".join(
        f"WHEN {rule.condition} THEN {quoted(getattr(rule, field))}"
        for rule in sorted_rules
    )
    return f"CASE {cases} END" if rules else "CAST(NULL AS string)"


def _select_best_rules(rules: DataFrame, *keys: str) -> DataFrame:
    best_rule_sql = "min(struct(-length(rule), rule_verdict != 'block', rule, rule_verdict)) AS best"
    return (
        rules.groupBy(*keys)
        .agg(*exprs(best_rule_sql))
        .select(*keys, "best.rule", "best.rule_verdict")
    )


def _join_with_skew_handling(
    probes: DataFrame, lookup: DataFrame, key: str
) -> DataFrame:
    """Broadcast the lookup table if it is small enough; otherwise join with hot keys such as ``com`` salted."""
    lookup, weight = store_with_metric(lookup, row_weight_sql(lookup))
    if weight <= BROADCAST_ROWS.of(lookup):
        return probes.join(lookup.hint("broadcast"), key)
    key_counts = probes.groupBy(key).agg(*exprs("count(*) AS group_rows"))
    # Keep unmatched keys, because they also need salting if they are skewed.
    group_table = GroupTable(
        key_counts.join(lookup.selectExpr("*", "true AS listed"), key, "left"), key
    )
    return (
        group_table.join(probes, spread_by="address")
        .filter("listed")
        .drop("group_rows", "listed")
    )


def _find_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``address`` to the rules that match its ``host`` and ``path``."""
    valid_rules = rules.filter(
        "host IS NOT NULL AND verdict IN ('allow', 'block')"
    ).selectExpr(
        "lower(host) AS rule_host",
        "coalesce(path, '/') AS rule_path",
        "host || coalesce(path, '/') AS rule",
        "verdict AS rule_verdict",
    )
    max_depth_sql = "max(size(split(rule_host, '[.]')))"
    deduped, max_depth = store_with_metric(
        _select_best_rules(valid_rules, "rule_host", "rule_path"), max_depth_sql
    )
    # Encode the lengths as a string so that they count toward the broadcast size estimate.
    path_lengths_sql = (
        "array_join(collect_set(string(length(rule_path))), ',') AS lengths"
    )
    lengths_by_host = deduped.groupBy("rule_host").agg(*exprs(path_lengths_sql))
    # '?' is a safe join key separator: it cannot occur in a URL's host or path.
    rules_by_prefix = deduped.selectExpr(
        "rule_host || '?' || rule_path AS start", "rule", "rule_verdict"
    )

    depths_sql = f"explode(sequence(1, least(size(split(host, '[.]')), {max(max_depth, 1)}))) AS depth"
    host_suffixes = addresses.selectExpr("*", depths_sql).selectExpr(
        "address", "path", "substring_index(host, '.', -depth) AS rule_host"
    )
    path_prefixes = (
        _join_with_skew_handling(host_suffixes, lengths_by_host, "rule_host")
        .selectExpr("*", "explode(CAST(split(lengths, ',') AS array<int>)) AS letters")
        .filter("letters <= length(path)")
        .selectExpr("address", "rule_host || '?' || left(path, letters) AS start")
    )
    return _join_with_skew_handling(path_prefixes, rules_by_prefix, "start")


def apply_url_rules(urls: DataFrame, rules: Sequence[Rule] | DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``rule_verdict`` for each ``host`` and ``path``, or nulls if none.

    The longest rule takes precedence; ties go to block rules, then to the first by name. A rules DataFrame
    follows ``RULE_SCHEMA`` and may be of any size. In it, a null path defaults to ``/``, and rows with a null
    host or an unknown verdict are ignored. Duplicate rules and extra columns have no effect.
    """
    if not isinstance(rules, DataFrame):
        if len(rules) <= _MAX_INLINE_RULES:
            name_sql, verdict_sql = (
                _longest_match_sql(rules, field) for field in ("name", "verdict")
            )
            return urls.selectExpr(
                "*", f"{name_sql} AS rule", f"{verdict_sql} AS rule_verdict"
            )
        rules = urls.sparkSession.createDataFrame(
            list(map(astuple, rules)), RULE_SCHEMA
        )
    keyed_urls = urls.selectExpr("*", "host || path AS address")
    addresses = store(
        keyed_urls.groupBy("address", "host", "path").agg(
            *exprs("count(*) AS group_rows")
        )
    )
    best_rules = _select_best_rules(_find_matching_rules(addresses, rules), "address")
    verdicts = GroupTable(
        addresses.select("address", "group_rows").join(best_rules, "address", "left"),
        "address",
    )
    return verdicts.join(keyed_urls, spread_by="spark_partition_id()").select(
        *urls.columns, "rule", "rule_verdict"
    )
