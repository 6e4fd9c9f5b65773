"""Filter URLs using explicit rules and empirical Bayes host reputation.

Bad-page rates follow a hierarchical model: a host has a beta prior centered on its registered domain's
rate, a domain on its public suffix's, and a suffix on the crawl-wide rate. The prior strength at each
level is estimated from the variance among siblings. Everything runs as Spark SQL.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from strandloom.functions.sql import double_literal, exprs, quoted_list
from strandloom.llm.corpus import store, unwrap_rows, wrap_rows
from strandloom.llm.groups import GroupTable
from strandloom.llm.url_rules import Rule, apply_url_rules
from strandloom.runtime.scratch import frees_scratch

# Common multi-label public suffixes. Pass the full Public Suffix List for a production crawl.
COMPOUND_SUFFIXES = (
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr "
    "edu.au gov.au gov.uk net.au org.au org.uk"
).split()

_AUTHORITY_AND_PATH = "CAST(url AS string), '://([^/?#]*)([^?#]*)'"
_HOST = (
    f"translate(coalesce(regexp_extract({_AUTHORITY_AND_PATH}, 1), ''), "
    f"'{ascii_uppercase}', '{ascii_lowercase}') AS host"
)
_PATH = f"coalesce(regexp_extract({_AUTHORITY_AND_PATH}, 2), '') AS path"
# The bare hostname, without userinfo, port or trailing dot.
_SITE = r"regexp_replace(substring_index(host, '@', -1), r'\.?(:\d*)?\z', '') AS site"
_IS_IP_ADDRESS = r"site RLIKE r'^(\[|[\d.]+\z)'"

# The prior for the intraclass correlation of pages, and its weight as a pseudo-count of pages.
_USUAL_CORRELATION, _USUAL_WEIGHT = 0.1, 10.0
_CORRELATION_RANGE = (0.001, 0.5)


def _add_domain_and_suffix(sites_df: DataFrame, suffixes: Collection[str]) -> DataFrame:
    num_labels_expr = "1"
    for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        suffix_list = quoted_list(
            suffix for suffix in suffixes if suffix.count(".") + 1 == num_labels
        )
        num_labels_expr = f"if(substring_index(site, '.', -{num_labels}) IN ({suffix_list}), {num_labels}, {num_labels_expr})"
    return sites_df.selectExpr(
        "*",
        f"if({_IS_IP_ADDRESS}, site, substring_index(site, '.', -1 - {num_labels_expr})) AS domain",
        f"if({_IS_IP_ADDRESS}, '', substring_index(site, '.', -{num_labels_expr})) AS suffix",
        "'' AS crawl",
    )


class _HierarchyLevel:
    """One hierarchy level (hosts, domains or suffixes), with ``labelled`` and ``bad`` page counts per member."""

    def __init__(self, members: DataFrame, ancestor_keys: Sequence[str]):
        self.members = store(members)
        self._ancestry = ancestor_keys
        correlation = self._estimate_correlation()
        self._prior_pages = double_literal(1 / correlation - 1)
        # A member's pages are correlated, so weight by the inverse design effect to cap its effective sample size.
        self._worth = (
            f"(1 / (1 + greatest(labelled - 1, 0) * {double_literal(correlation)}))"
        )

    def _estimate_correlation(self) -> float:
        """Estimate the intraclass correlation from excess Pearson chi-squared among siblings (method of moments)."""
        by_parent = self.members.filter("labelled > 0").groupBy(self._ancestry[0])
        stats_df = by_parent.agg(
            *exprs(
                "count(*) - 1 AS freedom",
                "sum(labelled) AS pages",
                "sum(bad) / sum(labelled) AS share",
                "sum(bad * bad / labelled) AS bad_squares",
                "sum(labelled * labelled) AS page_squares",
            )
        )
        informative_df = stats_df.filter("freedom > 0 AND share * (1 - share) > 1e-12")
        excess_chi2, denominator = informative_df.selectExpr(
            "nvl(sum((bad_squares - pages * share * share) / (share * (1 - share)) - freedom), 0)",
            "greatest(sum(pages - page_squares / pages - freedom), 0)",
        ).first()
        estimate = (excess_chi2 + _USUAL_CORRELATION * _USUAL_WEIGHT) / (
            denominator + _USUAL_WEIGHT
        )
        return min(max(estimate, _CORRELATION_RANGE[0]), _CORRELATION_RANGE[1])

    def pooled(self) -> DataFrame:
        """Aggregate the members' effective page counts to the parent level."""
        sum_exprs = (
            f"sum({name} * {self._worth}) AS {name}" for name in ("labelled", "bad")
        )
        return self.members.groupBy(*self._ancestry).agg(
            *exprs("count(*) AS group_rows", *sum_exprs)
        )

    def shrunk(self, parents_df: DataFrame) -> DataFrame:
        """Add each member's posterior ``alpha`` and ``beta``, using a prior that excludes its own pages."""
        join_key = self._ancestry[0]
        parent_stats_df = parents_df.selectExpr(
            join_key, "group_rows", "alpha AS above_bad", "alpha + beta AS above"
        )
        members = self.members.withColumnRenamed("group_rows", "own_rows")
        prior_mean = (
            f"(above_bad - bad * {self._worth}) / (above - labelled * {self._worth})"
        )
        return (
            GroupTable(parent_stats_df, join_key)
            .join(members, spread_by=members.columns[0])
            .selectExpr(
                *members.columns,
                f"{self._prior_pages} * {prior_mean} + bad AS alpha",
                f"{self._prior_pages} * (1 - {prior_mean}) + labelled - bad AS beta",
            )
            .withColumnRenamed("own_rows", "group_rows")
        )


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute one reputation row per ``site`` from ``url`` and ``bad`` (true, false, or null if unlabelled).

    Each row has ``domain``, ``suffix``, ``urls``, ``labelled_pages``, ``bad_pages``, the posterior mean
    ``bad_rate``, and ``bad_rate_floor``, a one-sided lower bound on the true rate at the given confidence
    (using the normal approximation). Every input row counts as a page, including duplicates.
    """
    sites_df = (
        outcomes.selectExpr(_HOST, "double(boolean(bad)) AS bad")
        .selectExpr(_SITE, "bad")
        .groupBy("site")
        .agg(
            *exprs(
                "count(*) AS group_rows",
                "double(count(bad)) AS labelled",
                "nvl(sum(bad), 0) AS bad",
            )
        )
    )
    members = _add_domain_and_suffix(sites_df, suffixes)
    levels = []
    for ancestor_keys in (
        ["domain", "suffix", "crawl"],
        ["suffix", "crawl"],
        ["crawl"],
    ):
        levels.append(_HierarchyLevel(members, ancestor_keys))
        members = levels[-1].pooled()
    posterior_df = members.selectExpr(
        "*", "bad + 1 AS alpha", "labelled - bad + 1 AS beta"
    )
    for level in reversed(levels):
        posterior_df = level.shrunk(posterior_df)
    scaled_stddev = "sqrt(alpha * beta / (alpha + beta + 1))"
    lower_bound = f"(alpha - {double_literal(NormalDist().inv_cdf(confidence))} * {scaled_stddev}) / (alpha + beta)"
    return posterior_df.selectExpr(
        "site",
        "domain",
        "suffix",
        "group_rows AS urls",
        "bigint(labelled) AS labelled_pages",
        "bigint(bad) AS bad_pages",
        "alpha / (alpha + beta) AS bad_rate",
        f"greatest({lower_bound}, 0) AS bad_rate_floor",
    )


@frees_scratch
def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] | DataFrame = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``, based on its ``url``.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches,
    ``reputation_verdict`` applies: it blocks hosts whose ``bad_rate_floor``, computed from ``outcomes`` by
    :func:`compute_host_reputation`, exceeds ``max_bad_rate``. A host without outcomes falls back to its
    domain or suffix, and if there are no outcomes at all, nothing is blocked by reputation. ``rules`` may
    be a DataFrame of any size, as described in :func:`apply_url_rules`.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are kept and get the same
    verdict. The result is empty if ``pages`` is empty. Added columns replace input columns of the same name.
    """
    all_urls_df = outcomes.selectExpr("url", "boolean(bad) AS bad").union(
        pages.selectExpr("url", "NULL")
    )
    reputation_df = compute_host_reputation(
        all_urls_df, confidence, suffixes
    ).selectExpr(
        "* EXCEPT (urls)",
        "urls AS group_rows",
        f"if(bad_rate_floor > {double_literal(max_bad_rate)}, 'block', 'allow') AS reputation_verdict",
    )
    rule_results_df = apply_url_rules(wrap_rows(pages, _HOST, _PATH), rules).selectExpr(
        "*", _SITE
    )
    # A single URL can dominate a crawl, so salt the join by input partition as well as path to avoid skew.
    joined_df = GroupTable(reputation_df, "site").join(
        rule_results_df, spread_by="path, spark_partition_id()"
    )
    reputation_columns = (
        "domain",
        "labelled_pages",
        "bad_pages",
        "bad_rate",
        "bad_rate_floor",
        "reputation_verdict",
    )
    return unwrap_rows(
        joined_df,
        {
            "host": "host",
            "path": "path",
            "rule": "rule",
            "verdict": "coalesce(rule_verdict, reputation_verdict)",
            **{name: name for name in reputation_columns},
        },
    )
