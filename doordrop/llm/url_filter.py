"""Allow or block URLs: by explicit rules first, and otherwise by the reputation of their host.

Reputation is an empirical-Bayes estimate of the fraction of a host's pages that are bad. Hosts, registered
domains and suffixes form a hierarchy in which each rate is beta-distributed around its parent's. Counts are
aggregated bottom-up and priors propagate top-down, so a host with few labels shrinks towards its parent's rate.
"""

import string
from collections.abc import Sequence
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import DataFrame

from doordrop.functions.sql import (
    Sql,
    with_columns,
    case_when,
    literal,
    is_in_null_safe,
    aggregate_by,
)
from doordrop.llm.frames import attach, isolate_columns
from doordrop.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For any other host, the last label is the suffix.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_HIERARCHY_LEVELS = ("site", "domain", "suffix", "everything")
# Intraclass correlation, the fraction of an outcome's variance attributed to its host, domain or suffix:
# the bounds on the estimate, and the default for a level where no two siblings have labels.
_MIN_CORRELATION = 0.01
_MAX_CORRELATION = 0.5
_DEFAULT_CORRELATION = 0.1


class Rule(NamedTuple):
    """An allow or block rule for a lower-case host and its subdomains, matching on the ``path`` prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Sql) -> Sql:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z; empty if absent."""
    host = f"regexp_extract(coalesce({url}, ''), '://([^/?#]*)')"
    return f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def extract_path(url: Sql) -> Sql:
    """Extract the text after the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return f"regexp_extract(coalesce({url}, ''), '://[^/?#]*([^?#]*)')"


def extract_site(url: Sql) -> Sql:
    """Extract the host without user info, port or trailing dot."""
    return f"regexp_replace({extract_host(url)}, {literal(r'(?s)^.*@|\.?(:[0-9]*+)?\z')}, '')"


def compute_host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return a materialized reputation table with one row per ``site`` in ``pages`` or ``outcomes``.

    ``outcomes`` has a ``url`` and whether that page was ``bad``; each row is one observation, and null
    outcomes are ignored. ``bad_rate`` is the posterior mean, and ``bad_rate_bound`` is the rate's lower bound
    at the given ``confidence``. Without any outcomes, the prior is uniform.
    """
    observations = outcomes.selectExpr("url", "int(bad) AS bad").unionByName(
        pages.selectExpr("url", "int(NULL) AS bad")
    )
    sites = aggregate_by(
        with_columns(observations, site=extract_site("url")),
        ["site"],
        seen="double(count(bad))",
        bad="coalesce(sum(bad), 0D)",
    )
    nodes = [materialize(_with_ancestors(sites, suffixes))]
    correlations = []
    for depth in range(1, len(_HIERARCHY_LEVELS)):
        correlations.append(_correlation(nodes[-1], _HIERARCHY_LEVELS[depth]))
        weight = _outcome_weight(correlations[-1])
        parents = aggregate_by(
            nodes[-1],
            _HIERARCHY_LEVELS[depth:],
            seen=f"sum(seen * {weight})",
            bad=f"sum(bad * {weight})",
        )
        nodes.append(materialize(parents))

    posterior = with_columns(nodes.pop(), alpha="1 + bad", strength="2 + seen")
    for parent, level in pairwise(reversed(_HIERARCHY_LEVELS)):
        priors = materialize(posterior.selectExpr(parent, "alpha", "strength"))
        posterior = _update_posterior(
            attach(nodes.pop(), priors, parent, spread_by=level), correlations.pop()
        )
    lower_bound = _wilson_lower_bound(
        "(alpha / strength)", "(strength + 1)", NormalDist().inv_cdf(confidence)
    )
    return materialize(
        posterior.selectExpr(
            "site", "alpha / strength AS bad_rate", f"{lower_bound} AS bad_rate_bound"
        )
    )


def filter_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matching ``rule``, and a ``verdict``.

    The longest matching rule applies, with ties broken by input order. If none matches, a page is blocked when
    its host's ``bad_rate_bound`` from :func:`compute_host_reputation` exceeds ``max_bad_rate``; that bound and
    ``bad_rate`` are added too. Null and malformed URLs map to the empty host, and long URLs are not truncated.
    Duplicate rows get the same verdict. Existing columns with these names are overwritten, all others pass
    through, and empty input produces empty output.
    """
    parsed, restore_columns = isolate_columns(
        pages,
        url="url",
        host=extract_host("url"),
        path=extract_path("url"),
        site=extract_site("url"),
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    return restore_columns(
        attach(parsed, reputation, "site", spread_by="url"),
        host="host",
        path="path",
        rule=f"string({case_when(*((_matches_rule(rule), rule.name) for rule in sorted_rules))})",
        verdict=case_when(
            *((_matches_rule(rule), rule.verdict) for rule in sorted_rules),
            (f"bad_rate_bound > {literal(float(max_bad_rate))}", BLOCK),
            otherwise=ALLOW,
        ),
        bad_rate="bad_rate",
        bad_rate_bound="bad_rate_bound",
    )


def _matches_rule(rule: Rule) -> Sql:
    return f"endswith(concat('.', host), {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)})"


def _with_ancestors(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add each site's ancestor levels. An IP address is its own domain, with an empty suffix."""
    is_ip_address = f"site RLIKE {literal(r'[0-9\]]\z')}"
    n_suffix_labels = (
        f"IF({is_in_null_safe("substring_index(site, '.', -2)", suffixes)}, 2, 1)"
    )
    return with_columns(
        sites,
        domain=f"IF({is_ip_address}, site, substring_index(site, '.', -1 - {n_suffix_labels}))",
        suffix=f"IF({is_ip_address}, '', substring_index(site, '.', -{n_suffix_labels}))",
        everything="0",
    )


def _correlation(nodes: DataFrame, parent: str) -> float:
    """Estimate intraclass correlation (0 to 1) from the overdispersion of sibling rates, by the method of moments."""
    sibling_stats = aggregate_by(
        nodes.filter("seen > 0"),
        [parent],
        scatter="sum(bad * bad / seen) - sum(bad) * sum(bad) / sum(seen)",
        variance="sum(bad) / sum(seen) * (1 - sum(bad) / sum(seen))",
        freedom="count(*) - 1",
        exposure="sum(seen) - sum(seen * seen) / sum(seen)",
    )
    excess_variance, max_excess = sibling_stats.selectExpr(
        "sum(scatter - variance * freedom)",
        "coalesce(sum(variance * (exposure - freedom)), 0)",
    ).first()
    return (
        min(max(excess_variance / max_excess, _MIN_CORRELATION), _MAX_CORRELATION)
        if max_excess > 1e-9
        else _DEFAULT_CORRELATION
    )


def _outcome_weight(correlation: float) -> Sql:
    """Return the per-outcome weight (inverse design effect), which caps a large node's influence on its parent."""
    return f"(1 / (1 + greatest(seen - 1, 0) * {literal(correlation)}))"


def _update_posterior(nodes: DataFrame, correlation: float) -> DataFrame:
    """Derive each node's posterior ``alpha`` and ``strength`` from its parent's without double-counting outcomes."""
    weight = _outcome_weight(correlation)
    rho = literal(correlation)
    leave_one_out = with_columns(
        nodes, alpha=f"alpha - bad * {weight}", strength=f"strength - seen * {weight}"
    )
    prior = with_columns(
        leave_one_out,
        mean="alpha / strength",
        strength=f"1 / ({rho} + (1 - {rho}) / (strength + 1)) - 1",
    )
    return with_columns(
        prior, alpha="mean * strength + bad", strength="strength + seen"
    )


def _wilson_lower_bound(mean: Sql, sample_size: Sql, z: float) -> Sql:
    """Return the Wilson score lower bound, which closely approximates a beta quantile and stays within [0, 1]."""
    correction = f"({literal(z * z)} / {sample_size})"
    return f"({mean} + {correction} / 2 - sqrt({correction} * {mean} * (1 - {mean}) + {correction} * {correction} / 4)) / (1 + {correction})"
