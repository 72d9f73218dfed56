"""Test URL rules on handwritten cases and host reputation on synthetic outcomes."""

import math
import re
from itertools import product

import numpy as np
import pytest

from doordrop.llm.jobs import URL_RULES, judge_urls
from doordrop.llm.url_filter import filter_urls, compute_host_reputation
from tests.llm.corpus import physical_plan, with_conflicting_columns

OUTCOME_SCHEMA = "url string, bad boolean"
URL_RULE_CASES = {
    "https://A.Example.NET/en/x?q=/de/": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net?x=/en/": ("example.net", "", None, "allow"),
    "x://example.com/de/#a://b.org/fr/": (
        "example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "http://org/fr/\n1": ("org", "/fr/\n1", "org/fr/", "allow"),
    "http://İÉ.internet/": ("İÉ.internet", "/", None, "allow"),
    f"http://{'a.' * 50_000}net/": ("a." * 50_000 + "net", "/", "net/", "block"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in URL_RULE_CASES] * 2, "url string")
    )
    verdicts_df = filter_urls(
        pages_df,
        compute_host_reputation(pages_df, spark.createDataFrame([], OUTCOME_SCHEMA)),
        URL_RULES,
    )
    actual = verdicts_df.collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == URL_RULE_CASES
    assert len(actual) == 2 * len(URL_RULE_CASES) and {
        (row.site, row.bad_rate) for row in actual
    } == {("mine", 0.5)}
    assert not re.findall("Python|Arrow", physical_plan(verdicts_df))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_hosts_with_few_outcomes_shrink_toward_parent_domain_rate(
    spark, small_tasks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("doordrop.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    host_counts = {
        f"{name}.good{n}.com": (1, 20) for n in range(20) for name in ("www", "shop")
    }
    host_counts |= {f"h{n}.farm.co.uk": (19, 20) for n in range(8)} | {
        f"fine{n}.co.uk": (1, 20) for n in range(8)
    }
    host_counts |= {f"d{n}.spam": (20, 20) for n in range(30)}
    host_counts |= {
        "huge.com": (2900, 3000),
        "unlucky.good0.com": (1, 1),
        "honest.spam": (2, 200),
    }
    outcomes = [
        (f"http://{host}/{n}", n < bad)
        for host, (bad, total) in host_counts.items()
        for n in range(total)
    ]
    expected = {
        "user@HUGE.com.:8080": "block",
        "unlucky.good0.com": "allow",
        "new.farm.co.uk": "block",
        "new.co.uk": "allow",
        "honest.spam": "allow",
        "new.com": "allow",
    }
    urls = [
        (f"http://{host}/{n}",) for host in (*expected, "new.spam") for n in range(60)
    ]
    pages_df = spark.createDataFrame(urls, "url string")
    reputation_df = compute_host_reputation(
        pages_df,
        spark.createDataFrame([*outcomes, ("http://new.com/", None)], OUTCOME_SCHEMA),
    )
    actual = {
        row.url.split("/")[2]: row
        for row in filter_urls(pages_df, reputation_df).collect()
    }
    assert {host: actual[host].verdict for host in expected} == expected
    assert actual["new.com"].bad_rate < 0.2 < 0.85 < actual["new.spam"].bad_rate
    assert all(0 <= row.bad_rate_bound < row.bad_rate for row in actual.values())


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = np.random.default_rng(0)
    means = rng.beta(2, 4, 60)
    true_rates = {
        f"h{n}.d{n % 60}.com": rng.beta(20 * means[n % 60], 20 * (1 - means[n % 60]))
        for n in range(600)
    }
    samples = {site: rng.random(4) < rate for site, rate in true_rates.items()}
    outcomes_df = spark.createDataFrame(
        [(f"http://{site}/", bool(bad)) for site in samples for bad in samples[site]],
        OUTCOME_SCHEMA,
    )
    actual = compute_host_reputation(outcomes_df.limit(0), outcomes_df).collect()
    errors = (
        np.array(
            [
                (row.bad_rate, samples[row.site].mean())
                - np.float64(true_rates[row.site])
                for row in actual
            ]
        )
        ** 2
    )
    assert errors[:, 0].mean() < 0.35 * errors[:, 1].mean()
    assert np.mean(
        [row.bad_rate_bound <= true_rates[row.site] for row in actual]
    ) == pytest.approx(0.95, abs=0.07)


def test_returns_one_row_per_sample_page_and_handles_empty_input(spark, sample_dir):
    verdicts = judge_urls(spark, sample_dir).toPandas()
    assert (
        len(verdicts) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
        and verdicts.bad_rate.nunique() > 1
    )
    empty_df = spark.createDataFrame([], OUTCOME_SCHEMA)
    assert filter_urls(empty_df, compute_host_reputation(empty_df, empty_df)).isEmpty()


def test_posteriors_match_reference_traversal_from_suffix_to_host(spark, monkeypatch):
    rho, rng = 0.2, np.random.default_rng(0)
    monkeypatch.setattr("doordrop.llm.url_filter._correlation", lambda *_: rho)
    hosts = product(("com", "org"), ("a", "b", "c"), ("www", "blog"))
    samples = {host: rng.random(rng.integers(1, 40)) < rng.random() for host in hosts}

    def get_effective_counts(node: tuple, exclude: tuple = ()) -> np.ndarray:
        """Return the bad and total outcome counts under a node, discounting each child's counts for correlation."""
        if node in samples:
            return np.array([samples[node].sum(), len(samples[node])])
        children = {
            host[: len(node) + 1] for host in samples if host[: len(node)] == node
        } - {exclude}
        return sum(
            counts / (1 + max(counts[1] - 1, 0) * rho)
            for counts in map(get_effective_counts, children)
        )

    outcomes = [
        (f"https://{'.'.join(host[::-1])}/", bool(bad))
        for host, labels in samples.items()
        for bad in labels
    ]
    outcomes_df = spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
    for row in compute_host_reputation(outcomes_df, outcomes_df).collect():
        host, prior = tuple(row.site.split(".")[::-1]), np.array([1.0, 2.0])
        for depth in range(3):
            alpha, concentration = prior + get_effective_counts(
                host[:depth], exclude=host[: depth + 1]
            )
            prior = np.array([alpha / concentration, 1]) * (
                1 / (rho + (1 - rho) / (concentration + 1)) - 1
            )
        alpha, concentration = prior + get_effective_counts(host)
        assert row.bad_rate == pytest.approx(alpha / concentration)
        # The Wilson lower bound is 1.645 standard errors below the mean, with the error evaluated at the bound.
        std_error = math.sqrt(
            row.bad_rate_bound * (1 - row.bad_rate_bound) / (concentration + 1)
        )
        assert (row.bad_rate - row.bad_rate_bound) / std_error == pytest.approx(
            1.645, abs=1e-3
        )
