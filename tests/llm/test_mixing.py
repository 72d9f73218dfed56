"""Test that raking meets all target marginals and that samples match the probabilities within three standard errors."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from doordrop.llm.mixing import fit_mixture, sample_mixture, compute_tempered_targets
from doordrop.llm.topics import with_topics
from tests.helpers import count_spark_jobs
from tests.llm.corpus import documents, physical_plan, with_conflicting_columns

TARGETS = {
    "source": {"web": 0.4, "books": 0.35},
    "lang": {"en": 0.5, "de": 0.5},
    "topic": {"legal": 0.3},
}


@pytest.fixture(scope="module")
def profiles(spark):
    rng, num_docs = np.random.default_rng(0), 20_000
    sources = rng.choice(
        ["web", "books", "forum", None], num_docs, p=[0.6, 0.2, 0.1, 0.1]
    )
    columns = {
        "doc_id": np.arange(num_docs),
        "source": sources,
        "lang": np.where(
            rng.random(num_docs) < np.where(sources == "web", 0.8, 0.4), "en", "de"
        ),
        "topic": rng.choice(["general", "legal"], num_docs, p=[0.8, 0.2]),
        "n_tokens": pa.array(
            rng.integers(0, 500, num_docs), mask=rng.random(num_docs) < 0.01
        ),
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def token_shares(
    sampled_pdf: pd.DataFrame, group_col: str, weight_col: str
) -> pd.Series:
    tokens = (
        (sampled_pdf.n_tokens * sampled_pdf[weight_col])
        .groupby(sampled_pdf[group_col], dropna=False)
        .sum()
    )
    return tokens / tokens.sum()


@pytest.mark.parametrize("token_share", [0.1, 0.5])
def test_meets_all_target_marginals(profiles, token_share):
    sampled_df = sample_mixture(profiles, fit_mixture(profiles, TARGETS, token_share))
    pdf = sampled_df.toArrow().to_pandas()
    assert (pdf.n_tokens * pdf.probability).sum() == pytest.approx(
        token_share * pdf.n_tokens.sum(), rel=1e-5
    )
    assert (pdf.probability.max() == 1) == (token_share == 0.5)
    tokens = pdf.n_tokens[pdf.sampled]
    tolerance = 3 * 0.5 * (tokens**2).sum() ** 0.5 / tokens.sum()
    for column, targets in TARGETS.items():
        assert token_shares(pdf, column, "probability")[
            list(targets)
        ].to_dict() == pytest.approx(targets, abs=1e-5)
        assert token_shares(pdf, column, "sampled")[
            list(targets)
        ].to_dict() == pytest.approx(targets, abs=tolerance)
    assert not re.findall("Exchange|Python|Arrow", physical_plan(sampled_df))


def test_matches_reference_raking_and_reports_non_convergence(profiles):
    cells = profiles.groupBy(*TARGETS).sum("n_tokens").toPandas()
    cells["weight"], budget = (
        cells["sum(n_tokens)"].astype(float),
        0.1 * cells["sum(n_tokens)"].sum(),
    )
    for _ in range(50):
        for column, targets in TARGETS.items():
            target_tokens = (
                cells[column].map(targets).fillna(1 - sum(targets.values())) * budget
            )
            categories = cells[column].where(
                cells[column].isin(list(targets)), "others"
            )
            cells["weight"] *= target_tokens / cells.weight.groupby(
                categories
            ).transform("sum")
    mixture = fit_mixture(profiles, TARGETS, 0.1)
    merged = cells.merge(
        sample_mixture(profiles, mixture)
        .select(*TARGETS, "probability")
        .distinct()
        .toPandas()
    )
    assert len(merged) == 16
    assert list(merged.probability) == pytest.approx(
        list(merged.weight / merged["sum(n_tokens)"]), rel=1e-5
    )
    assert (
        mixture.converged
        and not fit_mixture(profiles, TARGETS, 0.1, max_sweeps=1).converged
    )


def test_undersized_category_is_fully_sampled(profiles):
    mixture = fit_mixture(
        profiles, {"source": {"forum": 0.6, "web": 0.3, "absent": 0.1}}
    )
    probabilities = dict(
        sample_mixture(profiles, mixture)
        .select("source", "probability")
        .distinct()
        .collect()
    )
    assert probabilities == pytest.approx(
        {"forum": 1, "web": 2 / 3, "books": 0, None: 0}, abs=0.02
    )
    assert mixture.miss > 0.3
    with pytest.raises(ValueError):
        fit_mixture(profiles, {"lang": {"en": 0.7, "de": 0.7}})


def test_duplicate_rows_get_same_sampling_decision(profiles):
    sampled_df = sample_mixture(
        profiles.union(profiles.repartition(3)), fit_mixture(profiles, TARGETS)
    )
    assert sampled_df.select("doc_id", "sampled").distinct().count() == 20_000


@pytest.mark.parametrize(
    "sizes", [[100] * 1000, range(100, 1100)], ids=["equal", "growing"]
)
def test_each_source_gets_tempered_share_at_high_cardinality(spark, sizes):
    tokens = np.array(sizes)
    columns = {
        "doc_id": np.arange(1000),
        "source": [f"site{n}" for n in range(1000)],
        "n_tokens": tokens,
    }
    df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "'en' AS lang", "'general' AS topic"
    )
    actual = (
        sample_mixture(df, fit_mixture(df, compute_tempered_targets(df)))
        .toArrow()
        .sort_by("doc_id")
    )
    expected = 0.5 * tokens.sum() * tokens**0.85 / (tokens**0.85).sum() / tokens
    assert actual["probability"].to_numpy() == pytest.approx(expected)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_distributed_raking_matches_in_memory_raking(
    profiles, monkeypatch, broadcast_bytes
):
    targets = {
        "source": {"forum": 0.3, "web": 0.4, "absent": 0.1}
    } | compute_tempered_targets(profiles, ["lang"])

    def fit_and_sample() -> list[float]:
        mixture = fit_mixture(profiles, targets, max_sweeps=3)
        return [
            mixture.miss,
            *sample_mixture(profiles, mixture)
            .toArrow()
            .sort_by("doc_id")["probability"]
            .to_pylist(),
        ]

    in_memory_result = fit_and_sample()
    monkeypatch.setattr("doordrop.llm.mixing.MAX_LOCAL_ROWS", 0)
    monkeypatch.setattr("doordrop.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    assert fit_and_sample() == pytest.approx(in_memory_result, rel=1e-9)


def test_topics_and_tempered_targets_handle_edge_case_documents(spark):
    texts = ["The LICENSE of this software", "api api law", None, "", "word " * 100_000]
    tagged_df = with_topics(
        documents(
            spark, texts, doc_id=[0, 1, 2, 3, None], source=["a", "b", None, "c", None]
        )
    )
    assert sorted(tagged_df.selectExpr("n_tokens", "topic = 'general'").collect()) == [
        (0, True),
        (0, True),
        (3, False),
        (5, False),
        (100_000, False),
    ]
    targets = compute_tempered_targets(tagged_df, ["source"], exponent=0.5)
    total_weight = 5**0.5 + 3**0.5 + 100_000**0.5
    assert dict(targets["source"].collect()) == pytest.approx(
        {"a": 5**0.5 / total_weight, "b": 3**0.5 / total_weight}
    )
    for df in (tagged_df, tagged_df.where("n_tokens = 0"), tagged_df.limit(0)):
        results = sample_mixture(
            df, fit_mixture(df, compute_tempered_targets(df))
        ).collect()
        assert len(results) == df.count() and all(
            0 <= row.probability <= 1 for row in results
        )


def test_computes_targets_in_one_pass_and_reuses_known_table_sizes(
    spark, profiles, monkeypatch
):
    def count_jobs_for(*dimensions: str) -> int:
        jobs_before = count_spark_jobs(spark)
        compute_tempered_targets(profiles, dimensions)
        return count_spark_jobs(spark) - jobs_before

    assert count_jobs_for("source") >= count_jobs_for("source", "lang", "topic")
    monkeypatch.setattr(
        "doordrop.llm.frames._size_in_bytes",
        lambda df: pytest.fail("A table was measured again."),
    )
    assert (
        sample_mixture(
            profiles, fit_mixture(profiles, compute_tempered_targets(profiles))
        ).count()
        == 20_000
    )
