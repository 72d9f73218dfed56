"""Test topic modeling on synthetic documents with known topics."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from doordrop.llm.topics import (
    _WORD_BUCKETS,
    DEFAULT_TOPIC,
    _top_singular_vectors,
    _update_centroids,
    with_topics,
)
from tests.helpers import SMALL_TASK_SETTINGS, session_with_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, physical_plan, random_text


def make_topic_corpus(count: int) -> tuple[list[str], list[str], list[int]]:
    """Generate texts, languages and topic labels. Most words are language-specific, but topic terms are shared."""
    rng = random.Random(0)
    langs = rng.choices(["en", "de"], [3, 1], k=count)
    topics = rng.choices(range(4), [5, 3, 2, 1], k=count)

    def make_text(lang: str, topic: int) -> str:
        terms = (f"term{topic}x{rng.randrange(80)}" for _ in range(30))
        return " ".join(
            [*(lang + word for word in random_text(rng, 120).split()), *terms]
        )

    return list(map(make_text, langs, topics)), langs, topics


def collect_topics(topics_df) -> list[str]:
    return [row.topic for row in sorted(topics_df.select("doc_id", "topic").collect())]


def test_recovers_known_topics_across_languages_regardless_of_partitioning(
    spark, monkeypatch
):
    texts, langs, topics = make_topic_corpus(600)
    texts = texts + texts[:1] * 300
    langs = langs + langs[:1] * 300
    topics_df = with_topics(
        documents(spark, texts, lang=langs), count=4, seed_texts=200
    )
    predicted = collect_topics(topics_df)
    matches = Counter(zip(topics, predicted)).most_common(4)
    assert (
        len({topic for (_, topic), _ in matches}) == 4
        and sum(size for _, size in matches) >= 0.95 * 600
    )
    assert set(predicted[600:]) == {predicted[0]}
    assert not re.findall("Python|Arrow", physical_plan(topics_df))

    monkeypatch.setattr("doordrop.llm.frames.MAX_BROADCAST_BYTES", 0)
    repartitioned_df = documents(
        session_with_settings(spark, SMALL_TASK_SETTINGS), texts, lang=langs
    ).repartition(5)
    assert (
        collect_topics(with_topics(repartitioned_df, count=4, seed_texts=200))
        == predicted
    )


def test_learns_topics_from_full_corpus_with_small_seed_sample(spark):
    # A seed sample of four texts is very unlikely to include the rare topic.
    rng = random.Random(0)
    topics = ["common"] * 395 + ["rare"] * 5
    texts = [
        " ".join(f"{topic}{word}" for word in rng.sample(range(20), 20))
        for topic in topics
    ]
    predicted = collect_topics(
        with_topics(documents(spark, texts, lang=["en"] * 400), count=2, seed_texts=4)
    )
    assert len(set(predicted[395:])) == 1 and predicted[395] not in predicted[:395]


def test_top_singular_vectors_match_exact_svd_of_full_corpus(spark):
    rng = random.Random(0)
    bags = [
        sorted(20 * (i % 3) + word for word in rng.sample(range(20), 12))
        for i in range(2_500)
    ]
    weights = np.zeros(_WORD_BUCKETS)
    matrix = np.zeros((len(bags), 60))
    weights[:60] = np.linspace(1, 2, 60)
    for row, bag in zip(matrix, bags):
        row[bag] = weights[bag] / np.linalg.norm(weights[bag])
    expected = np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False).Vh[:2]
    bags_df = spark.createDataFrame(
        pa.table({"version": range(len(bags)), "buckets": bags})
    )
    actual = _top_singular_vectors(
        bags_df.selectExpr("*", "0L AS language", "12L AS n_tokens"), weights, 2
    )
    assert np.linalg.svd(actual[:, :60] @ expected.T).S == pytest.approx(
        [1, 1], abs=1e-3
    )


def test_centroid_update_matches_reference_k_means_iteration(spark):
    points = np.random.default_rng(0).integers(-200, 200, (300, 64), np.int32)
    centroids = np.eye(64)[[0, 1, 2, 2]]
    sums = np.array(
        [
            points[points[:, :3].argmax(axis=1) == topic].sum(axis=0)
            for topic in range(3)
        ]
    )
    updated = _update_centroids(
        spark.createDataFrame(pa.table({"sketch": list(points)})), centroids
    )
    assert updated[:3] == pytest.approx(
        sums / np.linalg.norm(sums, axis=1, keepdims=True)
    )
    assert list(updated[3]) == list(centroids[3])


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, ()], ids=["odd", "none"])
def test_assigns_topic_to_every_row_and_preserves_columns(spark, texts):
    input_df = documents(
        spark, texts, doc_id=[None] * len(texts), lang=[None] * len(texts)
    )
    actual = with_topics(input_df).collect()
    assert Counter(row.text for row in actual) == Counter(texts)
    assert len(set(actual)) == len(set(texts))
    assert all(
        (row.topic == DEFAULT_TOPIC) == (row.text in EDGE_CASE_TEXTS[:3])
        and row.bucket == "mine"
        for row in actual
    )


def test_hashed_words_are_not_reshuffled_and_are_unpersisted(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("doordrop.llm.frames.MAX_BROADCAST_BYTES", 0)
    texts, langs, _ = make_topic_corpus(20)
    input_df = documents(
        session_with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        texts,
        lang=langs,
    )
    persisted_dfs = []
    persist = type(input_df).persist
    to_arrow = type(input_df).toArrow
    monkeypatch.setattr(
        type(input_df),
        "persist",
        lambda df, level: persisted_dfs.append(df) or persist(df, level),
    )
    monkeypatch.setattr(
        type(input_df), "toArrow", lambda df: df.explain("formatted") or to_arrow(df)
    )
    with_topics(input_df, count=2, rounds=1)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "buckets#" in columns for columns in shuffle_inputs
    )
    assert not any(df.storageLevel.useDisk for df in persisted_dfs)
