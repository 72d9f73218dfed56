"""Tests for quality metrics against a reference implementation, and for filtering decisions against labels."""

import math
import random
import re
from collections import Counter

import pandas as pd
import pytest
import xxhash

from doordrop.llm.frames import bounded_sample
from doordrop.llm.jobs import check_quality_rules
from doordrop.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, physical_plan, random_text


def reference_quality_metrics(text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    distinct_words = [f"w{n}" for n in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(["a", "b", "#", "é<", " ", " ", "\n", "\r\n"], k=size))
            for size in range(150)
        ),
        *(" ".join(distinct_words[:size]) for size in (49, 50)),
        *(
            " ".join(distinct_words[: 60 - n_repeated] + distinct_words[:n_repeated])
            for n_repeated in (15, 16)
        ),
        random_text(rng, 150_000),
    ]
    scored_df = apply_quality_rules(documents(spark, texts), [0.0])
    for row, text in zip(rows(scored_df, "doc_id"), texts, strict=True):
        expected = reference_quality_metrics(text)
        assert {name: row[name] for name in expected} == expected
        assert (row["kept"], row["text"], row["words"]) == (
            not expected["base_failed"],
            text,
            "mine",
        )
    assert not re.findall("Exchange|Python|Arrow", physical_plan(scored_df))


def test_rejects_out_of_distribution_text_regardless_of_length(spark):
    rng = random.Random(1)
    clean = [random_text(rng, 200) for _ in range(300)]
    noisy = [
        random_text(rng, size).replace(" ", "$$ ") for size in (60, 200, 1000) * 10
    ]
    corpus = documents(
        spark, [*clean, *noisy, None, clean[0]], doc_id=[*range(330), None, 0]
    )
    trusted = spark.createDataFrame(
        [(n,) for n in (None, 0, *range(150))], "doc_id long"
    )
    passed = {
        row.text: row.kept
        for row in apply_quality_rules(
            corpus, fit_log_ratios(corpus, trusted)
        ).collect()
    }
    assert all(passed[text] for text in clean) and not any(
        passed[text] for text in (*noisy, None)
    )


def test_stratification_keeps_clean_text_in_languages_with_few_trusted_documents(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 200) for _ in range(400)]
    texts[200:] = [text.upper() for text in texts[200:]]
    texts += [random_text(rng, 200).replace(" ", "$$ ") for _ in range(20)]
    corpus = documents(
        spark, texts, lang=["en"] * 200 + [None] * 200 + ["en", "unknown"] * 10
    )
    trusted = spark.range(50, 220).toDF("doc_id")

    def get_passing_ids(**options: str) -> list[int]:
        scored_df = apply_quality_rules(
            corpus, fit_log_ratios(corpus, trusted, **options)
        )
        return sorted(row.doc_id for row in scored_df.where("kept").collect())

    assert get_passing_ids() == list(range(400))
    assert get_passing_ids(stratum="0") == list(range(200))


def test_log_ratios_are_zero_without_training_data(spark):
    corpus = documents(spark, ["some words"])
    assert fit_log_ratios(corpus, corpus.limit(0), buckets=4) == [0] * 4
    assert apply_quality_rules(
        corpus.limit(0), fit_log_ratios(corpus.limit(0), corpus, buckets=4)
    ).isEmpty()


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        set(bounded_sample(spark.range(0, 5000, 1, n_partitions), "id", 40).collect())
        for n_partitions in (1, 7)
    )
    assert first == second and len(first) == 40


def test_filtering_decisions_match_labels(spark, larger_dir):
    scored_df = (
        check_quality_rules(spark, larger_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{larger_dir}/labels.parquet"))
    )
    pass_rates = scored_df[scored_df.n_words >= 50].groupby("quality").kept.mean()
    assert pass_rates[1] == pytest.approx(1, abs=0.03) and pass_rates[
        0
    ] == pytest.approx(0, abs=0.1)


def test_log_ratios_match_reference_hashed_ngram_counts(spark):
    def hash_ngrams(text: str) -> list[int]:
        unigram_hashes = [
            xxhash.xxh64_intdigest(word.encode(), 42) for word in text.split()
        ]
        bigram_hashes = []
        for i in range(len(unigram_hashes)):
            bigram_hashes.append(42)
            for unigram_hash in unigram_hashes[i : i + 2]:
                bigram_hashes[-1] = xxhash.xxh64_intdigest(
                    unigram_hash.to_bytes(8, "little"), bigram_hashes[-1]
                )
        return [ngram_hash % 512 for ngram_hash in unigram_hashes + bigram_hashes]

    rng = random.Random(3)
    texts = [random_text(rng, 60).replace(" ", "$ ", 60 * (n >= 30)) for n in range(40)]
    raw, trusted = (
        Counter(bucket for text in docs for bucket in hash_ngrams(text))
        for docs in (texts, texts[:20])
    )
    scale = trusted.total() / raw.total()
    ratios = [
        math.log((trusted[bucket] + 8) / (raw[bucket] * scale + 8))
        for bucket in range(512)
    ]

    corpus = documents(spark, texts)
    fitted_ratios = fit_log_ratios(corpus, corpus.where("doc_id < 20"), buckets=512)
    assert fitted_ratios == pytest.approx(ratios)
    actual = [
        row["log_ratio"]
        for row in rows(apply_quality_rules(corpus, fitted_ratios), "doc_id")
    ]
    assert actual == pytest.approx(
        [sum(ratios[bucket] for bucket in hash_ngrams(text)) / 120 for text in texts],
        abs=5e-4,
    )
