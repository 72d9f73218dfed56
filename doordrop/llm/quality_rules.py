"""Quality filters on document length, repetition and similarity to trusted text.

Similarity is the log-likelihood ratio between two multinomials over hashed unigrams and bigrams, one
fitted to trusted documents and one to the raw corpus (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). Fitting shuffles only bucket counts, and scoring needs no shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doordrop.functions.sql import (
    Sql,
    with_columns,
    with_column_no_pushdown,
    literal,
    struct,
    aggregate_by,
)
from doordrop.llm.frames import attach, bounded_sample, isolate_columns
from doordrop.llm.text import let, array_sum, words
from doordrop.sources.scratch import materialize_with_metrics

_WINDOW_SIZE = 3
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Size of one (stratum, weight) row.
_ROW_BYTES = 32


def fit_log_ratios(
    documents: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 16,
    pseudo_count: float = 8.0,
    max_trusted: int = 500_000,
    stratum: Sql = "lang",
) -> list[float]:
    """Return the log-likelihood ratio of trusted text to the raw corpus for each n-gram hash bucket.

    ``trusted`` lists the ``doc_id`` of high-quality documents; at most ``max_trusted`` are sampled. The raw
    model counts every document. It is scaled to the trusted model's size before both are smoothed with
    ``pseudo_count``, so sparse buckets get a log ratio near 0. If there are no trusted words, all are 0.

    The raw model is reweighted to match the trusted text's ``stratum`` distribution, with null as its own
    stratum. Otherwise clean text would be penalised for being in a language with little trusted data.
    """
    trusted_ids = bounded_sample(
        trusted.select("doc_id").dropna().distinct(), "doc_id", max_trusted
    )
    texts = documents.selectExpr("doc_id", "text", f"xxhash64({stratum}) AS stratum")
    weighted = _with_stratum_weights(
        texts.join(
            F.broadcast(with_columns(trusted_ids, trusted="true")), "doc_id", "left"
        )
    )
    ngrams = _with_ngrams(weighted).selectExpr(
        "trusted", "weight", "explode(concat(singles, pairs)) AS gram"
    )
    counts = (
        aggregate_by(
            with_columns(ngrams, bucket=_bucket(buckets)),
            ["bucket"],
            raw="sum(weight)",
            target="count(trusted)",
        )
        .toArrow()
        .to_pydict()
    )
    scale = sum(counts["target"]) / (math.fsum(counts["raw"]) or 1)
    log_ratios = [0.0] * buckets
    for bucket, raw_count, target_count in zip(*counts.values(), strict=True):
        log_ratios[bucket] = math.log(
            (target_count + pseudo_count) / (raw_count * scale + pseudo_count)
        )
    return log_ratios


def apply_quality_rules(
    documents: DataFrame,
    log_ratios: Sequence[float],
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.1,
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each row's ``text``.

    * ``n_words``, ``word_chars``: word count, and total code points in those words.
    * ``n_symbols``: number of characters from ``#*$%&|<>``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a trigram that occurs more than once in the text.
    * ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated.
    * ``kept``: not failed, and ``log_ratio`` (the mean over the text's n-grams) is at least ``min_log_ratio``.

    Null text is treated as empty: its metrics are 0 and it fails. Rows are scored independently and without
    truncation, so duplicates get the same result. Existing columns with these names are overwritten and all
    others pass through. Empty input gives empty output.
    """
    rows, restore = isolate_columns(documents, text="coalesce(text, '')")
    # One string parses much faster than a literal per bucket, and Spark constant-folds it into an array.
    ratio_lookup = f"CAST(split('{','.join(f'{ratio:.3f}' for ratio in log_ratios)}', ',') AS array<double>)"
    log_ratio_sum = array_sum(
        "concat(singles, pairs)",
        "gram",
        f"{ratio_lookup}[{_bucket(len(log_ratios))}]",
        zero="0D",
    )
    non_blank_lines = (
        f"filter(split(text, {literal('\n')}), line -> line RLIKE {literal(r'\S')})"
    )
    metrics = struct(
        n_words="size(words)",
        word_chars="length(concat_ws('', words))",
        n_symbols="regexp_count(text, '[#*$%&|<>]')",
        n_dup_lines=let(
            "lines", non_blank_lines, "size(lines) - size(array_distinct(lines))"
        ),
        n_repeat_words=_count_repeated_words(),
        log_ratio=f"{log_ratio_sum} / greatest(2 * size(words), 1)",
    )
    base_failed = f"(m.n_words < {min_words} OR 100L * m.n_repeat_words > {max_repeat_percent}L * m.n_words)"
    return restore(
        with_column_no_pushdown(
            with_columns(_with_ngrams(rows), keys=_window_keys()), "m", metrics
        ),
        **{name: f"bigint(m.{name})" for name in _METRIC_COLUMNS},
        base_failed=base_failed,
        kept=f"NOT {base_failed} AND m.log_ratio >= {literal(float(min_log_ratio))}",
        log_ratio="m.log_ratio",
    )


def _with_stratum_weights(labelled: DataFrame) -> DataFrame:
    """Add a ``weight`` per ``stratum``: its share of the trusted text divided by its share of all text.

    Strata with no trusted text get a weight of 1.
    """
    text_bytes = "octet_length(text)"
    strata, (trusted_fraction, n_weighted_strata) = materialize_with_metrics(
        aggregate_by(
            labelled,
            ["stratum"],
            raw=f"sum({text_bytes})",
            target=f"sum(IF(trusted, {text_bytes}, 0))",
        ),
        overall="coalesce(try_divide(sum(target), sum(raw)), 0D)",
        weighted="count_if(target > 0)",
    )
    weights = strata.filter("target > 0").selectExpr(
        "stratum", f"target / raw / {literal(trusted_fraction)} AS weight"
    )
    weighted = attach(
        labelled,
        weights,
        "stratum",
        spread_by="doc_id",
        known_bytes=n_weighted_strata * _ROW_BYTES,
    )
    return with_columns(weighted, weight="coalesce(weight, 1D)")


def _with_ngrams(rows: DataFrame) -> DataFrame:
    """Add ``words``, their unigram hashes as ``singles``, and their bigram hashes as ``pairs``."""
    rows = with_column_no_pushdown(rows, "words", words("text"))
    rows = with_column_no_pushdown(
        rows, "singles", "transform(words, word -> xxhash64(word))"
    )
    return with_column_no_pushdown(
        rows,
        "pairs",
        "transform(singles, (single, at) -> xxhash64(single, get(singles, at + 1)))",
    )


def _bucket(buckets: int) -> Sql:
    return f"int(pmod(gram, {buckets}L))"


def _window_keys() -> Sql:
    """Build sorted keys that pack each window's hash into the high bits and its position into the low bits.

    The keys are non-nullable so that Spark sorts them as primitives.
    """
    leading_bigrams = f"slice(pairs, 1, greatest(size(pairs) - {_WINDOW_SIZE - 1}, 0))"
    return f"sort_array(transform({leading_bigrams}, (pair, at) -> coalesce(shiftleft(pair ^ singles[at + 2], 32) | at, 0L)))"


def _count_repeated_words() -> Sql:
    """Build an expression that counts the words covered by a repeated window.

    Equal hashes are adjacent in the sorted ``keys``, so candidates are cheap to find. Only those are then
    compared as text, which rules out hash collisions and makes the count exact.
    """
    has_duplicate_hash = " OR ".join(
        f"shiftright(packed ^ get(keys, at {sign} 1), 32) = 0" for sign in "-+"
    )
    candidate_starts = f"transform(filter(keys, (packed, at) -> {has_duplicate_hash}), packed -> int(packed & {(1 << 32) - 1}))"
    window = struct(
        phrase="concat_ws(' ', words[at], words[at + 1], words[at + 2])", start="at"
    )
    has_duplicate_phrase = " OR ".join(
        f"one.phrase = get(phrases, at {sign} 1).phrase" for sign in "-+"
    )
    repeated_starts = let(
        "phrases",
        f"sort_array(transform({candidate_starts}, at -> {window}))",
        f"sort_array(transform(filter(phrases, (one, at) -> {has_duplicate_phrase}), one -> one.start))",
    )
    non_overlapping_widths = f"transform(starts, (start, at) -> least({_WINDOW_SIZE}, get(starts, at + 1) - start))"
    return let(
        "starts", repeated_starts, array_sum(non_overlapping_widths, "width", "width")
    )
