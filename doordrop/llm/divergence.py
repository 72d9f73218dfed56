"""Audit how term distributions diverge between the sources of each language.

Each source gets a smoothed probability distribution over its language's vocabulary. Probabilities (shares) are
fixed-point integers scaled by ``SCALE``, so sums are exact and independent of aggregation order. Sources are compared
by L1 distance. A source's distinctive terms are those whose share most exceeds the language-wide share.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from doordrop.functions.sql import Sql, with_columns, aggregate_by
from doordrop.llm.frames import attach
from doordrop.llm.vocabulary import (
    Vocabulary,
    build_vocabulary,
    count_terms,
    normalize_documents,
)
from doordrop.sources.scratch import materialize

SCALE = 1_000_000_000
# Tile size: each task compares two blocks of roughly this many sources over this many terms.
SOURCES_PER_BLOCK, TERMS_PER_BLOCK = 64, 8_192

_TILE_KEYS = ("lang", "term_block", "low", "high")


def audit_sources(
    documents: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
) -> DataFrame:
    """Return pairwise distances and distinctive terms as ``item``, ``value`` and ``rank`` per ``lang`` and ``source``.

    A language's vocabulary is the V terms that appear in at least ``min_documents`` of its documents. A term with
    ``count`` of N in-vocabulary occurrences has share 1 + floor(SCALE * (count + smoothing) / (N + smoothing * V)).

    * ``part`` 'pair': every other source in the language, with the L1 distance over all V shares.
    * ``part`` 'term': the ``top_terms`` used by the source that most exceed their language-wide share, with the excess.

    Items are ranked by descending value, with ties broken by UTF-8 byte order. A null text, language or source is
    treated as empty. Sources with no terms still get pair rows, with distance 0 if V is 0. Texts are not truncated,
    rows are not deduplicated, empty input returns no rows, and other columns are ignored.
    """
    vocabulary = build_vocabulary(documents, min_documents)
    term_counts = materialize(count_terms(documents, vocabulary))
    group_stats = materialize(
        _compute_group_stats(documents, term_counts, vocabulary, smoothing)
    )
    shares = with_columns(
        attach(
            with_columns(term_counts, group="struct(lang, source)"),
            group_stats.selectExpr(
                "struct(lang, source) AS group", "* EXCEPT (lang, source)"
            ),
            "group",
            "inner",
            spread_by="ordinal",
            rows_per_key="n_used",
        ),
        share=_share("count", "total", smoothing),
    )
    ranked_pairs = _rank_items(
        _compute_pairwise_distances(shares, group_stats), "pair", "item"
    )
    share_diffs = with_columns(
        shares.join(
            aggregate_by(term_counts, ["lang", "ordinal"], lang_count="sum(count)"),
            ["lang", "ordinal"],
        ),
        value=f"share - {_share('lang_count', 'lang_total', smoothing)}",
    )
    # Spark pushes the row_number limit below the shuffle, so no single task receives every term of a large source.
    ranked_terms = _rank_items(
        share_diffs.filter("value > 0"), "term", "ordinal"
    ).filter(f"rank <= {top_terms}")
    decoded_terms = ranked_terms.join(
        vocabulary.terms.withColumnRenamed("term", "item"), ["lang", "ordinal"]
    )
    return ranked_pairs.union(decoded_terms.select(ranked_pairs.columns))


def _share(count: Sql, total: Sql, smoothing: int) -> Sql:
    """Build the smoothed share expression, using decimal arithmetic to avoid overflow on large counts."""
    return f"(1 + (cast({count} + {smoothing} AS decimal(19)) * {SCALE}) DIV greatest({total}, 1))"


def _rank_items(df: DataFrame, part: str, item_col: str) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, {item_col}) AS rank"
    return df.selectExpr(
        "lang", "source", f"'{part}' AS part", item_col, "value", rank_expr
    )


def _compute_group_stats(
    documents: DataFrame, term_counts: DataFrame, vocabulary: Vocabulary, smoothing: int
) -> DataFrame:
    """Compute the smoothed ``total`` and ``lang_total`` per language and source, and assign each a source ``block``."""
    source_terms = (
        normalize_documents(documents)
        .select("lang", "source")
        .unionByName(term_counts, allowMissingColumns=True)
    )
    source_stats = materialize(
        aggregate_by(
            source_terms,
            ["lang", "source"],
            n_used="count(count)",
            n="coalesce(sum(count), 0)",
        )
    )
    lang_stats = aggregate_by(
        source_stats.unionByName(
            vocabulary.shards.select("lang", "n_terms"), allowMissingColumns=True
        ),
        ["lang"],
        n_terms="coalesce(sum(n_terms), 0)",
        n_sources="count(source)",
        lang_n="sum(n)",
    )
    n_blocks_expr = f"ceil(n_sources / {SOURCES_PER_BLOCK})"
    return (
        attach(
            source_stats,
            materialize(lang_stats),
            "lang",
            "inner",
            spread_by="source",
            rows_per_key="n_sources",
        )
        .selectExpr(
            "lang",
            "source",
            "n_used",
            "n_terms",
            f"n + {smoothing} * n_terms AS total",
            f"lang_n + {smoothing} * n_terms AS lang_total",
            f"{n_blocks_expr} AS n_blocks",
            f"pmod(xxhash64(source), {n_blocks_expr}) AS block",
        )
        .selectExpr("*", f"{_share('0', 'total', smoothing)} AS unused_share")
    )


def _compute_pairwise_distances(shares: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Compute pairwise L1 distances in tiles of two source blocks and one term block, which bounds task size."""

    def group_by_tile(df: DataFrame, *columns: Sql) -> GroupedData:
        replicated = df.selectExpr(
            "*", "explode(sequence(0L, n_blocks - 1)) AS other_block"
        )
        bounds = (
            "least(block, other_block) AS low",
            "greatest(block, other_block) AS high",
        )
        return replicated.selectExpr(
            "lang", "term_block", *bounds, "source", *columns
        ).groupBy(*_TILE_KEYS)

    term_block_expr = (
        f"explode(sequence(0L, greatest(n_terms - 1, 0) DIV {TERMS_PER_BLOCK}))"
    )
    tile_sources = group_by_tile(
        with_columns(group_stats, term_block=term_block_expr),
        "block",
        "unused_share",
        f"least(n_terms - term_block * {TERMS_PER_BLOCK}, {TERMS_PER_BLOCK}) AS width",
    )
    tile_shares = group_by_tile(
        with_columns(shares, term_block=f"ordinal DIV {TERMS_PER_BLOCK}"),
        f"ordinal % {TERMS_PER_BLOCK} AS place",
        "share",
    )
    partial_sums = tile_sources.cogroup(tile_shares).applyInArrow(
        _compute_tile_distances, "lang string, one string, other string, value bigint"
    )
    return aggregate_by(
        partial_sums, ["lang", "one", "other"], value="sum(value)"
    ).selectExpr("lang", "stack(2, one, other, other, one) AS (source, item)", "value")


def _compute_tile_distances(members: pa.Table, used: pa.Table) -> pa.Table:
    members = members.sort_by(
        [("block", "ascending"), ("source", "ascending")]
    ).combine_chunks()
    (tile,), sources, blocks = (
        members.slice(0, 1).to_pylist(),
        members["source"],
        members["block"].to_numpy(),
    )
    shares = np.repeat(
        members["unused_share"].to_numpy()[:, None], tile["width"], axis=1
    )
    shares[
        pc.index_in(used["source"], sources).to_numpy(), used["place"].to_numpy()
    ] = used["share"].to_numpy()
    left_indices, right_indices = np.nonzero(
        np.triu(np.outer(blocks == tile["low"], blocks == tile["high"]), 1)
    )
    distances = np.array(
        [
            np.abs(shares[i] - shares[j]).sum()
            for i, j in zip(left_indices, right_indices)
        ],
        np.int64,
    )
    pairs = {
        "one": sources.take(left_indices),
        "other": sources.take(right_indices),
        "value": distances,
    }
    return pa.table({"lang": pa.repeat(tile["lang"], len(distances))} | pairs)
