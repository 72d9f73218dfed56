"""Sample a corpus so that its tokens match target shares by source, language and topic simultaneously.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), fits a factor for each category. A document's
sampling probability is the product of its factors, capped at 1, so no document is repeated. Raking runs on the
contingency table of tokens per category combination: in memory when it is small, and in Spark otherwise.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doordrop.functions.sql import Sql, array, with_columns, literal, aggregate_by
from doordrop.llm.frames import attach, isolate_columns, uniform
from doordrop.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
    write_table,
)

# Maps each column to the target share of sampled tokens for each of its values: either a small mapping, or a
# DataFrame with one row per ``category`` and its ``share``. If the shares sum to less than 1, the remainder goes to
# a single "other" category covering all unlisted values, including null.
Targets = Mapping[str, Mapping[str, float] | DataFrame]

DIMENSIONS = ("source", "lang", "topic")
MAX_LOCAL_ROWS = 1_000_000

_TOKEN_COUNT = "greatest(bigint(n_tokens), 0L)"
_OTHER_CATEGORY_KEY = "xxhash64(string(NULL))"
_MAX_FACTOR = 1e12
# Size of a row holding a category key and one numeric value.
_ROW_BYTES = 32
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Per-column sampling ``factor`` by hashed category ``key``, as a DataFrame or mapping to match the targets.

    ``miss`` is the largest gap between a category's target and expected tokens, as a fraction of the token budget.
    ``converged`` is false if the sweep limit was reached before every category met its supply-capped target.
    """

    factors: Mapping[str, Mapping[int, float] | DataFrame]
    miss: float
    converged: bool


def compute_tempered_targets(
    documents: DataFrame, dimensions: Sequence[str] = DIMENSIONS, exponent: float = 0.85
) -> Targets:
    """Compute shares proportional to each category's ``n_tokens`` raised to ``exponent``, upweighting small ones.

    Every non-null value with tokens gets its own share, regardless of cardinality. The remainder goes to null.
    """
    if not dimensions:
        return {}
    categories = array(f"string(`{column}`)" for column in dimensions)
    exploded = documents.selectExpr(
        f"posexplode({categories}) AS (place, category)", f"{_TOKEN_COUNT} AS tokens"
    )
    weight = f"pow(tokens, {literal(float(exponent))})"
    token_counts, totals = materialize_with_metrics(
        aggregate_by(exploded, ["place", "category"], tokens="sum(tokens)").filter(
            "tokens > 0"
        ),
        **{
            f"whole{i}": f"coalesce(sum(IF(place = {i}, {weight}, NULL)), 1D)"
            for i in range(len(dimensions))
        },
    )
    return {
        column: token_counts.filter(f"place = {i}")
        .dropna()
        .selectExpr("category", f"{weight} / {literal(total)} AS share")
        for i, (column, total) in enumerate(zip(dimensions, totals, strict=True))
    }


def fit_mixture(
    documents: DataFrame,
    targets: Targets,
    token_share: float = 0.5,
    tolerance: float = 1e-7,
    max_sweeps: int = 2000,
) -> Mixture:
    """Fit sampling factors by raking ``n_tokens`` to ``targets``, for a sample of ``token_share`` of all tokens.

    A category with too few tokens for its target is sampled in full, and the shortfall is redistributed
    proportionally. If targets conflict, the first column takes precedence. Both cases are reflected in ``miss``
    and logged. Null and negative token counts are treated as 0.

    Up to ``MAX_LOCAL_ROWS`` categories and combinations are raked in memory. Larger inputs run the same
    algorithm in Spark, with the same result.
    """
    share_tables = {
        column: _build_share_table(documents, target)
        for column, target in targets.items()
    }
    stats = _collect_aggregates(
        share_tables, "count(*)", "double(min(share))", "double(sum(share))"
    )
    shares, sizes = zip(
        *(
            _build_keyed_shares(table, *stats[column])
            for column, table in share_tables.items()
        ),
        strict=True,
    )
    cells, (cell_count, total_tokens) = materialize_with_metrics(
        _aggregate_cells(documents, list(targets), shares, sizes),
        cells="count(*)",
        tokens="coalesce(sum(tokens), 0L)",
    )
    budget = float(token_share * total_tokens)
    target_tokens = [
        table.selectExpr("key", f"share * {literal(budget)} AS wanted")
        for table in shares
    ]
    rake = (
        _rake_in_memory if cell_count + sum(sizes) <= MAX_LOCAL_ROWS else _rake_in_spark
    )
    factor_tables, max_error, converged = rake(
        cells, target_tokens, tolerance * budget, max_sweeps
    )
    relative_error = float(max_error / budget) if budget else 0.0
    if relative_error > 1e-3:
        _LOG.warning(
            "The corpus can't meet all target shares; the largest gap is %.4f.",
            relative_error,
        )
    factors = {
        column: (
            materialize(table)
            if isinstance(target, DataFrame)
            else dict(table.collect())
        )
        for (column, target), table in zip(targets.items(), factor_tables, strict=True)
    }
    return Mixture(factors, relative_error, converged)


def sample_mixture(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``sampled`` flag. Only large factor tables require a shuffle.

    Sampling uses a hash of ``doc_id`` and ``seed``, so it is deterministic, and rows with the same id (including
    null) get the same random value. Empty and very long texts are sampled like any others in their categories,
    and a null category is treated as unlisted. Existing columns with the two output names are overwritten, all
    others are passed through, and empty input produces empty output.
    """
    keys = {
        f"key{i}": _category_key(column) for i, column in enumerate(mixture.factors)
    }
    df, restore = isolate_columns(documents, **keys, draw=uniform("doc_id", f"{seed}L"))
    factors_by_key = dict(zip(keys, mixture.factors.values(), strict=True))
    factor_tables = {
        key: factors
        for key, factors in factors_by_key.items()
        if isinstance(factors, DataFrame)
    }
    stats = _collect_aggregates(
        factor_tables,
        "count(*)",
        f"max(factor) FILTER (WHERE key = {_OTHER_CATEGORY_KEY})",
    )
    weights = []
    for key, factors in factors_by_key.items():
        if key in factor_tables:
            row_count, default_factor = stats[key]
            lookup = factors.toDF(key, f"{key}_factor")
            df = attach(
                df, lookup, key, spread_by="draw", known_bytes=row_count * _ROW_BYTES
            )
            weights.append(f"coalesce({key}_factor, {literal(default_factor)})")
        else:
            factor_map = f"CAST({literal(dict(factors))} AS map<bigint, double>)"
            weights.append(
                f"coalesce({factor_map}[{key}], {factor_map}[{_OTHER_CATEGORY_KEY}])"
            )
    probabilities = with_columns(df, chance=f"least({' * '.join(weights)}, 1D)")
    return restore(probabilities, probability="chance", sampled="draw < chance")


def _category_key(column: str) -> Sql:
    return f"xxhash64(string(`{column}`))"


def _collect_aggregates(
    tables: Mapping[str, DataFrame], *aggregates: Sql
) -> dict[str, tuple]:
    """Collect the same ``aggregates`` for each table in a single query."""
    summaries = [
        table.selectExpr(literal(name), *aggregates) for name, table in tables.items()
    ]
    return (
        {row[0]: row[1:] for row in reduce(DataFrame.union, summaries).collect()}
        if summaries
        else {}
    )


def _build_share_table(
    documents: DataFrame, shares: Mapping[str, float] | DataFrame
) -> DataFrame:
    if isinstance(shares, DataFrame):
        return shares
    schema = pa.schema({"category": pa.string(), "share": pa.float64()})
    return documents.sparkSession.createDataFrame(
        pa.table([list(map(str, shares)), [*shares.values()]], schema=schema)
    )


def _build_keyed_shares(
    shares: DataFrame, count: int, min_share: float | None, total: float | None
) -> tuple[DataFrame, int]:
    """Return the ``key`` and ``share`` of each listed category and the "other" category, plus the row count."""
    if count and (min_share < 0 or total > 1 + 1e-9):
        raise ValueError(
            "The shares of a column must not be negative or add up to more than 1."
        )
    remainder = shares.sparkSession.sql(
        f"SELECT {_OTHER_CATEGORY_KEY}, {literal(round(max(1.0 - (total or 0), 0.0), 12))}"
    )
    return (
        shares.selectExpr(
            f"{_category_key('category')} AS key", "double(share) AS share"
        ).union(remainder),
        count + 1,
    )


def _aggregate_cells(
    documents: DataFrame,
    columns: Sequence[str],
    shares: Sequence[DataFrame],
    sizes: Sequence[int],
) -> DataFrame:
    """Sum ``tokens`` per category combination, with one key for each of ``columns``."""
    keys = {f"key{i}": _category_key(column) for i, column in enumerate(columns)}
    df, _ = isolate_columns(documents, **keys, tokens=_TOKEN_COUNT)
    cells = aggregate_by(df, keys, tokens="sum(tokens)")
    salt_expr = f"xxhash64({', '.join(keys)})"
    for key, table, size in zip(keys, shares, sizes, strict=True):
        joined = attach(
            cells,
            table.toDF(key, "share"),
            key,
            spread_by=salt_expr,
            known_bytes=size * _ROW_BYTES,
        )
        cells = with_columns(
            joined, **{key: f"IF(share IS NULL, {_OTHER_CATEGORY_KEY}, {key})"}
        ).drop("share")
    return aggregate_by(cells, keys, tokens="sum(tokens)")


def _rake_in_spark(
    cells: DataFrame, wanted: Sequence[DataFrame], slack: float, max_sweeps: int
) -> tuple[list[DataFrame], float, bool]:
    """Run the :func:`_rake` algorithm as joins and aggregations, with the same results as :func:`_rake_in_memory`."""
    keys = cells.columns[:-1]
    targets = {
        key: _with_capped_targets(cells, key, table)
        for key, table in zip(keys, wanted, strict=True)
    }
    cells = with_columns(cells, **{f"{key}_factor": "1D" for key in keys})
    expected_tokens = (
        f"tokens * least({' * '.join(f'{key}_factor' for key in keys)}, 1D)"
    )

    def compute_marginals(key: str) -> DataFrame:
        contributions = cells.selectExpr(
            f"{key} AS key", f"{expected_tokens} AS margin", f"{key}_factor AS factor"
        )
        return aggregate_by(
            contributions.unionByName(targets[key], allowMissingColumns=True),
            ["key"],
            margin="coalesce(sum(margin), 0D)",
            factor="coalesce(max(factor), 1D)",
            wanted="max(wanted)",
            goal="max(goal)",
        )

    def max_error(target_col: str) -> float:
        return (
            reduce(DataFrame.union, map(compute_marginals, keys))
            .selectExpr(f"max(abs(margin - {target_col}))")
            .first()[0]
        )

    updated_factor = (
        f"least(factor * IF(margin > 0, goal / margin, 1D), {literal(_MAX_FACTOR)})"
    )
    previous_dir = None
    for _ in range(max_sweeps):
        sweep_dir = scratch_folder(cells.sparkSession).new_temporary("sweep")
        for key in reversed(keys):
            factors = compute_marginals(key).selectExpr(
                f"key AS {key}", f"{updated_factor} AS {key}_factor"
            )
            factors = write_table(factors, (sweep_dir / key).path)
            cells = attach(
                cells.drop(f"{key}_factor"),
                factors,
                key,
                spread_by=f"xxhash64({', '.join(keys)})",
            )
        cells = write_table(cells, (sweep_dir / "cells").path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = sweep_dir
        if max_error("goal") <= slack:
            break
    return (
        [compute_marginals(key).select("key", "factor") for key in keys],
        max_error("wanted"),
        max_error("goal") <= slack,
    )


def _with_capped_targets(cells: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Add each category's supply-capped target to ``wanted`` as ``goal``, following :func:`_cap_targets`."""
    available_tokens = aggregate_by(
        cells, [key], supply="sum(tokens)"
    ).withColumnRenamed(key, "key")
    targets = materialize(
        wanted.join(available_tokens, "key", "left").fillna(0, "supply")
    )
    scale = 1.0
    while True:
        is_capped = f"wanted * {literal(scale)} >= supply"
        scale_expr = f"try_divide(sum(IF({is_capped}, wanted - supply, wanted)), sum(IF({is_capped}, 0D, wanted)))"
        next_scale = targets.selectExpr(scale_expr).first()[0]
        if next_scale is None or next_scale <= scale:
            return targets.selectExpr(
                "key", "wanted", f"least(wanted * {literal(scale)}, supply) AS goal"
            )
        scale = next_scale


def _rake_in_memory(
    cells: DataFrame, wanted: Sequence[DataFrame], slack: float, max_sweeps: int
) -> tuple[list[DataFrame], float, bool]:
    """Run :func:`_rake` on the driver. Return the factors, the max error against ``wanted``, and a convergence flag."""

    def collect_arrays(table: DataFrame) -> list[np.ndarray]:
        sorted_table = table.toArrow().sort_by(
            [(name, "ascending") for name in table.columns]
        )
        return [column.to_numpy() for column in sorted_table.columns]

    *cell_keys, tokens = collect_arrays(cells)
    keys, targets = zip(*map(collect_arrays, wanted), strict=True)
    indices = [
        np.searchsorted(sorted_keys, key_column)
        for sorted_keys, key_column in zip(keys, cell_keys, strict=True)
    ]
    factors, expected, converged = _rake(indices, tokens, targets, slack, max_sweeps)
    tables = (
        pa.table({"key": key, "factor": factor})
        for key, factor in zip(keys, factors, strict=True)
    )
    return (
        list(map(cells.sparkSession.createDataFrame, tables)),
        _max_marginal_error(indices, expected, targets),
        converged,
    )


def _rake(
    cells: Sequence[np.ndarray],
    tokens: np.ndarray,
    wanted: Sequence[np.ndarray],
    slack: float,
    max_sweeps: int,
) -> tuple[list[np.ndarray], np.ndarray, bool]:
    """Iteratively rescale each column's factors to match its target marginals.

    Return the factors, the expected tokens per cell, and whether all marginals are within the tolerance ``slack``.
    """
    targets = [
        _cap_targets(target, np.bincount(cell, tokens, len(target)))
        for cell, target in zip(cells, wanted, strict=True)
    ]
    factors = [np.ones(len(target)) for target in targets]

    def expected_tokens() -> np.ndarray:
        product = np.prod(
            [factor[cell] for factor, cell in zip(factors, cells, strict=True)], axis=0
        )
        return tokens * np.minimum(product, 1)

    for _ in range(max_sweeps):
        for cell, target, factor in reversed(
            list(zip(cells, targets, factors, strict=True))
        ):
            marginal = np.bincount(cell, expected_tokens(), len(target))
            ratio = np.divide(
                target, marginal, out=np.ones(len(target)), where=marginal > 0
            )
            np.minimum(factor * ratio, _MAX_FACTOR, out=factor)
        if _max_marginal_error(cells, expected_tokens(), targets) <= slack:
            break
    return (
        factors,
        expected_tokens(),
        bool(_max_marginal_error(cells, expected_tokens(), targets) <= slack),
    )


def _max_marginal_error(
    cells: Sequence[np.ndarray], expected: np.ndarray, targets: Sequence[np.ndarray]
) -> float:
    return max(
        np.abs(np.bincount(cell, expected, len(target)) - target).max()
        for cell, target in zip(cells, targets, strict=True)
    )


def _cap_targets(wanted: np.ndarray, supply: np.ndarray) -> np.ndarray:
    """Cap targets at the available tokens and redistribute the shortfall among categories with a surplus."""
    targets = wanted.astype(float)
    while (targets > supply).any():
        targets = np.minimum(targets, supply)
        has_surplus = targets < supply
        if uncapped_total := targets[has_surplus].sum():
            targets[has_surplus] *= 1 + (wanted.sum() - targets.sum()) / uncapped_total
    return targets
