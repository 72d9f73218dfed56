"""Compare the pairs of runs listed in ``run_pairs``, such as a report and its revision."""

import json
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from doordrop.functions.sql import (
    array,
    with_columns,
    literal,
    is_in_null_safe,
    aggregate_by,
)
from doordrop.operators import comparison, drift
from doordrop.operators.audits import AUDIT_COLUMNS, audit_summary
from doordrop.operators.dashboard import DASHBOARD_COLUMNS, dashboard
from doordrop.operators.inspection import Condition
from doordrop.operators.joins import join_runs, filter_routes_by_uploads
from doordrop.operators.layout import get_layout_columns, with_headings
from doordrop.operators.profiles import profile_notes
from doordrop.operators.runs import score_runs
from doordrop.operators.scoring import score
from doordrop.plans.inputs import cleaned_routes, planned_runs
from doordrop.plans.saved import get_or_populate_run_store, load_and_inspect_runs
from doordrop.session import compiles_wide_rows, run_concurrently
from doordrop.settings import ReportLayout
from doordrop.sources.folders import Folder
from doordrop.sources.scratch import clears_scratch, materialize
from doordrop.sources.store import Batch, Snapshot, Store, output_folder
from doordrop.sources.tables import Tables

# Covers every input that determines an inspected run's ranked rows and dashboard.
_RUN_FINGERPRINT = "struct(found_count, found_digest, rank_digest, array_sort(headers) AS headers, profile_mode, ideals)"


class _PairedRuns:
    """The runs referenced in ``run_pairs``, scored once with the given route columns."""

    def __init__(self, tables: Tables, columns: Sequence[str]):
        self.scored = score_runs(
            _get_paired_route_rows(tables), planned_runs(tables), ("geocode", *columns)
        )
        self.routes, self.runs = self.scored.routes, self.scored.runs
        self.placed = get_layout_columns(tables.layouts)
        self.pairs = materialize(
            comparison.get_comparable_pairs(
                tables.run_pairs, with_headings(self.runs, tables.layouts)
            )
        )

    def route_diffs(self) -> DataFrame:
        return comparison.compare_routes(self.routes, self.pairs, self.placed)

    def summary_diffs(self) -> DataFrame:
        return comparison.diff_summaries(
            profile_notes(self.runs), audit_summary(self.runs), self.pairs
        )

    def dashboard_diffs(self) -> DataFrame:
        return comparison.diff_dashboards(
            materialize(dashboard(self.routes, self.runs)), self.pairs
        )

    def reordered(self) -> DataFrame:
        return comparison.reordered_pairs(self.routes, self.pairs)


def _get_paired_route_rows(tables: Tables) -> DataFrame:
    return filter_routes_by_uploads(
        tables.route_rows, comparison.get_paired_upload_ids(tables.run_pairs)
    )


@clears_scratch
def compare_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each pair of runs for parity of ranked rows, summaries and dashboards.

    Writes the verdicts to the ``comparisons`` store, with a ``parity.json`` recording whether all pairs match.
    """
    tables = Tables(spark, data_dir)
    paired_runs = _PairedRuns(
        tables,
        (*get_layout_columns(tables.layouts), *AUDIT_COLUMNS, *DASHBOARD_COLUMNS),
    )
    diffs = run_concurrently(
        spark,
        paired_runs.route_diffs,
        paired_runs.summary_diffs,
        paired_runs.dashboard_diffs,
        paired_runs.reordered,
    )
    store = Store(
        output_folder(spark, output_dir) / "comparisons",
        key=["pair_id"],
        index="verdicts",
    )
    with store.batch() as batch:
        return _write_parity_results(
            batch, comparison.verdicts(tables.run_pairs, *diffs)
        )


@compiles_wide_rows
@clears_scratch
def compare_saved_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    original_store: str | None = None,
    current_store: str | None = None,
) -> DataFrame:
    """Report drift between stored runs: every route, cell, summary field and metric that differs within a pair.

    Each side is read from its run store without rescoring. ``original_store`` defaults to the ``runs``
    store, which is populated first if empty. Only runs referenced by a pair are loaded. Route digests are
    recomputed from the stored data, and routes are aligned only for pairs whose digests differ.

    Writes the ``differences`` and each pair's verdict to the ``saved_comparisons`` store, with a ``parity.json``
    recording whether all pairs match.
    """
    tables = Tables(spark, data_dir)
    output_root = output_folder(spark, output_dir)
    original_folder = get_or_populate_run_store(
        tables, output_root, original_store
    ).folder
    current_folder = (
        Folder(spark, str(current_store)) if current_store else original_folder
    )
    folder_by_column = {"original_id": original_folder, "current_id": current_folder}
    pairs, sides = tables.run_pairs, []
    for store_number, folder in enumerate(dict.fromkeys(folder_by_column.values())):
        id_columns = [
            column for column in folder_by_column if folder_by_column[column] == folder
        ]
        pairs = with_columns(
            pairs,
            **{
                column: _qualified_run_id(store_number, column) for column in id_columns
            },
        )
        if not Store(folder).is_empty():
            sides.append(
                _StoredRunSide(
                    Store(folder).snapshot(), store_number, id_columns, tables.run_pairs
                )
            )
    if sides:
        differences, reordered = _list_differences(sides, pairs, tables.layouts)
    else:
        differences = drift.incomparable_differences(pairs)
        reordered = pairs.select("pair_id")
    with Store(
        output_root / "saved_comparisons", key=["pair_id"], index="verdicts"
    ).batch() as batch:
        saved_differences = batch.write("differences", differences)
        _write_parity_results(
            batch, drift.summarize_pair_parity(pairs, saved_differences, reordered)
        )
    return saved_differences


def _qualified_run_id(store_number: int, upload_id: str) -> str:
    """Prefix a run ID with its store number, since two stores may use the same ID for different runs."""
    return f"concat({literal(f'{store_number}:')}, {upload_id})"


class _StoredRunSide:
    """The runs in one store that are referenced by the pairs' ``columns`` and have no missing parts."""

    def __init__(
        self, snapshot: Snapshot, number: int, columns: Sequence[str], pairs: DataFrame
    ):
        self._saved, self._number = snapshot, number
        loaded_runs, inspection = load_and_inspect_runs(
            snapshot, pairs.selectExpr(f"explode({array(columns)}) AS upload_id")
        )
        usable_runs = inspection.filter(
            is_in_null_safe("condition", (Condition.WHOLE, Condition.MISCOUNTED))
        )
        self._runs = materialize(with_columns(usable_runs, route_count="found_count"))
        self.summaries = self._named(
            runs=self._runs,
            notes=loaded_runs.saved["notes"],
            audit=loaded_runs.saved["audit"],
        )

    def details(self, pairs: DataFrame) -> dict[str, DataFrame]:
        """Return routes, ranks and dashboards for ``pairs``, materializing only the rank and dashboard inputs."""
        run_ids = comparison.get_paired_upload_ids(pairs).toDF("name")
        runs = with_columns(
            self._runs, name=_qualified_run_id(self._number, "upload_id")
        ).join(run_ids, "name", "semi")
        saved_routes = (
            self._saved.only(runs).salvage("routes").drop("score_range", "findings")
        )
        routes_with_range = join_runs(
            saved_routes, runs.select("upload_id", "route_count", "score_range")
        )
        ranked_routes = materialize(
            routes_with_range.select(
                "upload_id",
                "row_no",
                "route_rank",
                "composite_score",
                *DASHBOARD_COLUMNS,
            )
        )
        return self._named(
            routes=saved_routes,
            ranks=ranked_routes,
            dashboard=dashboard(ranked_routes, runs),
        )

    def _named(self, **parts: DataFrame) -> dict[str, DataFrame]:
        return {
            part: with_columns(
                df, upload_id=_qualified_run_id(self._number, "upload_id")
            )
            for part, df in parts.items()
        }


def _list_differences(
    sides: Sequence[_StoredRunSide], pairs: DataFrame, layouts: Sequence[ReportLayout]
) -> tuple[DataFrame, DataFrame]:
    """Return all differences within the pairs, and the pairs whose route order differs."""
    saved = _union_sides([side.summaries for side in sides])
    comparable_pairs = materialize(
        comparison.get_comparable_pairs(
            pairs, with_headings(saved["runs"], layouts), _RUN_FINGERPRINT
        )
    )
    changed_pairs = comparable_pairs.filter("NOT is_identical")
    saved |= _union_sides([side.details(changed_pairs) for side in sides])
    *diffs, reordered = run_concurrently(
        pairs.sparkSession,
        partial(
            drift.route_differences,
            saved["routes"],
            changed_pairs,
            get_layout_columns(layouts),
        ),
        partial(
            drift.summary_differences, saved["notes"], saved["audit"], comparable_pairs
        ),
        lambda: drift.dashboard_differences(
            comparison.diff_dashboards(materialize(saved["dashboard"]), changed_pairs)
        ),
        partial(comparison.reordered_pairs, saved["ranks"], changed_pairs),
    )
    incomparable_diffs = drift.incomparable_differences(
        pairs.join(comparable_pairs, "pair_id", "anti")
    )
    return reduce(DataFrame.unionByName, diffs, incomparable_diffs), reordered


def _union_sides(sides: Sequence[dict[str, DataFrame]]) -> dict[str, DataFrame]:
    return {
        part: reduce(DataFrame.unionByName, (side[part] for side in sides))
        for part in sides[0]
    }


def _write_parity_results(batch: Batch, verdicts: DataFrame) -> DataFrame:
    saved_verdicts = batch.write("verdicts", verdicts)
    batch.folder("overall").publish_text(
        "parity.json", json.dumps(overall_parity(saved_verdicts).first().asDict())
    )
    return saved_verdicts


def overall_parity(verdicts: DataFrame) -> DataFrame:
    """Return one row with the total pair count, the matching pair count and whether all pairs match."""
    parity_count = "count_if(verdict = 'parity')"
    return aggregate_by(
        verdicts,
        [],
        pair_count="count(*)",
        parity_count=parity_count,
        all_parity=f"{parity_count} = count(*)",
    )


def compare_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shared and unmatched geocodes for each pair of reports."""
    tables = Tables(spark, data_dir)
    return comparison.compare_keys(cleaned_routes(tables, "geocode"), tables.run_pairs)


def diff_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes with mismatched values in each column shared by two ranked reports."""
    tables = Tables(spark, data_dir)
    diffs = _PairedRuns(tables, get_layout_columns(tables.layouts)).route_diffs()
    column_mismatches = diffs.selectExpr(
        "pair_id", "compared_count", "inline(mismatches)"
    )
    return column_mismatches.select(
        "pair_id", "heading", "compared_count", "mismatch_count"
    )


def diff_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line-by-line differences in the profile notes and clipping audits of each pair of runs."""
    return _PairedRuns(Tables(spark, data_dir), AUDIT_COLUMNS).summary_diffs()


def diff_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard metrics that differ between two runs by more than the pair's tolerance."""
    return _PairedRuns(Tables(spark, data_dir), DASHBOARD_COLUMNS).dashboard_diffs()


def rank_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each route's rank, score and eligibility between a run and its revision."""
    tables = Tables(spark, data_dir)
    routes = score(_get_paired_route_rows(tables), planned_runs(tables), ["geocode"])
    return comparison.rank_shifts(
        routes, tables.run_pairs, sized_like=tables.route_rows
    )
