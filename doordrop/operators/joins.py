"""Skew-resistant joins for keys that dominate the left side, the right side, or both."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doordrop.functions.sql import Sql, with_columns, is_in, aggregate_by
from doordrop.operators.groups import (
    MAX_BROADCAST_GROUPS,
    get_max_group_rows,
    prefilter_by_key_hash,
    choose_partition_count,
)
from doordrop.session import default_partition_count
from doordrop.sources.scratch import materialize

# Maximum number of keys to push down to a scan as an IN filter. Larger key sets use a join.
MAX_LISTED_KEYS = 2_000
# Up to this many matches per row, a join's output is about as evenly distributed as its input.
_MILD_FAN_OUT = 8
# A run's row count, read from its metadata.
STORED_ROUTE_COUNT = "max(route_count)"


class SaltedJoin:
    """A single-key join that salts skewed keys to distribute them across tasks.

    Skew is measured by output size, which adaptive query execution (AQE) can't see: a modest report
    joined to thousands of scenarios has little input. A skewed key's left rows are hashed into salt
    buckets, and its right rows are replicated for each bucket.

    Keys are counted eagerly from ``left_proxy`` and ``right_proxy``, which can be any cheap tables with about
    as many rows per key as the join inputs. Without ``right_proxy``, each key is assumed to have one right row,
    and ``row_count`` may aggregate precomputed counts. The counts affect only partitioning, never the result.
    """

    def __init__(
        self,
        key: str,
        left_proxy: DataFrame,
        right_proxy: DataFrame | None = None,
        row_count: Sql = "count(*)",
    ):
        self.key = key
        skewed_keys = _heavy_keys(key, left_proxy, right_proxy, row_count)
        key_count, self._fan_out = skewed_keys.selectExpr(
            "count(*)", "max(partner_count)"
        ).first()
        self.has_heavy_keys = key_count > 0
        if self.has_heavy_keys:
            salt_counts = materialize(skewed_keys.select(key, "_slices"))
            self._slices = (
                F.broadcast(salt_counts)
                if key_count <= MAX_BROADCAST_GROUPS
                else salt_counts
            )

    def __call__(
        self,
        rows: DataFrame,
        partners: DataFrame,
        spread_by: Sql,
        how: str = "inner",
        hint: str | None = None,
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join, salting skewed keys by the hash of ``spread_by``.

        Pass any join strategy as ``hint``. A hint already on ``partners`` would be consumed by the salting join.
        """
        if not self.has_heavy_keys:
            return rows.join(partners.hint(hint) if hint else partners, self.key, how)
        salted = self._salted(
            rows, f"pmod(xxhash64({spread_by}), coalesce(_slices, 1))"
        )
        replicated = self._salted(
            partners, "explode(sequence(0L, coalesce(_slices, 1) - 1))"
        )
        if self._fan_out > _MILD_FAN_OUT:
            # An explicit count stops AQE from coalescing partitions with small input but large output.
            num_partitions = int(
                rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            salted = salted.repartition(num_partitions, self.key, "_salt")
        return salted.join(
            replicated.hint(hint) if hint else replicated, [self.key, "_salt"], how
        ).drop("_salt")

    def _salted(self, df: DataFrame, salt: Sql) -> DataFrame:
        return with_columns(df.join(self._slices, self.key, "left"), _salt=salt).drop(
            "_slices"
        )


def _heavy_keys(
    key: str, rows: DataFrame, partners: DataFrame | None, row_count: Sql
) -> DataFrame:
    if partners is None:
        key_counts = aggregate_by(rows, [key], row_count=row_count, partner_count="1L")
    else:
        combined = rows.unionByName(
            partners.selectExpr(key, "true AS _partner"), allowMissingColumns=True
        )
        left_count = f"{row_count} FILTER (WHERE _partner IS NULL)"
        key_counts = aggregate_by(
            combined, [key], row_count=left_count, partner_count="count(_partner)"
        )
    load_factor = f"row_count / {get_max_group_rows(rows.sparkSession)} * greatest(partner_count, 1)"
    # Size each salt bucket at a quarter of a task's capacity, so buckets that hash to the same partition still fit.
    return with_columns(
        key_counts.filter(f"{load_factor} > 1"),
        _slices=f"least(row_count, ceil(4 * {load_factor}))",
    )


def join_uploads(
    rows: DataFrame,
    upload_context: DataFrame,
    how: str = "inner",
    spread_by: Sql = "row_no",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a table with one or a few rows per upload, using a :class:`SaltedJoin`."""
    return SaltedJoin("upload_id", rows if sized_like is None else sized_like)(
        rows, upload_context, spread_by, how
    )


def join_runs(rows: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Like :func:`join_uploads`, but use each upload's stored ``route_count`` instead of counting rows."""
    return SaltedJoin("upload_id", runs, row_count=STORED_ROUTE_COUNT)(
        rows, runs.drop("route_count"), "row_no", how
    )


def join_runs_by_page(
    routes: DataFrame, runs: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Like :func:`join_runs`, but keep each page of ``page_size`` consecutive ranks of a run in one partition.

    Output rendered from the routes can then be written without a shuffle. Most runs have only one page, and first
    pages align with the store's buckets. The page size defaults to the maximum group size for one task.
    """
    spark = routes.sparkSession
    page_size = page_size or get_max_group_rows(spark)
    first_page_rows, overflow_rows = runs.selectExpr(
        f"coalesce(sum(least(route_count, {page_size})), 0)",
        f"sum(greatest(route_count - {page_size}, 0))",
    ).first()
    run_context = runs.drop("route_count")

    def sort_merge_join(
        rows: DataFrame, row_count: int, partners: DataFrame, *keys: str
    ) -> DataFrame:
        # Co-partition both sides, or Spark may choose a different partition count.
        num_partitions = choose_partition_count(spark, row_count)
        return rows.repartition(num_partitions, *keys).join(
            partners.repartition(num_partitions, *keys).hint("merge"), list(keys)
        )

    if not overflow_rows:
        return sort_merge_join(routes, first_page_rows, run_context, "upload_id")
    first_pages = sort_merge_join(
        routes.filter(f"route_rank <= {page_size} OR route_rank IS NULL"),
        first_page_rows,
        run_context,
        "upload_id",
    )
    overflow = with_columns(
        routes.filter(f"route_rank > {page_size}"),
        _page=f"(route_rank - 1) DIV {page_size}",
    )
    page_context = (
        overflow.select("upload_id", "_page").distinct().join(run_context, "upload_id")
    )
    return first_pages.unionByName(
        sort_merge_join(
            overflow, overflow_rows, page_context, "upload_id", "_page"
        ).drop("_page")
    )


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a table with few rows per key across all cores, aligned with the store's buckets."""
    return rows.repartition(default_partition_count(rows.sparkSession), key)


def cogroup_by_key(key: str, /, **tables: DataFrame) -> DataFrame:
    """Cogroup tables with few rows per key in one shuffle, returning one row per key with an array per table."""
    packed = (
        rows.selectExpr(key, f"struct(* EXCEPT ({key})) AS {name}")
        for name, rows in tables.items()
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), packed)
    return aggregate_by(
        repartition_by_key(combined, key),
        [key],
        **{name: f"collect_list({name})" for name in tables},
    )


def filter_routes_by_uploads(routes: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the route rows whose ``upload_id`` is in ``uploads``."""
    return join_uploads(
        prefilter_by_key_hash(routes, "upload_id", uploads),
        uploads.select("upload_id"),
        "semi",
        sized_like=routes,
    )


def prefilter_by_uploads(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return a superset of the rows for ``uploads``. With few uploads, Parquet statistics let the scan skip the rest."""
    upload_ids = (
        uploads.select("upload_id").dropna().distinct().take(MAX_LISTED_KEYS + 1)
    )
    return (
        rows
        if len(upload_ids) > MAX_LISTED_KEYS
        else rows.filter(is_in("upload_id", (key for (key,) in upload_ids)))
    )


def semi_join_uploads(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the rows whose ``upload_id`` is in ``uploads``. Intended for tables with few rows per upload."""
    return rows.join(uploads.select("upload_id"), "upload_id", "semi")


def filter_part_by_uploads(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Filter any part of a run to ``uploads``. Parts with a ``row_no`` grow with the upload, so they may be skewed."""
    return (
        filter_routes_by_uploads(rows, uploads)
        if "row_no" in rows.columns
        else semi_join_uploads(rows, uploads)
    )


def prepare_for_skew_join(totals: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping keys to a potentially skewed table.

    AQE splits a skewed join only if both sides come directly from a shuffle, and Spark skips the
    shuffle for a side already partitioned by the join keys. A generator hides that partitioning.
    """
    return totals.selectExpr("inline(array(struct(*)))")
