"""Exact per-group quantiles, ranks and running sums that tolerate data skew.

Most uploads hold a few hundred routes, but one national report can hold a third of the table. A window
function suits the former but would put all of the latter into one task. :func:`apply_by_group_size` counts
the rows per group first, then runs the same transformation with the strategy that fits each size:

* :class:`SingleTaskStrategy` shuffles regular groups once, then uses windows within each partition.
* :class:`DistributedStrategy` never collects an oversized group into a single task.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doordrop.functions.sql import (
    Sql,
    array,
    with_columns,
    literal,
    to_columns,
    aggregate_by,
)
from doordrop.session import next_power_of_two
from doordrop.sources.scratch import materialize, materialize_with_metrics

MAX_GROUP_ROWS_SETTING = "spark.doordrop.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000
# A table with a few narrow rows per oversized group is broadcast up to this many groups.
MAX_BROADCAST_GROUPS = 20_000

_PREFILTER_BUCKETS = 1 << 22
_TASK_WAVES = 4
_MAX_DISTRIBUTED_GROUPS = 16
# A route takes a few KB while it is scored or rendered, and a task should sort its routes without spilling.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 15_000, 100_000
_MIN_TASKS, _MAX_TASKS = 8, 500_000

# Maps all doubles to fewer than 400,000 order-preserving log-scale buckets, each with a relative width of about 0.4%.
_VALUE_BUCKET = "bigint(signum(_value) * log1p(abs(_value)) * 256)"


class GroupStrategy(ABC):
    """Interface for operations that depend on all rows of a group."""

    def __init__(self, key: str):
        self.key = key

    @abstractmethod
    def attach(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Join ``lookup``, which has at most one narrow row per group."""

    @abstractmethod
    def pin(self, rows: DataFrame) -> DataFrame:
        """Materialize expensive rows if multi-pass operations would otherwise recompute them."""

    @abstractmethod
    def regroup(self, rows: DataFrame, position: str) -> DataFrame:
        """Repartition numbered rows if needed, so that writing by group avoids a small file per task and group."""

    @abstractmethod
    def with_aggregates(self, rows: DataFrame, **aggregates: Sql) -> DataFrame:
        """Add group-level aggregates to every row."""

    @abstractmethod
    def quantiles(
        self,
        rows: DataFrame,
        values: Mapping[str, Sql],
        probabilities: Sequence[float],
        **aggregates: Sql,
    ) -> DataFrame:
        """Return one row per group, with ``aggregates`` and an array for each of ``values``.

        The array holds the linearly interpolated quantiles of the non-null values at ``probabilities``.
        It is null if all values are null.
        """

    @abstractmethod
    def with_quantiles(
        self,
        rows: DataFrame,
        values: Mapping[str, Sql],
        probabilities: Sequence[float],
        **aggregates: Sql,
    ) -> DataFrame:
        """Add the group's :meth:`quantiles` and ``aggregates`` to every row."""

    @abstractmethod
    def with_rank(
        self,
        rows: DataFrame,
        name: str,
        order: Sequence[Sql],
        within: Sequence[str] = (),
        row_id: str | None = None,
    ) -> DataFrame:
        """Number each group's rows from 1 by ascending ``order``, which must have no ties.

        Also adds ``group_size``. ``within`` lists additional partition columns. For wide rows, pass a
        ``row_id`` column that is unique in the group, to keep the other columns out of the sort.
        """

    @abstractmethod
    def with_running_sums(
        self,
        rows: DataFrame,
        sums: Mapping[str, Sql],
        order: Sequence[Sql],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add running sums of non-null amounts, including the current row, by ascending ``order``."""


def apply_by_group_size(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame, GroupStrategy], DataFrame],
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    sized_like: DataFrame | None = None,
    needed: DataFrame | None = None,
) -> DataFrame:
    """Apply ``prepare`` and ``transform`` to regular and oversized groups separately, and union the results.

    ``prepare`` is a row-level step, such as cleaning. ``key`` must not be null. Group sizes are computed
    eagerly, by a job that reads only that column. If ``rows`` is expensive to compute, pass a cheap DataFrame
    with at least as many rows per key as ``sized_like``. If ``transform`` keeps only the groups listed in
    another DataFrame, pass that as ``needed`` to drop the rest before they are prepared and shuffled.
    """
    spark = rows.sparkSession
    group_sizes = (rows if sized_like is None else sized_like).groupBy(key).count()
    is_oversized = f"count > {get_max_group_rows(spark)}"
    oversized_sizes, (regular_row_count, oversized_group_count) = (
        materialize_with_metrics(
            group_sizes,
            keep=is_oversized,
            ordinary_rows=f"coalesce(sum(IF({is_oversized}, 0, count)), 0)",
            oversized_groups=f"count_if({is_oversized})",
        )
    )

    def transform_regular_groups(regular_rows: DataFrame) -> DataFrame:
        num_partitions = choose_partition_count(spark, regular_row_count)
        # Cleaned rows are cheaper to shuffle, but a small table's scan has too little parallelism to clean first.
        if num_partitions < _TASK_WAVES * spark.sparkContext.defaultParallelism:
            return transform(
                prepare(regular_rows.repartition(num_partitions, key)),
                SingleTaskStrategy(key),
            )
        return transform(
            prepare(regular_rows).repartition(num_partitions, key),
            SingleTaskStrategy(key),
        )

    regular_rows = rows if needed is None else prefilter_by_key_hash(rows, key, needed)
    if not oversized_group_count:
        return transform_regular_groups(regular_rows)
    distributed = DistributedStrategy(
        key, oversized_sizes.select(key), oversized_group_count
    )
    regular_rows = regular_rows.join(distributed.groups, key, "anti")
    if needed is not None and needed.join(distributed.groups, key, "semi").isEmpty():
        return transform_regular_groups(regular_rows)
    oversized = transform(
        prepare(rows.join(distributed.groups, key, "semi")), distributed
    )
    return (
        transform_regular_groups(regular_rows).unionByName(oversized)
        if regular_row_count
        else oversized
    )


def prefilter_by_key_hash(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Drop nearly all rows whose ``key`` isn't in ``wanted``, without shuffling ``rows``.

    Only the keys' hash buckets are broadcast, so the broadcast size is bounded. Hash collisions cause
    false positives, so an exact join must follow.
    """
    bucket = f"pmod(hash({key}), {_PREFILTER_BUCKETS})"
    keys = wanted.select(F.col(key).cast(rows.schema[key].dataType))
    buckets = keys.selectExpr(f"{bucket} AS _wanted_bucket").distinct()
    return rows.join(F.broadcast(buckets), F.expr(f"{bucket} = _wanted_bucket"), "semi")


def choose_partition_count(spark: SparkSession, rows: int) -> int:
    """Choose a partition count that balances uneven groups over a few task waves while avoiding tiny tasks.

    The count is a power of two, so the partitions align with the buckets of any store.
    """
    num_partitions = min(
        _TASK_WAVES * spark.sparkContext.defaultParallelism, rows // _MIN_TASK_ROWS
    )
    return next_power_of_two(
        min(max(num_partitions, rows // _MAX_TASK_ROWS, _MIN_TASKS), _MAX_TASKS)
    )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


class SingleTaskStrategy(GroupStrategy):
    """Strategy for groups known to fit in one task."""

    def attach(self, rows, lookup):
        return rows.join(lookup, self.key)

    def pin(self, rows):
        return rows

    def regroup(self, rows, position):
        return rows

    def with_aggregates(self, rows, **aggregates):
        window = f"OVER (PARTITION BY {self.key})"
        return with_columns(
            rows, **{name: f"{sql} {window}" for name, sql in aggregates.items()}
        )

    def quantiles(self, rows, values, probabilities, **aggregates):
        # Grouped `percentile` serializes a hash map per group, which dominates the cost for small groups.
        sorted_arrays = {
            name: f"sort_array(collect_list(double({sql})))"
            for name, sql in values.items()
        }
        groups = aggregate_by(rows, [self.key], **sorted_arrays, **aggregates)
        return with_columns(
            groups,
            **{name: _quantiles_of_array(name, probabilities) for name in values},
        )

    def with_quantiles(self, rows, values, probabilities, **aggregates):
        # A window copies its results into every row, and a scalar is much smaller than a single-element array.
        percentile_arg = literal(
            [float(p) for p in probabilities]
            if len(probabilities) > 1
            else float(probabilities[0])
        )
        percentiles = {
            name: f"percentile({sql}, {percentile_arg})" for name, sql in values.items()
        }
        result = self.with_aggregates(rows, **percentiles, **aggregates)
        return (
            result
            if len(probabilities) > 1
            else with_columns(result, **{name: f"array({name})" for name in values})
        )

    def with_rank(self, rows, name, order, within=(), row_id=None):
        rank_window = Window.partitionBy(self.key, *within).orderBy(*_to_columns(order))
        group_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {
                name: F.row_number().over(rank_window).cast("long"),
                "group_size": F.count("*").over(group_window),
            }
        )

    def with_running_sums(self, rows, sums, order, within=()):
        running_window = (
            Window.partitionBy(self.key, *within)
            .orderBy(*_to_columns(order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return rows.withColumns(
            {
                name: F.sum(F.expr(sql)).over(running_window)
                for name, sql in sums.items()
            }
        )


class DistributedStrategy(GroupStrategy):
    """Strategy for groups of any size. Only per-bucket and per-partition totals are combined in one task."""

    def __init__(self, key: str, groups: DataFrame, group_count: int):
        super().__init__(key)
        self._group_count = group_count
        self.groups = self._join_side(groups)

    def attach(self, rows, lookup):
        return rows.join(
            self._join_side(lookup.join(self.groups, self.key, "semi")), self.key
        )

    def pin(self, rows):
        return materialize(rows)

    def regroup(self, rows, position):
        if self._group_count <= _MAX_DISTRIBUTED_GROUPS:
            return rows
        return rows.repartition(
            self.key, F.expr(f"{position} DIV {get_max_group_rows(rows.sparkSession)}")
        )

    def with_aggregates(self, rows, **aggregates):
        totals = materialize(aggregate_by(rows, [self.key], **aggregates))
        return rows.join(self._join_side(totals), self.key)

    def quantiles(self, rows, values, probabilities, **aggregates):
        groups = aggregate_by(rows, [self.key], _rows="count(*)", **aggregates).drop(
            "_rows"
        )
        return groups.join(
            self._select_quantiles(rows, values, probabilities), self.key, "left"
        )

    def with_quantiles(self, rows, values, probabilities, **aggregates):
        enriched = self.with_aggregates(rows, **aggregates) if aggregates else rows
        if not values:
            return enriched
        quantiles = materialize(self._select_quantiles(rows, values, probabilities))
        return enriched.join(self._join_side(quantiles), self.key, "left")

    def with_rank(self, rows, name, order, within=(), row_id=None):
        keys = [self.key, *within]
        if row_id:
            sort_keys = {f"_order_{index}": expr for index, expr in enumerate(order)}
            ranks = self.with_rank(
                rows.select(*keys, row_id, *to_columns(sort_keys)),
                name,
                list(sort_keys),
                within,
            )
            return rows.join(ranks.drop(*sort_keys), [*keys, row_id])
        partitioned = _range_partition(rows, [*keys, *order])
        partition_stats = aggregate_by(
            partitioned, [*keys, "_slice"], _rows="count(*)", _first="min(_position)"
        )
        offsets = partition_stats.selectExpr(
            *keys,
            "_slice",
            f"{_exclusive_prefix_sum('_rows', keys, '_slice')} - _first + 1 AS _offset",
            f"sum(_rows) OVER (PARTITION BY {', '.join(keys)}) AS group_size",
        )
        ranked = partitioned.join(materialize(offsets), [*keys, "_slice"])
        return ranked.selectExpr(
            *rows.columns, f"_offset + _position AS {name}", "group_size"
        )

    def with_running_sums(self, rows, sums, order, within=()):
        keys = [self.key, *within]
        partitioned = _range_partition(rows, [*keys, *order])
        partition_totals = aggregate_by(
            partitioned,
            [*keys, "_slice"],
            **{name: f"sum({sql})" for name, sql in sums.items()},
        )
        offsets = partition_totals.selectExpr(
            *keys,
            "_slice",
            *(
                f"{_exclusive_prefix_sum(name, keys, '_slice')} AS _{name}_before"
                for name in sums
            ),
        )
        local_sums = SingleTaskStrategy(self.key).with_running_sums(
            partitioned, sums, order, [*within, "_slice"]
        )
        return local_sums.join(offsets, [*keys, "_slice"]).selectExpr(
            *rows.columns, *(f"_{name}_before + {name} AS {name}" for name in sums)
        )

    def _join_side(self, lookup: DataFrame) -> DataFrame:
        """Broadcast ``lookup`` if there are few groups; otherwise rely on AQE to split the skewed join."""
        return (
            F.broadcast(lookup) if self._group_count <= MAX_BROADCAST_GROUPS else lookup
        )

    def _select_quantiles(
        self, rows: DataFrame, values: Mapping[str, Sql], probabilities: Sequence[float]
    ) -> DataFrame:
        """Compute quantiles in two passes, without sorting or shuffling most of the values.

        The first pass builds a histogram to find the few buckets that contain the required
        positions. The second sorts only the distinct values in those buckets.
        """
        series_keys = [self.key, "_column"]
        bucket_keys = [*series_keys, "_bucket"]
        bucketed_values = (
            rows.selectExpr(
                self.key,
                f"posexplode({array(f'double({sql})' for sql in values.values())}) AS (_column, _value)",
            )
            .filter("_value IS NOT NULL")
            .withColumn("_bucket", F.expr(_VALUE_BUCKET))
        )
        histogram = with_columns(
            aggregate_by(
                bucketed_values,
                bucket_keys,
                _rows="count(*)",
                _varied="min(_value) < max(_value)",
            ),
            _start=_exclusive_prefix_sum("_rows", series_keys, "_bucket"),
            _size=f"sum(_rows) OVER (PARTITION BY {', '.join(series_keys)})",
        )
        target_buckets = materialize(
            histogram.filter(
                f"size({_quantile_positions_between('_start', '_start + _rows', probabilities)}) > 0"
            )
        )
        value_counts = aggregate_by(
            bucketed_values.join(self._join_side(target_buckets), bucket_keys),
            [*bucket_keys, "_start", "_size", "_value"],
            _copies="count(*)",
        )
        oversized_buckets = target_buckets.filter(
            f"_varied AND _rows > {get_max_group_rows(rows.sparkSession)}"
        )
        bucket_strategy = (
            SingleTaskStrategy(self.key) if oversized_buckets.isEmpty() else self
        )
        running_counts = bucket_strategy.with_running_sums(
            value_counts, {"_through": "_copies"}, ["_value"], bucket_keys[1:]
        )
        positions = _quantile_positions_between(
            "_start + _through - _copies", "_start + _through", probabilities
        )
        values_by_position = aggregate_by(
            running_counts.selectExpr(
                *series_keys, "_size", "_value", f"explode({positions}) AS _at"
            ),
            [*series_keys, "_size"],
            _values="map_from_entries(collect_list(struct(_at, _value)))",
        )
        quantiles = with_columns(
            values_by_position,
            _quantiles=_interpolate_quantiles("_values", "_size", probabilities),
        )
        return aggregate_by(
            quantiles,
            [self.key],
            **{
                name: f"first(_quantiles) FILTER (WHERE _column = {index})"
                for index, name in enumerate(values)
            },
        )


def _to_columns(exprs: Sequence[Sql]) -> list[Column]:
    return [F.expr(expr) for expr in exprs]


def _range_partition(rows: DataFrame, order: Sequence[Sql]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID and consecutive positions within each partition.

    Spark samples the range boundaries, so the result is materialized to give all readers the same partitioning.
    """
    sorted_rows = rows.repartitionByRange(*_to_columns(order)).sortWithinPartitions(
        *_to_columns(order)
    )
    return materialize(
        with_columns(
            sorted_rows,
            _slice="spark_partition_id()",
            _position="monotonically_increasing_id()",
        )
    )


def _exclusive_prefix_sum(amount: str, keys: Sequence[str], order: str) -> Sql:
    return f"""coalesce(sum({amount}) OVER (
        PARTITION BY {", ".join(keys)} ORDER BY {order}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"""


def _quantile_positions_between(
    start: Sql, end: Sql, probabilities: Sequence[float]
) -> Sql:
    """Build an array of the positions in ``[start, end)`` needed for the quantiles of ``_size`` values."""
    positions = array(
        f"{round_fn}({literal(float(p))} * (_size - 1))"
        for p in probabilities
        for round_fn in ("floor", "ceil")
    )
    return f"filter(array_distinct({positions}), at -> at >= {start} AND at < {end})"


def _interpolate_quantiles(
    values: str, size: Sql, probabilities: Sequence[float]
) -> Sql:
    """Interpolate quantiles from position-indexed ``values``, using the same arithmetic as Spark's ``percentile``."""
    low = f"{values}[floor(at)]"
    high = f"{values}[ceil(at)]"
    positions = array(f"{literal(float(p))} * ({size} - 1)" for p in probabilities)
    interpolated = f"(ceil(at) - at) * {low} + (at - floor(at)) * {high}"
    return f"transform({positions}, at -> IF({low} = {high}, {low}, {interpolated}))"


def _quantiles_of_array(sorted_array: str, probabilities: Sequence[float]) -> Sql:
    return f"IF(size({sorted_array}) > 0, {_interpolate_quantiles(sorted_array, f'size({sorted_array})', probabilities)}, NULL)"
