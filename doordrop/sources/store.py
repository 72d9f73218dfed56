"""Parquet result tables with atomic upserts by key.

Each job run appends a batch to every table, partitioned by a hash bucket of the key, then writes a commit marker::

    <store>/<table>/batch=<name>/bucket=<number>/*.parquet
    <store>/_commits/<number>.json

The latest marker lists the committed batches. For each key, readers see only the latest batch that lists it.
Files are never overwritten or deleted, so a failed job leaves the store unchanged and is safe to retry.
Key lookups rely on Spark's partition pruning.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doordrop.functions.sql import with_columns, is_in
from doordrop.operators.groups import prefilter_by_key_hash
from doordrop.operators.joins import MAX_LISTED_KEYS
from doordrop.session import (
    run_concurrently,
    default_partition_count,
    next_power_of_two,
)
from doordrop.sources.folders import Folder
from doordrop.sources.scratch import materialize, scratch_folder

BUCKETS_SETTING = "spark.doordrop.storeBuckets"

_COMMITS_DIR = "_commits"
_BATCH_COUNT_THRESHOLD = 200
_SORT_COLUMNS = (
    "route_rank",
    "part",
    "panel",
    "dimension",
    "place",
    "heading",
    "row_no",
)

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """Commit metadata: each table's ``batches``, oldest first, and the last streaming ``delivery`` they include."""

    key: Sequence[str]
    index: str
    buckets: int
    delivery: str = ""
    batches: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        """Add a ``bucket`` column from the first key column, using the same hash as Spark's shuffle."""
        return with_columns(rows, bucket=f"pmod(hash({self.key[0]}), {self.buckets})")


@dataclass(frozen=True)
class Snapshot:
    """A consistent view of all tables in a store as of one commit."""

    folder: Folder
    commit: Commit
    narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def only(self, keys: DataFrame) -> "Snapshot":
        """Filter the snapshot to rows whose first key column is in ``keys``, reading only the matching buckets.

        Small key sets become a pushed-down predicate, so Parquet statistics also skip data within each bucket.
        Large key sets use dynamic partition pruning. Batches that list none of the keys are skipped as well.
        """
        key, index = self.commit.key[0], self.commit.index
        typed_keys_df = keys.select(F.col(key).cast(self._schema(index)[key].dataType))
        bucketed_keys_df = self.commit.with_bucket(typed_keys_df.dropna().distinct())
        key_rows = bucketed_keys_df.take(MAX_LISTED_KEYS + 1)
        if len(key_rows) > MAX_LISTED_KEYS:
            snapshot = replace(
                self,
                narrow=partial(_filter_by_keys, key, materialize(bucketed_keys_df)),
            )
        else:
            condition = " AND ".join(
                is_in(name, {row[name] for row in key_rows}) for name in ("bucket", key)
            )
            snapshot = replace(self, narrow=lambda rows: rows.filter(condition))
        return (
            snapshot._without_idle_batches()
            if len(self._batches(index)) > 1
            else snapshot
        )

    def read(self, table: str) -> DataFrame:
        """Return the current rows of a table."""
        return self._current(table, self._batches(table))

    def salvage(self, table: str) -> DataFrame:
        """Return the current rows of a table, skipping batches whose folders are missing."""
        missing_batches = self._lost(table)
        return self._current(
            table,
            [name for name in self._batches(table) if name not in missing_batches],
        )

    def last_batch(self) -> dict[str, DataFrame]:
        """Return the rows written by the latest batch, keyed by table name."""
        name = self._batches(self.commit.index)[-1]
        return {
            table: self._current(table, [name])
            for table, names in self.commit.batches.items()
            if name in names
        }

    def _without_idle_batches(self) -> "Snapshot":
        index = self.commit.index
        indexed_batches = set(self._batches(index)) - self._lost(index)
        index_df = self.narrow(
            _read_batches(
                self.folder, index, sorted(indexed_batches), self._schema(index)
            )
        )
        unmatched_batches = indexed_batches - {
            row.batch for row in index_df.select("batch").distinct().collect()
        }
        batches = {
            table: [name for name in names if name not in unmatched_batches]
            for table, names in self.commit.batches.items()
        }
        return replace(self, commit=replace(self.commit, batches=batches))

    def _lost(self, table: str) -> set[str]:
        return {
            name
            for name in self._batches(table)
            if not _batch_folder(self.folder, table, name).exists()
        }

    def _batches(self, table: str) -> list[str]:
        if table not in self.commit.batches:
            raise FileNotFoundError(
                f"No table {table!r} has been committed to {self.folder.path}."
            )
        return self.commit.batches[table]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self.commit.schemas[table])

    def _current(self, table: str, batches: Sequence[str]) -> DataFrame:
        index, key = self.commit.index, self.commit.key
        rows = self.narrow(
            _read_batches(self.folder, table, batches, self._schema(table))
        )
        if newer_batches := [
            name for name in self._batches(index) if batches and name > batches[0]
        ]:
            index_df = self.narrow(
                _read_batches(self.folder, index, newer_batches, self._schema(index))
            )
            newer_keys_df = index_df.selectExpr(
                *(f"{name} AS _newer_{name}" for name in (*key, "batch"))
            )
            is_replaced = " AND ".join(
                [*(f"{name} = _newer_{name}" for name in key), "batch < _newer_batch"]
            )
            # Both join inputs are direct scans, so adaptive query execution can split skewed keys.
            rows = rows.join(newer_keys_df, F.expr(is_replaced), "anti")
        return rows.drop("batch", "bucket")


class Store:
    """A set of tables that share a key. Each batch replaces the rows for the keys in its ``index`` table.

    Supports a single writer and any number of concurrent readers. Overlapping writers conflict on the same commit
    marker: the later one raises ``FileExistsError`` instead of masking the other's results, and can be retried.
    """

    def __init__(
        self, folder: Folder, key: Sequence[str] = ("upload_id",), index: str = "jobs"
    ):
        self.spark = folder.spark
        self.folder = folder
        self.key = tuple(key)
        self.index = index

    @contextmanager
    def batch(
        self, delivery: str | None = None, replaces_all: bool = False
    ) -> Iterator["Batch"]:
        """Yield a batch whose tables are committed atomically if the block exits without an error."""
        latest = _read_latest_commit(self.folder)
        version = (
            int(latest.batches[latest.index][-1][1:].partition("-")[0]) + 1
            if latest
            else 1
        )
        base = (
            latest
            if latest and not replaces_all
            else Commit(self.key, self.index, _bucket_count(self.spark))
        )
        batch = Batch(self, f"b{version:09d}-{uuid4().hex[:8]}", base)
        yield batch
        if self.index not in batch.tables:
            raise ValueError(f"A batch must list its keys in the table {self.index!r}.")
        commit = replace(
            base,
            delivery=delivery or (latest.delivery if latest else ""),
            batches=base.batches
            | {
                table: [*base.batches.get(table, ()), batch.name]
                for table in batch.tables
            },
            schemas=base.schemas
            | {table: rows.schema.jsonValue() for table, rows in batch.tables.items()},
        )
        (self.folder / _COMMITS_DIR).publish_text(
            f"b{version:09d}.json", json.dumps(asdict(commit))
        )
        if len(commit.batches[self.index]) > _BATCH_COUNT_THRESHOLD:
            _LOG.warning(
                "%s has over %d batches; compact it to keep reads fast.",
                self.folder.path,
                _BATCH_COUNT_THRESHOLD,
            )

    def is_empty(self) -> bool:
        return _read_latest_commit(self.folder) is None

    def last_delivery(self) -> str:
        """Return the label of the last committed streaming delivery, or an empty string if there is none."""
        latest = _read_latest_commit(self.folder)
        return latest.delivery if latest else ""

    def snapshot(self) -> Snapshot:
        latest = _read_latest_commit(self.folder)
        if latest is None:
            raise FileNotFoundError(
                f"Nothing has been committed to {self.folder.path}."
            )
        return Snapshot(self.folder, latest)

    def read(self, table: str) -> DataFrame:
        """Return the current rows of a table."""
        return self.snapshot().read(table)

    def only(self, keys: DataFrame) -> Snapshot:
        """Return the latest snapshot filtered to ``keys``. See :meth:`Snapshot.only`."""
        return self.snapshot().only(keys)

    def lookup(self, value: object) -> Snapshot:
        """Return the latest snapshot filtered to one value of the first key column."""
        return self.only(self.spark.range(1).select(F.lit(value).alias(self.key[0])))

    def compact(self) -> None:
        """Rewrite the current rows as a single batch, using the currently configured bucket count."""
        if not self.is_empty():
            snapshot = self.snapshot()
            with self.batch(replaces_all=True) as batch:
                batch.write_all(
                    **{table: snapshot.read(table) for table in snapshot.commit.schemas}
                )


@dataclass(frozen=True)
class Batch:
    """The tables that one job run writes to a store on top of the ``base`` commit."""

    store: Store
    name: str
    base: Commit
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def folder(self, name: str) -> Folder:
        """Return this batch's folder for the table or other output called ``name``."""
        return _batch_folder(self.store.folder, name, self.name)

    def write(self, table: str, rows: DataFrame, clustered: bool = False) -> DataFrame:
        """Write a table and read it back. Each file is sorted by key, then by any ``_SORT_COLUMNS`` present.

        Rows are first rebalanced by bucket, splitting large buckets, to avoid every task writing a file to
        every bucket. Set ``clustered`` to skip this shuffle when the rows come directly from a store table
        or are already hash-partitioned by the key with a power-of-two partition count.
        """
        bucketed_df = self.base.with_bucket(rows)
        sort_columns = [
            "bucket",
            *self.store.key,
            *(name for name in _SORT_COLUMNS if name in rows.columns),
        ]
        sorted_df = (
            bucketed_df if clustered else bucketed_df.hint("rebalance", "bucket")
        ).sortWithinPartitions(*sort_columns)
        sorted_df.write.option("compression", "zstd").partitionBy("bucket").parquet(
            self.folder(table).path
        )
        self.tables[table] = _read_batches(
            self.store.folder, table, [self.name], rows.schema
        ).drop("batch", "bucket")
        return self.tables[table]

    def write_all(
        self, /, clustered: bool | Sequence[str] = (), **tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently. ``clustered`` names the clustered tables, or is ``True`` for all."""
        clustered_tables = tables if clustered is True else clustered or ()
        writes = (
            partial(self.write, table, rows, table in clustered_tables)
            for table, rows in tables.items()
        )
        return dict(
            zip(tables, run_concurrently(self.store.spark, *writes), strict=True)
        )


def open_store(spark: SparkSession, output_dir: str, name: str) -> Store:
    """Open an existing store in ``output_dir``, using the key and index table from its latest commit."""
    folder = Folder(spark, str(output_dir)) / name
    latest = Store(folder).snapshot().commit
    return Store(folder, latest.key, latest.index)


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the root folder for a job's stores: ``output_dir`` if set, otherwise a new scratch folder."""
    return (
        Folder(spark, str(output_dir))
        if output_dir
        else scratch_folder(spark) / f"output-{uuid4().hex}"
    )


def _bucket_count(spark: SparkSession) -> int:
    return next_power_of_two(
        int(spark.conf.get(BUCKETS_SETTING, None) or default_partition_count(spark))
    )


def _read_latest_commit(folder: Folder) -> Commit | None:
    commits_folder = folder / _COMMITS_DIR
    name = commits_folder.last_name()
    return Commit(**json.loads(commits_folder.read_text(name))) if name else None


def _batch_folder(folder: Folder, table: str, batch: str) -> Folder:
    return folder / table / f"batch={batch}"


def _read_batches(
    folder: Folder, table: str, batches: Sequence[str], schema: StructType
) -> DataFrame:
    partitioned_schema = (
        StructType(list(schema)).add("batch", "string").add("bucket", "integer")
    )
    reader = folder.spark.read.schema(partitioned_schema).option(
        "basePath", (folder / table).path
    )
    return reader.parquet(
        *(_batch_folder(folder, table, name).path for name in batches)
    )


def _filter_by_keys(key: str, wanted: DataFrame, rows: DataFrame) -> DataFrame:
    # Dynamic partition pruning needs a filter on the build side. The fixed bucket count bounds the broadcast.
    buckets_df = wanted.select("bucket").filter("bucket >= 0").distinct()
    pruned_df = rows.join(F.broadcast(buckets_df), "bucket", "semi")
    return (
        prefilter_by_key_hash(pruned_df, key, wanted)
        .join(wanted.select(key), key, "semi")
        .select(rows.columns)
    )
