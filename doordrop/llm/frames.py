"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from doordrop.functions.sql import Sql, to_columns
from doordrop.operators.joins import SaltedJoin
from doordrop.sources.folders import Folder
from doordrop.sources.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 16 << 20

# A scan can't split a Parquet row group, and input smaller than _TASK_BYTES isn't worth a separate task.
_ROW_GROUP_BYTES = 16 << 20
_TASK_BYTES = 256 << 10


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(_table_path(spark, data_dir, table).path)


def read_texts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning if it is too small for the scan to split."""
    size_bytes = _table_path(spark, data_dir, table).size()
    n_partitions = min(spark.sparkContext.defaultParallelism, size_bytes // _TASK_BYTES)
    df = read_table(spark, data_dir, table)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < _ROW_GROUP_BYTES
        else df
    )


def _table_path(spark: SparkSession, data_dir: str, table: str) -> Folder:
    return Folder(spark, str(data_dir)) / f"{table}.parquet"


def isolate_columns(
    rows: DataFrame, /, **inputs: Sql
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Give the caller's columns temporary aliases to avoid name collisions with intermediate columns.

    Returns the DataFrame with ``inputs`` added, and a function ``restore(result_df, **outputs)`` that selects
    the original columns followed by the outputs. An output replaces an original column of the same name.
    """
    original_names = {
        f"_carried_{index}": name for index, name in enumerate(rows.columns)
    }

    def restore(result_df: DataFrame, /, **outputs: Sql) -> DataFrame:
        restored_cols = []
        for alias, name in original_names.items():
            name = name.lower() if name.lower() in outputs else name
            restored_cols.append(F.expr(outputs.pop(name, alias)).alias(name))
        return result_df.select(*restored_cols, *to_columns(outputs))

    return rows.select("*", *to_columns(inputs)).toDF(*original_names, *inputs), restore


def uniform(*keys: Sql) -> Sql:
    """Hash ``keys`` to a uniform pseudorandom value in [0, 1) that is deterministic across task retries."""
    return f"(shiftrightunsigned(xxhash64({', '.join(keys)}), 11) / {1 << 53})"


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample ``max_rows`` rows by the hash of ``key``, or return all rows if the input is within the limit."""
    row_count = rows.count()
    if row_count <= max_rows:
        return rows
    oversampled_df = rows.filter(f"{uniform(key)} < {(2 * max_rows + 100) / row_count}")
    return oversampled_df.orderBy(F.expr(uniform(key)), key).limit(max_rows)


def attach(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    spread_by: Sql | None = None,
    rows_per_key: str | None = None,
    known_bytes: int | None = None,
) -> DataFrame:
    """Join a materialized lookup table with one row per key, broadcasting it if small to avoid shuffling ``rows``.

    Above ``MAX_BROADCAST_BYTES``, both sides are shuffled. If the join key may be skewed, pass ``spread_by`` to salt
    the join with its hash. ``rows_per_key`` names a ``lookup_df`` column of per-key row counts, avoiding a recount.
    Passing the lookup table's size as ``known_bytes`` skips the job that measures it.
    """
    if (
        _size_in_bytes(lookup_df) if known_bytes is None else known_bytes
    ) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), key, how)
    if spread_by is None:
        return rows.join(lookup_df, key, how)
    salted_join = (
        SaltedJoin(key, lookup_df, row_count=f"sum({rows_per_key})")
        if rows_per_key
        else SaltedJoin(key, rows)
    )
    return salted_join(rows, lookup_df, spread_by, how)


def write_and_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left", **options: Sql
) -> DataFrame:
    """Materialize and :func:`attach` a lookup table, measuring its size during the write to avoid an extra job."""
    materialized_df, (size_bytes,) = materialize_with_metrics(
        lookup_df, bytes=total_bytes(lookup_df)
    )
    return attach(rows, materialized_df, key, how, known_bytes=size_bytes, **options)


def total_bytes(df: DataFrame) -> Sql:
    """Build the aggregate expression that estimates table size for the broadcast decision in :func:`attach`."""
    column_sizes = (
        (
            "8"
            if isinstance(field.dataType, NumericType)
            else f"octet_length(to_json(array({field.name})))"
        )
        for field in df.schema
    )
    return f"coalesce(sum(16L + {' + '.join(column_sizes)}), 0)"


def _size_in_bytes(df: DataFrame) -> int:
    return df.selectExpr(total_bytes(df)).first()[0]
