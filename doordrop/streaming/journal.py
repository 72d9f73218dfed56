"""Exactly-once delivery from a stream to the batch steps that update a store.

Scores depend on quartiles and ranks over a whole report, and campaign lines must be counted however late
they arrive. Neither fits a streaming operator whose state is bounded by a watermark, so the stream only
applies row-level transformations and appends to a Parquet journal. The stored results serve as the state.

Each micro-batch is one *delivery*, with its own partition and a label that sorts after the store's last
committed label. Deliveries are processed in order, and each commit records its delivery's label. This way a
backlog is processed in bounded steps and a restart resumes at the first uncommitted delivery, without data
loss or duplicates. Committed deliveries are only reread through :meth:`Delivery.history`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doordrop.functions.sql import Sql, with_columns, is_in
from doordrop.sources.store import Store
from doordrop.sources.tables import Tables

_NUM_BUCKETS = 16


@dataclass(frozen=True)
class Delivery:
    """The rows of one micro-batch, and the journal up to and including that micro-batch."""

    label: str
    rows: DataFrame
    journal: DataFrame

    def history(self, keys: DataFrame) -> DataFrame:
        """Read only the journal buckets that the values in the single-column DataFrame ``keys`` hash to."""
        buckets = keys.selectExpr(_bucket(keys.columns[0])).distinct().collect()
        return self.journal.filter(
            is_in("bucket", (bucket for (bucket,) in buckets))
        ).drop("bucket")


def iter_pending_deliveries(
    stream_df: DataFrame, store: Store, filed_by: Sql = "0"
) -> Iterator[Delivery]:
    """Append all available data in ``stream_df`` to the journal, then yield deliveries not committed to ``store``.

    The caller must write each delivery's results in ``store.batch(delivery.label)``. ``filed_by`` is the bucketing
    key for history lookups. A new store gets a delivery even if there are no rows, so that its tables are created.
    """
    last_committed = store.last_delivery()
    # A sequence number keeps labels ordered even if the clock moves backwards between calls.
    sequence_no = f"{int(last_committed.partition('-')[0] or 0) + 1:09d}"
    path = (store.folder / "journal").path
    labelled_df = with_columns(
        stream_df,
        delivery=f"format_string('{sequence_no}-%015d', unix_millis(current_timestamp()))",
        bucket=_bucket(filed_by),
    )
    query = (
        labelled_df.writeStream.format("parquet")
        .partitionBy("delivery", "bucket")
        .option("checkpointLocation", (store.folder / "checkpoint").path)
        .trigger(availableNow=True)
        .start(path)
    )
    query.awaitTermination()
    journal_df = store.spark.read.schema(labelled_df.schema).parquet(path)
    # Spark has already listed the journal's committed files, so parse the labels from their paths to avoid a scan.
    pending_labels = {
        label
        for label in map(_parse_delivery_label, journal_df.inputFiles())
        if label > last_committed
    }
    for label in sorted(pending_labels) or ([] if last_committed else [sequence_no]):
        delivery_df = journal_df.filter(F.col("delivery") == label).drop(
            "delivery", "bucket"
        )
        yield Delivery(
            label,
            delivery_df,
            journal_df.filter(F.col("delivery") <= label).drop("delivery"),
        )


def iter_deliveries_by_reference(
    tables: Tables, table: str, store: Store
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(label, rows)`` from :func:`iter_pending_deliveries` for a table whose rows are too large to copy.

    The journal records only file paths and sizes, and the rows are read from the source files.
    """
    file_metadata_df = tables.stream(table).select(
        "_metadata.file_path", "_metadata.file_size"
    )
    for delivery in iter_pending_deliveries(file_metadata_df, store):
        # Safe to collect: this is the file list of one micro-batch, bounded by maxBytesPerTrigger.
        yield delivery.label, tables.spread(
            table, dict(delivery.rows.distinct().collect())
        )


def _parse_delivery_label(file: str) -> str:
    *_, delivery_folder, _bucket_folder, _file_name = file.split("/")
    return delivery_folder.removeprefix("delivery=")


def _bucket(key: Sql) -> Sql:
    return f"pmod(hash({key}), {_NUM_BUCKETS})"
