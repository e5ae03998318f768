"""Micro-batch sinks for the monitors, safe to retry.

Spark may run a micro-batch again after a failure, with the same batch id.
``SnapshotSink`` stores each batch's snapshot under its batch id, replacing
an earlier attempt, so the history never holds a batch twice.
``UpsertSink`` keeps one row per key and skips batch ids it already
stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.windows import flatten_window
from accesslens.sources.stores import ROWS, Store, path_exists, read_keyed_table, upsert_by_key
from accesslens.sources.versions import Change, VersionedStore

BATCH_COLUMN = "batch_id"
#: Versions of a keyed store that a running monitor leaves readable.
KEPT_VERSIONS = 10


def reshape(batch: DataFrame) -> DataFrame:
    """Flattens a window struct into trailing ``start_time``/``end_time`` columns."""
    return flatten_window(batch) if "window" in batch.columns else batch


class SnapshotSink:
    """Appends every micro-batch's rows, tagged with the batch id (a complete-mode history).

    File stores overwrite the ``batch_id=N`` partition, so a retried batch
    replaces itself. Document stores upsert on batch id and ``keys``.
    """

    def __init__(self, target: Store, keys: list[str] | None = None):
        self.target = target
        self.keys = keys or []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = reshape(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        if self.target.is_document_store:
            opts = self.target.writer_options()
            opts.update(
                {
                    "operationType": "replace",
                    "idFieldList": ",".join([BATCH_COLUMN, *self.keys]),
                    "upsertDocument": "true",
                }
            )
            rows.write.format("mongodb").options(**opts).mode("append").save()
            return
        (
            rows.write.format(self.target.fmt)
            .options(**self.target.options)
            .partitionBy(BATCH_COLUMN)
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .save(self.target.path)
        )


class UpsertSink:
    """Inserts or replaces each batch's rows on ``keys``; a batch id already stored is skipped.

    Rows and batch id become visible together, so a batch that fails while it
    is written leaves the store as it was and is stored whole when retried.
    """

    def __init__(self, spark: SparkSession, target: Store, keys: list[str]):
        self.spark = spark
        self.target = target
        self.keys = keys
        self.store = None if target.is_document_store else VersionedStore(spark, target.path, keep=KEPT_VERSIONS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.store is None:
            upsert_by_key(self.spark, reshape(batch), self.target, self.keys)
        else:
            self.store.update([Change(ROWS, reshape(batch), self.keys)], batch=batch_id)


STATUS_ALERTS = "status int, count bigint, start_time timestamp, end_time timestamp"
URL_ALERTS = "url string, count bigint, start_time timestamp, end_time timestamp"


def _read(spark: SparkSession, target: Store, schema: str | None) -> DataFrame:
    if not path_exists(spark, target.path):
        if schema is None:
            raise FileNotFoundError(target.path)
        return spark.createDataFrame([], schema)
    reader = spark.read.format(target.fmt)
    return (reader.schema(schema) if schema else reader).load(target.path)


def read_snapshots(spark: SparkSession, target: Store, schema: str | None = None) -> DataFrame:
    """The whole stored history, one row per alerting group and batch.

    ``schema`` (without ``batch_id``) gives an empty history when nothing
    was ever stored.
    """
    full = f"{schema}, {BATCH_COLUMN} bigint" if schema else None
    return _read(spark, target, full)


def last_snapshot(spark: SparkSession, target: Store, schema: str | None = None) -> DataFrame:
    """The rows of the most recent stored batch: the monitor's current alerts."""
    history = read_snapshots(spark, target, schema)
    latest = history.agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return history.join(latest, BATCH_COLUMN, "left_semi").drop(BATCH_COLUMN)


def read_upserted(spark: SparkSession, target: Store, schema: str | None = None) -> DataFrame:
    """The rows that an :class:`UpsertSink` keeps."""
    return read_keyed_table(spark, target, schema)
