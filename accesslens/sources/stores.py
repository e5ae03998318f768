"""Report and alert stores: a document store (MongoDB connector) or file tables.

A :class:`Store` names a Spark format and its options. ``mongodb`` uses the
MongoDB Spark connector (10.x option names); any file format (``parquet``,
``json``, ...) writes a folder.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.windows import utc_date_text, utc_hour
from accesslens.sources.versions import Change, VersionedStore


@dataclass(frozen=True)
class Store:
    fmt: str = "parquet"
    path: str | None = None
    uri: str | None = None
    database: str = "logs"
    collection: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_document_store(self) -> bool:
        return self.fmt == "mongodb"

    def writer_options(self) -> dict:
        opts = {}
        if self.is_document_store:
            if not self.uri or not self.collection:
                raise ValueError("a document store needs uri and collection")
            opts = {
                "connection.uri": self.uri,
                "database": self.database,
                "collection": self.collection,
            }
        opts.update(self.options)
        return opts


def write_report(df: DataFrame, target: Store, mode: str = "append") -> None:
    """Appends (or overwrites) a report. Appending again stores every row again."""
    writer = df.write.format(target.fmt).options(**target.writer_options()).mode(mode)
    if target.is_document_store:
        writer.save()
    else:
        writer.save(target.path)


def read_report(spark: SparkSession, target: Store, schema: str | None = None) -> DataFrame:
    """Reads a stored report back."""
    reader = spark.read.format(target.fmt).options(**target.writer_options())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load() if target.is_document_store else reader.load(target.path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Deletes a folder this library created earlier in the same run (staging only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep staging tables and stream checkpoints there, never on a
    machine-local disk. Only a session in local mode may leave it unset.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        getter = getattr(spark.sparkContext, "getCheckpointDir", None)
        found = getter() if getter else None
    if not found and spark.sparkContext.master.split("[")[0] == "local":
        found = tempfile.mkdtemp(prefix="accesslens-")  # one process, so all of it sees the folder
        spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return found.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder."""
    return f"{shared_dir(spark)}/accesslens/{name}-{uuid.uuid4().hex[:12]}"


ROWS = "rows"  # the one table of a keyed store


def upsert_by_key(spark: SparkSession, incoming: DataFrame, target: Store, keys: list[str]) -> None:
    """Inserts or replaces rows on ``keys`` (NULL equal to NULL); a rerun changes nothing.

    A document store upserts natively (replace on the key fields). A file
    store gets a new version in one step, see :mod:`accesslens.sources.versions`.
    """
    if target.is_document_store:
        opts = target.writer_options()
        opts.update({"operationType": "replace", "idFieldList": ",".join(keys), "upsertDocument": "true"})
        incoming.write.format("mongodb").options(**opts).mode("append").save()
        return
    VersionedStore(spark, target.path).update([Change(ROWS, incoming, keys)])


def read_keyed_table(spark: SparkSession, target: Store, schema: str | None = None) -> DataFrame:
    """The latest version of a keyed file store; ``schema`` is that of one that was never written."""
    return VersionedStore(spark, target.path).read(ROWS, schema=schema)


REQUEST_STORE_SCHEMA = (
    "file_name string, line_no bigint, ip string, timestamp timestamp, method string, "
    "url string, protocol string, status int, size int, date string, hour int"
)
REQUEST_STORE_COLUMNS = [field.split()[0] for field in REQUEST_STORE_SCHEMA.split(", ")]


def with_time_partitions(requests: DataFrame) -> DataFrame:
    """Adds ``date`` (yyyy-MM-dd) and ``hour`` (0-23) of the request time in UTC."""
    return requests.withColumns(
        {"date": utc_date_text(F.col("timestamp")), "hour": utc_hour(F.col("timestamp"))}
    )


def write_request_store(requests: DataFrame, path: str) -> None:
    """Stores parsed requests as Parquet partitioned by UTC date and hour.

    A file's rows replace what the store has of that file in the hours being
    written, so loading a file again never duplicates it. Rows of other files
    and other hours stay. Rows without a time go to the partition where both
    values are NULL.
    """
    spark = requests.sparkSession
    rows, staged = with_time_partitions(requests), []

    def stage(some: DataFrame) -> DataFrame:
        staged.append(scratch_path(spark, "request-staging"))
        some.write.parquet(staged[-1])
        return spark.read.schema(some.schema).parquet(staged[-1])

    if path_exists(spark, path):
        rows = stage(rows)
        hours = rows.select(F.col("date").alias("_date"), F.col("hour").alias("_hour")).distinct()
        files = rows.select(F.col("file_name").alias("_file")).distinct()
        stored = read_request_store(spark, path)
        same_hour = F.col("date").eqNullSafe(F.col("_date")) & F.col("hour").eqNullSafe(F.col("_hour"))
        kept = stored.join(hours, same_hour, "left_semi").join(
            files, F.col("file_name").eqNullSafe(F.col("_file")), "left_anti"
        )
        rows = rows.unionByName(stage(kept.select(*rows.columns)))
    (
        rows.write.partitionBy("date", "hour")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(path)
    )
    for folder in staged:
        remove_own_path(spark, folder)


def add_requests(requests: DataFrame, path: str) -> None:
    """Adds the lines that the request store does not have yet; stored rows are never touched.

    A line is known by its file name and number, whichever load brought it,
    so loads may split files and hours in any way and may be repeated. Copies
    of a line have the same time, so only the stored days between the load's
    first and last are searched.
    """
    spark = requests.sparkSession
    position = ["file_name", "line_no"]
    rows = with_time_partitions(requests).dropDuplicates(position)
    staging = None
    if path_exists(spark, path):
        staging = scratch_path(spark, "request-load")
        rows.write.parquet(staging)
        rows = spark.read.schema(rows.schema).parquet(staging)
        first, last = rows.agg(F.min("date"), F.max("date")).first()
        stored = read_request_store(spark, path).where(F.col("date").isNull() | F.col("date").between(first, last))
        rows = rows.join(stored.select(*position), position, "left_anti")
    rows.select(*REQUEST_STORE_COLUMNS).write.partitionBy("date", "hour").mode("append").parquet(path)
    if staging:
        remove_own_path(spark, staging)


def read_request_store(spark: SparkSession, path: str) -> DataFrame:
    """Reads the request store; filters on date and hour prune partitions."""
    return spark.read.schema(REQUEST_STORE_SCHEMA).parquet(path)
