"""Shared steps: staged tables, joins with a checked side, ranks and word patterns."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.plans.tables import table
from accesslens.sources.stores import remove_own_path, scratch_path

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Most rows of a lookup table that every executor gets a copy of.
BROADCAST_ROWS = 100_000

#: Makes Spark delete a query's shuffle files when the query ends, not when the driver happens to collect garbage.
CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents")


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Queries that end in here leave no shuffle files, which nobody reads once the result is stored."""
    usual = spark.conf.get(CLEANUP_OPTION)
    spark.conf.set(CLEANUP_OPTION, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_OPTION, usual)


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new shared folder for tables that nobody needs afterwards."""
    path = scratch_path(spark, name)
    try:
        yield path
    finally:
        remove_own_path(spark, path)


def stage(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``df`` written once as a Parquet table in the shared checkpoint folder, or in ``folder``, and read back.

    What follows reads the stored rows, so random row orders are fixed from
    here on and a lost executor never repeats the work before this point.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else scratch_path(spark, name)
    with shuffles_deleted(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_in_buckets(df: DataFrame, name: str, column: str, folder: str | None = None) -> DataFrame:
    """Like :func:`stage`, with equal values of ``column`` in one bucket, so that joins on it leave these rows where they are.

    Buckets are known through a table's name alone. The name is dropped at once; the files stay.
    """
    spark = df.sparkSession
    table_name = f"staged_{uuid.uuid4().hex}"
    path = f"{folder}/{name}" if folder else scratch_path(spark, name)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffles_deleted(spark):
        df.write.bucketBy(buckets, column).option("path", path).option("compression", "zstd").saveAsTable(table_name)
    stored = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return stored


def numbered_rows(docs: DataFrame) -> DataFrame:
    """Stored rows of ``docs`` as a struct ``_doc``, each with a number of its own, ``_row``."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return stage(docs.select(F.struct(*columns).alias("_doc"), F.monotonically_increasing_id().alias("_row")), "numbered-rows")


def lookup_join(rows: DataFrame, lookup: DataFrame, condition, how: str = "left") -> DataFrame:
    """Join with a staged lookup table, copied to every executor only if it is small.

    Beyond ``BROADCAST_ROWS`` rows Spark joins by shuffle and splits hot keys itself.
    """
    small = lookup.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(lookup) if small else lookup, condition, how)


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_position(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """``df`` with each row's place (from 0) in a total order, computed in parallel.

    Rows are sorted across partitions; a row's place is its place in its
    partition plus the sizes of the partitions before it.
    """
    in_partition = F.monotonically_increasing_id()
    ranked = stage(
        df.orderBy(*order).withColumns(
            {
                "_part": F.shiftright(in_partition, 33),
                "_row": in_partition.bitwiseAND(F.lit((1 << 33) - 1)),
            }
        ),
        "ranked",
    )
    before, offsets = 0, []
    for part, n in sorted(ranked.groupBy("_part").count().collect()):
        offsets.append((part, before))
        before += n
    starts = df.sparkSession.createDataFrame(offsets, "_part long, _start long")
    return (
        ranked.join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_start") + F.col("_row"))
        .drop("_part", "_row", "_start")
    )
