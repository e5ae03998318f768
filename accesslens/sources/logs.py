"""Reading shipped log files: raw text files or a table of (file_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES_SCHEMA = "file_name string, line_no bigint, value string"


def read_text_lines(spark: SparkSession, path: str, line_sep: str = "\n", numbered: bool = True) -> DataFrame:
    """Scans text log files, one row per line, with the file and 1-based line number.

    Lines split on ``line_sep`` only, so a carriage return stays in the value.
    Numbers need a second scan and a join; without them (``numbered=False``)
    ``line_no`` is NULL and the log is read once. Files are read in parallel splits; line numbers come from each split's
    position (row ids are consecutive inside a task) plus the line counts of
    the earlier splits of the same file, one small aggregate per split.
    """
    text = spark.read.option("lineSep", line_sep).text(path)
    if not numbered:
        return text.select(
            F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), "value"
        )
    raw = (
        text.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
            "value",
        )
    )
    splits = raw.groupBy("file_name", "_split").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return raw.join(offsets, ["file_name", "_split"]).select(
        "file_name",
        (F.col("_row") - F.col("_first_row") + F.col("_before") + 1).alias("line_no"),
        "value",
    )


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads an already scanned line table (file_name, line_no, value) from Parquet."""
    return spark.read.parquet(path).select("file_name", "line_no", "value")


def read_lines(spark: SparkSession, path: str, fmt: str = "text", numbered: bool = False) -> DataFrame:
    """Log lines from text files (``fmt='text'``), with line numbers on request, or from a Parquet line table."""
    if fmt == "text":
        return read_text_lines(spark, path, numbered=numbered)
    if fmt == "parquet":
        return read_line_table(spark, path)
    raise ValueError(f"unknown log source format {fmt!r}")


def write_text_logs(lines: DataFrame, path: str) -> None:
    """Writes a line table back out as text files, one folder per original file name.

    Each original file's lines go to one task in line order, so every written
    file keeps its line order.
    """
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select(F.regexp_replace("file_name", "[^A-Za-z0-9._-]", "_").alias("source"), "value")
        .write.partitionBy("source")
        .option("lineSep", "\n")
        .mode("overwrite")
        .text(path)
    )
