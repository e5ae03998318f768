"""Loading the input tables of one folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.functions.parsing import account
from accesslens.operators.parse import parse_access_log
from accesslens.sources.topic import TopicSource

LINES = "access_lines"
TOPIC = "topic_messages"
ALERT_DOCS = "alert_docs"
REPORT_DOCS = "report_docs"
LOGIN_LINES = "login_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped log lines: file_name, line_no, value (repeated shipments included)."""
    return table(spark, data_dir, LINES)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed request table of every shipped line, repeats kept."""
    return parse_access_log(lines(spark, data_dir))


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed requests of the account servers, each with the account that was given."""
    lines = table(spark, data_dir, LOGIN_LINES)
    return parse_access_log(lines.withColumn("account", account(lines["value"])))


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, TOPIC)


def topic_source(spark: SparkSession, data_dir: str) -> TopicSource:
    """The stored topic table as a file topic a stream can subscribe to.

    A table stored as one file is picked out of its folder by name; a table
    stored as a folder of part files is the topic folder itself.
    """
    path = table_path(data_dir, TOPIC)
    if is_directory(spark, path):
        return TopicSource(fmt="parquet", path=path)
    return TopicSource(fmt="parquet", path=data_dir.rstrip("/"), file_glob=f"{TOPIC}.parquet")


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
