"""The log topic: Kafka in production, or a folder of message files as a test transport.

A topic source is described by a :class:`TopicSource`. Both transports give
the same columns as Spark's Kafka source: ``key``, ``value`` (binary),
``topic``, ``partition``, ``offset`` and ``timestamp``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOPIC_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, key binary, value binary, topic string"
)


@dataclass(frozen=True)
class TopicSource:
    """Where messages come from.

    ``fmt='kafka'``: ``topic`` on ``bootstrap_servers``. ``fmt='text'``: a
    folder of plain log files, one message per line (new files are new
    messages; offsets are unknown). Any other format is a folder of message
    files (``path``) with the topic columns, optionally narrowed to file
    names matching ``file_glob``.
    """

    fmt: str = "kafka"
    topic: str = "log"
    bootstrap_servers: str | None = None
    path: str | None = None
    file_glob: str | None = None
    options: dict = field(default_factory=dict)

    def kafka_options(self, earliest: bool) -> dict:
        if not self.bootstrap_servers:
            raise ValueError("a Kafka topic source needs bootstrap_servers")
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers, "subscribe": self.topic}
        if earliest:
            opts["startingOffsets"] = "earliest"
        opts.update(self.options)
        return opts

    def file_options(self) -> dict:
        opts = dict(self.options)
        if self.file_glob:
            opts["pathGlobFilter"] = self.file_glob
        return opts


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Subscribes to the topic as a stream.

    A Kafka subscription without ``startingOffsets`` sees only new messages;
    a checkpoint keeps the position across restarts. ``maxOffsetsPerTrigger``
    and ``minPartitions`` can be passed through ``options``.
    """
    if source.fmt == "kafka":
        return spark.readStream.format("kafka").options(**source.kafka_options(False)).load()
    if source.fmt == "text":
        lines = spark.readStream.options(**source.file_options()).option("lineSep", "\n").text(source.path)
        return lines_as_messages(lines, source.topic)
    reader = spark.readStream.schema(TOPIC_SCHEMA).format(source.fmt).options(**source.file_options())
    return reader.load(source.path)


#: Line numbers of a file that one task numbers when lines are stored as a file topic.
BLOCK_LINES = 100_000


def lines_as_messages(lines: DataFrame, topic: str) -> DataFrame:
    """Text lines in the topic's columns: the line as the value, the read time as broker time."""
    return lines.select(
        F.lit(0).alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def read_topic_history(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Everything the topic holds, from the earliest offset of every partition, as a table."""
    if source.fmt == "kafka":
        return spark.read.format("kafka").options(**source.kafka_options(True)).load()
    reader = spark.read.schema(TOPIC_SCHEMA).format(source.fmt).options(**source.file_options())
    return reader.load(source.path)


def log_messages(lines: DataFrame, partitions: int = 1) -> DataFrame:
    """Turns log lines into topic messages: value is the line's UTF-8 bytes plus '\\n', no key.

    Every line of one file gets the same topic partition. Lines are sent as
    they are, junk included.
    """
    partition = F.pmod(F.xxhash64("file_name"), F.lit(partitions)).cast("int")
    return lines.select(
        partition.alias("partition"),
        "file_name",
        "line_no",
        F.lit(None).cast("binary").alias("key"),
        F.concat(F.col("value"), F.lit("\n")).cast("binary").alias("value"),
    )


def in_sending_order(messages: DataFrame) -> DataFrame:
    """One task sends all of a file, by line number: a broker numbers messages as they arrive."""
    return messages.repartition("file_name").sortWithinPartitions("file_name", "line_no")


def publish_lines(lines: DataFrame, target: TopicSource, partitions: int = 1) -> None:
    """Backfills stored log lines into the topic so the live monitors can replay them.

    Kafka receives ``key``, ``value`` and an explicit ``partition``. A file
    topic gets one folder per partition with the messages' offsets, assigned
    in line order within each file's partition.
    """
    messages = log_messages(lines, partitions)
    if target.fmt == "kafka":
        opts = {"kafka.bootstrap.servers": target.bootstrap_servers, "topic": target.topic}
        opts.update(target.options)
        in_sending_order(messages).select("partition", "key", "value").write.format("kafka").options(**opts).save()
        return
    numbered = numbered_messages(messages, target.topic)
    numbered.write.mode("append").format(target.fmt).options(**target.options).save(target.path)


def numbered_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Assigns gap-free offsets per partition, files in name order, lines in line order.

    The order is computed with a two-level prefix count (lines per block of
    line numbers, then a running sum over blocks), so a large file is numbered
    and written by many tasks.
    """
    block = ["partition", "file_name", "_block"]
    messages = messages.withColumn("_block", F.floor(F.col("line_no") / BLOCK_LINES))
    per_block = messages.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("partition").orderBy("file_name", "_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bases = per_block.withColumn("_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    ranked = messages.withColumn("_pos", F.row_number().over(Window.partitionBy(*block).orderBy("line_no")) - 1)
    return ranked.join(bases, block).select(
        "partition",
        (F.col("_base") + F.col("_pos")).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        "key",
        "value",
        F.lit(topic).alias("topic"),
    )
