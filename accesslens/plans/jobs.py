"""Command-line entry points, one per job, for ``spark-submit``.

Examples::

    spark-submit --py-files accesslens.zip accesslens/plans/jobs.py product-ranking \\
        --source hdfs:///logs/ --target-format mongodb --uri mongodb://mongo:27017 \\
        --collection products_count

    spark-submit ... accesslens/plans/jobs.py error-burst-monitor \\
        --bootstrap-servers kafka:9092 --topic log --target-format mongodb \\
        --uri mongodb://mongo:27017 --collection streamErreur --checkpoint hdfs:///chk/errors

Batch jobs append their report to the target store; monitors run until
stopped (or, with ``--once``, until everything available has been read).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from accesslens.operators import reports as R
from accesslens.operators.loads import refresh_ranking, stored_ranking
from accesslens.operators.parse import parse_access_log
from accesslens.sources.logs import read_lines
from accesslens.plans.replays import run_both_monitors
from accesslens.sources.stores import Store, add_requests, read_request_store, write_report, write_request_store
from accesslens.sources.topic import TopicSource, publish_lines, read_topic_history
from accesslens.sources.versions import VersionedStore
from accesslens.streaming import monitors as M
from accesslens.streaming.incident_board import incident_monitor


def build_session(name: str) -> SparkSession:
    spark = SparkSession.builder.appName(name).getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def store_from(args) -> Store:
    return Store(fmt=args.target_format, path=args.target, uri=args.uri, collection=args.collection)


def topic_from(args) -> TopicSource:
    return TopicSource(
        fmt=args.topic_format,
        topic=args.topic,
        bootstrap_servers=args.bootstrap_servers,
        path=args.topic_path,
        file_glob=args.topic_glob,
        options={"startingOffsets": args.starting_offsets} if args.starting_offsets else {},
    )


def read_requests(spark: SparkSession, args):
    """Typed requests: parsed from log lines, or read from a stored request table."""
    if args.source_format == "requests":
        return read_request_store(spark, args.source)
    return parse_access_log(read_lines(spark, args.source, args.source_format))


def preview_requests(requests, args) -> None:
    """Prints the first parsed lines, if asked for."""
    if args.preview_lines > 0:
        requests.show(args.preview_lines, truncate=False)


def product_ranking_job(args) -> None:
    spark = build_session("product-ranking")
    requests = read_requests(spark, args)
    preview_requests(requests, args)
    ranking = R.product_ranking(requests, args.marker).select("Name", "ID", "count")
    preview(ranking, args.preview)
    write_report(ranking, store_from(args))


def status_matrix_job(args) -> None:
    spark = build_session("status-matrix")
    requests = read_requests(spark, args)
    preview_requests(requests, args)
    statuses = [int(s) for s in args.statuses.split(",")] if args.statuses else None
    matrix = R.status_matrix(requests, statuses)
    counts = [c for c in matrix.columns if c.startswith("status_")]
    docs = matrix.select(
        F.struct(F.col("start_time").alias("start"), F.col("end_time").alias("end")).alias("window"),
        *[F.col(c).alias(c.removeprefix("status_")) for c in counts],
    )
    preview(matrix, args.preview)
    write_report(docs, store_from(args))


def preview(report, rows: int) -> None:
    """Prints the first rows of a sorted report to the console (0 prints nothing)."""
    if rows > 0:
        report.show(rows, truncate=False)


def monitor_job(args, monitor) -> None:
    spark = build_session(args.command)
    M.use_disk_backed_state(spark)
    trigger = M.AVAILABLE_NOW if args.once else args.trigger
    query = monitor(
        spark,
        topic_from(args),
        store_from(args),
        args.checkpoint,
        trigger,
        output_mode=args.output_mode,
        watermark=args.watermark,
        keyed=args.keyed,
    )
    if args.once:
        M.run_until_drained(query)
    else:
        query.awaitTermination()


def store_requests_job(args) -> None:
    spark = build_session("store-requests")
    write_request_store(parse_access_log(read_lines(spark, args.source, args.source_format, numbered=True)), args.target)


def load_requests_job(args) -> None:
    """Adds the lines that a request store does not have yet."""
    spark = build_session("load-requests")
    requests = parse_access_log(read_lines(spark, args.source, args.source_format, numbered=True))
    preview_requests(requests, args)
    add_requests(requests, args.target)


def refresh_ranking_job(args) -> None:
    """Counts newly shipped log lines into a lasting product ranking; ``--load`` names them, so a rerun is safe."""
    spark = build_session("refresh-ranking")
    store = VersionedStore(spark, args.target)
    refresh_ranking(store, read_lines(spark, args.source, args.source_format, numbered=True), args.load)
    preview(stored_ranking(store).orderBy(F.desc("count"), "url"), args.preview)


def incident_monitor_job(args) -> None:
    """Keeps alerts, incidents and overloads current in a versioned store."""
    spark = build_session("incident-monitor")
    M.use_disk_backed_state(spark)
    query = incident_monitor(spark, topic_from(args), args.target, args.checkpoint, M.AVAILABLE_NOW if args.once else args.trigger)
    if args.once:
        M.run_until_drained(query)
    else:
        query.awaitTermination()


def backfill_job(args) -> None:
    spark = build_session("log-backfill")
    lines = read_lines(spark, args.source, args.source_format, numbered=True)
    publish_lines(lines, topic_from(args), args.partitions)


def replay_alerts_job(args) -> None:
    """Runs both monitors over all that the topic holds, after publishing ``--source`` if given.

    A rerun on the same checkpoint goes on where the monitors were; give no
    ``--source`` then, or its lines are published once more.
    """
    spark = build_session("replay-alerts")
    M.use_disk_backed_state(spark)
    if args.source:
        publish_lines(read_lines(spark, args.source, args.source_format, numbered=True), topic_from(args))
    run_both_monitors(spark, topic_from(args), store_from(args), args.checkpoint)


def history_job(args) -> None:
    """Writes every message the topic holds, with its key and value as text."""
    spark = build_session("topic-history")
    text = {c: F.col(c).cast("string") for c in ("key", "value")}
    write_report(read_topic_history(spark, topic_from(args)).withColumns(text), store_from(args))


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="accesslens")
    sub = top.add_subparsers(dest="command", required=True)

    def with_target(p):
        p.add_argument("--target-format", default="parquet")
        p.add_argument("--target")
        p.add_argument("--uri")
        p.add_argument("--collection")

    def with_source(p):
        p.add_argument("--source", required=True)
        p.add_argument("--source-format", default="text", choices=["text", "parquet", "requests"])
        p.add_argument("--preview", type=int, default=0, help="print this many report rows")
        p.add_argument("--preview-lines", type=int, default=0, help="print this many parsed lines")

    def with_topic(p):
        p.add_argument("--topic", default="log")
        p.add_argument("--topic-format", default="kafka")
        p.add_argument("--bootstrap-servers")
        p.add_argument("--topic-path")
        p.add_argument("--topic-glob", help="file-name pattern inside --topic-path")
        p.add_argument("--starting-offsets", help="where a first run on Kafka starts: earliest, latest or offsets as JSON")

    p = sub.add_parser("product-ranking")
    with_source(p)
    with_target(p)
    p.add_argument("--marker", default="products")

    p = sub.add_parser("status-matrix")
    with_source(p)
    with_target(p)
    p.add_argument("--statuses", help="comma-separated statuses; discovered when omitted")

    for name, default_trigger in (("error-burst-monitor", "2 minutes"), ("hot-url-monitor", None)):
        p = sub.add_parser(name)
        with_topic(p)
        with_target(p)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--trigger", default=default_trigger)
        p.add_argument("--once", action="store_true")
        p.add_argument("--watermark", help="how late a request may come, like '10 minutes'; without it all state is kept")
        p.add_argument("--output-mode", default="complete", choices=["complete", "update", "append"])
        p.add_argument("--keyed", action="store_true", help="keep one row per alert instead of every snapshot")

    p = sub.add_parser("store-requests")
    with_source(p)
    p.add_argument("--target", required=True)

    p = sub.add_parser("load-requests")
    with_source(p)
    p.set_defaults(preview_lines=5)
    p.add_argument("--target", required=True)

    p = sub.add_parser("refresh-ranking")
    with_source(p)
    p.add_argument("--target", required=True)
    p.add_argument("--load", required=True, help="a name for these lines; a load that is stored already changes nothing")

    p = sub.add_parser("incident-monitor")
    with_topic(p)
    p.add_argument("--target", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="1 minute")
    p.add_argument("--once", action="store_true")

    p = sub.add_parser("replay-alerts")
    with_topic(p)
    with_target(p)
    p.set_defaults(starting_offsets="earliest")
    p.add_argument("--source", help="log files to publish first")
    p.add_argument("--source-format", default="text", choices=["text", "parquet"])
    p.add_argument("--checkpoint", required=True)

    p = sub.add_parser("topic-history")
    with_topic(p)
    with_target(p)

    p = sub.add_parser("backfill")
    with_source(p)
    p.set_defaults(preview=0)
    with_topic(p)
    p.add_argument("--partitions", type=int, default=1)
    return top


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    if args.command == "product-ranking":
        product_ranking_job(args)
    elif args.command == "status-matrix":
        status_matrix_job(args)
    elif args.command == "error-burst-monitor":
        monitor_job(args, M.error_burst_monitor)
    elif args.command == "hot-url-monitor":
        monitor_job(args, M.hot_url_monitor)
    elif args.command == "store-requests":
        store_requests_job(args)
    elif args.command == "load-requests":
        load_requests_job(args)
    elif args.command == "refresh-ranking":
        refresh_ranking_job(args)
    elif args.command == "incident-monitor":
        incident_monitor_job(args)
    elif args.command == "replay-alerts":
        replay_alerts_job(args)
    elif args.command == "topic-history":
        history_job(args)
    elif args.command == "backfill":
        backfill_job(args)


if __name__ == "__main__":
    main()
