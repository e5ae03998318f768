"""Client visits: a client's requests until a silence longer than the gap.

The batch plan never gathers a client's requests in one task, so a crawler
sending a third of all traffic costs no more than anyone else:

1. requests collapse to counts per (ip, second, url), and to distinct
   (ip, second) times;
2. times are cut into fixed time chunks per client; one window pass per
   chunk finds the starts inside it and summarises the chunk, so a task
   holds at most one row per second of a chunk;
3. a window over the one-row-per-chunk summaries carries the previous time
   and the latest start across chunk edges, and one join brings them back;
4. the counts join back on (ip, second) and aggregate per (ip, session start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.lineage import materialize
from accesslens.operators.reports import timed_aggregate

DEFAULT_GAP_SECONDS = 30 * 60
DEFAULT_CHUNK_SECONDS = 60 * 60


def assign_sessions(
    rows: DataFrame, gap_seconds: int, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Adds ``session_start`` to rows with ``ip`` and ``timestamp`` (repeated times allowed).

    A row starts a session when the client's previous time is more than
    ``gap_seconds`` earlier, or when there is none; equal times share a
    session.

    One window pass per (ip, time chunk) finds the starts inside each chunk
    and a summary per chunk: its first and last time and its last inner
    start. A window over the summaries (one row per chunk) decides whether
    each chunk's first row starts a session and which start is carried in
    from earlier chunks; one join brings that back, and a running maximum
    gives every row its session start.
    """
    chunk_seconds = max(chunk_seconds, gap_seconds + 1)
    gap = F.lit(gap_seconds * 1_000_000)
    micros = F.unix_micros("timestamp")
    chunked = rows.withColumn("_chunk", F.floor(micros / F.lit(chunk_seconds * 1_000_000)))
    in_chunk = Window.partitionBy("ip", "_chunk")
    by_time = in_chunk.orderBy("timestamp")
    previous = F.lag("timestamp").over(by_time)
    inner_start = previous.isNotNull() & (micros - F.unix_micros(previous) > gap)
    scanned = chunked.withColumns(
        {"_first": previous.isNull(), "_inner_start": F.when(inner_start, F.col("timestamp"))}
    )

    by_chunk = Window.partitionBy("ip").orderBy("_chunk")
    summary = scanned.groupBy("ip", "_chunk").agg(
        F.min("timestamp").alias("_chunk_first"),
        F.max("timestamp").alias("_chunk_last"),
        F.max("_inner_start").alias("_chunk_inner"),
    )
    prev_last = F.lag("_chunk_last").over(by_chunk)
    first_starts = prev_last.isNull() | (
        F.unix_micros("_chunk_first") - F.unix_micros(prev_last) > gap
    )
    carried = summary.withColumn("_first_starts", first_starts).withColumn(
        "_chunk_latest",
        F.coalesce("_chunk_inner", F.when(F.col("_first_starts"), F.col("_chunk_first"))),
    ).select(
        "ip",
        "_chunk",
        "_first_starts",
        F.max("_chunk_latest")
        .over(by_chunk.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried"),
    )

    start_here = F.when(
        F.col("_inner_start").isNotNull() | (F.col("_first") & F.col("_first_starts")),
        F.col("timestamp"),
    )
    running = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = scanned.join(carried, ["ip", "_chunk"], "left")
    return joined.withColumn(
        "session_start", F.coalesce(F.max(start_here).over(running), F.col("_carried"))
    ).drop("_chunk", "_first", "_inner_start", "_first_starts", "_carried")


def client_sessions(
    requests: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """One row per visit: first and last request time, requests and distinct URLs.

    A visit starts at a client's first request and at every request more than
    ``gap_seconds`` after the previous one. Requests without a time or a
    client address are left out.

    Requests are counted per (ip, time, url) and stored once. Sessions are
    assigned over the distinct (ip, time) pairs only, so a chunk's window
    holds at most one row per second of the chunk however many requests or
    URLs a client sends; the counts then join back on (ip, time), which
    spreads a busy client over many tasks.
    """
    rows = requests.where(F.col("ip") != "")
    hits = materialize(timed_aggregate(rows, ["ip", "timestamp", "url"], [F.count(F.lit(1)).alias("_hits")]))
    times = materialize(hits.select("ip", "timestamp").distinct())
    starts = assign_sessions(times, gap_seconds, chunk_seconds)
    return (
        hits.join(starts, ["ip", "timestamp"])
        .groupBy("ip", "session_start")
        .agg(
            F.max("timestamp").alias("session_end"),
            F.sum("_hits").alias("requests"),
            F.countDistinct("url").alias("urls"),
        )
    )
