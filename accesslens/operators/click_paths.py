"""Frequent click paths: pages that many visitors open one after the other.

Paths are grown step by step. A path can only be frequent if its beginning is,
so each round counts only paths that begin with a frequent one of the round
before. There is no limit on length.

A usual visit is one row with all its steps, so its paths are told apart within
the row, and only their counts are shuffled. A busy client's requests are never
gathered in one task: a row holds a short stretch of such a visit, and the few
steps that follow in later stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.products import url_path
from accesslens.operators.lineage import materialize
from accesslens.operators.reports import timed_aggregate
from accesslens.operators.sessions import DEFAULT_GAP_SECONDS, assign_sessions

VISIT = ["ip", "session_start"]
#: Steps of later stretches that a row of a busy visit has at first; longer paths double them.
LATER_STEPS = 8
#: Visits of more pages are spread over tasks by the stretch.
BUSY_STEPS = 10_000


def short_stretches(rows: DataFrame, gap_seconds: int) -> DataFrame:
    """``rows`` (ip, timestamp, page) as one row for each client and ``gap_seconds`` of time: first and last time, and ``pages`` by time, then by page.

    No pause within such a stretch is longer than the gap, so it is part of one visit.
    """
    stretch = F.floor(F.unix_micros("timestamp") / max(gap_seconds * 1_000_000, 1)).alias("_stretch")
    opened = F.collect_set(F.when(F.col("page").isNotNull(), F.struct("timestamp", "page")))
    pages = F.sort_array(opened)["page"].alias("pages")
    return timed_aggregate(rows, ["ip", stretch], [F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), pages])


def stretches_of_visits(stretches: DataFrame, gap_seconds: int) -> DataFrame:
    """Each of the ``stretches`` with its visit: ip, session_start, timestamp, pages; and a row without pages if it has a later time."""
    first = F.struct(F.col("first").alias("timestamp"), "pages")
    last = F.struct(F.col("last").alias("timestamp"), F.lit(None).cast("array<string>").alias("pages"))
    times = F.array_compact(F.array(first, F.when(F.col("last") > F.col("first"), last)))
    return assign_sessions(stretches.select("ip", F.inline(times)), gap_seconds)


def new_steps(rows: DataFrame) -> DataFrame:
    """``rows`` without pages that are equal to the one just before in the same row."""
    return rows.withColumn("pages", F.filter("pages", lambda page, i: ~F.get("pages", i - 1).eqNullSafe(page)))


def whole_visits(stretches: DataFrame) -> DataFrame:
    """``stretches`` as one row for each visit, in the form of :func:`with_later_steps`."""
    in_order = F.sort_array(F.collect_list(F.struct("timestamp", "pages")))
    visits = new_steps(stretches.groupBy(*VISIT).agg(F.flatten(in_order["pages"]).alias("pages")))
    return visits.select(*VISIT, F.col("pages").alias("steps"), F.size("pages").alias("own"), F.lit(False).alias("busy"))


def with_later_steps(stretches: DataFrame, n: int) -> DataFrame:
    """Rows (ip, session_start, steps, own, busy): the ``own`` steps of a stretch and the next ``n`` of the visit.

    The first page of a stretch is no new step if the visit's stretch before ended with it.
    """
    by_time = Window.partitionBy(*VISIT).orderBy("timestamp")
    edges = stretches.select(*VISIT, "timestamp", F.slice("pages", 1, n + 1).alias("_first"), F.element_at("pages", -1).alias("_last"), F.size("pages").alias("_size"))
    goes_on = F.lag("_last").over(by_time).eqNullSafe(F.get("_first", F.lit(0)))
    edges = edges.withColumn("_skip", goes_on.cast("int")).where("_size > _skip")
    edges = edges.withColumn("_first", F.slice("_first", F.col("_skip") + 1, F.lit(n)))
    later = F.slice(F.flatten(F.collect_list("_first").over(by_time.rowsBetween(1, n))), 1, n)
    edges = edges.select(*VISIT, "timestamp", "_skip", (F.col("_size") - F.col("_skip")).alias("own"), later.alias("_later"))
    own = F.slice("pages", F.col("_skip") + 1, F.col("own"))
    return stretches.join(edges, [*VISIT, "timestamp"]).select(*VISIT, F.concat(own, "_later").alias("steps"), "own", F.lit(True).alias("busy"))


def paths_of(stretches: DataFrame, length: int) -> DataFrame:
    """Each row's different paths of ``length`` steps that begin among its own steps, and each without its last step."""
    last = F.least("own", F.size("steps") - (length - 1))
    path = lambda start, n: F.array_join(F.slice("steps", start, F.lit(n)), "\n")
    paths = F.transform(F.sequence(F.lit(1), last), lambda i: F.struct(path(i, length).alias("click_path"), path(i, length - 1).alias("beginning")))
    listed = stretches.where(last >= 1).select(*VISIT, F.sort_array(paths).alias("paths"))
    repeated = lambda path, i: F.get("paths", i - 1)["click_path"].eqNullSafe(path["click_path"])
    return listed.select(*VISIT, F.inline(F.filter("paths", lambda path, i: ~repeated(path, i))))


def visited_paths(stretches: DataFrame, length: int, beginnings: DataFrame | None) -> DataFrame:
    """Each visit's different paths of ``length`` steps that begin with one of ``beginnings``.

    Only the rows of a busy visit can have the same path, so only their paths are compared across tasks.
    """

    def known(some: DataFrame) -> DataFrame:
        paths = paths_of(some, length)
        return (paths if beginnings is None else paths.join(beginnings, "beginning", "left_semi")).select("click_path", *VISIT)

    return known(stretches.where("not busy")).union(known(stretches.where("busy")).distinct())


def frequent_click_paths(requests: DataFrame, min_share: float = 0.01, gap_seconds: int = DEFAULT_GAP_SECONDS, hidden: str = "/static/") -> DataFrame:
    """Click paths of two or more steps in at least ``min_share`` of all visits: click_path, steps, visits, share.

    ``requests`` has each request once. Pages are URLs up to their first '?';
    requests without a URL or under ``hidden`` are no steps, but keep a visit going.
    """
    page = url_path(F.col("url"))
    shown = F.when((F.col("url") != "") & ~page.startswith(hidden), page)
    rows = requests.where(F.col("ip") != "").select("ip", "timestamp", shown.alias("page"))
    visits = materialize(stretches_of_visits(materialize(short_stretches(rows, gap_seconds)), gap_seconds))
    sizes = materialize(visits.groupBy(*VISIT).agg(F.sum(F.array_size("pages")).alias("size")))
    total = sizes.count()
    busy = materialize(sizes.where(F.col("size") > BUSY_STEPS).select(*VISIT))
    opened = visits.where(F.array_size("pages") > 0)
    whole = materialize(whole_visits(opened.join(busy, VISIT, "left_anti")))
    parts = materialize(new_steps(opened.join(busy, VISIT, "left_semi")))

    ahead, length = LATER_STEPS, 1
    stretches = whole.union(materialize(with_later_steps(parts, ahead)))
    found, beginnings = None, None
    while True:
        visited = visited_paths(stretches, length, beginnings)
        paths = materialize(visited.groupBy("click_path").agg(F.count("*").alias("visits")).where(F.col("visits") >= min_share * total))
        if length > 1:
            report = paths.select("click_path", F.lit(length).alias("steps"), "visits", (F.col("visits") / F.lit(total)).alias("share"))
            found = report if found is None else found.union(report)
            if paths.isEmpty():
                return found
        length, beginnings = length + 1, paths.select(F.col("click_path").alias("beginning"))
        if length > ahead + 1:
            ahead *= 2
            stretches = whole.union(materialize(with_later_steps(parts, ahead)))
