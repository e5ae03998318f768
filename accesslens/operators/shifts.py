"""Lasting changes in a URL's traffic.

Each URL's requests per minute are cut into stretches of even traffic, so that
the likelihood of the counts gains more than every cut costs. The best cuts come
from dynamic programming over all minutes, many at a time; beginnings that can't
be best any more are dropped on the way. Spark counts and groups, and a task cuts the series
of one URL after the other: never more than one number for each minute.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.lineage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need numpy and pyarrow, but not this package

SHORTEST = 10
CUT_COST = 20.0
#: Costs closer than this are equal.
SAME = 1e-7
#: Stretches whose costs are computed at once, unless a single minute ends more of them.
AT_ONCE = 20_000
SHIFTS = pa.schema({"url": pa.string(), "minute": pa.int64(), "before": pa.float64(), "after": pa.float64()})


def best_cuts(counts: np.ndarray, shortest: int = SHORTEST, cut_cost: float = CUT_COST) -> list[int]:
    """Places where a series of counts is cut into stretches of at least ``shortest``.

    A stretch of m minutes with S requests costs -2 S ln(S / m). Of equally
    cheap ways the one with the fewest cuts is taken, then the earliest.
    """
    n, before = len(counts), np.concatenate(([0], np.cumsum(counts))).astype(float)
    if n < shortest:
        return []
    even = np.concatenate(([False], counts[1:] == counts[:-1], [False]))
    cheapest, previous = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    cheapest[0] = -cut_cost
    starts = np.zeros(1, np.int64)

    def cuts_to(end: int) -> list[int]:
        found = []
        while previous[end]:
            end = previous[end]
            found.append(int(end))
        return found[::-1]

    def earliest(equal: np.ndarray) -> int:
        return min(equal, key=lambda s: (len(way := cuts_to(s) + ([int(s)] if s else [])), way))

    # so many ends in a row don't depend on each other, as a stretch that ends there begins before all of them
    for first in range(shortest, n + 1, shortest):
        after = min(first + shortest, n + 1)
        step = max(1, AT_ONCE // len(starts))
        for low in range(first, after, step):
            ends = np.arange(low, min(low + step, after))
            size, total = ends[:, None] - starts, before[ends, None] - before[starts]
            costs = cheapest[starts] + cut_cost - 2 * total * np.log(np.maximum(total, 1) / np.maximum(size, 1))
            costs[size < shortest] = np.inf
            best = costs.min(axis=1)
            equal = costs <= best[:, None] + SAME
            cheapest[ends], previous[ends] = best, starts[equal.argmax(axis=1)]
            if np.count_nonzero(equal) > len(ends):
                for end, ways in zip(ends, equal):
                    previous[end] = earliest(starts[ways])
            if low == first:
                # a cut at the first end would serve all ends after this block better than these starts
                useless = (size[0] >= shortest) & (costs[0] - cut_cost > best[0] + SAME)
        # a cut between equal counts could be moved at a gain, unless the stretch before or after it is the shortest possible
        useless |= even[starts] & (previous[starts] != starts - shortest)
        starts = np.append(starts[~useless], np.arange(first, after))
    return cuts_to(n)


def url_traffic_shifts(minute_counts: DataFrame, shortest: int = SHORTEST, cut_cost: float = CUT_COST) -> DataFrame:
    """Per lasting change of a URL's traffic: url, start_time, and the mean requests a minute before and after.

    ``minute_counts`` has url, start_time and count for minutes with requests.
    Minutes in which no URL has any are left out of all series.
    """
    counts = materialize(minute_counts.select("url", "start_time", "count"))
    minutes = counts.select("start_time").distinct()
    minutes = materialize(minutes.withColumn("minute", (F.row_number().over(Window.orderBy("start_time")) - 1).cast("long")))
    n = minutes.count()

    # no way of cutting gains more than all requests of a URL in its shortest possible stretch
    gain = 2 * F.sum("count") * float(np.log(max(n, shortest) / shortest))
    busy = counts.groupBy("url").agg(gain.alias("_gain")).where(F.col("_gain") > cut_cost).select("url")
    series = counts.join(busy, "url", "left_semi").join(minutes, "start_time").select("url", "minute", "count")

    def shifts(rows: pa.Table) -> pa.Table:
        values = np.zeros(n, np.int64)
        values[rows["minute"].to_numpy()] = rows["count"].to_numpy()
        cuts = best_cuts(values, shortest, cut_cost)
        means = [float(part.mean()) for part in np.split(values, cuts)]
        urls = [rows["url"][0].as_py()] * len(cuts)
        return pa.table({"url": urls, "minute": cuts, "before": means[:-1], "after": means[1:]}, schema=SHIFTS)

    found = series.groupBy("url").applyInArrow(shifts, "url string, minute long, before double, after double")
    return found.join(minutes, "minute").select("url", "start_time", "before", "after")
