"""Approximate reports over the full log, each a mergeable sketch of bounded size.

Sketches are built per task and merged, so memory per group does not grow
with the number of requests, and a hot group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.reports import aggregate_where

# Log2 of the theta sketch's nominal entries: exact up to 4096 distinct
# values per group, then a relative standard error of about 1/sqrt(4096).
DISTINCT_LG_ENTRIES = 12
# Rank error 1/accuracy of the quantile sketch.
QUANTILE_ACCURACY = 1000
# Items the frequent-items sketch tracks; its count error is a few parts in
# ten thousand of all rows.
HEAVY_ITEMS_TRACKED = 10000


def approx_distinct_clients_per_url(
    requests: DataFrame, lg_entries: int = DISTINCT_LG_ENTRIES
) -> DataFrame:
    """Estimated distinct client addresses and exact requests per readable URL.

    A theta sketch per URL holds the client hashes exactly until it has
    ``2**lg_entries`` of them and samples beyond that, so the many URLs with
    few clients are counted exactly and memory per URL stays bounded. (A
    HyperLogLog register array would misjudge tiny groups whose hashes
    collide, and costs its full size for every URL.)
    """
    rows = requests.where(F.col("ip") != "")
    clients = F.theta_sketch_estimate(F.theta_sketch_agg("ip", lg_entries)).cast("long")
    aggs = [clients.alias("clients"), F.count(F.lit(1)).alias("requests")]
    return aggregate_where(rows, ["url"], aggs, F.col("url") != "")


def approx_size_quantiles(
    requests: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact row count and estimated size percentiles per status; values occur in the data."""
    rows = requests.where(F.col("status").isNotNull() & F.col("size").isNotNull())
    grouped = rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("size", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return grouped.select(
        "status", "n", *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(names)]
    )


def approx_heavy_urls(
    requests: DataFrame,
    share: float = 0.01,
    items_tracked: int = HEAVY_ITEMS_TRACKED,
) -> DataFrame:
    """URLs ('' included) with more than ``share`` of all requests, in one sketch pass.

    One global aggregate counts the rows and builds a frequent-items sketch
    per task; the merged sketch reports candidates whose estimate exceeds
    three quarters of ``share``, which keeps every URL above ``share`` and
    drops every URL at or below half of it.
    """
    cutoff = 0.75 * share
    k = int(1 / cutoff) + 1
    summary = requests.agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("approx_top_k", F.col("url"), F.lit(k), F.lit(items_tracked)).alias("top"),
    )
    items = summary.select("n", F.explode("top").alias("item"))
    return items.where(F.col("item.count") > F.col("n") * cutoff).select(
        F.col("item.item").alias("url"),
        F.col("item.count").cast("long").alias("count"),
        (F.col("item.count") / F.col("n")).alias("share"),
    )
