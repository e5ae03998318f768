"""Per-URL traffic baselines that ignore bursts, and minutes that stand out from them.

The baseline needs an iteration whose number of rounds differs per URL
(drop minutes above mean + 3 sd, recompute, repeat), which one declarative
plan cannot state. It runs in Python over one histogram per URL, after Spark
has aggregated the requests.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The function is shipped to Python workers by value, so executors
# need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASELINE_SCHEMA = (
    "url string, baseline_mean double, baseline_sd double, "
    "kept_minutes bigint, dropped_minutes bigint, rounds int"
)


def trimmed(counts: np.ndarray, minutes: np.ndarray, sigmas: float = 3.0) -> tuple[float, float, int, int, int]:
    """(mean, population sd, minutes kept, minutes dropped, rounds) of a histogram of per-minute counts.

    ``minutes[i]`` minutes had ``counts[i]`` requests. Each round drops the
    counts above ``mean + sigmas * sd`` until none is.
    """
    kept, rounds, total = minutes.copy(), 0, int(minutes.sum())
    while True:
        n = kept.sum()
        mean = (counts * kept).sum() / n
        sd = np.sqrt(((counts - mean) ** 2 * kept).sum() / n)
        drop = (counts > mean + sigmas * sd) & (kept > 0)
        if not drop.any():
            return float(mean), float(sd), int(n), total - int(n), rounds
        kept[drop] = 0
        rounds += 1


def robust_url_baseline(minute_counts: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Per URL, mean and sd of its per-minute counts once outlier minutes are trimmed away.

    ``minute_counts`` has one row per URL and minute with a request (url,
    count). Spark reduces a URL to a histogram, one entry per different count;
    a task then trims one URL after the other.
    """
    histograms = (
        minute_counts.groupBy("url", "count")
        .agg(F.count(F.lit(1)).alias("minutes"))
        .groupBy("url")
        .agg(F.collect_list(F.struct("count", "minutes")).alias("histogram"))
        .select("url", F.col("histogram.count").alias("counts"), F.col("histogram.minutes").alias("minutes"))
    )

    def trim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["baseline_mean", "baseline_sd", "kept_minutes", "dropped_minutes", "rounds"]
        for batch in batches:
            rows = [trimmed(np.asarray(c, float), np.asarray(m), sigmas) for c, m in zip(batch["counts"], batch["minutes"])]
            yield pd.concat([batch[["url"]], pd.DataFrame(rows, columns=names)], axis=1)

    return histograms.mapInPandas(trim, BASELINE_SCHEMA)


def busy_minutes(
    minute_counts: DataFrame,
    baselines: DataFrame,
    sigmas: float = 3.0,
    min_count: int = 5,
) -> DataFrame:
    """Minutes a URL was busier than its own baseline allows.

    A minute is flagged when its count exceeds ``baseline_mean + sigmas *
    baseline_sd`` and ``min_count``, so a URL learns its own threshold
    instead of sharing one fixed number. ``z`` is the distance in sds
    (NULL when the baseline does not vary).
    """
    joined = minute_counts.join(baselines, "url")
    limit = F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd")
    z = F.when(
        F.col("baseline_sd") > 0,
        (F.col("count") - F.col("baseline_mean")) / F.col("baseline_sd"),
    )
    return joined.where((F.col("count") > limit) & (F.col("count") > min_count)).select(
        "url",
        "start_time",
        "end_time",
        "count",
        "baseline_mean",
        "baseline_sd",
        z.alias("z"),
    )
