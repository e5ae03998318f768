"""Lasting tables that take in new data load after load, each load once.

Both jobs here keep their tables in a :class:`~accesslens.sources.versions.VersionedStore`:
a load becomes visible in one step, a load that broke off changes nothing, and
repeating it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.products import is_product_url, product_id, product_name
from accesslens.functions.windows import bucket_start
from accesslens.operators.lineage import materialize
from accesslens.operators.parse import parse_access_log
from accesslens.operators.snapshots import ALERT_KEY, with_write_time
from accesslens.sources.versions import Change, VersionedStore

ALERTS, RANKING, LINES = "alerts", "ranking", "lines"


def load_alert_hours(store: VersionedStore, docs: DataFrame) -> None:
    """Takes in stored alert documents, one load and one version for each UTC hour in which some were written.

    A load adds or replaces its alerts by their last written document. Hours
    that the store has are skipped.
    """
    written = with_write_time(docs).withColumn("hour", bucket_start(F.col("written"), 3600))
    latest = written.groupBy("hour", *ALERT_KEY).agg(F.max(F.struct("written", "count", "end_time")).alias("_last"))
    rows = materialize(latest.select("hour", *ALERT_KEY, F.col("_last.end_time").alias("end_time"), F.col("_last.count").alias("count")))
    hours = rows.where(F.col("hour").isNotNull()).select(F.unix_seconds("hour").alias("s")).distinct().orderBy("s").collect()  # one row an hour
    for (second,) in hours:
        load = rows.where(F.unix_seconds("hour") == second).drop("hour")
        store.update([Change(ALERTS, load, ALERT_KEY)], load=str(second))


def alert_versions(store: VersionedStore) -> DataFrame:
    """Every version of the alert store with the hour (loaded_hour) that made it."""
    found = None
    for version in store.versions():
        hour = F.timestamp_seconds(F.lit(int(store.entry(version)["loads"][-1])))
        rows = store.read(ALERTS, version).select(hour.alias("loaded_hour"), *ALERT_KEY, "end_time", "count")
        found = rows if found is None else found.union(rows)
    return found


#: Lines of a file that one bitmap remembers.
BLOCK = 32768


def _has_bit(bits: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), place % 8 + 1)) > 0, F.lit(False))


def refresh_ranking(store: VersionedStore, lines: DataFrame, load: str) -> None:
    """Brings the stored product ranking up to date with newly shipped lines (file_name, line_no, value).

    Each line of each file counts once, whichever load brings it and however
    often. The store remembers the product lines it has counted as one bit
    each, so earlier log lines are never read again. ``load`` names the load;
    one that is stored already changes nothing.
    """
    if store.has_load(load):
        return
    line = F.col("line_no") - 1
    requests = parse_access_log(lines.select("file_name", "line_no", "value"))
    products = requests.where(is_product_url(F.col("url"))).select(
        "file_name", F.floor(line / BLOCK).alias("block"), F.pmod(line, F.lit(BLOCK)).cast("int").alias("place"), "url"
    )
    known = store.read(LINES, schema="file_name string, block bigint, counted binary")
    arrived = products.dropDuplicates(["file_name", "block", "place"]).join(known.hint("merge"), ["file_name", "block"], "left")
    new = materialize(arrived.where(~_has_bit(F.col("counted"), F.col("place"))).drop("counted"))

    marked = new.groupBy("file_name", "block").agg(F.bitmap_construct_agg(F.col("place").cast("long")).alias("counted"))
    before = known.join(marked.select("file_name", "block"), ["file_name", "block"], "left_semi")
    marked = marked.unionByName(before).groupBy("file_name", "block").agg(F.bitmap_or_agg("counted").alias("counted"))
    counts = new.groupBy("url").agg(F.count("*").alias("count"))
    ranked = store.read(RANKING, schema="url string, count bigint").withColumnRenamed("count", "_before")
    counts = counts.join(ranked, "url", "left").select("url", (F.col("count") + F.coalesce("_before", F.lit(0))).alias("count"))
    store.update([Change(RANKING, counts, ["url"]), Change(LINES, marked, ["file_name", "block"])], load=load)


def stored_ranking(store: VersionedStore) -> DataFrame:
    """The product ranking over all lines that were ever loaded."""
    counts = store.read(RANKING, schema="url string, count bigint")
    return counts.select("url", product_name(F.col("url")).alias("Name"), product_id(F.col("url")).alias("ID"), "count")
