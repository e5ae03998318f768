"""Stored tables that change in one step, and the loads that build on them."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from accesslens.operators import loads as L
from accesslens.operators import reports as R
from accesslens.operators.quality import dedupe_log_lines
from accesslens.operators.parse import parse_access_log
from accesslens.plans import batch, tables
from accesslens.sources.stores import Store, scratch_path
from accesslens.sources.versions import Change, VersionedStore, not_replaced
from accesslens.streaming.sinks import UpsertSink, read_upserted
from shared import as_rows

NUMBERS = "id long, n long"


def numbers(spark, values: dict):
    return spark.createDataFrame([*values.items()], NUMBERS)


def stored(store: VersionedStore, version: int | None = None) -> dict:
    return {r.id: r.n for r in store.read("numbers", version).collect()}


def test_replaced_rows_are_found_without_copying_all_keys(spark):
    old, new = (spark.createDataFrame(rows, NUMBERS) for rows in ([(1, 1), (2, 2), (None, 3), (4, 4), (4, 5)], [(2, 0), (2, 1), (None, 0)]))
    kept = not_replaced(old, new, ["id"])
    assert sorted(map(tuple, kept.collect())) == [(1, 1), (4, 4), (4, 5)]
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


def test_versions_share_what_did_not_change(spark):
    store = VersionedStore(spark, scratch_path(spark, "versions"))
    first, second = {i: i for i in range(200)} | {None: 1}, {5: 50, None: 2, 900: 9}
    assert store.update([Change("numbers", numbers(spark, first), ["id"])], load="a") == 1
    assert store.update([Change("numbers", numbers(spark, second), ["id"])], load="b") == 2
    assert store.update([Change("numbers", numbers(spark, {5: 0}), ["id"])], load="a") == 2
    assert stored(store) == first | second and stored(store, 1) == first
    folders = [set(store.entry(v)["tables"]["numbers"]["folders"].values()) for v in (1, 2)]
    assert len(folders[1] - folders[0]) <= 3
    store.update([Change("numbers", numbers(spark, {1: 1}), ["id"], whole=True)])
    assert stored(store) == {1: 1} and stored(store, 2) == first | second


def test_a_failed_write_loses_no_row(spark, monkeypatch):
    """The monitor fails while its batch is written, or just before it becomes visible, and retries it."""
    target = Store(path=scratch_path(spark, "keyed-failing"))
    sink = UpsertSink(spark, target, ["id"])
    sink(numbers(spark, {i: 0 for i in range(100)}), 0)
    for step in ("_append", "_written"):
        with monkeypatch.context() as broken:
            broken.setattr(sink.store, step, lambda *a: (_ for _ in ()).throw(OSError("no space left")))
            with pytest.raises(OSError):
                sink(numbers(spark, {1: 7, 200: 7}), 1)
        assert {r.id: r.n for r in read_upserted(spark, target).collect()} == {i: 0 for i in range(100)}
    with pytest.raises(Exception):
        sink(numbers(spark, {1: 7}).withColumn("n", F.raise_error(F.lit("broken row")).cast("long")), 1)
    assert read_upserted(spark, target).count() == 100
    sink(numbers(spark, {1: 7, 200: 7}), 1)
    assert {r.id: r.n for r in read_upserted(spark, target).collect()} == {i: 0 for i in range(100)} | {1: 7, 200: 7}


def test_two_writers_never_make_the_same_version(spark):
    path = scratch_path(spark, "two-writers")
    one, other = VersionedStore(spark, path), VersionedStore(spark, path)
    before = other.entry()
    one.update([Change("numbers", numbers(spark, {1: 1}), ["id"])])
    other.entry = lambda version=None: before
    with pytest.raises(Exception, match="exists"):
        other.update([Change("numbers", numbers(spark, {2: 2}), ["id"])])
    assert stored(one) == {1: 1}


def test_old_versions_of_a_running_monitor_go(spark):
    store = VersionedStore(spark, scratch_path(spark, "kept"), keep=2)
    for i in range(5):
        store.update([Change("numbers", numbers(spark, {i: i, 100: i}), ["id"])], batch=i)
    assert store.versions() == [4, 5]
    assert stored(store) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 100: 4} and stored(store, 4) == {0: 0, 1: 1, 2: 2, 3: 3, 100: 3}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alert_versions_equal_replayed_documents(spark, folder_of, scale):
    folder = folder_of(scale)
    docs = [r for r in tables.table(spark, folder, tables.ALERT_DOCS).collect() if re.match("[0-9a-f]{8}", r._id)]
    hours, state, expected = defaultdict(list), {}, set()
    for r in docs:
        written = int(r._id[:8], 16)
        hours[written // 3600 * 3600].append((written, r["count"], r.end_time, (r.collection, r.status, r.url, r.start_time)))
    for hour in sorted(hours):
        for _, count, end, key in sorted(hours[hour], key=lambda d: d[:3]):
            state[key] = (end, count)
        expected |= {(dt.datetime.fromtimestamp(hour, dt.timezone.utc).replace(tzinfo=None), *key, *value) for key, value in state.items()}
    got = batch.alert_store_versions(spark, folder)
    assert as_rows(got.collect()) == as_rows(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refreshed_ranking_equals_the_ranking_of_all_lines(spark, folder_of, scale):
    folder = folder_of(scale)
    every = R.product_ranking(parse_access_log(dedupe_log_lines(tables.lines(spark, folder))))
    got = batch.product_ranking_refresh(spark, folder)
    assert as_rows(got.select("url", "count").collect()) == as_rows(every.select("url", "count").collect())


def test_a_broken_off_load_counts_no_line_twice(spark, monkeypatch):
    """Log lines are made up; copies of line 1 arrive in every load."""
    line = '1.2.3.4 - - [02/Feb/2025:15:00:00 +0000] "GET /products/lamp?id=1 HTTP/1.1" 200 5'
    rows = lambda *places: spark.createDataFrame([("f", p, line) for p in places], "file_name string, line_no long, value string")
    store = VersionedStore(spark, scratch_path(spark, "ranking"))
    L.refresh_ranking(store, rows(1, 2, 32768, 32769, 1), "one")
    with monkeypatch.context() as broken:
        broken.setattr(store, "_append", lambda entry: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            L.refresh_ranking(store, rows(1, 3), "two")
    for load in ("two", "two", "three"):
        L.refresh_ranking(store, rows(1, 3), load)
    assert [tuple(r) for r in L.stored_ranking(store).collect()] == [("/products/lamp?id=1", "lamp", "1", 5)]
