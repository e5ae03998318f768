"""Click paths, traffic shifts and line patterns against plain versions and their laws."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from accesslens.operators import alerts as A
from accesslens.operators import click_paths as C
from accesslens.operators import shifts as H
from accesslens.operators.line_patterns import line_patterns, pattern_summary
from accesslens.operators.shifts import best_cuts, url_traffic_shifts
from accesslens.plans import batch, tables
from shared import as_rows


def plain_click_paths(requests, share: float, gap: int = 1800) -> set[tuple]:
    """From (ip, timestamp, url)."""
    clients = defaultdict(list)
    for ip, time, url in requests:
        if ip and time:
            clients[ip].append((time, (url or "").split("?")[0].encode(), url or ""))
    visits = []
    for rows in clients.values():
        last = None
        for time, page, url in sorted(rows):
            if last is None or time - last > timedelta(seconds=gap):
                visits.append([])
            last = time
            if url and not page.startswith(b"/static/") and visits[-1][-1:] != [page]:
                visits[-1].append(page)
    counts, length, alive = Counter(), 2, True
    while alive:
        found = Counter()
        for steps in visits:
            found.update({tuple(steps[i : i + length]) for i in range(len(steps) - length + 1)})
        found = {p: n for p, n in found.items() if n >= share * len(visits)}
        counts |= Counter(found)
        length, alive = length + 1, bool(found)
    return {(b"\n".join(p).decode(), len(p), n, round(n / len(visits), 9)) for p, n in counts.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_click_paths_equal_plain_counting(spark, folder_of, scale):
    folder = folder_of(scale)
    rows = tables.requests(spark, folder).dropDuplicates(["file_name", "line_no"]).select("ip", "timestamp", "url").collect()
    assert {tuple(r) for r in as_rows(batch.frequent_click_paths(spark, folder).collect())} == plain_click_paths(rows, 0.01)


def test_long_visits_of_made_up_clients(spark):
    """Visits over many hours, pages within one second, repeats, and paths of more than ten steps."""
    rng, start = random.Random(2), datetime(2025, 2, 2)
    rows = []
    for client in range(30):
        time = start
        for i in range(150):
            time += timedelta(seconds=rng.choice([0, 0, 1, 600, 1500, 1801]))
            rows.append((f"c{client}", time, rng.choice(["/a?x=1", "/a", "/b", "/static/x.css", ""])))
        rows += [(f"c{client}", start + timedelta(days=2, minutes=i), f"/tour/{i}") for i in range(12)]
    got = C.frequent_click_paths(spark.createDataFrame(rows, "ip string, timestamp timestamp, url string").repartition(5), 0.02)
    expected = plain_click_paths(rows, 0.02)
    assert {tuple(r) for r in as_rows(got.collect())} == expected and max(steps for _, steps, _, _ in expected) >= 12


def test_click_paths_of_busy_visits(spark, monkeypatch):
    """Made-up visits over many hours, some of them spread over tasks, with paths that go on over several hours."""
    monkeypatch.setattr(C, "BUSY_STEPS", 40)
    monkeypatch.setattr(C, "LATER_STEPS", 1)
    rng, start, rows = random.Random(4), datetime(2025, 2, 2), []
    for client in range(12):
        time = start
        for i in range(rng.choice([20, 90])):
            time += timedelta(minutes=rng.choice([0, 1, 20, 29]))
            rows.append((f"c{client}", time, f"/p{i % 5}" if rng.random() < 0.9 else "/static/x.css"))
    got = C.frequent_click_paths(spark.createDataFrame(rows, "ip string, timestamp timestamp, url string").repartition(5), 0.3)
    assert {tuple(r) for r in as_rows(got.collect())} == plain_click_paths(rows, 0.3)


def test_visits_meet_before_their_paths_are_listed(spark):
    """Listed paths are many times the size of their visits, so only their counts may be shuffled."""
    rows = [("c1", datetime(2025, 2, 2), ["/a", "/b", "/c"], 3, False)]
    stretches = spark.createDataFrame(rows, "ip string, session_start timestamp, steps array<string>, own int, busy boolean")
    plan = C.visited_paths(stretches.where("not busy"), 2, None)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate")]


def test_only_paths_of_busy_visits_are_compared_across_tasks(spark):
    visits = [("c1", datetime(2025, 2, 2), ["/a", "/b", "/a", "/b", "/a"], 5, False), ("c2", datetime(2025, 2, 2), ["/a"], 1, False)]
    whole = spark.createDataFrame(visits, "ip string, session_start timestamp, steps array<string>, own int, busy boolean")
    paths = C.visited_paths(whole, 2, None)
    assert paths._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(r.click_path for r in paths.collect()) == ["/a\n/b", "/b\n/a"]


@pytest.mark.parametrize("gap", [0, 1, 90, 1800])
def test_click_paths_of_odd_requests(spark, gap):
    """Made-up requests without a client, time or URL, repeated ones, visits without steps, and pauses as long as the gap."""
    start = datetime(2025, 2, 2, 0, 29, 59)
    rows = [(None, start, "/a"), ("", start, "/a"), ("c1", None, "/a"), ("c2", start, None), ("c3", start, "/static/x.css")]
    for client in ("c4", "c5"):
        for i, page in enumerate(["/a", "/b?x=1", None, "/b", "/line\nfeed", "/a", "/a"]):
            rows += [(client, start + timedelta(seconds=i * gap), page)] * 2
        rows.append((client, start + timedelta(seconds=7 * gap + 1), "/c"))
    schema = "ip string, timestamp timestamp, url string"
    got = {(r.click_path, r.steps, r.visits, round(r.share, 9)) for r in C.frequent_click_paths(spark.createDataFrame(rows, schema), 0.1, gap).collect()}
    assert got == plain_click_paths(rows, 0.1, gap) and (got or not gap)
    assert not C.frequent_click_paths(spark.createDataFrame([], schema), 0.1, gap).collect()


def plain_cuts(counts: list[int], shortest: int, cut_cost: float) -> list[int]:
    """All beginnings of every stretch are tried."""
    best = {0: (-cut_cost, 0, [])}
    for end in range(shortest, len(counts) + 1):
        ways = []
        for start in [s for s in best if end - s >= shortest]:
            total, (cost, _, cuts) = sum(counts[start:end]), best[start]
            stretch = -2 * total * math.log(total / (end - start)) if total else 0.0
            way = cuts + [start] * (start > 0)
            ways.append((round(cost + cut_cost + stretch, 6), len(way), way, cost + cut_cost + stretch))
        _, n, way, cost = min(ways)
        best[end] = (cost, n, way)
    return best[len(counts)][2] if len(counts) in best else []


@pytest.mark.parametrize("at_once", [20_000, 25])
def test_cuts_equal_trying_everything(monkeypatch, at_once):
    monkeypatch.setattr(H, "AT_ONCE", at_once)
    rng = random.Random(4)
    for _ in range(150):
        counts = [n for _ in range(rng.randint(1, 6)) for n in [rng.choice([0, 1, 3, 9, 30])] for _ in range(rng.randint(1, 25))]
        counts = [max(0, n + rng.choice([0, 0, -1, 1, 2])) for n in counts]
        for shortest, cost in ((10, 20.0), (3, 2.0)):
            assert best_cuts(np.array(counts), shortest, cost) == plain_cuts(counts, shortest, cost)
    assert best_cuts(np.zeros(50, int)) == [] and best_cuts(np.array([5])) == []


def test_quiet_minutes_are_hardly_searched(monkeypatch):
    """A URL with few requests has few places where a cut can be best, however long the log is."""
    log, costs = np.log, []
    monkeypatch.setattr(np, "log", lambda x: costs.append(np.size(x)) or log(x))
    counts = np.zeros(5000, int)
    counts[::500] = 1
    counts[3000:3010] = 9
    assert best_cuts(counts) == [3000, 3010]
    assert len(costs) <= 500 and sum(costs) < 100 * len(counts)


def test_shifts_of_odd_urls(spark):
    """An empty URL is one like others; rows without a URL are left out; a log without requests has no shifts."""
    start = datetime(2025, 2, 2)
    rows = [(url, start + timedelta(minutes=i), 1 if i < 20 else 30) for i in range(40) for url in ("", None)]
    schema = "url string, start_time timestamp, count long"
    assert [tuple(r) for r in url_traffic_shifts(spark.createDataFrame(rows, schema)).collect()] == [("", start + timedelta(minutes=20), 1.0, 30.0)]
    assert not url_traffic_shifts(spark.createDataFrame([], schema)).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shifts_of_the_busiest_urls(spark, folder_of, scale):
    counts = A.url_window_counts(tables.requests(spark, folder_of(scale)))
    series, rows = defaultdict(Counter), counts.collect()
    minutes = sorted({r.start_time for r in rows})
    for r in rows:
        series[r.url][r.start_time] = r["count"]
    got = defaultdict(list)
    for r in url_traffic_shifts(counts).collect():
        got[r.url].append((r.start_time, r.before, r.after))
    busiest = sorted(series, key=lambda u: -sum(series[u].values()))
    for url in [*busiest[:12], *busiest[60:70]]:
        values = [series[url][m] for m in minutes]
        cuts = plain_cuts(values, 10, 20.0)
        means = [np.mean(part) for part in np.split(np.array(values), cuts)]
        assert sorted(got[url]) == [(minutes[c], pytest.approx(a), pytest.approx(b)) for c, a, b in zip(cuts, means, means[1:])]


def check_patterns(rows: list[tuple]) -> None:
    """From (line, pattern): the laws that every grouping must keep."""
    groups, of_line = defaultdict(list), {}
    for line, pattern in rows:
        line = line.rstrip("\r")
        assert of_line.setdefault(line, pattern) == pattern
        groups[pattern].append(line.split(" "))
    for pattern, lines in groups.items():
        assert {len(words) for words in lines} == {len(pattern.split(" "))}
        assert " ".join(w[0] if len(set(w)) == 1 else "<*>" for w in zip(*lines)) == pattern
        assert 2 * sum(w != "<*>" for w in pattern.split(" ")) >= len(pattern.split(" "))
    listed = [p.split(" ") for p in groups]
    for i, a in enumerate(listed):
        for b in listed[:i]:
            assert len(a) != len(b) or 2 * sum(x == y != "<*>" for x, y in zip(a, b)) < len(a)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_patterns_of_unreadable_lines(spark, folder_of, scale):
    folder = folder_of(scale)
    bad = {(r.file_name, r.line_no): r.value for r in batch.quarantine_bad_lines(spark, folder).collect()}
    got = batch.unreadable_line_patterns(spark, folder).collect()
    assert len(got) == len(bad) and bad
    check_patterns([(bad[r.file_name, r.line_no], r.pattern) for r in got])


def test_patterns_of_random_lines(spark):
    rng = random.Random(6)
    lines = [" ".join(rng.choice("abcd") for _ in range(rng.randint(1, 7))) + "\r" * rng.randint(0, 2) for _ in range(800)] + ["", " ", "  x"]
    docs = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, value string").repartition(6)
    found = line_patterns(docs)
    check_patterns([(r.value, r.pattern) for r in found.collect()])
    assert pattern_summary(found).agg({"lines": "sum"}).first()[0] == len(lines)
    assert line_patterns(docs.limit(0)).count() == 0
