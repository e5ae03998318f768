"""What unreadable log lines have in common.

Lines with equally many words that agree in at least half of them share a
pattern; where they differ, it has ``<*>``. Every task first groups the different
lines it holds. The patterns of all tasks, far fewer than lines, are then merged
for each number of words until no two could be joined.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.lineage import materialize
from accesslens.operators.quality import LINE_KEY

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need pyarrow, but not this package

ANY = "<*>"


class Patterns:
    """Patterns of one length, as lists with None where lines differ; no two agree in half of their places."""

    def __init__(self) -> None:
        self.patterns: dict[int, list] = {}
        self.joined: dict[int, int] = {}  # pattern that became part of another
        self.having: dict[tuple, set[int]] = defaultdict(set)  # by place and word
        self.made = 0

    def add(self, words: list) -> int:
        """Adds a line or pattern, and returns the number of the pattern that it belongs to for now."""
        number, self.made = self.made, self.made + 1
        while True:
            shared = Counter(p for key in enumerate(words) if key[1] is not None for p in self.having.get(key, ()))
            like, places = min(shared.items(), key=lambda s: (-s[1], s[0]), default=(None, 0))
            if 2 * places < len(words):
                break
            other = self.patterns.pop(like)
            for key in enumerate(other):
                self.having[key].discard(like)
            self.joined[like] = number
            words = [a if a == b else None for a, b in zip(words, other)]
        self.patterns[number] = words
        for key in enumerate(words):
            if key[1] is not None:
                self.having[key].add(number)
        return number

    def final(self, number: int) -> int:
        """The pattern that ``number`` is part of now."""
        path = []
        while number in self.joined:
            path.append(number)
            number = self.joined[number]
        self.joined |= dict.fromkeys(path, number)
        return number


GROUPED = pa.schema([("line", pa.string()), ("group", pa.int64()), ("size", pa.int32()), ("pattern", pa.list_(pa.string()))])


def _group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with its group for each line, then one with the pattern for each group of this task."""
    base, by_size, lines = TaskContext.get().partitionId() << 32, defaultdict(Patterns), []
    for batch in batches:
        for line in batch.column(0).to_pylist():
            words = line.split(" ")
            lines.append((line, len(words), by_size[len(words)].add(words)))
    first = {}
    for size, patterns in by_size.items():
        first[size], base = base, base + patterns.made
    rows = [(line, first[size] + by_size[size].final(n), None, None) for line, size, n in lines]
    rows += [(None, first[size] + n, size, words) for size, patterns in by_size.items() for n, words in patterns.patterns.items()]
    for at in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[at : at + 10_000]), GROUPED.types)], schema=GROUPED)


def _merge(groups: pa.Table) -> pa.Table:
    patterns = Patterns()
    numbers = [patterns.add(words) for words in groups["pattern"].to_pylist()]
    texts = {n: " ".join(ANY if w is None else w for w in words) for n, words in patterns.patterns.items()}
    return pa.table({"group": groups["group"], "pattern": pa.array([texts[patterns.final(n)] for n in numbers], pa.string())})


def line_patterns(lines: DataFrame) -> DataFrame:
    """``lines`` (file_name, line_no, value), each once, with their pattern: file_name, line_no, pattern, value.

    Words are what stands between single spaces; carriage returns at the end
    are left out. Lines of one word are their own pattern, so they are never
    brought together.
    """
    known = lines.dropDuplicates(LINE_KEY).select(*LINE_KEY, "value", F.regexp_replace("value", r"\r+\z", "").alias("line"))
    known = materialize(known)
    several = known.where(F.col("line").contains(" ")).select("line").distinct()
    grouped = materialize(several.mapInArrow(_group, "line string, group long, size int, pattern array<string>"))
    merged = grouped.where(F.col("line").isNull()).select("group", "size", "pattern").groupBy("size").applyInArrow(_merge, "group long, pattern string")
    found = grouped.where(F.col("line").isNotNull()).select("line", "group").join(merged, "group").drop("group")
    return known.join(found, "line", "left").select(*LINE_KEY, F.coalesce("pattern", "line").alias("pattern"), "value")


def pattern_summary(patterns: DataFrame) -> DataFrame:
    """Each pattern with its number of lines and one of them."""
    return patterns.groupBy("pattern").agg(F.count("*").alias("lines"), F.min("value").alias("example"))
