"""Connected components of a large graph, as Spark jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.tables import stage

#: Links that a task joins up in memory at once.
LOCAL_LINKS = 500_000


def _root(parent: dict[int, int], node: int) -> int:
    root = node
    while (up := parent.get(root, root)) != root:
        root = up
    while node != root:
        parent[node], node = root, parent.get(node, node)
    return root


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task replaces its links by one from every node to the smallest it is joined to."""
    parent: dict[int, int] = {}

    def links() -> pa.RecordBatch:
        found = [(a, r) for a in parent if (r := _root(parent, a)) != a]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = _root(parent, a), _root(parent, b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if len(parent) > LOCAL_LINKS:
            yield links()
            parent = {}
    yield links()


def _to_smallest(links: DataFrame, below: bool) -> DataFrame:
    """Every node's neighbours are linked to the smallest of them (those above the node, or those not above it)."""
    if not below:
        links = links.union(links.select(F.col("b"), F.col("a")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    if below:
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    else:
        moved = links.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; ``component`` is the smallest node it is joined to.

    ``links`` has two long columns. Tasks first join up what they hold; then
    neighbours are linked to the smallest neighbour, upwards and downwards in
    turn, until all links of a component point to its smallest node. The
    number of turns grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b")
    links = stage(links.mapInArrow(_join_up, "a long, b long").distinct(), "links")
    mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.count("a")
    seen = links.agg(*mark).first()
    while seen[1]:
        links = stage(_to_smallest(_to_smallest(links, below=False), below=True), "links")
        if (now := links.agg(*mark).first()) == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
