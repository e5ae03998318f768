"""Mixing sources to target weights.

Each source gets a share of the mix by its weight, but no document may be
repeated more than ``max_epochs`` times. Sources whose share is above that
limit are clamped to it, and what they leave is shared among the others by
weight, until no source is above its limit (capped water-filling).

A source whose target is 2.3 times its size then takes every document twice
and a seeded three tenths of its words once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.tables import lookup_join, stage, with_position, word_count

#: A source's documents fall into so many seeded lots of each size class.
LOTS = 1024
#: Size classes are powers of two.
CLASSES = 48


def cyclic_weights(sizes: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per source with its size; sources by code point, NULL last, weigh ``cycle`` repeating."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = with_position(sources, "place", [F.col("source").asc_nulls_last()])
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return placed.select("source", "source_size", F.get(weights, F.col("place") % len(cycle)).alias("weight"))


def water_fill(sources: DataFrame, max_epochs: float = 3.0, total: float | None = None) -> DataFrame:
    """``sources`` (source, source_size, weight) with the words each gets, ``target``.

    The target is the smaller of weight x level and ``max_epochs`` x size. The
    level is raised until the targets add up to ``total`` (default: all words).
    Only sums reach the driver, whatever the number of sources.
    """
    cap, weight = F.col("source_size") * F.lit(float(max_epochs)), F.col("weight")
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        over = cap <= weight * F.lit(level)
        taken, free, n = sources.agg(
            F.sum(F.when(over, cap)), F.sum(F.when(~over, weight)), F.count(F.when(over, 1))
        ).first()
        if n == clamped or not free:
            level = level if free else float("inf")
            break
        clamped, level = n, (total - (taken or 0.0)) / free
    target = cap if level == float("inf") else F.least(cap, weight * F.lit(level))
    return sources.withColumn("target", target.cast("double"))


def _size_class(size: Column) -> Column:
    return F.least(F.floor(F.log2(F.greatest(size, F.lit(1)))), F.lit(CLASSES - 1)).cast("int")


def _lot(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(LOTS)).cast("int")


def _choose_lots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield pd.DataFrame({"source": rows["source"], "lots": [_lots_of(x, f) for x, f in zip(rows["words"], rows["part"])]})


def _lots_of(words: list[dict], part: float) -> list[int]:
    """How many lots of each size class to take, so that the words taken come nearest to ``part`` of all.

    Large documents are decided first; what a class takes too much or too
    little of is made up by the next smaller one.
    """
    by_class: dict[int, dict[int, int]] = {}
    for row in words:
        by_class.setdefault(row["size_class"], {})[row["lot"]] = row["size"]
    lots, owed = [0] * CLASSES, 0.0
    for size_class in sorted(by_class, reverse=True):
        sizes = by_class[size_class]
        owed += part * sum(sizes.values())
        for lot in sorted(sizes):
            if owed < sizes[lot] / 2:
                break
            owed -= sizes[lot]
            lots[size_class] = lot + 1
    return lots


def mixing_plan(sizes: DataFrame, sources: DataFrame, seed: int = 0) -> DataFrame:
    """One row per source: source_size, target, whole repetitions, and the lots that are taken once more.

    ``sizes`` has doc_id, source and size; ``sources`` comes from :func:`water_fill`.
    A source's lots are at most ``LOTS`` x ``CLASSES`` sums, however many documents it has.
    """
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = stage(sources.withColumns({"whole": F.floor(epochs).cast("int"), "part": epochs - F.floor(epochs)}), "targets")
    lots = (
        sizes.groupBy("source", _size_class(F.col("size")).alias("size_class"), _lot(F.col("doc_id"), seed).alias("lot"))
        .agg(F.sum("size").alias("size"))
        .groupBy("source")
        .agg(F.collect_list(F.struct("size_class", "lot", "size")).alias("words"))
    )
    parts = sources.select(F.col("source").alias("_source"), "part")
    chosen = (
        lots.join(parts, F.col("source").eqNullSafe(F.col("_source")))
        .select("source", "words", "part")
        .mapInPandas(_choose_lots, "source string, lots array<int>")
        .withColumnRenamed("source", "_source")
    )
    return stage(
        sources.join(chosen, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            F.col("source").alias("mix_source"), "source_size", "target", "whole", "lots"
        ),
        "mixing-plan",
    )


def with_copies(docs: DataFrame, plan: DataFrame, size: Column, seed: int = 0) -> DataFrame:
    """``docs`` with the plan's columns and ``copies``, how often the mix takes each document."""
    again = _lot(F.col("doc_id"), seed) < F.get(F.col("lots"), _size_class(size))
    joined = lookup_join(docs, plan, docs["source"].eqNullSafe(plan["mix_source"]))
    return joined.withColumn("copies", F.col("whole") + F.coalesce(again, F.lit(False)).cast("int")).drop(
        "mix_source", "whole", "lots"
    )


def mix_report(docs: DataFrame, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken (words the mix takes, repeats counted).

    NULL texts have size 0; rows with a NULL source form one source. Other
    columns of ``docs`` are ignored, repeated rows are decided alike, and an
    empty table gives an empty result.
    """
    sizes = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    plan = mixing_plan(sizes, water_fill(cyclic_weights(sizes), max_epochs), seed)
    taken = (F.col("size") * F.col("copies")).cast("long").alias("taken")
    return with_copies(sizes, plan, F.col("size"), seed).select("doc_id", "size", "source_size", "target", taken, "source")


def mix_documents(docs: DataFrame, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """The mix itself: the rows and columns of ``docs``, each row as often as the mix takes it."""
    size = word_count(F.col("text"))
    sizes = stage(docs.select("doc_id", "source", size.alias("size")), "sizes")
    plan = mixing_plan(sizes, water_fill(cyclic_weights(sizes), max_epochs), seed)
    narrow = docs.select("doc_id", "source", size.alias("_size"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    return (
        with_copies(narrow, plan, F.col("_size"), seed)
        .select("_row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
        .select("_row.*")
    )
