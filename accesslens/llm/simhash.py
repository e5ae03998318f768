"""Near-duplicates by SimHash fingerprints within a few bits.

Candidates come from the general pigeonhole principle. The 64 bits are cut
into parts, each with a distance of its own, such that two fingerprints
within the limit are within that distance in at least one part. Correlated
bits share a part, and the distances are those with the fewest candidates by
an estimate made on all fingerprints.

Where very many fingerprints agree in a part, pairs are not compared. There,
each fingerprint is written under all values half the limit away, and those
that meet under a value are linked: such a value has a bounded number of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.components import smallest_reachable
from accesslens.llm.tables import lookup_join, numbered_rows, stage

BITS = 64
#: Fingerprints under one value of a part that are compared pair by pair.
COMPARED = 48
#: Each fingerprint is held against so many others to estimate candidate counts.
NEIGHBOURS = 8
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingles' XXH64 (seed 42).

    A-Z count as lower case, words are runs of anything but ASCII white space.
    A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(words)]))
    if len(starts) >= shingle:
        starts, ends = starts[: len(starts) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([digest(words[a:b], 42) for a, b in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row; the fingerprint's 64 bits are stored as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        hashed, "doc_id long, fingerprint long"
    )


def correlated_parts(shared: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of about equal size, each of bits that vary together.

    ``shared[i, j]`` is the number of the ``n`` fingerprints in which bits i and j are both set.
    """
    share = np.diag(shared) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs((shared / n - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(tie, 0)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        size = len(free) // left
        group = [max(free, key=lambda b: (tie[b, sorted(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (tie[b, group].sum(), -b)))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def cheapest_distances(costs: np.ndarray, total: int) -> tuple[float, list[int]]:
    """Distances (-1: the part is left out) that add up to ``total`` at the least cost.

    ``costs[p, t]`` is the cost of searching part p within distance t. Dynamic
    programming over the parts, by the sum that is left.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        now: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, len(part)):
                found = (cost + (part[t] if t >= 0 else 0.0), [*chosen, t])
                if used + t not in now or found < now[used + t]:
                    now[used + t] = found
        best = now
    return best[total]


def _mask(bits: list[int]) -> int:
    return sum(1 << b for b in bits)


def _signed(values) -> list[int]:
    return np.array(list(values), dtype=np.uint64).view(np.int64).tolist()


def flips(bits: list[int], distance: int) -> list[int]:
    """All masks that flip up to ``distance`` of ``bits``, as signed longs."""
    return _signed(_mask(c) for d in range(distance + 1) for c in combinations(bits, d))


def _shared_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((BITS, BITS))
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(prints, axis=1, bitorder="little").astype(np.float32)
        total += bits.T @ bits
    cells = np.arange(BITS * BITS, dtype=np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel().astype(np.int64))], names=["cell", "n"])


def search_plan(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """(bits, distance) of each part to search, chosen by estimated candidate counts over all fingerprints.

    Two small aggregates reach the driver: how often two bits are set
    together, and how often parts of neighbouring rows agree.
    """
    n = prints.count()
    cells = prints.mapInArrow(_shared_bits, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    shared = np.zeros(BITS * BITS)
    for cell, together in cells:
        shared[cell] = together
    options = [correlated_parts(shared.reshape(BITS, BITS), max(n, 1), m) for m in range(1, distance + 3)]
    masks = np.array([_mask(part) for parts in options for part in parts], dtype=np.uint64)

    def agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, pairs = np.zeros((len(masks), distance + 1), np.int64), 0
        for batch in batches:
            rows = batch.column(0).to_numpy().view(np.uint64)
            for shift in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
                other = rows ^ np.roll(rows, shift)
                differ = np.bitwise_count(other & masks[:, None])
                by_chance = np.bitwise_count(other) > BITS // 4  # real copies meet in any plan
                near += np.stack([((differ <= t) & by_chance).sum(axis=1) for t in range(distance + 1)], axis=1)
                pairs += len(rows)
        cells = [*range(near.size), -1]
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array([*near.ravel().tolist(), pairs])], names=["cell", "n"])

    counted = dict(prints.mapInArrow(agreement, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect())
    pairs = max(1, counted.get(-1, 0))
    plans, at = [], 0
    for parts in options:
        costs = np.zeros((len(parts), distance + 1))
        for p, bits in enumerate(parts):
            for t in range(distance + 1):
                written = len(flips(bits, (t + 1) // 2)) if t <= 2 else float("inf")
                chance = max(counted.get((at + p) * (distance + 1) + t, 0) / pairs, written / 2.0 ** len(bits))
                costs[p, t] = n * written + chance * n * (n - 1) / 2
        at += len(parts)
        cost, distances = cheapest_distances(costs, distance - len(parts) + 1)
        plans.append((cost, [(bits, t) for bits, t in zip(parts, distances) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _array(values: list[int]):
    return F.array(*[F.lit(v) for v in values])


def near_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``distance`` bits of each other.

    ``prints`` has different fingerprints in a staged column ``fingerprint``.
    Every two of them within the distance are joined by a link or by a chain
    of links, and no link is longer than ``distance``.
    """
    parts = []
    for number, (bits, reach) in enumerate(search_plan(prints, distance)):
        value = F.col("fingerprint").bitwiseAND(F.lit(_signed([_mask(bits)])[0]))
        flipped = F.explode(_array(flips(bits, (reach + 1) // 2))).alias("flip")
        parts.append(
            prints.select("fingerprint", value.alias("value"), flipped).select(
                F.lit(number).alias("part"), F.col("value").bitwiseXOR(F.col("flip")).alias("value"), "fingerprint"
            )
        )
    written = parts[0]
    for more in parts[1:]:
        written = written.union(more)
    written = stage(written, "fingerprint-parts")
    shared = stage(written.groupBy("part", "value").count().where("count > 1"), "shared-parts")

    few = written.join(shared.where(F.col("count") <= COMPARED), ["part", "value"])
    together = few.groupBy("part", "value").agg(F.collect_list("fingerprint").alias("others"))
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    compared = (
        together.select(F.explode("others").alias("a"), "others")
        .select("a", F.explode("others").alias("b"))
        .where((F.col("a") < F.col("b")) & (differ <= distance))
    )

    many = written.join(shared.where(F.col("count") > COMPARED), ["part", "value"], "left_semi")
    many = many.select("fingerprint").distinct()
    all_bits, half = list(range(BITS)), distance // 2
    around = many.select("fingerprint", F.explode(_array(flips(all_bits, distance - half))).alias("flip"))
    near = F.when(F.bit_count("flip") <= half, F.col("fingerprint"))
    met = (
        around.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"), near.alias("near"))
        .groupBy("value")
        .agg(F.min("near").alias("a"), F.collect_list("fingerprint").alias("others"))
        .where((F.size("others") > 1) & F.col("a").isNotNull())
        .select("a", F.explode("others").alias("b"))
        .where("a <> b")
    )
    return compared.union(met)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over
    fingerprints at most ``distance`` bits apart, itself included. Texts
    without words (NULL, empty) have the fingerprint 0 and are linked like any
    other. Whole texts are read; other columns are ignored; an empty table
    gives no rows.
    """
    prints = stage(fingerprints(docs, shingle), "fingerprints")
    classes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    links = near_links(classes.select("fingerprint"), distance)
    joined = smallest_reachable(links)
    of_node = stage(
        classes.join(joined, classes["fingerprint"] == joined["node"], "left").select(
            "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
        ),
        "fingerprint-components",
    )
    first = of_node.groupBy("component").agg(F.min("first_id").alias("component_id"))
    components = of_node.join(first, "component").select(F.col("fingerprint").alias("_print"), "component_id")
    return prints.join(components, F.col("fingerprint") == F.col("_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The rows and columns of ``docs`` with one row of each group of near-duplicates, also of repeated rows.

    The one with the smallest doc_id stays; a NULL doc_id only where all are NULL.
    """
    rows = numbered_rows(docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "_doc.text"), shingle, distance)
    groups = stage(groups.select(F.col("doc_id").alias("_member"), "component_id"), "near-groups")
    ids = rows.select("_row", F.col("_doc.doc_id").alias("_id"))
    rank = F.struct(F.col("_id").isNull(), "_id", "_row")
    stay = groups.join(ids, F.col("_member") == F.col("_row")).groupBy("component_id").agg(F.min(rank)["_row"].alias("_stays"))
    copies = stage(groups.join(stay, F.col("_member") == F.col("_stays"), "left_anti").select("_member"), "near-copies")
    return lookup_join(rows, copies, F.col("_row") == F.col("_member"), "left_anti").select("_doc.*")
