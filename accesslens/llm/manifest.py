"""A Merkle manifest of a document table: one hash for all of it, and a proof for each row.

Each source is a hash tree over the digests of its rows in the order of
doc_id, and the sources' roots make up one more tree. A row's proof are the
hashes beside its way to the root; with them anyone can check that row alone.

No source is ever sorted as a whole. The ids of a source are kept as bitmaps of
32768 ids each, and a directory says how many ids come before each bitmap. A
row's place in its tree is its rank: that number plus the bits before its own.
Rows of neighbouring places then fill the slots of arrays, each of which is
hashed up several levels at once.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.tables import lookup_join, stage, with_position

#: Nodes that are hashed together into the node above them.
ARITY = 3
#: Levels that a slot array is hashed up at once.
LEVELS = 8
SLOTS = ARITY**LEVELS
#: Ids of a bitmap, and entries of a directory under one of the level above, as a power of two.
BITS = 15
#: Copies of a row are counted out in runs of so many.
RUN = 100_000

PROOF = "array<struct<left: string, right: string>>"
_PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest_of(*values: Column) -> Column:
    """SHA-256 of values in a row: each as its size in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined_siblings(proof: Column) -> Column:
    """All hashes of a proof as one text, from the row's level upwards."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def folded(proof: Column, leaf: Column) -> Column:
    """The root that ``leaf`` leads to with ``proof``; a row is unchanged if it is the manifest's root."""
    return F.aggregate(proof, leaf, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def _before(group: list[str], order: str, count: str) -> Column:
    """Sum of ``count`` over the rows before this one in its group."""
    return F.coalesce(F.sum(count).over(Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def id_directory(ids: DataFrame) -> DataFrame:
    """Bitmaps (_tree, _bucket, _bits) of different ids (_tree, doc_id), each with the number of ids in the tree before it.

    The directory has as many levels as ids have bits, so no task ever counts
    over more than 32768 entries, however ids are spread.
    """
    bit = F.col("doc_id").bitwiseAND(F.lit((1 << BITS) - 1))
    bitmaps = stage(
        ids.groupBy("_tree", F.shiftright("doc_id", BITS).alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits")), "id-bitmaps"
    )
    counts = [bitmaps.select("_tree", F.col("_bucket").alias("_key"), F.bitmap_count("_bits").alias("_n"))]
    for _ in range(63 // BITS - 1):
        counts.append(counts[-1].groupBy("_tree", F.shiftright("_key", BITS).alias("_key")).agg(F.sum("_n").alias("_n")))
    above = counts[-1].select("_tree", F.col("_key").alias("_parent"), _before(["_tree"], "_key", "_n").alias("_start"))
    for level in reversed(counts[:-1]):
        inner = level.withColumn("_parent", F.shiftright("_key", BITS))
        inner = inner.select("_tree", "_parent", "_key", _before(["_tree", "_parent"], "_key", "_n").alias("_inner"))
        above = inner.join(above, ["_tree", "_parent"]).select("_tree", F.col("_key").alias("_parent"), (F.col("_start") + F.col("_inner")).alias("_start"))
    return bitmaps.join(above.withColumnRenamed("_parent", "_bucket"), ["_tree", "_bucket"])


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` (_tree, doc_id, ...) with different ids, and ``_place``: how many ids of the tree are smaller."""
    bit = F.col("doc_id").bitwiseAND(F.lit((1 << BITS) - 1)).cast("int")
    whole_bytes = F.shiftright(bit, 3)
    own_byte = F.conv(F.hex(F.substring(F.col("_bits"), whole_bytes + 1, F.lit(1))), 16, 10).cast("int")
    below = F.bit_count(own_byte.bitwiseAND(F.expr("shiftleft(1, cast(doc_id & 7 as int)) - 1")))
    place = F.col("_start") + F.bitmap_count(F.substring(F.col("_bits"), F.lit(1), whole_bytes)) + below
    keyed = rows.withColumn("_bucket", F.shiftright("doc_id", BITS))
    directory = id_directory(rows.select("_tree", "doc_id")).hint("merge")  # bitmaps are too large to be copied to every executor
    return keyed.join(directory, ["_tree", "_bucket"]).select(*rows.columns, place.cast("long").alias("_place"))


def leaf_places(leaves: DataFrame) -> DataFrame:
    """The different rows of ``leaves`` (_tree, doc_id, leaf, current) with _copies, _place in their tree and its _size."""
    both = F.struct("leaf", "current")
    rows = stage(
        leaves.groupBy("_tree", "doc_id").agg(F.min(both).alias("_row"), F.max(both).alias("_last"), F.count("*").alias("_copies")), "manifest-rows"
    )
    one = F.col("doc_id").isNotNull() & (F.col("_row") == F.col("_last"))
    places = ranked(rows.where(one).select("_tree", "doc_id", "_row.*", "_copies"))
    odd = stage(rows.where(~one).select("_tree", F.col("doc_id").alias("_id")), "manifest-odd-ids")
    if not odd.isEmpty():
        same = (leaves["_tree"] == odd["_tree"]) & leaves["doc_id"].eqNullSafe(odd["_id"])
        others = lookup_join(leaves, odd, same, "left_semi").groupBy(*leaves.columns).agg(F.count("*").alias("_copies"))
        others = with_position(others, "_at", [F.col(c) for c in ("_tree", "leaf", "doc_id", "current")])
        firsts = others.groupBy("_tree").agg(F.min("_at").alias("_first"))
        known = rows.where(one).groupBy("_tree").agg(F.count("*").alias("_known"))
        firsts = stage(firsts.join(known, "_tree", "left").select(F.col("_tree").alias("_t"), (F.coalesce("_known", F.lit(0)) - F.col("_first")).alias("_shift")), "manifest-shifts")
        others = lookup_join(others, firsts, F.col("_tree") == F.col("_t"), "inner")
        places = places.unionByName(others.select(*leaves.columns, "_copies", (F.col("_at") + F.col("_shift")).alias("_place")))
    places = stage(places, "leaf-places")
    sizes = stage(places.groupBy(F.col("_tree").alias("_t")).agg(F.count("*").alias("_size")), "tree-sizes")
    return lookup_join(places, sizes, F.col("_tree") == F.col("_t"), "inner").drop("_t")


def hashed_levels(slots: list[str], size: int) -> list[list[str]]:
    """The slots and all levels above them: up to the root of a tree of ``size`` nodes, or ``LEVELS`` if it is larger."""
    levels = [slots]
    while len(levels) <= LEVELS if size > SLOTS else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(below), ARITY)])
    return levels


def _slots(nodes: pa.Table) -> tuple[list[str], list[int], int]:
    """(digests in the order of their places, slot of each row, size of the tree)."""
    places = [p % SLOTS for p in nodes["_place"].to_pylist()]
    slots = [""] * len(places)
    for place, digest in zip(places, nodes["leaf"].to_pylist()):
        slots[place] = digest
    return slots, places, nodes["_size"][0].as_py()


def _array_top(nodes: pa.Table) -> pa.Table:
    slots, _, size = _slots(nodes)
    row = [nodes["_tree"][0].as_py(), nodes["_array"][0].as_py(), -(-size // SLOTS), hashed_levels(slots, size)[-1][0]]
    return pa.table({k: [v] for k, v in zip(("_tree", "_place", "_size", "leaf"), row)})


def _proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
    slots, places, size = _slots(nodes)
    beside = []
    for level in hashed_levels(slots, size)[:-1]:
        runs = [(level[i - i % ARITY : i], level[i + 1 : i - i % ARITY + ARITY]) for i in range(len(level))]
        beside.append([{"left": "".join(left), "right": "".join(right)} for left, right in runs])
    upper = above["proof"][0].as_py()
    proofs = [[*(level[place // ARITY**i] for i, level in enumerate(beside)), *upper] for place in places]
    others = nodes.drop_columns(["_size", "_array"])
    return others.append_column("top", pa.array([above["top"][0].as_py()] * len(places), pa.string())).append_column("proof", pa.array(proofs, _PROOF))


def tree_proofs(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with ``top``, the root of their tree, and ``proof``; and each tree's root (_tree, top).

    ``nodes`` are stored rows.

    Columns of ``nodes``: _tree, _place (from 0, without gaps), _size (nodes of
    the tree), leaf (a digest) and any others.
    """
    keyed = nodes.withColumn("_array", F.floor(F.col("_place") / SLOTS))
    tops = stage(keyed.select("_tree", "_array", "_place", "_size", "leaf").groupBy("_tree", "_array").applyInArrow(_array_top, "_tree string, _place long, _size long, leaf string"), "array-tops")
    if tops.where("_size > 1").isEmpty():
        above = tops.select("_tree", "_place", F.col("leaf").alias("top"), F.array().cast(PROOF).alias("proof"))
    else:
        above = stage(tree_proofs(tops)[0].drop("leaf"), "array-proofs")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields if f.name != "_size")
    proofs = keyed.groupBy("_tree", "_array").cogroup(above.groupBy("_tree", "_place")).applyInArrow(_proofs, f"{schema}, top string, proof {PROOF}")
    return proofs, above.groupBy("_tree").agg(F.min("top").alias("top"))


def manifest(leaves: DataFrame) -> DataFrame:
    """Per row of ``leaves``: doc_id, leaf, current, subroot (of its source), root and proof.

    ``leaves`` has doc_id, source, leaf (the row's digest, see
    :func:`digest_of`) and current, a second digest that is passed on, such as
    that of the same row in a copy of the table. NULL is a source of its own
    and comes first. Rows that are repeated in full share one leaf. Rows
    without a doc_id, and different rows of a source that share one, come
    after the source's others, in the order of their digests. An empty table
    gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    stored = stage(leaves.select(tree.alias("_tree"), F.col("doc_id").cast("long").alias("doc_id"), "leaf", "current"), "leaves")
    rows, subroots = tree_proofs(stage(leaf_places(stored), "placed-leaves"))
    sources = with_position(subroots, "_place", [F.col("_tree")])
    sources = sources.select(F.lit("").alias("_tree"), "_place", F.lit(sources.count()).cast("long").alias("_size"), F.col("top").alias("leaf"), F.col("_tree").alias("_source"))
    roots = stage(tree_proofs(stage(sources, "sources"))[0].select("_source", F.col("top").alias("root"), F.col("proof").alias("_upper")), "source-roots")
    joined = lookup_join(rows, roots, F.col("_tree") == F.col("_source"), "inner")
    runs = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / RUN)))
    found = joined.select("doc_id", "leaf", "current", F.col("top").alias("subroot"), "root", F.concat("proof", "_upper").alias("proof"), "_copies", runs.alias("_run"))
    in_run = F.least(F.lit(RUN), F.col("_copies") - F.col("_run") * RUN).cast("int")
    return found.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), in_run))).drop("_copies", "_run", "_copy")


def verified_rows(docs: DataFrame) -> DataFrame:
    """Whether each row of a copied table still is what the manifest of the original says.

    ``docs`` has doc_id, source, lang, n_chars and text of the original, and
    ``current_text``, the text that the copy holds. Per row: doc_id, leaf,
    subroot, root, proof_sha256 (of all hashes of its proof), folded_root (where
    the copy's row leads to) and verified (that is the root). NULL and empty
    texts differ; rows and tables are treated as in :func:`manifest`.
    """
    digest = lambda text: digest_of(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])
    proofs = manifest(docs.select("doc_id", "source", digest("text").alias("leaf"), digest("current_text").alias("current")))
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(joined_siblings(F.col("proof")), 256).alias("proof_sha256"),
        folded(F.col("proof"), F.col("current")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
