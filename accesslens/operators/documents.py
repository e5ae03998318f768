"""Report documents in Extended JSON: export, import, validation and rerun dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.lineage import materialize
from accesslens.functions import documents as D

# Fields an importable document must have, per collection. A dotted name is
# a field of a sub-document.
REQUIRED_FIELDS = {
    "product_ranking": ("Name", "ID", "count"),
    "status_matrix": ("window.start", "window.end"),
}


def to_extended_json(alerts: DataFrame, key: str = "status") -> DataFrame:
    """One JSON document per alert row: 64-bit counts and dates wrapped as a document store does.

    ``key`` (status or url) stays a plain value; ``key`` and ``start_time``
    are also returned as columns to identify the document.
    """
    doc = F.to_json(
        F.struct(
            F.col(key).alias(key),
            D.number_long(F.col("count")).alias("count"),
            D.date_wrapper(F.col("start_time")).alias("start_time"),
            D.date_wrapper(F.col("end_time")).alias("end_time"),
        )
    )
    return alerts.select(key, "start_time", doc.alias("doc"))


def _valid(collection: str) -> "F.Column":
    return (F.col("collection") == collection) & D.json_object_keys(F.col("doc")).isNotNull()


def import_product_docs(docs: DataFrame) -> DataFrame:
    """Product-ranking documents that are valid JSON, as typed rows with their creation time."""
    fields = F.from_json("doc", "Name string, ID string, count variant")
    return docs.where(_valid("product_ranking")).select(
        "_id",
        D.object_id_time(F.col("_id")).alias("created_at"),
        fields.alias("_f"),
    ).select(
        "_id",
        "created_at",
        F.col("_f.Name").alias("Name"),
        F.col("_f.ID").alias("ID"),
        D.json_integer(F.col("_f.count")).alias("count"),
    )


def import_status_matrix(docs: DataFrame) -> DataFrame:
    """Status-matrix documents as long rows, one per hour and status cell present.

    Missing cells give no row. The field name ``null`` becomes a NULL status.
    """
    fields = F.from_json("doc", "map<string,variant>")
    window = F.from_json("doc", "window struct<start string, end string>")["window"]
    rows = docs.where(_valid("status_matrix")).select("_id", fields.alias("_fields"), window.alias("_window"))
    cells = rows.select(
        "_id",
        "_window",
        F.explode(F.map_filter("_fields", lambda k, v: ~k.isin("_id", "window"))).alias("_key", "_value"),
    )
    return cells.select(
        "_id",
        D.json_date(F.get_json_object(F.col("_window.start"), "$.$date")).alias("start_time"),
        D.json_date(F.get_json_object(F.col("_window.end"), "$.$date")).alias("end_time"),
        F.when(F.col("_key") != "null", F.col("_key").try_cast("int")).alias("status"),
        D.json_integer(F.col("_value")).alias("count"),
    )


def _has_field(doc, dotted: str):
    *parents, leaf = dotted.split(".")
    holder = doc
    for parent in parents:
        holder = F.get_json_object(holder, f"$.{parent}")
    return F.coalesce(F.array_contains(D.json_object_keys(holder), leaf), F.lit(False))


def bad_documents(docs: DataFrame) -> DataFrame:
    """Documents that cannot be imported: 'invalid_json', else 'missing_field'."""
    doc = F.col("doc")
    missing = F.lit(False)
    for collection, fields in REQUIRED_FIELDS.items():
        lacks = F.lit(False)
        for field in fields:
            lacks = lacks | ~_has_field(doc, field)
        missing = missing | ((F.col("collection") == collection) & lacks)
    reason = (
        F.when(D.json_object_keys(doc).isNull(), F.lit("invalid_json"))
        .when(missing, F.lit("missing_field"))
    )
    return docs.select("_id", "collection", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def product_doc_dedupe(products: DataFrame) -> DataFrame:
    """Collapses product documents a rerun stored again; the earliest copy's _id is kept."""
    groups = products.groupBy("Name", "ID", "count").agg(
        F.min(F.struct("created_at", "_id")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return groups.select("Name", "ID", "count", F.col("_first._id").alias("first_id"), "copies")


def product_rank_changes(products: DataFrame) -> DataFrame:
    """Each product's count and place in every stored ranking report, beside those in the report before.

    ``products`` are rows of :func:`import_product_docs`; those with the same
    created_at are one report. Places come from how many products have each
    count, so no report is sorted in one task. previous_count and
    previous_place are NULL if the report before hasn't the product.
    """
    product = ["Name", "ID"]
    counts = products.where(F.col("count").isNotNull()).groupBy("created_at", *product).agg(F.sum("count").alias("count"))
    counts = materialize(counts)
    larger = Window.partitionBy("created_at").orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.groupBy("created_at", "count").agg(F.count("*").alias("_n"))
    places = places.select("created_at", "count", (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).alias("place"))
    placed = materialize(counts.join(places, ["created_at", "count"]))
    reports = placed.select("created_at").distinct()
    reports = reports.select("created_at", F.lead("created_at").over(Window.orderBy("created_at")).alias("_next"))
    before = placed.join(reports, "created_at").select(
        F.col("_next"), *[F.col(c).alias(f"_{c}") for c in product], F.col("count").alias("previous_count"), F.col("place").alias("previous_place")
    )
    same = [F.col("created_at") == F.col("_next"), *[F.col(c).eqNullSafe(F.col(f"_{c}")) for c in product]]
    return placed.join(before, same, "left").select("created_at", *product, "count", "place", "previous_count", "previous_place")
