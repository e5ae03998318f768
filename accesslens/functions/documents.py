"""Column expressions for stored documents: ObjectId times and Extended JSON.

Document stores wrap 64-bit integers as ``{"$numberLong": "6"}`` and dates as
``{"$date": "2024-01-01T00:00:00.000Z"}`` (or ``{"$date": {"$numberLong":
"<ms>"}}``). An ObjectId's first 8 hex digits are its creation time in Unix
seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000


def object_id_time(object_id: Column) -> Column:
    """Creation instant encoded in the first 8 hex digits of an ObjectId."""
    seconds = F.conv(F.substring(object_id, 1, 8), 16, 10).try_cast("long")
    return F.timestamp_seconds(seconds)


def utc_text(ts: Column) -> Column:
    """An instant as ISO-8601 text in UTC with milliseconds.

    It is made from the time since 1970, not from a local time, which a change
    to or from summer time would shift or make ambiguous.
    """
    millis = F.unix_millis(ts)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(millis / MILLIS_PER_DAY).cast("int"))
    rest = F.pmod(millis, F.lit(MILLIS_PER_DAY))
    hour, minute, second = (F.floor(rest / n) % m for n, m in ((3_600_000, 24), (60_000, 60), (1000, 60)))
    text = F.format_string("%sT%02d:%02d:%02d.%03dZ", day.cast("string"), hour, minute, second, rest % 1000)
    return F.when(ts.isNotNull(), text)


def number_long(value: Column) -> Column:
    """Extended JSON wrapper for a 64-bit integer."""
    return F.struct(value.cast("string").alias("$numberLong"))


def date_wrapper(ts: Column) -> Column:
    """Extended JSON wrapper for an instant, as ISO-8601 UTC text with milliseconds."""
    return F.struct(utc_text(ts).alias("$date"))


def json_integer(value: Column) -> Column:
    """A variant field: ``{"$numberLong": "n"}`` or a plain integer -> bigint; anything else, text too, -> NULL."""
    kind = F.schema_of_variant(value)
    wrapped = F.try_variant_get(value, "$['$numberLong']", "string").try_cast("long")
    plain = F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    return F.when(kind.startswith("OBJECT"), wrapped).otherwise(plain)


def json_date(text: Column) -> Column:
    """A ``$date`` value read as text: ISO-8601 text or ``{"$numberLong": ms}`` -> timestamp."""
    millis = F.get_json_object(text, "$.$numberLong").try_cast("long")
    return F.when(F.ltrim(text).startswith("{"), F.timestamp_millis(millis)).otherwise(
        text.try_cast("timestamp")
    )


def json_object_keys(doc: Column) -> Column:
    """Top-level keys of a JSON object; NULL when the text is not one valid JSON object and nothing else."""
    alone = F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1
    return F.when(alone & doc.rlike(r"\}\s*\z"), F.json_object_keys(doc))
