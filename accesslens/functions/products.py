"""Column expressions over request URLs: product name and ID, path, status class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MARKER = "products"

# First digits after the first 'id=' that a digit follows ('uid=' matches too).
PRODUCT_ID_REGEX = r"id=(\d+)"


def _java_quote(text: str) -> str:
    """Quotes ``text`` for a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def product_name_regex(marker: str = DEFAULT_MARKER) -> str:
    """Text between the first '<marker>/' and the next '?id' after it."""
    if not marker:
        raise ValueError("marker must not be empty")
    return "(?s)" + _java_quote(marker + "/") + r"(.*?)\?id"


def product_name(url: Column, marker: str = DEFAULT_MARKER) -> Column:
    """Product name taken from the URL; it may hold a slash. '' when absent."""
    return F.regexp_extract(url, product_name_regex(marker), 1)


def product_id(url: Column) -> Column:
    """Product ID as text, leading zeros kept. '' when absent."""
    return F.regexp_extract(url, PRODUCT_ID_REGEX, 1)


def is_product_url(url: Column, marker: str = DEFAULT_MARKER) -> Column:
    """Case-sensitive substring test, anywhere in the URL."""
    return url.contains(marker)


def url_path(url: Column) -> Column:
    """The URL up to, not including, its first '?'; the whole URL if it has none."""
    return F.substring_index(url, "?", 1)


def status_class(status: Column) -> Column:
    """'1xx' to '5xx' for statuses 100 to 599, 'other' for NULL and anything else."""
    return (
        F.when(status.between(100, 599), F.concat(F.floor(status / 100).cast("string"), F.lit("xx")))
        .otherwise(F.lit("other"))
    )
