"""URL filtering by many pattern rules.

Trying every rule on every URL would cost rules x URLs. Instead each rule is
filed under the rarest word that any URL it fits must contain, counted over
all URLs. The words of a URL fetch the few rules filed under them, and only
those run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.tables import lookup_join, stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NOT_WORD = "[^a-z0-9]+"


class UrlRule(NamedTuple):
    """``pattern`` is searched in host and path, written together.

    ``words`` are whole lower-case words that every fitting address contains.
    Of several fitting rules the one with the highest ``rank`` decides, then the longest name.
    """

    name: str
    verdict: str
    pattern: str
    words: list[str]
    rank: int


def address_rule(verdict: str, address: str) -> UrlRule:
    """A rule like ``example.com/en/``: the host and its subdomains, where the path starts as given."""
    host, slash, path = address.partition("/")
    words = [w for w in re.split(_NOT_WORD, address.lower()) if w]
    if re.match("[A-Za-z0-9]", address[-1:]):  # the last word may go on in the URL
        words = words[:-1]
    return UrlRule(address, verdict, rf"^([^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}", words, 1)


def host_word_rule(verdict: str, word: str) -> UrlRule:
    """Fits hosts that have ``word`` between dots and hyphens."""
    return UrlRule(f"host word {word}", verdict, rf"^([^/]*[.-])?{re.escape(word)}([.-][^/]*)?(/|$)", [word], 0)


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host with A-Z lower-cased, path) of a URL; both empty for NULL or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _words(address: Column) -> Column:
    return F.array_distinct(F.split(F.lower(address), _NOT_WORD))


def file_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``rules`` with ``word``, the rarest of each rule's words in the pages' addresses ('' if it has none)."""
    listed = stage(rules, "url-rules")
    needed = stage(listed.select(F.explode("words").alias("word")).distinct(), "rule-words")
    seen = pages.select(F.explode(_words(F.col("_address"))).alias("_word"))
    counts = lookup_join(seen, needed, F.col("_word") == F.col("word"), "left_semi").groupBy("_word").agg(F.count("*").alias("n"))
    rarity = (
        listed.select("name", F.explode("words").alias("_word"))
        .join(counts, "_word", "left")
        .groupBy("name")
        .agg(F.min_by("_word", F.struct(F.coalesce("n", F.lit(0)), F.col("_word"))).alias("word"))
    )
    return stage(listed.join(rarity, "name", "left").fillna("", ["word"]).drop("words"), "filed-rules")


def url_verdicts(pages: DataFrame, rules: Iterable[UrlRule] | DataFrame, default: str = "allow") -> DataFrame:
    """Per page: page_id, host, path, rule, rank (of the rule that decides, else NULL) and verdict.

    ``rules`` are given as a list or, for large lists, as a table with the
    fields of :class:`UrlRule`. A page that no rule fits gets ``default``.
    Repeated pages are judged one by one; other columns are ignored; an empty
    table gives no rows.
    """
    if not isinstance(rules, DataFrame):
        schema = "name string, verdict string, pattern string, words array<string>, rank int"
        rules = pages.sparkSession.createDataFrame([tuple(r) for r in rules], schema)
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumns({"_address": F.concat("host", "path"), "_row": F.monotonically_increasing_id()})
    filed = file_rules(parsed, rules)
    # the empty word stands for rules without a word of their own, and keeps pages that fetch no rule
    fetching = parsed.withColumn("_word", F.explode(F.array_union(_words(F.col("_address")), F.array(F.lit("")))))
    candidates = lookup_join(fetching, filed, F.col("_word") == F.col("word"))
    fits = F.when(F.regexp_like("_address", F.col("pattern")), F.struct("rank", F.length("name").alias("size"), "name", "verdict"))
    return (
        candidates.groupBy("_row")
        .agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"), F.max(fits).alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            F.col("best.name").alias("rule"),
            F.col("best.rank").alias("rank"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
