"""Quality rules with thresholds that follow the data.

A text's measures are compared with what is usual for its language and
source. Each group's distributions are kept as KLL quantile sketches, which
merge: the fewer documents a group has, the more the merged sketches of its
language count. Poor texts have high measures, so what is usual is read off the low
end of a distribution and the other sources of the language: a source may be
mostly poor texts without making them usual. All of this is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.tables import WORD, lookup_join, stage

SYMBOLS = "[#*$%&|<>]"
GAP = r"[\x20\x09-\x0D]+"

#: A measure is too high beyond its median by REACH times the distance to the upper quartile ...
REACH = 8.0
#: ... but never for a distance under this: what counts as a difference at all.
GRAIN = {"symbol_rate": 0.02, "capital_rate": 0.02, "dup_line_rate": 0.06, "repeat_rate": 0.06, "word_length": 0.5}
#: A median so many distances above the lowest tenth is one of poor texts, and this height is taken instead.
MEDIAN_REACH = 3.0
#: A group of a language and a source is judged wholly on its own from so many documents on, and in part before.
OWN_GROUP = 200

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(windows: str) -> Column:
    """Words covered by a window that occurs twice or more, from the sorted (hash, place) pairs of all windows."""
    again = f"filter({windows}, (x, i) -> x.h = get({windows}, i - 1).h or x.h = get({windows}, i + 1).h)"
    return F.expr(f"size(array_distinct(flatten(transform({again}, x -> array(x.at, x.at + 1, x.at + 2)))))")


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with one more column, ``measures``: a struct of counts over the whole text (NULL: of an empty one).

    n_words; word_chars, the characters in words; n_symbols, characters of
    ``#*$%&|<>``; n_lines with a word; n_dup_lines, those equal to an earlier
    line; n_repeat_words, words in three-word windows that the text has more
    than once; n_capitals. Windows are compared by 64-bit hashes.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, GAP), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    row = docs.select(F.struct(*columns).alias("_row"), text.alias("_text"), words.alias("_words"), lines.alias("_lines"))
    hashes = "transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2]))"
    row = row.withColumn("_hashes", F.expr(f"if(size(_words) > 3, {hashes}, cast(array() as array<bigint>))"))
    repeats = F.size("_hashes") > F.size(F.array_distinct("_hashes"))
    sorted_windows = "sort_array(transform(_hashes, (h, i) -> named_struct('h', h, 'at', i)))"
    row = row.withColumn("_windows", F.when(repeats, F.expr(sorted_windows)))
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.when(F.col("_windows").isNotNull(), _repeated_words("_windows")), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    return row.select("_row", measures.alias("measures")).select("_row.*", "measures")


def _rates(measures: str = "measures") -> dict[str, Column]:
    m = {c: F.col(f"{measures}.{c}") for c in (*COUNTS, "n_lines", "n_capitals")}
    rate = lambda n, of: F.when(of > 0, n / of).otherwise(F.lit(0.0))
    return {
        "symbol_rate": rate(m["n_symbols"], m["n_words"]),
        "capital_rate": rate(m["n_capitals"], m["word_chars"]),
        "dup_line_rate": rate(m["n_dup_lines"], m["n_lines"]),
        "repeat_rate": rate(m["n_repeat_words"], m["n_words"]),
        "word_length": rate(m["word_chars"], m["n_words"]),
    }


def usual_limits(measured: DataFrame) -> DataFrame:
    """The highest usual value of each measure for every language and source, from sketches over all documents.

    The distance from the median to the upper quartile counts only as far as
    the group's low end spreads as much, or the typical source of the language
    does, each source counting once. So up to about nine tenths of a group can
    be poor; a source that is unlike others throughout is usual for itself.
    """
    sketches = stage(
        measured.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(v).alias(k) for k, v in _rates().items()]
        ),
        "quality-sketches",
    )
    quantile = lambda sketch, rank: F.kll_sketch_get_quantile_double(sketch, F.lit(rank))
    of_language = sketches.groupBy(F.col("_lang").alias("_all")).agg(
        F.count("*").alias("n_sources"),
        *[F.kll_merge_agg_double(k).alias(f"all_{k}") for k in GRAIN],
        *[F.percentile_approx(quantile(F.col(k), 0.75) - quantile(F.col(k), 0.5), 0.5, 10_000).alias(f"typical_{k}") for k in GRAIN],
    )

    def limit(name: str) -> Column:
        own = F.least(F.col("n") / OWN_GROUP, F.lit(1.0))
        return (own * limit_of(name, name) + (1 - own) * limit_of(name, f"all_{name}")).alias(name)

    def limit_of(name: str, sketch: str) -> Column:
        lowest, low, middle, upper = (quantile(F.col(sketch), q) for q in (0.02, 0.1, 0.5, 0.75))
        typical = F.when(F.col("n_sources") > 1, F.col(f"typical_{name}"))
        distance = F.greatest(F.least(upper - middle, F.greatest(low - lowest, typical)), F.lit(GRAIN[name]))
        return F.least(middle, low + MEDIAN_REACH * distance) + REACH * distance

    return stage(
        sketches.join(of_language, F.col("_lang").eqNullSafe(F.col("_all"))).select("_lang", "_source", *[limit(k) for k in GRAIN]),
        "quality-limits",
    )


def judged(measured: DataFrame) -> DataFrame:
    """Rows of :func:`with_measures`, stored, with ``base_failed`` and ``kept``."""
    limits = usual_limits(measured)
    limits = limits.select("_lang", "_source", F.struct(*GRAIN).alias("_limits"))
    same_group = measured["lang"].eqNullSafe(limits["_lang"]) & measured["source"].eqNullSafe(limits["_source"])
    n_words, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    usual = F.lit(True)
    for name, value in _rates().items():
        usual &= value <= F.col(f"_limits.{name}")
    rows = lookup_join(measured, limits, same_group).drop("_lang", "_source")
    return rows.select(*[F.col(f"`{c}`") for c in measured.columns], base_failed.alias("_base_failed"), (~base_failed & usual).alias("_kept"))


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the counts its verdict rests on, base_failed and kept.

    ``base_failed``: under 50 words, or over half of the words are in repeated
    three-word windows. ``kept``: not failed, and no measure is beyond what is
    usual for the language and source. NULL languages and sources are groups
    of their own; repeated rows are judged alike; an empty table gives no rows.
    """
    measured = stage(with_measures(docs.select("doc_id", "lang", "source", "text")).drop("text"), "measures")
    return judged(measured).select(
        "doc_id",
        *[F.col(f"measures.{c}") for c in COUNTS],
        F.col("_base_failed").alias("base_failed"),
        F.col("_kept").alias("kept"),
    )


def drop_poor_documents(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` that pass the quality rules."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select("lang", "source", "text", F.struct(*columns).alias("_doc"))
    measured = stage(with_measures(rows).drop("text"), "measured-documents")
    return judged(measured).where("_kept").select("_doc.*")
