"""Language identification by compression.

For each language some known texts make up a raw zstandard dictionary. A text
compresses best with the dictionary of its own language, since it shares words
and word parts with it. The language with the smallest size is chosen; if the
next one is hardly larger, the choice is marked as not clear.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.tables import lookup_join, stage

#: Different texts of each language that its dictionary is made of, at most, and the characters taken of each.
SAMPLE_TEXTS = 256
SAMPLE_CHARS = 512
#: Bytes that are compressed at a time: in longer pieces a text's own words would tell more than the dictionary.
PIECE = 4096
#: Relative difference in size under which the choice is not clear.
NARROW = 0.01
#: Relative difference in size that makes the smaller language e times as likely.
SPREAD = 0.02
UNKNOWN = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")
_FORMAT = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
_SEARCH = {"window_log": 18, "hash_log": 16, "chain_log": 14, "search_log": 3, "min_match": 4, "target_length": 1, "strategy": zstandard.STRATEGY_FAST}


def letters(text: str) -> str:
    """The words of a text in lower case without anything but letters, so that layout and capitals don't count."""
    return _NO_LETTERS.sub(" ", text.lower()).strip()


def sample_texts(examples: DataFrame) -> dict[str, list[str]]:
    """For each language, parts of up to ``SAMPLE_TEXTS`` different texts of ``examples`` (text, lang), chosen by hash.

    Languages with fewer texts than others come last. Only texts whose hash
    falls into a share that holds about twice as many as needed are sorted.
    """
    known = examples.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.xxhash64("text")
    sizes = stage(known.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_n"), F.approx_count_distinct(place).alias("_different")), "languages")
    near = lookup_join(known, sizes, F.col("lang") == F.col("_lang"), "inner").where(
        F.pmod(place, F.lit(1 << 30)) * F.col("_different") <= F.lit(2.0 * SAMPLE_TEXTS * (1 << 30))
    )
    start = F.pmod(place, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    part = F.substring(F.col("text"), start.cast("int"), F.lit(SAMPLE_CHARS))
    different = near.groupBy("lang", place.alias("_place")).agg(F.min(part).alias("part"), F.max("_n").alias("_n"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("_place"))
    chosen = different.withColumn("_nth", nth).where(F.col("_nth") <= SAMPLE_TEXTS).orderBy(F.desc("_n"), "lang", "_nth")
    found: dict[str, list[str]] = {}
    for lang, text in chosen.select("lang", "part").collect():  # at most SAMPLE_TEXTS rows for each language
        found.setdefault(lang, []).append(text)
    return found


class LanguageSizes:
    """Compressed sizes of texts with the dictionary of each language."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = [*samples]
        self.dictionaries = [" ".join(map(letters, texts)).encode() for texts in samples.values()]
        self._compress: list = []

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compress": []}

    def __call__(self, text: str) -> np.ndarray:
        """Sizes in the order of ``languages``, for a text without anything but letters."""
        if not self._compress:
            setting = zstandard.ZstdCompressionParameters(**_SEARCH, **_FORMAT)
            for content in self.dictionaries:
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=setting)
                self._compress.append(zstandard.ZstdCompressor(dict_data=known, compression_params=setting).compress)
        data = text.encode("utf-8", "replace")
        pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
        return np.array([sum(len(compress(p)) for p in pieces) for compress in self._compress])


def judge(sizes: np.ndarray) -> tuple[int, float, bool]:
    """(place of the smallest size, its score, whether the choice is clear)."""
    best = int(sizes.argmin())
    over = np.sort(sizes / sizes[best] - 1)
    return best, float(1 / np.exp(-over / SPREAD).sum()), bool(len(sizes) == 1 or over[1] >= NARROW)


def languages(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Per document: doc_id, lang, score and clear.

    ``examples`` (text, lang) are texts of known language; ``docs`` needs doc_id
    and text alone. ``lang`` is the likeliest language, and ``und`` with a
    score of 0 for NULL texts, texts without a letter, or if there are no
    examples. ``score`` is the likelihood of ``lang`` among all languages.
    ``clear`` is false where another language comes close; filters should
    leave such documents to other means. Equal sizes go to the language with
    more examples. Repeated rows are judged alike; an empty table gives no rows.
    """
    sizes = LanguageSizes(sample_texts(examples))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = letters(value.as_py() or "")
                if sizes.languages and any(map(str.isalpha, text)):
                    best, score, clear = judge(sizes(text))
                    rows.append((sizes.languages[best], score, clear))
                else:
                    rows.append((UNKNOWN, 0.0, False))
            found = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=["doc_id", "lang", "score", "clear"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(identify, f"doc_id {key}, lang string, score double, clear boolean")
