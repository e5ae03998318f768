"""Collocations: phrases whose words occur together far more often than apart.

The documents of each language are cut into shards. A shard is indexed like a
compressed text index (FM-index), but over words: its places are sorted by the
words that follow, and the words before them (the Burrows-Wheeler transform)
tell how a phrase can be extended. A second index of the reversed text extends
phrases to the right; the intervals of both are kept in step. Each place is
sorted by as many words as the longest phrase has, which is all that counting needs.

Shards count single words, then pairs, then triples, and Spark adds the counts
up over all shards after each step. Only what is frequent in the whole language
is extended further, since nothing longer can be more frequent than its parts.
Shards know frequent pairs by a bitmap of fixed size. A rare pair that shares its
bit with a frequent one is extended too, and falls away when triples are added up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.ngram_model import packed, unpacked
from accesslens.llm.tables import lookup_join, stage, stage_in_buckets

#: Words of a shard, about; one document is never divided.
SHARD = 2_000_000
#: Most rows that a task hands over at once.
ROWS = 100_000
#: Parts of a language whose best phrases are found on their own.
PARTS = 64
#: Bits of the map of frequent pairs (8 MB), a prime. A fuller map lets more rare triples through to the adding up, with the same result.
BITS = 67_108_859
BITMAP = 32_768  # bits of one of Spark's bitmaps
UNKNOWN = "und"

#: Lower-cases A-Z and makes every character that ends a piece of text a full stop, which no word contains.
_PIECES = bytes(46 if b in b".,;:!?\n\v\f\r" else b for b in range(256)).lower()
STOP = b"."

SHARDS = pa.schema(
    [("shard", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64())), ("tokens", pa.binary())]
)


class _Open:
    """A shard that is being filled."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[STOP]
        self.texts: list[np.ndarray] = []

    def add(self, text: bytes) -> int:
        words = text.translate(_PIECES).replace(STOP, b" . ").split()
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
        self.texts.append(np.zeros(1, np.uint32))
        return len(words)

    def row(self, number: int, lang: str) -> pa.RecordBatch:
        tokens = np.concatenate(self.texts)
        counts = np.bincount(tokens, minlength=len(self.numbers))
        values = number, lang, [*self.numbers][1:], counts[1:].tolist(), packed(tokens)
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, SHARDS.types)], schema=SHARDS)


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers, shards, size = count(TaskContext.get().partitionId() << 32), defaultdict(_Open), 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            size += shards[lang.as_py()].add(text.as_py() or b"")
            if size >= SHARD:
                yield from (shard.row(next(numbers), name) for name, shard in shards.items())
                shards.clear()
                size = 0
    yield from (shard.row(next(numbers), name) for name, shard in shards.items())


class Phrases(NamedTuple):
    """Phrases of one length, each an interval of places in the index and in that of the reversed text."""

    words: np.ndarray  # one row for each phrase
    starts: np.ndarray
    reversed_starts: np.ndarray
    counts: np.ndarray

    def where(self, which: np.ndarray) -> "Phrases":
        return Phrases(*(column[which] for column in self))


def _sorted_places(text: np.ndarray, size: int) -> np.ndarray:
    """Places of ``text`` in the order of the three words that begin there; equal ones in any order."""
    second, third = np.roll(text, -1), np.roll(text, -2)
    if size**3 < 1 << 63:
        return np.argsort((text * size + second) * size + third)
    return np.lexsort((third, second, text))


class _Side:
    """The words before each place, in the order of the words after it."""

    def __init__(self, text: np.ndarray, size: int):
        self.size = size
        self.before = text[_sorted_places(text, size) - 1]
        self.moved = np.empty_like(text)  # where the place before each place stands
        self.moved[np.sort(self.before * len(text) + np.arange(len(text))) % len(text)] = np.arange(len(text))

    def extend(self, starts: np.ndarray, other_starts: np.ndarray, counts: np.ndarray):
        """For each different word before each interval: (interval, word, start, start on the other side, count)."""
        firsts = np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(starts)), counts)
        places = np.arange(len(owner)) + (starts - firsts)[owner]
        keys = owner * self.size + self.before[places]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        runs = np.flatnonzero(np.diff(keys, prepend=-1))
        owner, word = np.divmod(keys[runs], self.size)
        found = owner, word, self.moved[places[order[runs]]], other_starts[owner] + runs - firsts[owner], np.diff(runs, append=len(keys))
        return (column[word > 0] for column in found)


class WordIndex:
    """An index of a text of word numbers from 1 to ``size`` - 1, extending phrases of up to two words both ways.

    0 ends a piece of text; no phrase contains it.
    """

    def __init__(self, text: np.ndarray, size: int):
        self.text = np.concatenate(([0], text, [0])).astype(np.int64)
        self.size, self.frequencies = size, np.bincount(self.text, minlength=size)

    @cached_property
    def left(self) -> _Side:
        return _Side(self.text, self.size)

    @cached_property
    def right(self) -> _Side:
        return _Side(self.text[::-1], self.size)

    def words(self) -> Phrases:
        starts = np.cumsum(self.frequencies) - self.frequencies
        some = np.flatnonzero(self.frequencies[1:]) + 1
        return Phrases(some[:, None], starts[some], starts[some], self.frequencies[some])

    def extend_right(self, phrases: Phrases) -> Phrases:
        owner, word, reversed_starts, starts, counts = self.right.extend(phrases.reversed_starts, phrases.starts, phrases.counts)
        return Phrases(np.column_stack((phrases.words[owner], word)), starts, reversed_starts, counts)

    def extend_left(self, phrases: Phrases) -> Phrases:
        owner, word, starts, reversed_starts, counts = self.left.extend(phrases.starts, phrases.reversed_starts, phrases.counts)
        return Phrases(np.column_stack((word, phrases.words[owner])), starts, reversed_starts, counts)


def _bit(a, b):
    """The bit of a pair of word numbers, for columns and arrays alike; nothing in between passes 64 bits."""
    return (a % 1_999_999_973 * 1_640_531_513 + b % 1_999_999_973) % BITS


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """A map of ``BITS`` bits with those of ``pairs`` (a, b) set."""
    bit = _bit(F.col("a"), F.col("b")) + 1  # Spark's bitmaps begin at 1
    parts = pairs.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)))
    bits = np.zeros((BITS // BITMAP + 1, BITMAP // 8), np.uint8)
    for number, part in parts.toLocalIterator():
        bits[number - 1] = np.frombuffer(part, np.uint8)
    return bits.ravel()


def _index(batch: pa.RecordBatch, i: int) -> tuple[WordIndex, np.ndarray]:
    """The index of a shard over its frequent words, and their numbers in the whole language (from place 1)."""
    known = batch.column("known").slice(i, 1).flatten()
    known = np.column_stack([field.to_numpy(zero_copy_only=False) for field in known.flatten()])
    known = known[np.argsort(known[:, 1])]
    tokens = unpacked(batch.column("tokens")[i].as_py(), np.uint32)
    local = np.zeros(int(tokens.max()) + 1, np.int64)
    local[known[:, 0] + 1] = np.arange(1, len(known) + 1)
    return WordIndex(local[tokens], len(known) + 1), np.append(-1, known[:, 1])


def _handed_over(words: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(words), ROWS):
        columns = [*words[at : at + ROWS].T, counts[at : at + ROWS]]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns], names=[*"abc"[: words.shape[1]], "n"])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            index, ids = _index(batch, i)
            pairs = index.extend_right(index.words())
            yield from _handed_over(ids[pairs.words], pairs.counts)


def _triples(batches: Iterator[pa.RecordBatch], bitmap: Broadcast) -> Iterator[pa.RecordBatch]:
    def frequent(words: np.ndarray) -> np.ndarray:
        bit = _bit(words[:, 0], words[:, 1])
        return (bitmap.value[bit >> 3] >> (bit & 7) & 1).astype(bool)

    for batch in batches:
        for i in range(batch.num_rows):
            index, ids = _index(batch, i)
            pairs = index.extend_right(index.words())
            triples = index.extend_left(pairs.where(frequent(ids[pairs.words])))
            triples = triples.where(frequent(ids[triples.words[:, :2]]))
            yield from _handed_over(ids[triples.words], triples.counts)


def _score(whole: str, left: str, right: str) -> str:
    """The share of both parts' occurrences that are together, in millionths, exact also where products pass 64 bits."""
    wide = lambda name: f"cast({name} as decimal(19, 0))"
    return f"cast(1000000 * {wide(whole)} * {wide(whole)} as decimal(38, 0)) div ({wide(left)} * {wide(right)})"


def _best_cut(*cuts: tuple[str, str]) -> Column:
    """The cut (left, right) of a phrase with the lowest score, the first of equal ones."""
    found = [
        F.struct(F.expr(_score("a", x, y)).alias("score"), F.lit(k).alias("k"), F.col(x).alias("l"), F.col(y).alias("r"))
        for k, (x, y) in enumerate(cuts)
    ]
    return F.least(*found) if len(found) > 1 else found[0]


def collocations(docs: DataFrame, least: int = 10, best: int = 2000, covered_percent: int = 50) -> DataFrame:
    """Each language's ``best`` phrases of two or three words: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has text and lang; NULL is the language ``und``. ``a`` is how often
    the phrase occurs, at least ``least`` times; ``l`` and ``r`` the same of its
    two parts, cut where a * a / (l * r) is lowest; ``score`` is that in
    millionths, ``n`` the words of the language. A pair is left out if at
    least ``covered_percent`` of its occurrences lie in one triple. Phrases don't
    reach over ``.,;:!?`` or line ends. Repeated rows count each time; NULL and
    empty texts have no words; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    shards = texts.mapInArrow(_fill, "shard long, lang string, words array<binary>, counts array<long>, tokens binary")
    shards = stage_in_buckets(shards, "text-shards", "shard")
    sizes = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))

    listed = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "_word"))
    listed = listed.select("shard", "lang", "at", F.col("_word.words").alias("word"), F.col("_word.counts").alias("n"))
    words = listed.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    words = stage(words.select("lang", F.col("word").alias("_word"), "f", F.monotonically_increasing_id().alias("id")), "frequent-words")
    same_word = (listed["lang"] == words["lang"]) & (listed["word"] == words["_word"])
    known = lookup_join(listed, words, same_word, "inner").groupBy("shard").agg(F.collect_list(F.struct("at", "id")).alias("known"))
    indexed = shards.select("shard", "tokens").join(stage_in_buckets(known, "known-words", "shard"), "shard")

    pairs = indexed.mapInArrow(_pairs, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    pairs = stage(pairs, "frequent-pairs")
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(pairs))
    triples = indexed.mapInArrow(lambda batches: _triples(batches, bitmap), "a long, b long, c long, n long")
    triples = stage(triples.groupBy("a", "b", "c").agg(F.sum("n").alias("f")).where(F.col("f") >= least), "frequent-triples")
    pairs = pairs.withColumnsRenamed({"a": "_a", "b": "_b"})

    def with_word(rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the word and frequency of the word number in column ``name``."""
        named = words.select(F.col("id").alias("_id"), F.col("_word").cast("string").alias(f"word_{name}"), F.col("f").alias(f"f_{name}"), F.col("lang").alias(f"lang_{name}"))
        return lookup_join(rows, named, F.col(name) == F.col("_id"), "inner").drop("_id")

    def with_pair(rows: DataFrame, x: str, y: str) -> DataFrame:
        named = pairs.select("_a", "_b", F.col("f").alias(f"f_{x}{y}"))
        return lookup_join(rows, named, (F.col(x) == F.col("_a")) & (F.col(y) == F.col("_b")), "inner").drop("_a", "_b")

    inside = triples.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("_pair"), "f")
    inside = stage(inside.groupBy("_pair").agg(F.max("f").alias("_longer")).select("_pair.*", "_longer"), "covered-pairs")
    alone = lookup_join(pairs, inside, (F.col("_a") == F.col("a")) & (F.col("_b") == F.col("b")), "left")
    alone = alone.where(F.coalesce(100 * F.col("_longer") < covered_percent * F.col("f"), F.lit(True)))
    of_two = with_word(with_word(alone.select(F.col("_a").alias("x"), F.col("_b").alias("y"), F.col("f").alias("a")), "x"), "y")
    of_three = with_pair(with_pair(triples.select(F.col("a").alias("x"), F.col("b").alias("y"), F.col("c").alias("z"), F.col("f").alias("a")), "x", "y"), "y", "z")
    of_three = with_word(with_word(with_word(of_three, "x"), "y"), "z")
    found = of_two.select(F.col("lang_x").alias("lang"), F.concat_ws(" ", "word_x", "word_y").alias("phrase"), "a", _best_cut(("f_x", "f_y")).alias("cut")).union(
        of_three.select(F.col("lang_x").alias("lang"), F.concat_ws(" ", "word_x", "word_y", "word_z").alias("phrase"), "a", _best_cut(("f_x", "f_yz"), ("f_xy", "f_z")).alias("cut"))
    )
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # the best of each part of a language first, so that no task sorts all phrases of one
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    found = found.withColumn("_nth", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("_nth") <= best)
    top = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return top.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
