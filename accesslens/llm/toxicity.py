"""Toxicity by nearest labelled examples.

Documents are TF-IDF vectors over all words of the labelled examples. A word
weighs more the surer its share differs between toxic and clean examples, but
every word counts, however rare. A document's score is the vote of its nearest
examples, weighted by cosine similarity. The search is exact: common words are
compared for many texts at once, as a product of matrices. For all other words an
inverted index keeps the largest weight in each block of examples, so that only
blocks are read whose examples can still be among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.tables import stage

#: Labelled documents of each class that serve as examples, at most.
EXAMPLES = 2048
BLOCK = 64
#: Most frequent words of the examples, whose weights are kept for all examples.
COMMON_WORDS = 256
#: Texts that are compared with the examples together.
TOGETHER = 128
NEIGHBOURS = 15
#: Similarity that the overall share of toxic documents counts for in a vote.
PRIOR_VOTE = 0.05
#: Lower-cases A-Z and makes every ASCII character but letters and digits a space.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


#: Numbers of different words and their weights, of length 1 as a vector.
Vector = tuple[np.ndarray, np.ndarray]


class Example(NamedTuple):
    doc_id: int
    toxic: int
    terms: dict[int, float]  # word number: weight, of length 1 as a vector


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class BlockMaxIndex:
    """Exact nearest examples by cosine similarity."""

    def __init__(self, examples: list[Example], words: int):
        # examples with the same main word stand together, so that blocks differ in their largest weights
        self.examples = sorted(examples, key=lambda e: (max(e.terms, key=lambda t: (e.terms[t], t), default=-1), e.doc_id))
        self.blocks = max(1, -(-len(examples) // BLOCK))
        sizes = [len(e.terms) for e in self.examples]
        terms = np.fromiter((t for e in self.examples for t in e.terms), np.int64, sum(sizes))
        weights = np.fromiter((w for e in self.examples for w in e.terms.values()), np.float64, sum(sizes))
        places = np.repeat(np.arange(len(sizes)), sizes)
        # the words of most examples have a whole row of weights
        frequency = np.bincount(terms, minlength=words)
        self.row = np.full(words, -1)
        common = np.argsort(-frequency, kind="stable")[:COMMON_WORDS]
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.blocks * BLOCK))
        in_row = self.row[terms] >= 0
        self.rows[self.row[terms[in_row]], places[in_row]] = weights[in_row]
        # all others have postings; a part is those of one word in one block
        terms, places, weights = terms[~in_row], places[~in_row], weights[~in_row]
        order = np.lexsort((places, terms))
        terms, self.places, self.weights = terms[order], places[order].astype(np.int32), weights[order]
        key = terms * self.blocks + self.places // BLOCK
        self.starts = np.flatnonzero(np.diff(key, prepend=-1))
        self.sizes = np.diff(self.starts, append=len(key))
        self.block = self.places[self.starts] // BLOCK
        self.most = np.maximum.reduceat(self.weights, self.starts) if len(key) else self.weights
        self.parts = np.searchsorted(terms[self.starts], np.arange(words + 1))

    def __getstate__(self) -> dict:
        """Tasks need the weights, not the examples' own dictionaries."""
        return self.__dict__ | {"examples": [e._replace(terms={}) for e in self.examples]}

    def nearest(self, queries: list[Vector], k: int = NEIGHBOURS) -> list[list[tuple[float, int]]]:
        """For each query the ``k`` best (similarity, place) with a similarity over 0, ties by place."""
        wanted = np.zeros((len(queries), len(self.rows)))
        for row, (terms, factors) in zip(wanted, queries):
            common = self.row[terms]
            row[common[common >= 0]] = factors[common >= 0]
        return [self._best(scores, *query, k) for scores, query in zip(wanted @ self.rows, queries)]

    def _best(self, scores: np.ndarray, terms: np.ndarray, factors: np.ndarray, k: int) -> list[tuple[float, int]]:
        """Adds the rarer words to ``scores``, but only in blocks that can reach the ``k`` best."""
        sizes = self.parts[terms + 1] - self.parts[terms]
        parts, factors = _ranges(self.parts[terms], sizes), np.repeat(factors, sizes)
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
        bounds = scores.reshape(-1, BLOCK).max(axis=1) + np.bincount(self.block[parts], factors * self.most[parts], self.blocks)
        chosen = (bounds >= least - 1e-12)[self.block[parts]]
        own = parts[chosen]
        postings = _ranges(self.starts[own], self.sizes[own])
        np.add.at(scores, self.places[postings], np.repeat(factors[chosen], self.sizes[own]) * self.weights[postings])
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
        near = np.flatnonzero((scores > 0) & (scores >= least))
        near = near[np.argsort(-scores[near], kind="stable")][:k]
        return list(zip(scores[near].tolist(), near.tolist()))


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two smallest hashes of three-word shingles for each text; copies with small changes mostly share them."""
    for batch in batches:
        marks = []
        for text in batch.column(2):
            words = plain_words(text.as_py() or b"")
            shingles = {b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
            hashes = np.array([xxhash.xxh64_intdigest(s) for s in shingles], dtype=np.uint64)
            marks.append((hashes.min(), (hashes * np.uint64(0x9E3779B97F4A7C15)).min()))
        first, second = (pa.array(np.array(m, dtype=np.uint64).view(np.int64)) for m in zip(*marks))
        yield pa.RecordBatch.from_arrays([*batch.columns, first, second], names=[*batch.schema.names, "first", "second"])


def without_copies(examples: DataFrame) -> DataFrame:
    """Examples (doc_id, toxic, text) of which few are copies, so that words of a copied text count once."""
    marked = examples.select("doc_id", "toxic", F.col("text").cast("binary").alias("text")).mapInArrow(
        _marks, "doc_id long, toxic int, text binary, first long, second long"
    )
    return marked.dropDuplicates(["toxic", "first"]).dropDuplicates(["toxic", "second"]).drop("first", "second")


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for toxic, text in zip(batch.column(0), batch.column(1)):
            words = sorted(set(plain_words(text.as_py() or b"")))
            yield pa.RecordBatch.from_arrays([pa.array([toxic.as_py()] * len(words), pa.int32()), pa.array(words, pa.binary())], names=["toxic", "word"])


def example_words(examples: DataFrame) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words of the examples, and in how many toxic and clean ones each is."""
    pairs = examples.select("toxic", "text").mapInArrow(_word_sets, "toxic int, word binary")
    counts = pairs.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).toArrow().sort_by("word")
    return counts["word"].to_pylist(), *(counts[c].to_numpy().astype(float) for c in ("t", "c"))


def class_difference(toxic: np.ndarray, clean: np.ndarray, sizes: dict[int, int]) -> np.ndarray:
    """1 and the log-likelihood ratio of a word's shares in the two classes: about 2 for words that tell nothing."""
    both, every = toxic + clean, max(1, sum(sizes.values()))
    ratio = np.zeros(len(both))
    for label, found in ((1, toxic), (0, clean)):
        expected = both * sizes.get(label, 0) / every
        ratio += 2 * found * np.log(np.where(found > 0, found, 1) / np.where(found > 0, expected, 1))
    return 1 + np.maximum(ratio, 0)


def term_counts(text: bytes | None, number: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the words of a text that have one, and how often each occurs."""
    words = plain_words(text or b"")
    found = np.fromiter(map(number.get, words, repeat(-1)), np.int64, len(words))
    found.sort()
    starts = np.flatnonzero(np.diff(found, prepend=-1))
    return found[starts], np.diff(starts, append=len(found))


def document_frequencies(docs: DataFrame, number: dict[bytes, int]) -> np.ndarray:
    """In how many documents (doc_id, text) each numbered word is; last, the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(number) + 1, dtype=np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for text in batch.column(1):
                total[term_counts(text.as_py(), number)[0]] += 1
        terms = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], names=["term", "n"])

    found = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(len(number) + 1)
    frequencies[found["term"].to_numpy()] = found["n"].to_numpy()
    return frequencies


def _vector(terms: np.ndarray, counts: np.ndarray, word_weights: np.ndarray) -> Vector:
    weights = (1 + np.log(counts)) * word_weights[terms]
    return terms, weights / (np.linalg.norm(weights) or 1.0)


def _example_terms(examples: DataFrame, number: dict[bytes, int]) -> list[dict]:
    """doc_id, toxic, terms and counts of each example; their texts stay where they are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [term_counts(text.as_py(), number) for text in batch.column(2)]
            columns = [pa.array([t[i] for t in found], pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc_id", "toxic", "terms", "counts"])

    counted = examples.select("doc_id", "toxic", "text").mapInArrow(count, "doc_id long, toxic int, terms array<long>, counts array<long>")
    return counted.toArrow().to_pylist()


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, score (0 to 1, higher is likelier toxic) and evidence, the nearest examples' doc_ids.

    ``labels`` has doc_id and toxic (0 or 1; others are left out). Of each
    class a seeded choice of ``EXAMPLES`` documents is learned from; the
    classes' true shares weigh their votes. Document frequencies are counted
    over all ``docs``. A text without any word of the examples gets the overall
    share of toxic documents. NULL texts count as empty.
    """
    ids_text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    usable = usable.select(F.col("doc_id").cast("long").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    population = dict(usable.groupBy("toxic").count().collect())
    seeded = [F.xxhash64("_id"), F.col("_id")]
    sample = usable.where("toxic = 1").orderBy(*seeded).limit(EXAMPLES).union(usable.where("toxic = 0").orderBy(*seeded).limit(EXAMPLES))
    sample = stage(sample.dropDuplicates(["_id"]), "toxicity-sample")  # at most 2 x EXAMPLES rows
    found = ids_text.join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
    chosen = stage(without_copies(found), "toxicity-examples")
    sizes = dict(chosen.groupBy("toxic").count().collect())
    words, in_toxic, in_clean = example_words(chosen)

    number = {w: i for i, w in enumerate(words)}
    texts = ids_text.select("doc_id", F.col("text").cast("binary").alias("text"))
    *frequency, total = document_frequencies(texts, number)
    word_weights = (np.log((total + 1) / (np.array(frequency) + 1)) + 1) * class_difference(in_toxic, in_clean, sizes)
    examples = []
    for row in _example_terms(chosen, number):
        terms, weights = _vector(np.array(row["terms"], np.int64), np.array(row["counts"], np.int64), word_weights)
        examples.append(Example(row["doc_id"], row["toxic"], dict(zip(terms.tolist(), weights.tolist()))))
    weight = {y: population.get(y, 0) / max(1, n) for y, n in sizes.items()}
    overall = (sum(weight[e.toxic] * e.toxic for e in examples) + 0.5) / (sum(weight[e.toxic] for e in examples) + 1)
    index = BlockMaxIndex(examples, len(words))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(at, TOGETHER)
                found = index.nearest([_vector(*term_counts(text.as_py(), number), word_weights) for text in batch.column(1)])
                scores, evidence = [], []
                for near in found:
                    votes = [(s * weight[index.examples[i].toxic], index.examples[i].toxic) for s, i in near]
                    for_toxic, all_votes = sum(v * t for v, t in votes), sum(v for v, _ in votes)
                    scores.append((for_toxic + PRIOR_VOTE * overall) / (all_votes + PRIOR_VOTE) if near else overall)
                    evidence.append([index.examples[i].doc_id for _, i in near])
                columns = [batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "evidence"])

    return texts.mapInArrow(vote, "doc_id long, score double, evidence array<long>")
