"""A Katz backoff model of word sequences, trained on a corpus and scored on every document.

    P(w | h) = d(r) r / c(h)          if h w was seen r > 0 times in training
             = a(h) P(w | h')         otherwise, h' being h without its first word
    P(w)     = d(r) r / N             if w was seen r > 0 times in training
             = the mass that is left  for any unknown word

The discounts d are Good-Turing's for counts up to five, of their own for each
length of h w. a(h) makes the probabilities after each h add up to exactly 1.
Sequences of three and more words count as seen from ``REPEATED`` occurrences on.

A corpus has nearly as many different word pairs as words, so sequences travel
as packed arrays rather than rows. Documents are kept in chunks. A chunk sends
its different words, then its different pairs, and so on, to the partitions of
the count tables, which add up all chunks and answer in the same order. Only
what has frequent parts is sent on in longer sequences, since nothing longer can
be more frequent than its parts. Contexts that hold much of the corpus are split
over several partitions; what the answers say about a context adds up. The chunks
are stored in buckets, so that answers come to them and the texts never move.
Answers that later steps read again are stored in the same buckets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.tables import stage, stage_in_buckets, temporary_folder

#: Tokens of a chunk, about.
CHUNK = 1_000_000
#: Tokens for each partition of the count tables, about.
PARTITION = 2_500_000
#: Counts above this are not discounted.
TRUSTED = 5
#: Occurrences from which on a sequence of three or more words counts as seen.
REPEATED = 2
#: Rows hold up to a whole chunk, so few may travel to Python at once.
BATCH = "4m"
BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

END = b""  # no word is empty


def packed(values: np.ndarray) -> bytes:
    """An array's bytes, first bytes of all values first, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def packed_along(values: np.ndarray, ids: np.ndarray) -> bytes:
    """``values`` in the order of ``ids``, in which counts hardly change from one to the next and so take little room."""
    return packed(values[np.argsort(ids, kind="stable")])


def unpacked_along(data: bytes, kind: type, ids: np.ndarray) -> np.ndarray:
    values = np.empty(len(ids), kind)
    values[np.argsort(ids, kind="stable")] = unpacked(data, kind)
    return values


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of each different key stands, in the order of the keys, and each key's place in that order."""
    order = np.argsort(keys)
    ordered, new = keys[order], np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(keys), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[new], place


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One chunk after the other, so that only one is unpacked at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


CHUNKS = pa.schema(
    [("chunk", pa.int64()), ("n_tokens", pa.int64()), ("n_trained", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_()))]
    + [(name, pa.binary()) for name in ("lengths", "words", "counts", "tokens")]
)
CHUNKS_SQL = (
    "chunk long, n_tokens long, n_trained long, doc_ids array<long>, held_out array<boolean>, "
    "lengths binary, words binary, counts binary, tokens binary"
)


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Documents as token numbers, the most frequent words first, with the hash and training count of each word."""
    numbers = count(TaskContext.get().partitionId() << 24)

    def chunk(lot: tuple[dict[bytes, int], list[tuple]]) -> pa.RecordBatch:
        vocabulary, docs = lot
        tokens, lengths = np.concatenate([t for _, _, t in docs]), np.array([len(t) for _, _, t in docs], np.int32)
        held = np.array([h for _, h, _ in docs])
        order = np.argsort(-np.bincount(tokens), kind="stable")
        tokens = _inverse(order).astype(np.uint32)[tokens]
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in vocabulary], np.uint64)[order]
        trained = np.bincount(tokens[np.repeat(~held, lengths)], minlength=len(order))
        arrays = lengths, hashes, trained.astype(np.uint32), tokens
        row = [next(numbers), len(tokens), int((~held).sum()), [d for d, _, _ in docs], held.tolist(), *map(packed, arrays)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, CHUNKS.types)], schema=CHUNKS)

    # map keeps nothing of a chunk while the next one is collected
    return map(chunk, _lots(batches, size))


def _lots(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[dict[bytes, int], list[tuple]]]:
    """Documents of about ``size`` tokens in all, with a number for each different word; only these are kept as text."""
    vocabulary, docs, tokens = defaultdict(count().__next__), [], 0
    for batch in batches:
        for doc_id, held_out, text in zip(*batch.columns):
            words = (text.as_py() or b"").lower().split()
            words.append(END)
            docs.append((doc_id.as_py(), bool(held_out.as_py()), np.fromiter(map(vocabulary.__getitem__, words), np.uint32, len(words))))
            tokens += len(words)
            if tokens >= size:
                yield vocabulary, docs
                vocabulary, docs, tokens = defaultdict(count().__next__), [], 0
    if docs:
        yield vocabulary, docs


def least_times(length: int) -> int:
    """How often a sequence of ``length`` words must occur to count as seen."""
    return 1 if length < 3 else REPEATED


class Discounts(NamedTuple):
    """d(1) to d(TRUSTED), and 1 for larger counts."""

    values: np.ndarray

    @classmethod
    def of(cls, types: np.ndarray, least: int = 1) -> "Discounts":
        """Good-Turing discounts from ``types[r]``, the number of events seen r times, for r from ``least`` up to TRUSTED + 1.

        If these numbers do not fall as the formula needs them to, as in small
        corpora, every count is lowered by the same amount instead.
        """
        n, r = types.astype(float), np.arange(1, TRUSTED + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            cut = (TRUSTED + 1) * n[TRUSTED + 1] / n[1] if least == 1 else 0.0
            values = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut)
        used = values[least - 1 :]
        if not (np.isfinite(used).all() and (used > 0).all() and (used < 1).all()):
            values = (r - (n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5)) / r
        values[: least - 1] = 1.0  # no event has these counts, for which the formula divides by 0
        return cls(values)

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        """The discounted counts."""
        counts = counts.astype(float)
        small = (counts > 0) & (counts <= TRUSTED)
        counts[small] *= self.values[counts[small].astype(int) - 1]
        return counts

    def lost(self, rare: np.ndarray) -> np.ndarray:
        """What is taken from counts of which ``rare[r - 1]`` are r, in all."""
        return (np.arange(1, TRUSTED + 1) * (1 - self.values)) @ rare


class Unigrams(NamedTuple):
    tokens: int
    types: int
    discounts: Discounts
    unknown: float

    @classmethod
    def of(cls, stats: np.ndarray) -> "Unigrams":
        """``stats``: tokens, types, then how many types were seen 1, 2, ... times."""
        tokens, types, seen = int(stats[0]), int(stats[1]), np.concatenate(([0], stats[2:]))
        discounts = Discounts.of(seen)
        r = np.arange(1, TRUSTED + 1)
        left = float((seen[r] * r * (1 - discounts.values)).sum())
        # without rare words, one unknown word is taken as seen
        return cls(tokens + (not left), types, discounts, (left or 1.0) / (tokens + (not left)))

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.discounts(counts) / max(1, self.tokens), self.unknown)


def _frequencies(totals: np.ndarray) -> list[int]:
    """How many of ``totals`` are 1, 2, ... TRUSTED + 1."""
    return np.bincount(totals[(totals > 0) & (totals <= TRUSTED + 1)], minlength=TRUSTED + 2)[1:].tolist()


def _gathered(answers: DataFrame, name: str, *columns: str) -> DataFrame:
    """All answers to each chunk in one row; the row without a chunk has the partitions' statistics."""
    own = F.sort_array(F.collect_list(F.struct("part", *columns)))
    return answers.groupBy("chunk").agg(own.alias(name), F.collect_list("stats").alias("stats"))


def _sums(gathered: DataFrame) -> np.ndarray:
    """The partitions' statistics, added up."""
    stats = gathered.where("chunk is null").select(F.explode("stats").alias("stats"))
    rows = stats.select(F.posexplode("stats")).groupBy("pos").agg(F.sum("col")).collect()
    return np.array([total for _, total in sorted(rows)], np.int64)


def _table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(schema.types)], schema=schema)


def _slices(partition: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(partition, from, to) for an array that is sorted by partition."""
    starts = np.flatnonzero(np.diff(partition, prepend=-1))
    yield from zip(partition[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(partition)])


WORD_ANSWER = pa.schema(
    [("chunk", pa.int64()), ("part", pa.int32()), ("totals", pa.binary()), ("ids", pa.binary()), ("stats", pa.list_(pa.int64()))]
)


def word_totals(chunks: DataFrame, parts: int) -> DataFrame:
    """For each chunk and part, the training counts of the chunk's words in the whole corpus, and their numbers there.

    Frequent words have low numbers, which take little room in longer sequences.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words, counts in zip(*(c.to_pylist() for c in batch.columns)):
                words, counts = unpacked(words, np.uint64), unpacked(counts, np.uint32)
                part, order = _word_order(words, parts)
                rows = [(p, chunk, packed(words[order[a:b]]), packed(counts[order[a:b]])) for p, a, b in _slices(part)]
                yield pa.RecordBatch.from_pydict(dict(zip(("part", "chunk", "words", "counts"), map(list, zip(*rows)))), schema=sent)

    def add(rows: pa.Table) -> pa.Table:
        part, chunks_, words, counts = (c.to_pylist() for c in rows.columns)
        words = [unpacked(w, np.uint64) for w in words]
        known, place = distinct(np.concatenate(words))
        totals = np.bincount(place, np.concatenate([unpacked(c, np.uint32) for c in counts]), len(known)).astype(np.int64)
        ids = np.empty_like(totals)
        ids[np.argsort(-totals, kind="stable")] = np.arange(len(totals)) * parts + part[0] + 1
        own = np.split(place, np.cumsum([len(w) for w in words])[:-1])
        answers = [(c, part[0], packed_along(totals[at], ids[at]), packed(ids[at]), None) for c, at in zip(chunks_, own)]
        stats = [int(totals.sum()), int((totals > 0).sum()), *_frequencies(totals)]
        return _table(WORD_ANSWER, [*answers, (None, part[0], None, None, stats)])

    sent = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())])
    requests = chunks.select("chunk", "words", "counts").mapInArrow(send, "part int, chunk long, words binary, counts binary")
    return requests.groupBy("part").applyInArrow(add, "chunk long, part int, totals binary, ids binary, stats array<long>")


NUMBERED = pa.schema(
    [("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_()))]
    + [(name, pa.binary()) for name in ("lengths", "tokens", "ids", "totals")]
)
NUMBERED_SQL = "chunk long, doc_ids array<long>, held_out array<boolean>, lengths binary, tokens binary, ids binary, totals binary"


def numbered(chunks: DataFrame, totals: DataFrame, parts: int) -> DataFrame:
    """Chunks with the numbers and counts that their words have in the corpus, in place of hashes."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            back = _inverse(_word_order(unpacked(row["words"], np.uint64), parts)[1])
            own = [unpacked(a["ids"], np.int64) for a in row["answers"]]
            counts = np.concatenate([unpacked_along(a["totals"], np.int64, x) for a, x in zip(row["answers"], own)])[back]
            ids = np.concatenate(own)[back]
            values = *(row[c] for c in NUMBERED.names[:5]), packed(ids), packed_along(counts, ids)
            yield from _table(NUMBERED, [values]).to_batches()

    return chunks.drop("counts", "n_tokens", "n_trained").join(totals.drop("stats"), "chunk").mapInArrow(number, NUMBERED_SQL)


def _word_order(words: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    part = (words % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    return part[order], order


def mixed(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of numbers."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key = (key ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key = (key ^ (key >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
        key ^= key >> np.uint64(29)
    return key


class Sequences(NamedTuple):
    """The different word sequences of one length in a chunk."""

    place: np.ndarray  # for each token, the sequence that ends there, or -1
    words: np.ndarray  # the numbers of each sequence's words in the corpus
    times: np.ndarray  # in all of training
    shorter: np.ndarray  # what counts are divided by after the sequence without its first word


class Request(NamedTuple):
    """What a chunk asks about sequences that are one word longer, in the order in which it is sent."""

    part: np.ndarray  # of each context; one that is split has several parts
    contexts: np.ndarray
    runs: np.ndarray  # how many sequences of each context follow
    context: np.ndarray  # of each sequence
    last: np.ndarray  # the sequence without its first word
    times: np.ndarray  # in the chunk's training documents
    before: np.ndarray  # each token's context, or -1
    place: np.ndarray  # each token's sequence, or -1

    def slices(self) -> Iterator[tuple[int, slice, slice]]:
        """(part, its contexts, its sequences)."""
        ends = np.append(0, np.cumsum(self.runs))
        for part, a, b in _slices(self.part):
            yield part, slice(a, b), slice(ends[a], ends[b])


def _request(known: Sequences, trained: np.ndarray, starts: np.ndarray, length: int, hot: int, parts: int) -> Request:
    frequent = np.append(known.times >= least_times(length), False)
    before = np.roll(known.place, 1)
    before[starts] = -1
    before[~frequent[before]] = -1
    sent, size = (before >= 0) & frequent[known.place], len(known.times)
    keys = before[sent].astype(np.int64) * size + known.place[sent]
    first, found = distinct(keys)
    context, last = np.divmod(keys[first], size)
    del keys

    asked = np.zeros(size, bool)
    asked[before[before >= 0]] = True
    contexts = np.flatnonzero(asked)
    pieces = np.minimum(known.times[contexts] // hot + 1, parts)
    firsts = np.cumsum(pieces) - pieces
    owner = np.repeat(np.arange(len(contexts)), pieces)
    home = (mixed(*known.words[contexts].T) % np.uint64(parts)).astype(np.int64)
    part = (home[owner] + np.arange(len(owner)) - firsts[owner]) % parts
    order = np.lexsort((known.words[contexts, 0][owner], part))  # neighbours with near numbers take little room
    own = np.searchsorted(contexts, context)
    piece = (mixed(known.words[last, -1]) % pieces[own].astype(np.uint64)).astype(np.int64)
    entry = _inverse(order)[firsts[own] + piece]
    sequences = np.sort(entry * len(entry) + np.arange(len(entry))) % max(1, len(entry))  # by entry, else as they are

    place = np.full(len(before), -1, np.int32)
    place[sent] = _inverse(sequences)[found]
    times = np.bincount(found[trained[sent]], minlength=len(first))[sequences]
    runs = np.bincount(entry, minlength=len(order))
    return Request(part[order], contexts[owner[order]], runs, context[sequences], last[sequences], times, before, place)


def _inverse(order: np.ndarray) -> np.ndarray:
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return back


class Model(NamedTuple):
    """What every task knows of the training documents."""

    unigrams: Unigrams
    discounts: tuple[Discounts, ...]  # for sequences of one word, two words, ...
    train_tokens: int
    trained_docs: int
    parts: int


class Reading:
    """A chunk and what the answers so far tell of its tokens. Each text begins with a token of its own, which has no probability."""

    def __init__(self, row: dict, model: Model):
        self.model, self.lengths = model, unpacked(row["lengths"], np.int32) + 1
        tokens, ids = unpacked(row["tokens"], np.uint32), unpacked(row["ids"], np.int64)
        self.totals = np.append(unpacked_along(row["totals"], np.int64, ids), model.trained_docs)
        ids = np.append(ids, 0)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.real = np.ones(len(tokens) + len(self.lengths), bool)
        self.real[self.starts] = False
        self.tokens = np.full(len(self.real), len(ids) - 1, np.int32)
        self.tokens[self.real] = tokens
        self.trained = np.repeat(~np.array(row["held_out"]), self.lengths)
        self.chance = model.unigrams.probability(self.totals)[self.tokens]
        self.known = Sequences(self.tokens, ids[:, None], self.totals, np.full(len(ids), max(1, model.unigrams.tokens)))
        for length in range(2, len(model.discounts) + 1):
            self._learn(self.request(length), row[f"answers_{length}"] or [], length)

    def request(self, length: int) -> Request:
        hot = max(1, self.model.train_tokens // self.model.parts // 4)
        return _request(self.known, self.trained, self.starts, length, hot, self.model.parts)

    def _learn(self, asked: Request, answers: list[dict], length: int) -> None:
        """Take each token's probability from sequences of ``length`` words where they are seen; back off elsewhere."""
        known, (shorter, discounts) = self.known, self.model.discounts[length - 2 : length]
        times = np.concatenate([np.zeros(0, np.int64), *(unpacked(a["times"], np.uint32) for a in answers)]).astype(np.int64)
        left, lost, covered = known.times.astype(float), np.zeros(len(known.times)), np.zeros(len(known.times))
        for answer, (_, entries, _) in zip(answers, asked.slices()):
            own = asked.contexts[entries]
            left[own] -= unpacked(answer["kept"], np.int64)
            lost[own] += discounts.lost(unpacked(answer["rare"], np.uint32).reshape(TRUSTED, -1))
            covered[own] += unpacked(answer["shorter_kept"], np.int64) - shorter.lost(unpacked(answer["shorter_rare"], np.uint32).reshape(TRUSTED, -1))
        left += lost
        all_trusted = left == 0  # then one unseen word is taken as seen, to leave it some probability
        after = np.maximum(1, known.times + all_trusted)
        backoff = np.where(all_trusted, 1.0, left) / after / (1 - covered / known.shorter)

        follows, seen = asked.before >= 0, asked.place >= 0
        seen[seen] = times[asked.place[seen]] >= least_times(length)
        self.chance[follows] *= backoff[asked.before[follows]]
        self.chance[seen] = discounts(times)[asked.place[seen]] / after[asked.before[seen]]
        words = np.column_stack((known.words[asked.context], known.words[asked.last, -1]))
        self.known = Sequences(asked.place, words, times, after[asked.last])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of its tokens' values for each document."""
        return np.add.reduceat(np.where(self.real, values, 0), self.starts)


ANSWERS = "times", "rare", "kept", "shorter_rare", "shorter_kept"
ANSWER = pa.schema(
    [("chunk", pa.int64()), ("part", pa.int32())]
    + [(name, pa.binary()) for name in ANSWERS]
    + [("stats", pa.list_(pa.int64()))]
)
ANSWER_SQL = "chunk long, part int, " + ", ".join(f"{name} binary" for name in ANSWERS) + ", stats array<long>"


def sequence_totals(chunks: DataFrame, model: Model, length: int) -> DataFrame:
    """For each chunk and part, how often the chunk's sequences of ``length`` words were seen in training.

    And of each context: how many different words followed it 1, 2, ... TRUSTED
    times and how often seen ones did in all, and the same of the counts that
    these words have after the context without its first word.
    """
    least = least_times(length)
    names = "contexts", "runs", "words", "counts", "times"
    sent = pa.schema([("part", pa.int32()), ("chunk", pa.int64())] + [(n, pa.binary()) for n in names])

    def requests_of(row: dict) -> pa.Table:
        reading = Reading(row, model)
        asked, known, rows = reading.request(length), reading.known, []
        for part, entries, own in asked.slices():
            words = known.words[asked.last[own], -1]
            arrays = (
                packed(np.diff(known.words[asked.contexts[entries]].T, prepend=0)),
                packed(asked.runs[entries].astype(np.uint32)),
                packed(words),
                packed_along(known.times[asked.last[own]], words),
                packed(asked.times[own].astype(np.uint32)),
            )
            rows.append((part, row["chunk"], *arrays))
        return _table(sent, rows)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield from requests_of(row).to_batches()

    def add(rows: pa.Table) -> pa.Table:
        part, chunks = rows.column(0)[0].as_py(), rows.column(1).to_pylist()
        column = lambda name, kind: [unpacked(x.as_py(), kind) for x in rows.column(name)]
        contexts = [mixed(*np.cumsum(c.reshape(length - 1, -1), 1)) for c in column("contexts", np.int64)]
        words = column("words", np.int64)
        sizes = [len(w) for w in words]
        counts = np.concatenate([unpacked_along(x.as_py(), np.int64, w) for x, w in zip(rows.column("counts"), words)])
        context = np.repeat(np.concatenate(contexts), np.concatenate(column("runs", np.uint32)))
        keys = mixed(context, np.concatenate(words))
        del words
        first, place = distinct(keys)
        del keys
        totals = np.bincount(place, np.concatenate(column("times", np.uint32)), len(first)).astype(np.int64)
        seen = totals >= least
        context, counts = context[first[seen]], counts[first[seen]]
        one, at = distinct(context)
        known, nothing = context[one], len(one)  # nothing: the place of contexts that no seen word follows
        rare, kept = _by_context(at, totals[seen], nothing + 1)
        shorter_rare, shorter_kept = _by_context(at, counts, nothing + 1)
        del first, context, counts, at
        answers = []
        for chunk, own, of_chunk in zip(chunks, contexts, np.split(place, np.cumsum(sizes)[:-1])):
            where = np.searchsorted(known, own)
            where[np.append(known, 0)[where] != own] = nothing
            arrays = totals[of_chunk].astype(np.uint32), rare[:, where], kept[where], shorter_rare[:, where], shorter_kept[where]
            answers.append((chunk, part, *map(packed, arrays), None))
        return _table(ANSWER, [*answers, (None, part, *[None] * len(ANSWERS), _frequencies(totals[seen]))])

    requests = chunks.drop("doc_ids").mapInArrow(send, "part int, chunk long, " + ", ".join(f"{n} binary" for n in names))
    return requests.groupBy("part").applyInArrow(add, ANSWER_SQL)


def _by_context(context: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each context, how many of its counts are 1, 2, ... TRUSTED, and the sum of all."""
    rare = [np.bincount(context[counts == r], minlength=size).astype(np.uint32) for r in range(1, TRUSTED + 1)]
    return np.stack(rare), np.bincount(context, counts, size).astype(np.int64)


SCORES = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64())]
    + [("base_score", pa.float64()), ("score", pa.float64())]
)


def _score(row: dict, model: Model) -> pa.RecordBatch:
    """Log10 probabilities of a chunk's documents."""
    reading = Reading(row, model)
    base = np.log10((reading.totals + 1) / (model.train_tokens + model.unigrams.types + 1))
    columns = (
        row["doc_ids"],
        row["held_out"],
        reading.lengths - 1,
        reading.sums((reading.totals > 0)[reading.tokens]).astype(np.int64),
        np.full(len(reading.lengths), model.train_tokens),
        reading.sums(base[reading.tokens]),
        reading.sums(np.log10(reading.chance)),
    )
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SCORES.types)], schema=SCORES)


def katz_scores(docs: DataFrame, order: int = 3, chunk_tokens: int = CHUNK) -> DataFrame:
    """Per document of ``docs`` (doc_id, held_out, text): its log10 probability under the model.

    The model learns from the documents that are not held out and looks at
    ``order`` - 1 words before each word; ``chunk_tokens`` is how much text a task
    works on at once. Words are runs of anything but ASCII
    white space, A-Z in lower case; each text has an end token. Columns: doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (unigrams with one added to each count) and score. NULL and empty
    texts are the end token alone. Repeated rows count and are scored each time;
    long texts are scored whole; an empty table gives no rows. Words and
    sequences are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "held_out", F.col("text").cast("binary"))
    usual_batch = spark.conf.get(BATCH_OPTION)
    spark.conf.set(BATCH_OPTION, BATCH)
    try:
        with temporary_folder(spark, "language-model") as folder:
            with temporary_folder(spark, "chunks") as read:
                chunks = stage_in_buckets(rows.mapInArrow(lambda batches: _chunks(batches, chunk_tokens), CHUNKS_SQL), "chunks", "chunk", read)
                n_tokens, trained_docs = chunks.agg(F.sum("n_tokens"), F.sum("n_trained")).first()
                if not n_tokens:
                    return spark.createDataFrame([], SCORES_SQL)
                parts = max(8, n_tokens // PARTITION)
                words = _gathered(stage(word_totals(chunks, parts), "word-totals", read), "answers", "totals", "ids")
                stats = _sums(words)
                known = stage_in_buckets(numbered(chunks, words, parts), "numbered", "chunk", folder)
            unigrams = Unigrams.of(stats)
            model = Model(unigrams, (unigrams.discounts,), int(stats[0]), trained_docs, parts)
            for length in range(2, order + 1):
                name, found = f"answers_{length}", sequence_totals(known, model, length)
                if length < order:
                    found = stage_in_buckets(_gathered(found, name, *ANSWERS), name, "chunk", folder)
                else:  # read once more only
                    found = _gathered(stage(found, name, folder), name, *ANSWERS)
                types = np.zeros(TRUSTED + 2, np.int64)
                seen = _sums(found)
                types[1 : len(seen) + 1] = seen
                model = model._replace(discounts=(*model.discounts, Discounts.of(types, least_times(length))))
                known = known.join(found.drop("stats"), "chunk", "left")

            def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for row in _rows(batches):
                    yield _score(row, model)

            return stage(known.mapInArrow(score, SCORES_SQL), "scores")
    finally:
        spark.conf.set(BATCH_OPTION, usual_batch)


SCORES_SQL = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
