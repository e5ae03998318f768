"""Best-fit packing of tokenized documents into training sequences.

Only documents longer than a sequence are cut. The plan is made from the
histogram of piece lengths, which has at most one count per length whatever
the number of documents: best-fit decreasing over counts gives runs of equal
slots. Each piece then takes the slot that stands at its rank among the
pieces of its length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.tables import stage, stage_in_buckets

#: Tokens that a task hands over at once, about.
TOKENS_TOGETHER = 1 << 20

#: The split pattern of byte-level BPE with spaces kept at word starts.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_BEYOND_LATIN = re.compile("[^\x00-ɏ]")


def byte_of_symbol() -> dict[str, int]:
    """The printable symbols that stand for bytes in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Token ids as the ``tokenizers`` library gives them for a byte-level BPE file.

    Latin texts take a faster encoder built from the same vocabulary; for
    others, where character classes may differ between Unicode versions, the
    library itself is asked.
    """

    def __init__(self, definition: str):
        self.library = tokenizers.Tokenizer.from_str(definition)
        content = json.loads(definition)
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte = byte_of_symbol()
        ranks = {bytes(byte[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in added}
        self.latin = tiktoken.Encoding("latin", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def __call__(self, text: str) -> np.ndarray:
        if text.isascii() or not _BEYOND_LATIN.search(text):
            try:
                return self.latin.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # its pattern gives up on very long runs of white space
                pass
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=1)
def _encoder(file_name: str) -> ByteLevelEncoder:
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        return ByteLevelEncoder(f.read())


def cut_points(n: int, limit: int) -> list[int]:
    """Starts of the pieces of a document of ``n`` ids: only the first piece may be shorter than ``limit``."""
    if n <= limit:
        return [0]
    return [0, *range(n % limit or limit, n, limit)]


def _flat(rows: list[tuple], ids: list[np.ndarray], schema: pa.Schema) -> pa.RecordBatch:
    """A batch of pieces; their ids, if asked for, are one flat array with offsets."""
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)]
    if len(columns) < len(schema):
        offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids])))
        columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32))))
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, limit: int = 1024, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: its ids, then ``end_id``, cut only if longer than ``limit``.

    Columns: doc_id, piece, start, length, ids_crc32 (of the little-endian
    32-bit ids); _part, the task that read the document, and _at, the piece's
    place among those of the task; and, if asked for, the ids. NULL and empty
    texts are the end id alone.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    file_name = tokenizer_file.rstrip("/").rpartition("/")[2]
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "_part": pa.int64(), "_at": pa.int32()}
    schema = pa.schema([*kinds.items(), *[("ids", pa.list_(pa.int32()))] * with_ids])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, at = _encoder(file_name), TaskContext.get().partitionId(), count()
        rows, held, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                starts = cut_points(len(ids), limit)
                for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes()), part, next(at)))
                    if with_ids:
                        held.append(ids[a:b])
                size += len(ids)
                if size >= TOKENS_TOGETHER:
                    yield _flat(rows, held, schema)
                    rows, held, size = [], [], 0
        if rows:
            yield _flat(rows, held, schema)

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, _part long, _at int" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, columns)


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Slots for ``counts`` pieces of each length by best-fit decreasing, as runs of equal slots.

    A run's columns: length, rank of its first piece among those of that
    length, its first sequence, pieces per sequence, offset of the first one.
    Sequences that hold the same lengths are handled as one group, so the work
    depends on the number of different lengths alone.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free space: first sequence, how many
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left, free = 0, counts[length], length
        while left:
            while free <= capacity and not room[free]:
                free += 1
            if free > capacity:
                per = capacity // length
                first, n, at = sequences, max(1, left // per), capacity
                sequences += n
            else:
                at = free
                per = at // length
                first, n = room[at].pop()
            per = min(per, left)
            used = min(n, left // per)
            runs.append((length, rank, first, per, capacity - at))
            rank, left = rank + used * per, left - used * per
            room[at - per * length].append((first, used))
            if n > used:
                room[at].append((first + used, n - used))
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def _places(pieces: DataFrame, counts: dict[int, int], capacity: int) -> DataFrame:
    """For each task's pieces (_part, _at, length), in order: their sequences and offsets, as two arrays."""
    runs = best_fit_plan(counts, capacity)
    stride = max(counts.values()) + 1
    keys = runs[:, 0] * stride + runs[:, 1]
    order = np.argsort(keys)
    keys, runs = keys[order], runs[order]
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = pieces.groupBy("_part", "length").count().select("_part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))

    def place(pieces: pa.Table, firsts: pa.Table) -> pa.Table:
        length = pieces["length"].to_numpy()[np.argsort(pieces["_at"].to_numpy())]
        first = np.zeros(capacity + 1, np.int64)
        first[firsts["length"].to_numpy()] = firsts["first"].to_numpy()
        order = np.argsort(length, kind="stable")
        ordered = length[order]
        rank = np.empty_like(length)  # among all pieces of the length: those of tasks before, then those before in this task
        rank[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered)
        rank += first[length]
        run = runs[np.searchsorted(keys, length * stride + rank, side="right") - 1]
        nth, in_sequence = np.divmod(rank - run[:, 1], run[:, 3])
        columns = [[pieces["_part"][0].as_py()], [run[:, 2] + nth], [run[:, 4] + in_sequence * length]]
        return pa.table(dict(zip(("_part", "_sequences", "_offsets"), columns)))

    narrow = pieces.select("_part", "_at", "length")
    return narrow.groupBy("_part").cogroup(firsts.groupBy("_part")).applyInArrow(place, "_part long, _sequences array<long>, _offsets array<long>")


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Rows of :func:`token_pieces` with sequence_id and offset: few sequences of at most ``capacity`` ids, filled without gaps.

    Pieces are stored in buckets by the task that made them, and their places
    are brought to them, so token ids are never shuffled.
    """
    spark = pieces.sparkSession
    stored = stage_in_buckets(pieces, "token-pieces", "_part")  # each task writes one file
    counts = dict(stored.groupBy("length").count().collect())  # at most one row for each length
    columns = [c for c in pieces.columns if c not in ("_part", "_at")]
    if not counts:
        return spark.createDataFrame([], pieces.select(*columns).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema)
    places = stage(_places(stored, counts, capacity), "piece-places").hint("shuffle_hash")
    return stored.join(places, "_part").select(*columns, F.get("_sequences", F.col("_at")).alias("sequence_id"), F.get("_offsets", F.col("_at")).alias("offset"))


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024, with_ids: bool = False
) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) tokenized and packed; one row per piece.

    Rows with the same doc_id, repeated ones too, are packed each on their
    own. Very long texts become many pieces; an empty table gives no rows.
    """
    return pack(token_pieces(docs, tokenizer_file, end_id, capacity, with_ids), capacity)
