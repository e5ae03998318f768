"""Exact deduplication by Grace hashing.

1. Each task keeps the first of the equal texts it reads, with their number
   and the row that stays of them, so a text that a third of all documents share
   leaves a task once.
2. These texts are dealt out by their hash. A task that gets more than fits
   its memory writes them to spill files by the next digits of the hash and
   takes one file after the other, again and again if need be. What fits goes
   into an open-addressing table that compares complete texts.
3. The result goes back to the documents through the task-local
   representative, so no join key has more rows than one task read.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.tables import lookup_join, numbered_rows, stage

#: Bytes that a task holds in memory at once, for texts and what is kept with them.
MEMORY = 56 << 20
#: Bytes that Python takes for an entry of the table beside its text, and for one more member of a group.
ENTRY, MEMBER = 450, 48
#: Spill files that a bucket is split into.
FANOUT = 16


class TextTable:
    """An open-addressing hash table from complete texts to places 0, 1, 2, ..."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.texts: list[bytes] = []
        self.held = 0

    def place(self, digest: bytes, text: bytes) -> tuple[int, bool]:
        """The place of ``text``, and whether it is new."""
        code = int.from_bytes(digest[:8], "little")
        mask = len(self.slots) - 1
        at = code & mask
        while (found := self.slots[at]) >= 0:
            if self.hashes[found] == code and self.texts[found] == text:
                self.held += MEMBER
                return found, False
            at = (at + 1) & mask
        self.slots[at] = len(self.texts)
        self.hashes.append(code)
        self.texts.append(text)
        self.held += len(text) + ENTRY
        if 2 * len(self.texts) > len(self.slots):
            self._grow()
        return len(self.texts) - 1, True

    def _grow(self) -> None:
        mask = 4 * len(self.slots) - 1
        self.slots = [-1] * (mask + 1)
        for i, code in enumerate(self.hashes):
            at = code & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = i


def merge_equal(records: Iterable[tuple], memory: int = MEMORY, level: int = 0) -> Iterator[tuple]:
    """(representative, largest, group size) for records (digest, text, representative, largest, count).

    Records beyond ``memory`` bytes of different texts are split into spill
    files by digit ``level`` of the digest. The files have no name and vanish
    with the task.
    """
    table, groups, spills = TextTable(), [], None
    for record in records:
        digest, text, representative, largest, count = record
        if spills is not None:
            pickle.dump(record, spills[_digit(digest, level)])
            continue
        at, new = table.place(digest, text)
        if new:
            groups.append([largest, count, [representative], digest])
        else:
            group = groups[at]
            group[0] = max(group[0], largest)
            group[1] += count
            group[2].append(representative)
        if table.held > memory and len(groups) > 1 and level < 60:
            spills = [tempfile.TemporaryFile() for _ in range(FANOUT)]
            for known, (largest, count, members, digest) in zip(table.texts, groups):
                pickle.dump((digest, known, members, largest, count), spills[_digit(digest, level)])
            table, groups = TextTable(), []
    for largest, count, members, _ in groups:
        for member in _flat(members):
            yield member, largest, count
    for spill in spills or ():
        spill.seek(0)
        yield from merge_equal(_unpickled(spill), memory, level + 1)
        spill.close()


def _digit(digest: bytes, level: int) -> int:
    """One of 16 buckets from the half byte ``level`` of the digest, counted from its end."""
    return digest[-1 - level // 2] >> 4 * (level % 2) & 15


def _flat(members: list) -> Iterator[int]:
    for member in members:
        if isinstance(member, list):
            yield from _flat(member)
        else:
            yield member


def _unpickled(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


#: Of a document: doc_id, row, representative, digest. Of a different text: all, doc_id and row being those that stay.
LOCAL = pa.schema(
    [("doc_id", pa.int64()), ("row", pa.int64()), ("representative", pa.int64()), ("digest", pa.binary()), ("text", pa.binary()), ("count", pa.int64())]
)


def _rank(doc_id: int | None, row: int) -> tuple:
    """Of equal texts the one with the largest rank stays: by doc_id, NULL first, then by row."""
    return doc_id is not None, doc_id or 0, row


def _ranked(rank: tuple) -> tuple[int | None, int]:
    known, doc_id, row = rank
    return doc_id if known else None, row


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, then one with the text for each different text of the task."""
    base = TaskContext.get().partitionId() << 32
    table, groups, n = TextTable(), [], 0

    def texts() -> Iterator[pa.RecordBatch]:
        for i in range(0, len(groups), 512):
            part, own = groups[i : i + 512], table.texts[i : i + 512]
            ids, rows = zip(*(_ranked(g[1]) for g in part))
            columns = [ids, rows, [g[0] for g in part], [g[3] for g in part], own, [g[2] for g in part]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, LOCAL.types)], schema=LOCAL)

    for batch in batches:
        ids, rows, members, digests = batch.column(0).to_pylist(), batch.column(1).to_pylist(), [], []
        for doc_id, row, value in zip(ids, rows, batch.column(2)):
            text = (value.as_py() or b"").lower()
            digest = hashlib.sha256(text).digest()
            at, new = table.place(digest, text)
            if new:
                groups.append([base + n, _rank(doc_id, row), 1, digest])
                n += 1
            else:
                groups[at][1] = max(groups[at][1], _rank(doc_id, row))
                groups[at][2] += 1
            members.append(groups[at][0])
            digests.append(digest)
        empty = [None] * len(ids)
        columns = [ids, rows, members, digests, empty, empty]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, LOCAL.types)], schema=LOCAL)
        if table.held > MEMORY:
            yield from texts()
            table, groups = TextTable(), []
    yield from texts()


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[tuple]:
        for batch in batches:
            for columns in zip(*batch.columns):
                digest, text, representative, doc_id, row, count = (v.as_py() for v in columns)
                yield digest, text, representative, _rank(doc_id, row), count

    rows: list[tuple] = []
    for representative, largest, count in merge_equal(records()):
        rows.append((representative, *_ranked(largest), count))
        if len(rows) == 10_000:
            yield _result(rows)
            rows = []
    yield _result(rows)


def _result(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), pa.int64()) for c in columns], names=["representative", "keep_id", "keep_row", "group_size"]
    )


def _groups(rows: DataFrame) -> DataFrame:
    """(doc_id, row, digest, keep_id, keep_row, group_size) for rows (doc_id, row, text) with different numbers ``row``."""
    local = stage(
        rows.select(F.col("doc_id").cast("long"), "row", F.col("text").cast("binary")).mapInArrow(
            _combine, "doc_id long, row long, representative long, digest binary, text binary, count long"
        ),
        "local-texts",
    )
    merged = (
        local.where(F.col("count").isNotNull())
        .select("digest", "text", "representative", "doc_id", "row", "count")
        .repartition("digest")
        .mapInArrow(_merge, "representative long, keep_id long, keep_row long, group_size long")
    )
    members = local.where(F.col("count").isNull()).select("doc_id", "row", "representative", "digest")
    return members.join(merged, "representative")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept, text_sha256 (of the text with A-Z lower-cased).

    Texts are equal when they are the same after lower-casing A-Z; NULL counts
    as empty. Of equal texts one row stays: one with the largest doc_id, and
    only one of rows that repeat it. A NULL doc_id stays only where all are
    NULL. Other columns are ignored; an empty table gives no rows.
    """
    return _groups(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` without exact copies; one row of each group stays, also of repeated rows."""
    rows = numbered_rows(docs)
    groups = _groups(rows.select("_doc.doc_id", F.col("_row").alias("row"), "_doc.text"))
    copies = stage(groups.where("row <> keep_row").select(F.col("row").alias("_copy")), "exact-copies")
    return lookup_join(rows, copies, F.col("_row") == F.col("_copy"), "left_anti").select("_doc.*")
