"""Token counts, equal to those of the tokenizer library.

No piece of the vocabulary has a space after another character, or a line end.
So a text can be counted in units: a run of spaces with the word after it, or a
line end. The library is asked once for each unit that comes up, and its answers
are kept in a table; common words are looked up from then on.

Long texts are counted chunk by chunk. What a chunk does depends only on the unit
that is open where it starts, so it is kept as (text that ends that unit, tokens,
text left open), and such maps can be put together in any grouping.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a chunk.
CHUNK = 1 << 18
#: Memory for the library's answers: characters of all units, each with so many more for its entry.
TABLE, ENTRY = 1 << 26, 150

SPACE = "▁"


class StateMap(NamedTuple):
    """What a chunk does: ``head`` ends the unit that was open, ``tail`` is left open.

    ``tail`` is None for a chunk without a unit's start; then all of it is in ``head``.
    """

    head: str
    tokens: int
    tail: str | None


class TokenTransducer:
    """Counts tokens as sentencepiece gives them for a BPE model with byte fallback."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in pieces):
            raise ValueError("a piece has a space after another character, or a line end; units can't be counted on their own")
        self.emitted: dict[str, int] = {}
        self.held = 0

    def compile(self, units: set[str]) -> None:
        """Asks the library for units that the table lacks; a full table starts anew."""
        size = sum(map(len, units)) + ENTRY * len(units)
        if self.held + size > TABLE:
            self.emitted, self.held = {}, 0
        self.held += size
        new = [u for u in units if u not in self.emitted]
        # The library puts a space before each text. A line end keeps it apart from the unit, and both are taken off again.
        for unit, ids in zip(new, self.library.encode(["\n" + u for u in new], num_threads=1)):
            self.emitted[unit] = len(ids) - 2

    def run(self, chunk: str) -> StateMap:
        """The chunk's map: units that lie wholly in it are counted, its open ends are kept."""
        units = _units(chunk)
        if len(units) == 1:
            return StateMap(chunk, 0, None)
        inner = units[1:-1]
        return StateMap(units[0], self.count(inner), units[-1])

    def count(self, units: list[str]) -> int:
        """Tokens of whole units; each line end in them is a byte token of its own."""
        lines = 0
        parts: list[str] = []
        for unit in units:
            if "\n" in unit:
                lines += unit.count("\n")
                parts.extend(unit.split("\n"))
            else:
                parts.append(unit)
        return lines + self._sum(parts)

    def _sum(self, units: list[str]) -> int:
        units = [u for u in units if u]
        try:
            return sum(map(self.emitted.__getitem__, units))
        except KeyError:
            self.compile(set(units))
            return sum(map(self.emitted.__getitem__, units))

    def then(self, first: StateMap, second: StateMap) -> StateMap:
        """The map of two chunks in a row."""
        if first.tail is None:
            return StateMap(first.head + second.head, second.tokens, second.tail)
        opened = first.tail + second.head
        if second.tail is None:
            return StateMap(first.head, first.tokens, opened)
        return StateMap(first.head, first.tokens + self.count([opened]) + second.tokens, second.tail)

    def scan(self, maps: list[StateMap]) -> list[StateMap]:
        """The maps of all prefixes; each pass doubles how many chunks a map covers."""
        step = 1
        while step < len(maps):
            maps = maps[:step] + [self.then(maps[i - step], maps[i]) for i in range(step, len(maps))]
            step *= 2
        return maps

    def tokens(self, text: str) -> int:
        """The number of tokens of a whole text."""
        if not text:
            return 0
        text = " " + text.replace(SPACE, " ")
        if len(text) <= CHUNK:
            return self.count(_units(text))
        whole = self.scan([self.run(c) for c in chunks(text)])[-1]
        return self.count([whole.head]) + whole.tokens + self.count([whole.tail or ""])


def chunks(text: str, size: int = CHUNK) -> list[str]:
    """``text`` in chunks that start anywhere but between two spaces' unit and its word."""
    starts = [0]
    while (at := starts[-1] + size) < len(text):
        while at < len(text) and text[at] == " ":
            at += 1
        starts.append(at)
    return [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)]) if a < b]


_UNIT = re.compile("(?<=[^ ])(?= )")


def _units(text: str) -> list[str]:
    """``text`` cut where a space follows another character."""
    if "  " in text:
        return _UNIT.split(text)
    first, *others = text.split(" ")
    return [first, *[" " + u for u in others]]


@lru_cache(maxsize=1)
def _transducer(file_name: str) -> TokenTransducer:
    with open(SparkFiles.get(file_name), "rb") as f:
        return TokenTransducer(f.read())


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    Whole texts are counted, without begin or end tokens. NULL and empty texts
    have no tokens. Rows stay in place, repeated ones too; other columns are
    ignored.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    file_name = model_file.rpartition("/")[2]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(file_name)
        for batch in batches:
            tokens = [transducer.tokens(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = sized.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
