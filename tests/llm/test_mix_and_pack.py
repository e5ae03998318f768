"""Source mixing and sequence packing."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import tokenizers

from accesslens.llm import mixing, packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def level_targets(sizes: list[int], weights: list[int]) -> list[float]:
    """Shares by weight, one source after the other clamped at three times its size."""
    total, clamped = sum(sizes), set()
    while True:
        left = total - sum(3 * sizes[i] for i in clamped)
        free = sum(w for i, w in enumerate(weights) if i not in clamped)
        over = {i for i, w in enumerate(weights) if i not in clamped and left * w / free > 3 * sizes[i]}
        if not over:
            return [3.0 * s if i in clamped else left * weights[i] / free for i, s in enumerate(sizes)]
        clamped |= over


def test_targets_and_taken_words(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(1, 60)), f"s{min(i % 40, 5)}") for i in range(3000)] + [(9000 + i, "a b", None) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_report(docs).toPandas()
    sources = [f"s{i}" for i in range(6)] + [None]
    sizes = [sum(len(t.split()) for _, t, s in rows if s == name) for name in sources]
    for name, size, target in zip(sources, sizes, level_targets(sizes, [1, 2, 3, 1, 2, 3, 1])):
        own = got[got.source.isna() if name is None else got.source == name]
        assert (own.source_size == size).all() and np.allclose(own.target, target)
        assert abs(own.taken.sum() - target) <= max(30, 0.002 * target)
    assert (got.taken <= 3 * got["size"]).all()
    again = mixing.mix_report(docs.repartition(7)).toPandas()
    assert dict(zip(got.doc_id, got.taken)) == dict(zip(again.doc_id, again.taken))


def test_mixed_rows(odd_documents, no_documents):
    report = {r.doc_id: (r.taken, r["size"]) for r in mixing.mix_report(odd_documents).collect()}
    mixed = mixing.mix_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    times = defaultdict(int)
    for r in mixed.select("doc_id").collect():
        times[r.doc_id] += 1
    assert all(times[i] * size == taken for i, (taken, size) in report.items())
    assert mixing.mix_report(no_documents).count() == 0 and mixing.mix_documents(no_documents).count() == 0


def test_packed_ids_round_trip(odd_documents, no_documents):
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(odd_documents, TOKENIZER, 2, 64, with_ids=True).collect()
    ids, ends = defaultdict(list), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids) <= 64
        assert r.piece <= 1 or r.length == 64
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids[r.doc_id] += r.ids
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    texts = {r.doc_id: r.text or "" for r in odd_documents.select("doc_id", "text").collect()}
    assert ids == {i: [*library.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}
    assert packing.pack_documents(no_documents, TOKENIZER).count() == 0


def test_long_runs_of_white_space(spark):
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b"]
    rows = packing.pack_documents(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), TOKENIZER).collect()
    for i, text in enumerate(texts):
        assert sum(r.length for r in rows if r.doc_id == i) == len(library.encode(text, add_special_tokens=False).ids) + 1


def test_ids_stay_in_their_buckets(odd_documents):
    """Only narrow columns are shuffled; the stored token ids are read where they are."""
    plan = packing.pack_documents(odd_documents, TOKENIZER, with_ids=True)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "ids_crc32" in line and "FileScan" in line)
    assert "Bucketed: true" in scan
    assert not any("Exchange" in line and "ids" in line for line in plan.splitlines())


def test_plan_equals_best_fit_decreasing_piece_by_piece():
    rng = random.Random(6)
    for _ in range(40):
        counts = {rng.randint(1, 50): rng.randint(1, 30) for _ in range(rng.randint(1, 20))}
        room: list[int] = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fitting = [i for i, free in enumerate(room) if free >= length]
                if fitting:
                    room[min(fitting, key=lambda i: room[i])] -= length
                else:
                    room.append(50 - length)
        runs = packing.best_fit_plan(counts, 50)
        sequences = {first + n for (_, _, first, per, _), n in zip(runs.tolist(), _sequences(runs, counts))}
        assert max(sequences) == len(room)


def _sequences(runs: np.ndarray, counts: dict[int, int]) -> list[int]:
    """How many sequences each run fills."""
    found = []
    for i, (length, rank, _, per, _) in enumerate(runs.tolist()):
        after = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else counts[length]
        found.append((after - rank) // per)
    return found
