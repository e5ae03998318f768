"""Exact copies and SimHash groups against brute force."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import xxhash

from accesslens.llm import exact_dedup, simhash
from accesslens.llm.components import smallest_reachable
from accesslens.llm.tables import stage


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def lowered(text: str) -> bytes:
    return text.encode().lower()


def test_exact_groups(odd_documents, no_documents):
    texts, groups = texts_of(odd_documents), {}
    for i, t in texts.items():
        groups.setdefault(lowered(t), []).append(i)
    rows = exact_dedup.exact_groups(odd_documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[lowered(texts[r.doc_id])]
        expected = (max(group), len(group), r.doc_id == max(group), hashlib.sha256(lowered(texts[r.doc_id])).hexdigest())
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == expected
    kept = exact_dedup.drop_exact_copies(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == len(groups)
    assert exact_dedup.exact_groups(no_documents).count() == 0


def test_one_row_stays_of_repeated_rows(spark):
    """Rows loaded twice, one doc_id with two texts, and rows without a doc_id."""
    one, two, three, four = ("alpha beta gamma delta", "one two three four five", "red green blue black white", "north south east west")
    rows = [(1, one), (1, one), (1, one), (2, two), (2, two), (3, two), (3, one), (None, one), (None, two), (None, three), (None, three), (4, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = exact_dedup.exact_groups(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == 4
    kept = sorted(exact_dedup.drop_exact_copies(docs).collect(), key=lambda r: r.text)
    assert [tuple(r) for r in kept] == [(3, one), (4, four), (3, two), (None, three)]
    kept = sorted(simhash.drop_near_copies(docs).collect(), key=lambda r: r.text)
    assert [tuple(r) for r in kept] == [(1, one), (4, four), (2, two), (None, three)]


def test_merging_with_spill_files_equals_merging_in_memory():
    rng = random.Random(1)
    texts = [bytes([rng.randrange(4)]) * rng.randrange(1, 40) for _ in range(600)]
    records = [(hashlib.sha256(t).digest(), t, i, i, 1) for i, t in enumerate(texts)]
    spilled = sorted(exact_dedup.merge_equal(records, memory=50))
    assert spilled == sorted(exact_dedup.merge_equal(records)) and len(spilled) == 600


def plain_fingerprint(text: str) -> int:
    words = lowered(text).split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], distance: int) -> dict[int, int]:
    ids = np.array(sorted(prints))
    values = np.array([prints[i] for i in ids], dtype=np.uint64)
    near, label = np.bitwise_count(values[:, None] ^ values) <= distance, ids.copy()
    while True:
        now = np.where(near, label, ids.max() + 1).min(axis=1)
        if (now == label).all():
            return dict(zip(ids.tolist(), label.tolist()))
        label = now


def test_simhash_groups(odd_documents, no_documents):
    prints = {i: plain_fingerprint(t) for i, t in texts_of(odd_documents).items()}
    expected = components(prints, 2)
    rows = simhash.near_duplicates(odd_documents).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {i: (prints[i], expected[i]) for i in prints}
    assert all(len(r.fingerprint) == 16 for r in rows)
    assert simhash.drop_near_copies(odd_documents).count() == len(set(expected.values()))
    assert simhash.near_duplicates(no_documents).count() == 0


def test_links_of_crowded_fingerprints(spark):
    """Hundreds of fingerprints that differ in few bits, and others at random."""
    rng = random.Random(3)
    for distance in (2, 3):
        base = rng.getrandbits(64)
        crowd = {base ^ sum(1 << b for b in rng.sample(range(14), rng.randrange(6))) for _ in range(400)}
        values = sorted(crowd | {rng.getrandbits(64) for _ in range(300)})
        signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
        links = simhash.near_links(stage(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), "prints"), distance)
        rows = links.collect()
        assert all(bin((a ^ b) & (1 << 64) - 1).count("1") <= distance for a, b in rows)
        found = {r.node: r.component for r in smallest_reachable(links).collect()}
        expected = components(dict(enumerate(values)), distance)
        groups, wanted = {}, {}
        for place, value in enumerate(signed):
            groups.setdefault(found.get(value, value), set()).add(value)
            wanted.setdefault(expected[place], set()).add(value)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(500)] + [(1000, 1001)]
    random.Random(0).shuffle(links)
    found = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(501)} | {1000: 1000, 1001: 1000}


def test_short_texts_count_with_all_they_take():
    table = exact_dedup.TextTable()
    tracemalloc.start()
    groups = []
    for i in range(100_000):
        text = str(i).encode()
        digest = hashlib.sha256(text).digest()
        table.place(digest, text)
        groups.append([(True, i, i), 1, [i], digest])
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert taken <= 1.3 * table.held
