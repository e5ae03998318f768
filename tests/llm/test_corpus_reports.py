"""Languages by held-out accuracy; phrases and the manifest against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from accesslens.llm import language_id, manifest, phrases, queries
from accesslens.llm.phrases import WordIndex
from accesslens.llm.tables import stage, stage_in_buckets


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# Languages

#: Syllables of made-up languages.
SYLLABLES = {"aa": "ba di ko re tu".split(), "bb": "schu ein ver ung ach".split(), "cc": "ção lho que em os".split()}


def made_up_prose(lang: str, rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, made_up_prose(lang := rng.choice([*SYLLABLES]), rng, rng.randint(8, 300)), lang) for i in range(900)]
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(400)]  # one text copied many times
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    found = {r.doc_id: r for r in language_id.languages(docs, docs.where("doc_id % 4 <> 0")).collect()}
    held_out = [i for i, _, _ in rows if i % 4 == 0]
    assert len(found) == len(rows)
    assert sum(found[i].lang == lang for i, _, lang in rows if i % 4 == 0) >= 0.99 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert found[1000].lang == found[0].lang and found[1000].score == found[0].score


def test_languages_of_odd_rows(spark, odd_documents, no_documents):
    found = {r.doc_id: r for r in language_id.languages(odd_documents, odd_documents).collect()}
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    for i, text in texts.items():
        assert (found[i].lang == "und") == (not any(map(str.isalpha, text or "")))
    assert {r.lang for r in language_id.languages(odd_documents, no_documents).collect()} == {"und"}
    assert language_id.languages(no_documents, odd_documents).count() == 0
    mixed = spark.createDataFrame([(1, "ba di schu ein " * 3), (2, "ba di ko re tu badi kore " * 20)], "doc_id long, text string")
    known = spark.createDataFrame([("ba di ko re tu badi kore " * 20, "aa"), ("schu ein ver ung ach schuein " * 20, "bb")], "text string, lang string")
    clear = {r.doc_id: r.clear for r in language_id.languages(mixed, known).collect()}
    assert clear[2]


# Phrases


def plain_collocations(rows: list[tuple], least: int, best: int, percent: int = 50) -> set[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = (text or "").encode().lower().decode()
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        kept = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(100 * n >= percent * a for longer, n in f.items() if len(longer) == 3 and n >= least and phrase in (longer[:2], longer[1:])):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:best], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_collocations_equal_plain_counts(spark, seed):
    rng = random.Random(seed)
    words = "The the a of zo né x1 \x01 漢字 b-c".split(" ")
    rows = [("".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", " ", ", ", ".\n"]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "en", None, "fr"])) for _ in range(150)]
    rows += [("of the of the of the", "en")] * 12 + [(None, "en"), ("", None), ("...", "de")]
    docs = spark.createDataFrame([(i, t, lang, "clash") for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, shard string").repartition(4)
    got = {tuple(r) for r in phrases.collocations(docs, best=40).collect()}
    assert got == plain_collocations(rows, 10, 40)


def test_collocations_without_documents(odd_documents, no_documents):
    assert phrases.collocations(no_documents).count() == 0
    assert phrases.collocations(odd_documents, least=1000).count() == 0


@pytest.mark.parametrize("store", [stage, lambda df, name: stage_in_buckets(df, name, "k")])
def test_stored_steps_leave_no_shuffle_files(spark, store):
    folder = Path(spark.sparkContext._temp_dir).parents[1]
    shuffled = lambda: {str(f) for f in folder.glob("blockmgr-*/*/shuffle_*.data")}
    spark.range(1000).repartition(3, "id").write.format("noop").mode("overwrite").save()
    before = shuffled()
    assert before  # this is where they lie
    stored = store(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count(), "sevens")
    until = time.monotonic() + 5
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert stored.count() == 7


def test_word_index_counts_every_phrase():
    rng = random.Random(3)
    text = [rng.randint(0, 6) for _ in range(400)]
    index = WordIndex(text, 7)
    pairs = index.extend_right(index.words())
    for found, k in ((pairs, 2), (index.extend_left(pairs), 3), (index.extend_right(pairs), 3), (index.extend_left(index.words()), 2)):
        plain = Counter(p for p in zip(*(text[i:] for i in range(k))) if 0 not in p)
        assert dict(zip(map(tuple, found.words.tolist()), found.counts.tolist())) == plain


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_017, 7_000_000_000_001, 9_000_000_000_011
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").selectExpr(phrases._score("a", "l", "r")).first()
    assert row[0] == 1_000_000 * a * a // (left * right)


# Manifest


def plain_manifest(rows: list[tuple]) -> dict[tuple, tuple]:
    """(subroot, root, siblings) for each (source, doc_id, leaf)."""

    def climb(nodes: list[str]) -> tuple[str, list[str]]:
        paths, at, level = [""] * len(nodes), list(range(len(nodes))), nodes
        while len(level) > 1:
            for i, place in enumerate(at):
                run = place - place % 3
                paths[i] += "".join(level[run:place] + level[place + 1 : run + 3])
                at[i] = place // 3
            level = [sha("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
        return level[0], paths

    sources = defaultdict(set)
    times = Counter((s, i) for s, i, _ in set(rows))
    for source, doc_id, leaf in rows:
        sources[source].add((doc_id is None or times[source, doc_id] > 1, *((leaf, 0) if doc_id is None or times[source, doc_id] > 1 else (doc_id, leaf)), doc_id, leaf))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops = {}
    for source in order:
        regular = sorted(r for r in sources[source] if not r[0])
        leaves = [*regular, *sorted((r for r in sources[source] if r[0]), key=lambda r: r[4])]
        tops[source] = leaves, *climb([r[4] for r in leaves])
    root, upper = climb([tops[s][1] for s in order])
    return {(s, r[3], r[4]): (tops[s][1], root, path + up) for s, up in zip(order, upper) for r, path in zip(tops[s][0], tops[s][2])}


def test_manifest_equals_plain_hashing(spark):
    rng = random.Random(9)
    ids = [*rng.sample(range(100_000), 7000)]
    rows = [("big", i, sha(str(i))) for i in ids] + [("é", i, sha(f"e{i}")) for i in (5, -3, 0, 1 << 62, -(1 << 62), 1 << 40, 32768, 32767)]
    rows += [(None, 1, sha("n")), ("", 2, sha("m")), ("one", 3, sha("o"))] + [("b", i, sha(f"b{i}")) for i in range(40)]
    rows += [("b", 7, sha("b7"))] * 3 + [("b", None, sha(f"x{i}")) for i in range(5)] + [("b", 9, sha("other")), (None, None, sha("z")), (None, None, sha("z"))]
    leaves = spark.createDataFrame([(*r, r[2]) for r in rows], "source string, doc_id long, leaf string, current string").repartition(6)
    found = manifest.manifest(leaves)
    expected = plain_manifest(rows)
    got = found.select("doc_id", "leaf", "subroot", "root", manifest.joined_siblings(found.proof).alias("beside"), manifest.folded(found.proof, found.current).alias("folded")).collect()
    by_leaf = {(i, leaf): value for (_, i, leaf), value in expected.items()}
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.beside) == by_leaf[r.doc_id, r.leaf] and r.folded == r.root
    assert manifest.manifest(leaves.limit(0)).count() == 0


def test_changed_rows_fail_their_proofs(odd_documents):
    # the copy is damaged on purpose: every other text lost its line ends
    damaged = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = {r.doc_id: r for r in manifest.verified_rows(odd_documents.withColumn("current_text", damaged)).collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    for r in odd_documents.collect():
        assert rows[r.doc_id].leaf == sha("".join(map(field, (r.doc_id, r.source, r.lang, r.n_chars, r.text))))
        assert rows[r.doc_id].verified == ("\n" not in (r.text or "") or r.doc_id % 2 == 1)
