"""Quality rules, token counts, language model and toxicity against plain Python."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from accesslens.llm import ngram_model, quality, tables, token_counts, toxicity
from accesslens.llm.tables import stage

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def plain_measures(text: str) -> tuple:
    words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(spark, odd_documents, no_documents):
    more = ["a b c a b c a b c", "x y\nx y\nx y\n\n\n \n", "# * | <b>", "a a a a", "a b c", "a b"]
    docs = odd_documents.select("doc_id", "text", "lang", "source").union(
        spark.createDataFrame([(1000 + i, t, "en", "s") for i, t in enumerate(more)], "doc_id long, text string, lang string, source string")
    )
    texts, rows = texts_of(docs), quality.quality_report(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, *others, repeated = plain_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *others, repeated), texts[r.doc_id][:80]
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n) and not (r.base_failed and r.kept)
    assert quality.drop_poor_documents(odd_documents).columns == odd_documents.columns
    assert quality.quality_report(no_documents).count() == 0


def test_unusual_texts_go_and_usual_ones_stay(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    usual = [" ".join(word() for _ in range(rng.randint(60, 200))) for _ in range(500)]
    junk = [" ".join(word() + "%%" for _ in range(80)) for _ in range(20)] + [" ".join(word().upper() for _ in range(80)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(usual + junk)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.drop_poor_documents(docs).collect()} == set(range(500))


def test_sources_of_mostly_poor_texts(spark):
    """Made-up junk is 30%, 60% and 85% of three sources, and 60% of the only source of another language."""
    rng, rows, good = random.Random(12), [], set()
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    shares = [("en", "a", 0), ("en", "b", 0), ("en", "c", 0), ("en", "d", 30), ("en", "e", 60), ("en", "f", 85), ("fr", "a", 60)]
    for lang, source, share in shares:
        for i in range(300):
            poor = i % 100 < share
            good |= set() if poor else {len(rows)}
            rows.append((len(rows), " ".join(word() + "%%" * poor for _ in range(rng.randint(60, 90))), lang, source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.drop_poor_documents(docs).collect()} == good


def test_one_more_document_barely_moves_the_limits(spark):
    """Made-up words; the source's own words are longer than those of its language."""
    rng = random.Random(3)
    text = lambda size: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(size, size + 3))) for _ in range(60))
    others = [(text(2), "en", f"s{i % 3}") for i in range(900)]
    limits = []
    for n in (199, 200):
        docs = spark.createDataFrame(others + [(text(9), "en", "long") for _ in range(n)], "text string, lang string, source string")
        rows = quality.usual_limits(stage(quality.with_measures(docs), "measured"))
        limits.append(rows.where("_source = 'long'").first().word_length)
    assert abs(limits[1] - limits[0]) < 0.1 * limits[0]


def test_the_table_of_answers_stays_small(monkeypatch):
    with open(MODEL, "rb") as f:
        transducer = token_counts.TokenTransducer(f.read())
    monkeypatch.setattr(token_counts, "TABLE", 100_000)
    for i in range(200):
        text = chr(0x4E00 + i) * 2000  # one unit
        assert transducer.tokens(text) == len(transducer.library.encode(text))
        assert sum(map(len, transducer.emitted)) <= 100_000


def test_token_counts_equal_the_library(odd_documents, no_documents):
    library, texts = sentencepiece.SentencePieceProcessor(model_file=MODEL), texts_of(odd_documents)
    rows = token_counts.token_counts(odd_documents, MODEL, 100).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(t)) for i, t in texts.items()}
    assert all(r.n_bytes == len(texts[r.doc_id].encode()) and r.over_limit == (r.n_tokens > 100) for r in rows)
    assert token_counts.token_counts(no_documents, MODEL).count() == 0


def test_chunks_of_any_size_give_the_same_count(monkeypatch):
    with open(MODEL, "rb") as f:
        transducer = token_counts.TokenTransducer(f.read())
    rng = random.Random(8)
    for _ in range(200):
        text = "".join(rng.choices(["a", "the", " ", " ", "\n", "  ", "é", "漢", "▁", ".", "ing", "<s>"], k=rng.randint(1, 60)))
        expected = len(transducer.library.encode(text))
        for size in (1, 3, 10, 1000):
            monkeypatch.setattr(token_counts, "CHUNK", size)
            monkeypatch.setattr(token_counts.chunks, "__defaults__", (size,))
            assert transducer.tokens(text) == expected, (text, size)


class PlainKatz:
    """The backoff model over dictionaries, one word at a time."""

    def __init__(self, texts: list[list[bytes]], order: int):
        frequencies = lambda c: np.array([sum(x == r for x in c.values()) for r in range(1, 7)])
        self.words = Counter(w for t in texts for w in t)
        self.unigrams = ngram_model.Unigrams.of(np.array([self.words.total(), len(self.words), *frequencies(self.words)]))
        self.contexts, self.after, self.discounts = Counter(), defaultdict(dict), {}
        for length in range(2, order + 1):
            least = ngram_model.least_times(length)
            found = Counter(tuple(x) for t in texts for x in zip(*([b" ", *t][k:] for k in range(length))))
            self.contexts.update(tuple(x[:-1]) for t in texts for x in zip(*([b" ", *t][k:] for k in range(length))))
            seen = {x: n for x, n in found.items() if n >= least}
            self.discounts[length] = ngram_model.Discounts.of(np.append(0, frequencies(seen)), least)
            for x, n in seen.items():
                self.after[x[:-1]][x[-1]] = n

    def probability(self, h: tuple, w: bytes) -> float:
        if not h:
            return float(self.unigrams.probability(np.array([self.words[w]]))[0])
        if not self.contexts[h]:
            return self.probability(h[1:], w)
        kept = {x: float(self.discounts[len(h) + 1](np.array([n]))[0]) for x, n in self.after[h].items()}
        total = self.contexts[h]
        total += math.isclose(sum(kept.values()), total)
        if w in kept:
            return kept[w] / total
        return (1 - sum(kept.values()) / total) / (1 - sum(self.probability(h[1:], x) for x in kept)) * self.probability(h[1:], w)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_language_model_equals_plain_katz(spark, odd_documents, no_documents, order):
    held = odd_documents.select("doc_id", (F.col("doc_id") % 5 == 0).alias("held_out"), "text")
    rows = {r.doc_id: r for r in ngram_model.katz_scores(held, order, chunk_tokens=700).collect()}
    tokens = {i: [*t.encode().lower().split(), b""] for i, t in texts_of(odd_documents).items()}
    model = PlainKatz([tokens[i] for i in tokens if i % 5], order)
    counts, n, v = model.words, model.words.total(), len(model.words)
    for h in [(), (b"never seen",), *list(model.after)[:10], *list(model.after)[-10:]]:
        assert math.isclose(sum(model.probability(h, w) for w in counts) + model.probability(h, b"unknown word"), 1)
    for i, words in tokens.items():
        before = [b" ", *words]
        score = sum(math.log10(model.probability(tuple(before[max(0, k + 2 - order) : k + 1]) if order > 1 else (), w)) for k, w in enumerate(words))
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        r = rows[i]
        assert math.isclose(r.score, score, rel_tol=1e-9) and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
    none = no_documents.select("doc_id", F.lit(False).alias("held_out"), "text")
    assert ngram_model.katz_scores(none).count() == 0
    assert ngram_model.katz_scores(held.withColumn("held_out", F.lit(True))).count() == held.count()


def test_language_model_of_phrases_that_get_rarer_steadily(spark):
    """Made-up sentences; their counts fall as Good-Turing's formula needs them to, which small corpora seldom do."""
    sentences = {2: 60, 3: 30, 4: 16, 5: 10, 6: 6}
    texts = [f"a{times}x{i} b{times}x{i} c{times}x{i}" for times, n in sentences.items() for i in range(n) for _ in range(times)]
    held_out = ["a2x1 b2x1 c2x1", "a6x1 b6x1 something c5x2", "a3x4 b3x4 c2x2", ""]
    rows = [(i, i >= len(texts), t) for i, t in enumerate(texts + held_out)]
    scores = ngram_model.katz_scores(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")).collect()
    assert len(scores) == len(rows) and all(math.isfinite(r.score) and r.score < 0 for r in scores)
    assert all(r.score > r.base_score for r in scores if not r.held_out)
    tokens = [[*t.encode().split(), b""] for t in texts]
    model, known = PlainKatz(tokens, 3), next(r for r in scores if r.doc_id == len(texts))
    before = [b" ", b"a2x1", b"b2x1", b"c2x1", b""]
    expected = sum(math.log10(model.probability(tuple(before[max(0, k - 1) : k + 1]), before[k + 1])) for k in range(4))
    assert math.isclose(known.score, expected, rel_tol=1e-9)


def test_language_model_keeps_no_chunk_while_it_collects_the_next(monkeypatch):
    monkeypatch.setattr(ngram_model.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 2))
    held = []

    def batches():
        for i in range(4):
            held.append(tracemalloc.get_traced_memory()[0])
            texts = [" ".join(f"w{i}x{k}x{j}" for j in range(100)).encode() for k in range(300)]
            yield pa.RecordBatch.from_pydict({"doc_id": list(range(300)), "held_out": [False] * 300, "text": texts})

    numbers_of = lambda: [chunk.column("chunk")[0].as_py() for chunk in ngram_model._chunks(batches(), 30_300)]
    numbers_of()  # loads what pyarrow needs
    held.clear()
    tracemalloc.start()
    try:
        numbers = numbers_of()
    finally:
        tracemalloc.stop()
    assert numbers == [(2 << 24) + i for i in range(4)]
    assert held[-1] - held[0] < 1_000_000  # the words of one chunk alone take more


def test_language_model_collects_words_as_numbers(monkeypatch):
    monkeypatch.setattr(ngram_model.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    held, words = [], [f"word{i}" for i in range(100)]

    def batches():
        for _ in range(4):
            held.append(tracemalloc.get_traced_memory()[0])
            yield pa.RecordBatch.from_pydict({"doc_id": list(range(100)), "held_out": [False] * 100, "text": [" ".join(words * 10).encode()] * 100})

    tracemalloc.start()
    try:
        (chunk,) = ngram_model._chunks(batches(), 1_000_000)
    finally:
        tracemalloc.stop()
    assert chunk.column("n_tokens")[0].as_py() == 4 * 100 * 1001
    assert held[-1] - held[1] < 8 * 200_000  # a word as text takes over 40 bytes


def test_language_model_leaves_only_its_scores_in_storage(spark, odd_documents, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "scratch_path", lambda _, name: str(tmp_path / name))
    held = odd_documents.select("doc_id", F.lit(False).alias("held_out"), "text")
    assert ngram_model.katz_scores(held).count() == held.count()
    assert [p.name for p in tmp_path.iterdir()] == ["scores"]


def test_block_max_search_is_exact():
    rng = random.Random(9)

    def vector() -> dict[int, float]:
        terms = {t: rng.random() for t in rng.sample(range(30), rng.randint(1, 6))}
        length = math.sqrt(sum(x * x for x in terms.values()))
        return {t: x / length for t, x in terms.items()}

    index = toxicity.BlockMaxIndex([toxicity.Example(i, i % 2, vector()) for i in range(700)], 30)
    queries = [vector() for _ in range(100)] + [{}]
    found = index.nearest([(np.array([*q], np.int64), np.array([*q.values()])) for q in queries])
    for query, near in zip(queries, found):
        similarity = [sum(w * e.terms.get(t, 0) for t, w in query.items()) for e in index.examples]
        expected = sorted((s for s in similarity if s > 0), reverse=True)[:15]
        assert np.allclose([s for s, _ in near], expected)


def test_toxicity_equals_plain_votes(spark):
    """Every step of the score once more, over dictionaries; words are made up."""
    rng = random.Random(11)
    rows = [(i, " ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 9) for _ in range(rng.randint(5, 60))), int(i % 4 == 0)) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)
    labels = docs.where("doc_id % 5 > 0")
    learned = [r for r in rows if r[0] % 5]
    texts = {i: Counter(t.split()) for i, t, _ in rows}
    sizes = Counter(y for _, _, y in learned)

    def weight(word: str) -> float:
        ratio, both = 0.0, sum(word in texts[i] for i, _, _ in learned)
        for label in (0, 1):
            n = sum(word in texts[i] for i, _, y in learned if y == label)
            ratio += 2 * n * math.log(n * len(learned) / (both * sizes[label])) if n else 0
        return (math.log((len(rows) + 1) / (sum(word in t for t in texts.values()) + 1)) + 1) * (1 + max(ratio, 0))

    weights = {w: weight(w) for w in {w for i, _, _ in learned for w in texts[i]}}
    vectors = {}
    for i, words in texts.items():
        values = {w: (1 + math.log(n)) * weights[w] for w, n in words.items() if w in weights}
        length = math.sqrt(sum(v * v for v in values.values()))
        vectors[i] = {w: v / length for w, v in values.items()}
    overall = (sizes[1] + 0.5) / (len(learned) + 1)
    for r in toxicity.toxicity_scores(docs, labels).collect():
        near = sorted(((sum(v * vectors[i].get(w, 0) for w, v in vectors[r.doc_id].items()), y) for i, _, y in learned), reverse=True)[:15]
        expected = (sum(s * y for s, y in near) + 0.05 * overall) / (sum(s for s, _ in near) + 0.05)
        assert math.isclose(r.score, expected, rel_tol=1e-9)


def test_toxicity_of_held_out_documents(spark, odd_documents):
    """Made-up insults mark the toxic texts."""
    rng, insults = random.Random(5), ["zork", "blarg", "gnurf", "splix"]
    rows = []
    for i in range(900):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randint(20, 80))]
        if i % 6 == 0:
            words[5:5] = rng.sample(insults, 2)
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    every = docs.select("doc_id", "text").union(odd_documents.select(F.col("doc_id") + 5000, "text"))
    scored = toxicity.toxicity_scores(every, docs.where("doc_id % 5 > 0")).collect()
    assert len(scored) == every.count() and all(0 <= r.score <= 1 for r in scored)
    assert {r.doc_id for r in scored if r.score >= 0.5} == {i for i, _, t in rows if t}
    unlabelled = toxicity.toxicity_scores(every, docs.limit(0))
    assert unlabelled.count() == every.count()


def test_insults_of_few_examples(spark):
    """Each of 40 made-up insults is in about six of the toxic examples."""
    rng, rows = random.Random(5), []
    for i in range(900):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randint(20, 80))]
        if i % 6 == 0:
            words[5:5] = [f"insult{k}" for k in rng.sample(range(40), 2)]
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity_scores(docs, docs.where("doc_id % 5 > 0")).collect()
    assert {r.doc_id for r in scored if r.score >= 0.5} == {i for i, _, t in rows if t}
