"""URL rules and main text of web pages."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest

from accesslens.llm import page_text, url_rules
from accesslens.llm.block_labeller import BlockLabeller, features
from accesslens.llm.html_blocks import text_blocks
from accesslens.llm.training_pages import labelled_page

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "org/a")]
URLS = [
    "http://Shop.Example.com/en/1?x", "https://www.example.com/en/", "https://a.www.example.com/en/x#y", "http://badexample.com/en/", "http://a.net/es/",
    "http://a.net/ES/", "http://net/es/q", "http://x.com", "http://x.com?/en/", "no scheme.com/", None, "", "http://casino.org/b", "http://x-casino-y.org/b",
    "http://org/abc", "http://q.org/a", "a://b://c.com/d", "http://exa\nmple.com/en/", "http://x.org/casino", "http://COM/",
]


def plain_verdict(url: str | None) -> tuple:
    _, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if found else ""
    path = re.match(r"[^?#]*", rest[len(host) :])[0] if found else ""
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fitting = []
    for verdict, rule in RULES:
        own, slash, start = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + start):
            fitting.append((len(rule), rule, verdict))
    if fitting:
        return host, path, max(fitting)[1], max(fitting)[2]
    spam = re.search(r"(^|[.-])casino([.-]|$)", host)
    return host, path, "host word casino" if spam else None, "block" if spam else "allow"


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*URLS, *URLS])], "page_id long, url string, host string")
    rules = [url_rules.address_rule(*r) for r in RULES] + [url_rules.host_word_rule("block", "casino")]
    rows = url_rules.url_verdicts(pages, rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: plain_verdict(u) for i, u in enumerate([*URLS, *URLS])}
    assert url_rules.url_verdicts(pages.limit(0), rules).count() == 0


def test_blocks_of_a_page():
    html = (
        "<!-- <p>no</p> --><script>var t='</p>';</script><nav><a href=x>Home</a></nav><DIV class='a Box-2'>one&nbsp;&amp;\n two<br>three"
        "<p>p1 <b>bold<p>p2 a < b</DIV>tail<style>x"
    )
    blocks = text_blocks(html)
    assert [b.text for b in blocks] == ["Home", "one & two three", "p1 bold", "p2 a < b", "tail"]
    assert blocks[0].linked == 4 and blocks[1].path == ("<div>", "a", "box") and blocks[3].path == ("<div>", "a", "box", "<p>") and blocks[4].path == ()
    assert text_blocks("") == []


def test_elements_without_an_end_tag():
    texts = lambda html: [b.text for b in text_blocks(html)]
    head = "<html><head><meta charset=utf-8><title>T</title><script>'<p>'</script>\n"
    for rest in ("<body><p>one<p>two", "<p>one<p>two", "</head><body><p>one<p>two", "one<p>two"):
        assert texts(head + rest) == ["one", "two"]
    assert texts("<p>one <svg class='a>b' /> more<p>two") == ["one more", "two"]
    assert texts("<p>one<svg/><p>two<svg><text>no</text></svg><p>three") == ["one", "two", "three"]
    for name in ("svg", "noscript", "template"):
        assert texts(f"<p>one<{name}><p>two") == ["one", "two"]
    assert texts("<p>one<script>two<p>three") == texts("<p>one<style>two<p>three") == ["one"]
    assert texts("<svg-icon></svg-icon><p>one") == ["one"]


def test_quotes_that_are_not_closed():
    texts = lambda html: [b.text for b in text_blocks(html)]
    assert texts('<p><a title="x>two</a> and <b class="y">three</b><p>four') == ["two and three", "four"]
    assert texts("<p title='a > b' data-x=\"<b>no</b>\">one<p>it's 1 < 2") == ["one", "it's 1 < 2"]


@pytest.mark.parametrize("part", ["<a ", "<a<a", "<div>x", "<div>x</p>", "<svg>", "<!-- ", '<a title="x>y</a>', "< "])
def test_broken_pages_take_time_in_proportion(part):
    start = time.monotonic()
    text_blocks(part * 100_000)
    assert time.monotonic() - start < 15


def styled_page() -> str:
    """A made-up page whose elements have a dozen names for their looks each."""
    looks = lambda n: " ".join(f"px{i} flex items-center md:mt-{i} {'qwertyuiopas'[i % 12]}box" for i in range(n))
    box = lambda inner: f'<div class="{looks(6)}"><div class="{looks(8)}"><div class="{looks(7)}">{inner}</div></div></div>'
    return (
        f'<header class="{looks(3)}">{box("<p>Site name</p>")}</header><nav>{box("<ul><li><a href=/>Home</a><li><a href=/x>News</a></ul>")}</nav>'
        f'<main class="{looks(4)}"><article>{box("<h1>The title of the story</h1><p>This is its first paragraph, with many words in it.</p><p>And here is another one.</p>")}'
        f'</article></main><aside class="{looks(3)}">{box("<p>Related stories you may like to read today.</p>")}</aside>'
        f'<footer class="{looks(3)}">{box("<p>All rights reserved by the publisher of this page.</p>")}</footer>'
    )


def test_names_for_looks_hide_nothing(labeller):
    blocks = text_blocks(styled_page())
    kept = [b.text for b, main in zip(blocks, labeller.label([blocks])[0]) if main]
    assert kept == ["The title of the story", "This is its first paragraph, with many words in it.", "And here is another one."]


def test_gradient_of_the_labeller():
    model, pages = BlockLabeller(), [labelled_page(s) for s in (5, 6)]
    inputs, truth = [features(b) for b, _ in pages], [t for _, t in pages]
    _, gradient = model.gradient(inputs, truth)
    for name, change in gradient.items():
        at = np.unravel_index(np.abs(change).argmax(), change.shape)
        losses = []
        for step in (1e-5, -2e-5):
            model.parameters[name][at] += step
            losses.append(model.gradient(inputs, truth)[0])
        model.parameters[name][at] += 1e-5
        assert np.isclose(change[at], (losses[0] - losses[1]) / 2e-5, rtol=1e-3)


@pytest.fixture(scope="module")
def labeller():
    return page_text.trained_labeller()


def test_accuracy_on_pages_it_has_not_seen(labeller):
    pages = [labelled_page(seed) for seed in range(50_000, 50_200)]
    right = np.concatenate([found == truth for found, (_, truth) in zip(labeller.label([b for b, _ in pages]), pages)])
    assert right.mean() > 0.98


def test_texts_of_stored_pages(spark, sf001, labeller):
    """Here the article element holds the main text and nothing else."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    odd = spark.createDataFrame([(-1, None, None), (-2, "u", ""), (-3, "u", "<p")], "page_id long, url string, html string")
    texts = {r.page_id: r for r in page_text.page_texts(pages.union(odd), labeller).collect()}
    right = 0
    for r in pages.collect():
        expected = "\n\n".join(b.text for b in text_blocks(r.html or "") if "<article>" in b.path)
        right += texts[r.page_id].text == expected
        assert texts[r.page_id].n_chars == len(texts[r.page_id].text)
    assert right >= 0.98 * pages.count()
    assert texts[-1].text == texts[-2].text == "" and len(texts) == pages.count() + 3
