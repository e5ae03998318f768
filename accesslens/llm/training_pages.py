"""Made-up web pages with known main text, from which the block labeller learns.

Layouts, names and nesting vary: with or without telling tags, class names
and wordings, with paragraphs in menus and links in articles.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import numpy as np

from accesslens.llm.html_blocks import Block, text_blocks

NAMES = {
    "content": "content article post entry story body text main page single".split(),
    "header": "header masthead top topbar branding hero".split(),
    "menu": "menu nav navbar navigation breadcrumb tabs links".split(),
    "notice": "notice cookie alert banner consent message popup warning".split(),
    "advert": "ad ads advert advertisement sponsored promo sponsor".split(),
    "sidebar": "sidebar side related widget recommended trending aside".split(),
    "form": "newsletter signup search login contact subscribe form".split(),
    "comments": "comments comment replies discussion responses respond".split(),
    "footer": "footer bottom colophon copyright legal foot".split(),
}
TAGS = {
    "content": ["article", "main", "section", "div"],
    "header": ["header", "div"],
    "menu": ["nav", "div", "ul"],
    "notice": ["div", "section", "aside"],
    "advert": ["div", "aside", "section"],
    "sidebar": ["aside", "div", "section"],
    "form": ["form", "div"],
    "comments": ["section", "div", "ol"],
    "footer": ["footer", "div"],
}
PHRASES = {
    "header": ["Welcome", "Daily News", "The official site", "Skip to content", "Blog"],
    "menu": "Home|About|Contact|News|Products|Login|Search|Archive|Help|Accueil|Startseite|Inicio|Kontakt".split("|"),
    "notice": ["We use cookies to improve your experience.", "This site is being updated.", "Accept all cookies", "Please enable JavaScript."],
    "advert": ["Buy now and save", "Sponsored", "Advertisement", "Limited offer, order today!", "Shop the sale"],
    "sidebar": ["Related articles", "Most read", "You may also like", "Popular posts", "Tags", "Share this"],
    "form": ["Subscribe to our newsletter", "Your email", "Send", "Password", "Sign up", "Search"],
    "comments": ["Leave a reply", "3 comments", "Reply", "Posted by a reader", "I agree with this.", "Thanks for sharing!"],
    "footer": ["© 2024 All rights reserved.", "Privacy policy", "Terms of use", "Imprint", "Powered by", "&copy; example.com &middot;"],
}
SYLLABLES = ["the an re on er in th ou st".split(), "der ein sch ung ich ver ß".split(), "la que ción os ar ñ".split(), "ou eau le é ment tion".split()]


class _Writer:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.syllables = self.rng.choice(SYLLABLES)
        self.named = self.rng.random() < 0.85
        self.styled = self.rng.choice([0, 0, 0, 4, 12, 25])  # names for looks alone that each element has, at most
        self.main: set[str] = set()

    def words(self, low: int, high: int) -> str:
        made = ["".join(self.rng.choices(self.syllables, k=self.rng.randint(1, 4))) for _ in range(self.rng.randint(low, high))]
        return " ".join(made).capitalize()

    def sentences(self, low: int = 1, high: int = 5) -> str:
        return " ".join(self.words(3, 18) + self.rng.choice("...!?") for _ in range(self.rng.randint(low, high)))

    def looks(self) -> str:
        """Names that tell nothing, like those of style libraries."""
        names = ("".join(self.rng.choices("abcdefghiklmnoprstuvwxy", k=self.rng.randint(1, 7))) for _ in range(self.rng.randint(0, self.styled)))
        return " ".join(names)

    def boxed(self, inner: str) -> str:
        """``inner`` in up to three more elements without a meaning."""
        for _ in range(self.rng.randint(0, 3) if self.styled else 0):
            inner = f'<div class="{self.looks()}">{inner}</div>'
        return inner

    def wrap(self, kind: str, inner: str) -> str:
        tag = self.rng.choice(TAGS[kind])
        name = self.rng.choice(NAMES[kind]) if self.named or tag == "div" and self.rng.random() < 0.7 else f"x{self.rng.randint(0, 99)}"
        given = self.rng.choice([f' class="{name}"', f' class="box {name}-{self.rng.choice(["box", "area", "wrap", "main"])}"', f' id="{name}"'])
        if tag not in ("div", "section", "ul", "ol") and self.rng.random() < 0.5:
            given = f' class="{self.looks()}"' if self.styled else ""
        elif self.styled:
            given = given.replace('class="', f'class="{self.looks()} ')
        return f"<{tag}{given}>{self.boxed(inner)}</{tag}>"

    def around(self, kind: str) -> str:
        """Something that isn't main text: set phrases, links and made-up text."""
        parts, phrases = [], self.rng.choice([0, 0.5, 1])
        for _ in range(self.rng.randint(1, 7 if kind in ("menu", "comments", "sidebar") else 3)):
            text = self.rng.choice(PHRASES[kind]) if self.rng.random() < phrases else self.words(1, 4) + self.rng.choice(["", "", ".", ","])
            if kind in ("comments", "advert", "footer", "sidebar", "notice") and self.rng.random() < 0.6:
                text = self.sentences(1, 3)
            if kind == "menu" or kind in ("sidebar", "footer", "header") and self.rng.random() < 0.4:
                text = f'<a href="/{self.rng.randint(1, 999)}">{text}</a>'
            tag = "li" if kind == "menu" else self.rng.choice(["p", "div", "li", "span", "h3", ""])
            parts.append(f"<{tag}>{text}</{tag}>" if tag else text)
        inner = "".join(parts)
        return self.wrap(kind, f"<ul>{inner}</ul>" if kind == "menu" and self.rng.random() < 0.7 else inner)

    def kept(self, text: str) -> str:
        self.main.add(text)
        return text

    def article(self) -> str:
        title = self.words(2, 12)
        parts = [f"<h1>{self.kept(title)}</h1>"] if self.rng.random() < 0.85 else []
        for _ in range(self.rng.choice([1, 2, 3, 5, 8, 14])):
            kind = self.rng.random()
            text = self.kept(self.sentences(1, 7) if self.rng.random() < 0.8 else self.words(1, 6) + ".")
            if kind < 0.62:
                parts.append(f"<p>{text}</p>")
            elif kind < 0.70:
                parts.append(f"<p><b>{text}<br>")
            elif kind < 0.76:
                parts.append(f"<h2>{self.kept(self.words(1, 8))}</h2><p>{text}")
            elif kind < 0.84:
                parts.append("<ul>" + "".join(f"<li>{self.kept(self.words(2, 12))}</li>" for _ in range(3)) + f"</ul><p>{text}</p>")
            elif kind < 0.90:
                parts.append(f"<blockquote>{text}</blockquote>")
            elif kind < 0.95:
                parts.append(f'<p><a href="/a">{text}</a></p>')
            else:
                parts.append(f"<table><tr><td>{text}<td>{self.kept(self.words(1, 4))}</table>")
            if self.rng.random() < 0.08:
                parts.append(self.around(self.rng.choice(["advert", "form", "sidebar", "notice"])))
        return self.wrap("content", "".join(parts))

    def page(self) -> str:
        some: Callable[[str, float], str] = lambda kind, share: self.around(kind) if self.rng.random() < share else ""
        before = [some("header", 0.6), some("menu", 0.8), some("notice", 0.3), some("advert", 0.5), some("sidebar", 0.2), some("form", 0.2)]
        after = [some("sidebar", 0.4), some("advert", 0.2), some("form", 0.3), some("comments", 0.5), some("menu", 0.1), some("footer", 0.85)]
        body = "".join(before) + self.article() + "".join(after)
        return f"<html><head><title>x</title></head><body>{f'<div>{body}</div>' if self.rng.random() < 0.3 else body}</body></html>"


def labelled_page(seed: int) -> tuple[list[Block], np.ndarray]:
    """The blocks of a made-up page, and which of them are main text."""
    writer = _Writer(seed)
    blocks = text_blocks(writer.page())
    return blocks, np.array([b.text in writer.main for b in blocks])
