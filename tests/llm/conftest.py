"""Small made-up document tables, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string, measures string"


def made_up_texts(n: int, seed: int = 0) -> list[str]:
    """Texts of invented words."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=rng.randint(5, 120))) + "." for _ in range(n)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULLs in every column, empty and long texts, copies, and columns that operators use names of."""
    texts = made_up_texts(120)
    texts += [None, None, "", "   \n\t ", "one", "One", "two words", texts[0].upper(), texts[1], texts[1], texts[2] + " tail", "ünï\u00a0cödé 漢字 🙂"]
    texts += [" ".join(made_up_texts(60, seed=5)), "x" * 50_000, "<|endoftext|> </s> <s> text", "a  b   c\n\n d ▁ e"]
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "s1", "s2", "s1"][i % 4], None, "clash", None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
