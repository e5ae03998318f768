"""Training-data jobs over a folder of tables (``documents``, ``pages``, ``labels``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import (
    exact_dedup,
    language_id,
    mixing,
    ngram_model,
    packing,
    page_text,
    phrases,
    quality,
    simhash,
    token_counts,
    toxicity,
    url_rules,
)
from accesslens.llm.tables import documents
from accesslens.plans.tables import table

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
LONG_DOCUMENT_TOKENS = 4096


#: The longest fitting address decides; without one, hosts that advertise or cheat are blocked.
URL_RULES = [
    url_rules.address_rule("allow", "com/"),
    url_rules.address_rule("block", "example.com/en/"),
    url_rules.address_rule("allow", "www.example.com/en/"),
    url_rules.address_rule("block", "net/es/"),
    url_rules.address_rule("block", "net/fr/"),
    *[url_rules.host_word_rule("block", word) for word in ("ads", "casino", "pills", "spam")],
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of as many words as there are takes from each document.

    Sources weigh 1, 2, 3, 1, ... by name; no document is taken more than three times.
    """
    return mixing.mix_report(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's pieces lie in training sequences of 1024 tokens."""
    return packing.pack_documents(
        documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), END_OF_TEXT, SEQUENCE_TOKENS
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its group of equal texts and whether it is the one that stays."""
    return exact_dedup.exact_groups(documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its SimHash over three-word shingles and its group at two bits."""
    return simhash.near_duplicates(documents(spark, data_dir), shingle=3, distance=2)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a context of 4096 tokens."""
    return token_counts.token_counts(documents(spark, data_dir), tokenizer_path("piece_bpe_32k.model"), LONG_DOCUMENT_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document and whether it is usual for its language and source."""
    return quality.quality_report(documents(spark, data_dir))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which address rule."""
    judged = url_rules.url_verdicts(table(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", F.when(F.col("rank") == 1, F.col("rule")).alias("rule"), "verdict")


def _part(doc_id: Column, parts: int) -> Column:
    """A fixed part, from 0, of ``parts`` that a document falls into by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from labels outside the held-out fifth of the documents."""
    held_out = F.coalesce(_part(F.col("doc_id"), 5) == 0, F.lit(False))
    labels = table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.toxicity_scores(documents(spark, data_dir), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document, learned from all but the held-out seventh of them."""
    held_out = F.coalesce(_part(F.col("doc_id"), 7) == 2, F.lit(False))
    return ngram_model.katz_scores(documents(spark, data_dir).select("doc_id", held_out.alias("held_out"), "text"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page, without menus, adverts, forms, comments and the like."""
    return page_text.page_texts(table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the known ones outside the held-out quarter."""
    held_out = F.coalesce(_part(F.col("doc_id"), 4) == 2, F.lit(False))
    docs = documents(spark, data_dir)
    found = language_id.languages(docs, docs.where(~held_out).select("text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "clear")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return phrases.collocations(documents(spark, data_dir))
