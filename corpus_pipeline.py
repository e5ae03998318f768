"""From raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and works on all that the stage
before it kept; its result is stored as Parquet and read back for the next
one. All but the last return the columns of ``documents``:

1. quality: documents with unusual text for their language and source go,
2. exact copies: of equal texts one stays,
3. near copies: of documents with SimHashes at most two bits apart one stays,
4. mix: each source is repeated or thinned to its share,
5. pack: documents become sequences of 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.llm import exact_dedup, mixing, packing, quality, simhash
from accesslens.llm.queries import END_OF_TEXT, SEQUENCE_TOKENS, tokenizer_path
from accesslens.llm.tables import documents, stage


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.drop_poor_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs, shingle=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), END_OF_TEXT, SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents of a folder."""
    docs = documents(spark, data_dir)
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
