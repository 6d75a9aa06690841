"""From stored documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, is written as
Parquet, and is read again by the next.  All but the last return the columns of
``documents``: doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.language import UNKNOWN, learn_languages, predict_language
from marquee.llm.line_runs import drop_repeated_lines
from marquee.llm.mixing import measured, mix_documents
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.packing import TOKENIZER, packed_documents
from marquee.llm.work import stored
from marquee.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identified(docs: DataFrame) -> DataFrame:
    """Give documents without a doc_id a negative one made from their text, so
    that equal texts share it and later steps can tell the others apart."""
    return docs.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63)))))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and fill in languages that are missing.

    Where no document has a language to learn from, the missing ones are ``und``.
    """
    found = predict_language(docs, learn_languages(docs), (*COLUMNS[:1], "text", *COLUMNS[2:]))
    found = found.where((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share, and documents that this empties."""
    found = drop_repeated_lines(docs.select(*COLUMNS))
    found = found.where("n_dropped = 0 or trim(kept_text) <> ''").withColumn("text", F.col("kept_text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows are told apart by id and text, so repeated rows are one document, and
    different texts with the same doc_id are different ones.  Rows without a doc_id
    take part and get one.  Null and empty texts stay, one for each doc_id.
    """
    docs = identified(docs)
    kept = near_duplicates(docs).where("kept").select("doc_id", F.col("text_hash").alias("_text")).distinct()
    docs = docs.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    return docs.join(kept, ["doc_id", "_text"]).select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source, language and topic, lifting the small ones."""
    docs = identified(docs)
    taken = mix_documents(stored(measured(docs), "measured")).select("doc_id")
    return docs.join(taken.distinct(), "doc_id", "left_semi").select(*COLUMNS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with each piece's sequence and place."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
