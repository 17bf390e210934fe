"""Prepares a document table for training: language, near copies, repeats, personal data, packing.

``STAGES`` lists the stages in order.  Each takes the session, the documents that the stage
before it kept, and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctmend.llm import langid, packing, pii, repeats, simhash
from acctmend.llm.queries import END_OF_DOCUMENT, TOKENIZER
from acctmend.llm.text import documents, stored, tokenizer_text
from acctmend.sources.fs import shared_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognisable language; the rest carry their own label or the predicted one."""
    return langid.with_language(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return simhash.one_per_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts every passage of 35 words that also stands elsewhere; documents left empty go."""
    return repeats.without_repeats(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data, and terms that reveal it, by their kind."""
    return pii.without_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 4,096 ids; one row per piece of a document, with its ids."""
    return packing.pack(docs, tokenizer_text(name=TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next one reads it."""
    work = shared_work_dir(spark, "corpus")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{work}/{number}")
    return docs
