"""From raw documents to packed training windows.

Each stage takes the documents that the one before it kept and is written as
Parquet before the next starts, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.llm import language_id, line_rules, near_duplicates, packing
from emberscope.llm.byte_bpe import tokenizer_file
from emberscope.llm.tables import read_table, write_and_reread


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a recognisable language; it fills ``lang`` where no label was given.

    Without any labelled text no language can be told, so all documents with a letter stay as they are.
    """
    samples = language_id.labelled_samples(docs)
    if not samples:
        return docs.filter(language_id.has_letter(F.col("text")))
    found = language_id.identify_language(docs, samples).filter(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the boilerplate lines of their source."""
    return line_rules.apply_line_rules(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates over five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, placed in windows of 2048 tokens, with their token ids."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
