"""Prepare a document table for training: filter, deduplicate, decontaminate, replace personal data, pack.

Every stage takes the documents that the one before it kept, and all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.llm.decontamination import find_contained_items
from rxmart.llm.ngram_join import ngram_jaccard_join
from rxmart.llm.packing import pack_documents
from rxmart.llm.personal_data import replace_personal_data
from rxmart.llm.quality_rules import judge_quality
from rxmart.llm.queries import BYTE_TOKENIZER, tokenizer_file
from rxmart.llm.tables import read_table, stored

# Surrogates follow from this key; whoever publishes the result should set one of their own.
SURROGATE_KEY = "repeatable"


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject, with cutoffs certified on ``labels``."""
    judged = judge_quality(docs, read_table(spark, folder, "labels"))
    return judged.where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and one of repeated rows.

    Different texts under one id all stay if one of them does. Rows without an id stay.
    """
    first = ngram_jaccard_join(docs).where("doc_id = class_id").select("doc_id")
    kept = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``."""
    leaks = find_contained_items(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in all texts by surrogates."""
    new = replace_personal_data(docs, SURROGATE_KEY).select("document.*")
    return new.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise all texts and pack them into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file(BYTE_TOKENIZER))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
