"""One query per operator over the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.llm.decontamination import find_contained_items
from rxmart.llm.language_id import identify_languages
from rxmart.llm.licenses import scan_licenses
from rxmart.llm.lm_scoring import score_fluency
from rxmart.llm.near_copies import group_near_copies
from rxmart.llm.ngram_join import ngram_jaccard_join
from rxmart.llm.packing import pack_documents
from rxmart.llm.personal_data import replace_personal_data
from rxmart.llm.quality_rules import judge_quality
from rxmart.llm.tables import read_table, shared_path
from rxmart.llm.token_codes import read_token_codes, write_token_codes
from rxmart.llm.toxicity import score_toxicity

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    """A tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def stored_token_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, size and checksum in token files written and read back."""
    path = shared_path(spark, "token-codes")
    write_token_codes(read_table(spark, folder, "documents"), path, tokenizer_file(WORD_TOKENIZER))
    return read_token_codes(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of similar documents."""
    return ngram_jaccard_join(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and verdict."""
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), columns=["doc_id"])
    return judged.select("document.doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols",
                         "measures.n_dup_lines", "measures.n_repeat_words", "base_failed", "kept")


def _remainder(divisor: int) -> Column:
    """Splits documents into fixed folds by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from two of three folds."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, docs.where(_remainder(3) != 1))
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence notices."""
    return scan_licenses(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of four of five folds."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, read_table(spark, folder, "labels").where(_remainder(5) != 0))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts every document."""
    return score_fluency(read_table(spark, folder, "documents"))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced; the key is fixed here so that results can be repeated."""
    replaced = replace_personal_data(read_table(spark, folder, "documents"), key="repeatable")
    return replaced.select("document.doc_id", "document.text", "replaced")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    return group_near_copies(read_table(spark, folder, "documents"))
