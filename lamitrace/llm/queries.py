"""Ready-to-run corpus queries over a data folder.

Each function takes a session and a folder holding the Parquet tables ``documents``
(doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url,
html) and ``benchmark`` (item_id, text), and works on all rows. Files they write go
under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamitrace.llm import decontaminate, line_dedup, minhash, mixing, personal_data, quality_classifier, quality_rules, simhash, token_counts, toxicity, warc
from lamitrace.session import new_work_path, shared_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, which decides whether its label may train or is held out."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell how each page was stored."""
    path = new_work_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    page = lambda name: F.when(F.col(name) != "", F.col(name)).cast("bigint")
    return warc.read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document and the quality rules' joint verdict on it."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability")


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that repeat an earlier one, however short."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"), min_chars=1)


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    return personal_data.summarise_personal_data(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document by the word vocabulary in the folder that TOKENIZER_DIR names.

    All runs of an application share one cache, so texts counted before are not encoded again.
    """
    return token_counts.token_counts(
        _table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        f"{shared_dir(spark)}/lamitrace/token-cache", drops_spaces=True)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of texts that share four fifths of their four-word shingles."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, percent=80)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels.where(_fold(5) != 0)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted", "offending")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, changed numbers, names and units included."""
    return decontaminate.find_benchmark_text(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learnt from two thirds of the labels."""
    scored = quality_classifier.classify_quality(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(_fold(3) != 1))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")
