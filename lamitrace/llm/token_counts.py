"""Token counts of documents through a cache keyed by content and tokenizer.

Copies of a text, and texts counted by an earlier run, are not encoded again.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamitrace.llm.common import map_texts

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def tokenizer_digest(spark: SparkSession, path: str) -> tuple[str, str]:
    """(SHA-256 of the tokenizer file, its text): the version part of the cache key."""
    text = open(path, encoding="utf-8").read()
    return hashlib.sha256(text.encode()).hexdigest(), text


def load_tokenizer(spec: str):
    # Spark gives each task one core, which the library's own threads would only crowd.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_str(spec)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


class WordCounter:
    """Counts tokens as the tokenizers library does, encoding each distinct word once.

    Usable for tokenizers that drop white space: there no token spans a space, so a
    text has as many tokens as its words have together. Only the plain ASCII spaces
    and line ends are cut at; everything else inside a word is left to the library.
    """

    def __init__(self, spec: str, remembered_chars: int = 4_000_000):
        self.encode = load_tokenizer(spec)
        self.known: dict[str, int] = {"": 0}
        self.size, self.remembered_chars = 0, remembered_chars

    def counts(self, texts: list[str]) -> list[int]:
        return [self.count(re.split("[ \n]", t)) for t in texts]

    def count(self, words: list[str]) -> int:
        if self.size > self.remembered_chars:
            self.known, self.size = {"": 0}, 0
        missing = list({w for w in words if w not in self.known})
        for at in range(0, len(missing), 1000):
            part = missing[at:at + 1000]
            self.known.update(zip(part, map(len, self.encode.encode_batch_fast(part, add_special_tokens=False))))
            self.size += sum(map(len, part))
        return sum(map(self.known.__getitem__, words))


class TextCounter:
    """Counts tokens of whole texts, for tokenizers whose tokens may hold spaces."""

    def __init__(self, spec: str):
        self.encode = load_tokenizer(spec)

    def counts(self, texts: list[str]) -> list[int]:
        return [len(self.encode.encode_batch_fast([t], add_special_tokens=False)[0]) for t in texts]


def worker_counter(kind: type, spec: str, version: str) -> WordCounter | TextCounter:
    """This worker process's counter for a tokenizer, built by the first task that needs it.

    Tasks bring their own copies of this module's functions and globals, so what outlasts them lies
    in a module that only the process knows.
    """
    held = sys.modules.setdefault("lamitrace_worker", ModuleType("lamitrace_worker"))
    name = (kind.__name__, version)
    if getattr(held, "name", None) != name:
        held.name, held.counter = name, kind(spec)
    return held.counter


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id", text_col: str = "text",
                 drops_spaces: bool = False, limit: int = 2048) -> DataFrame:
    """Per document: id, n_bytes (UTF-8), n_tokens and over_limit, without special tokens added.

    The cache is a Parquet folder of (tokenizer, digest, n_tokens) that each run reads
    and appends to; it is created when missing. drops_spaces says that the tokenizer
    ignores white space: contents are then digested with runs of spaces made one, and
    words are encoded one by one. Null and empty texts have 0 tokens. Repeated rows are
    each returned; an empty table gives no rows; other columns are not read.
    """
    spark = docs.sparkSession
    version, spec = tokenizer_digest(spark, tokenizer_path)
    text = F.coalesce(F.col(text_col), F.lit(""))
    same = F.regexp_replace(text, r"[ \n]+", " ") if drops_spaces else text
    keyed = docs.select(F.col(id_col), text.alias("_content"), F.unhex(F.sha2(same, 256)).alias("digest"))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
    misses = keyed.join(cache, "digest", "left_anti").select("digest", "_content").dropDuplicates(["digest"])
    kind = WordCounter if drops_spaces else TextCounter

    def encode(texts: list[str]) -> dict[str, list[int]]:
        return {"n_tokens": worker_counter(kind, spec, version).counts(texts)}

    (map_texts(misses, "_content", ["digest"], "digest binary, n_tokens bigint", encode)
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path))

    # An interrupted or parallel run may have appended a text twice.
    found = (spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
             .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return (keyed.select(id_col, F.octet_length("_content").cast("bigint").alias("n_bytes"), "digest")
            .join(found, "digest").select(id_col, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
