"""Toxicity by multiple-instance learning.

Only whole documents are labelled, yet it is sentences that offend. A sentence
scores by the words and word beginnings in it, a document by the noisy-or of its
sentences, and both are trained together from the documents' labels. The sentence
scores then point at the offending places.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lamitrace.llm.common import labelled_ids, map_texts, stored

SENTENCE = re.compile(r"[^.!?。！？\n]*[.!?。！？\n]*")
LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7, 8)


def word_features(word: str) -> list[str]:
    """A lower-case word, and its beginnings, which inflected and joined words share."""
    return [word, *(f"{word[:n]}~" for n in STEMS if len(word) > n)]


def sentence_features(words: list[str], known: Callable[[str], tuple[str, ...]]) -> set[str]:
    """The features of a sentence, each once, however many of its words share it; known gives those of a word."""
    return set().union(*map(known, set(words)))


class ToxicityModel:
    """weights by feature and a bias; a sentence without any weighted feature scores 0."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.idle = 1 / (1 + np.exp(-bias))
        self.known: dict[str, tuple[str, ...]] = {}

    def word(self, word: str) -> tuple[str, ...]:
        """The word's weighted features."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 200_000:
                self.known.clear()
            found = self.known[word] = tuple(f for f in word_features(word.lower()) if f in self.weights)
        return found

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, score) of the sentences that score above 0."""
        out = []
        for m in SENTENCE.finditer(text):
            if found := sentence_features(LETTERS.findall(m[0]), self.word):
                z = sum(self.weights[f] for f in sorted(found))
                p = 1 / (1 + np.exp(-min(z + self.bias, 50.0)))
                out.append((m.start(), m.end(), float((p - self.idle) / (1 - self.idle))))
        return out

    def score(self, sentences: list[tuple[int, int, float]]) -> float:
        return float(1 - np.prod([1 - p for _, _, p in sentences])) if sentences else 0.0


def fit(texts: list[str], labels: list[int], min_docs: int = 4, min_z: float = 3.0, max_features: int = 5000,
        rounds: int = 300, l2: float = 1e-4) -> ToxicityModel:
    """Train on whole documents. Features are those clearly commoner in toxic ones."""
    y = np.asarray(labels, float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel({}, -8.0)

    def features(text: str) -> set[str]:
        return sentence_features(LETTERS.findall(text.lower()), word_features)

    # Texts are read again for each step: the features of all of them at once would not fit in memory.
    toxic = Counter(f for t, label in zip(texts, y) if label for f in features(t))
    toxic = {f: n for f, n in toxic.items() if n >= min_docs}
    seen = Counter(f for t in texts for f in features(t) if f in toxic)
    share = y.mean()
    z = {f: (n - seen[f] * share) / np.sqrt(seen[f] * share * (1 - share)) for f, n in toxic.items()}
    names = sorted((f for f in z if z[f] >= min_z), key=lambda f: (-z[f], f))[:max_features]
    index = {f: i for i, f in enumerate(names)}

    doc_of, sentence_of, feature_of, n = [], [], [], 0
    for d, text in enumerate(texts):
        for sentence in SENTENCE.findall(text):
            if hits := [index[f] for f in features(sentence) if f in index]:
                doc_of.append(d)
                sentence_of += [n] * len(hits)
                feature_of += hits
                n += 1
    doc, sentence, feature = (np.array(v, dtype=np.int64) for v in (doc_of, sentence_of, feature_of))
    w, b, moment, speed = np.zeros(len(names)), -2.0, np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-np.clip(b + np.bincount(sentence, w[feature], n), -30, 30)))
        clean = np.exp(np.bincount(doc, np.log1p(-p), len(y)))
        pull = np.where(y > 0, clean / np.maximum(1 - clean, 1e-3), -1.0)[doc] * p
        grad = np.append(np.bincount(feature, pull[sentence], len(names)), pull.sum()) / len(y) - l2 * np.append(w, 0)
        moment = 0.9 * moment + 0.1 * grad
        speed = 0.99 * speed + 0.01 * grad**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        w, b = np.maximum(w + move[:-1], 0), b + move[-1]
    return ToxicityModel({f: float(w[i]) for f, i in index.items() if w[i] > 1e-3}, float(b))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          max_train: int = 8000, max_train_chars: int = 100_000_000) -> ToxicityModel:
    """A model from at most max_train labelled documents with whole texts of any length.

    Those whose id hashes lowest are taken, until their texts together reach max_train_chars characters.
    Rows without an id or a label of 0 or 1 do not train.
    """
    ids = labelled_ids(docs, labels, id_col, label_col, max_train)
    texts = stored(docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text")).join(F.broadcast(ids), "_id")
                   .withColumn("_hash", F.xxhash64("_text")), "labelled-texts")
    place = Window.orderBy(F.xxhash64("_id"), "_id", "_hash")
    sizes = texts.select("_id", "_hash", F.row_number().over(place).alias("_place"),
                         (F.sum(F.length("_text")).over(place) - F.length("_text")).alias("_before"))
    taken = sizes.where((F.col("_before") < max_train_chars) & (F.col("_place") <= max_train)).select("_id", "_hash").distinct()
    sample = texts.join(taken, ["_id", "_hash"]).select("_id", "_text", "_label").toPandas().sort_values(["_id", "_text"])
    return fit(sample["_text"].tolist(), sample["_label"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, score, predicted (1 from 0.5 up) and the offending sentences.

    Whole texts are scored. offending lists start, end and score of sentences scoring 0.5
    or more. Null and empty texts score 0; repeated rows are each scored; other columns are not read.
    """
    def columns(texts: list[str]) -> dict[str, list]:
        found = [model.sentences(t) for t in texts]
        scores = [model.score(s) for s in found]
        return {"score": scores, "predicted": [int(s >= 0.5) for s in scores],
                "offending": [[{"start": a, "end": b, "score": p} for a, b, p in s if p >= 0.5] for s in found]}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, text_col, [id_col], f"`{id_col}` {kind}, score double, predicted int, "
                     "offending array<struct<start: int, end: int, score: double>>", columns)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(model.sentences(t.as_py() or "")) < threshold for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
