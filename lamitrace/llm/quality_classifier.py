"""A quality classifier for documents: an additive model over counts of their whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamitrace.llm import additive_model
from lamitrace.llm.common import labelled_ids, stored
from lamitrace.llm.text_stats import COUNTS, text_stats


def features(counts: np.ndarray) -> np.ndarray:
    """Model inputs from rows of COUNTS: the text's size and shares that do not depend on it."""
    c = {name: counts[:, i].astype(float) for i, name in enumerate(COUNTS)}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    shares = [c[k] / words for k in ("n_symbols", "n_repeat_words", "n_distinct_words", "n_adjacent_repeats", "n_exclaims", "n_marks")]
    return np.stack([c["n_words"], chars / words, words / lines, c["n_dup_lines"] / lines, c["n_ended_lines"] / lines,
                     c["n_upper"] / np.maximum(c["n_upper"] + c["n_lower"], 1), c["n_digits"] / chars, *shares], axis=1)


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", max_train: int = 50_000) -> DataFrame:
    """Per document: id, score (chance of label 1) and predicted (1 from 0.5 up).

    labels has id_col and label_col. The model is fitted on at most max_train
    labelled documents, those whose id hashes lowest; rows without a label or id do
    not train. Null texts count as empty and get a score like any other; repeated
    rows are each scored; without usable labels every score is 0.5.
    """
    counted = stored(text_stats(docs, id_col, text_col), "text-stats")
    ids = labelled_ids(docs, labels, id_col, label_col, max_train)
    sample = counted.join(F.broadcast(ids), counted[id_col] == ids["_id"]).select(*COUNTS, "_label", "_id").toPandas().sort_values(["_id", *COUNTS])
    model = additive_model.fit(features(sample[COUNTS].to_numpy(float)), sample["_label"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)
            p = model.probability(features(table))
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(p), pa.array((p >= 0.5).astype(np.int32))],
                                             names=[id_col, "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return counted.mapInArrow(score, f"`{id_col}` {kind}, score double, predicted int")
