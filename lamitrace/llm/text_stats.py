"""Counts over whole texts that quality rules and classifiers share."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from lamitrace.llm.common import ASCII_SPACES, map_texts

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_adjacent_repeats", "n_upper", "n_lower", "n_digits", "n_marks", "n_exclaims", "n_ended_lines"]


def repeated_words(ids: np.ndarray, size: int = 8) -> int:
    """How many words lie in windows of `size` words that occur twice or more.

    ids are the words as numbers below len(ids), equal for equal words. Windows
    are numbered exactly by joining shorter ones, so memory stays linear.
    """
    n = len(ids)
    if n <= size:
        return 0
    grams, width = ids, 1
    while width < size:
        step = min(width, size - width)
        pairs = grams[:-step] * n + grams[step:]
        if width > 1:
            ordered = np.sort(pairs)
            if not (ordered[1:] == ordered[:-1]).any():
                return 0
        grams = np.unique(pairs, return_inverse=True)[1]
        width += step
    starts = np.flatnonzero(np.bincount(grams)[grams] > 1)
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[starts + size] -= 1
    return int((np.cumsum(edges) > 0).sum())


def stats(text: str) -> tuple[int, ...]:
    """The counts named in COUNTS for one text."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    raw = np.frombuffer(data, np.uint8)
    chars = sum((np.bincount(raw[at:at + 2**20], minlength=256) for at in range(0, len(raw), 2**20)), np.zeros(256, np.int64))
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACES)]
    return (
        len(words),
        len(text) - int(sum(chars[ord(c)] for c in ASCII_SPACES)),
        int(sum(chars[ord(c)] for c in SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(ids),
        int((ids == np.arange(len(ids))).sum()),
        int((ids[1:] == ids[:-1]).sum()),
        int(chars[65:91].sum()),
        int(chars[97:123].sum()),
        int(chars[48:58].sum()),
        int(sum(chars[ord(c)] for c in ".,;:?'\"()")),
        int(chars[ord("!")]),
        sum(line.rstrip(ASCII_SPACES)[-1] in ".!?\"')" for line in lines),
    )


def _columns(texts: list[str]) -> dict[str, list[int]]:
    return dict(zip(COUNTS, map(list, zip(*map(stats, texts)))))


def text_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the COUNTS of its whole text (null text: all zero)."""
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS)
    return map_texts(docs, text_col, [id_col], schema, _columns)
