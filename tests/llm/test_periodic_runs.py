"""Runs of repeated words, against a search of every period at every place."""

from __future__ import annotations

import random

from lamitrace.llm.periodic_runs import periodic_runs


def every_run(words: list[str], min_words: int = 12) -> list[tuple[int, int, int]]:
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(min_words, 2 * period):
                runs.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def sample_words(rng: random.Random) -> list[str]:
    kind = rng.random()
    if kind < 0.3:
        return [rng.choice("ab") for _ in range(rng.randrange(300))]
    if kind < 0.5:
        row = ["a"] * rng.randrange(1, 5) + ["b"]
        return row * rng.randrange(5, 60) + ["a"] * rng.randrange(4) + row * rng.randrange(5, 60)
    words = [str(rng.randrange(rng.choice([2, 5, 100]))) for _ in range(rng.randrange(100))]
    for _ in range(rng.randrange(4)):
        part = [rng.choice(words or ["x"]) for _ in range(rng.randrange(1, 80))] * rng.randrange(2, 5)
        at = rng.randrange(len(words) + 1)
        words[at:at] = part[:rng.randrange(len(part) + 1)]
    return words


def test_runs_equal_a_search_of_every_period(spark):
    rng = random.Random(11)
    texts = {i: sample_words(rng) for i in range(1500)}
    docs = spark.createDataFrame([(i, rng.choice([" ", "\n", " \t"]).join(w), "x") for i, w in texts.items()], "doc_id long, text string, runs string")
    for row in periodic_runs(docs).collect():
        words, want = texts[row.doc_id], every_run(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_and_very_long_texts(spark):
    rows = [(1, None), (2, ""), (2, " \n"), (None, "one"), (3, "a\u00a0b " * 300_000), (4, " ".join(str(i % 40_000) for i in range(100_000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = periodic_runs(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, len(r.runs)) for r in found) == [(0, 1, 0), (1, 0, 0), (2, 0, 0), (2, 0, 0), (3, 300_000, 1), (4, 100_000, 1)]
    assert {r.doc_id: tuple(r.runs[0]) for r in found if r.runs} == {3: (0, 300_000, 1), 4: (0, 100_000, 40_000)}
    assert periodic_runs(docs.limit(0)).count() == 0
