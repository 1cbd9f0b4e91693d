"""Near duplicates by SuperMinHash, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from lamitrace.llm import minhash


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()


def smallest_reachable(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    sets, root = [shingles(text, size) for _, text in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    ids = lambda i: [rows[j][0] for j in range(len(rows)) if root[j] == root[i] and rows[j][0] is not None]
    return [(rows[i][0], len(sets[i]), min(ids(i), default=None)) for i in range(len(rows))]


def documents(rng: random.Random) -> list[tuple]:
    word = lambda: str(rng.randrange(3000))
    passage, rows = [word() for _ in range(60)], []
    for _ in range(12):
        words = [word() for _ in range(rng.randrange(4, 160))]
        for _ in range(rng.randrange(1, 12)):
            words = list(words)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = word()
            rows.append(words)
    # Texts that have much in common, yet are not near, crowd some bands.
    rows += [passage + [word() for _ in range(rng.randrange(12, 30))] for _ in range(60)]
    return [(i, " ".join(w)) for i, w in enumerate(rows)]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    rows = documents(rng)
    rows += [(500, rows[7][1]), (501, rows[7][1].upper()), (7, rows[30][1]), (None, rows[9][1]), (502, None), (502, ""), (503, " \n"),
             (504, "Two words"), (505, "two\twords"), (None, "alone"), (506, "long text " * 100_000), (507, "long text " * 100_001)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, node string, band int")
    key = lambda r: tuple(-1 if v is None else v for v in r)
    for size, percent in ((4, 80), (2, 60)):
        found = minhash.near_duplicates(docs, shingle=size, percent=percent).collect()
        assert sorted([(r.doc_id, r.n_shingles, r.component_id) for r in found], key=key) == sorted(smallest_reachable(rows, size, percent), key=key)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    rng, size = np.random.default_rng(1), minhash.BANDS * minhash.ROWS
    for n in (3, 40, 2000):
        errors = []
        for _ in range(200):
            pool = rng.integers(0, 2**63, n + n // 3, dtype=np.uint64)
            a, b = minhash.signatures([pool[:n], pool[-n:]], size)
            errors.append((a == b).mean() - len(np.intersect1d(pool[:n], pool[-n:])) / len(pool))
        # Independent hashes would spread by sqrt(j (1 - j) / size), with j near 0.5.
        assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 1.1 * 0.5 / size**0.5
