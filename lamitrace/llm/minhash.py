"""Near-duplicate documents by SuperMinHash signatures.

Every shingle ranks the signature's places in an order of its own, and each place keeps
the lowest rank that any shingle gives it. The orders leave no place to a single shingle
by accident, so the signature varies less than one from independent hashes, and ranking
stops as soon as all places are taken. Texts that agree in a band of their signature are
compared on their full shingle sets and grouped by union-find.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamitrace.llm.common import map_texts, stored
from lamitrace.llm.similar_sets import similar_groups

BANDS, ROWS = 24, 4
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        values = (values ^ values >> np.uint64(31)) * np.uint64(factor)
    return values ^ values >> np.uint64(32)


class ShingleSets:
    """Sets of 64-bit hashes of the word shingles of texts, remembering the hashes of words."""

    def __init__(self, shingle: int, remembered: int = 300_000):
        self.shingle, self.remembered, self.known = shingle, remembered, {}

    def word(self, word: bytes) -> int:
        return self.known.setdefault(word, xxhash.xxh64_intdigest(word))

    def of(self, text: str) -> np.ndarray:
        """The sorted set; a text of fewer words than a shingle has one, of all its words."""
        words = text.encode("utf-8", "replace").lower().split()
        if len(self.known) > self.remembered:
            self.known = {}
        known = self.known
        hashes = np.array([known[w] if w in known else self.word(w) for w in words], np.uint64)
        n = min(self.shingle, len(words))
        if not n:
            return hashes
        joined = np.full(len(words) - n + 1, n, np.uint64)
        for i in range(n):
            joined = joined * GOLDEN + hashes[i:len(joined) + i]
        return np.unique(_mixed(joined))


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of `size` ranks for each non-empty set.

    A shingle's rank at the place it reaches in step j lies between j and j + 1 (here in
    units of 2**-32). So a place once taken keeps its step, and a set whose places are all
    taken is done.
    """
    free = np.uint64(2**64 - 1)
    ranks = np.full((len(sets), size), free)
    shingle, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    order, half, seeds = None, np.uint64(32), np.arange(1, size + 1, dtype=np.uint64) * GOLDEN
    for step in range(size):
        drawn = _mixed(shingle + seeds[step])
        pick = step + ((drawn & np.uint64(2**32 - 1)) * np.uint64(size - step) >> half).astype(np.int64)
        if order is None:
            place = pick
        else:
            row = np.arange(len(shingle))
            place = order[row, pick]
            order[row, pick] = order[:, step]
        np.minimum.at(ranks.reshape(-1), owner * size + place, np.uint64(step) << half | drawn >> half)
        open_sets = (ranks == free).any(axis=1)
        if not open_sets.any():
            break
        left = open_sets[owner]
        if order is None:
            # Only sets that need a second step keep the order of places of their shingles.
            order = np.tile(np.arange(size, dtype=np.uint16), (left.sum(), 1))
            order[np.arange(len(order)), pick[left]] = 0
        else:
            order = order[left]
        shingle, owner = shingle[left], owner[left]
    return ranks


def band_keys(ranks: np.ndarray) -> np.ndarray:
    """BANDS keys per signature, each from ROWS of its ranks."""
    keys = np.zeros((len(ranks), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = _mixed(keys * GOLDEN + ranks[:, row::ROWS])
    return keys.view(np.int64)


def _marks(texts: list[str], sets: ShingleSets) -> dict[str, list]:
    found, bands = [sets.of(t) for t in texts], [[]] * len(texts)
    some, at = [i for i, s in enumerate(found) if len(s)], 0
    while at < len(some):
        part, size = [], 0
        while at < len(some) and (not part or size + len(found[some[at]]) <= 100_000):
            size += len(found[some[at]])
            part.append(some[at])
            at += 1
        for i, keys in zip(part, band_keys(signatures([found[i] for i in part], BANDS * ROWS))):
            bands[i] = keys
    return {"n_shingles": list(map(len, found)), "bands": bands}


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of pairs(a, b) whose sets share at least percent of their union."""
    first, second = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"of_{n}")) for n in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
    return both.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document: id, n_shingles, component_id (the smallest id reachable) and kept (it has that id itself).

    Documents link when their sets of word shingles, ASCII letters in lower case, share at least
    percent of their union. Null, empty and blank texts have no shingles and link with nothing.
    Repeated rows are each returned and, unless blank, belong together; a null id counts only where a
    component has no other. An empty table gives no rows; other columns are not read.
    """
    kind, hasher = docs.schema[id_col].dataType.simpleString(), ShingleSets(shingle)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.unhex(F.md5(text_col)).alias("_key"))
    marked = stored(map_texts(texts, "_text", ["_id", "_key"], f"_id {kind}, _key binary, n_shingles bigint, bands array<bigint>",
                              lambda batch: _marks(batch, hasher)), "minhash-bands")
    # Equal texts are one node.
    nodes = stored(marked.where("n_shingles > 0").groupBy("_key").agg(F.first("bands").alias("bands"), F.min("_id").alias("_first"))
                   .select("_key", "_first", "bands", F.monotonically_increasing_id().alias("node")), "distinct-texts")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").select("band"), "shared-bands")
    members = stored(banded.join(shared, "band"), "band-members")

    wanted = members.select("node").distinct().join(nodes, "node").select("_key", "node")
    compared = texts.select("_key", "_text").dropDuplicates(["_key"]).join(wanted, "_key").select("node", "_text")
    sets = stored(map_texts(compared, "_text", ["node"], "node bigint, shingles array<bigint>",
                            lambda batch: {"shingles": [s.view(np.int64) for s in map(hasher.of, batch)]}), "shingle-sets")

    roots = similar_groups(members, lambda pairs: _near(pairs, sets, percent),
                           lambda some: some.join(sets, "node").withColumnRenamed("shingles", "elements"), percent)
    grouped = nodes.join(roots, "node", "left").select("_key", "_first", F.coalesce("component", "node").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("_first").alias("component_id"))
    of_text = stored(grouped.join(smallest, "root").select("_key", "component_id"), "text-groups")
    found = marked.select("_id", "_key", "n_shingles").join(of_text, "_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_id"))
    return found.select(F.col("_id").alias(id_col), F.col("n_shingles"), component.alias("component_id"), F.col("_id").eqNullSafe(component).alias("kept"))
