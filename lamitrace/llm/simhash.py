"""Near-duplicate documents by SimHash fingerprints and a pigeonring filter.

Two fingerprints within a few bits of each other, cut into segments laid in a ring,
must have a segment from which every chain of consecutive segments stays within its
proportional part of the allowed difference. The chains that allow no difference at
all make exact join keys; the longer ones prune candidates before all bits are compared.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lamitrace.llm.common import map_texts, stored
from lamitrace.llm.components import connected_components


def fingerprint(text: str, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the ASCII-lower-cased words of one text."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    whole, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    last = ends[min(shingle, len(words)) - 1:]
    first = (ends - sizes)[:len(last)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), 2**15):
        spans = zip(first[at:at + 2**15].tolist(), last[at:at + 2**15].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(whole[a:b], 42) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, text_col, [id_col], f"`{id_col}` {kind}, fingerprint bigint",
                     lambda texts: {"fingerprint": [fingerprint(t, shingle) for t in texts]})


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _segment_masks(segments: int) -> list[int]:
    edges = [64 * i // segments for i in range(segments + 1)]
    return [2**b - 2**a for a, b in zip(edges, edges[1:])]


def _chain_fits(difference: Column, start: int, masks: list[int], max_bits: int) -> Column:
    """Whether each chain from segment start on stays within its share of max_bits."""
    ring = masks[start:] + masks[:start]
    fits, reached = [], 0
    for length, mask in enumerate(ring, 1):
        reached |= mask
        fits.append(F.bit_count(difference.bitwiseAND(F.lit(_signed(reached)))) <= length * max_bits // len(masks))
    return reduce(Column.__and__, fits)


def _flips(bits: int) -> list[int]:
    """Every 64-bit mask with at most that many ones."""
    return [_signed(sum(1 << b for b in some)) for n in range(bits + 1) for some in combinations(range(64), n)]


def near_links(distinct: DataFrame, max_bits: int, segments: int | None = None, crowd: int = 32) -> DataFrame:
    """Links (a, b) that join all pairs of distinct fingerprints within max_bits of each other.

    Fingerprints that share a chain key are compared pair by pair where at most
    `crowd` of them do. In larger groups each fingerprint meets its near ones at the
    points half-way between them instead: two are within max_bits exactly if such a
    point is near both, and links to the smallest fingerprint at each point suffice.
    """
    masks = _segment_masks(segments or 3 * max_bits + 1)
    free = max(n for n in range(1, len(masks) + 1) if n == 1 or n * max_bits < len(masks))
    rings = [reduce(int.__or__, (masks * 2)[i:i + free]) for i in range(len(masks))]
    keyed = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("exact"))
        for i, m in enumerate(rings)])).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keyed.join(sizes, "key").select("key.start", "key.exact", "fingerprint", "size"), "chain-keys")

    few = shared.where(F.col("size") <= crowd)
    left, right = (few.select("start", "exact", F.col("fingerprint").alias(n)) for n in "ab")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    fits = reduce(lambda rest, i: F.when(F.col("start") == i, _chain_fits(difference, i, masks, max_bits)).otherwise(rest),
                  range(len(masks)), F.lit(False))
    pairs = left.join(right, ["start", "exact"]).where(F.col("a") < F.col("b")).where(fits).where(
        F.bit_count(difference) <= max_bits).select("a", "b")

    many = shared.where(F.col("size") > crowd).select("fingerprint").distinct()
    near, far = max_bits // 2, max_bits - max_bits // 2

    def points(bits: int) -> DataFrame:
        flip = F.explode(F.array(*[F.lit(m).cast("bigint") for m in _flips(bits)]))
        return many.select("fingerprint", flip.alias("flip")).select(
            "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))

    hubs = points(near).groupBy("point").agg(F.min("fingerprint").alias("b"))
    met = points(far).join(hubs, "point").where(F.col("fingerprint") != F.col("b")).select(F.col("fingerprint").alias("a"), "b")
    return pairs.union(met)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Per document: id, fingerprint (16 hex digits) and component_id, the smallest id reachable.

    Fingerprints link at max_bits or fewer differing bits. Texts without words, null
    ones included, share fingerprint zero. Repeated rows are each returned; a null id
    counts only where a component has no other. Other columns are not read.
    """
    printed = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min(id_col).alias("_first"))
    roots = connected_components(near_links(distinct, max_bits))
    classes = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
               .select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_root")))
    smallest = classes.groupBy("_root").agg(F.min("_first").alias("component_id"))
    of_print = classes.join(smallest, "_root").select("fingerprint", "component_id")
    return printed.join(of_print, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest id stays.

    Rows that repeat an id are one document and stay or go together.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    kept = found.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept"]), "left_semi")
