"""Grouping sets that share most of their elements, once bands of their signatures say which may.

A band can hold a large part of all sets, so its pairs are never listed. Its sets are
compared with a central one first. Only those that are then still apart are compared with
others, and only with those that can be near by their rarest elements.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamitrace.llm.common import stored
from lamitrace.llm.components import connected_components

Frames = Callable[[DataFrame], DataFrame]


# Sets of a band that are listed pair by pair, unless told otherwise: a fixed number, so that pairs grow no faster than sets.
FEW = 8
# Elements are counted by their highest bits, in 2 ** SLOT_BITS slots.
SLOT_BITS = 20


def _centred(members: DataFrame) -> DataFrame:
    """members with the central node of each band.

    A node that meets many others is likely the one that they were copied from.
    """
    sizes = stored(members.groupBy("band").agg(F.count("*").alias("size")), "band-sizes")
    met = members.join(sizes, "band").groupBy("node").agg(F.sum("size").alias("met"))
    centres = stored(members.join(met, "node").groupBy("band").agg(F.max(F.struct("met", "node"))["node"].alias("centre")), "band-centres")
    return members.join(centres, "band")


def _still_apart(others: DataFrame, links: DataFrame) -> DataFrame:
    """(band, node, root, n) of nodes in bands whose nodes, their centre aside, are not all joined; n is the band's number of them."""
    roots = connected_components(links)
    rooted = stored(others.join(roots, others.node == roots.node, "left").select(
        "band", others.node, F.coalesce("component", others.node).alias("root")), "rooted-sets")
    mixed = stored(rooted.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("least"), F.max("root").alias("last"))
                   .where("least < last").select("band", "n"), "mixed-bands")
    return stored(rooted.join(mixed, "band"), "sets-apart")


def _pairs_of_few(apart: DataFrame, few: int) -> DataFrame:
    small = apart.where(F.col("n") <= few)
    side = lambda n: small.select("band", F.col("node").alias(n), F.col("root").alias(f"root_{n}"))
    return side("a").join(side("b"), "band").where("a < b and root_a <> root_b").select("a", "b")


def _by_rarity(sets: DataFrame, percent: int) -> DataFrame:
    """(node, root, size, left, element) of the elements by which sets(node, root, elements) can meet near ones.

    Each set is sorted from its rarest element on; left counts its elements from that one on. Near sets
    share one of the first, so the others are left out. Any order common to all sets finds the
    same pairs, so elements are counted in a fixed number of slots, whatever the number of sets.
    """
    slot = F.shiftrightunsigned("element", 64 - SLOT_BITS)
    counted = sets.select(F.explode("elements").alias("element")).groupBy(slot.cast("int").alias("slot")).agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros(2**SLOT_BITS, np.uint32)
    counts[counted["slot"].to_numpy()] = np.minimum(counted["n"].to_numpy(), 2**32 - 1)
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                node, root, held = batch.slice(at, 1000).columns
                elements, size = held.flatten().to_numpy(), held.value_lengths().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(size)), size)
                order = np.lexsort((elements, shared.value[elements.view(np.uint64) >> np.uint64(64 - SLOT_BITS)], row))
                left = np.repeat(np.cumsum(size), size) - np.arange(len(row))
                early = 100 * left >= percent * size[row]
                row = row[early]
                yield pa.RecordBatch.from_arrays(
                    [node.take(pa.array(row)), root.take(pa.array(row)), pa.array(size[row]), pa.array(left[early]), pa.array(elements[order][early])],
                    names=["node", "root", "size", "left", "element"])

    return sets.select("node", "root", "elements").mapInArrow(rarest, "node bigint, root bigint, size bigint, left bigint, element bigint")


def _pairs_by_rarest(apart: DataFrame, sets_of: Frames, percent: int, few: int) -> DataFrame:
    """Pairs (a, b) of nodes in larger bands that have no common root, and can still be near.

    The first element that two sets share, from the rarest on, tells how many they can share at
    most: those from there on in either. Near ones must meet at a place early enough for that,
    which sets with only a common part do not.
    """
    apart = stored(apart.where(F.col("n") > few).select("node", "root").distinct(), "crowded-sets")
    early = stored(_by_rarity(stored(sets_of(apart.select("node")).join(apart, "node"), "sets-by-element"), percent), "rarest-elements")

    # Of two sets, the smaller has to meet the larger earlier. Classes of near sizes are part of the join key.
    size_class = lambda size: F.floor(F.log(size.cast("double")) / math.log(100 / min(percent, 95)))
    reach = F.least(F.col("size"), F.floor((100 + percent) * F.col("left") / percent).cast("int") - F.col("size"))
    smaller = early.where((100 + percent) * F.col("left") >= 2 * percent * F.col("size")).withColumn("class", size_class(F.col("size")))
    larger = early.withColumns({"from": F.ceil(percent * F.col("size") / 100), "to": reach}).where("from <= to").withColumn(
        "class", F.explode(F.sequence(size_class(F.col("from")), size_class(F.col("to")))))
    side = lambda rows, n: rows.select("element", "class", *[F.col(c).alias(f"{c}_{n}") for c in ("root", "node", "size", "left")])
    groups = lambda rows, n: side(rows, n).select("element", "class", f"root_{n}").distinct()
    meeting = groups(smaller, "a").join(groups(larger, "b"), ["element", "class"]).where("root_a <> root_b")
    met = meeting.join(side(smaller, "a"), ["element", "class", "root_a"]).join(side(larger, "b"), ["element", "class", "root_b"])
    enough = (100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("size_a") + F.col("size_b"))
    return met.where(enough).select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def similar_groups(members: DataFrame, near: Frames, sets_of: Frames, percent: int, few: int = FEW) -> DataFrame:
    """(node, component) of the nodes with a near one; component is the smallest node reachable.

    members(band, node) lists each node once for each band that it shares with others, and is
    read several times. near keeps those of the pairs (a, b) whose sets share at least percent of their
    union; sets_of gives (node, elements), each element once and a 64-bit hash, for a table of nodes. Bands with up to few
    sets still apart are compared pair by pair, which pays for more of them the smaller the sets are.
    """
    centred = _centred(members).where("node <> centre")
    links = stored(near(centred.select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()), "near-sets")
    apart = _still_apart(centred.select("band", "node"), links)
    rest = stored(_pairs_of_few(apart, few).union(_pairs_by_rarest(apart, sets_of, percent, few)).distinct(), "pairs-apart")
    return connected_components(links.union(near(rest)))
