"""Mixing document sources to target weights by pivotal dependent rounding.

A source's target is rarely a whole number of copies of each document, so documents
carry a fraction of a copy. Fractions are settled in pairs: words move at random from
one document to the other until one of them is taken whole or not at all. The words
of a source stay what they were, and so does each document's expected share. Blocks of
documents are settled in parallel; the one fraction that each leaves over goes up a
reduction tree, where the left-over ones are settled in turn.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamitrace.llm.common import WORD, stored


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Parts of total by weight, none above most times its size; what is over goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(total, most * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
            left -= targets[i]
        open_ -= full or open_
    return targets


def settle(sizes: np.ndarray, parts: np.ndarray, rng: np.random.Generator) -> int:
    """Move words between documents until at most one part is neither 0 nor its whole size.

    parts, the words wanted of each document, changes in place; returns the position
    of the document left with a fraction, or -1.
    """
    i = -1
    for j in np.flatnonzero((parts > 0) & (parts < sizes)):
        if i < 0:
            i = j
            continue
        gain, loss = min(sizes[i] - parts[i], parts[j]), min(parts[i], sizes[j] - parts[j])
        move = gain if rng.random() * (gain + loss) < loss else -loss
        joint = parts[i] + parts[j]
        parts[i] += move
        parts[j] = joint - parts[i]
        for k in (i, j):
            # Rounding errors must not leave a part a hair away from whole.
            if min(parts[k], sizes[k] - parts[k]) < 1e-6:
                parts[k] = round(parts[k])
        whole = [k for k in (i, j) if 0 < parts[k] < sizes[k]]
        i = whole[0] if whole else -1
    return int(i)


def settle_block(block: pd.DataFrame, seed: int, attempts: int, last: bool) -> pd.DataFrame:
    """One node of the tree. The last node of a source also rounds the fraction that is left.

    It tries several random orders and takes the one whose left-over is nearest to whole.
    """
    block = block.sort_values(["_order", "size"], kind="stable").reset_index(drop=True)
    sizes, best = block["size"].to_numpy(float), None
    first = int(block["_order"].iloc[0]) & (2**63 - 1)
    for n in range(attempts if last else 1):
        rng = np.random.default_rng([seed, first, n])
        order = rng.permutation(len(block))
        parts = block["_part"].to_numpy(float)[order]
        i = settle(sizes[order], parts, rng)
        off = min(parts[i], sizes[order][i] - parts[i]) if i >= 0 else 0.0
        if best is None or off < best[0]:
            best = (off, order, parts)
    _, order, parts = best
    wanted = np.empty(len(block))
    wanted[order] = np.where(2 * parts >= sizes[order], sizes[order], 0.0) if last else parts
    return block.assign(_part=wanted)


def _settler(seed: int, attempts: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda block: settle_block(block, seed, attempts, last)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), volume: float = 1.5, most: int = 2,
                seed: int = 17, block_rows: int = 5000, attempts: int = 32) -> DataFrame:
    """Per document: id, source, size in words, source_size, target of its source, copies and taken words.

    Sources in code-point order, null last, get the weights in turn and share `volume`
    times all words; none gets more than `most` times its own. Equal input gives equal
    results. Rows that repeat id and source are one document of their joint size. Null
    and empty texts have size 0 and are taken without words. The sources of a mix, a
    row each, are weighed on the driver; documents are not.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("bigint")
    sized = stored(docs.select(F.col(id_col), F.col(source_col).alias("_source"), words.alias("size"))
                   .groupBy(id_col, "_source").agg(F.sum("size").alias("size")), "sizes")
    sources = sorted(sized.groupBy("_source").agg(F.sum("size"), F.count("*")).collect(),
                     key=lambda r: (r[0] is None, (r[0] or "").encode("utf-8", "surrogatepass")))
    sizes = [r[1] for r in sources]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], volume * sum(sizes), most)
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(r[0], i, int(s), float(t), float(t / s) if s else 0.0) for i, (r, s, t) in enumerate(zip(sources, sizes, targets))],
        "_name string, _no int, source_size bigint, target double, _rate double")

    rest = (sized.join(F.broadcast(plan), F.col("_source").eqNullSafe(F.col("_name")))
            .withColumn("_whole", F.floor("_rate"))
            .withColumn("_part", (F.col("_rate") - F.col("_whole")) * F.col("size"))
            .withColumn("_order", F.xxhash64(F.col(id_col), "_source")).drop("_name", "_rate"))
    blocks, settled = [r[2] for r in sources], None
    level = 0
    while True:
        blocks = [max(1, ceil(n / block_rows)) for n in blocks]
        last = all(n == 1 for n in blocks)
        spread = F.element_at(F.array(*[F.lit(n) for n in blocks or [1]]), F.col("_no") + 1)
        node = F.pmod(F.xxhash64("_order", F.lit(level)), spread)

        done = stored(rest.groupBy("_no", node.alias("_node")).applyInPandas(
            _settler(seed + level, attempts, last), rest.schema), "settled")
        fraction = (F.col("_part") > 0) & (F.col("_part") < F.col("size"))
        settled = done.where(~fraction) if settled is None else settled.union(done.where(~fraction))
        if last:
            break
        rest, level = done.where(fraction), level + 1
    copies = (F.col("_whole") + F.when(F.col("_part") > 0, 1).otherwise(0)).cast("int")
    return settled.select(id_col, F.col("_source").alias(source_col), "size", "source_size", "target",
                          copies.alias("copies"), (copies * F.col("size")).cast("bigint").alias("taken"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings) -> DataFrame:
    """The documents of the mix with all their columns and `copies`, how often each is to be read.

    A column of that name is replaced.
    """
    taken = mix_sources(docs, id_col, text_col, source_col, **settings).where("copies > 0").select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), F.col("copies").alias("_copies"))
    same = docs[id_col].eqNullSafe(taken["_id"]) & docs[source_col].eqNullSafe(taken["_source"])
    return docs.join(taken, same).select(*[docs[c] for c in docs.columns if c != "copies"], taken["_copies"].alias("copies"))
