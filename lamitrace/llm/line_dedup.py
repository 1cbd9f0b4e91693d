"""Removing repeated lines across documents, also when they differ a little.

Lines get MinHash signatures of their character shingles. Lines that agree in a band
of their signatures are compared exactly; those that are alike enough are joined by
union-find, and of each component only the first line in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamitrace.llm.common import ASCII_SPACES, stored
from lamitrace.llm.similar_sets import similar_groups

SHINGLE = 5
BANDS, ROWS = 16, 6
# Bands travel packed by their highest bits, in 2 ** PART_BITS parts.
PART_BITS = 12


def shingle_hashes(lines: list[str], factor: np.unsignedinteger) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, lines, strays): a hash of factor's width and its line's number for each character's shingle.

    Shingles that run over the end of their line are none; strays are their places.
    A line shorter than a shingle is one.
    """
    lines = [line.ljust(SHINGLE, "\n") for line in lines]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4")
    hashes = np.zeros(len(chars) - SHINGLE + 1, factor.dtype)
    for i in range(SHINGLE):
        hashes = hashes * factor + chars[i:len(hashes) + i]
    strays = np.cumsum(sizes)[:-1, None] - np.arange(1, SHINGLE)
    return hashes, np.repeat(np.arange(len(lines)), sizes)[:len(hashes)], strays.ravel()


def signatures(lines: list[str]) -> np.ndarray:
    """One row of BANDS 64-bit keys per line, from its SHINGLE-character shingles.

    Each shingle falls into one of BANDS * ROWS bins, whose smallest value counts. An
    empty bin borrows from another, each from one of its own, so that lines of few
    shingles do not agree in a whole band for sharing a single one.
    """
    bins, empty = BANDS * ROWS, np.uint32(2**32 - 1)
    mixed, line, strays = shingle_hashes(lines, np.uint32(0x01000193))
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        mixed = (mixed ^ mixed >> np.uint32(shift)) * np.uint32(factor)
    values = (mixed ^ mixed >> np.uint32(16)) * np.uint32(0x9E3779B1)
    values[strays] = empty
    least = np.full(len(lines) * bins, empty)
    np.minimum.at(least, line * bins + ((mixed >> np.uint32(16)) * np.uint32(bins) >> np.uint32(16)), values)
    least = least.reshape(len(lines), bins)
    short = np.flatnonzero((least == empty).any(axis=1))
    own, rng = least[short], np.random.default_rng(5)
    while len(short):
        part = least[short]
        part = np.where(part == empty, own[:, rng.permutation(bins)], part)
        least[short] = part
        left = (part == empty).any(axis=1)
        own, short = own[left], short[left]
    keys = np.zeros((len(lines), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        keys = (keys ^ least[:, i::ROWS]) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def shingle_sets(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(elements, sizes): the sorted sets of shingle hashes of all lines one after another, and each one's size.

    All are sorted at once, with the line's number in the highest bits, which hashes leave free. The
    lowest 16 bits are zero, so that a shingle is the same element among any number of lines up to 65,535.
    """
    factor, bits = np.uint64(0x9E3779B97F4A7C15), np.uint64(len(lines).bit_length())
    hashes, line, strays = shingle_hashes(lines, factor)
    keys = np.delete(hashes * factor >> bits | line.astype(np.uint64) << np.uint64(64) - bits, strays)
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys << bits & ~np.uint64(0xFFFF), np.bincount((keys >> np.uint64(64) - bits).astype(np.int64), minlength=len(lines))


def packed_bands(bands: np.ndarray, lines: np.ndarray) -> pa.RecordBatch:
    """One row for each part of the bands, with the bands in it and the line of each."""
    order = np.argsort(bands.view(np.uint64))
    sizes = np.bincount((bands.view(np.uint64) >> np.uint64(64 - PART_BITS)).astype(np.int64), minlength=2**PART_BITS)
    parts = np.flatnonzero(sizes)
    ends = pa.array(np.append(0, np.cumsum(sizes[parts])), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(column[order])) for column in (bands, lines)]
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *lists], names=["part", "bands", "lines"])


def shared_bands(bands: np.ndarray, lines: np.ndarray) -> pa.RecordBatch:
    """(band, line, first) of the bands that hold different lines, each line once; first is a band's smallest line."""
    order = np.argsort(bands)
    equal = np.diff(bands[order]) == 0
    order = order[np.append(equal, False) | np.append(False, equal)]
    order = order[np.lexsort((lines[order], bands[order]))]
    band, line = bands[order], lines[order]
    fresh = np.append(True, (np.diff(band) != 0) | (np.diff(line) != 0))[:len(band)]
    band, line = band[fresh], line[fresh]
    starts = np.flatnonzero(np.append(True, np.diff(band) != 0)[:len(band)])
    sizes = np.diff(np.append(starts, len(band)))
    several = np.repeat(sizes > 1, sizes)
    return pa.RecordBatch.from_arrays([pa.array(c[several]) for c in (band, line, np.repeat(line[starts], sizes))], names=["band", "line", "first"])


def _meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """shared_bands() of each part, whose rows follow one another."""
    current, held = None, []
    for batch in batches:
        part = batch.column(0).to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start < end:
                if held and part[start] != current:
                    yield shared_bands(*map(np.concatenate, zip(*held)))
                    held = []
                current = part[start]
                held.append([column.slice(start, end - start).flatten().to_numpy() for column in batch.columns[1:]])
    if held:
        yield shared_bands(*map(np.concatenate, zip(*held)))


def _long_lines(text: str, min_chars: int) -> Iterator[tuple[int, str, int]]:
    """(number, line without outer spaces, its 64-bit hash) of lines with at least min_chars characters."""
    for number, line in enumerate(text.split("\n")):
        if len(line) >= min_chars and len(line := line.strip(ASCII_SPACES)) >= min_chars:
            yield number, line, xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) - 2**63


def near_lines(lines: list[str], a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether lines[a] and lines[b] share at least percent of the union of their shingle sets, pair by pair."""
    elements, sizes = shingle_sets(lines)
    starts, total = np.cumsum(sizes) - sizes, sizes[a] + sizes[b]
    near = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
    open_pairs = np.flatnonzero(near)
    # Some pairs at a time are sorted together, each element marked with its pair in the lowest bits.
    for some in np.split(open_pairs, np.flatnonzero(np.diff(np.cumsum(total[open_pairs]) // 500_000)) + 1):
        for part in np.split(some, range(1024, len(some), 1024)):
            both = np.concatenate([a[part], b[part]])
            held = sizes[both]
            at = np.arange(held.sum()) + np.repeat(starts[both] - np.cumsum(held) + held, held)
            pair = np.repeat(np.tile(np.arange(len(part), dtype=np.uint64), 2), held)
            marked = np.sort(elements[at] & ~np.uint64(1023) | pair)
            common = np.bincount((marked[1:][marked[1:] == marked[:-1]] & np.uint64(1023)).astype(np.int64), minlength=len(part))
            near[part] = 100 * common >= percent * (total[part] - common)
    return near


def _near(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of pairs(a, b) of lines whose shingle sets share at least percent of their union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                a, b, of_a, of_b = batch.slice(at, 1000).columns
                # One line is often compared with many.
                lines = dict(zip(a.to_pylist() + b.to_pylist(), of_a.to_pylist() + of_b.to_pylist()))
                places = dict(zip(lines, range(len(lines))))
                first, second = (np.array([places[n] for n in side.to_pylist()], np.int64) for side in (a, b))
                near = near_lines(list(lines.values()), first, second, percent)
                yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(near, pa.bool_()))

    first, second = (texts.select(F.col("line").alias(n), F.col("content").alias(f"of_{n}")) for n in "ab")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a bigint, b bigint")


def _similar_lines(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(node, component) of lines with a near one, among those that share a band; texts has line and content."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                line, content = batch.slice(at, 1000).columns
                elements, sizes = shingle_sets(content.to_pylist())
                found = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(elements.view(np.int64)))
                yield pa.RecordBatch.from_arrays([line, found], names=["node", "elements"])

    def sets_of(lines: DataFrame) -> DataFrame:
        return lines.withColumnRenamed("node", "line").join(texts, "line").select("line", "content").mapInArrow(
            sets, "node bigint, elements array<bigint>")

    return similar_groups(members, lambda pairs: _near(pairs, texts, percent), sets_of, percent, few=64)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, min_chars: int = 8) -> DataFrame:
    """(_id, _text_hash, removed): the numbers, from 0, of each text's lines that repeat an earlier one.

    Two lines repeat each other when their shingle sets share at least percent of their union,
    or through other lines that link them. The first by id, hash of the text and line
    number stays. Blank lines and those of fewer than min_chars characters are never removed.
    Only texts with lines to remove are returned.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, n, h) for i, t in enumerate(batch.column(1)) for n, _, h in _long_lines(t.as_py() or "", min_chars)]
            row, number, line = zip(*found) if found else ((), (), ())
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(2).take(row), pa.array(number, pa.int32()),
                                              pa.array(line, pa.int64())], names=["_id", "_text_hash", "number", "line"])

    def fresh_lines(batches: Iterator[pa.RecordBatch], seen: set[int]) -> Iterator[tuple[list[int], list[str]]]:
        """Lines not met before in this task, some thousand at a time."""
        lines, hashes, size = [], [], 0
        for batch in batches:
            for text in batch.column(1):
                for _, line, h in _long_lines(text.as_py() or "", min_chars):
                    if h not in seen:
                        if len(seen) > 1_000_000:
                            seen.clear()
                        seen.add(h)
                        lines.append(line)
                        hashes.append(h)
                        size += len(line)
                        if size > 500_000:
                            yield hashes, lines
                            lines, hashes, size = [], [], 0
        if lines:
            yield hashes, lines

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, of_lines = [], []
        for hashes, lines in fresh_lines(batches, set()):
            keys.append(signatures(lines).ravel())
            of_lines.append(np.repeat(np.array(hashes, np.int64), BANDS))
            if sum(map(len, keys)) > 500_000:
                yield packed_bands(np.concatenate(keys), np.concatenate(of_lines))
                keys, of_lines = [], []
        if keys:
            yield packed_bands(np.concatenate(keys), np.concatenate(of_lines))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, lines in fresh_lines(batches, set()):
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(lines, pa.string())], names=["line", "content"])

    # Nearly all bands hold a single line. Packed, they cost no row each on the way to where equal ones meet.
    banded = texts.mapInArrow(bands, "part int, bands array<bigint>, lines array<bigint>").repartition("part").sortWithinPartitions("part")
    shared = stored(banded.mapInArrow(_meeting, "band bigint, line bigint, first bigint"), "shared-bands")
    # Copies meet in several bands. Of bands with the same lines, one is enough.
    sizes = shared.groupBy("band", "first").agg(F.count("*").alias("size"), F.sum(F.xxhash64("line") % 2**40).alias("lines"))
    different = sizes.groupBy("size", "first", "lines").agg(F.min("band").alias("band")).select("band")
    members = stored(shared.join(different, "band").select("band", F.col("line").alias("node")), "band-members")
    wanted = members.select(F.col("node").alias("line"))
    known = stored(texts.mapInArrow(contents, "line bigint, content string").join(wanted, "line", "left_semi").dropDuplicates(["line"]), "line-texts")
    roots = _similar_lines(members, known, percent)

    placed = stored(texts.withColumn("_text_hash", F.xxhash64("_text")).mapInArrow(
        places, f"_id {kind}, _text_hash bigint, number int, line bigint"), "line-places")
    # Most lines stand in one place and are like no other.
    several = placed.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line").union(roots.select("node"))
    placed = stored(placed.join(several, "line", "left_semi"), "places-of-repeated")
    place = F.struct("_id", "_text_hash", "number")
    first = placed.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    rooted = first.join(roots, first.line == roots.node, "left").select("line", "first", "n", F.coalesce("component", "line").alias("root"))
    kept = rooted.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    repeated = stored(rooted.join(kept, "root").select("line", "kept"), "repeated-lines")
    return (placed.join(repeated, "line").where(place != F.col("kept"))
            .groupBy("_id", "_text_hash").agg(F.collect_set("number").alias("removed")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, min_chars: int = 8) -> DataFrame:
    """The documents, all columns kept, without the lines that repeat an earlier one.

    Documents are never dropped, even if no line is left. Null and empty texts and an
    empty table stay as they are. Rows that repeat an id are judged by their own texts; rows
    that repeat both are one document, and all of them keep the lines that come first in it.
    Null ids come first.
    """
    removed = stored(repeated_lines(docs, id_col, text_col, percent, min_chars), "removed-lines")
    marked = docs.withColumns({"_lamitrace_id": docs[id_col], "_lamitrace_hash": F.xxhash64(docs[text_col])})
    found = marked.join(removed, marked["_lamitrace_id"].eqNullSafe(removed["_id"]) & (marked["_lamitrace_hash"] == removed["_text_hash"]), "left")
    # Both steps take time in proportion to the number of lines.
    lines = found.select(*[marked[c].alias(f"_{i}") for i, c in enumerate(docs.columns)], removed["removed"].alias("_removed"),
                         F.when(removed["removed"].isNotNull(), F.split(marked[text_col], "\n")).alias("_lines"))
    numbers = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed")
    left = F.array_join(F.transform(numbers, lambda i: F.get("_lines", i)), "\n")
    at = docs.columns.index(text_col)
    text = F.when(F.col("_removed").isNull(), F.col(f"_{at}")).otherwise(left)
    return lines.select(*[(text if i == at else F.col(f"_{i}")).alias(c) for i, c in enumerate(docs.columns)])
