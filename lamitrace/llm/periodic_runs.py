"""Finding text that repeats itself back to back: loops of words inside one document.

A run is a stretch of words with a period: each word equals the one a period before.
Short periods are found by comparing the text with itself at each short distance. For
longer ones, each scale picks the smallest hash in every window of the text. Inside a
run, windows a period apart are equal, so the picks repeat at that distance. Pairs of
equal picks are then extended both ways to the run's ends.
"""

from __future__ import annotations

from itertools import compress, count

import numpy as np
from pyspark.sql import DataFrame

from lamitrace.llm.common import map_texts

LAGS = 16
CHUNK_WORDS = 2**18


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _window_hashes(ids: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the windows of 1, 2, 4, ... words, up to the longest text."""
    levels = [_mixed(ids.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))]
    while 2 ** len(levels) <= longest:
        width, last = 2 ** (len(levels) - 1), levels[-1]
        levels.append(_mixed(last[:-width] * np.uint64(0x9FB21C651E98DF25) + last[width:]))
    return levels


def _lag_runs(ids: np.ndarray, lag: int, min_words: int) -> np.ndarray:
    """(start, length, period) of stretches that equal themselves at one distance."""
    same = np.flatnonzero(ids[lag:] == ids[:-lag])
    cuts = np.flatnonzero(np.diff(same) != 1)
    first, last = same[np.append(0, cuts + 1)[:len(same)]], same[np.append(cuts, len(same) - 1)[:len(same)]]
    length = last - first + 1 + lag
    long = length >= max(min_words, 2 * lag)
    return np.stack([first[long], length[long], np.full(long.sum(), lag)])


def _seeds(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of equal window minima at a distance from 2 * size to 4 * size.

    hashes are those of windows of `size` words. Minima that overlap by half or more
    stand in a stretch of short period, evenly spaced; there, pairs with the first
    of such a row already give every possible distance.
    """
    bits = np.uint64(len(hashes).bit_length())
    least = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    place = (least & np.uint64(2 ** int(bits) - 1)).astype(np.int64)
    place = place[np.append(True, place[1:] != place[:-1])]
    place = place[np.argsort(hashes[place], kind="stable")]
    group = np.cumsum(np.append(False, hashes[place[1:]] != hashes[place[:-1]]))
    often = np.bincount(group)[group] > 1
    place, group = place[often], group[often]
    row_start = np.append(True, (group[1:] != group[:-1]) | (np.diff(place) > size // 2))[:len(place)]
    firsts, row = np.flatnonzero(row_start), np.cumsum(row_start) - 1
    found = []
    for step in (1, -1):
        item, other = np.arange(len(place)), row + step
        while True:
            inside = (other >= 0) & (other < len(firsts))
            item, other = item[inside], other[inside]
            apart = (place[firsts[other]] - place[item]) * step
            near = (group[firsts[other]] == group[item]) & (apart < 4 * size)
            item, other, apart = item[near], other[near], apart[near]
            if not len(item):
                break
            fits = apart >= 2 * size
            found.append((np.minimum(place[item], place[firsts[other]])[fits], apart[fits]))
            other = other + step
    places, periods = zip(*found) if found else ((np.zeros(0, np.int64),), (np.zeros(0, np.int64),))
    return np.concatenate(places), np.concatenate(periods)


def _extended(levels: list[np.ndarray], place: np.ndarray, period: np.ndarray, min_words: int) -> np.ndarray:
    """(start, length, period) of the widest stretch with that period around each place."""
    start, end = place.copy(), place.copy()
    for level in range(len(levels) - 1, -1, -1):
        hashes, width = levels[level], 2 ** level
        on = np.flatnonzero(end + period < len(hashes))
        end[on] += width * (hashes[end[on]] == hashes[end[on] + period[on]])
        on = np.flatnonzero((start >= width) & (start - width + period < len(hashes)))
        start[on] -= width * (hashes[start[on] - width] == hashes[start[on] - width + period[on]])
    length = end - start + period
    long = length >= np.maximum(min_words, 2 * period)
    return np.stack([start[long], length[long], period[long]])


def find_runs(ids: np.ndarray, longest: int, min_words: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period, each with its smallest period.

    ids are the words as numbers. Several texts may follow one another if a number that
    occurs nowhere else stands between them; longest is the size of the longest.
    """
    found = [_lag_runs(ids, lag, min_words) for lag in range(1, min(LAGS, longest))]
    if 2 * LAGS <= longest:
        levels = _window_hashes(ids, longest)
        size = LAGS // 2
        while 4 * size <= longest:
            found.append(_extended(levels, *_seeds(levels[size.bit_length() - 1], size), min_words))
            size *= 2
    start, length, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A stretch with period p has periods 2p, 3p, ... as well.
    smallest = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    runs = np.stack([start, length, period], axis=1)[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _of_texts(texts: list[str], min_words: int) -> dict[str, list]:
    words = [t.encode("utf-8", "replace").split() for t in texts]
    runs, collapsed = [[] for _ in texts], [""] * len(texts)
    by_size, at = sorted(range(len(texts)), key=lambda i: len(words[i])), 0
    while at < len(texts):
        # Texts of like size are searched together, up to some hundred thousand words at once.
        part, size = [], 0
        while at < len(texts) and (not part or size + len(words[by_size[at]]) <= CHUNK_WORDS):
            part.append(by_size[at])
            size += len(words[by_size[at]]) + 1
            at += 1
        seen: dict[bytes, int] = {}
        ids, starts = np.empty(size, np.int64), np.zeros(len(part) + 1, np.int64)
        for n, i in enumerate(part):
            end = starts[n] + len(words[i])
            ids[starts[n]:end] = np.fromiter(map(seen.setdefault, words[i], count(int(starts[n]))), np.int64, len(words[i]))
            ids[end], starts[n + 1] = size + n, end + 1
        found = find_runs(ids, len(words[part[-1]]), min_words)
        text_of = np.searchsorted(starts, found[:, 0], "right") - 1
        edges = np.zeros(size + 1, np.int64)
        np.add.at(edges, found[:, 0] + found[:, 2], 1)
        np.add.at(edges, found[:, 0] + found[:, 1], -1)
        kept = np.cumsum(edges) == 0
        for (start, length, period), n in zip(found.tolist(), text_of.tolist()):
            runs[part[n]].append({"start": start - int(starts[n]), "length": length, "period": period})
        for n, i in enumerate(part):
            left = compress(words[i], kept[starts[n]:starts[n + 1]].tolist()) if runs[i] else words[i]
            collapsed[i] = b" ".join(left).decode("utf-8", "replace")
    return {"n_words": list(map(len, words)), "runs": runs, "collapsed": collapsed}


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 12) -> DataFrame:
    """Per document: id, n_words, runs and collapsed, the text with each loop said once.

    runs lists start (word number from 0), length and period of every stretch of words that
    has a period, spans it twice or more and at least min_words words, and could not be longer;
    ordered by start and period. collapsed joins by single spaces the words that no run
    holds behind its first period. Words lie between ASCII white space. Null, empty and
    blank texts have no words and no runs; repeated rows are each returned; an empty
    table gives no rows; other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, text_col, [id_col], f"`{id_col}` {kind}, n_words bigint, "
                     "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
                     lambda texts: _of_texts(texts, min_words))
