"""Periodic runs of words: stretches in which a passage repeats back to back.

A run is a maximal stretch of words with a smallest period that it holds at
least twice. Each run ends with a square, a passage written twice, behind which
the period breaks off. Such a square of period d starts at two suffixes of the
text, i and i + d, that share exactly d words: in the text's suffix array both lie
in the interval whose common prefix has d words, but in different children of it.
So for every interval the suffixes outside its largest child are taken, and the
inverse suffix array tells whether their partners d words ahead or behind lie in
the interval as well. A square found is rotated to the left as far as it repeats,
which gives the run. Arrays hold all intervals; no suffix tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import ranges, small_batches

LEAST_WORDS = 12
# Every run of at least 12 words ends with a square of a period of 4 words or more
# (maybe several times its smallest), so shorter common prefixes don't matter.
LEAST_DEPTH = 4


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words: the place of every suffix in the order by that many
    first words, from 1, until all differ. Behind the text stands rank 0."""
    levels, size = [np.unique(words, return_inverse=True)[1] + 1], 1
    while levels[-1].max() < len(words):
        behind = np.zeros(len(words), np.int64)
        behind[:-size] = levels[-1][size:]
        levels.append(np.unique(levels[-1] * (len(words) + 1) + behind, return_inverse=True)[1] + 1)
        size *= 2
    return levels


def _common_prefixes(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Words that each suffix in ``order`` shares with the one before it (first: 0)."""
    n = len(order)
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.maximum(left, right) < n
        same = np.zeros(n - 1, bool)
        same[inside] = levels[k][left[inside]] == levels[k][right[inside]]
        step = same * (1 << k)
        shared[1:] += step
        left, right = left + step, right + step
    return np.minimum(shared, n - np.maximum(order, np.append(0, order[:-1])))


def _intervals(shared: np.ndarray) -> np.ndarray:
    """Rows ``(depth, first, end, child, child end)`` of the intervals of suffixes
    with at least ``LEAST_DEPTH`` common words, with the largest child of each."""
    found, stack = [], []
    deep = np.flatnonzero(shared >= LEAST_DEPTH)
    behind = np.setdiff1d(deep + 1, deep)
    places = np.concatenate([deep, behind])
    depths = np.concatenate([shared[deep], np.zeros(len(behind), np.int64)])
    by_place = np.argsort(places)
    for k, depth in zip(places[by_place].tolist(), depths[by_place].tolist()):
        child = k - 1, k
        while stack and stack[-1][0] > depth:
            d, low, a, b = stack.pop()
            found.append((d, low, k, a, b))
            child = low, k
            if stack and stack[-1][0] >= depth and k - low > stack[-1][3] - stack[-1][2]:
                stack[-1][2:] = child
        if depth and (not stack or stack[-1][0] < depth):
            stack.append([depth, child[0], *child])
    return np.array(found, np.int64).reshape(-1, 5)


def _same_before(words: np.ndarray, left: int, right: int) -> int:
    """How many words just before both places are alike."""
    done, size = 0, 16
    while done < left:
        size = min(2 * size, left - done)
        differ = np.flatnonzero(words[left - done - size : left - done] != words[right - done - size : right - done])
        if len(differ):
            return done + size - 1 - int(differ[-1])
        done += size
    return done


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of at least ``LEAST_WORDS`` words in
    a text whose words are given as numbers, by start and then period."""
    n = len(words)
    if n < LEAST_WORDS:
        return []
    levels = _ranks(words)
    place = levels[-1] - 1
    order = np.empty(n, np.int64)
    order[place] = np.arange(n)
    depth, first, end, child, child_end = _intervals(_common_prefixes(levels, order)).T
    # The suffixes before and behind the largest child.
    low, high = np.concatenate([first, child_end]), np.concatenate([child, end])
    sizes = high - low
    suffix = order[ranges(low, sizes)]
    d, first, end = (np.repeat(np.tile(x, 2), sizes) for x in (depth, first, end))
    squares = []
    for start, partner in ((suffix, suffix + d), (suffix - d, suffix - d)):
        inside = (partner >= 0) & (partner < n)
        at = place[np.where(inside, partner, 0)]
        inside &= (first <= at) & (at < end)
        start, period = start[inside], d[inside]
        stop = start + 2 * period
        breaks = (stop == n) | (words[np.minimum(stop, n - 1)] != words[stop - period])
        squares.append(np.stack([stop[breaks], period[breaks]]))
    found: dict[int, list[tuple[int, int]]] = {}
    for stop, period in np.unique(np.concatenate(squares, axis=1), axis=1).T.tolist():
        runs = found.setdefault(stop, [])
        # A multiple of a run's period gives the same run.
        if any(period % p == 0 and start <= stop - 2 * period for start, p in runs):
            continue
        start = stop - 2 * period
        start -= _same_before(words, start, start + period)
        period = next((p for p in range(1, LEAST_DEPTH) if np.array_equal(words[start + p : stop], words[start : stop - p])), period)
        if stop - start >= max(LEAST_WORDS, 2 * period):
            runs.append((start, period))
    return sorted((start, stop - start, period) for stop, runs in found.items() for start, period in runs)


def _repeats(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which texts have ``LEAST_DEPTH`` words in a row twice; others have no run."""
    grams, size = words, 1
    while size < LEAST_DEPTH:
        behind = np.full(len(grams), -1)
        behind[:-size] = grams[size:]
        grams = np.unique(grams * (len(words) + 1) + behind + 1, return_inverse=True)[1]
        size *= 2
    keys = np.sort(texts * (len(words) + 1) + grams)
    return np.unique(keys[1:][keys[1:] == keys[:-1]] // (len(words) + 1))


def _runs_of_texts(texts: list[str | None]) -> tuple[list[list[dict]], list[str]]:
    """The runs of every text, and its words without the repeats in them."""
    split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    ends = np.cumsum([len(words) for words in split])
    runs: list[list[dict]] = [[] for _ in texts]
    if len(ends) and ends[-1]:
        numbers = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        for k in _repeats(numbers, np.repeat(np.arange(len(split)), np.diff(ends, prepend=0))).tolist():
            found = find_runs(numbers[ends[k] - len(split[k]) : ends[k]])
            runs[k] = [{"start": start, "length": length, "period": period} for start, length, period in found]
            kept = np.ones(len(split[k]), bool)
            for start, length, period in found:
                kept[start + period : start + length] = False
            if found:
                split[k] = [split[k][i] for i in np.flatnonzero(kept).tolist()]
    return runs, [b" ".join(words).decode("utf-8", "surrogatepass") for words in split]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` for every row.

    ``runs`` lists start (word number from 0), length and smallest period of each
    run of at least 12 words, by start and then period. ``collapsed`` has the words,
    joined by one space, without those that a run holds behind its first period.
    Words are cut at ASCII white space. A null, empty or blank text has no runs and
    an empty ``collapsed``; repeated rows are treated each by itself.
    """
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            runs, collapsed = _runs_of_texts(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, run_type), pa.array(collapsed, pa.string())], ["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
