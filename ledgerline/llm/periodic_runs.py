"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period q that no neighbouring word continues. The
first word of a Lyndon root of a run, together with q, gives the run away: how far the words
from there on agree with those q further, and the words before likewise, is how far the run
goes. These lengths come from a suffix tree of the words and one of the words reversed, each
built by Ukkonen's algorithm: the common beginning of two suffixes ends at their lowest common
ancestor, the shallowest node between them on an Euler tour of the tree. The roots are the
longest Lyndon words at each position, in the words' order and in its reverse; each ends
before the next smaller, or next greater, suffix.

Most text repeats nothing. Every few consecutive words of a long enough run occur again one
period away, so only stretches in which all such groups of words occur again go into a tree.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices
from ledgerline.llm.fingerprints import within
from ledgerline.llm.words import CASED, SPACE, Words, split_words

SHORTEST = 6
#: A run has at least so many periods.
PERIODS = 4
#: Words of all stretches that share a tree, unless one stretch alone has more.
TREE_WORDS = 100_000
_MIX = np.uint64(0x9E3779B97F4A7C15)

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class SuffixTree:
    """The suffix tree of numbers from 1 on, whose last number occurs nowhere else."""

    def __init__(self, text: list[int]):
        self.size, self.width = len(text), max(text) + 1
        self.edges: dict[int, int] = {}  # node * width + first number of the edge -> node below
        self.start, self.end, self.link = array("q", [0]), array("q", [0]), array("q", [0])
        self._build(text)
        self._tour()

    def _node(self, start: int, end: int) -> int:
        self.start.append(start)
        self.end.append(end)
        self.link.append(0)
        return len(self.start) - 1

    def _build(self, text: list[int]) -> None:
        edges, start, end, link, width, size = self.edges, self.start, self.end, self.link, self.width, self.size
        node = edge = length = waiting = 0  # the place up to which the waiting suffixes are in the tree
        for at, number in enumerate(text):
            waiting += 1
            parted = 0
            while waiting:
                if not length:
                    edge = at
                key = node * width + text[edge]
                below = edges.get(key)
                if below is None:
                    edges[key] = self._node(at, size)
                    link[parted] = node if parted else 0
                    parted = 0
                else:
                    span = min(end[below], at + 1) - start[below]
                    if length >= span:
                        edge, length, node = edge + span, length - span, below
                        continue
                    if text[start[below] + length] == number:
                        link[parted] = node if parted else 0
                        length += 1
                        break
                    middle = self._node(start[below], start[below] + length)
                    edges[key] = middle
                    edges[middle * width + number] = self._node(at, size)
                    start[below] += length
                    edges[middle * width + text[start[below]]] = below
                    if parted:
                        link[parted] = middle
                    parted = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, at - waiting + 1

    def _tour(self) -> None:
        """An Euler tour in the order of the suffixes, as the length of what is read down to each node."""
        keys = np.fromiter(self.edges, np.int64, len(self.edges))
        order = np.argsort(keys)
        parents = keys[order] // self.width
        children = np.fromiter(self.edges.values(), np.int64, len(keys))[order].tolist()
        bounds = np.searchsorted(parents, np.arange(len(self.start) + 1)).tolist()
        turn, depth = bounds[:-1], array("q", bytes(8 * len(self.start)))
        tour, first, ranked = array("i", [0]), np.zeros(self.size, np.int64), array("i")
        start, end, size, path = self.start, self.end, self.size, [0]
        places = array("i")
        while path:
            node = path[-1]
            here = depth[node]
            at, last = turn[node], bounds[node + 1]
            while at < last:
                child = children[at]
                at += 1
                below = here + end[child] - start[child]
                if bounds[child] == bounds[child + 1]:  # a leaf
                    ranked.append(size - below)
                    places.append(len(tour))
                    tour.append(below)
                    tour.append(here)
                else:
                    depth[child] = below
                    tour.append(below)
                    path.append(child)
                    break
            else:
                path.pop()
                if path:
                    tour.append(depth[path[-1]])
            turn[node] = at
        first[np.frombuffer(ranked, np.int32)] = np.frombuffer(places, np.int32)
        #: Where each suffix is on the tour; also the order of the suffixes.
        self.place = first
        self.levels = [np.frombuffer(tour, np.int32)]
        step = 1
        while 2 * step <= len(self.levels[0]):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))
            step *= 2

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different suffixes, how many numbers they begin with in common."""
        a, b = self.place[a], self.place[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.log2(high - low + 1).astype(np.int64)
        least = np.empty(len(low), np.int64)
        for number in np.unique(level):
            own = level == number
            table = self.levels[number]
            least[own] = np.minimum(table[low[own]], table[high[own] + 1 - (1 << int(number))])
        return least


def _next_smaller(values: list[int]) -> np.ndarray:
    """For each place the next one with a smaller value, or -1."""
    found, open_places = np.full(len(values), -1, np.int64), []
    for at, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            found[open_places.pop()] = at
        open_places.append(at)
    return found


def runs_of(codes: np.ndarray, shortest: int = SHORTEST, periods: int = PERIODS) -> np.ndarray:
    """Start, length and period of every run of numbers from 0 on, in that order."""
    size = len(codes)
    text = (codes + 2).tolist()
    forward, backward = SuffixTree([*text, 1]), SuffixTree([*text[::-1], 1])
    order = forward.place
    starts, roots = [], []
    for ends in (_next_smaller(order.tolist()), _next_smaller((-order).tolist())):
        at = np.flatnonzero(ends[:size] >= 0)
        starts.append(at)
        roots.append(ends[at] - at)
    start, period = np.concatenate(starts), np.concatenate(roots)
    after = forward.common(start, start + period)
    before = backward.common(size - start, size - start - period)
    found = np.stack([start - before, before + period + after, period], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(shortest, periods * period)], axis=0)


def repetitive_stretches(codes: np.ndarray, bounds: np.ndarray, shortest: int, periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches, none across a bound, that can hold runs.

    With `size` words or fewer in a group, each group in a run occurs in it once more.
    """
    size = min(max(shortest, periods * q) - 2 * q + 1 for q in range(1, shortest + 1))
    mixed = codes.astype(np.uint64)
    groups = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
    for i in range(size):
        groups = (groups ^ mixed[i : i + len(groups)]) * _MIX
        groups ^= groups >> np.uint64(32)
    a, b = bounds[:-1], bounds[1:]
    left = -1
    while True:
        counts = np.maximum(b - a - size + 1, 0)
        if counts.sum() == left:
            return a, b
        left = counts.sum()
        at = np.repeat(a, counts) + within(counts)
        stretch = np.repeat(np.arange(len(a), dtype=np.uint64), counts)
        _, place, times = np.unique((groups[at] + stretch) * _MIX ^ stretch, return_inverse=True, return_counts=True)
        again = times[place] > 1
        at, stretch = at[again], stretch[again]
        new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (stretch[1:] != stretch[:-1]))[: len(at)])
        last = np.append(new[1:], len(at)) - 1
        a, b = at[new], (at[last] + size if len(at) else at)
        long = b - a >= shortest
        a, b = a[long], b[long]


def batch_runs(codes: np.ndarray, bounds: np.ndarray, shortest: int = SHORTEST, periods: int = PERIODS) -> np.ndarray:
    """Start, length and period of all runs in texts of numbered words, which lie between the bounds."""
    a, b = repetitive_stretches(codes, bounds, shortest, periods)
    found, at = [np.zeros((0, 3), np.int64)], 0
    ends = np.cumsum(b - a + 1)
    while at < len(a):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TREE_WORDS, "right")))
        sizes = b[at:stop] - a[at:stop]
        # stretches in a row, each followed by a number of its own, which no run can hold
        places = np.repeat(a[at:stop], sizes + 1) + within(sizes + 1)
        breaks = np.cumsum(sizes + 1) - 1
        joined = np.empty(len(places), np.int64)
        inner = np.ones(len(places), bool)
        inner[breaks] = False
        _, joined[inner] = np.unique(codes[places[inner]], return_inverse=True)
        joined[breaks] = len(places) + np.arange(len(breaks))
        runs = runs_of(joined, shortest, periods)
        runs[:, 0] = places[runs[:, 0]]
        found.append(runs)
        at = stop
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept(size: int, runs: np.ndarray) -> np.ndarray:
    """The words that no run contains after its first period."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges)[:size] == 0


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words with one blank between them."""
    sizes = np.diff(words.offsets) + 1
    ends = np.cumsum(sizes) - 1
    data, letters = np.full(sizes.sum(), SPACE, np.uint8), np.ones(sizes.sum(), bool)
    letters[ends] = False
    data[letters] = words.data
    shown = np.repeat(kept, sizes)
    places = np.append(0, np.cumsum(kept))[words.bounds]
    filled = places[1:] > places[:-1]
    shown[ends[np.flatnonzero(kept)[places[1:][filled] - 1]]] = False  # no blank after the last word
    bounds = np.append(0, np.cumsum(shown))[np.append(0, ends + 1)[words.bounds]]
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[shown])]
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers)


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST, periods: int = PERIODS) -> DataFrame:
    """Per row of docs the runs in its text, and the text with each run cut to its first period.

    docs has doc_id and text; other columns are ignored. Words lie between blanks and are
    compared exactly. A run has at least `shortest` words and `periods` (2 or more) times its
    smallest period; runs are given by start, counted in words from 0, then by period, and may
    overlap. `collapsed` has one blank between words. A null or empty text has no words and no
    runs. Rows that repeat a doc_id, or have none, have a row each; an empty table gives an
    empty result. Memory grows with the longest repetitive stretch of a single text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"], CASED)
            codes = words.encoded()[0] if len(words) else np.zeros(0, np.int64)
            runs = batch_runs(codes, words.bounds, shortest, periods)
            held = np.searchsorted(runs[:, 0], words.bounds)
            own = runs - np.append(0, words.bounds)[np.searchsorted(words.bounds, runs[:, :1], "right")] * [1, 0, 0]
            structs = pa.StructArray.from_arrays([pa.array(c) for c in own.T], ["start", "length", "period"])
            columns = [
                batch["doc_id"], pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(pa.array(held, pa.int32()), structs),
                _joined(words, _kept(len(words), runs)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, RUNS)


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of periodic_runs the number of runs, the longest one and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.p")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
