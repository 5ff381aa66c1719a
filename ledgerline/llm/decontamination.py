"""Removing benchmark texts from training documents with a suffix automaton.

Test items form an automaton over their words. Reading a document word by word, it keeps the
longest run of words up to here that occurs in any item. Wherever that run covers a window (13
consecutive words of an item, or all of a shorter one), the window's words are hit. Words that
no item has reset the automaton, so only runs of known words that could hold a window are read
at all. The workers hold automata as flat sorted arrays; the documents are read once, however
large the benchmark is.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices
from ledgerline.llm.words import LETTERS_AND_DIGITS, Words, split_words, text_bytes
from ledgerline.sources.tables import read_table

WINDOW = 13
#: A document is contaminated if at least one in so many of its words is hit.
COVERAGE = 20
#: Bytes of item text that one automaton is built of. While it is built it takes about a hundred times as much
#: memory, and a tenth of that afterwards, so a large benchmark is divided among several.
AUTOMATON_BYTES = 2_000_000

SCAN = "n_words long, n_hit long, item_ids array<long>, contaminated boolean, clean_text string"


class ItemAutomaton:
    """A generalised suffix automaton of numbered words; each state stands for runs of words with the same endings.

    State i has the transitions first[i] to first[i + 1], sorted by word, and the windows that
    end with its runs at window_first[i] to window_first[i + 1].
    """

    def __init__(self, items: list[tuple[int, list[int]]], window: int = WINDOW):
        next_states: list[dict[int, int]] = [{}]
        self.link, self.length = array("i", [-1]), array("i", [0])
        for _, text in items:
            last = 0
            for word in text:
                last = self._extend(next_states, last, word)
        self.first, self.words, self.targets = array("i", [0]), array("i"), array("i")
        for following in next_states:
            for word in sorted(following):
                self.words.append(word)
                self.targets.append(following[word])
            self.first.append(len(self.words))
        del next_states
        windows = set()
        for item, text in items:
            size = min(window, len(text))
            windows.update((self._ending(state, size), size, item) for state, length, _ in self.walk(text) if length >= size > 0)
        states, sizes, numbers = np.array(sorted(windows), np.int64).reshape(-1, 3).T
        self.window_first = array("i", np.searchsorted(states, np.arange(len(self.link) + 1)).astype(np.int32).tobytes())
        self.window_sizes, self.window_items = array("i", sizes.astype(np.int32).tobytes()), array("q", numbers.tobytes())

    def _state(self, next_states: list, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.link.append(link)
        next_states.append(following)
        return len(self.length) - 1

    def _split(self, next_states: list, state: int, word: int) -> int:
        """The state after `word` for the longest run of `state` alone, parted from longer runs if need be."""
        target = next_states[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(next_states, self.length[state] + 1, dict(next_states[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and next_states[state].get(word) == target:
            next_states[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, next_states: list, last: int, word: int) -> int:
        """Add a word behind the run that ends at state `last`."""
        if word in next_states[last]:
            return self._split(next_states, last, word)
        new, state = self._state(next_states, self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in next_states[state]:
            next_states[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(next_states, state, word)
        return new

    def walk(self, text: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word, the state and the length of the longest run up to it that occurs in an item."""
        first, words, targets, link = self.first, self.words, self.targets, self.link
        state = length = 0
        for at, word in enumerate(text):
            while True:
                end = first[state + 1]
                place = bisect_left(words, word, first[state], end)
                if place < end and words[place] == word:
                    state, length = targets[place], length + 1
                    break
                if not state:
                    break
                state = link[state]
                length = self.length[state]
            yield state, length, at

    def _ending(self, state: int, size: int) -> int:
        """The state of the last `size` words of a run that ends at `state`."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def hits(self, text: list[int], shortest: int) -> tuple[list[tuple[int, int]], set]:
        """Spans of the words covered by windows, of `shortest` words at least, and the items whose windows occur."""
        spans, items, first = [], set(), self.window_first
        for state, length, at in self.walk(text):
            if length < shortest:
                continue
            while state > 0:  # all that the longest run can end with
                for number in range(first[state], first[state + 1]):
                    size = self.window_sizes[number]
                    if size <= length:
                        spans.append((at - size + 1, at + 1))
                        items.add(self.window_items[number])
                state = self.link[state]
                if self.length[state] < shortest:
                    break
        return spans, items


class Benchmark:
    """Test items, given by number and text, ready to be looked for."""

    def __init__(self, items: list[tuple[int, str | None]], window: int = WINDOW):
        words = split_words(pa.array([text for _, text in items], pa.string()), LETTERS_AND_DIGITS)
        codes, distinct = words.encoded()
        self.numbers = {word: i for i, word in enumerate(distinct)}
        self.shortest = min([window, *(int(n) for n in np.diff(words.bounds) if n)])
        self.automata, part, size = [], [], 0
        for (item, text), a, b in zip(items, words.bounds, words.bounds[1:]):
            part.append((item, codes[a:b].tolist()))
            size += len(text or "")
            if size >= AUTOMATON_BYTES:
                self.automata.append(ItemAutomaton(part, window))
                part, size = [], 0
        if part:
            self.automata.append(ItemAutomaton(part, window))

    def scan(self, texts: pa.Array) -> tuple[Words, np.ndarray, dict[int, set]]:
        """The batch's words, which of them are hit, and the items found, by text."""
        words = split_words(texts, LETTERS_AND_DIGITS)
        hit, found = np.zeros(len(words), bool), {}
        if not len(words) or not self.numbers:
            return words, hit, found
        codes, distinct = words.encoded()
        own = np.array([self.numbers.get(word, -1) for word in distinct])[codes]
        # runs of known words within a text
        breaks = np.unique(np.concatenate([words.bounds, np.flatnonzero(own < 0), np.flatnonzero(own < 0) + 1]))
        long = np.flatnonzero((np.diff(breaks) >= self.shortest) & (own[breaks[:-1]] >= 0))
        for a, b in zip(breaks[long].tolist(), breaks[long + 1].tolist()):
            run = own[a:b].tolist()
            for automaton in self.automata:
                spans, items = automaton.hits(run, self.shortest)
                if spans:
                    for start, end in spans:
                        hit[a + start : a + end] = True
                    found.setdefault(int(np.searchsorted(words.bounds, a, "right")) - 1, set()).update(items)
        return words, hit, found


def _without_hits(data: np.ndarray, words: Words, hit: np.ndarray, text: int, start: int, end: int) -> str:
    """A text without its runs of hit words; what separates each run from its neighbours shrinks to one side's."""
    a, b = words.bounds[text], words.bounds[text + 1]
    changes = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8))) + a
    kept, at = [], start
    for first, after in changes.reshape(-1, 2):
        kept.append(data[at : words.starts[first]].tobytes())
        at = words.starts[after] if after < b else end
    return b"".join([*kept, data[at:end].tobytes()]).decode()


def scan_for_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of docs in a struct column `row`, and what each text shares with the test items.

    docs has text and any other columns; benchmark has item_id and text. n_words counts a
    text's words (runs of letters, digits and characters beyond ASCII, lower-cased from A-Z),
    n_hit those that lie in an occurring window, item_ids names the items with such windows in
    the order of their numbers' texts. A text is contaminated if a twentieth of its words or more
    are hit. clean_text is the text without hit spans, and null if there are none. Null texts have
    no words, in items too; items with equal ids count as one item, those without an id as -1.
    """
    keyed = benchmark.select(F.coalesce(F.col("item_id").cast("long"), F.lit(-1)), F.col("text").cast("string"))
    items = docs.sparkSession.sparkContext.broadcast(Benchmark([tuple(r) for r in keyed.collect()], window))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, hit, found = items.value.scan(batch["text"])
            cuts = np.searchsorted(np.flatnonzero(hit), words.bounds)
            n_words, n_hit = np.diff(words.bounds), np.diff(cuts)
            data, bounds = text_bytes(batch["text"])
            clean = [_without_hits(data, words, hit, i, bounds[i], bounds[i + 1]) if n else None for i, n in enumerate(n_hit)]
            columns = {
                "row": batch["row"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_hit": pa.array(n_hit, pa.int64()),
                "item_ids": pa.array([sorted(found.get(i, ()), key=str) for i in range(len(batch))], pa.list_(pa.int64())),
                "contaminated": pa.array((n_hit > 0) & (COVERAGE * n_hit >= n_words)),
                "clean_text": pa.array(clean, pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, f"row {rows.schema['row'].dataType.simpleString()}, {SCAN}")


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs that are not contaminated, with occurring benchmark spans cut from their texts.

    All columns stay as they are but text and, if docs has it, n_chars, its length.
    """
    kept = scan_for_items(docs, benchmark).where("not contaminated")
    changed = {"text": F.coalesce("clean_text", "row.text")}
    if "n_chars" in docs.columns:
        length = F.char_length("clean_text").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("clean_text").isNotNull(), length).otherwise(F.col("row.n_chars"))
    return kept.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What each text of the documents table shares with the benchmark table."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = scan_for_items(docs, read_table(spark, folder, "benchmark"))
    items = F.concat_ws(",", F.col("item_ids").cast("array<string>"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
