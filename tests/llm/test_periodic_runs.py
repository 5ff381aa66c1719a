"""Runs of repeated words against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerline.llm import periodic_runs


def runs_by_trial(words: list, shortest: int, periods: int) -> list[tuple[int, int, int]]:
    """Try every period from the smallest on; a longer one with the same stretch isn't the smallest."""
    found = {}
    for period in range(1, len(words) // periods + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(shortest, periods * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("shortest, periods", [(6, 4), (2, 2), (5, 3)])
def test_all_runs_are_found(shortest, periods):
    rng = random.Random(shortest)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 4)):
            repeated = [rng.randrange(3) for _ in range(rng.randint(1, 7))] * 12
            texts.append(rng.choices(range(rng.choice([1, 2, 9])), k=rng.randrange(25)) + repeated[: rng.randrange(60)] + rng.choices(range(3), k=rng.randrange(9)))
        bounds = np.cumsum([0, *map(len, texts)])
        found = periodic_runs.batch_runs(np.array(sum(texts, []), np.int64), bounds, shortest, periods).tolist()
        expected = [[start + at, length, q] for at, text in zip(bounds.tolist(), texts) for start, length, q in runs_by_trial(text, shortest, periods)]
        assert sorted(found) == sorted(expected)


def test_texts_and_their_collapsed_form(spark):
    rows = [
        (1, "so a b a b\ta b a b A"), (1, "x x x x x x y y y y y y"), (2, None), (3, " \n"), (None, "no no no no no no"),
        (4, "one two three"), (5, "w " * 30_000), (6, "no no no no no"),
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int").coalesce(1)
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()]
    assert found == [
        (1, 10, [(1, 8, 2)], "so a b A"), (1, 12, [(0, 6, 1), (6, 6, 1)], "x y"), (2, 0, [], ""), (3, 0, [], ""),
        (None, 6, [(0, 6, 1)], "no"), (4, 3, [], "one two three"), (5, 30_000, [(0, 30_000, 1)], "w"), (6, 5, [], "no no no no no"),
    ]
    digests = periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).collect()
    assert tuple(digests[0][1:6]) == (1, 1, 8, 2, 4000) and tuple(digests[1][1:6]) == (2, 0, 6, 1, 6000)
    assert tuple(digests[2][1:6]) == (0, None, None, None, None)
    assert periodic_runs.periodic_runs(docs.where("doc_id = 9")).collect() == []
