"""Near words and their forms against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from ledgerline.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def forms_by_trial(counts: Counter) -> list[tuple]:
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items())


@pytest.mark.parametrize("tile", [spelling.TILE_CHARACTERS, 40])
def test_all_near_words_are_found(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_CHARACTERS", tile)
    rng = random.Random(2)
    # made-up words of few letters, so that many are near each other
    words = ["".join(rng.choices("abé÷", k=rng.randint(4, 9))) for _ in range(500)] + ["z" * 900, "z" * 901]
    texts = [" ".join(rng.choices(words, weights=range(len(words)), k=300)).replace(" a", "-A") for _ in range(30)] + ["z" * 900 + " " + "z" * 901] * 3
    counts = Counter(w for t in texts for w in t.replace("-", " ").replace("A", "a").split() if len(w) >= 5)
    rows = [(t, "x") for t in texts] + [(None, None), ("", "y"), ("É日a ab1cd", None)]
    docs = spark.createDataFrame(rows, "text string, word string").repartition(4)
    found = sorted(tuple(r) for r in spelling.spelling_variants(docs).collect())
    assert found == forms_by_trial(Counter({w: n for w, n in counts.items() if n >= 3}))


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
