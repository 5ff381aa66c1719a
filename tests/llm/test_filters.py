"""Toxicity, duplicates and benchmark overlap on small tables, against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledgerline.llm import decontamination, exact_dedup, near_dedup, toxicity
from ledgerline.llm.components import components
from ledgerline.llm.exact_dedup import CountingFilter
from ledgerline.llm.fingerprints import simhashes

DOCS = "doc_id long, text string, score string, row int"
#: Made-up rows: nulls, empty texts, repeated rows, a repeated id, another case and a long text.
ODD = [
    (1, "A b C", "x", 1), (2, "a B c", "x", 2), (2, "a B c", "x", 2), (2, "other", "y", 3), (3, None, None, None),
    (4, "", "z", 4), (None, "a b c", "q", 5), (None, "alone", "q", 6), (5, "É b c", "x", 7), (6, "é b c", "x", 8),
    (7, "word " * 30_000, "x", 9),
]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def test_exact_duplicates(odd):
    found = exact_dedup.exact_duplicates(odd).collect()
    groups = {}
    for doc_id, text, *_ in ODD:
        groups.setdefault(hashlib.sha256(lower(text).encode()).hexdigest(), []).append(doc_id)
    assert len(found) == len(ODD)
    for row in found:
        ids = groups[row.text_sha256]
        assert (row.keep_id, row.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    for digest in groups:
        assert sum(r.kept for r in found if r.text_sha256 == digest) == 1


def test_one_row_of_each_text_stays(odd):
    stay = exact_dedup.without_duplicates(odd)
    assert stay.columns == odd.columns
    texts = [lower(r.text) for r in stay.collect()]
    assert sorted(texts) == sorted({lower(r[1]) for r in ODD})


def test_a_row_without_id_goes_and_clashing_columns_stay(spark):
    rows = [(1, "A b", "x", "y"), (None, "a b", "x", "y"), (2, "c", "x", "y"), (2, "C", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _sha256 string, row string")
    stay = exact_dedup.without_duplicates(docs)
    assert stay.columns == docs.columns
    assert sorted((r.doc_id, r.text.lower(), r._sha256) for r in stay.collect()) == [(1, "a b", "x"), (2, "c", "x")]


def test_counting_filters_merge_without_loss():
    rng = np.random.default_rng(5)
    prints = rng.choice(rng.integers(0, 2**64, 300, np.uint64), 2000)
    parts = [CountingFilter.of(p) for p in np.array_split(prints, 7)]
    stored = [CountingFilter.unpacked(f.packed()) for part in parts for _, f in part.blocks(3)]
    merged = CountingFilter.merged(stored)
    values, counts = np.unique(prints, return_counts=True)
    assert np.array_equal(merged.fingerprints(), values) and np.array_equal(merged.counts, counts)


def slow_simhash(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["a", "Bc", "é", "d\te"], k=k)) for k in (0, 1, 2, 3, 4, 300, 900)] + [None, "", " \n "]
    for n in (1, 3):
        assert simhashes(pa.array(texts), n).tolist() == [slow_simhash(t, n) for t in texts]


def slow_groups(prints, max_bits):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints[i + 1 :] ^ prints[i]) <= max_bits) + i + 1:
            root[find(int(j))] = find(i)
    return {frozenset(int(prints[j]) for j in range(len(prints)) if find(j) == r) for r in {find(i) for i in range(len(prints))}}


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_join_all_near_fingerprints(spark, max_bits):
    rng, centre = random.Random(4), 0xF123456789ABCDEF
    near = {centre ^ sum(1 << b for b in rng.sample(range(14), rng.randint(0, 5))) for _ in range(250)}
    prints = np.array(sorted(near | {rng.getrandbits(64) for _ in range(100)}), np.uint64)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    roots = dict(map(tuple, components(near_dedup.fingerprint_links(table, max_bits)).collect()))
    groups = {}
    for p in prints:
        signed = int(p.view(np.int64))
        groups.setdefault(roots.get(signed, signed), set()).add(int(p))
    assert {frozenset(g) for g in groups.values()} == slow_groups(prints, max_bits)


def test_every_value_of_the_open_bits_in_one_group():
    masks = near_dedup._block_masks(2)
    assert max(64 - m.bit_count() for m in masks) == 14
    rng = np.random.default_rng(1)
    prints = np.uint64(0xABCDEF0123456789) ^ rng.permutation(1 << 11).astype(np.uint64)
    a, b = near_dedup.near_pairs(np.zeros(len(prints), np.int64), prints, 2)
    assert len({(min(p), max(p)) for p in zip(a.tolist(), b.tolist())}) == len(a) == 2**11 * (11 + 55) // 2


def test_near_duplicates_of_odd_rows(odd):
    found = near_dedup.near_duplicates(odd).collect()
    assert len(found) == len(ODD)
    by_id = {(r.doc_id, r.fingerprint): r.component_id for r in found}
    assert by_id[3, "0" * 16] == by_id[4, "0" * 16] == 3
    assert by_id[2, f"{slow_simhash('a b c', 3):016x}"] == 1
    stay = near_dedup.one_of_each_group(odd)
    assert stay.columns == odd.columns and {r.doc_id for r in stay.collect()} == {1, 3, 5, 6, 7, None}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert dict(map(tuple, components(links).collect())) == {**{i: 0 for i in range(1, 41)}, 101: 100}


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def slow_overlap(text, items, window=13):
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item, item_text in items:
        own = WORD.findall(lower(item_text))
        size = min(window, len(own))
        parts = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i : i + size]) in parts:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found, key=str), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("seed,automaton_bytes", [(1, 2_000_000), (2, 60), (3, 2_000_000)])
def test_benchmark_overlap(spark, monkeypatch, seed, automaton_bytes):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", automaton_bytes)
    rng = random.Random(seed)

    def text(least, most):
        return " ".join(rng.choice(["a", "B", "c,", "dé"][: 2 + seed % 3]) for _ in range(rng.randint(least, most)))

    items = [(i, text(0, 20)) for i in range(8)] + [(3, None), (3, "a a a")]
    docs = [(i, text(0, 250) + ". New " + text(0, 40), i) for i in range(40)] + [(99, None, 0), (98, "", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, hits int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.scan_for_items(table, bench).collect():
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == slow_overlap(row.row.text, items)
        if row.clean_text is not None:
            assert len(WORD.findall(lower(row.clean_text))) == row.n_words - row.n_hit


def test_hit_spans_are_cut_from_clean_documents(spark):
    item = " ".join(f"w{i}" for i in range(13))
    filler = " ".join(f"x{i}" for i in range(300))
    docs = spark.createDataFrame([(1, f"{filler}. {item}, end", 9), (2, item, 9), (3, "free", 4)], "doc_id long, text string, n_chars long")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = {r.doc_id: r for r in decontamination.decontaminated(docs, bench).collect()}
    assert set(kept) == {1, 3} and kept[1].text == f"{filler}. end" and kept[1].n_chars == len(kept[1].text)
    assert kept[3].n_chars == 4


def test_a_repeated_word_counts_once_in_a_sentence():
    once, often = (toxicity.Sentences.of(pa.array(["", text, None])) for text in ("so B a. b", "a b So" + " B so" * 500 + ". b b"))
    for found in (once, often):
        sentences = [sorted(found.distinct[c] for c in found.codes[a:b]) for a, b in zip(found.first, found.first[1:])]
        assert sentences == [[b"a", b"b", b"so"], [b"b"]] and found.bounds.tolist() == [0, 0, 2, 2]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents; those with the made-up bad words are toxic."""
    rng, rows = random.Random(8), []
    for i in range(900):
        sentences = [" ".join(rng.choices(["one", "two", "three", "four", "five"], k=6)) for _ in range(rng.randint(1, 8))]
        toxic = i % 5 == 0
        if toxic:
            sentences[rng.randrange(len(sentences))] += " " + rng.choice(["grubbish", "grubbing", "snarkle"])
        rows.append((i, ". ".join(sentences), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_documents(spark, labelled):
    labels = labelled.where("doc_id % 3 > 0").select("doc_id", "toxic")
    model = toxicity.fit_sentence_model(labelled.select("doc_id", "text"), labels)
    scored = toxicity.score_texts(labelled, model).where("row.doc_id % 3 = 0").collect()
    assert sum((r.score >= toxicity.THRESHOLD) == (r.row.toxic == 1) for r in scored) >= 0.97 * len(scored)
    for row in scored:
        for start, length, _ in row.sentences:
            assert re.search("grubb|snarkle", row.row.text[start - 1 : start - 1 + length])
    unseen = spark.createDataFrame([("Éé é. Fine. You grubbed it! one",), (None,), ("",)], "text string")
    bad, *empty = toxicity.score_texts(unseen, model).collect()
    (sentence,) = bad.sentences
    assert bad.row.text[sentence.start - 1 : sentence.start - 1 + sentence.length] == "You grubbed it"
    assert [r.score for r in empty] == [0, 0]


def test_toxicity_with_many_bad_words(spark):
    # made-up words, each in twelve toxic documents
    rng = random.Random(4)
    bad = ["x" + "".join(rng.sample("abcdefghijk", 3)) for _ in range(900)]
    bad = sorted(set(bad))[:450]
    rows = [(". ".join(f"one {w} two" for w in part), 1) for _ in range(12) for part in np.array(rng.sample(bad, 450)).reshape(-1, 6).tolist()]
    rows += [(". ".join(" ".join(rng.choices(["one", "two", "three", "four"], k=3)) for _ in range(6)), 0) for _ in range(3600)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    model = toxicity.fit_sentence_model(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    found = toxicity.score_texts(spark.createDataFrame([(f"one {w} two",) for w in bad], "text string"), model)
    assert found.where(f"score >= {toxicity.THRESHOLD}").count() == len(bad)


def test_toxicity_without_labels(odd):
    labels = odd.sparkSession.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.clean_documents(odd, labels).count() == len(ODD)


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert exact_dedup.without_duplicates(none).count() == 0
    assert near_dedup.one_of_each_group(none).count() == 0
    assert decontamination.decontaminated(none, bench).count() == 0
    assert decontamination.decontaminated(odd, bench).count() == len(ODD)
    assert toxicity.clean_documents(none, labels).count() == 0


def test_a_large_benchmark_in_one_pass(monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 50_000)
    rng = random.Random(9)
    items = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(40))) for i in range(1500)]
    benchmark = decontamination.Benchmark(items)
    assert len(benchmark.automata) > 3
    texts = [f"{' '.join(rng.choices(text.split(), k=30))} {text} end" for _, text in items[::50]]
    words, hit, found = benchmark.scan(pa.array(texts))
    for i, text in enumerate(texts):
        expected = slow_overlap(text, items[i * 50 : i * 50 + 1])
        assert (int(hit[words.bounds[i] : words.bounds[i + 1]].sum()), sorted(found[i])) == expected[1:3]
