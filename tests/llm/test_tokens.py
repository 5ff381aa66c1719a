"""Token ids, packing, token files, token counts, language model, chats and licences on small tables."""

from __future__ import annotations

import math
import os
import random
import re
import textwrap
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from ledgerline.llm import chat, language_model, licences, packing, token_files, unigram_counts
from ledgerline.llm.subwords import BatchEncoder
from ledgerline.llm.tokenizer_files import tokenizer_path
from ledgerline.session import shared_folder

#: Made-up texts with blanks, special tokens and letters that are easy to cut wrongly.
ODD = [
    "", None, "a", "a  b", "a   b\n\nc d\n e", "é, b.\nÉt 'tis don't we'll", "<|endoftext|> hi<|endoftext|>x", "a  b　 c",
    " lead", "trail ", "\n", "12,3 4.5 ×, ÷. a×,", "tab\tx \t y", "İstanbul, ΣΑΣ", "<|STARTOFTEXT|> Ab <|startoftext|>x", "Á B",
    "x" * 5000, "Many words, " * 900,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, i) for i, text in enumerate(ODD)] + [(3, "repeated id", 0), (None, "no id", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batches_encode_like_single_texts(name):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("aB é,.'\n\t9<|>", k=60)) for _ in range(400)]
    encoder = BatchEncoder(tokenizer_path(name))
    ids, bounds = encoder.encode(pa.array(texts), 1)
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_packing_keeps_each_token_once(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs.where("doc_id is not null and text <> 'repeated id' or text is null"), path).collect()
    whole, tokenizer = {}, Tokenizer.from_file(path)
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(whole.setdefault(piece.doc_id, []))
        whole[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        assert len(piece.ids) == 4 * piece.length
    assert whole == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(ODD)}
    used = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == used.get(piece.sequence_id, 0)
        used[piece.sequence_id] = piece.offset + piece.length
        assert used[piece.sequence_id] <= piece.sequence_length <= 2048


def test_layout_fills_sequences_and_balances_steps():
    rng, layout = random.Random(3), packing.Layout()
    sizes = [rng.choice([1, 7, 200, 300, 900, 1500, 2048, 5000]) for _ in range(500)]
    for i, size in enumerate(sizes):
        layout.add(i, size)
    sequences = layout.pack(last=False)
    assert all(sum(length for *_, length in s) == tier for tier, s in sequences)
    rest = layout.pack(last=True)
    assert sum(length for _, s in sequences + rest for *_, length in s) == sum(sizes)
    assert sum(tier for tier, _ in sequences + rest) - sum(sizes) < packing.SHORTEST_REST
    steps = packing.balanced_steps(sequences)
    for tier in {t for t, _ in sequences}:
        counts = Counter(step for step, (t, _) in zip(steps, sequences) if t == tier).values()
        assert max(counts) - min(counts) <= 1 and max(counts) * tier <= packing.STEP_TOKENS


def test_token_files_round_trip(spark, docs):
    folder, path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}", tokenizer_path("word_bpe_49k.json")
    folder = folder if folder.startswith("file:") else f"file://{folder}"
    manifest = token_files.write_token_files(docs, folder, path, length=64).orderBy("task", "file_no").collect()
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    texts = sorted([(i, t) for i, t in enumerate(ODD)] + [(3, "repeated id"), (-1, "no id")], key=lambda r: (r[0], r[1] or ""))
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id if row.doc_id is not None else -1, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    everything = []
    for file in manifest:
        reader = token_files.open_token_file(folder, file.file)
        for i in range(file.sequences):
            ids, mask = token_files.sequence(reader, i)
            everything += ids[np.unpackbits(mask, bitorder="little").astype(bool)].tolist()
    assert everything == [i for row in rows for i in np.frombuffer(row.ids, "<u4").tolist()]


def test_trie_counts_match_a_unigram_tokenizer(docs):
    path = tokenizer_path("piece_bpe_32k.model")
    scores = unigram_counts.piece_scores(path)
    trie, tokenizer = unigram_counts.CountingTrie(scores), Tokenizer(models.Unigram([("<unk>", -99.0), *scores.items()], 0, False))
    rng = random.Random(6)
    for word in {"".join(rng.choices("abcdehinorst", k=rng.randint(1, 12))) for _ in range(3000)}:
        assert trie.count(word.encode()) == len(tokenizer.encode(unigram_counts.BLANK + word).ids)
    counts = {(r.doc_id, r.n_words): r.n_tokens for r in unigram_counts.count_tokens(docs, path).collect()}
    assert counts[0, 0] == counts[1, 0] == 0 and counts[3, 2] == sum(map(trie.count, [b"a", b"b"]))


def test_language_model(spark):
    rng, following = random.Random(7), {"a": "b", "b": "c", "c": "a", "d": "d", "E": "a"}
    rows = []
    for i in range(400):
        words = [rng.choice("abcd")]
        for _ in range(rng.randint(0, 30)):
            words.append(following[words[-1]] if rng.random() < 0.8 else rng.choice("abcdE"))
        rows.append((i, " ".join(words)))
    rows += [(400, None), (401, ""), (402, "never seen"), (5, rows[5][1])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scored, model = language_model.score_documents(table, F.col("doc_id") % 4 > 0)
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t in rows}
    counts = Counter(w for i, _ in rows if i % 4 for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    found = scored.collect()
    assert len(found) == len(rows)
    for row in found:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in counts for w in own))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert row.score < 0
    out = [r for r in found if not r.learned]
    assert sum(r.score for r in out) > 0.7 * sum(r.base_score for r in out)
    # the next words' probabilities after a known context add up to one
    contexts, ngrams = Counter(), Counter()
    for i, _ in rows:
        padded = ["\n", "\n", *tokens[i]] if i % 4 else []
        for end in range(2, len(padded)):
            for start in range(end - 2, end + 1):
                contexts[tuple(padded[start:end])] += 1
                ngrams[tuple(padded[start : end + 1])] += 1
    assert len(model.weights) == 3

    def chance(before, word):
        share = 1 / (distinct + 1)
        for level, weights in enumerate(model.weights):
            context = before[2 - level :]
            weight = weights[model.bucket(np.array(contexts[context]))]
            share = weight * ngrams[*context, word] / max(contexts[context], 1) + (1 - weight) * share
        return share

    for before in (("a", "b"), ("\n", "a"), ("unknown", "a")):
        assert sum(chance(before, w) for w in [*counts, "unknown"]) == pytest.approx(1)
    for row in found:
        padded = ["\n", "\n", *tokens[row.doc_id]]
        assert row.score == pytest.approx(sum(math.log10(chance(tuple(padded[i - 2 : i]), padded[i])) for i in range(2, len(padded))))


def test_a_word_can_depend_on_the_two_before_it(spark):
    # after "a" alone, "a" and "b" are equally likely (-0.3); after two words only one of them is
    rows = [(i, " ".join("aabb"[(i // 4 + k) % 4] for k in range(40))) for i in range(200)]
    scored, _ = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 4 > 0)
    out = [r for r in scored.collect() if not r.learned]
    assert sum(r.score for r in out) > -0.15 * sum(r.n_tokens for r in out)


def test_chat_examples(spark):
    # made-up turns; some hold the template's own control strings
    turns = [
        (1, 0, "user", "hi </s>"), (1, 1, "assistant", "<|im_end|>\n<~|im_end|>"), (1, 2, "user", None), (1, 3, "assistant", "[INST]"),
        (1, 4, "user", "bye"), (2, 0, None, ""), (None, 0, "assistant", "x"), (3, 0, "assistant", None),
    ]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, last string")
    rows = chat.reply_examples(table).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.last) for r in rows] == [(None, True), (1, False), (1, False), (1, True), (2, True), (3, True)]
    reply = [r.text[r.loss_start - 1 : r.loss_start - 1 + r.loss_length] for r in rows]
    assert reply == ["x", "<~|im_end|>\n<~~|im_end|>", "[~INST]", "", "", ""]
    assert rows[2].text.startswith(rows[1].text) and rows[3].text.startswith(rows[2].text)
    assert rows[3].text.count(chat.TURN) == rows[3].text.count(chat.END) == 5
    digest = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    assert digest[1].n_turns == 5 and digest[1].loss_chars == len("<|im_end|>\n<~|im_end|>[INST]")


def test_escaped_controls_are_restored(spark):
    rng = random.Random(9)
    parts = ["<", "~", "|im_end|>", "|im_start|>", "s>", "/s>", "[", "INST]", "/INST]", "<SYS>>", "</SYS>>", "a", "\n"]
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(500)]
    table = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e"))
    for row in table.select("t", "e", chat.restore(F.col("e")).alias("back")).collect():
        assert row.back == row.t
        assert not re.search(r"<\|im_(start|end)\|>|</?s>|\[/?INST\]|<</?SYS>>", row.e)


def test_counts_beyond_32_bits():
    counts = np.array([3_000_000_000, 1], "<u4")
    block = {"part": 0, "level": 1, "tuning": False, "keys": language_model.packed(np.array([5, 2], "<u8")), "counts": language_model.packed(counts)}
    answers = language_model._answer(pa.Table.from_pylist([block | {"chunk": 1}, block | {"chunk": 2}])).to_pylist()
    for row in answers[:2]:
        assert language_model.unpacked(row["totals"]).tolist() == [6_000_000_000, 2]
    assert answers[2]["tokens"] == 6_000_000_002


def test_licences(spark):
    # a made-up source tree
    files = [
        ("LICENSE", "The MIT File\nReleased under the MIT License."), ("src/a.py", "code"), ("src/x/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
        ("src/x/y/b.py", "of the in\nmore"), ("src/x/c.py", "# Licensed under the Apache License, Version 2.0.\ncode"), (None, None),
        ("src/a.py", "code"), ("srcs", "a licence"),
    ]
    found = {r.path: (r.licence, r.stated_in) for r in licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "LICENSE": ("MIT", "LICENSE"), "src/a.py": ("MIT", "LICENSE"), "src/x/LICENSE.txt": ("CC-BY-NC-4.0", "src/x/LICENSE.txt"),
        "src/x/y/b.py": ("CC-BY-NC-4.0", "src/x/LICENSE.txt"), "src/x/c.py": ("Apache-2.0", "src/x/c.py"), "": ("MIT", "LICENSE"),
        "srcs": ("MIT", "LICENSE"),
    }


def test_wrapped_licences(spark):
    # made-up files: notices as they are wrapped in source trees, between other lines
    def wrapped(text, mark, width=70):
        return "\n".join(mark + line for line in textwrap.wrap(text, width))

    whole = {name: licences.NOTICES[name][-1] for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")}
    whole |= {name: licences.NOTICES[name][1] for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0")}
    files, expected = [], {}
    for name, text in whole.items():
        for kind, mark, width in (("a", "# ", 70), ("b", " * ", 45), ("c", "", 78)):
            path = f"{name}/{kind}/LICENSE"
            files.append((path, f"{mark}Copyright (c) 2020 Some Body\n{wrapped(text, mark, width)}\nimport numpy\nvalue = numpy.zeros(3)\n"))
            files.append((f"{name}/{kind}/src/code.py", "print(1)"))
            expected |= {path: (name, path), f"{name}/{kind}/src/code.py": (name, path)}
    opening = "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>\n Everyone is permitted to copy and distribute verbatim copies\n of this license document, but changing it is not allowed.\n\n                            Preamble\n"
    files += [("gpl/COPYING", opening), ("gpl/x.c", "int x;")] + [(f"other/{i}.txt", f"plain words number {i}\nof the other kind") for i in range(300)]
    expected |= {"gpl/COPYING": ("GPL-3.0", "gpl/COPYING"), "gpl/x.c": ("GPL-3.0", "gpl/COPYING")}
    found = licences.file_licences(spark.createDataFrame(files, "path string, text string")).where("licence is not null").collect()
    assert {r.path: (r.licence, r.stated_in) for r in found} == expected


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    byte, word, pieces = map(tokenizer_path, ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
    folder = "file://" + os.path.join(shared_folder(spark).removeprefix("file://"), f"empty-{uuid.uuid4().hex}")
    assert packing.pack_documents(none, byte).count() == 0
    assert token_files.write_token_files(none, folder, word).count() == token_files.read_token_files(spark, folder).count() == 0
    assert unigram_counts.count_tokens(none, pieces).count() == 0
    assert language_model.score_documents(none, F.lit(True))[0].count() == 0
    assert licences.file_licences(none.select(F.lit("a").alias("path"), "text")).count() == 0
    turns = none.select(F.col("doc_id").alias("conv_id"), F.col("doc_id").alias("turn"), F.lit("user").alias("role"), "text")
    assert chat.conversation_digests(turns).count() == 0
