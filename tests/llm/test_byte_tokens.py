"""Byte-level ids against a second tokenizer library, their offsets, and decoding of cut runs of ids."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import byte_tokens
from ledgerline.llm.tokenizer_files import tokenizer_path

#: Made-up texts with characters of several bytes, many kinds of blanks and control strings.
TEXTS = ["", None, "a", "It's 12,3 \n\n x", "naïve café", "日本語の テキスト 🙂🙂", "привет, мир", " a b \u0085", "<|endoftext|>", "e" * 3000 + "ere" * 50, "don't  we'll\tyou've "]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(path):
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_offsets_and_bytes(spark, path, reference):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices("aeé' 1\n.日", k=rng.randrange(40))) for _ in range(500)]
    rows = [(i, t, b"x") for i, t in enumerate(texts)] + [(None, "no id", None), (2, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary").repartition(3)
    found = byte_tokens.decode_ids(byte_tokens.encode_texts(docs, path, offsets=True), path).collect()
    assert len(found) == len(rows)
    expected = {(i, t or "") for i, t, _ in rows}
    assert {(r.doc_id, r.decoded) for r in found} == expected
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == reference.encode_ordinary(r.decoded)
        assert r.first_characters == reference.decode_with_offsets(ids)[1]


def test_runs_cut_within_a_character(spark, path):
    whole = byte_tokens.encode_texts(spark.createDataFrame([(1, "🙂")], "doc_id long, text string"), path).first().ids
    assert len(whole) > 4  # the character takes several ids
    parts = spark.createDataFrame([(0, whole[:4]), (1, whole[4:]), (2, None)], "part int, ids binary")
    found = byte_tokens.decode_ids(parts, path).orderBy("part").collect()
    assert b"".join(r.content for r in found).decode() == "🙂"
    assert "�" in found[0].decoded and found[2].decoded == ""


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string, content string")
    assert byte_tokens.decode_ids(byte_tokens.encode_texts(docs, path), path).where(F.lit(True)).collect() == []
