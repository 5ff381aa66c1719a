"""Digests read back from formatted conversations against those of the turns themselves."""

from __future__ import annotations

import hashlib
import random

from ledgerline.llm.chat import conversation_digests


def test_digests_equal_those_of_the_turns(spark):
    rng = random.Random(12)
    # made-up turns that hold control strings, escapes, line feeds and nothing
    parts = ["</s>", "[INST]", "[/INST]", "\\", "<s>", "\n", " ", "hé", "🙂", "&", "<|", "|>", "assistant"]
    talks = {i: [(rng.choice(["user", "assistant", "system"]), "".join(rng.choices(parts, k=rng.randrange(7))) or None) for _ in range(rng.randint(1, 6))] for i in range(150)}
    rows = [(i, n, role, text) for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(found) == len(talks)
    for i, turns in talks.items():
        whole = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert found[i].n_turns == len(turns)
        assert found[i].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (found[i].loss_chars, found[i].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
