"""All stages of the corpus pipeline over made-up documents, each with a known reason to stay or go."""

from __future__ import annotations

import random
import uuid

import corpus_pipeline
from ledgerline.session import shared_folder


def test_each_stage_takes_its_own(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("bdfgklmnprst", k=2)) + "a" + rng.choice("klmn") for _ in range(400)]
    text = lambda n=60: " ".join(rng.choices(words, k=n)) + "."
    # made up: a made-up insult marks toxic documents
    documents, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        documents.append((i, f"{text(30)} You zorkhead {rng.choice(words)}. {text(30)}" if toxic else text()))
        labels.append((i, 1, int(toxic)))
    kept = {i for i, _, toxic in labels if not toxic}
    item, whole = text(30), text(120)
    documents += [
        (1000, documents[1][1].upper()), (1001, documents[2][1].replace(" ", "  ")), (1002, f"{text(20)} {item} {text(20)}"),
        (1003, f"{whole} {item} {' '.join(text(200) for _ in range(5))}"), (1004, ""), (None, documents[3][1]),
    ]
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "'en' as lang", "'made up' as source", "cast(length(text) as int) as n_chars")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    left, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.saved(stage(spark, left, folder), "test-stage")
        assert left.columns == docs.columns
        seen[name] = {r.doc_id for r in left.select("doc_id").collect()}
    others = {1000, 1001, 1002, 1003, 1004}
    assert seen["toxicity"] - {None} == kept | others
    assert seen["exact duplicates"] == (kept | others) - {1}  # of equal texts the largest number stays
    assert seen["near duplicates"] == (kept | others) - {1, 1001}
    assert seen["benchmarks"] == (kept | others) - {1, 1001, 1002}
    cleaned = left.where("doc_id = 1003").first()
    assert item.split(".")[0] not in cleaned.text and cleaned.text.startswith(whole[:-1]) and cleaned.n_chars == len(cleaned.text)
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == seen["benchmarks"]
