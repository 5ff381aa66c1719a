"""The documents table made ready for training: filtered, deduplicated, decontaminated and packed.

Each stage takes (spark, docs, folder) and returns a DataFrame. Its result is written as a
table and read again as the next stage's documents, so that a lost executor repeats one
stage's work at most. All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from ledgerline.saved import saved
from ledgerline.llm.tokenizer_files import tokenizer_path
from ledgerline.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learned from the labels table doesn't reject."""
    return toxicity.clean_documents(docs, read_table(spark, folder, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_dedup.without_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.one_of_each_group(docs, shingle_words=3, max_bits=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents not contaminated by the benchmark table, without the spans they share with it."""
    return decontamination.decontaminated(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return packing.piece_checksums(packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
