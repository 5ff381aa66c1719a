"""Exact duplicates by counting quotient filters, verified on the texts' bytes.

Every input partition puts the 64-bit fingerprints of its texts into a counting filter: a
fingerprint's high half is its quotient, the low half its remainder, and a quotient's
remainders lie sorted in one run with their counts. Nothing is lost that way, so the
filters of all partitions merge exactly, by ranges of quotients. Only texts whose
fingerprint counts more than one are compared with each other; all other documents are
settled by eight bytes each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices
from ledgerline.saved import saved
from ledgerline.llm.words import lower_texts
from ledgerline.sources.tables import read_table

#: Fingerprints that one task merges, about.
BLOCK_FINGERPRINTS = 4_000_000


@dataclass
class CountingFilter:
    """Fingerprints and how often each was added."""

    quotients: np.ndarray  # those that occur, ascending
    runs: np.ndarray  # how many remainders each has
    remainders: np.ndarray  # ascending within a run
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> CountingFilter:
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = np.ones(len(order), np.int64) if counts is None else counts[order]
        first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])[: len(order)])
        distinct = fingerprints[first]
        quotients, runs = np.unique((distinct >> np.uint64(32)).astype(np.uint32), return_counts=True)
        sums = np.add.reduceat(counts, first) if len(first) else counts
        return cls(quotients, runs.astype(np.uint32), distinct.astype(np.uint32), sums)

    def fingerprints(self) -> np.ndarray:
        return np.repeat(self.quotients.astype(np.uint64) << np.uint64(32), self.runs) | self.remainders

    @classmethod
    def merged(cls, filters: list[CountingFilter]) -> CountingFilter:
        return cls.of(np.concatenate([f.fingerprints() for f in filters]), np.concatenate([f.counts for f in filters]))

    def blocks(self, bits: int) -> Iterator[tuple[int, CountingFilter]]:
        """The filter cut by the highest bits of the quotient."""
        ends = np.append(0, np.cumsum(self.runs, dtype=np.int64))
        numbers = self.quotients >> np.uint32(32 - bits) if bits else np.zeros(len(self.quotients), np.uint32)
        for number in np.unique(numbers):
            a, b = np.searchsorted(numbers, [number, number + 1])
            held = slice(ends[a], ends[b])
            yield int(number), CountingFilter(self.quotients[a:b], self.runs[a:b], self.remainders[held], self.counts[held])

    def packed(self) -> dict[str, bytes]:
        return {k: v.astype(t).tobytes() for (k, t), v in zip(_PARTS.items(), vars(self).values())}

    @classmethod
    def unpacked(cls, row: dict) -> CountingFilter:
        return cls(*(np.frombuffer(row[k], t) for k, t in _PARTS.items()))


_PARTS = {"quotients": "<u4", "runs": "<u4", "remainders": "<u4", "counts": "<i8"}
_FILTER_ROW = pa.schema([("block", pa.int32()), *((k, pa.binary()) for k in _PARTS)])


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of the long column `fingerprint` that occur more than once."""
    spark = fingerprints.sparkSession
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), fingerprints.count() // BLOCK_FINGERPRINTS)
    bits = min(20, (blocks - 1).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [CountingFilter.of(b["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)) for b in batches if len(b)]
        if found:
            rows = [{"block": number, **part.packed()} for number, part in CountingFilter.merged(found).blocks(bits)]
            yield pa.RecordBatch.from_pylist(rows, schema=_FILTER_ROW)

    def merge(rows: pa.Table) -> pa.Table:
        whole = CountingFilter.merged([CountingFilter.unpacked(row) for row in rows.to_pylist()])
        return pa.table({"fingerprint": whole.fingerprints()[whole.counts > 1].view(np.int64)})

    filters = fingerprints.mapInArrow(build, "block int, quotients binary, runs binary, remainders binary, counts binary")
    return filters.groupBy("block").applyInArrow(merge, "fingerprint long")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = lower_texts(batch["text"]).cast(pa.large_binary()).to_pylist()
        prints = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts)).view(np.int64)
        digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints), digests], ["doc_id", "fingerprint", "digest"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = lower_texts(batch["text"]).cast(pa.large_binary())
        prints = np.fromiter((xxhash.xxh64_intdigest(t.as_buffer()) for t in texts), np.uint64, len(texts)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(prints), texts.cast(pa.binary())], ["fingerprint", "content"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: the copy that stays, how many equal texts there are, and whether it is this row.

    docs has doc_id and text; other columns are ignored. Texts are equal if identical after
    lower-casing A-Z; null counts as empty. Of equal texts the one with the largest doc_id
    stays; of rows that repeat both, exactly one. Rows without a doc_id only stay if no equal
    text has one. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keys = saved(
        docs.mapInArrow(_keys, "doc_id long, fingerprint long, digest binary").withColumn("row", F.monotonically_increasing_id()),
        "text-keys",
    )
    repeated = saved(repeated_fingerprints(keys.select("fingerprint")), "repeated-fingerprints")
    # grouping compares whole texts, and copies collapse within each task before any are moved
    equal = (
        docs.mapInArrow(_texts, "fingerprint long, content binary")
        .join(repeated, "fingerprint", "left_semi")
        .groupBy("fingerprint", "content")
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
        .select("fingerprint", F.unhex(F.sha2("content", 256)).alias("digest"))
    )
    groups = (
        keys.groupBy("fingerprint", "digest")
        .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .join(saved(equal, "equal-texts"), ["fingerprint", "digest"], "left_semi")
    )
    return keys.join(saved(groups, "text-groups"), ["fingerprint", "digest"], "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs, all columns unchanged, that stay when equal texts are reduced to one."""
    found = saved(exact_duplicates(docs), "duplicate-decisions")
    # where a doc_id stands for several rows, the text tells which of them stay
    several = saved(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    gone = saved(found.where("not kept").select("doc_id").distinct(), "dropped-ids")

    def having(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        return rows.join(ids, rows["doc_id"].eqNullSafe(ids["doc_id"]), how)

    single = having(having(docs, several, "left_anti"), gone, "left_anti")
    stay = having(found.where("kept"), several, "left_semi").select(F.col("doc_id").alias("stay_id"), F.col("text_sha256").alias("stay_sha256"))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    sha256 = F.sha2(F.translate(F.coalesce("text", F.lit("")), upper, lower).cast("binary"), 256)
    repeated = having(docs, several, "left_semi").select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), sha256.alias("sha256"))
    same = repeated["id"].eqNullSafe(stay["stay_id"]) & (repeated["sha256"] == stay["stay_sha256"])
    return single.unionByName(repeated.join(stay, same, "left_semi").dropDuplicates(["id", "sha256"]).select("row.*"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among the documents table's texts."""
    return exact_duplicates(read_table(spark, folder, "documents"))
