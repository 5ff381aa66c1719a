"""Near duplicates by SimHash fingerprints, found through tables of distances to pivots.

Two fingerprints that differ in at most k bits agree on all but k of any set of bit blocks,
so the fingerprints that share the other blocks are gathered by an equal key. The blocks are
so many that the bits left open bound every such group, however many documents there are:
with two open blocks it has 16,384 fingerprints at most. For each group the distances to many
fixed reference fingerprints are tabled. Distances to a common point differ by no more than
the distance between two fingerprints, so only rows whose distances to the first pivot are
that close meet, and a pair is discarded if any other column differs by more than k. The
rest are compared bit by bit.

The work is on distinct fingerprints: copies never form pairs. Of each group only the links
to the first member of each of its components leave the task, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices
from ledgerline.llm.components import components
from ledgerline.llm.fingerprints import simhashes
from ledgerline.saved import saved
from ledgerline.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Six or seven bits each.
BLOCKS = 10
#: Fixed reference fingerprints.
PIVOTS = np.array([xxhash.xxh64_intdigest(f"pivot {i}") for i in range(32)], np.uint64)


def _block_masks(max_bits: int) -> list[int]:
    """A mask for each choice of the blocks that two near fingerprints share."""
    edges = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, BLOCKS - max_bits)]


def near_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with the same key whose fingerprints differ in at most max_bits bits."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], keys))
    keys, prints, table = keys[order], prints[order], np.ascontiguousarray(table[order].T)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    first, step = np.arange(len(keys)), 1
    while len(first):
        first = first[first + step < len(keys)]
        # rows of a key ascend by their distance to the first pivot, so a row is done once that is too great
        first = first[(keys[first] == keys[first + step]) & (table[0][first + step] - table[0][first] <= max_bits)]
        a = first
        for distances in table[1:]:
            a = a[np.abs(distances[a] - distances[a + step]) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        left.append(order[a])
        right.append(order[a + step])
        step += 1
    return np.concatenate(left), np.concatenate(right)


def _first_members(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `size` rows the first row that it is joined to by the pairs (a, b), directly or through others."""
    first = np.arange(size)
    while True:
        before = first.copy()
        low = np.minimum(first[a], first[b])
        np.minimum.at(first, before[a], low)
        np.minimum.at(first, before[b], low)
        first = first[first]
        if np.array_equal(first, before):
            return first


def _links(max_bits: int):
    """Links between the near fingerprints of each key, the rows being sorted by key."""

    def found(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        same = keys[1:] == keys[:-1]
        shared = np.append(same, False) | np.append(False, same) if len(keys) else np.zeros(0, bool)
        keys, prints = keys[shared], prints[shared]
        first = _first_members(len(keys), *near_pairs(keys, prints, max_bits))
        joined = first != np.arange(len(keys))
        ends = prints[joined].view(np.int64), prints[first[joined]].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(end) for end in ends], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)])
            # the last key's rows may go on in the next batch
            ready = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield found(keys[:ready], prints[:ready])
            keys, prints = keys[ready:], prints[ready:]
        yield found(keys, prints)

    return link


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that join all distinct fingerprints within max_bits (0 to 2) of each other, directly or by others so near."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits is 0, 1 or 2")
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in _block_masks(max_bits)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key"))
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its fingerprint (16 hexadecimal digits) and the smallest doc_id it is linked to.

    docs has doc_id and text; other columns are ignored. Documents are linked if their
    fingerprints differ in at most max_bits bits, and the result follows links of links.
    Texts without words, null among them, have fingerprint 0 and are linked like any other.
    Rows that repeat a doc_id each have a row; a component in which no row has a doc_id has
    none either. An empty table gives an empty result.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = pa.array(simhashes(batch["text"], shingle_words).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], ["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    printed = saved(docs.mapInArrow(fingerprint, "doc_id long, fingerprint long"), "fingerprints")
    distinct = saved(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = saved(components(fingerprint_links(distinct.select("fingerprint"), max_bits)), "fingerprint-roots")
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return printed.join(found, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of docs, all columns unchanged, without the documents that are near a document with a smaller doc_id.

    Rows that share a doc_id stay or go together, and rows without one stay.
    """
    gone = near_duplicates(docs, shingle_words, max_bits).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(saved(gone, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among the documents table's texts."""
    return near_duplicates(read_table(spark, folder, "documents"))
