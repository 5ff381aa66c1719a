"""Words that differ by a single letter, with the spelling each most likely stands for.

Two words differ by one inserted, deleted or replaced character exactly if what they share at
the front and at the back together reaches the longer one's length less one. Then they share
about two thirds of it in one piece, at the front or at the back, or a third at each end; so
only words that agree there are compared. Each such bucket is cut into tiles of bounded size,
and every pair of tiles is compared as matrices of code points, padded to equal length at the
back to find the shared front, and at the front to find the shared back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices
from ledgerline.llm.fingerprints import within
from ledgerline.llm.words import BLANK_SEPARATED, marked_words, text_bytes
from ledgerline.saved import saved

SHORTEST = 5
LEAST_COUNT = 3
#: Characters of a tile's words.
TILE_CHARACTERS = 16_000
#: Words that one task compares at a time, about.
SHARE_WORDS = 50_000
#: Characters of the pairs compared at once.
PAIR_CHARACTERS = 4_000_000

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_LATIN_1 = 0xC3  # first byte of the characters from U+00C0 to U+00FF


def word_counts(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """How often each word of `shortest` characters or more occurs in the column text.

    Words are runs of A-Z, a-z and the characters from U+00C0 to U+00FF; only A-Z is lower-cased.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = text_bytes(batch["text"])
            inside = _LETTER[data] | (data == _LATIN_1)
            inside[1:] |= data[:-1] == _LATIN_1
            words = marked_words(BLANK_SEPARATED[data], inside, bounds)
            if len(words):
                codes, distinct = words.encoded()
                found = pa.array(distinct, pa.binary()).cast(pa.string())
                long = pc.greater_equal(pc.utf8_length(found), shortest)
                yield pa.RecordBatch.from_arrays([found, pa.array(np.bincount(codes))], ["word", "n"]).filter(long)

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _buckets(word: Column) -> Column:
    """The places in which a word can meet its near words; `longer` is the length of the longer one of both."""
    places = []
    for added in (0, 1):
        longer = F.char_length(word) + added
        most = F.floor((2 * longer + 1) / 3).cast("int")
        front, back = F.left(word, longer - most), F.right(word, longer - most)
        shared = [F.left(word, most), F.right(word, most), F.concat(front, F.lit(" "), back)]
        places += [F.struct(longer.alias("longer"), F.lit(i).alias("side"), part.alias("shared")) for i, part in enumerate(shared)]
    return F.array(*places)


def _matrix(flat: np.ndarray, sizes: np.ndarray, width: int, at_back: bool) -> np.ndarray:
    """Consecutive words as rows of code points, padded with zeros to equal length at the back or at the front."""
    table = np.zeros((len(sizes), width), flat.dtype)
    column = within(sizes) + (0 if at_back else np.repeat(width - sizes, sizes))
    table[np.repeat(np.arange(len(sizes)), sizes), column] = flat
    return table


def _shared(table: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many columns from the first on are equal in each pair of rows."""
    differs = table[a] != table[b]
    return np.where(differs.any(axis=1), differs.argmax(axis=1), table.shape[1])


def near_pairs(
    words: pa.Array, longer: int, sides: np.ndarray, groups: np.ndarray, tiles: np.ndarray, across: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of a group, groups being consecutive, that differ by one character and whose longer word has `longer`.

    Where `across` is true, only pairs of different tiles count. Words that meet on several sides are paired on the first.
    """
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    if len(flat) and flat.max() < 256:
        flat = flat.astype(np.uint8)
    front = _matrix(flat, sizes, longer, at_back=True)
    back = np.ascontiguousarray(_matrix(flat, sizes, longer, at_back=False)[:, ::-1])
    most = (2 * longer + 1) // 3
    first, step = np.arange(len(words) - 1), 1
    while len(first):
        first = first[first + step < len(words)]
        first = first[groups[first] == groups[first + step]]
        for at in range(0, len(first), max(1, PAIR_CHARACTERS // longer)):
            a = first[at : at + max(1, PAIR_CHARACTERS // longer)]
            a = a[((sizes[a] == longer) | (sizes[a + step] == longer)) & (~across[a] | (tiles[a] != tiles[a + step]))]
            shared_front, shared_back = _shared(front, a, a + step), _shared(back, a, a + step)
            side = np.where(shared_front >= most, 0, np.where(shared_back >= most, 1, 2))
            near = (shared_front + shared_back >= longer - 1) & (side == sides[a])
            if near.any():
                yield a[near], a[near] + step
        step += 1


def _compare(rows: pa.Table) -> pa.Table:
    """The near words among the rows of each bucket and pair of tiles."""
    rows = rows.select(["word", "n", "longer", "side", "shared", "low", "high", "tile"]).combine_chunks()
    rows = rows.sort_by([(c, "ascending") for c in ("longer", "side", "shared", "low", "high")])
    longer = rows["longer"].to_numpy()
    found = []
    for length in np.unique(longer):
        a, b = np.searchsorted(longer, [length, length + 1])
        part = rows.slice(a, b - a)
        keys = [part[c].combine_chunks() for c in ("side", "shared", "low", "high")]
        new = np.zeros(len(part), bool)
        for key in keys:
            new[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
        words, side, low, high, tile = (part[c].combine_chunks() for c in ("word", "side", "low", "high", "tile"))
        across = pc.not_equal(low, high).to_numpy(zero_copy_only=False)
        for i, j in near_pairs(words, int(length), side.to_numpy(), np.cumsum(new), tile.to_numpy(), across):
            one, other = part.take(pa.array(i)), part.take(pa.array(j))
            found += [pa.table([x["word"], y["word"], y["n"]], ["word", "near", "near_n"]) for x, y in ((one, other), (other, one))]
    return pa.concat_tables(found) if found else pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """Every word with each other word that differs from it by one character, and how often that one occurs.

    words has distinct, non-null words in `word` and their counts in `n`.
    """
    keyed = words.select("word", "n", F.explode(_buckets(F.col("word"))).alias("b")).select("word", "n", "b.*")
    per_tile = F.greatest(F.lit(1), F.floor(F.lit(TILE_CHARACTERS) / F.col("longer")))
    sizes = keyed.groupBy("longer", "side", "shared").count().withColumn("tiles", F.ceil(F.col("count") / per_tile).cast("int"))
    # most buckets fit in one tile
    large = saved(sizes.where("tiles > 1").drop("count"), "large-buckets")
    tiled = keyed.join(large, ["longer", "side", "shared"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    paired = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "word", "n", "longer", "side", "shared", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    )
    shares = 6 * words.count() // SHARE_WORDS + 1
    share = F.pmod(F.xxhash64("longer", "side", "shared", "low", "high"), F.lit(shares))
    return paired.withColumn("share", share).groupBy("share").applyInArrow(_compare, "word string, near string, near_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """For each word with a form, the last one that can be reached from form to form."""
    reached = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        reached = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of the texts with the more frequent spelling that each may stand for.

    docs has text; other columns are ignored. Words are those of word_counts that occur
    `least_count` times or more. Two are near if they differ by one inserted, deleted or
    replaced character. A word's form is its most frequent near word, of equally frequent ones
    the first in code-point order, if that occurs at least twice as often; else it has none.
    root follows forms to the last, and is the word itself without one. Null and empty texts
    have no words; repeated rows count each; an empty table gives an empty result.
    """
    words = saved(word_counts(docs, shortest).where(F.col("n") >= least_count), "word-counts")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    fits = -F.col("best.less") >= 2 * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, F.col("best.form")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n"),
    )
    formed = saved(formed, "spelling-forms")
    roots = _last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
