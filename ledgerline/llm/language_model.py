"""An n-gram language model with deleted interpolation, counted, tuned and applied in Spark.

The probability of a word given the n - 1 before it mixes the share it has after that
context with the probability the next shorter context gives, down to one equal part for
every known word and one for all others. How much weight a share gets depends on how often
its context occurs. These weights are learned by expectation-maximisation on the tuning
documents, whose own n-grams are left out of the counts meanwhile; the final counts are of
all documents to learn from.

Texts are read once and kept as chunks of numbered words. Each chunk asks for the counts of
its distinct n-grams, in blocks by ranges of their 64-bit hashes, sent as the gaps between them; the tasks that merge a
range send each block's totals back to its chunk. So an n-gram travels once per chunk and
not once per occurrence, whatever its frequency, and no task holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices
from ledgerline.saved import saved
from ledgerline.llm.words import split_words
from ledgerline.sources.tables import read_table

ORDER = 3
CHUNK_TOKENS = 3_000_000
#: One in so many of the documents to learn from tunes the weights.
TUNING_SHARE = 10
#: N-grams that one task merges, about.
MERGED_NGRAMS = 8_000_000

#: Stands for the end of a text and for what comes before its first word.
END = np.uint64(xxhash.xxh64_intdigest(b""))
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Ratios of a share to the shorter context's probability are counted in steps of this many natural logarithms.
_STEP = 0.02

_CHUNK = (
    "chunk long, tuning boolean, tokens long, doc_ids array<long>, learn array<boolean>, bounds array<int>, codes binary, words binary"
)
_BLOCK = "part int, level int, chunk long, tuning boolean, keys binary, counts binary"
_ANSWER = "chunk long, level int, part int, tuning boolean, totals binary, others binary, tokens long, distinct long"
SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


def narrow(totals: np.ndarray) -> np.ndarray:
    """Whole numbers in 32 bits each, or in 64 if one needs more."""
    return totals.astype("<u4" if not len(totals) or totals.max() < 2**32 else "<u8")


def packed(values: np.ndarray) -> bytes:
    """The values compressed, bytes of equal significance together: the upper ones are mostly alike."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return values.itemsize.to_bytes(1) + len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The values as unsigned numbers of the size they were packed in."""
    planes = pa.decompress(memoryview(data)[9:], int.from_bytes(data[1:9], "little"), "zstd", asbytes=True)
    size = data[0]
    return np.frombuffer(planes, np.uint8).reshape(size, len(planes) // size).T.copy().view(f"<u{size}").ravel()


class ChunkWriter:
    """Gathers documents until a chunk is full."""

    def __init__(self, tuning: bool):
        self.tuning = tuning
        self.clear()

    def clear(self) -> None:
        self.number: dict[int, int] = {int(END): 0}
        self.codes, self.sizes, self.doc_ids, self.learn, self.tokens = [], [], [], [], 0

    def add(self, batch: pa.RecordBatch) -> None:
        words = split_words(batch["text"])
        codes, distinct = words.encoded()
        hashes = [xxhash.xxh64_intdigest(w) for w in distinct]
        own = np.array([self.number.setdefault(h, len(self.number)) for h in hashes], np.int32)
        self.codes.append(np.insert(own[codes] if len(codes) else np.zeros(0, np.int32), words.bounds[1:], 0))
        self.sizes.append(np.diff(words.bounds) + 1)
        self.doc_ids += batch["doc_id"].to_pylist()
        self.learn += batch["learn"].to_pylist()
        self.tokens += len(self.codes[-1])

    def chunk(self, number: int) -> pa.RecordBatch:
        row = {
            "chunk": number, "tuning": self.tuning, "tokens": self.tokens, "doc_ids": self.doc_ids, "learn": self.learn,
            "bounds": np.append(0, np.cumsum(np.concatenate(self.sizes))),
            "codes": packed(np.concatenate(self.codes).astype("<i4")),
            "words": np.fromiter(self.number, np.uint64, len(self.number)).tobytes(),
        }
        self.clear()
        types = [pa.int64(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, writers = TaskContext.get().partitionId() << 32, {False: ChunkWriter(False), True: ChunkWriter(True)}
    for batch in slices(batches):
        for tuning, writer in writers.items():
            rows = batch.filter(pa.array([t is tuning for t in batch["tuning"].to_pylist()]))
            if len(rows):
                writer.add(rows)
            if writer.tokens >= CHUNK_TOKENS:
                yield writer.chunk(number)
                number += 1
    for writer in writers.values():
        if writer.tokens:
            yield writer.chunk(number)
            number += 1


@dataclass
class Chunk:
    """A chunk's tokens and their n-grams."""

    doc_ids: list
    learn: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    words: np.ndarray
    _keys: dict = field(default_factory=dict)

    @classmethod
    def read(cls, row: dict) -> Chunk:
        codes, words = unpacked(row["codes"]), np.frombuffer(row["words"], np.uint64)
        return cls(row["doc_ids"], np.array(row["learn"], bool), np.array(row["bounds"], np.int64), codes, words)

    def before(self, values: np.ndarray, first) -> np.ndarray:
        """For each token what `values` has for the token before it; `first` at the start of a text."""
        moved = np.empty_like(values)
        moved[1:] = values[:-1]
        moved[self.bounds[:-1]] = first
        return moved

    def hashes(self, level: int) -> np.ndarray:
        """A hash for the n-gram of `level` words that ends at each token."""
        last = self.words[self.codes]
        context = last
        for _ in range(level - 1):
            context = self.before(context, END)
            last = last + context * _MIX
            last = (last ^ (last >> np.uint64(29))) * _MIX
        return last

    def ngrams(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct hashes in ascending order, and each token's place among them."""
        if level == 1:
            order = np.argsort(self.words)
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            return self.words[order], place[self.codes]
        return np.unique(self.hashes(level), return_inverse=True)


def _ask(order: int, parts_bits: int):
    """Blocks of each chunk's distinct n-grams with their counts in the documents to learn from."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
            chunk = Chunk.read(row)
            learned = np.repeat(chunk.learn, np.diff(chunk.bounds))
            for level in range(1, order + 1):
                keys, place = chunk.ngrams(level)
                counts = np.bincount(place[learned], minlength=len(keys)).astype("<u4")
                edges = np.arange(1, 1 << parts_bits, dtype=np.uint64) << np.uint64(64 - parts_bits)
                ends = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                blocks = [
                    (part, level, row["chunk"], row["tuning"], packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(counts[a:b]))
                    for part, (a, b) in enumerate(zip(ends, ends[1:]))
                    if a < b
                ]
                types = [pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
                names = ["part", "level", "chunk", "tuning", "keys", "counts"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*blocks), types)], names)

    return ask


def _answer(blocks: pa.Table) -> pa.Table:
    """Each block's n-grams' totals, and the part's own sums in a row without a chunk.

    Tuning chunks also get the totals without tuning documents.
    """
    rows = blocks.to_pylist()
    keys = [np.cumsum(unpacked(r["keys"]), dtype=np.uint64) for r in rows]
    counts = np.concatenate([unpacked(r["counts"]) for r in rows]).astype(np.float64)
    tuning = np.repeat([r["tuning"] for r in rows], [len(k) for k in keys])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = narrow(np.bincount(place, counts, len(distinct)))
    others = narrow(np.bincount(place, counts * ~tuning, len(distinct)))
    part, level, at, answers = rows[0]["part"], rows[0]["level"], 0, []
    for row, own in zip(rows, keys):
        here = place[at : at + len(own)]
        at += len(own)
        answers.append((row["chunk"], level, part, row["tuning"], packed(totals[here]), packed(others[here]) if row["tuning"] else b"", 0, 0))
    for tuned, sums in ((False, totals), (True, others)):
        answers.append((None, level, part, tuned, b"", b"", int(sums.sum(dtype=np.int64)), int((sums > 0).sum())))
    types = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    names = ["chunk", "level", "part", "tuning", "totals", "others", "tokens", "distinct"]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*answers), types)], names)


@dataclass
class Interpolation:
    """All that the model has besides its counts."""

    order: int
    tokens: int  # learned, ends of texts included
    distinct: int
    ends: int  # texts learned
    weights: list[np.ndarray] = field(default_factory=list)  # by level, then by the context's frequency

    def bucket(self, context: np.ndarray) -> np.ndarray:
        """Contexts seen once, two or three times, four to seven times and so on; 0 for those never seen."""
        return np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)

    def shares(self, chunk: Chunk, counts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """By level, each token's share after its context and how often the context occurs."""
        context = np.full(len(chunk.codes), self.tokens, np.float64)
        for level in range(self.order):
            yield np.divide(counts[level], context, out=np.zeros(len(context)), where=context > 0), context
            context = chunk.before(counts[level].astype(np.float64), self.ends)

    def probabilities(self, chunk: Chunk, counts: list[np.ndarray]) -> np.ndarray:
        """Each token's probability by the levels whose weights are known."""
        chance = np.full(len(chunk.codes), 1 / (self.distinct + 1))
        for weights, (share, context) in zip(self.weights, self.shares(chunk, counts)):
            weight = weights[self.bucket(context)]
            chance = weight * share + (1 - weight) * chance
        return chance


def _counts(chunk: Chunk, answers: pa.Table, order: int, column: str) -> list[np.ndarray]:
    """By level, how often each token's n-gram was learned."""
    found = []
    for level in range(1, order + 1):
        rows = sorted((r["part"], r[column]) for r in answers.to_pylist() if r["level"] == level)
        found.append(np.concatenate([unpacked(r[1]) for r in rows])[chunk.ngrams(level)[1]])
    return found


def _ratio_counts(model: Interpolation):
    """How often which ratio of a level's share to the shorter context's probability occurs, by the context's bucket."""

    def count(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk.read(chunks.to_pylist()[0])
        counts = _counts(chunk, answers, model.order, "others")
        share, context = list(model.shares(chunk, counts))[len(model.weights)]
        ratio = share / model.probabilities(chunk, counts)
        step = np.where(ratio > 0, np.round(np.log(np.maximum(ratio, 1e-300)) / _STEP), -(2**20)).astype(np.int64)
        cells, n = np.unique(model.bucket(context) * 2**22 + step + 2**20, return_counts=True)
        return pa.table({"bucket": cells >> 22, "step": (cells & (2**22 - 1)) - 2**20, "n": n})

    return count


def learned_weights(cells: list[tuple[int, int, int]], rounds: int = 200) -> np.ndarray:
    """By expectation-maximisation, the weight of the share in each bucket, given counts of its ratio to the alternative."""
    weights = np.zeros(66)
    table = np.array(cells, np.int64).reshape(-1, 3)
    for bucket in np.unique(table[:, 0][table[:, 0] > 0]):
        _, step, n = table[table[:, 0] == bucket].T
        ratio = np.where(step > -(2**20), np.exp(step * _STEP), 0)
        weight = 0.5
        for _ in range(rounds):
            weight = (n * weight * ratio / (weight * ratio + 1 - weight)).sum() / n.sum()
        weights[bucket] = min(weight, 0.999)
    # a frequency that no tuning document has takes the weight of the next lower one
    for bucket in range(2, len(weights)):
        weights[bucket] = weights[bucket] or weights[bucket - 1]
    return weights


def _scores(model: Interpolation):
    def score(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk.read(chunks.to_pylist()[0])
        counts = _counts(chunk, answers, model.order, "totals")
        starts = chunk.bounds[:-1]
        sums = lambda values: np.add.reduceat(values, starts)  # every text has its end at least
        base = np.log10((counts[0] + 1.0) / (model.tokens + model.distinct + 1))
        columns = [
            pa.array(chunk.doc_ids, pa.int64()), pa.array(chunk.learn), pa.array(np.diff(chunk.bounds)),
            pa.array(sums((counts[0] > 0).astype(np.int64))), pa.array(sums(base)),
            pa.array(sums(np.log10(model.probabilities(chunk, counts)))),
        ]
        return pa.Table.from_arrays(columns, ["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"])

    return score


def score_documents(docs: DataFrame, learn, order: int = ORDER) -> tuple[DataFrame, Interpolation]:
    """Learn the model from the rows of docs where the column `learn` is true, and score all rows.

    docs has doc_id and text; other columns are ignored. Words lie between blanks, A-Z lower-cased,
    and the end of a text counts as one more token. Each row has its number of tokens and of those
    that were learned, the log10 probability of the text by add-one word frequencies (base_score)
    and by the model (score). A null or empty text is the end alone. Rows that repeat a document
    are learned and scored each. With nothing to learn from every token has probability one.
    """
    spark = docs.sparkSession
    learn = F.coalesce(learn, F.lit(False))
    tuning = learn & (F.pmod(F.xxhash64("doc_id"), F.lit(TUNING_SHARE)) == 0)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), learn.alias("learn"), tuning.alias("tuning"))
    chunks = saved(rows.mapInArrow(_chunks, _CHUNK), "token-chunks")
    tokens = chunks.agg(F.sum("tokens")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), tokens // MERGED_NGRAMS)
    asked = chunks.mapInArrow(_ask(order, max(1, (parts - 1).bit_length())), _BLOCK)
    answers = saved(asked.groupBy("level", "part").applyInArrow(_answer, _ANSWER), "ngram-answers")
    sums = answers.where("chunk is null and level = 1").groupBy("tuning").agg(F.sum("tokens"), F.sum("distinct"))
    sums = {row[0]: (int(row[1]), int(row[2])) for row in sums.collect()}
    texts = {row[0]: row[1] for row in chunks.select("tuning", F.explode("learn").alias("l")).where("l").groupBy("tuning").count().collect()}
    answers = answers.where("chunk is not null")
    tuned = Interpolation(order, *sums.get(True, (0, 0)), texts.get(False, 0))
    for _ in range(order):
        pairs = chunks.where("tuning").groupBy("chunk").cogroup(answers.where("tuning").groupBy("chunk"))
        cells = pairs.applyInArrow(_ratio_counts(tuned), "bucket long, step long, n long").groupBy("bucket", "step").agg(F.sum("n"))
        tuned.weights.append(learned_weights([tuple(r) for r in cells.collect()]))
    model = Interpolation(order, *sums.get(False, (0, 0)), sum(texts.values()), tuned.weights)
    scored = chunks.groupBy("chunk").cogroup(answers.drop("others").groupBy("chunk")).applyInArrow(_scores(model), SCORES)
    return scored, model


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the documents table; a seventh of the documents is held out from learning."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    scored, model = score_documents(read_table(spark, folder, "documents"), learn)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
