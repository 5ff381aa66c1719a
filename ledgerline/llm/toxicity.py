"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's probability is logistic in the features of its words; a document is toxic if
any of its sentences is, so its score is their noisy-or, 1 - prod(1 - p). The weights are
fitted to document labels alone, which still tells the sentences of a toxic document apart:
those of clean documents must all be clean. Features are words, their beginnings and their
ends, so that unseen forms of a known stem count too.

The model is fitted on a bounded sample of the labelled documents (SAMPLE_DOCUMENTS); every
text is scored whole, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices
from ledgerline.saved import saved
from ledgerline.llm.words import LETTERS_AND_DIGITS, split_words, text_bytes
from ledgerline.sources.tables import read_table

#: Labelled documents that the model is fitted on at most, chosen by the hash of their ids.
SAMPLE_DOCUMENTS = 12_000
#: Features with a weight at least: those that tell the two labels apart best.
MODEL_FEATURES = 300
#: All others have one too whose link to a label is no chance; of all features tested, the chance that any is one wrongly.
SIGNIFICANCE = 0.05
#: A document is rejected, and a sentence named as offending, from this score on.
THRESHOLD = 0.3

_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
SCORES = "score double, sentences array<struct<start:long,length:long,score:double>>"


def word_features(word: bytes) -> list[int]:
    """Hashes of the word, its first four, five and six bytes and its last four."""
    parts = [b"=" + word, *(b"^" + word[:n] for n in (4, 5, 6) if len(word) > n), *([b"$" + word[-4:]] if len(word) > 4 else [])]
    return [xxhash.xxh64_intdigest(p) for p in parts]


@dataclass
class Sentences:
    """The sentences of a batch that have words. Sentence i has words first[i] to first[i + 1], each word once."""

    codes: np.ndarray  # number of each word among the distinct ones
    distinct: list[bytes]
    first: np.ndarray
    bounds: np.ndarray  # text t has sentences bounds[t] to bounds[t + 1]
    starts: np.ndarray  # first byte of each sentence's first word in the batch
    ends: np.ndarray  # and the end of its last word

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        words = split_words(texts, LETTERS_AND_DIGITS)
        codes, distinct = words.encoded()
        ended = np.searchsorted(np.flatnonzero(_SENTENCE_END[text_bytes(texts)[0]]), words.starts)
        new = np.append(True, np.diff(ended) > 0)[: len(words)]
        new[words.bounds[:-1][words.bounds[:-1] < len(words)]] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(words))[: len(first)] - 1
        ends = words.starts[last] + np.diff(words.offsets)[last]
        # a word counts once in a sentence, or a harmless one could add up to any score by repetition
        sentence = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
        own = np.unique(sentence * len(distinct) + codes)
        edges = np.searchsorted(own, np.arange(len(first) + 1) * len(distinct))
        codes = own % max(len(distinct), 1)
        return cls(codes, distinct, edges, np.searchsorted(first, words.bounds), words.starts[first], ends)


@dataclass
class SentenceModel:
    """Weights of known features, by ascending hash, and the constant of every sentence."""

    features: np.ndarray
    weights: np.ndarray
    constant: float

    def word_weights(self, words: list[bytes]) -> np.ndarray:
        known = dict(zip(self.features.tolist(), self.weights.tolist()))
        return np.array([sum(known.get(f, 0.0) for f in word_features(w)) for w in words])

    def sentence_logits(self, found: Sentences) -> np.ndarray:
        if not len(found.codes):
            return np.zeros(0)
        return self.constant + np.add.reduceat(self.word_weights(found.distinct)[found.codes], found.first[:-1])


def noisy_or(logits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """1 - prod(1 - p) over each group of sentences; 0 for a group without any."""
    sums = np.append(0, np.cumsum(np.logaddexp(0, logits)))  # -log(1 - p)
    return -np.expm1(np.minimum(0, sums[bounds[:-1]] - sums[bounds[1:]]))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature in how many toxic and clean documents it occurs, within the batch."""
    for batch in slices(batches):
        found, toxic = Sentences.of(batch["text"]), batch["toxic"].to_numpy(zero_copy_only=False)
        known = [word_features(w) for w in found.distinct]
        own = []
        for a, b in zip(found.first[found.bounds[:-1]], found.first[found.bounds[1:]]):
            own.append(np.array(list({f for code in np.unique(found.codes[a:b]) for f in known[code]}), np.uint64))
        features = np.concatenate(own)
        distinct, at = np.unique(features, return_inverse=True)
        label = np.repeat(toxic, [len(f) for f in own])
        in_toxic = np.bincount(at, label, len(distinct)).astype(np.int64)
        in_all = np.bincount(at, minlength=len(distinct))
        yield pa.RecordBatch.from_arrays(
            [pa.array(distinct.view(np.int64)), pa.array(in_toxic), pa.array(in_all)], ["feature", "in_toxic", "in_all"]
        )


def _examples(features: np.ndarray):
    """Per document its label and, for each of its sentences, the known features in it."""

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {f: i for i, f in enumerate(features.tolist())}
        for batch in slices(batches):
            found = Sentences.of(batch["text"])
            known = [[place[f] for f in word_features(w) if f in place] for w in found.distinct]
            sentence = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
            rows = []
            for text, toxic in enumerate(batch["toxic"].to_pylist()):
                a, b = found.bounds[text], found.bounds[text + 1]
                words = range(found.first[a], found.first[b])
                pairs = [(int(sentence[w] - a), f) for w in words for f in known[found.codes[w]]]
                rows.append({"toxic": toxic, "sentences": int(b - a), "at": [p[0] for p in pairs], "feature": [p[1] for p in pairs]})
            types = [("toxic", pa.int32()), ("sentences", pa.int32()), ("at", pa.list_(pa.int32())), ("feature", pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(types))

    return examples


def fit_weights(
    toxic: np.ndarray, bounds: np.ndarray, at: np.ndarray, feature: np.ndarray, n_features: int, rounds: int = 300
) -> tuple[np.ndarray, float]:
    """Fit sentence weights and their constant to document labels through the noisy-or (Adam on the whole sample).

    Document d has sentences bounds[d] to bounds[d + 1]; sentence at[i] has feature[i].
    """
    rate, n = min(max(toxic.mean(), 0.001), 0.999), len(toxic)
    theta = np.zeros(n_features + 1)
    theta[-1] = np.log(rate) - np.log(max(bounds[-1] / n, 1))
    document = np.repeat(np.arange(n), np.diff(bounds))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        logits = theta[-1] + np.bincount(at, theta[feature], bounds[-1])
        score = noisy_or(logits, bounds)
        pull = np.where(toxic == 1, -(1 - score) / np.maximum(score, 1e-9), 1.0)[document]
        slope = pull / (1 + np.exp(-logits)) / n
        gradient = np.append(np.bincount(feature, slope[at], n_features), slope.sum())
        gradient[:-1] += 1e-5 * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _surprise(found, expected):
    return F.when(found > 0, found * F.log(found / expected)).otherwise(0.0)


def telling_features(counts: DataFrame, rate: float) -> np.ndarray:
    """The features to weigh, ascending, given in how many toxic (a) and in how many documents (n) each occurs.

    By Chernoff's bound a feature without a link to the label, which is toxic at this rate, strays
    as far as this one to the same side with a chance of exp(-surprise) at most.
    """
    expected = F.col("n") * rate
    best = counts.orderBy(((F.col("a") - expected) ** 2 / expected).desc(), "feature").limit(MODEL_FEATURES)
    surprise = _surprise(F.col("a"), expected) + _surprise(F.col("n") - F.col("a"), F.col("n") - expected)
    certain = counts.where(surprise >= float(np.log(2 * max(counts.count(), 1) / SIGNIFICANCE)))
    rows = best.select("feature").collect() + certain.select("feature").collect()
    return np.unique(np.array([row[0] for row in rows], np.int64).view(np.uint64))


def fit_sentence_model(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Fit the model to labelled documents: docs has doc_id and text, labels doc_id and toxic (0 or 1).

    Labels that are null don't count, and of several labels of a document the largest does.
    Without any label the model scores every text 0.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(chosen, "doc_id").select("text", "toxic").limit(SAMPLE_DOCUMENTS)
    sample = saved(texts.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "labelled-sample")
    total, positive = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not positive:
        return SentenceModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    counts = sample.mapInArrow(_feature_counts, "feature long, in_toxic long, in_all long").groupBy("feature")
    counts = counts.agg(F.sum("in_toxic").alias("a"), F.sum("in_all").alias("n")).where("n >= 3")
    features = telling_features(saved(counts, "feature-counts"), positive / total)
    rows = sample.mapInArrow(_examples(features), "toxic int, sentences int, at array<int>, feature array<int>").toArrow()
    bounds = np.append(0, np.cumsum(rows["sentences"].to_numpy()))
    sizes = pc.list_value_length(rows["at"]).to_numpy()
    at = pc.list_flatten(rows["at"]).to_numpy() + np.repeat(bounds[:-1], sizes)
    feature = pc.list_flatten(rows["feature"]).to_numpy()
    weights, constant = fit_weights(rows["toxic"].to_numpy(), bounds, at, feature, len(features))
    return SentenceModel(features, weights, constant)


def score_texts(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """The rows of docs in a struct column `row`, each text's score and its offending sentences.

    docs has text and any other columns. Sentences end at a full stop, an exclamation or
    question mark or a line feed. Offending ones have a score of THRESHOLD or more; each is given
    by its first character (from 1, as substring counts), its length and its score. Null texts
    and texts without words score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Sentences.of(batch["text"])
            logits = shared.value.sentence_logits(found)
            data, text_starts = text_bytes(batch["text"])
            characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            offending = np.flatnonzero(logits >= np.log(THRESHOLD / (1 - THRESHOLD)))
            text = np.searchsorted(found.bounds, offending, "right") - 1
            start = characters[found.starts[offending]]
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(start - characters[text_starts[text]] + 1),
                    pa.array(characters[found.ends[offending]] - start),
                    pa.array(1 / (1 + np.exp(-logits[offending]))),
                ],
                ["start", "length", "score"],
            )
            ends = pa.array(np.searchsorted(offending, found.bounds), pa.int32())
            scores = pa.array(noisy_or(logits, found.bounds))
            yield pa.RecordBatch.from_arrays([batch["row"], scores, pa.ListArray.from_arrays(ends, spans)], ["row", "score", "sentences"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("text").cast("string"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, {SCORES}")


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs, all columns unchanged, that the model fitted to the labels doesn't reject."""
    return score_texts(docs, fit_sentence_model(docs, labels)).where(F.col("score") < THRESHOLD).select("row.*")


def held_out(rest: int, folds: int):
    """Whether the checksum of a doc_id's text leaves this rest; False without a doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == rest, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of the documents table; a fourth of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_sentence_model(docs, read_table(spark, folder, "labels").where(~held_out(2, 4)))
    scored = score_texts(docs, model).select("row.doc_id", "score", "sentences")
    return scored.select(
        "doc_id", held_out(2, 4).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences"
    )
