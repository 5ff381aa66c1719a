"""Packing documents into training sequences of several lengths.

Documents are tokenised, cut and laid into sequences inside each task, so nothing is
shuffled. A document's full windows fill sequences of the longest length. What remains
of it is routed to the tier of its size: each tier opens its sequences with its own
documents, fills the gap behind them with documents of shorter tiers, and cuts the last
one to fit. Only the end of a task's rows can leave a sequence with padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices
from ledgerline.llm.subwords import batch_encoder
from ledgerline.llm.tokenizer_files import tokenizer_path
from ledgerline.sources.tables import read_table

#: Sequence lengths, longest first; a document longer than the longest is cut.
TIERS = (2048, 1024, 512, 256)
#: The last tokens of a task go to sequences of ever smaller powers of two, down to this one.
SHORTEST_REST = 16
#: Tokens of one training step, padding included; a step's sequences have one length.
STEP_TOKENS = 32_768
#: Tokens that are laid out together.
ROUND_TOKENS = 1_000_000

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long, sequence_length int, step_id long"
)


class Layout:
    """Lays stretches of documents, given as (document, start, length), into sequences."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tuple(sorted(tiers, reverse=True))
        self.waiting: dict[int, deque] = {t: deque() for t in self.tiers}
        self.full: list[tuple[int, list[tuple]]] = []

    def _route(self, document, start: int, length: int) -> None:
        self.waiting[min(t for t in self.tiers if t >= length)].append((document, start, length))

    def add(self, document, length: int) -> None:
        top, start = self.tiers[0], 0
        while length - start >= top:
            self.full.append((top, [(document, start, top)]))
            start += top
        if start < length:
            self._route(document, start, length - start)

    def _take(self, gap: int, tier: int):
        """A stretch for a gap of a tier's sequence: the longest tier that fits whole, else one to cut."""
        shorter = [t for t in self.tiers if t <= tier and self.waiting[t]]
        if not shorter:
            return None
        fits = [t for t in shorter if t <= gap]
        document, start, length = self.waiting[fits[0] if fits else shorter[-1]].popleft()
        if length > gap:
            self._route(document, start + gap, length - gap)
            length = gap
        return document, start, length

    def pack(self, last: bool) -> list[tuple[int, list[tuple]]]:
        """The sequences that are full, and at the last call all others too."""
        for tier in self.tiers:
            while self.waiting[tier]:
                sequence, gap = [], tier
                while gap and (stretch := self._take(gap, tier)):
                    sequence.append(stretch)
                    gap -= stretch[2]
                if gap and not last:  # nothing shorter is left: wait for the next rows
                    for stretch in sequence:
                        self._route(*stretch)
                    break
                self.full.extend([(tier, sequence)] if not gap else _by_powers(sequence, tier - gap))
        done, self.full = self.full, []
        return done


def _by_powers(sequence: list[tuple], tokens: int) -> Iterator[tuple[int, list[tuple]]]:
    """Cut a sequence that isn't full into full ones of smaller powers of two and a short rest."""
    rest = deque(sequence)
    while tokens:
        size = max(SHORTEST_REST, 1 << (tokens.bit_length() - 1))
        part, gap = [], size
        while gap and rest:
            document, start, length = rest.popleft()
            if length > gap:
                rest.appendleft((document, start + gap, length - gap))
                length = gap
            part.append((document, start, length))
            gap -= length
        tokens -= size - gap
        yield size, part


def balanced_steps(sequences: list[tuple[int, list[tuple]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step number for each sequence.

    A step holds sequences of one length. Sequences are dealt forth and back in order of
    their attention cost (the sum of squared stretches), so that steps of a length differ
    by one sequence at most and have about the same cost.
    """
    steps, made = [0] * len(sequences), 0
    for tier in sorted({t for t, _ in sequences}, reverse=True):
        own = [i for i, (t, _) in enumerate(sequences) if t == tier]
        own.sort(key=lambda i: -sum(length**2 for _, _, length in sequences[i][1]))
        count = -(-len(own) * tier // step_tokens)
        for place, i in enumerate(own):
            lap, at = divmod(place, count)
            steps[i] = made + (at if lap % 2 == 0 else count - 1 - at)
        made += count
    return steps


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row per piece of a document in a training sequence.

    docs has doc_id and text; other columns are ignored. Each row names the document, the
    piece's start among the document's tokens and its length, the token ids (little-endian
    32-bit integers), the document's token count with its end id, and where the piece lies:
    sequence, offset there, the sequence's length and its training step. A null or empty
    text is a document of the end id alone; rows that repeat a document are packed each;
    an empty table has no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, layout = batch_encoder(tokenizer_file), Layout(tiers)
        base = TaskContext.get().partitionId() << 33
        sequences_made = steps_made = waiting = 0
        held: dict[int, tuple] = {}  # documents with tokens not yet laid out
        number = 0

        def laid_out(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequences_made, steps_made, held
            sequences = layout.pack(last)
            steps = balanced_steps(sequences)
            rows = []
            for (tier, sequence), step in zip(sequences, steps):
                offset = 0
                for document, start, length in sequence:
                    doc_id, ids = held[document]
                    piece = ids[start : start + length].tobytes()
                    rows.append((doc_id, start, length, piece, len(ids), base + sequences_made, offset, tier, base + steps_made + step))
                    offset += length
                sequences_made += 1
            steps_made += max(steps, default=-1) + 1
            left = {stretch[0] for stretches in layout.waiting.values() for stretch in stretches}
            held = {document: held[document] for document in left}
            for at in range(0, len(rows), 5000):
                yield _piece_batch(rows[at : at + 5000])

        for batch in slices(batches):
            ids, bounds = encoder.encode(batch["text"], end_id)
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                held[number] = doc_id, ids[bounds[i] : bounds[i + 1]]
                layout.add(number, len(held[number][1]))
                number += 1
            waiting += len(ids)
            if waiting >= ROUND_TOKENS:
                yield from laid_out(last=False)
                waiting = 0
        yield from laid_out(last=True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3 + [pa.int32(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_id"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their token ids."""
    return pieces.select("*", F.crc32("ids").alias("ids_crc32")).drop("ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into sequences of at most 2048 tokens, one row per piece."""
    return piece_checksums(pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json")))
