"""Byte-level BPE over whole Arrow batches, from a vocabulary given as ranks of byte strings.

The tokenizers library works on characters, so every byte stands as one printable character:
printable Latin-1 characters for themselves, the other bytes for those from U+0100 on. Texts
are split by a pattern and each match is encoded alone. A rank file has no merge rules; any
two neighbours whose joined bytes are in the file may merge, the lowest rank first.

Decoding reads each id's characters back as bytes. An id may hold part of a character only,
so the bytes of a run of ids can begin or end within one.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers
from tokenizers.models import BPE

from ledgerline.llm.batches import slices
from ledgerline.llm.subwords import BatchEncoder
from ledgerline.llm.tokenizer_files import tokenizer_path
from ledgerline.llm.words import text_bytes
from ledgerline.sources.tables import read_table

#: English endings, then letters, digits or signs with the blank before them, then other blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_CHARACTERS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(_OTHERS)}
CHARACTER_BYTES = {c: b for b, c in BYTE_CHARACTERS.items()}


def _characters(data: bytes) -> str:
    return "".join(map(BYTE_CHARACTERS.__getitem__, data))


def rank_tokenizer(rank_file: str) -> Tokenizer:
    """A tokenizer for a file with a line per id: its bytes in base 64, and the id."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(data): int(rank) for data, rank in map(bytes.split, lines)}
    merges = [
        (_characters(whole[:i]), _characters(whole[i:]))
        for whole in sorted(ranks, key=ranks.get)
        for i in range(1, len(whole))
        if whole[:i] in ranks and whole[i:] in ranks
    ]
    tokenizer = Tokenizer(BPE({_characters(data): rank for data, rank in ranks.items()}, merges, ignore_merges=True))
    split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


class ByteVocabulary:
    """Encodes batches of texts to ids, and ids to the bytes they stand for."""

    def __init__(self, rank_file: str):
        self.encoder = BatchEncoder(rank_tokenizer(rank_file))
        vocabulary = self.encoder.tokenizer.get_vocab()
        entries = [b""] * (max(vocabulary.values()) + 1)
        for characters, number in vocabulary.items():
            entries[number] = bytes(map(CHARACTER_BYTES.__getitem__, characters))
        self.sizes = np.fromiter(map(len, entries), np.int64, len(entries))
        self.entries = pa.array(entries, pa.large_binary())

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, one after the other."""
        if not len(ids):
            return np.zeros(0, np.uint8)
        found = self.entries.take(pa.array(ids))
        offsets = np.frombuffer(found.buffers()[1], np.int64)
        return np.frombuffer(found.buffers()[2], np.uint8)[: offsets[len(ids)]]

    def first_characters(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each id the number, within its text, of the character that its first byte belongs to."""
        data, starts = text_bytes(texts)
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        at = np.cumsum(self.sizes[ids]) - self.sizes[ids]
        return characters[at + 1] - 1 - np.repeat(characters[starts[:-1]], np.diff(bounds)) if len(ids) else at


@functools.lru_cache(maxsize=2)
def byte_vocabulary(rank_file: str) -> ByteVocabulary:
    """The worker's copy of a rank file; tasks that share the worker share it."""
    return ByteVocabulary(rank_file)


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Consecutive stretches of the bytes of `data` as binary values."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def encode_texts(docs: DataFrame, rank_file: str, offsets: bool = False) -> DataFrame:
    """Per row of docs its doc_id and the ids of its text, as little-endian 32-bit integers in one binary value.

    docs has doc_id and text; other columns are ignored. With `offsets`, `first_characters`
    says for each id which character of the text it begins in, counted from 0. Strings of
    control tokens are ordinary text. A null or empty text has no ids. Rows that repeat a
    doc_id, or have none, are encoded each; an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_vocabulary(rank_file)
        for batch in slices(batches):
            ids, bounds = vocabulary.encoder.encode(batch["text"], None)
            columns = {"doc_id": batch["doc_id"], "ids": _binary(ids.astype("<u4").view(np.uint8), 4 * bounds)}
            if offsets:
                found = vocabulary.first_characters(batch["text"], ids, bounds)
                columns["first_characters"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids binary" + (", first_characters array<int>" if offsets else "")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, rank_file: str) -> DataFrame:
    """The rows with the exact bytes of their `ids` as `content`, and those as `decoded` text.

    `ids` is a binary value as encode_texts gives it, or any run of whole ids from it; null
    counts as empty. Where a run was cut within a character, `decoded` has U+FFFD in place of
    its part; joined again, the contents of all runs are the text. Columns of the rows by the
    names of the new ones are replaced.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_vocabulary(rank_file)
        for batch in slices(batches, "ids"):
            held = batch["ids"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            ids = np.frombuffer(b"".join(held), "<u4")
            ends = np.append(0, np.cumsum([len(h) // 4 for h in held], dtype=np.int64))
            bounds = np.append(0, np.cumsum(vocabulary.sizes[ids]))[ends]
            columns = [*(batch[c] for c in kept), _binary(vocabulary.decode(ids), bounds)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "content"])

    rows = rows.drop("content", "decoded")
    kept = rows.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(decode, f"{fields}, content binary").withColumn("decoded", F.make_valid_utf8(F.col("content").cast("string")))


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the documents table's ids under a byte-level vocabulary for many languages, and of the bytes they decode to."""
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )
