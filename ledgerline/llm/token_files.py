"""Token ids in Arrow files of equal-length sequences.

Each file is in Arrow's random-access stream format. Every row is one sequence of
SEQUENCE_LENGTH ids with a mask of its real tokens (one bit each, lowest bit first), both
as fixed-size lists, and every batch but a file's last has BATCH_SEQUENCES rows. So
sequence i lies at a computed place and is read from a memory map without a copy. The
rows also name the documents that end in them, and where.

Documents lie in ascending doc_id order, each followed by an end id; a document may run
over several sequences but not over two files. Only a file's last sequence has padding.
Files are written under new names by each attempt of a task, and the manifest, which Spark
commits, names those that count. So a lost executor or a task that ran twice does no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices
from ledgerline.llm.subwords import batch_encoder
from ledgerline.llm.tokenizer_files import tokenizer_path
from ledgerline.session import shared_folder
from ledgerline.sources.tables import read_table

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
#: A file ends with the document that takes it past so many tokens.
FILE_TOKENS = 128_000_000

MANIFEST = "file string, task long, file_no int, sequences long, tokens long, documents long"
DOCUMENT_IDS = "doc_id long, start long, n_tokens long, ids binary"


def _schema(length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema([
        ("ids", pa.list_(id_type, length)),
        ("mask", pa.list_(pa.uint8(), length // 8)),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_ends", pa.list_(pa.int32())),
    ])


class TokenFile:
    """Writes documents' ids to one file."""

    def __init__(self, folder: str, task: int, file_no: int, length: int, id_type: pa.DataType):
        self.name = f"tokens-{task:08d}-{file_no:05d}-{uuid.uuid4().hex}.arrow"
        self.place = task, file_no
        system, path = fs.FileSystem.from_uri(folder)
        self.length, self.schema = length, _schema(length, id_type)
        self.stream = system.open_output_stream(f"{path}/{self.name}")
        self.writer = pa.ipc.new_file(self.stream, self.schema)
        self.parts: list[np.ndarray] = []
        self.held = self.tokens = self.documents = self.sequences = 0
        self.ends: list[tuple[int, int | None]] = []  # token count up to each document's end, and its id

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.parts.append(ids)
        self.held += len(ids)
        self.tokens += len(ids)
        self.documents += 1
        self.ends.append((self.tokens, doc_id))
        if self.held >= self.length * BATCH_SEQUENCES:
            self._write(self.held // (self.length * BATCH_SEQUENCES) * BATCH_SEQUENCES)

    def _write(self, rows: int) -> None:
        """Write the next sequences, the last one padded with zeros if ids run out."""
        ids = np.concatenate(self.parts)
        size, real = rows * self.length, min(rows * self.length, len(ids))
        values = np.zeros(size, self.schema.field("ids").type.value_type.to_pandas_dtype())
        values[:real] = ids[:real]
        mask = np.packbits(np.arange(size) < real, bitorder="little")
        self.parts, self.held = [ids[real:]], len(ids) - real
        first = self.sequences * self.length
        closed = [e for e in self.ends if e[0] <= first + real]
        self.ends = self.ends[len(closed) :]
        at = np.array([end - 1 - first for end, _ in closed], np.int64)
        bounds = pa.array(np.searchsorted(at, np.arange(rows + 1) * self.length), pa.int32())
        table = pa.Table.from_arrays(
            [
                pa.FixedSizeListArray.from_arrays(pa.array(values), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length // 8),
                pa.ListArray.from_arrays(bounds, pa.array([doc_id for _, doc_id in closed], pa.int64())),
                pa.ListArray.from_arrays(bounds, pa.array(at % self.length + 1, pa.int32())),
            ],
            schema=self.schema,
        )
        self.writer.write_table(table, max_chunksize=BATCH_SEQUENCES)
        self.sequences += rows

    def close(self) -> dict:
        if self.held:
            self._write(-(-self.held // self.length))
        self.writer.close()
        self.stream.close()
        task, file_no = self.place
        return {"file": self.name, "task": task, "file_no": file_no, "sequences": self.sequences,
                "tokens": self.tokens, "documents": self.documents}


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Write all documents' ids below `folder` and return the manifest, one row per file.

    docs has doc_id and text; other columns are ignored. Null and empty texts have only the
    end id. Rows that repeat a doc_id follow each other in the order of their texts; rows
    without one come first. An empty table has an empty manifest. `length` is a multiple of
    eight; ids take two bytes if the vocabulary allows.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = batch_encoder(tokenizer_file), TaskContext.get().partitionId()
        small = max(end_id, encoder.tokenizer.get_vocab_size() - 1) < 2**16
        id_type = pa.uint16() if small else pa.uint32()
        file, closed = None, []
        for batch in slices(batches):
            ids, bounds = encoder.encode(batch["text"], end_id)
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                file = file or TokenFile(folder, task, len(closed), length, id_type)
                file.add(doc_id, ids[bounds[i] : bounds[i + 1]])
                if file.tokens >= FILE_TOKENS:
                    closed.append(file.close())
                    file = None
        if file:
            closed.append(file.close())
        if closed:
            yield pa.RecordBatch.from_pylist(closed, schema=pa.schema([
                ("file", pa.string()), ("task", pa.int64()), ("file_no", pa.int32()),
                ("sequences", pa.int64()), ("tokens", pa.int64()), ("documents", pa.int64())]))

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def open_token_file(folder: str, name: str) -> pa.ipc.RecordBatchFileReader:
    """A token file for random access; on a mounted folder its columns are views of a memory map."""
    system, path = fs.FileSystem.from_uri(folder)
    if isinstance(system, fs.LocalFileSystem):
        return pa.ipc.open_file(pa.memory_map(f"{path}/{name}"))
    return pa.ipc.open_file(system.open_input_file(f"{path}/{name}"))


def sequence(reader: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the packed mask of one sequence, as views."""
    batch = reader.get_batch(number // BATCH_SEQUENCES)
    row = number % BATCH_SEQUENCES
    ids, mask = batch["ids"][row].values, batch["mask"][row].values
    return ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=True)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids (little-endian 32-bit integers) and its start among all ids, read from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            reader, start, open_ids = open_token_file(folder, row["file"]), row["before"], []
            for number in range(reader.num_record_batches):
                batch = reader.get_batch(number)
                length = batch["ids"].type.list_size
                ids = batch["ids"].flatten().to_numpy()
                in_row = np.repeat(np.arange(len(batch)), np.diff(batch["doc_ends"].offsets.to_numpy()))
                ends = batch["doc_ends"].flatten().to_numpy() + in_row * length
                found, at = [], 0
                for doc_id, end in zip(batch["doc_ids"].flatten().to_pylist(), ends.tolist()):
                    own = np.concatenate([*open_ids, ids[at:end]]).astype("<u4")
                    found.append((doc_id, start, len(own), own.tobytes()))
                    start, at, open_ids = start + len(own), end, []
                open_ids.append(ids[at:])
                if found:
                    columns = [pa.array(c, t) for c, t in zip(zip(*found), [pa.int64()] * 3 + [pa.binary()])]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    # the running sum is over the files, of which there is one for many documents
    earlier = Window.orderBy("task", "file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/manifest").select(
        "file", "task", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before")
    )
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return files.repartition(tasks, "file").select("file", "before").mapInArrow(read, DOCUMENT_IDS)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents table as token files and return each document's place and checksum, read back."""
    target = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    write_token_files(read_table(spark, folder, "documents"), target, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
