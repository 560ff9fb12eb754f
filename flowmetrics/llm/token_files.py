"""Token ids in seekable Zstandard files, one frame a document.

A file is a row of independent frames in ascending doc_id order. Two skippable
frames end it: the doc_ids, and a seek table with each frame's sizes and
checksum, as the public seekable format lays them out. Any Zstandard tool
decompresses the whole file to its ids; `read_token_files` decompresses only
the documents asked for.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmetrics.llm.tokens import byte_vocabulary, token_ids
from flowmetrics.llm.words import small_batches
from flowmetrics.sources.tables import read_table
from flowmetrics.sources.workspace import fresh_dir

END_ID = 2
#: A file is closed once its frames hold this many bytes.
FILE_BYTES = 32 << 20
FIRST_ID = -(2**63)

#: Numbers of the seekable format: its skippable frames, the flag for checksums, and the mark that ends a file.
ID_FRAME, SEEK_FRAME, CHECKSUMS, END_MARK = 0x184D2A50, 0x184D2A5E, 0x80, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def assembled(ids: list[int], frames: list[bytes], sizes: list[int], checksums: list[int]) -> bytes:
    """One whole file from the frames of its documents."""
    names = np.array(ids, "<i8").tobytes()
    names = _skippable(ID_FRAME, names + xxhash.xxh64_digest(names))
    entries = np.zeros(len(frames) + 1, ENTRY)
    entries["packed"] = [*map(len, frames), len(names)]
    entries["size"] = [*sizes, 0]
    entries["checksum"] = [*checksums, _checksum(b"")]
    footer = FOOTER.pack(len(entries), CHECKSUMS, END_MARK)
    return b"".join([*frames, names, _skippable(SEEK_FRAME, entries.tobytes() + footer)])


class TokenFile:
    """The seek table of one file, and its documents on demand."""

    def __init__(self, content: bytes):
        self.content = memoryview(content)
        count, _, mark = FOOTER.unpack(self.content[-FOOTER.size :]) if len(content) >= FOOTER.size else (0, 0, 0)
        table = len(content) - FOOTER.size - count * ENTRY.itemsize
        if mark != END_MARK or table < 8 or not count:
            raise ValueError("not a token file, or one cut short")
        entries = np.frombuffer(self.content[table : -FOOTER.size], ENTRY)
        self.entries = entries[:-1]
        self.at = np.concatenate(([0], np.cumsum(entries["packed"], dtype=np.int64)))
        names = self.content[self.at[-2] + 8 : self.at[-1]]
        if self.at[-1] != table - 8 or xxhash.xxh64_digest(names[:-8]) != bytes(names[-8:]):
            raise ValueError("the document ids of a token file are damaged")
        self.ids = np.frombuffer(names[:-8], "<i8")
        self.start = np.concatenate(([0], np.cumsum(self.entries["size"], dtype=np.int64))) // 4

    def tokens(self, i: int) -> bytes:
        """Ids of the file's document `i`, as little-endian unsigned 32-bit numbers."""
        entry = self.entries[i]
        ids = zstandard.ZstdDecompressor().decompress(self.content[self.at[i] : self.at[i + 1]], int(entry["size"]))
        if len(ids) != entry["size"] or _checksum(ids) != entry["checksum"]:
            raise ValueError(f"the tokens of document {self.ids[i]} are damaged")
        return ids


def write_token_files(
    docs: DataFrame, path: str, tokenizer_dir: str | None = None, end_id: int = END_ID, file_bytes: int = FILE_BYTES
) -> None:
    """Tokenise whole texts, append the end id, and write all to a new folder by ascending doc_id.

    Null and empty texts hold the end id alone. A null doc_id counts as the
    smallest; repeated rows are all written. Only doc_id and text are used. An
    empty table gives a folder without token files.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(byte_vocabulary(tokenizer_dir))

    def framed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, end = zstandard.ZstdCompressor(), np.array([end_id], "<u4").tobytes()
        for batch in small_batches(batches):
            ids = [token_ids(vocabulary.value, text or "").tobytes() + end for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([_checksum(x) for x in ids], pa.int64()), pa.array([packer.compress(x) for x in ids], pa.binary()),
                ],
                names=["id", "size", "checksum", "frame"],
            )

    def filed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_bytes = [], 0
        whole = lambda: pa.RecordBatch.from_arrays([pa.array([assembled(*map(list, zip(*held)))[:-4]], pa.binary())], names=["value"])
        for batch in batches:
            for name, size, checksum, frame in zip(*(batch.column(i).to_pylist() for i in range(4))):
                held.append((name, frame, size, checksum))
                n_bytes += len(frame)
                if n_bytes >= file_bytes:
                    yield whole()
                    held, n_bytes = [], 0
        if held:
            yield whole()

    numbered = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(FIRST_ID)).alias("id"), docs["text"].alias("text"))
    # Stored, since finding the ranges reads all rows once more.
    frames = numbered.mapInArrow(framed, "id bigint, size bigint, checksum bigint, frame binary").checkpoint()
    files = frames.repartitionByRange("id", "checksum").sortWithinPartitions("id", "checksum").mapInArrow(filed, "value binary")
    # The text writer puts bytes down as they are, one file a row here, and ends each row with
    # its line separator: the last four bytes of a token file are that separator.
    (
        files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1").option("lineSep", struct.pack("<I", END_MARK).decode("latin-1")).text(path)
    )


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents of a folder of token files, or only those asked for; others are not decompressed.

    Columns: part and file (a file's place in the folder), doc_id, start (ids
    before it in its file), file_tokens (all ids of its file) and ids
    (little-endian unsigned 32-bit). Damaged tokens raise an error.
    """
    wanted = None if doc_ids is None else np.unique(np.array(list(doc_ids), np.int64))

    def opened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "content"):
            for part, file, content in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if not content:
                    continue
                tokens = TokenFile(content)
                chosen = np.arange(len(tokens.ids)) if wanted is None else np.flatnonzero(np.isin(tokens.ids, wanted))
                # About a megabyte of ids at a time.
                for rows in np.split(chosen, np.flatnonzero(np.diff(tokens.start[chosen] >> 18)) + 1) if len(chosen) else []:
                    names = [None if tokens.ids[i] == FIRST_ID else int(tokens.ids[i]) for i in rows]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([part] * len(rows), pa.int64()), pa.array([file] * len(rows), pa.int64()),
                            pa.array(names, pa.int64()), pa.array(tokens.start[rows]),
                            pa.array([tokens.start[-1]] * len(rows), pa.int64()),
                            pa.array([tokens.tokens(i) for i in rows.tolist()], pa.binary()),
                        ],
                        names=["part", "file", "doc_id", "start", "file_tokens", "ids"],
                    )

    number = lambda group: F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)[^/]*$", group).cast("long")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select(number(1).alias("part"), number(2).alias("file"), "content").mapInArrow(
        opened, "part bigint, file bigint, doc_id bigint, start bigint, file_tokens bigint, ids binary"
    )


def token_summary(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a folder of token files, by place and checksum.

    Columns: doc_id, start (ids of all documents before it in the folder),
    n_tokens, ids_crc32.
    """
    read = read_token_files(spark, path).select(
        "part", "file", "doc_id", "start", "file_tokens", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    ).checkpoint()
    files = read.groupBy("part", "file").agg(F.first("file_tokens").alias("n"))
    # There are as many parts as tasks that wrote the folder.
    parts = files.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before_part = parts.select("part", earlier(Window.orderBy("part")).alias("before_part"))
    before_file = files.select("part", "file", earlier(Window.partitionBy("part").orderBy("file")).alias("before_file"))
    return read.join(before_file, ["part", "file"]).join(before_part, "part").select(
        "doc_id", (F.col("start") + F.col("before_file") + F.col("before_part")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to token files in the shared folder, and read them back."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return token_summary(spark, path)
