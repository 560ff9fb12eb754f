"""Packing token sequences by cutting-stock column generation.

Documents are cut into full sequences and one rest each. The rests' length
histogram, whose size does not depend on the corpus, gives a linear program
over patterns of lengths; a knapsack prices new patterns. Rounded pattern
counts are then dealt to the pieces by their rank within a length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmetrics.llm.tokens import byte_vocabulary, token_ids
from flowmetrics.llm.words import small_batches
from flowmetrics.sources.tables import read_table

ROOM = 2048
END_ID = 1
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def cut_documents(docs: DataFrame, tokenizer_dir: str | None = None, room: int = ROOM) -> DataFrame:
    """Tokenise whole texts, append the end id, and cut each into pieces of at most `room` ids.

    Columns: doc_id, start, length, doc_tokens, ids (little-endian unsigned
    32-bit). Null and empty texts give one piece with the end id alone;
    repeated rows give repeated pieces. Where a text spells out a token that
    was added to the vocabulary, such as its end mark, it gets that token's id.
    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(byte_vocabulary(tokenizer_dir))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most_bytes=2 << 20):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(token_ids(vocabulary.value, text or ""), np.array([END_ID], "<u4"))
                rows += [(doc_id, at, min(room, len(ids) - at), len(ids), ids[at : at + room].tobytes()) for at in range(0, len(ids), room)]
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.binary()])],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _best_pattern(value: np.ndarray, size: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pattern of greatest value that fits: an unbounded knapsack by dynamic programming."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(1, room + 1):
        n = np.searchsorted(size, c, side="right")
        best[c] = best[c - 1]
        if n:
            total = value[:n] + best[c - size[:n]]
            k = int(np.argmax(total))
            if total[k] > best[c] + 1e-12:
                best[c], last[c] = total[k], k
    pattern, c = np.zeros(len(size)), room
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            pattern[last[c]] += 1
            c -= size[last[c]]
    return float(best[room]), pattern


def cutting_patterns(size: np.ndarray, demand: np.ndarray, room: int, gap: float = 0.001) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, covering `demand` items of each `size` exactly.

    Column generation on the linear program, until its value is within `gap`
    of the bound that the duals prove. Counts are rounded down; the few items
    left are packed first-fit, longest first.
    """
    m = len(size)
    each = np.maximum(room // size, 1)
    patterns = np.diag(each).astype(float)
    inverse = np.diag(1.0 / each)
    uses = demand / each
    for _ in range(20 * m):
        price = inverse.sum(axis=0)
        value, pattern = _best_pattern(np.maximum(price, 0), size, room)
        if value <= 1 + 1e-9 or uses.sum() * (1 - gap) <= price @ demand / value:
            break
        change = inverse @ pattern
        able = np.flatnonzero(change > 1e-9)
        out = able[np.argmin(uses[able] / change[able])]
        step = uses[out] / change[out]
        uses = np.maximum(uses - step * change, 0)
        uses[out] = step
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    left, result = demand.astype(np.int64).copy(), []
    for j in np.argsort(-uses):
        pattern = patterns[:, j].astype(np.int64)
        used = pattern > 0
        times = min(int(uses[j] + 1e-6), int((left[used] // pattern[used]).min()))
        if times:
            result.append((pattern, times))
            left -= times * pattern
    while left.any():
        pattern, free = np.zeros(m, np.int64), room
        for i in range(m - 1, -1, -1):
            pattern[i] = min(left[i], free // size[i])
            free -= pattern[i] * size[i]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        result.append((pattern, times))
        left -= times * pattern
    return result


def pack_pieces(pieces: DataFrame, room: int = ROOM, grain: int = 16) -> DataFrame:
    """Adds sequence_id and offset to pieces of at most `room` tokens each.

    The linear program sees lengths rounded up to `grain`, which bounds it to
    `room / grain` sizes. `pieces` has doc_id, start and length and is read
    twice, so it should be a stored table. Other columns are passed on. Pieces
    with equal doc_id, start and length are interchangeable.
    """
    spark = pieces.sparkSession
    sized = pieces.withColumn("_size", F.ceil(F.col("length") / grain).cast("int"))
    # Ranks within a size are counted in parts, so that a common length is no single task.
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    sized = sized.withColumn("_part", part)
    counts = sized.groupBy("_size", "_part").count()
    histogram = sorted((r["_size"], r["n"]) for r in counts.groupBy("_size").agg(F.sum("count").alias("n")).collect())
    size, demand = (np.array([x[i] for x in histogram], dtype=np.int64) for i in (0, 1))
    plan, taken, sequence = [], np.zeros(len(size), np.int64), 0
    for pattern, times in cutting_patterns(size, demand, room // grain) if histogram else []:
        for i in np.flatnonzero(pattern):
            plan.append((int(size[i]), int(taken[i]), int(taken[i] + times * pattern[i]), int(pattern[i]), sequence))
            taken[i] += times * pattern[i]
        sequence += times
    dealt = F.broadcast(spark.createDataFrame(plan, "_size int, _from long, _upto long, _each long, _sequence long"))
    before = counts.select(
        "_size", "_part",
        (F.sum("count").over(Window.partitionBy("_size").orderBy("_part")) - F.col("count")).alias("_before"),
    )
    own = F.row_number().over(Window.partitionBy("_size", "_part").orderBy("doc_id", "start")) - 1
    ranked = sized.withColumn("_own", own).join(before, ["_size", "_part"]).withColumn("_rank", F.col("_own") + F.col("_before"))
    inside = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_upto"))
    placed = ranked.join(dealt, "_size").where(inside).withColumn(
        "sequence_id", F.col("_sequence") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))
    )
    together = Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        *pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(together), F.lit(0)).alias("offset")
    )


def packed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Pieces of all documents with their place in sequences of `ROOM` tokens, and a checksum of their ids."""
    pieces = cut_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces.checkpoint())


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, tokenised and packed."""
    return packed(spark, read_table(spark, tables_dir, "documents"))
