"""Which tokens of two tokenizers stand for the same text, by shared token ends.

Both tokenizers split the same bytes. Where a token of each ends at one byte,
the text is cut; between two cuts lies a group of tokens that belong together.
Inside a group, tokens whose bytes overlap are linked. How often the whole
corpus links two ids tells which id stands for which.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.tokens import Vocabulary, byte_vocabulary, token_bytes, token_ids, tokenizer_folder
from flowmetrics.llm.words import small_batches
from flowmetrics.sources.tables import read_table
from flowmetrics.sources.workspace import fresh_dir

ALIGNED = (
    "block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, groups string, links binary"
)
SCORED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
)


#: More than either vocabulary has ids.
ROOM = 1 << 16


class Aligned(NamedTuple):
    """Token groups of a text as `a1,a2|b1;a3|b2`, their number, and all links as `a << 16 | b`."""

    n_groups: int
    groups: str
    links: np.ndarray


class Aligner:
    """Splits texts by the byte-level vocabulary (A) and by the word-piece model (B)."""

    def __init__(self, vocabulary: Vocabulary, pieces: bytes):
        import sentencepiece

        self.vocabulary = vocabulary
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        ids = range(self.model.get_piece_size())
        self.of_a = token_bytes(vocabulary)
        self.of_b = [
            bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self.model.id_to_piece, ids))
        ]
        self.lengths = [np.array([len(t) for t in table]) for table in (self.of_a, self.of_b)]
        # Every id as text, with the sign that follows it: inside and at the end of a group's A ids, then of its B ids.
        self.names = [f"{i}{sign}" for sign in ",|,;" for i in range(ROOM)]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both, or none where they don't give back the text's own bytes."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        a = token_ids(self.vocabulary, " " + text, added=False).astype(np.int64)
        b = self.model.encode(text, num_threads=1)
        # Tokens of single bytes make the first vocabulary exact; the second may rewrite a text.
        if b"".join(map(self.of_b.__getitem__, b)) != (" " + text).encode():
            return none, none
        return a, np.array(b, np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> Aligned:
        """Cut two token lists of one text where both have an end, and link what overlaps."""
        if not len(a):
            return Aligned(0, "", np.zeros(0, "<u4"))
        lengths_a, lengths_b = self.lengths[0][a], self.lengths[1][b]
        ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
        upto_a, upto_b = dict(zip(ends_a.tolist(), count(1))), dict(zip(ends_b.tolist(), count(1)))
        cuts = sorted(upto_a.keys() & upto_b.keys())
        to_a, to_b = (np.array([0, *map(upto.__getitem__, cuts)]) for upto in (upto_a, upto_b))
        # Groups follow each other, each with its slice of A and then its slice of B.
        names = np.zeros(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.repeat(to_b[:-1], np.diff(to_a))] = a
        names[np.arange(len(b)) + np.repeat(to_a[1:], np.diff(to_b))] = b + 2 * ROOM
        names[to_a[1:] + to_b[:-1] - 1] += ROOM
        names[to_a[1:] + to_b[1:] - 1] += ROOM
        groups = "".join(map(self.names.__getitem__, names.tolist()))[:-1]
        # Between two neighbouring ends of either list lies one overlap, and so one link.
        last = np.zeros(ends_a[-1], bool)
        last[ends_a - 1] = last[ends_b - 1] = True
        links = np.repeat(a << 16, lengths_a)[last] | np.repeat(b, lengths_b)[last]
        return Aligned(len(cuts), groups, links.astype("<u4"))


@lru_cache(maxsize=1)
def _aligner(vocabulary: Vocabulary, pieces: bytes) -> Aligner:
    return Aligner(vocabulary, pieces)


def align_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_groups: bool = True) -> DataFrame:
    """Token groups and links of every whole text.

    Columns: block (a number for about 8 MB of texts), doc_id, n_a, n_b,
    n_groups, groups_sha256, groups (null unless `with_groups`) and links
    (little-endian unsigned 32-bit `a << 16 | b`). Null and empty texts, and
    those that a tokenizer changes, have no tokens, and '' as groups and
    checksum. Repeated rows stay. Only doc_id and text are used.
    """
    folder = tokenizer_folder(tokenizer_dir)
    files = docs.sparkSession.sparkContext.broadcast((byte_vocabulary(tokenizer_dir), (folder / "piece_bpe_32k.model").read_bytes()))

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                a, b = aligner.tokens(text)
                found = aligner.align(a, b)
                digest = hashlib.sha256(found.groups.encode()).hexdigest() if found.groups else ""
                rows.append((block, doc_id, len(a), len(b), found.n_groups, digest, found.groups if with_groups else None, found.links.tobytes()))
                size += len(text or "")
            if size >= 8 << 20:
                block, size = block + 1, 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.string()] * 2 + [pa.binary()])],
                names=["block", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "groups", "links"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNED)


def _block_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each block links two ids. A block may come in several parts."""
    for batch in small_batches(batches, "links", 8 << 20):
        blocks, links = batch.column("block").to_numpy(), batch.column("links").to_pylist()
        for rows in np.split(np.arange(len(blocks)), np.flatnonzero(np.diff(blocks)) + 1):
            pairs, n = np.unique(np.frombuffer(b"".join(links[i] for i in rows), "<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(pairs), blocks[rows[0]])), pa.array(pairs.astype(np.int64)), pa.array(n.astype(np.int64))],
                names=["block", "pair", "n"],
            )


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often the corpus links each A id with each B id. Columns: a, b, n, best (no other A id has more for this b)."""
    pairs = aligned.select("block", "links").mapInArrow(_block_links, "block bigint, pair bigint, n bigint")
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("n")).select(
        F.shiftright("pair", 16).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFF).cast("int").alias("b"), "n"
    )
    # One row for each id of the second vocabulary, whatever the corpus.
    highest = F.broadcast(counts.groupBy("b").agg(F.max("n").alias("highest")))
    return counts.join(highest, "b").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))


def score_alignment(aligned: DataFrame) -> DataFrame:
    """Each document's links, measured by the counts of the whole corpus.

    `aligned` comes from `align_documents` and is read several times, so it
    should be a stored table. Columns: doc_id, n_a, n_b, n_groups, n_links,
    n_best (links to the id that its B id is linked with most), count_sum (the
    corpus counts of all links), groups_sha256.
    """
    counts = link_counts(aligned).select((F.shiftleft(F.col("a").cast("long"), 16) + F.col("b")).alias("pair"), "n", "best")
    asked = aligned.select("block", "links").mapInArrow(_block_links, "block bigint, pair bigint, n bigint").select("block", "pair")
    told = asked.join(counts, "pair").select("block", "pair", "n", "best")

    def scored(docs: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        pair, n, best = (counts.column(c).to_numpy() for c in ("pair", "n", "best"))
        found = []
        for links in docs.column("links").to_pylist():
            at = np.searchsorted(pair, np.frombuffer(links, "<u4"))
            found.append((len(at), int(best[at].sum()), int(n[at].sum())))
        columns = {c: docs.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")}
        columns |= {c: pa.array([f[i] for f in found], pa.int64()) for i, c in enumerate(("n_links", "n_best", "count_sum"))}
        return pa.table(columns | {"groups_sha256": docs.column("groups_sha256")})

    docs = aligned.select("block", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links")
    return docs.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(scored, SCORED)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of every document's tokens, and how typical its links are of the corpus."""
    path = fresh_dir(spark, "aligned-tokens")
    align_documents(read_table(spark, tables_dir, "documents"), with_groups=False).write.option("compression", "zstd").parquet(path)
    return score_alignment(spark.read.parquet(path))
