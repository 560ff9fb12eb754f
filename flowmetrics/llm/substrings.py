"""Removal of passages that repeat an earlier document, by suffix automata.

Every window of 20 words holds one anchor, its eight-word run of smallest
hash, so equal windows share their anchor. Consecutive windows of one anchor
form a segment. Segments whose anchor stands elsewhere too are sent to the
shard of that anchor, where an automaton of the segments seen so far gives the
matching statistics of the next one. Automata grow with the corpus, so they
are spread over shards instead of being broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.words import Words, mixed, run_hashes, small_batches, windows, word_hashes, words_of
from flowmetrics.sources.tables import read_table

WINDOW = 20
ANCHOR = 8
SHIFTS = WINDOW - ANCHOR + 1
MASK = (1 << SHIFTS) - 1
FIRST_ID = -(2**63)


class Segments:
    """Segments of a block of texts: runs of windows with one anchor each.

    `start` and `end` are word numbers in the block, `count` the windows,
    `anchor` and `content` hashes of the anchor and of the whole segment.
    """

    def __init__(self, words: Words):
        hashes = word_hashes(words)
        runs = np.full(len(hashes) + 1, 2**64 - 1, dtype=np.uint64)
        at = windows(words.first, ANCHOR)
        runs[at] = run_hashes(hashes, at, at + ANCHOR)
        first = windows(words.first, WINDOW)
        least, place = runs[first], first.copy()
        for shift in range(1, SHIFTS):
            other = runs[first + shift]
            lower = other < least
            least[lower] = other[lower]
            place[lower] = first[lower] + shift
        new = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))) if len(place) else np.zeros(0, int)
        self.count = np.diff(np.concatenate((new, [len(place)])))
        self.start = first[new]
        self.end = self.start + self.count + WINDOW - 1
        self.anchor = least[new].view(np.int64)
        self.content = run_hashes(hashes, self.start, self.end)
        self.row = np.searchsorted(words.first, self.start, side="right") - 1
        self.place = self.start - words.first[self.row]


class Automaton:
    """Suffix automaton of several word sequences."""

    def __init__(self) -> None:
        self.next, self.link, self.length = [{}], [-1], [0]

    def add(self, words: list) -> None:
        """Add all substrings of a sequence."""
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _copy(self, state: int, word, to: int) -> int:
        twin = len(self.next)
        self.next.append(dict(self.next[to]))
        self.link.append(self.link[to])
        self.length.append(self.length[state] + 1)
        self.link[to] = twin
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word) -> int:
        to = self.next[last].get(word)
        if to is not None:
            return to if self.length[to] == self.length[last] + 1 else self._copy(last, word, to)
        own, state = len(self.next), last
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = own
            state = self.link[state]
        if state >= 0:
            to = self.next[state][word]
            self.link[own] = to if self.length[to] == self.length[state] + 1 else self._copy(state, word, to)
        return own

    def statistics(self, words: list) -> list[int]:
        """For each word, the longest run ending there that some added sequence holds."""
        out, state, n = [], 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                n = self.length[state]
            if word in self.next[state]:
                state, n = self.next[state][word], n + 1
            out.append(n)
        return out


def _mark(content: np.ndarray, ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Names a segment by content, document and place; the lowest bits are left for its windows."""
    return (mixed(content + mixed(ids.view(np.uint64) + mixed(place.astype(np.uint64)))) & np.uint64(2**64 - 1 - MASK)).view(np.int64)


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        segments = Segments(words_of(batch.column("text")))
        ids = batch.column("id").to_numpy()[segments.row]
        yield pa.RecordBatch.from_arrays([pa.array(segments.anchor), pa.array(ids)], names=["anchor", "id"])


def _shared_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments with a shared anchor; of equal ones in a block, the earliest."""
    for batch in small_batches(batches):
        words = words_of(batch.column("text"))
        segments = Segments(words)
        chosen = np.flatnonzero(_is_shared(batch, segments))
        ids = batch.column("id").to_numpy()[segments.row]
        chosen = chosen[np.lexsort((segments.place[chosen], ids[chosen], segments.content[chosen]))]
        content = segments.content[chosen]
        chosen = chosen[np.concatenate(([True], content[1:] != content[:-1]))] if len(chosen) else chosen
        data = words.data.tobytes()
        start, end = words.start[segments.start[chosen]], words.end[segments.end[chosen] - 1]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(segments.anchor[chosen]), pa.array(ids[chosen]), pa.array(segments.place[chosen]),
                pa.array(_mark(segments.content[chosen], ids[chosen], segments.place[chosen])),
                pa.array([b" ".join(data[a:b].split()) for a, b in zip(start.tolist(), end.tolist())], pa.binary()),
            ],
            names=["anchor", "id", "place", "mark", "words"],
        )


def _is_shared(batch: pa.RecordBatch, segments: Segments) -> np.ndarray:
    """Which segments have one of the shared anchors of their row."""
    lists = batch.column("shared")
    shared = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.array([len(x) if x.is_valid else 0 for x in lists], dtype=np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)
    salted = lambda anchor, row: mixed(anchor.view(np.uint64) + mixed(row.astype(np.uint64)))
    return np.isin(salted(segments.anchor, segments.row), salted(shared, row))


def _first_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of each segment that no earlier one holds. Rows come by anchor, id and place."""
    anchor, group, automaton = None, set(), None
    for batch in batches:
        ids, marks = [], []
        for key, doc_id, place, mark, text in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if key != anchor:
                anchor, group, automaton = key, set(), None
            if text in group:
                continue
            words = text.split(b" ")
            fresh = (1 << (len(words) - WINDOW + 1)) - 1
            if group:
                if automaton is None:
                    automaton = Automaton()
                    automaton.add(next(iter(group)).split(b" "))
                for i, n in enumerate(automaton.statistics(words)[WINDOW - 1 :]):
                    if n >= WINDOW:
                        fresh &= ~(1 << i)
                automaton.add(words)
            group.add(text)
            if fresh:
                ids.append(doc_id)
                marks.append(mark | fresh)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(marks, pa.int64())], names=["id", "mark"])


def _without_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words = words_of(batch.column("text"))
        segments = Segments(words)
        shared = np.flatnonzero(_is_shared(batch, segments))
        marks = np.unique(batch.column("first").flatten().to_numpy(zero_copy_only=False).astype(np.int64))
        ids = batch.column("id").to_numpy()[segments.row[shared]]
        own = _mark(segments.content[shared], ids, segments.place[shared])
        fresh = np.zeros(len(shared), dtype=np.int64)
        if len(marks):
            at = np.minimum(np.searchsorted(marks, own), len(marks) - 1)
            fresh = np.where(marks[at] & ~MASK == own, marks[at] & MASK, 0)
        gone = np.zeros(len(words.start) + 1, dtype=np.int64)
        for i in range(SHIFTS):
            seen = (i < segments.count[shared]) & (fresh >> i & 1 == 0)
            np.add.at(gone, segments.start[shared][seen] + i, 1)
            np.add.at(gone, segments.start[shared][seen] + i + WINDOW, -1)
        gone = np.cumsum(gone[:-1]) > 0
        texts, digests, removed = batch.column("text").to_pylist(), [], []
        data = words.data.tobytes()
        for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            out = gone[a:b]
            kept = data[words.offsets[i] : words.offsets[i + 1]].split()
            if out.any():
                # A word goes together with the white space after it.
                edges = np.append(words.start[a:b], words.offsets[i + 1])
                change = np.flatnonzero(np.diff(np.concatenate(([True], out, [True])).astype(np.int8)))
                spans = [(edges[s], edges[e]) for s, e in zip(change[::2], change[1::2])]
                texts[i] = b"".join(data[s:e] for s, e in spans).decode()
                kept = [w for w, o in zip(kept, out.tolist()) if not o]
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            removed.append(int(out.sum()))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"), pa.array(texts, pa.string()), pa.array(np.diff(words.first), pa.int64()),
                pa.array(removed, pa.int64()), pa.array(digests, pa.string()),
            ],
            names=["row", "text", "n_words", "n_removed", "kept_sha256"],
        )


def repeats_removed(docs: DataFrame) -> DataFrame:
    """Documents without the words of 20-word windows that start earlier too.

    Earlier means a smaller doc_id, or an earlier start under the same one; a
    null doc_id comes first. Repeated rows hold the same places and so don't
    remove each other. Texts of fewer than 20 words, empty and null ones stay
    as they are.

    Columns: row (the input row without its text), text (what is left),
    n_words, n_removed, kept_sha256 (of the kept words joined by one space).
    """
    docs = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"), docs["text"].alias("text"),
        F.coalesce(docs["doc_id"].cast("long"), F.lit(FIRST_ID)).alias("id"),
    )
    anchors = docs.select("text", "id").mapInArrow(_anchors, "anchor bigint, id bigint")
    repeated = anchors.groupBy("anchor").count().where("count > 1")
    shared = anchors.join(repeated, "anchor", "left_semi").groupBy("id").agg(F.collect_set("anchor").alias("shared"))
    marked = docs.join(shared, "id", "left")
    segments = marked.mapInArrow(_shared_segments, "anchor bigint, id bigint, place bigint, mark bigint, words binary")
    first = (
        segments.repartition("anchor").sortWithinPartitions("anchor", "id", "place")
        .mapInArrow(_first_windows, "id bigint, mark bigint")
        .groupBy("id").agg(F.collect_list("mark").alias("first"))
    )
    schema = docs.select(
        "row", "text", *[F.lit(None).cast(kind).alias(c) for c, kind in (
            ("n_words", "long"), ("n_removed", "long"), ("kept_sha256", "string"))]
    ).schema
    return marked.join(first, "id", "left").mapInArrow(_without_repeats, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Documents with their texts cut by `repeats_removed`, with the columns of `docs`."""
    found = repeats_removed(docs)
    return found.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are removed."""
    return repeats_removed(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "n_removed", "kept_sha256"
    )
