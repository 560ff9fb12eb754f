"""Text scores from a class-based bigram model.

Exchange clustering sorts the most frequent words into classes by their
neighbours. From there all words move to the class that their own neighbours
favour, in rounds over the whole corpus, until few still move. A word's
probability is that of its class after the last class, times that of the word
in its class. All counts cover every training document.

Texts are stored once as blocks of word numbers. Words travel as one sorted
list for each block and share of the vocabulary, never as single rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.storage import stored
from flowmetrics.llm.words import small_batches, word_hashes, words_of
from flowmetrics.sources.tables import read_table
from flowmetrics.sources.workspace import fresh_dir

CLASSES = 24
#: Words whose classes the rounds start from; their neighbour counts fit one machine.
FREQUENT = 500
#: Rounds end when no more than this share of the words moves, or when moves hardly become fewer.
FEW, FEWER = 0.02, 0.9
#: Taken from the count of each seen word of the class that unseen words join, and given to those.
DISCOUNT = 0.7
END = np.uint64(0x656E64)

BLOCK = "block bigint, ids array<bigint>, train binary, lengths binary, codes binary, words binary, counts binary"


def _encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts: its distinct words, and each text as numbers into them."""
    for batch in small_batches(batches, most_bytes=4 << 20):
        words = words_of(batch.column("text"), lower=True)
        tokens = np.insert(word_hashes(words), words.first[1:], END)
        lengths = np.diff(words.first) + 1
        known, codes = np.unique(tokens, return_inverse=True)
        train = batch.column("train").to_numpy(zero_copy_only=False).astype(bool)
        counts = np.bincount(codes[np.repeat(train, lengths)], minlength=len(known))
        values = [
            uuid.uuid4().int >> 65, batch.column("id").to_pylist(), train.tobytes(), lengths.astype("<i4").tobytes(),
            codes.astype("<i4").tobytes(), known.tobytes(), counts.astype("<i4").tobytes(),
        ]
        kinds = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 5]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=[c.split()[0] for c in BLOCK.split(", ")])


class Block(NamedTuple):
    """A block of texts as numbers: `words[codes]` are the tokens, each text ends with `END`."""

    train: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray

    def training_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of neighbouring tokens in training texts; a text begins after an end."""
        follows = np.ones(len(self.codes), bool)
        follows[(np.cumsum(self.lengths) - self.lengths)] = False
        second = np.flatnonzero(follows & np.repeat(self.train, self.lengths))
        return second - 1, second


def _block(row: dict) -> Block:
    return Block(np.frombuffer(row["train"], bool), np.frombuffer(row["lengths"], "<i4"), np.frombuffer(row["codes"], "<i4"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 15) -> np.ndarray:
    """Class of each word, from the counts of neighbouring words.

    Words are given in order of frequency and start in turn in each class. Each
    is moved to the class that raises the likelihood most, until none moves.
    """
    n = len(pairs)
    label = np.arange(n) % classes
    member = np.eye(classes)[label]
    total = member.T @ pairs @ member
    g = lambda x: x * np.log(np.maximum(x, 1e-12))
    for _ in range(rounds):
        moved = 0
        for w in range(n):
            after, before = pairs[w] @ member, pairs[:, w] @ member
            k, own = label[w], pairs[w, w]
            after[k] -= own
            before[k] -= own
            total[k] -= after
            total[:, k] -= before
            total[k, k] -= own
            rows, columns, diagonal = total.sum(axis=1) + before, total.sum(axis=0) + after, total.diagonal()
            gain = (g(total + after) - g(total)).sum(axis=1) + (g(total.T + before) - g(total.T)).sum(axis=1)
            gain -= g(diagonal + after) + g(diagonal + before) - g(diagonal)
            gain += g(diagonal + after + before + own)
            gain -= g(rows + after.sum() + own) - g(rows) + g(columns + before.sum() + own) - g(columns)
            best = int(np.argmax(gain))
            best = best if gain[best] > gain[k] + 1e-9 else k
            moved += best != k
            member[w, k], member[w, best], label[w] = 0, 1, best
            total[best] += after
            total[:, best] += before
            total[best, best] += own
        if not moved:
            break
    return label


def _frequent_words(blocks: DataFrame) -> np.ndarray:
    """The most frequent training words, and the end, in order of frequency."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for row in _rows(batches):
            if len(words) > 1 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])
                words, counts = words[:0], counts[:0]
            words, at = np.unique(np.concatenate((words, np.frombuffer(row["words"], np.int64))), return_inverse=True)
            counts = np.bincount(at, np.concatenate((counts, np.frombuffer(row["counts"], "<i4"))), len(words)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])

    found = blocks.select("words", "counts").mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    top = [r["word"] for r in found.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    end = int(END)
    return np.array(top if end in top else [*top[: FREQUENT - 1], end], dtype=np.int64).view(np.uint64)


def _numbers(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Place of each word among the frequent ones, or their number for others."""
    order = np.argsort(frequent)
    at = order[np.minimum(np.searchsorted(frequent[order], words), len(order) - 1)]
    return np.where(frequent[at] == words, at, len(frequent))


def _neighbour_counts(blocks: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each frequent word follows each other one in training texts."""
    n = len(frequent)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            number = _numbers(np.frombuffer(row["words"], np.uint64), frequent)[_block(row).codes]
            first, second = (number[x] for x in _block(row).training_pairs())
            both = (first < n) & (second < n)
            pair, times = np.unique(first[both] * n + second[both], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(times)], names=["pair", "n"])

    rows = blocks.drop("ids", "counts").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(n * n)
    counts[[r["pair"] for r in rows]] = [r["n"] for r in rows]
    return counts.reshape(n, n)


def _closeness(joint: np.ndarray) -> np.ndarray:
    """How much likelier each class follows each other one than by chance, as a logarithm."""
    joint = joint + 0.1
    return np.log(joint * joint.sum() / joint.sum(axis=1, keepdims=True) / joint.sum(axis=0))


def _by_share(words: np.ndarray, shares: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of a block's words by share of the vocabulary, and the edges between shares."""
    share = (words % np.uint64(shares)).astype(np.int64)
    order = np.argsort(share, kind="stable")
    return order, np.searchsorted(share[order], np.arange(shares + 1))


def _from_shares(found: list[dict], name: str, kind: type, order: np.ndarray) -> np.ndarray:
    """Values that each share has sent for a block, in the order of the block's words."""
    values = np.empty(len(order), kind)
    values[order] = np.frombuffer(b"".join(x[name] for x in sorted(found, key=lambda x: x["share"])), kind)
    return values


def _with_found(blocks: DataFrame, vocabulary: DataFrame, *columns: str) -> DataFrame:
    """Blocks with what the shares have found for their words. The blocks themselves stay where they are."""
    found = vocabulary.groupBy("block").agg(F.collect_list(F.struct("share", *columns)).alias("found"))
    return blocks.join(found.hint("shuffle_hash"), "block")


class Sums(NamedTuple):
    """Training tokens and distinct words of each class (the last: of none), steps between classes, and words moved."""

    tokens: np.ndarray
    types: np.ndarray
    joint: np.ndarray
    moved: int


def _moved_words(blocks: DataFrame, frequent: np.ndarray, label: np.ndarray, closeness: np.ndarray, shares: int, first: bool) -> tuple[DataFrame, Sums]:
    """Each word in the class that its neighbours' current classes favour.

    Columns: block, share, totals (only if `first`), classes. In the first round
    the frequent words alone have a class, and keep it; the end always does.
    A word without any classed neighbour in training has class `CLASSES`, none.
    """
    known, side = np.append(label, CLASSES).astype(np.uint8), CLASSES + 1

    def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, block = np.frombuffer(row["words"], np.uint64), _block(row)
            order, edges = _by_share(words, shares)
            current = known[_numbers(words, frequent)] if first else _from_shares(row["found"], "classes", np.uint8, order)
            kind = current[block.codes].astype(np.int64)
            left = np.concatenate((kind[-1:], kind[:-1]))
            right = np.concatenate((kind[1:], kind[:1]))
            right[np.cumsum(block.lengths) - 1] = CLASSES
            learned = np.repeat(block.train, block.lengths)
            place = np.empty(len(words), np.int64)
            place[order] = np.arange(len(words))
            at = place[block.codes[learned]] * 2 * side
            cells, counts = np.unique(np.concatenate((at + left[learned], at + side + right[learned])), return_counts=True)
            ends = np.searchsorted(cells, edges * 2 * side)
            widths = np.bincount(cells // (2 * side), minlength=len(words)).astype(np.uint8)
            cut = lambda values, at: pa.array([values[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["block"]] * shares, pa.int64()), pa.array(range(shares), pa.int32()), cut(words[order], edges),
                    cut(current[order], edges), cut(widths, edges), cut((cells % (2 * side)).astype(np.uint8), ends), cut(counts.astype("<i4"), ends),
                ],
                names=["block", "share", "words", "current", "widths", "cells", "counts"],
            )

    def move(table: pa.Table) -> pa.Table:
        column = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
        sizes = [len(x) for x in table.column("current").to_pylist()]
        distinct, at = np.unique(column("words", np.uint64), return_inverse=True)
        n = len(distinct)
        current = np.zeros(n, np.uint8)
        current[at] = column("current", np.uint8)
        cell = np.repeat(at, column("widths", np.uint8)) * 2 * side + column("cells", np.uint8)
        counted = np.bincount(cell, column("counts", "<i4"), n * 2 * side).reshape(n, 2, side)
        total = counted[:, 0].sum(axis=1).astype(np.int64)
        left, right = counted[:, 0, :CLASSES], counted[:, 1, :CLASSES]
        score = left @ closeness + right @ closeness.T
        best = np.where(left.any(axis=1) | right.any(axis=1), score.argmax(axis=1), CLASSES)
        own = np.take_along_axis(score, np.minimum(current, CLASSES - 1)[:, None].astype(np.int64), axis=1)[:, 0]
        stays = (current < CLASSES) & (first | (distinct == END) | (own >= score.max(axis=1, initial=-np.inf) - 1e-6))
        chosen = np.where(stays, current, best).astype(np.uint8)
        member = np.eye(side)[chosen][:, :CLASSES]
        sums = np.concatenate((
            np.bincount(chosen, total, side), np.bincount(chosen[total > 0], minlength=side),
            (member.T @ right + left.T @ member).ravel(), [(chosen != current).sum()],
        ))
        edges = np.cumsum([0, *sizes])
        sent = lambda values: [values[at[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:])]
        return pa.table({
            "block": pa.array([*table.column("block").to_pylist(), None], pa.int64()),
            "share": pa.array([*table.column("share").to_pylist(), 0], pa.int32()),
            "totals": pa.array([*(sent(total) if first else [None] * len(sizes)), sums.astype(np.int64).tobytes()], pa.binary()),
            "classes": pa.array([*sent(chosen), None], pa.binary()),
        })

    found = blocks.drop("ids", "counts").mapInArrow(
        neighbours, "block bigint, share int, words binary, current binary, widths binary, cells binary, counts binary"
    )
    found = stored(found.groupBy("share").applyInArrow(move, "block bigint, share int, totals binary, classes binary"))
    rows = found.where("block is null").select("totals").collect()
    sums = sum((np.frombuffer(r["totals"], np.int64) for r in rows), np.zeros(2 * side + CLASSES**2 + 1, np.int64))
    tokens, types, joint = np.split(sums[:-1], [side, 2 * side])
    return found.where("block is not null"), Sums(tokens, types, joint.reshape(CLASSES, CLASSES), int(sums[-1]))


def _vocabulary(blocks: DataFrame, frequent: np.ndarray, label: np.ndarray, pairs: np.ndarray, shares: int) -> tuple[DataFrame, Sums]:
    """Total count and final class of each block's words, by share of the vocabulary.

    Columns: block, share, totals, classes.
    """
    member = np.eye(CLASSES)[label]
    start, sums = _moved_words(blocks, frequent, label, _closeness(member.T @ pairs @ member), shares, first=True)
    current, before = start, np.inf
    while FEW * sums.types.sum() < sums.moved < FEWER * before:
        before = sums.moved
        current, sums = _moved_words(_with_found(blocks, current, "classes"), frequent, label, _closeness(sums.joint), shares, first=False)
    return start.select("block", "share", "totals").join(current.select("block", "share", "classes"), ["block", "share"]), sums


def word_shares(total: np.ndarray, kind: np.ndarray, tokens: np.ndarray, types: np.ndarray, open_class: int) -> np.ndarray:
    """Probability of each word in its class, from training counts.

    `total` counts the word, `tokens` and `types` all words and the distinct
    ones of each class. Words that training lacks stand in the open class, as
    one word; only that class sets something aside for them.
    """
    discount = np.where(kind == open_class, DISCOUNT, 0.0)
    unseen = DISCOUNT * types[open_class] if types[open_class] else 1.0
    return np.where(total > 0, total - discount, unseen) / np.maximum(tokens, 1)[kind]


def _worded(blocks: DataFrame, vocabulary: DataFrame, tokens: np.ndarray, types: np.ndarray, shares: int) -> DataFrame:
    """Per text, all of its score but the steps between classes, and its classes in order.

    Words without a class, such as those that training texts lack, join the one
    with the most different words.
    """
    n, v, open_class = int(tokens.sum()), int(types.sum()), int(types[:CLASSES].argmax())
    tokens, types = (np.bincount([*range(CLASSES), open_class], x).astype(np.int64) for x in (tokens, types))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, block = np.frombuffer(row["words"], np.uint64), _block(row)
            order, _ = _by_share(words, shares)
            total, kind = (_from_shares(row["found"], c, k, order) for c, k in (("totals", np.int64), ("classes", np.uint8)))
            kind = np.where(kind < CLASSES, kind, np.uint8(open_class))
            base = np.log10((total + 0.5) / (n + 0.5 * (v + 1)))
            word = np.log10(word_shares(total, kind, tokens, types, open_class))
            first = np.cumsum(block.lengths) - block.lengths
            sums = lambda values: np.add.reduceat(values[block.codes], first)
            classes = kind[block.codes].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["ids"], pa.int64()), pa.array(~block.train), pa.array(block.lengths.astype(np.int64)),
                    pa.array(sums((total > 0).astype(np.int64))), pa.array(sums(base)), pa.array(sums(word)),
                    pa.array([classes[a : a + m] for a, m in zip(first.tolist(), block.lengths.tolist())], pa.binary()),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "word_score", "classes"],
            )

    return _with_found(blocks.drop("counts"), vocabulary, "totals", "classes").mapInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, word_score double, classes binary"
    )


def _steps(classes: list[bytes], start: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of each step between classes in all texts, and where texts begin."""
    joined = np.frombuffer(b"".join(classes), np.uint8).astype(np.int64)
    first = np.cumsum([0, *map(len, classes)])[:-1]
    before = np.concatenate(([start], joined[:-1]))
    before[first] = start
    return before * CLASSES + joined, first


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of each whole text, learned from the rows where `train` is true.

    Columns: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (by word frequency alone), score (by the class
    model). Tokens are words, A to Z in lower case, and one end. Null and empty
    texts are one end. Repeated rows each count and get their score. Without
    training rows every token is unseen. Other columns are left out.
    """
    spark = docs.sparkSession
    path, name = fresh_dir(spark, "word-blocks"), f"word_blocks_{uuid.uuid4().hex}"
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(docs["doc_id"].cast("long").alias("id"), docs["text"].alias("text"), F.coalesce(train, F.lit(True)).alias("train"))
    # In buckets, so that each round sends words to the blocks and never the blocks themselves.
    encoded = rows.mapInArrow(_encoded, BLOCK).write.format("parquet").option("compression", "zstd")
    encoded.bucketBy(shares, "block").option("path", path).saveAsTable(name)
    try:
        blocks = spark.table(name)
        frequent = _frequent_words(blocks)
        pairs = _neighbour_counts(blocks, frequent)
        label = exchange_classes(pairs, CLASSES)
        vocabulary, sums = _vocabulary(blocks, frequent, label, pairs, shares)
        texts = stored(_worded(blocks, vocabulary, sums.tokens, sums.types, shares))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    start = int(label[np.flatnonzero(frequent == END)[0]])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            total += np.bincount(_steps(batch.column("classes").to_pylist(), start)[0], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["step", "n"])

    counted = texts.where(~F.col("held_out")).select("classes").mapInArrow(count, "step bigint, n bigint").groupBy("step").agg(F.sum("n").alias("n"))
    steps = np.full(CLASSES * CLASSES, 0.1)
    for r in counted.collect():
        steps[r["step"]] += r["n"]
    steps = steps.reshape(CLASSES, CLASSES)
    likely = np.log10(steps / steps.sum(axis=1, keepdims=True)).ravel()

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                step, first = _steps(batch.column("classes").to_pylist(), start)
                score = np.add.reduceat(likely[step], first) + batch.column("word_score").to_numpy()
                names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score"]
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array(score)], names=[*names, "score"])

    scored = texts.mapInArrow(add, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(sums.tokens.sum())).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document; a fifth of them is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, F.crc32(docs["doc_id"].cast("string").cast("binary")) % 5 != 1)
