"""Text quality from positive and unlabelled examples.

Trusted positives and unlabelled web text are both samples of what the model
will see. With the share of positives in the unlabelled text estimated first,
the risk on negatives follows from the two samples, and is kept from falling
below zero while it is minimised.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.words import row_sums, small_batches, word_hashes, words_of
from flowmetrics.sources.tables import read_table

BYTES = 129
N_FEATURES = BYTES + 6
#: Rows that a model is fitted on at most: trusted positives, and unlabelled documents.
MOST_POSITIVE, MOST_UNLABELLED = 6000, 12000
THRESHOLD = 0.3


class Model(NamedTuple):
    """A network of one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that a text is of good quality."""
        h = np.maximum((features - self.mean) / self.scale @ self.hidden + self.hidden_bias, 0)
        return 1 / (1 + np.exp(-np.clip(h @ self.out + self.out_bias, -30, 30)))


def text_features(texts: pa.Array) -> np.ndarray:
    """Style of each whole text: byte frequencies, word lengths and repetition."""
    words = words_of(texts)
    rows = len(words.first) - 1
    n_bytes, n_words = np.diff(words.offsets), np.diff(words.first)
    cell = np.repeat(np.arange(rows) * BYTES, n_bytes) + np.minimum(words.data, BYTES - 1)
    frequency = np.bincount(cell, minlength=rows * BYTES).reshape(rows, BYTES) / np.maximum(n_bytes, 1)[:, None]
    pairs = word_hashes(words) >> np.uint64(32) | (words.row.astype(np.uint64) << np.uint64(32))
    again = np.concatenate((pairs[1:] == pairs[:-1], [False])) if len(pairs) else np.zeros(0, bool)
    pairs = np.sort(pairs)
    new = np.concatenate(([True], pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, bool)
    distinct = np.bincount((pairs[new] >> np.uint64(32)).astype(np.int64), minlength=rows)
    lengths = row_sums(words.end - words.start, words.first) / np.maximum(n_words, 1)
    upper = frequency[:, 65:91].sum(axis=1) / np.maximum(frequency[:, 65:91].sum(axis=1) + frequency[:, 97:123].sum(axis=1), 1e-9)
    marks = frequency[:, 33:48].sum(axis=1) + frequency[:, 58:65].sum(axis=1) + frequency[:, 123:127].sum(axis=1)
    extra = np.column_stack((
        np.log1p(n_words), lengths, distinct / np.maximum(n_words, 1), upper, marks,
        np.sqrt(row_sums(again, words.first) / np.maximum(n_words, 1)),
    ))
    return np.hstack((np.sqrt(frequency), extra))


def _minimise(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int, seed: int) -> Model:
    """Minimise the non-negative unbiased risk with the logistic loss, by Adam."""
    rng = np.random.default_rng(seed)
    every = np.vstack((positive, unlabelled))
    mean, scale = every.mean(axis=0), every.std(axis=0) + 0.01
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    width = 16
    weights = [rng.normal(0, 0.1, (every.shape[1], width)), np.zeros(width), rng.normal(0, 0.1, width), np.zeros(1)]
    first, second, t = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for _ in range(rounds):
        p_order, u_order = rng.permutation(len(p)), rng.permutation(len(u))
        parts = max(1, len(u) // 1000)
        for a, b in zip(np.array_split(p_order, parts), np.array_split(u_order, parts)):
            x = np.vstack((p[a], u[b]))
            h = np.maximum(x @ weights[0] + weights[1], 0)
            z = h @ weights[2] + weights[3]
            zp, zu = z[: len(a)], z[len(a) :]
            negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
            # Gradients of the risk by output; where the negative part is below zero, it alone is undone.
            gp, gu = -prior * sigmoid(zp) / max(len(a), 1), sigmoid(zu) / len(b)
            g = np.concatenate((gp - prior * sigmoid(-zp) / max(len(a), 1), gu)) if negative >= 0 else -np.concatenate((gp, gu))
            back = np.outer(g, weights[2]) * (h > 0)
            grads = [x.T @ back + 1e-4 * weights[0], back.sum(axis=0), h.T @ g, np.array([g.sum()])]
            t += 1
            for w, m, v, d in zip(weights, first, second, grads):
                m += 0.1 * (d - m)
                v += 0.001 * (d * d - v)
                w -= 0.005 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return Model(mean, scale, weights[0], weights[1], weights[2], float(weights[3][0]))


def prior_cuts(positive: np.ndarray) -> np.ndarray:
    """Scores at which the tails of positives and of unlabelled texts are compared."""
    return np.quantile(positive, np.linspace(0, 0.9, 50))


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray, counts: np.ndarray | None = None) -> float:
    """Share of positives in unlabelled scores: the least ratio of the two samples' upper tails.

    `counts` says how many texts have each unlabelled score, one by default.
    """
    cuts, counts = prior_cuts(positive), np.ones(len(unlabelled)) if counts is None else counts

    def tail(scores: np.ndarray, n: np.ndarray) -> np.ndarray:
        order = np.argsort(scores)
        return 1 - np.concatenate(([0], np.cumsum(n[order])))[np.searchsorted(scores[order], cuts)] / n.sum()

    of_positive = tail(positive, np.ones(len(positive)))
    noise = np.sqrt(np.log(20) / 2) * (len(positive) ** -0.5 + counts.sum() ** -0.5)
    ratio, bound = tail(unlabelled, counts) / of_positive, noise / of_positive
    return float(np.clip(ratio[np.argmin(ratio + bound)], 0.01, 0.99))


def _score_histogram(docs: DataFrame, model: Model, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest of `cuts` that scores reach (-1: none), and how many documents do so."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(cuts) + 1, np.int64)
        for batch in small_batches(batches):
            scores = model.score(text_features(batch.column("text")))
            total += np.bincount(np.searchsorted(cuts, scores, side="right"), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cut", "n"])

    rows = docs.select("text").mapInArrow(count, "cut bigint, n bigint").groupBy("cut").agg(F.sum("n").alias("n")).collect()
    return np.append(-1.0, cuts)[[r["cut"] for r in rows]], np.array([r["n"] for r in rows], float)


def fold(doc_id: Column) -> Column:
    """Fifth of the documents that a row belongs to, 0 to 4; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def _sample(docs: DataFrame, ids: DataFrame, most: int) -> np.ndarray:
    """Features of the `most` documents whose ids have the smallest hashes."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = text_features(batch.column("text")).astype("<f4")
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in values], pa.binary())], names=["v"])

    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text").dropDuplicates(["doc_id"])
    found = rows.select("text").mapInArrow(features, "v binary").limit(most).collect()
    values = np.frombuffer(b"".join(sorted(bytes(r.v) for r in found)), "<f4").reshape(-1, N_FEATURES).astype(float)
    return values[np.random.default_rng(3).permutation(len(values))]


def train_quality(docs: DataFrame, labels: DataFrame, seed: int = 7) -> Model | None:
    """Fit on documents outside fold 0: trusted positives from `labels`, unlabelled from all.

    The model sees at most `MOST_POSITIVE` and `MOST_UNLABELLED` rows, whatever
    the size of the tables. Half of each sample first separates the two; the
    scores that this gives to all documents, against those of the other
    positives, yield the class prior. None if either sample has fewer than two
    rows.
    """
    mine = fold(F.col("doc_id")) != 0
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(mine)
    trusted = labels.where(mine & (F.col("quality") == 1)).select(F.col("doc_id").cast("long"))
    positive = _sample(docs, docs.select("doc_id").join(trusted, "doc_id", "left_semi"), MOST_POSITIVE)
    unlabelled = _sample(docs, docs, MOST_UNLABELLED)
    if min(len(positive), len(unlabelled)) < 2:
        return None
    rough = _minimise(positive[::2], unlabelled[::2], 0.5, 5, seed)
    trusted_scores = rough.score(positive[1::2])
    prior = estimated_prior(trusted_scores, *_score_histogram(docs, rough, prior_cuts(trusted_scores)))
    return _minimise(positive, unlabelled, prior, 30, seed)


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """Scores each whole text from 0 to 1. Columns: row (the input row), score.

    Null and empty texts are scored by the same features, all zero. Without a
    model every score is 1. Repeated rows get equal scores.
    """

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            blocks = small_batches([pa.RecordBatch.from_arrays([batch], names=["text"])])
            found = [model.score(text_features(block.column("text"))) for block in blocks]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    # Only the text goes to Python, and only its score comes back.
    return docs.select(row, (score(docs["text"]) if model else F.lit(1.0)).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that score at least `THRESHOLD`, with the columns of `docs`."""
    return score_quality(docs, train_quality(docs, labels)).where(F.col("score") >= THRESHOLD).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and which ones the model never learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select("row.doc_id", "score").select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
