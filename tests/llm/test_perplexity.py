"""Class-based scores: counts against direct counting, held-out likelihood, and the classes found."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowmetrics.llm import perplexity
from flowmetrics.llm.perplexity import document_scores, exchange_classes, score_texts, word_shares
from tests.conftest import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + [None]


def test_counts_and_base_score(spark):
    texts = [None, "", "The cat saw THE dog\n\n", "a cat É", "é " * 30, "unseen words only", "the dog"] * 2
    rows = [(i, t, i % 7 != 5) for i, t in enumerate(texts)] + [(None, "the cat", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean").repartition(3)
    counts = Counter(w for _, t, train in rows if train for w in _tokens(t))
    n, v = sum(counts.values()), len(counts)
    texts_by_id = {i: (t, train) for i, t, train in rows}
    result = score_texts(docs, F.col("train")).collect()
    assert len(result) == len(rows)
    for r in result:
        text, train = texts_by_id[r.doc_id]
        tokens = _tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (not train, len(tokens), sum(w in counts for w in tokens), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_held_out_texts_are_likelier_than_by_frequency(spark):
    rows = document_scores(spark, data_dir("sf0.01")).where("held_out").collect()
    assert sum(r.score for r in rows) > 0.95 * sum(r.base_score for r in rows)


def test_a_held_out_text_does_not_change_any_other_score(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"{'ab'[j % 2]}{rng.zipf(1.3) % 2000}" for j in range(60)) for _ in range(60)]
    rare = [w for w, n in Counter(" ".join(texts).split()).items() if n == 1]
    scores = []
    for more in ("new words", " ".join(f"a1 {w} a1" for w in rare * 9)):
        rows = [(i, t, i % 5 != 1) for i, t in enumerate(texts)] + [(99, more, False)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean").coalesce(1)
        scores.append({r.doc_id: round(r.score, 6) for r in score_texts(docs, F.col("train")).collect() if r.doc_id != 99})
    assert scores[0] == scores[1]


def test_words_without_frequent_neighbours_find_their_class(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "FREQUENT", 13)
    rng = np.random.default_rng(6)
    word = lambda kind, rare: f"{kind}{rng.integers(6) if not rare else rng.integers(6, 150)}"
    # Words of two kinds alternate. Rare ones stand in runs, so most never meet a frequent one.
    texts = [" ".join(word("ab"[j % 2], 8 <= j < 32) for j in range(40)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = score_texts(docs, F.col("doc_id") % 5 != 1).where("held_out").collect()
    # Knowing the kind of the next word halves the choice: 0.3 of a log10 for each word.
    assert sum(r.score - r.base_score for r in rows) > 0.2 * sum(r.n_tokens for r in rows)


def test_exchange_finds_alternating_classes():
    rng = np.random.default_rng(5)
    true = rng.integers(0, 2, 40)
    pairs = np.where(true[:, None] != true, rng.integers(20, 40, (40, 40)), rng.integers(0, 3, (40, 40))).astype(float)
    label = exchange_classes(pairs, 4)
    assert all(len(set(true[label == k])) <= 1 for k in range(4))


def test_empty_table_and_no_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(docs, F.lit(False)).first().n_known == 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_word_probabilities_of_each_class_sum_to_one():
    total = np.array([5, 1, 1, 9, 2, 4, 0])
    kind = np.array([0, 0, 0, 1, 1, 2, 0])
    tokens, types = np.bincount(kind, total).astype(int), np.bincount(kind[:-1])
    shares = word_shares(total, kind, tokens, types, open_class=0)
    assert np.bincount(kind, shares) == pytest.approx([1, 1, 1])
    untrained = word_shares(np.zeros(1), np.zeros(1, int), np.zeros(3, int), np.zeros(3, int), open_class=0)
    assert untrained.tolist() == [1]
