"""Quality model: held-out accuracy, the estimated prior, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from flowmetrics.llm import quality
from flowmetrics.llm.quality import document_quality, estimated_prior, keep_good
from flowmetrics.sources.tables import read_table
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    tables = data_dir("sf0.01")
    scored = document_quality(spark, tables)
    rows = scored.join(read_table(spark, tables, "labels"), "doc_id").where("held_out").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.88


def test_prior_of_mixed_scores():
    rng = np.random.default_rng(1)
    positive = rng.normal(2, 0.5, 4000)
    mixed = np.concatenate((rng.normal(2, 0.5, 2800), rng.normal(0, 0.5, 1200)))
    assert abs(estimated_prior(positive, mixed) - 0.7) < 0.06


def test_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate([None, "", "a " * 50_000, "plain words here", "###"])] * 2 + [(None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(3, 1), (1, 1), (None, 1), (4, None)], "doc_id long, quality int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() <= len(rows)
    assert keep_good(docs, labels.limit(0)).count() == len(rows)
    assert keep_good(docs.limit(0), labels).where(F.col("text") == "").count() == 0


def test_class_prior_counts_every_training_document(spark, monkeypatch):
    counted, estimate = [], quality.estimated_prior

    def recorded(positive, unlabelled, *counts):
        counted.append(int(counts[0].sum()) if counts else len(unlabelled))
        return estimate(positive, unlabelled, *counts)

    monkeypatch.setattr(quality, "estimated_prior", recorded)
    monkeypatch.setattr(quality, "MOST_UNLABELLED", 40)
    docs = spark.createDataFrame([(i, f"text {i} " * (i % 9 + 1)) for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 3)], "doc_id long, quality int")
    assert quality.train_quality(docs, labels)
    assert counted == [docs.where(quality.fold(docs["doc_id"]) != 0).count()]
