"""Scan classifier.

The scans here are made up for the tests: classes separable by pixel level.
"""

import pytest
from pyspark.sql import functions as F

from flowmetrics.operators import classify
from flowmetrics.plans import models


def separable(spark, n=300):
    rows = []
    for i in range(n):
        label = i % 3
        rows.append((i, [10.0 * label + ((i * 7 + k) % 10) / 10.0 for k in range(64)], label))
    rows += [(n, None, 1), (n + 1, [1.0] * 63, 1), (n + 2, [float("nan")] + [1.0] * 63, 1),
             (n + 3, [0.5] * 64, None)]
    return spark.createDataFrame(rows, "image_id bigint, pixels array<double>, label int")


def test_split_rule_is_stable_and_near_30_percent(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "image_id")
    split = classify.with_split(df)
    share = split.where(F.col("split") == "test").count() / 5000
    assert 0.27 < share < 0.33
    again = classify.with_split(df.repartition(7))
    assert sorted(split.collect()) == sorted(again.collect())
    one = spark.createDataFrame([(42,)], "image_id bigint")
    digest = spark.range(1).select(F.substring(F.md5(F.lit("42:0")), 1, 8)).first()[0]
    expected = "test" if digest < classify.TEST_SHARE_BOUND else "train"
    assert classify.with_split(one).first()["split"] == expected


def test_rejections_in_order(spark):
    got = {r["image_id"]: r["reason"] for r in classify.rejected_scans(separable(spark)).collect()}
    assert got == {300: "null_pixels", 301: "wrong_length", 302: "nan_value", 303: "no_label"}


def test_forest_learns_separable_classes_and_reloads(spark, scratch_dir):
    data = classify.with_split(classify.usable_scans(separable(spark)))
    model = classify.fit_forest(data.where(F.col("split") == "train"), n_estimators=5, max_depth=4)
    report = {r["split"]: r for r in classify.accuracy_by_split(classify.predict(model, data)).collect()}
    assert report["test"]["accuracy"] == 1.0 and report["train"]["n_estimators"] == 10
    classify.save_model(model, scratch_dir, "m")
    classify.save_model(model, scratch_dir, "m")
    reloaded = classify.load_model(spark, scratch_dir, "m")
    before = classify.predict(model, data).select("image_id", "prediction")
    after = classify.predict(reloaded, data).select("image_id", "prediction")
    assert sorted(before.collect()) == sorted(after.collect())
    with pytest.raises(FileNotFoundError):
        classify.load_model(spark, scratch_dir, "never_saved")


def test_unscorable_rows_get_null(spark, scratch_dir):
    data = separable(spark)
    model = classify.fit_forest(classify.usable_scans(data), n_estimators=3, max_depth=3)
    preds = {r["image_id"]: r["prediction"] for r in classify.predict(model, data).collect()}
    assert preds[300] is None and preds[301] is None and preds[302] is None
    assert preds[303] is not None


def test_scans_without_labels_are_scored_alike(spark, scratch_dir):
    from flowmetrics.plans import models
    from flowmetrics.sources.tables import read_table
    from tests.conftest import data_dir, rows_of

    table = read_table(spark, data_dir("sf0.001"), "digit_scans")
    models.run_forest_training(spark, table, f"{scratch_dir}/models")
    labelled = models.run_model_scoring(spark, table, f"{scratch_dir}/models", f"{scratch_dir}/a")
    bare = models.run_model_scoring(spark, table.drop("label"), f"{scratch_dir}/models", f"{scratch_dir}/b")
    assert rows_of(labelled) == rows_of(bare)


def test_tuning_validates_every_training_scan_and_ignores_test_scans(spark, scratch_dir):
    rows = spark.createDataFrame(
        [(i, [float(16 * (i % 2))] * 64, i % 2) for i in range(80)], "image_id long, pixels array<double>, label int")
    moved = rows.withColumn("label", F.when(classify.split_of() == "test", 1 - F.col("label")).otherwise(F.col("label")))
    n_train = rows.where(classify.split_of() == "train").count()
    got, other = ([tuple(r) for r in models.run_forest_tuning(
        spark, table, f"{scratch_dir}/models", f"{scratch_dir}/{name}", sizes=(2, 3), depths=(1, 2)).sort(
            "n_estimators", "max_depth").collect()] for name, table in (("plain", rows), ("moved", moved)))
    assert got == [(2, 1, n_train, 1.0, True, 1.0), (2, 2, n_train, 1.0, False, None),
                   (3, 1, n_train, 1.0, False, None), (3, 2, n_train, 1.0, False, None)]
    assert [r[:5] for r in other] == [r[:5] for r in got] and other[0][5] == 0.0
    assert len(classify.load_model(spark, f"{scratch_dir}/models", models.MODEL_NAME).trees) == 2


def test_forests_fitted_at_once_are_validated_as_one_by_one(spark):
    rows = [(i, [float(i % 3 == j) * 9 + i % 5 for j in range(64)], i % 3) for i in range(240)]
    train = classify.in_stable_order(spark.createDataFrame(rows, "image_id bigint, pixels array<double>, label int")).persist()
    forests = [(2, 1), (3, 4)]
    together = classify.cross_validate(train, forests)
    assert together == [classify.cross_validate(train, [f], at_once=1)[0] for f in forests]
    assert [n for n, _ in together] == [240, 240] and together[1][1] > 200
