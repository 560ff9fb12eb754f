"""Plans for the scan classifier: split, validation, training, evaluation and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.operators import classify
from flowmetrics.sources.tables import read_table
from flowmetrics.sources.workspace import fresh_dir

MODEL_NAME = "scan_forest"

TRAIN_TEST_SPLIT_SQL = """
SELECT image_id,
       CASE WHEN substr(md5(CAST(image_id AS VARCHAR) || ':0'), 1, 8) < '4ccccccd'
            THEN 'test' ELSE 'train' END AS split
FROM digit_scans
"""


def scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scan table."""
    return read_table(spark, tables_dir, "digit_scans")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side (train or test) of every scan, from its id alone."""
    return scans(spark, tables_dir).select("image_id", classify.split_of().alias("split"))


SCAN_VALIDATION_SQL = """
SELECT image_id, reason FROM (
  SELECT image_id,
         CASE WHEN pixels IS NULL THEN 'null_pixels'
              WHEN len(pixels) <> 64 THEN 'wrong_length'
              WHEN len(list_filter(pixels, lambda v: v IS NULL OR isnan(v))) > 0 THEN 'nan_value'
              WHEN label IS NULL THEN 'no_label' END AS reason
  FROM digit_scans) AS checked
WHERE reason IS NOT NULL
"""


def scan_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans set aside with their reason; the usable ones are written apart."""
    raw = scans(spark, tables_dir)
    out = fresh_dir(spark, "scan-validation")
    rejected = classify.rejected_scans(raw)
    rejected.write.parquet(f"{out}/rejected")
    classify.usable_scans(raw).write.parquet(f"{out}/usable")
    return spark.read.parquet(f"{out}/rejected")


def _usable_with_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.with_split(classify.usable_scans(scans(spark, tables_dir)))


def _fit(spark: SparkSession, tables_dir: str):
    usable = _usable_with_split(spark, tables_dir)
    train = usable.where(F.col("split") == "train")
    return classify.fit_forest(train), usable, train


def forest_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row describing the forest fitted on the usable training scans."""
    model, _, train = _fit(spark, tables_dir)
    return spark.createDataFrame(
        classify.model_summary(model, train.count()),
        "n_trees int, max_tree_depth int, n_features int, n_classes int, n_train_rows bigint")


def forest_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class of every usable test scan."""
    model, usable, _ = _fit(spark, tables_dir)
    test = usable.where(F.col("split") == "test")
    return classify.predict(model, test).select("image_id", "label", "prediction")


def accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test accuracy of the fitted forest with its parameters."""
    model, usable, _ = _fit(spark, tables_dir)
    return classify.accuracy_by_split(classify.predict(model, usable))


def model_save_reload(spark: SparkSession, tables_dir: str, name: str = MODEL_NAME) -> DataFrame:
    """Predictions on usable test scans before saving and after reloading the model."""
    model, usable, _ = _fit(spark, tables_dir)
    registry = fresh_dir(spark, "models")
    classify.save_model(model, registry, name)
    reloaded = classify.load_model(spark, registry, name)
    test = usable.where(F.col("split") == "test").select("image_id", "pixels", "label")
    before = classify.predict(model, test).select("image_id", F.col("prediction").alias("prediction_before"))
    after = classify.predict(reloaded, test).select("image_id", F.col("prediction").alias("prediction_after"))
    return before.join(after, "image_id")


def run_forest_training(spark: SparkSession, scan_table: DataFrame, registry: str,
                        name: str = MODEL_NAME) -> DataFrame:
    """Split usable scans 70/30 by id, fit, save by name, report accuracy per split."""
    usable = classify.with_split(classify.usable_scans(scan_table))
    model = classify.fit_forest(usable.where(F.col("split") == "train"))
    classify.save_model(model, registry, name)
    report = classify.accuracy_by_split(classify.predict(model, usable))
    return report.select("split", "n_rows", "accuracy", "n_estimators", "max_depth")


def forest_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the forest, save it by name under a fresh model folder, and report accuracy per side."""
    return run_forest_training(spark, scans(spark, tables_dir), fresh_dir(spark, "models"))


TUNING_SCHEMA = ("n_estimators int, max_depth int, n_validated bigint, validation_accuracy double, "
                 "chosen boolean, test_accuracy double")


def run_forest_tuning(spark: SparkSession, scan_table: DataFrame, registry: str, report: str,
                      sizes=(10, 30), depths=(5, 10), name: str = MODEL_NAME) -> DataFrame:
    """Compare forests on the training scans, save the best by name, write and return the report.

    Each combination is judged by cross-validation; ties go to fewer trees,
    then to the smaller depth. The test scans are read only once, to report
    the accuracy of the chosen forest.
    """
    usable = classify.with_split(classify.usable_scans(scan_table)).select("image_id", "pixels", "label", "split")
    train = classify.in_stable_order(usable.where("split = 'train'")).persist()
    forests = [(n, depth) for n in sizes for depth in depths]
    tried = [(*forest, *found) for forest, found in zip(forests, classify.cross_validate(train, forests))]
    best = min(tried, key=lambda t: (-t[3], t[0], t[1]))
    model = classify.fit_forest(train, best[0], best[1])
    train.unpersist()
    classify.save_model(model, registry, name)
    rows, correct = classify.predict(model, usable.where("split = 'test'")).agg(
        F.count(F.lit(1)), F.count_if(F.col("prediction") == F.col("label"))).first()
    test_accuracy = correct / rows if rows else None
    spark.createDataFrame(
        [(n, depth, seen, right / seen, (n, depth) == best[:2], test_accuracy if (n, depth) == best[:2] else None)
         for n, depth, seen, right in tried], TUNING_SCHEMA).write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)


def forest_tuning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the size and depth of the scan forest by cross-validation and save the chosen one."""
    return run_forest_tuning(spark, scans(spark, tables_dir), fresh_dir(spark, "models"), fresh_dir(spark, "tuning"))


def run_model_scoring(spark: SparkSession, scan_table: DataFrame, registry: str, target: str,
                      name: str = MODEL_NAME) -> DataFrame:
    """Score every scan with the model saved under the name; write and return the predictions."""
    model = classify.load_model(spark, registry, name)
    scored = classify.predict(model, scan_table.select("image_id", "pixels"))
    scored.select("image_id", "prediction").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def model_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the forest by name, then load it by name and score every scan."""
    registry = fresh_dir(spark, "models")
    table = scans(spark, tables_dir)
    run_forest_training(spark, table, registry)
    return run_model_scoring(spark, table, registry, fresh_dir(spark, "scores"))
