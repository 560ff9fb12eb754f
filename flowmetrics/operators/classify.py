"""Scan classification with an MLlib random forest: split, validation, fit, predict, score.

Training and scoring are distributed MLlib jobs over the scan table; the
feature arrays are turned into vectors with a native expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A row is on the test side when the first 8 hex digits of md5("<id>:0")
# sort below this value, which selects 30% of the hash space.
TEST_SHARE_BOUND = "4ccccccd"
SPLIT_SALT = ":0"

N_ESTIMATORS = 10
MAX_DEPTH = 10
SEED = 0


def split_of(id_col: str = "image_id") -> Column:
    """`test` or `train`, from the id alone: stable across partitionings and runs."""
    digest = F.substring(F.md5(F.concat(F.col(id_col).cast("string"), F.lit(SPLIT_SALT))), 1, 8)
    return F.when(digest < F.lit(TEST_SHARE_BOUND), F.lit("test")).otherwise(F.lit("train"))


def with_split(df: DataFrame, id_col: str = "image_id") -> DataFrame:
    """Add the `split` column (train or test) decided by each row's id."""
    return df.withColumn("split", split_of(id_col))


def rejection_reason(features: str = "pixels", label: str = "label",
                     n_features: int = 64) -> Column:
    """First reason a scan cannot be used: null_pixels, wrong_length, nan_value, no_label."""
    px = F.col(features)
    bad_value = F.exists(px, lambda v: v.isNull() | F.isnan(v))
    return (
        F.when(px.isNull(), F.lit("null_pixels"))
        .when(F.size(px) != n_features, F.lit("wrong_length"))
        .when(bad_value, F.lit("nan_value"))
        .when(F.col(label).isNull(), F.lit("no_label"))
    )


def rejected_scans(df: DataFrame, id_col: str = "image_id") -> DataFrame:
    """Scans that cannot be used for training, with the reason."""
    return (df.select(id_col, rejection_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def usable_scans(df: DataFrame) -> DataFrame:
    """Scans with a label and exactly 64 finite pixel values."""
    return df.where(rejection_reason().isNull())


def scorable(features: str = "pixels", n_features: int = 64) -> Column:
    """True when the pixels can be fed to the model (the label is not needed)."""
    px = F.col(features)
    usable = (F.size(px) == n_features) & ~F.exists(px, lambda v: v.isNull() | F.isnan(v))
    return px.isNotNull() & F.coalesce(usable, F.lit(False))


def _features(df: DataFrame, features: str = "pixels") -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col(features).cast("array<double>")))


def fit_forest(train: DataFrame, n_estimators: int = N_ESTIMATORS, max_depth: int = MAX_DEPTH,
               seed: int = SEED, label: str = "label") -> RandomForestClassificationModel:
    """Fit a multiclass random forest (sqrt features per split) on usable training rows."""
    data = _features(train).withColumn("_label", F.col(label).cast("double"))
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="_label", predictionCol="prediction",
        numTrees=n_estimators, maxDepth=max_depth, seed=seed,
        featureSubsetStrategy="sqrt", impurity="gini")
    return forest.fit(data)


def predict(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Input rows with an integer `prediction`; rows that cannot be scored get null."""
    ok = scorable()
    scored = model.transform(_features(df.where(ok)))
    scored = scored.withColumn("prediction", F.col("prediction").cast("int")).drop(
        "features", "rawPrediction", "probability")
    rest = df.where(~ok).withColumn("prediction", F.lit(None).cast("int"))
    return scored.unionByName(rest)


def in_stable_order(df: DataFrame, id_col: str = "image_id", rows_per_part: int = 50_000) -> DataFrame:
    """The rows dealt and sorted by their own values, so that a fit on them does not
    depend on how, or beside which other rows, they were stored."""
    parts = df.count() // rows_per_part + 1
    return df.repartition(parts, id_col).sortWithinPartitions(id_col, *[c for c in df.columns if c != id_col])


def cross_validate(train: DataFrame, forests: Sequence[tuple[int, int]], seed: int = SEED, folds: int = 3,
                   id_col: str = "image_id", label: str = "label", at_once: int = 4) -> list[tuple[int, int]]:
    """For each (trees, depth): rows predicted by a forest not fitted on them, and how many were right.

    A row's fold follows from its id, so copies under one id stay together.
    Up to `at_once` forests are fitted at the same time.
    """
    fold = F.crc32(F.col(id_col).cast("string")) % folds

    def validated(tried: tuple[tuple[int, int], int]) -> tuple[int, int]:
        (n_estimators, max_depth), held_out = tried
        model = fit_forest(train.where(fold != held_out), n_estimators, max_depth, seed, label)
        return tuple(predict(model, train.where(fold == held_out)).agg(
            F.count(F.lit(1)), F.count_if(F.col("prediction") == F.col(label))).first())

    with ThreadPool(at_once) as pool:
        found = pool.map(inheritable_thread_target(train.sparkSession)(validated), product(forests, range(folds)), chunksize=1)
    return [tuple(map(sum, zip(*found[i : i + folds]))) for i in range(0, len(found), folds)]


def model_summary(model: RandomForestClassificationModel, n_train_rows: int) -> list[tuple]:
    """(n_trees, max_tree_depth, n_features, n_classes, n_train_rows) of a fitted forest."""
    depth = max((t.depth for t in model.trees), default=0)
    return [(len(model.trees), depth, model.numFeatures, model.numClasses, n_train_rows)]


def accuracy_by_split(predictions: DataFrame, n_estimators: int = N_ESTIMATORS,
                      max_depth: int = MAX_DEPTH, label: str = "label") -> DataFrame:
    """Rows, correct predictions and accuracy per split, with the forest parameters."""
    correct = (F.col("prediction") == F.col(label)).cast("int")
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(correct), F.lit(0)).cast("bigint").alias("n_correct"),
    ).select(
        "split", "n_rows", "n_correct",
        (F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
        F.lit(n_estimators).cast("int").alias("n_estimators"),
        F.lit(max_depth).cast("int").alias("max_depth"),
    )


def save_model(model: RandomForestClassificationModel, registry: str, name: str) -> str:
    """Save under `<registry>/<name>`, replacing an older model of that name."""
    path = f"{registry.rstrip('/')}/{name}"
    model.write().overwrite().save(path)
    return path


def load_model(spark, registry: str, name: str) -> RandomForestClassificationModel:
    """Load a model saved by name; a name never saved raises FileNotFoundError."""
    path = f"{registry.rstrip('/')}/{name}"
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        raise FileNotFoundError(f"no model saved under {name!r}")
    return RandomForestClassificationModel.load(path)
