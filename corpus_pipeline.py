"""From raw documents to packed training sequences.

Each stage works on all that its predecessor kept: low-quality documents go,
one document of each group of similar ones stays, passages of earlier
documents are cut, documents with benchmark text go, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.llm import contamination, packing, quality, similar, substrings
from flowmetrics.sources.tables import read_table
from flowmetrics.sources.workspace import fresh_dir


#: Rows that Spark hands to Python at once. Web texts can be long, and a worker holds all texts of a batch.
ROWS_AT_ONCE = 1000


def _in_short_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    _in_short_batches(spark)
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    _in_short_batches(spark)
    return similar.one_of_each_group(docs, shingle=5, percent=80)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the passages of earlier ones cut out."""
    _in_short_batches(spark)
    return substrings.remove_repeats(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return contamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of the documents, placed in sequences."""
    _in_short_batches(spark)
    return packing.packed(spark, docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
