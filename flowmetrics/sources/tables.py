"""Reading the input tables of a table folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table's Parquet dataset in a table folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
