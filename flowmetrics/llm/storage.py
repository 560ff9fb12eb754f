"""Intermediate tables of operators that work in rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(table: DataFrame) -> DataFrame:
    """Checkpoint a table and delete the shuffle files that led to it, so that rounds don't pile them up."""
    result = table.checkpoint()
    table._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return result
