"""Cleaning of raw passages: placeholder ids, exact repeats, event day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.defaults import CLEAN_COLUMNS, PLACEHOLDER_VIN
from flowmetrics.functions.dates import event_day


def drop_placeholder_ids(df: DataFrame, id_col: str = "vin",
                         placeholder: str = PLACEHOLDER_VIN) -> DataFrame:
    """Drop rows whose id is null or exactly the placeholder; other blanks stay."""
    return df.where(F.col(id_col) != F.lit(placeholder))


def valid_rows(df: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS, id_col: str = "vin",
               time_col: str = "pass_date", day_col: str = "smon_date",
               placeholder: str = PLACEHOLDER_VIN) -> DataFrame:
    """Cleaning without the repeat removal: project, drop bad ids, add the day.

    Enough in front of distinct counts and sketches, which ignore repeats
    anyway; skipping the distinct saves a full shuffle of the rows.
    """
    return (drop_placeholder_ids(df.select(*columns), id_col, placeholder)
            .withColumn(day_col, event_day(time_col)))


def clean(df: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS, id_col: str = "vin",
          time_col: str = "pass_date", day_col: str = "smon_date",
          placeholder: str = PLACEHOLDER_VIN) -> DataFrame:
    """Project, drop bad ids, keep one row per distinct projected row, add the day.

    Projection comes first so rows that differ only in landing columns
    (re-sent copies) collapse. The distinct is one shuffle, combined map-side
    so exact repeats never cross the network twice. Cleaning is idempotent.
    """
    return (
        drop_placeholder_ids(df.select(*columns), id_col, placeholder)
        .distinct()
        .withColumn(day_col, event_day(time_col))
    )
