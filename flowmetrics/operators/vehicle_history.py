"""Dated history of what partners report about each vehicle, kept up to date as files arrive.

The store holds, per vehicle and report time, the last brand and the last
colour reported then. Files only ever add to it, in any order and any number
of times, and the periods of the vehicles concerned follow from it anew. So an
older file that arrives late corrects periods already stored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.operators.cleaning import drop_placeholder_ids

REPORTED = ("brand", "col")
#: Vehicles are stored in this many parts by id; an update rewrites the parts it concerns.
PARTS = 64


def _reported(text: str) -> Column:
    """Text without surrounding spaces, A to Z in lower case; null if nothing is left."""
    return F.nullif(F.translate(F.trim(text), ascii_uppercase, ascii_lowercase), F.lit(""))


def last_reports(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Per vehicle and file time, the last line with a brand and the last with a colour.

    Columns: part, vin, lm_date, brand, col. The last two are structs that
    start with the line's place, so that the greater of two is the later one.
    """
    times = listing.groupBy(F.col("path").alias("file_path")).agg(F.min("lm_date").alias("lm_date"))
    rows = drop_placeholder_ids(lines).select("vin", "file_path", "line_no", *[_reported(c).alias(c) for c in REPORTED])
    line = F.struct("file_path", "line_no", *REPORTED)
    return rows.join(times, "file_path").groupBy(
        F.pmod(F.xxhash64("vin"), F.lit(PARTS)).cast("int").alias("part"), "vin", "lm_date"
    ).agg(*[F.max(F.when(F.col(c).isNotNull(), line)).alias(c) for c in REPORTED])


def periods(reports: DataFrame) -> DataFrame:
    """Periods in which a vehicle's brand and colour stay the same, from stored `last_reports`.

    A report without a value leaves the earlier one. The last period has no end.
    """
    by_time = Window.partitionBy("vin").orderBy("lm_date")
    merged = reports.groupBy("part", "vin", "lm_date").agg(*[F.max(c)[c].alias(c) for c in REPORTED])
    known = merged.select("part", "vin", "lm_date", *[F.last(c, ignorenulls=True).over(by_time).alias(c) for c in REPORTED])
    state = F.struct(*REPORTED)
    # Before its first report a vehicle has no state, which differs from every state.
    begins = known.withColumn("same", state.eqNullSafe(F.lag(state).over(by_time))).where("NOT same")
    return begins.select("part", "vin", *REPORTED, F.col("lm_date").alias("valid_from"), F.lead("lm_date").over(by_time).alias("valid_to"))


def update_history(lines: DataFrame, listing: DataFrame, store: str) -> DataFrame:
    """Add the lines of further files to the history in the folder `store`, and return the whole history.

    A run that failed can be repeated, since lines that are stored already
    change nothing.
    """
    spark = lines.sparkSession
    new = last_reports(lines, listing)
    new.write.mode("append").partitionBy("part").parquet(f"{store}/reports")
    reports = spark.read.schema(new.schema).parquet(f"{store}/reports")
    touched = [r["part"] for r in new.select("part").distinct().collect()]
    found = periods(reports.where(F.col("part").isin(touched)))
    (found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("part").parquet(f"{store}/periods"))
    return spark.read.schema(found.schema).parquet(f"{store}/periods").drop("part")
