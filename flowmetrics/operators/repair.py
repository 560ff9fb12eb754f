"""Repair of raw passages before any counting: one way of writing, gaps filled, useless rows set aside."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.defaults import CLEAN_COLUMNS
from flowmetrics.functions.dates import event_day, has_clock_time

VEHICLE_ID = r"\A[A-Z0-9]{17}\z"
#: Columns whose gaps other passages of the same vehicle can fill.
FILLED = ("site_code", "faml_grp_labl")


def one_writing(text: Column | str) -> Column:
    """Text without surrounding spaces, a to z in upper case; null if nothing is left."""
    trimmed = F.trim(text)
    # Upper case also changes other letters, but takes a fraction of the time where there are none.
    plain = F.octet_length(text) == F.char_length(text)
    upper = F.when(plain, F.upper(trimmed)).otherwise(F.translate(trimmed, ascii_lowercase, ascii_uppercase))
    return F.when(F.length(trimmed) > 0, upper)


def single_id(text: Column) -> Column:
    """A vehicle id written several times in one text, separated by spaces, as that id."""
    different = F.array_distinct(F.split(text, " +"))
    return F.when(F.contains(text, F.lit(" ")) & (F.size(different) == 1), different[0]).otherwise(text)


def with_repairs(passages: DataFrame) -> DataFrame:
    """Each row as it came (`raw`), its repaired columns, and the first `reason` to reject it (null: usable)."""
    repaired = {c: one_writing(c) for c in ("site_code", "genr_door", "faml_grp_labl")}
    repaired |= {"vin": single_id(one_writing("vin")), "pass_date": F.col("pass_date")}
    rows = passages.select(F.struct("*").alias("raw"), *[repaired[c].alias(c) for c in CLEAN_COLUMNS])
    reason = (
        F.when(~F.coalesce(F.col("vin").rlike(VEHICLE_ID), F.lit(False)), "vehicle id")
        .when(F.col("genr_door").isNull(), "no gate")
        .when(~F.coalesce(has_clock_time(), F.lit(False)), "no time")
    )
    return rows.withColumn("reason", reason)


def rejected_passages(passages: DataFrame) -> DataFrame:
    """Rows that can't be used, unchanged, with the reason in `reject_reason`."""
    return with_repairs(passages).where("reason IS NOT NULL").select("raw.*", F.col("reason").alias("reject_reason"))


def repair_passages(passages: DataFrame) -> DataFrame:
    """Usable passages, written one way, each distinct one once, with its day.

    A missing site or family is filled in if all other usable passages of the
    vehicle name the same one. Only rows with a gap are joined with what their
    vehicle's passages say, so a vehicle seen very often is no burden. What they
    say is made distinct first: least and greatest texts are found by sorting,
    which then meets few rows.
    Repairing the result again changes nothing.
    """
    rows = with_repairs(passages).where("reason IS NULL").select(*CLEAN_COLUMNS)
    has_gap = F.greatest(*[F.col(c).isNull() for c in FILLED])
    # Spark leaves out a distinct right below a least or greatest value, but not below a repartition.
    said = rows.select("vin", *FILLED).distinct().repartition("vin")
    named = said.groupBy("vin").agg(*[F.when(F.min(c) == F.max(c), F.min(c)).alias(f"only_{c}") for c in FILLED])
    filled = rows.where(has_gap).distinct().join(named, "vin").select(
        *[F.coalesce(c, f"only_{c}").alias(c) if c in FILLED else F.col(c) for c in CLEAN_COLUMNS])
    return rows.where(~has_gap).unionByName(filled).distinct().withColumn("smon_date", event_day("pass_date"))
