"""Distinct-unit KPIs: the core count of distinct vehicles by any grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.defaults import ASSEMBLY_GATE, KPI_KEYS
from flowmetrics.functions.dates import midnight


def count_distinct_units(df: DataFrame, keys: Sequence[str], id_col: str = "vin",
                         out: str = "n_vin") -> DataFrame:
    """Exact number of distinct ids per group; null keys form groups and a null id counts once.

    Planned as a distinct on (keys, id) followed by a count per key, both
    partially aggregated before their shuffles, so a vehicle present in a
    third of all rows costs one row per task, not one per passage.
    """
    keys = list(keys)
    return (
        df.select(*keys, id_col).distinct()
        .groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    )


def approx_distinct_units(df: DataFrame, keys: Sequence[str], id_col: str = "vin",
                          out: str = "n_vin_est", lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct ids per group with mergeable HLL sketches.

    lg_config_k=12 gives about 1.6% standard error; small groups stay in the
    sketch's exact coupon mode. Repeating rows never changes an estimate.
    Sketches are merged map-side, so only one sketch per group and task is
    shuffled.
    """
    keys = list(keys)
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(id_col), lg_config_k))
        .cast("double").alias(out)
    )


def sketch_input(value: str) -> Column:
    """The value as non-empty text for HLL sketches (null stays null).

    The sketch library skips empty strings, so every value is prefixed with
    one character; the mapping stays one-to-one and empty ids are counted.
    """
    return F.concat(F.lit("#"), F.col(value).cast("string"))


def daily_kpi(standard: DataFrame, keys: Sequence[str] = KPI_KEYS, id_col: str = "vin") -> DataFrame:
    """Published daily KPI: distinct vehicles per site, family and day, day as midnight timestamp."""
    keys = list(keys)
    day = keys[-1]
    kpi = count_distinct_units(standard, keys, id_col)
    return kpi.withColumn(day, midnight(day)).select(*keys, "n_vin")


def kpi_total(kpi: DataFrame, measure: str = "n_vin") -> DataFrame:
    """One row: the number of KPI rows and the sum of their counts (0 when there are none).

    A vehicle counted on two days counts twice, as in the published total.
    """
    return kpi.agg(
        F.count(F.lit(1)).alias("kpi_rows"),
        F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias(f"{measure}_total"),
    )


def sorted_kpi(kpi: DataFrame, keys: Sequence[str] = KPI_KEYS) -> DataFrame:
    """KPI rows in key order, nulls last."""
    return kpi.orderBy(*[F.asc_nulls_last(k) for k in keys])


def gate_daily_kpi(clean: DataFrame) -> DataFrame:
    """Distinct vehicles per site, gate and day."""
    return count_distinct_units(clean, ["site_code", "genr_door", "smon_date"])


def monthly_family_kpi(clean: DataFrame, gate: str = ASSEMBLY_GATE) -> DataFrame:
    """Distinct vehicles per site, family and calendar month at one gate."""
    rows = clean.where((F.col("genr_door") == gate) & F.col("smon_date").isNotNull())
    rows = rows.withColumn("month", F.trunc("smon_date", "month"))
    return count_distinct_units(rows, ["site_code", "faml_grp_labl", "month"])


def top_k_groups(kpi: DataFrame, k: int, measure: str = "n_vin",
                 keys: Sequence[str] = KPI_KEYS, rank_col: str = "rank") -> DataFrame:
    """The k groups with the largest measure, ties by keys ascending with nulls last.

    Planned as TakeOrderedAndProject (per-task top k, then a merge of k rows
    per task); the rank window then runs over those k rows only.
    """
    order = [F.desc(measure)] + [F.asc_nulls_last(c) for c in keys]
    top = kpi.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), *keys, measure
    )
