"""Declarative extraction scopes (perimeters) over the raw passages."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.defaults import (
    ASSEMBLY_GATE, DEFAULT_END, DEFAULT_SITES, DEFAULT_START, LOAD_PARTITION_COLUMNS,
    PLACEHOLDER_VIN, STANDARD_COLUMNS,
)
from flowmetrics.functions.dates import (
    day_bound, landed_on_or_after, midnight, parse_day, parse_day_text,
)


@dataclass(frozen=True)
class Perimeter:
    """Sites, one gate, a half-open day range [start, end) and the columns to keep.

    `sites=None` means every non-null site. Equality is exact and
    case-sensitive; a null in a tested column fails the test.
    """

    sites: tuple[str, ...] | None = DEFAULT_SITES
    gate: str = ASSEMBLY_GATE
    start: date | None = DEFAULT_START
    end: date | None = DEFAULT_END
    columns: tuple[str, ...] = STANDARD_COLUMNS

    def selects_nothing(self) -> bool:
        return (
            (self.sites is not None and len(self.sites) == 0)
            or self.start is None or self.end is None or self.start >= self.end
        )

    def predicate(self, df: DataFrame, site_col: str = "site_code",
                  gate_col: str = "genr_door", time_col: str = "pass_date",
                  prune_landing: bool = False) -> Column:
        """Row filter on the raw columns, with literals typed like the columns.

        `prune_landing` is for tables whose rows never land before they pass:
        when such a table carries its landing partition columns, partitions
        before the range start are skipped at the scan. Late rows still count.
        """
        if self.selects_nothing():
            return F.lit(False)
        site = F.col(site_col)
        site_test = site.isNotNull() if self.sites is None else site.isin(list(self.sites))
        t_type = df.schema[time_col].dataType
        cond = (
            site_test
            & (F.col(gate_col) == F.lit(self.gate))
            & (F.col(time_col) >= day_bound(self.start, t_type))
            & (F.col(time_col) < day_bound(self.end, t_type))
        )
        if prune_landing and set(LOAD_PARTITION_COLUMNS) <= set(df.columns):
            cond = cond & landed_on_or_after(self.start)
        return cond


def perimeter_from_row(row) -> Perimeter:
    """Perimeter from a `perimeters` table row (dates as yyyy-MM-dd or dd/MM/yy)."""
    return Perimeter(
        sites=tuple(row["site_codes"] or ()),
        gate=row["genr_door"],
        start=parse_day_text(row["start_date"]),
        end=parse_day_text(row["end_date"]),
        columns=tuple(row["columns"]),
    )


def load_perimeter(perimeters: DataFrame, perimeter_id: int) -> Perimeter:
    """Fetch one declared perimeter (a single configuration row)."""
    rows = perimeters.where(F.col("perimeter_id") == perimeter_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"perimeter {perimeter_id} is not declared exactly once")
    return perimeter_from_row(rows[0])


def extract(passages: DataFrame, perimeter: Perimeter, prune_landing: bool = False) -> DataFrame:
    """Rows in scope, only the perimeter's columns in its order; nothing cleaned."""
    scope = perimeter.predicate(passages, prune_landing=prune_landing)
    return passages.where(scope).select(*perimeter.columns)


def perimeter_bounds(perimeters: DataFrame) -> DataFrame:
    """Parsed day bounds of every perimeter, and whether the range selects anything."""
    start = parse_day("start_date")
    end = parse_day("end_date")
    return perimeters.select(
        "perimeter_id",
        start.alias("start_day"),
        end.alias("end_day"),
        F.coalesce(start < end, F.lit(False)).alias("usable"),
    )


def multi_perimeter_counts(passages: DataFrame, perimeters: DataFrame,
                           id_col: str = "vin", placeholder: str = PLACEHOLDER_VIN,
                           prune_landing: bool = False) -> DataFrame:
    """Rows in scope and distinct vehicles for every perimeter, in one scan of passages.

    Each perimeter is exploded to one (site, gate, range) row per site and
    joined to the passages on (site, gate) with the range as a join filter.
    With `prune_landing`, for tables whose rows never land before they pass,
    partitions before the earliest range start are skipped at the scan. The
    scope table is a declaration, so Spark broadcasts it by its size in bytes;
    were it ever too large, adaptive execution splits a hot site. Vehicles are counted by a partial-aggregated
    distinct on (perimeter, vin).
    """
    start = parse_day("start_date")
    end = parse_day("end_date")
    scopes = perimeters.where(start < end).select(
        "perimeter_id",
        F.explode(F.array_distinct("site_codes")).alias("_site"),
        F.col("genr_door").alias("_gate"),
        midnight(start).alias("_lo"),
        midnight(end).alias("_hi"),
    )
    rows = passages
    if prune_landing and set(LOAD_PARTITION_COLUMNS) <= set(passages.columns):
        earliest = scopes.agg(F.min("_lo")).first()[0]
        if earliest is None:
            rows = passages.where(F.lit(False))
        else:
            rows = passages.where(landed_on_or_after(earliest.date()))
    scoped = rows.select("site_code", "genr_door", "pass_date", id_col).join(
        scopes,
        (F.col("site_code") == F.col("_site"))
        & (F.col("genr_door") == F.col("_gate"))
        & (F.col("pass_date") >= F.col("_lo"))
        & (F.col("pass_date") < F.col("_hi")),
    )
    per_vehicle = scoped.groupBy("perimeter_id", id_col).agg(F.count(F.lit(1)).alias("_n"))
    valid = F.col(id_col).isNotNull() & (F.col(id_col) != F.lit(placeholder))
    counts = per_vehicle.groupBy("perimeter_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count_if(valid).alias("n_vehicles"),
    )
    return (
        perimeters.select("perimeter_id", "perimeter_name")
        .join(counts, "perimeter_id", "left")
        .select(
            "perimeter_id", "perimeter_name",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_vehicles", F.lit(0)).cast("bigint").alias("n_vehicles"),
        )
    )
