"""Data-quality checks on the raw passages: volumes, ids, lateness, repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.defaults import ASSEMBLY_GATE, LOAD_PARTITION_COLUMNS, PLACEHOLDER_VIN
from flowmetrics.functions.dates import event_day, has_clock_time, micros, midnight


def rows_per_load_partition(passages: DataFrame,
                            partition_cols: Sequence[str] = LOAD_PARTITION_COLUMNS) -> DataFrame:
    """Row count of each landing partition (partitions without rows are absent)."""
    return passages.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("n_rows"))


def placeholder_id_rate(passages: DataFrame, id_col: str = "vin",
                        placeholder: str = PLACEHOLDER_VIN) -> DataFrame:
    """Per site, gate and event day: all rows, placeholder ids and null ids."""
    vin = F.col(id_col)
    return (
        passages.withColumn("smon_date", event_day("pass_date"))
        .groupBy("site_code", "genr_door", "smon_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(vin == F.lit(placeholder)).alias("n_placeholder"),
            F.count_if(vin.isNull()).alias("n_null_vin"),
        )
    )


def late_arrivals_by_day(passages: DataFrame, closing_days: int = 2) -> DataFrame:
    """Per event day: rows, rows filed in a later landing partition, rows landed after the day closed.

    A day closes at the midnight that starts day + closing_days + 1, so with
    the default a row is late when it lands more than two days after its day ended.
    """
    d = event_day("pass_date")
    filed = F.make_date("year", "month", "day")
    closes = midnight(F.date_add(d, closing_days + 1))
    return (
        passages.where(F.col("pass_date").isNotNull())
        .groupBy(d.alias("smon_date"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(filed > d).alias("n_later_partition"),
            F.count_if(F.col("load_ts") >= closes).alias("n_after_2_days"),
        )
    )


def exact_repeat_rows(df: DataFrame) -> DataFrame:
    """Rows present more than once, identical in every column, with their copy counts."""
    return (
        df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def distinct_with_copies(df: DataFrame, columns: Sequence[str], out: str = "n_copies") -> DataFrame:
    """One row per distinct value tuple, with the number of rows carrying it."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(out))


def resent_passages(passages: DataFrame, columns: Sequence[str] = ("site_code", "genr_door",
                    "faml_grp_labl", "vin", "pass_date"),
                    partition_cols: Sequence[str] = LOAD_PARTITION_COLUMNS) -> DataFrame:
    """Per landing partition: rows, and rows whose passage was first delivered in an earlier partition.

    A passage is the projected row (landing columns dropped). Most passages
    come once, so rows are dealt out by passage and not counted before: a task
    that reads a large file then holds none of its passages in memory.
    """
    cols = list(columns)
    rows = passages.select(*cols, *partition_cols, F.make_date(*partition_cols).alias("_filed"))
    first = F.min("_filed").over(Window.partitionBy(*cols))
    return rows.withColumn("_first", first).groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_filed") > F.col("_first")).alias("n_resent"))


def vin_kind(id_col: str = "vin", placeholder: str = PLACEHOLDER_VIN, length: int = 17):
    """First defect of a vehicle id: null, placeholder, empty, blank, repeated, padded,
    lower_case, wrong_length; ok otherwise."""
    vin = F.col(id_col)
    trimmed = F.trim(vin)
    return (
        F.when(vin.isNull(), F.lit("null"))
        .when(vin == F.lit(placeholder), F.lit("placeholder"))
        .when(vin == F.lit(""), F.lit("empty"))
        .when(trimmed == F.lit(""), F.lit("blank"))
        .when(vin.rlike(r"^(\S+)( \1)+$"), F.lit("repeated"))
        .when(vin != trimmed, F.lit("padded"))
        .when(vin != F.upper(vin), F.lit("lower_case"))
        .when(F.length(vin) != length, F.lit("wrong_length"))
        .otherwise(F.lit("ok"))
    )


def vin_anomalies(passages: DataFrame, id_col: str = "vin") -> DataFrame:
    """Raw passages and distinct ids per vehicle-id kind (ok or its first defect)."""
    return (passages.select(vin_kind(id_col).alias("kind"), F.col(id_col).alias("_id"))
            .groupBy("kind").agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.count_distinct("_id").alias("n_distinct_ids")))


def double_scans(passages: DataFrame, gap_seconds: int = 60, id_col: str = "vin",
                 placeholder: str = PLACEHOLDER_VIN) -> DataFrame:
    """Per site, gate and day: distinct passages, and those within gap_seconds of the
    previous passage of the same vehicle at the same site and gate.

    Exact repeats are removed first (they are re-deliveries, not scans). Time is
    cut into slots of an hour, or of gap_seconds if that is longer, so that even
    a vehicle seen all day is many small groups. Passages of a slot's last
    gap_seconds also stand in the next slot, where they are compared but not counted.
    """
    if not 0 < gap_seconds < 86_400:
        raise ValueError("gap_seconds must be between 0 and one day")
    gap, length = gap_seconds * 1_000_000, max(gap_seconds, 3600) * 1_000_000
    keys = ["site_code", "genr_door", id_col]
    at, own = F.col("_at"), F.col("_own")
    slots = F.when(at + gap >= own + length, F.array(own, own + length)).otherwise(F.array(own))
    rows = (passages.where((F.col(id_col) != F.lit(placeholder)) & F.col("pass_date").isNotNull())
            .select(*keys, F.to_date("pass_date").alias("smon_date"), micros("pass_date").alias("_at"))
            .withColumn("_own", at - F.pmod(at, F.lit(length)))
            .withColumn("_slot", F.explode(slots))
            # Both steps below need the rows of a slot together, so they are dealt out once.
            .repartition(*keys, "_slot").distinct())
    before = F.lag("_at").over(Window.partitionBy(*keys, "_slot").orderBy("_at"))
    return rows.withColumn("_gap", at - before).where("_slot = _own").groupBy("site_code", "genr_door", "smon_date").agg(
        F.count(F.lit(1)).alias("n_passages"),
        F.count_if(F.col("_gap") <= gap).alias("n_double_scans"),
    )


def transit_times(rows: DataFrame, first_gate: str = "GFER", last_gate: str = ASSEMBLY_GATE) -> DataFrame:
    """Vehicles per site, family and day of arrival, with quantiles of their time between two gates.

    Time runs from a vehicle's earliest passage of the first gate to its
    earliest passage of the last gate at or after that. Passages without a time
    or with a reset clock don't count. Of rows at the same time, the smallest
    site and family decide, nulls last.
    """
    rows = rows.where(has_clock_time())
    starts = rows.where(F.col("genr_door") == first_gate).groupBy("vin").agg(F.min("pass_date").alias("began"))
    arrival = F.struct(
        "pass_date", F.isnull("site_code").alias("no_site"), "site_code",
        F.isnull("faml_grp_labl").alias("no_family"), "faml_grp_labl", "smon_date")
    ends = (
        rows.where(F.col("genr_door") == last_gate).join(starts, "vin").where("pass_date >= began")
        .groupBy("vin").agg(F.min(arrival).alias("at"), F.first("began").alias("began")).select("at.*", "began")
        .withColumn("micros", micros("pass_date") - micros("began"))
    )
    return ends.groupBy("site_code", "faml_grp_labl", "smon_date").agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        (F.percentile("micros", 0.5) / 1e6).alias("median_seconds"), (F.percentile("micros", 0.9) / 1e6).alias("p90_seconds"))


def late_revisions(passages: DataFrame, published: DataFrame, gate: str = ASSEMBLY_GATE,
                   placeholder: str = PLACEHOLDER_VIN) -> DataFrame:
    """Groups of published days whose distinct vehicles then and now differ.

    A vehicle counted then if any of its rows had landed by the group's latest
    publication, or by the day's latest one for a group never published.
    """
    vin = F.col("vin")
    units = passages.where(
        (F.col("genr_door") == gate) & F.col("site_code").isNotNull() & F.col("pass_date").isNotNull()
        & vin.isNotNull() & (vin != placeholder)
    ).groupBy("site_code", "faml_grp_labl", F.to_date("pass_date").cast("timestamp_ntz").alias("smon_date"), "vin").agg(
        F.min("load_ts").alias("landed"))
    groups = published.groupBy("site_code", "faml_grp_labl", "smon_date").agg(F.max("published_at").alias("own")).alias("g")
    days = published.groupBy("smon_date").agg(F.max("published_at").alias("latest"))
    same = ((F.col("u.smon_date") == F.col("g.smon_date")) & (F.col("u.site_code") == F.col("g.site_code"))
            & F.col("u.faml_grp_labl").eqNullSafe(F.col("g.faml_grp_labl")))
    dated = units.join(days, "smon_date").alias("u").join(groups, same, "left").select(
        "u.site_code", "u.faml_grp_labl", "u.smon_date", "landed", F.coalesce("own", "latest").alias("published_at"))
    return dated.groupBy("site_code", "faml_grp_labl", "smon_date", "published_at").agg(
        F.count_if(F.col("landed") <= F.col("published_at")).alias("n_vin_then"),
        F.count(F.lit(1)).alias("n_vin_now"),
    ).where("n_vin_then <> n_vin_now")
