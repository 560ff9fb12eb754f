"""Published KPI table: latest-row view, in-place merge of recomputed days, and diff."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.defaults import KPI_KEYS
from flowmetrics.sources.workspace import shared_root

DAY_PARTITION = "publish_day"


def latest_published(published: DataFrame, keys: Sequence[str] = KPI_KEYS) -> DataFrame:
    """Per key, the row with the latest published_at (ties to the larger n_vin).

    A struct max in one partially aggregated pass; no sort or window.
    """
    keys = list(keys)
    best = published.groupBy(*keys).agg(F.max(F.struct("published_at", "n_vin")).alias("_b"))
    return best.select(*keys, F.col("_b.n_vin").alias("n_vin"), F.col("_b.published_at").alias("published_at"))


def _with_day_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY_PARTITION, F.date_format("smon_date", "yyyy-MM-dd"))


def create_published_table(published: DataFrame, path: str) -> None:
    """Store a published KPI extract as a table partitioned by day."""
    (_with_day_partition(published.select(*KPI_KEYS, "n_vin", "published_at"))
        .write.mode("errorifexists").partitionBy(DAY_PARTITION).parquet(path))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The published table as readers see it: the latest row per key."""
    return latest_published(spark.read.parquet(path).drop(DAY_PARTITION))


def merge_daily_kpi(new_kpi: DataFrame, path: str, run_time: datetime) -> None:
    """Replace every recomputed day of the published table in place; other days stay untouched.

    Dynamic partition overwrite rewrites only the day partitions present in
    the new rows, so a rerun is idempotent and untouched days are never read
    or rewritten.
    """
    stamped = new_kpi.select(*KPI_KEYS, "n_vin").withColumn(
        "published_at", F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz"))
    (_with_day_partition(stamped).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY_PARTITION).parquet(path))


def kpi_diff(computed: DataFrame, published: DataFrame) -> DataFrame:
    """Changed, new and dropped KPI groups on the days both sides cover.

    The computed counts are written to the checkpoint folder once, as they are
    small and used twice. Both sides are first cut to the common days; the full
    outer join then matches null families to null families.
    """
    shared_root(computed.sparkSession)
    computed = computed.checkpoint()
    pub = latest_published(published)
    days = computed.select("smon_date").distinct().join(
        pub.select("smon_date").distinct(), "smon_date")
    c = computed.join(days, "smon_date", "left_semi").alias("c")
    p = pub.join(days, "smon_date", "left_semi").alias("p")
    cond = ((F.col("c.site_code").eqNullSafe(F.col("p.site_code")))
            & (F.col("c.faml_grp_labl").eqNullSafe(F.col("p.faml_grp_labl")))
            & (F.col("c.smon_date") == F.col("p.smon_date")))
    joined = c.join(p, cond, "full")
    in_c = F.col("c.smon_date").isNotNull()
    in_p = F.col("p.smon_date").isNotNull()
    status = (F.when(in_c & in_p, F.lit("changed"))
              .when(in_c, F.lit("new")).otherwise(F.lit("dropped")))
    return joined.where(~F.col("c.n_vin").eqNullSafe(F.col("p.n_vin"))).select(
        F.when(in_c, F.col("c.site_code")).otherwise(F.col("p.site_code")).alias("site_code"),
        F.when(in_c, F.col("c.faml_grp_labl")).otherwise(F.col("p.faml_grp_labl")).alias("faml_grp_labl"),
        F.coalesce(F.col("c.smon_date"), F.col("p.smon_date")).alias("smon_date"),
        status.alias("status"),
        F.col("p.n_vin").alias("published_n_vin"),
        F.col("c.n_vin").alias("computed_n_vin"),
    )
