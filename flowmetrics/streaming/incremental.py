"""Incremental versions of the landing ingestion, the cleaning and the daily KPI.

Each job is a Structured Streaming query over a landing directory with a
checkpoint, run with `availableNow` so a scheduled run processes what has
arrived and stops. Progress lives in the checkpoint; the state that must
outlive a batch (rows already appended, distinct vehicles per day) lives in
tables on shared storage, partitioned by day, and every micro-batch writes
idempotently, so a batch replayed after a failure or restart adds nothing
twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowmetrics.defaults import ASSEMBLY_GATE, CLEAN_COLUMNS, PLACEHOLDER_VIN
from flowmetrics.functions.dates import event_day, midnight
from flowmetrics.functions.text import file_name
from flowmetrics.operators.cleaning import drop_placeholder_ids
from flowmetrics.operators.kpis import count_distinct_units

PASSAGE_SCHEMA = ("site_code string, genr_door string, faml_grp_labl string, vin string, "
                  "pass_date timestamp_ntz, load_ts timestamp_ntz, year int, month int, day int")
LATE_SCHEMA = PASSAGE_SCHEMA + ", smon_date date, batch_id bigint"
LINE_SCHEMA = ("file_path string, line_no int, vin string, brand string, "
               "col string, odometer string")
PARTNER_CSV_SCHEMA = "vin string, brand string, col string, odometer string"

DAY_KEY = "day_key"
KEY_PART = "key_part"

# Rows without a day, or with that of a reset clock, arrive for ever. Their days
# are stored in this many parts by key, so that a batch reads back only its own.
ENDLESS_DAYS = (None, "1970-01-01")
ENDLESS_DAY_PARTS = 32

UNIT_KEYS = ("site_code", "faml_grp_labl", "smon_date", "vin")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def _stream(spark: SparkSession, source_dir: str, schema: str,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _day_key(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def _days_filter(days: Sequence[str | None]) -> Column:
    known = [d for d in days if d is not None]
    cond = F.col(DAY_KEY).isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(DAY_KEY).isNull()
    return cond


def append_new_rows(rows: DataFrame, path: str, keys: Sequence[str]) -> list[str | None]:
    """Append the rows not already in the day-partitioned table at path (null-safe keys).

    Only the partitions the rows touch are read: whole days, and of the days
    that never end the parts that hold the rows' keys. So the cost follows the
    batch, not the table. Returns the touched day keys.
    """
    spark = rows.sparkSession
    part = F.when(_days_filter(ENDLESS_DAYS), F.pmod(F.xxhash64(*keys), F.lit(ENDLESS_DAY_PARTS))).otherwise(0)
    rows = rows.withColumn(KEY_PART, part.cast("int"))
    parts: dict[str | None, list[int]] = {}
    for day, number in rows.select(DAY_KEY, KEY_PART).distinct().collect():
        parts.setdefault(day, []).append(number)
    if not parts:
        return []
    days, new = list(parts), rows
    if path_exists(spark, path):
        touched = _days_filter([d for d in days if d not in ENDLESS_DAYS])
        for day in set(days) & set(ENDLESS_DAYS):
            touched = touched | (_days_filter([day]) & F.col(KEY_PART).isin(parts[day]))
        existing = spark.read.schema(rows.schema).parquet(path).where(touched).select(*keys, DAY_KEY)
        cond = [F.col(f"b.{k}").eqNullSafe(F.col(f"e.{k}")) for k in (*keys, DAY_KEY)]
        new = rows.alias("b").join(existing.alias("e"), cond, "left_anti")
    new.write.mode("append").partitionBy(DAY_KEY, KEY_PART).parquet(path)
    return days


# --- incremental file ingestion ------------------------------------------------

def eligible_partner_file(path_col: str = "file_path", name_pattern: str = r"[.]csv$") -> Column:
    """Files whose name is not hidden (no leading `.` or `_`) and matches the pattern."""
    name = file_name(path_col)
    return ~name.startswith(".") & ~name.startswith("_") & name.rlike(name_pattern)


def start_line_ingest(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                      name_pattern: str = r"[.]csv$",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every newly arrived partner line of eligible files to the target, exactly once.

    The file sink's commit log and the checkpoint make each arrived file
    count once across runs and restarts.
    """
    lines = _stream(spark, source_dir, LINE_SCHEMA, max_files_per_trigger)
    eligible = lines.where(eligible_partner_file("file_path", name_pattern))
    return (eligible.writeStream.format("parquet")
            .option("path", target).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_csv_ingest(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                     schema: str = PARTNER_CSV_SCHEMA) -> StreamingQuery:
    """Append the lines of newly arrived partner CSV files (`*.csv`, with a header) to the target.

    Hidden files (leading `.` or `_`) are skipped by the file source; each
    line carries the path of its file.
    """
    lines = (spark.readStream.schema(schema)
             .option("header", True)
             .option("pathGlobFilter", "*.csv")
             .option("recursiveFileLookup", True)
             .option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False)
             .csv(landing_dir)
             .withColumn("file_path", F.col("_metadata.file_path")))
    return (lines.writeStream.format("parquet")
            .option("path", target).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# --- incremental cleaning ------------------------------------------------------

def start_clean_stream(spark: SparkSession, source_dir: str, standard_path: str, checkpoint: str,
                       placeholder: str = PLACEHOLDER_VIN,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean passages as they land and append each distinct projected row once, ever.

    Copies re-sent days later are found by an anti join against the
    standard layer's partitions for the batch's days.
    """
    stream = _stream(spark, source_dir, PASSAGE_SCHEMA, max_files_per_trigger)
    cleaned = drop_placeholder_ids(stream.select(*CLEAN_COLUMNS), "vin", placeholder)
    cleaned = cleaned.withColumn("smon_date", event_day("pass_date")).withColumn(
        DAY_KEY, _day_key("smon_date"))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct().persist()
        append_new_rows(rows, standard_path, CLEAN_COLUMNS)
        rows.unpersist()

    return (cleaned.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_standard_layer(spark: SparkSession, standard_path: str) -> DataFrame:
    """The standard layer written by the cleaning stream."""
    return spark.read.parquet(standard_path).select(*CLEAN_COLUMNS, "smon_date")


# --- incremental daily KPI -----------------------------------------------------

def start_daily_kpi_stream(spark: SparkSession, source_dir: str, state_root: str, checkpoint: str,
                           gate: str = ASSEMBLY_GATE, closing_days: int = 2,
                           placeholder: str = PLACEHOLDER_VIN,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep distinct vehicles per site, family and day as passages land; close days.

    A row counts when it lands before the midnight starting day +
    closing_days + 1; later rows go to the `late` side table. Counted
    vehicles are kept once per (site, family, day) in the `units` table.
    When the largest load time seen passes a day's closing time, that day's
    counts are written to the `kpi` table (and rewritten if a counted row of
    a closed day still arrives).
    """
    stream = _stream(spark, source_dir, PASSAGE_SCHEMA, max_files_per_trigger)
    vin = F.col("vin")
    rows = stream.where(
        (F.col("genr_door") == F.lit(gate)) & vin.isNotNull() & (vin != F.lit(placeholder))
        & F.col("pass_date").isNotNull()
    ).withColumn("smon_date", event_day("pass_date"))
    rows = rows.withColumn("_late", F.col("load_ts") >= midnight(F.date_add("smon_date", closing_days + 1)))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        late = batch.where("_late").drop("_late").withColumn("batch_id", F.lit(batch_id))
        (late.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(f"{state_root}/late"))
        units = (batch.where(~F.col("_late")).select(*UNIT_KEYS).distinct()
                 .withColumn(DAY_KEY, _day_key("smon_date")))
        touched = append_new_rows(units, f"{state_root}/units", UNIT_KEYS)
        progress = batch.agg(F.max("load_ts").alias("max_load_ts")).withColumn("batch_id", F.lit(batch_id))
        (progress.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(f"{state_root}/progress"))
        batch.unpersist()
        _emit_closed_days(spark, state_root, closing_days, touched)

    return (rows.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _emit_closed_days(spark: SparkSession, state_root: str, closing_days: int,
                      touched: Sequence[str | None]) -> None:
    """Write the counts of newly closed days, and of closed days that gained vehicles.

    Days seen so far are kept in a small `days` table (one row per day), so
    a batch never rescans the vehicles of days it did not touch.
    """
    units_path, kpi_path, days_path = (f"{state_root}/units", f"{state_root}/kpi",
                                       f"{state_root}/days")
    if touched:
        new_days = spark.createDataFrame([(d,) for d in touched], f"{DAY_KEY} string")
        if path_exists(spark, days_path):
            new_days = new_days.join(spark.read.parquet(days_path), DAY_KEY, "left_anti")
        new_days.write.mode("append").parquet(days_path)
    if not path_exists(spark, days_path):
        return
    seen = spark.read.parquet(f"{state_root}/progress").agg(F.max("max_load_ts")).first()[0]
    if seen is None:
        return
    last_closed = F.date_sub(F.to_date(F.lit(seen.isoformat(sep=" ")).cast("timestamp_ntz")),
                             closing_days + 1)
    closed = spark.read.parquet(days_path).where(F.to_date(DAY_KEY) <= last_closed)
    emitted = (spark.read.parquet(kpi_path).select(DAY_KEY).distinct()
               if path_exists(spark, kpi_path) else None)
    fresh = closed if emitted is None else closed.join(emitted, DAY_KEY, "left_anti")
    todo = {r[0] for r in fresh.collect()}
    todo |= {r[0] for r in closed.where(_days_filter(list(touched))).collect()}
    if not todo:
        return
    units = spark.read.parquet(units_path).where(_days_filter(sorted(todo, key=str)))
    kpi = count_distinct_units(units, ["site_code", "faml_grp_labl", "smon_date", DAY_KEY])
    (kpi.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY_KEY).parquet(kpi_path))


def daily_kpi_state(spark: SparkSession, state_root: str) -> DataFrame:
    """Distinct vehicles per site, family and day over every counted row so far (open days included)."""
    units = spark.read.parquet(f"{state_root}/units")
    return count_distinct_units(units, ["site_code", "faml_grp_labl", "smon_date"])


def closed_days_kpi(spark: SparkSession, state_root: str) -> DataFrame:
    """The counts emitted for closed days."""
    return spark.read.parquet(f"{state_root}/kpi").drop(DAY_KEY)


def late_rows(spark: SparkSession, state_root: str) -> DataFrame:
    """Rows that arrived after their day had closed; none if no row was ever late."""
    return spark.read.schema(LATE_SCHEMA).parquet(f"{state_root}/late")
