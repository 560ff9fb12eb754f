"""End-to-end jobs: the daily KPI pipeline (ingestion, transformation, publication),
publication of the KPI table, pseudonymisation and the profile report.

Every job takes its input tables and output locations as arguments, lets
errors propagate (a failed stage stops the run before any later stage) and
replaces its outputs on a rerun, so rerunning after a stop gives the same
result as one clean run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.defaults import (
    DEFAULT_HASH_KEY, KPI_KEYS, KPI_TABLE, STANDARD_LAYER_FILES,
)
from flowmetrics.operators import cleaning, kpis, perimeter, privacy, profiling, publishing
from flowmetrics.operators.perimeter import Perimeter
from flowmetrics.plans.passages import SPAN_KPI_SQL, span_kpi
from flowmetrics.sources import database, files
from flowmetrics.sources.tables import read_table, table_path
from flowmetrics.sources.workspace import fresh_dir

KPI_SCHEMA = "site_code string, faml_grp_labl string, smon_date timestamp_ntz, n_vin bigint"

# Run date of the registered pipeline run: the day after the default perimeter ends.
DEFAULT_RUN_DATE = date(2025, 9, 22)

STAGES = ("ingestion", "transformation", "exposition")


@dataclass(frozen=True)
class PipelineLayout:
    """Where the daily KPI pipeline reads and writes."""

    raw: str
    root: str

    @property
    def standard(self) -> str:
        return f"{self.root}/standard"

    @property
    def kpi_csv(self) -> str:
        return f"{self.root}/kpi/{KPI_TABLE}.csv"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"


def read_layer(spark: SparkSession, layout: PipelineLayout, layer: str = "raw",
               scope: Perimeter | None = Perimeter(), preprocessing: bool = True) -> DataFrame:
    """Read a pipeline layer: `raw` applies the perimeter and, optionally, the
    cleaning; `standard` is read as written; any other layer raises."""
    if layer == "standard":
        return spark.read.parquet(layout.standard)
    if layer != "raw":
        raise ValueError(f"unknown layer {layer!r}; expected 'raw' or 'standard'")
    raw = spark.read.parquet(layout.raw)
    if scope is None:
        return cleaning.clean(raw) if preprocessing else raw
    rows = perimeter.extract(raw, scope)
    return cleaning.clean(rows, columns=scope.columns) if preprocessing else rows


# --- ingestion ----------------------------------------------------------------

INGESTION_JOB_SQL = """
SELECT DISTINCT site_code, faml_grp_labl, vin, pass_date, CAST(pass_date AS DATE) AS smon_date
FROM passages
WHERE site_code IN ('KA') AND genr_door = 'GMON'
  AND pass_date >= TIMESTAMP '2025-09-15' AND pass_date < TIMESTAMP '2025-09-22'
  AND vin <> repeat(' ', 17)
"""


def run_ingestion(spark: SparkSession, raw_path: str, standard_path: str,
                  scope: Perimeter = Perimeter(), n_files: int | None = STANDARD_LAYER_FILES) -> DataFrame:
    """Raw passages in a perimeter → cleaned standard layer (replaced), read back."""
    raw = spark.read.parquet(raw_path)
    layer = cleaning.clean(perimeter.extract(raw, scope), columns=scope.columns)
    files.write_parquet(layer, standard_path, n_files=n_files)
    return spark.read.parquet(standard_path)


def ingestion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingestion with its default perimeter into a fresh standard layer; return the layer."""
    return run_ingestion(spark, table_path(tables_dir, "passages"),
                         fresh_dir(spark, "standard"))


# --- transformation -----------------------------------------------------------

TRANSFORMATION_JOB_SQL = """
SELECT site_code, faml_grp_labl, CAST(smon_date AS TIMESTAMP) AS smon_date, COUNT(*) AS n_vin
FROM (SELECT DISTINCT site_code, faml_grp_labl, vin, CAST(pass_date AS DATE) AS smon_date
      FROM passages
      WHERE site_code IN ('KA') AND genr_door = 'GMON'
        AND pass_date >= TIMESTAMP '2025-09-15' AND pass_date < TIMESTAMP '2025-09-22'
        AND vin <> repeat(' ', 17)) AS units
GROUP BY site_code, faml_grp_labl, smon_date
"""


def read_kpi_csv(spark: SparkSession, path: str) -> DataFrame:
    """The KPI hand-off file with its types (family labels stay text)."""
    return files.read_csv_lossless(spark, path, KPI_SCHEMA)


def run_transformation(spark: SparkSession, standard_path: str, kpi_csv: str) -> DataFrame:
    """Standard layer → daily KPI, sorted, written as one CSV with a header; read back."""
    kpi = kpis.daily_kpi(spark.read.parquet(standard_path))
    files.write_single_csv(kpi, kpi_csv, order=[F.asc_nulls_last(k) for k in KPI_KEYS])
    return read_kpi_csv(spark, kpi_csv)


def transformation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, then turn the standard layer into the daily KPI file; return the KPI rows read back."""
    root = fresh_dir(spark, "pipeline")
    layout = PipelineLayout(table_path(tables_dir, "passages"), root)
    run_ingestion(spark, layout.raw, layout.standard)
    return run_transformation(spark, layout.standard, layout.kpi_csv)


# --- publication ----------------------------------------------------------------

PUBLICATION_JOB_SQL = f"""
SELECT DATE '{DEFAULT_RUN_DATE.isoformat()}' AS run_date, COUNT(*) AS kpi_rows,
       CAST(COALESCE(SUM(n_vin), 0) AS BIGINT) AS n_vin_total
FROM ({TRANSFORMATION_JOB_SQL}) AS kpi
"""


def run_publication(spark: SparkSession, kpi_csv: str, archive_root: str, run_date: date,
                    target: database.JdbcTarget | None = None,
                    column_types: str | None = None) -> DataFrame:
    """KPI file → run total, database table (replaced, text sized), archive under the run date.

    Without a database target the table step is skipped; the total and the
    archive are still produced.
    """
    kpi = read_kpi_csv(spark, kpi_csv)
    summary = kpis.kpi_total(kpi).select(F.lit(run_date).alias("run_date"), "kpi_rows", "n_vin_total")
    if target is not None:
        database.write_sized_table(kpi, target, KPI_TABLE, mode="overwrite", column_types=column_types)
    files.archive_by_run_date(kpi, f"{archive_root}/kpi", run_date)
    files.archive_by_run_date(summary, f"{archive_root}/summary", run_date)
    day = (F.col("year") == run_date.year) & (F.col("month") == run_date.month) & (F.col("day") == run_date.day)
    return files.read_archive(spark, f"{archive_root}/summary").where(day).select(
        "run_date", "kpi_rows", "n_vin_total")


def publication_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, transform, then publish for the default run date; return the run total."""
    layout = PipelineLayout(table_path(tables_dir, "passages"), fresh_dir(spark, "pipeline"))
    run_ingestion(spark, layout.raw, layout.standard)
    run_transformation(spark, layout.standard, layout.kpi_csv)
    return run_publication(spark, layout.kpi_csv, layout.archive, DEFAULT_RUN_DATE)


def run_daily_pipeline(spark: SparkSession, layout: PipelineLayout, run_date: date,
                       task: str = "all", scope: Perimeter = Perimeter(),
                       target: database.JdbcTarget | None = None,
                       standard_files: int | None = STANDARD_LAYER_FILES) -> DataFrame:
    """Run one stage, or all three in order; an error stops the run at that stage.

    Returns the standard layer after the ingestion alone, else the KPI rows of
    the KPI file. `standard_files` is the number of files of the standard
    layer; None leaves it to Spark, for large perimeters.
    """
    if task not in STAGES and task != "all":
        raise ValueError(f"unknown task {task!r}; expected one of {STAGES} or 'all'")
    todo = STAGES if task == "all" else (task,)
    for stage in todo:
        if stage == "ingestion":
            layer = run_ingestion(spark, layout.raw, layout.standard, scope, standard_files)
        elif stage == "transformation":
            run_transformation(spark, layout.standard, layout.kpi_csv)
        else:
            run_publication(spark, layout.kpi_csv, layout.archive, run_date, target)
    return layer if task == "ingestion" else read_kpi_csv(spark, layout.kpi_csv)


def daily_kpi_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all three stages for the default run date; return the KPI rows published."""
    layout = PipelineLayout(table_path(tables_dir, "passages"), fresh_dir(spark, "pipeline"))
    return run_daily_pipeline(spark, layout, DEFAULT_RUN_DATE)


# --- delivery and archive -----------------------------------------------------------

def guarded_publish(spark: SparkSession, tables_dir: str, overwrite: bool = False) -> DataFrame:
    """Deliver the KPI rows into a new directory (created), refusing to replace one unless asked."""
    root = fresh_dir(spark, "delivery")
    layout = PipelineLayout(table_path(tables_dir, "passages"), root)
    run_ingestion(spark, layout.raw, layout.standard)
    kpi = run_transformation(spark, layout.standard, layout.kpi_csv)
    target = f"{root}/out/{KPI_TABLE}"
    files.deliver(kpi, target, overwrite=overwrite)
    return spark.read.parquet(target)


DATED_ARCHIVE_SQL = f"""
SELECT site_code, faml_grp_labl, smon_date, n_vin,
       CAST(year(smon_date) AS INTEGER) AS year, CAST(month(smon_date) AS INTEGER) AS month,
       CAST(day(smon_date) AS INTEGER) AS day
FROM ({SPAN_KPI_SQL}) AS kpi
WHERE smon_date >= TIMESTAMP '2025-09-01' AND smon_date < TIMESTAMP '2025-09-08'
"""


def dated_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive a week of daily KPI rows under their run dates, rerun one day, read back."""
    kpi = span_kpi(read_table(spark, tables_dir, "passages")).persist()
    root = fresh_dir(spark, "archive")
    run_dates = [date(2025, 9, d) for d in range(1, 8)] + [date(2025, 9, 3)]
    for run_date in run_dates:
        day_rows = kpi.where(F.to_date("smon_date") == F.lit(run_date))
        files.archive_by_run_date(day_rows, root, run_date)
    kpi.unpersist()
    return files.read_archive(spark, root).select(*KPI_KEYS, "n_vin", "year", "month", "day")


# --- published table ----------------------------------------------------------------

PUBLISHED_KPI_DIFF_SQL = f"""
WITH comp AS ({SPAN_KPI_SQL}),
pub AS (SELECT site_code, faml_grp_labl, smon_date, n_vin FROM kpi_published
        QUALIFY row_number() OVER (PARTITION BY site_code, faml_grp_labl, smon_date
                                   ORDER BY published_at DESC, n_vin DESC) = 1),
days AS (SELECT smon_date FROM comp INTERSECT SELECT smon_date FROM pub),
c AS (SELECT * FROM comp WHERE smon_date IN (SELECT smon_date FROM days)),
p AS (SELECT * FROM pub WHERE smon_date IN (SELECT smon_date FROM days))
SELECT CASE WHEN c.smon_date IS NOT NULL THEN c.site_code ELSE p.site_code END AS site_code,
       CASE WHEN c.smon_date IS NOT NULL THEN c.faml_grp_labl ELSE p.faml_grp_labl END AS faml_grp_labl,
       COALESCE(c.smon_date, p.smon_date) AS smon_date,
       CASE WHEN c.smon_date IS NOT NULL AND p.smon_date IS NOT NULL THEN 'changed'
            WHEN c.smon_date IS NOT NULL THEN 'new' ELSE 'dropped' END AS status,
       p.n_vin AS published_n_vin, c.n_vin AS computed_n_vin
FROM c FULL OUTER JOIN p
  ON c.site_code IS NOT DISTINCT FROM p.site_code
 AND c.faml_grp_labl IS NOT DISTINCT FROM p.faml_grp_labl AND c.smon_date = p.smon_date
WHERE c.n_vin IS DISTINCT FROM p.n_vin
"""


def published_kpi_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshly computed daily KPIs against the published ones, on the days both cover."""
    computed = span_kpi(read_table(spark, tables_dir, "passages"))
    return publishing.kpi_diff(computed, read_table(spark, tables_dir, "kpi_published"))


def published_kpi_merge(spark: SparkSession, tables_dir: str,
                        run_time: datetime | None = None) -> DataFrame:
    """Merge the recomputed days into a copy of the published KPI table, in place."""
    path = fresh_dir(spark, "published") + f"/{KPI_TABLE}"
    publishing.create_published_table(read_table(spark, tables_dir, "kpi_published"), path)
    new_kpi = span_kpi(read_table(spark, tables_dir, "passages"))
    publishing.merge_daily_kpi(new_kpi, path, run_time or datetime.now().replace(microsecond=0))
    return publishing.read_published(spark, path).select(*KPI_KEYS, "n_vin", "published_at")


# --- pseudonymisation ---------------------------------------------------------------

PSEUDONYMISE_JOB_SQL = """
SELECT site_code, genr_door, faml_grp_labl, md5(vin || 'k') AS vin, pass_date, load_ts, year, month, day
FROM passages
"""


def run_pseudonymisation(df: DataFrame, columns, key: str, masked_path: str,
                         lookup_path: str) -> DataFrame:
    """Write the masked table and the clear-to-hash lookup; return the masked table read back.

    The lookup is written separately so it can be kept under tighter access
    than the masked table. The key is never written.
    """
    spark = df.sparkSession
    privacy.pseudonymise(df, columns, key).write.mode("overwrite").parquet(masked_path)
    privacy.pseudonym_lookup(df, columns, key).write.mode("overwrite").parquet(lookup_path)
    return spark.read.parquet(masked_path)


def pseudonymise_job(spark: SparkSession, tables_dir: str, columns=("vin",),
                     key: str = DEFAULT_HASH_KEY) -> DataFrame:
    """Mask the chosen passage columns; write the masked table and the lookup; return the masked table."""
    root = fresh_dir(spark, "pseudonymised")
    return run_pseudonymisation(read_table(spark, tables_dir, "passages"), list(columns), key,
                                f"{root}/masked", f"{root}/lookup")


PSEUDONYM_KEY_CHANGE_SQL = PSEUDONYMISE_JOB_SQL.replace("'k'", "'k2'")


def run_key_change(spark: SparkSession, masked_path: str, lookup_path: str, columns, new_key: str,
                   new_masked_path: str, new_lookup_path: str) -> DataFrame:
    """Move a masked table and its lookup to a new key; return the new masked table read back.

    Only the masked table and the lookup are read, never the clear table. The
    outputs go to new places, so the old ones stay usable until they are retired.
    """
    if {masked_path, lookup_path} & {new_masked_path, new_lookup_path}:
        raise ValueError("the new masked table and lookup must not replace the ones being read")
    lookup = spark.read.parquet(lookup_path)
    renewed = privacy.change_key(spark.read.parquet(masked_path), lookup, list(columns), new_key)
    renewed.write.mode("overwrite").parquet(new_masked_path)
    privacy.pseudonym_lookup(lookup, columns, new_key).write.mode("overwrite").parquet(new_lookup_path)
    return spark.read.parquet(new_masked_path)


# --- profile report -------------------------------------------------------------------

def run_profile_report(df: DataFrame, root: str, minimal: bool = False) -> DataFrame:
    """Write every profile section of a table under root; return (section, n_rows) read back.

    Each section scans the columns it needs. minimal=True skips the
    correlation and missing-value sections.
    """
    spark = df.sparkSession
    sections = {
        "overview": lambda: profiling.profile_overview(df),
        "columns": lambda: profiling.profile_columns(df),
        "warnings": lambda: profiling.profile_warnings(spark.read.parquet(f"{root}/columns")),
        "histograms": lambda: profiling.numeric_histogram(df),
        "frequencies": lambda: profiling.value_frequencies(df),
    }
    if not minimal:
        sections.update({
            "pearson": lambda: profiling.pearson_matrix(df),
            "spearman": lambda: profiling.spearman_matrix(df),
            "kendall": lambda: profiling.kendall_matrix(df),
            "missing_by_column": lambda: profiling.missing_by_column(df),
            "missing_patterns": lambda: profiling.missing_patterns(df),
            "missing_flag_correlation": lambda: profiling.missing_flag_correlation(df),
        })
    for name, build in sections.items():
        build().write.mode("overwrite").parquet(f"{root}/{name}")
    counts = [spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("section"), "n_rows") for name in sections]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def profile_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole profile of the raw passages; return one row per section with its row count."""
    return run_profile_report(read_table(spark, tables_dir, "passages"), fresh_dir(spark, "profile"))
