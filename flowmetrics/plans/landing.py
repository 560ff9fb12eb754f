"""Plans over the partner landing zone: listings, selection, ledger, typing and exports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.defaults import brand_patterns
from flowmetrics.functions.text import is_bad_whole_number
from flowmetrics.operators import profiling
from flowmetrics.operators.quality import distinct_with_copies
from flowmetrics.sources import files, landing
from flowmetrics.sources.tables import read_table
from flowmetrics.sources.workspace import fresh_dir

LINE_SCHEMA = ("file_path string, line_no int, vin string, brand string, "
               "col string, odometer string")

# File-name patterns used when selecting files without a brand list.
EXAMPLE_PATTERNS = ("altavia_[0-9]{8}", "[.]csv$")

# Run date stamped on exported partner files by default.
EXPORT_RUN_DATE = date(2025, 12, 1)


def _sql_list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


_CANDIDATES = """
SELECT * FROM landing_files
WHERE NOT is_directory AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')
"""

_TYPED_ODOMETER = """TRY_CAST(CASE WHEN regexp_matches(trim(odometer), '^-?[0-9]+$')
                     THEN trim(odometer) END AS BIGINT)"""

FILE_MANIFEST_SQL = """
SELECT name, lm_date, is_directory, size_bytes,
       CAST(row_number() OVER (ORDER BY lm_date DESC, name DESC) AS INTEGER) AS position
FROM landing_files
WHERE server_name = 'filebox_a' AND dirpath = '/inbox/p00000'
"""


def file_manifest(spark: SparkSession, tables_dir: str, server_name: str = "filebox_a",
                  dirpath: str = "/inbox/p00000") -> DataFrame:
    """One landing directory, newest first; a directory with no entries fails."""
    listing = read_table(spark, tables_dir, "landing_files")
    return landing.list_directory(listing, server_name, dirpath)


PATTERN_FILE_SELECT_SQL = f"""
SELECT path, server_name, dirpath, name, lm_date
FROM ({_CANDIDATES}) AS c
WHERE regexp_matches(name, 'altavia_[0-9]{{8}}') OR regexp_matches(name, '[.]csv$')
"""


def pattern_file_select(spark: SparkSession, tables_dir: str,
                        patterns=EXAMPLE_PATTERNS) -> DataFrame:
    """Landing files matching any of the patterns, each once."""
    return landing.select_by_patterns(read_table(spark, tables_dir, "landing_files"), list(patterns))


_LATEST = f"""
SELECT server_name, dirpath, pattern, path, lm_date
FROM (SELECT c.*, p.pattern,
             row_number() OVER (PARTITION BY server_name, dirpath, p.pattern
                                ORDER BY lm_date DESC, name DESC) AS rn
      FROM ({_CANDIDATES}) AS c
      JOIN (SELECT unnest({_sql_list(brand_patterns())}) AS pattern) AS p
        ON regexp_matches(c.name, p.pattern)) AS ranked
WHERE rn = 1
"""

LATEST_FILE_PER_PATTERN_SQL = _LATEST


def latest_file_per_pattern(spark: SparkSession, tables_dir: str, patterns=None) -> DataFrame:
    """Newest matching landing file per directory and pattern (default: one per brand)."""
    listing = read_table(spark, tables_dir, "landing_files")
    return landing.latest_per_pattern(listing, list(patterns or brand_patterns()))


LEDGER_FILE_STATUS_SQL = f"""
SELECT c.path,
       CASE WHEN l.last_fetched_at IS NULL THEN 'new' ELSE 'fetched' END AS status,
       l.last_fetched_at
FROM (SELECT DISTINCT path FROM ({_LATEST}) AS latest) AS c
LEFT JOIN (SELECT path, max(fetched_at) AS last_fetched_at FROM ingest_ledger GROUP BY path) AS l
  ON c.path = l.path
"""


def ledger_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen landing files split into new and already fetched, with the last fetch time."""
    chosen = latest_file_per_pattern(spark, tables_dir)
    return landing.ledger_status(chosen, read_table(spark, tables_dir, "ingest_ledger"))


LANDING_QUARANTINE_SQL = f"""
SELECT file_path, line_no, odometer FROM landing_rows
WHERE odometer IS NOT NULL AND {_TYPED_ODOMETER} IS NULL
"""


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose odometer is not a whole number, written apart from the good lines."""
    lines = read_table(spark, tables_dir, "landing_rows")
    out = fresh_dir(spark, "landing-quarantine")
    bad = landing.quarantined_lines(lines)
    good = lines.where(~is_bad_whole_number("odometer"))
    files.write_parquet(bad, f"{out}/quarantine")
    files.write_parquet(landing.typed_lines(good), f"{out}/accepted")
    return spark.read.parquet(f"{out}/quarantine")


LANDING_TYPED_ROWS_SQL = f"""
SELECT file_path, line_no, vin, brand, col, {_TYPED_ODOMETER} AS odometer FROM landing_rows
"""


def landing_typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner line with its odometer typed as a whole number (null when it is not one)."""
    return landing.typed_lines(read_table(spark, tables_dir, "landing_rows"))


LANDING_FILE_SUMMARY_SQL = """
SELECT f.path, f.name, f.lm_date, f.size_bytes, COALESCE(c.n, 0) AS n_lines
FROM landing_files AS f
LEFT JOIN (SELECT file_path, COUNT(*) AS n FROM landing_rows GROUP BY file_path) AS c
  ON f.path = c.file_path
WHERE NOT f.is_directory
"""


def landing_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines per listed file (0 for empty or unparsed files), to spot missing deliveries."""
    return landing.file_line_counts(read_table(spark, tables_dir, "landing_files"),
                                    read_table(spark, tables_dir, "landing_rows"))


DISTINCT_LANDING_RECORDS_SQL = """
SELECT vin, brand, col, odometer, COUNT(*) AS n_copies FROM landing_rows
GROUP BY vin, brand, col, odometer
"""


def distinct_landing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicle records received from partners, with how many lines carried each."""
    rows = read_table(spark, tables_dir, "landing_rows")
    return distinct_with_copies(rows, ["vin", "brand", "col", "odometer"])


COLUMN_MAX_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(GREATEST(COALESCE(MAX(length({c})), 0), 1) AS INTEGER) "
    f"AS max_length FROM landing_rows"
    for c in ("file_path", "vin", "brand", "col", "odometer")
)


def column_max_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest value of each text column of the landing lines, in characters."""
    return profiling.max_text_lengths(read_table(spark, tables_dir, "landing_rows"))


LANDING_CSV_ROUND_TRIP_SQL = "SELECT * FROM landing_rows"


def landing_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines written as CSV with a header and read back with the declared schema."""
    out = fresh_dir(spark, "landing-csv")
    files.write_csv_lossless(read_table(spark, tables_dir, "landing_rows"), out)
    return files.read_csv_lossless(spark, out, LINE_SCHEMA)


BRAND_SPLIT_EXPORT_SQL = """
SELECT brand || '_20251201.csv' AS file_name, brand, COUNT(*) AS n_rows
FROM landing_rows WHERE brand IS NOT NULL GROUP BY brand
"""


def brand_split_export(spark: SparkSession, tables_dir: str,
                       run_date: date = EXPORT_RUN_DATE) -> DataFrame:
    """One date-stamped CSV export per brand, `<brand>_<yyyyMMdd>.csv`, with a header."""
    lines = read_table(spark, tables_dir, "landing_rows").select("vin", "brand", "col", "odometer")
    out = fresh_dir(spark, "brand-export")
    return files.split_export(lines, out, "brand", run_date.strftime("%Y%m%d"))


LANDING_INGEST_JOB_SQL = f"""
SELECT r.file_path, r.line_no, r.vin, r.brand, r.col, {_TYPED_ODOMETER} AS odometer
FROM landing_rows AS r
WHERE r.file_path IN (SELECT path FROM ({_LATEST}) AS latest)
"""


def run_landing_ingest(spark: SparkSession, listing: DataFrame, lines: DataFrame,
                       ledger_path: str, target: str, run_id: int, patterns=None,
                       overwrite: bool = False, fetched_at: datetime | None = None) -> DataFrame:
    """Landing ingestion run: choose, guard, load, type, and record the fetch in the ledger.

    Loaded lines are written to `<target>/run_id=<id>`; each loaded path is
    appended to the ledger with the run id and fetch time. While it runs, the
    ledger is claimed, and a second run fails at once. Returns the lines
    of this run, read back from the target.
    """
    run_dir = f"{target.rstrip('/')}/run_id={run_id}"
    with files.claimed(spark, f"{ledger_path.rstrip('/')}/_running", f"run {run_id}"):
        ledger = spark.read.parquet(ledger_path)
        typed, chosen = landing.ingest(listing, lines, ledger, list(patterns or brand_patterns()),
                                       overwrite=overwrite)
        typed.write.mode("overwrite").parquet(run_dir)
        when = fetched_at or datetime.now().replace(microsecond=0)
        (chosen.select(F.lit(run_id).cast("bigint").alias("run_id"), "server_name", "path",
                       F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz").alias("fetched_at"))
            .write.mode("append").parquet(ledger_path))
    return spark.read.parquet(run_dir)


def landing_ingest_job(spark: SparkSession, tables_dir: str, overwrite: bool = True) -> DataFrame:
    """Run the landing ingestion once against a copy of the fetch ledger."""
    out = fresh_dir(spark, "landing-ingest")
    ledger = read_table(spark, tables_dir, "ingest_ledger")
    ledger.write.parquet(f"{out}/ledger")
    next_run = (ledger.agg(F.max("run_id")).first()[0] or 0) + 1
    return run_landing_ingest(
        spark, read_table(spark, tables_dir, "landing_files"),
        read_table(spark, tables_dir, "landing_rows"),
        f"{out}/ledger", f"{out}/lines", next_run, overwrite=overwrite)
