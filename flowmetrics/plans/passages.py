"""Plans over the raw passages: cleaning, KPIs, perimeters, quality and privacy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.defaults import (
    ASSEMBLY_GATE, DEFAULT_HASH_KEY, SPAN_END, SPAN_START,
)
from flowmetrics.functions.dates import day_bound, landed_on_or_after
from flowmetrics.operators import cleaning, kpis, ordering, perimeter, privacy, quality
from flowmetrics.operators.perimeter import Perimeter
from flowmetrics.sources.files import scan_load_partition
from flowmetrics.sources.tables import read_table, table_path


def passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw passages table."""
    return read_table(spark, tables_dir, "passages")


def span_scope(start: date = SPAN_START, end: date = SPAN_END) -> Perimeter:
    """Every non-null site at the assembly gate over the whole passage span."""
    return Perimeter(sites=None, gate=ASSEMBLY_GATE, start=start, end=end)


def span_kpi(raw: DataFrame) -> DataFrame:
    """Daily KPI of the assembly gate over the whole span, every non-null site.

    Equal to the KPI of the cleaned standard layer: the distinct count makes
    the cleaning's repeat removal unnecessary, so it is skipped.
    """
    scope = span_scope()
    return kpis.daily_kpi(cleaning.valid_rows(perimeter.extract(raw, scope, prune_landing=True), columns=scope.columns))


# --- cleaning and KPIs -------------------------------------------------------

CLEAN_PASSAGES_SQL = """
SELECT DISTINCT site_code, genr_door, faml_grp_labl, vin, pass_date,
       CAST(pass_date AS DATE) AS smon_date
FROM passages
WHERE vin <> repeat(' ', 17)
"""


def clean_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw passages cleaned: bad ids dropped, exact repeats removed, day added."""
    return cleaning.clean(passages(spark, tables_dir))


GATE_DAILY_KPI_SQL = """
SELECT site_code, genr_door, smon_date, COUNT(*) AS n_vin
FROM (SELECT DISTINCT site_code, genr_door, CAST(pass_date AS DATE) AS smon_date, vin
      FROM passages WHERE vin <> repeat(' ', 17)) AS units
GROUP BY site_code, genr_door, smon_date
"""


def gate_daily_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles per site, gate and day over all cleaned passages.

    Counted straight from the valid rows: the distinct on (keys, vin) already
    removes repeats, so cleaning's own distinct would only add a shuffle.
    """
    return kpis.gate_daily_kpi(cleaning.valid_rows(passages(spark, tables_dir)))


MONTHLY_FAMILY_KPI_SQL = """
SELECT site_code, faml_grp_labl, month, COUNT(*) AS n_vin
FROM (SELECT DISTINCT site_code, faml_grp_labl,
             CAST(date_trunc('month', CAST(pass_date AS DATE)) AS DATE) AS month, vin
      FROM passages
      WHERE vin <> repeat(' ', 17) AND genr_door = 'GMON' AND pass_date IS NOT NULL) AS units
GROUP BY site_code, faml_grp_labl, month
"""


def monthly_family_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles per site, family and month at the assembly gate."""
    return kpis.monthly_family_kpi(cleaning.valid_rows(passages(spark, tables_dir)))


SPAN_KPI_SQL = """
SELECT site_code, faml_grp_labl, CAST(smon_date AS TIMESTAMP) AS smon_date, COUNT(*) AS n_vin
FROM (SELECT DISTINCT site_code, faml_grp_labl, vin, CAST(pass_date AS DATE) AS smon_date
      FROM passages
      WHERE site_code IS NOT NULL AND genr_door = 'GMON'
        AND pass_date >= TIMESTAMP '2025-09-01' AND pass_date < TIMESTAMP '2025-12-01'
        AND vin <> repeat(' ', 17)) AS units
GROUP BY site_code, faml_grp_labl, smon_date
"""

TOP_FAMILY_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_vin DESC, site_code ASC NULLS LAST,
              faml_grp_labl ASC NULLS LAST, smon_date ASC NULLS LAST) AS INTEGER) AS rank,
       site_code, faml_grp_labl, smon_date, n_vin
FROM ({SPAN_KPI_SQL}) AS kpi
QUALIFY rank <= 10
"""


def top_family_days(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k site-family-days with the most distinct vehicles at the assembly gate."""
    return kpis.top_k_groups(span_kpi(passages(spark, tables_dir)), k)


def approx_daily_vehicle_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct vehicles per site, family and day at the assembly gate."""
    rows = cleaning.valid_rows(passages(spark, tables_dir)).where(F.col("genr_door") == ASSEMBLY_GATE)
    return kpis.approx_distinct_units(rows, ["site_code", "faml_grp_labl", "smon_date"])


# --- ordering -----------------------------------------------------------------

EARLIEST_PASSAGES_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pass_date, vin NULLS LAST, load_ts) AS INTEGER) AS position,
       vin, faml_grp_labl, pass_date, load_ts
FROM passages
WHERE site_code = 'KA' AND genr_door = 'GMON'
  AND pass_date >= TIMESTAMP '2025-10-01' AND pass_date < TIMESTAMP '2025-10-02'
QUALIFY position <= 5
"""


def earliest_passages_top_k(spark: SparkSession, tables_dir: str, site: str = "KA",
                            gate: str = ASSEMBLY_GATE, day: date = date(2025, 10, 1),
                            k: int = 5) -> DataFrame:
    """First k passages of a site and gate on one day, in time order."""
    raw = passages(spark, tables_dir)
    t_type = raw.schema["pass_date"].dataType
    rows = raw.where(
        (F.col("site_code") == site) & (F.col("genr_door") == gate)
        & (F.col("pass_date") >= day_bound(day, t_type))
        & (F.col("pass_date") < day_bound(date.fromordinal(day.toordinal() + 1), t_type))
        & landed_on_or_after(day)
    )
    order = [F.asc("pass_date"), F.asc_nulls_last("vin"), F.asc("load_ts")]
    top = ordering.first_k(rows, order, k)
    return top.select(F.col("position").cast("int"), "vin", "faml_grp_labl", "pass_date", "load_ts")


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Any n passages rows, unsorted."""
    return ordering.preview(passages(spark, tables_dir), n)


# --- perimeters ---------------------------------------------------------------

_PARSED_BOUNDS = """
SELECT perimeter_id, perimeter_name, site_codes, genr_door,
       COALESCE(try_strptime(start_date, '%Y-%m-%d'), try_strptime(start_date, '%d/%m/%y')) AS lo,
       COALESCE(try_strptime(end_date, '%Y-%m-%d'), try_strptime(end_date, '%d/%m/%y')) AS hi
FROM perimeters
"""

PERIMETER_EXTRACT_SQL = f"""
SELECT p.site_code, p.faml_grp_labl, p.vin, p.pass_date
FROM passages AS p JOIN ({_PARSED_BOUNDS}) AS m
  ON m.perimeter_id = 1 AND list_contains(m.site_codes, p.site_code)
 AND p.genr_door = m.genr_door AND p.pass_date >= m.lo AND p.pass_date < m.hi
"""


def perimeter_extract(spark: SparkSession, tables_dir: str, perimeter_id: int = 1) -> DataFrame:
    """Rows of one declared perimeter, its columns in its order."""
    scope = perimeter.load_perimeter(read_table(spark, tables_dir, "perimeters"), perimeter_id)
    return perimeter.extract(passages(spark, tables_dir), scope, prune_landing=True)


MULTI_PERIMETER_COUNTS_SQL = f"""
WITH b AS ({_PARSED_BOUNDS}),
s AS (SELECT b.perimeter_id, p.vin
      FROM b JOIN passages AS p
        ON list_contains(b.site_codes, p.site_code) AND p.genr_door = b.genr_door
       AND p.pass_date >= b.lo AND p.pass_date < b.hi)
SELECT b.perimeter_id, b.perimeter_name,
       (SELECT COUNT(*) FROM s WHERE s.perimeter_id = b.perimeter_id) AS n_rows,
       (SELECT COUNT(DISTINCT vin) FROM s
         WHERE s.perimeter_id = b.perimeter_id AND vin <> repeat(' ', 17)) AS n_vehicles
FROM b
"""


def multi_perimeter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in scope and distinct vehicles for every declared perimeter at once."""
    return perimeter.multi_perimeter_counts(
        passages(spark, tables_dir), read_table(spark, tables_dir, "perimeters"), prune_landing=True)


PERIMETER_BOUNDS_SQL = f"""
SELECT perimeter_id, CAST(lo AS DATE) AS start_day, CAST(hi AS DATE) AS end_day,
       COALESCE(lo < hi, false) AS usable
FROM ({_PARSED_BOUNDS}) AS b
"""


def perimeter_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed day bounds of every perimeter, flagging ranges that select nothing."""
    return perimeter.perimeter_bounds(read_table(spark, tables_dir, "perimeters"))


# --- quality checks -----------------------------------------------------------

ROWS_PER_LOAD_PARTITION_SQL = """
SELECT year, month, day, COUNT(*) AS n_rows FROM passages GROUP BY year, month, day
"""


def rows_per_load_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows filed under each landing partition, to watch daily volumes."""
    return quality.rows_per_load_partition(passages(spark, tables_dir))


PLACEHOLDER_ID_RATE_SQL = """
SELECT site_code, genr_door, CAST(pass_date AS DATE) AS smon_date, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE vin = repeat(' ', 17)) AS n_placeholder,
       COUNT(*) FILTER (WHERE vin IS NULL) AS n_null_vin
FROM passages
GROUP BY site_code, genr_door, CAST(pass_date AS DATE)
"""


def placeholder_id_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, gate and day: rows, placeholder ids and missing ids."""
    return quality.placeholder_id_rate(passages(spark, tables_dir))


LATE_ARRIVALS_BY_DAY_SQL = """
SELECT CAST(pass_date AS DATE) AS smon_date, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE make_date(year, month, day) > CAST(pass_date AS DATE)) AS n_later_partition,
       COUNT(*) FILTER (WHERE load_ts >= CAST(CAST(pass_date AS DATE) + INTERVAL 3 DAY AS TIMESTAMP))
         AS n_after_2_days
FROM passages
WHERE pass_date IS NOT NULL
GROUP BY CAST(pass_date AS DATE)
"""


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: rows, rows filed in a later partition, rows landed after the day closed."""
    return quality.late_arrivals_by_day(passages(spark, tables_dir))


EXACT_REPEAT_ROWS_SQL = """
SELECT site_code, genr_door, faml_grp_labl, vin, pass_date, load_ts, year, month, day,
       COUNT(*) AS n_copies
FROM passages
GROUP BY site_code, genr_door, faml_grp_labl, vin, pass_date, load_ts, year, month, day
HAVING COUNT(*) >= 2
"""


def exact_repeat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows delivered more than once, with their copy counts."""
    return quality.exact_repeat_rows(passages(spark, tables_dir))


RESENT_PASSAGES_SQL = """
SELECT year, month, day, CAST(SUM(n) AS BIGINT) AS n_rows,
       CAST(COALESCE(SUM(CASE WHEN filed > first_filed THEN n END), 0) AS BIGINT) AS n_resent
FROM (SELECT year, month, day, n, make_date(year, month, day) AS filed,
             MIN(make_date(year, month, day)) OVER (
               PARTITION BY site_code, genr_door, faml_grp_labl, vin, pass_date) AS first_filed
      FROM (SELECT site_code, genr_door, faml_grp_labl, vin, pass_date, year, month, day, COUNT(*) AS n
            FROM passages
            GROUP BY site_code, genr_door, faml_grp_labl, vin, pass_date, year, month, day) AS copies
     ) AS flagged
GROUP BY year, month, day
"""


def resent_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing partition, rows re-sending a passage first delivered earlier."""
    return quality.resent_passages(passages(spark, tables_dir))


VIN_ANOMALIES_SQL = """
SELECT kind, COUNT(*) AS n_rows, COUNT(DISTINCT vin) AS n_distinct_ids
FROM (SELECT vin,
             CASE WHEN vin IS NULL THEN 'null'
                  WHEN vin = repeat(' ', 17) THEN 'placeholder'
                  WHEN vin = '' THEN 'empty'
                  WHEN trim(vin) = '' THEN 'blank'
                  WHEN regexp_matches(vin, '^(\\S+)( \\S+)+$')
                       AND string_split(vin, ' ') = list_transform(string_split(vin, ' '),
                                                                    lambda x: split_part(vin, ' ', 1))
                    THEN 'repeated'
                  WHEN vin <> trim(vin) THEN 'padded'
                  WHEN vin <> upper(vin) THEN 'lower_case'
                  WHEN length(vin) <> 17 THEN 'wrong_length'
                  ELSE 'ok' END AS kind
      FROM passages) AS k
GROUP BY kind
"""


def vin_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw passages per vehicle-id defect kind."""
    return quality.vin_anomalies(passages(spark, tables_dir))


DOUBLE_SCAN_RATE_SQL = """
SELECT site_code, genr_door, CAST(pass_date AS DATE) AS smon_date, COUNT(*) AS n_passages,
       COUNT(*) FILTER (WHERE prev IS NOT NULL AND pass_date - prev <= INTERVAL 60 SECOND) AS n_double_scans
FROM (SELECT *, lag(pass_date) OVER (PARTITION BY site_code, genr_door, vin ORDER BY pass_date) AS prev
      FROM (SELECT DISTINCT site_code, genr_door, vin, pass_date FROM passages
            WHERE vin <> repeat(' ', 17) AND pass_date IS NOT NULL) AS p) AS l
GROUP BY site_code, genr_door, CAST(pass_date AS DATE)
"""


def double_scan_rate(spark: SparkSession, tables_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Per site, gate and day, passages repeating a scan of the same vehicle within a minute."""
    return quality.double_scans(passages(spark, tables_dir), gap_seconds)


PARTITION_SCAN_SQL = """
SELECT * FROM passages WHERE year = 2025 AND month = 10
"""


def partition_scan(spark: SparkSession, tables_dir: str, year: int = 2025, month: int = 10,
                   day: int | None = None) -> DataFrame:
    """Passages filed under one landing month (or day)."""
    return scan_load_partition(spark, table_path(tables_dir, "passages"), year, month, day)


# --- privacy ------------------------------------------------------------------

VIN_KEYED_HASH_SQL = """
SELECT vin, md5(vin || 'k') AS vin_hash FROM (SELECT DISTINCT vin FROM passages) AS ids
"""


def vin_keyed_hash(spark: SparkSession, tables_dir: str, key: str = DEFAULT_HASH_KEY) -> DataFrame:
    """Keyed pseudonym of every distinct vehicle id."""
    return privacy.distinct_keyed_ids(passages(spark, tables_dir), "vin", key, "vin_hash")


PSEUDONYM_LOOKUP_SQL = """
SELECT vin, faml_grp_labl, md5(vin || 'k') AS vin_HASH, md5(faml_grp_labl || 'k') AS faml_grp_labl_HASH
FROM (SELECT DISTINCT vin, faml_grp_labl FROM passages) AS pairs
"""


def pseudonym_lookup(spark: SparkSession, tables_dir: str, key: str = DEFAULT_HASH_KEY) -> DataFrame:
    """Clear vehicle id and family with their keyed hashes, distinct over the pair."""
    return privacy.pseudonym_lookup(passages(spark, tables_dir), ["vin", "faml_grp_labl"], key)


PSEUDONYMISED_DAILY_KPI_SQL = """
SELECT site_code, genr_door, smon_date, COUNT(*) AS n_vin
FROM (SELECT DISTINCT site_code, genr_door, CAST(pass_date AS DATE) AS smon_date, md5(vin || 'k') AS vin
      FROM passages WHERE vin <> repeat(' ', 17)) AS units
GROUP BY site_code, genr_door, smon_date
"""


def pseudonymised_daily_kpi(spark: SparkSession, tables_dir: str,
                            key: str = DEFAULT_HASH_KEY) -> DataFrame:
    """Gate daily KPI counted on masked ids only; cleaning runs before masking."""
    masked = privacy.pseudonymise(cleaning.valid_rows(passages(spark, tables_dir)), ["vin"], key)
    return kpis.gate_daily_kpi(masked)


PSEUDONYMISE_LANDING_ROWS_SQL = """
SELECT file_path, line_no, md5(vin || 'k') AS vin, md5(brand || 'k') AS brand, col, odometer
FROM landing_rows
"""


def pseudonymise_landing_rows(spark: SparkSession, tables_dir: str,
                              key: str = DEFAULT_HASH_KEY) -> DataFrame:
    """Partner lines with vehicle id and brand masked by the keyed hash used for passages."""
    rows = read_table(spark, tables_dir, "landing_rows")
    return privacy.pseudonymise(rows, ["vin", "brand"], key)


# --- line throughput and late landings ---------------------------------------

GATE_TRANSIT_TIMES_SQL = f"""
WITH clean AS (SELECT * FROM ({CLEAN_PASSAGES_SQL}) AS c
               WHERE pass_date IS NOT NULL AND pass_date <> TIMESTAMP '1970-01-01 00:00:00'),
starts AS (SELECT vin, min(pass_date) AS began FROM clean WHERE genr_door = 'GFER' GROUP BY vin),
ends AS (SELECT clean.*, began FROM clean JOIN starts USING (vin)
         WHERE genr_door = 'GMON' AND pass_date >= began
         QUALIFY row_number() OVER (PARTITION BY vin ORDER BY pass_date, site_code NULLS LAST,
                                    faml_grp_labl NULLS LAST) = 1)
SELECT site_code, faml_grp_labl, smon_date, count(*) AS n_vehicles,
       quantile_cont(date_diff('microsecond', began, pass_date), 0.5) / 1e6 AS median_seconds,
       quantile_cont(date_diff('microsecond', began, pass_date), 0.9) / 1e6 AS p90_seconds
FROM ends GROUP BY site_code, faml_grp_labl, smon_date
"""


def gate_transit_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile time from body shop to assembly, per site, family and day.

    Slow days show where the line holds vehicles up. A vehicle counts once, on
    the day and at the site of its first assembly passage after the body shop.
    """
    return quality.transit_times(clean_passages(spark, tables_dir))


KPI_LATE_REVISIONS_SQL = """
WITH units AS (
    SELECT site_code, faml_grp_labl, date_trunc('day', pass_date) AS smon_date, vin, min(load_ts) AS landed
    FROM passages
    WHERE genr_door = 'GMON' AND site_code IS NOT NULL AND pass_date IS NOT NULL AND vin <> repeat(' ', 17)
    GROUP BY ALL),
groups AS (SELECT site_code, faml_grp_labl, smon_date, max(published_at) AS published_at
           FROM kpi_published GROUP BY ALL),
days AS (SELECT smon_date, max(published_at) AS published_at FROM kpi_published GROUP BY ALL)
SELECT u.site_code, u.faml_grp_labl, CAST(u.smon_date AS TIMESTAMP) AS smon_date,
       coalesce(g.published_at, d.published_at) AS published_at,
       count(*) FILTER (landed <= coalesce(g.published_at, d.published_at)) AS n_vin_then, count(*) AS n_vin_now
FROM units AS u JOIN days AS d ON u.smon_date = d.smon_date
LEFT JOIN groups AS g ON u.smon_date = g.smon_date AND u.site_code = g.site_code
    AND u.faml_grp_labl IS NOT DISTINCT FROM g.faml_grp_labl
GROUP BY ALL HAVING n_vin_then <> n_vin_now
"""


def kpi_late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published groups whose vehicle count grew because rows landed after publication.

    Shows which days are worth publishing again.
    """
    return quality.late_revisions(passages(spark, tables_dir), read_table(spark, tables_dir, "kpi_published"))
