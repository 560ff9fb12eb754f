"""Plans that follow single vehicles: journeys, stock on the line, partner reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.defaults import SPAN_END, SPAN_START
from flowmetrics.operators import vehicle_history, vehicles
from flowmetrics.sources.tables import read_table
from flowmetrics.sources.workspace import fresh_dir
from flowmetrics.streaming.incremental import eligible_partner_file

LINE_PASSAGES_SQL = """
SELECT DISTINCT site_code, faml_grp_labl, vin, genr_door, pass_date,
       list_position(['GFER', 'GPEI', 'GMON', 'GQUA', 'GEXP'], genr_door) AS gate_no
FROM passages
WHERE vin <> repeat(' ', 17) AND genr_door IN ('GFER', 'GPEI', 'GMON', 'GQUA', 'GEXP')
  AND pass_date <> TIMESTAMP '1970-01-01 00:00:00'
"""

VEHICLE_JOURNEY_SQL = f"""
WITH line AS ({LINE_PASSAGES_SQL}),
latest AS (SELECT * FROM line QUALIFY row_number() OVER (
    PARTITION BY vin ORDER BY pass_date DESC, gate_no DESC, site_code NULLS LAST, faml_grp_labl NULLS LAST) = 1),
firsts AS (SELECT vin, min(pass_date) FILTER (gate_no = 1) AS gfer_at, min(pass_date) FILTER (gate_no = 2) AS gpei_at,
                  min(pass_date) FILTER (gate_no = 3) AS gmon_at, min(pass_date) FILTER (gate_no = 4) AS gqua_at,
                  min(pass_date) FILTER (gate_no = 5) AS gexp_at, list(DISTINCT gate_no) AS gates,
                  min(gate_no) AS lo, max(gate_no) AS hi
           FROM line GROUP BY vin)
SELECT vin, site_code, faml_grp_labl, gfer_at, gpei_at, gmon_at, gqua_at, gexp_at,
       genr_door AS last_gate, pass_date AS last_pass_date,
       [['GFER', 'GPEI', 'GMON', 'GQUA', 'GEXP'][g] FOR g IN range(lo, hi) IF NOT list_contains(gates, g)] AS missed_gates
FROM latest JOIN firsts USING (vin)
"""


def vehicle_journey_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per vehicle: first time at each gate, where it was last seen, gates without a scan."""
    return vehicles.journeys(read_table(spark, tables_dir, "passages"))


LINE_STOCK_SQL = f"""
WITH line AS ({LINE_PASSAGES_SQL}),
days AS (SELECT CAST(d AS DATE) AS smon_date
         FROM range(TIMESTAMP '2025-09-01', TIMESTAMP '2025-12-01', INTERVAL 1 DAY) AS r(d)),
stands AS (SELECT d.smon_date, site_code, genr_door
           FROM days AS d JOIN line ON pass_date < d.smon_date + INTERVAL 1 DAY
           QUALIFY row_number() OVER (PARTITION BY d.smon_date, vin
                                      ORDER BY pass_date DESC, gate_no DESC, site_code NULLS LAST) = 1)
SELECT site_code, genr_door, smon_date, COUNT(*) AS n_vehicles
FROM stands WHERE genr_door <> 'GEXP' GROUP BY ALL
"""


def line_stock_job(spark: SparkSession, tables_dir: str, first_day: date = SPAN_START,
                   last_day: date = SPAN_END - timedelta(days=1)) -> DataFrame:
    """Vehicles standing at each site and gate at each day's end, to see where stock builds up."""
    return vehicles.line_stock(read_table(spark, tables_dir, "passages"), first_day, last_day)


PARTNER_RECONCILIATION_SQL = """
WITH reports AS (SELECT vin, count(*) AS n_lines, min(lm_date) AS first_reported_at
                 FROM landing_rows LEFT JOIN (SELECT path, min(lm_date) AS lm_date FROM landing_files GROUP BY path) AS f
                   ON path = file_path
                 WHERE vin <> repeat(' ', 17) GROUP BY vin)
SELECT vin, n_lines, first_reported_at,
       CASE WHEN EXISTS (FROM passages AS p WHERE p.vin = r.vin AND genr_door = 'GEXP') THEN 'shipped'
            WHEN EXISTS (FROM passages AS p WHERE p.vin = r.vin) THEN 'in_plant' ELSE 'unknown' END AS status,
       (SELECT min(pass_date) FROM passages AS p WHERE p.vin = r.vin AND genr_door = 'GEXP'
          AND pass_date <> TIMESTAMP '1970-01-01 00:00:00') AS shipped_at
FROM reports AS r
"""


def partner_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that partners report, checked against the passages: shipped, in the plant or unknown."""
    return vehicles.reconcile_partner_vehicles(
        read_table(spark, tables_dir, "landing_rows"), read_table(spark, tables_dir, "landing_files"),
        read_table(spark, tables_dir, "passages"))


PARTNER_VEHICLE_HISTORY_SQL = """
WITH lines AS (
    SELECT vin, lm_date, file_path, line_no,
           nullif(translate(trim(brand, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS brand,
           nullif(translate(trim(col, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS col
    FROM landing_rows JOIN landing_files ON path = file_path
    WHERE vin <> repeat(' ', 17) AND NOT is_directory AND regexp_matches(name, '^[^._].*[.]csv$')),
states AS (
    SELECT vin, lm_date, last_value(brand IGNORE NULLS) OVER reports AS brand, last_value(col IGNORE NULLS) OVER reports AS col
    FROM lines
    WINDOW reports AS (PARTITION BY vin ORDER BY lm_date, file_path, line_no, brand NULLS FIRST, col NULLS FIRST
                       ROWS UNBOUNDED PRECEDING)
    QUALIFY row_number() OVER (PARTITION BY vin, lm_date
                               ORDER BY file_path DESC, line_no DESC, lines.brand DESC NULLS LAST, lines.col DESC NULLS LAST) = 1),
begins AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY vin ORDER BY lm_date)
    QUALIFY row_number() OVER w = 1 OR brand IS DISTINCT FROM lag(brand) OVER w OR col IS DISTINCT FROM lag(col) OVER w)
SELECT vin, brand, col, lm_date AS valid_from, lead(lm_date) OVER (PARTITION BY vin ORDER BY lm_date) AS valid_to FROM begins
"""


def partner_vehicle_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dated history of brand and colour per vehicle from all partner files."""
    files = read_table(spark, tables_dir, "landing_files").where(~F.col("is_directory") & eligible_partner_file("name"))
    return vehicle_history.update_history(read_table(spark, tables_dir, "landing_rows"), files, fresh_dir(spark, "vehicle-history"))
