"""The job that repairs raw passages and sets the useless ones aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.operators import repair
from flowmetrics.sources.tables import read_table
from flowmetrics.sources.workspace import fresh_dir

PASSAGE_REPAIR_SQL = """
WITH written AS (
    SELECT nullif(translate(trim(site_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS site_code,
           nullif(translate(trim(genr_door, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS genr_door,
           nullif(translate(trim(faml_grp_labl, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS faml_grp_labl,
           list_distinct(regexp_split_to_array(translate(trim(vin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' +')) AS ids,
           pass_date
    FROM passages),
usable AS (
    SELECT site_code, genr_door, faml_grp_labl, ids[1] AS vin, pass_date FROM written
    WHERE len(ids) = 1 AND regexp_full_match(ids[1], '[A-Z0-9]{17}') AND genr_door IS NOT NULL
      AND pass_date <> TIMESTAMP '1970-01-01 00:00:00'),
named AS (
    SELECT vin, CASE WHEN COUNT(DISTINCT site_code) = 1 THEN min(site_code) END AS site,
           CASE WHEN COUNT(DISTINCT faml_grp_labl) = 1 THEN min(faml_grp_labl) END AS family
    FROM usable GROUP BY vin)
SELECT DISTINCT coalesce(site_code, site) AS site_code, genr_door, coalesce(faml_grp_labl, family) AS faml_grp_labl,
       vin, pass_date, CAST(pass_date AS DATE) AS smon_date
FROM usable JOIN named USING (vin)
"""


def run_passage_repair(spark: SparkSession, passages: DataFrame, target: str) -> DataFrame:
    """Write the repaired passages to `<target>/repaired` and the rejected rows to `<target>/rejected`.

    Returns the repaired passages, read back. Both folders are replaced by a rerun.
    """
    repair.rejected_passages(passages).write.mode("overwrite").parquet(f"{target}/rejected")
    repair.repair_passages(passages).write.mode("overwrite").parquet(f"{target}/repaired")
    return spark.read.parquet(f"{target}/repaired")


def passage_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair all raw passages, so that every later count sees one way of writing."""
    return run_passage_repair(spark, read_table(spark, tables_dir, "passages"), fresh_dir(spark, "passage-repair"))
