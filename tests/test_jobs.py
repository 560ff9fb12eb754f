from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from flowmetrics.operators import publishing
from flowmetrics.plans import jobs, passages
from flowmetrics.sources.tables import read_table, table_path
from tests.conftest import data_dir, rows_of


def test_pipeline_rerun_is_idempotent(spark, scratch_dir):
    layout = jobs.PipelineLayout(table_path(data_dir("sf0.001"), "passages"), scratch_dir)
    first = rows_of(jobs.run_daily_pipeline(spark, layout, date(2025, 9, 22)))
    again = rows_of(jobs.run_daily_pipeline(spark, layout, date(2025, 9, 22)))
    assert first == again
    archive = spark.read.parquet(f"{layout.archive}/summary").collect()
    assert len(archive) == 1 and archive[0]["day"] == 22


def test_failed_stage_stops_the_run(spark, scratch_dir):
    layout = jobs.PipelineLayout(f"{scratch_dir}/missing.parquet", scratch_dir)
    with pytest.raises(Exception):
        jobs.run_daily_pipeline(spark, layout, date(2025, 9, 22))
    with pytest.raises(ValueError):
        jobs.run_daily_pipeline(spark, layout, date(2025, 9, 22), task="publish")


def test_family_labels_stay_text_through_csv(spark, scratch_dir):
    layout = jobs.PipelineLayout(table_path(data_dir("sf0.001"), "passages"), scratch_dir)
    kpi = jobs.run_daily_pipeline(spark, layout, date(2025, 9, 22))
    assert dict(kpi.dtypes)["faml_grp_labl"] == "string"
    assert kpi.where(F.col("faml_grp_labl").startswith("0")).count() > 0
    ordered = [(r["site_code"], r["faml_grp_labl"], r["smon_date"]) for r in kpi.collect()]
    assert ordered == sorted(ordered, key=lambda k: (k[0], k[1] is None, k[1] or "", k[2]))


def test_merge_replaces_recomputed_days_only(spark):
    tables = data_dir("sf0.001")
    run = datetime(2026, 1, 1, 8)
    merged = jobs.published_kpi_merge(spark, tables, run_time=run)
    new = passages.span_kpi(read_table(spark, tables, "passages"))
    new_days = {r[0] for r in new.select("smon_date").distinct().collect()}
    got_new = merged.where(F.col("smon_date").isin(list(new_days)))
    assert rows_of(got_new.drop("published_at")) == rows_of(new)
    assert got_new.where(F.col("published_at") != F.lit(run)).count() == 0
    latest = publishing.latest_published(read_table(spark, tables, "kpi_published"))
    kept = latest.where(~F.col("smon_date").isin(list(new_days)))
    assert rows_of(merged.where(~F.col("smon_date").isin(list(new_days)))) == rows_of(kept)


def test_profile_report_writes_every_section(spark):
    report = {r["section"]: r["n_rows"] for r in jobs.profile_report_job(spark, data_dir("sf0.001")).collect()}
    assert report["overview"] == 1 and report["columns"] == 9 and len(report) == 11


def test_read_layer_rules(spark, scratch_dir):
    layout = jobs.PipelineLayout(table_path(data_dir("sf0.001"), "passages"), scratch_dir)
    raw = jobs.read_layer(spark, layout, "raw", preprocessing=False)
    cleaned = jobs.read_layer(spark, layout, "raw")
    assert raw.columns == ["site_code", "faml_grp_labl", "vin", "pass_date"]
    assert cleaned.columns == raw.columns + ["smon_date"] and cleaned.count() <= raw.count()
    with pytest.raises(ValueError):
        jobs.read_layer(spark, layout, "gold")


def test_command_line_reports_failure(scratch_dir):
    from flowmetrics.__main__ import main

    code = main(["--task", "ingestion", "--run-date", "2025-09-22",
                 "--raw", f"{scratch_dir}/missing.parquet", "--root", scratch_dir])
    assert code == 1
    assert main(["--task", "all", "--run-date", "2025-09-22",
                 "--raw", table_path(data_dir("sf0.001"), "passages"), "--root", scratch_dir]) == 0


def test_each_stage_runs_alone_on_a_fresh_root(spark, scratch_dir):
    layout = jobs.PipelineLayout(f"{data_dir('sf0.001')}/passages.parquet", f"{scratch_dir}/fresh")
    layer = jobs.run_daily_pipeline(spark, layout, date(2025, 9, 22), task="ingestion", standard_files=3)
    assert "vin" in layer.columns and len(layer.inputFiles()) == 3
    kpi = rows_of(jobs.run_daily_pipeline(spark, layout, date(2025, 9, 22), task="transformation"))
    assert kpi == rows_of(jobs.run_daily_pipeline(spark, layout, date(2025, 9, 22), task=jobs.STAGES[-1]))
