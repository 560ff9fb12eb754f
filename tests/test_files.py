"""File sources and sinks.

The partner lines here, including the odd values, are made up for the tests.
"""

import os
from datetime import date

import pytest

from flowmetrics.sources import files
from tests.conftest import rows_of

LINES = "file_path string, line_no int, vin string, brand string, col string, odometer string"


def odd_lines(spark):
    rows = [
        ("f1", 1, "007", "altavia", " blue", " 12 "),
        ("f1", 1, "007", "altavia", " blue", " 12 "),
        ("f1", 2, "", None, "", "n/a"),
        ("f1", 3, None, "ALTAVIA", 'say "hi", ok', "-5"),
        ("f2", 1, "V  ", "brenna", "x" * 300, "123.0"),
        ("f2", 2, "V", "brenna", "multi\nline", None),
        ("f2", 3, "\\N?", "brenna", "   ", "99999999999999999999"),
    ]
    return spark.createDataFrame(rows, LINES)


def test_csv_round_trip_is_lossless(spark, scratch_dir):
    df = odd_lines(spark)
    files.write_csv_lossless(df, f"{scratch_dir}/csv")
    back = files.read_csv_lossless(spark, f"{scratch_dir}/csv", LINES)
    assert rows_of(back) == rows_of(df)


def test_dated_archive_rerun_replaces_only_its_day(spark, scratch_dir):
    root = f"{scratch_dir}/archive"
    day1 = spark.createDataFrame([("KA", 1)], "site_code string, n bigint")
    day2 = spark.createDataFrame([("KA", 2), ("LM", 3)], "site_code string, n bigint")
    files.archive_by_run_date(day1, root, date(2025, 9, 1))
    files.archive_by_run_date(day2, root, date(2025, 9, 2))
    files.archive_by_run_date(day2, root, date(2025, 9, 2))
    assert os.path.isdir(f"{root}/year=2025/month=09/day=01")
    back = files.read_archive(spark, root)
    assert dict(back.dtypes)["month"] == "int"
    assert sorted((r["site_code"], r["n"], r["day"]) for r in back.collect()) == [
        ("KA", 1, 1), ("KA", 2, 2), ("LM", 3, 2)]


def test_delivery_refuses_existing_target(spark, scratch_dir):
    target = f"{scratch_dir}/delivery"
    first = spark.createDataFrame([(1,)], "n int")
    files.deliver(first, target)
    with pytest.raises(Exception):
        files.deliver(spark.createDataFrame([(2,)], "n int"), target)
    assert [r["n"] for r in spark.read.parquet(target).collect()] == [1]
    files.deliver(spark.createDataFrame([(3,)], "n int"), target, overwrite=True)
    assert [r["n"] for r in spark.read.parquet(target).collect()] == [3]


def test_split_export_one_dataset_per_brand(spark, scratch_dir):
    df = odd_lines(spark).select("vin", "brand", "col", "odometer")
    summary = {r["file_name"]: r["n_rows"] for r in
               files.split_export(df, f"{scratch_dir}/export", "brand", "20251201").collect()}
    assert summary == {"altavia_20251201.csv": 2, "ALTAVIA_20251201.csv": 1, "brenna_20251201.csv": 3}
    back = files.read_csv_lossless(spark, f"{scratch_dir}/export/brenna_20251201.csv",
                                   "vin string, brand string, col string, odometer string")
    assert back.columns == ["vin", "brand", "col", "odometer"]
    assert rows_of(back) == rows_of(df.where("brand = 'brenna'"))


def test_partition_scan_prunes_directories(spark, scratch_dir):
    df = spark.createDataFrame([(1, 2025, 10, 1), (2, 2025, 11, 2), (3, 2025, 10, 30)],
                               "v int, year int, month int, day int")
    df.write.partitionBy("year", "month", "day").parquet(f"{scratch_dir}/p")
    scan = files.scan_load_partition(spark, f"{scratch_dir}/p", 2025, 10)
    assert sorted(r["v"] for r in scan.collect()) == [1, 3]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_read_csv_declared_types_keep_labels(spark, scratch_dir):
    path = f"{scratch_dir}/kpi.csv"
    with open(path, "w") as fh:
        fh.write("site_code,faml_grp_labl,n_vin\nKA,061,3\nKA,B27,5\n")
    declared = files.read_csv(spark, path, "site_code string, faml_grp_labl string, n_vin bigint")
    assert [r["faml_grp_labl"] for r in declared.collect()] == ["061", "B27"]
    as_text = files.read_csv(spark, path)
    assert dict(as_text.dtypes)["n_vin"] == "string"
    inferred = files.read_csv(spark, path, infer_types=True)
    assert dict(inferred.dtypes)["n_vin"] in ("int", "bigint")


def test_hot_brand_is_written_by_several_tasks(spark, scratch_dir):
    import os

    df = spark.range(0, 2000).selectExpr(
        "cast(id as string) as vin", "'altavia' as brand", "'red' as col", "cast(id as string) as odometer")
    summary = files.split_export(df, f"{scratch_dir}/export", "brand", "20251201", files_per_key=4)
    assert [(r["file_name"], r["n_rows"]) for r in summary.collect()] == [("altavia_20251201.csv", 2000)]
    parts = [f for f in os.listdir(f"{scratch_dir}/export/altavia_20251201.csv") if f.startswith("part-")]
    assert len(parts) > 1


def test_archive_rerun_without_rows_empties_only_that_day(spark, scratch_dir):
    root = f"{scratch_dir}/archive"
    rows = spark.createDataFrame([("a", 1)], "k string, n int")
    for day in (1, 2):
        files.archive_by_run_date(rows, root, date(2025, 9, day))
    files.archive_by_run_date(rows.limit(0), root, date(2025, 9, 1))
    assert [tuple(r) for r in files.read_archive(spark, root).collect()] == [("a", 1, 2025, 9, 2)]


def test_every_key_value_is_exported(spark, scratch_dir):
    # Made-up brands: empty, longer than a file name, and with characters that names can't hold.
    values = ["", "a/b", "a:b", "%2F", "x*", "é ", "\\N", "b" * 130, "é" * 300, "é" * 299, "_x", "two\nlines", None]
    df = spark.createDataFrame([(v, "1") for v in values for _ in range(2)], "brand string, v string")
    found = files.split_export(df, f"{scratch_dir}/export", "brand", "20251201").collect()
    assert {r["brand"]: r["n_rows"] for r in found} == {v: 2 for v in values if v is not None}
    assert {r["file_name"] for r in found} == {f"{v}_20251201.csv" for v in values if v is not None}
    listed = files.read_csv_lossless(spark, f"{scratch_dir}/export/names_20251201", "stored_name string, file_name string, brand string")
    stored = {r["brand"]: r["stored_name"] for r in listed.collect()}
    assert stored.keys() == {"a/b", "a:b", "%2F", "x*", "\\N", "é" * 300, "é" * 299, "_x", "two\nlines"}
    for brand in found:
        name = stored.get(brand["brand"], brand["file_name"])
        back = files.read_csv_lossless(spark, f"{scratch_dir}/export/{name}", "brand string, v string")
        assert [tuple(r) for r in back.collect()] == [(brand["brand"], "1")] * 2


def test_large_csv_file_is_read_by_several_tasks(spark, scratch_dir):
    rows = [(i, f"line {i}\nnext\r\n\\n \"quoted\", end" if i % 3 else "\\s\\e") for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, t string")
    files.write_csv_lossless(df, f"{scratch_dir}/csv", single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        back = files.read_csv_lossless(spark, f"{scratch_dir}/csv", "id int, t string")
        assert back.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, back.collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_failed_archive_run_leaves_the_day_readable(spark, scratch_dir):
    root = f"{scratch_dir}/archive"
    day = date(2025, 9, 1)
    files.archive_by_run_date(spark.createDataFrame([("a", 1)], "k string, n int"), root, day)
    failing = spark.range(100).repartition(4).selectExpr("'b' as k", "cast(if(id = 77, raise_error('stopped'), id) as int) as n")
    with pytest.raises(Exception, match="stopped"):
        files.archive_by_run_date(failing, root, day)
    assert [tuple(r) for r in files.read_archive(spark, root).collect()] == [("a", 1, 2025, 9, 1)]
    files.archive_by_run_date(spark.createDataFrame([("c", 3)], "k string, n int"), root, day)
    assert [tuple(r) for r in files.read_archive(spark, root).collect()] == [("c", 3, 2025, 9, 1)]


def test_a_claim_refuses_a_second_run(spark, scratch_dir):
    claim = f"{scratch_dir}/ledger/_running"
    with files.claimed(spark, claim, "run 1"):
        with pytest.raises(files.AlreadyClaimed), files.claimed(spark, claim, "run 2"):
            pass
        with pytest.raises(files.AlreadyClaimed), files.claimed(spark, claim, "run 3"):
            pass
    with files.claimed(spark, claim, "run 4"):
        pass


def test_null_marker_text_survives_csv(spark, scratch_dir):
    rows = [("\\N",), ("\\\\N",), ("\\",), (None,), ("",), ("x\\N",)]
    df = spark.createDataFrame(rows, "t string")
    files.write_csv_lossless(df, f"{scratch_dir}/csv")
    back = files.read_csv_lossless(spark, f"{scratch_dir}/csv", "t string")
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))
