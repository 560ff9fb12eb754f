"""Perimeter scopes.

The passages and perimeters here are made up for the tests.
"""

from datetime import date, datetime

from flowmetrics.operators import perimeter
from flowmetrics.operators.perimeter import Perimeter
from tests.conftest import data_dir

SCHEMA = ("site_code string, genr_door string, faml_grp_labl string, vin string, "
          "pass_date timestamp_ntz, load_ts timestamp_ntz, year int, month int, day int")


def passages(spark):
    t = datetime
    rows = [
        ("KA", "GMON", "f", "A", t(2025, 9, 15), t(2025, 9, 15, 1), 2025, 9, 15),
        ("KA", "GMON", "f", "A", t(2025, 9, 15), t(2025, 9, 15, 1), 2025, 9, 15),
        ("KA", "GMON", "f", "B", t(2025, 9, 21, 23, 59), t(2025, 9, 22), 2025, 9, 22),
        ("KA", "GMON", "f", "C", t(2025, 9, 22), t(2025, 9, 22), 2025, 9, 22),
        ("ka", "GMON", "f", "D", t(2025, 9, 16), t(2025, 9, 16), 2025, 9, 16),
        ("KA ", "GMON", "f", "E", t(2025, 9, 16), t(2025, 9, 16), 2025, 9, 16),
        ("KA", "gmon", "f", "F", t(2025, 9, 16), t(2025, 9, 16), 2025, 9, 16),
        ("KA", "GMON", "f", "G", None, t(2025, 9, 16), 2025, 9, 16),
        (None, "GMON", "f", "H", t(2025, 9, 16), t(2025, 9, 16), 2025, 9, 16),
        ("KA", "GMON", "f", " " * 17, t(2025, 9, 17), t(2025, 9, 17), 2025, 9, 17),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_extract_is_exact_and_half_open(spark):
    out = perimeter.extract(passages(spark), Perimeter())
    assert out.columns == ["site_code", "faml_grp_labl", "vin", "pass_date"]
    assert sorted(r["vin"] for r in out.collect()) == [" " * 17, "A", "A", "B"]


def test_empty_sites_or_inverted_range_select_nothing(spark):
    p = passages(spark)
    assert perimeter.extract(p, Perimeter(sites=())).count() == 0
    assert perimeter.extract(p, Perimeter(start=date(2025, 9, 22), end=date(2025, 9, 15))).count() == 0


def test_filters_reach_the_parquet_scan(spark):
    raw = spark.read.parquet(data_dir("sf0.001") + "/passages.parquet")
    plan = perimeter.extract(raw, Perimeter())._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(pass_date" in plan
    assert "In(site_code" in plan or "EqualTo(site_code" in plan


def test_bounds_and_usable_flag(spark):
    per = spark.createDataFrame(
        [(1, "2025-09-15", "2025-09-22"), (2, "03/11/25", "10/11/25"), (3, "2025-10-10", "2025-10-03"),
         (4, "bad", "2025-10-03")],
        "perimeter_id bigint, start_date string, end_date string")
    got = {r["perimeter_id"]: (r["start_day"], r["end_day"], r["usable"])
           for r in perimeter.perimeter_bounds(per).collect()}
    assert got[2] == (date(2025, 11, 3), date(2025, 11, 10), True)
    assert got[3][2] is False and got[4] == (None, date(2025, 10, 3), False)


def test_multi_perimeter_counts_equal_one_extract_each(spark):
    per = spark.createDataFrame(
        [(1, "week", ["KA"], "GMON", "2025-09-15", "2025-09-22", ["vin"]),
         (2, "dup sites", ["KA", "KA", "ka"], "GMON", "15/09/25", "2025-09-23", ["vin"]),
         (3, "empty", [], "GMON", "2025-09-01", "2025-12-01", ["vin"]),
         (4, "inverted", ["KA"], "GMON", "2025-10-10", "2025-10-03", ["vin"]),
         (5, "lower gate", ["KA"], "gmon", "2025-09-01", "2025-12-01", ["vin"])],
        "perimeter_id bigint, perimeter_name string, site_codes array<string>, genr_door string, "
        "start_date string, end_date string, columns array<string>")
    p = passages(spark)
    got = {r["perimeter_id"]: (r["n_rows"], r["n_vehicles"])
           for r in perimeter.multi_perimeter_counts(p, per).collect()}
    for row in per.collect():
        scope = perimeter.perimeter_from_row(row)
        ext = perimeter.extract(p, scope)
        vehicles = ext.where(ext.vin.isNotNull() & (ext.vin != " " * 17)).select("vin").distinct().count()
        assert got[row["perimeter_id"]] == (ext.count(), vehicles)
    assert got[1] == (4, 2) and got[2][0] == 6 and got[5] == (1, 1)


def test_landing_partitions_before_the_range_are_pruned(spark, scratch_dir):
    passages(spark).write.partitionBy("year", "month", "day").parquet(f"{scratch_dir}/raw")
    raw = spark.read.parquet(f"{scratch_dir}/raw")
    scope = Perimeter(start=date(2025, 9, 16), end=date(2025, 9, 22))
    out = perimeter.extract(raw, scope, prune_landing=True)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "(year#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(r["vin"] for r in out.collect()) == [" " * 17, "B"]
    unpruned = perimeter.extract(raw, scope)
    assert sorted(r["vin"] for r in unpruned.collect()) == [" " * 17, "B"]
