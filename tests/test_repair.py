"""Repair of raw passages. Ids and codes in the small rows are made up."""

from datetime import datetime

import pytest

from flowmetrics.operators import repair
from flowmetrics.plans import repairs
from flowmetrics.sources.tables import read_table
from tests.conftest import assert_matches_sql, data_dir, rows_of

SCHEMA = ("site_code string, genr_door string, faml_grp_labl string, vin string, pass_date timestamp_ntz, "
          "load_ts timestamp_ntz, reason string")
A, B, C = "A" * 17, "B1" * 8 + "C", "C" * 17
AT = datetime(2025, 9, 1, 8)


def passages(spark):
    rows = [
        (" ka ", "gmon", "061", A.lower(), AT), ("KA", "GMON", "061 ", f"{A} {A}  {A}", AT), (None, "GMON", "", f" {A}", AT),
        ("KA", "GFER", None, B, AT), ("LM", "GFER", "x", B, AT), (None, "GMON", " ", B, AT), (None, "GMON", None, C, AT),
        ("KA", "GMON", "f", f"{A} {B}", AT), ("KA", "GMON", "f", A + "\n", AT), ("KA", "GMON", "f", " " * 17, AT),
        ("KA", "GMON", "f", None, AT), ("KA", " ", "f", A, AT), ("KA", "GMON", "f", A, None), ("KA", "GMON", "f", A, datetime(1970, 1, 1)),
    ]
    return spark.createDataFrame([(*r, AT, None) for r in rows], SCHEMA)


def test_codes_are_written_one_way_and_gaps_filled(spark):
    found = repair.repair_passages(passages(spark))
    day = AT.date()
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("KA", "GMON", "061", A, AT, day), ("KA", "GFER", "X", B, AT, day), ("LM", "GFER", "X", B, AT, day),
        (None, "GMON", "X", B, AT, day), (None, "GMON", None, C, AT, day),
    ], key=repr)
    assert rows_of(repair.repair_passages(found)) == rows_of(found)


def test_rejected_rows_stay_unchanged_with_their_reason(spark):
    rejected = repair.rejected_passages(passages(spark))
    assert rejected.columns == [*passages(spark).columns, "reject_reason"]
    assert sorted((r.vin or "", r.reject_reason) for r in rejected.collect()) == sorted(
        [(f"{A} {B}", "vehicle id"), (A + "\n", "vehicle id"), (" " * 17, "vehicle id"), ("", "vehicle id"),
         (A, "no gate"), (A, "no time"), (A, "no time")])


def test_only_a_to_z_change_case(spark):
    texts = [" ka ", "é a", "straße", "İi", "  ", "", None, "ÿz", "K1-b"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(repair.one_writing("t")).collect()
    assert [r[0] for r in found] == ["KA", "é A", "STRAßE", "İI", None, None, None, "ÿZ", "K1-B"]


def test_what_passages_say_is_made_distinct_before_it_is_sorted(spark):
    """One vehicle that passes 5,000 times says only one thing."""
    raw = spark.range(5000).selectExpr(
        "if(id = 0, null, 'KA') site_code", "'GMON' genr_door", "'F' faml_grp_labl", f"'{A}' vin",
        "timestamp_ntz'2025-09-01 08:00:00' + make_dt_interval(0, 0, 0, id) pass_date")
    found = repair.repair_passages(raw)
    assert found.where("site_code = 'KA'").count() == 5000
    plan = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    sorts = [i for i, line in enumerate(plan) if "SortAggregate" in line]
    assert sorts and "Exchange" in plan[sorts[-1] + 1] and " HashAggregate(keys=[" in plan[sorts[-1] + 2]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_sql_and_writes_both_parts(spark, scratch_dir, tables):
    raw = read_table(spark, data_dir(tables), "passages")
    found = repairs.run_passage_repair(spark, raw, scratch_dir)
    assert_matches_sql(found, repairs.PASSAGE_REPAIR_SQL, data_dir(tables))
    usable = repair.with_repairs(raw).where("reason IS NULL").count()
    assert spark.read.parquet(f"{scratch_dir}/rejected").count() == raw.count() - usable
