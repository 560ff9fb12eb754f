"""Journeys, line stock and partner reports, against hand-worked rows and reference SQL."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from flowmetrics.operators import vehicle_history
from flowmetrics.operators import vehicles as ops
from flowmetrics.plans import vehicles
from tests.conftest import assert_matches_sql, data_dir

PASSAGE = "site_code string, genr_door string, faml_grp_labl string, vin string, pass_date timestamp_ntz"


def at(day: int, hour: int = 8) -> datetime:
    return datetime(2025, 9, day, hour)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("plan,sql", [
    (vehicles.vehicle_journey_job, vehicles.VEHICLE_JOURNEY_SQL),
    (vehicles.line_stock_job, vehicles.LINE_STOCK_SQL),
    (vehicles.partner_reconciliation_job, vehicles.PARTNER_RECONCILIATION_SQL),
    (vehicles.partner_vehicle_history_job, vehicles.PARTNER_VEHICLE_HISTORY_SQL),
], ids=["journey", "stock", "reconciliation", "history"])
def test_plan_matches_reference_sql(spark, plan, sql, folder):
    tables = data_dir(folder)
    assert_matches_sql(plan(spark, tables), sql, tables)


def test_journey_lists_missed_gates_and_breaks_ties(spark):
    rows = spark.createDataFrame([
        ("KA", "GFER", "1", "a", at(1)), ("KA", "GQUA", "1", "a", at(3)),
        (None, "GQUA", "1", "a", at(3)), ("KA", "GPEI", "1", "a", datetime(1970, 1, 1)),
        ("LM", "GMON", "2", "b", at(2)), ("KA", "GFER", "2", "b", at(2)),
        ("KA", "GMON", "1", None, at(1)), ("KA", "GMON", "1", " " * 17, at(1)), ("KA", "gmon", "1", "c", at(1)),
    ], PASSAGE)
    got = {r["vin"]: r for r in ops.journeys(rows.union(rows)).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["missed_gates"] == ["GPEI", "GMON"] and got["a"]["site_code"] == "KA"
    assert got["b"]["last_gate"] == "GMON" and got["b"]["missed_gates"] == ["GPEI"]
    assert ops.journeys(rows.limit(0)).count() == 0


def test_stock_follows_a_vehicle_until_it_ships_and_back(spark):
    rows = spark.createDataFrame([
        ("KA", "GFER", "1", "a", datetime(2025, 8, 1)), ("KA", "GMON", "1", "a", at(3)),
        ("KA", "GEXP", "1", "a", at(4)), ("LM", "GQUA", "1", "a", at(6)), ("LM", "GQUA", "1", "a", at(8)),
        ("LM", "GQUA", "1", "b", at(9)),
    ], PASSAGE)
    got = sorted(tuple(r) for r in ops.line_stock(rows, date(2025, 9, 1), date(2025, 9, 8)).collect())
    assert got == [
        ("KA", "GFER", date(2025, 9, 1), 1), ("KA", "GFER", date(2025, 9, 2), 1), ("KA", "GMON", date(2025, 9, 3), 1),
        ("LM", "GQUA", date(2025, 9, 6), 1), ("LM", "GQUA", date(2025, 9, 7), 1), ("LM", "GQUA", date(2025, 9, 8), 1)]


def test_vehicle_history_does_not_depend_on_the_order_of_files(spark, scratch_dir):
    """Partner lines are made up: the second file arrives late and splits a period."""
    files = spark.createDataFrame([("f1", at(1)), ("f2", at(3)), ("f3", at(5)), ("f4", at(5))], "path string, lm_date timestamp_ntz")
    lines = spark.createDataFrame([
        ("f1", 1, "a", "Brenna ", "red"), ("f2", 1, "a", "altavia", None), ("f2", 2, "a", "", "blue"), ("f2", 2, "b", None, " "),
        ("f3", 9, "a", "brenna", "green"), ("f4", 1, "a", None, "RED"), ("f4", 1, None, "x", "y"), ("f4", 1, " " * 17, "x", "y"),
    ], "file_path string, line_no int, vin string, brand string, col string")
    only = lambda *names: lines.where(F.col("file_path").isin(*names))
    first = vehicle_history.update_history(only("f1", "f3", "f4"), files, f"{scratch_dir}/one")
    assert [tuple(r) for r in first.collect()] == [("a", "brenna", "red", at(1), None)]
    expected = {("a", "brenna", "red", at(1), at(3)), ("a", "altavia", "blue", at(3), at(5)), ("a", "brenna", "red", at(5), None),
                ("b", None, None, at(3), None)}
    late = vehicle_history.update_history(only("f2"), files, f"{scratch_dir}/one")
    assert sorted(map(tuple, late.collect()), key=repr) == sorted(expected, key=repr)
    again = vehicle_history.update_history(only("f3", "f1"), files, f"{scratch_dir}/one")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(expected, key=repr)
    none = vehicle_history.update_history(lines.limit(0), files, f"{scratch_dir}/none")
    assert none.count() == 0
