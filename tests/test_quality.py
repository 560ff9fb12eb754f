"""Quality checks on raw passages.

The passages here are made up for the tests.
"""

from datetime import date, datetime

from flowmetrics.operators import quality
from tests.test_perimeter import SCHEMA


def test_late_arrivals_and_partition_lateness(spark):
    t = datetime
    rows = [
        ("KA", "GMON", "f", "A", t(2025, 10, 30, 10), t(2025, 10, 30, 11), 2025, 10, 30),
        ("KA", "GMON", "f", "B", t(2025, 10, 30, 10), t(2025, 11, 2, 0, 0), 2025, 11, 2),   # late: at d+3
        ("KA", "GMON", "f", "C", t(2025, 10, 30, 10), t(2025, 11, 1, 23, 59), 2025, 11, 1),  # later partition only
        ("KA", "GMON", "f", "D", None, t(2025, 11, 1), 2025, 11, 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = quality.late_arrivals_by_day(df).collect()
    assert [(r["smon_date"], r["n_rows"], r["n_later_partition"], r["n_after_2_days"]) for r in got] == [
        (date(2025, 10, 30), 3, 2, 1)]


def test_placeholder_rate_counts_only_exact_placeholder_and_null(spark):
    rows = [("KA", "GMON", "f", v, datetime(2025, 9, 1), datetime(2025, 9, 1), 2025, 9, 1)
            for v in (" " * 17, " " * 16, None, "", "A")]
    r = quality.placeholder_id_rate(spark.createDataFrame(rows, SCHEMA)).first()
    assert (r["n_rows"], r["n_placeholder"], r["n_null_vin"]) == (5, 1, 1)


def test_exact_repeats_law(spark):
    base = ("KA", "GMON", None, "A", datetime(2025, 9, 1), datetime(2025, 9, 1), 2025, 9, 1)
    resent = base[:5] + (datetime(2025, 9, 3), 2025, 9, 3)
    df = spark.createDataFrame([base, base, base, resent], SCHEMA)
    rep = quality.exact_repeat_rows(df).collect()
    assert len(rep) == 1 and rep[0]["n_copies"] == 3
    assert df.count() - df.distinct().count() == sum(r["n_copies"] - 1 for r in rep)


def test_rows_per_load_partition(spark):
    rows = [("KA", "GMON", "f", "A", None, datetime(2025, 9, d), 2025, 9, d) for d in (1, 1, 2)]
    got = {(r["day"], r["n_rows"]) for r in quality.rows_per_load_partition(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 2), (2, 1)}


def test_resent_passages_counts_later_copies(spark):
    t = datetime
    base = ("KA", "GMON", "f", "A", t(2025, 9, 1, 8))
    rows = [base + (t(2025, 9, 1, 9), 2025, 9, 1), base + (t(2025, 9, 1, 9), 2025, 9, 1),
            base + (t(2025, 9, 4, 9), 2025, 9, 4),
            ("KA", "GMON", None, None, None, t(2025, 9, 4, 9), 2025, 9, 4),
            ("KA", "GMON", None, None, None, t(2025, 9, 5, 9), 2025, 9, 5)]
    got = {(r["day"], r["n_rows"], r["n_resent"]) for r in
           quality.resent_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 2, 0), (4, 2, 1), (5, 1, 1)}


def test_vin_kinds(spark):
    values = [None, " " * 17, "", " " * 16, "AB1 AB1 AB1", "ABC ", "abc", "ABC", "A" * 17]
    rows = [("KA", "GMON", "f", v, None, datetime(2025, 9, 1), 2025, 9, 1) for v in values]
    got = {r["kind"]: r["n_rows"] for r in quality.vin_anomalies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"null": 1, "placeholder": 1, "empty": 1, "blank": 1, "repeated": 1,
                   "padded": 1, "lower_case": 1, "wrong_length": 1, "ok": 1}


def test_double_scans_cross_midnight_and_ignore_repeats(spark):
    t = datetime
    rows = [("KA", "GMON", "f", "A", ts, ts, 2025, 9, ts.day) for ts in (
        t(2025, 9, 1, 23, 59, 30), t(2025, 9, 2, 0, 0, 10), t(2025, 9, 2, 0, 0, 10),
        t(2025, 9, 2, 0, 5), t(2025, 9, 2, 0, 5, 59))]
    rows.append(("KA", "GFER", "f", "A", t(2025, 9, 2, 0, 5, 30), t(2025, 9, 2), 2025, 9, 2))
    got = {(r["genr_door"], r["smon_date"].day): (r["n_passages"], r["n_double_scans"])
           for r in quality.double_scans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("GMON", 1): (1, 0), ("GMON", 2): (3, 2), ("GFER", 2): (1, 0)}
