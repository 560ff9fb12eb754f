from datetime import date

from pyspark.sql import functions as F

from flowmetrics.functions.dates import parse_day, parse_day_text
from flowmetrics.functions.hashing import keyed_hash
from flowmetrics.functions.text import file_name, fill_missing, strict_long


def test_parse_day_accepts_two_forms_only(spark):
    df = spark.createDataFrame(
        [("2025-09-15",), ("03/11/25",), ("2025-9-1",), ("junk",), (None,), ("31/02/25",)], "s string")
    got = [r[0] for r in df.select(parse_day("s")).collect()]
    assert got == [date(2025, 9, 15), date(2025, 11, 3), None, None, None, None]


def test_parse_day_text_matches_column_rule():
    assert parse_day_text("03/11/25") == date(2025, 11, 3)
    assert parse_day_text("2025-09-01") == date(2025, 9, 1)
    assert parse_day_text("junk") is None


def test_keyed_hash_vectors(spark):
    df = spark.createDataFrame([("abc",), ("é1",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(keyed_hash("v", "k")).collect()]
    assert got == ["babad3b67677da9135692fe7adcc423c", "d11a512a98b10a57e2f4111a322396a0",
                   "8ce4b16b22b58894aa86c421e8759df3", None]


def test_keyed_hash_casts_non_text(spark):
    df = spark.createDataFrame([(42,)], "v int")
    assert df.select(keyed_hash("v", "k")).first()[0] == spark.range(1).select(
        keyed_hash(F.lit("42"), "k")).first()[0]


def test_strict_long(spark):
    values = [" 007 ", "-5", "123.0", "n/a", "", None, "99999999999999999999",
              "9223372036854775807", "+5", "1 2"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strict_long("s")).collect()]
    assert got == [7, -5, None, None, None, None, None, 9223372036854775807, None, None]


def test_file_name_and_fill_missing(spark):
    df = spark.createDataFrame([("filebox_a:/inbox/p1/a_20250101.csv", None)], "p string, v int")
    row = df.select(file_name("p"), fill_missing("v")).first()
    assert row[0] == "a_20250101.csv" and row[1] == "?"


def test_midnight_and_date_parts(spark):
    from datetime import datetime

    from flowmetrics.functions.dates import date_parts, midnight

    df = spark.createDataFrame([(date(2025, 9, 3),)], "d date")
    y, m, d = date_parts("d")
    row = df.select(midnight("d").alias("t"), y.alias("y"), m.alias("m"), d.alias("dd")).first()
    assert row["t"] == datetime(2025, 9, 3) and (row["y"], row["m"], row["dd"]) == ("2025", "09", "03")


def test_fresh_dirs_are_new_and_under_the_checkpoint_folder(spark):
    import os

    from flowmetrics.sources.workspace import fresh_dir, shared_root

    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(shared_root(spark)) and not os.path.exists(a)
