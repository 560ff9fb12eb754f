"""Incremental jobs over arrival batches.

Passages and partner files here are made up for the tests.
"""

import glob
import os
from datetime import datetime

from pyspark.sql import functions as F

from flowmetrics.defaults import PLACEHOLDER_VIN
from flowmetrics.operators import cleaning, kpis
from flowmetrics.streaming import incremental
from tests.conftest import rows_of

SCHEMA = incremental.PASSAGE_SCHEMA


def run(q):
    q.awaitTermination()
    assert q.exception() is None


def arrivals(spark):
    t = datetime
    first = [
        ("KA", "GMON", "f", "A", t(2025, 9, 1, 8), t(2025, 9, 1, 9), 2025, 9, 1),
        ("KA", "GMON", "f", "A", t(2025, 9, 1, 8), t(2025, 9, 1, 9), 2025, 9, 1),
        ("KA", "GMON", None, "B", t(2025, 9, 1, 9), t(2025, 9, 1, 10), 2025, 9, 1),
        ("KA", "GMON", "f", PLACEHOLDER_VIN, t(2025, 9, 1, 9), t(2025, 9, 1, 10), 2025, 9, 1),
        ("KA", "GFER", "f", "C", None, t(2025, 9, 1, 10), 2025, 9, 1),
    ]
    second = [
        ("KA", "GMON", "f", "A", t(2025, 9, 1, 8), t(2025, 9, 3, 9), 2025, 9, 3),      # re-sent copy
        ("KA", "GMON", "f", "D", t(2025, 9, 1, 12), t(2025, 9, 3, 23), 2025, 9, 3),    # on time
        ("KA", "GMON", "f", "E", t(2025, 9, 1, 12), t(2025, 9, 4, 0), 2025, 9, 4),     # after closing
        ("KA", "GMON", "f", "F", t(2025, 9, 5, 12), t(2025, 9, 5, 13), 2025, 9, 5),
    ]
    return spark.createDataFrame(first, SCHEMA), spark.createDataFrame(second, SCHEMA)


def test_clean_stream_equals_batch_cleaning(spark, scratch_dir):
    first, second = arrivals(spark)
    landing, std, ck = f"{scratch_dir}/in", f"{scratch_dir}/std", f"{scratch_dir}/ck"
    first.write.parquet(f"{landing}/a0")
    run(incremental.start_clean_stream(spark, landing, std, ck))
    second.write.parquet(f"{landing}/a1")
    run(incremental.start_clean_stream(spark, landing, std, ck))
    run(incremental.start_clean_stream(spark, landing, std, ck))
    expected = cleaning.clean(first.unionByName(second))
    assert rows_of(incremental.read_standard_layer(spark, std)) == rows_of(expected)


def test_batch_reads_only_its_part_of_the_day_without_dates(spark, scratch_dir):
    """Other parts are overwritten with made-up damage, so reading them would fail."""
    rows = lambda vins: spark.createDataFrame([(v, None) for v in vins], f"vin string, {incremental.DAY_KEY} string")
    path = f"{scratch_dir}/table"
    assert incremental.append_new_rows(rows(map(str, range(400))), path, ["vin"]) == [None]
    own = rows(["7"]).select(F.pmod(F.xxhash64("vin"), F.lit(incremental.ENDLESS_DAY_PARTS))).first()[0]
    parts = glob.glob(f"{path}/*/{incremental.KEY_PART}=*")
    assert len(parts) == incremental.ENDLESS_DAY_PARTS
    damaged = [f for part in parts if not part.endswith(f"={own}") for f in glob.glob(f"{part}/*.parquet")]
    for file in damaged:
        with open(file, "r+b") as out:
            out.write(b"damaged")
            out.truncate()
        # The storage layer would otherwise report its own checksum first.
        open(os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc"), "wb").close()
    held = spark.read.schema("vin string").parquet(f"{path}/*/{incremental.KEY_PART}={own}")
    before = held.count()
    incremental.append_new_rows(rows(["7"]), path, ["vin"])
    assert held.where("vin = '7'").count() == 1 and held.count() == before


def test_daily_kpi_stream_closes_days_and_sets_late_rows_aside(spark, scratch_dir):
    first, second = arrivals(spark)
    landing, state, ck = f"{scratch_dir}/in", f"{scratch_dir}/state", f"{scratch_dir}/ck"
    first.write.parquet(f"{landing}/a0")
    run(incremental.start_daily_kpi_stream(spark, landing, state, ck))
    second.write.parquet(f"{landing}/a1")
    run(incremental.start_daily_kpi_stream(spark, landing, state, ck))
    run(incremental.start_daily_kpi_stream(spark, landing, state, ck))
    final = {(r["faml_grp_labl"], str(r["smon_date"])): r["n_vin"]
             for r in incremental.daily_kpi_state(spark, state).collect()}
    assert final == {("f", "2025-09-01"): 2, (None, "2025-09-01"): 1, ("f", "2025-09-05"): 1}
    assert [r["vin"] for r in incremental.late_rows(spark, state).collect()] == ["E"]
    closed = {str(r["smon_date"]) for r in incremental.closed_days_kpi(spark, state).collect()}
    assert closed == {"2025-09-01"}


def test_file_ingest_loads_each_eligible_file_once(spark, scratch_dir):
    lines = spark.createDataFrame(
        [("a:/in/x_20250101.csv", 1, "V", "x", "c", "1"), ("a:/in/x_20250101.csv", 1, "V", "x", "c", "1"),
         ("a:/in/notes.txt", 1, "V", "x", "c", "1"), ("a:/in/.x.csv.part", 1, "V", "x", "c", "1"),
         ("a:/in/X_20250101.CSV", 1, "V", "x", "c", "1")], incremental.LINE_SCHEMA)
    landing, target, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    lines.write.parquet(f"{landing}/a0")
    run(incremental.start_line_ingest(spark, landing, target, ck))
    run(incremental.start_line_ingest(spark, landing, target, ck))
    got = spark.read.parquet(target)
    assert got.count() == 2 and {r["file_path"] for r in got.collect()} == {"a:/in/x_20250101.csv"}


def test_csv_ingest_reads_partner_files(spark, scratch_dir):
    import os

    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    with open(f"{landing}/altavia_20250101.csv", "w") as fh:
        fh.write("vin,brand,col,odometer\nV1,altavia, red,12\nV2,altavia,,n/a\n")
    with open(f"{landing}/.hidden.csv", "w") as fh:
        fh.write("vin,brand,col,odometer\nH,h,h,1\n")
    with open(f"{landing}/notes.txt", "w") as fh:
        fh.write("vin,brand,col,odometer\nN,n,n,1\n")
    run(incremental.start_csv_ingest(spark, landing, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    got = spark.read.parquet(f"{scratch_dir}/out").orderBy("vin").collect()
    assert [r["vin"] for r in got] == ["V1", "V2"] and got[0]["col"] == " red"


def test_kpi_from_stream_matches_counting_rule(spark):
    first, second = arrivals(spark)
    allrows = first.unionByName(second)
    kpi = kpis.count_distinct_units(cleaning.clean(allrows), ["genr_door"])
    assert {r["genr_door"]: r["n_vin"] for r in kpi.collect()}["GMON"] == 5
