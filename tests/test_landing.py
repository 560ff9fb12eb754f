"""Landing-zone selection, ledger and typing rules.

Listings, ledgers and partner lines here are made up for the tests.
"""

from datetime import datetime

import pytest

from flowmetrics.plans import landing as plans
from flowmetrics.sources import files, landing

LISTING = ("path string, server_name string, dirpath string, name string, lm_date timestamp_ntz, "
           "is_directory boolean, size_bytes bigint")
LINES = "file_path string, line_no int, vin string, brand string, col string, odometer string"


def listing(spark):
    t = datetime
    entries = [
        ("a", "/in/p1", "altavia_20250901.csv", t(2025, 9, 1), False, 10),
        ("a", "/in/p1", "altavia_20250902.csv", t(2025, 9, 2), False, 10),
        ("a", "/in/p1", "altavia_20250903.csv", t(2025, 9, 2), False, 10),   # same time, greater name
        ("a", "/in/p1", "altavia_20250904.csv.bak", t(2025, 9, 5), False, 10),
        ("a", "/in/p1", ".altavia_20250905.csv.part", t(2025, 9, 6), False, 10),
        ("a", "/in/p1", "_altavia_20250906.csv", t(2025, 9, 6), False, 10),
        ("a", "/in/p1", "ALTAVIA_20250907.CSV", t(2025, 9, 7), False, 10),
        ("a", "/in/p1", "archive_20250901", t(2025, 9, 8), True, 0),
        ("a", "/in/p1", "brenna_20250901.csv", t(2025, 9, 1), False, 0),
        ("b", "/in/p2", "altavia_20250801.csv", t(2025, 8, 1), False, 10),
    ]
    return spark.createDataFrame([(f"{s}:{d}/{n}", s, d, n, m, isdir, size)
                                  for s, d, n, m, isdir, size in entries], LISTING)


def test_manifest_newest_first_with_name_ties(spark):
    rows = landing.list_directory(listing(spark), "a", "/in/p1").orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 10))
    names = [r["name"] for r in rows]
    assert names.index("altavia_20250903.csv") < names.index("altavia_20250902.csv")
    assert names[0] == "archive_20250901"


def test_manifest_missing_directory_fails(spark):
    with pytest.raises(FileNotFoundError):
        landing.list_directory(listing(spark), "a", "/nowhere")


def test_pattern_select_rules(spark):
    got = {r["name"] for r in landing.select_by_patterns(
        listing(spark), ["altavia_[0-9]{8}", "[.]csv$"]).collect()}
    assert got == {"altavia_20250901.csv", "altavia_20250902.csv", "altavia_20250903.csv",
                   "altavia_20250904.csv.bak", "brenna_20250901.csv", "altavia_20250801.csv"}
    assert landing.select_by_patterns(listing(spark), None).count() == 7
    with pytest.raises(landing.NoMatchingFile):
        landing.select_by_patterns(listing(spark), ["nothing_matches"])


def test_latest_per_pattern_ties_to_greater_name(spark):
    got = {(r["dirpath"], r["pattern"]): r["path"] for r in landing.latest_per_pattern(
        listing(spark), ["altavia_[0-9]{8}[.]csv", "brenna_[0-9]{8}[.]csv", "zz"]).collect()}
    assert got == {
        ("/in/p1", "altavia_[0-9]{8}[.]csv"): "a:/in/p1/altavia_20250904.csv.bak",
        ("/in/p1", "brenna_[0-9]{8}[.]csv"): "a:/in/p1/brenna_20250901.csv",
        ("/in/p2", "altavia_[0-9]{8}[.]csv"): "b:/in/p2/altavia_20250801.csv",
    }


def test_ledger_status_and_ingest_guard(spark):
    ledger = spark.createDataFrame(
        [(1, "a", "a:/in/p1/brenna_20250901.csv", datetime(2025, 9, 2)),
         (2, "a", "a:/in/p1/brenna_20250901.csv", datetime(2025, 9, 3)),
         (2, "a", "a:/gone/x.csv", datetime(2025, 9, 3))],
        "run_id bigint, server_name string, path string, fetched_at timestamp_ntz")
    chosen = landing.latest_per_pattern(listing(spark), ["brenna_[0-9]{8}[.]csv", "altavia_2025090[0-9][.]csv$"])
    status = {r["path"]: (r["status"], r["last_fetched_at"])
              for r in landing.ledger_status(chosen, ledger).collect()}
    assert status == {"a:/in/p1/brenna_20250901.csv": ("fetched", datetime(2025, 9, 3)),
                      "a:/in/p1/altavia_20250903.csv": ("new", None)}
    lines = spark.createDataFrame(
        [("a:/in/p1/brenna_20250901.csv", 1, "V1", "brenna", "red", " 12 "),
         ("a:/in/p1/brenna_20250901.csv", 1, "V1", "brenna", "red", " 12 "),
         ("a:/in/p1/altavia_20250902.csv", 1, "V2", "altavia", "", "n/a")], LINES)
    with pytest.raises(landing.AlreadyFetched):
        landing.ingest(listing(spark), lines, ledger, ["brenna_[0-9]{8}[.]csv"])
    typed, _ = landing.ingest(listing(spark), lines, ledger, ["brenna_[0-9]{8}[.]csv"], overwrite=True)
    assert [r["odometer"] for r in typed.collect()] == [12, 12]
    with pytest.raises(landing.NoMatchingFile):
        landing.ingest(listing(spark), lines, ledger, ["nothing"], overwrite=True)


def test_quarantine_law_and_summary(spark):
    lines = spark.createDataFrame(
        [("f1", 1, "V", "b", "c", v) for v in ("1", " 2 ", "", "n/a", "3.0", None, "-4", "1" * 25)], LINES)
    bad = {r["odometer"] for r in landing.quarantined_lines(lines).collect()}
    typed = landing.typed_lines(lines).collect()
    assert bad == {"", "n/a", "3.0", "1" * 25}
    assert [r["odometer"] for r in typed] == [1, 2, None, None, None, None, -4, None]
    summary = {r["path"]: r["n_lines"] for r in landing.file_line_counts(listing(spark), lines).collect()}
    assert len(summary) == 9 and all(v == 0 for v in summary.values())


def test_ingest_run_records_ledger_and_refuses_refetch(spark, scratch_dir):
    from flowmetrics.plans.landing import run_landing_ingest

    ledger_path, target = f"{scratch_dir}/ledger", f"{scratch_dir}/lines"
    spark.createDataFrame([], "run_id bigint, server_name string, path string, fetched_at timestamp_ntz") \
        .write.parquet(ledger_path)
    lines = spark.createDataFrame(
        [("a:/in/p1/brenna_20250901.csv", 1, "V1", "brenna", "red", "7"),
         ("b:/in/p2/altavia_20250801.csv", 1, "V2", "altavia", "red", "x")], LINES)
    patterns = ["brenna_[0-9]{8}[.]csv", "altavia_[0-9]{8}[.]csv$"]
    first = run_landing_ingest(spark, listing(spark), lines, ledger_path, target, 1, patterns,
                               fetched_at=datetime(2025, 9, 10))
    assert sorted((r["vin"], r["odometer"]) for r in first.collect()) == [("V1", 7), ("V2", None)]
    ledger = spark.read.parquet(ledger_path)
    assert ledger.count() == 3 and {r["run_id"] for r in ledger.collect()} == {1}
    with pytest.raises(landing.AlreadyFetched):
        run_landing_ingest(spark, listing(spark), lines, ledger_path, target, 2, patterns)
    assert spark.read.parquet(ledger_path).count() == 3


def test_listing_from_real_files(spark, scratch_dir):
    import os

    root = f"{scratch_dir}/inbox"
    os.makedirs(f"{root}/archive_20250901")
    for name, body in [("altavia_20250901.csv", "vin\nV1\n"), (".hidden.csv", "x\n"),
                       ("_tmp.csv", "x\n"), ("notes.txt", "n\n")]:
        with open(f"{root}/{name}", "w") as fh:
            fh.write(body)
    with open(f"{root}/archive_20250901/old.csv", "w") as fh:
        fh.write("vin\nV0\n")
    got = {r["name"]: (r["size_bytes"], r["is_directory"]) for r in
           landing.listing_from_directory(spark, root, "filebox_a").collect()}
    assert got == {"altavia_20250901.csv": (7, False), "notes.txt": (2, False), "old.csv": (7, False)}


def test_second_ingest_run_is_refused_while_the_first_runs(spark, scratch_dir):
    ledger_path = f"{scratch_dir}/ledger"
    spark.createDataFrame([], "run_id bigint, server_name string, path string, fetched_at timestamp_ntz").write.parquet(ledger_path)
    lines = spark.createDataFrame([], "file_path string, line_no int, vin string, brand string, col string, odometer string")
    run = lambda number: plans.run_landing_ingest(
        spark, listing(spark), lines, ledger_path, f"{scratch_dir}/lines", number, ["brenna_[0-9]{8}[.]csv"])
    with files.claimed(spark, f"{ledger_path}/_running", "run 1"):
        with pytest.raises(files.AlreadyClaimed):
            run(2)
    run(3)
    with pytest.raises(landing.AlreadyFetched):
        run(4)
    assert {r["run_id"] for r in spark.read.parquet(ledger_path).collect()} == {3}
