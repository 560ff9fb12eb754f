"""Cleaning and distinct-vehicle KPIs.

The passages here are made up for the tests.
"""

from datetime import date, datetime

from pyspark.sql import functions as F

from flowmetrics.defaults import PLACEHOLDER_VIN
from flowmetrics.operators import cleaning, kpis, privacy
from tests.conftest import rows_of

SCHEMA = ("site_code string, genr_door string, faml_grp_labl string, vin string, "
          "pass_date timestamp_ntz")


def edge_rows(spark):
    t = datetime
    rows = [
        ("KA", "GMON", "007", "A", t(2025, 9, 18)),
        ("KA", "GMON", "007", "A", t(2025, 9, 18)),            # exact repeat: dropped
        ("KA", "GMON", "007", "A", t(2025, 9, 18, 9)),         # second pass same day: kept
        ("KA", "GMON", "007", "A", t(2025, 9, 19, 9)),         # next day: counted again
        ("KA", "GMON", "B12", PLACEHOLDER_VIN, t(2025, 9, 18, 9)),  # placeholder: dropped
        ("KA", "GMON", "B12", None, t(2025, 9, 18, 9)),        # null id: dropped
        ("KA", "GMON", "B12", "", t(2025, 9, 18, 9)),          # empty id: kept
        ("KA", "GMON", "B12", " " * 16, t(2025, 9, 18, 9)),    # 16 spaces: kept
        ("KA", "GMON", None, "B", t(2025, 9, 21)),             # null family: a group
        ("KA", "GMON", "B12", "C", None),                      # null time: null day
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_clean_edge_cases(spark):
    cleaned = cleaning.clean(edge_rows(spark))
    assert cleaned.count() == 7
    assert cleaned.where(F.col("vin") == PLACEHOLDER_VIN).count() == 0
    assert cleaned.where(F.col("pass_date").isNull()).first()["smon_date"] is None


def test_clean_is_idempotent(spark):
    once = cleaning.clean(edge_rows(spark))
    twice = cleaning.clean(once.drop("smon_date"))
    assert rows_of(once) == rows_of(twice)


def test_distinct_units_by_family_and_day(spark):
    cleaned = cleaning.clean(edge_rows(spark))
    by_family = {r["faml_grp_labl"]: r["n_vin"]
                 for r in kpis.count_distinct_units(cleaned, ["faml_grp_labl"]).collect()}
    assert by_family == {"007": 1, "B12": 3, None: 1}
    daily = kpis.count_distinct_units(cleaned, ["faml_grp_labl", "smon_date"])
    assert daily.agg(F.sum("n_vin")).first()[0] == 6


def test_null_id_counts_once_without_cleaning(spark):
    raw = edge_rows(spark).where(F.col("faml_grp_labl") == "B12")
    n = kpis.count_distinct_units(raw, ["faml_grp_labl"]).first()["n_vin"]
    assert n == 5  # placeholder, null, empty, 16 spaces, C


def test_repeating_input_changes_nothing(spark):
    raw = edge_rows(spark)
    a = kpis.gate_daily_kpi(cleaning.clean(raw))
    b = kpis.gate_daily_kpi(cleaning.clean(raw.unionByName(raw)))
    assert rows_of(a) == rows_of(b)


def test_masking_ids_keeps_counts(spark):
    cleaned = cleaning.clean(edge_rows(spark))
    masked = privacy.pseudonymise(cleaned, ["vin"], "secret")
    assert rows_of(kpis.gate_daily_kpi(cleaned)) == rows_of(kpis.gate_daily_kpi(masked))


def test_daily_kpi_types_and_sort(spark):
    cleaned = cleaning.clean(edge_rows(spark)).drop("genr_door")
    kpi = kpis.sorted_kpi(kpis.daily_kpi(cleaned))
    assert dict(kpi.dtypes)["smon_date"] == "timestamp_ntz"
    keys = [(r["faml_grp_labl"], r["smon_date"]) for r in kpi.collect()]
    assert keys[-1][0] is None  # nulls last
    assert keys[0] == ("007", datetime(2025, 9, 18))


def test_top_k_groups_ties(spark):
    kpi = spark.createDataFrame(
        [("KA", "a", date(2025, 9, 1), 5), ("KA", None, date(2025, 9, 1), 5),
         ("KA", "b", date(2025, 9, 1), 7), ("LM", "a", date(2025, 9, 1), 1)],
        "site_code string, faml_grp_labl string, smon_date date, n_vin bigint")
    top = kpis.top_k_groups(kpi, 3).collect()
    assert [(r["rank"], r["faml_grp_labl"]) for r in top] == [(1, "b"), (2, "a"), (3, None)]


def test_approx_is_exact_for_small_groups_and_repeat_proof(spark):
    rows = [("KA", "f", date(2025, 9, 1), f"V{i}") for i in range(9)]
    rows += [("KA", "g", date(2025, 9, 1), f"W{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "site_code string, faml_grp_labl string, smon_date date, vin string")
    keys = ["site_code", "faml_grp_labl", "smon_date"]
    est = {r["faml_grp_labl"]: r["n_vin_est"] for r in kpis.approx_distinct_units(df, keys).collect()}
    assert est["f"] == 9.0
    assert abs(est["g"] - 2000) <= 200
    again = {r["faml_grp_labl"]: r["n_vin_est"]
             for r in kpis.approx_distinct_units(df.unionByName(df), keys).collect()}
    assert again == est


def test_monthly_counts_vehicle_once_per_month(spark):
    rows = [("KA", "GMON", "f", "A", datetime(2025, 9, d)) for d in (1, 2, 30)]
    rows += [("KA", "GMON", "f", "A", datetime(2025, 10, 1)), ("KA", "GFER", "f", "B", datetime(2025, 9, 1))]
    cleaned = cleaning.clean(spark.createDataFrame(rows, SCHEMA))
    got = {(r["month"], r["n_vin"]) for r in kpis.monthly_family_kpi(cleaned).collect()}
    assert got == {(date(2025, 9, 1), 1), (date(2025, 10, 1), 1)}


def test_kpi_total_counts_vehicle_per_day_and_zero_when_empty(spark):
    kpi = kpis.daily_kpi(cleaning.clean(edge_rows(spark)).drop("genr_door"))
    total = kpis.kpi_total(kpi).first()
    assert (total["kpi_rows"], total["n_vin_total"]) == (5, 6)
    empty = kpis.kpi_total(kpi.where("false")).first()
    assert (empty["kpi_rows"], empty["n_vin_total"]) == (0, 0)


def test_approx_counts_empty_ids(spark):
    df = spark.createDataFrame([("KA", ""), ("KA", "A"), ("LM", "")], "site_code string, vin string")
    est = {r["site_code"]: r["n_vin_est"] for r in kpis.approx_distinct_units(df, ["site_code"]).collect()}
    assert est == {"KA": 2.0, "LM": 1.0}


def test_pseudonymise_keeps_order_rows_and_nulls(spark):
    df = edge_rows(spark)
    masked = privacy.pseudonymise(df, ["vin", "faml_grp_labl"], "k")
    assert masked.columns == df.columns and masked.count() == df.count()
    assert masked.where(F.col("vin").isNull()).count() == df.where(F.col("vin").isNull()).count()
    lookup = privacy.pseudonym_lookup(df, ["vin", "faml_grp_labl"], "k")
    assert lookup.columns == ["vin", "faml_grp_labl", "vin_HASH", "faml_grp_labl_HASH"]
    import pytest

    with pytest.raises(ValueError):
        privacy.pseudonymise(df, ["no_such_column"], "k")
