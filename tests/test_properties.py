"""Property tests against brute-force Python on small generated tables (made up for the tests)."""

from collections import defaultdict
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowmetrics.operators import cleaning, kpis
from flowmetrics.operators.ordering import with_position

SCHEMA = ("site_code string, genr_door string, faml_grp_labl string, vin string, "
          "pass_date timestamp_ntz")
BASE = datetime(2025, 9, 1)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["KA", "LM", "ka", None]),
        st.sampled_from(["GMON", "GFER", None]),
        st.sampled_from(["061", "B27", "", None]),
        st.sampled_from(["A", "B", "", " " * 16, " " * 17, None, "a"]),
        st.one_of(st.none(), st.integers(0, 5 * 24).map(lambda h: BASE + timedelta(hours=h))),
    ),
    max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_gate_kpi_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["site_code"], r["genr_door"], r["smon_date"]): r["n_vin"]
           for r in kpis.gate_daily_kpi(cleaning.valid_rows(df)).collect()}
    units = defaultdict(set)
    for site, gate, _, vin, t in rows:
        if vin is None or vin == " " * 17:
            continue
        units[(site, gate, t.date() if t else None)].add(vin)
    assert got == {k: len(v) for k, v in units.items()}
    again = {(r["site_code"], r["genr_door"], r["smon_date"]): r["n_vin"]
             for r in kpis.gate_daily_kpi(cleaning.clean(df.unionByName(df))).collect()}
    assert again == got


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-50, 50), max_size=60))
def test_positions_follow_the_sort(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = with_position(df, [F.asc("v"), F.asc("i")], partitions=3).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, len(values) + 1))
    assert [(r["v"], r["i"]) for r in got] == sorted((v, i) for i, v in enumerate(values))
