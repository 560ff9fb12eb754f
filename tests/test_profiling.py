import math
from itertools import combinations

import pytest

from flowmetrics.operators import profiling

ROWS = [(1, 10, "a", 1.0), (2, 20, "b", float("nan")), (2, None, None, 2.0), (5, 30, "b", 2.0),
        (9, 40, "a", 3.0), (30, 0, "?", 3.0), (None, 0, None, None)]
SCHEMA = "x int, y int, s string, f double"


@pytest.fixture
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_sample_skewness_and_kurtosis_vector(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 2, 5, 9, 30)], "x int")
    r = profiling.profile_columns(df).first()
    assert r["skewness"] == pytest.approx(2.098787, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(4.530393, abs=1e-6)
    assert (r["p25"], r["p50"], r["p75"]) == (2.0, 3.5, 8.0)


def test_profile_columns_counts_nan_as_missing(table):
    got = {r["column_name"]: r for r in profiling.profile_columns(table).collect()}
    assert (got["f"]["n_present"], got["f"]["n_missing"], got["f"]["n_distinct"]) == (5, 2, 3)
    assert (got["x"]["min_value"], got["x"]["max_value"], got["x"]["n_zeros"]) == ("1", "30", 0)
    assert got["y"]["n_zeros"] == 2 and got["s"]["mean"] is None and got["s"]["min_value"] == "?"


def test_constant_and_all_null_columns(spark):
    df = spark.createDataFrame([(7, None), (7, None), (7, None)], "c int, n int")
    got = {r["column_name"]: r for r in profiling.profile_columns(df).collect()}
    assert got["c"]["stddev"] == 0.0 and got["c"]["skewness"] is None
    assert got["n"]["n_present"] == 0 and got["n"]["mean"] is None
    warn = {(r["column_name"], r["warning"]) for r in
            profiling.profile_warnings(profiling.profile_columns(df)).collect()}
    assert ("c", "constant") in warn and ("n", "missing") in warn
    hist = profiling.numeric_histogram(df).collect()
    assert [(r["column_name"], r["bin"], r["lower"], r["upper"], r["n"]) for r in hist] == [
        ("c", 0, 7.0, 7.0, 3)]


def test_values_of_large_columns_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(profiling, "VALUES_PER_TASK", 500)
    monkeypatch.setattr(profiling, "FREQUENT", 3)
    df = spark.range(9000).selectExpr(
        "id AS one", "IF(id % 3 = 0, 'often', string(id)) AS text", "IF(id % 2 = 0, NULL, id / 7) AS half",
        "IF(id % 9 = 0, double('NaN'), IF(id % 9 = 1, -0.0D, IF(id % 9 = 2, 0.0D, id))) AS real", "id % 5 AS few")
    got = {r["column_name"]: r["n_distinct"] for r in profiling.profile_columns(df).collect()}
    assert got == {"one": 9000, "text": 6001, "half": 4500, "real": 6001, "few": 5}
    counts = profiling._exact_distinct_rows(df)
    dealt = ["REPARTITION_BY_NUM" in c._jdf.queryExecution().executedPlan().toString() for c in counts]
    assert dealt == [True, True, True, True, False]


def test_approx_profile_close_to_exact(spark):
    df = spark.range(0, 20000).selectExpr("cast(id % 5000 as int) as v")
    exact = profiling.profile_columns(df).first()
    approx = profiling.profile_columns(df, approximate=True).first()
    assert abs(approx["n_distinct"] - exact["n_distinct"]) <= 0.05 * exact["n_distinct"]
    for q in ("p25", "p50", "p75"):
        assert abs(approx[q] - exact[q]) <= 0.01 * 5000 + 1


def test_overview(table):
    r = profiling.profile_overview(table.unionByName(table.where("x = 2 AND y IS NULL"))).first()
    assert (r["n_rows"], r["n_columns"], r["n_missing_cells"], r["n_duplicate_rows"]) == (8, 4, 8, 1)


def test_histogram_bins_sum_to_present(table):
    hist = profiling.numeric_histogram(table).collect()
    by_col = {}
    for r in hist:
        by_col.setdefault(r["column_name"], []).append(r)
    assert len(by_col["x"]) == 10 and sum(r["n"] for r in by_col["x"]) == 6
    assert by_col["x"][-1]["n"] == 1 and by_col["x"][0]["n"] == 3


def test_value_frequencies_marker_merges_with_literal(table):
    got = [(r["column_name"], r["rank"], r["value"], r["n"]) for r in
           profiling.value_frequencies(table, ["s"], k=2).orderBy("rank").collect()]
    assert got == [("s", 1, "?", 3), ("s", 2, "a", 2)]


def _brute_pearson(xs, ys):
    pts = [(a, b) for a, b in zip(xs, ys) if a is not None and b is not None]
    n = len(pts)
    if n < 2:
        return None
    mx = sum(a for a, _ in pts) / n
    my = sum(b for _, b in pts) / n
    sxy = sum((a - mx) * (b - my) for a, b in pts)
    sxx = sum((a - mx) ** 2 for a, _ in pts)
    syy = sum((b - my) ** 2 for _, b in pts)
    return None if sxx == 0 or syy == 0 else sxy / math.sqrt(sxx * syy)


def _mean_ranks(vals):
    order = sorted(vals)
    return [order.index(v) + (order.count(v) + 1) / 2 for v in vals]


def _brute_kendall(pts):
    n = len(pts)
    nc = nd = t1 = t2 = 0
    for (a1, b1), (a2, b2) in combinations(pts, 2):
        s = (a1 > a2) - (a1 < a2)
        t = (b1 > b2) - (b1 < b2)
        if s == 0:
            t1 += 1
        if t == 0:
            t2 += 1
        if s * t > 0:
            nc += 1
        elif s * t < 0:
            nd += 1
    n0 = n * (n - 1) / 2
    den = math.sqrt((n0 - t1) * (n0 - t2))
    return None if den == 0 else (nc - nd) / den


def _columns(spark):
    data = [(1, 3, 7), (2, 3, 7), (2, 1, 7), (5, None, 7), (9, 4, 7), (9, 4, 7), (None, 8, 7), (3, 0, 7)]
    return spark.createDataFrame(data, "a int, b int, c int"), data


def test_pearson_and_spearman_match_brute_force(spark):
    df, data = _columns(spark)
    pear = {(r["col_a"], r["col_b"]): r for r in profiling.pearson_matrix(df).collect()}
    spear = {(r["col_a"], r["col_b"]): r for r in profiling.spearman_matrix(df).collect()}
    names = ["a", "b", "c"]
    for i, j in combinations(range(3), 2):
        xs, ys = [d[i] for d in data], [d[j] for d in data]
        key = (names[i], names[j])
        expected = _brute_pearson(xs, ys)
        assert (pear[key]["r"] is None) == (expected is None)
        if expected is not None:
            assert pear[key]["r"] == pytest.approx(expected, abs=1e-9)
        pts = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
        rank_expected = _brute_pearson(_mean_ranks([p[0] for p in pts]), _mean_ranks([p[1] for p in pts]))
        assert spear[key]["n_pairs"] == len(pts)
        assert (spear[key]["rho"] is None) == (rank_expected is None)
        if rank_expected is not None:
            assert spear[key]["rho"] == pytest.approx(rank_expected, abs=1e-9)


def test_kendall_matches_brute_force(spark):
    df, data = _columns(spark)
    got = {(r["col_a"], r["col_b"]): r for r in profiling.kendall_matrix(df).collect()}
    names = ["a", "b", "c"]
    for i, j in combinations(range(3), 2):
        pts = [(d[i], d[j]) for d in data if d[i] is not None and d[j] is not None]
        expected = _brute_kendall(pts)
        r = got[(names[i], names[j])]
        assert r["n_pairs"] == len(pts)
        assert (r["tau_b"] is None) == (expected is None)
        if expected is not None:
            assert r["tau_b"] == pytest.approx(expected, abs=1e-9)


def test_missing_views(table):
    by_col = {r["column_name"]: (r["n_missing"], r["missing_share"])
              for r in profiling.missing_by_column(table).collect()}
    assert by_col["f"] == (2, 2 / 7) and by_col["x"] == (1, 1 / 7)
    patterns = {tuple(r["missing_columns"]): r["n_rows"] for r in profiling.missing_patterns(table).collect()}
    assert sum(patterns.values()) == 7 and patterns[()] == 4 and patterns[("x", "s", "f")] == 1
    flags = {(r["col_a"], r["col_b"]) for r in profiling.missing_flag_correlation(table).collect()}
    assert flags == {("x", "y"), ("x", "s"), ("x", "f"), ("y", "s"), ("y", "f"), ("s", "f")}


def test_max_text_lengths(spark):
    df = spark.createDataFrame([("é", None, 1, ""), ("abc ", None, 2, "")], "a string, b string, n int, e string")
    got = [(r["column_name"], r["max_length"]) for r in profiling.max_text_lengths(df).collect()]
    assert got == [("a", 4), ("b", 1), ("e", 1)]


def test_kendall_random_ties_many_partitions(spark):
    import random

    rng = random.Random(7)
    data = [(rng.randint(0, 6), rng.choice([None, 1, 2, 3, 4, 5, 6, 7, 8])) for _ in range(300)]
    df = spark.createDataFrame(data, "a int, b int")
    r = profiling.kendall_matrix(df, partitions=5).first()
    pts = [p for p in data if p[1] is not None]
    assert r["n_pairs"] == len(pts)
    assert r["tau_b"] == pytest.approx(_brute_kendall(pts), abs=1e-9)


def test_weighted_inversions_match_brute_force():
    import random

    import numpy as np

    rng = random.Random(11)
    for _ in range(100):
        m = rng.randint(1, 30)
        ranks = np.array([rng.randint(0, 5) for _ in range(m)], dtype=np.int64)
        weights = np.array([rng.randint(1, 4) for _ in range(m)], dtype=np.float64)
        brute = sum(weights[i] * weights[j] for i in range(m) for j in range(i + 1, m)
                    if ranks[i] > ranks[j])
        assert profiling._weighted_inversions(ranks, weights) == pytest.approx(brute)
