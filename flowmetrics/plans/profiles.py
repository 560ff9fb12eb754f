"""Whole-table profile of the raw passages, and its reference SQL."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.operators import profiling
from flowmetrics.sources.tables import read_table

# Passage columns with their Spark type names, in table order.
_COLUMNS = (
    ("site_code", "string"), ("genr_door", "string"), ("faml_grp_labl", "string"),
    ("vin", "string"), ("pass_date", "timestamp_ntz"), ("load_ts", "timestamp_ntz"),
    ("year", "int"), ("month", "int"), ("day", "int"),
)
_INTS = [c for c, t in _COLUMNS if t == "int"]


def passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw passages table."""
    return read_table(spark, tables_dir, "passages")


PROFILE_OVERVIEW_SQL = f"""
SELECT COUNT(*) AS n_rows, CAST({len(_COLUMNS)} AS INTEGER) AS n_columns,
       CAST(COALESCE(SUM({' + '.join(f'CAST({c} IS NULL AS BIGINT)' for c, _ in _COLUMNS)}), 0) AS BIGINT)
         AS n_missing_cells,
       CAST(COALESCE(SUM({' + '.join(f'CAST({c} IS NULL AS BIGINT)' for c, _ in _COLUMNS)}), 0) AS DOUBLE)
         / (COUNT(*) * {len(_COLUMNS)}) AS missing_share,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM passages) AS d) AS n_duplicate_rows
FROM passages
"""


def profile_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, missing cells and repeated rows of the raw passages."""
    return profiling.profile_overview(passages(spark, tables_dir))


def _column_sql(c: str, t: str) -> str:
    if t == "timestamp_ntz":
        lo, hi = (f"strftime(MIN({c}), '%Y-%m-%d %H:%M:%S.%f')",
                  f"strftime(MAX({c}), '%Y-%m-%d %H:%M:%S.%f')")
    else:
        lo, hi = f"CAST(MIN({c}) AS VARCHAR)", f"CAST(MAX({c}) AS VARCHAR)"
    if t == "int":
        nums = (f"AVG({c}) AS mean, STDDEV_SAMP({c}) AS stddev, "
                f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
                f"quantile_cont({c}, 0.75) AS p75, "
                f"CASE WHEN STDDEV_SAMP({c}) > 0 THEN skewness({c}) END AS skewness, "
                f"CASE WHEN STDDEV_SAMP({c}) > 0 THEN kurtosis({c}) END AS kurtosis, "
                f"COUNT(*) FILTER (WHERE {c} = 0) AS n_zeros")
    else:
        nums = ("CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, "
                "CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, "
                "CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis, "
                "CAST(NULL AS BIGINT) AS n_zeros")
    return (f"SELECT '{c}' AS column_name, '{t}' AS data_type, COUNT({c}) AS n_present, "
            f"COUNT(*) - COUNT({c}) AS n_missing, COUNT(DISTINCT {c}) AS n_distinct, "
            f"{lo} AS min_value, {hi} AS max_value, {nums} FROM passages")


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(_column_sql(c, t) for c, t in _COLUMNS)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-column statistics of the raw passages."""
    return profiling.profile_columns(passages(spark, tables_dir))


def profile_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column statistics with sketched distinct counts and quartiles, for large tables."""
    return profiling.profile_columns(passages(spark, tables_dir), approximate=True)


PROFILE_WARNINGS_SQL = f"""
WITH p AS ({PROFILE_COLUMNS_SQL}), q AS (SELECT *, n_present + n_missing AS n_rows FROM p)
SELECT column_name, 'constant' AS warning FROM q WHERE n_distinct = 1
UNION ALL SELECT column_name, 'unique' FROM q WHERE n_distinct = n_rows
UNION ALL SELECT column_name, 'missing' FROM q WHERE n_missing > n_rows * 0.05
UNION ALL SELECT column_name, 'zeros' FROM q WHERE data_type = 'int' AND n_zeros > n_rows * 0.10
UNION ALL SELECT column_name, 'high_cardinality' FROM q WHERE data_type = 'string' AND n_distinct > 50
"""


def profile_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constant, unique, often missing, often zero or high-cardinality passage columns."""
    return profiling.profile_warnings(profile_columns(spark, tables_dir))


NUMERIC_HISTOGRAM_SQL = f"""
WITH v AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM passages WHERE {c} IS NOT NULL"
    for c in _INTS)}),
s AS (SELECT column_name, MIN(v) AS lo, MAX(v) AS hi, COUNT(*) AS n FROM v GROUP BY column_name),
b AS (SELECT s.column_name, CAST(t.i AS INTEGER) AS bin,
             lo + t.i * ((hi - lo) / 10) AS lower, lo + (t.i + 1) * ((hi - lo) / 10) AS upper
      FROM s, range(10) AS t(i) WHERE hi > lo)
SELECT b.column_name, b.bin, b.lower, b.upper,
       (SELECT COUNT(*) FROM v WHERE v.column_name = b.column_name AND v.v >= b.lower
          AND (v.v < b.upper OR b.bin = 9)) AS n
FROM b
UNION ALL
SELECT column_name, 0, lo, lo, n FROM s WHERE hi = lo
"""


def numeric_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins of each integer passage column."""
    return profiling.numeric_histogram(passages(spark, tables_dir))


_FREQ_COLUMNS = [c for c, t in _COLUMNS if t != "timestamp_ntz"]

VALUE_FREQUENCIES_SQL = f"""
WITH p AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, COALESCE(CAST({c} AS VARCHAR), '?') AS value FROM passages"
    for c in _FREQ_COLUMNS)}),
c AS (SELECT column_name, value, COUNT(*) AS n FROM p GROUP BY column_name, value)
SELECT column_name,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank,
       value, n
FROM c QUALIFY rank <= 10
"""


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent values of each text and integer passage column."""
    return profiling.value_frequencies(passages(spark, tables_dir))


def _pair_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, COUNT(*) FILTER (WHERE {both}) AS n_pairs, "
            f"CASE WHEN STDDEV_SAMP({a}) FILTER (WHERE {both}) > 0 "
            f"AND STDDEV_SAMP({b}) FILTER (WHERE {both}) > 0 THEN corr({a}, {b}) END AS r FROM passages")


PEARSON_MATRIX_SQL = "\nUNION ALL\n".join(_pair_sql(a, b) for a, b in combinations(_INTS, 2))


def pearson_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each pair of integer passage columns."""
    return profiling.pearson_matrix(passages(spark, tables_dir))


def _rank_pair_sql(a: str, b: str) -> str:
    return f"""SELECT '{a}' AS col_a, '{b}' AS col_b, COUNT(*) AS n_pairs,
       CASE WHEN STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN corr(rx, ry) END AS rho
FROM (SELECT rank() OVER (ORDER BY {a}) + (COUNT(*) OVER (PARTITION BY {a}) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY {b}) + (COUNT(*) OVER (PARTITION BY {b}) - 1) / 2.0 AS ry
      FROM passages WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS ranked"""


SPEARMAN_MATRIX_SQL = "\nUNION ALL\n".join(_rank_pair_sql(a, b) for a, b in combinations(_INTS, 2))


def spearman_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman rank correlation of each pair of integer passage columns."""
    return profiling.spearman_matrix(passages(spark, tables_dir))


def _kendall_pair_sql(a: str, b: str) -> str:
    return f"""SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(n AS BIGINT) AS n_pairs,
       CASE WHEN (n0 - n1) * (n0 - n2) > 0 THEN s / sqrt((n0 - n1) * (n0 - n2)) END AS tau_b
FROM (SELECT SUM(n) AS n, SUM(n) * (SUM(n) - 1) / 2.0 AS n0,
             (SELECT SUM(t * (t - 1) / 2.0) FROM (SELECT SUM(n) AS t FROM c GROUP BY x) AS tx) AS n1,
             (SELECT SUM(t * (t - 1) / 2.0) FROM (SELECT SUM(n) AS t FROM c GROUP BY y) AS ty) AS n2,
             (SELECT SUM(l.n * r.n * sign(l.x - r.x) * sign(l.y - r.y)) / 2.0 FROM c AS l, c AS r) AS s
      FROM c) AS k"""


KENDALL_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (WITH c AS (SELECT {a} AS x, {b} AS y, COUNT(*) AS n FROM passages "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}) {_kendall_pair_sql(a, b)}) AS p{i}"
    for i, (a, b) in enumerate(combinations(_INTS, 2)))


def kendall_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kendall tau-b of each pair of integer passage columns."""
    return profiling.kendall_matrix(passages(spark, tables_dir))


MISSING_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS n_missing, "
    f"(COUNT(*) - COUNT({c})) / COUNT(*) AS missing_share FROM passages"
    for c, _ in _COLUMNS)


def missing_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and share of each passage column."""
    return profiling.missing_by_column(passages(spark, tables_dir))


MISSING_PATTERNS_SQL = f"""
SELECT list_filter([{', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c, _ in _COLUMNS)}],
                   lambda x: x IS NOT NULL) AS missing_columns,
       COUNT(*) AS n_rows
FROM passages GROUP BY 1
"""


def missing_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of passage columns missing together, with row counts."""
    return profiling.missing_patterns(passages(spark, tables_dir))


def _flag_pair_sql(a: str, b: str) -> str:
    fa, fb = f"CAST({a} IS NULL AS DOUBLE)", f"CAST({b} IS NULL AS DOUBLE)"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
            f"CASE WHEN STDDEV_SAMP({fa}) > 0 AND STDDEV_SAMP({fb}) > 0 THEN corr({fa}, {fb}) END AS r "
            f"FROM passages HAVING COUNT(*) FILTER (WHERE {a} IS NULL) > 0 "
            f"AND COUNT(*) FILTER (WHERE {b} IS NULL) > 0")


MISSING_FLAG_CORRELATION_SQL = "\nUNION ALL\n".join(
    _flag_pair_sql(a, b) for (a, _), (b, _) in combinations(_COLUMNS, 2))


def missing_flag_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the missing-value indicators of passage columns with gaps."""
    return profiling.missing_flag_correlation(passages(spark, tables_dir))
