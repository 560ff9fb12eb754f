"""Whole-table profiling: overview, column statistics, warnings, histograms,
frequencies, correlations and missing values.

Every statistic runs over all rows. Most are one wide aggregation (one scan,
partial aggregation per task, a single small merge) followed by an unpivot
of the one-row result into one row per column. NaN counts as missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.functions.text import fill_missing
from flowmetrics.operators.ordering import first_k, running_total_before
from flowmetrics.operators.quantiles import exact_quantiles, sketched_quantiles
from flowmetrics.sources.workspace import shared_root

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
TEXT_TYPES = (T.StringType, T.VarcharType, T.CharType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType)


def _field(df: DataFrame, c: str) -> T.DataType:
    return df.schema[c].dataType


def is_missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN for floating-point columns."""
    col = F.col(c)
    if isinstance(_field(df, c), FLOAT_TYPES):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def integer_columns(df: DataFrame) -> list[str]:
    """Names of the integer columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGER_TYPES)]


def text_columns(df: DataFrame) -> list[str]:
    """Names of the text columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, TEXT_TYPES)]


def _clamp(r: Column) -> Column:
    """Correlation clipped to [-1, 1] against rounding; null stays null."""
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def _unpivot_row(row_df: DataFrame, structs: list[Column]) -> DataFrame:
    return row_df.select(F.inline(F.array(*structs)))


# --- overview -----------------------------------------------------------------

def profile_overview(df: DataFrame) -> DataFrame:
    """Rows, columns, missing cells and repeated rows, in one grouped pass.

    Grouping on every column both finds the distinct rows and carries the
    per-row missing count, so the whole overview costs one shuffle.
    """
    cols = df.columns
    missing_in_row = sum((is_missing(df, c).cast("long") for c in cols), F.lit(0).cast("long"))
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    stats = grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.coalesce(F.sum(F.col("_n") * missing_in_row), F.lit(0)).cast("bigint").alias("n_missing_cells"),
    )
    return stats.select(
        "n_rows",
        F.lit(len(cols)).cast("int").alias("n_columns"),
        "n_missing_cells",
        F.try_divide(F.col("n_missing_cells").cast("double"),
                     F.col("n_rows") * F.lit(len(cols))).alias("missing_share"),
        (F.col("n_rows") - F.col("_distinct")).alias("n_duplicate_rows"),
    )


# --- column statistics --------------------------------------------------------

PROFILE_SCHEMA = (
    "column_name string, data_type string, n_present bigint, n_missing bigint, "
    "n_distinct bigint, min_value string, max_value string, mean double, stddev double, "
    "p25 double, p50 double, p75 double, skewness double, kurtosis double, n_zeros bigint"
)


def _as_text(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, TIME_TYPES):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.BinaryType)):
        return F.lit(None).cast("string")
    return value.cast("string")


def _sample_skewness(n: Column, g1: Column, sd: Column) -> Column:
    """Adjusted sample skewness G1 from the population skewness g1."""
    return F.when((n > 2) & (sd > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def _sample_kurtosis(n: Column, g2: Column, sd: Column) -> Column:
    """Adjusted sample excess kurtosis G2 from the population excess kurtosis g2."""
    return F.when((n > 3) & (sd > 0),
                  ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def _present(df: DataFrame, c: str) -> Column:
    """The column with missing values as null (only floating columns need the NaN test)."""
    if isinstance(_field(df, c), FLOAT_TYPES):
        return F.when(~F.isnan(F.col(c)), F.col(c))
    return F.col(c)


def _one_row(parts: list[DataFrame]) -> DataFrame:
    """Stitch one-row aggregates side by side (a union and a trivial merge, no join)."""
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    cols = [c for part in parts for c in part.columns]
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


QUARTILES = (0.25, 0.5, 0.75)
#: Values of a column that one task counts, about.
VALUES_PER_TASK = 500_000
#: Most frequent values of a column that are counted apart from the others.
FREQUENT = 100


def profile_columns(df: DataFrame, approximate: bool = False, rsd_lg_k: int = 14) -> DataFrame:
    """Per column: counts, distinct values, min and max as text, and moments,
    quartiles and zeros for integer columns.

    Exact mode counts distinct values exactly and takes quartiles by linear
    interpolation; the quartiles, and about how many values each column has, are
    found by jobs that run at once (see `exact_quantiles`). Approximate mode uses mergeable sketches for both:
    distinct counts within 1%, and quartiles that are values of the column
    within half a percent of the exact rank.

    The aggregates share the scan's columns: plain statistics (hash
    aggregation with generated code), sketches (object aggregation, few
    functions), and one exact distinct count per column. These are kept apart,
    since a shared one would hold whole rows in memory, once per column.
    """
    plain: list[Column] = []
    sketch: list[Column] = []
    exact = {} if approximate else exact_quantiles(df, integer_columns(df), QUARTILES)
    for i, c in enumerate(df.columns):
        dtype = _field(df, c)
        present = _present(df, c)
        plain += [
            F.count(present).alias(f"present_{i}"),
            F.count_if(is_missing(df, c)).alias(f"missing_{i}"),
            F.min(present).alias(f"min_{i}"),
            F.max(present).alias(f"max_{i}"),
        ]
        if approximate:
            # A hash stands for a value of any type, empty text included.
            hashed = F.when(present.isNotNull(), F.xxhash64(present))
            sketch.append(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, rsd_lg_k)).alias(f"distinct_{i}"))
        if isinstance(dtype, INTEGER_TYPES):
            if approximate:
                sketch.append(sketched_quantiles(present, QUARTILES).alias(f"q_{i}"))
            else:
                plain.append(F.lit(exact[c]).cast("array<double>").alias(f"q_{i}"))
            plain += [
                F.avg(present).alias(f"mean_{i}"),
                F.stddev_samp(present).alias(f"sd_{i}"),
                F.skewness(present).alias(f"g1_{i}"),
                F.kurtosis(present).alias(f"g2_{i}"),
                F.count_if(present == 0).alias(f"zeros_{i}"),
            ]
    parts = [df.agg(*plain)]
    if sketch:
        parts.append(df.agg(*sketch))
    if not approximate:
        parts += _exact_distinct_rows(df)
    wide = _one_row(parts)
    structs = []
    for i, c in enumerate(df.columns):
        dtype = _field(df, c)
        is_int = isinstance(dtype, INTEGER_TYPES)
        n = F.col(f"present_{i}").cast("double")

        def num(expr: Column | None, is_int: bool = is_int) -> Column:
            return (expr if is_int and expr is not None else F.lit(None)).cast("double")

        sd = F.col(f"sd_{i}") if is_int else None
        distinct_col = f"distinct_{i}" if f"distinct_{i}" in wide.columns else None
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.lit(dtype.simpleString()).alias("data_type"),
            F.col(f"present_{i}").cast("bigint").alias("n_present"),
            F.col(f"missing_{i}").cast("bigint").alias("n_missing"),
            (F.coalesce(F.col(distinct_col), F.lit(0)) if distinct_col else F.lit(None))
            .cast("bigint").alias("n_distinct"),
            _as_text(F.col(f"min_{i}"), dtype).alias("min_value"),
            _as_text(F.col(f"max_{i}"), dtype).alias("max_value"),
            num(F.col(f"mean_{i}") if is_int else None).alias("mean"),
            num(F.when(n > 1, sd) if is_int else None).alias("stddev"),
            num(F.col(f"q_{i}")[0] if is_int else None).alias("p25"),
            num(F.col(f"q_{i}")[1] if is_int else None).alias("p50"),
            num(F.col(f"q_{i}")[2] if is_int else None).alias("p75"),
            num(_sample_skewness(n, F.col(f"g1_{i}"), sd) if is_int else None).alias("skewness"),
            num(_sample_kurtosis(n, F.col(f"g2_{i}"), sd) if is_int else None).alias("kurtosis"),
            (F.col(f"zeros_{i}") if is_int else F.lit(None)).cast("bigint").alias("n_zeros"),
        ))
    return _unpivot_row(wide, structs)


def _exact_distinct_rows(df: DataFrame) -> list[DataFrame]:
    """One-row counts of distinct values, each of which reads its own column only.

    Columns of few values drop their repeats where they are read. The values of
    others are dealt out to as many tasks as they need, so that no task holds
    more of them when the table grows. Their most frequent values are counted
    apart, since all rows of one value would meet in one task.
    """
    values = {i: _present(df, c) for i, c in enumerate(df.columns)
              if not isinstance(_field(df, c), (T.ArrayType, T.MapType, T.StructType))}
    if not values:
        return []
    sizes = df.agg(*[F.struct(F.approx_count_distinct(v).alias("distinct"), F.count(v).alias("all")).alias(str(i)) for i, v in values.items()]).first()
    many = {i: ceil(sizes[str(i)]["all"] / VALUES_PER_TASK) for i in values if sizes[str(i)]["distinct"] > VALUES_PER_TASK}
    # Hashes only part the rows, so that values with equal hashes are still told apart.
    frequent = df.agg(*[F.call_function("approx_top_k", F.xxhash64(values[i]), F.lit(FREQUENT)).alias(str(i)) for i in many]).first() if many else None
    counts = []
    for i, value in values.items():
        column = df.select(value.alias("value"))
        if i not in many:
            counts.append(column.agg(F.count_distinct("value").alias(f"distinct_{i}")))
            continue
        often = F.xxhash64("value").isin([top["item"] for top in frequent[str(i)]])
        dealt = column.where(F.col("value").isNotNull() & ~often).repartition(many[i], "value")
        parts = [part.agg(F.count_distinct("value").alias("n")) for part in (column.where(often), dealt)]
        counts.append(parts[0].unionAll(parts[1]).agg(F.sum("n").alias(f"distinct_{i}")))
    return counts


def profile_warnings(profile: DataFrame, missing_share: float = 0.05, zero_share: float = 0.10,
                     max_text_cardinality: int = 50) -> DataFrame:
    """Warnings per column from profile_columns: constant, unique, missing, zeros, high_cardinality."""
    n_rows = F.col("n_present") + F.col("n_missing")
    is_int = F.col("data_type").isin("tinyint", "smallint", "int", "bigint")
    is_text = F.col("data_type") == "string"
    rules = [
        ("constant", F.col("n_distinct") == 1),
        ("unique", F.col("n_distinct") == n_rows),
        ("missing", F.col("n_missing") > n_rows * missing_share),
        ("zeros", is_int & (F.col("n_zeros") > n_rows * zero_share)),
        ("high_cardinality", is_text & (F.col("n_distinct") > max_text_cardinality)),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (profile.select("column_name", F.explode(F.filter(flags, lambda w: w.isNotNull())).alias("warning")))


# --- distributions ------------------------------------------------------------

def numeric_histogram(df: DataFrame, columns: Sequence[str] | None = None, bins: int = 10) -> DataFrame:
    """Equal-width bins of each integer column, all bins listed, empty ones with n = 0.

    Two scans: one aggregate for the bounds (one row per column, collected),
    then one aggregate of conditional counts per bin, with no shuffle of rows.
    Bin i holds lower <= v < upper; the last bin also holds the maximum.
    """
    cols = list(columns) if columns is not None else integer_columns(df)
    bounds = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)],
                    *[F.count(c).alias(f"n_{i}") for i, c in enumerate(cols)]).first()
    counts: list[Column] = []
    meta: list[tuple[str, int, float, float, str]] = []
    for i, c in enumerate(cols):
        lo, hi = bounds[f"lo_{i}"], bounds[f"hi_{i}"]
        if lo is None:
            continue
        if lo == hi:
            meta.append((c, 0, float(lo), float(lo), f"n_{i}"))
            continue
        width = (float(hi) - float(lo)) / bins
        v = F.col(c).cast("double")
        for b in range(bins):
            lower = float(lo) + b * width
            upper = float(lo) + (b + 1) * width
            inside = (v >= lower) & (v < upper) if b < bins - 1 else (v >= lower)
            name = f"c_{i}_{b}"
            counts.append(F.count_if(inside).alias(name))
            meta.append((c, b, lower, upper, name))
    schema = "column_name string, bin int, lower double, upper double, n bigint"
    if not meta:
        return df.sparkSession.createDataFrame([], schema)
    row_counts = df.agg(*counts) if counts else df.agg(F.count(F.lit(1)).alias("_unused"))
    structs = []
    for c, b, lower, upper, name in meta:
        n_expr = F.lit(bounds[name]) if name.startswith("n_") else F.col(name)
        structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(b).alias("bin"),
                                F.lit(lower).alias("lower"), F.lit(upper).alias("upper"),
                                n_expr.cast("bigint").alias("n")))
    return _unpivot_row(row_counts, structs)


def value_frequencies(df: DataFrame, columns: Sequence[str] | None = None, k: int = 10,
                      marker: str = "?") -> DataFrame:
    """The k most frequent values of each column as text (null shown as the marker).

    Each column is counted by itself, so that its values travel alone. Every
    task keeps its k most frequent ones, and only these are merged.
    """
    cols = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if not isinstance(f.dataType, TIME_TYPES)]
    order = [F.desc("n"), F.asc("value")]
    tops = [
        first_k(df.groupBy(fill_missing(c, marker).alias("value")).agg(F.count(F.lit(1)).alias("n")), order, k, "rank")
        .select(F.lit(c).alias("column_name"), "rank", "value", "n") for c in cols]
    return reduce(DataFrame.unionByName, tops)


# --- correlations -------------------------------------------------------------

def pearson_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson r of each column pair over rows where both are present, in one aggregation."""
    cols = list(columns) if columns is not None else integer_columns(df)
    aggs, structs = [], []
    for j, (a, b) in enumerate(combinations(cols, 2)):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        aggs += [F.count_if(both).alias(f"n_{j}"), F.covar_samp(x, y).alias(f"cov_{j}"),
                 F.stddev_samp(x).alias(f"sx_{j}"), F.stddev_samp(y).alias(f"sy_{j}")]
        r = F.when((F.col(f"n_{j}") >= 2) & (F.col(f"sx_{j}") > 0) & (F.col(f"sy_{j}") > 0),
                   F.col(f"cov_{j}") / (F.col(f"sx_{j}") * F.col(f"sy_{j}")))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                F.col(f"n_{j}").cast("bigint").alias("n_pairs"),
                                _clamp(r).alias("r")))
    if not structs:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, n_pairs bigint, r double")
    return _unpivot_row(df.agg(*aggs), structs)


def _mean_ranks(values: DataFrame, col: str) -> DataFrame:
    """Mean rank (ties share the mean of their ranks) of each distinct value of a weighted column."""
    per_value = values.groupBy(col).agg(F.sum("_n").alias("_cnt"))
    below = running_total_before(per_value, [F.asc(col)], "_cnt", "_below")
    return below.select(col, (F.col("_below") + (F.col("_cnt") + 1) / 2.0).alias(f"_rank_{col}"))


def _value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of each combination of values, counted once for all column pairs."""
    shared_root(df.sparkSession)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).checkpoint()


def _joint_counts(cells: DataFrame, a: str, b: str) -> DataFrame:
    pairs = cells.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    return pairs.groupBy(F.col(a).alias("_x"), F.col(b).alias("_y")).agg(F.sum("_n").alias("_n"))


def spearman_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Spearman rho of each column pair: Pearson r of mean ranks over rows where both are present.

    The table is counted once by all columns; each pair is then reduced to its
    joint counts (x, y, n). Ranks come from a distributed running total over the
    distinct values. They are centred before they are squared, so that large
    tables lose no digits. A column is constant if its least rank is its largest.
    """
    cols = list(columns) if columns is not None else integer_columns(df)
    cells = _value_counts(df, cols) if len(cols) > 1 else df
    out = []
    for a, b in combinations(cols, 2):
        joint = _joint_counts(cells, a, b)
        total = joint.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
        ranked = joint.join(_mean_ranks(joint, "_x"), "_x").join(_mean_ranks(joint, "_y"), "_y")
        w = F.col("_n").cast("double")
        rx, ry = (F.col(c) - (total + 1) / 2.0 for c in ("_rank__x", "_rank__y"))
        sums = ranked.agg(
            F.sum(w * rx * ry).alias("sxy"), F.sum(w * rx * rx).alias("sxx"), F.sum(w * ry * ry).alias("syy"),
            ((F.min(rx) < F.max(rx)) & (F.min(ry) < F.max(ry))).alias("varies"),
        )
        rho = F.try_divide(F.col("sxy"), F.sqrt("sxx") * F.sqrt("syy"))
        out.append(sums.select(
            F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
            F.lit(total).cast("bigint").alias("n_pairs"),
            F.when(F.col("varies"), _clamp(rho)).alias("rho"),
        ))
    if not out:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, n_pairs bigint, rho double")
    result = out[0]
    for other in out[1:]:
        result = result.unionByName(other)
    return result


def _weighted_inversions(ranks, weights) -> float:
    """Sum of w_i * w_j over positions i < j with ranks[i] > ranks[j].

    Bottom-up merge levels, vectorised: at each level every element of a
    right block is matched against the sorted left block of its pair with
    a binary search, so the work is O(m log^2 m) in numpy, not per row.
    """
    import numpy as np

    m = len(ranks)
    if m < 2:
        return 0.0
    span = int(ranks.max()) + 1
    pos = np.arange(m)
    w = np.asarray(weights, dtype=np.float64)
    total = 0.0
    size = 1
    while size < m:
        pair = pos // (2 * size)
        left = (pos // size) % 2 == 0
        lkeys = pair[left] * span + ranks[left]
        order = np.argsort(lkeys, kind="stable")
        lkeys = lkeys[order]
        cum = np.concatenate(([0.0], np.cumsum(w[left][order])))
        rpair = pair[~left]
        not_greater = cum[np.searchsorted(lkeys, rpair * span + ranks[~left], side="right")]
        through_pair = cum[np.searchsorted(lkeys, (rpair + 1) * span, side="left")]
        total += float(np.dot(w[~left], through_pair - not_greater))
        size *= 2
    return total


def _inversions_within(pdf):
    """Weighted inversions of y in (x, y) order inside one range partition."""
    import numpy as np
    import pandas as pd

    pdf = pdf.sort_values(["_x", "_y"], kind="mergesort")
    ranks = np.unique(pdf["_y"].to_numpy(), return_inverse=True)[1].astype(np.int64)
    return pd.DataFrame({"inversions": [_weighted_inversions(ranks, pdf["_n"].to_numpy())]})


def _inversions_across(pdf):
    """Weighted pairs (a in an earlier partition, b) with y_a > y_b, for one range of y.

    Rows of kind 0 carry, per partition q, the weight of rows above this y
    range; rows of kind 1 are (partition, y, weight) entries of the range.
    Pairs with the upper row above the range come from a prefix sum over
    partitions; pairs inside the range are the inversions of y in
    (partition, y) order.
    """
    import numpy as np
    import pandas as pd

    n_parts = int(pdf["_parts"].iloc[0])
    above = np.zeros(n_parts, dtype=np.float64)
    init = pdf[pdf["_kind"] == 0]
    np.add.at(above, init["_p"].to_numpy().astype(int), init["_w"].to_numpy().astype(np.float64))
    before = np.concatenate(([0.0], np.cumsum(above)[:-1]))
    data = pdf[pdf["_kind"] == 1].sort_values(["_p", "_y"], kind="mergesort")
    parts = data["_p"].to_numpy().astype(int)
    weights = data["_w"].to_numpy().astype(np.float64)
    total = float(np.dot(weights, before[parts]))
    if len(data) > 1:
        ranks = np.unique(data["_y"].to_numpy(), return_inverse=True)[1].astype(np.int64)
        total += _weighted_inversions(ranks, weights)
    return pd.DataFrame({"inversions": [total]})


def _pairs_of(n: str) -> Column:
    """Pairs among n rows; doubles, as the product outgrows a long."""
    count = F.col(n).cast("double")
    return F.coalesce(F.sum(count * (count - 1) / 2), F.lit(0.0))


#: Distinct value pairs that one range of the Kendall count holds. The sweep over ranges adds
#: one row per pair of ranges, which this keeps far below the number of value pairs.
CELLS_PER_RANGE = 250_000


def _kendall_pair(counts: DataFrame, a: str, b: str, partitions: int | None) -> DataFrame:
    joint = _joint_counts(counts, a, b)
    partitions = partitions or max(1, ceil(joint.count() / CELLS_PER_RANGE))
    # Partition ids are materialized once (checkpoint) so every branch sees
    # the same ranges, whatever adaptive execution does to later stages.
    cells = joint.repartitionByRange(partitions, "_x", "_y").withColumn(
        "_p", F.spark_partition_id()).checkpoint()
    within = cells.groupBy("_p").applyInPandas(_inversions_within, "inversions double")
    per_y = cells.groupBy("_p", "_y").agg(F.sum("_n").alias("_w"))
    ranged = per_y.repartitionByRange(partitions, "_y").withColumn(
        "_r", F.spark_partition_id()).checkpoint()
    block = ranged.groupBy("_r", "_p").agg(F.sum("_w").alias("_t"))
    grid = (ranged.select("_r").distinct()
            .select("_r", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))).alias("_p"))
            .join(block, ["_r", "_p"], "left")
            .withColumn("_t", F.coalesce("_t", F.lit(0))))
    above = grid.withColumn("_w", F.coalesce(F.sum("_t").over(
        Window.partitionBy("_p").orderBy(F.desc("_r")).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).select("_r", "_p", F.lit(None).cast(ranged.schema["_y"].dataType).alias("_y"),
                          "_w", F.lit(0).alias("_kind"))
    entries = ranged.select("_r", "_p", "_y", "_w", F.lit(1).alias("_kind"))
    across = (entries.unionByName(above).withColumn("_parts", F.lit(partitions))
              .groupBy("_r").applyInPandas(_inversions_across, "inversions double"))
    discordant = within.unionByName(across).agg(F.coalesce(F.sum("inversions"), F.lit(0.0)).alias("nd"))
    ties_x = joint.groupBy("_x").agg(F.sum("_n").alias("t")).agg(
        _pairs_of("t").alias("n1"))
    ties_y = joint.groupBy("_y").agg(F.sum("_n").alias("t")).agg(
        _pairs_of("t").alias("n2"))
    sizes = joint.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n"),
                      _pairs_of("_n").alias("n3"))
    stats = (sizes.unionByName(ties_x, allowMissingColumns=True)
             .unionByName(ties_y, allowMissingColumns=True)
             .unionByName(discordant, allowMissingColumns=True)
             .agg(*[F.max(c).alias(c) for c in ("n", "n1", "n2", "n3", "nd")]))
    n = F.col("n").cast("double")
    n0 = n * (n - 1) / 2
    s = n0 - F.col("n1") - F.col("n2") + F.col("n3") - 2 * F.col("nd")
    den = (n0 - F.col("n1")) * (n0 - F.col("n2"))
    return stats.select(
        F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col("n").cast("bigint").alias("n_pairs"),
        _clamp(F.when(den > 0, s / F.sqrt(den))).alias("tau_b"))


def kendall_matrix(df: DataFrame, columns: Sequence[str] | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Kendall tau-b of each column pair over rows where both are present, exact, without pairs.

    With nd the discordant pairs and n1, n2, n3 the pairs tied in x, in y
    and in both: tau_b = (n0 - n1 - n2 + n3 - 2 nd) / sqrt((n0 - n1)(n0 - n2)).
    nd is the weighted inversion count of y in (x, y) order, counted inside
    (x, y) range partitions by merging sorted blocks and across partitions by a
    sweep over y ranges carrying one count per partition. Work is
    O(cells log cells) and no task holds more than its ranges. Unless given,
    `partitions` follows from the number of distinct value pairs.
    """
    shared_root(df.sparkSession)
    cols = list(columns) if columns is not None else integer_columns(df)
    counts = _value_counts(df, cols) if len(cols) > 1 else df
    out = [_kendall_pair(counts, a, b, partitions) for a, b in combinations(cols, 2)]
    if not out:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, n_pairs bigint, tau_b double")
    result = out[0]
    for other in out[1:]:
        result = result.unionByName(other)
    return result


# --- missing values -----------------------------------------------------------

def missing_by_column(df: DataFrame) -> DataFrame:
    """Missing count and share per column, in table order, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(df, c)).alias(f"m_{i}") for i, c in enumerate(df.columns)]
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.col(f"m_{i}").cast("bigint").alias("n_missing"),
                        F.try_divide(F.col(f"m_{i}").cast("double"), F.col("_rows")).alias("missing_share"))
               for i, c in enumerate(df.columns)]
    return _unpivot_row(df.agg(*aggs), structs)


def missing_patterns(df: DataFrame) -> DataFrame:
    """Each distinct set of missing columns (names in table order) and its row count."""
    names = F.array(*[F.when(is_missing(df, c), F.lit(c)) for c in df.columns])
    return (df.select(F.filter(names, lambda x: x.isNotNull()).alias("missing_columns"))
            .groupBy("missing_columns").agg(F.count(F.lit(1)).alias("n_rows")))


def missing_flag_correlation(df: DataFrame) -> DataFrame:
    """Pearson r between the missing indicators of every pair of columns that have missing values."""
    has = df.agg(*[F.max(is_missing(df, c).cast("int")).alias(f"h_{i}")
                   for i, c in enumerate(df.columns)]).first()
    with_missing = [c for i, c in enumerate(df.columns) if has[f"h_{i}"]]
    flags = df.select(*[is_missing(df, c).cast("double").alias(c) for c in with_missing])
    aggs, structs = [], []
    for j, (a, b) in enumerate(combinations(with_missing, 2)):
        aggs += [F.covar_samp(a, b).alias(f"cov_{j}"), F.stddev_samp(a).alias(f"sa_{j}"),
                 F.stddev_samp(b).alias(f"sb_{j}")]
        r = F.when((F.col(f"sa_{j}") > 0) & (F.col(f"sb_{j}") > 0),
                   F.col(f"cov_{j}") / (F.col(f"sa_{j}") * F.col(f"sb_{j}")))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                _clamp(r).alias("r")))
    if not structs:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, r double")
    return _unpivot_row(flags.agg(*aggs), structs)


# --- sizing -------------------------------------------------------------------

def max_text_lengths(df: DataFrame) -> DataFrame:
    """Longest value in characters of each text column (1 when all are null or empty)."""
    cols = text_columns(df)
    aggs = [F.max(F.length(c)).alias(f"l_{i}") for i, c in enumerate(cols)]
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.greatest(F.coalesce(F.col(f"l_{i}"), F.lit(0)), F.lit(1))
                        .cast("int").alias("max_length"))
               for i, c in enumerate(cols)]
    return _unpivot_row(df.agg(*aggs), structs)
