"""Sorting, previews, top-k and gap-free positions over a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.sources.workspace import shared_root

_LOCAL_BITS = 33


def sort_rows(df: DataFrame, keys: Sequence[str], nulls_last: bool = True,
              descending: bool = False) -> DataFrame:
    """Sort on one or more keys, with nulls placed first or last."""
    if descending:
        order = [F.desc_nulls_last(k) if nulls_last else F.desc_nulls_first(k) for k in keys]
    else:
        order = [F.asc_nulls_last(k) if nulls_last else F.asc_nulls_first(k) for k in keys]
    return df.orderBy(*order)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows, unsorted; stops reading once n rows are found."""
    return df.limit(n)


def first_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first k rows of a total order, numbered 1..k.

    `orderBy().limit()` is planned as TakeOrderedAndProject (a top-k per task
    and a merge of k rows each); numbering then runs over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def with_position(df: DataFrame, order: Sequence[Column], position: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Number every row 1..n in a total order without a single-partition window.

    Rows are range-partitioned on the order and sorted within partitions; an
    id increasing in that order gives each row's place in its partition, and
    a tiny table of per-partition counts (one row per partition) gives the
    offset added to it. The ranged rows are written to the checkpoint folder
    once, so that both branches see the same ranges.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = list(order)
    ranged = (
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft("_part", _LOCAL_BITS))
        .checkpoint()
    )
    offsets = (
        ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_offset", F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .select("_part", "_offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(position, (F.col("_offset") + F.col("_local") + 1).cast("int"))
        .drop("_mid", "_part", "_local", "_offset")
    )


def running_total_before(df: DataFrame, order: Sequence[Column], weight: str, out: str,
                         partitions: int | None = None) -> DataFrame:
    """Sum of `weight` over all rows strictly before each row in a total order.

    Rows are range-partitioned on the order; a window inside each range
    gives the local running total, and a table of per-range totals (one row
    per partition, broadcast) gives the offset. No task sees more than its
    range, unlike a running-total window without a partition key. The ranged
    rows are written to the checkpoint folder once, for both branches.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = list(order)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)))
    offsets = (
        ranged.groupBy("_part").agg(F.sum(weight).alias("_tot"))
        .withColumn("_offset", F.coalesce(
            F.sum("_tot").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .select("_part", "_offset")
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
