"""Connected components of links between many items, as repeated joins."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.storage import stored


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each item of a batch to the smallest one that the batch connects it to."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = up
            return x

        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        found = [(x, root(x)) for x in parent if root(x) != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"]
        )


def components(links: DataFrame) -> DataFrame:
    """The smallest item that each linked one is connected to. Columns: item, root.

    `links` has whole numbers a and b, in any order. Rounds of large and small
    stars shrink every component to one star; the number of rounds grows with
    the logarithm of its size. Items without a link to another are not
    returned. Each round is written to the checkpoint folder.
    """
    edges = stored(links.where("a <> b").mapInArrow(_forest, "a bigint, b bigint").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select(F.col("a").alias("item"), F.col("b").alias("root"))
            return roots.union(edges.select("b", "b").distinct())
        before = state
