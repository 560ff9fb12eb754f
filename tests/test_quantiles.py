"""Exact quantiles against sorted values."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowmetrics.operators import quantiles
from flowmetrics.operators.quantiles import exact_quantiles

SHARES = (0.0, 0.25, 0.5, 0.75, 0.99, 1.0)


def values(kind: str, rng: random.Random) -> list[int | None]:
    return {
        "distinct": lambda: rng.sample(range(-(10**12), 10**12), 3001),
        "few": lambda: rng.choices([1, 2, 7], weights=[5, 1, 1], k=2000),
        "one": lambda: [2**62],
        "two": lambda: [5, 8],
        "mixed": lambda: [0] * 1500 + [rng.randint(-9000, 9000) for _ in range(1501)] + [None] * 40,
        "none": lambda: [None, None],
    }[kind]()


@pytest.mark.parametrize("margin", [quantiles.RANK_MARGIN, -0.02])
def test_quantiles_equal_those_of_sorted_values(spark, monkeypatch, margin):
    """Also with a margin that puts quantiles outside the range that the sketch names."""
    monkeypatch.setattr(quantiles, "RANK_MARGIN", margin)
    rng = random.Random(3)
    kinds = ("distinct", "few", "one", "two", "mixed", "none")
    columns = {k: values(k, rng) for k in kinds}
    rows = [tuple(columns[k][i] if i < len(columns[k]) else None for k in kinds) for i in range(3100)]
    df = spark.createDataFrame(rows, ", ".join(f"`{k} column` bigint" for k in kinds)).repartition(4)
    found = exact_quantiles(df, df.columns, SHARES)
    for k in kinds:
        present = [v for v in columns[k] if v is not None]
        assert found[f"{k} column"] == (pytest.approx(np.quantile(present, SHARES).tolist(), rel=1e-12) if present else None)


def test_no_task_sorts_all_distinct_values(spark, monkeypatch):
    """Only values close to a quantile are sorted."""
    sorted_rows = []
    running_total = quantiles.running_total_before

    def watched(df, *args):
        sorted_rows.append(df.count())
        return running_total(df, *args)

    monkeypatch.setattr(quantiles, "running_total_before", watched)
    df = spark.range(300_000).select((F.xxhash64("id") % 10**9).alias("v"))
    found = exact_quantiles(df, ["v"], [0.25, 0.5])
    assert found["v"] == pytest.approx(np.quantile([r.v for r in df.collect()], [0.25, 0.5]).tolist(), rel=1e-12)
    assert 0 < sorted_rows[0] < 9000


def test_empty_table(spark):
    assert exact_quantiles(spark.createDataFrame([], "a int"), ["a"], [0.5]) == {"a": None}
    assert exact_quantiles(spark.range(3), [], [0.5]) == {}
