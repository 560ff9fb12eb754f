"""Keyed-hash pseudonymisation of chosen columns, and the clear-to-hash lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.hashing import keyed_hash


def pseudonymise(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Replace each chosen column by its keyed hash; names, order and row count kept."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns to mask are not in the table: {missing}")
    return df.withColumns({c: keyed_hash(c, key) for c in columns})


def pseudonym_lookup(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Distinct tuples of the clear columns, then one `<c>_HASH` column per column.

    Distinctness is over the whole tuple. The hashes are computed after the
    distinct, once per tuple rather than once per row.
    """
    cols = list(columns)
    return df.select(*cols).distinct().select(
        *cols, *[keyed_hash(c, key).alias(f"{c}_HASH") for c in cols]
    )


def distinct_keyed_ids(df: DataFrame, id_col: str, key: str,
                       out: str | None = None) -> DataFrame:
    """Every distinct id (null once) with its keyed hash."""
    return df.select(id_col).distinct().withColumn(out or f"{id_col}_hash", keyed_hash(id_col, key))


def change_key(masked: DataFrame, lookup: DataFrame, columns: Sequence[str], new_key: str) -> DataFrame:
    """A masked table under a new key, from the lookup of its clear values.

    Every row and the column order are kept; null stays null. A masked value
    that the lookup lacks raises while the rows are computed, so no hash of the
    old key is ever passed on. The lookup has one row per value, so a value
    held by many rows is a skewed join that adaptive execution splits.
    """
    out = masked
    for i, c in enumerate(columns):
        renewed = lookup.where(F.col(c).isNotNull()).select(c, f"{c}_HASH").distinct().select(
            F.col(f"{c}_HASH").alias(f"_old_{i}"), keyed_hash(c, new_key).alias(f"_new_{i}"))
        out = out.join(renewed, F.col(c) == F.col(f"_old_{i}"), "left")
    lacks = "a masked value is missing from the pseudonym lookup"
    return out.select(*[
        F.when(F.col(c).isNotNull(), F.coalesce(
            f"_new_{columns.index(c)}", F.raise_error(F.lit(f"{lacks}: column {c}")).cast("string"))).alias(c)
        if c in columns else F.col(c) for c in masked.columns])
