"""Relational databases over JDBC: query and partitioned reads, table writes in
every mode, truncating reloads, and text columns sized to their longest value.

Reads run inside the database (the SQL text is passed through); executors
open their own connections, so the database must be reachable from every
executor. Credentials travel as connection properties, never in the URL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.operators.profiling import max_text_lengths

# Rows fetched per round trip on reads, and rows per insert batch on writes.
FETCH_SIZE = 20_000
BATCH_SIZE = 10_000

WRITE_MODES = ("append", "overwrite", "error", "truncate")


@dataclass(frozen=True)
class JdbcTarget:
    """A database: URL plus connection properties (user, password, driver)."""

    url: str
    properties: dict = field(default_factory=dict)
    fetch_size: int = FETCH_SIZE
    batch_size: int = BATCH_SIZE


def _closing_bracket(text: str) -> int:
    """Index of the bracket closing the one at position 0, or -1."""
    depth, quote = 0, None
    for i, ch in enumerate(text):
        if quote:
            if ch == quote:
                quote = None
            continue
        if ch in ("'", '"'):
            quote = ch
        elif ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
            if depth == 0:
                return i
    return -1


_ALIAS = re.compile(r"^\s*(?:AS\s+)?[A-Za-z_][A-Za-z0-9_]*\s*$", re.IGNORECASE)
_QUERY_START = re.compile(r"^[\s(]*(SELECT|WITH)\b", re.IGNORECASE)


def as_subquery(query: str, alias: str = "q") -> str:
    """SQL text given bare, bracketed, or bracketed with an alias, as `(<query>) <alias>`.

    Surrounding white space is ignored. Text that is not a SELECT or WITH
    query raises ValueError.
    """
    text = query.strip()
    if text.startswith("("):
        end = _closing_bracket(text)
        rest = text[end + 1:] if end > 0 else None
        if rest is not None and (rest.strip() == "" or _ALIAS.match(rest)):
            text = text[1:end].strip()
    if not _QUERY_START.match(text):
        raise ValueError("not a query: expected SELECT or WITH")
    return f"({text}) {alias}"


def read_query(spark: SparkSession, target: JdbcTarget, query: str) -> DataFrame:
    """Run SQL inside the database and return its rows (fetch size 20,000 by default)."""
    props = {**target.properties, "fetchsize": str(target.fetch_size)}
    return spark.read.jdbc(target.url, as_subquery(query), properties=props)


def read_partitioned(spark: SparkSession, target: JdbcTarget, table: str,
                     column: str | None = None, lower_bound: int | None = None,
                     upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table or query as parallel ranges of a numeric column.

    The bounds only set the stride: rows outside them land in the first and
    last ranges, none is filtered. The four range arguments go together.
    """
    parts = (column, lower_bound, upper_bound, num_partitions)
    given = [p is not None for p in parts]
    if any(given) and not all(given):
        raise ValueError("column, lower_bound, upper_bound and num_partitions go together")
    relation = as_subquery(table) if _QUERY_START.match(table.strip().lstrip("(")) else table
    props = {**target.properties, "fetchsize": str(target.fetch_size)}
    if not all(given):
        return spark.read.jdbc(target.url, relation, properties=props)
    return spark.read.jdbc(target.url, relation, column=column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=props)


def sized_column_types(df: DataFrame, type_name: str = "VARCHAR") -> str:
    """DDL for the text columns, each as wide as its longest value (at least 1).

    One aggregation over the table; only the widths come back to the driver.
    """
    widths = max_text_lengths(df).collect()
    return ", ".join(f"{r['column_name']} {type_name}({r['max_length']})" for r in widths)


def write_table(df: DataFrame, target: JdbcTarget, table: str, mode: str = "overwrite",
                column_types: str | None = None) -> None:
    """Write a table in append, overwrite, error or truncate mode; the name is used as given.

    truncate empties the existing table and inserts, keeping its definition
    (types, widths, grants); it needs the table to exist.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    writer = df.write.option("batchsize", str(target.batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if mode == "truncate":
        writer = writer.option("truncate", "true")
    spark_mode = {"error": "errorifexists", "truncate": "overwrite"}.get(mode, mode)
    writer.jdbc(target.url, table, mode=spark_mode, properties=dict(target.properties))


def write_sized_table(df: DataFrame, target: JdbcTarget, table: str, mode: str = "overwrite",
                      column_types: str | None = None) -> None:
    """Create or replace a table with text columns sized to their longest value.

    Explicit column types, when given, replace every inferred one.
    """
    ddl = column_types or sized_column_types(df)
    write_table(df, target, table, mode=mode, column_types=ddl or None)
