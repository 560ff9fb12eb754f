"""Keyed hashing for pseudonymisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hash(value: Column | str, key: str) -> Column:
    """32 lower-case hex digits of MD5 over the UTF-8 text of the value followed by the key.

    Null stays null (concat propagates it) and non-text values are cast to
    text first. Runs as a native expression inside whole-stage codegen.
    Keyed MD5 is pseudonymisation, not anonymisation: keep the key secret.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.md5(F.concat(c.cast("string"), F.lit(key)))
