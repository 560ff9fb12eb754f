"""Text typing and sizing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^-?[0-9]+$"


def strict_long(text: Column | str) -> Column:
    """Whole number typed as bigint, or null.

    The text, after removing leading and trailing spaces, must be an optional
    minus sign followed by digits that fit a signed 64-bit integer. Empty text,
    `n/a`, `123.0` and over-long digit strings give null; `007` gives 7.
    """
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(WHOLE_NUMBER), trimmed.try_cast("bigint"))


def is_bad_whole_number(text: Column | str) -> Column:
    """True when the text is present but strict_long cannot type it."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNotNull() & strict_long(c).isNull()


def file_name(path: Column | str) -> Column:
    """Last path segment of a `server:/dir/name` or URI path."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/]*)$", 1)


def fill_missing(value: Column | str, marker: str = "?") -> Column:
    """Value as text, with null shown as the marker."""
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(c.cast("string"), F.lit(marker))
