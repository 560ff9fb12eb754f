"""Date and time expressions."""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SHORT_DAY = r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$"


def event_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp (null stays null)."""
    return F.to_date(ts)


def parse_day(text: Column | str) -> Column:
    """Day written as yyyy-MM-dd or dd/MM/yy (two-digit years are 20yy); null otherwise.

    The text must match one of the two shapes exactly; junk never raises.
    """
    c = F.col(text) if isinstance(text, str) else text
    return (
        F.when(c.rlike(ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(SHORT_DAY), F.try_to_date(c, "dd/MM/yy"))
    )


def parse_day_text(text: str | None) -> date | None:
    """Driver-side twin of parse_day for configuration values."""
    if text is None:
        return None
    for shape, fmt in ((ISO_DAY, "%Y-%m-%d"), (SHORT_DAY, "%d/%m/%y")):
        if not re.fullmatch(shape.strip("^$"), text):
            continue
        try:
            parsed = datetime.strptime(text, fmt).date()
        except ValueError:
            continue
        if fmt == "%d/%m/%y":
            parsed = parsed.replace(year=2000 + parsed.year % 100)
        return parsed
    return None


def midnight(day: Column | str) -> Column:
    """Date to the timestamp at its midnight (no time zone)."""
    c = F.col(day) if isinstance(day, str) else day
    return c.cast(TimestampNTZType())


def day_bound(day: date, data_type: DataType) -> Column:
    """Midnight of a day as a literal of the compared column's type.

    Casting the literal, never the column, keeps the comparison pushable
    into the Parquet scan.
    """
    return F.lit(f"{day.isoformat()} 00:00:00").cast(data_type)


def date_parts(day: Column | str) -> tuple[Column, Column, Column]:
    """Zero-padded year, month and day text of a date, for dated directories."""
    return (
        F.date_format(day, "yyyy"),
        F.date_format(day, "MM"),
        F.date_format(day, "dd"),
    )


def landed_on_or_after(day: date, year: str = "year", month: str = "month",
                       day_col: str = "day") -> Column:
    """Rows whose landing partition (year, month, day integers) is on or after a day.

    Written on the partition columns alone so it prunes year=/month=/day=
    directories and pushes into Parquet row-group statistics.
    """
    y, m, d = F.col(year), F.col(month), F.col(day_col)
    return ((y > day.year)
            | ((y == day.year) & (m > day.month))
            | ((y == day.year) & (m == day.month) & (d >= day.day)))


def micros(time: Column | str) -> Column:
    """Microseconds from 1970 to a timestamp without time zone, in no session's time zone."""
    of_day = (F.hour(time) * 3600 + F.minute(time) * 60).cast("long") * 1_000_000 + (
        F.extract(F.lit("SECOND"), F.col(time) if isinstance(time, str) else time) * 1_000_000).cast("long")
    return F.unix_date(F.to_date(time)).cast("long") * 86_400_000_000 + of_day


def has_clock_time(time: str = "pass_date") -> Column:
    """True for a time that is neither null nor the clock reset, 1970-01-01 00:00:00."""
    return F.col(time) != F.lit("1970-01-01 00:00:00").cast(TimestampNTZType())
