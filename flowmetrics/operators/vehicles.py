"""Vehicles followed along the production line: journeys, daily stock, partner reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.defaults import LINE_GATES, PLACEHOLDER_VIN, SHIPPING_GATE
from flowmetrics.functions.dates import day_bound, has_clock_time, micros
from flowmetrics.operators.cleaning import drop_placeholder_ids


def line_passages(passages: DataFrame, gates: Sequence[str] = LINE_GATES) -> DataFrame:
    """Passages of identified vehicles at the gates of the line, at a known time."""
    return drop_placeholder_ids(passages).where(F.col("genr_door").isin(*gates) & has_clock_time())


def _latest(gates: Sequence[str], *places: str) -> Column:
    """The latest passage of a group as a struct.

    Of passages at the same time the later gate in line order counts, then the
    smallest places in code point order, nulls last.
    """
    rank = F.array_position(F.array(*map(F.lit, gates)), F.col("genr_door"))
    tie_break = [c for place in places for c in (F.isnull(place).alias(f"no_{place}"), F.col(place))]
    return F.min(F.struct((-micros("pass_date")).alias("age"), (-rank).alias("to_go"), *tie_break,
                          "genr_door", "pass_date"))


def journeys(passages: DataFrame, gates: Sequence[str] = LINE_GATES) -> DataFrame:
    """One row per vehicle: first time at each gate, where it was last seen, gates it skipped.

    A gate is missed when it has no passage but an earlier and a later gate
    have one. Repeated rows change nothing, so they aren't removed first, and
    each task sends one row per vehicle, however often a vehicle passed.
    """
    times = [f"{gate.lower()}_at" for gate in gates]
    seen = line_passages(passages, gates).groupBy("vin").agg(
        *[F.min(F.when(F.col("genr_door") == gate, F.col("pass_date"))).alias(time) for gate, time in zip(gates, times)],
        _latest(gates, "site_code", "faml_grp_labl").alias("last"))
    missed = [
        F.when(F.col(time).isNull() & F.coalesce(*times[:i]).isNotNull() & F.coalesce(*times[i + 1:]).isNotNull(), gate)
        for i, (gate, time) in enumerate(zip(gates, times)) if 0 < i < len(gates) - 1]
    return seen.select(
        "vin", "last.site_code", "last.faml_grp_labl", *times, F.col("last.genr_door").alias("last_gate"),
        F.col("last.pass_date").alias("last_pass_date"),
        F.array_compact(F.array(*missed)).cast("array<string>").alias("missed_gates"))


def line_stock(passages: DataFrame, first_day: date, last_day: date, gates: Sequence[str] = LINE_GATES,
               shipping: str = SHIPPING_GATE) -> DataFrame:
    """Vehicles standing at each site and gate at the end of each day, both days included.

    A vehicle stands where it passed last, however long ago; at the shipping
    gate it has left. Only moves are counted: each adds a vehicle to one place
    and takes it from the one before, and the stock is the running total of
    a place's moves. So the work grows with the passages, not with vehicles
    times days.
    """
    t_type = passages.schema["pass_date"].dataType
    day = F.greatest(F.to_date("pass_date"), F.lit(first_day))
    stands = (
        line_passages(passages, gates).where(F.col("pass_date") < day_bound(last_day + timedelta(days=1), t_type))
        .groupBy("vin", day.alias("smon_date")).agg(_latest(gates, "site_code").alias("at"))
        .select("vin", "smon_date", "at.site_code", "at.genr_door")
        .withColumn("left", F.lead("smon_date").over(Window.partitionBy("vin").orderBy("smon_date")))
        .where(F.col("genr_door") != shipping)
    )
    moves = F.explode(F.array(F.struct(F.col("smon_date").alias("day"), F.lit(1).alias("change")),
                              F.struct(F.col("left").alias("day"), F.lit(-1).alias("change"))))
    changes = (stands.select("site_code", "genr_door", moves.alias("move")).where("move.day IS NOT NULL")
               .groupBy("site_code", "genr_door", "move.day").agg(F.sum("move.change").alias("change")))
    place = Window.partitionBy("site_code", "genr_door").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(place), 1), F.lit(last_day))
    return (changes.select("site_code", "genr_door", "day", until.alias("until"), F.sum("change").over(place).alias("n_vehicles"))
            .where("n_vehicles > 0")
            .select("site_code", "genr_door", F.explode(F.sequence("day", "until")).alias("smon_date"), "n_vehicles"))


def reconcile_partner_vehicles(lines: DataFrame, listing: DataFrame, passages: DataFrame,
                               shipping: str = SHIPPING_GATE, placeholder: str = PLACEHOLDER_VIN) -> DataFrame:
    """Every vehicle that partners report: its lines, first report, and whether it shipped.

    The status is `shipped` with a passage at the shipping gate, `in_plant`
    with others only, and `unknown` without any. Lines and passages are counted
    per vehicle before the join, so a vehicle seen very often is one row in it.
    """
    files = listing.groupBy(F.col("path").alias("file_path")).agg(F.min("lm_date").alias("reported"))
    reports = (drop_placeholder_ids(lines, placeholder=placeholder)
               .groupBy("vin", "file_path").agg(F.count(F.lit(1)).alias("n"))
               .join(files, "file_path", "left")
               .groupBy("vin").agg(F.sum("n").alias("n_lines"), F.min("reported").alias("first_reported_at")))
    shipped = F.col("genr_door") == shipping
    seen = drop_placeholder_ids(passages, placeholder=placeholder).groupBy("vin").agg(
        F.coalesce(F.bool_or(shipped), F.lit(False)).alias("has_shipped"),
        F.min(F.when(shipped & has_clock_time(), F.col("pass_date"))).alias("shipped_at"))
    status = (F.when(F.col("has_shipped"), "shipped").when(F.col("has_shipped").isNotNull(), "in_plant")
              .otherwise("unknown"))
    return reports.join(seen, "vin", "left").select(
        "vin", "n_lines", "first_reported_at", status.alias("status"), "shipped_at")
