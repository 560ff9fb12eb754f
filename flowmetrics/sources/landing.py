"""Partner landing zone: file listings, pattern selection, fetch ledger and line typing.

A listing is a DataFrame of (path, server_name, dirpath, name, lm_date,
is_directory, size_bytes), one row per entry; `listing_from_directory` builds
one from real files. Selection rules run as Spark expressions over the
listing, so thousands of partner directories are handled in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.functions.text import is_bad_whole_number, strict_long
from flowmetrics.operators.ordering import with_position



class NoMatchingFile(RuntimeError):
    """A file-name pattern matched no candidate file anywhere."""


class AlreadyFetched(RuntimeError):
    """Chosen files were fetched by an earlier run and overwrite was not asked."""


def listing_from_directory(spark: SparkSession, root: str, server_name: str = "local") -> DataFrame:
    """Listing of real files under a root, from file metadata only (contents are not read).

    The binaryFile source skips subdirectories and names starting with `_` or `.`.
    """
    meta = (spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(root)
            .select("path", "modificationTime", "length"))
    return meta.select(
        F.col("path"),
        F.lit(server_name).alias("server_name"),
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("dirpath"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("lm_date"),
        F.lit(False).alias("is_directory"),
        F.col("length").alias("size_bytes"),
    )


def candidates(listing: DataFrame) -> DataFrame:
    """Entries that are files and not hidden (names not starting with `.` or `_`)."""
    name = F.col("name")
    return listing.where(~F.col("is_directory") & ~name.startswith(".") & ~name.startswith("_"))


def list_directory(listing: DataFrame, server_name: str, dirpath: str) -> DataFrame:
    """One directory's entries, newest first (ties to the greater name), numbered from 1.

    A directory with no entries raises FileNotFoundError.
    """
    entries = listing.where((F.col("server_name") == server_name) & (F.col("dirpath") == dirpath))
    if entries.limit(1).count() == 0:
        raise FileNotFoundError(f"{server_name}:{dirpath} has no entries")
    numbered = with_position(
        entries.select("name", "lm_date", "is_directory", "size_bytes"),
        [F.desc("lm_date"), F.desc("name")],
    )
    return numbered


def _matched_patterns(patterns: Sequence[str]) -> Column:
    """Array of the patterns found anywhere in the name (unanchored, case-sensitive)."""
    name = F.col("name")
    hits = [F.when(name.rlike(p), F.lit(p)) for p in patterns]
    return F.filter(F.array(*hits), lambda p: p.isNotNull())


def _require_every_pattern(files: DataFrame, patterns: Sequence[str]) -> None:
    """Raise NoMatchingFile when some pattern matches no file (one small aggregate)."""
    if not patterns:
        return
    name = F.col("name")
    row = files.agg(*[F.max(name.rlike(p).cast("int")).alias(f"p{i}")
                      for i, p in enumerate(patterns)]).first()
    missing = [p for i, p in enumerate(patterns) if not row[f"p{i}"]]
    if missing:
        raise NoMatchingFile(f"no landing file matches {missing}")


def select_by_patterns(listing: DataFrame, patterns: Sequence[str] | None) -> DataFrame:
    """Candidate files whose names match any pattern, each once; no pattern means all."""
    files = candidates(listing)
    cols = ["path", "server_name", "dirpath", "name", "lm_date"]
    if not patterns:
        return files.select(*cols)
    _require_every_pattern(files, patterns)
    return files.where(F.size(_matched_patterns(patterns)) > 0).select(*cols)


def latest_per_pattern(listing: DataFrame, patterns: Sequence[str],
                       require_all: bool = False) -> DataFrame:
    """Per (server, directory, pattern): the newest matching file, ties to the greater name.

    One aggregation with a struct max (lm_date, then name), partially
    aggregated per task; no sort or window over the listing.
    """
    files = candidates(listing)
    if require_all:
        _require_every_pattern(files, patterns)
    exploded = files.select(
        "server_name", "dirpath", "name", "path", "lm_date",
        F.explode(_matched_patterns(patterns)).alias("pattern"),
    )
    best = exploded.groupBy("server_name", "dirpath", "pattern").agg(
        F.max(F.struct("lm_date", "name", "path")).alias("w"))
    return best.select("server_name", "dirpath", "pattern",
                       F.col("w.path").alias("path"), F.col("w.lm_date").alias("lm_date"))


def ledger_status(chosen_paths: DataFrame, ledger: DataFrame) -> DataFrame:
    """New or already fetched, with the last fetch time, for each chosen path."""
    last = ledger.groupBy("path").agg(F.max("fetched_at").alias("last_fetched_at"))
    return (
        chosen_paths.select("path").distinct()
        .join(last, "path", "left")
        .select("path",
                F.when(F.col("last_fetched_at").isNull(), F.lit("new"))
                .otherwise(F.lit("fetched")).alias("status"),
                "last_fetched_at")
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Partner lines with odometer typed as a whole number (null when it cannot be)."""
    return lines.withColumn("odometer", strict_long("odometer"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines whose odometer text is present but not a whole number, raw text kept."""
    return lines.where(is_bad_whole_number("odometer")).select("file_path", "line_no", "odometer")


def file_line_counts(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed file (not directory): its data lines, 0 when none."""
    counts = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
    files = listing.where(~F.col("is_directory")).select("path", "name", "lm_date", "size_bytes")
    return (
        files.join(counts, files["path"] == counts["file_path"], "left")
        .select("path", "name", "lm_date", "size_bytes",
                F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))
    )


def lines_of_files(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """Lines whose file is in the chosen paths (a semi join; repeats kept)."""
    chosen = paths.select(F.col("path").alias("file_path")).distinct()
    return lines.join(chosen, "file_path", "left_semi")


def ingest(listing: DataFrame, lines: DataFrame, ledger: DataFrame, patterns: Sequence[str],
           overwrite: bool = False) -> tuple[DataFrame, DataFrame]:
    """Choose the newest file per directory and pattern, refuse fetched ones, type their lines.

    Returns (typed lines, chosen files with server_name and path). Raises
    NoMatchingFile when a pattern matches nothing anywhere, and
    AlreadyFetched when overwrite is false and a chosen path is in the ledger.
    """
    latest = latest_per_pattern(listing, patterns, require_all=True)
    chosen = latest.select("server_name", "path").distinct()
    if not overwrite:
        seen = chosen.join(ledger.select("path").distinct(), "path", "left_semi")
        clashes = [r["path"] for r in seen.limit(10).collect()]
        if clashes:
            raise AlreadyFetched(f"already fetched: {clashes}")
    return typed_lines(lines_of_files(lines, chosen)), chosen
