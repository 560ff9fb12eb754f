"""Parquet and CSV sources and sinks: layers, dated archives, exports, deliveries."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Text written for a null in lossless CSV files.
CSV_NULL_MARKER = "\\N"

# Texts with a line break or a leading backslash are written after this mark, with
# escapes, so that no text equals the null marker and every record is one line.
CSV_ESCAPED_MARK = "\\e"

# Escapes in such texts, in the order of writing; they are undone in reverse.
CSV_ESCAPES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))

# Longest name of a stored file, in bytes, that common file systems take.
LONGEST_NAME = 255

# Characters that a folder name cannot hold or a path pattern would read as its own.
UNSAFE_IN_NAMES = '%/:\\*?[]{}"<>|'


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             infer_types: bool = False) -> DataFrame:
    """CSV with a header: every column text, typed by a declared schema, or inferred on request.

    Inference reads the data twice and turns digit labels such as `061` into
    numbers, so declared schemas are preferred.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_load_partition(spark: SparkSession, path: str, year: int, month: int,
                        day: int | None = None) -> DataFrame:
    """Rows filed under one landing year and month, or one day.

    The predicate is on the partition columns: with a year=/month=/day=
    directory layout it prunes directories (PartitionFilters); with those
    columns inside the files it is pushed to the Parquet row groups.
    """
    cond = (F.col("year") == year) & (F.col("month") == month)
    if day is not None:
        cond = cond & (F.col("day") == day)
    return spark.read.parquet(path).where(cond)


def write_parquet(df: DataFrame, path: str, n_files: int | None = None,
                  mode: str = "overwrite") -> None:
    """Write a Parquet dataset, optionally as exactly n_files files.

    `repartition(n)` keeps the upstream stages fully parallel and only
    narrows the final write; leave n_files unset for large outputs.
    """
    out = df.repartition(n_files) if n_files else df
    out.write.mode(mode).parquet(path)


def _text_columns(df: DataFrame) -> dict[str, Column]:
    return {f.name: F.col(f"`{f.name}`") for f in df.schema if f.dataType == StringType()}


def _marked(df: DataFrame) -> DataFrame:
    """Texts as lossless CSV holds them: escaped where they need it."""

    def escaped(text: Column) -> Column:
        written = text
        for plain, escape in CSV_ESCAPES:
            written = F.replace(written, F.lit(plain), F.lit(escape))
        return F.when(text.rlike(r"^\\|[\n\r]"), F.concat(F.lit(CSV_ESCAPED_MARK), written)).otherwise(text)

    return df.withColumns({c: escaped(text) for c, text in _text_columns(df).items()})


def write_csv_lossless(df: DataFrame, path: str, single_file: bool = False,
                       mode: str = "overwrite") -> None:
    """CSV with a header that reads back value for value, each record on one line.

    Leading and trailing spaces are kept, empty strings are written quoted
    and nulls as a marker, so neither collapses into the other.
    """
    out = _marked(df.repartition(1) if single_file else df)
    (out.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL_MARKER)
        .option("emptyValue", '""')
        .option("quoteAll", True)
        .option("escape", '"')
        .csv(path))


def read_csv_lossless(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by write_csv_lossless with a declared schema (no inference).

    Large files are read by several tasks, since no record spans lines.
    """
    return _unmarked(_marked_csv(spark, schema).csv(path))


def _unmarked(df: DataFrame) -> DataFrame:
    """Undo `_marked`."""

    def restored(text: Column) -> Column:
        plain = F.substring(text, len(CSV_ESCAPED_MARK) + 1, 2**31 - 1)
        for original, escape in reversed(CSV_ESCAPES):
            plain = F.replace(plain, F.lit(escape), F.lit(original))
        return F.when(F.startswith(text, F.lit(CSV_ESCAPED_MARK)), plain).otherwise(text)

    return df.withColumns({c: restored(text) for c, text in _text_columns(df).items()})


def _marked_csv(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    return (spark.read
            .schema(schema)
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", CSV_NULL_MARKER)
            .option("emptyValue", "")
            .option("escape", '"')
            .option("mode", "FAILFAST"))


def archive_by_run_date(df: DataFrame, root: str, run_date: date) -> None:
    """File rows under year=YYYY/month=MM/day=DD of the run date; a rerun replaces only that day.

    The rows are first written beside the archive and then take the day's
    place, so a run that fails leaves the earlier rows readable. These are kept
    in the archive's hidden folder `_replaced`, for the storage's own clean-up
    rules. A run without rows leaves an empty day; other days are never touched.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    day = f"year={run_date.year:04d}/month={run_date.month:02d}/day={run_date.day:02d}"
    run = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{root}/_new/{run}")
    fs, target = _hadoop_fs(spark, f"{root}/{day}")
    new, replaced = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{folder}/{run}") for folder in ("_new", "_replaced"))
    fs.mkdirs(target.getParent())
    fs.mkdirs(replaced.getParent())
    had_rows = fs.exists(target)
    if had_rows and not fs.rename(target, replaced):
        raise OSError(f"could not set the earlier rows of {day} aside")
    if not fs.rename(new, target):
        if had_rows:
            fs.rename(replaced, target)
        raise OSError(f"could not file the new rows of {day}")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive with year, month and day read back as integers."""
    return spark.read.parquet(root)


def deliver(df: DataFrame, target: str, overwrite: bool = False) -> None:
    """Write a delivery into a new directory; refuse to replace one unless asked.

    Without overwrite the write uses error mode: an existing target makes it
    fail before anything is written, so its content is unchanged.
    """
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(target)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class AlreadyClaimed(RuntimeError):
    """Another run holds what this one needs."""


@contextmanager
def claimed(spark: SparkSession, path: str, owner: str) -> Iterator[None]:
    """Hold a claim file while a block runs; fails if another run holds it.

    The storage creates the file only if there is none, so of two runs that
    start together one is refused. A run that was killed leaves its file, which
    names it and has to be removed by hand.
    """
    fs, claim = _hadoop_fs(spark, path)
    try:
        stream = fs.create(claim, False)
    except Py4JJavaError as error:
        if not fs.exists(claim):
            raise
        raise AlreadyClaimed(f"{path} is held by another run") from error
    try:
        stream.write(bytearray(owner.encode()))
        stream.close()
        yield
    finally:
        fs.delete(claim, False)


def _stored_name(value: str, key: str, stamp: str) -> str:
    """A name that storage takes: odd characters as % and their code, very long values by their key."""
    odd = lambda i, c: c in UNSAFE_IN_NAMES or ord(c) < 32 or (i == 0 and c in "_.")
    name = "".join(f"%{ord(c):02X}" if odd(i, c) else c for i, c in enumerate(value)) + f"_{stamp}.csv"
    return name if len(name.encode()) <= LONGEST_NAME else f"%long-{key}_{stamp}.csv"


def split_export(df: DataFrame, root: str, key: str, stamp: str,
                 files_per_key: int | None = None) -> DataFrame:
    """Export rows as one CSV dataset per key value, named `<value>_<stamp>.csv`, with a header.

    One distributed write partitioned on a hash of the key (so any value is a
    safe folder name), then a metadata rename of each folder. Rows of one key
    are spread over up to files_per_key tasks (default: the shuffle partition
    count), so a key holding a third of all rows does not land in a single
    task. Rows with a null key are not exported. Where storage can't take a
    name, the dataset gets another one, and the CSV dataset `names_<stamp>`
    lists stored_name, file_name and key value. Returns one row per written
    dataset: file_name, key value and n_rows read back.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    staging = f"{root}/_staging"
    n = files_per_key or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.where(F.col(key).isNotNull()).withColumn("_key", F.sha2(F.col(key), 256))
    salted = keyed.repartition(n, "_key", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    (salted.transform(_marked).write.mode("errorifexists")
        .partitionBy("_key")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL_MARKER)
        .option("emptyValue", '""')
        .option("quoteAll", True)
        .option("escape", '"')
        .csv(staging))
    schema = ", ".join(f"`{c}` string" for c in [*df.columns, "_key"])
    written = _unmarked(_marked_csv(spark, schema).csv(staging)).groupBy("_key", key).agg(F.count(F.lit(1)).alias("n_rows")).collect()
    fs, _ = _hadoop_fs(spark, staging)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    exported, renamed = [], []
    for row in written:
        name, stored = f"{row[key]}_{stamp}.csv", _stored_name(row[key], row["_key"], stamp)
        if not fs.rename(path(f"{staging}/_key={row['_key']}"), path(f"{root}/{stored}")):
            raise OSError(f"could not name the export of {row[key]!r} {stored}")
        exported.append((name, row[key], row["n_rows"]))
        if stored != name:
            renamed.append((stored, name, row[key]))
    if renamed:
        write_csv_lossless(spark.createDataFrame(renamed, f"stored_name string, file_name string, `{key}` string"), f"{root}/names_{stamp}", single_file=True)
    return spark.createDataFrame(exported, f"file_name string, `{key}` string, n_rows bigint")


def write_single_csv(df: DataFrame, path: str, order: list | None = None) -> None:
    """Write a small result (such as a KPI table) as one CSV part file in the dataset `path`.

    The last stage runs as one task, so use it only for aggregates whose size
    is bounded by their keys; the aggregation before it stays parallel. With
    `order`, rows are sorted inside that single task (no global sort and no
    sampling job); a rerun replaces the dataset.
    """
    one = df.repartition(1)
    if order:
        one = one.sortWithinPartitions(*order)
    write_csv_lossless(one, path, mode="overwrite")
