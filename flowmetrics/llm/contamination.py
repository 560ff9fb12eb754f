"""Benchmark decontamination with DataFrame functions only.

Benchmark items are cut into word windows, which are small enough to broadcast
once their number is checked. Documents are scanned for each window's
longest word; their surroundings are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.sources.tables import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Windows that are broadcast at most, about 100 bytes each; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000
#: Longest words held in the plan at most; beyond that every word of a document is looked up.
MOST_TELLING = 20_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z alone; other letters stay as they are."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def normal_words(text: Column) -> Column:
    """Words of digits, letters and characters beyond ASCII, A to Z in lower case."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BREAKS), lambda w: w != "")


def count_words(text: Column) -> Column:
    """Number of `normal_words`, which case does not change."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS), lambda w: w != "")).cast("long")


def _text_key(text: Column) -> Column:
    return F.xxhash64(text, F.crc32(F.encode(F.coalesce(text, F.lit("")), "utf-8")))


def item_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Distinct windows (`words`) of all items, each with the ids of its items.

    An item shorter than `size` words is one window; one without words has none.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), normal_words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (
        words.where(F.size("w") > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("words"))
        .groupBy("words").agg(F.collect_set("item").alias("items"))
    )


def find_hits(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Windows of benchmark items inside documents.

    Columns: doc_id, text_key (a hash of the text, as ids may repeat), start
    (word number from 0), length, items. Repeated rows give repeated hits.
    Each window is looked up by its longest word, so only the surroundings of
    such words leave a document's row to be compared.
    """
    longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
    items = item_windows(benchmark, size).select("words", "items", longest.alias("word")).select(
        "*", F.size("words").alias("length"), (F.array_position("words", F.col("word")) - 1).cast("int").alias("at")
    )
    counts = items.groupBy("word").count().limit(MOST_TELLING + 1).collect()
    telling = [r["word"] for r in counts]
    if len(telling) <= MOST_TELLING and sum(r["count"] for r in counts) <= MOST_BROADCAST:
        items = F.broadcast(items)
    places = F.sequence(F.lit(0), F.size("w") - 1)
    if len(telling) <= MOST_TELLING:
        places = F.filter(places, lambda i: F.get("w", i).isin(telling))
    before = lambda i: F.least(i, F.lit(size - 1))
    around = lambda i: F.struct(
        i.alias("place"), F.get("w", i).alias("word"), F.slice("w", i - before(i) + 1, before(i) + size).alias("near")
    )
    rows = (
        docs.select("doc_id", _text_key(F.col("text")).alias("text_key"), normal_words(F.col("text")).alias("w"))
        .select("doc_id", "text_key", F.inline(F.when(F.size("w") > 0, F.transform(places, around))))
    )
    skip = F.least("place", F.lit(size - 1)) - F.col("at")
    same = F.when(skip >= 0, F.slice("near", skip + 1, F.col("length")) == F.col("words"))
    return rows.join(items, "word").where(same).select(
        "doc_id", "text_key", (F.col("place") - F.col("at")).alias("start"), "length", "items"
    )


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document, its words inside benchmark windows and the items they come from.

    Adds text_key, n_words, hits (distinct word numbers), items (sorted ids)
    to the columns of `docs`. Null and empty texts have no words and no hits;
    repeated rows get equal results; an empty benchmark hits nothing.
    """
    spans = F.transform(
        F.collect_set(F.struct("start", "length")), lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)
    )
    hits = (
        find_hits(docs, benchmark, size).groupBy("doc_id", "text_key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(spans))).alias("hits"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "hits", "items")
    )
    mine = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.col("doc_id").alias("own_id"),
        _text_key(F.col("text")).alias("text_key"),
        count_words(F.col("text")).alias("n_words"),
    )
    return mine.join(
        hits, F.col("own_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left"
    ).select(
        "row", "n_words",
        F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10, spans: bool = False) -> DataFrame:
    """Documents without benchmark text: whole documents go, or with `spans` only the hit words.

    With `spans`, each hit word goes together with the characters up to the
    next word. The columns are those of `docs`.
    """
    found = contamination(docs, benchmark, size)
    if not spans:
        return found.where(F.size("hits") == 0).select("row.*")
    text = F.col("row.text")
    pieces = F.regexp_extract_all(text, F.lit(f"{WORD}(?:{BREAKS})?"), F.lit(0))
    kept = F.concat(
        F.regexp_extract(text, f"^{BREAKS}", 0),
        F.array_join(F.filter(pieces, lambda p, i: ~F.array_contains("hits", i)), ""),
    )
    cut = F.when(F.size("hits") == 0, text).otherwise(kept)
    return found.select(*[cut.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark hits of every document, against all benchmark items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "row.doc_id", "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
