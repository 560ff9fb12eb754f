"""Licence scan by ordered signature rules, with DataFrame functions only.

Rules are patterns over normalised words (lower case, one space between).
A cheap expression over the raw text picks documents that can match at all;
a rule runs only on documents that hold its keyword. Overlapping detections
are settled by priority and containment.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmetrics.llm.contamination import count_words, normal_words
from flowmetrics.sources.tables import read_table

#: Phrases that always count where their words stand consecutively, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


class Rule(NamedTuple):
    """A signature: `pattern` runs where `keyword` stands; a lower `rank` wins an overlap."""

    keyword: str
    pattern: str
    label: str
    rank: int
    score: float


#: Licence families: label, keyword, and the pattern of the name.
FAMILIES = (
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lesser", "(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "general", "(?:gnu )?general public licen[cs]e"),
    ("gpl", "gpl", "gpl"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[cs]e"),
    ("apache", "apache", "apache(?: software)? licen[cs]e"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("eupl", "european", "european union public licen[cs]e"),
    ("cddl", "distribution", "common development and distribution licen[cs]e"),
    ("artistic", "artistic", "artistic licen[cs]e"),
    ("boost", "boost", "boost software licen[cs]e"),
    ("odbl", "database", "open(?: data commons open)? database licen[cs]e"),
    ("ofl", "font", "(?:sil )?open font licen[cs]e"),
    ("bsd", "bsd", "(?:[234] clause )?bsd(?: [234] clause)?(?: style)? licen[cs]e"),
    ("mit", "mit", "mit licen[cs]e"),
    ("isc", "isc", "isc licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
)
#: How a text states that it stands under a named licence; {0} is the name.
STATEMENTS = (
    ("licen[cs]ed under (?:the )?(?:terms of the )?{0}", 0, 1.0),
    ("(?:released|distributed|available|published) under (?:the )?(?:terms of the )?{0}", 0, 1.0),
    ("under the terms of the {0}", 1, 0.95),
    ("{0} v(?:ersion)? ?[0-9]+(?: [0-9]+)?(?: or (?:any )?later(?: version)?)?", 1, 0.95),
    ("{0} [0-9]+(?: [0-9]+)?", 2, 0.9),
    ("{0}", 3, 0.8),
)
#: Creative Commons terms: label, short form and long form.
COMMONS = (
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s(?: works)?"),
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by-nd", "by nd", "attribution no ?deriv(?:ative)?s(?: works)?"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by", "by", "attribution"),
)
#: Sentences of licence texts and notices that name no licence: label, keyword, pattern.
SENTENCES = (
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
    ("public-domain", "domain", "(?:released into|dedicated to|in) the public domain"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
)
#: Identifiers of the SPDX list, as they follow "SPDX-License-Identifier:", by label.
SPDX = {
    "agpl": ("agpl [13] 0(?: only| or later)?",),
    "lgpl": ("lgpl 2 [01](?: only| or later)?", "lgpl 3 0(?: only| or later)?", "lgpllr"),
    "gpl": ("gpl [123] 0(?: only| or later)?", "gpl [23] 0 with [a-z]+ exception"),
    "gfdl": ("gfdl 1 [123](?: (?:no )?invariants)?(?: only| or later)?",),
    "apache": ("apache 1 [01]", "apache 2 0(?: with llvm exception)?"),
    "mpl": ("mpl 1 [01]", "mpl 2 0(?: no copyleft exception)?"),
    "epl": ("epl [12] 0",),
    "eupl": ("eupl 1 [012]",),
    "cddl": ("cddl 1 [01]",),
    "artistic": ("artistic 1 0(?: perl| cl8)?", "artistic 2 0"),
    "boost": ("bsl 1 0",),
    "odbl": ("odbl 1 0",),
    "ofl": ("ofl 1 [01](?: (?:no )?rfn)?",),
    "bsd": ("0bsd", "bsd 1 clause", "bsd 2 clause(?: patent| views)?", "bsd 3 clause(?: clear| attribution| lbnl)?", "bsd 4 clause(?: uc)?"),
    "mit": ("mit", "mit 0", "mit modern variant"),
    "isc": ("isc",),
    "zlib": ("zlib", "zlib acknowledgement", "libpng 2 0"),
    "unlicense": ("unlicense",),
    "cc0": ("cc0 1 0",),
    "cc-by": ("cc by [1-4] [05]",),
    "cc-by-sa": ("cc by sa [1-4] [05]",),
    "cc-by-nd": ("cc by nd [1-4] [05]",),
    "cc-by-nc": ("cc by nc [1-4] [05]",),
    "cc-by-nc-sa": ("cc by nc sa [1-4] [05]",),
    "cc-by-nc-nd": ("cc by nc nd [1-4] [05]",),
}
#: Short names that count without the word licence: label, keyword, pattern.
SHORT = (
    # Version 2.0 is the licence's; other numbers, and a server, are the web server's.
    ("apache", "apache", "apache (?:v ?)?2 0(?! (?:httpd|server|web|module)s? )"),
    ("apache", "apachev2", "apachev2(?: 0)?"),
    ("apache", "apache2", "apache2(?: 0)? licen[cs]ed?"),
    ("apache", "asl", "asl 2 0"),
    ("bsd", "bsd", "bsd [1-4] clause"),
    ("bsd", "bsd", "[1-4] clause bsd"),
    ("bsd", "bsd", "(?:new|modified|simplified|revised) bsd"),
    ("bsd", "0bsd", "0bsd"),
    ("bsd", "bsd3", "bsd3"),
    ("bsd", "bsd2", "bsd2"),
    ("mpl", "mpl", "mpl (?:v ?)?(?:1 [01]|2 0)"),
    ("mpl", "mplv2", "mplv2(?: 0)?"),
    ("mpl", "mpl2", "mpl2(?: 0)?"),
    ("epl", "epl", "epl (?:v ?)?[12] 0"),
    ("epl", "eplv1", "eplv1(?: 0)?"),
    ("epl", "eplv2", "eplv2(?: 0)?"),
    ("eupl", "eupl", "eupl(?: v?1 [012])?"),
    ("cddl", "cddl", "cddl(?: v?1 [01])?"),
    ("gfdl", "gfdl", "gfdl(?: v?1 [123])?"),
    ("odbl", "odbl", "odbl(?: v?1 0)?"),
    ("ofl", "ofl", "ofl v?1 [01]"),
    ("boost", "bsl", "bsl 1 0"),
    ("artistic", "artistic", "artistic [12] 0"),
    ("gpl", "gplv1", "gplv1(?: 0)?(?: or later)?"),
    ("gpl", "gplv2", "gplv2(?: 0)?(?: only| or later)?"),
    ("gpl", "gplv3", "gplv3(?: 0)?(?: only| or later)?"),
    ("gpl", "gpl2", "gpl2(?: 0)?"),
    ("gpl", "gpl3", "gpl3(?: 0)?"),
    ("lgpl", "lgplv2", "lgplv2(?: [01])?(?: only| or later)?"),
    ("lgpl", "lgplv3", "lgplv3(?: 0)?(?: only| or later)?"),
    ("lgpl", "lgpl2", "lgpl2(?: [01])?"),
    ("lgpl", "lgpl3", "lgpl3(?: 0)?"),
    ("agpl", "agplv3", "agplv3(?: 0)?(?: only| or later)?"),
    ("agpl", "agpl3", "agpl3(?: 0)?"),
    # As package descriptions name it: "license": "MIT".
    ("mit", "mit", "licen[cs]e mit"),
    ("isc", "isc", "licen[cs]e isc"),
    ("zlib", "zlib", "licen[cs]e zlib"),
)


def signature_rules() -> list[Rule]:
    """All rules: families in each way of stating a licence, identifiers, short names and sentences."""
    rules = [
        Rule(keyword, form.format(name), label, rank, score)
        for label, keyword, name in FAMILIES
        for form, rank, score in STATEMENTS
    ]
    for label, short, long in COMMONS:
        version = "(?: [1-4] 0)?(?: (?:international|unported))?"
        rules += [
            Rule("cc", f"cc {short}{version}", label, 1, 0.9),
            Rule("commons", f"creative commons {long}{version}(?: licen[cs]e)?", label, 1, 1.0),
        ]
    rules += [Rule("spdx", f"spdx licen[cs]e identifier {name}", label, 0, 1.0) for label, names in SPDX.items() for name in names]
    rules += [Rule(keyword, pattern, label, 2, 0.9) for label, keyword, pattern in SHORT]
    return rules + [Rule(keyword, pattern, label, 2, 0.7) for label, keyword, pattern in SENTENCES]


def _n_words(text: Column) -> Column:
    """Words of a text in which one space follows each word."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _pieces(text: Column, pattern: Column) -> Column:
    """A text with one space around each word, cut where matches begin.

    Each piece has its number of `words`, the `length` of the match it begins
    with (null without one), and whether another piece is `followed` by it.
    """
    # NUL and SOH can't stand in normalised words, so they mark where matches begin and end.
    marked = F.regexp_replace(text, F.concat(F.lit("(?<= )("), pattern, F.lit(") ")), F.lit("\x00$1 \x01"))
    return F.transform(F.split(F.substring(marked, 2, 2**31 - 1), "(?<=\x00)"), lambda piece: F.struct(
        _n_words(piece).alias("words"),
        F.when(F.contains(piece, F.lit("\x01")), _n_words(F.substring_index(piece, "\x01", 1))).alias("length"),
        F.contains(piece, F.lit("\x00")).alias("followed"),
    ))


def _beaten(ranks: list[int]) -> Column:
    """Whether a detection of better rank covers a row's words, or a longer one of equal rank."""
    of_text = Window.partitionBy("doc_id", "text_key").orderBy("start")
    reach = lambda rank, last: F.coalesce(
        F.max(F.when(F.col("rank") == rank, F.col("end"))).over(of_text.rangeBetween(Window.unboundedPreceding, last)), F.lit(-1)
    )
    beaten = F.lit(False)
    for rank in ranks:
        covered, longer = reach(rank, 0) >= F.col("end"), (reach(rank, -1) >= F.col("end")) | (reach(rank, 0) > F.col("end"))
        beaten |= ((F.col("rank") > rank) & covered) | ((F.col("rank") == rank) & longer)
    return beaten


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Adds to each document its licence detections.

    Columns: row (the input row), n_words, phrases (starts of `PHRASES`, in
    order of place), phrase_labels, detections (label, start, end, score; those
    that survive). A detection goes if another one of better rank covers its
    words, or one of equal rank covers more. Null and empty texts have no words
    and no detections; repeated rows get equal results.
    """
    rules = signature_rules() if rules is None else rules
    spark = docs.sparkSession
    keywords = sorted({r.keyword for r in rules} | {p.split()[0] for p in PHRASES})
    table = [*rules, *(Rule(p.split()[0], p, label, -1, 1.0) for p, label in PHRASES.items())]
    schema = "rule int, keyword string, pattern string, label string, rank int, score double"
    # A few hundred rules whatever the documents, so the broadcast stays small.
    signatures = F.broadcast(spark.createDataFrame([(i, *rule) for i, rule in enumerate(table)], schema))

    text = F.coalesce(F.col("text"), F.lit(""))
    hint = text.rlike(rf"(?i)(?<![a-z0-9])(?:{'|'.join(keywords)})(?![a-z0-9])")
    key = F.xxhash64(F.col("text"), F.length("text"))
    found = (
        docs.where(hint).select("doc_id", key.alias("text_key"), normal_words(F.col("text")).alias("w")).distinct()
        .select(
            "doc_id", "text_key",
            F.concat(F.lit(" "), F.array_join("w", " "), F.lit(" ")).alias("line"),
            F.explode(F.array_intersect("w", F.array(*map(F.lit, keywords)))).alias("keyword"),
        )
        .join(signatures, "keyword")
        .select("doc_id", "text_key", "rule", "label", "rank", "score", F.posexplode(_pieces(F.col("line"), F.col("pattern"))).alias("piece", "at"))
        .where("at.length is not null or at.followed")
        .repartition("doc_id", "text_key")
    )
    before = Window.partitionBy("doc_id", "text_key", "rule").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("at.words").over(before), F.lit(0)).cast("int")
    found = (
        found.withColumn("start", start).where("at.length is not null")
        .withColumn("end", F.col("start") + F.col("at.length"))
        .withColumn("beaten", _beaten(sorted({r.rank for r in rules}))).where("not beaten")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "end", "label", "rank", "score")).alias("all"))
    )
    found = found.select(
        F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"),
        F.sort_array(F.transform(F.filter("all", lambda d: d["rank"] < 0), lambda d: F.struct(d["start"], d["label"]))).alias("phrases"),
        F.sort_array(F.filter("all", lambda d: d["rank"] >= 0)).alias("detections"),
    )
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("doc_id").alias("own_id"),
        F.coalesce(key, F.lit(0)).alias("own_key"), count_words(F.col("text")).alias("n_words"),
    )
    same = F.col("own_id").eqNullSafe(F.col("found_id")) & (F.col("own_key") == F.col("found_key"))
    return rows.join(found, same, "left").select("row", "n_words", "phrases", "detections")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document."""
    found = scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    starts = F.transform("phrases", lambda p: p["start"])
    labels = lambda *arrays: F.array_join(F.sort_array(F.array_distinct(F.concat(*arrays))), ",")
    none = F.array().cast("array<string>")
    phrases = F.coalesce(F.transform("phrases", lambda p: p["label"]), none)
    detected = F.coalesce(F.transform("detections", lambda d: d["label"]), none)
    best = F.array_max(F.transform("detections", lambda d: d["score"]))
    return found.select(
        "row.doc_id", "n_words",
        F.coalesce(F.size("phrases"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(phrases, detected).alias("labels"),
        F.greatest(F.coalesce(best, F.lit(0.0)), F.when(F.size("phrases") > 0, 0.8).otherwise(0.0)).alias("score"),
    )
