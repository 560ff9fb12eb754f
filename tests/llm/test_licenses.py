"""Licence detections against direct counting of phrases, and rule precedence."""

import random
import re

from pyspark.sql import functions as F

from flowmetrics.llm.licenses import PHRASES, Rule, document_licenses, scan_licenses, signature_rules
from tests.llm.test_contamination import _words

TEXTS = [
    None, "", "...", "cc", "This is CC-BY 4.0, cc by; Cc By.", "cc cc by by",
    "Licensed under the Apache License, Version 2.0. MIT license MIT License",
    "GNU General Public License v3 or later and the GNU Lesser General Public License 2.1",
    "creative commons Attribution-NonCommercial 4.0 International", "committed mitigation ccby",
    "a" * 5000 + " cc by", "écc by cc byé apache\nlicense",
]


def _places(text):
    words = _words(text)
    return sorted(
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    )


def test_phrases_match_direct_counting(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "x"), (None, TEXTS[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    got = scan_licenses(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n_words == len(_words(r.row.text))
        assert [tuple(p) for p in r.phrases or []] == _places(r.row.text)


def test_better_rules_win_overlaps(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = {r.doc_id: r["labels"] for r in document_licenses(spark, str(tmp_path)).collect()}
    assert labels[6] == "apache,mit"
    assert labels[7] == "gpl,lgpl"
    assert labels[8] == "cc-by-nc"
    assert labels[0] == labels[3] == labels[9] == ""


def test_identifiers_short_names_and_joined_forms(spark):
    forms = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl", "SPDX-License-Identifier: BSL-1.0": "boost", "Apache-2.0": "apache",
        "Apache v2.0": "apache", "apachev2": "apache", "BSD-3-Clause": "bsd", "2-clause BSD": "bsd", "0BSD": "bsd", "MPL 2.0": "mpl",
        "MPLv2": "mpl", "EPL-2.0": "epl", "EUPL 1.2": "eupl", "CDDL-1.0": "cddl", "OFL-1.1": "ofl", "GPLv3": "gpl", "GPLv2+": "gpl", "gpl3": "gpl",
        "LGPLv2.1": "lgpl", "LGPL-3.0": "lgpl", "AGPLv3": "agpl", '"license": "MIT"': "mit",
        "Apache 2.4": None, "an Apache 2.0 server": None, "apt install apache2": None, "at MIT": None,
    }
    docs = spark.createDataFrame([(i, f"Code: {t}, see file") for i, t in enumerate(forms)], "doc_id long, text string")
    found = {r.row.doc_id: {d.label for d in r.detections or []} for r in scan_licenses(docs).collect()}
    assert {t: found[i] for i, t in enumerate(forms)} == {t: {label} - {None} for t, label in forms.items()}


def test_rules_compile_and_number_over_a_hundred():
    assert len({r.pattern for r in signature_rules()}) > 100
    assert all(re.compile(r.pattern) for r in signature_rules())


def test_many_mentions_in_one_text(spark):
    text = "Licensed under the MIT License and the Apache License, " * 10_000
    found = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [p.start for p in found.phrases] == [i + k for i in range(0, 90_000, 9) for k in (3, 7)]
    assert [(d.label, d.end - d.start) for d in found.detections] == [("mit", 5), ("apache", 2)] * 10_000


def test_detections_match_direct_comparison(spark):
    rng = random.Random(5)
    rules = [Rule(p[0], p, p, rank, 1.0) for p, rank in (("a b", 1), ("a b c", 1), ("b c", 0), ("c", 2), ("b", 2), ("a", 0), ("c a b c", 1))]
    texts = [" ".join(rng.choice("abcd") for _ in range(rng.randrange(40))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in scan_licenses(docs, rules).collect():
        every = []
        for rule in rules:
            # Matches of one rule don't overlap.
            for m in re.finditer(rf"(?<!\S){rule.pattern}(?!\S)", r.row.text):
                start = r.row.text[: m.start()].count(" ")
                every.append((start, start + len(rule.pattern.split()), rule.label, rule.rank))
        left = [d for d in every if not any(
            o[0] <= d[0] and o[1] >= d[1] and (o[3] < d[3] or o[3] == d[3] and o[1] - o[0] > d[1] - d[0]) for o in every
        )]
        assert [(d.start, d.end, d.label, d["rank"]) for d in r.detections or []] == sorted(left)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).where(F.size("phrases") > 0).count() == 0
