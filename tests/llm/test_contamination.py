"""Benchmark hits against direct window comparison on small texts."""

import random
import re

from flowmetrics.llm.contamination import contamination, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BENCHMARK = "item_id long, text string"


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def _expected(text, items, size=10):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        w = _words(item)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            window = w[i : i + size]
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(str(item_id))
    return sorted(hit), sorted(found)


def _tables(spark):
    rng = random.Random(8)
    passage = [f"Wört{i}" for i in range(25)]
    items = [(1, " ".join(passage)), (2, " ".join(passage[5:20])), (10, "short ITEM"), (11, None), (12, "..."), (13, "a " * 12)]
    texts = [None, "", "?!", "Short, item; short-item", "a " * 30, "É short item é", " ".join(passage[:9])]
    for _ in range(30):
        at = rng.randrange(15)
        filler = [rng.choice(["a", "b", "short", "item", "x1"]) for _ in range(20)]
        texts.append("\t".join(filler[:8] + passage[at : at + rng.randrange(5, 25)] + filler[8:]) + ".")
    docs = [(i, t, "mine") for i, t in enumerate(texts)] + [(3, texts[3], "mine"), (3, "other text", None), (None, texts[3], None)]
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string, items string"), spark.createDataFrame(items, BENCHMARK)


def test_hits_match_direct_comparison(spark):
    rows, items, docs, benchmark = _tables(spark)
    got = sorted(((r.row.doc_id, r.row.text, r.n_words, r.hits, r["items"]) for r in contamination(docs, benchmark).collect()), key=repr)
    expected = sorted(((i, t, len(_words(t)), *_expected(t, items)) for i, t, _ in rows), key=repr)
    assert got == expected


def test_removal_of_documents_and_spans(spark):
    rows, items, docs, benchmark = _tables(spark)
    whole = remove_contaminated(docs, benchmark)
    assert whole.columns == docs.columns
    assert sorted(map(repr, map(tuple, whole.collect()))) == sorted(repr(r) for r in rows if not _expected(r[1], items)[0])
    cut = remove_contaminated(docs, benchmark, spans=True).collect()
    assert len(cut) == len(rows)
    left = sorted((repr(r.doc_id), _words(r.text)) for r in cut)
    assert left == sorted((repr(i), [w for k, w in enumerate(_words(t)) if k not in _expected(t, items)[0]]) for i, t, _ in rows)


def test_empty_tables(spark):
    _, _, docs, benchmark = _tables(spark)
    nothing = spark.createDataFrame([], BENCHMARK)
    assert remove_contaminated(docs, nothing).count() == docs.count()
    assert contamination(docs.limit(0), benchmark).count() == 0
