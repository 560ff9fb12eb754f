"""Repetition rules against direct counting on small texts."""

import random
import re

import numpy as np
import pyarrow as pa

from flowmetrics.llm.repetition import longest_repeats, repetition_rules
from flowmetrics.llm.words import words_of

SPACE = r"[^\x20\x09-\x0D]+"


def _longest(words):
    out = []
    for i in range(len(words)):
        best = 0
        for j in range(len(words)):
            k = 0
            while i != j and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            best = max(best, k)
        out.append(best)
    return out


def _texts():
    rng = random.Random(4)
    return [
        None, "", " \n\t ", "one", "a a a a a a a", "x y x y x y x y é é",
        *(" ".join(rng.choice("abc") for _ in range(rng.randrange(1, 60))) for _ in range(40)),
    ]


def test_longest_repeats_match_comparison_of_all_suffixes():
    texts = _texts()
    words = words_of(pa.array(texts, pa.string()))
    got = longest_repeats(words)
    for i, text in enumerate(texts):
        expected = _longest(re.findall(SPACE, text or ""))
        assert got[words.first[i] : words.first[i + 1]].tolist() == expected


def test_counts_and_verdicts(spark):
    rng = random.Random(5)
    clean = " ".join(f"w{rng.randrange(10**6)}" for _ in range(200))
    rows = [(i, t, "x") for i, t in enumerate(_texts())]
    rows += [(100, clean, None), (101, clean + "\n" + clean, None), (101, clean + "\n" + clean, None), (None, clean, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    result = repetition_rules(docs).collect()
    assert len(result) == len(rows)
    by_id = {r.doc_id: r for r in result}
    for doc_id, text, _ in rows:
        words = re.findall(SPACE, text or "")
        seen = {}
        for i in range(len(words) - 2):
            seen.setdefault(tuple(words[i : i + 3]), []).append(i)
        repeated = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
        r = by_id[doc_id]
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
        assert r.word_chars == sum(map(len, words))
    assert by_id[100].kept and by_id[None].kept
    assert by_id[101].longest_repeat == 200 and by_id[101].n_dup_lines == 1 and not by_id[101].kept


def test_empty_table(spark):
    assert repetition_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_row_order_does_not_matter():
    texts = _texts()
    shuffled = texts[::-1]
    a, b = (longest_repeats(words_of(pa.array(x, pa.string()))) for x in (texts, shuffled))
    assert np.array_equal(np.sort(a), np.sort(b))
