"""Removal of repeated passages against direct window comparison."""

import hashlib
import random
import re

from flowmetrics.llm.substrings import Automaton, remove_repeats, repeats_removed

SPACE = r"[^\x20\x09-\x0D]+"


def _expected(rows):
    first = {}
    for doc_id, text, _ in rows:
        words = re.findall(SPACE, text or "")
        for i in range(len(words) - 19):
            place = (-1 if doc_id is None else doc_id, i)
            window = tuple(words[i : i + 20])
            first[window] = min(first.get(window, place), place)
    result = []
    for doc_id, text, _ in rows:
        words = re.findall(SPACE, text or "")
        gone = {
            i + k for i in range(len(words) - 19) for k in range(20)
            if first[tuple(words[i : i + 20])] < (-1 if doc_id is None else doc_id, i)
        }
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        result.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(result, key=repr)


def _rows():
    rng = random.Random(7)
    word = lambda: rng.choice(["der", "é", "a", f"w{rng.randrange(300)}"])
    passages = [[word() for _ in range(rng.randrange(18, 70))] for _ in range(6)]
    texts = [None, "", "a", "x " * 70, "a b " * 40, " ".join(passages[0]), " ".join(passages[0])]
    for _ in range(60):
        parts = [[word() for _ in range(rng.randrange(15))]]
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            parts += [p[rng.randrange(10) : len(p) - rng.randrange(10)], [word() for _ in range(rng.randrange(15))]]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(w for part in parts for w in part))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + rows[:5] + [(None, texts[5], None)]


def test_removed_words_match_direct_comparison(spark):
    rows = _rows()
    result = repeats_removed(spark.createDataFrame(rows, "doc_id long, text string, shared string").repartition(5))
    got = sorted(((r.row.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in result.collect()), key=repr)
    assert got == _expected(rows)


def test_cut_text_holds_the_kept_words(spark):
    docs = spark.createDataFrame(_rows(), "doc_id long, text string, shared string")
    result = repeats_removed(docs)
    for r in result.collect():
        assert hashlib.sha256(" ".join(re.findall(SPACE, r.text or "")).encode()).hexdigest() == r.kept_sha256
    assert remove_repeats(docs).columns == docs.columns
    assert remove_repeats(docs.limit(0)).count() == 0


def test_automaton_statistics():
    rng = random.Random(1)
    for _ in range(50):
        held = [[rng.choice("abc") for _ in range(rng.randrange(1, 15))] for _ in range(3)]
        automaton = Automaton()
        for x in held:
            automaton.add(x)
        query = [rng.choice("abcd") for _ in range(20)]
        text = ["".join(x) for x in held]
        longest = lambda i: max(n for n in range(i + 2) if any("".join(query[i + 1 - n : i + 1]) in t for t in text))
        assert automaton.statistics(query) == [longest(i) for i in range(20)]
