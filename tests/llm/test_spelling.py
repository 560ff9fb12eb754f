"""Spelling variants, against a comparison of all word pairs."""

import random
import re
from collections import Counter

import pytest

from flowmetrics.llm.spelling import CountTrie, letter_counts, one_edit, spelling_variants, trunks_within_reach

DOCS = "doc_id bigint, text string"


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(texts: list[str | None], least_length: int, ratio: int) -> set[tuple]:
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    words = {w: n for w, n in Counter(runs).items() if len(w) >= least_length and n >= 2}
    letters = "".join(set("".join(words)))
    near = {w: edits(w, letters) & words.keys() for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def test_one_edit_is_one_insertion_deletion_or_replacement():
    rng = random.Random(5)
    words = ["".join(rng.choices("ab", k=rng.randint(1, 6))) for _ in range(60)]
    for a in words:
        for b in words:
            assert one_edit(a, b) == (b in edits(a, "ab"))


def test_trie_search_reaches_every_leaf_that_can_hold_a_variant():
    rng = random.Random(6)
    words = {"".join(rng.choices("eanido", k=rng.randint(4, 8))) for _ in range(400)}
    trie = CountTrie(words)
    for word in words:
        found = {other for _, other in trie.near([word])}
        assert found == edits(word, "eanido") & words
        near = {letter_counts(other)[:3] for other in found}
        assert near <= trunks_within_reach(letter_counts(word)[:3])


@pytest.mark.parametrize("most_words", [3, 40, 50_000])
def test_variants_match_a_comparison_of_all_pairs(spark, most_words):
    rng = random.Random(7)
    stems = ["".join(rng.choices("aehnorstÉéü", k=rng.randint(5, 9))) for _ in range(25)]
    texts = []
    for _ in range(60):
        words = []
        for stem in rng.choices(stems, weights=[2.0 ** (i % 9) for i in range(25)], k=150):
            at = rng.randrange(len(stem))
            words.append(stem[:at] + stem[at + 1 :] if rng.random() < 0.05 else stem.upper() if rng.random() < 0.1 else stem)
        texts.append("; ".join(words))
    texts.append("charted " * 64 + "charter " * 16 + "charters " * 4)
    texts += [None, "", "12 345 ...", texts[0], "w" * 100_000 + " " + "w" * 100_000 + " " + "w" * 99_999 + "-" + "w" * 99_999]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], DOCS)
    found = [tuple(r) for r in spelling_variants(docs, least_length=5, ratio=4, most_words=most_words).collect()]
    assert len(found) == len(set(found))
    want = expected(texts[:-1], 5, 4)
    assert {r for r in found if len(r[0]) < 1000} == want
    assert ("charters", "charter", "charted", 4, 1, 16) in want
    assert {len(r[0]): r[4] for r in found if len(r[0]) > 1000} == {100_000: 1, 99_999: 1}


def test_odd_tables(spark):
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    empty = spelling_variants(spark.createDataFrame([], DOCS))
    assert empty.columns == columns and empty.count() == 0
    # Made-up extra columns that clash with names used inside.
    docs = spark.createDataFrame([(None, "Letters letters", "x", 1), (None, None, None, None)], DOCS + ", word string, n bigint")
    assert [tuple(r) for r in spelling_variants(docs).collect()] == [("letters", None, "letters", 2, 0, None)]
