"""Groups of similar documents against comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from flowmetrics.llm import similar
from flowmetrics.llm.components import components
from flowmetrics.llm.similar import one_of_each_group, possibly_linked, similar_groups, sketches

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _expected(rows, n=4, percent=85):
    sets = [_set(t, n) for _, t, _ in rows]
    label = [i for i, _, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                same = len(sets[a] & sets[b])
                if same and 100 * same >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return sorted((i, len(s), c) for (i, _, _), s, c in zip(rows, sets, label))


def _rows():
    rng = random.Random(2)
    texts = [None, "", " ", "one", "One", "a b c", "a b c d", "A B c d", "x " * 50]
    for size in (5, 8, 14, 30, 60, 150, 400):
        base = [f"w{rng.randrange(10**5)}" for _ in range(size)]
        for _ in range(22):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + size // 25)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**5)}"
            texts.append(" ".join(copy[: len(copy) - rng.randrange(0, 1 + size // 12)]))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def test_groups_match_comparison_of_all_pairs(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id string").repartition(4)
    assert sorted(map(tuple, similar_groups(docs).collect())) == _expected(rows)


@pytest.mark.parametrize(("shingle", "percent"), [(5, 80), (1, 67), (3, 100)])
def test_groups_by_other_limits(spark, shingle, percent):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id string").repartition(4)
    found = sorted(map(tuple, similar_groups(docs, shingle, percent).collect()))
    assert found == _expected(rows, shingle, percent) != _expected(rows)


def test_limits_that_would_miss_pairs_are_refused(spark):
    with pytest.raises(ValueError):
        similar_groups(spark.createDataFrame([], "doc_id long, text string"), percent=60)


def test_one_document_of_each_group_stays(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, id string")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, _, c in _expected(rows) if i == c)
    assert one_of_each_group(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(3).shuffle(order)
    links = [(a, b) for a, b in zip(order, order[1:])] + [(100, 101), (7, 7)]
    found = {r["item"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long").repartition(20)).collect()}
    assert found == {**{i: 0 for i in range(60)}, 100: 100, 101: 100}


def test_sketches_keep_similar_sets_together_and_part_most_others():
    rng = np.random.default_rng(4)
    sets = []
    for size in (3, 20, 90, 400, 900, 1100, 5000, 20000):
        for _ in range(12):
            base = rng.integers(0, 2**63, size, dtype=np.uint64)
            for copy in range(5):
                own = base.copy()
                own[: copy * size // 40] = rng.integers(0, 2**63, copy * size // 40, dtype=np.uint64)
                sets.append(np.unique(own))
    size = np.array([len(s) for s in sets])
    links = possibly_linked(sketches(np.concatenate(sets), np.concatenate(([0], np.cumsum(size)))), size, 80)
    label = np.arange(len(sets))
    for a, b in links:
        label[label == label[a]] = label[b]
    for group in range(0, len(sets), 5):
        assert len(set(label[group : group + 5])) == 1
    # Only the smallest sets may be taken for similar ones by chance.
    assert len(set(label[60:])) == (len(sets) - 60) // 5


def test_unlike_documents_that_overlap_in_a_chain_form_no_family(spark, monkeypatch):
    sizes, families = [], similar._families

    def counted(links, sets):
        found = families(links, sets)
        sizes.append(max((r["count"] for r in found.groupBy("family").count().collect()), default=0))
        return found

    monkeypatch.setattr(similar, "_families", counted)
    # Each text shares half of its words with the next one.
    rows = [(i, " ".join(f"w{j}" for j in range(20 * i, 20 * i + 40))) for i in range(60)]
    groups = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["doc_id"] == r["component_id"] for r in groups)
    assert max(sizes) <= 2


def test_groups_are_the_same_however_many_sets_are_compared_in_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "FEW", 1)
    rows = _rows()
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted(tuple(r) for r in got) == _expected(rows)


def test_a_set_meets_its_sketch_once_however_many_families_it_stands_in(spark):
    candidates = spark.range(40 * 50).selectExpr("id % 50 family", "id div 50 set_id", "40L members")
    known = spark.range(60).selectExpr("id set_id", "id + 1 n", "cast(cast(id as string) as binary) sketch")
    found = similar._sketched(candidates, known)
    rows = sorted((r.family, r.set_id, r.n, bytes(r.sketch)) for r in found.collect())
    assert rows == [(f, i, i + 1, str(i).encode()) for f in range(50) for i in range(40)]
    node = found._jdf.queryExecution().executedPlan().executedPlan()
    while "Join" not in node.nodeName():
        node = node.plan() if node.nodeName().endswith("QueryStage") else node.children().head()
    assert node.metrics().apply("numOutputRows").value() == 40
