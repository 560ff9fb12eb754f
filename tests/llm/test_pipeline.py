"""The corpus pipeline end to end on small documents."""

import random

from corpus_pipeline import STAGES, run, without_near_duplicates


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    prose = lambda n: " ".join(f"word{rng.randrange(10**5)}" for _ in range(n))
    benchmark, passage, twin = prose(30), prose(60), prose(120)
    texts = [prose(150) for _ in range(40)]
    texts += [twin, twin + " more", f"{prose(90)} {passage}", f"{passage} {prose(90)}", f"{prose(50)} {benchmark} {prose(50)}", None, ""]
    docs = [(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(44)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    current, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = current.columns
    for name, stage in STAGES[1:4]:
        current = stage(spark, current, str(tmp_path))
        assert current.columns == columns
        kept[name] = {r.doc_id: r.text for r in current.collect()}
    assert set(range(47)) - set(kept["near_duplicates"]) == {41}
    assert passage in kept["repeated_passages"][42] and passage not in kept["repeated_passages"][43]
    assert set(kept["repeated_passages"]) - set(kept["benchmarks"]) == {44}
    packed = run(spark, str(tmp_path))
    assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns)
    assert {r.doc_id for r in packed.collect()} >= set(range(40))


def test_documents_sharing_four_fifths_are_near_duplicates(spark, tmp_path):
    words = [f"word{i}" for i in range(170)]
    # Of the five-word shingles of both, 82% are shared by the first two and 77% by the first and third.
    texts = [words[:120], words[:145], words[:120] + words[-35:]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in without_near_duplicates(spark, docs, str(tmp_path)).collect()) == [0, 2]
