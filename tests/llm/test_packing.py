"""Packing: pieces give back every id, sequences hold no gap and little padding."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowmetrics.llm.packing import ROOM, cut_documents, cutting_patterns, pack_pieces, packed


def _texts():
    rng = random.Random(9)
    words = ["the", "naïve", "x=1;", "Zürich", "\n\n", "日本", "don't", "<|endoftext|>", "   "]
    return [None, "", " "] + [" ".join(rng.choice(words) for _ in range(int(rng.paretovariate(0.7) * 20) % 6000)) for _ in range(300)]


def test_pieces_hold_the_tokenizer_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*_texts(), "a<|endoftext|>b", "<|endoftext|>", "<|endoftext|"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = {}
    for r in cut_documents(docs).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.ids))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(pieces[i])
        assert [p[0] for p in own] == list(range(0, len(expected), ROOM))
        assert np.frombuffer(b"".join(p[2] for p in own), "<u4").tolist() == expected
    marked = next(p for i, p in pieces.items() if texts[i] == "a<|endoftext|>b")
    assert np.frombuffer(marked[0][2], "<u4").tolist() == [64, 50256, 65, 1]


def test_sequences_are_gapless_and_nearly_full(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(_texts())] + [(5, _texts()[5])] * 2, "doc_id long, text string")
    rows = packed(spark, docs).collect()
    assert len(rows) == cut_documents(docs).count()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= ROOM
    tokens = sum(r.length for r in rows)
    assert len(sequences) <= tokens / ROOM * 1.03 + 2
    empty = next(r for r in rows if r.doc_id == 1)
    assert empty.ids_crc32 == zlib.crc32(np.array([1], "<u4").tobytes())


def test_patterns_cover_the_demand_exactly():
    rng = np.random.default_rng(9)
    size = np.arange(1, 101)
    demand = rng.integers(1, 1000, 100)
    plan = cutting_patterns(size, demand, 100)
    assert (sum(p * n for p, n in plan) == demand).all()
    assert all(p @ size <= 100 for p, _ in plan)
    assert sum(n for _, n in plan) <= size @ demand / 100 * 1.02 + 2


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, start long, length long")
    assert pack_pieces(empty).where(F.col("offset") >= 0).count() == 0
