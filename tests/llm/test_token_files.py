"""Token files: exact round trips, and reading single documents."""

import glob
import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from flowmetrics.llm.token_files import TokenFile, assembled, read_token_files, token_summary, write_token_files
from flowmetrics.llm.tokens import byte_vocabulary, token_ids

DOCS = "doc_id bigint, text string"


def reference_ids(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_ids_equal_those_of_the_definition():
    vocabulary = byte_vocabulary()
    # A million spaces are more than the faster library takes.
    texts = ["", " " * 1_000_000, "a" + " " * 1_000_000 + "<|endoftext|>b", "naïve 今日は x\r\n\n y"]
    for text in texts:
        assert [*token_ids(vocabulary, text).tolist(), 2] == reference_ids(text)
    plain = token_ids(vocabulary, "a<|endoftext|>b", added=False).tolist()
    assert 50256 not in plain and len(plain) > 3


def test_written_documents_come_back_whole_and_in_order(spark, scratch_dir):
    texts = {5: "five words are in here", 3: None, -2: "", 9: "<|endoftext|> spelled out", 7: "long " * 50_000, 11: "ünï\x00cödé"}
    rows = [(i, t) for i, t in texts.items()] + [(5, "the same id again"), (None, "no id"), (7, texts[7])]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    path = os.path.join(scratch_dir, "tokens")
    write_token_files(docs, path, file_bytes=60)
    found = [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in token_summary(spark, path).orderBy("start").collect()]
    ids = {(i, t): np.array(reference_ids(t), "<u4").tobytes() for i, t in rows}
    assert [f[0] for f in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [f[1] for f in found] == np.cumsum([0] + [f[2] for f in found])[:-1].tolist()
    assert sorted((str(f[0]), *f[2:]) for f in found) == sorted((str(i), len(ids[i, t]) // 4, zlib.crc32(ids[i, t])) for i, t in rows)
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    assert len(files) > 3
    # Any Zstandard reader gives all ids of a file, since the other frames are skippable.
    whole = b"".join(zstandard.ZstdDecompressor().stream_reader(open(f, "rb"), read_across_frames=True).read() for f in files)
    assert len(whole) == 4 * sum(f[2] for f in found)


def test_only_requested_documents_are_decompressed(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    write_token_files(spark.createDataFrame([(i, f"text {i}") for i in range(40)], DOCS), path)
    some = read_token_files(spark, path, [3, 31, 99]).orderBy("doc_id").collect()
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in some] == [(i, reference_ids(f"text {i}")) for i in (3, 31)]

    packer = zstandard.ZstdCompressor()
    frames = [packer.compress(bytes(8)), packer.compress(b"ones" * 2)]
    # Made-up damage: the second frame is overwritten, and then a checksum is wrong.
    damaged = TokenFile(assembled([1, 2], [frames[0], b"\0" * len(frames[1])], [8, 8], [0, 0]))
    with pytest.raises(ValueError, match="document 1"):
        damaged.tokens(0)
    with pytest.raises(zstandard.ZstdError):
        damaged.tokens(1)
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(assembled([1], frames[:1], [8], [0])[:-3])


def test_empty_table_and_clashing_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "none")
    write_token_files(spark.createDataFrame([], DOCS), path)
    assert token_summary(spark, path).count() == 0
    path = os.path.join(scratch_dir, "more")
    write_token_files(spark.createDataFrame([(1, "a", "b", 2)], DOCS + ", id string, size int"), path)
    assert [tuple(r)[:3] for r in token_summary(spark, path).collect()] == [(1, 0, 2)]
