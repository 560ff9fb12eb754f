"""Token alignment, against byte ranges compared pair by pair."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from flowmetrics.llm.alignment import align_documents, link_counts, score_alignment

DOCS = "doc_id bigint, text string"
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def ranges(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
    found, at = [], 0
    for i, token in tokens:
        found.append((i, at, at + len(token)))
        at += len(token)
    return found


def both_tokens(text: str | None) -> tuple[list, list]:
    """Ids with their bytes, found by the offsets of the first tokenizer and the pieces of the second."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    if not text:
        return [], []
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    encoded = tokenizer.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)]
    b = []
    for i in model.encode(text):
        piece = model.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
    plain = (" " + text).encode()
    same = all(b"".join(t for _, t in tokens) == plain for tokens in (a, b))
    return (a, b) if same else ([], [])


def expected(rows: list[tuple]) -> list[tuple]:
    found, counts = [], Counter()
    for doc_id, text in rows:
        a, b = map(ranges, both_tokens(text))
        links = [(x, y) for x, i, j in a for y, k, l in b if i < l and k < j]
        counts.update(links)
        ends = sorted({j for _, _, j in a} & {j for _, _, j in b})
        inside = lambda tokens, low, high: ",".join(str(x) for x, i, j in tokens if low <= i and j <= high)
        groups = ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *ends], ends))
        found.append((doc_id, len(a), len(b), len(ends), links, hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [
        (d, na, nb, ng, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), sha)
        for d, na, nb, ng, links, sha in found
    ]


def test_alignment_matches_overlapping_byte_ranges(spark):
    texts = [
        "Unbelievably antidisestablishmentarian tokenisation, isn't it?", "naïve café 今日は 🙂 <|endoftext|> <s> <0x41>", None, "",
        " leading and  double  spaces\n\nnew lines\t", "a ▁ mark of the second tokenizer", "unbelievably unbelievable " * 30,
        "x", "x", "zero\x00byte", " " * 300, "ﬁ ligature Å",
    ]
    rows = [(i if i % 5 else None, t) for i, t in enumerate(texts)]
    aligned = align_documents(spark.createDataFrame(rows, DOCS).repartition(3)).checkpoint()
    found = score_alignment(aligned)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(rows), key=repr)
    for row in aligned.where("n_groups > 0").collect():
        assert row.groups.count(";") + 1 == row.n_groups and hashlib.sha256(row.groups.encode()).hexdigest() == row.groups_sha256
    counts = link_counts(aligned)
    assert counts.where("best").select("b").distinct().count() == counts.select("b").distinct().count()


def test_empty_table_and_clashing_columns(spark):
    assert score_alignment(align_documents(spark.createDataFrame([], DOCS))).count() == 0
    docs = spark.createDataFrame([(1, "one", 3, "x")], DOCS + ", block int, links string")
    assert score_alignment(align_documents(docs).checkpoint()).first().n_groups == 1
