"""Quality rules on repetition inside a document, from a suffix array.

The suffix array orders every word position of a block of documents by the
text that follows it in the same document. Neighbours in that order share the
longest common prefixes, so a position's longest repeat is the larger of its
two neighbours' prefixes; the spans of all maximal repeats are their union.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowmetrics.llm.words import WHITE, Words, mixed, row_sums, small_batches, word_hashes, words_of
from flowmetrics.sources.tables import read_table

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COLUMNS = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, covered_words bigint, longest_repeat bigint, base_failed boolean, kept boolean"
)


def common_prefixes(keys: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring suffixes that begin alike, in suffix order, and how many keys they share.

    The suffix at `i` ends before `last[i]`. Suffixes are sorted by prefix
    doubling; each round sorts again only those whose first 2**k keys still
    repeat. The ranks of all rounds then give the common prefixes by halving.
    """
    n = len(keys)
    order = np.argsort(keys)
    new = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, step = [rank.copy()], 1
    shared = np.concatenate((~new[1:], [False])) | ~new
    slots = np.flatnonzero(shared)
    while len(slots):
        at = order[slots]
        # The end of each text differs from all else, so that suffixes of two texts come apart there.
        follow = np.where(at + step < last[at], rank[np.minimum(at + step, n - 1)], n + last[at])
        sort = np.argsort(rank[at] * (2 * n + 1) + follow, kind="stable")
        at, follow = at[sort], follow[sort]
        group = rank[at]
        order[slots] = at
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])))
        rank[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        levels.append(rank.copy())
        step *= 2
        slots = slots[np.concatenate((~new[1:], [False])) | ~new]
    left, right = order[:-1], order[1:]
    same = levels[0][left] == levels[0][right]
    left, right = left[same], right[same]
    common = np.zeros(len(left), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < last[left]) & (b < last[right])
        equal = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        common += equal * (1 << k)
    return left, right, common


def longest_repeats(words: Words) -> np.ndarray:
    """For each word, the longest run starting there that stands elsewhere in its row."""
    row = words.row
    best = np.zeros(len(row), dtype=np.int64)
    if len(row):
        keys = mixed(word_hashes(words) + mixed(row.astype(np.uint64) + np.uint64(1)))
        left, right, common = common_prefixes(keys, words.first[1:][row])
        np.maximum.at(best, left, common)
        np.maximum.at(best, right, common)
    return best


def covered(spans: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of `n` words lie in one of the spans."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, spans, 1)
    np.add.at(change, spans + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def repetition_rules(
    docs: DataFrame,
    least_repeat: int = 10,
    most_covered: float = 0.5,
    most_repeat: int = 100,
) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is kept.

    Columns: doc_id; n_words; word_chars (code points in words); n_symbols
    (characters of `#*$%&|<>`); n_dup_lines (lines with a word that equal an
    earlier line); n_repeat_words (words in three-word windows found twice or
    more); covered_words (words in repeats of at least `least_repeat` words);
    longest_repeat (in words); base_failed; kept.

    A document fails the base rule with under 50 words or more than half of
    them in repeated three-word windows. It is kept unless that rule fails,
    repeats cover more than `most_covered` of it, or one repeat is longer than
    `most_repeat` words. Null and empty texts have no words and fail. Repeated
    rows each get their row; other columns are ignored.
    """

    def rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = words_of(batch.column("text"))
            n = np.diff(words.first)
            longest = longest_repeats(words)
            threes = np.flatnonzero(longest >= 3)
            long = np.flatnonzero(longest >= least_repeat)
            repeated = row_sums(covered(threes, np.full(len(threes), 3), len(longest)), words.first)
            in_repeats = row_sums(covered(long, longest[long], len(longest)), words.first)
            top = np.zeros(len(n), dtype=np.int64)
            np.maximum.at(top, words.row, longest)
            failed = (n < 50) | (100 * repeated > 50 * n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(n.astype(np.int64)),
                    pa.array(row_sums(~WHITE[words.data] & (words.data & 0xC0 != 0x80), words.offsets)),
                    pa.array(row_sums(SYMBOLS[words.data], words.offsets)),
                    pa.array([_repeated_lines(x) for x in batch.column("text").to_pylist()], pa.int64()),
                    pa.array(repeated),
                    pa.array(in_repeats),
                    pa.array(top),
                    pa.array(failed),
                    pa.array(~failed & (in_repeats <= most_covered * n) & (top <= most_repeat)),
                ],
                names=[x.split()[0] for x in COLUMNS.split(", ")],
            )

    return docs.select("doc_id", "text").mapInArrow(rules, COLUMNS)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition rules over every document."""
    return repetition_rules(read_table(spark, tables_dir, "documents"))
