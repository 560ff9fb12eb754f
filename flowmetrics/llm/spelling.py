"""Grouping the spelling variants of a corpus's words, by a trie of letter counts.

One inserted, deleted or replaced letter changes the count of at most two
letter groups, each by one. A trie arranges words by their successive counts;
a depth-first search that may once take one letter more and once one fewer
finds all leaves that can hold a variant. The words there are then compared.
The upper levels of the trie deal the words to tasks.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.words import small_batches

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
#: Letter groups of about equal share in western European texts; all other letters are one more group.
GROUPS = ("ez", "ab", "nq", "iv", "tj", "or", "hsy", "lducg")
_GROUP = {letter: i for i, letters in enumerate(GROUPS) for letter in letters}
#: Words that one task's trie holds at most, unless more have equal letter counts.
MOST_WORDS = 50_000
Counts = tuple[int, ...]


def letter_counts(word: str) -> Counts:
    """How many letters of each group a word has."""
    counts = [0] * (len(GROUPS) + 1)
    for letter in word:
        counts[_GROUP.get(letter, -1)] += 1
    return tuple(counts)


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes `a` into `b`."""
    if len(a) > len(b):
        a, b = b, a
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return a[i + (len(a) == len(b)) :] == b[i + 1 :]
    return len(a) + 1 == len(b)


def shared_parts(word: str, length: int) -> tuple[str, ...]:
    """Parts of a word, one of which any other word one edit away shares.

    `length` is that of the shorter of the two words. An edit leaves the first
    or the last half as it is, and also half of what remains.
    """
    half, end = length // 2, len(word)
    quarter = (length - half) // 2
    return (
        f"{word[: half + quarter]}|", f"{word[:half]}|{word[end - quarter :]}",
        f"{word[:quarter]}|{word[end - half :]}", f"|{word[end - half - quarter :]}",
    )


class Leaf:
    """Words of equal letter counts, found by their parts."""

    def __init__(self) -> None:
        self.words: defaultdict[str, list[str]] = defaultdict(list)
        self.length = 0

    def add(self, word: str) -> None:
        self.length = len(word)
        for part in {*shared_parts(word, self.length), *shared_parts(word, self.length - 1)}:
            self.words[part].append(word)

    def near(self, word: str, parts: tuple[str, ...]) -> list[str]:
        """The leaf's words that are one edit away."""
        found = {other for part in parts if part in self.words for other in self.words[part]}
        return [other for other in found if one_edit(word, other)]


class CountTrie:
    """Words arranged by the letter counts of one group after another."""

    def __init__(self, words: Iterable[str]):
        self.root: dict = {}
        for word in words:
            node, counts = self.root, letter_counts(word)
            for count in counts[:-1]:
                node = node.setdefault(count, {})
            node.setdefault(counts[-1], Leaf()).add(word)

    def leaves(self, counts: Counts) -> list[Leaf]:
        """Leaves whose counts exceed the given ones once at most, and fall short once at most."""
        found, open_nodes = [], [(self.root, 0, True, True)]
        while open_nodes:
            node, level, surplus, deficit = open_nodes.pop()
            if level == len(counts):
                found.append(node)
                continue
            count = counts[level]
            if count in node:
                open_nodes.append((node[count], level + 1, surplus, deficit))
            if surplus and count + 1 in node:
                open_nodes.append((node[count + 1], level + 1, False, deficit))
            if deficit and count - 1 in node:
                open_nodes.append((node[count - 1], level + 1, surplus, False))
        return found

    def near(self, words: list[str]) -> Iterator[tuple[str, str]]:
        """Pairs of one of `words`, which have equal letter counts, and a word of the trie one edit away."""
        leaves = self.leaves(letter_counts(words[0]))
        for word in words if leaves else ():
            same, shorter = (shared_parts(word, len(word) - n) for n in (0, 1))
            for leaf in leaves:
                parts = shorter if leaf.length < len(word) else same
                if not leaf.words.keys().isdisjoint(parts):
                    yield from ((word, other) for other in leaf.near(word, parts))


def trunks_within_reach(trunk: Counts) -> set[Counts]:
    """Upper trie levels at which a word of this trunk can have variants, itself included."""
    changed = lambda at, step: tuple(c + step * (i == at) for i, c in enumerate(trunk))
    ups = {changed(i, 1) for i in range(len(trunk))}
    downs = {changed(i, -1) for i in range(len(trunk)) if trunk[i]}
    both = {tuple(c + (i == up) - (i == down) for i, c in enumerate(trunk)) for up in range(len(trunk)) for down in range(len(trunk)) if trunk[down]}
    return {trunk} | ups | downs | both


def _named(counts: Counts) -> str:
    return ".".join(map(str, counts))


def word_counts(docs: DataFrame, least_length: int) -> DataFrame:
    """Runs of letters of at least `least_length`, A to Z in lower case, and how often the texts hold each."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def given() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])

        for batch in small_batches(batches):
            for text in batch.column("text").to_pylist():
                for word, n in Counter(w for w in LETTERS.findall(text or "") if len(w) >= least_length).items():
                    held[word.lower() if word.isascii() else word.translate(LOWER)] += n
            if len(held) > 200_000:
                yield given()
                held.clear()
        yield given()

    return docs.select("text").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _trunk_levels(words: DataFrame, most: int) -> int:
    """The fewest upper levels at which no more than `most` words stay together, or all levels."""
    levels = len(GROUPS) + 1

    def sized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = Counter(map(letter_counts, batch.column("word").to_pylist()))
            sizes: Counter[Counts] = Counter()
            for counts, n in whole.items():
                for level in range(levels):
                    sizes[counts[:level]] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(c) for c in sizes], pa.int64()), pa.array(map(_named, sizes), pa.string()), pa.array(list(sizes.values()), pa.int64())],
                names=["level", "trunk", "n"],
            )

    sizes = words.select("word").mapInArrow(sized, "level bigint, trunk string, n bigint").groupBy("level", "trunk").agg(F.sum("n").alias("n"))
    enough = sizes.groupBy("level").agg(F.max("n").alias("n")).where(F.col("n") <= most).agg(F.min("level")).first()[0]
    return levels if enough is None else enough


def near_words(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """For each word with others one edit away, how many there are and the most frequent of them.

    `words` has distinct words and their counts `n`, and is read twice. Columns:
    word, n_near, form and form_n; of equally frequent forms the smallest.
    """
    levels = _trunk_levels(words, most_words)

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                own = letter_counts(word)[:levels]
                # A word stays in its own trunk and visits the greater ones, so each pair of trunks meets once.
                rows += [(_named(trunk), trunk == own, word, n) for trunk in trunks_within_reach(own) if trunk >= own]
            for i in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[i : i + 10_000]), (pa.string(), pa.bool_(), pa.string(), pa.int64()))],
                    names=["trunk", "own", "word", "n"],
                )

    def searched(table: pa.Table) -> pa.Table:
        words, own = table.column("word").to_pylist(), table.column("own").to_pylist()
        n = dict(zip(words, table.column("n").to_pylist()))
        mine = {word for word, stays in zip(words, own) if stays}
        by_counts = defaultdict(list)
        for word in words if mine else ():
            by_counts[letter_counts(word)].append(word)
        trie = CountTrie(mine)
        found: dict[str, tuple[int, int, str]] = {}

        def note(word: str, other: str) -> None:
            near, least, form = found.get(word, (0, 0, ""))
            found[word] = (near + 1, *min((least, form), (-n[other], other)))

        for members in by_counts.values():
            for word, other in trie.near(members):
                note(word, other)
                if word not in mine:
                    note(other, word)
        columns = [list(found), *([f[i] for f in found.values()] for i in range(3))]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], names=["word", "near", "least", "form"])

    parts = words.select("word", "n").mapInArrow(dealt, "trunk string, own boolean, word string, n bigint").groupBy("trunk").applyInArrow(
        searched, "word string, near bigint, least bigint, form string"
    )
    best = F.min(F.struct("least", "form"))
    return parts.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.least")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one. Every round doubles the way followed."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10, most_words: int = MOST_WORDS) -> DataFrame:
    """Groups the words of all texts with the words they are probably variants of.

    Words are runs of Latin letters of at least `least_length`, A to Z in lower
    case, that occur `least_count` times or more. A word's form is the most
    frequent word one edit away (of equals the smallest), if that is at least
    `ratio` times as frequent. `root` follows forms to the last.

    Columns: word, form, root (the word itself without a form), n, n_near
    (words one edit away), form_n. Null and empty texts have no words; repeated
    rows count again; only the text column is used.
    """
    words = word_counts(docs, least_length).where(F.col("n") >= least_count).checkpoint()
    near = words.join(near_words(words, most_words), "word", "left")
    named = F.col("form_n") >= ratio * F.col("n")
    near = near.select(
        "word", F.when(named, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(named, F.col("form_n")).alias("form_n")
    ).checkpoint()
    return near.join(_roots(near.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
