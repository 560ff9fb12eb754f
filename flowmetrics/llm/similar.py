"""Documents with similar sets of word n-grams, by partition and pigeonhole.

Two sets that are similar enough differ in few n-grams. If all n-grams are
dealt to more segments than that, similar sets agree on a whole segment. Many
unlike sets share a segment's subset, too. Short sketches tell which of them
differ too much; sets that the others link form families, compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.components import components
from flowmetrics.llm.storage import stored
from flowmetrics.llm.words import mixed, run_hashes, small_batches, windows, word_hashes, words_of
from flowmetrics.sources.tables import read_table

#: Words of an n-gram, unless a caller names another length.
SHINGLE = 4
#: Similarity in percent, unless a caller names another: shared n-grams of all n-grams.
PERCENT = 85
#: Below this, a similar set could be more than one band smaller.
LEAST_PERCENT = 67
#: N-grams compared in one task at most, unless a single set has more; larger families are compared in blocks.
BLOCK = 1_000_000
#: Shortest sketch; those of large sets grow with the set.
SKETCH_BYTES = 128
#: Sketches of the shortest kind that are compared in one task at most; longer ones count as several.
SKETCH_BLOCK = 8192
#: Sets under one signature of which all pairs are formed; more are compared as a group.
FEW = 32
FIRST_ID = -(2**63)


class Band(NamedTuple):
    """Sizes `low` to `high` of the smaller set of a pair, and how their n-grams are dealt.

    Similar sets differ in at most `most` n-grams. With `near`, subsets lacking
    one n-gram are indexed too, so that each segment bears one difference.
    """

    low: int
    high: int
    most: int
    segments: int
    near: bool


def _band(low: int, percent: int) -> Band:
    high = max(low, int(low * 1.5) - 1)
    larger = high * 100 // percent
    most = (high + larger) * (100 - percent) // (100 + percent)
    if most == 0:
        return Band(low, high, 0, 1, False)
    plain = most + 1 + 2 + int(1.5 * most**0.5)
    # Subsets of one or two n-grams are shared by chance; half as many larger ones then cost less.
    if low < 2 * plain:
        return Band(low, high, most, most // 2 + 2, True)
    return Band(low, high, most, plain, False)


def bands(largest: int, percent: int = PERCENT) -> list[Band]:
    """Bands for all set sizes up to `largest`."""
    found = [_band(1, percent)]
    while found[-1].high < largest:
        found.append(_band(found[-1].high + 1, percent))
    return found


def _sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and the edges between texts."""
    words = words_of(texts, lower=True)
    hashes = word_hashes(words)
    n = np.diff(words.first)
    at = windows(words.first, shingle)
    short = np.flatnonzero((n > 0) & (n < shingle))
    start = np.concatenate((at, words.first[short]))
    end = np.concatenate((at + shingle, words.first[short + 1]))
    row = np.searchsorted(words.first, start, side="right") - 1
    shingles = run_hashes(hashes, start, end)
    order = np.lexsort((shingles, row))
    row, shingles = row[order], shingles[order]
    new = np.concatenate(([True], (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1]))) if len(row) else np.zeros(0, bool)
    return shingles[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _set_ids(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(shingles), dtype=np.uint64)))
    return mixed(total[edges[1:]] - total[edges[:-1]] + np.diff(edges).astype(np.uint64)).view(np.int64)


def sketches(shingles: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    """For each set, one bit per bucket of n-grams: whether it holds an odd number of them.

    Every n-gram that only one of two sets has changes one bit, so sketches
    never differ in more bits than the sets in n-grams. A set has at least as
    many buckets as n-grams, by powers of two, so that two unlike large sets
    differ in enough bits. Both halves of a sketch together, by exclusive or,
    give the one of half the buckets.
    """
    size = np.diff(edges)
    n_bytes = SKETCH_BYTES << np.ceil(np.log2(np.maximum(size / (8 * SKETCH_BYTES), 1))).astype(np.int64)
    cuts = np.concatenate(([0], np.cumsum(n_bytes)))
    out = np.zeros(cuts[-1], np.uint8)
    row = np.repeat(np.arange(len(size)), size)
    bucket = (mixed(shingles ^ np.uint64(0x5BD1E995)) % (8 * n_bytes[row]).astype(np.uint64)).astype(np.int64)
    np.bitwise_xor.at(out, cuts[row] + (bucket >> 3), (1 << (bucket & 7)).astype(np.uint8))
    return [out[a:b].view(np.uint64) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def maybe_similar(a: list[np.ndarray], b: list[np.ndarray], size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """For each pair of sets, whether sizes and sketches allow that they are similar."""
    length = np.array([min(len(x), len(y)) for x, y in zip(a, b)], np.int64)
    able = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)
    found = np.zeros(len(length), bool)
    for n in np.unique(length[able]).tolist():
        rows = np.flatnonzero(able & (length == n))
        # Sizes this close have sketches of equal length, or one twice as long as the other.
        x, y = (np.stack([s[i] if len(s[i]) == n else s[i][:n] ^ s[i][n:] for i in rows]) for s in (a, b))
        differ = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
        found[rows] = differ * (100 + percent) <= (size_a[rows] + size_b[rows]) * (100 - percent)
    return found


def _by_length(sketch: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length of sketches, the sets with that or twice that length, and their sketches cut to it."""
    length = np.array([len(bits) for bits in sketch])
    found = {}
    for n in np.unique(length).tolist():
        rows = np.flatnonzero((length == n) | (length == 2 * n))
        found[n] = rows, np.stack([sketch[i] if length[i] == n else sketch[i][:n] ^ sketch[i][n:] for i in rows])
    return found


def possibly_linked(sketch: list[np.ndarray], size: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets that their sketches don't rule out, enough to connect all such pairs."""
    length, tables, links = np.array([len(bits) for bits in sketch]), _by_length(sketch), []
    left, reached = np.arange(len(size)), []
    while len(left):
        x = reached.pop() if reached else left[0]
        left = left[left != x]
        small, large = np.minimum(size[left], size[x]), np.maximum(size[left], size[x])
        able = left[100 * small >= percent * large]
        # Sizes this close have sketches of equal length, or one twice as long as the other.
        shorter, near = np.minimum(length[able], length[x]), []
        for n in np.unique(shorter).tolist():
            rows, bits = tables[n]
            others = able[shorter == n]
            differ = np.bitwise_count(bits[np.searchsorted(rows, others)] ^ bits[np.searchsorted(rows, x)]).sum(axis=1, dtype=np.int64)
            near += others[differ * (100 + percent) <= (size[others] + size[x]) * (100 - percent)].tolist()
        links += [(int(x), y) for y in near]
        reached += near
        left = np.setdiff1d(left, near, assume_unique=True)
    return links


def signatures(shingles: np.ndarray, edges: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the segment subsets that similar sets share, and the set that each belongs to.

    A set is indexed in the band of its size, and in the band below if a
    smaller similar set can stand there. Small subsets are shared by many
    unlike sets, so each set leaves out all below a size, as long as the others
    still outnumber the differences that a similar set can have. Of two similar
    sets, the one that leaves out more then shares a subset that both index. A
    set with too many empty segments gets one signature common to all such sets
    of the band.
    """
    size = np.diff(edges)
    table = bands(int(size.max(initial=1)), percent)
    low, most, segments, near = (np.array([b[i] for b in table]) for i in (0, 2, 3, 4))
    own = np.searchsorted(low, size, side="right") - 1
    found, owners = [], []
    for lower in (0, 1):
        band = own - lower
        rows = np.flatnonzero((size > 0) & (band >= 0) & ((lower == 0) | (size * percent <= 100 * (low[own] - 1))))
        band, n = band[rows], size[rows]
        cells = np.concatenate(([0], np.cumsum(segments[band])))
        token = np.repeat(edges[rows], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        values = mixed(shingles[token])
        segment = (values >> np.uint64(33)).astype(np.int64) % np.repeat(segments[band], n)
        cell = np.repeat(cells[:-1], n) + segment
        sums = np.zeros(cells[-1], np.uint64)
        np.add.at(sums, cell, values)
        held = np.bincount(cell, minlength=cells[-1])
        of = np.repeat(np.arange(len(rows)), segments[band])
        name = mixed((band[of] * 2**32 + np.arange(len(of)) - cells[of]).astype(np.uint64))
        # The size of the last subset needed, when a set's subsets are taken by falling size.
        order = np.lexsort((-held, of))
        needed = np.minimum(-(-(most[band] + 1) // (1 + near[band])), segments[band])
        least = np.maximum(held[order[cells[:-1] + needed - 1]], 1)
        used = held >= least[of]
        full = np.flatnonzero(used)
        found.append(mixed(sums[full] + name[full]))
        owners.append(rows[of[full]])
        fewer = np.flatnonzero(np.repeat(near[band], n) & used[cell] & (held[cell] > 1))
        found.append(mixed(sums[cell[fewer]] - values[fewer] + name[cell[fewer]]))
        owners.append(rows[of[cell[fewer]]])
        borne = np.bincount(of[full], minlength=len(rows)) * (1 + near[band])
        short = np.flatnonzero(borne <= most[band])
        found.append(mixed(band[short].astype(np.uint64) + np.uint64(2**63)))
        owners.append(rows[short])
    return np.concatenate(found), np.concatenate(owners)


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets under signatures that several sets have. Rows come by signature and set."""
    signature, ids, before = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def rows(kept: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(signature[: len(kept)][kept]), pa.array(ids[: len(kept)][kept])], names=["signature", "set_id"])

    for batch in batches:
        signature, ids = (np.concatenate((x, batch.column(i).to_numpy())) for i, x in enumerate((signature, ids)))
        new = np.concatenate((np.ones(1, bool), (signature[1:] != signature[:-1]) | (ids[1:] != ids[:-1])))[: len(ids)]
        signature, ids = signature[new], ids[new]
        same = signature[1:] == signature[:-1]
        # Whether a row's signature also stands before it; the last row waits for what comes after it.
        before = np.concatenate((before if len(before) else np.zeros(1, bool), same))[: len(ids)]
        yield rows(before[:-1] | same)
        signature, ids, before = signature[-1:], ids[-1:], before[-1:]
    yield rows(before)


def linked_sets(tokens: np.ndarray, edges: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between sets, enough to connect all that similar pairs connect.

    Sets are taken by size. Each is compared with the smaller ones that share
    one of its rarest n-grams and are not yet connected to it.
    """
    size = np.diff(edges)
    _, token, count = np.unique(tokens, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(size)), size)
    order = np.lexsort((token, count[token], owner))
    token = token[order]
    label, marked, links = np.arange(len(size)), np.zeros(len(count), bool), []
    postings: dict[int, list[int]] = {}
    for x in np.argsort(size, kind="stable").tolist():
        own = token[edges[x] : edges[x + 1]]
        prefix = own[: len(own) - -(-len(own) * percent // 100) + 1]
        prefix = prefix[count[prefix] > 1].tolist()
        lists = [postings[t] for t in prefix if t in postings]
        for t in prefix:
            postings.setdefault(t, []).append(x)
        if not lists:
            continue
        others = np.unique(np.concatenate([np.array(p) for p in lists]))
        others = others[(label[others] != label[x]) & (100 * size[others] >= percent * size[x])]
        if not len(others):
            continue
        marked[own] = True
        n = size[others]
        first = np.cumsum(n) - n
        at = np.repeat(edges[others] - first, n) + np.arange(n.sum())
        shared = np.add.reduceat(marked[token[at]].astype(np.int64), first)
        marked[own] = False
        for y in others[100 * shared >= percent * (n + size[x] - shared)].tolist():
            if label[y] != label[x]:
                links.append((x, y))
                label[label == label[y]] = label[x]
    return links


def _families(links: DataFrame, sets: DataFrame) -> DataFrame:
    """Sets that links connect, with the family that each belongs to."""
    return components(links).select(F.col("item").alias("set_id"), F.col("root").alias("family")).join(sets, "set_id")


def _candidates(shared: DataFrame) -> DataFrame:
    """Sets that share a signature. Columns: family, set_id, members. Of signatures with the same sets, one is kept."""
    signatures = shared.groupBy("signature").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("sets"))
    kept = signatures.groupBy("sets", "members").agg(F.min("signature").alias("signature"))
    return shared.join(kept, "signature").select(F.col("signature").alias("family"), "set_id", "members")


def _pairs(candidates: DataFrame) -> DataFrame:
    """All different pairs of sets within the families. Columns: a, b."""
    ids = F.array_sort(F.collect_list("set_id"))
    pairs = F.flatten(F.transform("ids", lambda a: F.transform(F.filter("ids", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return candidates.groupBy("family").agg(ids.alias("ids")).select(F.inline(pairs)).distinct()


def _sketched(candidates: DataFrame, sketches: DataFrame) -> DataFrame:
    """Adds sizes and sketches. A set is joined once, though a near copy stands in up to a hundred families."""
    families = candidates.groupBy("set_id").agg(F.collect_list("family").alias("families"))
    return families.join(sketches, "set_id").select(F.explode("families").alias("family"), "set_id", "n", "sketch")


def _in_blocks(members: DataFrame, weight: Column, most: int) -> DataFrame:
    """Adds the number of blocks that a family is dealt to, so that none weighs much more than `most`."""
    blocks = members.groupBy("family").agg(F.ceil(F.sum(weight) / most).cast("int").alias("blocks"))
    return members.join(blocks, "family")


def _meetings() -> Column:
    """Pairs of blocks `i` and `j` that a set of a family takes part in."""
    mine = F.pmod("set_id", "blocks").cast("int")
    return F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, mine).alias("i"), F.greatest(i, mine).alias("j"))
    )


def similar_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The group of each document. Columns: doc_id, n_shingles, component_id.

    Documents link when they share at least `percent` (`LEAST_PERCENT` to 100)
    of all distinct shingles of both, A to Z in lower case. A shingle has
    `shingle` words; a shorter text is one shingle; null texts and those without
    words link with nothing. The component is the smallest doc_id that links
    reach. Repeated rows stay; a null doc_id counts as the smallest, and such a
    component is null.
    """
    if shingle < 1 or not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"shingles need a word or more, and percent must be {LEAST_PERCENT} to 100")

    def identified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shingles, edges = _sets(batch.column("text"), shingle)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(np.diff(edges), pa.int64()), pa.array(_set_ids(shingles, edges)),
                    pa.array([bits.tobytes() for bits in sketches(shingles, edges)], pa.binary()),
                ],
                names=["id", "n", "set_id", "sketch"],
            )

    def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shingles, edges = _sets(batch.column("text"), shingle)
            ids = _set_ids(shingles, edges)
            once = np.zeros(len(ids), bool)
            once[np.unique(ids, return_index=True)[1]] = True
            size = np.diff(edges) * once
            kept = np.repeat(once, np.diff(edges))
            found, owner = signatures(shingles[kept], np.concatenate(([0], np.cumsum(size))), percent)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ids[owner])], names=["signature", "set_id"])

    def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "sketch_a"):
            a, b = ([np.frombuffer(bits, np.uint64) for bits in batch.column(c).to_pylist()] for c in ("sketch_a", "sketch_b"))
            found = maybe_similar(a, b, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(found))

    def sorted_out(table: pa.Table) -> pa.Table:
        ids, size = table.column("set_id").to_numpy(), table.column("n").to_numpy()
        sketch = [np.frombuffer(bits, np.uint64) for bits in table.column("sketch").to_pylist()]
        links = np.array(possibly_linked(sketch, size, percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    def compared(table: pa.Table) -> pa.Table:
        ids, tokens = [], []
        for batch in small_batches(table.to_batches()):
            shingles, edges = _sets(batch.column("text"), shingle)
            own = batch.column("set_id").to_numpy()
            # Other texts may have come under the same document id.
            for i in np.flatnonzero(_set_ids(shingles, edges) == own):
                ids.append(own[i])
                tokens.append(shingles[edges[i] : edges[i + 1]])
        if not ids:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        edges = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
        links = np.array(linked_sets(np.concatenate(tokens), edges, percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": np.array(ids)[links[:, 0]], "b": np.array(ids)[links[:, 1]]})

    docs = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(FIRST_ID)).alias("id"), docs["text"].alias("text"))
    known = docs.mapInArrow(identified, "id bigint, n bigint, set_id bigint, sketch binary").checkpoint()
    sets = known.where("n > 0").groupBy("set_id").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    shared = stored(
        docs.mapInArrow(indexed, "signature bigint, set_id bigint")
        .repartition("signature").sortWithinPartitions("signature", "set_id")
        .mapInArrow(_shared, "signature bigint, set_id bigint")
    )
    candidates = stored(_candidates(shared))
    sketched = stored(known.where("n > 0").groupBy("set_id").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch")))
    ends = [sketched.select(F.col("set_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in ("a", "b")]
    few = _pairs(candidates.where(F.col("members") <= FEW)).join(ends[0], "a").join(ends[1], "b").mapInArrow(alike, "a bigint, b bigint")
    grouped = stored(_sketched(candidates.where(F.col("members") > FEW), sketched))
    many = (
        _in_blocks(grouped, F.greatest(F.lit(1), F.col("n") / (8 * SKETCH_BYTES)), SKETCH_BLOCK)
        .select("family", "set_id", "n", "sketch", F.inline(_meetings()))
        .groupBy("family", "i", "j").applyInArrow(sorted_out, "a bigint, b bigint")
    )
    members = _in_blocks(_families(few.union(many), sets), F.col("n"), BLOCK)

    # Texts travel in less space than the hashes of their n-grams.
    links = (
        docs.join(members.select("id", "set_id", "family", "blocks"), "id")
        .select("family", "set_id", "text", F.inline(_meetings()))
        .groupBy("family", "i", "j").applyInArrow(compared, "a bigint, b bigint")
    )
    joined = components(links).select(F.col("item").alias("set_id"), "root")
    named = sets.join(joined, "set_id", "left").select("set_id", "id", F.coalesce("root", "set_id").alias("root"))
    smallest = named.groupBy("root").agg(F.min("id").alias("component"))
    named = named.join(smallest, "root").select("set_id", "component")
    real = lambda c: F.when(F.col(c) != FIRST_ID, F.col(c))
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return known.join(named, "set_id", "left").withColumn("component", component).select(
        real("id").alias("doc_id"), F.col("n").alias("n_shingles"), real("component").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The first document of each group of `similar_groups`, with the columns of `docs`.

    Documents without words all stay. Of rows with equal id and text, one stays.
    """
    groups = similar_groups(docs, shingle, percent)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first")).distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("key"))
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("_first")), "left_semi")
    return kept.dropDuplicates(["id", "key"]).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents over the whole table."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
