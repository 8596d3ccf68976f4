"""Near-duplicate documents by an LSH forest: sorted MinHash signatures whose neighbours are candidates.

A text's signature holds one byte for each of 64 hash functions: the least hash
of its word shingles. Alike texts agree in most of them. The signatures are
sorted several times, each time with their bytes in another order. Texts with a
long common prefix then lie next to each other, so each is compared with those
around it. Where texts are few, these share a short prefix; where they are many,
only those with a longer one are near enough. The depth thus fits every region,
and no task needs more than a stretch of an order at once.

Signatures only propose links. A link counts if the texts' whole shingle sets
are as alike as asked. Links within a group that is already connected would add
nothing, so each stretch proposes forests of its best links, not all pairs. A text
may still be apart from a large group that holds one text just alike enough among
thousands that are not quite. Such texts are compared with every text of the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from quarry.llm.common import WordRecords, per_worker, stored, text_key
from quarry.operators.graphs import components
from quarry.session import read_table

#: Hash functions, and the orders of their values that are sorted first and then, for texts that are still apart.
WIDTH, ORDERS = 64, (range(4), range(4, 16))
#: Neighbours on either side that a text is compared with, and the equal bytes that two texts have at least: the first two, and so many in all.
NEAREST, PREFIX = 64, 2
#: Rows of a sorted order that are compared in one go.
STRETCH = 50_000
#: How many forests of links a stretch proposes. None holds a link of another, so a wrong link in the first has substitutes.
FORESTS = 2
#: Texts of a group, and texts compared with them, that meet in one task.
CELL = 512

_draw = np.random.default_rng(12)
FACTORS = _draw.integers(1 << 62, 1 << 63, WIDTH, dtype=np.uint64) | np.uint64(1)
PERMUTED = np.array([_draw.permutation(WIDTH) for _ in range(ORDERS[-1].stop)])


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``size`` words, A-Z in lower case; of all its words if it has fewer."""
    words = (text or "").encode(errors="replace").lower().split()
    if len(words) <= size:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    known: WordRecords = per_worker("words", lambda: WordRecords(lambda w: xxh3_64_intdigest(w).to_bytes(8, "little"), np.uint64))
    hashes = known.of(words)
    n = len(hashes) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = (total ^ total >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return np.unique(total)


def signature(found: np.ndarray) -> np.ndarray:
    """For each hash function one byte of its least value over a set of shingles."""
    least = np.full(WIDTH, np.iinfo(np.uint64).max)
    for i in range(0, len(found), 4096):
        least = np.minimum(least, (found[i : i + 4096, None] * FACTORS).min(0))
    return (least * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(56)).astype(np.uint8)


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """For the rows (id, text): the text's key (a, b), the number of its shingles, a digest (c, d) of all and the signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(x.as_py(), size) for x in batch.column("text")]
            digests = np.frombuffer(b"".join(xxh3_128_digest(s.tobytes()) for s in sets), np.int64).reshape(-1, 2)
            marks = [signature(s).tobytes() for s in sets]
            columns = [*map(batch.column, ("id", "a", "b")), pa.array([*map(len, sets)], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]), pa.array(marks, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "a", "b", "n", "c", "d", "marks"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", text_key(F.coalesce("text", F.lit(""))).alias("key"), "text").select("id", "key.*", "text").mapInArrow(sign, f"id {kind}, a long, b long, n long, c long, d long, marks binary")


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give all places that the links (a, b) connect the least of their labels; a label is itself a place."""
    while (differ := label[a] != label[b]).any():
        a, b = a[differ], b[differ]
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while not np.array_equal(up := label[label], label):
            label = up
    return label


def spanning(label: np.ndarray, a: np.ndarray, b: np.ndarray, score: np.ndarray, forests: int = FORESTS) -> np.ndarray:
    """Which of the links (a, b) to keep: of all that connect different labels, the greatest spanning forests, one after the other."""
    rank = np.argsort(-score, kind="stable")
    chosen = np.zeros(len(rank), bool)
    for _ in range(forests):
        own, left = label.copy(), np.flatnonzero(~chosen)
        while True:
            x, y = own[a[rank[left]]], own[b[rank[left]]]
            apart = x != y
            left, x, y = left[apart], x[apart], y[apart]
            if not len(left):
                break
            best = np.full(len(label), len(rank))
            np.minimum.at(best, x, left)
            np.minimum.at(best, y, left)
            best = np.unique(best[best < len(rank)])
            chosen[best] = True
            own = _merge(own, a[rank[best]], b[rank[best]])
    return rank[chosen]


def _candidates(sets: DataFrame, orders: range, least: int, close: int) -> DataFrame:
    """Pairs (x, y) of neighbours in any of the sorted ``orders`` of the rows (no, root, size, marks) with ``least`` equal bytes and different roots.

    With ``whole``, ``y`` is the root of a group, at least as large as that of ``x``, in which ``x`` has a neighbour with ``close`` equal bytes.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint8).reshape(-1, WIDTH)
            for i in orders:
                placed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(WIDTH), len(marks), [None, pa.py_buffer(np.ascontiguousarray(marks[:, PERMUTED[i]]))])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(marks), i, np.int32)), placed.cast(pa.binary()), *map(batch.column, ("no", "root", "size"))], ["place", "marks", "no", "root", "size"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8).reshape(-1, WIDTH)
            no, root, size, place = (rows[c].to_numpy() for c in ("no", "root", "size", "place"))
            region = place.astype(np.int64)
            for i in range(PREFIX):
                region = region << 8 | marks[:, i]
            pairs = [np.empty((3, 0), np.int64)]
            for step in range(1, NEAREST + 1):
                a = np.flatnonzero(region[:-step] == region[step:])
                if not len(a):
                    break
                a = a[root[a] != root[a + step]]
                equal = (marks[a] == marks[a + step]).sum(1)
                near = equal >= least
                pairs.append(np.stack([a[near], a[near] + step, equal[near]]))
            a, b, equal = np.concatenate(pairs, axis=1)
            # The least place of each root stands for what is connected already; a text is there once per order.
            _, first, group = np.unique(root, return_index=True, return_inverse=True)
            kept = spanning(first[group], a, b, equal)
            near = equal >= close
            x, y = a[near], b[near]
            x, y = np.where((size[x] < size[y]) | (size[x] == size[y]) & (root[x] < root[y]), [x, y], [y, x])
            groups = np.unique(np.stack([no[x], root[y]]), axis=1)
            a, b = no[a[kept]], no[b[kept]]
            pairs = np.hstack([np.sort(np.stack([a, b]), axis=0), groups])
            return pa.RecordBatch.from_arrays([*map(pa.array, pairs), pa.array(np.arange(pairs.shape[1]) >= len(a))], ["x", "y", "whole"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= STRETCH:
                rows = pa.Table.from_batches(held)
                yield found(rows)
                held = rows.slice(rows.num_rows - NEAREST).combine_chunks().to_batches()
        if held:
            yield found(pa.Table.from_batches(held))

    placed = sets.mapInArrow(deal, "place int, marks binary, no long, root long, size long")
    return placed.repartitionByRange("place", "marks").sortWithinPartitions("place", "marks").mapInArrow(compare, "x long, y long, whole boolean").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` whose shingle sets have ``percent`` of their union in common, as links (a, b)."""

    @F.arrow_udf("boolean")
    def alike(both: pa.Array) -> pa.Array:
        def judge(one: str, other: str) -> bool:
            a, b = shingles(one, size), shingles(other, size)
            common = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * common >= percent * (len(a) + len(b) - common)

        return pa.array([judge(*x.as_py()) for x in both], pa.bool_())

    sides = pairs.select("x", "y", F.explode(F.array("x", "y")).alias("no")).join(sets.select("no", "first.*"), "no")
    met = sides.join(texts, ["id", "a", "b"]).groupBy("x", "y").agg(F.collect_set("text").alias("both"))
    return met.filter(alike("both")).select(F.col("x").alias("a"), F.col("y").alias("b"))


def alike_sets(ones: list[np.ndarray], others: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """For each of ``ones`` that has a set among ``others`` with ``percent`` of their union in common: its place and that of the first such set."""
    sizes = np.array([*map(len, ones)])
    flat, owner = np.concatenate(ones), np.repeat(np.arange(len(ones)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner, apart = flat[order], owner[order], np.ones(len(ones), bool)
    for j, other in enumerate(others):
        low, high = (np.searchsorted(flat, other, side) for side in ("left", "right"))
        met = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
        common = np.bincount(owner[met], minlength=len(ones))
        for i in np.flatnonzero(apart & (100 * common >= percent * (sizes + len(other) - common))):
            apart[i] = False
            yield int(i), j


def _links_to_groups(pairs: DataFrame, rooted: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between each text ``x`` of ``pairs`` and the group of ``y``, if any text there is alike.

    The texts that ask and those of the group are both dealt out in parts, and each two parts meet in a task.
    """
    ends = [rooted.select(F.col("no").alias(c), F.col("root").alias(f"root_{c}")) for c in "xy"]
    asked = pairs.join(ends[0], "x").join(ends[1], "y").filter("root_x != root_y").select(F.col("x").alias("no"), F.col("root_y").alias("group")).distinct()
    asked = stored(asked, "asked")
    sizes = rooted.select(F.col("root").alias("group"), F.ceil(F.col("size") / CELL).cast("int").alias("members")).distinct()
    parts = asked.groupBy("group").agg(F.ceil(F.count("*") / CELL).cast("int").alias("askers")).join(sizes, "group")
    part = lambda of: F.pmod(F.xxhash64("no"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    sides = asked.join(parts, "group").select("no", "group", F.lit(True).alias("asks"), part("askers").alias("i"), every("members").alias("j"))
    sides = sides.union(rooted.select("no", F.col("root").alias("group")).join(parts, "group").select("no", "group", F.lit(False), every("askers"), part("members")))

    def compare(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].to_numpy()
        no, sets = rows["no"].to_numpy(), [shingles(x.as_py(), size) for x in rows["text"]]
        one, other = np.flatnonzero(asks), np.flatnonzero(~asks)
        found = [*alike_sets([sets[i] for i in one], [sets[i] for i in other], percent)] if len(one) else []
        return pa.table({"a": pa.array([no[one[i]] for i, _ in found], pa.int64()), "b": pa.array([no[other[j]] for _, j in found], pa.int64())})

    named = sides.join(rooted.select("no", "first.*"), "no").join(texts, ["id", "a", "b"])
    return named.select("no", "group", "asks", "i", "j", "text").groupBy("group", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, percent: int = 80) -> DataFrame:
    """A row (doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Two texts are linked if their sets of ``shingle``-word runs have at least
    ``percent`` of their union in common. ``component_id`` is the least id that
    links lead to, and ``kept`` marks the rows that have it. Texts without a word,
    null ones included, and rows without an id are linked with nothing and kept.
    Repeated rows stay, all with the same result.
    """
    named = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    signed = stored(_signed(named, shingle), "signatures")
    linkable = F.col("id").isNotNull() & (F.col("n") > 0)
    sets = signed.filter(linkable).groupBy("c", "d").agg(F.min(F.struct("id", "a", "b")).alias("first"), F.first("marks").alias("marks"))
    sets = stored(sets.withColumn("no", F.monotonically_increasing_id()), "sets")
    texts = named.filter("id is not null").select("id", text_key(F.coalesce("text", F.lit(""))).alias("key"), "text").select("id", "key.*", "text")
    rooted = sets.withColumns({"root": F.col("no"), "size": F.lit(1).cast("long")})
    links = docs.sparkSession.createDataFrame([], "a long, b long")

    def grown(new: DataFrame) -> tuple[DataFrame, DataFrame]:
        both = links.union(stored(new, "links"))
        grouped = sets.join(components(both).withColumnRenamed("node", "no"), "no", "left").withColumn("root", F.coalesce("root", "no"))
        return both, grouped.join(grouped.groupBy("root").agg(F.count("*").alias("size")), "root")

    for orders in ORDERS:
        # Alike texts have at least this many equal bytes, but for one pair in some ten thousand. Whole groups are only asked for once they are known.
        close = WIDTH * (percent - 11) // 100 if orders == ORDERS[-1] else WIDTH + 1
        pairs = stored(_candidates(rooted.select("no", "root", "size", "marks"), orders, WIDTH * (percent - 24) // 100, close), "candidates")
        links, rooted = grown(_confirmed(pairs.filter("not whole"), sets, texts, shingle, percent))
    links, rooted = grown(_links_to_groups(pairs.filter("whole").select("x", "y"), rooted, texts, shingle, percent))
    least = rooted.groupBy("root").agg(F.min("first.id").alias("component"))
    grouped = rooted.select("c", "d", "root").join(least, "root").select("c", "d", "component")
    found = signed.filter(linkable).join(grouped, ["c", "d"]).select("id", "n", "component")
    alone = signed.filter(~linkable).select("id", "n", F.col("id").alias("component"))
    return found.union(alone).select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents that have four fifths of their four-word shingles in common."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, percent=80)
