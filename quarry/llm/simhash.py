"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from quarry.llm.common import free_name, stored, with_field
from quarry.operators.graphs import components
from quarry.session import read_table

SEED = 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Fingerprints of one bucket that are compared in one go; larger buckets are dealt out in cells of twice as many.
BLOCK = 2048


def fingerprint(text: str | None, shingle: int) -> int:
    """64 bits, each set if over half of the text's word shingles have it set in their XXH64."""
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    hashes = np.fromiter((xxh64_intdigest(whole[a:b], SEED) for a, b in zip(starts, ends[-n:].tolist())), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 65536):
        part = hashes[i : i + 65536]
        votes += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str = "text", to: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """Add the column ``to``: each text's fingerprint as a long; 0 for texts without a word and for null."""
    docs = docs.drop(to)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle) for x in batch.column(batch.schema.get_field_index(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], [*batch.schema.names, to])

    return docs.mapInArrow(mark, with_field(docs, to, LongType()))


def near_pairs(marks: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of all fingerprints (uint64) that differ in ``radius`` bits or fewer, themselves included.

    The fingerprints are stored as 64 bit planes, 64 of them to a word. A
    plane XOR a fingerprint's own bit marks where they differ; carry-save
    counters add these marks for 64 pairs at a time. They start at such a
    value that they overflow beyond the radius, and words in which every pair
    has overflowed are given up.
    """
    width = radius.bit_length()
    spare = (1 << width) - 1 - radius
    words = -(-len(marks) // 64)
    bits = np.zeros((64, words * 64), np.uint8)
    bits[:, : len(marks)] = np.unpackbits(marks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    full = np.full(words, ALL)
    if len(marks) % 64:
        full[-1] = (1 << len(marks) % 64) - 1
    for first in range(0, len(marks), 256):
        own = marks[first : first + 256]
        row, word = (x.ravel() for x in np.indices((len(own), words)))
        over = ~full[word]
        counters = [np.full(row.size, ALL if spare >> i & 1 else np.uint64(0)) for i in range(width)]
        for b in range(64):
            carry = planes[b][word] ^ (np.uint64(0) - (own >> np.uint64(b) & np.uint64(1)))[row]
            for counter in counters:
                carry, counter[:] = counter & carry, counter ^ carry
            over |= carry
            if b % 8 == 7:
                alive = over != ALL
                row, word, over = row[alive], word[alive], over[alive]
                counters = [c[alive] for c in counters]
        near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, lane = np.nonzero(near)
        yield first + row[at], word[at] * 64 + lane


def joined(marks: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of one that it is linked with, over any number of links; the same for all that are."""
    label = np.arange(len(marks))
    for a, b in near_pairs(marks, radius):
        while (differ := label[a] != label[b]).any():
            a, b = a[differ], b[differ]
            high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
            np.minimum.at(label, high, low)
            while (up := label[label]).tolist() != label.tolist():
                label = up
    return label


def _keys(mark: Column, radius: int) -> Column:
    """Buckets of a fingerprint. Of radius + 2 bit blocks at least two are the same in near fingerprints; each pair of blocks gives a bucket."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return F.array(*(F.struct(F.lit(i).alias("pair"), mark.bitwiseAND(F.lit(signed(x | y))).alias("bits")) for i, (x, y) in enumerate(combinations(masks, 2))))


def links(marks: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints (``mark``) that connect all which differ in ``radius`` bits or fewer.

    Only as many links as keep each bucket's fingerprints connected are
    returned. Buckets of more than ``BLOCK`` fingerprints are split: their
    rows go to one cell for each pair of parts, so that each two parts meet.
    """
    keyed = marks.select("mark", F.explode(_keys(F.col("mark"), radius)).alias("key"))
    large = keyed.groupBy("key").count().filter(F.col("count") > BLOCK).select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    dealt = keyed.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.pmod(F.xxhash64("mark"), "parts").cast("int"))
    cells = dealt.select("mark", "key", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    cells = cells.select("mark", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(cell: np.ndarray, mark: np.ndarray) -> pa.RecordBatch:
            new = np.flatnonzero(np.diff(cell, prepend=cell[0] ^ 1)) if len(cell) else cell
            sizes = np.diff(new, append=len(cell))
            mark = mark[np.repeat(sizes > 1, sizes)].view(np.uint64)
            starts = np.concatenate([[0], np.cumsum(sizes[sizes > 1])]).astype(int)
            pairs: list[np.ndarray] = [np.empty((0, 2), np.int64)]
            low = 0
            for high in starts[1:].tolist():  # small cells share a block; what else they have in common is right, too
                if high - low >= 256 or high == len(mark):
                    block = mark[low:high]
                    label = joined(block, radius)
                    linked = label != np.arange(len(block))
                    pairs.append(np.stack([block[linked], block[label[linked]]], 1).view(np.int64))
                    low = high
            a, b = np.concatenate(pairs).T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        cell, mark = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            cell, mark = (np.concatenate([x, batch.column(n).to_numpy(zero_copy_only=False)]) for x, n in ((cell, "cell"), (mark, "mark")))
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if whole:
                yield found(cell[:whole], mark[:whole])
                cell, mark = cell[whole:], mark[whole:]
        yield found(cell, mark)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def _classes(marked: DataFrame, order: Column, radius: int) -> DataFrame:
    """For each fingerprint of ``marked``: the least ``order`` of all rows whose fingerprint it is linked with."""
    firsts = stored(marked.groupBy("mark").agg(F.min(order).alias("first")), "marks")
    roots = components(links(firsts, radius)).withColumnRenamed("node", "mark")
    rooted = firsts.join(roots, "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    return rooted.join(rooted.groupBy("root").agg(F.min("first").alias("least")), "root").select("mark", "least")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """A row (doc_id, fingerprint, component_id) for each row of ``docs``.

    Documents are linked if their fingerprints differ in ``radius`` bits or
    fewer; ``component_id`` is the least id that links lead to, null only if
    all ids there are null. Texts without a word have fingerprint zero and are
    linked like any other. Repeated rows stay.
    """
    marked = stored(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), to="mark", shingle=shingle).drop("text"), "fingerprints")
    classes = _classes(marked, F.col("doc_id"), radius)
    return marked.join(classes, "mark").select("doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), F.col("least").alias("component_id"))


def deduplicate(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, one row with the least id stays (null ids last).

    The documents are written once to the shared folder, so that each row has a fixed number.
    """
    mark, row = free_name(docs, "mark"), free_name(docs, "row")
    kept = stored(fingerprints(docs, text, mark, shingle).withColumn(row, F.monotonically_increasing_id()), "documents")
    order = F.struct(F.col("id").isNull().alias("none"), "id", "row")
    marked = kept.select(F.col(mark).alias("mark"), F.col(doc_id).alias("id"), F.col(row).alias("row"))
    chosen = _classes(marked, order, radius).select(F.col("least.row").alias(row)).distinct()
    return kept.join(chosen.hint("shuffle_hash"), row, "left_semi").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents whose fingerprints of three-word shingles differ in at most three bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, radius=3)
