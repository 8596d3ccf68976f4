"""Scores documents by how much better a target model predicts them than a background model.

Both are word-pair models over one vocabulary, all words that occur often
enough. The target model counts the target's documents, the background model
others, drawn at random until there is as much text on either side. A document's
score is the mean difference of the two losses per word: the lower, the more it
resembles the target. What a document itself added to a model is taken out
before that model judges it, so that belonging to the target is no advantage.

Vocabulary and pair counts grow with the documents, so no process holds them
whole. Documents are packed into chunks. A chunk sends each of its words, and
later of its word pairs, once to the task that adds up this range of hashes,
and gets back the totals over all documents. However common a word or pair is,
a task sees it at most once per chunk.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructField, StructType
from xxhash import xxh64_intdigest

from quarry.llm.common import stored
from quarry.session import read_table

#: What stands for words outside the vocabulary and for a text's start, among the hashes of words.
OTHER, START = np.uint64(0), np.uint64(1)
#: Words of a chunk, and of all documents for each range of hashes; there are at least so many ranges.
CHUNK, RANGE, RANGES = 500_000, 4_000_000, 256
TOTALS = "chunk long, range int, totals binary, rest array<long>"


def _bytes(values: np.ndarray) -> bytes:
    """The numbers in compressed form: their first bytes, then their second ones and so on."""
    values = np.ascontiguousarray(values).ravel()
    data = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _numbers(data: bytes, kind: type = np.int64) -> np.ndarray:
    whole = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(whole, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _steps(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, which are smaller numbers."""
    return _bytes(np.diff(keys, prepend=np.uint64(0)))


def _keys(data: bytes) -> np.ndarray:
    return np.cumsum(_numbers(data, np.uint64), dtype=np.uint64)


def _pack(docs: DataFrame) -> DataFrame:
    """Chunks of the rows (id, text): the ids and lengths, the sorted hashes of all words, and every text as places among these."""
    kind = ArrayType(docs.schema["id"].dataType)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, ids, texts, held = defaultdict(count().__next__), [], [], 0

        def out() -> pa.RecordBatch:
            words, place = np.unique(np.fromiter(map(xxh64_intdigest, codes), np.uint64, len(codes)), return_inverse=True)
            lengths, whole = np.array([*map(len, texts)], np.int32), pa.concat_arrays(ids)
            lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in (whole, pa.array(lengths))]
            return pa.RecordBatch.from_arrays([*lists, *(pa.array([x], pa.binary()) for x in (_steps(words), _bytes(place.astype(np.int32)[np.concatenate(texts)])))], ["ids", "lengths", "words", "places"])

        for batch in batches:
            start = 0
            for i, value in enumerate(batch.column(1), 1):
                words = (value.as_py() or "").encode(errors="replace").lower().split()
                texts.append(np.fromiter(map(codes.__getitem__, words), np.int32, len(words)))
                held += len(words) + 1
                if held >= CHUNK or i == batch.num_rows:
                    ids.append(batch.column(0).slice(start, i - start))
                    start = i
                if held >= CHUNK:
                    yield out()
                    codes, held = defaultdict(count().__next__), 0
                    ids.clear()
                    texts.clear()
        if texts:
            yield out()

    schema = StructType([StructField("ids", kind), StructField("lengths", ArrayType(IntegerType())), StructField("words", BinaryType()), StructField("places", BinaryType())])
    return docs.mapInArrow(pack, schema).withColumn("chunk", F.monotonically_increasing_id())


def _roles(chunks: DataFrame, target: DataFrame) -> tuple[DataFrame, list[int], list[int]]:
    """Which texts of each chunk teach the target and which the background model, and both models' numbers of words and of texts with a word.

    The larger side is thinned out at random, by whole texts, to the length of the other.
    """
    texts = chunks.select("chunk", F.posexplode(F.arrays_zip("ids", "lengths")).alias("at", "doc")).select("chunk", "at", F.col("doc.ids").alias("id"), F.col("doc.lengths").alias("n"))
    flagged = texts.join(target, "id", "left").select("chunk", "at", "n", F.col("good").isNotNull().alias("good"))
    sizes = {r.good: r.n or 0 for r in flagged.groupBy("good").agg(F.sum("n").alias("n")).collect()}
    least = min(sizes.get(side, 0) for side in (True, False)) or sum(sizes.values())
    drawn = F.pmod(F.xxhash64("chunk", "at"), F.lit(1 << 30)) / (1 << 30)
    teaches = drawn < F.when(F.col("good"), least / max(1, sizes.get(True, 0))).otherwise(least / max(1, sizes.get(False, 0)))
    sides = {"target": F.col("good") & teaches, "background": ~F.col("good") & teaches}
    sums = [F.sum(F.when(side, x).otherwise(0)) for x in (F.col("n"), (F.col("n") > 0).cast("int")) for side in sides.values()]
    # Stored, so that Spark knows its size and copies it to the chunks if that is small.
    roles = stored(flagged.groupBy("chunk").agg(*(F.collect_list(F.when(side, F.col("at"))).alias(name) for name, side in sides.items()), F.array(*sums).alias("sums")), "roles")
    words_and_starts = [x or 0 for x in roles.agg(*(F.sum(F.col("sums")[i]) for i in range(4))).first()]
    return roles.drop("sums"), words_and_starts[:2], words_and_starts[2:]


def _totals(chunks: DataFrame, count: object, ranges: int, least: int = 0) -> DataFrame:
    """For each chunk and range of hashes, the totals of the chunk's own keys over all chunks, in the order of the keys.

    ``count`` turns a row of ``chunks`` into sorted keys and rows of counts.
    Keys with a first total below ``least`` get zeros. For each range, one row
    without a chunk holds in ``rest`` how many keys are left, and the sums of the others.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: c[i].as_py() for n, c in zip(batch.schema.names, batch.columns) if n != "ids"}
                keys, counts = count(row)
                cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))
                found = [(row["chunk"], r, _steps(keys[a:b]), _bytes(counts[:, a:b])) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))], ["chunk", "range", "keys", "counts"])

    def add(table: pa.Table) -> pa.Table:
        parts = [_keys(k) for k in table["keys"].to_pylist()]
        keys, place = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.concatenate([_numbers(c).reshape(-1, len(k)) for c, k in zip(table["counts"].to_pylist(), parts)], axis=1)
        sums = np.stack([np.bincount(place, c, len(keys)) for c in counts]).astype(np.int64)
        rare = sums[0] < least
        left = np.array([(~rare).sum(), *sums[:, rare].sum(1)])
        sums[:, rare] = 0
        ends = np.cumsum([len(k) for k in parts])
        out = [_bytes(sums[:, place[e - len(k) : e]]) for e, k in zip(ends, parts)]
        return pa.table({"chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()), "range": pa.array([table["range"][0].as_py()] * (len(out) + 1), pa.int32()), "totals": pa.array([*out, None], pa.binary()), "rest": pa.array([*[None] * len(out), left], pa.list_(pa.int64()))})

    return chunks.mapInArrow(deal, "chunk long, range int, keys binary, counts binary").groupBy("range").applyInArrow(add, TOTALS)


def _by_chunk(totals: DataFrame, name: str) -> DataFrame:
    return totals.filter("chunk is not null").groupBy("chunk").agg(F.transform(F.array_sort(F.collect_list(F.struct("range", "totals"))), lambda x: x["totals"]).alias(name))


def _joined(parts: list[bytes], rows: int) -> np.ndarray:
    return np.concatenate([_numbers(p).reshape(rows, -1) for p in parts], axis=1)


def _sides(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lengths of a chunk's texts, which of them teach either model, then for each word its place and that of the word before it; a text's start is the place after the last."""
    lengths, second = np.array(row["lengths"], np.int64), _numbers(row["places"], np.int32)
    first = np.roll(second, 1)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = int.from_bytes(row["words"][:8], "little") // 8
    teaches = np.zeros((2, len(lengths)), np.int64)
    for side, name in zip(teaches, ("target", "background")):
        side[row[name] or []] = 1
    return lengths, teaches, first, second


def _count_words(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """How often each word occurs in all texts, then how often in those of either model, then how often it is followed there."""
    lengths, teaches, first, second = _sides(row)
    words, taught = _keys(row["words"]), np.repeat(teaches, lengths, axis=1) > 0
    return words, np.stack([np.bincount(x, minlength=len(words) + 1)[:-1] for x in (second, *(x[t] for x in (second, first) for t in taught))])


def _pairs(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted keys of a chunk's word pairs, the place of each word's pair among them, and the words' totals."""
    _, _, first, second = _sides(row)
    totals = _joined(row["word_totals"], 5) if row["word_totals"] else np.zeros((5, 0), np.int64)
    named = np.append(np.where(totals[0] > 0, _keys(row["words"]), OTHER), START)
    keys, place = np.unique((named[first] * np.uint64(0x9E3779B97F4A7C15) + named[second]) * np.uint64(0xD6E8FEB86659FD93), return_inverse=True)
    return keys, place, totals


def _count_pairs(row: dict) -> tuple[np.ndarray, np.ndarray]:
    keys, place, _ = _pairs(row)
    lengths, teaches, _, _ = _sides(row)
    return keys, np.stack([np.bincount(place[t], minlength=len(keys)) for t in np.repeat(teaches, lengths, axis=1) > 0])


def _own(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each word: how often its ``value`` occurs in the same text."""
    _, place, times = np.unique(text * (value.max(initial=0) + 1) + value, return_inverse=True, return_counts=True)
    return times[place]


def score(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 5, weight: float = 20.0) -> DataFrame:
    """A row (doc_id, n_words, target_loss, background_loss, difference) for each row of ``docs``.

    ``target`` has the column ``doc_id``; all documents with one of its ids make
    up the target. Words (A-Z in lower case) that occur fewer than ``least``
    times in all documents count as one. A pair's probability is smoothed with
    that of its second word, which counts for ``weight`` observations. Losses
    are means per word; a text without a word, null ones included, has none (null).
    A model without text gives all words the same loss. Repeated rows stay and
    count as texts of their own.
    """
    good = target.select(F.col(doc_id).alias("id"), F.lit(True).alias("good")).dropna().distinct()
    packed = stored(_pack(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))), "chunks")
    roles, sizes, starts = _roles(packed, good)
    chunks = packed.join(roles, "chunk", "left")
    ranges = max(RANGES, sum(sizes) // RANGE)
    words = stored(_totals(chunks.drop("ids"), _count_words, ranges, least), "words")
    known, *rare = (x or 0 for x in words.agg(*(F.sum(F.col("rest")[i]) for i in range(6))).first())
    # Both uses take all columns of this, so that Spark shuffles it only once.
    coded = chunks.join(_by_chunk(words, "word_totals"), "chunk", "left")
    pairs = _by_chunk(_totals(coded, _count_pairs, ranges), "pair_totals")
    names = ("target_loss", "background_loss", "difference")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: c[i].as_py() for n, c in zip(batch.schema.names, batch.columns) if n != "ids"}
                lengths, teaches, first, second = _sides(row)
                _, place, totals = _pairs(row)
                both = _joined(row["pair_totals"], 2) if row["pair_totals"] else np.zeros((2, 0), np.int64)
                # Rare words share the place after all others, and texts start at the one after that.
                other = totals.shape[1]
                shared = np.append(np.where(totals[0] > 0, np.arange(other), other), other + 1)
                first, second = shared[first], shared[second]
                text, n = np.repeat(np.arange(len(lengths)), lengths), np.maximum(lengths, 1)
                own = [_own(text, x) for x in (place, first, second)]
                means = []
                for k in (0, 1):
                    pair, before, single = (x * teaches[k][text] for x in own)
                    followed, seen = (np.append(totals[at + k], [rare[at + k], starts[k]]) for at in (3, 1))
                    alone = (seen[second] - single + 1) / (sizes[k] - (lengths * teaches[k])[text] + known + 2)
                    loss = -np.log((both[k][place] - pair + weight * alone) / (followed[first] - before + weight))
                    means.append(np.bincount(text, loss, len(lengths)) / n)
                columns = [pa.array(m, mask=lengths == 0) for m in (*means, means[0] - means[1])]
                yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values, pa.array(lengths), *columns], [doc_id, "n_words", *names])

    schema = StructType([docs.schema[doc_id], StructField("n_words", LongType()), *(StructField(n, DoubleType()) for n in names)])
    return coded.join(pairs, "chunk", "left").mapInArrow(judge, schema)


def relevance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document against those labelled as good."""
    return score(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels").filter("quality = 1"))
