"""Finds benchmark items in documents, also with other numbers, names and units.

Texts are reduced to templates: numbers, units after numbers and, in a second
reading, runs of capitalised words become typed placeholders. Windows of five words are
joined by their hash. In all places where a document's windows line up with an
item's, the values behind the placeholders must match one to one, so "Ann has 3 kg"
fits "Bob has 5 lb" only if Ann stays Bob throughout. Items too short for that, or of
little but placeholders, are looked for word by word. Scripts without spaces
count a word for each character.

Many items share phrases such as "which of the following is". A text that holds
enough of an item also holds one of its rarest windows, so only these are looked
up among all texts; the others are compared where one was found.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarry.llm.common import WordRecords, per_worker, stored, text_key
from quarry.session import read_table

#: Words of a window, and how many of them must be literal words.
WINDOW, LITERAL = 5, 2
#: Bits of the filter that holds the items' windows: two megabytes, however many items there are.
FILTER_BITS = 1 << 24
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
NUMBER = re.compile(r"\d[\d.,:/]*(st|nd|rd|th|s|k|m|%)?")
ATTACHED = re.compile(r"(\d[\d.,:/]*)([a-z]+)")
UNITS = frozenset(
    "mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonne tonnes "
    "ml l liter liters litre litres gallon gallons pint pints cup cups second seconds sec minute minutes min hour hours hr day days week weeks month months year years "
    "dollar dollars cent cents euro euros degree degrees percent kph mph watt watts kw kwh volt volts".split()
)
#: Characters of scripts without spaces between words: Chinese, Japanese, Thai, Lao, Burmese and Khmer.
UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\U00020000-\U0003ffff]")
RECORD = [("own", np.uint64), ("kind", np.uint64)]
PLAIN, NUM, UNIT, NAME = range(4)
#: Ways to read a text: with placeholders for numbers and units, for names too, or as it is, in windows of so many words as are added.
NUMBERS, NAMES, EXACT = range(3)
#: Items of fewer words fit too many texts.
SHORTEST = 4
WINDOWS = "reading int, pos int, hash long, slots array<long>"
Found = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
#: Words that are compared in one go.
CHUNK = 200_000


def _record(word: bytes) -> bytes:
    """The hash of a word without the signs around it, and what it could be; nothing for signs alone, and several records for a number with its unit or words without spaces."""
    word = EDGES.sub("", word.decode(errors="replace"))
    if not word:
        return b""
    if not word.isascii() and len(word) > 1 and UNSPACED.search(word):
        return b"".join(_record(part.encode()) for part in UNSPACED.sub(r" \g<0> ", word).split())
    low = word.lower()
    own = lambda part: xxh64_intdigest(part.encode(errors="replace"))
    both = ATTACHED.fullmatch(low)
    if both and both[2] in UNITS:
        return np.array([(own(EDGES.sub("", both[1])), NUM), (own(both[2]), UNIT)], RECORD).tobytes()
    kind = NUM if NUMBER.fullmatch(low) else UNIT if low in UNITS else NAME if word[0].isupper() else PLAIN
    return np.array([(own(low), kind)], RECORD).tobytes()


def _windows(texts: list[str | None], lengths: list[int], among: np.ndarray | None = None) -> Iterator[Found]:
    """For each reading of the ``texts`` that has any windows: their texts, positions, hashes and placeholder values.

    Windows of templates have five words and enough literal ones; those of exact
    words have one of the ``lengths``. With ``among``, only those in that filter are returned.
    """
    words: WordRecords = per_worker("templates", lambda: WordRecords(_record, RECORD))
    parts = [b"".join(map(words.__getitem__, (t or "").encode(errors="replace").split())) for t in texts]
    found = np.frombuffer(b"".join(parts), RECORD)
    text = np.repeat(np.arange(len(parts)), [len(x) // found.itemsize for x in parts])

    def cut(reading: int, text: np.ndarray, code: np.ndarray, slot: np.ndarray, own: np.ndarray, length: int) -> Iterator[Found]:
        n = len(code) - length + 1
        if n < 1:
            return
        total = np.full(n, reading, np.uint64)
        for i in range(length):
            total = total * np.uint64(0x9E3779B97F4A7C15) + code[i : i + n]
        total ^= total >> np.uint64(29)
        fits = text[:n] == text[length - 1 :]
        if among is not None:
            fits &= among[(total & np.uint64(FILTER_BITS - 1)).astype(np.int64)]
        at = np.flatnonzero(fits)
        if reading > EXACT:
            slots = np.zeros((len(at), WINDOW), np.uint64)
        else:
            placed = slot[at[:, None] + np.arange(WINDOW)]
            literal = placed.sum(1) <= WINDOW - LITERAL
            at, placed = at[literal], placed[literal]
            slots = np.where(placed, own[at[:, None] + np.arange(WINDOW)], np.uint64(0))
        if len(at):
            yield reading, text[at], (at - np.searchsorted(text, text[at])).astype(np.int32), total[at].view(np.int64), slots.view(np.int64)

    own, kind = found["own"], found["kind"]
    same = np.append(False, text[1:] == text[:-1])[: len(text)]
    number = kind == NUM
    slot = number | (kind == UNIT) & same & np.append(False, number[:-1])[: len(own)]
    yield from cut(NUMBERS, text, np.where(slot, kind, own), slot, own, WINDOW)
    for n in lengths:
        yield from cut(EXACT + n, text, own, slot, own, n)
    name = kind == NAME
    if name.any():
        # A run of names is one, however many words it has.
        first = np.flatnonzero(~(name & same & np.append(False, name[:-1])))
        joined, slot = np.add.reduceat(own, first), (slot | name)[first]
        yield from cut(NAMES, text[first], np.where(slot, kind[first], joined), slot, joined, WINDOW)


def _item_windows(texts: list[str | None]) -> Iterator[Found]:
    """The windows that find each item: templates, those for names only if there are half as many of them, or else exact words."""
    for i, text in enumerate(texts):
        found = {reading: rows for reading, *rows in _windows([text], [])}
        if 2 * len(found.get(NAMES, [[]])[0]) < len(found.get(NUMBERS, [[]])[0]) or NUMBERS not in found:
            found.pop(NAMES, None)
        for n in range(WINDOW, SHORTEST - 1, -1):
            found = found or {reading: rows for reading, *rows in _windows([text], [n]) if reading == EXACT + n}
        for reading, (at, *rows) in found.items():
            yield reading, at + i, *rows


def _listed(batches: Iterator[pa.RecordBatch], keys: list[str], windows: Callable[[list[str | None]], Iterator[Found]]) -> Iterator[pa.RecordBatch]:
    """The ``windows`` of the column ``text``, each with the columns ``keys`` of its row."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        chunk = np.cumsum([len(t or "") for t in texts]) // (6 * CHUNK)
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(chunk)) + 1) if texts else ():
            for reading, text, pos, hashes, slots in windows([texts[i] for i in part]):
                offsets = pa.array(np.arange(len(text) + 1, dtype=np.int32) * WINDOW)
                values = [pa.array(np.full(len(text), reading, np.int32)), pa.array(pos), pa.array(hashes), pa.ListArray.from_arrays(offsets, pa.array(slots.ravel()))]
                rows = pa.array(part[text])
                yield pa.RecordBatch.from_arrays([*(batch.column(k).take(rows) for k in keys), *values], [*keys, "reading", "pos", "hash", "slots"])


def _wanted(items: DataFrame, share: float) -> DataFrame:
    """The windows of the items (no, text), each with the number ``least`` of them that a text must hold, and whether it is ``rare``.

    So many are rare that a text with ``least`` of them holds a rare one, too.
    """
    found = stored(items.mapInArrow(lambda b: _listed(b, ["no"], _item_windows), f"no long, {WINDOWS}"), "item-windows")
    common = found.groupBy("reading", "hash").agg(F.count("*").alias("n"))
    item = Window.partitionBy("no", "reading")
    counted = found.join(common, ["reading", "hash"]).withColumn("of", F.count("*").over(item)).withColumn("least", F.ceil(F.round(share * F.col("of"), 6)))
    return counted.withColumn("rare", F.row_number().over(item.orderBy("n", "pos")) <= F.col("of") - F.col("least") + 1).drop("n")


def _covered(lined: Column) -> Column:
    """How many of an item's windows a text holds, of its places (size, pos, pairs) where they line up.

    Starting with the largest, a place counts if its placeholders' values fit those so far one to one.
    """
    none = F.struct(F.lit([]).cast("array<int>").alias("pos"), F.lit([]).cast("array<struct<item: bigint, text: bigint>>").alias("pairs"))

    def add(so_far: Column, place: Column) -> Column:
        pairs = F.array_union(so_far["pairs"], place["pairs"])
        one_to_one = [F.size(F.array_distinct(F.transform(pairs, lambda p: p[side]))) == F.size(pairs) for side in ("item", "text")]
        return F.when(one_to_one[0] & one_to_one[1], F.struct(F.array_union(so_far["pos"], place["pos"]).alias("pos"), pairs.alias("pairs"))).otherwise(so_far)

    return F.aggregate(F.sort_array(lined, asc=False), none, add, lambda x: F.size(x["pos"]))


def matches(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", share: float = 0.8) -> DataFrame:
    """Rows (key, item_id, share) for each distinct text that holds an item; ``key`` is the text's :func:`text_key`.

    An item is found if at least ``share`` of its five-word windows are in the
    text, in one of the readings. That with placeholders for names counts only if
    it has half as many windows as the plain one; fewer would fit other texts
    too. Items of four words, and those of little but placeholders, must be there
    word by word. Shorter ones are never found; nor is anything in null and empty
    texts. Null items and those without an id are left out. Ids may have any type;
    of items with the same id, the one found best counts.
    """
    named = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).dropna().distinct()
    numbered = stored(named.withColumn("no", F.monotonically_increasing_id()), "items")
    wanted = stored(_wanted(numbered.select("no", "text"), share), "wanted")
    lengths = [r.reading - EXACT for r in wanted.filter(F.col("reading") > EXACT).select("reading").distinct().collect()]
    among = np.zeros(FILTER_BITS, bool)
    # At most FILTER_BITS numbers reach the driver, whatever the number of items.
    among[wanted.select(F.col("hash").bitwiseAND(FILTER_BITS - 1).alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    sent = docs.sparkSession.sparkContext.broadcast(np.packbits(among))

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = np.unpackbits(sent.value).astype(bool)
        return _listed(batches, ["a", "b"], lambda texts: _windows(texts, lengths, filled))

    keyed = docs.filter(F.col(text).isNotNull()).select(text_key(F.col(text)).alias("key"), F.col(text).alias("text")).select("key.*", "text")
    found = stored(keyed.mapInArrow(of_texts, f"a long, b long, {WINDOWS}").dropDuplicates(["a", "b", "reading", "pos", "hash"]), "text-windows")
    asked = found.join(wanted.filter("rare"), ["reading", "hash"]).select("a", "b", "reading", "no").distinct()
    hits = asked.join(wanted.select("no", "reading", "hash", "pos", "slots", "of", "least"), ["no", "reading"]).join(found.select("a", "b", "reading", "hash", F.col("pos").alias("at"), F.col("slots").alias("values")), ["a", "b", "reading", "hash"])
    pairs = F.transform(F.filter(F.arrays_zip("slots", "values"), lambda x: x["slots"] != 0), lambda x: F.struct(x["slots"].alias("item"), x["values"].alias("text")))
    group = ["a", "b", "no", "reading", "of", "least"]
    lined = hits.groupBy(*group, (F.col("at") - F.col("pos")).alias("shift")).agg(F.collect_set("pos").alias("pos"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    places = lined.groupBy(*group).agg(F.collect_list(F.struct(F.size("pos").alias("size"), "pos", "pairs")).alias("places"))
    held = places.withColumn("n", _covered(F.col("places"))).filter(F.col("n") >= F.col("least")).join(numbered.select("no", "item_id"), "no")
    return held.groupBy(F.struct("a", "b").alias("key"), "item_id").agg(F.max(F.col("n") / F.col("of")).alias("share"))


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item. Null and empty texts stay, and so do all copies of a text or none."""
    keys = matches(docs, items, text, **options).select("key").distinct()
    return docs.join(keys, text_key(docs[text]) == keys["key"], "left_anti")


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the documents that hold a benchmark item, with the item and the share of its windows found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = matches(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", text_key(F.col("text")).alias("key")).join(found, "key").select("doc_id", "item_id", "share")
