"""Shows how quality filters interact: what each removes, in every order in which they can run.

One filter drops texts that repeat an earlier one. To find them, every text is
counted in a few of the counters of a Bloom filter. A text with a counter that
nothing else has touched is unique for certain; only the others are shuffled,
to find the least id of each distinct text. What a document fails is then one
string of filter names. These strings are counted once, and the counts add up
to the figures of any order.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import let, stored, text_key
from quarry.session import read_table

#: Counters that each text has, and how many there are: eight for each text, within these powers of two. The largest filter takes 128 MB.
PROBES, LEAST_BITS, MOST_BITS = 3, 20, 30
#: Bits of one value of Spark's bitmap functions.
BUCKET = 32768
DUPLICATE = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails for having few words (A), few different ones (B), many capitals (C) or any symbol (D)."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    sizes = let(words, lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("different")))
    return {
        "A": sizes["all"] < 100,
        "B": 100 * sizes["different"] < 80 * sizes["all"],
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _shared_counters(keys: DataFrame, counters: int) -> np.ndarray:
    """A bit for each counter: whether two or more of the rows (a, b) of ``keys`` count in it."""
    slots = keys.select(F.explode(F.array(*(_slot(F.col("a"), F.col("b"), i, counters) for i in range(PROBES)))).alias("slot"))
    shared = slots.groupBy("slot").count().filter("count > 1")
    buckets = shared.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros((counters // BUCKET, BUCKET // 8), np.uint8)
    for row in buckets.toLocalIterator():
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _slot(a: Column, b: Column, probe: int, counters: int) -> Column:
    """The number, from 1, of a text's counter: some of the bits of one of the hashes of its key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(probe), a, b), 64 - (counters.bit_length() - 1)) + 1


def may_repeat(keys: DataFrame) -> Callable[[Column, Column], Column]:
    """A condition on text keys (a, b) that holds for all keys with several rows in ``keys``, and for few others."""
    counters = 1 << min(MOST_BITS, max(LEAST_BITS, (8 * keys.count()).bit_length()))
    sent = keys.sparkSession.sparkContext.broadcast(_shared_counters(keys, counters))

    @F.arrow_udf("boolean")
    def all_shared(*slots: pa.Array) -> pa.Array:
        at = [s.to_numpy(zero_copy_only=False) - 1 for s in slots]
        return pa.array(np.logical_and.reduce([sent.value[i >> 3] >> (i & 7).astype(np.uint8) & 1 for i in at]).astype(bool))

    return lambda a, b: all_shared(*(_slot(a, b, i, counters) for i in range(PROBES)))


def failures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """A row (id, part, fails) for each row of ``docs``; ``fails`` joins the letters of all filters that its text fails.

    A text fails the last one, E, if a smaller id has the same text. Null texts
    count as empty ones, and null parts as ''. Rows without an id neither repeat
    others nor are repeated; rows with the same id and text don't repeat each other.
    """
    text_of = F.coalesce(F.col(text), F.lit(""))
    named = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text_of.alias("text"), text_key(text_of).alias("key"))
    failed = F.concat(*(F.when(fails, name).otherwise("") for name, fails in text_filters(F.col("text")).items()))
    judged = stored(named.select("id", "part", "key.*", failed.alias("fails")), "failures")
    repeats = may_repeat(judged.filter("id is not null"))
    # Equal texts are combined within each task first, so a text that fills a third of the rows is shuffled once per task.
    firsts = named.filter("id is not null").filter(repeats(F.col("key.a"), F.col("key.b"))).groupBy("text").agg(F.min("id").alias("id"))
    firsts = firsts.select("id", text_key(F.col("text")).alias("key"), F.lit(True).alias("first")).select("id", "key.*", "first")
    repeated = F.col("id").isNotNull() & F.col("shared") & F.col("first").isNull()
    joined = judged.withColumn("shared", repeats(F.col("a"), F.col("b"))).join(firsts, ["id", "a", "b"], "left")
    return joined.select("id", "part", F.concat("fails", F.when(repeated, DUPLICATE).otherwise("")).alias("fails"))


def interactions(failed: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """For each part, order of the ``filters`` and step: what the filter at that step does to the rows of :func:`failures`.

    ``labels`` (doc_id, quality, toxic) may lack documents; of several rows for one
    the greatest values count. ``kept`` rows are left after the step and ``removed``
    ones dropped in it, ``good_lost`` and ``toxic_lost`` of them labelled 1.
    ``redundant`` rows fail the filter but were dropped before, and
    ``unique_fails`` fail no other. ``shapley`` is what the filter removes, added
    up over all orders. A part is there with all its orders, zeros included; no rows, no parts.
    """
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(*(F.max((F.col(c) == 1).cast("long")).alias(c) for c in ("quality", "toxic")))
    masks = failed.join(known, "id", "left").groupBy("part", "fails").agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("quality", "toxic")))
    orders = F.explode(F.lit(["".join(p) for p in permutations(filters)])).alias("filter_order")
    steps = masks.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    own = F.expr("contains(fails, substring(filter_order, step, 1))")
    before = F.expr("translate(fails, left(filter_order, step - 1), '') != fails")
    total = lambda which, n=F.col("n"): F.sum(F.when(which, n).otherwise(0))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~own & ~before).alias("kept"),
        total(own & ~before).alias("removed"),
        total(own & before).alias("redundant"),
        total(own & (F.length("fails") == 1)).alias("unique_fails"),
        total(own & ~before, F.col("quality")).alias("good_lost"),
        total(own & ~before, F.col("toxic")).alias("toxic_lost"),
        # Of the filters that a row fails, each comes first in the same share of all orders.
        total(own, F.expr(f"n * {factorial(len(filters))} div length(fails)")).alias("shapley"),
    )


def interactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit five filters over all documents, per language and for each of their 120 orders."""
    return interactions(failures(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "labels"))


INTERACTIONS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
        list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
), failing AS (
    SELECT doc_id, part, concat(
        CASE WHEN len(words) < 100 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * len(text) THEN 'C' END,
        CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END) AS fails
    FROM words
), masks AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS bad
    FROM failing LEFT JOIN labels USING (doc_id) GROUP BY ALL
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || f FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS t(f) WHERE NOT contains(filter_order, f)
), steps AS (
    SELECT masks.*, filter_order, step, contains(fails, filter_order[step]) AS own,
        len(list_filter(range(1, step), lambda i: contains(fails, filter_order[i]))) > 0 AS before
    FROM masks, orders, unnest([1, 2, 3, 4, 5]) AS t(step) WHERE len(filter_order) = 5
), sums AS (
    SELECT part, filter_order, step, sum(n) FILTER (NOT own AND NOT before) AS kept, sum(n) FILTER (own AND NOT before) AS removed,
        sum(n) FILTER (own AND before) AS redundant, sum(n) FILTER (own AND len(fails) = 1) AS unique_fails,
        sum(good) FILTER (own AND NOT before) AS good_lost, sum(bad) FILTER (own AND NOT before) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT part, filter_order, step::INT, coalesce(kept, 0)::BIGINT, coalesce(removed, 0)::BIGINT, coalesce(redundant, 0)::BIGINT,
    coalesce(unique_fails, 0)::BIGINT, coalesce(good_lost, 0)::BIGINT, coalesce(toxic_lost, 0)::BIGINT,
    coalesce(sum(removed) OVER (PARTITION BY part, filter_order[step]), 0)::BIGINT AS shapley
FROM sums
"""
