"""Quality rules: limits on ratios of a text, compiled into one projection without user functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import let
from quarry.session import read_table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Frequent words of English, French, German, Spanish, Italian, Portuguese, Dutch, Polish, Swedish, Turkish and Indonesian.
STOP_WORDS = (
    "the of and to in that is was for it with as on be at by this a not or are from "
    "le la les de des et un une que est dans pour qui en du au sur par "
    "der die das und ist nicht ein eine zu mit den von sich dem auf "
    "el los las y del se por con una para es lo al su "
    "il di che non un per sono della "
    "o os da do em um uma com que "
    "het een van op dat zijn voor met "
    "w i na nie z do jest to się że "
    "och att som det av för inte den på "
    "ve bir bu da de için ile çok "
    "yang dan itu dengan untuk ini dari tidak"
).split()
#: Ratio, least and greatest value (None: no limit). A text outside any limit is dropped. The share of stop words only counts where most of a text is in Latin letters.
LIMITS = (
    ("chars_per_word", 2.0, 15.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.01, None),
    ("duplicate_line_share", None, 0.5),
    ("capital_share", None, 0.45),
)


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight that occur at least twice."""
    positions = lambda n: F.sequence(F.lit(0), n - 1)
    window = lambda h: F.transform(positions(F.size(h) - WINDOW + 1), lambda i: F.xxhash64(*(h[i + k] for k in range(WINDOW))))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda a: F.filter(F.transform(positions(F.size(a)), lambda i: F.when((a[i]["h"] == F.get(a, i - 1)["h"]) | (a[i]["h"] == F.get(a, i + 1)["h"]), a[i]["i"])), lambda x: x.isNotNull())
        start = F.struct(F.lit(-WINDOW).alias("at"), F.lit(0).alias("n"))
        add = lambda s, i: F.struct(i.alias("at"), (s["n"] + F.least(F.lit(WINDOW), i - s["at"])).alias("n"))
        return F.aggregate(F.sort_array(let(ordered, twice)), start, add, lambda s: s["n"])

    counted = lambda w: F.when(F.size(w) == F.size(F.array_distinct(w)), 0).otherwise(covered(w))
    return F.when(F.size(words) < WINDOW, 0).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(window(h), counted)))


def measures(text: Column) -> Column:
    """Counts of a text as a struct of longs; null is measured like an empty text."""
    text = F.coalesce(text, F.lit(""))
    repeated = lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = lambda words: {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(lines, repeated),
        "n_repeat_words": _repeated_words(words),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_latin": F.regexp_count(text, F.lit(r"\p{IsLatin}")),
    }
    words = F.array_remove(F.split(text, SPACE + "+"), "")
    return let(words, lambda w: F.struct(*(c.cast("long").alias(n) for n, c in counts(w).items())))


def judge(docs: DataFrame, text: str = "text", limits: tuple = LIMITS, to: str = "quality") -> DataFrame:
    """Add the struct ``to``: the counts, ``base_failed``, the names of the ``broken`` limits, and ``kept``.

    ``base_failed`` holds for fewer than 20 words, or if over 30% of the words
    lie in repeated windows; such texts, null and empty ones among them, are
    not kept. An earlier column named ``to`` is replaced.
    """

    def verdict(m: Column) -> Column:
        per_word = lambda c: m[c] / F.greatest(m["n_words"], F.lit(1))
        ratios = {
            "chars_per_word": per_word("word_chars"),
            "symbols_per_word": per_word("n_symbols"),
            "stop_word_share": F.when(2 * m["n_latin"] >= m["word_chars"], per_word("n_stop_words")),
            "duplicate_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
            "capital_share": m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1)),
        }
        outside = lambda r, low, high: (F.lit(False) if low is None else r < low) | (F.lit(False) if high is None else r > high)
        broken = F.array_compact(F.array(*(F.when(outside(ratios[n], low, high), n) for n, low, high in limits)))
        failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
        return F.struct(m.alias("counts"), failed.alias("base_failed"), broken.alias("broken"), (~failed & (F.size(broken) == 0)).alias("kept"))

    return docs.drop(to).withColumn(to, let(measures(docs[text]), verdict))


def rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and say whether the quality rules keep it."""
    judged = judge(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [F.col(f"quality.counts.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "quality.base_failed", "quality.kept", "quality.broken")
