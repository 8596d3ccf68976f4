"""Finds and replaces personal data: email and IP addresses, card and phone numbers.

Exact patterns give the base spans, which always stand. Wider patterns propose
further, overlapping candidates: addresses spelt out, numbers in other formats. Boosted trees judge these by format and by the text
around them, and the best candidates above a calibrated threshold are added.

The trees learn from examples whose answer is known because they are made:
invented personal data and look-alikes such as order numbers, dates, versions
and hashes, put into passages of the documents at hand.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quarry.llm.boosting import BoostedTrees
from quarry.llm.common import free_name, with_field
from quarry.session import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]
SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("base", "boolean"))

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

#: High-recall patterns; all repeats are bounded, so that no text takes quadratic time.
SPELT = re.compile(r"[\w.%+-]{1,64} ?(?:@|[\[(]at[\])]| at ) ?[\w-]{1,63}(?: ?(?:\.|[\[(]dot[\])]| dot ) ?[\w-]{1,63}){1,4}", re.ASCII | re.IGNORECASE)
SPELT_SIGN = re.compile(r"@|[\[(]at[\])]|\bat [\w-]+ dot ", re.ASCII | re.IGNORECASE)
NUMBERS = re.compile(r"[+(]?[0-9][0-9 ()./:-]{5,}+")
GROUP = re.compile(r"[+(]?[0-9]++")
#: Characters of the longest number, signs between its digits included.
LONGEST = 31
BESIDE = re.compile(r"([0-9]*)[ ()./:+-]{0,3}$"), re.compile(r"[ ()./:+-]{0,3}([0-9]*)")

AROUND = 40
WORDS = {
    "mail": r"e-?mail|mail|contact|write to|reach",
    "ip": r"\bip\b|host|server|address|ping|client|login",
    "card": r"card|visa|master|amex|credit|debit|account|\biban\b|payment",
    "phone": r"phone|\btel\b|call|fax|mobile|cell|dial|\btext\b|whatsapp",
    "other": r"order|invoice|version|\bv\b|isbn|ticket|\bid\b|\bno\b|number|page|issue|serial|model|section|figure|\bon\b|date|price|sku|tracking|hash",
}
HINTS = [re.compile(p, re.IGNORECASE) for p in WORDS.values()]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """Leftmost matches of the exact patterns, by start and kind; matches with wrong digits are dropped."""
    spans: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        if domain:
            start = at
            while start > done and (c := text[start - 1]).isascii() and (c.isalnum() or c in "._%+-"):
                start -= 1
            if start < at:
                spans.append(("email", start, domain.end()))
                done = domain.end()
        at = text.find("@", at + 1)
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> list[Span]:
    """Everything that might be personal data; spans may overlap."""
    found: list[Span] = []
    for sign in SPELT_SIGN.finditer(text):
        low = max(0, sign.start() - 66)
        found += [("email", low + m.start(), low + m.end()) for m in SPELT.finditer(text[low : sign.end() + 200]) if low + m.start() <= sign.start() < low + m.end()]
    if DIGIT.search(text):
        for run in NUMBERS.finditer(text):
            # Numbers may follow each other, so one may begin with any group of digits and end with any later one.
            groups = [(m.start(), m.end(), len(m[0].lstrip("+("))) for m in GROUP.finditer(text, *run.span())]
            for i, (start, _, _) in enumerate(groups):
                n = 0
                for _, end, more in groups[i:]:
                    n += more
                    if n > 19 or end - start > LONGEST:
                        break
                    if end - start >= 7:
                        kinds = ["ip"] * (n <= 12 and text.count(".", start, end) == 3) + ["phone"] * (7 <= n <= 15) + ["card"] * (13 <= n <= 19)
                        found += [(kind, start, end) for kind in kinds]
    return list(dict.fromkeys(found))


def features(text: str, span: Span) -> list[float]:
    """Format of the span, then what stands around it."""
    kind, start, end = span
    inside, before, after = text[start:end], text[max(0, start - AROUND) : start], text[end : end + AROUND]
    digits = _digits(inside)
    groups = re.findall("[0-9]+", inside) or [""]
    edge = lambda c: 0 if not c or c.isspace() else 2 if c.isalnum() else 3 if c in "#$€£=\"'_/" else 1
    return [
        *(kind == k for k in KINDS), len(inside), len(digits), len(groups), max(map(len, groups)), min(map(len, groups)), len(groups[0]),
        *(inside.count(c) for c in " -./:(@"), inside.startswith("+"), bool(digits) and luhn(digits), digits[:2] in ("19", "20"), bool(re.search(r"\bdot\b", inside)),
        max([int(g) for g in groups if g and len(g) < 5], default=0) > 255, edge(before[-1:]), edge(after[:1]),
        len(BESIDE[0].search(before)[1]), len(BESIDE[1].match(after)[1]), *(bool(h.search(before)) for h in HINTS), sum("0" <= c <= "9" for c in before + after),
    ]


def example(r: random.Random) -> tuple[str, str, str, bool]:
    """Made-up text of personal data or a look-alike: its kind, words before it, the text, and whether it is personal."""
    d = lambda n: "".join(r.choices(string.digits, k=n))
    w = lambda: "".join(r.choices(string.ascii_lowercase, k=r.randint(3, 9)))
    hint = lambda *words: r.choice(["", "", *words])
    part = lambda: str(r.randint(0, 255))
    area = str(r.randint(2, 9)) + d(2)
    card = lambda right: next(n for n in iter(lambda: d(16), None) if luhn(n) == right)
    grouped = lambda n: r.choice(["", " ", "-", ".", " - "]).join(n[i : i + 4] for i in range(0, 16, 4))
    makers: list[Callable[[], tuple[str, str, str, bool]]] = [
        lambda: ("email", hint("email ", "contact "), r.choice(["{} at {} dot com", "{}(at){}.org", "{} [at] {} [dot] net", "{} @ {}.com", "{}@{} dot com"]).format(w(), w()), True),
        lambda: ("email", "", r.choice(["{} @{}", "{}@{}", "look at {} dot {} dot"]).format(w(), w()), False),
        lambda: ("phone", hint("call ", "phone: ", "tel "), r.choice(["({a}) {b}-{c}", "{a}-{b}-{c}", "{a}.{b}.{c}", "1-{a}-{b}-{c}", "00{e} {a} {b} {c}", "0{e} {b} {c}"]).format(a=area, b=d(3), c=d(4), e=r.randint(20, 59)), True),
        lambda: ("card", hint("card ", "paid with card ", "visa "), grouped(card(True)), True),
        lambda: ("card", hint("card ", "number "), grouped(card(False)), False),
        lambda: ("ip", hint("host ", "from ", "ip "), ".".join(part() for _ in range(4)) + r.choice([":", "/"]) + d(2), True),
        lambda: ("ip", hint("version ", "section "), ".".join(r.choice([part(), d(3)]) for _ in range(3)) + "." + str(r.randint(256, 9999)), False),
        lambda: ("phone", hint("on ", "date "), r.choice(["{y}-{m:02}-{n:02}", "{n:02}/{m:02}/{y}", "{y}-{m:02}-{n:02} {m:02}:{n:02}", "{y} - {z}", "{y}/{z}"]).format(y=r.randint(1900, 2035), z=r.randint(1900, 2035), m=r.randint(1, 12), n=r.randint(1, 28)), False),
        lambda: ("phone", r.choice(["order ", "invoice no ", "ticket #", "id ", "$", "", "serial "]), r.choice([d(7), d(8), d(9), d(10), d(3) + " " + d(3) + " " + d(3)]), False),
        lambda: ("card", r.choice(["order ", "isbn ", "tracking number ", "id=", "hash "]), r.choice([d(13), d(14), d(16), d(18)]), False),
        lambda: ("card", r.choice(["0.", "0x", w(), '"' + w()]), d(r.randint(13, 19)) + r.choice(["", w()]), False),
        lambda: ("phone", "", " ".join(d(r.randint(1, 2)) for _ in range(r.randint(5, 9))), False),
    ]
    return r.choice(makers)()


def train(docs: DataFrame, text: str = "text", passages: int = 1000, examples: int = 6000, seed: int = 5) -> tuple[BoostedTrees, float]:
    """The trees, and the lowest probability from which on 95 of 100 chosen examples are personal.

    About ``passages`` passages of 100 characters, from random places of random
    documents, reach the Spark driver; each takes in some of the made-up examples.
    """
    docs = docs.filter(F.length(text) > 0)
    place = (F.rand(seed) * F.length(text)).cast("int") + 1
    share = min(1.0, passages / max(1, docs.count()))
    around = [r[0] for r in docs.filter(F.rand(seed + 1) < share).select(F.substring(F.col(text), place, F.lit(100))).collect()] or [""]
    r, rows, truth = random.Random(seed), [], []
    for _ in range(examples):
        kind, lead, value, personal = example(r)
        passage = r.choice(around)
        cut = passage.find(" ", r.randrange(len(passage) + 1)) + 1
        start = cut + len(lead)
        # Some numbers stand next to another one: a phone number before or after them, or a card's expiry date.
        phone = f"{r.randint(200, 999)}-{r.randint(200, 999)}-{r.randint(1000, 9999)}"
        ahead, beside = r.choice([("", "")] * 3 + [(phone + " ", ""), ("", " " + phone), ("", f" {r.randint(1, 12):02}/{r.randint(20, 39)}")]) if kind in ("card", "phone") else ("", "")
        start += len(ahead)
        whole = passage[:cut] + lead + ahead + value + beside + r.choice([" ", ". ", ", "]) + passage[cut:]
        for span in candidates(whole):
            if span[1] < start + len(value) and span[2] > start and span[0] == kind:
                rows.append(features(whole, span))
                # Part of a number, or a number with some of the next one, is not what is looked for.
                truth.append(personal and (kind in ("email", "ip") or span[1:] == (start, start + len(value))))
    x, y = np.array(rows, float), np.array(truth, float)
    trees = BoostedTrees().fit(x, y)
    apart = np.arange(len(x)) % 4 == 3
    p = trees.probability(x[apart])
    order = np.argsort(-p)
    precision = np.cumsum(y[apart][order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(precision >= 0.95)
    return trees, max(0.5, float(p[order][good[-1]])) if len(good) else 1.0


def spans(text: str | None, trees: BoostedTrees, threshold: float) -> list[tuple[str, int, int, bool]]:
    """Base spans, and the most probable candidates that overlap neither them nor each other."""
    if not text:
        return []
    base = base_spans(text)
    chosen = [(*s, True) for s in base]
    more = candidates(text)
    if more:
        # Candidates next to a base span are compared with it and its neighbours only: both lists are sorted.
        base_at = np.array([[s[1], s[2]] for s in base]).reshape(-1, 2)
        ends = np.maximum.accumulate(base_at[:, 1]) if len(base) else base_at[:, 1]
        free = [s for s in more if not (i := int(np.searchsorted(base_at[:, 0], s[2]))) or ends[i - 1] <= s[1]]
        if free:
            p = trees.probability(np.array([features(text, s) for s in free], float))
            groups, last = [], -1
            for i in sorted(range(len(free)), key=lambda i: free[i][1]):
                if free[i][1] >= last:
                    groups.append([])
                groups[-1].append(i)
                last = max(last, free[i][2])
            for group in groups:
                taken: list[Span] = []
                for i in sorted((i for i in group if p[i] >= threshold), key=lambda i: (-p[i], free[i][1])):
                    if all(free[i][2] <= s[1] or free[i][1] >= s[2] for s in taken):
                        taken.append(free[i])
                chosen += [(*s, False) for s in taken]
    return sorted(chosen, key=lambda s: (s[1], KINDS.index(s[0])))


def find(docs: DataFrame, trees: BoostedTrees, threshold: float, text: str = "text", to: str = "spans") -> DataFrame:
    """Add the column ``to``: the personal data of each whole text, as (kind, start, end, base) in code points, end exclusive.

    Empty for null and empty texts. Rows keep their other columns; an earlier
    column of that name is replaced.
    """
    docs = docs.drop(to)
    sent = docs.sparkSession.sparkContext.broadcast((trees, threshold))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "base"), s)) for s in spans(x.as_py(), *sent.value)] for x in batch.column(batch.schema.get_field_index(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, to])

    return docs.mapInArrow(search, with_field(docs, to, SPANS))


def redact(docs: DataFrame, trees: BoostedTrees, threshold: float, text: str = "text") -> DataFrame:
    """``docs`` with every piece of personal data replaced by its kind in angle brackets; overlapping spans go as one."""
    found = free_name(docs, "spans")
    marked = find(docs, trees, threshold, text, found)
    length = F.length(text)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda a, s: F.when(s["start"] < a["at"], F.struct(a["done"].alias("done"), F.greatest(a["at"], s["end"]).alias("at"))).otherwise(
        F.struct(F.concat(a["done"], F.substring(F.col(text), a["at"] + 1, s["start"] - a["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")).alias("done"), s["end"].alias("at"))
    )
    cleaned = F.aggregate(found, start, step, lambda a: F.concat(a["done"], F.substring(F.col(text), a["at"] + 1, length)))
    return marked.withColumn(text, F.when(F.size(found) > 0, cleaned).otherwise(F.col(text))).drop(found)


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the personal data of every document; the counts and the digest cover the base spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find(docs, *train(docs))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
