"""Document quality by co-training a classifier of the text with one of the metadata.

Both weigh features by how often good and bad documents have them. They start
from the same labels. In each round either one labels all documents that it is
sure of, and the other counts these as well. The counts are summed up in Spark,
so every document takes part, whatever their number. In the end the calibrated
odds of both views are combined for every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from quarry.llm.common import free_name, stored, with_field
from quarry.session import read_table

BYTES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "symbol": b"#*$%&|<>{}[]=_~^\\", "mark": b"!?", "digit": b"0123456789", "stop": b".,;:"}
OF_BYTE = np.array([[b in signs for signs in BYTES.values()] for b in range(256)], float)
#: Numbered features of each kind: steps of a text's measures, words, and values of the metadata. 65,536 at most in all.
SHAPES, WORDS, PAGES = 512, 48_640, 16_384
STEPS = 32
KINDS = np.cumsum([0, SHAPES, WORDS, PAGES])
#: Features are kept as distances from one number to the next, most of which fit one byte. A byte under ``NEAR`` ends a distance; before it, others add up to ``FAR`` times ``NEAR`` each.
NEAR, FAR = 192, 63
ADDED = np.array([b if b < NEAR else (b - NEAR + 1) * NEAR for b in range(256)], np.uint16)
#: The bytes of every distance, filled up with 255.
_far = np.clip(np.arange(65_536)[:, None] // NEAR - FAR * np.arange(6), 0, FAR)
DISTANCES = np.column_stack([np.where(_far > 0, NEAR - 1 + _far, 255), np.arange(65_536) % NEAR]).astype(np.uint8)


def packed(numbers: list[int]) -> bytes:
    """Numbers below 65,536 in few bytes if they ascend; from a larger to a smaller one the distance leads past 65,535 to 0."""
    flat = np.array([0, *numbers], np.uint16)
    found = DISTANCES[flat[1:] - flat[:-1]].ravel()
    return found[found < 255].tobytes()


def unpacked(features: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all of ``features``, one after another, and how many each of them has."""
    data, lengths = np.frombuffer(b"".join(features), np.uint8), np.fromiter(map(len, features), int)
    stops, ends = np.append(0, np.cumsum(lengths)), data < NEAR
    total = np.append(np.uint16(0), np.cumsum(ADDED[data], dtype=np.uint16))
    numbers = total[1:] - np.repeat(total[stops[:-1]], lengths)
    return numbers[ends], np.diff(np.append(0, np.cumsum(ends))[stops])


def shape_features(words: list[bytes], data: bytes) -> list[int]:
    """Length, repetition and shares of kinds of characters, each as a step on a scale."""
    n, different = len(words), len(set(words))
    again = sum(map(bytes.__eq__, words, words[1:])) / n
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ OF_BYTE / len(data)
    scaled = [2 * np.log2(n), 2 * sum(map(len, words)) / n, 31 * different / n, 31 * different / n**0.8 / 3, *2.5 * np.log2(1 + 1000 * np.array([again, *shares]))]
    return [i * STEPS + min(STEPS - 1, int(x)) for i, x in enumerate(scaled)]


def text_features(text: str | None) -> bytes:
    """The numbers of a text's features: its shape, then its distinct words, A-Z in lower case."""
    data = (text or "").encode(errors="replace")
    words = data.split()
    if not words:
        return packed([SHAPES - 1])
    different = {*data.lower().split()}
    seen = {crc32(w) % WORDS + SHAPES for w in different}
    return packed([*shape_features(words, data), *sorted(seen)])


def page_features(source: str | None, lang: str | None, n_chars: int | None) -> bytes:
    """The numbers of a page's features: its source, its language and its length's order of magnitude."""
    named = [f"source {source}", f"lang {lang}", f"length {int(np.log2(max(1, n_chars or 0)))}"]
    return packed([SHAPES + WORDS + crc32(x.encode(errors="replace")) % PAGES for x in named])


@dataclass
class View:
    """A weight for each feature, and how much the sums of a document's shape, words and metadata count."""

    weights: np.ndarray
    scale: np.ndarray

    def sums(self, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each document 1, then per kind of feature the weights' sum; for words their mean, as texts differ in length."""
        row = np.repeat(np.arange(len(sizes)), sizes)
        kind = np.searchsorted(KINDS, flat, side="right") - 1
        found = np.bincount(row * 3 + kind, self.weights[flat], 3 * len(sizes)).reshape(-1, 3)
        found[:, 1] /= np.maximum(1, np.bincount(row, kind == 1, len(sizes)) / 20)
        return np.hstack([np.ones((len(sizes), 1)), found])

    def margin(self, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self.sums(flat, sizes) @ self.scale


def _newton(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w


def fitted(counts: np.ndarray, documents: np.ndarray, features: list[bytes], good: np.ndarray) -> View:
    """A view from its features' counts among bad and good ``documents``, calibrated on labelled ones that aren't among these."""
    shares = (counts + 1.0) / (documents[:, None] + 2.0)
    view = View(np.log(shares[1]) - np.log(shares[0]), np.zeros(4))
    view.weights[counts.sum(0) == 0] = 0.0
    view.scale = _newton(view.sums(*unpacked(features)), good, 0.1)
    return view


def _count(rows: DataFrame, columns: tuple[str, str], truth: str, apart: str, views: list[View] | None, sure: float) -> tuple[np.ndarray, np.ndarray]:
    """How many bad and good documents have each feature, and for both views how many there are.

    A document without a label counts for a view if the other one is ``sure`` of it.
    """
    sent = rows.sparkSession.sparkContext.broadcast(views)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit, sums = np.log(sure / (1 - sure)), np.zeros((2, KINDS[-1] + 2), np.int64)
        for batch in batches:
            known = batch.column(truth).fill_null(-1).to_numpy(zero_copy_only=False)
            features = [unpacked(batch.column(c).to_pylist()) for c in columns]
            for k in (0, 1):
                label = known.copy()
                if sent.value and batch.num_rows:
                    margin = sent.value[1 - k].margin(*features[1 - k])
                    label = np.where(known >= 0, known, np.where(margin > limit, 1, np.where(margin < -limit, 0, -1)))
                label[batch.column(apart).to_numpy(zero_copy_only=False)] = -1
                flat, sizes = features[k]
                of_feature = np.repeat(label, sizes)
                for good in (0, 1):
                    sums[good, :-2] += np.bincount(flat[of_feature == good], minlength=KINDS[-1])
                    # The views' numbers of documents stand after the last feature.
                    sums[good, k - 2] += np.count_nonzero(label == good)
        feature = np.flatnonzero(sums.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (feature, *sums[:, feature])], ["feature", "bad", "good"])

    found = rows.select(*columns, truth, apart).mapInArrow(count, "feature long, bad long, good long")
    table = found.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    sums = np.zeros((2, KINDS[-1] + 2), np.int64)
    sums[:, table["feature"].to_numpy()] = [table[c].to_numpy() for c in ("bad", "good")]
    return sums[:, :-2], sums[:, -2:].T


def score(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", metadata: tuple[str, str, str] = ("source", "lang", "n_chars"), quality: str = "quality", sample: int = 6000, rounds: int = 3, sure: float = 0.97, to: str = "score") -> DataFrame:
    """``docs`` without its text, and with the probability ``to`` that a document is good.

    All labelled documents teach both views, but for about ``sample`` or a quarter
    of them, if that is less; these calibrate the views. Then all documents without a
    label take part in each of the ``rounds``. Of several labels for one id the
    majority counts. Null and empty texts are a kind of their own, null metadata
    a value like others, and repeated rows get equal results. Without enough
    labels of both classes, every document gets 0.5.
    """
    names = [free_name(docs, n) for n in ("text_features", "page_features", "good", "apart", "known")]
    reduced = docs.drop(*(c for c in (to,) if c not in (text, doc_id, *metadata)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            get = lambda name: batch.column(batch.schema.get_field_index(name))
            content = pa.array([text_features(x.as_py()) for x in get(text)], pa.binary())
            page = pa.array([page_features(*r) for r in zip(*(get(m).to_pylist() for m in metadata))], pa.binary())
            kept = [n for n in batch.schema.names if n != text]
            yield pa.RecordBatch.from_arrays([*map(get, kept), content, page], [*kept, *names[:2]])

    schema = StructType([*reduced.drop(text).schema, *(StructField(n, BinaryType()) for n in names[:2])])
    known = labels.filter(F.col(quality).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias(names[4])).agg((F.avg(quality) >= 0.5).cast("int").alias(names[2]))
    # Stored, so that Spark knows their size and doesn't shuffle the features for a few labels.
    known = stored(known, "labels")
    n_known = known.count()
    share = min(0.25, sample / max(1, n_known))
    known = known.withColumn(names[3], F.pmod(F.xxhash64(names[4]), F.lit(1 << 20)) < share * (1 << 20))
    joined = reduced.mapInArrow(measure, schema).join(known, F.col(doc_id) == F.col(names[4]), "left")
    rows = stored(joined.drop(names[4]).fillna(False, [names[3]]), "features")
    held = rows.filter(names[3]).select(*names[:3]).toArrow()
    good = held[names[2]].to_numpy().astype(float)
    clean = rows.drop(*names[:4])
    if len(set(good)) < 2:
        return clean.withColumn(to, F.lit(0.5))
    views = None
    for _ in range(rounds + 1):
        counts, documents = _count(rows, tuple(names[:2]), names[2], names[3], views, sure)
        if not documents.all():
            return clean.withColumn(to, F.lit(0.5))
        views = [fitted(counts, n, held[name].to_pylist(), good) for n, name in zip(documents, names)]
    prior = np.log((good.sum() + 1) / (len(good) - good.sum() + 1))
    sent = docs.sparkSession.sparkContext.broadcast((views, prior))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (content, page), prior = sent.value
        for batch in batches:
            if batch.num_rows:
                get = lambda name: batch.column(batch.schema.get_field_index(name))
                odds = content.margin(*unpacked(get(names[0]).to_pylist())) + page.margin(*unpacked(get(names[1]).to_pylist())) - prior
                kept = [n for n in batch.schema.names if n not in (*names[:4], to)]
                yield pa.RecordBatch.from_arrays([*map(get, kept), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], [*kept, to])

    return rows.mapInArrow(combine, with_field(clean.drop(to), to, DoubleType()))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; those with a probability of at least 0.3 are kept."""
    scored = score(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.3).alias("kept"))
