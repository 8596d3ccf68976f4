"""Language identification by a sparse multinomial logistic regression on character n-grams.

The features are TF-IDF weights of the one to three character n-grams in each
word of letters. Training follows the regularised leader with an elastic net,
so most n-grams end with weight zero, and a temperature fitted on texts that
were kept apart turns the scores into probabilities. A text's score is a sum
over its words, so a worker computes each distinct word only once.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quarry.llm.common import WordRecords, per_worker
from quarry.session import read_table

WORD = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 18
UNKNOWN = "und"
#: Added to the number of n-grams in a text, so that a few words give weaker scores than many.
DOUBT = 50


def letter_words(text: str) -> list[str]:
    """The unbroken runs of letters in a text, in lower case.

    Patterns count signs such as ½, ² and Ⅷ among the characters of words
    although they are no letters. Only where a text has some are they cut out.
    """
    words = WORD.findall(text.lower())
    if words and not "".join(words).isalpha():
        return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    return words


def features(word: str) -> list[int]:
    """The numbers of a word's n-grams, its start and end marked."""
    word = f" {word} "
    return [crc32(word[i : i + n].encode(errors="replace")) % FEATURES for n in (1, 2, 3) for i in range(len(word) - n + 1)]


@dataclass
class Model:
    """``rows`` leads from the number of an n-gram to its row of ``weights``, which holds a weight for each language."""

    languages: list[str]
    rows: dict[int, int]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    name: str

    def record(self, word: str) -> bytes:
        """The word's share of the scores, and its number of n-grams."""
        found = features(word)
        known = [self.rows[f] for f in found if f in self.rows]
        return np.append(self.weights[known].sum(0), len(found)).astype(np.float32).tobytes()

    def scores(self, sums: np.ndarray) -> np.ndarray:
        return 100 * sums[:-1] / (sums[-1] + DOUBT) + self.bias

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        e = np.exp((scores - scores.max()) / self.temperature)
        return e / e.sum()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            words = Counter(letter_words(text.as_py()))
            found: Counter[int] = Counter()
            for word, n in words.items():
                for f in features(word):
                    found[f] += n
            yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()]), pa.array([list(found)], pa.list_(pa.int32())), pa.array([list(found.values())], pa.list_(pa.float32()))], ["lang", "found", "times"])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 300, passes: int = 4, alpha: float = 0.3, l1: float = 0.3, l2: float = 0.1) -> Model:
    """Learn from about ``per_language`` random rows of each language; rows without text or language are left out.

    Only the n-gram counts of these rows reach the Spark driver. The strength
    of the elastic net is ``l1`` and ``l2``. Every fifth row sets the
    temperature. Without any row, the model knows no language.
    """
    labelled = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.coalesce(*(F.when(F.col("lang") == x, per_language / n) for x, n in sizes.items()), F.lit(0.0)) if sizes else F.lit(0.0)
    sample = labelled.filter(F.rand(7) < share).mapInArrow(_counted, "lang string, found array<int>, times array<float>").toArrow().to_pandas()
    sample = sample[sample.found.map(len) > 0].sample(frac=1, random_state=7)
    if not len(sample):
        return Model([], {}, np.zeros((0, 0)), np.zeros(0), 1.0, uuid.uuid4().hex)
    known, seen_in = np.unique(np.concatenate(list(sample.found)), return_counts=True)
    idf = np.log((1 + len(sample)) / (1 + seen_in)) + 1
    rows = [np.append(np.searchsorted(known, f), len(known)) for f in sample.found]
    values = [np.append(100 * t / (t.sum() + DOUBT) * idf[r[:-1]], 1.0)[:, None] for t, r in zip(sample.times, rows)]
    truth = np.searchsorted(languages, sample.lang)
    z, n = np.zeros((2, len(known) + 1, len(languages)))

    def weights(row: np.ndarray | slice) -> np.ndarray:
        kept = np.abs(z[row]) > l1
        return kept * (np.sign(z[row]) * l1 - z[row]) / ((1 + np.sqrt(n[row])) / alpha + l2)

    apart = np.arange(len(rows)) % 5 == 4
    for _ in range(passes):
        for i in np.flatnonzero(~apart) if not apart.all() else []:
            w = weights(rows[i])
            s = (values[i] * w).sum(0)
            p = np.exp(s - s.max())
            p /= p.sum()
            p[truth[i]] -= 1
            g = values[i] * p
            z[rows[i]] += g - (np.sqrt(n[rows[i]] + g * g) - np.sqrt(n[rows[i]])) / alpha * w
            n[rows[i]] += g * g
    w = weights(slice(None))
    used = np.flatnonzero(w[:-1].any(1))
    model = Model(languages, {int(known[f]): i for i, f in enumerate(used)}, w[used] * idf[used, None], w[-1], 1.0, uuid.uuid4().hex)
    scores = [(truth[i], (values[i] * w[rows[i]]).sum(0)) for i in (np.flatnonzero(apart) if apart.any() else range(len(rows)))]

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -sum(np.log(model.probabilities(s)[t] + 1e-12) for t, s in scores)

    model.temperature = float(min(np.geomspace(0.2, 20, 41), key=loss))
    return model


def identify(docs: DataFrame, model: Model, text: str = "text", lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the most probable language of each whole text and its probability.

    ``und`` and 0 stand for texts without a letter, null ones included. Rows
    keep their other columns; earlier columns of the two names are replaced.
    """
    docs = docs.drop(lang, score)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        kind = np.dtype((np.float32, (len(m.languages) + 1,)))
        words: WordRecords = per_worker(m.name, partial(WordRecords, m.record, kind))
        for batch in batches:
            found = []
            for value in batch.column(batch.schema.get_field_index(text)):
                letters = letter_words(value.as_py() or "")
                if not letters or not m.languages:
                    found.append((UNKNOWN, 0.0))
                    continue
                p = m.probabilities(m.scores(words.of(letters).reshape(-1, len(m.languages) + 1).sum(0, dtype=np.float64)))
                found.append((m.languages[int(p.argmax())], float(p.max())))
            columns = [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, lang, score])

    return docs.mapInArrow(judge, StructType([*docs.schema, StructField(lang, StringType()), StructField(score, DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """A quarter of the ids, kept from training so that accuracy can be measured on it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model of the documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.filter(F.col("doc_id").isNotNull() & ~held_out()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
