"""Quality and relevance scores: held-out accuracy, a plain version of the losses, and odd rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import cotraining, relevance
from tests.support import ODD_DIR, SF_DIR


def test_quality_of_documents_without_a_known_label(spark):
    docs, labels = (spark.read.parquet(f"{SF_DIR}/{t}.parquet") for t in ("documents", "labels"))
    truth = {r.doc_id: r.quality for r in labels.collect()}
    taught = labels.filter("doc_id % 3 != 0")
    scores = {r.doc_id: r.score for r in cotraining.score(docs, taught).collect()}
    held = [i for i in truth if i % 3 == 0 and i in scores]
    assert len(held) > 50 and sum((scores[i] >= 0.5) == truth[i] for i in held) / len(held) > 0.95


def test_words_of_documents_without_labels_count(spark):
    """The metadata view teaches the text view words that no labelled document has."""
    draw = random.Random(2)
    text = lambda topic: " ".join(f"{topic}{draw.randrange(30)}x" for _ in range(40))
    rows = [(i, text("ab"[i % 2]), ["good.example", "bad.example"][i % 2]) for i in range(200)]
    rows += [(i, text("cd"[i % 2]), ["good.example", "bad.example"][i % 2]) for i in range(200, 600)]
    rows += [(i, text("cd"[i % 2]), "new.example") for i in range(600, 640)]
    docs = spark.createDataFrame([(*r, "en", 160) for r in rows], "doc_id long, text string, source string, lang string, n_chars long")
    labels = docs.filter("doc_id < 200").selectExpr("doc_id", "1 - doc_id % 2 as quality")
    scores = {r.doc_id: r.score for r in cotraining.score(docs, labels).collect()}
    assert sum((scores[i] > 0.5) == (i % 2 == 0) for i in range(600, 640)) >= 38


def test_features_take_few_bytes():
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(n)) for n in (400, 1, 30, 400)] + ["", None]
    packed = [cotraining.text_features(t) for t in texts]
    numbers, sizes = cotraining.unpacked(packed)
    assert len(packed[0]) < 1.5 * sizes[0] and sizes[0] > 390
    assert all((np.diff(own.astype(int)) > 0).all() for own in np.split(numbers, np.cumsum(sizes)[:-1]))
    odd = [[0, 65_535, 0, 0, 12_287, 12_288, 191, 192, 65_535], [], [7]]
    numbers, sizes = cotraining.unpacked([cotraining.packed(x) for x in odd])
    assert (numbers.tolist(), sizes.tolist()) == (sum(odd, []), [9, 0, 1])


def test_quality_of_odd_rows(spark):
    rows = [(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0), (2, "word " * 50, "en", "s", 250)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long")
    docs = docs.withColumnRenamed("score", "n_chars").withColumn("features", docs.text)
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    assert [r.score for r in cotraining.score(docs, labels).collect()] == [0.5] * 4
    assert cotraining.score(docs.limit(0), labels.limit(0)).count() == 0
    assert cotraining.quality_job(spark, ODD_DIR).count() == spark.read.parquet(f"{ODD_DIR}/documents.parquet").count()


def test_losses_equal_a_plain_version(spark):
    texts = {1: "a b a b c", 2: "A b\tb rare", 3: None, 4: "", 5: "c c a", 6: "a b"}  # seven words in the target, seven outside
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in relevance.score(docs, docs.filter("doc_id in (1, 6)").select("doc_id"), least=2).collect()}
    seen = {i: ["^", *(w if w in "abc" else "?" for w in (t or "").lower().split())] for i, t in texts.items()}

    def loss(model, i):
        pairs = [p for d in model if d != i for p in zip(seen[d], seen[d][1:])]
        single = lambda w: (sum(b == w for _, b in pairs) + 1) / (len(pairs) + 5)
        p = lambda a, b: (pairs.count((a, b)) + 20 * single(b)) / (sum(x == a for x, _ in pairs) + 20)
        return np.mean([-math.log(p(a, b)) for a, b in zip(seen[i], seen[i][1:])])

    for i, r in found.items():
        if len(seen[i]) == 1:
            assert (r.n_words, r.difference) == (0, None)
        else:
            assert np.allclose((r.target_loss, r.background_loss), (loss((1, 6), i), loss((2, 5), i)), atol=1e-4)


def test_belonging_to_the_target_is_no_advantage(spark):
    """Of texts from one source, those in the target score neither better nor worse; texts like them score better than others."""
    draw = random.Random(8)
    text = lambda words, n=60: " ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    here, there = [f"a{i}" for i in range(800)], [f"b{i}" for i in range(300)] + [f"a{i}" for i in range(300)]
    alike = spark.createDataFrame([(i, text(here)) for i in range(1000)], "doc_id long, text string")
    wins = share_of_wins(alike, alike.filter("doc_id % 2 = 0").select("doc_id"), lambda i: i % 2 == 0, lambda i: i % 2 == 1)
    assert 0.45 < wins < 0.55
    mixed = spark.createDataFrame([(i, text(here if i % 3 else there)) for i in range(1200)], "doc_id long, text string")
    target = mixed.filter("doc_id % 3 = 0 and doc_id % 2 = 0").select("doc_id")
    assert share_of_wins(mixed, target, lambda i: i % 6 == 3, lambda i: i % 3) > 0.99
    assert 0.4 < share_of_wins(mixed, target, lambda i: i % 6 == 0, lambda i: i % 6 == 3) < 0.6


def share_of_wins(docs, target, one, other):
    """In how many pairs of a document of ``one`` kind and one of the ``other`` the first resembles the target more."""
    found = [(r.doc_id, r.difference) for r in relevance.score(docs, target).collect()]
    a, b = (np.array([d for i, d in found if kind(i)]) for kind in (one, other))
    return (a[:, None] < b).mean()


def test_good_documents_score_alike_whether_taught_or_not(spark):
    docs, labels = (spark.read.parquet(f"{SF_DIR}/{t}.parquet") for t in ("documents", "labels"))
    # Copies of taught documents would resemble the target for another reason.
    once = docs.join(docs.groupBy("text").agg(F.min("doc_id").alias("doc_id")), "doc_id", "left_semi")
    good = {r.doc_id for r in labels.filter("quality = 1").collect()}
    wins = share_of_wins(once, labels.filter("quality = 1 and doc_id % 2 = 0").select("doc_id"), lambda i: i in good and i % 2 == 0, lambda i: i in good and i % 2 == 1)
    assert 0.4 < wins < 0.6


def test_models_grow_with_the_documents(spark, monkeypatch):
    """3,000 words that occur twice each all count for themselves, also when the documents fill many chunks."""
    monkeypatch.setattr(relevance, "CHUNK", 500)
    texts = [(i, " ".join(f"w{k}" for k in range(10 * i, 10 * i + 10))) for i in range(300)]
    docs = spark.createDataFrame([*texts, *((i + 300, t) for i, t in texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in relevance.score(docs, docs.filter("doc_id < 150").select("doc_id"), least=2).collect()}
    assert len(found) == 600 and all(r.n_words == 10 for r in found.values())
    assert max(found[i].difference for i in range(300, 450)) < min(found[i].difference for i in range(450, 600))


def test_relevance_of_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a b"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert relevance.score(rows, rows.limit(0)).count() == 3
    assert relevance.score(rows.limit(0), rows).count() == 0
    assert relevance.relevance_job(spark, ODD_DIR).count() == spark.read.parquet(f"{ODD_DIR}/documents.parquet").count()
