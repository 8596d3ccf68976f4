"""Benchmark items in documents: verbatim, re-parameterised, and look-alikes."""

import random

from quarry.llm import decontamination as d
from quarry.llm.common import text_key
from tests.support import ODD_DIR, SF_DIR

ITEM = "A farmer called Tom sold 12 kg of fresh apples to Mary. Later that morning Tom gave Mary another 12 kg and asked how many apples were left over."
TEXTS = {
    1: "Before it. " + ITEM + " After it.",
    2: ITEM.upper(),
    3: ITEM.replace("Tom", "Ahmed").replace("Mary", "Lin").replace("12", "7").replace("kg", "pounds"),
    4: ITEM.replace("Tom", "Ahmed", 1).replace("12", "7", 1),  # the same placeholder stands for two values
    5: ITEM[:70],
    6: "Ordinary words about a farmer and some apples, without any question at all.",
    7: "",
    8: None,
}


def found(spark, texts, items):
    docs = spark.createDataFrame(texts, "doc_id long, text string, key string")
    items = spark.createDataFrame(items, "item_id long, text string")
    kept = d.without_items(docs, items)
    assert kept.columns == docs.columns
    return sorted(r.doc_id for r in kept.collect())


def test_reparameterised_items_are_found(spark):
    rows = [(i, t, "x") for i, t in TEXTS.items()]
    assert found(spark, rows + rows, [(1, ITEM), (1, ITEM), (None, ITEM), (2, None), (3, "too short")]) == [4, 4, 5, 5, 6, 6, 7, 7, 8, 8]
    assert found(spark, rows, []) == list(range(1, 9))
    assert found(spark, [], [(1, ITEM)]) == []


def test_longer_names_and_attached_units_are_found(spark):
    rows = [(1, ITEM.replace("Mary", "Mary Ann").replace("Tom", "Juan de Souza".title()), "x"), (2, ITEM.replace("12 kg", "15kg"), "x"), (3, TEXTS[6], "x")]
    assert found(spark, rows, [(1, ITEM)]) == [3]


def test_values_must_fit_in_all_places_together(spark):
    """Tom becomes Ahmed and then Peter, with a word added between them, so that the two places line up differently."""
    halves = ITEM.replace("Mary", "Lin").replace("Later that", "Then later that").split("Then ")
    rows = [(i, halves[0].replace("Tom", "Ahmed") + "Then " + halves[1].replace("Tom", name), "x") for i, name in enumerate(["Ahmed", "Peter"])]
    assert found(spark, rows, [(1, ITEM)]) == [1]
    # A verbatim item is found, whatever looks like parts of it elsewhere.
    assert found(spark, [(1, ITEM + " " + ITEM[40:].replace("12", "9"), "x")], [(1, ITEM)]) == []


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "What is gravity exactly?"), (2, "水的化学式是什么？请选择正确的答案"), (3, "7 9 11 13 17"), (4, "too short")]
    texts = ["They ask: what is gravity, exactly? Nobody knows.", "What is gravity not exactly", "他问：水的化学式是什么？请选择正确的答案。谢谢", "水的颜色是什么？", "Count 7 9 11 13 17 19", "Count 7 9 11 13 18 19", "too short"]
    assert found(spark, [(i, t, "x") for i, t in enumerate(texts)], items) == [1, 3, 5, 6]


def test_ids_of_any_type(spark):
    docs = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    items = spark.createDataFrame([("q-1", ITEM), ("q-2", None), (None, ITEM), ("q-1", "something else that nobody has written")], "item_id string, text string")
    assert [(r.item_id, r.share) for r in d.matches(docs, items).collect()] == [("q-1", 1.0)]


def test_shares_equal_a_plain_count(spark):
    """Items share most of their phrases, and texts hold more or less of them."""
    draw = random.Random(3)
    phrases = [" ".join(draw.choices("abcdefghij", k=6)) for _ in range(12)]
    items = [(i, " ".join([*draw.choices(phrases, k=4), f"own{i} x{i} y{i}"])) for i in range(30)]
    texts = []
    for i in range(300):
        words = draw.choice(items)[1].split()
        for _ in range(draw.choice([0, 1, 1, 2, 3])):
            words[draw.randrange(len(words))] = "z"
        texts.append((i, " ".join([draw.choice(phrases), *words, draw.choice(phrases)])))
    windows = lambda t: [tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)]
    want = {}
    for i, text in texts:
        there = set(windows(text))
        for k, item in items:
            share = sum(w in there for w in windows(item)) / len(windows(item))
            if share >= 0.8:
                want[i, k] = share
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    matched = d.matches(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.share for r in docs.join(matched, text_key(docs.text) == matched.key).collect()}
    assert got == want and 50 < len(want) < 300


def test_every_verbatim_item_is_found_in_the_tables(spark):
    plain = lambda t: " ".join(t.lower().split())
    docs = [(r.doc_id, plain(r.text)) for r in spark.read.parquet(f"{SF_DIR}/documents.parquet").collect()]
    items = [(r.item_id, plain(r.text)) for r in spark.read.parquet(f"{SF_DIR}/benchmark.parquet").collect()]
    want = {(i, k) for i, t in docs for k, item in items if item in t}
    got = {(r.doc_id, r.item_id) for r in d.contamination_job(spark, SF_DIR).collect()}
    assert want and want <= got and len(got - want) <= 2


def test_job_on_odd_rows(spark):
    assert d.contamination_job(spark, ODD_DIR).count() > 0
