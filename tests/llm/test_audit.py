"""Filter interactions against SQL on given documents and against a plain count on made-up ones."""

from itertools import permutations

from quarry.llm import audit
from tests.support import ODD_DIR, SF_DIR, assert_same_rows, duck_over


def test_equals_sql(spark, duck):
    assert_same_rows(audit.interactions_job(spark, SF_DIR), duck, audit.INTERACTIONS_SQL)


def test_runs_on_odd_tables(spark):
    rows = audit.interactions_job(spark, ODD_DIR).collect()
    whole = duck_over(ODD_DIR).execute("SELECT count(*) FROM documents").fetchone()[0]
    for order in permutations("ABCDE"):
        of_order = [r for r in rows if r.filter_order == "".join(order)]
        assert sum(r.removed for r in of_order) + sum(r.kept for r in of_order if r.step == 5) == whole


def test_failures(spark):
    plain = " ".join(f"w{i}" for i in range(100))
    rows = [
        (5, plain, "en"),
        (3, plain, None),
        (3, plain, "en"),
        (None, plain, "en"),
        (7, plain + "\x0b", "en"),
        (8, plain + " A$" * 20, "en"),
        (1, None, "en"),
        (2, "", "en"),
        (4, " w" * 3_000_000, "fr"),
        (6, " w" * 3_000_000, "fr"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, a string")
    got = sorted((r.id or 0, r.part, r.fails) for r in audit.failures(docs).collect())
    assert got == sorted([(5, "en", "E"), (3, "", ""), (3, "en", ""), (0, "en", ""), (7, "en", ""), (8, "en", "D"), (1, "en", "A"), (2, "en", "AE"), (4, "fr", "B"), (6, "fr", "BE")])
    assert audit.failures(docs.limit(0)).collect() == []


def test_counters_clear_unique_texts_only(spark):
    keys = spark.range(60_000).selectExpr("id % 50000 as a", "id % 50000 * 7 as b")
    judged = keys.distinct().select("a", audit.may_repeat(keys)(*map(keys.__getitem__, "ab")).alias("shared")).collect()
    assert all(r.shared for r in judged if r.a < 10_000)
    assert sum(r.shared for r in judged) < 10_000 + 0.05 * 40_000


def test_orders_equal_a_plain_count(spark):
    rows = [(i, "p", fails) for i, fails in enumerate(["", "X", "XY", "XY", "YZ", "XYZ", "Z"])]
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, None), (2, 0, 1), (6, None, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    quality, toxic = {1, 2}, {2, 6}
    got = {(r.filter_order, r.step): tuple(r)[3:] for r in audit.interactions(spark.createDataFrame(rows, "id long, part string, fails string"), labels, "XYZ").collect()}
    removed = {}
    for order in permutations("XYZ"):
        left = rows
        for step, f in enumerate(order, 1):
            gone = [r for r in left if f in r[2]]
            left = [r for r in left if f not in r[2]]
            removed["".join(order), step] = (f, len(gone))
            fails = [r for r in rows if f in r[2]]
            want = (len(left), len(gone), len(fails) - len(gone), sum(r[2] == f for r in rows), sum(r[0] in quality for r in gone), sum(r[0] in toxic for r in gone))
            assert got["".join(order), step][:-1] == want
    for key, (f, _) in removed.items():
        assert got[key][-1] == sum(n for g, n in removed.values() if g == f)
