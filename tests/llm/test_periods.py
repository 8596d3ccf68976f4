"""Runs and collapsed texts against a brute-force version."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import periods


def plain_runs(words, copies, least):
    """For every period, each maximal stretch whose words are the same that many words apart, unless a smaller period fits."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, fits in enumerate(same):
            if fits and start is None:
                start = i
            elif not fits and start is not None:
                run = words[start : i + period]
                if len(run) >= max(least, copies * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                    found.append((start, len(run), period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(draw):
    words = [str(draw.randrange(draw.choice([1, 2, 3, 9]))) for _ in range(draw.randint(0, 40))]
    at, period = draw.randint(0, len(words)), draw.randint(1, 6)
    return words[:at] + (words[at : at + period] or ["x"]) * draw.randint(0, 7) + words[at:]


@pytest.mark.parametrize("copies, least", [(4, 6), (2, 3), (3, 3), (2, 7)])
def test_runs_equal_brute_force(copies, least):
    draw = random.Random(copies * 10 + least)
    for _ in range(800):
        words = made_up(draw)
        want = plain_runs(words, copies, least)
        assert periods.runs_of(words, copies, least) == want, words
        runs, kept = periods.collapse(" ".join(words), copies, least)
        repeated = {i for start, length, period in want for i in range(start + period, start + length)}
        assert (runs, kept) == (want, " ".join(w for i, w in enumerate(words) if i not in repeated)), words


def test_columns_odd_texts_and_repeated_rows(spark):
    texts = [None, "", " \n\t ", "one", "na " * 9, "na " * 9, "Na na " * 4, "a b a b a b a b a b a b", "é è " * 5 + "é"]
    docs = spark.createDataFrame([(1, t, "kept", "replaced") for t in texts], "doc_id int, text string, found string, runs string")
    got = periods.find_runs(docs).collect()
    assert got[0].asDict().keys() == {"doc_id", "text", "found", "runs", "collapsed"} and {r.found for r in got} == {"kept"}
    assert [[tuple(x) for x in r.runs] for r in got] == [[], [], [], [], [(0, 9, 1)], [(0, 9, 1)], [(0, 8, 2)], [(0, 6, 1)], [(0, 11, 2)]]
    assert [r.collapsed for r in got] == ["", "", "", "one", "na", "na", "Na na", "a b", "é è"]
    assert periods.find_runs(docs.limit(0)).collect() == []


def test_long_texts(spark):
    """Several million characters: one word throughout, a long sentence repeated, and no repeats."""
    sentence = " ".join(f"word{i}" for i in range(9_000))
    other = " ".join(f"w{i * i}" for i in range(300_000))
    docs = spark.createDataFrame([("same " * 400_000,), (f"start {sentence} {sentence} {sentence} {sentence} {sentence} end",), (other,)], "text string")
    got = [([tuple(x) for x in r.runs], r.n) for r in periods.find_runs(docs).select("runs", F.length("collapsed").alias("n")).collect()]
    assert got == [([(0, 400_000, 1)], 4), ([(1, 45_000, 9_000)], len(f"start {sentence} end")), ([], len(other))]


def test_strongest_compares_exactly_and_takes_the_first(spark):
    runs = [[(0, 9, 2), (5, 18, 4)], [(0, 10**9, 10**8), (3, 10**9 + 1, 10**8), (4, 10**9 + 1, 10**8)], []]
    best = spark.createDataFrame([(r,) for r in runs], f"runs array<{periods.RUN}>").select(periods.strongest(F.col("runs")).alias("best")).collect()
    assert [r.best and r.best.start for r in best] == [0, 3, None]
