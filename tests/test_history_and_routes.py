"""Range visitors, promotions, cities, routes, indicators and snapshot histories: plain versions and reference SQL."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from functools import cache

import pytest

from quarry.operators.joins import with_value_in_force
from quarry.plans import census, cities, hr, staff_history, visitors
from quarry.session import read_table
from quarry.sources import files
from tests.support import ODD_DIR, SMALL_DIR, assert_same_rows, duck_over, spark_rows


@pytest.mark.parametrize("job,sql", [(hr.promotion_pay_job, hr.PROMOTION_PAY_SQL), (census.indicators_job, census.INDICATORS_SQL)])
@pytest.mark.parametrize("folder", [ODD_DIR, SMALL_DIR])
def test_reports_match_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck_over(folder), sql)


def test_indicators_read_the_census_once_and_release_it(spark):
    raw = read_table(spark, SMALL_DIR, "census_raw")
    found = census.indicators(census.clean(raw))
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().isEmpty()
    assert len({r.population for r in found.groupBy("level").agg({"population": "sum"}).toDF("level", "population").collect()}) == 1
    assert census.indicators(census.clean(raw.limit(0))).collect() == []


def test_value_in_force_equals_a_plain_search(spark):
    draw = random.Random(1)
    day = lambda: date(2000, 1, 1) + timedelta(draw.randrange(40))
    events = sorted({(draw.randrange(6), day()) for _ in range(60)} | {(None, date(2000, 1, 5))}, key=str)
    starts = {(draw.randrange(5), day()) for _ in range(60)}
    periods = [(k, a, a + timedelta(draw.randrange(20)), n) for n, (k, a) in enumerate(sorted(starts))]
    want = []
    for k, at in events:
        own = [p for p in periods if p[0] == k]
        here = max((p for p in own if p[1] <= at < p[2]), key=lambda p: p[1], default=(None,) * 4)
        later = min((p for p in own if p[1] > at), key=lambda p: p[1], default=(None,) * 4)
        want.append((k, at, here[3], later[3]))
    frames = spark.createDataFrame(events, "k int, at date"), spark.createDataFrame(periods, "k int, from_date date, to_date date, pay int")
    assert sorted(spark_rows(with_value_in_force(*frames, "k", "at", "pay")), key=str) == sorted(want, key=str)


def test_an_empty_host_counts_and_late_lines_are_merged(spark, scratch):
    lines = lambda rows: spark.createDataFrame([(h, datetime(2024, 7, d)) for h, d in rows], "host string, date timestamp")
    for rows in ([("", 1), ("a", 1), ("A", 5)], [("a", 1), ("b", 1)]):
        visitors.add_days(lines(rows), scratch + "/days")
    got = visitors.range_visitors(files.read_parquet(spark, scratch + "/days"), [1, 5]).collect()
    assert sorted((r.last_day.day, r.n_days, round(r.approx_hosts)) for r in got) == [(1, 1, 3), (1, 5, 3), (5, 1, 1), (5, 5, 4)]


def edits(a, b):
    @cache
    def least(i, j):
        if not i or not j:
            return i + j
        return min(least(i - 1, j) + 1, least(i, j - 1) + 1, least(i - 1, j - 1) + (a[i - 1] != b[j - 1]))

    return least(len(a), len(b))


def test_cities_equal_a_comparison_of_all_pairs(spark, scratch):
    draw = random.Random(7)
    names = ["port alder", "santa marta", "san bruno", "oakfield", "oakfields", "río verde", "elm"]
    spelt = ["PA", " pa ", "Elm", "ELM", "elk", None, ""]
    for _ in range(150):
        name = [*draw.choice(names)]
        for _ in range(draw.choice([0, 1, 1, 2, 3])):
            at = draw.randrange(len(name))
            name[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "é", " "])
        spelt.append("".join(name).title() if draw.random() < 0.3 else "".join(name))
    rows = [(i, c) for i, c in enumerate(spelt + draw.choices(spelt, k=100))]
    counts = {c: sum(x == c for _, x in rows) for c in set(spelt) - {None}}
    plain = {c: " ".join(x for x in c.lower().split(" ") if x) for c in counts}
    plain = {c: "port alder" if p == "pa" else p for c, p in plain.items()}
    group = {p: p for p in plain.values()}
    for a in group:
        for b in group:
            if min(len(a), len(b)) >= 8 and abs(len(a) - len(b)) < 3 and group[a] != group[b] and edits(a, b) <= 2:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    best = {}
    for c in sorted(counts, key=lambda c: (-counts[c], c)):
        best.setdefault(group[plain[c]], c)
    calls = spark.createDataFrame(rows, "id int, city string")
    want = {(c, best[group[plain[c]]], n) for c, n in counts.items()}
    assert set(spark_rows(cities.standardise(spark, calls, scratch + "/calls"))) == want
    stored = spark_rows(files.read_parquet(spark, scratch + "/calls"))
    standard = {c: s for c, s, _ in want} | {None: None}
    assert sorted(stored) == sorted((i, c, standard[c]) for i, c in rows)
    plan = cities._similar(calls.selectExpr("city as name"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Cross" not in plan


def test_snapshots_can_be_replayed_from_the_history(spark, scratch):
    draw = random.Random(3)
    kind = "emp_no bigint, dept_no string, title string, salary int"
    taken = {}
    for year in range(2000, 2006):
        staff = {n: (n, draw.choice(["d1", "d2"]), draw.choice(["x", None]), draw.choice([1, 1, 2])) for n in range(12) if draw.random() < 0.7}
        taken[date(year, 1, 1)] = [] if year == 2003 else sorted(staff.values())
        for _ in range(draw.choice([1, 2])):  # taking a snapshot again changes nothing
            staff_history.take_snapshot(spark, spark.createDataFrame(taken[date(year, 1, 1)], kind), date(year, 1, 1), scratch + "/staff")
    rows = spark_rows(staff_history.history(spark, scratch + "/staff"))
    for day, staff in taken.items():
        assert sorted((r[:4] for r in rows if r[4] <= day < r[5]), key=str) == sorted(staff, key=str)
    assert len({(r[0], r[4]) for r in rows}) == len(rows)
    assert not any(a[:4] == b[:4] and a[5] == b[4] for a in rows for b in rows)
    with pytest.raises(ValueError):
        staff_history.take_snapshot(spark, spark.createDataFrame([], kind), date(2001, 1, 1), scratch + "/staff")
