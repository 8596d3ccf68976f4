"""Dispatch, flight, device, candy, blog and staff-history reports: edge cases and reference SQL."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from quarry.operators.records import conform
from quarry.plans import blogs, calls, candy, devices, hr
from tests.support import ODD_DIR, assert_same_rows, spark_rows


@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (calls.prepare_job, calls.PREPARE_SQL, False),
        (calls.excluding_type_job, calls.EXCLUDING_TYPE_SQL, False),
        (calls.types_job, calls.TYPES_SQL, False),
        (calls.delayed_job, calls.DELAYED_SQL, False),
        (calls.top_types_job, calls.TOP_TYPES_SQL, True),
        (calls.top_type_zip_job, calls.TOP_TYPE_ZIP_SQL, True),
        (calls.zip_neighborhoods_job, calls.ZIP_NEIGHBORHOODS_SQL, False),
        (calls.response_summary_job, calls.RESPONSE_SUMMARY_SQL, False),
        (calls.years_job, calls.YEARS_SQL, True),
        (calls.busiest_weeks_job, calls.BUSIEST_WEEKS_SQL, True),
        (calls.neighborhood_delays_job, calls.NEIGHBORHOOD_DELAYS_SQL, False),
        (calls.export_formats_job, calls.EXPORT_FORMATS_SQL, False),
        (devices.hot_humid_job, devices.HOT_HUMID_SQL, False),
        (devices.low_battery_job, devices.LOW_BATTERY_SQL, True),
        (devices.co2_countries_job, devices.CO2_COUNTRIES_SQL, True),
        (devices.ranges_job, devices.RANGES_SQL, False),
        (devices.country_climate_job, devices.COUNTRY_CLIMATE_SQL, True),
        (devices.warm_records_job, devices.WARM_RECORDS_SQL, False),
        (candy.counts_job, candy.COUNTS_SQL, True),
        (candy.maxima_job, candy.MAXIMA_SQL, False),
        (candy.summary_job, candy.SUMMARY_SQL, True),
        (blogs.metrics_job, blogs.METRICS_SQL, False),
        (hr.history_job, hr.HISTORY_SQL, False),
        (hr.current_state_job, hr.CURRENT_STATE_SQL, False),
        (hr.department_salaries_job, hr.DEPARTMENT_SALARIES_SQL, False),
        (hr.salary_period_days_job, hr.SALARY_PERIOD_DAYS_SQL, False),
    ],
)
def test_reports_match_sql_on_odd_tables(spark, duck_odd, job, sql, ordered):
    assert_same_rows(job(spark, ODD_DIR), duck_odd, sql, ordered=ordered)


def test_history_order(spark, duck_odd):
    got = [(r[0], r[14]) for r in hr.history_job(spark, ODD_DIR).collect()]
    assert got == sorted(got)


def test_prepare_reads_dates_and_rejects_bad_ones(spark):
    raw = spark.createDataFrame(
        [("01/02/2015", "01/02/2015", "01/02/2015 04:01:21 PM", 1.5), ("13/45/2017", "", "2015-06-30 04:11:42", None)],
        "call_date string, watch_date string, available_dttm string, delay float",
    )
    got = spark_rows(calls.prepare(raw))
    assert got[0][1].hour == 0 and got[0][3].hour == 16 and got[0][0] == 1.5
    assert got[1][1:] == (None, None, None)


def test_containment_keeps_equal_periods_and_drops_crossing_ones(spark):
    # One made-up employee with periods on both sides of the containment rule.
    d = date
    employees = spark.createDataFrame([(1, d(1960, 1, 1), "A", "B", "M", d(1990, 1, 1))], ", ".join(
        f"{c} {t}" for c, t in zip(hr.EMPLOYEE_COLUMNS, ("bigint", "date", "string", "string", "string", "date"))
    ))
    departments = spark.createDataFrame([("d1", "Sales")], "dept_no string, dept_name string")
    dept_emp = spark.createDataFrame([(1, "d1", d(1990, 1, 1), d(9999, 1, 1))], "emp_no bigint, dept_no string, from_date date, to_date date")
    titles = spark.createDataFrame(
        [(1, "Staff", d(1990, 1, 1), d(1995, 6, 1)), (1, "Senior", d(1995, 6, 1), d(9999, 1, 1))],
        "emp_no bigint, title string, from_date date, to_date date",
    )
    salaries = spark.createDataFrame(
        [
            (1, 100, d(1990, 1, 1), d(1995, 6, 1)),
            (1, 110, d(1995, 1, 1), d(1996, 1, 1)),
            (1, 120, d(1996, 1, 1), d(9999, 1, 1)),
        ],
        "emp_no bigint, salary int, from_date date, to_date date",
    )
    rows = hr.history(employees, dept_emp, departments, titles, salaries)
    got = [(r["title"], r["salary"]) for r in rows.collect()]
    assert got == [("Staff", 100), ("Senior", 120)]
    current = hr.with_current(rows).collect()
    assert {(r["current_salary"], r["current_title"], r["current_dept_name"]) for r in current} == {(120, "Senior", "Sales")}


def test_latest_value_ties_take_greatest(spark):
    from quarry.operators.windows import with_latest

    df = spark.createDataFrame([(1, 5, 10), (1, 7, 10), (1, 9, 3), (2, None, 1), (None, 4, 1), (None, 3, 2)], "k int, v int, o int")
    for method in ("join", "window"):
        out = with_latest(df, "k", {"latest": ("v", "o")}, method=method)
        assert out.columns == ["k", "v", "o", "latest"]
        got = sorted(((r[0], r[3]) for r in out.collect()), key=str)
        assert got == sorted([(1, 7)] * 3 + [(2, None)] + [(None, 3)] * 2, key=str)


def test_salary_days_to_open_end(spark):
    df = spark.createDataFrame([(1, date(2000, 1, 1), date(9999, 1, 1))], "emp_no bigint, from_date date, to_date date")
    assert hr.salary_period_days(df).collect()[0][3] == (date(9999, 1, 1) - date(2000, 1, 1)).days


def test_blog_metrics_nulls(spark):
    df = spark.createDataFrame([(3, "Jun", "Nerberdan", 20000), (4, None, "X", None)], "id bigint, first string, last string, hits int")
    got = {r[0]: r for r in blogs.metrics(df).collect()}
    assert got[3][1:] == (40000, 20003, True, "JunNerberdan3")
    assert got[4][1:] == (None, None, None, None)


def test_candy_one_state_and_all_null_group(spark):
    df = spark.createDataFrame([("CA", "red", None), ("CA", "red", None), ("TX", "red", 5)], "state string, color string, count int")
    assert [tuple(r) for r in candy.counts(df, "CA").collect()] == [("CA", "red", 0)]
    assert [tuple(r) for r in candy.summary(df, "TX").collect()] == [("TX", "red", 5, 5, 5.0, 1)]


def test_conform_fails_early_on_missing_or_mistyped_field(spark):
    df = spark.createDataFrame([(1, "x")], "temp bigint, device_name string")
    with pytest.raises(ValueError, match="missing field device_id"):
        conform(df, devices.TEMPERATURE_SCHEMA)
    bad = spark.createDataFrame([("hot", "x", 1, "USA")], "temp string, device_name string, device_id bigint, cca3 string")
    with pytest.raises(ValueError, match="field temp is string"):
        conform(bad, devices.TEMPERATURE_SCHEMA)
    shuffled = spark.createDataFrame([("USA", 1, "x", 30)], "cca3 string, device_id int, device_name string, temp int")
    assert conform(shuffled, devices.TEMPERATURE_SCHEMA).collect()[0] == (30, "x", 1, "USA")


def test_excluding_type_drops_null_types(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", "Medical Incident"), (3, "c", "Fire")], "incident_number bigint, available_dttm string, call_type string")
    assert [r[0] for r in calls.excluding_type(df).collect()] == [3]


def test_low_battery_orders_by_co2_then_name(spark):
    df = spark.createDataFrame([(1, 900, "b"), (2, 800, "z"), (3, 900, "a"), (9, 100, "q"), (None, 1, "n")], "battery_level bigint, c02_level bigint, device_name string")
    assert [r[2] for r in devices.low_battery(df).collect()] == ["z", "a", "b"]


def test_busiest_weeks_uses_iso_weeks(spark):
    df = spark.createDataFrame([("12/31/2018",), ("01/01/2018",), ("12/30/2018",)], "call_date string")
    prepared = df.select(F.try_to_timestamp("call_date", F.lit("MM/dd/yyyy")).alias("incident_date"))
    got = sorted(tuple(r) for r in calls.busiest_weeks(prepared, 2018).collect())
    assert got == [(1, 2), (52, 1)]


def test_battalion_percentiles_are_group_values_near_the_exact_rank(spark):
    import math

    prepared = calls.prepare_job(spark, ODD_DIR)
    got = {(r[0], r[1]): r for r in calls.response_by_battalion(prepared).collect()}
    groups = {}
    for r in prepared.select("battalion", F.year("incident_date"), "response_delayed_in_mins").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert set(got) == set(groups)
    for key, values in groups.items():
        delays = sorted(v for v in values if v is not None)
        row = got[key]
        assert row[2] == len(values) and row[3] == len(delays)
        if not delays:
            assert row[5] is None and row[6] is None
            continue
        for q, value in ((0.5, row[5]), (0.9, row[6])):
            target = math.ceil(q * len(delays))
            ranks = [i + 1 for i, d in enumerate(delays) if float(d) == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(delays)
