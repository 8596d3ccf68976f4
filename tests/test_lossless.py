"""Text and partitioned storage give back every value as it was written."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.plans import calls, census
from quarry.session import fresh_name
from quarry.sources import files
from tests.support import spark_rows

texts = st.one_of(st.none(), st.lists(st.sampled_from(["a", "Ñ", " ", "\t", "\n", "\r", "\r\n", '"', "\\", ",", ";", "#", "_", "\x85", " "]), max_size=5).map("".join))


def in_order(rows):
    return sorted(map(repr, rows))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(texts, st.one_of(st.none(), st.integers(0, 9)), texts), min_size=1, max_size=40))
def test_delimited_text_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "a string, n int, b string")
    path = f"{spark.sparkContext._jsc.sc().getCheckpointDir().get()}/{fresh_name('csv')}"
    files.write(df, path, "csv", **files.LOSSLESS_CSV)
    assert in_order(spark_rows(files.read_csv(spark, path, schema=df.schema, header=False, **files.LOSSLESS_CSV))) == in_order(rows)


def made_up_census(spark):
    """Blank, padded and missing names next to each other."""
    names = [("A", "x"), ("A", ""), ("A", None), ("", ""), (None, None), ("_", "__"), ("\tA", "x "), ("ALBARIZA", ""), ("ALBARIZA", None)]
    rows = [("1", d, "1", b, "1", "1", "1", age, "1", "2", "3", "") for d, b in names for age in ("3", "60", None)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in census.COLUMNS))


def test_exported_addresses_may_hold_line_breaks(spark, scratch):
    rows = spark.createDataFrame([(1, "1 Main St\nFloor 2"), (2, "\n"), (3, None)], "call_number long, address string")
    assert {r.format: r.n_rows for r in calls.export_formats(spark, rows, scratch).collect()} == {"json": 3, "csv": 3, "avro": 3}


def test_records_are_matched_once_per_line(spark):
    lines = spark.createDataFrame([('"1";"a"',), ('"2";""',), ('"x ";"\x85"',), ('"3"',), (None,)], "value string")
    fields = files.regex_records(lines, '"([^"]*)";"([^"]*)"', ["a", "b"])
    assert spark_rows(fields) == [("1", "a"), ("2", ""), ("x ", "\x85"), (None, None), (None, None)]
    plan = fields._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1 and "regexp_extract" not in plan
