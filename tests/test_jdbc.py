"""Range-split database reads, checked against a recording stand-in reader (no database is used)."""

from __future__ import annotations

from types import SimpleNamespace

from quarry.sources import jdbc


class RecordingReader:
    """Records the calls a job makes to ``spark.read.jdbc`` and answers bound queries."""

    def __init__(self, bounds):
        self.calls = []
        self.bounds = bounds

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        self.calls.append(
            {"url": url, "table": table, "column": column, "low": lowerBound, "high": upperBound,
             "parts": numPartitions, "props": properties}
        )
        if table.startswith("(SELECT MIN("):
            return SimpleNamespace(first=lambda: self.bounds)
        return f"frame:{table}"


def test_split_read_covers_the_whole_key_range():
    reader = RecordingReader(bounds=(10001, 499999))
    spark = SimpleNamespace(read=reader)
    # Made-up connection details; nothing connects.
    props = {"user": "reader", "password": "made-up"}
    out = jdbc.read_jdbc(spark, "jdbc:db://host/staff", "salaries", props, split_column="emp_no", num_partitions=16)
    assert out == "frame:salaries"
    bound_query, read = reader.calls
    assert "MIN(emp_no)" in bound_query["table"] and "FROM salaries" in bound_query["table"]
    assert (read["column"], read["low"], read["high"], read["parts"]) == ("emp_no", 10001, 500000, 16)
    assert read["props"] == props


def test_unsplit_and_given_bounds():
    reader = RecordingReader(bounds=(None, None))
    spark = SimpleNamespace(read=reader)
    jdbc.read_jdbc(spark, "jdbc:db://host/staff", "departments", {})
    assert reader.calls[-1]["column"] is None
    jdbc.read_jdbc(spark, "jdbc:db://host/staff", "titles", {}, split_column="emp_no", bounds=(1, 9), num_partitions=0)
    assert (reader.calls[-1]["low"], reader.calls[-1]["high"], reader.calls[-1]["parts"]) == (1, 10, 1)
    jdbc.read_jdbc(spark, "jdbc:db://host/staff", "empty_table", {}, split_column="emp_no")
    assert (reader.calls[-1]["low"], reader.calls[-1]["high"]) == (0, 1)
