"""Census cleaning and reports: hand-made edge cases and comparisons with the reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.windows import with_group_total
from quarry.plans import census
from quarry.session import fresh_name, fresh_path
from quarry.sources import files
from tests.support import ODD_DIR, assert_same_rows, normalise, spark_rows

RAW_SCHEMA = ", ".join(f"{c} string" for c in census.COLUMNS)


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


# Census rows below are made up for the tests.
def row(district="NORTH", barrio="EAST", age="30", counts=("1", "2", "3", "4"), code="1"):
    return (code, district, "101", barrio, "1", "1001", "1", age, *counts)


def test_clean_rules(spark):
    raw = raw_rows(
        spark,
        [
            row(district="NORTH   ", barrio=" EAST  "),
            row(counts=("", " 5", "N/A", None)),
            row(age=""),
            row(age="1.5"),
            ("COD_DISTRITO", "DESC_DISTRITO", "X", "Y", "X", "X", "X", "X", "A", "B", "C", "D"),
            (" cod_distrito ", "x", "x", "x", "x", "x", "x", "x", "x", "x", "x", "x"),
            row(district=None),
            row(district="PEÑALTA  "),
        ],
    )
    got = spark_rows(census.clean(raw))
    assert len(got) == 6
    names = [(r[1], r[3]) for r in got]
    assert ("NORTH", "EAST") in names and (None, "EAST") in names and ("PEÑALTA", "EAST") in names
    counts = [r[8:] for r in got]
    assert (0, 5, None, 0) in counts
    ages = sorted((r[7] for r in got), key=lambda a: (a is None, a))
    assert ages[-2:] == [None, None]


def test_ascii_names(spark):
    raw = raw_rows(spark, [row(district="PEÑALTA ", barrio="ARROYOFRÍO")])
    got = spark_rows(census.clean(raw, ascii_names=True))
    assert got[0][1] == "PENALTA" and got[0][3] == "ARROYOFRNO"


def test_padded_names_match_only_after_cleaning(spark):
    raw = raw_rows(spark, [row(district="NORTH   ")])
    assert raw.where(F.col("desc_distrito").isin(["NORTH"])).count() == 0
    assert census.district_totals(census.clean(raw), ["NORTH"]).count() == 1


def test_age_shares_cells(spark):
    raw = raw_rows(
        spark,
        [
            row(district="A", age="1", counts=("0", "1", "0", "0")),
            row(district="B", age="1", counts=("0", "1", "0", "0")),
            row(district="C", age="1", counts=("0", "2", "0", "0")),
            row(district="A", age="2", counts=("0", "1", "0", "0")),
            row(district="C", age="2", counts=("0", "2", "0", "0")),
            row(district="A", age="3", counts=("0", "0", "0", "0")),
            row(district="B", age="3", counts=("0", "0", "0", "0")),
            row(district="C", age="3", counts=("0", "0", "0", "0")),
            row(district="Z", age="4"),
        ],
    )
    got = {r[0]: r for r in spark_rows(census.age_shares(census.clean(raw), ["A", "B", "C"]))}
    assert got[1][4:] == (25.0, 25.0, 50.0)
    assert got[2][2] is None and got[2][4:] == (None, None, None)
    assert got[3][4:] == (None, None, None)
    assert got[4][1:] == (None,) * 6


def test_join_back_drops_null_keys_window_keeps_them(spark):
    raw = raw_rows(spark, [row(), row(), row(district=None), row(district=None)])
    clean = census.clean(raw)
    joined = spark_rows(census.join_totals(clean))
    windowed = spark_rows(census.window_totals(clean))
    assert len(joined) == 2 and {r[-1] for r in joined} == {2}
    assert len(windowed) == 4 and {r[-1] for r in windowed} == {2}
    window_only = with_group_total(clean, census.NAME_COLUMNS, "espanoleshombres", "t", method="window")
    assert sorted(r[-1] for r in spark_rows(window_only)) == [2, 2, 2, 2]


def test_blank_profile_counts_only_empty_strings(spark):
    raw = raw_rows(spark, [row(counts=("", " ", None, "")), row(counts=("", "1", "", ""))])
    got = dict(spark_rows(census.blank_profile(raw)))
    assert got == {"espanoleshombres": 2, "espanolesmujeres": 0, "extranjeroshombres": 1, "extranjerosmujeres": 2}


def test_regex_route_agrees_with_column_route(spark):
    raw = files.read_parquet(spark, os.path.join(ODD_DIR, "census_raw.parquet"))
    quoted = [F.concat(F.lit('"'), F.coalesce(F.col(c), F.lit("")), F.lit('"')) for c in census.COLUMNS]
    lines = raw.select(F.concat_ws(";", *quoted).alias("value"))
    lines = lines.union(spark.createDataFrame([("not a record",)], "value string"))
    by_regex = census.clean_lines(lines)
    by_columns = census.clean(raw, ascii_names=True).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in census.NAME_COLUMNS else F.col(c) for c in census.COLUMNS]
    )
    got = normalise(spark_rows(by_regex))
    want = normalise(spark_rows(by_columns) + [(None,) * 8 + (0, 0, 0, 0)])
    assert got == want


@pytest.mark.parametrize(
    "job,sql",
    [
        (census.clean_job, census.CLEAN_SQL),
        (census.clean_ascii_job, census.CLEAN_ASCII_SQL),
        (census.area_totals_job, census.AREA_TOTALS_SQL),
        (census.district_totals_job, census.DISTRICT_TOTALS_SQL),
        (census.district_stats_job, census.DISTRICT_STATS_SQL),
        (census.age_shares_job, census.AGE_SHARES_SQL),
        (census.age_pyramid_job, census.AGE_PYRAMID_SQL),
        (census.blank_profile_job, census.BLANK_PROFILE_SQL),
        (census.join_totals_job, census.JOIN_TOTALS_SQL),
        (census.window_totals_job, census.WINDOW_TOTALS_SQL),
        (census.distinct_areas_job, census.DISTINCT_AREAS_SQL),
        (census.name_lengths_job, census.NAME_LENGTHS_SQL),
        (census.partition_append_job, census.PARTITIONED_ROWS_SQL),
        (census.partition_overwrite_job, census.PARTITION_OVERWRITE_SQL),
        (census.layouts_agree_job, census.LAYOUTS_AGREE_SQL),
        (census.ctas_tables_job, census.CLEAN_SQL),
    ],
)
def test_reports_match_sql_on_odd_tables(spark, duck_odd, job, sql):
    assert_same_rows(job(spark, ODD_DIR), duck_odd, sql)


def test_area_totals_order(spark, duck_odd):
    assert_same_rows(census.area_totals_job(spark, ODD_DIR), duck_odd, census.AREA_TOTALS_SQL, ordered=True)


def test_footprint_rows_sum_to_table(spark, duck_odd):
    got = spark_rows(census.layout_footprint_job(spark, ODD_DIR))
    n_rows = duck_odd.execute(f"SELECT count(*) FROM ({census.CLEAN_SQL})").fetchall()[0][0]
    assert sum(r[2] for r in got) == n_rows
    assert all(r[3] >= 1 and r[4] > 0 for r in got)
    pairs = duck_odd.execute(f"SELECT count(*) FROM (SELECT DISTINCT desc_distrito, desc_barrio FROM ({census.CLEAN_SQL}))")
    assert len(got) == pairs.fetchall()[0][0]


def test_ingest_replaces_earlier_load(spark):
    raw = raw_rows(spark, [row(), row(district=None), row(district="SUR ", barrio="OESTE")])
    path = fresh_path(spark, "t_raw")
    raw.write.csv(path, sep=";", header=True, ignoreTrailingWhiteSpace=False)
    table_path, csv_path, name = fresh_path(spark, "t_tab"), fresh_path(spark, "t_csv"), fresh_name("t_census")
    first = spark_rows(census.ingest(spark, path, table_path, csv_path, name))
    second = spark_rows(census.ingest(spark, path, table_path, csv_path, name))
    assert len(first) == 3 and normalise(first) == normalise(second)
    assert normalise(first) == normalise(spark_rows(census.clean(raw)))
    csv_back = files.read_csv(spark, csv_path, header=True)
    assert csv_back.count() == 3


def test_group_totals_join_equals_window_on_odd_rows(spark):
    raw = files.read_parquet(spark, os.path.join(ODD_DIR, "census_raw.parquet"))
    clean = census.clean(raw)
    for keep in (True, False):
        joined = with_group_total(
            clean, census.NAME_COLUMNS, "espanoleshombres", "t", keep_null_keys=keep
        )
        windowed = with_group_total(clean, census.NAME_COLUMNS, "espanoleshombres", "t", keep_null_keys=keep, method="window")
        assert normalise(spark_rows(joined)) == normalise(spark_rows(windowed))


def test_complete_age_shares_sum_to_about_100(spark):
    rows = census.age_shares_job(spark, ODD_DIR).collect()
    complete = [r for r in rows if r["pct_1"] is not None]
    assert complete
    assert all(abs(r["pct_1"] + r["pct_2"] + r["pct_3"] - 100.0) <= 0.02 for r in complete)
