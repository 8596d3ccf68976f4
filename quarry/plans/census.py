"""Census population counts: cleaning, storage layouts and district reports.

The raw census arrives as ';'-separated text with every field a string:
names padded with spaces, a zero count written as an empty string, stray
header lines and repeated rows. ``clean`` turns it into typed rows; the
reports below all start from those rows.

The four measures are nationals (men, women) and foreigners (men, women).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import ascii_only, whole_number
from quarry.operators.aggregates import blank_counts, distinct_counts, pivot_sum, row_shares, stats, totals
from quarry.operators.windows import with_group_total
from quarry.session import fresh_name, fresh_path, read_table, stored
from quarry.sources import files, tables

CODE_COLUMNS = ("cod_distrito", "cod_dist_barrio", "cod_barrio", "cod_dist_seccion", "cod_seccion", "cod_edad_int")
NAME_COLUMNS = ("desc_distrito", "desc_barrio")
COUNT_COLUMNS = ("espanoleshombres", "espanolesmujeres", "extranjeroshombres", "extranjerosmujeres")
COLUMNS = (
    "cod_distrito",
    "desc_distrito",
    "cod_dist_barrio",
    "desc_barrio",
    "cod_barrio",
    "cod_dist_seccion",
    "cod_seccion",
    "cod_edad_int",
    *COUNT_COLUMNS,
)
SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c in NAME_COLUMNS else T.IntegerType()) for c in COLUMNS]
)
# Partitioned tables keep the name columns last, in this order.
PARTITIONED_COLUMNS = tuple(c for c in COLUMNS if c not in NAME_COLUMNS) + NAME_COLUMNS
PARTITION_KEYS = NAME_COLUMNS

# Default district lists of the benchmark and the age-share report.
BENCHMARK_DISTRICTS = ("ALBARIZA", "PEÑALTA", "CERRO GORDO", "LA CANTERA", "VALDEHIGUERAS", "ARROYOFRÍO")
SHARE_DISTRICTS = ("ALBARIZA", "PEÑALTA", "CERRO GORDO")
OVERWRITE_DISTRICTS = ("ALBARIZA", "PEÑALTA")

# A raw line of the regex route: twelve double-quoted fields joined by ';'.
RECORD_PATTERN = ";".join(['"([^"]*)"'] * 12)
# A header line of the regex route: its first field is the first column name.
HEADER_LINE_PATTERN = r'^"\s*(?i:cod_distrito)\s*"'


# ---------------------------------------------------------------- cleaning


def _is_header(cod_distrito: F.Column) -> F.Column:
    return F.coalesce(F.upper(F.trim(cod_distrito)) == F.lit("COD_DISTRITO"), F.lit(False))


def clean(raw: DataFrame, ascii_names: bool = False) -> DataFrame:
    """Typed census rows from the all-text raw table.

    Header rows (first field ``COD_DISTRITO`` in any case) are dropped;
    every other row is kept, repeats included. Names are trimmed (and, with
    ``ascii_names``, every non-ASCII character becomes 'N'). Codes and ages
    become int, NULL unless they are whole numbers. A count that is blank
    or NULL means zero; other unreadable counts ('N/A') are NULL.
    One projection, evaluated in the scan's stage.
    """
    raw = raw.select(*[F.col(c).alias(c) for c in COLUMNS])
    out = []
    for c in COLUMNS:
        col = F.col(c)
        if c in NAME_COLUMNS:
            value = F.trim(col)
            if ascii_names:
                value = ascii_only(value)
        elif c in COUNT_COLUMNS:
            value = F.when(col.isNull() | (col == F.lit("")), F.lit(0)).otherwise(whole_number(col))
        else:
            value = whole_number(col)
        out.append(value.alias(c))
    return raw.where(~_is_header(F.col("cod_distrito"))).select(*out)


def clean_lines(lines: DataFrame) -> DataFrame:
    """The regex route: typed census rows from raw quoted text lines (column ``value``).

    A line of twelve quoted ';'-separated fields gives those fields; header
    lines are dropped; any other line becomes a row of NULL fields. Fields
    are then cleaned with non-ASCII letters in names replaced, as
    ``clean(..., ascii_names=True)``.
    """
    fields = files.regex_records(lines, RECORD_PATTERN, COLUMNS, skip=HEADER_LINE_PATTERN)
    return clean(fields, ascii_names=True)


# ---------------------------------------------------------------- reports


def area_totals(census: DataFrame) -> DataFrame:
    """The four sums per district and neighbourhood, most foreign women first."""
    out = totals(census, list(NAME_COLUMNS), COUNT_COLUMNS)
    return out.orderBy(
        F.desc_nulls_last("extranjerosmujeres"),
        F.desc_nulls_last("extranjeroshombres"),
        F.asc_nulls_first("desc_distrito"),
        F.asc_nulls_first("desc_barrio"),
    )


def district_totals(census: DataFrame, districts: Sequence[str] = BENCHMARK_DISTRICTS) -> DataFrame:
    """The four sums per district and neighbourhood, for the listed districts only.

    The district filter is applied before the aggregation, so on a table
    partitioned by district only the listed folders are read.
    """
    return totals(census.where(F.col("desc_distrito").isin(list(districts))), list(NAME_COLUMNS), COUNT_COLUMNS)


def district_stats(census: DataFrame, districts: Sequence[str] = BENCHMARK_DISTRICTS) -> DataFrame:
    """Average, maximum, minimum and non-NULL count of each measure, for the listed districts."""
    spec = {c: ("avg", "max", "min", "count") for c in COUNT_COLUMNS}
    return stats(census.where(F.col("desc_distrito").isin(list(districts))), list(NAME_COLUMNS), spec)


def age_shares(census: DataFrame, districts: Sequence[str] = SHARE_DISTRICTS) -> DataFrame:
    """National women by age across three districts, with each district's share of the age.

    One row per age in the whole table. ``women_i`` is NULL when district
    *i* has no rows at that age; then, or when the total is zero, all
    shares of the row are NULL.
    """
    women = [f"women_{i + 1}" for i in range(len(districts))]
    pcts = [f"pct_{i + 1}" for i in range(len(districts))]
    pivot = pivot_sum(census, "cod_edad_int", "desc_distrito", list(districts), "espanolesmujeres", women)
    return row_shares(pivot, women, pcts, scale=2)


def age_pyramid(census: DataFrame, band_years: int = 5) -> DataFrame:
    """The four counts per district and age band (``band_start`` = first age of the band).

    Rows with an unreadable age form the NULL band of their district.
    """
    band = (F.floor(F.col("cod_edad_int") / F.lit(band_years)) * F.lit(band_years)).cast("int")
    return totals(census.withColumn("band_start", band), ["desc_distrito", "band_start"], COUNT_COLUMNS)


def blank_profile(raw: DataFrame) -> DataFrame:
    """Empty-string values per count column of the raw table, in one pass (header rows included)."""
    return blank_counts(raw, COUNT_COLUMNS)


def load_issues(raw: DataFrame) -> DataFrame:
    """The distinct raw rows that would distort totals once loaded, with what is wrong with each.

    Every value is kept as it is, followed by ``n_rows`` (how often the row
    occurs) and the flags ``is_header`` (``clean`` drops it; its values are
    not judged), ``code_unreadable``, ``count_unreadable``, ``value_missing``
    and ``is_repeated``.
    """
    lost = lambda c: F.col(c).isNotNull() & whole_number(c).isNull()
    any_of = lambda flags: reduce(or_, flags)
    header = F.col("is_header")
    flags = {
        "code_unreadable": ~header & any_of(lost(c) for c in CODE_COLUMNS),
        "count_unreadable": ~header & any_of(lost(c) & (F.col(c) != "") for c in COUNT_COLUMNS),
        "value_missing": ~header & any_of(F.col(c).isNull() for c in COLUMNS),
        "is_repeated": F.col("n_rows") > 1,
    }
    rows = raw.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))
    flagged = rows.withColumn("is_header", _is_header(F.col("cod_distrito"))).withColumns(flags)
    return flagged.where(header | any_of(F.col(f) for f in flags))


def join_totals(census: DataFrame) -> DataFrame:
    """Each row with its neighbourhood's national-men total; rows with a NULL name drop out."""
    return with_group_total(census, NAME_COLUMNS, "espanoleshombres", "total_espanoleshombres", keep_null_keys=False)


def window_totals(census: DataFrame) -> DataFrame:
    """Each row with its neighbourhood's national-men total; NULL names group together and stay."""
    return with_group_total(census, NAME_COLUMNS, "espanoleshombres", "total_espanoleshombres", keep_null_keys=True)


def distinct_areas(census: DataFrame) -> DataFrame:
    """Number of distinct district names and distinct neighbourhood names."""
    return distinct_counts(census, {"n_distritos": "desc_distrito", "n_barrios": "desc_barrio"})


def name_lengths(census: DataFrame) -> DataFrame:
    """Each row with the length of its district name in characters."""
    return census.withColumn("longitud", F.length("desc_distrito").cast("int"))


def indicators(census: DataFrame) -> DataFrame:
    """Population, foreign share, median age and dependency ratio of the city, its districts and its neighbourhoods.

    The rows are read once: people per neighbourhood and age are cached while
    the three levels are computed and stored, then released. People of unknown
    age count only in ``population`` and ``foreign_share``. The median age is the
    least one that half of those with a known age don't exceed. The dependency
    ratio compares people under 15 or over 64 with the others. A ratio is NULL if
    there is nobody to divide by.
    """
    people = [F.coalesce(F.col(c).cast("bigint"), F.lit(0)) for c in COUNT_COLUMNS]
    sums = census.groupBy(*NAME_COLUMNS, F.col("cod_edad_int").alias("age")).agg(
        F.sum(sum(people[1:], people[0])).alias("people"), F.sum(people[2] + people[3]).alias("foreigners")
    )
    with tables.cached(sums) as shared:
        levels = [_level(shared, level, NAME_COLUMNS[:depth]) for depth, level in enumerate(("city", "district", "neighbourhood"))]
        return stored(reduce(DataFrame.unionByName, levels), "census_indicators")


def _level(sums: DataFrame, level: str, names: Sequence[str]) -> DataFrame:
    """The indicators of each area that has the same ``names``."""
    area = [F.lit(level).alias("level"), *(F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in NAME_COLUMNS)]
    ages = sums.select(*area, "age", "people", "foreigners").groupBy("level", *NAME_COLUMNS, "age").agg(F.sum("people").alias("people"), F.sum("foreigners").alias("foreigners"))
    whole = Window.partitionBy("level", *NAME_COLUMNS)
    known = F.when(F.col("age").isNotNull(), F.col("people"))
    half = ages.withColumn("up_to", F.sum(known).over(whole.orderBy("age"))).withColumn("known", F.sum(known).over(whole))
    working = F.col("age").between(15, 64)
    people = lambda which: F.sum(F.when(which, F.col("people")).otherwise(0))
    return half.groupBy("level", *NAME_COLUMNS).agg(
        F.sum("people").alias("population"),
        F.try_divide(F.sum("foreigners"), F.sum("people")).alias("foreign_share"),
        F.min(F.when((F.col("known") > 0) & (2 * F.col("up_to") >= F.col("known")) & F.col("age").isNotNull(), F.col("age"))).alias("median_age"),
        F.try_divide(people(~working), people(working)).alias("dependency_ratio"),
    )


# ---------------------------------------------------------------- storage jobs


def ingest(spark: SparkSession, raw_path: str, table_path: str, csv_path: str, table: str) -> DataFrame:
    """Load a raw ';'-separated census file into a clean table partitioned by district, neighbourhood.

    Writes Parquet (registered as ``table``) and the same rows as
    partitioned CSV with a header, both replacing earlier output. Returns
    the registered table's rows, in the cleaned column order.
    """
    raw = files.read_raw_delimited(spark, raw_path, COLUMNS, sep=";")
    clean(raw).hint("rebalance", *PARTITION_KEYS).write.mode("overwrite").partitionBy(*PARTITION_KEYS).format(
        "parquet"
    ).option("path", table_path).saveAsTable(table)
    # The CSV copy is written from the stored table, not by parsing the raw text again.
    files.write(spark.table(table), csv_path, "csv", partition_by=PARTITION_KEYS, header=True)
    return spark.table(table).select(*COLUMNS)


def ctas_tables(spark: SparkSession, raw: DataFrame, database: str) -> DataFrame:
    """Create a CSV text table from the cleaning query, then a Parquet table from the text table.

    Both are created with ``CREATE TABLE ... AS SELECT``; running again
    replaces both. Returns the Parquet table's rows.
    """
    view = fresh_name("census_clean_view")
    clean(raw).createOrReplaceTempView(view)
    text_table, parquet_table = f"{database}.census_text", f"{database}.census_parquet"
    try:
        tables.create_as(spark, text_table, f"SELECT * FROM `{view}`", fmt="csv", **files.LOSSLESS_CSV)
    finally:
        spark.catalog.dropTempView(view)
    tables.create_as(spark, parquet_table, f"SELECT * FROM {text_table}", fmt="parquet")
    return spark.table(parquet_table)


def partition_append(spark: SparkSession, census: DataFrame, table: str, split_age: int = 50) -> DataFrame:
    """Create a partitioned table if absent and append the rows in two loads (young, then the rest)."""
    tables.create_partitioned(spark, table, SCHEMA, PARTITION_KEYS)
    young = F.col("cod_edad_int") < split_age
    named = tables.partition_names(census, PARTITION_KEYS)
    tables.insert_partitioned(spark, named.where(young), table)
    tables.insert_partitioned(spark, named.where(~F.coalesce(young, F.lit(False))), table)
    return tables.from_partition_names(spark.table(table), PARTITION_KEYS)


def partition_overwrite(
    spark: SparkSession,
    census: DataFrame,
    table: str,
    districts: Sequence[str] = OVERWRITE_DISTRICTS,
    below_age: int = 18,
) -> DataFrame:
    """Load all rows into a partitioned table, then replace only the partitions that receive new rows.

    The new rows are those of the listed districts below ``below_age``.
    Partitions without new rows keep their old content.
    """
    tables.create_partitioned(spark, table, SCHEMA, PARTITION_KEYS)
    tables.insert_partitioned(spark, tables.partition_names(census, PARTITION_KEYS), table, overwrite=True, touched_only=False)
    update = census.where(F.col("desc_distrito").isin(list(districts)) & (F.col("cod_edad_int") < below_age))
    tables.insert_partitioned(spark, tables.partition_names(update, PARTITION_KEYS), table, overwrite=True, touched_only=True)
    return tables.from_partition_names(spark.table(table), PARTITION_KEYS)


def layout_footprint(spark: SparkSession, census: DataFrame, path: str) -> DataFrame:
    """Write the rows partitioned by district, neighbourhood and report rows, files, bytes per partition."""
    files.write(tables.partition_names(census, PARTITION_KEYS), path, "parquet", partition_by=PARTITION_KEYS)
    stored = files.read_parquet(spark, path, schema=T.StructType([SCHEMA[c] for c in PARTITIONED_COLUMNS]))
    return tables.from_partition_names(tables.footprint(stored, list(PARTITION_KEYS)), PARTITION_KEYS)


def layouts_agree(
    spark: SparkSession, census: DataFrame, database: str, districts: Sequence[str] = BENCHMARK_DISTRICTS
) -> DataFrame:
    """Run ``district_totals`` over text, Parquet and partitioned Parquet tables of the rows.

    The three tables are created in ``database`` (replacing earlier ones):
    ``census_parquet`` first, then ``census_text`` (CSV) and
    ``census_partitioned`` written from it, so the source is cleaned once.
    Returns ``layout`` followed by the totals row, for each layout.
    """
    parquet_table = f"{database}.census_parquet"
    tables.save_table(census, parquet_table)
    stored = spark.table(parquet_table)
    tables.save_table(stored, f"{database}.census_text", fmt="csv", **files.LOSSLESS_CSV)
    tables.save_table(tables.partition_names(stored, PARTITION_KEYS), f"{database}.census_partitioned", partition_by=PARTITION_KEYS)
    out = None
    for layout in ("text", "parquet", "partitioned"):
        copy = spark.table(f"{database}.census_{layout}")
        if layout == "partitioned":
            copy = tables.from_partition_names(copy, PARTITION_KEYS)
        part = district_totals(copy, districts).select(F.lit(layout).alias("layout"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- jobs over a folder of tables
# Each *_job(spark, tables_dir) loads the tables it needs from
# <tables_dir>/<table>.parquet and runs the function above of the same name
# with its default parameters; jobs that write use fresh folders below the
# shared checkpoint folder.


def _clean_from(spark: SparkSession, source_dir: str, ascii_names: bool = False) -> DataFrame:
    return clean(read_table(spark, source_dir, "census_raw"), ascii_names=ascii_names)


def clean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_from(spark, source_dir)


def clean_ascii_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_from(spark, source_dir, ascii_names=True)


def area_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return area_totals(_clean_from(spark, source_dir))


def district_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return district_totals(_clean_from(spark, source_dir))


def district_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return district_stats(_clean_from(spark, source_dir))


def age_shares_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return age_shares(_clean_from(spark, source_dir))


def age_pyramid_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return age_pyramid(_clean_from(spark, source_dir))


def blank_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return blank_profile(read_table(spark, source_dir, "census_raw"))


def join_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_totals(_clean_from(spark, source_dir))


def window_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return window_totals(_clean_from(spark, source_dir))


def distinct_areas_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_areas(_clean_from(spark, source_dir))


def load_issues_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_issues(read_table(spark, source_dir, "census_raw"))


def name_lengths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return name_lengths(_clean_from(spark, source_dir))


def _job_database(spark: SparkSession, label: str) -> str:
    database = fresh_name(label)
    tables.create_database(spark, database, fresh_path(spark, label))
    return database


def ctas_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    database = _job_database(spark, "census_ctas")
    return ctas_tables(spark, read_table(spark, source_dir, "census_raw"), database)


def partition_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    database = _job_database(spark, "census_append")
    return partition_append(spark, _clean_from(spark, source_dir), f"{database}.census")


def partition_overwrite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    database = _job_database(spark, "census_overwrite")
    return partition_overwrite(spark, _clean_from(spark, source_dir), f"{database}.census")


def layout_footprint_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return layout_footprint(spark, _clean_from(spark, source_dir), fresh_path(spark, "census_footprint"))


def layouts_agree_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return layouts_agree(spark, _clean_from(spark, source_dir), _job_database(spark, "census_layouts"))


def indicators_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators(_clean_from(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement reads the raw table as a view named census_raw and states
# what the matching report returns, for comparison in tests.

_WHOLE = "CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({c}) AS INTEGER) END"
_COUNT = "CASE WHEN {c} IS NULL OR {c} = '' THEN 0 ELSE " + _WHOLE + " END"


def _clean_select(ascii_names: bool) -> str:
    parts = []
    for c in COLUMNS:
        if c in NAME_COLUMNS:
            expr = f"trim({c})"
            if ascii_names:
                expr = f"regexp_replace({expr}, '[^\\x00-\\x7F]', 'N', 'g')"
        elif c in COUNT_COLUMNS:
            expr = _COUNT.format(c=c)
        else:
            expr = _WHOLE.format(c=c)
        parts.append(f"{expr} AS {c}")
    return (
        "SELECT " + ", ".join(parts) + " FROM census_raw "
        "WHERE coalesce(upper(trim(cod_distrito)) <> 'COD_DISTRITO', true)"
    )


def _in_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


CLEAN_SQL = _clean_select(ascii_names=False)
CLEAN_ASCII_SQL = _clean_select(ascii_names=True)
_SUMS = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in COUNT_COLUMNS)

AREA_TOTALS_SQL = (
    f"SELECT desc_distrito, desc_barrio, {_SUMS} FROM ({CLEAN_SQL}) GROUP BY ALL "
    "ORDER BY extranjerosmujeres DESC NULLS LAST, extranjeroshombres DESC NULLS LAST, "
    "desc_distrito NULLS FIRST, desc_barrio NULLS FIRST"
)
DISTRICT_TOTALS_SQL = (
    f"SELECT desc_distrito, desc_barrio, {_SUMS} FROM ({CLEAN_SQL}) "
    f"WHERE desc_distrito IN ({_in_list(BENCHMARK_DISTRICTS)}) GROUP BY ALL"
)
DISTRICT_STATS_SQL = (
    "SELECT desc_distrito, desc_barrio, "
    + ", ".join(f"avg({c})::DOUBLE AS avg_{c}" for c in COUNT_COLUMNS) + ", "
    + ", ".join(f"max({c}) AS max_{c}" for c in COUNT_COLUMNS) + ", "
    + ", ".join(f"min({c}) AS min_{c}" for c in COUNT_COLUMNS) + ", "
    + ", ".join(f"count({c})::BIGINT AS count_{c}" for c in COUNT_COLUMNS)
    + f" FROM ({CLEAN_SQL}) WHERE desc_distrito IN ({_in_list(BENCHMARK_DISTRICTS)}) GROUP BY ALL"
)
_WOMEN = ", ".join(
    f"CAST(sum(espanolesmujeres) FILTER (WHERE desc_distrito = '{d}') AS BIGINT) AS women_{i + 1}"
    for i, d in enumerate(SHARE_DISTRICTS)
)
_PCT = ", ".join(
    f"CASE WHEN women_1 + women_2 + women_3 <> 0 THEN round(CAST(100.0 * women_{i} / (women_1 + women_2 + women_3) "
    f"AS DECIMAL(38, 12)), 2)::DOUBLE END AS pct_{i}"
    for i in (1, 2, 3)
)
AGE_SHARES_SQL = (
    f"SELECT cod_edad_int, women_1, women_2, women_3, {_PCT} FROM "
    f"(SELECT cod_edad_int, {_WOMEN} FROM ({CLEAN_SQL}) GROUP BY cod_edad_int)"
)
AGE_PYRAMID_SQL = (
    f"SELECT desc_distrito, CAST(floor(cod_edad_int / 5) * 5 AS INTEGER) AS band_start, {_SUMS} "
    f"FROM ({CLEAN_SQL}) GROUP BY ALL"
)
BLANK_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = '')::BIGINT AS n_blank FROM census_raw"
    for c in COUNT_COLUMNS
)
JOIN_TOTALS_SQL = (
    f"WITH c AS ({CLEAN_SQL}) SELECT c.*, t.total_espanoleshombres FROM c JOIN "
    "(SELECT desc_distrito, desc_barrio, CAST(sum(espanoleshombres) AS BIGINT) AS total_espanoleshombres "
    "FROM c GROUP BY ALL) t USING (desc_distrito, desc_barrio)"
)
WINDOW_TOTALS_SQL = (
    f"SELECT *, CAST(sum(espanoleshombres) OVER (PARTITION BY desc_distrito, desc_barrio) AS BIGINT) "
    f"AS total_espanoleshombres FROM ({CLEAN_SQL})"
)
DISTINCT_AREAS_SQL = (
    "SELECT count(DISTINCT desc_distrito)::BIGINT AS n_distritos, count(DISTINCT desc_barrio)::BIGINT AS n_barrios "
    f"FROM ({CLEAN_SQL})"
)
NAME_LENGTHS_SQL = f"SELECT *, CAST(length(desc_distrito) AS INTEGER) AS longitud FROM ({CLEAN_SQL})"
PARTITIONED_ROWS_SQL = f"SELECT {', '.join(PARTITIONED_COLUMNS)} FROM ({CLEAN_SQL})"
PARTITION_OVERWRITE_SQL = (
    f"WITH c AS ({PARTITIONED_ROWS_SQL}), "
    f"u AS (SELECT * FROM c WHERE desc_distrito IN ({_in_list(OVERWRITE_DISTRICTS)}) AND cod_edad_int < 18) "
    "SELECT * FROM u UNION ALL SELECT * FROM c WHERE NOT EXISTS "
    "(SELECT 1 FROM u WHERE u.desc_distrito IS NOT DISTINCT FROM c.desc_distrito "
    "AND u.desc_barrio IS NOT DISTINCT FROM c.desc_barrio)"
)
LAYOUTS_AGREE_SQL = (
    "SELECT l.layout, t.* FROM (VALUES ('text'), ('parquet'), ('partitioned')) l(layout), "
    f"({DISTRICT_TOTALS_SQL}) t"
)
_LOST = "({0} IS NOT NULL AND ({0} NOT SIMILAR TO ' *[+-]?[0-9]+ *' OR TRY_CAST(trim({0}) AS INTEGER) IS NULL))"
LOAD_ISSUES_SQL = (
    f"WITH r AS (SELECT {', '.join(COLUMNS)}, count(*) AS n_rows, "
    "coalesce(upper(trim(cod_distrito)) = 'COD_DISTRITO', false) AS is_header FROM census_raw GROUP BY ALL), "
    "f AS (SELECT *, NOT is_header AND (" + " OR ".join(_LOST.format(c) for c in CODE_COLUMNS) + ") AS code_unreadable, "
    "NOT is_header AND coalesce(" + " OR ".join(f"({c} <> '' AND {_LOST.format(c)})" for c in COUNT_COLUMNS) + ", false) AS count_unreadable, "
    "NOT is_header AND (" + " OR ".join(f"{c} IS NULL" for c in COLUMNS) + ") AS value_missing, n_rows > 1 AS is_repeated FROM r) "
    "SELECT * FROM f WHERE is_header OR code_unreadable OR count_unreadable OR value_missing OR is_repeated"
)
INDICATORS_SQL = f"""
    WITH c AS (
        SELECT desc_distrito AS d, desc_barrio AS b, cod_edad_int AS age, coalesce(extranjeroshombres, 0) + coalesce(extranjerosmujeres, 0) AS f,
            coalesce(espanoleshombres, 0) + coalesce(espanolesmujeres, 0) + f AS n
        FROM ({CLEAN_SQL})
    ), areas AS (
        SELECT 'city' AS level, NULL AS d, NULL AS b, age, f, n FROM c UNION ALL
        SELECT 'district', d, NULL, age, f, n FROM c UNION ALL SELECT 'neighbourhood', d, b, age, f, n FROM c
    ), halves AS (
        SELECT *, sum(n) FILTER (age IS NOT NULL) OVER (PARTITION BY level, d, b ORDER BY age) AS up_to,
            sum(n) FILTER (age IS NOT NULL) OVER (PARTITION BY level, d, b) AS known
        FROM areas
    )
    SELECT level, d, b, sum(n)::BIGINT, sum(f)::DOUBLE / nullif(sum(n), 0), min(age) FILTER (known > 0 AND 2 * up_to >= known),
        coalesce(sum(n) FILTER (age NOT BETWEEN 15 AND 64), 0)::DOUBLE / nullif(sum(n) FILTER (age BETWEEN 15 AND 64), 0)
    FROM halves GROUP BY level, d, b
"""
