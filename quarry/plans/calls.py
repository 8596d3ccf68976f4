"""Emergency service dispatches: preparation, frequency and response-delay reports, exports.

One row is one unit sent to a call. Dates arrive as text; ``prepare``
turns them into wall-clock timestamps, and unreadable dates become NULL
rather than failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import parse_timestamp
from quarry.operators.aggregates import frequency
from quarry.operators.ordering import top
from quarry.session import fresh_name, fresh_path, read_table
from quarry.sources import files, tables

# Declared schema of the dispatch CSV: codes such as station_area and box
# stay text so their leading zeros survive.
CSV_SCHEMA = (
    "call_number BIGINT, unit_id STRING, incident_number BIGINT, call_type STRING, call_date STRING, "
    "watch_date STRING, call_final_disposition STRING, available_dttm STRING, address STRING, city STRING, "
    "zipcode INT, battalion STRING, station_area STRING, box STRING, original_priority STRING, "
    "priority STRING, final_priority INT, als_unit BOOLEAN, call_type_group STRING, num_alarms INT, "
    "unit_type STRING, unit_sequence_in_call_dispatch INT, fire_prevention_district STRING, "
    "supervisor_district STRING, neighborhood STRING, location STRING, row_id STRING, delay FLOAT"
)
DATE_FORMAT = "MM/dd/yyyy"
DATETIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
TEXT_DATES = ("call_date", "watch_date", "available_dttm")
MEDICAL = "Medical Incident"
DEFAULT_ZIPS = (94102, 94103)


def prepare(raw: DataFrame) -> DataFrame:
    """Rename ``delay`` and replace the three text dates by timestamps at the end.

    ``incident_date`` and ``on_watch_date`` come from ``MM/dd/yyyy`` (midnight),
    ``available_dt_ts`` from ``MM/dd/yyyy hh:mm:ss AM``; other text is NULL.
    """
    kept = [
        F.col(c).alias("response_delayed_in_mins" if c == "delay" else c)
        for c in raw.columns
        if c not in TEXT_DATES
    ]
    return raw.select(
        *kept,
        parse_timestamp("call_date", DATE_FORMAT).alias("incident_date"),
        parse_timestamp("watch_date", DATE_FORMAT).alias("on_watch_date"),
        parse_timestamp("available_dttm", DATETIME_FORMAT).alias("available_dt_ts"),
    )


def excluding_type(raw: DataFrame, call_type: str = MEDICAL) -> DataFrame:
    """Incident, availability text and type of dispatches of any other (non-NULL) type."""
    return raw.where(F.col("call_type") != F.lit(call_type)).select(
        "incident_number", "available_dttm", "call_type"
    )


def types(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL call types."""
    return raw.where(F.col("call_type").isNotNull()).select("call_type").distinct()


def delayed(prepared: DataFrame, minutes: float = 5) -> DataFrame:
    """Dispatches whose response delay exceeded ``minutes``."""
    return prepared.where(F.col("response_delayed_in_mins") > F.lit(minutes)).select(
        "row_id", "response_delayed_in_mins"
    )


def top_types(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent call types."""
    counts = frequency(raw.where(F.col("call_type").isNotNull()), ["call_type"], "n_calls")
    return top(counts, [F.desc("n_calls"), F.asc("call_type")], k)


def top_type_zip(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (call type, zip code) pairs."""
    counts = frequency(raw.where(F.col("call_type").isNotNull()), ["call_type", "zipcode"], "n_calls")
    return top(counts, [F.desc("n_calls"), F.asc("call_type"), F.asc_nulls_last("zipcode")], k)


def zip_neighborhoods(raw: DataFrame, zips: Sequence[int] = DEFAULT_ZIPS) -> DataFrame:
    """Distinct (neighbourhood, zip code) pairs within the listed zip codes."""
    return raw.where(F.col("zipcode").isin(list(zips))).select("neighborhood", "zipcode").distinct()


def response_summary(prepared: DataFrame) -> DataFrame:
    """Total alarms and mean, minimum and maximum response delay."""
    d = F.col("response_delayed_in_mins")
    return prepared.agg(
        F.sum("num_alarms").cast("bigint").alias("total_alarms"),
        F.avg(d.cast("double")).alias("avg_delay"),
        F.min(d).alias("min_delay"),
        F.max(d).alias("max_delay"),
    )


def years(prepared: DataFrame) -> DataFrame:
    """Distinct incident years, ascending (unparsed dates give one NULL year, first)."""
    return prepared.select(F.year("incident_date").alias("year")).distinct().orderBy(F.asc_nulls_first("year"))


def busiest_weeks(prepared: DataFrame, year: int = 2018) -> DataFrame:
    """Dispatches per ISO week of one calendar year, busiest first."""
    in_year = prepared.where(F.year("incident_date") == F.lit(year))
    counts = in_year.groupBy(F.weekofyear("incident_date").alias("week")).agg(F.count(F.lit(1)).alias("n_calls"))
    return counts.orderBy(F.desc("n_calls"), F.asc("week"))


def neighborhood_delays(prepared: DataFrame, year: int = 2018) -> DataFrame:
    """Neighbourhood and response delay of every dispatch of one year."""
    return prepared.where(F.year("incident_date") == F.lit(year)).select("neighborhood", "response_delayed_in_mins")


def neighborhood_response(prepared: DataFrame, year: int = 2018, late_minutes: float = 5) -> DataFrame:
    """Per neighbourhood: calls of one year, the median wait for the first unit, and the share of late ones.

    A call's wait is the smallest delay among its units, so repeated rows
    change nothing; calls without any delay are left out. Slowest first.
    """
    in_year = prepared.where(F.year("incident_date") == F.lit(year))
    first_unit = in_year.groupBy("call_number", "neighborhood").agg(F.min("response_delayed_in_mins").cast("double").alias("wait"))
    ranked = (
        first_unit.where(F.col("wait").isNotNull())
        .groupBy("neighborhood")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.median("wait").alias("median_response"),
            F.avg((F.col("wait") > late_minutes).cast("int")).alias("late_share"),
        )
    )
    return ranked.orderBy(F.desc("median_response"), F.asc_nulls_last("neighborhood"))


def response_by_battalion(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per battalion and incident year: dispatches, and mean, median and 90th-percentile delay.

    Percentiles are approximate (each an actual delay of the group, rank
    error at most ``n / accuracy``) and built from per-task sketches, so a
    battalion with most of the calls never gathers its delays in one place.
    Rows with an unreadable date form the NULL year.
    """
    d = F.col("response_delayed_in_mins")
    return (
        prepared.groupBy("battalion", F.year("incident_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.count(d).alias("n_delays"),
            F.avg(d.cast("double")).alias("avg_delay"),
            F.percentile_approx(d, [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "battalion",
            "year",
            "n_calls",
            "n_delays",
            "avg_delay",
            F.col("_q")[0].cast("double").alias("p50_delay"),
            F.col("_q")[1].cast("double").alias("p90_delay"),
        )
    )


# ---------------------------------------------------------------- storage jobs


def ingest(spark: SparkSession, csv_path: str, parquet_path: str, table: str) -> DataFrame:
    """Read the dispatch CSV with its declared schema, prepare it, store it as Parquet and a managed table.

    Both outputs are replaced on a rerun. Returns the managed table's rows.
    """
    prepared = prepare(files.read_csv(spark, csv_path, schema=CSV_SCHEMA, header=True))
    files.write(prepared, parquet_path, "parquet")
    tables.save_table(files.read_parquet(spark, parquet_path), table)
    return spark.table(table)


def export_formats(spark: SparkSession, prepared: DataFrame, root: str) -> DataFrame:
    """Write the rows as JSON lines, header-less CSV and Avro, read each back and count its rows."""
    counts = []
    for fmt, options in (("json", {}), ("csv", files.LOSSLESS_CSV), ("avro", {})):
        path = f"{root}/{fmt}"
        files.write(prepared, path, fmt, **options)
        if fmt == "json":
            back = files.read_json(spark, path)
        elif fmt == "csv":
            back = files.read_csv(spark, path, header=False, infer_types=False, **options)
        else:
            back = files.read_avro(spark, path)
        n_rows = back.groupBy().agg(F.count(F.lit(1)).alias("n_rows"))
        counts.append(n_rows.select(F.lit(fmt).alias("format"), "n_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- jobs over a folder of tables
# Each *_job(spark, tables_dir) loads the tables it needs from
# <tables_dir>/<table>.parquet and runs the function above of the same name
# with its default parameters; jobs that write use fresh folders below the
# shared checkpoint folder.


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "fire_calls")


def _prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare(_raw(spark, source_dir))


def prepare_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _prepared(spark, source_dir)


def excluding_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return excluding_type(_raw(spark, source_dir))


def types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return types(_raw(spark, source_dir))


def delayed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delayed(_prepared(spark, source_dir))


def top_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_types(_raw(spark, source_dir))


def top_type_zip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_type_zip(_raw(spark, source_dir))


def zip_neighborhoods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_neighborhoods(_raw(spark, source_dir))


def response_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return response_summary(_prepared(spark, source_dir))


def years_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return years(_prepared(spark, source_dir))


def neighborhood_response_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return neighborhood_response(_prepared(spark, source_dir))


def busiest_weeks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return busiest_weeks(_prepared(spark, source_dir))


def neighborhood_delays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return neighborhood_delays(_prepared(spark, source_dir))


def response_by_battalion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return response_by_battalion(_prepared(spark, source_dir))


def export_formats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_formats(spark, _prepared(spark, source_dir), fresh_path(spark, "calls_export"))


def ingest_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """``ingest`` into a fresh database and folder below the shared root."""
    database = fresh_name("calls")
    tables.create_database(spark, database, fresh_path(spark, "calls_db"))
    return ingest(spark, csv_path, fresh_path(spark, "calls_parquet"), f"{database}.fire_calls")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PREPARE_SQL = (
    "SELECT * EXCLUDE (call_date, watch_date, available_dttm, delay), delay AS response_delayed_in_mins, "
    "try_strptime(call_date, '%m/%d/%Y') AS incident_date, "
    "try_strptime(watch_date, '%m/%d/%Y') AS on_watch_date, "
    "try_strptime(available_dttm, '%m/%d/%Y %I:%M:%S %p') AS available_dt_ts FROM fire_calls"
)
_PREP = f"({PREPARE_SQL})"
EXCLUDING_TYPE_SQL = (
    "SELECT incident_number, available_dttm, call_type FROM fire_calls WHERE call_type <> 'Medical Incident'"
)
TYPES_SQL = "SELECT DISTINCT call_type FROM fire_calls WHERE call_type IS NOT NULL"
DELAYED_SQL = f"SELECT row_id, response_delayed_in_mins FROM {_PREP} WHERE response_delayed_in_mins > 5"
TOP_TYPES_SQL = (
    "SELECT call_type, count(*) AS n_calls FROM fire_calls WHERE call_type IS NOT NULL GROUP BY call_type "
    "ORDER BY n_calls DESC, call_type LIMIT 10"
)
TOP_TYPE_ZIP_SQL = (
    "SELECT call_type, zipcode, count(*) AS n_calls FROM fire_calls WHERE call_type IS NOT NULL "
    "GROUP BY ALL ORDER BY n_calls DESC, call_type, zipcode NULLS LAST LIMIT 10"
)
ZIP_NEIGHBORHOODS_SQL = "SELECT DISTINCT neighborhood, zipcode FROM fire_calls WHERE zipcode IN (94102, 94103)"
RESPONSE_SUMMARY_SQL = (
    "SELECT sum(num_alarms)::BIGINT AS total_alarms, avg(response_delayed_in_mins::DOUBLE) AS avg_delay, "
    f"min(response_delayed_in_mins) AS min_delay, max(response_delayed_in_mins) AS max_delay FROM {_PREP}"
)
YEARS_SQL = f"SELECT DISTINCT year(incident_date)::INTEGER AS year FROM {_PREP} ORDER BY year NULLS FIRST"
BUSIEST_WEEKS_SQL = (
    f"SELECT weekofyear(incident_date)::INTEGER AS week, count(*) AS n_calls FROM {_PREP} "
    "WHERE year(incident_date) = 2018 GROUP BY ALL ORDER BY n_calls DESC, week"
)
NEIGHBORHOOD_DELAYS_SQL = (
    f"SELECT neighborhood, response_delayed_in_mins FROM {_PREP} WHERE year(incident_date) = 2018"
)
EXPORT_FORMATS_SQL = (
    "SELECT f.format, (SELECT count(*) FROM fire_calls) AS n_rows FROM (VALUES ('json'), ('csv'), ('avro')) f(format)"
)
NEIGHBORHOOD_RESPONSE_SQL = (
    f"WITH c AS (SELECT call_number, neighborhood, min(response_delayed_in_mins)::DOUBLE AS wait FROM {_PREP} "
    "WHERE year(incident_date) = 2018 GROUP BY call_number, neighborhood) "
    "SELECT neighborhood, count(*) AS n_calls, median(wait) AS median_response, avg((wait > 5)::INTEGER) AS late_share "
    "FROM c WHERE wait IS NOT NULL GROUP BY neighborhood ORDER BY median_response DESC, neighborhood NULLS LAST"
)
