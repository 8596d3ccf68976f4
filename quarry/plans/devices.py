"""Device telemetry: threshold alerts, country averages and typed ingestion of JSON readings.

Readings carry ``c02_level`` (spelt with a zero) in ppm, temperature,
humidity, battery level and an epoch-millisecond ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.aggregates import average_all
from quarry.operators.records import check_schema, conform, filter_map
from quarry.session import fresh_path, read_table
from quarry.sources import files

# The device reading record type, fields in record order.
SCHEMA = T.StructType(
    [
        T.StructField("battery_level", T.LongType()),
        T.StructField("c02_level", T.LongType()),
        T.StructField("cca2", T.StringType()),
        T.StructField("cca3", T.StringType()),
        T.StructField("cn", T.StringType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("humidity", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("lcd", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("scale", T.StringType()),
        T.StructField("temp", T.LongType()),
        T.StructField("timestamp", T.LongType()),
    ]
)
# The narrower record of a warm reading.
TEMPERATURE_SCHEMA = T.StructType(
    [
        T.StructField("temp", T.LongType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("cca3", T.StringType()),
    ]
)


def readings(df: DataFrame) -> DataFrame:
    """Bind a table of readings to the record type (column order and types)."""
    return conform(df, SCHEMA)


def hot_humid(df: DataFrame, temp: int = 30, humidity: int = 70) -> DataFrame:
    """Readings both hotter than ``temp`` and more humid than ``humidity``."""
    return readings(df).where((F.col("temp") > F.lit(temp)) & (F.col("humidity") > F.lit(humidity)))


def low_battery(df: DataFrame, below: int = 8) -> DataFrame:
    """Battery, CO2 and name of readings with battery below ``below``, lowest CO2 first.

    Ties on CO2 and name are broken by battery level, so the order is total.
    """
    return (
        df.where(F.col("battery_level") < F.lit(below))
        .select("battery_level", "c02_level", "device_name")
        .orderBy(F.asc("c02_level"), F.asc("device_name"), F.asc("battery_level"))
    )


def co2_countries(df: DataFrame, above: int = 1300) -> DataFrame:
    """Mean of every numeric field per country over readings with CO2 above ``above``."""
    high = readings(df).where(F.col("c02_level") > F.lit(above))
    return average_all(high, ["cn"]).orderBy(F.desc_nulls_last("avg_c02_level"))


def ranges(df: DataFrame) -> DataFrame:
    """Smallest and largest temperature, humidity, CO2 and battery level."""
    out = []
    for c in ("temp", "humidity", "c02_level", "battery_level"):
        out += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*out)


def country_climate(df: DataFrame, temp: int = 25, humidity: int = 75) -> DataFrame:
    """Country means of CO2, temperature and humidity over hot and very humid readings."""
    rows = df.where((F.col("temp") > F.lit(temp)) & (F.col("humidity") > F.lit(humidity)))
    means = rows.groupBy("cn").agg(
        F.avg("c02_level").alias("avg_c02_level"),
        F.avg("temp").alias("avg_temp"),
        F.avg("humidity").alias("avg_humidity"),
    )
    return means.orderBy(F.desc("avg_c02_level"), F.desc("avg_temp"), F.desc("avg_humidity"))


def warm_records(df: DataFrame, temp: int = 25) -> DataFrame:
    """Warm readings mapped to the (temp, device_name, device_id, cca3) record."""
    return filter_map(df, F.col("temp") > F.lit(temp), TEMPERATURE_SCHEMA)


# ---------------------------------------------------------------- ingestion


def read_readings(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON-lines readings bound to the record type, failing early on a missing or mistyped field.

    The field check runs on the driver against the schema Spark infers
    from (a sample of) the files, before any row is produced. The rows are
    then read with the declared schema in fail-fast mode, so a value that
    does not fit its field, even outside the sample, fails the job instead
    of turning into NULL.
    """
    inferred = spark.read.option("samplingRatio", sampling_ratio).json(path).schema
    check_schema(inferred, SCHEMA)
    return files.read_json(spark, path, schema=SCHEMA, strict=True)


def ingest(spark: SparkSession, json_path: str, out_path: str) -> DataFrame:
    """Typed readings from JSON lines, stored as Parquet (replacing earlier output); returns them."""
    files.write(read_readings(spark, json_path), out_path, "parquet")
    return files.read_parquet(spark, out_path)


# ---------------------------------------------------------------- jobs over a folder of tables
# Each *_job(spark, tables_dir) loads the tables it needs from
# <tables_dir>/<table>.parquet and runs the function above of the same name
# with its default parameters; jobs that write use fresh folders below the
# shared checkpoint folder.


def _devices(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "device_readings")


def hot_humid_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hot_humid(_devices(spark, source_dir))


def low_battery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return low_battery(_devices(spark, source_dir))


def co2_countries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return co2_countries(_devices(spark, source_dir))


def ranges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ranges(_devices(spark, source_dir))


def country_climate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_climate(_devices(spark, source_dir))


def warm_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return warm_records(_devices(spark, source_dir))


def ingest_from_json(spark: SparkSession, json_path: str) -> DataFrame:
    """``ingest`` into a fresh folder below the shared root."""
    return ingest(spark, json_path, fresh_path(spark, "devices"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FIELDS = ", ".join(f.name for f in SCHEMA.fields)
HOT_HUMID_SQL = f"SELECT {_FIELDS} FROM device_readings WHERE temp > 30 AND humidity > 70"
LOW_BATTERY_SQL = (
    "SELECT battery_level, c02_level, device_name FROM device_readings WHERE battery_level < 8 "
    "ORDER BY c02_level, device_name, battery_level"
)
CO2_COUNTRIES_SQL = (
    "SELECT cn, "
    + ", ".join(
        f"avg({c})::DOUBLE AS avg_{c}"
        for c in ("battery_level", "c02_level", "device_id", "humidity", "latitude", "longitude", "temp", "timestamp")
    )
    + " FROM device_readings WHERE c02_level > 1300 GROUP BY cn ORDER BY avg_c02_level DESC"
)
RANGES_SQL = "SELECT " + ", ".join(
    f"min({c}) AS min_{c}, max({c}) AS max_{c}" for c in ("temp", "humidity", "c02_level", "battery_level")
) + " FROM device_readings"
COUNTRY_CLIMATE_SQL = (
    "SELECT cn, avg(c02_level) AS avg_c02_level, avg(temp) AS avg_temp, avg(humidity) AS avg_humidity "
    "FROM device_readings WHERE temp > 25 AND humidity > 75 GROUP BY cn "
    "ORDER BY avg_c02_level DESC, avg_temp DESC, avg_humidity DESC"
)
WARM_RECORDS_SQL = "SELECT temp, device_name, device_id, cca3 FROM device_readings WHERE temp > 25"
INGEST_SQL = f"SELECT {_FIELDS} FROM device_readings"
