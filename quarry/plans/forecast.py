"""Forecasts how likely a flight is to be late, from the flights of earlier months."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import parse_yearless
from quarry.session import fresh_path, read_table

#: What a forecast is made from; each value has a weight of its own.
FEATURES = ("leaves", "arrives", "hour", "far")
LATE_MINUTES = 60
#: Strength of the ridge that keeps rare values near the average.
RIDGE = 1e-5


def _described(flights: DataFrame) -> DataFrame:
    """``flights`` with a ``when`` and the features, all texts; a missing distance is a value of its own."""
    when = parse_yearless("date", "MMddHHmm", 2024, digits=8)
    described = flights.withColumn("when", when).where("when is not null")
    return described.withColumns({
        # An airport's code may be empty, which is no name for a category.
        "leaves": F.concat(F.lit("from "), "origin"),
        "arrives": F.concat(F.lit("to "), "destination"),
        "hour": F.hour("when").cast("string"),
        "far": F.coalesce(F.floor(F.col("distance") / 250).cast("string"), F.lit("unknown")),
    })


def learn(flights: DataFrame, path: str, last_month: int = 9) -> bool:
    """Learn from all flights up to ``last_month`` that have a delay, and store the model at ``path``.

    Returns whether there was anything to learn from. With only late or only
    punctual flights, the model still gives the other outcome a small chance.
    """
    known = _described(flights).where((F.month("when") <= last_month) & F.col("delay").isNotNull())
    known = known.select(*FEATURES, (F.col("delay") > LATE_MINUTES).cast("double").alias("late"))
    sizes = known.groupBy("late").count().collect()
    if not sizes:
        return False
    # One made-up flight of either outcome, from nowhere in particular, so that neither is impossible.
    apart = flights.sparkSession.createDataFrame([("none",) * len(FEATURES) + (late,) for late in (0.0, 1.0)], known.schema)
    indexed = StringIndexer(inputCols=[*FEATURES], outputCols=[f"{c}_no" for c in FEATURES], handleInvalid="keep")
    coded = OneHotEncoder(inputCols=indexed.getOutputCols(), outputCols=[f"{c}_code" for c in FEATURES], dropLast=False)
    joined = VectorAssembler(inputCols=coded.getOutputCols(), outputCol="features")
    model = LogisticRegression(labelCol="late", regParam=RIDGE, standardization=False, maxIter=100)
    Pipeline(stages=[indexed, coded, joined, model]).fit(known.union(apart)).write().overwrite().save(path)
    return True


def forecast(flights: DataFrame, path: str, last_month: int = 9) -> DataFrame:
    """Every flight after ``last_month`` with ``p_late``, its chance of more than an hour's delay by the model at ``path``.

    Its own delay is not used. Airports that the model has not seen get the weight of none.
    """
    later = _described(flights).where(F.month("when") > last_month)
    chance = vector_to_array("probability")[1]
    told = PipelineModel.load(path).transform(later)
    return told.select("date", "origin", "destination", "distance", "delay", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance)).alias("p_late"))


def delay_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, path = read_table(spark, source_dir, "flight_delays"), fresh_path(spark, "delay_model")
    if learn(flights, path):
        return forecast(flights, path)
    later = _described(flights).where(F.month("when") > 9)
    return later.select("date", "origin", "destination", "distance", "delay", F.lit(None).cast("double").alias("p_late"))
