"""Standard names for cities that dispatches spell several ways."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graphs import components
from quarry.session import fresh_path, read_table, stored
from quarry.sources import files

#: Abbreviations, as plain forms, and what they stand for.
ALIASES = {"pa": "port alder"}
#: Names of so many characters are alike if so many edits turn one into the other.
LEAST_LENGTH, EDITS = 8, 2


def _similar(names: DataFrame) -> DataFrame:
    """Pairs (a, b) of different ``name`` values that at most two edits turn into each other.

    A name is cut into three pieces. Two edits leave one of them as it is, and
    move it by two places at most. So only names are compared that share such a piece.
    """
    pieces, size = EDITS + 1, F.length("name")
    long = names.where(size >= LEAST_LENGTH)

    def piece(length: F.Column, i: int, shift: int) -> F.Column:
        start = i * F.floor(length / pieces) + shift + 1
        width = F.floor(length / pieces) if i < EDITS else length - EDITS * F.floor(length / pieces)
        return F.when(start > 0, F.struct(length.alias("length"), F.lit(i).alias("i"), F.substring("name", start, width).alias("text")))

    own = long.select(F.col("name").alias("a"), F.explode(F.array(*(piece(size, i, 0) for i in range(pieces)))).alias("piece"))
    # The shorter name, or either of two as long, is found by what the longer one holds near the same place.
    held = F.array(*(piece(size - less, i, shift) for less in range(EDITS + 1) for i in range(pieces) for shift in range(-EDITS, EDITS + 1)))
    others = long.select(F.col("name").alias("b"), F.explode(F.array_distinct(F.array_compact(held))).alias("piece"))
    pairs = own.join(others, "piece").where("a != b").select("a", "b").distinct()
    return pairs.where(F.levenshtein("a", "b") <= EDITS)


def standard_cities(calls: DataFrame, aliases: Mapping[str, str] = ALIASES) -> DataFrame:
    """For each spelling of a ``city``: its rows, and the most frequent spelling of the same city.

    Spellings are the same city if they differ only in case and spaces, if
    ``aliases`` says so, or if long names differ by up to two characters; also
    through other spellings. Of equally frequent ones the smallest is standard.
    """
    plain = F.trim(F.regexp_replace(F.lower("city"), " +", " "))
    meant = F.coalesce(*(F.when(plain == short, long) for short, long in aliases.items()), plain)
    spelt = stored(calls.where("city is not null").groupBy("city").agg(F.count("*").alias("n_rows")).withColumn("name", meant), "spellings")
    groups = components(_similar(spelt.select("name").distinct())).withColumnRenamed("node", "name")
    rooted = spelt.join(groups, "name", "left").withColumn("root", F.coalesce("root", "name"))
    best = rooted.groupBy("root").agg(F.min(F.struct(-F.col("n_rows"), "city"))["city"].alias("standard_city"))
    return rooted.join(best, "root").select("city", "standard_city", "n_rows")


def standardise(spark: SparkSession, calls: DataFrame, path: str, aliases: Mapping[str, str] = ALIASES) -> DataFrame:
    """Store every dispatch with its ``standard_city`` at ``path``, NULL without a city; returns the spellings."""
    names = stored(standard_cities(calls, aliases), "cities")
    files.write(calls.join(names.select("city", "standard_city"), "city", "left").select(*calls.columns, "standard_city"), path)
    return names


def standard_cities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return standardise(spark, read_table(spark, source_dir, "fire_calls"), fresh_path(spark, "calls_with_cities"))
