"""Graphs whose links lie in a DataFrame: connected components and shortest ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def _hang(links: DataFrame) -> DataFrame:
    """Link every node of ``links`` (a, b) to the least node that its a-side node is linked to."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """For links between the nodes ``a`` and ``b``: a row (node, root) for every node that isn't its component's least.

    Alternates two steps until nothing changes: hang each node's larger
    neighbours on the least of its neighbours, then each node and its smaller
    neighbours. Every round is written to the shared folder. The number of
    links never grows, and no group of neighbours is gathered in one row.
    """
    links = stored(links.filter("a != b").select("a", "b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _hang(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        hung = _hang(down)
        small = hung.select("a", "low").union(hung.select("b", "low")).toDF("a", "b").filter("a != b").distinct()
        links = stored(small, "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.toDF("node", "root")
        state = now


def shortest_ways(legs: DataFrame) -> DataFrame:
    """The shortest way between any two different places that the ``legs`` (origin, destination, length) connect.

    Legs have a direction and a length above 0. Returns ``origin, destination,
    length, n_legs, route``: of the shortest ways one with the fewest legs, its
    places in order. Each step adds one leg to the ways that the step before found
    or shortened, and ends when none is left. Every step is written to the shared folder.
    """
    legs = stored(legs.groupBy("origin", "destination").agg(F.min("length").alias("length")).where("origin != destination"), "legs")
    start = F.struct("length", F.lit(1).alias("n_legs"), F.array("origin", "destination").alias("route"))
    best = new = stored(legs.select("origin", "destination", start.alias("way")), "ways")
    steps = legs.select(F.col("origin").alias("destination"), F.col("destination").alias("next"), F.col("length").alias("more"))
    while not new.isEmpty():
        way = F.struct((F.col("way.length") + F.col("more")).alias("length"), (F.col("way.n_legs") + 1).alias("n_legs"), F.concat("way.route", F.array("next")).alias("route"))
        longer = new.join(steps, "destination").where("next != origin").select("origin", F.col("next").alias("destination"), way.alias("way"))
        found = longer.groupBy("origin", "destination").agg(F.min("way").alias("way"))
        both = best.select("*", F.lit(False).alias("is_new")).union(found.select("*", F.lit(True)))
        # Of equal ways the known one counts, as false comes first.
        order = F.struct("way.length", "way.n_legs", "is_new")
        best = stored(both.groupBy("origin", "destination").agg(F.min_by("way", order).alias("way"), F.min_by("is_new", order).alias("is_new")), "ways")
        new, best = best.where("is_new").drop("is_new"), best.drop("is_new")
    return best.select("origin", "destination", "way.*")
