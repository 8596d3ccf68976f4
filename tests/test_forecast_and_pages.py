"""The delay forecast's loss on later months, and page-to-page moves against SQL and small cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import forecast
from quarry.session import read_table
from tests.support import SF_DIR

RULES = {
    "as it is": "delay",
    "by origin and hour": "if(origin = 'ATL' or substring(date, 5, 2) in ('08', '17'), 90, 60)",
    "by destination": "if(destination in ('ORD', 'SFO'), 61, -5)",
}


@pytest.mark.parametrize("rule", RULES)
def test_forecasts_beat_the_average(spark, scratch, rule):
    flights = read_table(spark, SF_DIR, "flight_delays").withColumn("delay", F.expr(RULES[rule]))
    assert forecast.learn(flights, scratch + "/model")
    told = forecast.forecast(flights, scratch + "/model")
    rows = [(r.delay > 60, r.p_late) for r in told.collect() if r.delay is not None]
    known = [r.delay > 60 for r in flights.where("substring(date, 1, 2) between '01' and '09' and length(date) = 8 and delay is not null").collect()]
    share = sum(known) / len(known)
    loss = lambda p: sum(-math.log(p(x) if late else 1 - p(x)) for late, x in rows) / len(rows)
    assert len(known) > 5000 and loss(lambda p: p) <= 0.01 + (1.05 if rule == "as it is" else 0.5) * loss(lambda p: share)


def test_forecast_of_unknown_places(spark, scratch):
    rows = [("01020800", 90, None, "A", "B"), ("02030900", 0, 100, "A", ""), ("10020800", None, None, "new", "B"), ("10020800", None, None, "new", "B"), ("broken", 5, 1, "A", "B")]
    flights = spark.createDataFrame(rows, "date string, delay int, distance int, origin string, destination string")
    assert forecast.learn(flights, scratch + "/model")
    told = forecast.forecast(flights, scratch + "/model").collect()
    assert len(told) == 2 and all(0 < r.p_late < 1 and r.origin == "new" and r.delay is None for r in told)
    assert not forecast.learn(flights.where("delay is null"), scratch + "/none")
