"""CO2 alarms from a stream: reference SQL, late readings and restarts."""

from __future__ import annotations

import random

import pytest

from quarry.plans.devices import SCHEMA
from quarry.streaming import devices
from tests.support import ODD_DIR, SMALL_DIR, assert_same_rows, duck_over, spark_rows


@pytest.mark.parametrize("folder", [ODD_DIR, SMALL_DIR])
def test_alarms_match_sql(spark, folder):
    assert_same_rows(devices.alarms_job(spark, folder), duck_over(folder), devices.ALARMS_SQL)


def plain_alarms(readings):
    highest = {}
    for device, t, level in readings:
        highest[device, t] = max(level, highest.get((device, t), level))
    found, opened = [], {}
    for (device, t), level in sorted(highest.items()):
        if device not in opened and level > 1400:
            opened[device] = [device, t, None, 0, level]
        elif device in opened and level < 1000:
            found.append((*opened[device][:2], t, *opened.pop(device)[3:]))
        if device in opened:
            opened[device][3] += 1
            opened[device][4] = max(opened[device][4], level)
    return sorted([*found, *map(tuple, opened.values())])


def test_late_readings_correct_alarms_across_restarts(spark, scratch):
    """Readings of a few made-up devices over several days, in any order, in three runs."""
    draw = random.Random(4)
    readings = [(draw.randrange(3), draw.randrange(40) * 10_000_000, draw.choice([900, 1000, 1200, 1400, 1500, 1599])) for _ in range(150)]
    readings += [(7, 5, 1500)]
    extra = [f for f in SCHEMA.names if f not in ("device_id", "timestamp", "c02_level")]
    for run in range(3):
        part = readings[run::3] + ([(7, 4, 1500), (7, 5, 1300)] if run == 2 else [])
        df = spark.createDataFrame(part, "device_id bigint, timestamp bigint, c02_level bigint")
        df.selectExpr("*", *(f"cast(null as {SCHEMA[c].dataType.simpleString()}) as {c}" for c in extra)).write.mode("append").parquet(scratch + "/in")
        got = devices.stream_alarms(spark, scratch + "/in", scratch + "/out", scratch + "/checkpoint")
    assert sorted(spark_rows(got)) == plain_alarms([*readings, (7, 4, 1500), (7, 5, 1300)])
