"""Access-log parsing and reports: edge cases, reference SQL on odd tables, sessions, estimates."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from quarry.operators.sessions import sessionize
from tests.support import  normalise, spark_rows


def brute_sessions(events, gap):
    out = []
    by_key = {}
    for k, ts in events:
        if ts is not None:
            by_key.setdefault(k, []).append(ts)
    for k, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for ts in times[1:]:
            if (ts - prev).total_seconds() > gap:
                out.append((k, start, prev, n))
                start, n = ts, 0
            prev = ts
            n += 1
        out.append((k, start, prev, n))
    return out


@pytest.mark.parametrize("gap_seconds", [0, 60, 1800, 7200])
def test_sessions_match_single_pass(spark, gap_seconds):
    rng = random.Random(7)
    base = datetime(2024, 7, 1)
    events = []
    # One hot host holding most rows, with exact repeats and gaps on both sides of the limit.
    t = base
    for _ in range(3000):
        t += timedelta(seconds=rng.choice([0, 1, 30, 600, 1800, 1801, 4000]))
        events.append(("hot", t))
    for h in range(40):
        t = base + timedelta(hours=h)
        for _ in range(rng.randint(1, 15)):
            t += timedelta(seconds=rng.choice([5, 1799, 1800, 1801, 9000]))
            events.append((f"h{h}", t))
    events += [("h0", None), ("", base), ("", base)]
    rng.shuffle(events)
    df = spark.createDataFrame(events, "host string, date timestamp")
    got = spark_rows(sessionize(df, "host", "date", gap_seconds))
    assert normalise(got) == normalise(brute_sessions(events, gap_seconds))
