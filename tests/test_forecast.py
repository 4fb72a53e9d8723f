"""The forecast of the next minute: what it covers, what it may know, and how close it comes."""

import os
from collections import Counter
from math import log1p, sqrt

import pytest

from eventide.plans import catalog
from eventide.plans.forecast import DAY, burst_forecast

from .helpers import events


def forecasts(df):
    return {(r.window_start, r.type): (r.cnt, r.forecast) for r in df.collect()}


def growing(start, minutes, kind):
    """One event more in every minute of a stretch."""
    return [(start + 60 * m, kind) for m in range(minutes) for _ in range(m)]


def test_forecast_covers_busy_types_and_quiet_minutes(spark):
    rows = growing(7200, 20, "RT") + growing(7200, 20, None) + growing(DAY + 600, 10, "RT")
    rows += [(5, "MT")] * 100 + [(DAY + 5, "MT")] * 200 + [(2 * DAY, "RT"), (-1, "RT"), (None, "RT")]
    found = forecasts(burst_forecast(events(spark, rows), 0))
    assert found.keys() == {(s, kind) for s in range(DAY, 2 * DAY, 60) for kind in ("RT", None)}
    counts = {at: cnt for at, (cnt, _) in found.items() if cnt}
    assert counts == {(DAY + 600 + 60 * m, "RT"): m for m in range(1, 10)}
    assert min(expected for _, expected in found.values()) >= 0


def test_forecast_does_not_know_the_future(spark):
    start = DAY + 1200
    past = growing(7200, 30, "RT") + growing(DAY + 300, 15, "RT")
    quiet = forecasts(burst_forecast(events(spark, past), 0))
    loud = forecasts(burst_forecast(events(spark, past + [(start, "RT")] * 500), 0))
    assert all(loud[at][1] == pytest.approx(quiet[at][1], abs=1e-9) for at in quiet if at[0] <= start)
    assert loud[start + 60, "RT"][1] > quiet[start + 60, "RT"][1]


def test_no_busy_type(spark):
    assert burst_forecast(events(spark, [(5, "RT")]), 0).collect() == []


@pytest.mark.slow
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_minute_before(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    found = forecasts(catalog.burst_forecast(spark, path))
    counts = Counter({(r.window_start, r.type): r.cnt for r in catalog.tumbling_counts(spark, path).collect()})
    assert all(cnt == counts[at] for at, (cnt, _) in found.items())

    def error(guess):
        return sqrt(sum((log1p(guess(at)) - log1p(cnt)) ** 2 for at, (cnt, _) in found.items()) / len(found))

    assert error(lambda at: found[at][1]) < 0.95 * error(lambda at: counts[at[0] - 60, at[1]])
