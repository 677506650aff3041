"""Temperature anomalies and trends against plain Python, on made-up readings."""

from __future__ import annotations

import datetime
import statistics

import numpy as np

from emberline.plans.weather import station_temperature_anomalies, station_temperature_trends
from emberline.sources.tables import WEATHER_SCHEMA


def _observations(spark, readings):
    rows = [(station, day, element, value, None, None, "7", None) for station, day, element, value in readings]
    return spark.createDataFrame(rows, WEATHER_SCHEMA)


def _day(year, month, day):
    return f"{year}{month:02d}{day:02d}"


def _readings():
    rng = np.random.default_rng(6)
    days = [_day(y, 1, d) for y in (2020, 2021) for d in range(1, 21)]
    found = [("VARIED", d, "TMAX", str(int(rng.integers(0, 40)))) for d in days] + [("VARIED", _day(2021, 1, 25), "TMAX", "400")]
    found += [("LEVEL", d, "TMAX", "50") for d in days]  # no spread
    found += [("SHORT", d, "TMIN", "10") for d in days[:28]] + [("SHORT", _day(2022, 1, 1), "TMIN", "-900")]  # 29 days
    found += [("VARIED", days[0], "TMAX", v) for v in ("-9999", "x", "1.5", "")] + [("VARIED", "20210230", "TMAX", "9999")]
    return found + found[:30]


def _daily(readings):
    days = {}
    for station, day, element, value in readings:
        try:
            date = datetime.datetime.strptime(day, "%Y%m%d").date()
            tenths = int(value)
        except ValueError:
            continue
        if tenths != -9999:
            pick = min if element == "TMIN" else max
            days[station, element, date] = pick(days.get((station, element, date), tenths), tenths)
    return {key: v * 0.1 * 1.8 + 32 for key, v in days.items()}


def test_anomalies(spark):
    days, want = _daily(_readings()), {}
    for (station, element, date), temp in days.items():
        group = [t for (s, e, d), t in days.items() if (s, e, d.month) == (station, element, date.month)]
        spread = statistics.pstdev(group)
        if len(group) >= 30 and spread > 0 and abs(temp - statistics.mean(group)) > 3 * spread:
            want[station, date] = (temp - statistics.mean(group)) / spread
    got = {(r.station_id, r.obs_date): r.deviation for r in station_temperature_anomalies(_observations(spark, _readings())).collect()}
    assert list(want) == [("VARIED", datetime.date(2021, 1, 25))] and got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_trends(spark):
    days = _daily(_readings())
    for r in station_temperature_trends(_observations(spark, _readings())).collect():
        own = {d: t for (s, e, d), t in days.items() if (s, e) == (r.station_id, r.element)}
        x = np.array([d.toordinal() for d in own], dtype=float)
        y = np.array(list(own.values())) - statistics.mean(own.values())  # all of one month
        slope, shift = np.polyfit(x - x.mean(), y, 1)
        error = np.sqrt(((y - shift - slope * (x - x.mean())) ** 2).sum() / (len(x) - 2) / ((x - x.mean()) ** 2).sum())
        assert r.days == len(own) and abs(r.trend - slope * 3652.5) < 1e-5 and abs(r.std_error - error * 3652.5) < 1e-5
    assert station_temperature_trends(_observations(spark, [])).collect() == []
