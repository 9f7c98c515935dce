"""Probe health, alert episodes and forecast accuracy on hand-built rows."""

import datetime as dt

import pytest

from terroir.operators.forecast import forecast_accuracy
from terroir.operators.insights import alert_episodes
from terroir.operators.probes import probe_health
from terroir.schemas import READINGS_SCHEMA

DAY = dt.date(2024, 1, 1)


def _reading(time, site, probe):
    return (time, "s", site, time, probe, "m", "1", "%VWC", "Feature")


def test_probe_health_counts_slots_and_outages(spark):
    # Made-up uploads of a site that logs every six hours: slots 0 to 3 of a day.
    rows = [_reading(f"2024-01-01T{h:02}:00:00", "A", "p1") for h in (0, 6, 12, 18)]
    rows += [_reading("2024-01-01T06:00:00", "A", "p2")] * 2  # a copy; slots 0, 2 and 3 are silent
    rows += [_reading(f"2024-01-03T{h:02}:00:00", "A", "p2") for h in (0, 18)]
    rows += [_reading("2024-01-02T00:00:00", "B", "p3")]  # a single instant has no interval
    rows += [_reading("2024-01-02T00:00:00", "A", None), _reading("yesterday", "A", "p1")]
    got = {(r["probe_id"], r["date"].day): tuple(r)[3:] for r in probe_health(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()}
    assert got == {
        ("p1", 1): (21600.0, 4, 4, 0),
        ("p1", 2): (21600.0, 4, 0, 1),
        ("p1", 3): (21600.0, 4, 0, 1),
        ("p2", 1): (21600.0, 4, 1, 2),
        ("p2", 2): (21600.0, 4, 0, 1),
        ("p2", 3): (21600.0, 4, 2, 1),
    }


def test_probe_health_takes_the_shortest_of_equally_frequent_gaps(spark):
    rows = [_reading(f"2024-01-01T{t}:00", "A", "p") for t in ("00:00", "01:00", "03:00")]
    row = probe_health(spark.createDataFrame(rows, READINGS_SCHEMA)).first()
    assert (row["interval_seconds"], row["n_expected"], row["n_received"], row["n_outages"]) == (3600.0, 24, 3, 2)


def test_alert_episodes_end_at_the_next_quiet_instant(spark):
    # Moisture below 20 needs water; an index above 0.4 is stress.
    def row(hour, moisture, index=0.1, probe="p"):
        return ("A", probe, f"2024-01-01T{hour:02}:00:00+11:00", moisture, index)

    rows = [row(1, 5.0), row(2, 6.0), row(2, 6.0), row(3, 30.0), row(4, 5.0, 0.9), row(5, None, 0.9), row(1, 30.0, 0.1, "q")]
    schema = "site_id string, probe_id string, local_time string, soil_moisture_content double, water_stress_index double"
    got = {
        (r["rule"], r["started_at"].hour): (r["last_at"].hour, r["ended_at"] and r["ended_at"].hour, r["n_instants"])
        for r in alert_episodes(spark.createDataFrame(rows, schema)).collect()
    }
    assert got == {
        ("irrigate_now", 1): (2, 3, 2),
        ("irrigate_now", 4): (4, None, 1),
        ("water_stress", 4): (4, None, 1),
    }


def test_forecast_accuracy_compares_known_days_of_the_last_week(spark):
    # A steady weekly pattern is forecast exactly; the last week is 2 higher on one day and lacks another.
    week = [10.0, 11.0, 12.0, 13.0, 12.0, 11.0, 10.0]
    days = [(DAY + dt.timedelta(days=i), week[i % 7]) for i in range(28)]
    days[24] = (days[24][0], week[3] + 2.0)
    days[25] = (days[25][0], None)
    rows = [("A", *day) for day in days] + [("B", *day) for day in days[:20]]
    got = forecast_accuracy(spark.createDataFrame(rows, "site_id string, date date, mean_moisture double")).collect()
    assert [r["site_id"] for r in got] == ["A"]
    assert got[0]["n_days"] == 6
    assert got[0]["mae"] == pytest.approx(2 / 6)
    assert got[0]["rmse"] == pytest.approx((4 / 6) ** 0.5)
    assert got[0]["naive_mae"] == pytest.approx(2 / 6)
