"""Made-up sensor messages for tests: hand-picked readings and weather."""

from __future__ import annotations

import datetime as dt
import json

from terroir.schemas import MESSAGES_SCHEMA

WEATHER = {
    # date: (mean temperature, precipitation, ET0); 2024-01-03 has no weather
    "2024-01-01": (20.0, 2.0, 4.0),
    "2024-01-02": (10.0, 0.0, 3.0),
    "2024-01-04": (15.5, 1.5, 5.0),
}

# id, site, probe, date, unit, value (made up; r7 writes micro with Greek mu)
GOLDEN = [
    ("r1", "A", "p1", "2024-01-01", "%VWC", "40"),
    ("r2", "A", "p2", "2024-01-01", "°C", "20"),
    ("r3", "A", "p3", "2024-01-01", "µS/cm", "300"),
    ("r4", "A", "p1", "2024-01-02", "%VWC", "37.5"),
    ("r5", "A", "p1", "2024-01-03", "%VWC", "12.5"),
    ("r6", "A", "p1", "2024-01-04", "%VWC", "10"),
    ("r7", "B", "p4", "2024-01-01", "μS/cm", "150"),
    ("r8", "B", "p5", "2024-01-02", "%VWC", "n/a"),
    ("r9", "B", "p5", "2024-01-04", "%VWC", "45"),
]


def weather_body(date: str) -> dict | None:
    if date not in WEATHER:
        return None
    t, p, e = WEATHER[date]
    return {
        "latitude": -37.8, "longitude": 144.9, "generationtime_ms": 0.5, "utc_offset_seconds": 0,
        "timezone": "GMT", "timezone_abbreviation": "GMT", "elevation": 20.0,
        "daily_units": {"time": "iso8601", "temperature_2m_mean": "°C", "precipitation_sum": "mm",
                        "et0_fao_evapotranspiration": "mm"},
        "daily": {"time": [date], "weather_code": [61], "temperature_2m_mean": [t], "precipitation_sum": [p],
                  "et0_fao_evapotranspiration": [e]},
    }


def envelope(rid, site, probe, date, unit, value, local_time=None, weather=True) -> str:
    lt = local_time or f"{date}T00:30:00+11:00"
    sensor = {"local_time": lt, "site_name": f"site-{site}", "site_id": site, "id": rid, "probe_id": probe,
              "probe_measure": "Soil", "soil_value": value, "unit": unit, "json_featuretype": "Feature",
              "date": date, "time": "00:30:00"}
    return json.dumps({"sensor_data": sensor, "weather_data": weather_body(date) if weather else None})


def messages_frame(spark, values):
    t0 = dt.datetime(2024, 1, 5, 0, 0, 0)
    rows = [(t0 + dt.timedelta(seconds=i), "farm/soil/readings", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def golden_messages(spark):
    return messages_frame(spark, [envelope(*g) for g in GOLDEN])
