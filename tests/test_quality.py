"""The data-quality reports on hand-built rows."""

import datetime as dt

import pytest

from terroir.operators.envelope import flatten_envelope
from terroir.operators.quality import late_messages, reading_quality
from terroir.schemas import MESSAGES_SCHEMA, READINGS_SCHEMA
from tests.messages import envelope


def test_reading_quality_counts_each_reason(spark):
    # Made-up readings: a copy, a fault code, a bad value, a bad unit, a bad time.
    rows = [
        ("2024-01-01T10:00:00+11:00", "s", "A", "1", "p", "m", "20.5", "%VWC", "Feature"),
        ("2024-01-01T10:00:00+11:00", "s", "A", "1", "p", "m", "20.5", "%VWC", "Feature"),
        ("2024-01-01T11:00:00+11:00", "s", "A", "2", "p", "m", "-9999", "%VWC", "Feature"),
        ("2024-01-01T12:00:00+11:00", "s", "A", "3", "p", "m", "n/a", "%VWC", "Feature"),
        ("2024-01-01T13:00:00+11:00", "s", "A", "4", "p", "m", "300", "kPa", "Feature"),
        ("2024-01-01T14:00:00+11:00", "s", "A", "5", "p", "m", "150", "μS/cm", "Feature"),
        ("01/01/2024 10:00", "s", "A", "6", "p", "m", "21", "%VWC", "Feature"),
    ]
    got = {r["date"]: r.asDict() for r in reading_quality(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()}
    day = got["2024-01-01"]
    assert (day["n_readings"], day["n_repeated"], day["n_not_numeric"], day["n_fault_code"]) == (6, 1, 1, 1)
    assert (day["n_unit_not_allowed"], day["n_usable"]) == (1, 3)
    assert got[None]["n_readings"] == 1 and got[None]["n_usable"] == 0


def test_late_messages_measures_delay_from_the_reading_instant(spark):
    # Made-up deliveries: on time, two hours late, three days late, and no offset.
    at = dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
    cases = [
        (at + dt.timedelta(minutes=5), "2024-01-01T11:00:00+11:00"),
        (at + dt.timedelta(hours=2), "2024-01-01T11:00:00+11:00"),
        (at + dt.timedelta(days=3), "2024-01-01T00:00:00Z"),
        (at, "2024-01-01 10:00:00"),
    ]
    values = [(t, "topic", envelope(f"m{i}", "A", "p", "2024-01-01", "%VWC", "1", local_time=lt))
              for i, (t, lt) in enumerate(cases)]
    msgs = spark.createDataFrame(values, MESSAGES_SCHEMA)
    row = late_messages(flatten_envelope(msgs)).collect()[0]
    assert (row["n_messages"], row["n_without_offset"], row["n_late"], row["n_beyond_watermark"]) == (4, 1, 2, 1)
    assert row["max_delay_hours"] == pytest.approx(72.0)
