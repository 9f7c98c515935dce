"""Parsing of times, numbers, dates and envelopes, including malformed input."""

import datetime as dt

from pyspark.sql import functions as F

from terroir.functions.parsing import calendar_date, local_time_parts, numeric_value
from terroir.operators.envelope import daily_scalars, flatten_envelope, parse_envelope
from tests.messages import envelope, messages_frame


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_numeric_value(spark):
    values = [" 23.4 ", "16,5", "n/a", "", "NaN", "-9999", "1e999", None, "+.5", "7", "1e3", "Infinity", "12.50",
              "5.", "+2.5E-1"]
    got = _one_col(spark, values, numeric_value)
    assert got == [23.4, None, None, None, None, -9999.0, None, None, None, 7.0, 1000.0, None, 12.5, None, 0.25]


def test_calendar_date(spark):
    got = _one_col(spark, ["2024-02-29", "2024-02-30", " 2024-01-01", "2024-1-01", None, "2023-02-29"], calendar_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_local_time_parts(spark):
    values = [
        "2024-01-01T00:30:00+11:00",  # offset ignored: stays on its own date
        "2024-01-02 01:02:03.5",
        "2024-01-03T01:02:03.000Z",
        "2024-01-04T23:59:59.123456-05:00",
        "2024-02-30T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:00 ",
        "01/02/2024 10:00",
        "",
        None,
    ]
    got = _one_col(spark, values, local_time_parts)
    assert (got[0]["date"], got[0]["time"]) == ("2024-01-01", "00:30:00")
    assert got[0]["event_time"] == dt.datetime(2024, 1, 1, 0, 30)
    assert got[1]["time"] == "01:02:03.500000"
    assert got[1]["event_time"] == dt.datetime(2024, 1, 2, 1, 2, 3, 500000)
    assert got[2]["time"] == "01:02:03"
    assert got[3]["time"] == "23:59:59.123456"
    days = (dt.date(2024, 1, 4) - dt.date(1970, 1, 1)).days
    assert got[3]["wall_micros"] == days * 86_400_000_000 + (23 * 3600 + 59 * 60 + 59) * 1_000_000 + 123456
    assert all(g is None for g in got[4:])


def test_parse_envelope_malformed(spark):
    # Made-up messages, some deliberately malformed.
    good = envelope("r1", "A", "p1", "2024-01-01", "%VWC", "40")
    no_weather = envelope("r2", "A", "p1", "2024-01-03", "%VWC", "41", weather=False)
    number = good.replace('"soil_value": "40"', '"soil_value": 12.5')
    values = [good, "{oops", "", None, "[1, 2]", no_weather, number, "{}"]
    msgs = messages_frame(spark, values)
    parsed = parse_envelope(msgs).collect()
    assert [r["_corrupt_record"] for r in parsed] == [None, "{oops", "", None, "[1, 2]", None, None, None]
    assert parsed[0]["site_id"] == "A" and parsed[0]["daily_temperature_2m_mean"] == [20.0]
    assert parsed[3]["site_id"] is None and parsed[3]["received_at"] is not None
    assert parsed[5]["latitude"] is None and parsed[5]["soil_value"] == "41"
    assert parsed[6]["soil_value"] == "12.5"
    flat = flatten_envelope(msgs)
    assert flat.count() == 4  # the three objects with readings and the empty object


def test_daily_scalars_empty_and_null_arrays(spark):
    # Made-up weather with empty and null daily arrays.
    base = envelope("r1", "A", "p1", "2024-01-01", "%VWC", "40")
    empty = base.replace('"temperature_2m_mean": [20.0]', '"temperature_2m_mean": []').replace(
        '"time": ["2024-01-01"]', '"time": []')
    null_el = base.replace('"temperature_2m_mean": [20.0]', '"temperature_2m_mean": [null]')
    rows = daily_scalars(flatten_envelope(messages_frame(spark, [base, empty, null_el]))).collect()
    assert [r["daily_temperature_2m_mean"] for r in rows] == [20.0, None, None]
    assert [r["daily_time"] for r in rows] == ['["2024-01-01"]', "[]", '["2024-01-01"]']
