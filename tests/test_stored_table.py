"""Replaceable batches, serving from a stored table, and the text and number rules behind it."""

import uuid

import pytest
from pyspark.sql import functions as F

from terroir.functions.parsing import calendar_date, local_time_parts, numeric_value
from terroir.operators.envelope import flatten_envelope, parse_envelope
from terroir.operators.insights import site_daily
from terroir.operators.metrics import build_sensor_data, site_instant_aggregates
from terroir.schemas import MESSAGES_SCHEMA
from terroir.session import shared_dir
from terroir.sources.messages import corrupt_messages
from terroir.sources.sensor_table import append_sensor_data, read_sensor_table
from terroir.streaming.depletion import start_depletion
from tests.messages import envelope, golden_messages


def fresh(spark):
    return f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"


def messages(spark, *values):
    return spark.createDataFrame([(None, "t", value) for value in values], MESSAGES_SCHEMA)


def test_only_whole_json_objects_are_messages(spark):
    good = envelope("r1", "A", "p1", "2024-01-01", "%VWC", "40")
    # Deliberately malformed messages, made up for the test.
    bad = [good + " x", good + good, f"{good},{good}", good.replace('"', "'"), good.replace("site-A", "site\tA"),
           f"[{good}]", good[:40], "null", "7", "", good + "] trailing text", good + ",null] x", good + ",{}]",
           good + ',{"__digest": ""}] x', good.replace('"40"', "NaN"), good.replace('"40"', "-Infinity")]
    rows = messages(spark, good, *bad, None)
    assert sorted(r["value"] for r in corrupt_messages(rows).collect()) == sorted(bad)
    parsed = parse_envelope(rows).collect()
    assert sorted(r["_corrupt_record"] for r in parsed if r["_corrupt_record"] is not None) == sorted(bad)
    assert [r["id"] for r in parsed if r["id"]] == ["r1"]
    assert [r["id"] for r in flatten_envelope(rows).collect()] == ["r1"]


@pytest.mark.parametrize("batch", ["2024-01-01T00:00:00+11:00", "a/b", "x=1", "100%", ""])
def test_any_batch_id_replaces_itself(spark, batch):
    rows, path = build_sensor_data(golden_messages(spark)), fresh(spark)
    append_sensor_data(rows, path, batch)
    append_sensor_data(rows, path, batch)
    assert read_sensor_table(spark, path).count() == 9
    append_sensor_data(rows.where("false"), path, batch)
    assert read_sensor_table(spark, path).count() == 0


def test_unfinished_write_is_not_seen(spark):
    rows, path = build_sensor_data(golden_messages(spark)), fresh(spark)
    append_sensor_data(rows, path, "a")
    late = "99999999999999999999-broken"
    broken = rows.limit(2).withColumns({"attempt": F.lit(late), "run": F.lit(late)})
    broken.write.mode("append").partitionBy("run", "date").parquet(f"{path}/rows")
    assert read_sensor_table(spark, path).count() == 9


def test_tiny_values_keep_their_digits(spark):
    rows = build_sensor_data(messages(spark, envelope("r1", "A", "p1", "2024-01-01", "%VWC", "3e-13")))
    assert rows.first()["average_soil_moisture_content"] == 3e-13
    assert site_daily(rows).first()["mean_moisture"] == 3e-13
    flat = flatten_envelope(messages(spark, envelope("r1", "A", "p1", "2024-01-01", "%VWC", "3e-13")))
    flat = flat.withColumns({c: F.col(c)[0] for c in ("daily_et0_fao_evapotranspiration", "daily_precipitation_sum")})
    assert site_instant_aggregates(flat).first()["average_soil_moisture_content"] == 3e-13


def test_white_space_around_values_and_times(spark):
    texts = ["12.5", " 12.5　", "12.5\n", "12.5 ", "12 .5"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(numeric_value("t").alias("v")).collect()
    assert [r["v"] for r in got] == [12.5, 12.5, 12.5, 12.5, None]
    times = spark.createDataFrame([("2024-01-05T06:00:00", "2024-01-05"), ("2024-01-05T06:00:00\n", "2024-01-05\n"),
                                   ("2024-01-05T06:00:00 ", "2024-01-05 ")], "t string, d string")
    got = times.select(local_time_parts("t")["time"].alias("t"), calendar_date("d").alias("d")).collect()
    assert [r["t"] for r in got] == ["06:00:00", None, None]
    assert [r["d"] is None for r in got] == [False, True, True]


@pytest.mark.parametrize("cuts", [[1, 1, 1], [2, 1], [3]])
def test_stream_depletion_orders_a_day_by_text(spark, cuts):
    readings = [("early", "2024-01-05T06:00:00", "10"), ("late", "2024-01-05 20:00:00", "12"),
                ("next", "2024-01-08T00:00:00", "1")]
    values = [envelope(i, "A", "p", t[:10], "%VWC", v, local_time=t) for i, t, v in readings]
    base, at = fresh(spark), 0
    for size in cuts:
        messages(spark, *values[at : at + size]).coalesce(1).write.mode("append").parquet(f"{base}/in")
        at += size
    start_depletion(spark, f"{base}/in", f"{base}/out", f"{base}/checkpoint", max_files=1,
                    watermark="1 hour").awaitTermination()
    got = {r["id"]: r["soil_moisture_depletion_rate"] for r in spark.read.parquet(f"{base}/out").collect()}
    # As text, a space sorts before "T".
    assert got == {"late": 12.0, "early": -2.0}
