"""Compaction, weather backfill, weather by location and repeated messages."""

import datetime as dt
import json

from pyspark.sql import functions as F

from terroir.operators.metrics import build_sensor_data
from terroir.plans.transform import complete_stored_weather
from terroir.schemas import MESSAGES_SCHEMA, WEATHER_CALLS_SCHEMA
from terroir.session import run_dir
from terroir.sources import batches
from terroir.sources.sensor_table import append_sensor_data, compact_sensor_table, read_sensor_table
from tests.messages import GOLDEN, envelope, golden_messages, messages_frame, weather_body

AT = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def _call(i, date, latitude, temperature, status=200):
    body = {"latitude": latitude + 0.01, "longitude": 145.0, "daily": {"time": [date], "temperature_2m_mean": [temperature]}}
    return (i, date, latitude, 145.0, AT + dt.timedelta(hours=i), status, json.dumps(body))


def test_compaction_keeps_rows_and_batches(spark):
    rows = build_sensor_data(golden_messages(spark)).cache()
    path = f"{run_dir(spark, 'tests')}/table"
    site_a, site_b = rows.where("site_id = 'A'"), rows.where("site_id = 'B'")
    for part in range(3):
        append_sensor_data(site_a.where(F.abs(F.hash("id")) % 3 == part), path, f"a/{part}", rebalance=False)
    append_sensor_data(site_b, path, "b")
    open_before = read_sensor_table(spark, path)
    files = len(open_before.inputFiles())
    compacted = compact_sensor_table(spark, path)
    assert len(compacted.inputFiles()) < files
    assert compacted.count() == 9 and compacted.exceptAll(rows).count() == 0
    assert open_before.exceptAll(rows).count() == 0 and open_before.count() == 9
    runs = spark.read.parquet(f"{path}/rows")
    newest = runs.where(F.col("run") == runs.agg(F.max("run")).first()[0])
    assert newest.count() == 9
    assert newest.select("date", F.input_file_name()).distinct().count() == newest.select("date").distinct().count()

    append_sensor_data(site_b.limit(0), path, "b")
    append_sensor_data(site_b, path, "c")
    append_sensor_data(site_b, path, "d")
    assert compact_sensor_table(spark, path).count() == 6 + 2 * 3
    assert len(compact_sensor_table(spark, path).inputFiles()) == rows.select("date").distinct().count()


def test_a_rewrite_that_breaks_off_changes_nothing(spark, monkeypatch):
    rows = build_sensor_data(golden_messages(spark)).cache()
    path = f"{run_dir(spark, 'tests')}/table"
    append_sensor_data(rows, path, "all")
    with monkeypatch.context() as broken:
        broken.setattr(batches, "_log", lambda *args: None)
        compact_sensor_table(spark, path)
    assert read_sensor_table(spark, path).count() == 9
    assert compact_sensor_table(spark, path).count() == 9


def test_missing_weather_is_filled_in_once_the_archive_has_answered(spark):
    # Every envelope without weather; the archive now knows 1 January only.
    path = f"{run_dir(spark, 'tests')}/table"
    with_weather = ("r9",)
    values = [envelope(*g, weather=g[0] in with_weather) for g in GOLDEN]
    before = build_sensor_data(messages_frame(spark, values))
    append_sensor_data(before, path, "all")
    calls = spark.createDataFrame(
        [(1, "2024-01-01", -37.8, 144.9, AT, 200, json.dumps(weather_body("2024-01-01"))), _call(2, "2024-01-04", 1.0, 99.0)],
        WEATHER_CALLS_SCHEMA,
    )
    table = complete_stored_weather(spark, path, calls)
    got = {r["id"]: r for r in table.collect()}
    # The day had 20 °C, 12 above the base. r1, r2 and r3 share an instant, with 4 mm of ET0 and 2 mm of rain.
    assert [got[i]["GDD"] for i in ("r1", "r7")] == [8.0, 8.0]
    assert (got["r2"]["cumulative_evapotranspiration"], got["r2"]["cumulative_rainfall"]) == (12.0, 6.0)
    assert got["r1"]["daily_time"] == '["2024-01-01"]' and got["r4"]["latitude"] is None
    assert got["r9"]["daily_temperature_2m_mean"] == 15.5 and got["r6"]["daily_temperature_2m_mean"] == 99.0
    again = complete_stored_weather(spark, path, calls)
    assert {r["id"]: r for r in again.collect()} == got and again.count() == 9


def test_completed_rows_equal_rows_that_had_weather_at_once(spark):
    path = f"{run_dir(spark, 'tests')}/table"
    append_sensor_data(build_sensor_data(messages_frame(spark, [envelope(*g, weather=False) for g in GOLDEN])), path, "all")
    bodies = {g[3]: weather_body(g[3]) for g in GOLDEN if weather_body(g[3])}
    calls = [(i, date, 0.0, 0.0, AT, 200, json.dumps(body)) for i, (date, body) in enumerate(bodies.items())]
    table = complete_stored_weather(spark, path, spark.createDataFrame(calls, WEATHER_CALLS_SCHEMA))
    want = build_sensor_data(golden_messages(spark))
    assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0


def test_a_finished_write_leaves_other_writers_alone(spark, tmp_path):
    rows = build_sensor_data(golden_messages(spark)).cache()
    path = str(tmp_path / "table")
    append_sensor_data(rows.where("site_id = 'A'"), path, "a", rebalance=False)
    # Made up for the test: what another writer has not committed yet.
    unfinished = tmp_path / "table" / "log" / "_temporary" / "0" / "_temporary" / "part"
    unfinished.parent.mkdir(parents=True)
    unfinished.write_text("unfinished")
    append_sensor_data(rows.where("site_id = 'B'"), path, "b", rebalance=False)
    assert unfinished.exists()
    assert read_sensor_table(spark, path).count() == rows.count()
