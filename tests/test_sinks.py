"""Stored tables and folders: appends, idempotent rewrites and upserts."""

import json
import uuid

import pytest
from pyspark.sql import functions as F
from terroir.operators.metrics import build_sensor_data
from terroir.plans import common
from terroir.plans.ingest import archive_fetcher, run_readings_to_sensor_data
from terroir.session import shared_dir
from terroir.sources.messages import read_written_messages, write_messages
from terroir.sources.sensor_table import append_sensor_data, read_sensor_table
from tests.conftest import data_dir
from tests.messages import golden_messages


def _fresh(spark):
    return f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"


def test_rewritten_batch_replaces_itself(spark):
    rows = build_sensor_data(golden_messages(spark)).cache()
    path = f"{_fresh(spark)}/sensor_data"
    first, second = rows.where("site_id = 'A'"), rows.where("site_id = 'B'")
    append_sensor_data(first, path, "a")
    append_sensor_data(second, path, "b")
    append_sensor_data(first, path, "a")
    assert read_sensor_table(spark, path).count() == 9
    append_sensor_data(second, path, "c")
    table = read_sensor_table(spark, path)
    assert table.count() == 12
    assert table.columns == rows.columns


def test_write_messages_appends(spark):
    path = f"{_fresh(spark)}/messages"
    env = golden_messages(spark).select("value")
    write_messages(env, path)
    write_messages(env, path)
    lines = [r["value"] for r in read_written_messages(spark, path).collect()]
    assert len(lines) == 18
    assert all(isinstance(json.loads(x), dict) for x in lines)


def test_written_messages_are_compressed(spark):
    path = f"{_fresh(spark)}/messages"
    env = golden_messages(spark).select("value")
    write_messages(env.crossJoin(spark.range(200)).select("value").coalesce(1), path)
    written = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0]
    text = env.agg(F.sum(F.octet_length("value"))).first()[0] * 200
    assert written < text / 10
    assert read_written_messages(spark, path).count() == 9 * 200


def test_readings_to_sensor_data_rerun_leaves_one_copy(spark):
    base = _fresh(spark)
    readings = common.readings(spark, data_dir("sf0.001"))
    fetch = archive_fetcher(common.weather_calls(spark, data_dir("sf0.001")))
    args = (f"{base}/weather", f"{base}/messages", f"{base}/sensor_data")
    run_readings_to_sensor_data(spark, readings, fetch, *args, batch_id="load")
    table = run_readings_to_sensor_data(spark, readings, fetch, *args, batch_id="load")
    assert table.count() == readings.count()


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_quarantine_holds_non_objects(spark, folder):
    from terroir.sources.messages import quarantine_corrupt_messages

    path = f"{_fresh(spark)}/corrupt"
    msgs = common.messages(spark, data_dir(folder))
    quarantine_corrupt_messages(msgs, path)
    got = spark.read.parquet(path)
    flat_count = msgs.count() - msgs.where(F.col("value").isNull()).count() - got.count()
    assert flat_count == build_sensor_data(msgs).count()
    assert got.where(F.col("value").isNull()).count() == 0


def test_rewrites_keep_earlier_files(spark):
    rows = build_sensor_data(golden_messages(spark)).cache()
    path = f"{_fresh(spark)}/sensor_data"
    append_sensor_data(rows, path, "a")
    before = set(spark.read.parquet(f"{path}/rows").inputFiles())
    append_sensor_data(rows, path, "a")
    after = set(spark.read.parquet(f"{path}/rows").inputFiles())
    assert before < after
    assert read_sensor_table(spark, path).count() == 9


def test_forecast_rerun_replaces(spark):
    from terroir.plans.insights import run_forecast
    from terroir.sources.versions import read_latest

    base = _fresh(spark)
    msgs = common.messages(spark, data_dir("sf0.01"))
    run_forecast(msgs, f"{base}/models", f"{base}/forecasts")
    first = sorted(read_latest(spark, f"{base}/forecasts").collect())
    run_forecast(msgs, f"{base}/models", f"{base}/forecasts")
    assert sorted(read_latest(spark, f"{base}/forecasts").collect()) == first and first
    assert read_latest(spark, f"{base}/models").count() == len({r["site_id"] for r in first})


def test_query_sensor_data_binds_arguments(spark):
    from terroir.sources.sensor_table import query_sensor_data

    rows = build_sensor_data(golden_messages(spark))
    sql = "SELECT count(*) AS n FROM sensor_data WHERE site_id = :site"
    assert query_sensor_data(spark, rows, sql, {"site": "A"}).first()["n"] == 6
    # A made-up argument that would widen the match if it were spliced into the text.
    assert query_sensor_data(spark, rows, sql, {"site": "A' OR '1'='1"}).first()["n"] == 0
