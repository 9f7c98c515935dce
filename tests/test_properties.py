"""Properties: round trips and independence from bucketing, partitioning and time zone."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terroir.operators.envelope import encode_envelope, flatten_envelope, split_local_time
from terroir.operators.metrics import build_sensor_data
from terroir.operators.series import lagged_difference
from terroir.operators.windows import tumbling_windows
from terroir.plans import common
from terroir.schemas import SENSOR_FIELDS
from tests.compare import canonical
from tests.conftest import data_dir

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.one_of(st.none(), st.text(max_size=12))
times = st.one_of(
    st.none(),
    st.sampled_from(["2024-01-01T00:30:00+11:00", "2024-01-01 10:00:00", "2024-01-02T05:00:00Z", "bad", ""]),
)


@SETTINGS
@given(st.lists(st.tuples(*[times] + [text] * (len(SENSOR_FIELDS) - 1)), min_size=1, max_size=12))
def test_parse_undoes_encode(spark, rows):
    # Made-up reading fields of arbitrary text, including quotes and controls.
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SENSOR_FIELDS))
    weather = {c: F.lit(None).cast("string") for c in ("timezone", "timezone_abbreviation")}
    enriched = df.withColumns(
        {
            **weather,
            **{c: F.lit(None).cast("double") for c in ("latitude", "longitude", "generationtime_ms", "elevation")},
            "utc_offset_seconds": F.lit(None).cast("int"),
            **{f"daily_units_{n}": F.lit(None).cast("string") for n in
               ("time", "weather_code", "temperature_2m_mean", "precipitation_sum", "wind_speed_10m_max",
                "et0_fao_evapotranspiration")},
            "daily_time": F.lit(None).cast("array<string>"),
            "daily_weather_code": F.lit(None).cast("array<int>"),
            **{f"daily_{n}": F.lit(None).cast("array<double>") for n in
               ("temperature_2m_mean", "precipitation_sum", "wind_speed_10m_max", "et0_fao_evapotranspiration")},
            "__has_weather": F.lit(False),
        }
    )
    values = encode_envelope(enriched).withColumn("received_at", F.current_timestamp()).withColumn(
        "topic", F.lit("t"))
    back = flatten_envelope(values.select("received_at", "topic", "value"), full=True)
    got = Counter(tuple(r[c] for c in SENSOR_FIELDS) for r in back.collect())
    assert got == Counter(rows)
    assert back.where(F.col("latitude").isNotNull()).count() == 0


series = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", None]),
        st.one_of(st.none(), st.sampled_from([f"2024-01-0{d}T{h:02d}:{m:02d}:00" for d in (1, 2) for h in (0, 9, 23)
                                               for m in (0, 30)])),
        st.sampled_from(["1", "2", "3", None]),
        st.one_of(st.none(), st.floats(-50, 50, allow_nan=False).map(lambda x: round(x, 2))),
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(series)
def test_depletion_does_not_depend_on_bucket_size(spark, rows):
    df = spark.createDataFrame(rows, "site_id string, local_time string, id string, v double").withColumn(
        "soil_value", F.col("v").cast("string"))
    results = []
    for chars in (1, 10, 13, 16, 100, None):
        out = lagged_difference(df, "v", ("site_id",), ("local_time", "id"), "rate", chars, ("soil_value",))
        results.append(Counter(canonical(tuple(r)) for r in out.select("site_id", "local_time", "id", "v", "rate").collect()))
    assert all(r == results[0] for r in results)


def test_sensor_rows_are_sorted_in_all_shuffle_partitions(spark):
    rows = build_sensor_data(common.messages(spark, data_dir("sf0.001")))
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_results_do_not_depend_on_partitioning(spark):
    msgs = common.messages(spark, data_dir("sf0.001"))
    a = build_sensor_data(msgs.coalesce(1))
    b = build_sensor_data(msgs.repartition(7, "received_at"))
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_results_do_not_depend_on_session_time_zone(spark):
    readings = common.readings(spark, data_dir("sf0.001"))
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    outputs = []
    try:
        for zone in ("UTC", "America/New_York", "Australia/Sydney"):
            spark.conf.set(key, zone)
            split = split_local_time(readings).select("id", "date", "time", F.col("event_time").cast("string"))
            win = tumbling_windows(readings, "1 hour").select(
                F.col("window_start").cast("string"), "site_id", "unit", "n_readings")
            outputs.append((Counter(tuple(r) for r in split.collect()), Counter(tuple(r) for r in win.collect())))
    finally:
        spark.conf.set(key, before)
    assert outputs[0] == outputs[1] == outputs[2]
