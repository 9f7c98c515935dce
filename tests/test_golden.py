"""Hand-worked rows pin the formulas, thresholds and edge rules."""

import pytest
from pyspark.sql import functions as F

from terroir.operators import insights as I
from terroir.operators.metrics import build_sensor_data
from tests.messages import golden_messages

N = None
# id: moisture, salinity, deficit, GDD, stress index, depletion, mean, ET0 sum, rain sum, status, stress flag
EXPECTED = {
    "r1": (40, N, 60, 8, 0.4, 40, 120, 12, 6, "adequate", False),
    "r2": (N, N, 80, 8, 0.2, -20, 120, 12, 6, N, N),
    "r3": (N, 300, -200, 8, 3, 280, 120, 12, 6, N, N),
    "r4": (37.5, N, 62.5, -2, 0.375, -262.5, 37.5, 3, 0, "monitor", False),
    "r5": (12.5, N, 87.5, N, 0.125, -25, 12.5, N, N, "monitor", False),
    "r6": (10, N, 90, 3.5, 0.1, -2.5, 10, 5, 1.5, "irrigate_now", False),
    "r7": (N, 150, -50, 8, 1.5, 150, 150, 4, 2, N, N),
    "r8": (N, N, N, -2, N, N, N, 3, 0, N, N),
    "r9": (45, N, 55, 3.5, 0.45, N, 45, 5, 1.5, "adequate", True),
}


@pytest.fixture(scope="module")
def rows(spark):
    return build_sensor_data(golden_messages(spark)).cache()


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(b, str) or isinstance(b, bool):
        return a == b
    return abs(a - b) < 1e-9


def test_golden_metrics(rows):
    status = I.irrigation_status(rows).select("id", "irrigation_status")
    flag = I.water_stress_flag(rows).select("id", "water_stress")
    got = rows.join(status, "id").join(flag, "id").select(
        "id", "soil_moisture_content", "soil_salinity", "soil_moisture_deficit", "GDD", "water_stress_index",
        "soil_moisture_depletion_rate", "average_soil_moisture_content", "cumulative_evapotranspiration",
        "cumulative_rainfall", "irrigation_status", "water_stress",
    ).collect()
    assert len(got) == 9
    for r in got:
        want = EXPECTED[r["id"]]
        for a, b in zip(list(r)[1:], want):
            assert _close(a, b), (r["id"], list(r), want)


def test_golden_alerts(rows):
    got = sorted((r["id"], r["rule"]) for r in I.alerts(rows).collect())
    assert got == [("r6", "irrigate_now"), ("r9", "water_stress")]


def test_golden_running_totals(rows):
    daily = I.site_daily(rows)
    etc = {str(r["date"]): r["running_etc"] for r in I.running_etc(daily).where("site_id = 'A'").collect()}
    rain = {str(r["date"]): r["running_rainfall"] for r in I.running_rainfall(daily).where("site_id = 'A'").collect()}
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]
    assert [etc[d] for d in days] == [4, 7, 7, 12]
    assert [rain[d] for d in days] == [2, 2, 2, 3.5]


def test_stored_unit_is_kept(rows):
    assert rows.where(F.col("id") == "r7").select("unit").first()[0] == "μS/cm"


def test_options_clamp_and_moisture_only(spark):
    rows = build_sensor_data(golden_messages(spark), clamp_gdd=True, moisture_only=True)
    got = {r["id"]: r for r in rows.collect()}
    assert got["r4"]["GDD"] == 0.0 and got["r5"]["GDD"] is None and got["r1"]["GDD"] == 8.0
    assert got["r2"]["soil_moisture_deficit"] is None and got["r1"]["soil_moisture_deficit"] == 60.0
    assert got["r3"]["soil_salinity"] == 300.0
    # Site A at 2024-01-01: only r1 is moisture, so the instant's mean is 40.
    assert got["r1"]["average_soil_moisture_content"] == 40.0
    assert got["r2"]["soil_moisture_depletion_rate"] is None


def test_huge_values_fall_back_to_double_mean(spark):
    from tests.messages import envelope, messages_frame

    # Made-up readings whose exact decimal sum overflows.
    values = [envelope(f"h{i}", "H", "p", "2024-01-01", "%VWC", "9e25") for i in range(20)]
    rows = build_sensor_data(messages_frame(spark, values)).collect()
    assert all(r["average_soil_moisture_content"] == pytest.approx(9e25) for r in rows)


def test_null_site_or_time_gets_null_aggregates(spark):
    from tests.messages import envelope, messages_frame

    # Made-up readings: one without a site, one without a time.
    no_site = envelope("n1", "A", "p1", "2024-01-01", "%VWC", "40").replace('"site_id": "A"', '"site_id": null')
    no_time = envelope("n2", "A", "p1", "2024-01-01", "%VWC", "41").replace(
        '"local_time": "2024-01-01T00:30:00+11:00"', '"local_time": null')
    rows = {r["id"]: r for r in build_sensor_data(messages_frame(spark, [no_site, no_time])).collect()}
    for rid in ("n1", "n2"):
        r = rows[rid]
        assert r["average_soil_moisture_content"] is None
        assert r["cumulative_evapotranspiration"] is None and r["cumulative_rainfall"] is None
    assert rows["n1"]["soil_moisture_depletion_rate"] == 40.0
