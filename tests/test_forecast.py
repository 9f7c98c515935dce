"""Holt-Winters fits and forecasts against a plain Python implementation."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from terroir.operators import forecast as FC
from terroir.operators import insights as I
from terroir.operators.metrics import build_sensor_data
from terroir.plans import common
from tests.conftest import data_dir

M = 7


def python_fit(y):
    best = None
    for a, b, g in itertools.product(FC.ALPHAS, FC.BETAS, FC.GAMMAS):
        level = sum(y[:M]) / M
        trend = (sum(y[M:2 * M]) / M - level) / M
        season = [v - level for v in y[:M]]
        sse = 0.0
        for t in range(M, len(y)):
            e = y[t] - (level + trend + season[t - M])
            level, trend = level + trend + a * e, trend + b * e
            season.append(season[t - M] + g * e)
            sse += e * e
        cand = (sse, a, b, g, level, trend, season[-M:])
        if best is None or cand[:4] < best[:4]:
            best = cand
    return best


def python_series(daily_rows):
    by_site = {}
    for r in daily_rows:
        if r["mean_moisture"] is not None:
            by_site.setdefault(r["site_id"], {})[r["date"]] = r["mean_moisture"]
    out = {}
    for site, values in by_site.items():
        day, last, y = min(values), max(values), []
        while day <= last:
            y.append(values.get(day, y[-1] if y else None))
            day += dt.timedelta(days=1)
        out[site] = (y, last)
    return out


@pytest.fixture(scope="module")
def daily(spark):
    return I.site_daily(build_sensor_data(common.messages(spark, data_dir("sf0.01")))).cache()


def test_ets_fit_matches_python(daily):
    models = {r["site_id"]: r for r in FC.ets_fit(daily).collect()}
    series = python_series(daily.collect())
    expected_sites = {s for s, (y, _) in series.items() if len(y) >= 2 * M}
    assert set(models) == expected_sites and expected_sites
    for site, (y, last) in series.items():
        if site not in models:
            continue
        sse, a, b, g, level, trend, season = python_fit(y)
        got = models[site]
        assert (got["alpha"], got["beta"], got["gamma"]) == (a, b, g)
        assert got["sse"] == pytest.approx(sse, rel=1e-9, abs=1e-9)
        assert got["level"] == pytest.approx(level, rel=1e-9, abs=1e-9)
        assert got["trend"] == pytest.approx(trend, rel=1e-9, abs=1e-9)
        assert got["season"] == pytest.approx(season, rel=1e-9, abs=1e-9)
        assert got["n_points"] == len(y) and got["last_date"] == last


def test_forecast_formula(daily):
    models = FC.ets_fit(daily)
    fc = {(r["site_id"], r["h"]): r for r in FC.ets_forecast(models).collect()}
    for m in models.collect():
        for h in range(1, 8):
            r = fc[(m["site_id"], h)]
            assert r["date"] == m["last_date"] + dt.timedelta(days=h)
            want = m["level"] + h * m["trend"] + m["season"][(h - 1) % M]
            assert r["forecast"] == pytest.approx(want, rel=1e-12)


def test_short_and_constant_series(spark):
    start = dt.date(2024, 1, 1)
    rows = [("short", start + dt.timedelta(days=i), 20.0) for i in range(13)]
    rows += [("flat", start + dt.timedelta(days=i), 25.0) for i in range(30) if i != 10]
    daily = spark.createDataFrame(rows, "site_id string, date date, mean_moisture double")
    models = FC.ets_fit(daily)
    assert [r["site_id"] for r in models.collect()] == ["flat"]
    assert all(r["forecast"] == pytest.approx(25.0) for r in FC.ets_forecast(models).collect())


def test_sites_are_fitted_in_several_tasks(spark):
    days = F.explode(F.sequence(F.lit(0), F.lit(13)))
    daily = spark.range(40).select(F.col("id").cast("string").alias("site_id"), days.alias("d")).select(
        "site_id", F.date_add(F.lit("2024-01-01").cast("date"), F.col("d")).alias("date"),
        (F.col("d") % 7 + 20.0).alias("mean_moisture"),
    )
    fitted = FC.ets_fit(daily).select("site_id", F.spark_partition_id().alias("task")).collect()
    assert len(fitted) == 40
    assert len({row["task"] for row in fitted}) > 4
