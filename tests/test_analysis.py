"""As-of and interval joins, moisture ranges, table comparison and message streams on hand-built rows."""

import datetime as dt
import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from terroir.operators import compare, intervals, names, ranges
from terroir.operators.asof import moisture_with_temperature, with_latest
from terroir.operators.drilldown import readings_drilldown
from terroir.schemas import MESSAGES_SCHEMA, READINGS_SCHEMA
from terroir.session import run_dir
from tests.messages import envelope


def readings(spark, *rows):
    """Made-up readings from (id, site, probe, local time, value, unit)."""
    return spark.createDataFrame([(t, None, s, i, p, None, v, u, None) for i, s, p, t, v, u in rows], READINGS_SCHEMA)


def test_temperature_last_measured_at_the_site(spark):
    rows = readings(
        spark,
        ("t1", "A", "p1", "2024-01-01T06:00:00", "10", "°C"), ("t2", "A", "p2", "2024-01-01T06:00:00", "13", "°C"),
        ("t2", "A", "p2", "2024-01-01T06:00:00", "13", "°C"), ("t3", "A", "p1", "2024-01-05T06:00:00", "-9999", "°C"),
        ("t4", "A", "p1", "2024-01-05T08:00:00", "20", "°C"), ("t5", None, "p1", "2024-01-01T00:00:00", "1", "°C"),
        ("m0", "A", "p3", "2024-01-01T05:59:59", "30", "%VWC"), ("m1", "A", "p3", "2024-01-01T06:00:00", "31", "%VWC"),
        ("m2", "A", "p3", "2024-01-05T07:00:00", "n/a", "%VWC"), ("m3", "A", "p3", "2024-01-09T00:00:00+11:00", "33", "%VWC"),
        ("m4", None, "p3", "2024-01-09T00:00:00", "34", "%VWC"), ("m5", "B", "p4", "2024-01-09T00:00:00", "35", "%VWC"),
        ("m6", "A", "p3", "soon", "36", "%VWC"), ("m3", "A", "p3", "2024-01-09T00:00:00+11:00", "33", "%VWC"),
    )
    got = sorted((r["id"], r["moisture"], r["temperature"], r["temperature_time"]) for r in moisture_with_temperature(rows).collect())
    first, last = dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 5, 8)
    assert got == [("m0", 30.0, None, None), ("m1", 31.0, 11.5, first), ("m2", None, 11.5, first),
                   ("m3", 33.0, 20.0, last), ("m4", 34.0, None, None), ("m5", 35.0, None, None)]


def test_temperatures_are_found_in_one_scan_of_the_readings(spark):
    path, key = f"{run_dir(spark, 'one_scan')}/readings", "spark.sql.adaptive.enabled"
    readings(spark, ("m1", "A", "p", "2024-01-01T06:00:00", "31", "%VWC")).write.parquet(path)
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        frame = moisture_with_temperature(spark.read.schema(READINGS_SCHEMA).parquet(path))
        plan = frame._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert plan.count("FileScan") == 1


def test_latest_value_equals_a_search_of_all_rows(spark):
    rng, start = random.Random(0), dt.datetime(2024, 1, 1)
    rows = [(i, rng.choice(["a", "b", None]), start + dt.timedelta(hours=rng.randrange(400)), None) for i in range(300)]
    values = {}  # equal for rows of one series and time
    rows = [(i, s, t, values.setdefault((s, t), rng.random()) if rng.random() < 0.2 else None) for i, s, t, _ in rows]
    frame = spark.createDataFrame(rows, "i int, s string, t timestamp_ntz, v double")
    for row in with_latest(frame, "v", "s", "t", "found").collect():
        earlier = [(t, v) for _, s, t, v in rows if s == row["s"] and s is not None and t <= row["t"] and v is not None]
        assert row["found"] == (max(earlier)[1] if earlier else None)


def test_overlaps_equal_those_of_all_pairs(spark):
    rng, day = random.Random(1), dt.date(2024, 1, 1)

    def periods(n, longest):
        starts = [day + dt.timedelta(days=rng.randrange(500)) for _ in range(n)]
        return [(i, start, start + dt.timedelta(days=rng.randrange(longest))) for i, start in enumerate(starts)]

    left, right = periods(60, 200), periods(40, 20)
    frames = [spark.createDataFrame(rows, f"{x} int, {x}1 date, {x}2 date") for x, rows in (("a", left), ("b", right))]
    got = intervals.overlapping(*frames, ("a1", "a2"), ("b1", "b2"))
    want = [(i, j, (min(b, d) - max(a, c)).days + 1) for i, a, b in left for j, c, d in right if a <= d and c <= b]
    assert sorted(tuple(r) for r in got.select("a", "b", "n_shared_days").collect()) == sorted(want)


def test_dry_spells_end_at_gaps(spark):
    days = [("2024-01-01", 0.0), ("2024-01-02", 0.0), ("2024-01-04", 0.0), ("2024-01-05", None), ("2024-01-06", 0.0),
            ("2024-01-07", 1.0), ("someday", 0.0)]
    spells = intervals.dry_spells(spark.createDataFrame(days, "date string, precipitation_sum double"))
    assert sorted((r[0].day, r[1].day) for r in spells.collect()) == [(1, 2), (4, 4), (6, 6)]


def test_site_names_do_not_depend_on_the_order_of_uploads(spark):
    rng, start = random.Random(4), dt.datetime(2024, 1, 1)
    rows = []  # made-up sites that are renamed now and then
    for _ in range(400):
        at = start + dt.timedelta(hours=6 * rng.randrange(60))
        name = rng.choice(["Hof", "hof", "Hof "]) if rng.random() < 0.1 else f"Field {(at - start).days // 5 % 2}"
        rows.append((rng.choice(["A", "B", None]), rng.choice([name, name, name, None]), at))
    expected = []
    for site in "AB":
        instants = {}
        for s, name, at in rows:
            if s == site and name is not None:
                instants[at] = max(name, instants.get(at, ""))
        runs = [list(g) for _, g in itertools.groupby(sorted(instants.items()), key=lambda x: x[1])]
        ends = [run[0][0] for run in runs[1:]] + [None]
        expected += [(site, run[0][1], run[0][0], end) for run, end in zip(runs, ends)]

    store = run_dir(spark, "site_names")
    assert names.site_name_history(spark, store).count() == 0
    rng.shuffle(rows)
    for upload in (2, 0, 1, 0):
        part = [(s, n, t.isoformat()) for s, n, t in rows[upload::3]]
        frame = spark.createDataFrame(part, "site_id string, site_name string, local_time string")
        names.add_upload(frame, store, str(upload))
    assert sorted(map(tuple, names.site_name_history(spark, store).collect()), key=lambda r: r[::2]) == expected


def test_merged_moisture_ranges_are_near_the_exact_ones(spark):
    rng = random.Random(2)
    values = [round(rng.gauss(30, 8), 2) for _ in range(20_000)]
    rows = [(str(i), "A", "p", f"2024-03-{1 + i % 28:02d}T00:00:00", str(v), "%VWC") for i, v in enumerate(values)]
    rows += [("x", "B", "p", "2024-03-01T00:00:00", "7", "%VWC"), ("y", "A", "p", "2024-03-01T00:00:00", "-9999", "%VWC")]
    store, frame = run_dir(spark, "tests"), readings(spark, *rows)
    assert ranges.usual_moisture_range(spark, store).count() == 0
    part = F.xxhash64("id") % 5
    for upload in (3, -1, 2, 0, 2, 1, 4, -4, -3, -2):  # one of them twice
        ranges.add_upload(frame.where(part == upload), store, str(upload))
    got = {r["site_id"]: r for r in ranges.usual_moisture_range(spark, store).collect()}
    assert tuple(got["B"])[2:] == (1, 7.0, 7.0, 7.0) and got["A"]["n_readings"] == len(values)
    for name, share in ranges.SHARES.items():
        at_most, below = (sum(test(v, got["A"][name]) for v in values) / len(values) for test in (float.__le__, float.__lt__))
        assert at_most >= share - 0.01 and below <= share + 0.01


def test_subtotals_add_up(spark):
    rows = readings(
        spark, ("1", "A", "p", "2024-01-01T00:00:00", "1", "%VWC"), ("1", "A", "p", "2024-01-01T00:00:00", "1", "%VWC"),
        ("2", "A", "q", "2024-01-02T00:00:00", "2", "%VWC"), ("3", "B", "p", "2024-02-01T00:00:00", "6", "%VWC"),
        ("4", "B", "p", "2024-02-01T00:00:00", "5", "μS/cm"), ("5", "B", "p", "2024-02-01T00:00:00", "5", "kPa"),
    )
    got = {(r["unit"], r["place"], r["period"], r["site_id"], r["probe_id"], str(r["period_start"])): tuple(r)[6:]
           for r in readings_drilldown(rows).collect()}
    assert got["%VWC", "all", "all", None, None, "None"] == (3, 3.0, 1.0, 6.0)
    assert got["%VWC", "site", "month", "A", None, "2024-01-01"] == (2, 1.5, 1.0, 2.0)
    assert got["%VWC", "probe", "day", "A", "q", "2024-01-02"] == (1, 2.0, 2.0, 2.0)
    assert got["µS/cm", "probe", "all", "B", "p", "None"] == (1, 5.0, 5.0, 5.0)
    assert {sum(n[0] for key, n in got.items() if key[:3] == ("%VWC", place, period))
            for place in ("all", "site", "probe") for period in ("all", "month", "day")} == {3}


def test_table_comparison(spark):
    schema = "id string, a double, b string"
    old = [("same", 1.0, None), ("copies", 1.0, "x"), ("gone", 1.0, "x"), ("b", 1.0, None), (None, 1.0, "x"), ("swap", 1.0, "x"), ("swap", 2.0, "y")]
    new = [("same", 1.0, None), ("copies", 1.0, "x"), ("copies", 1.0, "x"), ("new", 1.0, "x"), ("b", 1.0, ""), (None, 2.0, "y"),
           ("swap", 1.0, "y"), ("swap", 2.0, "x")]
    frames = [spark.createDataFrame(rows, schema) for rows in (old, new)]
    got = {r["id"]: tuple(r)[1:] for r in compare.compare_tables(*frames, ["id", "a", "b"]).collect()}
    assert got == {"copies": ("changed", 1, 2, []), "gone": ("removed", 1, 0, []), "new": ("added", 0, 1, []),
                   "b": ("changed", 1, 1, ["b"]), None: ("changed", 1, 1, ["a", "b"]), "swap": ("changed", 2, 2, [])}
    assert compare.compare_tables(frames[0], frames[0], ["id", "a", "b"]).count() == 0


def message(at, site, value="30", time="2024-01-01T10:30:00", rid="r"):
    text = envelope(rid, site, "p", "2024-01-01", "%VWC", value, local_time=time) if site else "{broken"
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=at), "t", text
