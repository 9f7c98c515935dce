"""Lookups against a brute-force answer computed in Python."""

import datetime as dt
import functools

import pytest
from pyspark.sql import functions as F

from terroir.operators import lookups as L
from terroir.operators.metrics import build_sensor_data
from terroir.plans import common
from terroir.schemas import LOOKUP_REQUESTS_SCHEMA
from tests.conftest import data_dir

MU, MICRO = "μ", "µ"
ALLOWED = {"%VWC", "°C", MICRO + "S/cm"}


@pytest.fixture(scope="module")
def rows(spark):
    return build_sensor_data(common.messages(spark, data_dir("odd"))).cache()


@pytest.fixture(scope="module")
def local(rows):
    return [r.asDict() for r in rows.select("id", "site_id", "probe_id", "date", "local_time", "unit").collect()]


def _cmp_desc_nulls_last(a, b):
    for x, y in zip(a, b):
        if x == y:
            continue
        if x is None:
            return 1
        if y is None:
            return -1
        return -1 if x > y else 1
    return 0


def brute(local, site, probe=None, lo=None, hi=None, unit=None, n=30):
    keep = []
    for r in local:
        if r["site_id"] != site or (probe is not None and r["probe_id"] != probe):
            continue
        if lo is not None and (r["date"] is None or not lo <= r["date"] <= hi):
            continue
        if unit is not None and (r["unit"] is None or r["unit"].replace(MU, MICRO) != unit.replace(MU, MICRO)):
            continue
        keep.append((r["date"], r["local_time"], r["id"]))
    keep.sort(key=functools.cmp_to_key(_cmp_desc_nulls_last))
    return keep[:n]


def _made_up_requests(local):
    """Requests for every route over sites, probes and days present in the rows (made up)."""
    sites = sorted({r["site_id"] for r in local if r["site_id"]})[:4]
    probes = sorted({(r["site_id"], r["probe_id"]) for r in local if r["site_id"] in sites and r["probe_id"]})[:6]
    out, rid = [], 10_000
    t = dt.datetime(2024, 6, 1)
    for s in sites + ["no-such-site", "it's"]:
        out += [(rid, t, "site", s, None, None, None, None, None),
                (rid + 1, t, "site_date", s, None, "2024-03-15", None, None, None),
                (rid + 2, t, "site_range", s, None, None, "2024-01-01", "2024-12-31", None),
                (rid + 3, t, "site_range", s, None, None, "2024-06-10", "2024-06-01", None)]
        rid += 4
    for s, p in probes:
        out += [(rid, t, "site_probe", s, p, None, None, None, None),
                (rid + 1, t, "site_probe_date", s, p, "2024-02-29", None, None, None),
                (rid + 2, t, "site_probe_range", s, p, None, "2024-02-01", "2024-05-31", None),
                (rid + 3, t, "site_probe_date_unit", s, p, "2024-07-04", None, None, "%VWC"),
                (rid + 4, t, "site_probe_unit_range", s, p, None, "2024-01-01", "2024-12-31", MU + "S/cm"),
                (rid + 5, t, "site_probe_unit_range", s, p, None, "2024-03-01", "2024-09-30", "°C")]
        rid += 6
    return out


def test_answer_lookup_requests_matches_brute_force(spark, rows, local):
    table = spark.read.schema(LOOKUP_REQUESTS_SCHEMA).parquet(f"{data_dir('odd')}/lookup_requests.parquet")
    made_up = spark.createDataFrame(_made_up_requests(local), LOOKUP_REQUESTS_SCHEMA)
    requests = table.unionByName(made_up)
    got = {}
    for r in L.answer_lookup_requests(requests, rows).collect():
        got.setdefault(r["request_id"], []).append((r["rank"], (r["date"], r["local_time"], r["id"])))
    rejected = {r["request_id"] for r in L.reject_lookup_requests(requests).collect()}
    checked = 0
    for q in requests.collect():
        want = []
        if q["request_id"] not in rejected:
            d = dt.date.fromisoformat
            route = q["route"]
            lo = hi = None
            if route in ("site_date", "site_probe_date", "site_probe_date_unit"):
                lo = hi = d(q["date"])
            elif route.endswith("range"):
                lo, hi = d(q["start_date"]), d(q["end_date"])
            probe = q["probe_id"] if "probe" in route else None
            unit = q["unit"] if "unit" in route else None
            want = brute(local, q["site_id"], probe, lo, hi, unit)
        answer = [k for _, k in sorted(got.get(q["request_id"], []))]
        ranks = sorted(rk for rk, _ in got.get(q["request_id"], []))
        assert answer == want, q
        assert ranks == list(range(1, len(want) + 1))
        checked += bool(want)
    assert checked > 20


def test_single_lookups_match_brute_force(rows, local):
    site = "10001"
    probe = next(r["probe_id"] for r in local if r["site_id"] == site and r["probe_id"])
    cases = [
        (L.by_site(rows, site), brute(local, site)),
        (L.by_site_probe(rows, site, probe), brute(local, site, probe)),
        (L.by_site_date(rows, site, "2024-03-15"), brute(local, site, None, dt.date(2024, 3, 15), dt.date(2024, 3, 15))),
        (L.by_site_range(rows, site, "2024-03-01", "2024-03-31"),
         brute(local, site, None, dt.date(2024, 3, 1), dt.date(2024, 3, 31))),
        (L.by_site_probe_unit_range(rows, site, probe, "%VWC", "2024-01-01", "2024-12-31"),
         brute(local, site, probe, dt.date(2024, 1, 1), dt.date(2024, 12, 31), "%VWC")),
        (L.by_site_range(rows, site, "2024-03-31", "2024-03-01"), []),
    ]
    for df, want in cases:
        got = [(r["date"], r["local_time"], r["id"]) for r in df.collect()]
        assert got == want


def test_lookup_arguments(rows):
    with pytest.raises(ValueError):
        L.by_site_date(rows, "10001", "2024-02-30")
    with pytest.raises(ValueError):
        L.by_site_probe_date_unit(rows, "10001", "3000000", "2024-03-15", "kPa")
    with pytest.raises(ValueError):
        L.by_site_probe_date_unit(rows, "10001", "3000000", "2024-03-15", "%vwc")
    assert L.by_site(rows, "x' OR '1'='1").count() == 0
    ok = L.by_site_probe_date_unit(rows, "10001", "3000000", "2024-03-15", MU + "S/cm")
    assert ok.where(F.col("unit").isNull()).count() == 0


def test_latest_rows_per_site(rows, local):
    ranked = L.latest_rows_per_site(rows, 5).collect()
    sites = {r["site_id"] for r in local if r["site_id"] is not None}
    for s in sites:
        got = sorted((r["rank"], (r["date"], r["local_time"], r["id"])) for r in ranked if r["site_id"] == s)
        assert [k for _, k in got] == brute(local, s, n=5)
