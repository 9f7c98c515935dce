"""Lookups over the sensor table: newest rows by site, probe, date and unit.

Every lookup keeps the matching rows and returns the first ``n`` in order
date descending, then local_time descending, then id descending (text),
nulls last. Arguments are bound as literals, never spliced into SQL, so
quotes in them are data.

``answer_lookup_requests`` answers a whole table of requests in one job.
Instead of pairing every request with every row of its site, it keeps the
newest ``n`` rows of each (group, day), then per request picks only the
newest days that hold its first ``n`` rows; all joins are equi-joins with a
bounded fan-out.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.parsing import calendar_date
from terroir.functions.units import ALLOWED_UNITS, is_allowed_unit, normalise_unit, normalise_unit_text

DEFAULT_N = 30



def newest_first() -> list[Column]:
    """Sort order of the lookups: date, local_time, id, all descending, nulls last.

    Rows equal in those three are copies of one reading; the value and the
    depletion rate (which differs between a reading and its redelivered
    copy) break the tie, so results do not depend on task order.
    """
    return [
        F.col("date").desc_nulls_last(),
        F.col("local_time").desc_nulls_last(),
        F.col("id").desc_nulls_last(),
        F.col("soil_value").desc_nulls_last(),
        F.col("soil_moisture_depletion_rate").desc_nulls_last(),
    ]

# Arguments each lookup route needs, in the order the service checks them.
ROUTE_ARGUMENTS = {
    "site": ("site_id",),
    "site_probe": ("site_id", "probe_id"),
    "site_date": ("site_id", "date"),
    "site_range": ("site_id", "start_date", "end_date"),
    "site_probe_date": ("site_id", "probe_id", "date"),
    "site_probe_range": ("site_id", "probe_id", "start_date", "end_date"),
    "site_probe_date_unit": ("site_id", "probe_id", "date", "unit"),
    "site_probe_unit_range": ("site_id", "probe_id", "unit", "start_date", "end_date"),
}
DATE_ARGUMENTS = ("date", "start_date", "end_date")

_DATE_TEXT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def check_date(text: str) -> _dt.date:
    """A ``yyyy-MM-dd`` argument as a date; ``ValueError`` when it is not a real day."""
    if not isinstance(text, str) or not _DATE_TEXT.match(text):
        raise ValueError(f"invalid date argument: {text!r}")
    try:
        return _dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"invalid date argument: {text!r}") from exc


def check_unit(unit: str) -> str:
    """The unit argument with Greek mu mapped to the micro sign; ``ValueError`` otherwise."""
    if not isinstance(unit, str) or normalise_unit_text(unit) not in ALLOWED_UNITS:
        raise ValueError(f"invalid unit argument: {unit!r}; allowed: {', '.join(ALLOWED_UNITS)}")
    return normalise_unit_text(unit)


def valid_units(rows: DataFrame) -> DataFrame:
    """Rows whose unit is ``%VWC``, ``°C`` or ``µS/cm`` (either micro sign)."""
    return rows.where(is_allowed_unit("unit"))


def match(
    rows: DataFrame,
    site_id: str,
    probe_id: str | None = None,
    date: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    unit: str | None = None,
) -> DataFrame:
    """Rows of one site, optionally one probe, day, date range and unit.

    Ranges include both ends; a start after the end matches nothing. The
    predicates are literals on stored columns, so they reach the Parquet
    scan, and the date ones prune date partitions.
    """
    cond = F.col("site_id") == F.lit(site_id)
    if probe_id is not None:
        cond = cond & (F.col("probe_id") == F.lit(probe_id))
    if date is not None:
        cond = cond & (F.col("date") == F.lit(check_date(date)))
    if start_date is not None or end_date is not None:
        lo, hi = check_date(start_date), check_date(end_date)
        cond = cond & (F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi))
    if unit is not None:
        cond = cond & (normalise_unit("unit") == F.lit(check_unit(unit)))
    return rows.where(cond)


def _newest_dates(rows: DataFrame, n: int) -> DataFrame:
    """``rows`` of the newest dates that hold ``n`` of them; all rows when there are fewer.

    Counting reads the filtered columns only; the dates found then prune the
    partitions from which whole rows are read.
    """
    newest = Window.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = rows.where(F.col("date").isNotNull()).groupBy("date").count()
    found = days.withColumn("rows", F.sum("count").over(newest)).where(F.col("rows") >= n).agg(F.max("date")).first()
    return rows if found[0] is None else rows.where(F.col("date") >= F.lit(found[0]))


def _newest(rows: DataFrame, n: int) -> DataFrame:
    return rows.orderBy(*newest_first()).limit(n)


def latest_rows(rows: DataFrame, n: int = DEFAULT_N, per: list[str] | None = None) -> DataFrame:
    """The ``n`` newest rows, or with ``per`` the ``n`` newest of every group.

    Without ``per`` this is a distributed top-k over the newest dates that
    hold ``n`` rows: each task keeps its own
    ``n`` and one task merges them. With ``per`` (for instance
    ``["site_id"]``) every group is answered in the same job, ranked 1..n in
    a ``rank`` column; the rank filter becomes a per-task group limit before
    the shuffle, so a busy group sends at most ``n`` rows per task. Rows
    whose group keys are null are left out.
    """
    if not per:
        return _newest(_newest_dates(rows, n), n)
    w = Window.partitionBy(*per).orderBy(*newest_first())
    keyed = rows
    for c in per:
        keyed = keyed.where(F.col(c).isNotNull())
    ranked = keyed.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("rank", *rows.columns)


def latest_rows_per_site(rows: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` newest rows of every site, with ``rank`` 1..n."""
    return latest_rows(rows, n, per=["site_id"])


def by_site(rows: DataFrame, site_id: str, n: int = DEFAULT_N) -> DataFrame:
    """Newest rows of one site."""
    return latest_rows(match(rows, site_id), n)


def by_site_probe(rows: DataFrame, site_id: str, probe_id: str, n: int = DEFAULT_N) -> DataFrame:
    """Newest rows of one probe at a site."""
    return latest_rows(match(rows, site_id, probe_id=probe_id), n)


def by_site_date(rows: DataFrame, site_id: str, date: str, n: int = DEFAULT_N) -> DataFrame:
    """Newest rows of one site on one day."""
    return _newest(match(rows, site_id, date=date), n)


def by_site_range(rows: DataFrame, site_id: str, start_date: str, end_date: str, n: int = DEFAULT_N) -> DataFrame:
    """Newest rows of one site over a date range."""
    return latest_rows(match(rows, site_id, start_date=start_date, end_date=end_date), n)


def by_site_probe_date(rows: DataFrame, site_id: str, probe_id: str, date: str, n: int = DEFAULT_N) -> DataFrame:
    """Newest rows of one probe on one day."""
    return _newest(match(rows, site_id, probe_id=probe_id, date=date), n)


def by_site_probe_range(
    rows: DataFrame, site_id: str, probe_id: str, start_date: str, end_date: str, n: int = DEFAULT_N
) -> DataFrame:
    """Newest rows of one probe over a date range."""
    return latest_rows(match(rows, site_id, probe_id=probe_id, start_date=start_date, end_date=end_date), n)


def by_site_probe_date_unit(
    rows: DataFrame, site_id: str, probe_id: str, date: str, unit: str, n: int = DEFAULT_N
) -> DataFrame:
    """Newest rows of one probe, day and unit."""
    return _newest(match(rows, site_id, probe_id=probe_id, date=date, unit=unit), n)


def by_site_probe_unit_range(
    rows: DataFrame, site_id: str, probe_id: str, unit: str, start_date: str, end_date: str, n: int = DEFAULT_N
) -> DataFrame:
    """Newest rows of one probe and unit over a date range."""
    return latest_rows(
        match(rows, site_id, probe_id=probe_id, unit=unit, start_date=start_date, end_date=end_date), n
    )


# --- whole tables of requests -------------------------------------------

def _needs(route: Column, arg: str) -> Column:
    routes = [r for r, args in ROUTE_ARGUMENTS.items() if arg in args]
    return route.isin(*routes)


def request_checks(requests: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing argument check, or null when valid."""
    route = F.col("route")
    known = route.isin(*ROUTE_ARGUMENTS)
    missing = F.lit(False)
    for arg in ("site_id", "probe_id", "date", "start_date", "end_date", "unit"):
        missing = missing | (_needs(route, arg) & F.col(arg).isNull())
    bad_date = F.lit(False)
    for arg in DATE_ARGUMENTS:
        bad_date = bad_date | (_needs(route, arg) & calendar_date(arg).isNull())
    bad_unit = _needs(route, "unit") & ~normalise_unit("unit").isin(*ALLOWED_UNITS)
    reason = (
        F.when(~known, F.lit("unknown_route"))
        .when(missing, F.lit("missing_argument"))
        .when(bad_date, F.lit("invalid_date"))
        .when(bad_unit, F.lit("invalid_unit"))
    )
    return requests.withColumn("reason", reason)


def reject_lookup_requests(requests: DataFrame) -> DataFrame:
    """Requests the service would refuse, with the first failing check."""
    return request_checks(requests).where(F.col("reason").isNotNull()).select("request_id", "route", "reason")


# Day numbers: real dates are days since 1970-01-01; rows without a date
# sort after every real day, and unbounded routes reach below them.
_NULL_DAY = -(2**31) + 2
_LOWEST = -(2**31) + 1
_HIGHEST = 2**31 - 1

# Group levels: the keys a route matches on exactly.
_LEVELS = {
    1: ("site", "site_date", "site_range"),
    2: ("site_probe", "site_probe_date", "site_probe_range"),
    3: ("site_probe_date_unit", "site_probe_unit_range"),
}


def _day(col: Column) -> Column:
    return F.unix_date(col)


def answer_lookup_requests(requests: DataFrame, rows: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Answer every valid request: up to ``n`` newest matching rows, ranked.

    Rejected requests and requests that match nothing give no rows. Routes
    match at one of three levels of exact keys: the site; the site and probe;
    the site, probe and unit. Each row is tagged once per level with that
    level's keys, and only rows whose keys and day are asked for go on to be
    shuffled and sorted. One window keeps the newest ``n`` rows of every
    (level, keys, day) (a per-task group limit before the shuffle) and one
    grouped count gives each group's days with their (capped) row counts as
    a small array, bounded by the calendar. A request walks its group's array
    newest day first within its date bounds and takes days until ``n`` rows
    are covered; only those days' kept rows are joined back and ranked. The
    table is read once for rows and once for counts, and every join is an
    equi-join with bounded fan-out.
    """
    route = F.col("route")
    valid = request_checks(requests).where(F.col("reason").isNull())
    lo = (
        F.when(route.isin("site", "site_probe"), F.lit(_LOWEST))
        .when(_needs(route, "date"), _day(calendar_date("date")))
        .otherwise(_day(calendar_date("start_date")))
    )
    hi = (
        F.when(route.isin("site", "site_probe"), F.lit(_HIGHEST))
        .when(_needs(route, "date"), _day(calendar_date("date")))
        .otherwise(_day(calendar_date("end_date")))
    )
    level = F.lit(1)
    for lv, routes in _LEVELS.items():
        level = F.when(route.isin(*routes), F.lit(lv)).otherwise(level)
    reqs = valid.select(
        "request_id",
        level.alias("__level"),
        "site_id",
        F.when(level >= 2, F.col("probe_id")).otherwise(F.lit("")).alias("__kp"),
        F.when(level == 3, normalise_unit("unit")).otherwise(F.lit("")).alias("__ku"),
        lo.alias("__lo"),
        hi.alias("__hi"),
    ).where(F.col("__lo") <= F.col("__hi"))

    keep = ["id", "site_id", "probe_id", "date", "local_time", "unit", "soil_value", "soil_moisture_content",
            "soil_moisture_depletion_rate"]
    tag = F.explode(
        F.array(
            F.struct(F.lit(1).alias("__level"), F.lit("").alias("__kp"), F.lit("").alias("__ku")),
            F.struct(F.lit(2).alias("__level"), F.col("probe_id").alias("__kp"), F.lit("").alias("__ku")),
            F.struct(F.lit(3).alias("__level"), F.col("probe_id").alias("__kp"), normalise_unit("unit").alias("__ku")),
        )
    ).alias("__t")
    tagged = rows.where(F.col("site_id").isNotNull()).select(
        *keep, F.coalesce(_day(F.col("date")), F.lit(_NULL_DAY)).alias("__day"), tag
    ).select("*", "__t.*").drop("__t")
    group = ["__level", "site_id", "__kp", "__ku"]
    asked = reqs.groupBy(*group).agg(F.min("__lo").alias("__from"), F.max("__hi").alias("__to"))
    same_keys = [tagged[c] == asked[c] for c in group]
    tagged = tagged.join(asked, [*same_keys, F.col("__day").between(F.col("__from"), F.col("__to"))], "left_semi")

    w = Window.partitionBy(*group, "__day").orderBy(*newest_first())
    tops = tagged.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")
    calendar = (
        tagged.groupBy(*group, "__day")
        .agg(F.least(F.count(F.lit(1)), F.lit(n)).alias("__cnt"))
        .groupBy(*group)
        .agg(F.sort_array(F.collect_list(F.struct("__day", "__cnt")), asc=False).alias("__days"))
    )
    in_bounds = F.filter("__days", lambda x: (x["__day"] >= F.col("__lo")) & (x["__day"] <= F.col("__hi")))
    chosen = F.aggregate(
        in_bounds,
        F.struct(F.lit(0).cast("long").alias("got"), F.array().cast("array<int>").alias("days")),
        lambda acc, x: F.when(
            acc["got"] < F.lit(n),
            F.struct((acc["got"] + x["__cnt"]).alias("got"), F.array_append(acc["days"], x["__day"]).alias("days")),
        ).otherwise(acc),
        lambda acc: acc["days"],
    )
    wanted = reqs.join(calendar, group, "inner").select("request_id", *group, F.explode(chosen).alias("__day"))
    cand = wanted.join(tops, [*group, "__day"], "inner").select("request_id", *keep)
    wr = Window.partitionBy("request_id").orderBy(*newest_first())
    ranked = cand.withColumn("rank", F.row_number().over(wr)).where(F.col("rank") <= n)
    return ranked.select(
        "request_id", F.col("rank").cast("int").alias("rank"), "id", "site_id", "probe_id", "date",
        "local_time", "unit", "soil_value", "soil_moisture_content",
    )
