"""Row-multiset comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("soil_readings", "sensor_messages", "weather_responses", "lookup_requests")


def canonical(value):
    """A comparable form: floats to 9 significant digits, times as text."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        # Spark returns instants as naive local times of this process;
        # bring zone-aware values to the same form.
        if value.tzinfo is not None:
            value = value.astimezone().replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    return value


def rows(records, columns=None):
    out = Counter()
    for r in records:
        vals = [r[c] for c in columns] if columns is not None else list(r)
        out[tuple(canonical(v) for v in vals)] += 1
    return out


def duckdb_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return rows(rel.fetchall())


def spark_rows(df):
    cols = df.columns
    return rows([r.asDict(recursive=True) for r in df.collect()], cols)


def difference(spark_df, data_dir: str, sql: str, limit: int = 5):
    """Rows only in Spark and only in SQL (each at most ``limit``)."""
    got = spark_rows(spark_df)
    want = duckdb_rows(data_dir, sql, spark_df.columns)
    only_spark = list((got - want).items())[:limit]
    only_sql = list((want - got).items())[:limit]
    return only_spark, only_sql, sum(got.values()), sum(want.values())
