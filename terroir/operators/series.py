"""Ordered differences along a series, without putting a whole series in one task.

A plain ``lag`` over ``Window.partitionBy(series)`` sends every row of a
series to one task; one busy site can hold a large share of all readings.
Here the series is cut into buckets by a prefix of the ordering text (text
order is consistent with prefix order, so buckets are contiguous runs of the
series). The lag runs inside each bucket; the first row of a bucket takes
its predecessor from a small table holding the last row of every bucket,
carried forward one bucket by a window over that table. The big shuffle is
keyed by (series, bucket) and is reused by the join that brings the
carried values back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.session import shuffle_partitions


def _key_columns(names: Sequence[str]) -> dict[str, Column]:
    # Null keys form their own series: encode each key as a non-null
    # (is-null flag, value) pair so plain equi-joins and hash partitioning
    # treat nulls as one group.
    cols: dict[str, Column] = {}
    for i, n in enumerate(names):
        cols[f"__k{i}_null"] = F.col(n).isNull()
        cols[f"__k{i}"] = F.coalesce(F.col(n).cast("string"), F.lit(""))
    return cols


def lagged_difference(
    df: DataFrame,
    value: str,
    series: Sequence[str],
    order: Sequence[str],
    out: str,
    bucket_chars: int | None = 13,
    tiebreak: Sequence[str] = (),
    keep_partition: bool = False,
) -> DataFrame:
    """Add ``out = value - previous value`` along each series.

    Rows are ordered by ``order`` (ascending, nulls first); the first row of
    a series uses 0 as its predecessor, and a null on either side gives
    null. ``tiebreak`` columns only make the order total among rows that tie
    on ``order``. The bucket is the first ``bucket_chars`` characters of the
    first ordering column. With None a series stays whole, which spares the
    carried values where the rows are few.

    With ``keep_partition`` the (series, bucket) key columns stay on the
    result and are listed in ``partition_columns(series)``; later windows
    keyed by them, or by a refinement of them, reuse this shuffle.
    """
    keys = _key_columns(series)
    whole = bucket_chars is None
    bucket = F.lit("") if whole else F.coalesce(F.substring(F.col(order[0]), 1, bucket_chars), F.lit(""))
    d = df.withColumns({**keys, "__b_null": F.lit(False) if whole else F.col(order[0]).isNull(), "__b": bucket})
    key_names = list(keys)
    part = key_names + ["__b_null", "__b"]
    sort = [F.col(c).asc_nulls_first() for c in [*order, *tiebreak]]

    w = Window.partitionBy(*part).orderBy(*sort)
    keyed = d
    if not whole:
        d = d.repartition(shuffle_partitions(df.sparkSession), *part)
    d = d.withColumn("__prev", F.lag(F.struct(F.col(value).alias("v")), 1).over(w))

    if whole:
        prev = F.when(F.col("__prev").isNotNull(), F.col("__prev.v")).otherwise(F.lit(0.0))
        d = d.withColumn(out, F.col(value) - prev).drop("__prev")
        return d if keep_partition else d.drop(*part)

    # The last row of every bucket, grouped with a map-side partial
    # aggregate (each task ships one row per bucket), then the previous
    # bucket's last row by a window over this small table. This branch
    # reads only the ordering and value columns.
    last = keyed.groupBy(*part).agg(
        F.max_by(F.struct(F.col(value).alias("v")), F.struct(*[F.col(c) for c in [*order, *tiebreak]])).alias("__last")
    )
    wb = Window.partitionBy(*key_names).orderBy(F.col("__b_null").desc(), F.col("__b").asc())
    carry = last.select(*part, F.lag("__last", 1).over(wb).alias("__carry"))

    d = d.join(carry, part, "left")
    prev = (
        F.when(F.col("__prev").isNotNull(), F.col("__prev.v"))
        .when(F.col("__carry").isNotNull(), F.col("__carry.v"))
        .otherwise(F.lit(0.0))
    )
    d = d.withColumn(out, F.col(value) - prev).drop("__prev", "__carry")
    return d if keep_partition else d.drop(*part)


def partition_columns(series: Sequence[str]) -> list[str]:
    """Names of the (series, bucket) key columns ``lagged_difference`` keeps."""
    return list(_key_columns(series)) + ["__b_null", "__b"]
