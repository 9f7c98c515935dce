"""Per-site moisture forecasts: additive Holt-Winters (ETS(A,A,A)).

One model per site on daily mean moisture with a weekly season, after
Hyndman, Koehler, Snyder and Grose (2002). Smoothing weights are chosen from
a fixed grid by the sum of squared one-step errors. Everything runs in the
JVM: a site's series is one array (bounded by the calendar), the grid is
exploded per site and the recursion is an ``aggregate`` fold.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.session import default_parallelism

PERIOD = 7
ALPHAS = (0.1, 0.3, 0.5, 0.7)
BETAS = (0.01, 0.05, 0.1)
GAMMAS = (0.05, 0.1, 0.2)
HORIZON = 7


def daily_series(daily: DataFrame, value: str = "mean_moisture") -> DataFrame:
    """Each site's series from its first to last non-null day, gaps carried forward.

    Returns ``site_id``, ``y`` (array of doubles, one per day) and
    ``last_date``. One grouped pass collects a site's known days (bounded
    by the calendar) in date order; each value is then repeated until the
    next known day, which fills missing and null days with the previous
    value.
    """
    known = daily.where(F.col(value).isNotNull())
    pts = known.groupBy("site_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("date"), F.col(value).alias("y")))).alias("pts")
    )
    size = F.size("pts")

    def run(i: Column) -> Column:
        here = F.element_at("pts", i + 1)
        gap = F.when(i < size - 1, F.datediff(F.element_at("pts", i + 2)["date"], here["date"])).otherwise(F.lit(1))
        return F.array_repeat(here["y"], gap)

    return pts.select(
        "site_id",
        F.flatten(F.transform(F.sequence(F.lit(0), size - 1), run)).alias("y"),
        F.element_at("pts", -1)["date"].alias("last_date"),
    )


def _mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / F.lit(float(PERIOD))


def _grid() -> Column:
    return F.array(
        *[
            F.struct(F.lit(a).alias("alpha"), F.lit(b).alias("beta"), F.lit(g).alias("gamma"))
            for a, b, g in product(ALPHAS, BETAS, GAMMAS)
        ]
    )


def ets_fit(daily: DataFrame, value: str = "mean_moisture") -> DataFrame:
    """Fit one additive Holt-Winters model per site.

    Start: level = mean of the first week, trend = (mean of the second week
    - level) / 7, season = first week minus level. Each later day updates
    level, trend and the season slot with the one-step error. Sites with
    fewer than two weeks of days get no model. Ties in squared error go to
    the smallest (alpha, beta, gamma).
    """
    return fit_series(daily_series(daily, value))


def fit_series(series: DataFrame) -> DataFrame:
    """``ets_fit`` on series as ``daily_series`` returns them."""
    m = PERIOD
    series = series.withColumn("n", F.size("y")).where(F.col("n") >= 2 * m)
    # Series are short but take long to fit. Spark sizes tasks by bytes and
    # would put them all into one, unless their number is given.
    series = series.repartition(4 * default_parallelism(series.sparkSession), "site_id")
    y = F.col("y")
    level0 = _mean(F.slice(y, 1, m))
    trend0 = (_mean(F.slice(y, m + 1, m)) - level0) / F.lit(float(m))
    cand = series.select(
        "site_id", "y", "n", "last_date", F.explode(_grid()).alias("p"),
        level0.alias("l0"), trend0.alias("b0"),
    )
    alpha, beta, gamma = F.col("p.alpha"), F.col("p.beta"), F.col("p.gamma")
    init = F.struct(
        F.col("l0").alias("l"),
        F.col("b0").alias("b"),
        F.transform(F.slice(y, 1, m), lambda x: x - F.col("l0")).alias("s"),
        F.lit(0.0).alias("sse"),
    )

    def step(acc: Column, j: Column) -> Column:
        slot = j % m
        e = F.element_at(y, j + 1) - (acc["l"] + acc["b"] + F.element_at(acc["s"], slot + 1))
        return F.struct(
            (acc["l"] + acc["b"] + alpha * e).alias("l"),
            (acc["b"] + beta * e).alias("b"),
            F.transform(acc["s"], lambda x, k: F.when(k == slot, x + gamma * e).otherwise(x)).alias("s"),
            (acc["sse"] + e * e).alias("sse"),
        )

    fitted = cand.select(
        "site_id", "n", "last_date", "p",
        F.aggregate(F.sequence(F.lit(m), F.col("n") - 1), init, step).alias("st"),
    )
    best = fitted.groupBy("site_id").agg(
        F.min_by(
            F.struct("p", "st", "n", "last_date"),
            F.struct(F.col("st.sse"), F.col("p.alpha"), F.col("p.beta"), F.col("p.gamma")),
        ).alias("b")
    )
    season = F.transform(F.sequence(F.lit(0), F.lit(m - 1)), lambda k: F.element_at(F.col("b.st.s"), (F.col("b.n") + k) % m + 1))
    return best.select(
        "site_id",
        F.col("b.p.alpha").alias("alpha"),
        F.col("b.p.beta").alias("beta"),
        F.col("b.p.gamma").alias("gamma"),
        F.col("b.st.sse").alias("sse"),
        F.col("b.st.l").alias("level"),
        F.col("b.st.b").alias("trend"),
        season.alias("season"),
        F.col("b.n").cast("int").alias("n_points"),
        F.col("b.last_date").alias("last_date"),
    )


def ets_forecast(models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``horizon`` daily forecasts per fitted site: level + h * trend + season slot."""
    h = F.col("h")
    return models.select("site_id", "level", "trend", "season", "last_date",
                         F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("h")).select(
        "site_id",
        h.cast("int").alias("h"),
        F.date_add("last_date", h).alias("date"),
        (F.col("level") + h * F.col("trend") + F.element_at("season", (h - 1) % F.size("season") + 1)).alias("forecast"),
    )


def forecast_accuracy(daily: DataFrame, value: str = "mean_moisture") -> DataFrame:
    """Errors of each site's forecast for its last week, which the fit does not see.

    Only days with a value of their own are compared, not carried ones. Beside
    the mean absolute and root mean squared error stands the mean absolute
    error of repeating the week before. Sites with under three weeks of days
    have no row.
    """
    held = PERIOD
    series = daily_series(daily, value).where(F.size("y") >= 3 * PERIOD)
    before = series.select(
        "site_id", F.slice("y", 1, F.size("y") - held).alias("y"), F.date_sub("last_date", held).alias("last_date")
    )
    last_week = before.select("site_id", F.slice("y", -PERIOD, PERIOD).alias("last_week"))
    actual = daily.where(F.col(value).isNotNull()).select("site_id", "date", F.col(value).alias("actual"))
    compared = ets_forecast(fit_series(before), held).join(actual, ["site_id", "date"]).join(last_week, "site_id")
    error = F.col("forecast") - F.col("actual")
    return compared.groupBy("site_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(F.element_at("last_week", F.col("h")) - F.col("actual"))).alias("naive_mae"),
    )
