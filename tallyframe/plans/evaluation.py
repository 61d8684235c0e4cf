"""How well past figures foretell later ones: the error of the case forecast, and the delay from
cases to deaths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.series import PLACE_FIRST, location_series, with_location_changes
from ..sources.tables import long_feeds, raw_feeds
from . import models
from .layers import DAILY_METRICS_SQL
from .series_reports import LOCATION_DAILY_CHANGES_SQL


def forecast_backtest(spark: SparkSession, data_dir: str, history: int = 28,
                      horizon: int = 7) -> DataFrame:
    """Mean absolute error of the linear case forecast, per country and days ahead, next to that of
    repeating the last value.

    Every country-day with enough history is taken as the last known day. Its line is fitted from sums
    over a sliding frame, in whole numbers, and compared with the value found some days later by a frame
    over the dates. All of it is one sorted pass over each country.
    """
    daily = models.daily_metrics(models.staged_metrics(*raw_feeds(spark, data_dir)))
    of_country = Window.partitionBy("country_region")
    last = of_country.orderBy("day").rowsBetween(1 - history, 0)
    t, y = F.when(F.col("new_cases").isNotNull(), F.col("t")), F.col("new_cases")
    fitted = (daily.select("country_region", F.unix_date("date").alias("day"), "new_cases")
              .withColumn("t", F.row_number().over(of_country.orderBy("day")).cast("long"))
              .select("country_region", "new_cases", "t", F.count(y).over(last).alias("n"),
                      F.sum(t).over(last).alias("st"), F.sum(y).over(last).alias("sy"),
                      F.sum(t * t).over(last).alias("stt"), F.sum(t * y).over(last).alias("sty"),
                      *[F.max("new_cases").over(of_country.orderBy("day").rangeBetween(h, h))
                        .alias(f"in_{h}") for h in range(1, horizon + 1)]))
    n, st, sy = F.col("n"), F.col("st"), F.col("sy")
    slope = (n * F.col("sty") - st * sy) / (n * F.col("stt") - st * st)
    later = F.inline(F.array(*[F.struct(F.lit(h).alias("days_ahead"), F.col(f"in_{h}").alias("actual"))
                               for h in range(1, horizon + 1)]))
    scored = (fitted.where((F.col("t") >= history) & y.isNotNull() & (n >= 2))
              .withColumn("slope", slope)
              .select("country_region", "new_cases", "t", "n", "st", "sy", "slope", later)
              .where("actual is not null"))
    forecast = (sy - F.col("slope") * st) / n + F.col("slope") * (F.col("t") + F.col("days_ahead"))
    return (scored.groupBy("country_region", "days_ahead")
            .agg(F.count(F.lit(1)).alias("forecasts"),
                 F.avg(F.abs(forecast - F.col("actual"))).alias("mean_abs_error"),
                 F.avg(F.abs(y - F.col("actual"))).alias("repeat_abs_error")))


def trailing_median(values: np.ndarray, rows: int) -> np.ndarray:
    """Median of each value and up to ``rows - 1`` values before it."""
    first = [np.median(values[:k]) for k in range(1, min(rows, len(values) + 1))]
    return np.concatenate([first, np.median(sliding_window_view(values, rows), axis=1)
                           if len(values) >= rows else []])


def delay_correlations(days: np.ndarray, of_deaths: np.ndarray, changes: np.ndarray, delays: int,
                       rows: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """For each delay from 0: the number of pairs of smoothed cases and later smoothed deaths, and their
    correlation, NaN for none.

    ``changes`` are the daily changes of one location, ``of_deaths`` tells those of its deaths. The deaths
    are put on an axis of calendar days and looked up there for each day with cases and each delay. Sums of
    whole and half numbers are exact, so equal values differ from their mean by exactly 0.
    """
    (case_days, x), (death_days, deaths) = (
        (days[of][order], trailing_median(changes[of][order], rows))
        for of in (~of_deaths, of_deaths) for order in [np.argsort(days[of])])
    figures, known = np.zeros((2, np.ptp(days) + 1 + delays))
    figures[death_days - days.min()], known[death_days - days.min()] = deaths, 1
    later = case_days - days.min() + np.arange(delays + 1)[:, None]
    y, both = figures.take(later), known.take(later)
    pairs = both.sum(axis=1)
    x, y = ((side - ((side * both).sum(axis=1) / np.maximum(pairs, 1))[:, None]) * both for side in (x, y))
    spread_x, spread_y = (np.einsum("ij,ij->i", side, side) for side in (x, y))
    pearson = np.full(len(pairs), np.nan)
    np.divide(np.einsum("ij,ij->i", x, y), np.sqrt(spread_x * spread_y), out=pearson,
              where=(spread_x > 0) & (spread_y > 0))
    return pairs.astype(int), pearson


def death_delay_correlation(spark: SparkSession, data_dir: str, delays: int = 28) -> DataFrame:
    """Correlation of daily deaths with the daily cases 0 to ``delays`` days earlier, per location.

    Both series are smoothed by a median over seven rows. One task step handles one location at a time,
    which holds at most two values a day.
    """
    series = location_series(long_feeds(spark, data_dir, ("confirmed", "deaths")), PLACE_FIRST)
    changes = with_location_changes(series, PLACE_FIRST).select(
        "province_state", "country_region", (F.col("feed") == "deaths").alias("of_deaths"),
        F.unix_date("date").alias("day"), F.col("new_value").cast("double"))

    def correlate(place: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        days, of_deaths, new = (rows[c].to_numpy() for c in ("day", "of_deaths", "new_value"))
        found = 0 < of_deaths.sum() < len(of_deaths)
        pairs, pearson = delay_correlations(days, of_deaths, new, delays) if found else ([], [])
        return pa.table({
            **{c: pa.repeat(of_place, len(pairs)) for c, of_place in zip(PLACE_FIRST, place)},
            "delay_days": pa.array(range(len(pairs)), pa.int32()), "pairs": pa.array(pairs, pa.int64()),
            "pearson": pa.array(pearson, pa.float64(), from_pandas=True)})

    return changes.groupBy("province_state", "country_region").applyInArrow(
        correlate, "province_state string, country_region string, delay_days int, pairs long, "
        "pearson double")


FORECAST_BACKTEST_SQL = f"""
WITH d AS ({DAILY_METRICS_SQL}),
r AS (SELECT country_region, date, new_cases, row_number() OVER (PARTITION BY country_region ORDER BY date) AS t
      FROM d),
fit AS (
  SELECT country_region, date, new_cases, t, regr_slope(new_cases, t) OVER f AS b,
         regr_intercept(new_cases, t) OVER f AS a, COUNT(new_cases) OVER f AS n
  FROM r WINDOW f AS (PARTITION BY country_region ORDER BY date ROWS 27 PRECEDING)),
s AS (
  SELECT o.country_region, h::INTEGER AS days_ahead, o.a + o.b * (o.t + h) AS forecast,
         o.new_cases AS repeated, d.new_cases AS actual
  FROM fit o, range(1, 8) AS x(h)
  JOIN d ON d.country_region IS NOT DISTINCT FROM o.country_region AND d.date = o.date + h::INTEGER
  WHERE o.t >= 28 AND o.n >= 2 AND o.new_cases IS NOT NULL AND d.new_cases IS NOT NULL)
SELECT country_region, days_ahead, COUNT(*)::BIGINT AS forecasts,
       AVG(abs(forecast - actual)) AS mean_abs_error, AVG(abs(repeated - actual)) AS repeat_abs_error
FROM s GROUP BY ALL
"""

DEATH_DELAY_CORRELATION_SQL = f"""
WITH s AS (
  SELECT feed, province_state, country_region, date,
         median(new_value) OVER (PARTITION BY feed, province_state, country_region ORDER BY date
                                 ROWS 6 PRECEDING) AS v
  FROM ({LOCATION_DAILY_CHANGES_SQL}) WHERE feed <> 'recovered'),
l AS (SELECT province_state, country_region FROM s GROUP BY ALL HAVING COUNT(DISTINCT feed) = 2),
p AS (
  SELECT c.province_state, c.country_region, h AS delay_days, c.v AS x, d.v AS y
  FROM s c, range(0, 29) AS r(h)
  JOIN s d ON d.feed = 'deaths' AND d.province_state = c.province_state
    AND d.country_region IS NOT DISTINCT FROM c.country_region AND d.date = c.date + h::INTEGER
  WHERE c.feed = 'confirmed')
SELECT l.province_state, l.country_region, h::INTEGER AS delay_days, COUNT(p.x)::BIGINT AS pairs,
       CASE WHEN MIN(p.x) < MAX(p.x) AND MIN(p.y) < MAX(p.y) THEN corr(p.y, p.x) END AS pearson
FROM l CROSS JOIN range(0, 29) AS r(h)
LEFT JOIN p ON p.province_state = l.province_state
  AND p.country_region IS NOT DISTINCT FROM l.country_region AND p.delay_days = h
GROUP BY ALL
"""
