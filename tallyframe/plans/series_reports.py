"""Analyses of the cumulative series: per location (from the stored feeds) and per country
(from the country-day table).

Location analyses deal the rows out by location, reduce repeated rows to one value per feed,
location and day, then window per location. Country analyses read the country-day table,
which holds one row per country and day. A window partition therefore never holds more rows
than there are days in the series, however large a country or location is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..functions.duckdb_text import d_pct
from ..functions.expressions import pct, province_key
from ..operators.series import (
    LOCATION, PLACE_FIRST, join_on, location_series, previous, with_location_changes,
)
from ..sources.tables import long_feeds, raw_feeds
from . import models
from .layers import (
    COUNTRY_MORTALITY_ANALYSIS_SQL, DAILY_METRICS_SQL, STAGED_METRICS_SQL,
)
from .models import rank_desc
from .reporting import country_mortality_analysis

COUNTRY = ("country_region",)


def _series(spark: SparkSession, data_dir: str, feeds=("confirmed", "deaths", "recovered"), by=LOCATION):
    return location_series(long_feeds(spark, data_dir, feeds), by)


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country-day table of the stored feeds (without writing it)."""
    return models.daily_metrics(models.staged_metrics(*raw_feeds(spark, data_dir)))


def location_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily changes of every location's cumulative series, for all three feeds. The first
    change of a location is its first value; changes may be negative."""
    s = with_location_changes(_series(spark, data_dir))
    return s.select(*LOCATION, "date", "value", "new_value")


def location_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily percentage growth of each location's confirmed total; NULL unless the previous
    value exists and is above 0."""
    s = _series(spark, data_dir, ("confirmed",))
    prev = previous("value", LOCATION)
    return s.select("province_state", "country_region", "date", F.col("value").alias("confirmed"),
                    F.when(prev > 0, pct(F.col("value") - prev, prev)).alias("growth_pct"))


def location_moving_average(spark: SparkSession, data_dir: str, rows: int = 7) -> DataFrame:
    """Trailing mean of daily new confirmed cases over this row and up to ``rows - 1``
    previous rows of the location, not rounded."""
    s = with_location_changes(_series(spark, data_dir, ("confirmed",)))
    w = Window.partitionBy(*LOCATION).orderBy("date").rowsBetween(-(rows - 1), 0)
    return s.select("province_state", "country_region", "date", "new_value",
                    F.avg("new_value").over(w).alias("avg_7"))


def cumulative_decreases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day on which a location's cumulative series went below its previous value."""
    s = with_location_changes(_series(spark, data_dir))
    return (s.filter(F.col("value") < F.col("previous_value"))
            .select(*LOCATION, "date", "previous_value", "value",
                    (F.col("previous_value") - F.col("value")).alias("drop_size")))


def zero_filled_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of zero inside a series, preceded and followed by a value above 0.

    Runs are numbered by the count of non-zero rows before them (a running sum), then each run
    is one group of the zero rows.
    """
    s = _series(spark, data_dir)
    w = Window.partitionBy(*LOCATION).orderBy("date")
    marked = (s.withColumn("_before", F.lag("value").over(w))
              .withColumn("_after", F.lead("value").over(w))
              .withColumn("_run", F.sum(F.when(F.col("value") != 0, 1).otherwise(0))
                          .over(w.rowsBetween(Window.unboundedPreceding, 0))))
    runs = (marked.filter(F.col("value") == 0)
            .groupBy(*LOCATION, "_run")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("days"),
                 F.min_by("_before", "date").alias("_before"),
                 F.max_by("_after", "date").alias("_after")))
    return (runs.filter((F.col("_before") > 0) & (F.col("_after") > 0))
            .select(*LOCATION, "first_date", "last_date", F.col("days").cast("long")))


def monotone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed and death series lowered to be non-decreasing: each value becomes the minimum
    of itself and every later value. Computed as a running minimum in reverse date order, so
    each row costs constant work."""
    s = _series(spark, data_dir, ("confirmed", "deaths"))
    w = (Window.partitionBy(*LOCATION).orderBy(F.desc("date"))
         .rowsBetween(Window.unboundedPreceding, 0))
    return s.select(*LOCATION, "date", "value", F.min("value").over(w).alias("repaired"))


def latest_location_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest confirmed value of every location, with the deaths and recovered values of
    the latest day at or before it (an as-of lookup per location)."""
    key = ["province_state", "country_region"]
    of = lambda feed, column: F.when(F.col("feed") == feed, F.col(column))
    # up to the last confirmed day; the window and the grouping share one shuffle and sort by place
    known = (_series(spark, data_dir, by=PLACE_FIRST)
             .withColumn("last_date", F.max(of("confirmed", "date")).over(Window.partitionBy(*key)))
             .filter(F.col("date") <= F.col("last_date")))
    values = {feed: F.max_by("value", of(feed, "date")) for feed in ("confirmed", "deaths", "recovered")}
    return (known.groupBy(*key)
            .agg(F.max("last_date").alias("last_date"), *[v.alias(feed) for feed, v in values.items()],
                 *[F.max(of(feed, "date")).alias(f"{feed}_date") for feed in ("deaths", "recovered")])
            .select(*key, "last_date", "confirmed", "deaths", "deaths_date", "recovered",
                    "recovered_date"))


def anomaly_days(spark: SparkSession, data_dir: str, history: int = 28,
                 threshold: float = 5.0) -> DataFrame:
    """Location-days whose new confirmed cases depart from the median of the previous
    ``history`` rows by more than ``threshold`` median absolute deviations.

    The previous rows are ``history`` lags of one window (a single sorted pass per location),
    so each row carries exactly ``history`` values. The median and the median absolute
    deviation of those values are computed for a whole Arrow batch of rows at once with NumPy.
    """
    s = with_location_changes(_series(spark, data_dir, ("confirmed",)))
    w = Window.partitionBy(*LOCATION).orderBy("date")
    lags = [F.lag("new_value", k).over(w) for k in range(1, history + 1)]
    framed = (s.withColumn("_prev", F.array(*lags))
              .filter(F.get(F.col("_prev"), history - 1).isNotNull())
              .withColumn("_robust", _median_and_mad("_prev")))
    out = framed.select("province_state", "country_region", "date", "new_value",
                        F.col("_robust.median").alias("baseline_median"),
                        F.col("_robust.mad").alias("mad"))
    return out.filter((F.col("mad") > 0) &
                      (F.abs(F.col("new_value") - F.col("baseline_median"))
                       > threshold * F.col("mad")))


@pandas_udf(T.StructType([T.StructField("median", T.DoubleType()),
                          T.StructField("mad", T.DoubleType())]))
def _median_and_mad(windows: pd.Series) -> pd.DataFrame:
    """Median of each row's values and the median of their absolute deviations from it; an
    even count takes the mean of the two middle values."""
    if len(windows) == 0:
        return pd.DataFrame({"median": pd.Series(dtype="float64"),
                             "mad": pd.Series(dtype="float64")})
    values = np.vstack(windows.to_numpy()).astype("float64")
    median = np.median(values, axis=1)
    mad = np.median(np.abs(values - median[:, None]), axis=1)
    return pd.DataFrame({"median": median, "mad": mad})


# --- country analyses over the country-day table -------------------------------------------

def country_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's share of the world's confirmed total on each day.

    The world totals are a per-day aggregate joined back, rather than a window over a day.
    """
    daily = _daily(spark, data_dir)
    world = daily.groupBy("date").agg(F.sum("total_confirmed").alias("_world"))
    return (daily.join(world, "date")
            .select("country_region", "date", "total_confirmed",
                    pct("total_confirmed", "_world").alias("share_pct")))


def daily_country_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country ranks by confirmed total on every day, and the move since the country's
    previous date (positive means it climbed)."""
    daily = _daily(spark, data_dir)
    ranked = daily.select("country_region", "date", "total_confirmed",
                          rank_desc("total_confirmed", partition_by=("date",)).alias("rank"))
    return ranked.withColumn("rank_change", previous("rank", COUNTRY) - F.col("rank"))


def weekly_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday-to-Sunday roll-up of new cases and deaths per country."""
    daily = _daily(spark, data_dir)
    week_start = F.date_sub("date", (F.dayofweek("date") + 5) % 7)
    return (daily.groupBy("country_region", week_start.alias("week_start"))
            .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
                 F.count(F.lit(1)).cast("long").alias("days"),
                 F.max_by("total_confirmed", "date").alias("last_total_confirmed")))


def _peak(daily: DataFrame, measure: str, date_name: str, value_name: str) -> DataFrame:
    order = F.struct(F.col(measure), -F.unix_date("date"))
    return (daily.filter(F.col(measure).isNotNull()).groupBy("country_region")
            .agg(F.max_by("date", order).alias(date_name),
                 F.max(measure).alias(value_name)))


def country_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest day with each country's largest new cases."""
    return _peak(_daily(spark, data_dir), "new_cases", "peak_date", "peak_new_cases")


def active_cases_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's largest active-case total and the earliest day it was reached."""
    return _peak(_daily(spark, data_dir), "total_active", "peak_date", "peak_active")


def first_case_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each country first reported a case and a death, and the days in between."""
    daily = _daily(spark, data_dir)
    out = daily.groupBy("country_region").agg(
        F.min(F.when(F.col("total_confirmed") > 0, F.col("date"))).alias("first_case_date"),
        F.min(F.when(F.col("total_deaths") > 0, F.col("date"))).alias("first_death_date"))
    return out.withColumn("days_between",
                          F.datediff("first_death_date", "first_case_date").cast("int"))


def daily_top_countries(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` countries with the most new cases on each day."""
    daily = _daily(spark, data_dir).filter(F.col("new_cases").isNotNull())
    w = Window.partitionBy("date").orderBy(F.desc("new_cases"), F.asc_nulls_last("country_region"))
    return (daily.select("date", F.row_number().over(w).alias("position"), "country_region",
                         "new_cases")
            .filter(F.col("position") <= top)
            .withColumn("position", F.col("position").cast("int")))


def country_fatality_trend(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Rolling case fatality ratio over this row and up to ``days - 1`` previous rows."""
    daily = _daily(spark, data_dir)
    w = Window.partitionBy("country_region").orderBy("date").rowsBetween(-(days - 1), 0)
    out = daily.select("country_region", "date",
                       F.sum("new_cases").over(w).alias("cases"),
                       F.sum("new_deaths").over(w).alias("deaths"))
    return out.withColumn("cfr_28", F.when(F.col("cases") > 0, pct("deaths", "cases")))


def outbreak_periods(spark: SparkSession, data_dir: str, quiet_days: int = 14) -> DataFrame:
    """Active periods (days with new cases above 0) separated by more than ``quiet_days``
    calendar days without an active day."""
    active = _daily(spark, data_dir).filter(F.col("new_cases") > 0)
    w = Window.partitionBy("country_region").orderBy("date")
    starts = F.when(F.datediff("date", F.lag("date").over(w)) <= quiet_days, 0).otherwise(1)
    numbered = (active.withColumn("_start", starts)
                .withColumn("_period", F.sum("_start").over(
                    w.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("country_region", "_period")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).cast("long").alias("active_days"),
                 F.sum("new_cases").alias("cases"))
            .drop("_period"))


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each country's confirmed total took to double up to its latest date: the latest
    date T, its total C, and T minus the latest earlier date whose total is at most C/2."""
    daily = _daily(spark, data_dir).select(
        "country_region", "date", "total_confirmed",
        F.max_by("total_confirmed", "date").over(Window.partitionBy("country_region")).alias("_last"))
    # the latest day itself holds at most half of its total only if that is not above 0
    half = F.max(F.when(F.col("total_confirmed") * 2 <= F.col("_last"), F.col("date")))
    return (daily.groupBy("country_region")
            .agg(F.max("date").alias("latest_date"), F.max("_last").alias("total_confirmed"),
                 half.alias("_half_date"))
            .select("country_region", "latest_date", "total_confirmed",
                    F.when(F.col("total_confirmed") > 0,
                           F.datediff("latest_date", "_half_date")).cast("int")
                    .alias("doubling_days")))


def feed_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of days per country and size of their new cases.

    A bucket is the number of decimal digits, negative for negative new cases: 0 holds zeros, 1 holds 1
    to 9, -3 holds -999 to -100. Days without a figure are in bucket NULL.
    """
    new = F.col("new_cases")
    digits = F.length(F.regexp_replace(new.cast("string"), "-", ""))
    bucket = F.when(new == 0, 0).when(new > 0, digits).when(new < 0, -digits)
    return (_daily(spark, data_dir).groupBy("country_region", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("days")))


def case_forecast(spark: SparkSession, data_dir: str, history: int = 28,
                  horizon: int = 7) -> DataFrame:
    """Seven-day forecast of daily new cases from an ordinary least-squares line through each
    country's last ``history`` rows. The fit uses the five sums of the normal equations, so it
    is one aggregate per country."""
    daily = _daily(spark, data_dir)
    w = Window.partitionBy("country_region").orderBy(F.desc("date"))
    last = (daily.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= history))
    k = F.count(F.lit(1)).over(Window.partitionBy("country_region"))
    pts = last.withColumn("_k", k).withColumn("t", (F.col("_k") - F.col("_rn") + 1).cast("double"))
    y = F.col("new_cases").cast("double")
    fit = (pts.groupBy("country_region").agg(
        F.max("_k").alias("k"), F.max("date").alias("last_date"),
        F.count(y).alias("n"),
        F.sum(F.when(y.isNotNull(), F.col("t"))).alias("st"), F.sum(y).alias("sy"),
        F.sum(F.when(y.isNotNull(), F.col("t") * F.col("t"))).alias("stt"),
        F.sum(F.col("t") * y).alias("sty")))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    fit = (fit.filter((F.col("n") >= 2) & (den != 0))
           .withColumn("b", (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den)
           .withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n")))
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    return (fit.select("country_region", "k", "last_date", "a", "b", h)
            .select("country_region", F.date_add("last_date", F.col("h")).alias("date"),
                    (F.col("a") + F.col("b") * (F.col("k") + F.col("h"))).alias("forecast")))


_SMOOTHED = T.StructType([
    T.StructField("country_region", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("new_cases", T.LongType()), T.StructField("smoothed", T.DoubleType()),
])


SMOOTHING = 0.3


def _smooth_country(pdf):
    pdf = pdf.sort_values("date")
    weighted = pdf["new_cases"].astype("float64").ewm(alpha=SMOOTHING, adjust=False, ignore_na=True)
    pdf = pdf.assign(smoothed=weighted.mean(), new_cases=pdf["new_cases"].astype("Int64"))
    return pdf[["country_region", "date", "new_cases", "smoothed"]]


def smoothed_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smoothed daily new cases per country (weight 0.3 on the new value).

    The recurrence is sequential, so each country's day series (one row per day, bounded by
    the day span) is smoothed in one Arrow batch with ``applyInPandas``.
    """
    daily = _daily(spark, data_dir).select("country_region", "date", "new_cases")
    return daily.groupBy("country_region").applyInPandas(_smooth_country, _SMOOTHED)


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily confirmed and death totals per location, per country and for the world, from one
    grouping-sets aggregate over the fact table."""
    staged = models.staged_metrics(*raw_feeds(spark, data_dir))
    g = (staged.rollup("date", "country_region", "province_state")
         .agg(F.sum("confirmed_cases").alias("confirmed"), F.sum("death_count").alias("deaths"),
              F.count(F.lit(1)).cast("long").alias("rows"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "location").when(F.col("_gid") == 1, "country")
             .when(F.col("_gid") == 3, "world"))
    return (g.filter(F.col("_gid").isin(0, 1, 3))
            .select(level.alias("level"), "date", "country_region", "province_state",
                    "confirmed", "deaths", "rows"))


def province_share_of_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's share of its country's confirmed total on the country's latest date."""
    staged = models.staged_metrics(*raw_feeds(spark, data_dir))
    latest = staged.groupBy("country_region").agg(F.max("date").alias("date"))
    on_latest = join_on(staged, latest, ["country_region", "date"], "left_semi")
    loc = (on_latest.groupBy(province_key().alias("province_state"), "country_region", "date")
           .agg(F.sum("confirmed_cases").alias("confirmed")))
    country = loc.groupBy("country_region").agg(F.sum("confirmed").alias("_country"))
    return (join_on(loc, country, ["country_region"])
            .select("province_state", "country_region", "date", "confirmed",
                    pct("confirmed", "_country").alias("share_pct")))


def cases_mortality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample Pearson correlation between peak cases and mortality across the countries of the
    mortality report; NULL for fewer than two pairs or a zero variance."""
    m = country_mortality_analysis(_daily(spark, data_dir))
    pairs = m.filter(F.col("total_cases").isNotNull() & F.col("mortality_rate").isNotNull())
    x, y = F.col("total_cases").cast("double"), F.col("mortality_rate")
    return pairs.agg(F.count(F.lit(1)).cast("long").alias("countries"),
                     F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
                     .alias("pearson"))


def approx_growth_quantiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of location growth rates per day, from mergeable
    quantile sketches (relative rank error 1/accuracy)."""
    g = location_growth_rates(spark, data_dir).filter(F.col("growth_pct").isNotNull())
    q = F.percentile_approx("growth_pct", [0.5, 0.9], accuracy)
    return (g.groupBy("date").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
            .select("date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))



# DuckDB statements of what the analyses return, over the stored tables.
_LONG = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, province_state, country_region, lat, long, date, {f} AS value "
    f"FROM raw_{f}" for f in ("confirmed", "deaths", "recovered"))

_SERIES = f"""
series AS (
  SELECT feed, coalesce(province_state, '') AS province_state, country_region, date,
         MAX(value) AS value
  FROM ({_LONG}) WHERE value IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT *, lag(value) OVER w AS previous_value,
         value - coalesce(lag(value) OVER w, 0) AS new_value
  FROM series WINDOW w AS (PARTITION BY feed, province_state, country_region ORDER BY date))
"""

_DAILY = f"daily AS ({DAILY_METRICS_SQL})"

LOCATION_DAILY_CHANGES_SQL = f"""
WITH {_SERIES}
SELECT feed, province_state, country_region, date, value, new_value FROM changes
"""

LOCATION_GROWTH_RATES_SQL = f"""
WITH {_SERIES}
SELECT province_state, country_region, date, value AS confirmed,
       CASE WHEN previous_value > 0 THEN {d_pct('value - previous_value', 'previous_value')} END
         AS growth_pct
FROM changes WHERE feed = 'confirmed'
"""

LOCATION_MOVING_AVERAGE_SQL = f"""
WITH {_SERIES}
SELECT province_state, country_region, date, new_value,
       AVG(new_value) OVER (PARTITION BY province_state, country_region ORDER BY date
                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7
FROM changes WHERE feed = 'confirmed'
"""

CUMULATIVE_DECREASES_SQL = f"""
WITH {_SERIES}
SELECT feed, province_state, country_region, date, previous_value, value,
       previous_value - value AS drop_size
FROM changes WHERE value < previous_value
"""

MONOTONE_REPAIR_SQL = f"""
WITH {_SERIES}
SELECT feed, province_state, country_region, date, value,
       MIN(value) OVER (PARTITION BY feed, province_state, country_region ORDER BY date
                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS repaired
FROM series WHERE feed IN ('confirmed', 'deaths')
"""

ZERO_FILLED_GAPS_SQL = f"""
WITH {_SERIES},
marked AS (
  SELECT *, lag(value) OVER w AS before_value, lead(value) OVER w AS after_value,
         SUM(CASE WHEN value <> 0 THEN 1 ELSE 0 END) OVER w AS run
  FROM series WINDOW w AS (PARTITION BY feed, province_state, country_region ORDER BY date)),
runs AS (
  SELECT feed, province_state, country_region, run, MIN(date) AS first_date,
         MAX(date) AS last_date, COUNT(*)::BIGINT AS days,
         arg_min_null(before_value, date) AS b, arg_max_null(after_value, date) AS a
  FROM marked WHERE value = 0 GROUP BY ALL)
SELECT feed, province_state, country_region, first_date, last_date, days FROM runs
WHERE b > 0 AND a > 0
"""

COUNTRY_DAILY_SHARE_SQL = f"""
WITH {_DAILY}
SELECT country_region, date, total_confirmed,
       {d_pct('total_confirmed', 'SUM(total_confirmed) OVER (PARTITION BY date)')} AS share_pct
FROM daily
"""

DAILY_COUNTRY_RANKS_SQL = f"""
WITH {_DAILY},
r AS (SELECT country_region, date, total_confirmed,
             row_number() OVER (PARTITION BY date ORDER BY total_confirmed DESC NULLS LAST,
                                country_region ASC NULLS LAST)::BIGINT AS rank
      FROM daily)
SELECT *, lag(rank) OVER (PARTITION BY country_region ORDER BY date) - rank AS rank_change FROM r
"""

WEEKLY_COUNTRY_SUMMARY_SQL = f"""
WITH {_DAILY}
SELECT country_region, date_trunc('week', date)::DATE AS week_start,
       SUM(new_cases)::BIGINT AS new_cases, SUM(new_deaths)::BIGINT AS new_deaths,
       COUNT(*)::BIGINT AS days, arg_max_null(total_confirmed, date) AS last_total_confirmed
FROM daily GROUP BY ALL
"""

COUNTRY_PEAK_DAY_SQL = f"""
WITH {_DAILY}
SELECT country_region, MIN(date) FILTER (WHERE new_cases = peak) AS peak_date,
       MAX(peak) AS peak_new_cases
FROM (SELECT *, MAX(new_cases) OVER (PARTITION BY country_region) AS peak FROM daily)
WHERE new_cases IS NOT NULL GROUP BY country_region
"""

ACTIVE_CASES_PEAK_SQL = f"""
WITH {_DAILY}
SELECT country_region, MIN(date) FILTER (WHERE total_active = peak) AS peak_date,
       MAX(peak) AS peak_active
FROM (SELECT *, MAX(total_active) OVER (PARTITION BY country_region) AS peak FROM daily)
WHERE total_active IS NOT NULL GROUP BY country_region
"""

FIRST_CASE_DATES_SQL = f"""
WITH {_DAILY}
SELECT country_region, MIN(date) FILTER (WHERE total_confirmed > 0) AS first_case_date,
       MIN(date) FILTER (WHERE total_deaths > 0) AS first_death_date,
       datediff('day', MIN(date) FILTER (WHERE total_confirmed > 0),
                MIN(date) FILTER (WHERE total_deaths > 0))::INTEGER AS days_between
FROM daily GROUP BY country_region
"""

DAILY_TOP_COUNTRIES_SQL = f"""
WITH {_DAILY}
SELECT * FROM (
  SELECT date, row_number() OVER (PARTITION BY date ORDER BY new_cases DESC,
                                  country_region ASC NULLS LAST)::INTEGER AS position,
         country_region, new_cases
  FROM daily WHERE new_cases IS NOT NULL)
WHERE position <= 5
"""

COUNTRY_FATALITY_TREND_SQL = f"""
WITH {_DAILY},
f AS (SELECT country_region, date, SUM(new_cases) OVER w AS cases, SUM(new_deaths) OVER w AS deaths
      FROM daily WINDOW w AS (PARTITION BY country_region ORDER BY date
                              ROWS BETWEEN 27 PRECEDING AND CURRENT ROW))
SELECT country_region, date, cases::BIGINT AS cases, deaths::BIGINT AS deaths,
       CASE WHEN cases > 0 THEN {d_pct('deaths', 'cases')} END AS cfr_28
FROM f
"""

OUTBREAK_PERIODS_SQL = f"""
WITH {_DAILY},
a AS (SELECT country_region, date, new_cases,
             CASE WHEN datediff('day', lag(date) OVER w, date) <= 14 THEN 0 ELSE 1 END AS s
      FROM daily WHERE new_cases > 0 WINDOW w AS (PARTITION BY country_region ORDER BY date)),
p AS (SELECT *, SUM(s) OVER (PARTITION BY country_region ORDER BY date) AS period FROM a)
SELECT country_region, MIN(date) AS start_date, MAX(date) AS end_date,
       COUNT(*)::BIGINT AS active_days, SUM(new_cases)::BIGINT AS cases
FROM p GROUP BY country_region, period
"""

DOUBLING_TIME_SQL = f"""
WITH {_DAILY},
last AS (SELECT country_region, MAX(date) AS latest_date,
                arg_max_null(total_confirmed, date) AS total_confirmed
         FROM daily GROUP BY country_region)
SELECT l.country_region, l.latest_date, l.total_confirmed,
       CASE WHEN l.total_confirmed > 0 THEN datediff('day', (
         SELECT MAX(d.date) FROM daily d
         WHERE d.country_region IS NOT DISTINCT FROM l.country_region AND d.date < l.latest_date
           AND d.total_confirmed IS NOT NULL AND 2 * d.total_confirmed <= l.total_confirmed),
         l.latest_date) END::INTEGER AS doubling_days
FROM last l
"""

HIERARCHY_ROLLUP_SQL = f"""
WITH staged AS ({STAGED_METRICS_SQL})
SELECT 'location' AS level, date, country_region, province_state,
       SUM(confirmed_cases)::BIGINT AS confirmed, SUM(death_count)::BIGINT AS deaths,
       COUNT(*)::BIGINT AS rows
FROM staged GROUP BY date, country_region, province_state
UNION ALL
SELECT 'country', date, country_region, NULL, SUM(confirmed_cases)::BIGINT,
       SUM(death_count)::BIGINT, COUNT(*)::BIGINT
FROM staged GROUP BY date, country_region
UNION ALL
SELECT 'world', date, NULL, NULL, SUM(confirmed_cases)::BIGINT, SUM(death_count)::BIGINT,
       COUNT(*)::BIGINT
FROM staged GROUP BY date
"""

PROVINCE_SHARE_OF_COUNTRY_SQL = f"""
WITH staged AS ({STAGED_METRICS_SQL}),
t AS (SELECT s.* FROM staged s WHERE s.date = (
        SELECT MAX(x.date) FROM staged x
        WHERE x.country_region IS NOT DISTINCT FROM s.country_region)),
loc AS (SELECT coalesce(province_state, '') AS province_state, country_region, date,
               SUM(confirmed_cases)::BIGINT AS confirmed FROM t GROUP BY ALL)
SELECT province_state, country_region, date, confirmed,
       {d_pct('confirmed', 'SUM(confirmed) OVER (PARTITION BY country_region)')} AS share_pct
FROM loc
"""

LATEST_LOCATION_VALUES_SQL = f"""
WITH {_SERIES},
c AS (SELECT province_state, country_region, MAX(date) AS last_date,
             arg_max(value, date) AS confirmed
      FROM series WHERE feed = 'confirmed' GROUP BY ALL),
d AS (SELECT c.province_state, c.country_region, arg_max(s.value, s.date) AS deaths,
             MAX(s.date) AS deaths_date
      FROM c JOIN series s ON s.feed = 'deaths' AND s.province_state = c.province_state
        AND s.country_region IS NOT DISTINCT FROM c.country_region AND s.date <= c.last_date
      GROUP BY ALL),
r AS (SELECT c.province_state, c.country_region, arg_max(s.value, s.date) AS recovered,
             MAX(s.date) AS recovered_date
      FROM c JOIN series s ON s.feed = 'recovered' AND s.province_state = c.province_state
        AND s.country_region IS NOT DISTINCT FROM c.country_region AND s.date <= c.last_date
      GROUP BY ALL)
SELECT c.province_state, c.country_region, c.last_date, c.confirmed, d.deaths, d.deaths_date,
       r.recovered, r.recovered_date
FROM c
LEFT JOIN d ON d.province_state = c.province_state
  AND d.country_region IS NOT DISTINCT FROM c.country_region
LEFT JOIN r ON r.province_state = c.province_state
  AND r.country_region IS NOT DISTINCT FROM c.country_region
"""

CASES_MORTALITY_CORRELATION_SQL = f"""
SELECT COUNT(*)::BIGINT AS countries,
       CASE WHEN COUNT(*) >= 2 AND var_samp(total_cases) > 0 AND var_samp(mortality_rate) > 0
            THEN corr(total_cases, mortality_rate) END AS pearson
FROM ({COUNTRY_MORTALITY_ANALYSIS_SQL})
WHERE total_cases IS NOT NULL AND mortality_rate IS NOT NULL
"""

ANOMALY_DAYS_SQL = f"""
WITH {_SERIES},
framed AS (
  SELECT province_state, country_region, date, new_value,
         list(new_value) OVER (PARTITION BY province_state, country_region ORDER BY date
                               ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS prev
  FROM changes WHERE feed = 'confirmed'),
med AS (SELECT *, list_aggregate(prev, 'median')::DOUBLE AS m FROM framed WHERE len(prev) = 28),
dev AS (SELECT *, list_aggregate(list_transform(prev, lambda x: abs(x - m)), 'median')::DOUBLE
          AS mad FROM med)
SELECT province_state, country_region, date, new_value, m AS baseline_median, mad FROM dev
WHERE mad > 0 AND abs(new_value - m) > 5 * mad
"""

CASE_FORECAST_SQL = f"""
WITH {_DAILY},
ranked AS (
  SELECT country_region, date, new_cases,
         row_number() OVER (PARTITION BY country_region ORDER BY date DESC) AS rn,
         COUNT(*) OVER (PARTITION BY country_region) AS total
  FROM daily),
pts AS (
  SELECT country_region, least(total, 28) AS k, date,
         (least(total, 28) - rn + 1)::DOUBLE AS t, new_cases::DOUBLE AS y
  FROM ranked WHERE rn <= 28),
fit AS (
  SELECT country_region, MAX(k) AS k, MAX(date) AS last_date, regr_slope(y, t) AS b,
         regr_intercept(y, t) AS a, regr_count(y, t) AS n
  FROM pts GROUP BY country_region)
SELECT country_region, (last_date + h::INTEGER) AS date, a + b * (k + h) AS forecast
FROM fit, range(1, 8) AS steps(h)
WHERE n >= 2 AND b IS NOT NULL
"""

SMOOTHED_NEW_CASES_SQL = f"""
WITH RECURSIVE {_DAILY},
ordered AS (
  SELECT country_region, date, new_cases,
         row_number() OVER (PARTITION BY country_region ORDER BY date) AS i
  FROM daily),
smooth(country_region, i, date, new_cases, smoothed) AS (
  SELECT country_region, i, date, new_cases, new_cases::DOUBLE FROM ordered WHERE i = 1
  UNION ALL
  SELECT o.country_region, o.i, o.date, o.new_cases,
         CASE WHEN o.new_cases IS NULL THEN s.smoothed
              WHEN s.smoothed IS NULL THEN o.new_cases::DOUBLE
              ELSE 0.3::DOUBLE * o.new_cases + 0.7::DOUBLE * s.smoothed END
  FROM smooth s JOIN ordered o
    ON o.country_region IS NOT DISTINCT FROM s.country_region AND o.i = s.i + 1)
SELECT country_region, date, new_cases, smoothed FROM smooth
"""

FEED_VALUE_HISTOGRAM_SQL = f"""
WITH {_DAILY}
SELECT country_region, (sign(new_cases) * CASE WHEN new_cases = 0 THEN 0
         ELSE floor(log10(abs(new_cases))) + 1 END)::INTEGER AS bucket, COUNT(*)::BIGINT AS days
FROM daily GROUP BY ALL
"""
