"""Daily series of real locations without gaps, falls or false zeros, and how fast cases spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .layers import publish_table
from .reconciliation import RECONCILED_METRICS_SQL, reconciled_metrics

READY = ("analytics", "analysis_ready_series")
SERIES = ("measure", "province_key", "country_key")


def days_until_next(by: tuple[str, ...]) -> Column:
    """The dates from a row's own up to the day before the next row of its group."""
    following = F.lead("date").over(Window.partitionBy(*by).orderBy("date"))
    return F.sequence("date", F.coalesce(F.date_sub(following, 1), F.col("date")))


def clean_series(facts: DataFrame, measures: tuple[str, ...] = ("confirmed", "deaths")) -> DataFrame:
    """One row per series and calendar day, from reconciled ``facts``.

    ``reported`` is the figure as found. ``total`` never falls: it is the smallest figure of the day and
    all later ones. A zero after an earlier positive figure does not count as a figure. Such a day, and
    one without a row, keeps the total of the day before. ``new_count`` is the gain since the day before,
    on the first day the whole total.

    Totals are worked out on the rows that exist; the days between them are added last.
    """
    found = (facts.select("province_key", "country_key", "date", F.inline(F.array(*[
                 F.struct(F.lit(m).alias("measure"), F.col(m).alias("reported")) for m in measures])))
             .where("reported is not null"))
    of_series = Window.partitionBy(*SERIES)
    before = of_series.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    so_far = of_series.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    from_here = of_series.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    false_zero = (F.col("reported") == 0) & (F.coalesce(F.max("reported").over(before), F.lit(0)) > 0)
    counted = (found.withColumn("figure", F.when(~false_zero, F.col("reported")))
               .withColumn("lowest", F.when(F.col("figure").isNotNull(), F.min("figure").over(from_here)))
               .withColumn("total", F.max("lowest").over(so_far)))
    gained = F.col("total") - F.coalesce(F.lag("total").over(of_series.orderBy("date")), F.lit(0))
    own = F.col("at") == 0
    return (counted.select(*SERIES, "reported", "total", gained.alias("gained"),
                           days_until_next(SERIES).alias("days"))
            .select("*", F.posexplode("days").alias("at", "date"))
            .select(*SERIES, "date", F.when(own, F.col("reported")).alias("reported"), "total",
                    F.when(own, F.col("gained")).otherwise(0).alias("new_count")))


def analysis_ready_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean series of cases and deaths of every real location, saved in analytics."""
    return publish_table(clean_series(reconciled_metrics(spark, data_dir)), READY)


def spread(series: DataFrame, days: int = 7, generation: int = 4) -> DataFrame:
    """Cases of the last ``days`` days against those of as many days ``generation`` days earlier, per
    country and calendar day, from clean ``series`` of confirmed cases.

    ``generation`` stands for the time from one infection to the next, so the ratio estimates how many
    people each case infects. Whole weeks are compared, which evens out weekly reporting habits. The
    first day of a location does not count: its total was not gained on that day. Rows start where both
    sums are complete.
    """
    first = F.min("date").over(Window.partitionBy("province_key", "country_key"))
    gained = F.when(F.col("date") > first, F.col("new_count")).otherwise(0)
    cases = (series.select("country_key", "date", gained.alias("cases"))
             .groupBy("country_key", "date").agg(F.sum("cases").alias("cases")))
    by = ("country_key",)
    daily = (cases.select("country_key", "cases", days_until_next(by).alias("days"))
             .select("country_key", "cases", F.posexplode("days").alias("at", "date"))
             .withColumn("cases", F.when(F.col("at") == 0, F.col("cases")).otherwise(0)))
    of_country = Window.partitionBy(*by).orderBy("date")
    recent, earlier = F.col("recent_cases"), F.col("earlier_cases")
    return (daily.select(
                "country_key", "date", F.row_number().over(of_country).alias("day"),
                F.sum("cases").over(of_country.rowsBetween(1 - days, 0)).alias("recent_cases"),
                F.sum("cases").over(of_country.rowsBetween(1 - days - generation, -generation))
                .alias("earlier_cases"))
            .where(F.col("day") > days + generation)
            .select("country_key", "date", "recent_cases", "earlier_cases",
                    F.when(earlier > 0, recent / earlier).alias("reproduction_number")))


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people each case infects, estimated per country and day from the clean series."""
    return spread(clean_series(reconciled_metrics(spark, data_dir), ("confirmed",)))


# DuckDB statements of what the jobs return.
ANALYSIS_READY_SERIES_SQL = f"""
WITH found AS (
  UNPIVOT (SELECT province_key, country_key, date, confirmed, deaths FROM ({RECONCILED_METRICS_SQL}))
  ON confirmed, deaths INTO NAME measure VALUE reported),
days AS (
  SELECT measure, province_key, country_key,
         unnest(range(MIN(date)::TIMESTAMP, MAX(date) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS date
  FROM found GROUP BY measure, province_key, country_key),
figures AS (
  SELECT *, CASE WHEN reported > 0 OR coalesce(MAX(reported) OVER (
              PARTITION BY measure, province_key, country_key ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 THEN reported END AS figure
  FROM days LEFT JOIN found USING (measure, province_key, country_key, date)),
lowest AS (
  SELECT *, CASE WHEN figure IS NOT NULL THEN MIN(figure) OVER (
              PARTITION BY measure, province_key, country_key ORDER BY date
              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) END AS low
  FROM figures),
totals AS (
  SELECT *, last_value(low IGNORE NULLS) OVER (
              PARTITION BY measure, province_key, country_key ORDER BY date) AS total
  FROM lowest)
SELECT measure, province_key, country_key, date, reported, total,
       total - coalesce(lag(total) OVER (
         PARTITION BY measure, province_key, country_key ORDER BY date), 0) AS new_count
FROM totals
"""

REPRODUCTION_NUMBER_SQL = f"""
WITH s AS MATERIALIZED (
  SELECT *, MIN(date) OVER (PARTITION BY province_key, country_key) AS first
  FROM ({ANALYSIS_READY_SERIES_SQL}) WHERE measure = 'confirmed'),
days AS (
  SELECT country_key,
         unnest(range(MIN(date)::TIMESTAMP, MAX(date) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS date,
         MIN(date) AS first
  FROM s GROUP BY country_key),
cases AS (SELECT country_key, date, SUM(new_count) AS cases FROM s WHERE date > first GROUP BY ALL),
sums AS (
  SELECT country_key, date, first,
         coalesce(SUM(cases) OVER (w RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW), 0) AS recent,
         coalesce(SUM(cases) OVER (w RANGE BETWEEN INTERVAL 10 DAY PRECEDING
                                           AND INTERVAL 4 DAY PRECEDING), 0) AS earlier
  FROM days LEFT JOIN cases USING (country_key, date)
  WINDOW w AS (PARTITION BY country_key ORDER BY date))
SELECT country_key, date, recent::BIGINT AS recent_cases, earlier::BIGINT AS earlier_cases,
       CASE WHEN earlier > 0 THEN recent::DOUBLE / earlier::DOUBLE END AS reproduction_number
FROM sums WHERE date >= first + 11
"""
