"""The real locations behind the spellings of the stored feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.duckdb_text import d_trim
from ..sources.tables import long_feeds
from ..sources.workspace import passing_tables
from .layers import publish_table
from .reconciliation import clean_name

LOCATIONS = ("analytics", "locations")
SPELLINGS = ("analytics", "location_spellings")
KEY = ("province_key", "country_key")


def most_frequent(rows: DataFrame, by: tuple[str, ...], value: Column, name: str) -> DataFrame:
    """The ``value`` with most rows in each group, ties going to the smallest. ``rows`` are counted
    by their column ``n``; a NULL value is never chosen."""
    counted = rows.groupBy(*by, value.alias(name)).agg(F.sum("n").alias("n")).where(F.col(name).isNotNull())
    return counted.groupBy(*by).agg(F.min_by(name, F.struct(-F.col("n"), name)).alias(name))


def location_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every real location of the stored feeds with one agreed name and position, saved in analytics.

    Spellings that differ in case, surrounding white space or Unicode form are one location. It takes
    the spelling and the coordinates that most of its rows have; all locations of a country carry the
    same country name. Impossible coordinates and 0, 0 do not count. ``analytics.location_spellings``
    leads every stored spelling to its location.

    The feeds are read once and reduced to one row per spelling and position; all that follows works
    on those.
    """
    stored = ["province_state", "country_region"]
    with passing_tables(spark, "location_master") as keep:
        counted = keep(long_feeds(spark, data_dir).groupBy(*stored, "lat", "long").agg(
            F.count(F.lit(1)).alias("n"), F.min("date").alias("first_date"), F.max("date").alias("last_date")))
        names = counted.select(*stored).distinct().select(
            *[F.col(c).alias(f"stored_{c}") for c in stored],
            *[clean_name(c).alias(f"{c}_name") for c in stored])
        spellings = keep(names.select("*", F.lower("province_state_name").alias("province_key"),
                                      F.lower("country_region_name").alias("country_key")))
        same = [counted[c].eqNullSafe(spellings[f"stored_{c}"]) for c in stored]
        rows = keep(counted.join(spellings, same))

        real = (F.abs("lat") <= 90) & (F.abs("long") <= 180) & ((F.col("lat") != 0) | (F.col("long") != 0))
        places = rows.groupBy(*KEY).agg(
            F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
            F.count_distinct(F.struct(*stored)).alias("spellings"))
        located = (places
                   .join(most_frequent(rows, KEY, F.col("province_state_name"), "province_state"), list(KEY))
                   .join(most_frequent(rows, KEY, F.when(real, F.struct("lat", "long")), "at"), list(KEY), "left")
                   .join(most_frequent(rows, ("country_key",), F.col("country_region_name"), "country_region"),
                         "country_key"))
        publish_table(spellings.select(*[F.col(f"stored_{c}").alias(c) for c in stored], *KEY), SPELLINGS)
        return publish_table(located.select(*KEY, *stored, "at.lat", "at.long", "first_date", "last_date",
                                            "spellings"), LOCATIONS)


def _d_name(name: str) -> str:
    return f"nfc_normalize(coalesce({d_trim(name)}, ''))"


# DuckDB statement of what the job returns.
LOCATION_MASTER_SQL = f"""
WITH r AS MATERIALIZED (
  SELECT *, {_d_name('province_state')} AS p, {_d_name('country_region')} AS c,
         lower(p) AS province_key, lower(c) AS country_key
  FROM (SELECT province_state, country_region, lat, long, date FROM raw_confirmed
        UNION ALL SELECT province_state, country_region, lat, long, date FROM raw_deaths
        UNION ALL SELECT province_state, country_region, lat, long, date FROM raw_recovered)),
countries AS (
  SELECT DISTINCT ON (country_key) country_key, c
  FROM (SELECT country_key, c, COUNT(*) AS n FROM r GROUP BY ALL) ORDER BY country_key, n DESC, c),
provinces AS (
  SELECT DISTINCT ON (province_key, country_key) province_key, country_key, p
  FROM (SELECT province_key, country_key, p, COUNT(*) AS n FROM r GROUP BY ALL)
  ORDER BY province_key, country_key, n DESC, p),
positions AS (
  SELECT DISTINCT ON (province_key, country_key) province_key, country_key, lat, long
  FROM (SELECT province_key, country_key, lat, long, COUNT(*) AS n FROM r
        WHERE abs(lat) <= 90 AND abs(long) <= 180 AND NOT (lat = 0 AND long = 0) GROUP BY ALL)
  ORDER BY province_key, country_key, n DESC, lat, long),
places AS (
  SELECT province_key, country_key, MIN(date) AS first_date, MAX(date) AS last_date,
         COUNT(DISTINCT (province_state, country_region))::BIGINT AS spellings
  FROM r GROUP BY ALL)
SELECT province_key, country_key, p AS province_state, c AS country_region, lat, long, first_date,
       last_date, spellings
FROM places JOIN provinces USING (province_key, country_key) JOIN countries USING (country_key)
LEFT JOIN positions USING (province_key, country_key)
"""
