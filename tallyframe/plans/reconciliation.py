"""One fact row for each real location and day, whatever spelling each feed uses for it."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ..functions.duckdb_text import d_pct, d_trim
from ..functions.expressions import pct, strip_edges
from ..sources.tables import FEEDS, long_feeds


@pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFC", s))


def clean_name(name: Column | str) -> Column:
    """A name without surrounding white space, in composed Unicode form; '' if NULL."""
    return _composed(F.coalesce(strip_edges(name), F.lit("")))


def reconciled_key(name: Column | str) -> Column:
    """The clean name in lower case, the same for all spellings of a place."""
    return F.lower(clean_name(name))


def reconciled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed, deaths and recovered of every location and day found in any feed, with active cases
    and two rates.

    The feeds are stacked, dealt out by location and grouped once; what is done per location next needs
    no second shuffle. Repeated rows count once, by their largest value; NULL and negative counts are 0. A
    feed without a row for the day gives NULL. Only names that are not in composed form are looked up.
    """
    rows = long_feeds(spark, data_dir)
    names = {"province_state": "province_key", "country_region": "country_key"}
    spellings = rows.select(*names).distinct().select(F.explode(F.array(*names)).alias("name")).distinct()
    respelled = (spellings.select("name", clean_name("name").alias("composed"))
                 .where(F.col("composed") != strip_edges("name")))
    for name, key in names.items():
        found = F.broadcast(respelled.select(F.col("name").alias(name), F.col("composed").alias(key)))
        rows = rows.join(found, name, "left").withColumn(
            key, F.lower(F.coalesce(key, strip_edges(name), F.lit(""))))
    value = F.greatest(F.coalesce("value", F.lit(0)), F.lit(0))
    facts = (rows.select("feed", *names.values(), "date", value.alias("value"))
             .repartition(*names.values()).groupBy(*names.values(), "date")
             .agg(*[F.max(F.when(F.col("feed") == feed, F.col("value"))).alias(feed) for feed in FEEDS]))
    known = lambda c: F.coalesce(F.col(c), F.lit(0))
    return facts.select(
        "*", (F.col("confirmed") - known("deaths") - known("recovered")).alias("active_cases"),
        pct("deaths", "confirmed").alias("mortality_rate"),
        pct("recovered", "confirmed").alias("recovery_rate"))


def _d_key(name: str) -> str:
    return f"lower(nfc_normalize(coalesce({d_trim(name)}, '')))"


RECONCILED_METRICS_SQL = f"""
WITH rows AS (
  SELECT 'confirmed' AS feed, province_state, country_region, date, confirmed AS value
  FROM raw_confirmed
  UNION ALL SELECT 'deaths', province_state, country_region, date, deaths FROM raw_deaths
  UNION ALL SELECT 'recovered', province_state, country_region, date, recovered FROM raw_recovered),
f AS (
  SELECT {_d_key('province_state')} AS province_key, {_d_key('country_region')} AS country_key, date,
         MAX(greatest(coalesce(value, 0), 0)) FILTER (WHERE feed = 'confirmed') AS confirmed,
         MAX(greatest(coalesce(value, 0), 0)) FILTER (WHERE feed = 'deaths') AS deaths,
         MAX(greatest(coalesce(value, 0), 0)) FILTER (WHERE feed = 'recovered') AS recovered
  FROM rows GROUP BY ALL)
SELECT *, confirmed - coalesce(deaths, 0) - coalesce(recovered, 0) AS active_cases,
       {d_pct('deaths', 'confirmed')} AS mortality_rate,
       {d_pct('recovered', 'confirmed')} AS recovery_rate
FROM f
"""
