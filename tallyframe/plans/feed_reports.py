"""Reports over the stored long feeds: nulls, repeated keys, coverage, name and coordinate
problems, rows the staging join drops, and the load-time cleaning.

All of them aggregate with partial (map-side) aggregation before any shuffle, so a country or
location holding a large share of the rows is combined on the executors that read it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..functions.duckdb_text import d_trim
from ..functions.expressions import province_key, strip_edges
from ..operators.cleaning import clean_long_rows
from ..sources.tables import FEEDS, as_long, long_feeds, raw_feed, read_table

STORED_COLUMNS = ("province_state", "country_region", "lat", "long", "date")


def raw_not_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of every stored feed, with the table's row count.

    A NaN is not NULL and neither is the empty string.
    """
    parts = []
    for feed in FEEDS:
        frame = raw_feed(spark, data_dir, feed)
        columns = list(STORED_COLUMNS) + [feed]
        counts = frame.agg(F.count(F.lit(1)).alias("_rows"),
                           *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(counts.select(
            F.lit(f"raw_{feed}").alias("table_name"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                        F.col(c).cast("long").alias("nulls"))
                               for c in columns])),
            F.col("_rows").cast("long").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-day keys that occur on two or more rows of a stored feed.

    Key: ``coalesce(province_state, '')``, the country as stored, and the date; a NULL country
    is a key value of its own. ``distinct_values`` counts distinct non-NULL values.
    """
    rows = long_feeds(spark, data_dir)
    return (rows.groupBy(F.concat(F.lit("raw_"), F.col("feed")).alias("table_name"),
                         province_key().alias("province_state"), "country_region", "date")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("value").alias("distinct_values"))
            .filter(F.col("copies") >= 2))


def clean_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row after the load-time cleaning, repeats kept."""
    return clean_long_rows(long_feeds(spark, data_dir))


@pandas_udf(T.StringType())
def _nfc_lower(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower())


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country spellings that differ only in case, surrounding white space or Unicode form.

    Spellings are counted per source first; the Unicode normalisation then runs only on the
    distinct spellings, which are few whatever the size of the tables.
    """
    sources = [(f"raw_{f}", raw_feed(spark, data_dir, f)) for f in FEEDS]
    sources.append(("corrections", read_table(spark, data_dir, "corrections")))
    counted = None
    for name, frame in sources:
        part = (frame.filter(F.col("country_region").isNotNull())
                .groupBy(F.col("country_region").alias("spelling"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("source", F.lit(name)))
        counted = part if counted is None else counted.unionByName(part)
    keyed = counted.withColumn("normal_key", _nfc_lower(strip_edges("spelling")))
    shared = (keyed.groupBy("normal_key").agg(F.count_distinct("spelling").alias("spellings"))
              .filter(F.col("spellings") >= 2).select("normal_key"))
    return (keyed.join(shared, "normal_key", "left_semi")
            .select("source", "spelling", "normal_key", F.col("rows").cast("long")))


def coordinate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations whose coordinates are missing, zero, out of range or inconsistent across the
    three feeds. A location is the province ('' for NULL) and the trimmed country."""
    rows = long_feeds(spark, data_dir)
    lat, lon = F.col("lat"), F.col("long")
    both = lat.isNotNull() & lon.isNotNull()
    out = (rows.groupBy(province_key().alias("province_state"),
                        strip_edges("country_region").alias("country_region"))
           .agg(F.count_distinct(F.when(both, F.struct(lat, lon))).alias("pairs"),
                F.count_if(lat.isNull() | lon.isNull()).alias("null_rows"),
                F.count_if((lat == 0) & (lon == 0)).alias("zero_rows"),
                F.count_if((F.abs(lat) > 90) | (F.abs(lon) > 180)).alias("bad_rows")))
    return (out.filter((F.col("pairs") > 1) | (F.col("null_rows") > 0) | (F.col("zero_rows") > 0)
                       | (F.col("bad_rows") > 0))
            .select("province_state", "country_region",
                    *[F.col(c).cast("long").alias(c)
                      for c in ("pairs", "null_rows", "zero_rows", "bad_rows")]))


def unmatched_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths and recovered rows that no confirmed row matches on date, exact country and
    province ('' for NULL): the rows the staging join drops. Repeats are kept."""
    keys = ["date", "country_region", "_pkey"]
    confirmed = (raw_feed(spark, data_dir, "confirmed")
                 .select("date", "country_region", province_key().alias("_pkey")).distinct())
    out = None
    for feed in ("deaths", "recovered"):
        rows = (as_long(raw_feed(spark, data_dir, feed), feed)
                .withColumn("_pkey", province_key()))
        part = (rows.join(confirmed, keys, "left_anti")
                .select("feed", "province_state", "country_region", "date", "value"))
        out = part if out is None else out.unionByName(part)
    return out


def missing_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days missing inside each location's confirmed series.

    Only the gaps are expanded: each pair of consecutive present days more than one day apart
    yields the days between them, so the work is proportional to the rows plus the output. Repeated
    days lie side by side and make no gap, so they need not be combined first.
    """
    from pyspark.sql import Window

    days = (raw_feed(spark, data_dir, "confirmed")
            .filter(F.col("date").isNotNull())
            .select(province_key().alias("province_state"), "country_region", "date"))
    w = Window.partitionBy("province_state", "country_region").orderBy("date")
    gaps = (days.withColumn("next_day", F.lead("date").over(w))
            .filter(F.datediff("next_day", "date") > 1))
    return gaps.select(
        "province_state", "country_region",
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next_day", 1))).alias("date"))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, locations, span, bad values and exact repeats of each stored feed."""
    rows = long_feeds(spark, data_dir)
    stats = rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(province_key(), F.col("country_region")).alias("locations_nonnull"),
        F.count_distinct(F.when(F.col("country_region").isNull(), province_key()))
        .alias("locations_null_country"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("value") < 0).alias("negative_values"),
    )
    distinct_rows = rows.distinct().groupBy("feed").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return stats.join(distinct_rows, "feed").select(
        "feed", F.col("rows").cast("long"),
        (F.col("locations_nonnull") + F.col("locations_null_country")).cast("long")
        .alias("locations"),
        "first_date", "last_date",
        F.col("null_values").cast("long"), F.col("negative_values").cast("long"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and country as stored: reporting locations, span, the last day with a value
    above 0, and rows."""
    rows = long_feeds(spark, data_dir)
    return rows.groupBy("feed", "country_region").agg(
        F.count_distinct(province_key()).alias("locations"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.max(F.when(F.col("value") > 0, F.col("date"))).alias("last_nonzero_date"),
        F.count(F.lit(1)).alias("rows"),
    ).select("feed", "country_region", F.col("locations").cast("long"), "first_date",
             "last_date", "last_nonzero_date", F.col("rows").cast("long"))


def approx_distinct_locations(spark: SparkSession, data_dir: str,
                              relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct provinces ('' for none) per feed and country, from a
    HyperLogLog++ sketch merged across partitions."""
    rows = long_feeds(spark, data_dir)
    return rows.groupBy("feed", "country_region").agg(
        F.approx_count_distinct(province_key(), rsd=relative_error).cast("long")
        .alias("locations_estimate"))


def approx_heavy_countries(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Countries holding more than ``share`` of the confirmed feed's rows.

    The per-country counts are combined map-side before the shuffle, so the count of every
    country is exact and cheap; the total comes from the same aggregate, not a second scan.
    """
    from pyspark.sql import Window

    counts = (raw_feed(spark, data_dir, "confirmed").groupBy("country_region")
              .agg(F.count(F.lit(1)).alias("estimated_rows")))
    total = F.sum("estimated_rows").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .filter(F.col("estimated_rows") > F.col("_total") * share)
            .select("country_region", F.col("estimated_rows").cast("long")))


# DuckDB statements of what the reports return, over the stored tables.
_LONG = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, province_state, country_region, lat, long, date, {f} AS value "
    f"FROM raw_{f}" for f in FEEDS)

RAW_NOT_NULL_REPORT_SQL = " UNION ALL ".join(
    f"SELECT 'raw_{f}' AS table_name, '{c}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, COUNT(*)::BIGINT AS rows FROM raw_{f}"
    for f in FEEDS for c in (*STORED_COLUMNS, f))

DUPLICATE_KEY_REPORT_SQL = f"""
SELECT 'raw_' || feed AS table_name, coalesce(province_state, '') AS province_state,
       country_region, date, COUNT(*)::BIGINT AS copies,
       COUNT(DISTINCT value)::BIGINT AS distinct_values
FROM ({_LONG}) GROUP BY ALL HAVING COUNT(*) >= 2
"""

CLEAN_FEED_ROWS_SQL = f"""
SELECT feed, province_state, {d_trim('country_region')} AS country_region,
       CASE WHEN lat IS NULL OR isnan(lat) THEN 0.0 ELSE lat END AS lat,
       CASE WHEN long IS NULL OR isnan(long) THEN 0.0 ELSE long END AS long,
       date, greatest(coalesce(value, 0), 0)::BIGINT AS value
FROM ({_LONG})
"""

COORDINATE_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT coalesce(province_state, '') AS province_state, {d_trim('country_region')} AS country_region,
         COUNT(DISTINCT CASE WHEN lat IS NOT NULL AND long IS NOT NULL THEN (lat, long) END)::BIGINT AS pairs,
         COUNT(*) FILTER (WHERE lat IS NULL OR long IS NULL)::BIGINT AS null_rows,
         COUNT(*) FILTER (WHERE lat = 0 AND long = 0)::BIGINT AS zero_rows,
         COUNT(*) FILTER (WHERE abs(lat) > 90 OR abs(long) > 180)::BIGINT AS bad_rows
  FROM ({_LONG}) GROUP BY 1, 2)
WHERE pairs > 1 OR null_rows > 0 OR zero_rows > 0 OR bad_rows > 0
"""

UNMATCHED_FEED_ROWS_SQL = f"""
SELECT feed, province_state, country_region, date, value FROM ({_LONG}) x
WHERE feed <> 'confirmed' AND NOT EXISTS (
  SELECT 1 FROM raw_confirmed c WHERE c.date = x.date AND c.country_region = x.country_region
    AND coalesce(c.province_state, '') = coalesce(x.province_state, ''))
"""

MISSING_DAYS_REPORT_SQL = """
WITH loc AS (
  SELECT coalesce(province_state, '') AS province_state, country_region,
         MIN(date) AS d0, MAX(date) AS d1
  FROM raw_confirmed WHERE date IS NOT NULL GROUP BY 1, 2),
cal AS (
  SELECT province_state, country_region, unnest(generate_series(d0, d1, INTERVAL 1 DAY))::DATE AS date
  FROM loc)
SELECT province_state, country_region, date FROM cal
EXCEPT
SELECT coalesce(province_state, ''), country_region, date FROM raw_confirmed
"""

FEED_PROFILE_SQL = f"""
WITH x AS ({_LONG})
SELECT feed, COUNT(*)::BIGINT AS rows,
       COUNT(DISTINCT (coalesce(province_state, ''), country_region))::BIGINT AS locations,
       MIN(date) AS first_date, MAX(date) AS last_date,
       COUNT(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       COUNT(*) FILTER (WHERE value < 0)::BIGINT AS negative_values,
       (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM x y WHERE y.feed = x.feed)))::BIGINT
         AS repeated_rows
FROM x GROUP BY feed
"""

FEED_COVERAGE_SQL = f"""
SELECT feed, country_region, COUNT(DISTINCT coalesce(province_state, ''))::BIGINT AS locations,
       MIN(date) AS first_date, MAX(date) AS last_date,
       MAX(CASE WHEN value > 0 THEN date END) AS last_nonzero_date, COUNT(*)::BIGINT AS rows
FROM ({_LONG}) GROUP BY feed, country_region
"""

APPROX_HEAVY_COUNTRIES_SQL = """
SELECT country_region, COUNT(*)::BIGINT AS estimated_rows FROM raw_confirmed
GROUP BY country_region HAVING COUNT(*) > 0.05 * (SELECT COUNT(*) FROM raw_confirmed)
"""

COUNTRY_NAME_VARIANTS_SQL = f"""
WITH s AS (
  {" UNION ALL ".join(
      f"SELECT '{src}' AS source, country_region AS spelling, COUNT(*) AS rows FROM {src} "
      f"WHERE country_region IS NOT NULL GROUP BY country_region"
      for src in ("raw_confirmed", "raw_deaths", "raw_recovered", "corrections"))}),
k AS (SELECT *, lower(nfc_normalize({d_trim('spelling')})) AS normal_key FROM s),
shared AS (SELECT normal_key FROM k GROUP BY normal_key HAVING COUNT(DISTINCT spelling) >= 2)
SELECT source, spelling, normal_key, rows::BIGINT AS rows FROM k
WHERE normal_key IN (SELECT normal_key FROM shared)
"""
