"""Publishing the models as layered tables and views.

The staging table is written once and read by every model above it, which cuts the lineage of
the join and lets four consumers share one scan of it. Tables are replaced whole; reporting
views are SQL over the saved tables, so they always show the current tables.

Layers: ``staging`` (the fact table), ``analytics`` (country tables), ``main`` (world table)
and ``reporting`` (views).
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.duckdb_text import d_hundredths, d_mean_rate, d_pct, d_round_ratio
from ..sources.tables import raw_feeds
from ..sources.workspace import new_version
from . import models, reporting

STAGED = ("staging", "staged_metrics")
DAILY = ("analytics", "daily_metrics")
COUNTRY = ("analytics", "country_metrics")
TRENDS = ("main", "daily_trends")
MORTALITY = ("reporting", "country_mortality_analysis")
GLOBAL = ("reporting", "global_daily_trends")
TOP = ("reporting", "top_countries_by_records")


def _name(layer_name: tuple[str, str]) -> str:
    return f"{layer_name[0]}.{layer_name[1]}"


def ensure_layer(spark: SparkSession, layer: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")


def publish_table(frame: DataFrame, layer_name: tuple[str, str]) -> DataFrame:
    """Replace a layer table with ``frame`` and return the saved table.

    Each version has a folder of its own. So a session with an empty catalog can publish over
    tables of earlier sessions, two can publish at once, and frames of the version before stay
    readable.
    """
    spark = frame.sparkSession
    ensure_layer(spark, layer_name[0])
    path = new_version(spark, "layers", _name(layer_name))
    (frame.write.mode("overwrite").format("parquet").option("path", path)
     .saveAsTable(_name(layer_name)))
    return spark.table(_name(layer_name))


def publish_view(spark: SparkSession, layer_name: tuple[str, str], text: str) -> DataFrame:
    """Create or replace a layer view from SQL text and return it."""
    ensure_layer(spark, layer_name[0])
    spark.sql(f"CREATE OR REPLACE VIEW {_name(layer_name)} AS {text}")
    return spark.table(_name(layer_name))


def publish_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(models.staged_metrics(*raw_feeds(spark, data_dir)), STAGED)


def publish_daily(staged: DataFrame, generated_at: _dt.datetime) -> DataFrame:
    return publish_table(models.daily_metrics(staged, generated_at), DAILY)


def _now() -> _dt.datetime:
    return _dt.datetime.now().replace(microsecond=0)


def build_staged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the stored feeds of ``data_dir`` into the fact table and save it in staging."""
    return publish_staged(spark, data_dir)


def build_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-day totals, changes and growth, saved in analytics."""
    return publish_daily(publish_staged(spark, data_dir), _now())


def build_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country peaks, mean rates, ranks and shares, saved in analytics."""
    staged = publish_staged(spark, data_dir)
    return publish_table(models.country_metrics(staged, _now()), COUNTRY)


def build_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """World totals per day with changes, moving averages and growth, saved in main."""
    staged = publish_staged(spark, data_dir)
    return publish_table(models.daily_trends(staged, _now()), TRENDS)


def build_country_mortality_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mortality report, published as a view over the saved country-day table."""
    publish_daily(publish_staged(spark, data_dir), _now())
    text = reporting.view_text(reporting.COUNTRY_MORTALITY_ANALYSIS, daily_metrics=_name(DAILY))
    return publish_view(spark, MORTALITY, text)


def build_global_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """World trends from the country table, published as a view."""
    publish_daily(publish_staged(spark, data_dir), _now())
    text = reporting.view_text(reporting.GLOBAL_DAILY_TRENDS, daily_metrics=_name(DAILY))
    return publish_view(spark, GLOBAL, text)


def build_top_countries_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent countries, published as a view over the staging table."""
    publish_staged(spark, data_dir)
    text = reporting.view_text(reporting.TOP_COUNTRIES_BY_RECORDS, staged_metrics=_name(STAGED))
    return publish_view(spark, TOP, text)


def recent_global_trends(global_trends: DataFrame, days: int = 14) -> DataFrame:
    """The latest ``days`` rows of the world trends, after the moving average was computed
    over all dates; read in date order."""
    return global_trends.orderBy(global_trends["date"].desc()).limit(days).orderBy("date")


def cases_vs_mortality(mortality: DataFrame) -> DataFrame:
    """Peak cases and mortality of each qualifying country, largest first."""
    return (mortality.select("country_region", "total_cases", "mortality_rate")
            .orderBy(mortality["total_cases"].desc(), mortality["country_region"].asc()))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily_metrics(models.staged_metrics(*raw_feeds(spark, data_dir)))


def build_recent_global_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """World trends over the latest 14 days, read from the stored feeds without publishing
    anything (the same definition as the published view)."""
    return recent_global_trends(reporting.global_daily_trends(_daily(spark, data_dir)))


def build_cases_vs_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each qualifying country's peak cases and mortality rate, read from the stored feeds
    without publishing anything."""
    return cases_vs_mortality(reporting.country_mortality_analysis(_daily(spark, data_dir)))


_PUBLISHED = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("row_count", T.LongType()),
])


def publish_layers(spark: SparkSession, data_dir: str,
                   generated_at: _dt.datetime | None = None) -> DataFrame:
    """Build the staging, analytics and reporting layers from the stored feeds.

    One ``generated_at`` stamps every table of the run. Returns one row per published
    relation: ``layer, name, kind, row_count``.
    """
    run_at = generated_at or _now()
    staged = publish_staged(spark, data_dir)
    published = [(STAGED, "table", staged)]
    # one scan of the fact table feeds the three aggregate models
    rollup = models.staged_rollup(staged).persist(StorageLevel.MEMORY_AND_DISK)
    totals, profile, world = models.split_rollup(rollup)
    published.append((DAILY, "table",
                      publish_table(models.daily_metrics_from_totals(totals, run_at), DAILY)))
    published.append((COUNTRY, "table",
                      publish_table(models.country_metrics_from_profile(profile, run_at),
                                    COUNTRY)))
    published.append((TRENDS, "table",
                      publish_table(models.daily_trends_from_totals(world, run_at), TRENDS)))
    rollup.unpersist()
    for layer_name, template, inputs in (
        (MORTALITY, reporting.COUNTRY_MORTALITY_ANALYSIS, {"daily_metrics": _name(DAILY)}),
        (GLOBAL, reporting.GLOBAL_DAILY_TRENDS, {"daily_metrics": _name(DAILY)}),
        (TOP, reporting.TOP_COUNTRIES_BY_RECORDS, {"staged_metrics": _name(STAGED)}),
    ):
        text = reporting.view_text(template, **inputs)
        published.append((layer_name, "view", publish_view(spark, layer_name, text)))
    rows = [(ln[0], ln[1], kind, frame.count()) for ln, kind, frame in published]
    return spark.createDataFrame(rows, _PUBLISHED)


# DuckDB statements of what the model jobs return, over the stored feeds registered as views
# under their table names. The audit column ``generated_at`` is a clock reading and is left out.

STAGED_METRICS_SQL = f"""
SELECT c.date, c.province_state, c.country_region, c.lat AS latitude, c.long AS longitude,
       c.confirmed AS confirmed_cases, d.deaths AS death_count, r.recovered AS recovered_count,
       c.confirmed - coalesce(r.recovered, 0) - coalesce(d.deaths, 0) AS active_cases,
       CASE WHEN c.confirmed > 0 THEN {d_pct('d.deaths', 'c.confirmed')} END AS mortality_rate,
       CASE WHEN c.confirmed > 0 THEN {d_pct('r.recovered', 'c.confirmed')} END AS recovery_rate
FROM raw_confirmed c
LEFT JOIN raw_deaths d ON d.date = c.date AND d.country_region = c.country_region
     AND coalesce(d.province_state, '') = coalesce(c.province_state, '')
LEFT JOIN raw_recovered r ON r.date = c.date AND r.country_region = c.country_region
     AND coalesce(r.province_state, '') = coalesce(c.province_state, '')
"""

DAILY_METRICS_SQL = f"""
WITH staged AS ({STAGED_METRICS_SQL}),
totals AS (
  SELECT date, country_region,
         SUM(confirmed_cases)::BIGINT AS total_confirmed, SUM(death_count)::BIGINT AS total_deaths,
         SUM(recovered_count)::BIGINT AS total_recovered, SUM(active_cases)::BIGINT AS total_active
  FROM staged GROUP BY date, country_region
),
lagged AS (
  SELECT *, lag(total_confirmed) OVER w AS pc, lag(total_deaths) OVER w AS pd,
         lag(total_recovered) OVER w AS pr
  FROM totals WINDOW w AS (PARTITION BY country_region ORDER BY date)
)
SELECT date, country_region, total_confirmed, total_deaths, total_recovered, total_active,
       total_confirmed - coalesce(pc, 0) AS new_cases,
       total_deaths - coalesce(pd, 0) AS new_deaths,
       total_recovered - coalesce(pr, 0) AS new_recovered,
       CASE WHEN pc > 0 THEN {d_pct('total_confirmed - pc', 'pc')} END AS growth_rate_percentage
FROM lagged
"""

COUNTRY_METRICS_SQL = f"""
WITH staged AS ({STAGED_METRICS_SQL}),
g AS (
  SELECT country_region, MAX(date) AS latest_date, MAX(confirmed_cases) AS total_confirmed,
         MAX(death_count) AS total_deaths, MAX(recovered_count) AS total_recovered,
         {d_mean_rate('mortality_rate')} AS avg_mortality_rate,
         {d_mean_rate('recovery_rate')} AS avg_recovery_rate
  FROM staged GROUP BY country_region
)
SELECT *,
  row_number() OVER (ORDER BY total_confirmed DESC NULLS LAST, country_region ASC NULLS LAST)::BIGINT AS confirmed_rank,
  row_number() OVER (ORDER BY total_deaths DESC NULLS LAST, country_region ASC NULLS LAST)::BIGINT AS death_rank,
  row_number() OVER (ORDER BY avg_mortality_rate DESC NULLS LAST, country_region ASC NULLS LAST)::BIGINT AS mortality_rate_rank,
  {d_pct('total_confirmed', 'SUM(total_confirmed) OVER ()')} AS pct_of_global_confirmed,
  {d_pct('total_deaths', 'SUM(total_deaths) OVER ()')} AS pct_of_global_deaths
FROM g
"""

DAILY_TRENDS_SQL = f"""
WITH staged AS ({STAGED_METRICS_SQL}),
g AS (
  SELECT date, SUM(confirmed_cases)::BIGINT AS global_confirmed,
         SUM(death_count)::BIGINT AS global_deaths, SUM(recovered_count)::BIGINT AS global_recovered,
         SUM(active_cases)::BIGINT AS global_active,
         {d_mean_rate('mortality_rate')} AS avg_mortality_rate,
         {d_mean_rate('recovery_rate')} AS avg_recovery_rate
  FROM staged GROUP BY date
),
f AS (
  SELECT *, lag(global_confirmed) OVER o AS pc, lag(global_deaths) OVER o AS pd,
         lag(global_recovered) OVER o AS pr,
         SUM(global_confirmed) OVER w AS sc, COUNT(global_confirmed) OVER w AS nc,
         SUM(global_deaths) OVER w AS sd, COUNT(global_deaths) OVER w AS nd
  FROM g WINDOW o AS (ORDER BY date), w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT date, global_confirmed, global_deaths, global_recovered, global_active,
       global_confirmed - pc AS new_confirmed, global_deaths - pd AS new_deaths,
       global_recovered - pr AS new_recovered,
       {d_round_ratio('sc', 'nc')}::DOUBLE AS confirmed_7day_avg,
       {d_round_ratio('sd', 'nd')}::DOUBLE AS deaths_7day_avg,
       avg_mortality_rate, avg_recovery_rate,
       CASE WHEN pc > 0 THEN {d_pct('global_confirmed - pc', 'pc')} END AS confirmed_growth_rate
FROM f
"""

COUNTRY_MORTALITY_ANALYSIS_SQL = f"""
WITH daily_metrics AS ({DAILY_METRICS_SQL}),
peaks AS (
  SELECT country_region, MAX(total_confirmed) AS total_cases, MAX(total_deaths) AS total_deaths
  FROM daily_metrics GROUP BY country_region HAVING MAX(total_confirmed) > 1000
),
rated AS (SELECT *, {d_pct('total_deaths', 'total_cases')} AS mortality_rate FROM peaks)
SELECT country_region, total_cases, total_deaths, mortality_rate,
  row_number() OVER (ORDER BY total_cases DESC NULLS LAST, country_region ASC NULLS LAST)::BIGINT AS cases_rank,
  row_number() OVER (ORDER BY mortality_rate DESC NULLS LAST, country_region ASC NULLS LAST)::BIGINT AS mortality_rank,
  coalesce({d_hundredths('mortality_rate')} * COUNT(mortality_rate) OVER ()
           > SUM({d_hundredths('mortality_rate')}) OVER (), false) AS above_avg_mortality
FROM rated
"""

GLOBAL_DAILY_TRENDS_SQL = f"""
WITH daily_metrics AS ({DAILY_METRICS_SQL}),
days AS (
  SELECT date, SUM(total_confirmed)::BIGINT AS total_cases, SUM(new_cases)::BIGINT AS new_cases,
         SUM(total_deaths)::BIGINT AS total_deaths,
         SUM({d_hundredths('growth_rate_percentage')}) AS gs, COUNT(growth_rate_percentage) AS gn
  FROM daily_metrics GROUP BY date
),
framed AS (
  SELECT *, SUM(new_cases) OVER w AS fs, COUNT(new_cases) OVER w AS fn
  FROM days WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT date, total_cases, new_cases, total_deaths,
       ({d_round_ratio('gs', 'gn')} / 100.0)::DOUBLE AS avg_growth_rate,
       {d_round_ratio('fs', 'fn')}::DOUBLE AS cases_7day_avg
FROM framed
"""

TOP_COUNTRIES_BY_RECORDS_SQL = f"""
WITH staged AS ({STAGED_METRICS_SQL}),
g AS (
  SELECT country_region, COUNT(*)::BIGINT AS record_count,
         SUM(confirmed_cases)::BIGINT AS total_cases, SUM(death_count)::BIGINT AS total_deaths
  FROM staged GROUP BY country_region
)
SELECT country_region, record_count, total_cases, total_deaths,
       {d_pct('record_count', '(SELECT COUNT(*) FROM staged)')} AS percentage_of_records,
       {d_pct('total_deaths', 'total_cases')} AS mortality_rate
FROM g ORDER BY record_count DESC, country_region ASC NULLS LAST LIMIT 5
"""

RECENT_GLOBAL_TRENDS_SQL = f"""
SELECT * FROM ({GLOBAL_DAILY_TRENDS_SQL}) ORDER BY date DESC LIMIT 14
"""

CASES_VS_MORTALITY_SQL = f"""
SELECT country_region, total_cases, mortality_rate FROM ({COUNTRY_MORTALITY_ANALYSIS_SQL})
ORDER BY total_cases DESC, country_region
"""

PUBLISH_LAYERS_SQL = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS name, '{kind}' AS kind, "
    f"(SELECT COUNT(*) FROM ({sql}))::BIGINT AS row_count"
    for layer, name, kind, sql in (
        ("staging", "staged_metrics", "table", STAGED_METRICS_SQL),
        ("analytics", "daily_metrics", "table", DAILY_METRICS_SQL),
        ("analytics", "country_metrics", "table", COUNTRY_METRICS_SQL),
        ("main", "daily_trends", "table", DAILY_TRENDS_SQL),
        ("reporting", "country_mortality_analysis", "view", COUNTRY_MORTALITY_ANALYSIS_SQL),
        ("reporting", "global_daily_trends", "view", GLOBAL_DAILY_TRENDS_SQL),
        ("reporting", "top_countries_by_records", "view", TOP_COUNTRIES_BY_RECORDS_SQL),
    ))
