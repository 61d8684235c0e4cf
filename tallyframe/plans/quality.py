"""The declared data-quality suite over every layer, and the gate that stops a run.

65 checks: 59 not-null, 5 unique and one custom check (no negative country-day totals). The
relations are published first (the staging and country-day tables are written once and read
by the checks), the report is saved as ``quality.check_results``, and the gate raises after
the report is kept if any check failed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import enforce, row_checks, unique_check, with_passed
from ..sources.tables import FEEDS, raw_feed
from . import layers, models
from .layers import DAILY_METRICS_SQL

COUNTRY_METRICS_COLUMNS = (
    "country_region", "latest_date", "total_confirmed", "total_deaths", "avg_mortality_rate",
    "confirmed_rank", "death_rank", "mortality_rate_rank", "pct_of_global_confirmed",
    "pct_of_global_deaths", "generated_at")
DAILY_TRENDS_COLUMNS = ("date", "global_confirmed", "global_deaths", "confirmed_7day_avg",
                        "deaths_7day_avg", "avg_mortality_rate", "avg_recovery_rate",
                        "generated_at")
MORTALITY_COLUMNS = ("country_region", "total_cases", "total_deaths", "mortality_rate",
                     "cases_rank", "mortality_rank", "above_avg_mortality")
TOP_COLUMNS = ("country_region", "record_count", "total_cases", "total_deaths",
               "percentage_of_records", "mortality_rate")
GLOBAL_COLUMNS = ("date", "total_cases", "total_deaths", "cases_7day_avg")


def quality_report(spark: SparkSession, data_dir: str,
                   generated_at: _dt.datetime | None = None, publish: bool = True) -> DataFrame:
    """Run every check over every layer built from the stored feeds of ``data_dir`` and keep
    the report: one row per check, ``relation, check, column, failures, passed``.

    With ``publish`` the layers are first rebuilt from ``data_dir``; without it the checks
    read the layers as they were last published (from the same stored feeds).
    """
    if publish:
        layers.publish_layers(spark, data_dir, generated_at)
    parts = []
    for feed in FEEDS:
        parts.append(row_checks(f"raw_{feed}", raw_feed(spark, data_dir, feed),
                                ("country_region", "lat", "long", "date", feed)))
    staged = spark.table("staging.staged_metrics")
    daily = spark.table("analytics.daily_metrics")
    parts.append(row_checks("staged_metrics", staged,
                            ("date", "country_region", "confirmed_cases", "death_count")))
    negative = (F.col("total_confirmed") < 0) | (F.col("total_deaths") < 0)
    parts.append(row_checks("daily_metrics", daily,
                            ("date", "country_region", "total_confirmed", "total_deaths"),
                            [("no_negative_cases", negative)]))
    country = spark.table("analytics.country_metrics")
    trends = spark.table("main.daily_trends")
    mortality = spark.table("reporting.country_mortality_analysis")
    top = spark.table("reporting.top_countries_by_records")
    world = spark.table("reporting.global_daily_trends")
    parts.append(row_checks("country_metrics", country, COUNTRY_METRICS_COLUMNS))
    parts.append(unique_check("country_metrics", country, "country_region"))
    parts.append(row_checks("daily_trends", trends, DAILY_TRENDS_COLUMNS))
    parts.append(unique_check("daily_trends", trends, "date"))
    parts.append(row_checks("country_mortality_analysis", mortality, MORTALITY_COLUMNS))
    parts.append(unique_check("country_mortality_analysis", mortality, "country_region"))
    parts.append(row_checks("top_countries_by_records", top, TOP_COLUMNS))
    parts.append(unique_check("top_countries_by_records", top, "country_region"))
    parts.append(row_checks("global_daily_trends", world, GLOBAL_COLUMNS))
    parts.append(unique_check("global_daily_trends", world, "date"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return layers.publish_table(with_passed(report), ("quality", "check_results"))


def quality_gate(spark: SparkSession, data_dir: str,
                 generated_at: _dt.datetime | None = None) -> DataFrame:
    """Run and keep the suite, then raise if any check failed."""
    return enforce(quality_report(spark, data_dir, generated_at))


def negative_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-day rows whose confirmed or death total is negative (a NULL total does not
    qualify)."""
    daily = models.daily_metrics(models.staged_metrics(*[raw_feed(spark, data_dir, f)
                                                         for f in FEEDS]))
    return (daily.filter((F.col("total_confirmed") < 0) | (F.col("total_deaths") < 0))
            .drop("generated_at"))


# DuckDB statement of what the negative-totals check returns.
NEGATIVE_TOTALS_CHECK_SQL = f"""
SELECT * FROM ({DAILY_METRICS_SQL}) WHERE total_confirmed < 0 OR total_deaths < 0
"""


def _duckdb_quality_report() -> str:
    """DuckDB statement of the 65-row report, built from the same check lists. The audit
    column ``generated_at`` is set on every row of a run, so its not-null checks count 0."""
    relations = {
        "staged_metrics": layers.STAGED_METRICS_SQL,
        "daily_metrics": layers.DAILY_METRICS_SQL,
        "country_metrics": layers.COUNTRY_METRICS_SQL,
        "daily_trends": layers.DAILY_TRENDS_SQL,
        "country_mortality_analysis": layers.COUNTRY_MORTALITY_ANALYSIS_SQL,
        "top_countries_by_records": layers.TOP_COUNTRIES_BY_RECORDS_SQL,
        "global_daily_trends": layers.GLOBAL_DAILY_TRENDS_SQL,
    }
    ctes = ",\n".join(f"q_{name} AS ({sql})" for name, sql in relations.items())

    def not_null(relation, table, column):
        count = ("0" if column == "generated_at"
                 else f"(SELECT COUNT(*) FROM {table} WHERE {column} IS NULL)")
        return f"SELECT '{relation}', 'not_null', '{column}', {count}::BIGINT"

    def unique(relation, column):
        return (f"SELECT '{relation}', 'unique', '{column}', (SELECT COUNT(*) FROM (SELECT "
                f"{column} FROM q_{relation} WHERE {column} IS NOT NULL GROUP BY {column} "
                f"HAVING COUNT(*) > 1))::BIGINT")

    parts = []
    for feed in FEEDS:
        for c in ("country_region", "lat", "long", "date", feed):
            parts.append(not_null(f"raw_{feed}", f"raw_{feed}", c))
    for relation, columns in (
            ("staged_metrics", ("date", "country_region", "confirmed_cases", "death_count")),
            ("daily_metrics", ("date", "country_region", "total_confirmed", "total_deaths"))):
        parts += [not_null(relation, f"q_{relation}", c) for c in columns]
    parts.append("SELECT 'daily_metrics', 'no_negative_cases', '', (SELECT COUNT(*) FROM "
                 "q_daily_metrics WHERE total_confirmed < 0 OR total_deaths < 0)::BIGINT")
    for relation, columns, key in (
            ("country_metrics", COUNTRY_METRICS_COLUMNS, "country_region"),
            ("daily_trends", DAILY_TRENDS_COLUMNS, "date"),
            ("country_mortality_analysis", MORTALITY_COLUMNS, "country_region"),
            ("top_countries_by_records", TOP_COLUMNS, "country_region"),
            ("global_daily_trends", GLOBAL_COLUMNS, "date")):
        parts += [not_null(relation, f"q_{relation}", c) for c in columns]
        parts.append(unique(relation, key))
    union = "\nUNION ALL\n".join(parts)
    return (f"WITH {ctes},\nchecks(relation, \"check\", \"column\", failures) AS (\n{union})\n"
            f"SELECT relation, \"check\", \"column\", failures, failures = 0 AS passed "
            f"FROM checks")


# DuckDB statement of the quality report over the stored feeds.
QUALITY_REPORT_SQL = _duckdb_quality_report()
