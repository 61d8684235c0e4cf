"""The staging and analytics models, as pure functions of DataFrames.

``staged_metrics`` is the fact table (one row per confirmed location-day). ``daily_metrics``,
``country_metrics`` and ``daily_trends`` aggregate it first and window afterwards, so every
window runs over at most one row per country and day (or per day, or per country).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import hundredths, pct, round_ratio
from ..operators.series import align_feeds, delta, growth_pct, trailing


def run_timestamp_column(generated_at: _dt.datetime | None) -> Column:
    """One audit timestamp for a whole run: the given one, or the time of the query."""
    if generated_at is None:
        return F.current_timestamp()
    return F.lit(generated_at).cast("timestamp")


def staged_metrics(confirmed: DataFrame, deaths: DataFrame, recovered: DataFrame) -> DataFrame:
    """One fact row per confirmed location-day, with active cases and two rates.

    ``active_cases`` is confirmed minus recovered minus deaths, a missing term counting as 0.
    ``mortality_rate`` and ``recovery_rate`` are percentages of the confirmed count, NULL unless
    it is above 0. Nothing is cleaned: names, sentinels and NULLs pass through.
    """
    j = align_feeds(confirmed, deaths, recovered)
    conf = F.col("confirmed_cases")
    return j.select(
        "date", "province_state", "country_region", "latitude", "longitude", "confirmed_cases",
        "death_count", "recovered_count",
        (conf - F.coalesce("recovered_count", F.lit(0)) - F.coalesce("death_count", F.lit(0)))
        .alias("active_cases"),
        F.when(conf > 0, pct("death_count", conf)).alias("mortality_rate"),
        F.when(conf > 0, pct("recovered_count", conf)).alias("recovery_rate"),
    )


def _rate_parts(rate: str) -> list[Column]:
    h = hundredths(rate)
    return [F.sum(h).alias(f"_{rate}_h"), F.count(h).alias(f"_{rate}_n")]


def _rate_mean(rate: str) -> Column:
    return F.col(f"_{rate}_h") / (F.col(f"_{rate}_n") * 100)


_TOTALS = {"total_confirmed": "confirmed_cases", "total_deaths": "death_count",
           "total_recovered": "recovered_count", "total_active": "active_cases"}
_PEAKS = {"total_confirmed": "confirmed_cases", "total_deaths": "death_count",
          "total_recovered": "recovered_count"}


def country_day_totals(staged: DataFrame) -> DataFrame:
    """Sums per (date, country): ``date, country_region, total_confirmed, total_deaths,
    total_recovered, total_active``."""
    return staged.groupBy("date", "country_region").agg(
        *[F.sum(src).alias(name) for name, src in _TOTALS.items()])


def country_profile(staged: DataFrame) -> DataFrame:
    """Per country: latest date, peaks of the three counts, and the parts of the two mean
    rates."""
    return staged.groupBy("country_region").agg(
        F.max("date").alias("latest_date"),
        *[F.max(src).alias(name) for name, src in _PEAKS.items()],
        *_rate_parts("mortality_rate"), *_rate_parts("recovery_rate"))


def world_day_totals(staged: DataFrame) -> DataFrame:
    """Per date: world sums of the four counts and the parts of the two mean rates."""
    return staged.groupBy("date").agg(
        *[F.sum(src).alias(name) for name, src in _TOTALS.items()],
        *_rate_parts("mortality_rate"), *_rate_parts("recovery_rate"))


def staged_rollup(staged: DataFrame) -> DataFrame:
    """The three aggregates above from one scan of the fact table, as one grouping-sets
    aggregate; :func:`split_rollup` separates them. The result is small (country-days,
    countries, days), so a caller reading more than one part keeps it."""
    return staged.groupingSets(
        [["date", "country_region"], ["country_region"], ["date"]], "date", "country_region"
    ).agg(*[F.sum(src).alias(name) for name, src in _TOTALS.items()],
          F.max("date").alias("latest_date"),
          *[F.max(src).alias(f"peak_{name}") for name, src in _PEAKS.items()],
          *_rate_parts("mortality_rate"), *_rate_parts("recovery_rate"),
          F.grouping_id().alias("_set"))


def split_rollup(g: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Country-day totals, country profiles and world day totals of :func:`staged_rollup`."""
    totals = g.filter(F.col("_set") == 0).select("date", "country_region", *_TOTALS)
    profile = g.filter(F.col("_set") == 2).select(
        "country_region", "latest_date", *[F.col(f"peak_{n}").alias(n) for n in _PEAKS],
        "_mortality_rate_h", "_mortality_rate_n", "_recovery_rate_h", "_recovery_rate_n")
    world = g.filter(F.col("_set") == 1).select(
        "date", *_TOTALS, "_mortality_rate_h", "_mortality_rate_n", "_recovery_rate_h",
        "_recovery_rate_n")
    return totals, profile, world


def daily_metrics(staged: DataFrame, generated_at: _dt.datetime | None = None) -> DataFrame:
    """Country totals per day, with daily changes and growth.

    Countries group exactly as written. The previous row is the country's previous date
    present; the first change of a country is its whole total. Growth is NULL unless the
    previous total is above 0.
    """
    return daily_metrics_from_totals(country_day_totals(staged), generated_at)


def daily_metrics_from_totals(totals: DataFrame,
                              generated_at: _dt.datetime | None = None) -> DataFrame:
    by = ("country_region",)
    return totals.select(
        "date", "country_region", "total_confirmed", "total_deaths", "total_recovered",
        "total_active",
        delta("total_confirmed", by).alias("new_cases"),
        delta("total_deaths", by).alias("new_deaths"),
        delta("total_recovered", by).alias("new_recovered"),
        growth_pct("total_confirmed", by).alias("growth_rate_percentage"),
        run_timestamp_column(generated_at).alias("generated_at"),
    )


def rank_desc(measure: str, key: str = "country_region", partition_by=()) -> Column:
    """1..n by ``measure`` descending, NULLs last, ties by ``key`` ascending (code points)."""
    w = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    return F.row_number().over(
        w.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(key))).cast("long")


def country_metrics(staged: DataFrame, generated_at: _dt.datetime | None = None) -> DataFrame:
    """Per-country peaks, mean rates, three rankings and shares of the global peaks.

    The "totals" are maxima over location-day rows: the largest single location-day of the
    country, not a country sum. The ranks and shares inherit this. Shares are NULL when the
    sum over all countries is 0.
    """
    return country_metrics_from_profile(country_profile(staged), generated_at)


def country_metrics_from_profile(profile: DataFrame,
                                 generated_at: _dt.datetime | None = None) -> DataFrame:
    g = profile.select("country_region", "latest_date", *_PEAKS,
                       _rate_mean("mortality_rate").alias("avg_mortality_rate"),
                       _rate_mean("recovery_rate").alias("avg_recovery_rate"))
    everyone = Window.partitionBy()
    return g.select(
        "country_region", "latest_date", "total_confirmed", "total_deaths", "total_recovered",
        "avg_mortality_rate", "avg_recovery_rate",
        rank_desc("total_confirmed").alias("confirmed_rank"),
        rank_desc("total_deaths").alias("death_rank"),
        rank_desc("avg_mortality_rate").alias("mortality_rate_rank"),
        pct("total_confirmed", F.sum("total_confirmed").over(everyone))
        .alias("pct_of_global_confirmed"),
        pct("total_deaths", F.sum("total_deaths").over(everyone)).alias("pct_of_global_deaths"),
        run_timestamp_column(generated_at).alias("generated_at"),
    )


def seven_row_mean(value: str, rows: int = 7) -> Column:
    """Mean of ``value`` over this row and up to ``rows - 1`` preceding dates, NULLs skipped,
    rounded half away from zero to a whole number."""
    s = trailing(F.sum(value), rows)
    n = trailing(F.count(value), rows)
    return round_ratio(s, n).cast("double")


def daily_trends(staged: DataFrame, generated_at: _dt.datetime | None = None,
                 window_rows: int = 7) -> DataFrame:
    """World totals per day with changes, moving averages of the cumulative totals, mean rates
    and growth. The first day's changes are NULL."""
    return daily_trends_from_totals(world_day_totals(staged), generated_at, window_rows)


def daily_trends_from_totals(world: DataFrame, generated_at: _dt.datetime | None = None,
                             window_rows: int = 7) -> DataFrame:
    g = world.select(
        "date", *[F.col(n).alias(n.replace("total_", "global_")) for n in _TOTALS],
        _rate_mean("mortality_rate").alias("avg_mortality_rate"),
        _rate_mean("recovery_rate").alias("avg_recovery_rate"))
    return g.select(
        "date", "global_confirmed", "global_deaths", "global_recovered", "global_active",
        delta("global_confirmed", first_is_total=False).alias("new_confirmed"),
        delta("global_deaths", first_is_total=False).alias("new_deaths"),
        delta("global_recovered", first_is_total=False).alias("new_recovered"),
        seven_row_mean("global_confirmed", window_rows).alias("confirmed_7day_avg"),
        seven_row_mean("global_deaths", window_rows).alias("deaths_7day_avg"),
        "avg_mortality_rate", "avg_recovery_rate",
        growth_pct("global_confirmed").alias("confirmed_growth_rate"),
        run_timestamp_column(generated_at).alias("generated_at"),
    )


__all__ = ["staged_metrics", "daily_metrics", "country_metrics", "daily_trends", "rank_desc",
           "run_timestamp_column"]
