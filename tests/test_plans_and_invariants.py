"""Physical-plan checks and invariants that hold whatever the data."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import series
from tallyframe.operators.cleaning import clean_long_rows
from tallyframe.operators.series import LOCATION, PLACE_FIRST, location_series, with_location_changes
from tallyframe.plans import (
    clean_series, evaluation, feed_reports, landing, models, reconciliation, reporting,
    series_reports,
)
from tallyframe.sources import feed_text
from tallyframe.sources.tables import FEEDS, long_feeds, raw_feeds, read_table

from .conftest import DATA_ROOT, canonical

FOLDER = os.path.join(DATA_ROOT, "sf0.01")


def plan_of(frame) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def staged(spark):
    return models.staged_metrics(*raw_feeds(spark, FOLDER))


def test_no_task_gets_the_lines_of_a_whole_file(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(feed_text.wide_cells(read_table(spark, FOLDER, "feed_lines")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning(file_name" in plan
    assert not re.search(r"hashpartitioning\(file_name#\d+, \d+\)", plan)


@pytest.fixture
def all_tables_seem_small(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_no_whole_feed_is_sent_to_every_executor(spark, all_tables_seem_small):
    plan = plan_of(models.staged_metrics(*raw_feeds(spark, FOLDER)))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    rows = long_feeds(spark, FOLDER)
    plan = plan_of(landing.merged_rows(rows, rows))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_provinces_are_shuffled_once_and_kept_as_stored(spark):
    feed = lambda name, *rows: spark.createDataFrame(
        [(province, "Aland", 1.0, 2.0, dt.date(2022, 5, 1), v) for province, v in rows],
        f"province_state string, country_region string, lat double, long double, date date, {name} long")
    facts = models.staged_metrics(feed("confirmed", (None, 1), ("", 2), ("B", 3)),
                                  feed("deaths", ("", 4), ("B", 5)), feed("recovered", (None, 6)))
    assert {(r.province_state, r.confirmed_cases, r.death_count, r.recovered_count) for r in facts.collect()} == {
        (None, 1, 4, 6), ("", 2, 4, 6), ("B", 3, 5, None)}
    shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*?)\n", plan_of(facts))
    assert shuffled and not any("province_state" in columns for columns in shuffled)


def test_core_models_stay_in_the_jvm(spark, staged):
    for frame in (staged, models.daily_metrics(staged), models.country_metrics(staged),
                  models.daily_trends(staged),
                  reporting.global_daily_trends(models.daily_metrics(staged))):
        plan = plan_of(frame)
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_windows_over_large_tables_are_partitioned(spark, staged):
    """Country and location windows are partitioned by their key; only tables reduced to one
    row per country or per day are windowed as a whole."""
    plan = plan_of(models.daily_metrics(staged))
    windows = re.findall(r"\(\d+\) Window\n.*?Arguments: (.*?)\n", plan, re.S)
    assert windows and all(re.search(r"\], \[country_region#\d+\], \[date#", w) for w in windows)
    plan = plan_of(series_reports.location_daily_changes(spark, FOLDER))
    windows = re.findall(r"\(\d+\) Window\n.*?Arguments: (.*?)\n", plan, re.S)
    assert windows and all(re.search(r"\], \[feed#\d+, province_state#\d+, country_region#\d+\]",
                                     w) for w in windows)


@pytest.mark.parametrize("job", [
    series_reports.location_daily_changes, series_reports.location_growth_rates, series_reports.anomaly_days,
    series_reports.latest_location_values, series_reports.cumulative_decreases,
    series_reports.zero_filled_gaps, series_reports.approx_growth_quantiles,
    evaluation.death_delay_correlation])
def test_location_series_are_shuffled_once_and_combined_after_it(spark, job):
    shuffles = re.findall(r"hashpartitioning\((.*?), \d+\)", plan_of(job(spark, FOLDER)))
    [of_places] = [keys for keys in shuffles if "province_state" in keys]
    assert re.fullmatch(r"province_state#\d+, country_region#\d+", of_places)


@pytest.mark.parametrize("job", [
    series_reports.location_daily_changes,
    series_reports.latest_location_values,
    series_reports.cumulative_decreases,
    series_reports.zero_filled_gaps,
    series_reports.location_growth_rates,
    series_reports.approx_growth_quantiles,
    feed_reports.missing_days_report,
    evaluation.death_delay_correlation,
])
def test_tasks_sort_the_days_of_locations_once_and_keep_no_table_of_them(spark, job):
    plan = plan_of(job(spark, FOLDER))
    sorts = re.findall(r"\(\d+\) Sort\n.*?Arguments: (.*?)\n", plan, re.S)
    assert len([by for by in sorts if "province_state" in by and "date" in by]) == 1
    assert not re.search(r"Keys \[\d+\]: \[.*province_state.*date#", plan)


def test_repeated_days_of_a_location_count_once(spark):
    rows = spark.createDataFrame(
        [("deaths", province, country, dt.date(2022, 5, day), v) for province, country, day, v in [
            (None, None, 1, 4), ("", None, 1, 6), ("", None, 1, 6), ("", None, 2, None), (None, None, 3, 5),
            ("A", None, 1, 2), ("A", "B", 1, None)]],
        "feed string, province_state string, country_region string, date date, value long")
    for by in (LOCATION, PLACE_FIRST):
        found = with_location_changes(location_series(rows, by), by)
        assert sorted((r.province_state, r.date.day, r.value, r.new_value) for r in found.collect()) == [
            ("", 1, 6, 6), ("", 3, 5, -1), ("A", 1, 2, 2)]


@pytest.fixture
def many_rows(spark, monkeypatch):
    """The stored feeds of the test folder count as more rows than the usual partitions are meant for."""
    monkeypatch.setattr(series, "ROWS_DEALT", 500)


@pytest.mark.parametrize("job, feeds", [
    (series_reports.location_daily_changes, FEEDS),
    (series_reports.approx_growth_quantiles, ("confirmed",)),
    (series_reports.zero_filled_gaps, FEEDS),
    (series_reports.cumulative_decreases, FEEDS),
])
def test_partitions_of_location_series_follow_the_rows(spark, many_rows, job, feeds):
    partitions = long_feeds(spark, FOLDER, feeds).count() // 500
    assert re.findall(r"hashpartitioning\(province_state#\d+, country_region#\d+, (\d+)\)",
                      plan_of(job(spark, FOLDER))) == [str(partitions)]


def test_partitions_of_a_merge_follow_the_stored_rows(spark, many_rows):
    rows = long_feeds(spark, FOLDER)
    merged = landing.merged_rows(rows, rows.where("feed <> 'deaths'"))
    dealt = re.findall(r"hashpartitioning\(([^)]*), (\d+)\)", plan_of(merged))
    assert [n for keys, n in dealt if keys.startswith("feed#")] == [str(rows.count() // 500)]
    assert merged.where("feed = 'deaths'").count() == rows.where("feed = 'deaths'").count()


def test_restated_cells_are_found_without_a_join(spark):
    cells = lambda *values: spark.createDataFrame(
        [("deaths", province, None, "2022-05-01", v) for province, v in values],
        "feed string, province_state string, country_region string, date string, value long")
    found = landing.restated_cells(cells((None, 1), ("", 4), ("B", None), ("C", 2)),
                                   cells((None, 3), ("B", 5), ("C", 2), ("D", 1)))
    assert [tuple(r)[1:] for r in found.collect()] == [("", None, "2022-05-01", 4, 3, -1)]
    assert "Join" not in plan_of(found)


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(series_reports.location_growth_rates(spark, FOLDER))
    schemas = re.findall(r"ReadSchema: (struct<.*?>)", plan)
    assert schemas and all("lat" not in s and "long:" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(confirmed)]" in plan


def test_deltas_sum_to_the_last_total(spark, staged):
    daily = models.daily_metrics(staged)
    per_country = daily.groupBy("country_region").agg(
        F.sum("new_cases").alias("s"), F.max_by("total_confirmed", "date").alias("last"),
        F.count_if(F.col("total_confirmed").isNull()).alias("nulls"))
    rows = per_country.filter(F.col("nulls") == 0).collect()
    assert rows and all(r.s == r.last for r in rows)


def test_cleaning_is_idempotent(spark):
    once = clean_long_rows(long_feeds(spark, FOLDER))
    twice = clean_long_rows(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_world_tables_agree(spark, staged):
    trends = models.daily_trends(staged).select("date", "global_confirmed", "global_deaths")
    world = reporting.global_daily_trends(models.daily_metrics(staged)).select(
        "date", "total_cases", "total_deaths")
    assert canonical(trends.collect()) == canonical(world.collect())


def test_results_do_not_depend_on_partitioning(spark, staged):
    shuffled = [f.repartition(7) for f in raw_feeds(spark, FOLDER)]
    a = models.daily_metrics(staged).drop("generated_at")
    b = models.daily_metrics(models.staged_metrics(*shuffled)).drop("generated_at")
    assert canonical(a.collect()) == canonical(b.collect())
    c = models.country_metrics(staged).drop("generated_at")
    d = models.country_metrics(models.staged_metrics(*shuffled)).drop("generated_at")
    assert canonical(c.collect()) == canonical(d.collect())


def test_stored_rows_meet_the_places_of_a_snapshot_not_its_cells(spark):
    rows = lambda *cells: spark.createDataFrame(
        [("deaths", province, country, 1.0, 2.0, dt.date(2022, 5, day), v) for province, country, day, v in cells],
        "feed string, province_state string, country_region string, lat double, long double, date date, value long")
    stored = rows((None, None, 1, 1), ("", " Aland", 2, 2), ("", "Aland", 3, 3), ("B", "Aland", 2, 4))
    merged = landing.merged_rows(stored, rows((None, "Aland", 1, 7), (None, "Aland", 2, 8), (None, None, 1, 9),
                                              (None, None, 2, 9)))
    assert sorted(r.value for r in merged.collect()) == [3, 4, 7, 8, 9, 9]
    assert not re.search(r"hashpartitioning\([^)]*date#", plan_of(merged))


def test_names_of_landed_files_are_not_parsed_for_each_cell(spark):
    cells = spark.createDataFrame(
        [("deaths_20220501.csv", None, "Aland", 1.0, None, dt.date(2022, 4, 30), "-3")],
        "file_name string, province_state string, country_region string, lat double, long double, date date, "
        "token string")
    files = spark.createDataFrame([("deaths_20220501.csv", "deaths", dt.date(2022, 5, 1), "p")],
                                  "file_name string, feed string, snapshot_date date, file string")
    rows = landing.landed_rows(cells, files)
    assert [tuple(r) for r in rows.collect()] == [
        ("deaths", dt.date(2022, 5, 1), None, "Aland", 1.0, None, dt.date(2022, 4, 30), -3, "p")]
    assert "regexp_extract(file_name" not in plan_of(rows)


def test_clean_series_are_shuffled_once_by_place(spark):
    plan = plan_of(clean_series.clean_series(reconciliation.reconciled_metrics(spark, FOLDER)))
    shuffles = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    [of_places] = [keys for keys in shuffles if "province_key" in keys]
    assert re.fullmatch(r"province_key#\d+, country_key#\d+", of_places)
