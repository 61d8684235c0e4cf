"""Reports on made-up series whose results are plain to see, and files that survive reading back."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import numpy as np
import pytest

from tallyframe.plans import (
    clean_series, evaluation, locations, reconciliation,
    series_reports,
)

DAY = dt.date(2022, 1, 1)
NTZ = dt.datetime


def day(k):
    return DAY + dt.timedelta(k)


def store(spark, folder, **feeds):
    for feed in ("confirmed", "deaths", "recovered"):
        spark.createDataFrame(
            feeds.get(feed, []), "province_state string, country_region string, lat double, "
            f"long double, date date, {feed} long").write.parquet(f"{folder}/raw_{feed}.parquet")


def test_spellings_of_one_place_meet(spark, scratch_dir):
    # composed and decomposed e with accent, padding, case, a repeat and a negative count
    store(spark, scratch_dir,
          confirmed=[(None, "Café", 1.0, 2.0, DAY, 200), ("", " CAFÉ ", 1.0, 2.0, DAY, 150),
                     ("North", "Borea", 1.0, 2.0, DAY, 0)],
          deaths=[(None, "café", 1.0, 2.0, DAY, 3), (None, "Ghost", 1.0, 2.0, DAY, -1)],
          recovered=[("north ", "BOREA", 1.0, 2.0, DAY, None)])
    got = {tuple(r) for r in reconciliation.reconciled_metrics(spark, scratch_dir).collect()}
    assert got == {("", "café", DAY, 200, 3, None, 197, 1.5, None),
                   ("", "ghost", DAY, None, 0, None, None, None, None),
                   ("north", "borea", DAY, 0, None, 0, 0, None, None)}


def test_clean_series_close_gaps_falls_and_false_zeros(spark, scratch_dir):
    """Day 2 is missing, day 4 falsely zero, day 3 is lowered by day 5; the last day is zero again."""
    found = {0: 0, 1: 5, 3: 9, 4: 0, 5: 7, 6: 12, 7: -1}
    store(spark, scratch_dir, confirmed=[(None, name, 1.0, 2.0, day(k), v) for k, v in found.items()
                                         for name in ("Aland", " ALAND")],
          deaths=[("", "Aland", 1.0, 2.0, day(9), 4)])
    got = clean_series.analysis_ready_series(spark, scratch_dir).orderBy("measure", "date").collect()
    assert [tuple(r)[3:] for r in got if r.measure == "confirmed"] == [
        (day(0), 0, 0, 0), (day(1), 5, 5, 5), (day(2), None, 5, 0), (day(3), 9, 7, 2), (day(4), 0, 7, 0),
        (day(5), 7, 7, 0), (day(6), 12, 12, 5), (day(7), 0, 12, 0)]
    assert [tuple(r) for r in got if r.measure == "deaths"] == [("deaths", "", "aland", day(9), 4, 4, 4)]
    assert spark.table("analytics.analysis_ready_series").count() == 9


def test_weekly_rhythm_leaves_the_reproduction_number_at_one(spark, scratch_dir):
    """A second location starts late with a large total, which must not count as cases of that day."""
    totals = np.cumsum(np.tile([1, 2, 3, 4, 5, 0, 0], 4))
    rows = [("North", "Aland", 1.0, 2.0, day(k), int(t)) for k, t in enumerate(totals)]
    rows += [("South", "Aland", 1.0, 2.0, day(k), 900) for k in (14, 40)]
    rows += [(None, "Borea", 1.0, 2.0, day(k), 3) for k in range(12)]
    store(spark, scratch_dir, confirmed=rows)
    got = clean_series.reproduction_number(spark, scratch_dir).orderBy("country_key", "date").collect()
    aland = {(r.date - DAY).days: tuple(r)[2:] for r in got if r.country_key == "aland"}
    assert sorted(aland) == list(range(11, 41))
    assert all(aland[k] == (15, 15, 1.0) for k in range(11, 28))
    assert aland[28] == (14, 15, 14 / 15) and aland[31] == (5, 15, 5 / 15) and aland[40] == (0, 0, None)
    assert [tuple(r) for r in got if r.country_key == "borea"] == [("borea", day(11), 0, 0, None)]


def test_each_location_takes_its_most_frequent_name_and_position(spark, scratch_dir):
    at = lambda province, country, lat, long, k: (province, country, lat, long, day(k), 1)
    store(spark, scratch_dir,
          confirmed=[at("North", "BOREA", 1.0, 2.0, 0), at("north ", "Borea", 1.0, 2.0, 1),
                     at("north ", "Borea", 0.0, 0.0, 2), at(None, "borea", 95.0, 2.0, 3),
                     at("", "borea", None, 2.0, 4)],
          deaths=[at("North", "Borea", 5.0, 2.0, 9), at("North", "Borea", 5.0, 2.0, 9)])
    got = {tuple(r) for r in locations.location_master(spark, scratch_dir).collect()}
    assert got == {("north", "borea", "North", "Borea", 1.0, 2.0, day(0), day(9), 3),
                   ("", "borea", "", "Borea", None, None, day(3), day(4), 2)}
    assert {tuple(r) for r in spark.table("analytics.location_spellings").collect()} == {
        ("North", "BOREA", "north", "borea"), ("north ", "Borea", "north", "borea"),
        ("North", "Borea", "north", "borea"), (None, "borea", "", "borea"), ("", "borea", "", "borea")}


def test_new_cases_fall_into_buckets_by_digits(spark, scratch_dir):
    totals = np.cumsum([0, 9, 10, 99, 100, -100, -9, 0]).tolist()
    store(spark, scratch_dir, confirmed=[(None, "Aland", 1.0, 2.0, day(k), t) for k, t in enumerate(totals)]
          + [(None, "Borea", 1.0, 2.0, DAY, None)])
    got = {tuple(r) for r in series_reports.feed_value_histogram(spark, scratch_dir).collect()}
    assert got == {("Aland", 0, 2), ("Aland", 1, 1), ("Aland", 2, 2), ("Aland", 3, 1), ("Aland", -3, 1),
                   ("Aland", -1, 1), ("Borea", None, 1)}


def test_a_steady_trend_is_foretold_exactly(spark, scratch_dir):
    """New cases grow by 2 a day, with two days missing near the end."""
    totals = np.cumsum(2 * np.arange(40))
    rows = [(None, "Aland", 1.0, 2.0, day(k), int(t)) for k, t in enumerate(totals)]
    store(spark, scratch_dir, confirmed=rows + [(None, "Short", 1.0, 2.0, day(k), k) for k in range(27)])
    got = {r.days_ahead: r for r in evaluation.forecast_backtest(spark, scratch_dir).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    for h, r in got.items():
        assert (r.country_region, r.forecasts) == ("Aland", 13 - h)
        assert r.mean_abs_error == pytest.approx(0, abs=1e-6) and r.repeat_abs_error == 2 * h


def test_the_delay_of_deaths_shows(spark, scratch_dir):
    rng = np.random.default_rng(3)
    cases = np.concatenate([np.zeros(7, int), np.repeat(rng.integers(10, 90, 19), 7) * 10])
    deaths = np.concatenate([np.zeros(12, int), cases // 10])
    row = lambda c, k, v: (None, c, 1.0, 2.0, day(k), int(v))
    store(spark, scratch_dir,
          confirmed=[row("Aland", k, v) for k, v in enumerate(np.cumsum(cases))] + [row("Lone", 0, 1)]
          + [row("Flat", k, 5) for k in range(3)],
          deaths=[row("Aland", k, v) for k, v in enumerate(np.cumsum(deaths))] + [row("Flat", 30, 1)])
    rows = evaluation.death_delay_correlation(spark, scratch_dir).collect()
    found = {r.delay_days: r for r in rows if r.country_region == "Aland"}
    assert max(found, key=lambda d: found[d].pearson) == 12
    assert found[12].pearson == pytest.approx(1) and found[12].pairs == 140 and len(found) == 29
    flat = {r.delay_days: (r.pairs, r.pearson) for r in rows if r.country_region == "Flat"}
    assert flat == {d: (int(d == 28), None) for d in range(29)} and len(rows) == 58


CORRECTIONS = ("update_id long, feed string, province_state string, country_region string, date date, "
               "value long, reported_at timestamp_ntz")


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, CORRECTIONS).coalesce(1).write.mode("append").parquet(
        f"{folder}/corrections.parquet")
