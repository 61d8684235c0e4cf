"""Reports over a few made-up rows, with results worked out by hand: a gap, a repeat, a decrease, a
zero between values, a missing and a negative value, and a country that only one feed has."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tallyframe.plans import feed_reports, series_reports

D1, D2, D3, D4 = (dt.date(2022, 3, d) for d in (1, 2, 3, 4))
ALAND, EAST = (None, "Aland", 1.0, 2.0), ("East", "Borduria", 3.0, 4.0)
GHOST = (None, "Ghost", 0.0, 0.0)
STORED = {
    "confirmed": [(*ALAND, D1, 10), (*ALAND, D2, 30), (*ALAND, D2, 30), (*ALAND, D4, 20),
                  (*EAST, D1, 0), (*EAST, D2, 5), (*EAST, D3, 0), (*EAST, D4, 8)],
    "deaths": [(*ALAND, D1, 1), (*ALAND, D2, 3), (*ALAND, D4, 3), (*EAST, D1, None), (*EAST, D2, 1),
               (*GHOST, D1, 2)],
    "recovered": [(*ALAND, D1, -1)],
}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for feed, rows in STORED.items():
        spark.createDataFrame(rows, "province_state string, country_region string, lat double, "
                              f"long double, date date, {feed} long").write.parquet(
                                  f"{path}/raw_{feed}.parquet")
    return path


@pytest.mark.parametrize("report, where, columns, want", [
    (feed_reports.duplicate_key_report, "true",
     "table_name province_state country_region date copies distinct_values",
     [("raw_confirmed", "", "Aland", D2, 2, 1)]),
    (feed_reports.missing_days_report, "true", "province_state country_region date",
     [("", "Aland", D3)]),
    (feed_reports.unmatched_feed_rows, "true", "feed country_region date value",
     [("deaths", "Ghost", D1, 2)]),
    (feed_reports.coordinate_conflicts, "true",
     "country_region pairs null_rows zero_rows bad_rows", [("Ghost", 1, 0, 1, 0)]),
    (feed_reports.raw_not_null_report, "nulls > 0", "table_name column_name nulls rows",
     [("raw_confirmed", "province_state", 4, 8), ("raw_deaths", "province_state", 4, 6),
      ("raw_deaths", "deaths", 1, 6), ("raw_recovered", "province_state", 1, 1)]),
    (feed_reports.feed_profile, "true",
     "feed rows locations first_date last_date null_values negative_values repeated_rows",
     [("confirmed", 8, 2, D1, D4, 0, 0, 1), ("deaths", 6, 3, D1, D4, 1, 0, 0),
      ("recovered", 1, 1, D1, D1, 0, 1, 0)]),
    (feed_reports.feed_coverage, "feed <> 'deaths'",
     "feed country_region locations first_date last_date last_nonzero_date rows",
     [("confirmed", "Aland", 1, D1, D4, D4, 4), ("confirmed", "Borduria", 1, D1, D4, D4, 4),
      ("recovered", "Aland", 1, D1, D1, None, 1)]),
    (series_reports.location_daily_changes, "feed = 'confirmed'", "country_region date new_value",
     [("Aland", D1, 10), ("Aland", D2, 20), ("Aland", D4, -10), ("Borduria", D1, 0),
      ("Borduria", D2, 5), ("Borduria", D3, -5), ("Borduria", D4, 8)]),
    (series_reports.location_growth_rates, "growth_pct is not null",
     "country_region date growth_pct",
     [("Aland", D2, 200.0), ("Aland", D4, -33.33), ("Borduria", D3, -100.0)]),
    (series_reports.location_moving_average, "country_region = 'Borduria'", "date avg_7",
     [(D1, 0.0), (D2, 2.5), (D3, 0.0), (D4, 2.0)]),
    (series_reports.cumulative_decreases, "true",
     "feed country_region date previous_value value drop_size",
     [("confirmed", "Aland", D4, 30, 20, 10), ("confirmed", "Borduria", D3, 5, 0, 5)]),
    (series_reports.zero_filled_gaps, "true", "feed country_region first_date last_date days",
     [("confirmed", "Borduria", D3, D3, 1)]),
    (series_reports.monotone_repair, "value <> repaired", "country_region date value repaired",
     [("Aland", D2, 30, 20), ("Borduria", D2, 5, 0)]),
    (series_reports.latest_location_values, "true",
     "country_region last_date confirmed deaths deaths_date recovered recovered_date",
     [("Aland", D4, 20, 3, D4, -1, D1), ("Borduria", D4, 8, 1, D2, None, None)]),
])
def test_worked_example(spark, folder, report, where, columns, want):
    got = report(spark, folder).where(where).select(*columns.split()).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
