"""Updating stored feeds and removing old snapshots, on small made-up landing folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyframe.plans import landing
from tallyframe.sources import store
from tallyframe.sources.tables import long_feeds, raw_feed, read_table

FEEDS = ("confirmed", "deaths", "recovered")
HEADER = "Province/State,Country/Region,Lat,Long,12/31/22,1/1/23"
AS_OF = dt.datetime(2023, 1, 2)
OLD, NEW, LATE = dt.date(2022, 12, 30), dt.date(2022, 12, 31), dt.date(2023, 1, 1)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def land(spark, folder, files, listed=None):
    """``files`` maps file names to the two cells of their one location."""
    lines = [(n, k, text) for n, cells in files.items()
             for k, text in enumerate([HEADER, f",Aland,1.5,2.5,{cells}"])]
    write(spark, folder, "feed_lines", lines, "file_name string, line_no long, line string")
    write(spark, folder, "landed_files", [(n, dt.datetime(2023, 1, 1)) for n in listed or files],
          "file_name string, landed_at timestamp_ntz")


def correct(spark, folder, *rows):
    write(spark, folder, "corrections",
          [(i, f, None, c, d, v, dt.datetime(2023, 1, 1 + i)) for i, (f, c, d, v) in enumerate(rows)],
          "update_id long, feed string, province_state string, country_region string, date date, "
          "value long, reported_at timestamp_ntz")


@pytest.fixture
def folder(spark, scratch_dir):
    for f in FEEDS:
        write(spark, scratch_dir, f"raw_{f}",
              [(None, "Aland ", 1.0, 2.0, OLD, 1), (None, "Aland", 1.0, 2.0, NEW, 2)],
              f"province_state string, country_region string, lat double, long double, date date, {f} long")
    land(spark, scratch_dir, {f"{f}_20230101.csv": "5,6" for f in FEEDS})
    correct(spark, scratch_dir, ("confirmed", " ALAND", OLD, 10), ("confirmed", "Aland", LATE, 60),
            ("deaths", "Aland", NEW, None), ("deaths", "Borea", NEW, 9))
    return scratch_dir


def values(frame, feed="confirmed"):
    return {r.date: r.value for r in frame.collect() if r.feed == feed}


def test_a_feed_without_rows_stays_readable(spark, folder):
    rows = long_feeds(spark, folder).filter("feed <> 'recovered'")
    store.write_feed_tables(spark, rows, folder, "test", folder)
    assert (raw_feed(spark, folder, "recovered").count(), raw_feed(spark, folder, "deaths").count()) == (0, 2)
    assert raw_feed(spark, folder, "recovered").columns[-1] == "recovered"


@pytest.fixture
def landed(spark, folder):
    """Expired files with and without text, a name that is no date, and text that is not listed."""
    new = [f"{f}_20230101.csv" for f in FEEDS]
    old = ["deaths_20221225.csv", "confirmed_20221225.csv"]
    text = {**{n: "5,6" for n in new}, old[0]: "1,2", "notes.csv": "1,2", "deaths_20221201.csv": "1,2"}
    land(spark, folder, text, [*new, *old, "notes.csv", "deaths_20221226.csv", "deaths_20221399.csv"])
    return folder


def names(frame):
    return {r.file_name for r in frame.select("file_name").distinct().collect()}


def test_purge_removes_all_traces(spark, landed):
    assert landing.snapshot_landing(spark, landed, landed).count() == 10
    got = landing.purge_expired_snapshots(spark, landed, landed, AS_OF)
    gone = {("deaths_20221225.csv", dt.date(2022, 12, 25), 2), ("confirmed_20221225.csv", dt.date(2022, 12, 25), 0)}
    assert set(map(tuple, got.collect())) == gone
    kept = {f"{f}_20230101.csv" for f in FEEDS}
    assert names(read_table(spark, landed, "landed_files")) == kept | {
        "notes.csv", "deaths_20221226.csv", "deaths_20221399.csv"}
    assert names(read_table(spark, landed, "feed_lines")) == kept | {"notes.csv", "deaths_20221201.csv"}
    dates = read_table(spark, landed, "landed_snapshots").select("feed", "snapshot_date").distinct().collect()
    assert {(r[0], str(r[1])) for r in dates} == {
        *[(f, "2023-01-01") for f in FEEDS], ("deaths", "2022-12-01")}
    assert landing.purge_expired_snapshots(spark, landed, landed, AS_OF).count() == 0


def test_nothing_goes_after_a_failed_load(spark, landed):
    land(spark, landed, {f"{f}_20230101.csv": "5,x" for f in FEEDS} | {"deaths_20221225.csv": "1,2"})
    with pytest.raises(landing.SnapshotError):
        landing.ingestion_run(spark, landed, landed, AS_OF)
    assert "deaths_20221225.csv" in names(read_table(spark, landed, "feed_lines"))
    land(spark, landed, {f"{f}_20230101.csv": "5,6" for f in FEEDS} | {"deaths_20221225.csv": "1,2"})
    got = {r.file_name: r.action for r in landing.ingestion_run(spark, landed, landed, AS_OF).collect()}
    assert got["deaths_20221225.csv"] == "expired"
    assert names(read_table(spark, landed, "feed_lines")) == {f"{f}_20230101.csv" for f in FEEDS}
    assert values(long_feeds(spark, landed)) == {NEW: 5, LATE: 6}


def test_a_file_that_became_invalid_leaves_the_landed_table(spark, landed):
    target = os.path.join(landed, "other")
    landing.snapshot_landing(spark, landed, target)
    land(spark, landed, {"deaths_20230101.csv": "5,x", "confirmed_20230101.csv": "8,9"})
    assert landing.snapshot_landing(spark, landed, target).count() == 2
    rows = read_table(spark, target, "landed_snapshots").collect()
    assert {(r.feed, str(r.snapshot_date)) for r in rows} == {
        ("confirmed", "2023-01-01"), ("recovered", "2023-01-01"), ("deaths", "2022-12-25"),
        ("deaths", "2022-12-01")}


def test_cells_with_spaces_or_huge_numbers(spark, folder):
    land(spark, folder, {"deaths_20230101.csv": " 12,1e30"})
    got = {(r.problem, r.detail) for r in landing.validate_snapshot_files(spark, folder).collect()}
    assert got == {("non_numeric", "12/31/22")}
