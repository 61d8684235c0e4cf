"""Jobs that run again: over changed files, in a second session, and over awkward text. The small
feed files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import landing, layers, series_reports
from tallyframe.sources import feed_text
from tallyframe.sources.tables import raw_feed

HEADER = "Province/State,Country/Region,Lat,Long,12/31/22,1/1/23"
FEEDS = ("confirmed", "deaths", "recovered")


def land(spark, folder, values, day="20230101"):
    """A landing folder with one location per feed and the given two day cells."""
    names = [f"{feed}_{day}.csv" for feed in FEEDS]
    lines = [(n, k, text) for n in names
             for k, text in enumerate([HEADER, f",Aland,1.5,2.5,{values}"])]
    files = [(n, dt.datetime(2023, 1, 1, 8)) for n in names]
    (spark.createDataFrame(lines, "file_name string, line_no long, line string")
     .write.mode("overwrite").parquet(f"{folder}/feed_lines.parquet"))
    (spark.createDataFrame(files, "file_name string, landed_at timestamp_ntz")
     .write.mode("overwrite").parquet(f"{folder}/landed_files.parquet"))
    spark.catalog.refreshByPath(folder)


def test_changed_text_under_the_same_name_is_loaded(spark, scratch_dir):
    folder, store = f"{scratch_dir}/in", f"{scratch_dir}/store"
    stored = lambda: sorted(r.confirmed for r in raw_feed(spark, store, "confirmed").collect())
    land(spark, folder, "1,2")
    assert {r.value for r in landing.ingest_feeds(spark, folder, store).collect()} == {1, 2}
    land(spark, folder, "3,4")
    assert {r.value for r in landing.ingest_feeds(spark, folder, store).collect()} == {3, 4}
    landing.ingestion_run(spark, folder, store)
    land(spark, folder, "5,6")
    landing.ingestion_run(spark, folder, store)
    assert stored() == [5, 6]


def test_rows_of_a_file_that_became_invalid_are_not_returned(spark, scratch_dir):
    folder, target = f"{scratch_dir}/in", f"{scratch_dir}/landed"
    land(spark, folder, "1,2")
    assert landing.snapshot_landing(spark, folder, target).count() == 6
    land(spark, folder, "1,n.a.")
    assert landing.snapshot_landing(spark, folder, target).count() == 0


def test_counts_keep_every_digit_or_stop_the_load(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    land(spark, folder, "9007199254740993,7.0")
    got = landing.ingest_feeds(spark, folder, f"{scratch_dir}/store")
    assert {r.value for r in got.collect()} == {9007199254740993, 7}
    land(spark, folder, "1e30,1")
    with pytest.raises(landing.SnapshotError, match="out_of_range"):
        landing.ingest_feeds(spark, folder, f"{scratch_dir}/store")


@pytest.mark.parametrize("line, fields", [
    ('a,"' + "x" * 50_000 + '",b', ["a", "x" * 50_000, "b"]),
    ('"' + '""' * 20_000 + '",b', ['"' * 20_000, "b"]),
    ('a,"b' + ",1" * 5_000, ["a", '"b'] + ["1"] * 5_000),
])
def test_long_and_unclosed_quoted_fields(spark, line, fields):
    frame = spark.createDataFrame([(line,)], "line string")
    assert frame.select(feed_text.split_fields("line")).first()[0] == fields


def test_published_frames_stay_readable(spark):
    rows = lambda n: spark.range(n).withColumn("x", F.lit(n))
    old = layers.publish_table(rows(2), ("staging", "versions_test"))
    new = layers.publish_table(rows(3), ("staging", "versions_test"))
    assert (old.count(), new.count()) == (2, 3)
    assert spark.table("staging.versions_test").count() == 3


def test_a_second_session_publishes_over_the_first(scratch_dir):
    code = f"""
from pyspark.sql import SparkSession
from tallyframe.plans import layers
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", {scratch_dir + "/shared"!r})
         .config("spark.sql.warehouse.dir", {scratch_dir + "/warehouse"!r}).getOrCreate())
assert layers.publish_table(spark.range(4), ("staging", "two_sessions")).count() == 4
"""
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for _ in range(2):
        subprocess.run([sys.executable, "-c", code], check=True, cwd=top, timeout=200)


@pytest.mark.parametrize("pairs, want", [
    ([], None), ([(1, 0.5)], None), ([(1, 2.0), (5, 2.0)], None),
    ([(1, 2.0), (2, 4.0), (3, 6.0)], 1.0), ([(1, 1.0), (2, 3.0), (3, 2.0)], 0.5),
])
def test_correlation_of_few_or_equal_values(spark, monkeypatch, pairs, want):
    frame = spark.createDataFrame(pairs, "total_cases long, mortality_rate double")
    monkeypatch.setattr(series_reports, "_daily", lambda *_: frame)
    monkeypatch.setattr(series_reports, "country_mortality_analysis", lambda daily: daily)
    got = series_reports.cases_mortality_correlation(spark, "").first()
    assert got.countries == len(pairs)
    assert got.pearson == (want if want is None else pytest.approx(want))
