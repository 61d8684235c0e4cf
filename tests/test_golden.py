"""A hand-worked fixture through the whole path (landed text, load, models), and edge cases
of the shared expressions and the quality gate."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyframe.functions import expressions as X
from tallyframe.operators.quality import QualityGateError
from tallyframe.plans import landing, models, quality
from tallyframe.plans.reporting import country_mortality_analysis, global_daily_trends
from tallyframe.sources import feed_text
from tallyframe.sources.csv_files import CsvSnapshotError
from tallyframe.sources.tables import long_feeds, raw_feeds

from .conftest import DATA_ROOT

# Made-up feeds for the test: three days, a province-level country with a trailing space in
# one name, an empty and a negative cell, and a recovered row that matches no province.
CONFIRMED = """Province/State,Country/Region,Lat,Long,1/1/21,1/2/21,1/3/21
North,Aland,10.0,20.0,400,800,700
South,"Aland ",-5.0,21.0,100,300,600
,Borea,,-70.0,0,,1000
,Cyra,1.0,2.0,2000,-4,4000"""
DEATHS = """Province/State,Country/Region,Lat,Long,1/1/21,1/2/21,1/3/21
North,Aland,10.0,20.0,4,16,14
South,Aland,-5.0,21.0,0,3,12
,Borea,,-70.0,0,0,50
,Cyra,1.0,2.0,10,10,23"""
RECOVERED = """Province/State,Country/Region,Lat,Long,1/1/21,1/2/21,1/3/21
,Aland,0.0,0.0,5,5,5
,Borea,,-70.0,0,0,100
,Cyra,1.0,2.0,0,20,0"""

D1, D2, D3 = dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3)


@pytest.fixture(scope="module")
def golden_store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    names = {"confirmed": CONFIRMED, "deaths": DEATHS, "recovered": RECOVERED}
    listing = pd.DataFrame({"file_name": [f"{f}_20210104.csv" for f in names],
                            "landed_at": pd.to_datetime(["2021-01-04"] * 3).astype(
                                "datetime64[us]")})
    listing.to_parquet(os.path.join(folder, "landed_files.parquet"))
    rows = [(f"{f}_20210104.csv", i, line) for f, text in names.items()
            for i, line in enumerate(text.split("\n"))]
    pd.DataFrame(rows, columns=["file_name", "line_no", "line"]).to_parquet(
        os.path.join(folder, "feed_lines.parquet"))
    store = os.path.join(folder, "store")
    landing.ingest_feeds(spark, folder, store)
    return store


def test_golden_daily_metrics(spark, golden_store):
    staged = models.staged_metrics(*raw_feeds(spark, golden_store))
    assert staged.count() == 12
    got = {(r.country_region, r.date): tuple(r)[2:10] for r in
           models.daily_metrics(staged).drop("generated_at").collect()}
    want = {
        ("Aland", D1): (500, 4, None, 496, 500, 4, None, None),
        ("Aland", D2): (1100, 19, None, 1081, 600, 15, None, 120.0),
        ("Aland", D3): (1300, 26, None, 1274, 200, 7, None, 18.18),
        ("Borea", D1): (0, 0, 0, 0, 0, 0, 0, None),
        ("Borea", D2): (0, 0, 0, 0, 0, 0, 0, None),
        ("Borea", D3): (1000, 50, 100, 850, 1000, 50, 100, None),
        ("Cyra", D1): (2000, 10, 0, 1990, 2000, 10, 0, None),
        ("Cyra", D2): (0, 10, 20, -30, -2000, 0, 20, -100.0),
        ("Cyra", D3): (4000, 23, 0, 3977, 4000, 13, -20, None),
    }
    assert got == want


def test_golden_country_and_world(spark, golden_store):
    staged = models.staged_metrics(*raw_feeds(spark, golden_store))
    country = {r.country_region: r for r in models.country_metrics(staged).collect()}
    assert (country["Cyra"].total_confirmed, country["Cyra"].total_deaths,
            country["Cyra"].total_recovered) == (4000, 23, 20)
    assert country["Aland"].total_confirmed == 800
    assert country["Aland"].total_recovered is None
    assert abs(country["Aland"].avg_mortality_rate - 4 / 3) < 1e-12
    assert country["Cyra"].avg_mortality_rate == 0.54
    assert [country[c].pct_of_global_confirmed for c in ("Cyra", "Borea", "Aland")] == \
        [68.97, 17.24, 13.79]
    trends = {r.date: r for r in models.daily_trends(staged).collect()}
    assert [trends[d].global_confirmed for d in (D1, D2, D3)] == [2500, 1100, 6300]
    assert [trends[d].new_confirmed for d in (D1, D2, D3)] == [None, -1400, 5200]
    assert [trends[d].confirmed_7day_avg for d in (D1, D2, D3)] == [2500.0, 1800.0, 3300.0]
    assert [trends[d].confirmed_growth_rate for d in (D1, D2, D3)] == [None, -56.0, 472.73]

    daily = models.daily_metrics(staged)
    mortality = {r.country_region: tuple(r)[1:] for r in
                 country_mortality_analysis(daily).collect()}
    # Borea, at exactly 1000, is left out; Cyra's 0.575 is a rounding tie that rounds up
    assert mortality == {"Cyra": (4000, 23, 0.58, 1, 2, False),
                         "Aland": (1300, 26, 2.0, 2, 1, True)}
    world = {r.date: tuple(r)[1:] for r in global_daily_trends(daily).collect()}
    assert world == {D1: (2500, 2500, 14, None, 2500.0), D2: (1100, -1400, 29, 10.0, 550.0),
                     D3: (6300, 5200, 99, 18.18, 2100.0)}


def _eval(spark, column):
    return spark.range(1).select(column.alias("v")).first()[0]


@pytest.mark.parametrize("n,d,want", [
    (23, 4000, 0.58), (-23, 4000, -0.58), (1, 3, 33.33), (2, 3, 66.67), (1, 8, 12.5),
    (5, 0, None), (None, 5, None), (5, None, None), (-1, 200000, -0.0),
    (900_000_000_000_000, 3, 3.0e16), (123_456_789_012_345_678, 1_000_000_000_000_007, 12345.68),
])
def test_pct_is_exact_and_rounds_half_away_from_zero(spark, n, d, want):
    got = _eval(spark, X.pct(F.lit(n).cast("long"), F.lit(d).cast("long")))
    assert got == want


def test_rounded_mean_and_header_days(spark):
    frame = spark.createDataFrame([(1,), (2,), (None,)], "v long")
    assert frame.agg(X.rounded_mean("v")).first()[0] == 2.0
    frame = spark.createDataFrame([(-1,), (-2,)], "v long")
    assert frame.agg(X.rounded_mean("v")).first()[0] == -2.0
    cases = {"1/22/20": dt.date(2020, 1, 22), "12/31/99": dt.date(1999, 12, 31),
             "04/06/20": dt.date(2020, 4, 6), "2/29/68": dt.date(2068, 2, 29),
             "2/30/21": None, "4/6/2020": None, "Lat": None, "13/1/21": None}
    for text, want in cases.items():
        assert _eval(spark, X.header_day(F.lit(text))) == want, text


def test_snapshot_names(spark):
    cases = {"deaths_20221318.csv": (None, None), "recovered_2022-12-31.csv": (None, None),
             "new_cases_20221230.csv": ("new_cases", dt.date(2022, 12, 30)),
             "confirmed_backup.csv": (None, None), "notes.csv": (None, None),
             "Confirmed_20230101.csv": ("Confirmed", dt.date(2023, 1, 1))}
    for name, (feed, day) in cases.items():
        assert _eval(spark, X.snapshot_feed(F.lit(name))) == feed
        assert _eval(spark, X.snapshot_date(F.lit(name))) == day
        if day is not None:
            assert _eval(spark, X.snapshot_name(F.lit(feed), F.lit(day))) == name


def test_field_splitting_and_trimming(spark):
    line = ',"Korvath, South",1.5,,NA,"a""b",x,"\tpad "'
    assert _eval(spark, feed_text.split_fields(F.lit(line))) == \
        ["", "Korvath, South", "1.5", "", "NA", 'a"b', "x", "\tpad "]
    assert _eval(spark, feed_text.split_fields(F.lit(""))) == [""]
    assert _eval(spark, X.strip_edges(F.lit("\t x y　 "))) == "x y"


def test_quality_report_counts_and_gate(spark):
    folder = os.path.join(DATA_ROOT, "sf0.01")
    report = quality.quality_report(spark, folder)
    rows = report.collect()
    assert len(rows) == 65
    kinds = [r.check for r in rows]
    assert (kinds.count("not_null"), kinds.count("unique"),
            kinds.count("no_negative_cases")) == (59, 5, 1)
    raw = pd.read_parquet(os.path.join(folder, "raw_confirmed.parquet"))
    failures = {(r.relation, r.check, r.column): r.failures for r in rows}
    assert failures[("raw_confirmed", "not_null", "confirmed")] == raw["confirmed"].isna().sum()
    assert failures[("raw_confirmed", "not_null", "lat")] == raw["lat"].isna().sum()
    assert spark.table("quality.check_results").count() == 65
    if any(not r.passed for r in rows):
        with pytest.raises(QualityGateError):
            quality.quality_gate(spark, folder)


def test_csv_folder_loads_like_landed_text(spark, golden_store, tmp_path):
    """The same files, read from a folder with Spark's CSV reader, load the same rows."""
    folder = tmp_path / "csv"
    folder.mkdir()
    for feed, text in (("confirmed", CONFIRMED), ("deaths", DEATHS), ("recovered", RECOVERED)):
        (folder / f"{feed}_20210104.csv").write_text(text + "\n")
    (folder / "confirmed_20210103.csv").write_text("Province/State,Country/Region,Lat,Long\n")
    (folder / "notes.csv").write_text("note\nnot a feed\n")
    got = landing.ingest_csv_folder(spark, str(folder), str(tmp_path / "store"))
    want = long_feeds(spark, golden_store)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()),
                                                                 key=repr)


def test_csv_folder_rejects_bad_cells(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # made-up files for the test: the deaths file holds a non-numeric cell
    for feed, text in (("confirmed", CONFIRMED), ("deaths", DEATHS.replace(",4,16,", ",4,x,")),
                       ("recovered", RECOVERED)):
        (folder / f"{feed}_20210104.csv").write_text(text + "\n")
    with pytest.raises(CsvSnapshotError):
        landing.ingest_csv_folder(spark, str(folder), str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_literal_cleaning(spark):
    from tallyframe.operators.cleaning import clean_long_rows

    # made-up rows for the test: a missing province, negative and missing coordinates
    rows = spark.createDataFrame(
        [("confirmed", None, " Aland\t", -5.0, None, D1, -1),
         ("confirmed", "North", "Aland", float("nan"), 20.0, D2, None)],
        "feed string, province_state string, country_region string, lat double, long double, "
        "date date, value bigint")
    default = [tuple(r) for r in clean_long_rows(rows).orderBy("date").collect()]
    literal = [tuple(r) for r in clean_long_rows(rows, literal=True).orderBy("date").collect()]
    assert default == [("confirmed", None, "Aland", -5.0, 0.0, D1, 0),
                       ("confirmed", "North", "Aland", 0.0, 20.0, D2, 0)]
    assert literal == [("confirmed", "0", "Aland", 0.0, 0.0, D1, 0),
                       ("confirmed", "North", "Aland", 0.0, 20.0, D2, 0)]
    assert [tuple(r) for r in clean_long_rows(clean_long_rows(rows)).orderBy("date")
            .collect()] == default
