"""Landing and loading jobs against a plain-Python reading of the same landed text."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pandas as pd
import pytest

from tallyframe.plans import landing

from .conftest import DATA_ROOT

FOLDERS = [os.path.join(DATA_ROOT, "sf0.01"), os.path.join(DATA_ROOT, "odd")]
IDS = ("Province/State", "Country/Region", "Lat", "Long")
MISSING = {"", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"}
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
FEEDS = ("confirmed", "deaths", "recovered")


def day_of(header: str):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2})", header)
    if not m:
        return None
    yy = int(m[3])
    try:
        return dt.date(yy + (1900 if yy >= 69 else 2000), int(m[1]), int(m[2]))
    except ValueError:
        return None


def dated(name: str):
    m = re.fullmatch(r"(.*)_(\d{8})\.csv", name)
    if not m:
        return None, None
    try:
        return m[1], dt.datetime.strptime(m[2], "%Y%m%d").date()
    except ValueError:
        return None, None


def files_of(folder):
    lines = pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))
    out = {}
    for name, group in lines.groupby("file_name"):
        group = group.sort_values("line_no")
        out[name] = [(int(n), next(csv.reader([text]))) for n, text in
                     zip(group["line_no"], group["line"])]
    return out


def problems_of(rows):
    header = dict(rows).get(0)
    found = set()
    if header is None:
        return {("missing_column", c) for c in IDS}
    for c in IDS:
        if c not in header:
            found.add(("missing_column", c))
    days = [(i, h) for i, h in enumerate(header) if h not in IDS]
    for _, h in days:
        if day_of(h) is None:
            found.add(("bad_date_header", h))
    for n, fields in rows:
        if n == 0:
            continue
        for i, h in days:
            if i < len(fields) and fields[i] not in MISSING and not NUMBER.match(fields[i]):
                found.add(("non_numeric", h))
    return found


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_validate_snapshot_files(spark, folder):
    want = set()
    for name, rows in files_of(folder).items():
        want |= {(name, p, d) for p, d in problems_of(rows)}
        if dated(name)[1] is None:
            want.add((name, "no_snapshot_date", ""))
    got = {tuple(r) for r in landing.validate_snapshot_files(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_header_dates_and_bad_cells(spark, folder):
    files = files_of(folder)
    want_headers, want_cells = set(), set()
    for name, rows in files.items():
        header = dict(rows).get(0)
        if header is None:
            continue
        for i, h in enumerate(header):
            if h not in IDS:
                want_headers.add((name, i + 1, h, day_of(h)))
        for n, fields in rows:
            for i, h in enumerate(header):
                if n > 0 and h not in IDS and i < len(fields):
                    t = fields[i]
                    if t not in MISSING and not NUMBER.match(t):
                        want_cells.add((name, n, h, t))
    assert {tuple(r) for r in landing.header_dates(spark, folder).collect()} == want_headers
    assert {tuple(r) for r in landing.quarantine_bad_cells(spark, folder).collect()} == want_cells


def expected_ingest(folder):
    listing = pd.read_parquet(os.path.join(folder, "landed_files.parquet"))
    files = files_of(folder)
    chosen = {}
    for name in listing["file_name"]:
        feed, day = dated(name)
        if feed in FEEDS and (feed not in chosen or day > chosen[feed][1]):
            chosen[feed] = (name, day)
    rows = []
    for feed, (name, _) in chosen.items():
        text = files[name]
        header = dict(text)[0]
        pos = {c: header.index(c) for c in IDS}
        for n, fields in text:
            if n == 0:
                continue

            def field(i):
                return fields[i] if i < len(fields) else None

            def number(t):
                return float(t) if t is not None and t not in MISSING and NUMBER.match(t) else None

            prov = field(pos["Province/State"])
            prov = None if prov is None or prov in MISSING else prov
            country = field(pos["Country/Region"])
            country = None if country is None else country.strip()
            lat = number(field(pos["Lat"]))
            lon = number(field(pos["Long"]))
            for i, h in enumerate(header):
                if h in IDS:
                    continue
                v = number(field(i))
                v = 0 if v is None or v < 0 else int(v)
                rows.append((feed, prov, country, 0.0 if lat is None else lat,
                             0.0 if lon is None else lon, day_of(h), v))
    return chosen, rows


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_latest_snapshot_and_ingest(spark, scratch_dir, folder):
    chosen, rows = expected_ingest(folder)
    got = {r.feed: r.file_name for r in landing.latest_snapshot(spark, folder).collect()}
    assert got == {f: c[0] for f, c in chosen.items()}
    loaded = landing.ingest_feeds(spark, folder, os.path.join(scratch_dir, "store"))
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(rows, key=repr)
    again = landing.ingest_feeds(spark, folder, os.path.join(scratch_dir, "store"))
    assert again.count() == len(rows)


def test_negative_profile(spark):
    folder = os.path.join(DATA_ROOT, "sf0.01")
    chosen, _ = expected_ingest(folder)
    files = files_of(folder)
    want = {}
    for feed, (name, _) in chosen.items():
        header = dict(files[name])[0]
        for n, fields in files[name]:
            for i, h in enumerate(header):
                if n > 0 and h not in IDS and i < len(fields):
                    t = fields[i]
                    if t not in MISSING and NUMBER.match(t) and float(t) < 0:
                        want[(feed, day_of(h))] = want.get((feed, day_of(h)), 0) + 1
    got = {(r.feed, r.date): r.negative_cells for r in
           landing.negative_profile(spark, folder).collect()}
    assert got == want


def test_retention_labels_and_run(spark, scratch_dir):
    folder = os.path.join(DATA_ROOT, "sf0.01")
    listing = pd.read_parquet(os.path.join(folder, "landed_files.parquet"))
    as_of = dt.datetime(2023, 1, 2)
    want = {}
    for name in listing["file_name"]:
        _, day = dated(name)
        if day is None:
            want[name] = "unparseable"
        elif as_of - dt.datetime.combine(day, dt.time()) > dt.timedelta(days=7):
            want[name] = "expire"
        else:
            want[name] = "keep"
    got = {r.file_name: r.status for r in landing.snapshot_retention(spark, folder).collect()}
    assert got == want
    # exactly seven days before as_of is kept; one second later it expires
    assert want.get("confirmed_20221226.csv") == "keep"
    later = landing.snapshot_retention(spark, folder, as_of=dt.datetime(2023, 1, 2, 0, 0, 1))
    assert {r.file_name: r.status for r in later.collect()}["confirmed_20221226.csv"] == "expire"

    chosen, _ = expected_ingest(folder)
    loaded = {c[0] for c in chosen.values()}
    actions = {r.file_name: r.action for r in
               landing.ingestion_run(spark, folder, os.path.join(scratch_dir, "store")).collect()}
    for name, status in want.items():
        expect = {"unparseable": "ignored", "expire": "expired", "keep": "kept"}[status]
        assert actions[name] == ("loaded" if name in loaded else expect)


def test_landing_inventory(spark):
    folder = os.path.join(DATA_ROOT, "sf0.01")
    listing = pd.read_parquet(os.path.join(folder, "landed_files.parquet"))
    lines = pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))
    got = {r.file_name: r for r in landing.landing_inventory(spark, folder).collect()}
    names = set(listing["file_name"]) | set(lines["file_name"])
    assert set(got) == names
    for name in names:
        mine = lines[lines["file_name"] == name]
        assert got[name].listed == (name in set(listing["file_name"]))
        assert got[name].lines == len(mine)
        if len(mine):
            assert got[name].max_line_chars == max(len(x) for x in mine["line"])
        head = mine[mine["line_no"] == 0]
        if len(head):
            assert got[name].header_fields == len(next(csv.reader([head["line"].iloc[0]])))


def test_bad_snapshot_stops_the_load(spark, scratch_dir):
    """A chosen file with a bad cell fails the whole load and writes nothing."""
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    # made-up landing folder for the test: the newest deaths file has a non-numeric cell
    pd.DataFrame({"file_name": ["confirmed_20230101.csv", "deaths_20230101.csv",
                                "recovered_20230101.csv"],
                  "landed_at": pd.to_datetime(["2023-01-01"] * 3).astype("datetime64[us]")}).to_parquet(
        os.path.join(folder, "landed_files.parquet"))
    good = ["Province/State,Country/Region,Lat,Long,1/1/23", ",Aland,1.0,2.0,5"]
    bad = ["Province/State,Country/Region,Lat,Long,1/1/23", ",Aland,1.0,2.0,x5"]
    rows = []
    for name, text in (("confirmed_20230101.csv", good), ("deaths_20230101.csv", bad),
                       ("recovered_20230101.csv", good)):
        rows += [(name, i, t) for i, t in enumerate(text)]
    pd.DataFrame(rows, columns=["file_name", "line_no", "line"]).to_parquet(
        os.path.join(folder, "feed_lines.parquet"))
    store = os.path.join(scratch_dir, "store")
    with pytest.raises(landing.SnapshotError, match="deaths_20230101.csv"):
        landing.ingest_feeds(spark, folder, store)
    assert not os.path.exists(store)


def test_snapshot_landing(spark, scratch_dir):
    folder = os.path.join(DATA_ROOT, "sf0.01")
    files = files_of(folder)
    want_rows = 0
    landed, refused = set(), set()
    for name, rows in files.items():
        feed, day = dated(name)
        if day is None or problems_of(rows):
            refused.add(name)
            continue
        landed.add((feed, day))
        header = dict(rows)[0]
        want_rows += sum(1 for n, _ in rows if n > 0) * sum(1 for h in header if h not in IDS)
    target = os.path.join(scratch_dir, "snapshots")
    got = landing.snapshot_landing(spark, folder, target)
    assert got.count() == want_rows
    assert {(r.feed, r.snapshot_date) for r in got.select("feed", "snapshot_date")
            .distinct().collect()} == landed
    report = pd.read_parquet(target + "_not_landed")
    assert set(report["file_name"]) == refused
    # a rerun replaces the same partitions and leaves the same rows
    assert landing.snapshot_landing(spark, folder, target).count() == want_rows
