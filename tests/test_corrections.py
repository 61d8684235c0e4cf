"""Corrections jobs: the streaming results equal a plain-Python reading of the whole table,
restarts change nothing, and the batch job matches the same reading."""

from __future__ import annotations

import datetime as dt
import os
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyframe.plans import landing
from tallyframe.streaming import snapshots

from .conftest import DATA_ROOT

FOLDER = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")


def _ckey(s):
    return None if s is None else re.sub(r"^\s+|\s+$", "", s).lower()


def expected_winners(folder):
    c = pd.read_parquet(os.path.join(folder, "corrections.parquet"))
    c = c.drop_duplicates("update_id")
    cells = {}
    for r in c.itertuples():
        key = (r.feed, r.province_state or "", _ckey(r.country_region), r.date)
        value = None if pd.isna(r.value) else int(r.value)
        cand = (r.reported_at, r.update_id, value)
        best, n = cells.get(key, (None, 0))
        cells[key] = (cand if best is None or cand[:2] > best[:2] else best, n + 1)
    return cells


def expected_totals(folder=FOLDER):
    winners = expected_winners(folder)
    raw = pd.read_parquet(os.path.join(FOLDER, "raw_confirmed.parquet"))
    raw = raw[raw["confirmed"].notna()]
    stored = {}
    for r in raw.itertuples():
        key = (r.province_state or "", _ckey(r.country_region), r.date)
        stored[key] = max(stored.get(key, r.confirmed), r.confirmed)
    want = {}
    for (prov, ck, day), v in stored.items():
        w = winners.get(("confirmed", prov, ck, day))
        used = w is not None and w[0][2] is not None
        total, n = want.get((ck, day), (0, 0))
        want[(ck, day)] = (total + (w[0][2] if used else int(v)), n + int(used))
    return want


def test_stream_snapshot_files_equals_ingest(spark, scratch_dir):
    got = snapshots.stream_snapshot_files(spark, FOLDER, os.path.join(scratch_dir, "w"))
    rows, _ = landing.snapshot_rows(spark, FOLDER)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, rows.collect()),
                                                                 key=repr)


def test_stream_snapshot_files_quarantine_and_restart(spark, scratch_dir):
    job = os.path.join(scratch_dir, "w")
    first = snapshots.stream_snapshot_files(spark, FOLDER, job)
    n = first.count()
    [state] = os.listdir(job)
    state = os.path.join(job, state)
    quarantined = set(pd.read_parquet(os.path.join(state, "quarantine"))["file_name"])
    lines = pd.read_parquet(os.path.join(FOLDER, "feed_lines.parquet"))
    # the dated deaths file without a Long column and with a text cell is refused
    assert "deaths_20221218.csv" in quarantined
    assert quarantined <= set(lines["file_name"])
    pointer = pd.read_parquet(os.path.join(state, "loaded")).sort_values("feed")
    assert list(pointer["file_name"]) == ["confirmed_20230101.csv", "deaths_20230101.csv",
                                          "recovered_20230101.csv"]
    again = snapshots.stream_snapshot_files(spark, FOLDER, job)
    assert again.count() == n


# Small made-up messages and counts for the tests below.
MESSAGES = ("update_id long, feed string, province_state string, country_region string, date date, "
            "value long, reported_at timestamp_ntz")
DAY, ISSUED = dt.date(2022, 5, 1), dt.datetime(2022, 5, 3)


def message(update_id, value, country="Aland"):
    return (update_id, "confirmed", None, country, DAY, value, ISSUED)


def put_file(spark, folder, name, rows, schema):
    """A table stored as a single file, as another program would replace it."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{folder}/{name}.parquet")
    spark.catalog.refreshByPath(folder)


def put_stored(spark, folder, counts):
    rows = [(None, country, 1.0, 2.0, DAY, n) for country, n in counts.items()]
    put_file(spark, folder, "raw_confirmed", rows, "province_state string, country_region string, "
             "lat double, long double, date date, confirmed long")


@pytest.fixture
def many_files(spark, scratch_dir):
    """Corrections in six small files, next to a stored feed."""
    data = f"{scratch_dir}/data"
    put_stored(spark, data, {"Aland": 5, "Borduria": 7})
    (spark.createDataFrame([message(k, k) for k in range(6)], MESSAGES).repartitionByRange(6, "update_id")
     .write.parquet(f"{data}/corrections.parquet"))
    return data


def batches(job, table):
    [state] = os.listdir(job)
    return sorted(name for name in os.listdir(f"{job}/{state}/{table}") if name.startswith("batch="))
