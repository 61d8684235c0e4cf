"""Analyses without a SQL statement, checked against brute-force versions or their stated
error bounds."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata

import numpy as np
import pandas as pd
import pytest

from tallyframe.plans import clusters, feed_reports, landing, series_reports

from .conftest import DATA_ROOT, duckdb_rows
from tallyframe.plans.layers import DAILY_METRICS_SQL

FOLDER = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")


def daily_rows(folder):
    cols = ["date", "country_region", "total_confirmed", "total_deaths", "total_recovered",
            "total_active", "new_cases", "new_deaths", "new_recovered", "growth"]
    return pd.DataFrame(duckdb_rows(DAILY_METRICS_SQL, folder), columns=cols)


def _country_groups(daily):
    return daily.sort_values("date").groupby("country_region", dropna=False)


@pytest.mark.parametrize("folder", [FOLDER, ODD], ids=["sf0.01", "odd"])
def test_smoothed_new_cases(spark, folder):
    want = {}
    for country, g in _country_groups(daily_rows(folder)):
        s = None
        for d, v in zip(g["date"], g["new_cases"]):
            if v is not None and not (isinstance(v, float) and math.isnan(v)):
                s = float(v) if s is None else 0.3 * float(v) + 0.7 * s
            want[(None if country is None or country != country else country, d)] = s
    got = series_reports.smoothed_new_cases(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.country_region, r.date)]
        assert (w is None and r.smoothed is None) or abs(w - r.smoothed) <= 1e-6 * max(1, abs(w))


def test_case_forecast(spark):
    daily = daily_rows(FOLDER)
    want = {}
    for country, g in _country_groups(daily):
        g = g.tail(28)
        k = len(g)
        t = np.arange(1, k + 1, dtype=float)
        y = g["new_cases"].astype(float).to_numpy()
        ok = ~np.isnan(y)
        if ok.sum() < 2:
            continue
        b, a = np.polyfit(t[ok], y[ok], 1)
        last = g["date"].max()
        for h in range(1, 8):
            want[(country, last + pd.Timedelta(days=h))] = a + b * (k + h)
    got = {(r.country_region, pd.Timestamp(r.date)): r.forecast
           for r in series_reports.case_forecast(spark, FOLDER).collect()}
    assert set(got) == {(c, pd.Timestamp(d)) for c, d in want}
    for (c, d), v in want.items():
        assert abs(got[(c, pd.Timestamp(d))] - v) <= 1e-6 * max(1.0, abs(v))


def test_anomaly_days(spark):
    raw = pd.read_parquet(os.path.join(FOLDER, "raw_confirmed.parquet"))
    raw = raw[raw["confirmed"].notna()].copy()
    raw["p"] = raw["province_state"].fillna("")
    series = raw.groupby(["p", "country_region", "date"])["confirmed"].max().reset_index()
    want = set()
    for (p, c), g in series.sort_values("date").groupby(["p", "country_region"]):
        v = g["confirmed"].to_numpy(dtype=np.int64)
        new = np.diff(v, prepend=0)
        for i in range(28, len(new)):
            window = new[i - 28:i].astype(float)
            m = np.median(window)
            mad = np.median(np.abs(window - m))
            if mad > 0 and abs(new[i] - m) > 5 * mad:
                want.add((p, c, g["date"].iloc[i]))
    got = {(r.province_state, r.country_region, r.date)
           for r in series_reports.anomaly_days(spark, FOLDER).collect()}
    assert got == want


def test_proximity_clusters_match_brute_force(spark):
    raw = pd.read_parquet(os.path.join(FOLDER, "raw_confirmed.parquet"))
    raw["p"] = raw["province_state"].fillna("")
    ok = raw["lat"].notna() & raw["long"].notna() & ~((raw["lat"] == 0) & (raw["long"] == 0))
    pts = (raw[ok].sort_values(["lat", "long"]).groupby(["p", "country_region"])
           .first()[["lat", "long"]].reset_index())
    n = len(pts)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    la, lo = pts["lat"].to_numpy(), pts["long"].to_numpy()
    for i in range(n):
        for j in range(i + 1, n):
            if abs(la[i] - la[j]) <= 0.5 and abs(lo[i] - lo[j]) <= 0.5:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), []).append(i)
    want = {}
    for members in groups.values():
        first = min((pts["country_region"][i], pts["p"][i]) for i in members)
        for i in members:
            want[(pts["p"][i], pts["country_region"][i])] = (first[0], first[1], len(members))
    got = {(r.province_state, r.country_region): (r.cluster_country, r.cluster_province, r.size)
           for r in clusters.location_proximity_clusters(spark, FOLDER).collect()}
    assert got == want


def test_proximity_clusters_chain_and_diagonal(spark, scratch_dir):
    """A chain across cells links transitively; a diagonal neighbour links only when close in
    both coordinates; a point at (0, 0) or without coordinates is left out."""
    import datetime as dt

    # made-up locations for the test
    rows = [("a", "X", 0.1, 0.1), ("b", "X", 0.55, 0.55), ("c", "X", 1.0, 1.02),
            ("d", "Y", 10.45, 10.45), ("e", "Y", 10.96, 10.96),
            ("f", "Z", 20.2, 20.2), ("g", "Z", 20.7, 20.7),
            ("h", "W", 30.4, 30.1), ("i", "W", 30.6, 30.65),
            ("j", "V", 0.0, 0.0), ("k", "V", None, 5.0)]
    frame = pd.DataFrame(rows, columns=["province_state", "country_region", "lat", "long"])
    frame["date"] = dt.date(2021, 1, 1)
    frame["confirmed"] = 1
    frame.to_parquet(os.path.join(scratch_dir, "raw_confirmed.parquet"))
    got = {r.province_state: (r.cluster_province, r.size) for r in
           clusters.location_proximity_clusters(spark, scratch_dir).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1),
                   "f": ("f", 2), "g": ("f", 2), "h": ("h", 1), "i": ("i", 1)}


def test_approx_distinct_and_quantiles_within_bounds(spark):
    rows = pd.concat([pd.read_parquet(os.path.join(FOLDER, f"raw_{f}.parquet"))
                      .assign(feed=f) for f in ("confirmed", "deaths", "recovered")])
    rows["p"] = rows["province_state"].fillna("")
    exact = rows.groupby(["feed", "country_region"])["p"].nunique().to_dict()
    for r in feed_reports.approx_distinct_locations(spark, FOLDER).collect():
        e = exact[(r.feed, r.country_region)]
        assert abs(r.locations_estimate - e) <= (1 if e < 20 else 0.05 * e)
    growth = series_reports.location_growth_rates(spark, FOLDER).toPandas()
    growth = growth[growth["growth_pct"].notna()]
    got = {r.date: r for r in series_reports.approx_growth_quantiles(spark, FOLDER).collect()}
    for day, g in growth.groupby("date"):
        values = np.sort(g["growth_pct"].to_numpy())
        n = len(values)
        r = got[day]
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_countries_bounds(spark):
    raw = pd.read_parquet(os.path.join(FOLDER, "raw_confirmed.parquet"))
    counts = raw.groupby("country_region", dropna=False).size()
    n = len(raw)
    got = {r.country_region: r.estimated_rows for r in
           feed_reports.approx_heavy_countries(spark, FOLDER).collect()}
    for c, k in counts.items():
        if k >= 0.06 * n:
            assert c in got
        if k < 0.04 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.01 * n


@pytest.mark.parametrize("folder", [FOLDER, ODD], ids=["sf0.01", "odd"])
def test_country_name_variants(spark, folder):
    spellings = {}
    for source, path in [(f"raw_{f}", f"raw_{f}.parquet") for f in
                         ("confirmed", "deaths", "recovered")] + [("corrections",
                                                                   "corrections.parquet")]:
        col = pd.read_parquet(os.path.join(folder, path))["country_region"].dropna()
        for name, k in col.value_counts().items():
            spellings[(source, name)] = k

    def key(s):
        return unicodedata.normalize("NFC", s.strip()).lower()

    by_key = {}
    for (_, name) in spellings:
        by_key.setdefault(key(name), set()).add(name)
    want = {(src, name): (key(name), k) for (src, name), k in spellings.items()
            if len(by_key[key(name)]) >= 2}
    got = {(r.source, r.spelling): (r.normal_key, r.rows) for r in
           feed_reports.country_name_variants(spark, folder).collect()}
    assert got == want


def test_snapshot_comparisons(spark, scratch_dir):
    new, _ = landing.snapshot_rows(spark, FOLDER)
    new = new.toPandas()
    new["p"] = new["province_state"].fillna("")
    stored = pd.concat([pd.read_parquet(os.path.join(FOLDER, f"raw_{f}.parquet"))
                        .rename(columns={f: "value"}).assign(feed=f)
                        for f in ("confirmed", "deaths", "recovered")])
    stored["p"] = stored["province_state"].fillna("")
    stored["country_region"] = stored["country_region"].str.strip()
    keys = ["feed", "p", "country_region", "date"]
    new["date"] = pd.to_datetime(new["date"])
    stored["date"] = pd.to_datetime(stored["date"])

    a = stored.dropna(subset=["value"]).groupby(keys)["value"].max()
    b = new.dropna(subset=["value"]).groupby(keys)["value"].max()
    both = pd.concat([a.rename("s"), b.rename("n")], axis=1, join="inner")
    want = {k for k, r in both.iterrows() if r["s"] != r["n"]}
    got = {(r.feed, r.province_state, r.country_region, pd.Timestamp(r.date))
           for r in landing.snapshot_revisions(spark, FOLDER).collect()}
    assert got == want

    locs_new = set(map(tuple, new[["feed", "p", "country_region"]].drop_duplicates().to_numpy()))
    locs_old = set(map(tuple, stored[["feed", "p", "country_region"]].drop_duplicates()
                       .to_numpy()))
    got = {(r.feed, r.province_state, r.country_region): r.change for r in
           landing.snapshot_location_changes(spark, FOLDER).collect()}
    want = {**{k: "added" for k in locs_new - locs_old},
            **{k: "removed" for k in locs_old - locs_new}}
    assert got == want

    merged = landing.merge_snapshot_into_raw(spark, FOLDER, os.path.join(scratch_dir, "m"))
    new_keys = set(map(tuple, new[keys].to_numpy()))
    kept = stored[[tuple(k) not in new_keys for k in stored[keys].to_numpy()]]
    assert merged.count() == len(new) + len(kept)


def _brute_clusters(points):
    n = len(points)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(n):
        for j in range(i + 1, n):
            if abs(points[i][2] - points[j][2]) <= 0.5 and abs(points[i][3] - points[j][3]) <= 0.5:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), []).append(i)
    out = {}
    for members in groups.values():
        first = min((points[i][1], points[i][0]) for i in members)
        for i in members:
            out[points[i][0]] = (first[1], len(members))
    return out


def test_proximity_clusters_dense_random(spark, scratch_dir):
    """Many made-up points packed into a few cells, so diagonal neighbours span many slices."""
    import datetime as dt

    rng = np.random.default_rng(7)
    points = [(f"p{i:03d}", "Q", float(round(rng.uniform(0, 2.2), 4)),
               float(round(rng.uniform(-1.1, 1.1), 4))) for i in range(400)]
    frame = pd.DataFrame(points, columns=["province_state", "country_region", "lat", "long"])
    frame["date"] = dt.date(2021, 1, 1)
    frame["confirmed"] = 1
    frame.to_parquet(os.path.join(scratch_dir, "raw_confirmed.parquet"))
    sparse = [(f"s{i:03d}", "R", float(round(rng.uniform(10, 40), 3)),
               float(round(rng.uniform(10, 40), 3))) for i in range(300)]
    frame2 = pd.DataFrame(sparse, columns=["province_state", "country_region", "lat", "long"])
    frame2["date"] = dt.date(2021, 1, 1)
    frame2["confirmed"] = 1
    pd.concat([frame, frame2]).to_parquet(os.path.join(scratch_dir, "raw_confirmed.parquet"))
    mid = [(f"m{i:03d}", "S", float(round(rng.uniform(50, 58), 3)),
            float(round(rng.uniform(50, 58), 3))) for i in range(300)]
    frame3 = pd.DataFrame(mid, columns=["province_state", "country_region", "lat", "long"])
    frame3["date"] = dt.date(2021, 1, 1)
    frame3["confirmed"] = 1
    pd.concat([frame, frame2, frame3]).to_parquet(
        os.path.join(scratch_dir, "raw_confirmed.parquet"))
    want = _brute_clusters(points + sparse + mid)
    sizes = sorted({v for v in want.values()}, key=lambda v: -v[1])
    assert len(sizes) > 20 and sizes[0][1] > 10
    got = {r.province_state: (r.cluster_province, r.size) for r in
           clusters.location_proximity_clusters(spark, scratch_dir).collect()}
    assert got == want


def test_pairs_exactly_at_the_radius(spark, scratch_dir):
    """Isolated pairs, diagonal and half a degree apart to one decimal, follow plain subtraction."""
    pairs = []
    for k in range(1600):
        lat, long = round(-80.3 + k % 40 * 4, 1), round(-168.3 + k // 40 * 8, 1)
        other = round(lat + 0.5, 1), round(long + (0.5 if k % 2 else -0.5), 1)
        pairs.append(((lat, long), other))
    day = dt.date(2022, 1, 1)
    rows = [(f"{k}-{side}", "Aland", *point, day, 1) for k, pair in enumerate(pairs)
            for side, point in enumerate(pair)]
    spark.createDataFrame(rows, "province_state string, country_region string, lat double, "
                          "long double, date date, confirmed long").write.parquet(
                              f"{scratch_dir}/raw_confirmed.parquet")
    want = {k: 2 if abs(a[0] - b[0]) <= 0.5 and abs(a[1] - b[1]) <= 0.5 else 1
            for k, (a, b) in enumerate(pairs)}
    assert set(want.values()) == {1, 2}
    got = clusters.location_proximity_clusters(spark, scratch_dir).collect()
    assert {int(r.province_state.split("-")[0]): r.size for r in got} == want
