"""The whole run: load, publish, check."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyframe.operators.quality import QualityGateError
from tallyframe.plans.pipeline import run_pipeline

from .conftest import DATA_ROOT

RUN_AT = dt.datetime(2023, 1, 2)


def test_run_pipeline(spark, scratch_dir):
    folder = os.path.join(DATA_ROOT, "sf0.01")
    store = os.path.join(scratch_dir, "store")
    report = {(r.relation, r.check, r.column): r for r in
              run_pipeline(spark, folder, store, RUN_AT).collect()}
    assert len(report) == 65
    # loaded feeds are cleaned, so their not-null checks pass
    for feed in ("confirmed", "deaths", "recovered"):
        for column in ("country_region", "lat", "long", "date", feed):
            assert report[(f"raw_{feed}", "not_null", column)].passed
    assert report[("daily_metrics", "no_negative_cases", "")].passed
    stamps = spark.sql("SELECT DISTINCT generated_at FROM analytics.country_metrics").collect()
    assert [r[0] for r in stamps] == [RUN_AT]
    failed = [k for k, r in report.items() if not r.passed]
    if failed:
        with pytest.raises(QualityGateError):
            run_pipeline(spark, folder, store, RUN_AT, gate=True)
    else:
        assert len(run_pipeline(spark, folder, store, RUN_AT, gate=True).collect()) == 65
