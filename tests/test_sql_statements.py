"""Jobs against DuckDB statements of what they return, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from tallyframe.plans import (
    clean_series,
    quality,
)

from .conftest import DATA_ROOT, assert_same_rows

FOLDERS = [os.path.join(DATA_ROOT, "sf0.01"), os.path.join(DATA_ROOT, "odd")]


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_quality_report_matches_statement(spark, folder):
    assert_same_rows(quality.quality_report(spark, folder), quality.QUALITY_REPORT_SQL, folder)
