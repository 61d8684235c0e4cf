"""The whole run in one Spark application: load the newest snapshots, publish every layer,
and check every layer.

The loaded feeds are written once to the store folder; the staging table is written once and
read by every model above it; the checks read the saved tables. The run returns the quality
report; with ``gate`` it raises after keeping the report if any check failed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ..operators.quality import enforce
from ..sources.workspace import job_folder
from . import landing, layers, quality


def run_pipeline(spark: SparkSession, landing_dir: str, store_dir: str | None = None,
                 generated_at: _dt.datetime | None = None, gate: bool = False) -> DataFrame:
    """Load the newest snapshot of each feed from ``landing_dir`` into ``store_dir``, build
    the staging, analytics and reporting layers from it with one run timestamp, and run the
    65 declared checks. Returns the kept report."""
    store = store_dir or f"{job_folder(spark, 'run_pipeline', landing_dir)}/store"
    landing.ingest_feeds(spark, landing_dir, store)
    run_at = generated_at or _dt.datetime.now().replace(microsecond=0)
    layers.publish_layers(spark, store, run_at)
    report = quality.quality_report(spark, store, run_at, publish=False)
    return enforce(report) if gate else report


def _duckdb_pipeline_report() -> str:
    """DuckDB statement of the report of a whole run: the quality report over the feeds the
    run loads (the newest snapshots, cleaned), which stand in for the stored feeds."""
    feeds = ",\n".join(
        f"raw_{f} AS (SELECT province_state, country_region, lat, long, date, value AS {f} "
        f"FROM loaded WHERE feed = '{f}')" for f in ("confirmed", "deaths", "recovered"))
    return (f"WITH loaded AS ({landing.INGEST_FEEDS_SQL}),\n{feeds}\n"
            f"SELECT * FROM ({quality.QUALITY_REPORT_SQL})")


# DuckDB statement of what a whole run reports, over the landing tables.
FULL_PIPELINE_SQL = _duckdb_pipeline_report()
