"""Replacing tables of a data folder, several at once.

New rows are written to a folder of their own, where no reader looks. Then one small file, the next
version of the folder's ``current_tables``, names them. So a job may replace what it reads, readers
that started earlier keep their files, and a stop at any moment leaves the old tables in place. The
files of earlier versions stay until whoever owns the folder removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .tables import CURRENT_TABLES, FEEDS, current_parts, read_parts
from .workspace import job_folder, path_exists

Part = Row("table", "part", "path", "schema")


def write_parts(frame: DataFrame, folder: str, table: str, part: str | None = None,
                values: Sequence[str] = ("",)) -> list[Row]:
    """Write ``frame`` to a new place in ``folder``, without making it current.

    With a column ``part``, which is not stored, the rows are split by it into one part for each of
    ``values``; a value without rows gives an empty part.
    """
    spark, path = frame.sparkSession, f"versions/{uuid.uuid4().hex}/{table}"
    target = f"{folder.rstrip('/')}/{path}"
    if part is None:
        frame.write.parquet(target)
        return [Part(table, "", path, frame.schema.json())]
    frame.write.partitionBy(part).parquet(target)
    schema = frame.drop(part).schema.json()
    return [Part(table, v, f"{path}/{part}={v}" if path_exists(spark, f"{target}/{part}={v}") else "",
                 schema) for v in values]


def make_current(spark: SparkSession, folder: str, parts: Sequence[Row]) -> None:
    """Replace the tables named in ``parts`` by these parts, all at the same moment."""
    before = current_parts(spark, folder)
    replaced = {p["table"] for p in parts}
    now = [Part(*(p[c] for c in Part))
           for p in [*(p for p in before if p["table"] not in replaced), *parts]]
    version = before[0]["version"] + 1 if before else 1
    (spark.createDataFrame(now, "table string, part string, path string, schema string").coalesce(1)
     .write.parquet(f"{folder.rstrip('/')}/{CURRENT_TABLES}/version={version}"))


def has_feeds(spark: SparkSession, folder: str) -> bool:
    """Whether jobs have written the stored feeds of ``folder``."""
    return any(p["table"] == f"raw_{FEEDS[0]}" for p in current_parts(spark, folder))


def feed_parts(rows: DataFrame, store: str, feeds=FEEDS, extra: Sequence[str] = ()) -> list[Row]:
    """Long ``rows`` written as feed tables that are not current yet. One write serves all feeds."""
    columns = ["province_state", "country_region", "lat", "long", "date", "value", *extra]
    parts = write_parts(rows.select("feed", *columns), store, "feeds", "feed", feeds)
    return [Part(f"raw_{p['part']}", "", p["path"], p["schema"]) for p in parts]


def read_feed_parts(spark: SparkSession, store: str, parts: Sequence[Row]) -> DataFrame:
    """What ``feed_parts`` wrote, in the long layout."""
    out = None
    for p in parts:
        rows = read_parts(spark, store, [p])
        rows = rows.select(F.lit(p["table"].removeprefix("raw_")).alias("feed"), *rows.columns)
        out = rows if out is None else out.unionByName(rows)
    return out


def write_feed_tables(spark: SparkSession, rows: DataFrame, store_dir: str | None, job: str,
                      source: str, extra: Sequence[str] = (), feeds=FEEDS) -> DataFrame:
    """Replace the feed tables of ``store_dir`` with long ``rows`` and return what was written,
    in the long layout (plus the ``extra`` columns, which are stored too).

    Without a ``store_dir`` the tables go to this job's folder under the shared checkpoint folder.
    """
    store = store_dir or f"{job_folder(spark, job, source)}/store"
    parts = feed_parts(rows, store, feeds, extra)
    make_current(spark, store, parts)
    return read_feed_parts(spark, store, parts)
