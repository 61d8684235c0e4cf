"""Reading the stored tables of a data folder.

A data folder holds one Parquet table per name, ``<folder>/<name>.parquet``: the stored long
feeds ``raw_confirmed``, ``raw_deaths`` and ``raw_recovered``, the landing tables
``landed_files`` and ``feed_lines``, and the ``corrections`` stream.

Jobs that replace tables of a folder write the new rows beside the old ones and then add a version
to the folder's small ``current_tables`` table, which says where each replaced table lies (see
``store``). Readers take the newest version, so they see all tables of one update or none.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .workspace import path_exists

FEEDS = ("confirmed", "deaths", "recovered")

LONG_COLUMNS = ("feed", "province_state", "country_region", "lat", "long", "date", "value")

#: One row for each part of a replaced table: where it lies, and the table's schema as JSON.
CURRENT_TABLES = "current_tables"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def current_parts(spark: SparkSession, data_dir: str) -> list[Row]:
    """The parts of all replaced tables of a folder in its newest version; none if no table of it
    was replaced."""
    pointers = f"{data_dir.rstrip('/')}/{CURRENT_TABLES}"
    if not path_exists(spark, pointers):
        return []
    rows = spark.read.parquet(pointers).collect()
    newest = max(r["version"] for r in rows)
    return [r for r in rows if r["version"] == newest]


def _paths(data_dir: str, parts: list[Row]) -> list[str]:
    return [f"{data_dir.rstrip('/')}/{p['path']}" for p in parts if p["path"]]


def read_parts(spark: SparkSession, data_dir: str, parts: list[Row]) -> DataFrame:
    """The rows of some parts of one table. A part without a path has no rows."""
    schema = StructType.fromJson(json.loads(parts[0]["schema"]))
    paths = _paths(data_dir, parts)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of a data folder, as its last update left it."""
    parts = [p for p in current_parts(spark, data_dir) if p["table"] == name]
    if parts:
        return read_parts(spark, data_dir, parts)
    return spark.read.parquet(table_path(data_dir, name))


def table_folders(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """The files or folders that hold a table now."""
    parts = [p for p in current_parts(spark, data_dir) if p["table"] == name]
    return _paths(data_dir, parts) if parts else [table_path(data_dir, name)]


def is_single_file(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether a table is stored as one file, not as a folder of files."""
    files = read_table(spark, data_dir, name).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")


def read_stream(spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 256_000_000):
    """A stored table read as a stream of its files.

    A micro-batch takes the files that have arrived, up to ``bytes_per_batch``. Each batch goes through
    the state of the whole stream, so its number must follow the amount of data, not the number of files.

    A table stored as a folder of files is watched as that folder. A table stored as a single
    file is watched through its parent folder, filtered to that file name.
    """
    path = table_folders(spark, data_dir, name)[0]
    reader = (spark.readStream.schema(read_table(spark, data_dir, name).schema)
              .option("maxBytesPerTrigger", bytes_per_batch))
    if is_single_file(spark, data_dir, name):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def raw_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Stored long feed ``raw_<feed>`` as stored: its value column is named after the feed."""
    return read_table(spark, data_dir, f"raw_{feed}").withColumnRenamed("value", feed)


def raw_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three stored feeds: confirmed, deaths, recovered."""
    confirmed, deaths, recovered = (raw_feed(spark, data_dir, f) for f in FEEDS)
    return confirmed, deaths, recovered


def as_long(frame: DataFrame, feed: str) -> DataFrame:
    """A stored feed in the common long layout ``feed, province_state, country_region, lat,
    long, date, value``."""
    return frame.select(
        F.lit(feed).alias("feed"), "province_state", "country_region", "lat", "long", "date",
        F.col(feed).cast("long").alias("value"),
    )


def long_feeds(spark: SparkSession, data_dir: str, feeds=FEEDS) -> DataFrame:
    """The stored feeds in the common long layout, one after the other."""
    frames = [as_long(raw_feed(spark, data_dir, f), f) for f in feeds]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
