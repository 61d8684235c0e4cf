"""Wide CSV snapshot files in a landing folder, read with Spark's CSV reader.

Each file is read on its own (a header describes one file only), with every column as text.
Its header is part of the schema, so the day columns are parsed once on the driver; the cells
are turned into long rows with a single ``posexplode`` over the day columns, and the date of
each cell is looked up by position. Validation and cleaning follow the landed-text jobs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import (
    is_missing_token, is_number_token, snapshot_date, snapshot_feed, strip_edges,
)
from ..operators.cleaning import clean_count, fill_coordinate
from .feed_text import ID_COLUMNS, number_or_null


class CsvSnapshotError(ValueError):
    """A snapshot file would not load."""


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files of a landing folder: ``path, file_name, feed, snapshot_date`` (NULL for names
    without a valid ``_YYYYMMDD.csv``). Only the listing is read, not the contents."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
               .load(folder).select("path"))
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return listing.select("path", name.alias("file_name"), snapshot_feed(name).alias("feed"),
                          snapshot_date(name).alias("snapshot_date"))


def newest_files(spark: SparkSession, folder: str, feeds) -> dict[str, str]:
    """Path of the newest dated snapshot of each feed; fails naming a feed without one."""
    files = (snapshot_files(spark, folder)
             .filter(F.col("feed").isin(*feeds) & F.col("snapshot_date").isNotNull())
             .groupBy("feed").agg(F.max_by("path", F.struct("snapshot_date", "file_name"))
                                  .alias("path"))
             .collect())
    chosen = {r.feed: r.path for r in files}
    missing = sorted(set(feeds) - set(chosen))
    if missing:
        raise CsvSnapshotError(f"no snapshot file for feed(s): {', '.join(missing)}")
    return chosen


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """One wide CSV file with a header, every column as text, ``""`` inside quotes one quote."""
    return (spark.read.option("header", True).option("escape", '"')
            .option("inferSchema", False).option("mode", "PERMISSIVE").csv(path))


def parse_header_day(text: str) -> _dt.date | None:
    """The day a ``M/D/YY`` header names (years 69-99 are 19xx, 00-68 are 20xx), or None."""
    parts = text.split("/")
    if len(parts) != 3 or not all(p.isdigit() for p in parts) or len(parts[2]) != 2 \
            or not 1 <= len(parts[0]) <= 2 or not 1 <= len(parts[1]) <= 2:
        return None
    yy = int(parts[2])
    try:
        return _dt.date(yy + (1900 if yy >= 69 else 2000), int(parts[0]), int(parts[1]))
    except ValueError:
        return None


def wide_layout(frame: DataFrame) -> tuple[list[str], list[_dt.date]]:
    """Check the header of a wide frame and return its day columns and their dates.

    Fails naming every missing identifier column and every day header that names no real day.
    """
    missing = [c for c in ID_COLUMNS if c not in frame.columns]
    days = [c for c in frame.columns if c not in ID_COLUMNS]
    dates = [parse_header_day(c) for c in days]
    bad = [c for c, d in zip(days, dates) if d is None]
    if missing or bad:
        raise CsvSnapshotError(f"missing columns {missing}; bad day headers {bad}")
    return days, dates


def wide_to_long(frame: DataFrame, feed: str, line_columns=None) -> DataFrame:
    """Unpivot a wide frame into long text cells: ``feed, province_state, country_region,
    lat_text, long_text, date, token``, one row per line and day column.

    ``line_columns``, if given, maps the four line columns to the columns to keep; it runs in
    a projection below the explode, so once per line rather than once per cell.
    """
    days, dates = wide_layout(frame)
    date_of = F.array(*[F.lit(d) for d in dates])
    ids = {
        "province_state": F.when(~is_missing_token(frame["Province/State"]),
                                 frame["Province/State"]),
        "country_region": frame["Country/Region"],
        "lat_text": frame["Lat"], "long_text": frame["Long"],
    }
    kept = line_columns(ids) if line_columns else ids
    per_line = frame.select(*[c.alias(n) for n, c in kept.items()],
                            F.array(*[frame[c] for c in days]).alias("_cells"))
    cells = per_line.select(*kept, F.posexplode("_cells").alias("pos", "token"))
    return cells.select(F.lit(feed).alias("feed"), *kept,
                        F.get(date_of, F.col("pos")).alias("date"), "token")


def clean_line_columns(ids: dict) -> dict:
    """Load-time cleaning of a line's identifier fields: province NULL if missing, country
    trimmed, coordinates 0 if missing (sign kept)."""
    return {
        "province_state": ids["province_state"],
        "country_region": strip_edges(ids["country_region"]),
        "lat": fill_coordinate(number_or_null(ids["lat_text"])),
        "long": fill_coordinate(number_or_null(ids["long_text"])),
    }


def non_numeric_columns(cells: DataFrame) -> list:
    """Dates of the day columns holding a cell that is neither missing nor a number."""
    t = F.col("token")
    bad = cells.filter(t.isNotNull() & ~is_missing_token(t) & ~is_number_token(t))
    return [r.date for r in bad.select("date").distinct().collect()]


def load_csv_snapshots(spark: SparkSession, folder: str, feeds) -> DataFrame:
    """Cleaned long rows of the newest CSV snapshot of each feed in ``folder``, after checking
    every chosen file's header and cells."""
    parts = []
    for feed, path in sorted(newest_files(spark, folder, feeds).items()):
        parts.append(wide_to_long(read_wide_csv(spark, path), feed, clean_line_columns))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    bad = non_numeric_columns(cells)
    if bad:
        raise CsvSnapshotError(f"non-numeric cells in day columns {sorted(bad)}")
    return cells.select("feed", "province_state", "country_region", "lat", "long", "date",
                        clean_count(number_or_null("token").cast("long")).alias("value"))
