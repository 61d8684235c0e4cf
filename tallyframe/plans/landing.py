"""Landing-folder jobs: choose snapshots, validate and parse landed feed files, load them into
the stored feeds, land them as a partitioned table, and label them under the retention policy.

The landing folder is described by two tables: ``landed_files`` (one row per file and its
arrival time) and ``feed_lines`` (the text of the files, one row per line). Choosing a file
only reads the small listing; the wide text is parsed on the executors, and only the chosen
files' lines are read (the file names are pushed down to the Parquet scan).
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import (
    is_missing_token, is_number_token, older_than, province_key, snapshot_date, snapshot_feed,
    strip_edges,
)
from ..functions.duckdb_text import d_trim
from ..operators.cleaning import clean_count, fill_coordinate
from ..operators.series import partitions_for
from ..sources import csv_files, feed_text
from ..sources.store import (
    feed_parts, has_feeds, make_current, write_feed_tables, write_parts,
)
from ..sources.tables import FEEDS, current_parts, long_feeds, read_parts, read_table
from ..sources.workspace import job_folder, kept, passing_tables

RETENTION_DAYS = 7
LANDED = "landed_snapshots"


class SnapshotError(ValueError):
    """A feed has no snapshot, or a chosen snapshot file would not load."""


# --- the listing ------------------------------------------------------------------------------

def snapshot_listing(landed_files: DataFrame) -> DataFrame:
    """The listing with ``feed`` and ``snapshot_date`` parsed from each dated name (both NULL
    for a name without a valid trailing ``_YYYYMMDD.csv``)."""
    return landed_files.select(
        "file_name", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        snapshot_feed("file_name").alias("feed"), snapshot_date("file_name").alias("snapshot_date"))


def newest_snapshots(landed_files: DataFrame, feeds=FEEDS) -> DataFrame:
    """One row per feed that has a dated snapshot: ``feed, file_name, snapshot_date,
    landed_at`` of its latest date. Names without a valid date are never chosen."""
    listing = snapshot_listing(landed_files).filter(
        F.col("feed").isin(*feeds) & F.col("snapshot_date").isNotNull())
    best = F.max_by(F.struct("file_name", "snapshot_date", "landed_at"),
                    F.struct("snapshot_date", "file_name"))
    return (listing.groupBy("feed").agg(best.alias("_b"))
            .select("feed", "_b.file_name", "_b.snapshot_date", "_b.landed_at"))


def choose_snapshots(landed_files: DataFrame, feeds=FEEDS) -> list:
    """The newest snapshot of each feed, as a short list (one row per feed); fails naming any
    feed without a snapshot."""
    chosen = newest_snapshots(landed_files, feeds).collect()
    missing = sorted(set(feeds) - {r.feed for r in chosen})
    if missing:
        raise SnapshotError(f"no snapshot file for feed(s): {', '.join(missing)}")
    return sorted(chosen, key=lambda r: r.feed)


def latest_snapshot(spark: SparkSession, data_dir: str, feeds=FEEDS) -> DataFrame:
    """Each feed's newest snapshot file by the date in its name."""
    landed = read_table(spark, data_dir, "landed_files")
    choose_snapshots(landed, feeds)
    return newest_snapshots(landed, feeds)


def _as_of_column(landed: DataFrame, as_of: _dt.datetime | None) -> Column:
    """The time at which the retention policy is evaluated: as given, or the midnight that ends
    the day of the latest landing."""
    if as_of is None:
        last = landed.agg(F.max(F.col("landed_at").cast("timestamp_ntz"))).first()[0]
        as_of = last and _dt.datetime.combine(last.date() + _dt.timedelta(1), _dt.time())
    return F.lit(as_of).cast("timestamp_ntz")


def snapshot_retention(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None,
                       retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Label each landed file ``keep``, ``expire`` or ``unparseable``.

    A snapshot expires when ``as_of`` lies strictly more than ``retention_days`` days after
    its date at 00:00:00. Names without a valid date are ``unparseable`` and never expire.
    Labelling deletes nothing.
    """
    landed = read_table(spark, data_dir, "landed_files")
    listing = snapshot_listing(landed).withColumn("_as_of", _as_of_column(landed, as_of))
    status = (F.when(F.col("snapshot_date").isNull(), "unparseable")
              .when(older_than(F.col("_as_of"), "snapshot_date", retention_days), "expire")
              .otherwise("keep"))
    return listing.select("file_name", "snapshot_date", status.alias("status"))


def landing_store(spark: SparkSession, data_dir: str) -> str:
    """Where landed snapshots, and what is left of the landing tables, go if no folder is named."""
    return f"{job_folder(spark, 'landing', data_dir)}/store"


def _part_of(file_name: Column | str) -> Column:
    """Name of the part of the landed table that holds a file."""
    return F.sha1(F.encode(file_name, "UTF-8"))


def purge_expired_snapshots(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                            as_of: _dt.datetime | None = None,
                            retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Remove the landed files past their retention and return them: ``file_name``,
    ``snapshot_date`` and ``removed_lines``, the number of their text lines.

    ``store_dir`` then holds the listing and the text without these files, and its landed snapshots
    lose their rows. With ``store_dir`` set to ``data_dir`` the landing tables themselves are
    replaced. All tables change at the same moment, along with the list of what was removed
    (``removed_snapshots``), so after a stop the next run starts over. Names without a valid date
    stay, and so does text that is not listed.
    """
    store = store_dir or landing_store(spark, data_dir)
    landed, lines = (read_table(spark, data_dir, t) for t in ("landed_files", "feed_lines"))
    expired = (snapshot_retention(spark, data_dir, as_of, retention_days)
               .filter(F.col("status") == "expire").select("file_name", "snapshot_date"))
    counts = (lines.join(expired, "file_name", "left_semi").groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("removed_lines")))
    removed = expired.join(counts, "file_name", "left").select(
        "file_name", "snapshot_date", F.coalesce("removed_lines", F.lit(0)).alias("removed_lines"))
    listed = write_parts(removed, store, "removed_snapshots")
    removed = read_parts(spark, store, listed)
    changed = [*listed, *write_parts(landed.join(removed, "file_name", "left_anti")
                                     .select(*landed.columns), store, "landed_files")]
    in_place = store.rstrip("/") == data_dir.rstrip("/")
    if not in_place or removed.filter("removed_lines > 0").limit(1).count():
        changed += write_parts(lines.join(F.broadcast(removed), "file_name", "left_anti")
                               .select(*lines.columns), store, "feed_lines")
    snapshots = [p for p in current_parts(spark, store) if p["table"] == LANDED]
    gone = {r[0] for r in removed.select(_part_of("file_name")).collect()} if snapshots else set()
    left = [p for p in snapshots if p["part"] not in gone]
    if snapshots and not left:  # a table keeps its columns when its last rows go
        left = write_parts(read_parts(spark, store, snapshots).limit(0), store, LANDED)
    make_current(spark, store, [*changed, *left])
    return removed


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the listing with the stored text: lines, header width and longest line of
    each file, and which files are listed."""
    landed = read_table(spark, data_dir, "landed_files").select(
        "file_name", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        F.lit(True).alias("listed"))
    lines = read_table(spark, data_dir, "feed_lines")
    stats = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("line_no") == 0, F.size(feed_text.split_fields("line"))))
        .alias("header_fields"),
        F.max(F.length("line")).alias("max_line_chars"))
    j = landed.join(stats, "file_name", "full_outer")
    return j.select("file_name", F.coalesce("listed", F.lit(False)).alias("listed"), "landed_at",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.col("header_fields").cast("int"), F.col("max_line_chars").cast("int"))


# --- file text ---------------------------------------------------------------------------------

def header_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day header of every landed file, with the date it names (NULL if none)."""
    fields = feed_text.header_fields(read_table(spark, data_dir, "feed_lines"))
    return fields.filter(~F.col("header").isin(*feed_text.ID_COLUMNS))


def bad_cells(cells: DataFrame) -> DataFrame:
    """Day cells that are neither missing nor a number."""
    t = F.col("token")
    return cells.filter(t.isNotNull() & ~is_missing_token(t) & ~is_number_token(t))


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day cell of every landed file that is neither missing nor a number."""
    cells = feed_text.wide_cells(read_table(spark, data_dir, "feed_lines"))
    return bad_cells(cells).select("file_name", "line_no", "header", "token")


def file_problems(feed_lines: DataFrame, layouts: DataFrame | None = None,
                  cells: DataFrame | None = None) -> DataFrame:
    """Every problem that would stop a file's load: ``file_name, problem, detail``.

    ``missing_column`` (a required header is absent), ``non_numeric`` (a day column holds a
    cell that is neither missing nor a number), ``out_of_range`` (a count no long can hold),
    ``bad_date_header`` (a day header names no real
    ``M/D/YY`` day) and ``no_snapshot_date`` (the name has no valid ``_YYYYMMDD.csv``).
    """
    files = feed_lines.select("file_name").distinct()
    layouts = feed_text.file_layouts(feed_lines) if layouts is None else layouts
    cells = feed_text.wide_cells(feed_lines, layouts) if cells is None else cells
    required = F.array(*[F.struct(F.lit(name).alias("detail"), F.col(pos).alias("pos"))
                         for name, pos in zip(feed_text.ID_COLUMNS,
                                              ("province_pos", "country_pos", "lat_pos",
                                               "long_pos"))])
    missing = (files.join(layouts, "file_name", "left")
               .select("file_name", F.inline(required))
               .filter(F.coalesce(F.col("pos"), F.lit(0)) == 0)
               .select("file_name", F.lit("missing_column").alias("problem"), "detail"))
    bad_headers = (feed_text.header_fields(feed_lines, layouts)
                   .filter(~F.col("header").isin(*feed_text.ID_COLUMNS) & F.col("day").isNull())
                   .select("file_name", F.lit("bad_date_header").alias("problem"),
                           F.col("header").alias("detail")))
    token = F.col("token")
    unusable = cells.filter(token.isNotNull() & ~is_missing_token(token)
                            & feed_text.count_or_null(token).isNull())
    kind = F.when(is_number_token(token), "out_of_range").otherwise("non_numeric")
    non_numeric = unusable.select("file_name", kind.alias("problem"),
                                  F.col("header").alias("detail"))
    undated = (files.filter(snapshot_date("file_name").isNull())
               .select("file_name", F.lit("no_snapshot_date").alias("problem"),
                       F.lit("").alias("detail")))
    return missing.unionByName(bad_headers).unionByName(non_numeric).unionByName(undated).distinct()


def validate_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of form in a landed file; files of the right form give no rows. Numbers too
    large to store have the right form, so they only show when the file is loaded."""
    return (file_problems(read_table(spark, data_dir, "feed_lines"))
            .filter(F.col("problem") != "out_of_range"))


def negative_profile(spark: SparkSession, data_dir: str, feeds=FEEDS) -> DataFrame:
    """Negative day cells per feed and day in the newest snapshots, before cleaning."""
    chosen = choose_snapshots(read_table(spark, data_dir, "landed_files"), feeds)
    lines = _lines_of(spark, data_dir, chosen)
    value = feed_text.number_or_null("token")
    return (_with_feed(feed_text.wide_cells(lines), chosen)
            .filter(value < 0)
            .groupBy("feed", "date").agg(F.count(F.lit(1)).cast("long").alias("negative_cells")))


def _lines_of(spark: SparkSession, data_dir: str, chosen: list) -> DataFrame:
    names = [r.file_name for r in chosen]
    return read_table(spark, data_dir, "feed_lines").filter(F.col("file_name").isin(*names))


def _with_feed(frame: DataFrame, chosen: list) -> DataFrame:
    feed_of = F.create_map(*[x for r in chosen for x in (F.lit(r.file_name), F.lit(r.feed))])
    return frame.withColumn("feed", feed_of[F.col("file_name")])


# --- loading -----------------------------------------------------------------------------------

def clean_line_columns(ids: dict) -> dict:
    """Load-time cleaning of a line's identifier fields: province NULL if missing, country
    trimmed, coordinates 0 if missing (sign kept). Applied once per line."""
    return {
        "province_state": ids["province_state"],
        "country_region": strip_edges(ids["country_region"]),
        "lat": fill_coordinate(feed_text.number_or_null(ids["lat_text"])),
        "long": fill_coordinate(feed_text.number_or_null(ids["long_text"])),
    }


def cleaned_cells(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Parsed cells whose line fields are already cleaned (see :func:`clean_line_columns`)."""
    return feed_text.wide_cells(lines, layouts, clean_line_columns)


def cleaned_rows(cells: DataFrame) -> DataFrame:
    """Long feed rows from cleaned cells: counts 0 if missing or negative."""
    return cells.select("feed", "province_state", "country_region", "lat", "long", "date",
                        clean_count(feed_text.count_or_null("token")).alias("value"))


def _check(problems: DataFrame) -> None:
    problems = problems.collect()
    if problems:
        detail = "; ".join(f"{p.file_name}: {p.problem} {p.detail}".strip() for p in problems)
        raise SnapshotError(f"snapshot files would not load: {detail}")


def snapshot_rows(spark: SparkSession, data_dir: str, feeds=FEEDS, validate: bool = True,
                  keep=None):
    """Cleaned long rows of the newest snapshot of each feed, after validating every chosen
    file; also returns the chosen files.

    The chosen files are parsed once: ``keep`` writes the parsed cells, which the validation and the
    rows read. By default they stay as long as the shared folder does.
    """
    chosen = choose_snapshots(read_table(spark, data_dir, "landed_files"), feeds)
    lines = _lines_of(spark, data_dir, chosen)
    layouts = F.broadcast(feed_text.file_layouts(lines))  # one row for each feed
    cells = (keep or (lambda rows: kept(rows, "parsed_snapshots")))(cleaned_cells(lines, layouts))
    if validate:
        _check(file_problems(lines, layouts, cells))
    return cleaned_rows(_with_feed(cells, chosen)), chosen


def ingest_feeds(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                 feeds=FEEDS) -> DataFrame:
    """Load the newest snapshot of each feed into the stored feed tables of ``store_dir``.

    All chosen files are validated before any table is written; a rerun writes the same
    tables. Returns the loaded rows in the long layout.
    """
    with passing_tables(spark, "parsed_snapshots") as keep:
        rows, _ = snapshot_rows(spark, data_dir, feeds, keep=keep)
        return write_feed_tables(spark, rows, store_dir, "ingest_feeds", data_dir, feeds=feeds)


def ingest_csv_folder(spark: SparkSession, folder: str, store_dir: str | None = None,
                      feeds=FEEDS) -> DataFrame:
    """Load the newest CSV snapshot file of each feed found in ``folder`` (read with Spark's
    CSV reader) into the stored feed tables of ``store_dir``, cleaned as at load time."""
    rows = csv_files.load_csv_snapshots(spark, folder, feeds)
    return write_feed_tables(spark, rows, store_dir, "ingest_csv_folder", folder, feeds=feeds)


def _stored_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = long_feeds(spark, data_dir)
    return rows.withColumn("country_region", strip_edges("country_region"))


def merged_rows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Every new row, and every stored row whose (feed, province, country, date) has no new one.

    The new rows come from one wide file for each feed, so every location in it has a row for each of its
    days. A stored row is therefore replaced when the file names both its location and its day, and only
    the locations meet the stored rows. They are merged in sorted order, however small the files are.
    """
    keys = {"feed": F.col("feed"), "_province": province_key(), "_country": F.coalesce("country_region", F.lit("")),
            "_has_country": F.col("country_region").isNotNull()}
    places = new.select(*[key.alias(f"_new{name}") for name, key in keys.items()]).distinct()
    days = {r.feed: r.days for r in new.groupBy("feed").agg(F.collect_set("date").alias("days")).collect()}
    has_day = reduce(Column.__or__, [
        (F.col("feed") == feed) & F.expr(f"date IN ({', '.join(f"DATE'{d}'" for d in of_feed)})")
        for feed, of_feed in days.items() if of_feed], F.lit(False))
    rows = (stored.withColumn("country_region", strip_edges("country_region"))
            .select(*[key.alias(name) for name, key in keys.items()], "lat", "long", "date", "value",
                    F.col("province_state").isNotNull().alias("_has_province"), has_day.alias("_has_day")))
    partitions = partitions_for(stored)
    places = places.withColumn("_is_new", F.lit(True)).repartition(*partitions, *[f"_new{k}" for k in keys])
    # not an anti-join, which Spark would move below the repartitioning
    met = rows.repartition(*partitions, *keys).join(
        places.hint("merge"), [F.col(k) == F.col(f"_new{k}") for k in keys], "left")
    left = met.where(~F.col("_has_day") | F.col("_is_new").isNull())
    return new.unionByName(left.select(
        "feed", F.when(F.col("_has_province"), F.col("_province")).alias("province_state"),
        F.when(F.col("_has_country"), F.col("_country")).alias("country_region"), "lat", "long", "date", "value"))


def feeds_to_update(spark: SparkSession, data_dir: str, store_dir: str | None) -> DataFrame:
    """The stored feeds that an update starts from: those of ``store_dir`` once a job has written
    any there, else those of ``data_dir``."""
    started = store_dir is not None and has_feeds(spark, store_dir)
    return long_feeds(spark, store_dir if started else data_dir)


def merge_snapshot_into_raw(spark: SparkSession, data_dir: str,
                            store_dir: str | None = None) -> DataFrame:
    """Upsert the newest snapshots into the stored feeds: every new row, plus every stored row
    whose (feed, province, country, date) the snapshot lacks.

    The result replaces the feeds of ``store_dir``, which may be ``data_dir`` itself. The next
    update of that folder starts from it.
    """
    stored = feeds_to_update(spark, data_dir, store_dir)
    with passing_tables(spark, "parsed_snapshots") as keep:
        new, _ = snapshot_rows(spark, data_dir, keep=keep)
        return write_feed_tables(spark, merged_rows(stored, new), store_dir,
                                 "merge_snapshot_into_raw", data_dir)


def restated_cells(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Cells with a value on both sides whose largest non-NULL values differ.

    The rows of both sides are stacked, dealt out by location and grouped once, without a join.
    """
    keys = ["feed", "province_state", "country_region", "date"]
    side = lambda rows, name: rows.filter(F.col("value").isNotNull()).select(
        "feed", province_key().alias("province_state"), "country_region", "date",
        F.lit(name).alias("side"), "value")
    largest = lambda name: F.max(F.when(F.col("side") == name, F.col("value"))).alias(f"{name}_value")
    return (side(stored, "stored").unionByName(side(new, "new"))
            .repartition("province_state", "country_region")
            .groupBy(*keys).agg(largest("stored"), largest("new"))
            .filter(F.col("stored_value") != F.col("new_value"))
            .select(*keys, "stored_value", "new_value",
                    (F.col("new_value") - F.col("stored_value")).alias("change")))


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical cells the newest snapshot restated: keys with a value on both sides whose
    largest non-NULL values differ."""
    new, _ = snapshot_rows(spark, data_dir)
    return restated_cells(_stored_trimmed(spark, data_dir), new)


def snapshot_location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations present in the newest snapshots but not in the stored load ('added'), and the
    reverse ('removed'). Provinces are '' for none; stored countries are trimmed."""
    new, _ = snapshot_rows(spark, data_dir)
    keys = ["feed", "province_state", "country_region"]

    def locs(rows):
        return rows.select("feed", province_key().alias("province_state"),
                           "country_region").distinct()

    a, b = locs(new), locs(_stored_trimmed(spark, data_dir))
    added = a.join(b, [a[k].eqNullSafe(b[k]) for k in keys], "left_anti")
    removed = b.join(a, [b[k].eqNullSafe(a[k]) for k in keys], "left_anti")
    return (added.withColumn("change", F.lit("added"))
            .unionByName(removed.withColumn("change", F.lit("removed"))))


def _with_numeric_position(ids: dict) -> dict:
    """A line's identifier fields as written, with its coordinates as numbers."""
    return {"province_state": ids["province_state"], "country_region": ids["country_region"],
            "lat": feed_text.number_or_null(ids["lat_text"]), "long": feed_text.number_or_null(ids["long_text"])}


def landed_rows(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Uncleaned long rows of the cells of some ``files``, whose feed, snapshot date and part were worked
    out once for each file."""
    return cells.join(F.broadcast(files), "file_name").select(
        "feed", "snapshot_date", "province_state", "country_region", "lat", "long", "date",
        feed_text.count_or_null("token").alias("value"), "file")


def snapshot_landing(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Land every valid dated snapshot file as uncleaned long rows in the table
    ``landed_snapshots`` of ``target_dir``, a part for each feed and snapshot date.

    A rerun replaces only the parts of the files whose text it reads; a file that has become invalid
    loses its part. The problems of files that do not land are kept in ``<target>_not_landed``.
    Returns the rows of the valid files.
    """
    lines = read_table(spark, data_dir, "feed_lines")
    layouts = feed_text.file_layouts(lines)
    target = (target_dir or landing_store(spark, data_dir)).rstrip("/")
    with passing_tables(spark, "parsed_landing") as keep:
        cells = keep(feed_text.wide_cells(lines, layouts, _with_numeric_position))
        file_problems(lines, layouts, cells).write.mode("overwrite").parquet(f"{target}_not_landed")
        bad = spark.read.parquet(f"{target}_not_landed").select("file_name").distinct()
        named = keep(lines.select("file_name").distinct()
                     .join(bad.withColumn("bad", F.lit(True)), "file_name", "left")
                     .select("file_name", snapshot_feed("file_name").alias("feed"),
                             snapshot_date("file_name").alias("snapshot_date"), _part_of("file_name").alias("file"),
                             (snapshot_date("file_name").isNotNull() & F.col("bad").isNull()).alias("valid")))
        rows = landed_rows(cells, named.where("valid"))
        files = named.select(F.col("file").alias("part"), "valid").collect()
        valid = [f.part for f in files if f.valid]
        parts = write_parts(rows.hint("rebalance", F.col("file")), target, LANDED, "file", valid or [""])
    read = {f.part for f in files}
    others = [p for p in current_parts(spark, target) if p["table"] == LANDED and p["part"] not in read]
    make_current(spark, target, [*parts, *others])
    return read_parts(spark, target, parts)


def unlanded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of the landing text that :func:`snapshot_landing` does not land, with why."""
    return file_problems(read_table(spark, data_dir, "feed_lines"))


# --- the loading entry point --------------------------------------------------------------------

def ingestion_run(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                  as_of: _dt.datetime | None = None, retention_days: int = RETENTION_DAYS,
                  feeds=FEEDS) -> DataFrame:
    """Load the newest snapshot of every feed, then apply the retention policy, and report the
    action taken on each landed file: ``loaded``, ``expired``, ``kept`` or ``ignored``.

    The loaded files are recorded with the tables by name and content; a restart that finds the same
    files recorded does not load them again. Only after a successful load are the expired files
    removed from the landing tables that ``store_dir`` keeps. Names without a valid date are never
    loaded or expired.
    """
    landed = read_table(spark, data_dir, "landed_files")
    chosen = choose_snapshots(landed, feeds)
    store = store_dir or f"{job_folder(spark, 'ingestion_run', data_dir)}/store"
    content = (_lines_of(spark, data_dir, chosen).groupBy("file_name")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.bit_xor(F.xxhash64("line_no", "line")).alias("content")).collect())
    wanted = sorted(tuple(r) for r in content)
    record = [p for p in current_parts(spark, store) if p["table"] == "loaded_snapshots"]
    if not record or sorted(map(tuple, read_parts(spark, store, record).collect())) != wanted:
        with passing_tables(spark, "parsed_snapshots") as keep:
            rows, _ = snapshot_rows(spark, data_dir, feeds, keep=keep)
            names = spark.createDataFrame(wanted, "file_name string, lines long, content long")
            make_current(spark, store, [*feed_parts(rows, store, feeds),
                                        *write_parts(names, store, "loaded_snapshots")])
    loaded = [r.file_name for r in chosen]
    listing = snapshot_listing(landed).withColumn("_as_of", _as_of_column(landed, as_of))
    action = (F.when(F.col("snapshot_date").isNull(), "ignored")
              .when(F.col("file_name").isin(*loaded), "loaded")
              .when(older_than(F.col("_as_of"), "snapshot_date", retention_days), "expired")
              .otherwise("kept"))
    purge_expired_snapshots(spark, data_dir, store, as_of, retention_days)
    return listing.select("file_name", action.alias("action"))


# DuckDB statements of what the listing and header jobs return.
_NAME = r"'^(.*)_(\d{8})\.csv$'"
_DATED = f"""
SELECT file_name, landed_at,
       CASE WHEN regexp_matches(file_name, {_NAME})
            THEN regexp_extract(file_name, {_NAME}, 1) END AS feed,
       CASE WHEN regexp_matches(file_name, {_NAME})
            THEN try_strptime(regexp_extract(file_name, {_NAME}, 2), '%Y%m%d')::DATE END
         AS snapshot_date
FROM landed_files
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT feed, arg_max(file_name, snapshot_date) AS file_name, MAX(snapshot_date) AS snapshot_date,
       arg_max(landed_at, snapshot_date) AS landed_at
FROM ({_DATED})
WHERE snapshot_date IS NOT NULL AND feed IN ('confirmed', 'deaths', 'recovered')
GROUP BY feed
"""

PURGE_EXPIRED_SNAPSHOTS_SQL = f"""
SELECT file_name, snapshot_date,
       (SELECT COUNT(*) FROM feed_lines f WHERE f.file_name = l.file_name) AS removed_lines
FROM ({_DATED}) l
WHERE (SELECT (MAX(landed_at)::DATE + 1)::TIMESTAMP FROM landed_files)
      - snapshot_date::TIMESTAMP > INTERVAL 7 DAY
"""

SNAPSHOT_RETENTION_SQL = f"""
SELECT file_name, snapshot_date,
       CASE WHEN snapshot_date IS NULL THEN 'unparseable'
            WHEN (SELECT (MAX(landed_at)::DATE + 1)::TIMESTAMP FROM landed_files)
                 - snapshot_date::TIMESTAMP > INTERVAL 7 DAY THEN 'expire'
            ELSE 'keep' END AS status
FROM ({_DATED})
"""

_FIELDS = "regexp_extract_all(',' || line, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"

LANDING_INVENTORY_SQL = f"""
WITH s AS (
  SELECT file_name, COUNT(*) AS lines,
         MAX(CASE WHEN line_no = 0 THEN len({_FIELDS}) END) AS header_fields,
         MAX(length(line)) AS max_line_chars
  FROM feed_lines GROUP BY file_name)
SELECT coalesce(l.file_name, s.file_name) AS file_name, l.file_name IS NOT NULL AS listed,
       l.landed_at, coalesce(s.lines, 0)::BIGINT AS lines, s.header_fields::INTEGER AS header_fields,
       s.max_line_chars::INTEGER AS max_line_chars
FROM landed_files l FULL OUTER JOIN s ON s.file_name = l.file_name
"""

_HEADER_DAY = r"'^(\d{1,2})/(\d{1,2})/(\d{2})$'"

HEADER_DATES_SQL = f"""
WITH h AS (SELECT file_name, {_FIELDS} AS f FROM feed_lines WHERE line_no = 0),
u AS (SELECT file_name, unnest(generate_series(1, len(f))) AS position, unnest(f) AS raw FROM h),
c AS (
  SELECT file_name, position,
         CASE WHEN raw LIKE '"%"' AND length(raw) >= 2
              THEN replace(substr(raw, 2, length(raw) - 2), '""', '"') ELSE raw END AS header
  FROM u)
SELECT file_name, position::INTEGER AS position, header,
       CASE WHEN regexp_matches(header, {_HEADER_DAY}) THEN try_strptime(
         (CASE WHEN regexp_extract(header, {_HEADER_DAY}, 3)::INTEGER >= 69 THEN 1900 ELSE 2000 END
          + regexp_extract(header, {_HEADER_DAY}, 3)::INTEGER)::VARCHAR || '-'
         || lpad(regexp_extract(header, {_HEADER_DAY}, 1), 2, '0') || '-'
         || lpad(regexp_extract(header, {_HEADER_DAY}, 2), 2, '0'), '%Y-%m-%d')::DATE END AS day
FROM c
WHERE header NOT IN ('Province/State', 'Country/Region', 'Lat', 'Long')
"""


def _d_unquote(c: str) -> str:
    return (f"CASE WHEN {c} LIKE '\"%\"' AND length({c}) >= 2 "
            f"THEN replace(substr({c}, 2, length({c}) - 2), '\"\"', '\"') ELSE {c} END")


_CELLS = f"""
parsed AS (SELECT file_name, line_no, {_FIELDS} AS f FROM feed_lines),
hdr AS (SELECT file_name, f AS h FROM parsed WHERE line_no = 0),
raw_cells AS (
  SELECT p.file_name, p.line_no, unnest(h.h) AS raw_header,
         unnest(list_slice(p.f, 1, len(h.h))) AS raw_token
  FROM parsed p JOIN hdr h ON h.file_name = p.file_name WHERE p.line_no > 0),
cells AS (
  SELECT file_name, line_no, {_d_unquote('raw_header')} AS header,
         {_d_unquote('raw_token')} AS token
  FROM raw_cells)
"""

_IDS = "('Province/State', 'Country/Region', 'Lat', 'Long')"
_MISSING = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"
_NUMBER = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"

QUARANTINE_BAD_CELLS_SQL = f"""
WITH {_CELLS}
SELECT file_name, line_no, header, token FROM cells
WHERE header NOT IN {_IDS} AND token IS NOT NULL AND token NOT IN {_MISSING}
  AND NOT regexp_matches(token, {_NUMBER})
"""

VALIDATE_SNAPSHOT_FILES_SQL = f"""
WITH {_CELLS},
files AS (SELECT DISTINCT file_name FROM feed_lines),
headers AS (
  SELECT f.file_name, list_transform(h.h, lambda x: {_d_unquote('x')}) AS names
  FROM files f LEFT JOIN hdr h ON h.file_name = f.file_name),
required AS (SELECT unnest(['Province/State', 'Country/Region', 'Lat', 'Long']) AS detail)
SELECT DISTINCT * FROM (
  SELECT file_name, 'missing_column' AS problem, detail FROM headers, required
  WHERE names IS NULL OR NOT list_contains(names, detail)
  UNION ALL
  SELECT file_name, 'bad_date_header', header FROM ({HEADER_DATES_SQL}) WHERE day IS NULL
  UNION ALL
  SELECT file_name, 'non_numeric', header FROM cells
  WHERE header NOT IN {_IDS} AND token IS NOT NULL AND token NOT IN {_MISSING}
    AND NOT regexp_matches(token, {_NUMBER})
  UNION ALL
  SELECT file_name, 'no_snapshot_date', '' FROM files
  WHERE NOT regexp_matches(file_name, {_NAME})
     OR try_strptime(regexp_extract(file_name, {_NAME}, 2), '%Y%m%d') IS NULL)
"""

NEGATIVE_PROFILE_SQL = f"""
WITH {_CELLS},
chosen AS ({LATEST_SNAPSHOT_SQL}),
days AS (SELECT file_name, header, day FROM ({HEADER_DATES_SQL}))
SELECT ch.feed, d.day AS date, COUNT(*)::BIGINT AS negative_cells
FROM cells c JOIN chosen ch ON ch.file_name = c.file_name
JOIN days d ON d.file_name = c.file_name AND d.header = c.header
WHERE c.header NOT IN {_IDS} AND c.token NOT IN {_MISSING} AND regexp_matches(c.token, {_NUMBER})
  AND c.token::DOUBLE < 0
GROUP BY ALL
"""


def _d_number(c: str) -> str:
    return (f"(CASE WHEN {c} IS NOT NULL AND {c} NOT IN {_MISSING} "
            f"AND regexp_matches({c}, {_NUMBER}) THEN {c}::DOUBLE END)")


def _d_field(name: str) -> str:
    pos = f"coalesce(list_position(names, '{name}'), 0)"
    return f"(CASE WHEN {pos} > 0 THEN f[{pos}] END)"


def _d_text_cells(files_sql: str) -> str:
    """DuckDB CTEs ``text_cells`` for the files listed by ``files_sql`` (file_name, feed,
    snapshot_date): one row per day cell, with the line's identifier fields."""
    return f"""
picked AS ({files_sql}),
t_parsed AS (
  SELECT file_name, line_no, list_transform({_FIELDS}, lambda x: {_d_unquote('x')}) AS f
  FROM feed_lines WHERE file_name IN (SELECT file_name FROM picked)),
t_hdr AS (SELECT file_name, f AS names FROM t_parsed WHERE line_no = 0),
t_lines AS (
  SELECT p.file_name, p.line_no, p.f, h.names,
         {_d_field('Province/State')} AS prov, {_d_field('Country/Region')} AS country,
         {_d_field('Lat')} AS lat_t, {_d_field('Long')} AS long_t
  FROM t_parsed p JOIN t_hdr h ON h.file_name = p.file_name WHERE p.line_no > 0),
t_cells AS (
  SELECT file_name, line_no, prov, country, lat_t, long_t,
         unnest(generate_series(1, len(names))) AS position, unnest(names) AS header,
         unnest(list_slice(f, 1, len(names))) AS token
  FROM t_lines),
t_days AS ({HEADER_DATES_SQL}),
text_cells AS (
  SELECT pk.feed, pk.snapshot_date, c.*, d.day
  FROM t_cells c JOIN picked pk ON pk.file_name = c.file_name
  JOIN t_days d ON d.file_name = c.file_name AND d.position = c.position
  WHERE c.header NOT IN {_IDS})
"""


_CLEANED = f"""
SELECT feed,
       CASE WHEN prov IS NULL OR prov IN {_MISSING} THEN NULL ELSE prov END AS province_state,
       {d_trim('country')} AS country_region,
       coalesce({_d_number('lat_t')}, 0.0) AS lat, coalesce({_d_number('long_t')}, 0.0) AS long,
       day AS date,
       greatest(coalesce(CAST(trunc({_d_number('token')}) AS BIGINT), 0), 0) AS value
FROM text_cells
"""

INGEST_FEEDS_SQL = f"""
WITH {_d_text_cells(f"SELECT file_name, feed, snapshot_date FROM ({LATEST_SNAPSHOT_SQL})")}
{_CLEANED}
"""

STREAM_SNAPSHOT_FILES_SQL = f"""
WITH {_d_text_cells(f'''
  SELECT arg_max(file_name, snapshot_date) AS file_name, feed, MAX(snapshot_date) AS snapshot_date
  FROM ({_DATED})
  WHERE snapshot_date IS NOT NULL AND feed IN ('confirmed', 'deaths', 'recovered')
    AND file_name IN (SELECT file_name FROM feed_lines)
    AND file_name NOT IN (SELECT file_name FROM ({VALIDATE_SNAPSHOT_FILES_SQL}))
  GROUP BY feed''')}
{_CLEANED}
"""

SNAPSHOT_LANDING_SQL = f"""
WITH {_d_text_cells(f'''
  SELECT DISTINCT l.file_name, regexp_extract(l.file_name, {_NAME}, 1) AS feed,
         try_strptime(regexp_extract(l.file_name, {_NAME}, 2), '%Y%m%d')::DATE AS snapshot_date
  FROM feed_lines l
  WHERE regexp_matches(l.file_name, {_NAME})
    AND try_strptime(regexp_extract(l.file_name, {_NAME}, 2), '%Y%m%d') IS NOT NULL
    AND l.file_name NOT IN (SELECT file_name FROM ({VALIDATE_SNAPSHOT_FILES_SQL}))''')}
SELECT feed, snapshot_date,
       CASE WHEN prov IS NULL OR prov IN {_MISSING} THEN NULL ELSE prov END AS province_state,
       country AS country_region, {_d_number('lat_t')} AS lat, {_d_number('long_t')} AS long,
       day AS date, CAST(trunc({_d_number('token')}) AS BIGINT) AS value
FROM text_cells
"""

_STORED_TRIMMED = f"""
stored AS (
  SELECT 'confirmed' AS feed, province_state, {d_trim('country_region')} AS country_region, lat,
         long, date, confirmed AS value FROM raw_confirmed
  UNION ALL SELECT 'deaths', province_state, {d_trim('country_region')}, lat, long, date, deaths
  FROM raw_deaths
  UNION ALL SELECT 'recovered', province_state, {d_trim('country_region')}, lat, long, date,
  recovered FROM raw_recovered)
"""

MERGE_SNAPSHOT_INTO_RAW_SQL = f"""
WITH new_rows AS ({INGEST_FEEDS_SQL}), {_STORED_TRIMMED}
SELECT * FROM new_rows
UNION ALL
SELECT s.* FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM new_rows n WHERE n.feed = s.feed
    AND coalesce(n.province_state, '') = coalesce(s.province_state, '')
    AND n.country_region IS NOT DISTINCT FROM s.country_region AND n.date = s.date)
"""

SNAPSHOT_REVISIONS_SQL = f"""
WITH new_rows AS ({INGEST_FEEDS_SQL}), {_STORED_TRIMMED},
a AS (SELECT feed, coalesce(province_state, '') AS province_state, country_region, date,
             MAX(value) AS stored_value FROM stored WHERE value IS NOT NULL GROUP BY ALL),
b AS (SELECT feed, coalesce(province_state, '') AS province_state, country_region, date,
             MAX(value) AS new_value FROM new_rows WHERE value IS NOT NULL GROUP BY ALL)
SELECT a.feed, a.province_state, a.country_region, a.date, stored_value, new_value,
       new_value - stored_value AS change
FROM a JOIN b ON a.feed = b.feed AND a.province_state = b.province_state
  AND a.country_region IS NOT DISTINCT FROM b.country_region AND a.date = b.date
WHERE stored_value <> new_value
"""

SNAPSHOT_LOCATION_CHANGES_SQL = f"""
WITH new_rows AS ({INGEST_FEEDS_SQL}), {_STORED_TRIMMED},
a AS (SELECT DISTINCT feed, coalesce(province_state, '') AS province_state, country_region
      FROM new_rows),
b AS (SELECT DISTINCT feed, coalesce(province_state, '') AS province_state, country_region
      FROM stored)
SELECT *, 'added' AS change FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

INGESTION_RUN_SQL = f"""
WITH listing AS ({_DATED}), chosen AS ({LATEST_SNAPSHOT_SQL})
SELECT file_name,
       CASE WHEN snapshot_date IS NULL THEN 'ignored'
            WHEN file_name IN (SELECT file_name FROM chosen) THEN 'loaded'
            WHEN (SELECT (MAX(landed_at)::DATE + 1)::TIMESTAMP FROM landed_files)
                 - snapshot_date::TIMESTAMP > INTERVAL 7 DAY THEN 'expired'
            ELSE 'kept' END AS action
FROM listing
"""
