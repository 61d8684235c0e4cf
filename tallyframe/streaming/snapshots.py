"""Watch the landing folder and reload a feed whenever a newer valid snapshot of it arrives.

The listing ``landed_files`` is read as a stream. In each micro-batch the newly listed files
that count (a dated name of a known feed, with text in ``feed_lines``) are validated on the
executors; the problems of invalid ones are written to a quarantine table. For each feed, the
newest valid file that is later than the one loaded is parsed, cleaned and written, and only then
does the small table of loaded snapshots name it, so readers switch from the old rows to the new
ones at once. The stream's checkpoint makes a restart skip files it has already processed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import snapshot_date, snapshot_feed
from ..plans.landing import cleaned_cells, cleaned_rows, file_problems
from ..sources.tables import FEEDS, read_stream, read_table
from ..sources.workspace import job_folder
from .batches import all_batches, state_folder, write_batch

_ROWS = ("feed string, province_state string, country_region string, lat double, long double, "
         "date date, value bigint")
_PROBLEMS = "file_name string, problem string, detail string"
_LOADED = "feed string, file_name string, snapshot_date date"


def _loaded(spark: SparkSession, folder: str) -> dict:
    """The loaded snapshot of each feed, with the batch that loaded it."""
    newest = F.max_by(F.struct("file_name", "snapshot_date", "batch"), "batch").alias("now")
    rows = all_batches(spark, f"{folder}/loaded", _LOADED).groupBy("feed").agg(newest)
    return {r.feed: r.now for r in rows.collect()}


def _handle_batch(spark: SparkSession, data_dir: str, folder: str, feeds, batch: DataFrame,
                  batch_id: int) -> None:
    arrived = (batch.select("file_name", snapshot_feed("file_name").alias("feed"),
                            snapshot_date("file_name").alias("snapshot_date"))
               .filter(F.col("feed").isin(*feeds) & F.col("snapshot_date").isNotNull()).distinct())
    lines = read_table(spark, data_dir, "feed_lines")
    text = lines.join(arrived, "file_name", "left_semi")
    write_batch(file_problems(text), f"{folder}/quarantine", batch_id)
    bad = all_batches(spark, f"{folder}/quarantine", _PROBLEMS).filter(F.col("batch") == batch_id)
    best = (arrived.join(text, "file_name", "left_semi").join(bad, "file_name", "left_anti")
            .groupBy("feed").agg(F.max_by(F.struct("file_name", "snapshot_date"),
                                          F.struct("snapshot_date", "file_name")).alias("file"))
            .select("feed", "file.*").collect())
    loaded = {feed: now for feed, now in _loaded(spark, folder).items() if now.batch != batch_id}
    newer = [r for r in best
             if r.feed not in loaded or r.snapshot_date > loaded[r.feed].snapshot_date]
    if newer:
        cells = cleaned_cells(lines.filter(F.col("file_name").isin([r.file_name for r in newer])))
        write_batch(cleaned_rows(cells.withColumn("feed", snapshot_feed("file_name"))),
                    f"{folder}/rows", batch_id)
        write_batch(spark.createDataFrame(newer, _LOADED), f"{folder}/loaded", batch_id)


def stream_snapshot_files(spark: SparkSession, data_dir: str, folder: str | None = None,
                          feeds=FEEDS) -> DataFrame:
    """Process the landing listing as a stream and return the rows of the loaded snapshot of
    each feed, cleaned as at load time."""
    folder = state_folder(spark, folder or job_folder(spark, "stream_snapshot_files", data_dir),
                          data_dir, "landed_files", stored=["feed_lines"])
    listing = read_stream(spark, data_dir, "landed_files")
    q = (listing.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
         .foreachBatch(lambda batch, id_: _handle_batch(spark, data_dir, folder, feeds, batch, id_))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    current = [(F.col("feed") == feed) & (F.col("batch") == now.batch)
               for feed, now in _loaded(spark, folder).items()]
    rows = all_batches(spark, f"{folder}/rows", _ROWS)
    return rows.filter(reduce(lambda a, b: a | b, current, F.lit(False))).drop("batch")
