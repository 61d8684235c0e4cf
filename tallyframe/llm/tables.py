"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scratch_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``. Only a session in
    one process may leave it unset; it then gets a temporary folder, kept for later calls."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder all executors share")
        root = tempfile.mkdtemp(prefix="tallyframe-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """Name of a folder in the shared scratch space that nothing has written to."""
    return f"{scratch_root(spark)}/tallyframe-llm/{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """``frame``, computed once and written to a new folder of the shared scratch space.

    What follows reads the files, so a lost executor costs only the step it was working on. The
    files belong to the scratch space and go when the cluster clears that.
    """
    spark = frame.sparkSession
    path = new_folder(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def sampled(docs: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of ``docs``, chosen by a hash of ``doc_id``, to fit a model to.

    Only the ids are sorted, not the texts. Rows without an id are left out.
    """
    chosen = (docs.where("doc_id is not null").select("doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct())
    return docs.join(F.broadcast(chosen), "doc_id")


def joined_with_common_keys(rows: DataFrame, counted: DataFrame, key: str, how: str = "inner",
                            most: int = 50_000) -> DataFrame:
    """``rows`` joined with ``counted``, which has a ``key`` once and in ``n`` how many rows have it.

    Keys that hold more than one in ``most`` of the rows would overload the task that gets them. There
    are fewer than ``most`` of them, so they are sent to all tasks, and only the others are shuffled.
    """
    counted = stored(counted)
    total = counted.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") > max(total / most, 1000)
    common = F.broadcast(counted.where(often))
    return (rows.join(common, key)
            .unionByName(rows.join(common, key, "left_anti").join(counted.where(~often), key, how)))
