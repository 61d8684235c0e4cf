"""Where jobs keep what they write when the caller names no folder.

Stream checkpoints, stream tables and loaded feeds go under the shared folder the cluster
names in ``spark.checkpoint.dir``, so every executor can reach them and a restarted driver
finds them again. The folder of each job is keyed by a short hash of its input, so runs over
different inputs never share state.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Layout version of job state (stream checkpoints and stream tables). A change to what a
# job keeps between runs takes a new version, so it never resumes from state it cannot read.
STATE_VERSION = "v2"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str = "") -> str:
    """Folder for the state and output of ``job`` run over ``source``."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12] if source else "default"
    return f"{shared_root(spark)}/tallyframe/{STATE_VERSION}/{job}/{tag}"


def new_version(spark: SparkSession, job: str, source: str = "") -> str:
    """A folder that no earlier run or session has written to, for one version of a result."""
    return f"{job_folder(spark, job, source)}/{uuid.uuid4().hex}"


def kept(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to a new folder, for several readers of the same rows. Unlike a
    cached frame, it is never mistaken for a later one with the same plan over changed files."""
    path = new_version(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that works as :func:`kept`, for rows that only this block reads: the files it
    wrote go at the end of the block."""
    made = []

    def keep(frame: DataFrame) -> DataFrame:
        made.append(new_version(spark, job))
        frame.write.parquet(made[-1])
        return spark.read.schema(frame.schema).parquet(made[-1])

    try:
        yield keep
    finally:
        for path in made:
            where = spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system Spark can read."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def files_version(spark: SparkSession, path: str) -> int:
    """A number that changes when a file under ``path`` is added, removed or written again. Reads
    the listing only."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it is not set yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/tallyframe/rdd-checkpoints")
