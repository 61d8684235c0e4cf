"""A training corpus from raw documents, in stages that each work on what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.benchmark_leaks import leaked_passages
from tallyframe.llm.line_spread import remove_boilerplate
from tallyframe.llm.shingle_join import similar_groups
from tallyframe.llm.source_mix import mix_sources
from tallyframe.llm.tables import stored
from tallyframe.llm.toxicity import fit_toxicity
from tallyframe.sources.tables import read_table

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC_FROM``, by a model fitted to all labels."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return docs.where(fit_toxicity(docs, labels).score(docs["text"]) < TOXIC_FROM)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without boilerplate lines; ``n_chars`` follows the new text."""
    cleaned = remove_boilerplate(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest ``doc_id``. Of rows
    that repeat an id and its text, one stays."""
    copies = (similar_groups(docs).where("component_id <> doc_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item. Items of one short word do not count. A
    document without an id stays."""
    leaks = leaked_passages(docs, read_table(spark, sf_dir, "benchmark")).where("not is_word")
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, a row for every time that one is taken, numbered by ``copy`` (which
    replaces a column of that name). Documents without an id stay, once each."""
    taken = (mix_sources(docs).where("copies > 0 and doc_id is not null")
             .groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").cast("int").alias("__copies")))
    chosen = (docs.join(taken.hint("shuffle_hash"), F.col("doc_id") == F.col("__id"), "left")
              .where("doc_id is null or __copies is not null"))
    times = F.sequence(F.lit(1), F.coalesce("__copies", F.lit(1)))
    return chosen.withColumn("copy", F.explode(times)).drop("__id", "__copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, writing each one's result in between."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
