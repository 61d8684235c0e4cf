"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.benchmark_leaks import leaked_passages
from tallyframe.llm.hard_negatives import hard_negatives
from tallyframe.llm.language import fit_language
from tallyframe.llm.licences import page_licences
from tallyframe.llm.line_spread import remove_boilerplate
from tallyframe.llm.nearest_vectors import nearest_by_product
from tallyframe.llm.personal_data import KINDS as PERSONAL_KINDS
from tallyframe.llm.personal_data import personal_data
from tallyframe.llm.repeated_windows import remove_repeats
from tallyframe.llm.secrets import KINDS, RandomnessModel, labelled_strings
from tallyframe.llm.shingle_join import similar_groups
from tallyframe.llm.source_mix import mix_sources
from tallyframe.llm.toxicity import fit_toxicity
from tallyframe.llm.vector_codes import vector_codes
from tallyframe.sources.tables import read_table


def _in_part(doc_id: Column, part: int, parts: int) -> Column:
    """Whether a document belongs to one of ``parts`` fixed parts of the corpus."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def _summary(spans: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of each kind in ``found`` and all spans as text. The last of ``kinds`` is the one that no
    pattern defines; the digest leaves it out."""
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != kinds[-1])), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of one third of them."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = _in_part(F.col("doc_id"), 1, 3)
    model = fit_toxicity(docs, labels.where(~held_out).select("doc_id", F.col("toxic")
                                                              .alias("label")))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(docs["text"])
                        .alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 runs of four words."""
    return similar_groups(read_table(spark, data_dir, "documents"), length=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region of the documents that holds a passage of a benchmark item."""
    return leaked_passages(read_table(spark, data_dir, "documents"),
                           read_table(spark, data_dir, "benchmark"))


def weighted_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"), (5, 2, 1), 3)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the lines that ten or more sources share."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw one quarter of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_part(F.col("doc_id"), 2, 4)
    found = fit_language(docs.where(~held_out)).predict(docs["text"])
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                    F.col("found.probability").alias("score")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known kind, and where all of them stand."""
    docs = read_table(spark, data_dir, "documents")
    model = RandomnessModel.fit(*labelled_strings(docs))
    return _summary(docs.select("doc_id", model.spans(docs["text"]).alias("found")), KINDS)


def page_licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence of every web page, its own or that of the nearest directory above it."""
    return page_licences(read_table(spark, data_dir, "pages"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the runs of 13 words that an earlier one has."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"), 13)
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2("text", 256).alias("kept_sha256"), "removed")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_product(vectors, vectors.where("vec_id % 20 = 0"), 20)


def mined_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten hard negatives for each of five positives of every hundredth vector. The label of every
    seventh vector is moved on by one, as a wrong label would be."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as eight bytes, with what is lost."""
    return vector_codes(read_table(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: how much of each known kind, and where all of it stands."""
    return _summary(personal_data(read_table(spark, data_dir, "documents")), PERSONAL_KINDS)
