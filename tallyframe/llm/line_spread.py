"""Removal of boilerplate lines: lines that many sites share.

The spread of a line is the number of distinct sites whose documents hold it. One HyperLogLog
sketch per line hash, merged by aggregation, estimates it for all lines at once. Where the
estimate is too near the limit to decide, the sites are counted exactly.

Copies of a whole document also put its lines on many sites. So a line must stand in as many different
texts, too, and a text with ``n`` near copies counts as one part in ``n``. Texts are near copies if they
have four fifths of their letters in the same lines. Those with copies on many sites then have as much in
lines that are on many sites, so only such texts are compared, by min-hashes in which a line weighs as
much as it is long.

Everything is built-in column functions, joins and grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tables import joined_with_common_keys, stored

#: Share of a text that its near copies have, too.
_NEAR = 0.8
#: Groups of min-hashes, and min-hashes in each. Texts that agree in one whole group count as near copies.
_GROUPS, _HASHES = 8, 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _document_key(docs: DataFrame) -> Column:
    return F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))


def widespread_lines(lines: DataFrame, min_sites: int, log2_registers: int = 12) -> DataFrame:
    """Keys of the lines found on ``min_sites`` distinct sites or more, and how many rows have each.

    ``lines`` has a ``line`` key and a ``site``; a null site counts as none.
    """
    margin = 4 * 1.04 / 2 ** (log2_registers / 2)
    spread = (lines.groupBy("line")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", log2_registers)).alias("sites"),
                   F.count("*").alias("n"))
              .where(F.col("sites") >= min_sites * (1 - margin) - 1))
    spread = stored(spread)
    sure = F.col("sites") > min_sites * (1 + margin) + 1
    unsure = spread.where(~sure).select("line", "n")
    exact = (lines.join(unsure, "line").select("line", "n", "site").distinct()
             .groupBy("line", "n").agg(F.count("site").alias("sites"))
             .where(F.col("sites") >= min_sites))
    return spread.where(sure).select("line", "n").unionByName(exact.select("line", "n"))


def _signature(lines: Column) -> Column:
    """Keys that near copies share, from the ``key`` and ``size`` of a text's lines."""
    def least(seed: int) -> Column:
        # exponential variables with the sizes as rates: a line is the least as often as it is long
        draw = lambda x: F.pmod(F.xxhash64(x["key"], F.lit(seed)), F.lit(1 << 52)) + 1
        return F.array_min(F.transform(lines, lambda x: -F.log(draw(x) / float(1 << 52 | 1)) / x["size"]))

    return F.array(*[F.xxhash64(F.lit(g), *[least(g * _HASHES + k) for k in range(_HASHES)])
                     for g in range(_GROUPS)])


def _copies(texts: DataFrame, held: DataFrame) -> DataFrame:
    """``doc`` and ``copies``, how many texts are nearly the same, itself included, for texts that
    consist mostly of ``held`` lines and have a near copy."""
    mostly = (held.groupBy(F.col("doc").alias("of"), "letters").agg(F.sum("size").alias("size"))
              .where(F.col("size") >= _NEAR * F.col("letters")))
    marks = stored(texts.join(mostly.select("of"), F.col("doc") == F.col("of"), "left_semi")
                   .select("doc", F.explode(_signature(F.col("lines"))).alias("mark")))
    shared = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    return joined_with_common_keys(marks, shared, "mark").groupBy("doc").agg(F.max("n").alias("copies"))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """``docs`` without the lines that stand on ``min_sites`` distinct ``source`` values or more, and in
    as many different texts.

    Returns all columns of ``docs`` with the new ``text``, and ``n_lines`` and ``n_removed``; the
    latter two replace columns of these names. Lines are compared without spaces at their ends.
    Blank lines stay. A text of nothing but such lines becomes empty; a null text stays null with 0
    lines. Rows with the same or no ``doc_id`` are treated each by its own text.
    """
    full = F.filter(_lines(docs["text"]), lambda x: F.trim(x) != "")
    lines = F.array_distinct(F.transform(full, lambda x: F.struct(
        _line_key(x).alias("key"), F.length(F.trim(x)).alias("size"))))
    texts = stored(docs.where(F.col("text").isNotNull())
                   .select(_document_key(docs).alias("doc"), lines.alias("lines"),
                           F.when(F.col("source").isNotNull(), F.xxhash64("source")).alias("site"))
                   .where(F.size("lines") > 0))
    letters = F.aggregate("lines", F.lit(0), lambda n, x: n + x["size"])
    text_lines = (texts.select("doc", "site", letters.alias("letters"), F.explode("lines").alias("x"))
                  .select("doc", "site", "letters", F.col("x.key").alias("line"), "x.size"))
    held = stored(joined_with_common_keys(text_lines, widespread_lines(text_lines, min_sites), "line")
                  .select("doc", "letters", "line", "size"))
    copies = _copies(texts, held)
    part = 1 / F.coalesce("copies", F.lit(1))
    widespread = (held.join(copies, "doc", "left").groupBy("line")
                  .agg(F.sum(part).alias("texts"), F.count("*").alias("n"))
                  .where(F.col("texts") >= min_sites - 1e-6))
    found = (joined_with_common_keys(held, widespread, "line")
             .groupBy("doc").agg(F.collect_set("line").alias("__found"))
             .withColumnRenamed("doc", "__doc"))

    marked = docs.withColumn("__key", _document_key(docs))
    joined = marked.join(found.hint("shuffle_hash"), marked["__key"] == found["__doc"], "left")
    kept = F.filter(_lines(F.col("text")),
                    lambda x: (F.trim(x) == "") | ~F.array_contains("__found", _line_key(x)))
    cleaned = joined.withColumn("__kept", F.when(F.col("__found").isNotNull(), kept))
    applies = F.col("__kept").isNotNull()
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines(F.col("text"))))
    counted = (cleaned.withColumn("n_lines", n_lines)
               .withColumn("n_removed", F.when(applies, F.col("n_lines") - F.size("__kept"))
                           .otherwise(0))
               .withColumn("text", F.when(applies, F.array_join("__kept", "\n"))
                           .otherwise(F.col("text"))))
    return counted.drop("__key", "__doc", "__found", "__kept")
