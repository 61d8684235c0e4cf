"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Every source gets a target number of words. What the target holds in whole copies of the source is
certain. The rest is a sample without replacement: each document gets a random number ``u``, and
documents enter in the order of the odds of ``u`` divided by the odds of their inclusion
probability, until the sample is full. These odds grow with the square root of a document's size, so
that longer documents are likelier to be taken once more. A common factor does not change the order, so
it need not be known. The random numbers come from a hash of the document, and a second run takes the
same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of the order, by which a source is cut into pieces that are counted before any is sorted.
_PARTS = 4096
#: Documents that may be added to each source to bring its sample closer to its size.
_CLOSING = 4


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def pareto_order(odds: Column, seed: int, *identity: Column) -> Column:
    """Place of a row in a Pareto sample, from 0 (enters first) to 1.

    This is ``r / (1 + r)`` for ``r`` the odds of a random number over the ``odds`` of inclusion,
    which keeps the order of ``r``. The random number depends on ``seed`` and ``identity``.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11)
    u = (bits.cast("double") + 0.5) / float(1 << 53)
    return u / (u + (1 - u) * odds)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: float) -> DataFrame:
    """Target of every source: its share by weight of the size of all sources together.

    ``sizes`` has one row per ``source`` with its ``source_size`` and ``usual`` root of a size. Sources in the order of their
    code points, null last, get ``weights``, repeating. No target exceeds ``max_copies`` times its
    source; what is over goes to the others by weight. Adds ``target``.

    A source is at its limit if the common level, at which each gets its weight times the level,
    lies above its limit over its weight. In the order of that ratio, these come first.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_ratio = Window.orderBy("ratio", F.col("source").isNull(), F.col("source"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    listed = F.array(*[F.lit(float(w)) for w in weights])
    total = F.sum("source_size").over(everything)
    left = F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("place", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.get(listed, F.col("place") % len(weights)))
            .withColumn("most", F.col("source_size") * float(max_copies))
            .withColumn("ratio", F.col("most") / F.col("weight"))
            .withColumn("total", total)
            .withColumn("level", left / weight_left)
            .withColumn("free_level", F.max(F.when(F.col("level") < F.col("ratio"),
                                                   F.col("level"))).over(everything))
            .withColumn("target", F.when(F.col("level") >= F.col("ratio"), F.col("most"))
                        .otherwise(F.least("most", F.col("weight") * F.col("free_level"))))
            .select("source", "source_size", "usual", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1),
                max_copies: int = 3, seed: int = 0) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words of the text), ``source_size``, ``target`` (of
    the source), ``copies`` and ``taken`` (``copies * size``), one row per row of ``docs``. A
    document is taken whole, ``max_copies`` times at most. Texts that are null or have no words
    have size 0 and take part like the others. A null source is a source of its own. Rows that
    repeat in full are taken alike. Another ``seed`` gives another sample.
    """
    sized = stored(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"),
                               F.xxhash64("doc_id", "text").alias("tie")))
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                               F.avg(F.sqrt("size")).alias("usual")))
    targets = stored(
        source_targets(sizes, weights, max_copies)
        .withColumn("factor", F.when(F.col("source_size") > 0, F.col("target")
                                     / F.col("source_size")).otherwise(1.0))
        .withColumn("certain", F.floor(F.col("factor") + 1e-9))
        .withColumn("share", F.greatest(F.col("factor") - F.col("certain"), F.lit(0.0)))
        .withColumn("wanted", F.col("share") * F.col("source_size")))
    odds = F.when(F.col("usual") > 0, F.sqrt("size") / F.col("usual")).otherwise(1.0)
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    ranked = (sized.join(targets.withColumnRenamed("source", "s"),
                         sized["source"].eqNullSafe(F.col("s")))
              .drop("s").withColumn("place", pareto_order(odds, seed, F.col("tie")))
              .withColumn("part", F.least(F.floor(F.col("place") * _PARTS), F.lit(_PARTS - 1))))
    ranked = stored(ranked)

    # words before each part of a source; only the part in which the sample fills up is sorted
    earlier = (Window.partitionBy("source").orderBy("part")
               .rowsBetween(Window.unboundedPreceding, -1))
    parts = (ranked.groupBy("source", "part").agg(F.sum("size").alias("words"),
                                                  F.first("wanted").alias("wanted"))
             .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))))
    # a source that needs no sample has none to sort
    last = (parts.where((F.col("wanted") > 0) & (F.col("before") <= F.col("wanted"))
                        & (F.col("before") + F.col("words") > F.col("wanted")))
            .select(F.col("source").alias("s"), F.col("part").alias("last"), "before"))
    placed = ranked.join(last, ranked["source"].eqNullSafe(last["s"]), "left").drop("s")
    order = Window.partitionBy("source", "part").orderBy("place", "tie", "size")
    within = (placed.where(F.col("part") == F.col("last"))
              .withColumn("upto", F.col("before") + F.sum("size").over(
                  order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("sampled", F.col("upto") <= F.col("wanted")))
    outside = (placed.where(F.col("last").isNull() | (F.col("part") != F.col("last")))
               .withColumn("upto", F.lit(None).cast("long"))
               .withColumn("sampled", (F.col("share") > 0)
                           & (F.col("last").isNull() | (F.col("part") < F.col("last")))))
    sample = stored(outside.unionByName(within).drop("last", "before", "upto", "part"))

    # the document at the edge is left out, so what is still missing goes to the closest fits
    state = (sample.groupBy("source").agg(
        (F.first("wanted") - F.sum(F.when(F.col("sampled"), F.col("size")).otherwise(0)))
        .alias("missing")))
    added = None
    free = sample.where(~F.col("sampled") & (F.col("share") > 0) & (F.col("size") > 0))
    for _ in range(_CLOSING):
        left = free if added is None else free.join(
            added.select("source", "tie"),
            same_source(free, added) & (free["tie"] == added["tie"]), "left_anti")
        open_ = state.where(F.col("missing") > 0).withColumnRenamed("source", "s")
        fit = F.abs(F.col("missing") - F.col("size"))
        picked = (left.join(open_, left["source"].eqNullSafe(open_["s"]))
                  .where(fit < F.col("missing"))
                  .groupBy("source").agg(F.min(F.struct(fit.alias("fit"), "tie", "size"))
                                         .alias("best"))
                  .select("source", "best.tie", "best.size"))
        picked = stored(picked)
        added = picked if added is None else stored(added.unionByName(picked))
        gone = picked.select(F.col("source").alias("s"), F.col("size").alias("gone"))
        state = stored(state.join(gone, state["source"].eqNullSafe(gone["s"]), "left")
                       .select("source", (F.col("missing") - F.coalesce("gone", F.lit(0)))
                               .alias("missing")))
    extra = added.select(F.col("source").alias("s"), F.col("tie").alias("t"))
    closed = sample.join(extra, sample["source"].eqNullSafe(extra["s"])
                         & (sample["tie"] == extra["t"]), "left")
    copies = (F.col("certain") + (F.col("sampled") | F.col("t").isNotNull()).cast("long"))
    return closed.select("doc_id", "source", "size", "source_size", "target",
                         copies.alias("copies"), (copies * F.col("size")).alias("taken"))
