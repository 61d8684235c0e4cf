"""Similarity join of documents by the Jaccard index of their word shingles, and its components.

Two documents that are similar enough share a shingle among the first few of each, if every
document lists its shingles in one common order. With rare shingles first, few pairs meet there.
Lengths, the places of the shared shingle and the spread of the rest rule out most of those pairs
(length, positional and suffix filter). Each pair left is verified once, on the texts.

Copies come in groups of thousands, in which all pairs would be too many. So equal shingle sets are
joined first. Then, for every shared shingle, each document is compared with a few random neighbours
and with the most typical document, the one that shares most of its own shingles. This links nearly
all of a large group, heavily edited copies included. What remains are the pairs across the
components found so far; those inside a component cannot change it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import stored
from tallyframe.llm.words import Words, mixed, run_hashes, split_words, text_slices

_POSTING = ("doc_id", "n", "at", "parts")
#: Cells in which shingles are counted. The order needs no exact counts, only the same for all.
_CELLS = 1 << 16
#: Parts of a shingle set whose sizes the suffix filter compares, one byte each.
_PARTS = 8
#: Random neighbours per shared shingle that a document is compared with first.
_NEIGHBOURS = 2
#: Bits of the filter that spares most texts the way to a join. It only ever lets too many pass.
_FILTER_BITS = 22


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within the text, and where each text starts.

    A text with fewer than ``length`` words has its whole sequence as its one shingle, a text
    without words has none.
    """
    hashes, first = run_hashes(words, length)
    counts = words.counts()
    owner = np.repeat(np.arange(len(counts)), np.diff(first))
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(length - 1):
            has = counts[short] > k
            whole[has] = mixed(whole[has] + words.hashes[words.first[short[has]] + k]
                               + np.uint64(k + 1))
        hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _cell_counts(texts: DataFrame, length: int) -> np.ndarray:
    """How many documents' shingles fall in each cell, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CELLS, dtype=np.int64)
        for batch in batches:
            column = batch.column(0)
            for a, b in text_slices(column):
                hashes, _ = shingle_sets(split_words(column.slice(a, b - a), lower=True), length)
                total += np.bincount(_cell(hashes), minlength=_CELLS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "n"])

    counted = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(
        F.sum("n").alias("n")).toPandas()
    cells = np.zeros(_CELLS, dtype=np.int64)
    cells[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    return cells


def _least_overlap(a, b, percent: int):
    """Shared shingles that sets of these sizes need."""
    return F.ceil((a + b) * percent / (100 + percent) - 1e-9)


def _signatures(docs: DataFrame, cells: np.ndarray, length: int, percent: int) -> DataFrame:
    """Per document: size, identity and part sizes of its shingle set, and its first shingles."""
    # common cells last: what a cell holds beyond the mean of all is due to repeated shingles
    excess = cells - cells.mean()
    rank = np.where(excess > 4 * np.sqrt(cells.mean() + 1), excess, 0).astype(np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            for a, b in text_slices(column):
                hashes, first = shingle_sets(split_words(column.slice(a, b - a), lower=True),
                                             length)
                n = np.diff(first)
                owner = np.repeat(np.arange(b - a), n)
                order = np.lexsort((hashes, rank[_cell(hashes)], owner))
                place = np.arange(len(hashes)) - np.repeat(first[:-1], n)
                ahead = n - -(-n * percent // 100) + 1
                chosen = order[place < np.repeat(ahead, n)]
                sums = np.concatenate([[0], np.cumsum(mixed(hashes), dtype=np.uint64)])
                part = (hashes & np.uint64(_PARTS - 1)).astype(np.int64)
                sizes = np.bincount(owner * _PARTS + part, minlength=(b - a) * _PARTS)
                parts = np.ascontiguousarray(sizes.reshape(-1, _PARTS).astype(np.uint8))
                ends = np.concatenate([[0], np.cumsum(np.minimum(ahead, n))])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(n),
                    pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
                    pa.array(parts.view(np.int64).ravel()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             pa.array(hashes[chosen].view(np.int64)))],
                    ["doc_id", "n", "content", "parts", "ahead"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n long, content long, parts long, ahead array<long>")


def _sizes_allow(percent: int):
    """Length and suffix filter on the columns ``a_n``, ``a_parts``, ``b_n`` and ``b_parts``."""
    a, b = F.col("a_n"), F.col("b_n")
    byte = lambda name, k: F.shiftright(F.col(name), 8 * k).bitwiseAND(255)
    apart = []
    for k in range(_PARTS):  # sizes are known up to multiples of 256
        gap = F.abs(byte("a_parts", k) - byte("b_parts", k))
        apart.append(F.least(gap, 256 - gap))
    different = reduce(lambda x, y: x + y, apart)
    return ((F.least(a, b) * 100 >= F.greatest(a, b) * percent)
            & (different <= a + b - 2 * _least_overlap(a, b, percent)))


def _places_allow(percent: int):
    """Positional filter: what follows the first shared shingle on either side must suffice."""
    a, b = F.col("a_n"), F.col("b_n")
    return F.least(a - F.col("a_at"), b - F.col("b_at")) >= _least_overlap(a, b, percent)


def _neighbours(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs of postings that share a shingle and stand close in a random order, or of which one is
    the most typical with that shingle; as distinct pairs (a, b) of ids that the filters allow."""
    together = Window.partitionBy("shingle")
    # one order for all shingles: copies that share many of them meet the same few neighbours
    by_chance = together.orderBy(F.xxhash64("doc_id"), "doc_id")
    posting = F.struct(*_POSTING)
    typical = F.max_by(posting, F.struct(F.col("listed") / F.col("n"), "doc_id")).over(together)
    near = F.array(typical, *[F.lag(posting, k).over(by_chance)
                              for k in range(1, _NEIGHBOURS + 1)])
    met = (postings.select(*_POSTING, near.alias("near"))
           .withColumn("other", F.explode("near")).where("other.doc_id <> doc_id")
           .select(*[F.col(c).alias(f"a_{c}") for c in _POSTING],
                   *[F.col(f"other.{c}").alias(f"b_{c}") for c in _POSTING]))
    return (met.where(_sizes_allow(percent) & _places_allow(percent))
            .select(F.least("a_doc_id", "b_doc_id").alias("a"),
                    F.greatest("a_doc_id", "b_doc_id").alias("b")).distinct())


def _across(postings: DataFrame, percent: int) -> DataFrame:
    """All pairs from different groups that may be similar, as distinct pairs (a, b) of ids.

    Shingles outside the first ones of a document can add no more than their number, so the first
    ones must share the rest.
    """
    side = lambda s: postings.select("shingle", *[F.col(c).alias(f"{s}_{c}")
                                                  for c in (*_POSTING, "group")])
    met = (side("a").join(side("b"), "shingle")
           .where((F.col("a_doc_id") < F.col("b_doc_id")) & (F.col("a_group") != F.col("b_group")))
           .where(_sizes_allow(percent) & _places_allow(percent))
           .select("a_doc_id", "b_doc_id", "a_n", "b_n").distinct())
    # a shingle with one group left is in neither list, and no pair across groups shares it
    listed = postings.groupBy("doc_id").agg(F.collect_list("shingle").alias("first"))
    both = (met.join(listed.toDF("a_doc_id", "a_first"), "a_doc_id")
            .join(listed.toDF("b_doc_id", "b_first"), "b_doc_id"))
    later = F.greatest(*[F.ceil(F.col(n) * percent / 100 - 1e-9) - 1 for n in ("a_n", "b_n")])
    need = _least_overlap(F.col("a_n"), F.col("b_n"), percent) - later
    return (both.where(F.size(F.array_intersect("a_first", "b_first")) >= need)
            .select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b")))


def _grouped(postings: DataFrame, found: DataFrame) -> DataFrame:
    """Postings with the component of their document as ``group``, without the shingles that only
    one component has."""
    grouped = stored(postings.join(found, postings["doc_id"] == found["id"], "left")
                     .select("shingle", *_POSTING,
                             F.coalesce("component", "doc_id").alias("group")))
    open_ = (grouped.groupBy("shingle")
             .agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low < high").select("shingle"))
    return stored(grouped.join(open_, "shingle", "left_semi"))


def _texts_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` without most of those that no pair names."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    cell = F.shiftrightunsigned(F.xxhash64("id"), 64 - _FILTER_BITS)
    bits = np.zeros(1 << (_FILTER_BITS - 6), dtype=np.int64)
    bit = F.expr("shiftleft(1L, cast(cell & 63 as int))")
    for word, value in (ids.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6))
                        .agg(F.bit_or(bit)).collect()):
        bits[word] = value
    shared_bits = docs.sparkSession.sparkContext.broadcast(bits.view(np.uint64))

    @F.pandas_udf("boolean")
    def named(cells: pd.Series) -> pd.Series:
        c = cells.to_numpy().astype(np.uint64)
        return pd.Series((shared_bits.value[c >> np.uint64(6)] >> (c & np.uint64(63))) & 1 == 1)

    of_doc = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _FILTER_BITS)
    return docs.where(F.col("doc_id").isNotNull()).where(named(of_doc)).select("doc_id", "text")


def _linked(pairs: DataFrame, docs: DataFrame, percent: int, length: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose texts are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), dtype=bool)
            left, right = batch.column(2), batch.column(3)
            row = 0
            while row < len(batch):
                upto = min(row + 256, len(batch))
                sets = []
                for column in (left, right):
                    words = split_words(column.slice(row, upto - row), lower=True)
                    sets.append(shingle_sets(words, length))
                (x, fx), (y, fy) = sets
                both = np.concatenate([x, y])
                owner = np.concatenate([np.repeat(np.arange(upto - row), np.diff(f))
                                        for f in (fx, fy)])
                order = np.lexsort((both, owner))
                both, owner = both[order], owner[order]
                same = (both[1:] == both[:-1]) & (owner[1:] == owner[:-1])
                shared = np.bincount(owner[1:][same], minlength=upto - row)
                union = np.diff(fx) + np.diff(fy) - shared
                keep[row:upto] = (100 * shared >= percent * union) & (union > 0)
                row = upto
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(keep)), batch.column(1).filter(pa.array(keep))],
                ["a", "b"])

    texts = _texts_of(pairs, docs)
    with_texts = (pairs.join(texts.toDF("a", "a_text"), "a").join(texts.toDF("b", "b_text"), "b")
                  .select("a", "b", "a_text", "b_text"))
    return with_texts.mapInArrow(verify, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id in ``links`` (a, b): columns ``id``, ``component``.

    Each round points every id to the smallest id known near it and then to where that one points,
    until nothing changes; the number of rounds grows with the logarithm of a chain's length.
    """
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(links.select(F.inline(ends)).distinct())
    label = stored(both.groupBy("a").agg(F.min("b").alias("m"))
                   .select(F.col("a").alias("id"), F.least("a", "m").alias("component")))
    while True:
        up = label.select(F.col("id").alias("b"), F.col("component").alias("near"))
        near = both.join(up, "b").groupBy("a").agg(F.min("near").alias("near"))
        # what an id learns also goes to the id that it pointed to
        told = label.join(near, label["id"] == near["a"]).select(
            "id", "component", F.least("component", "near").alias("new"))
        hook = told.groupBy(F.col("component").alias("root")).agg(F.min("new").alias("hook"))
        joined = (told.join(hook, told["id"] == hook["root"], "left")
                  .select("id", "component", F.least("new", "hook").alias("new")))
        jump = joined.select(F.col("id").alias("at"), F.col("new").alias("next"))
        moved = stored(joined.join(jump, joined["new"] == jump["at"], "left")
                       .select("id", "component", F.least("new", "next").alias("new")))
        label = moved.select("id", F.col("new").alias("component"))
        if moved.where(F.col("new") != F.col("component")).isEmpty():
            return label


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard index of at least ``percent`` / 100.

    Compares the distinct runs of ``length`` words, with A-Z in lower case, of whole texts. Returns
    ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ``doc_id`` reachable by links, its
    own included) for each row of ``docs``. A text that is null or has no word has no shingles and
    links with nothing. Rows with one ``doc_id`` count as one document for links. A null
    ``doc_id`` links with nothing and has no component.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cells = _cell_counts(known, length)
    signed = stored(_signatures(known, cells, length, percent))

    # equal sets: the smallest document stands for all of them
    usable = signed.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    stand = usable.groupBy("content", "n").agg(F.min("doc_id").alias("stand"))
    equal = stored(usable.select("doc_id", "content", "n").join(stand, ["content", "n"])
                   .select(F.col("stand").alias("a"), F.col("doc_id").alias("b")).distinct())
    first = usable.join(equal.where("a = b").select(F.col("a").alias("doc_id")), "doc_id",
                        "left_semi")
    listed = first.select("doc_id", F.posexplode("ahead").alias("at", "shingle"))
    together = Window.partitionBy("shingle")
    shared = listed.withColumn("many", F.count("*").over(together)).where("many > 1").drop("many")
    postings = stored(shared.join(signed.select("doc_id", "n", "parts")
                                  .dropDuplicates(["doc_id"]), "doc_id")
                      .select("shingle", *_POSTING, F.count("*").over(
                          Window.partitionBy("doc_id")).alias("listed")))

    tried = stored(_neighbours(postings, percent))
    found = components(_linked(tried, known, percent, length))
    left = stored(_across(_grouped(postings, found), percent)
                  .join(tried, ["a", "b"], "left_anti"))
    more = _linked(left, known, percent, length)

    # a link from each document to the first of its component says as much as the links found
    stars = found.where("component < id").select(F.col("component").alias("a"),
                                                 F.col("id").alias("b"))
    label = components(equal.where("a < b").unionByName(stars).unionByName(more))
    return (signed.select("doc_id", F.col("n").alias("n_shingles"))
            .join(label, signed["doc_id"] == label["id"], "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id")))
