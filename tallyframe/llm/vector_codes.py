"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

The distances of every part to a few fixed pivots are computed once and stored. In each round, the
distance of a pivot to a codebook entry, less that of the pivot to the part, is a lower bound of the
distance between the part and the entry. Entries are tried in the order of these bounds, and left out
once the bound exceeds the best distance found. What is compared in full is compared in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tables import stored
from tallyframe.llm.whole_vectors import lists, matrix, usual_length, whole_vectors

_PIVOTS = 4
#: Squared lengths stay below this, so that squared distances fit in 64 bits.
_SQUARES = 2.0**60


def fixed_pivots(entries: np.ndarray, count: int = _PIVOTS) -> np.ndarray:
    """Up to ``count`` of the entries, each the farthest from those before it."""
    chosen = [entries[0]]
    nearest = distances(entries, chosen[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(entries[nearest.argmax()])
        nearest = np.minimum(nearest, distances(entries, chosen[-1]))
    return np.array(chosen)


def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Distance of each row to ``point``."""
    return np.sqrt((np.square(rows - point)).sum(axis=1).astype(float))


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry to each part, the lower on a tie, and the squared distance."""
    of_entries = np.stack([distances(entries, p) for p in pivots], axis=1)
    bounds = np.abs(to_pivots[:, None, :] - of_entries).max(axis=2)
    order = np.argsort(bounds, axis=1, kind="stable")
    bounds = np.take_along_axis(bounds, order, axis=1)
    bounds = bounds * (1 - 1e-9) - 1e-6  # below the true distance in spite of rounding
    best = np.full(len(parts), np.iinfo(np.int64).max)
    code = np.zeros(len(parts), np.int64)
    rows = np.arange(len(parts))
    for step in range(len(entries)):
        reach = np.sqrt(best[rows].astype(float))
        rows = rows[bounds[rows, step] <= reach]
        if not len(rows):
            break
        entry = order[rows, step]
        off = np.square(parts[rows] - entries[entry]).sum(axis=1)
        closer = (off < best[rows]) | ((off == best[rows]) & (entry < code[rows]))
        best[rows[closer]], code[rows[closer]] = off[closer], entry[closer]
    return code, best


class Codebooks:
    """The entries for each part position, with the pivots that stay as they are."""

    def __init__(self, first: np.ndarray, parts: int):
        """``first`` holds the vectors whose parts are the first entries."""
        self.entries = [np.array(x) for x in np.split(first, parts, axis=1)]
        self.pivots = [fixed_pivots(x) for x in self.entries]

    def pivot_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distances of every part to its pivots, side by side."""
        cut = np.split(vectors, len(self.pivots), axis=1)
        return np.concatenate([np.stack([distances(part, p) for p in pivots], axis=1)
                               for part, pivots in zip(cut, self.pivots)], axis=1)

    def assign(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part position: the parts, their codes, and their squared distances."""
        cut = np.split(matrix(batch["vector"]), len(self.entries), axis=1)
        known = np.split(matrix(batch["to_pivots"], float), len(self.entries), axis=1)
        for part, near, entries, pivots in zip(cut, known, self.entries, self.pivots):
            yield part, *nearest_entries(part, near, entries, pivots)

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position."""
        text = ",".join(str(x) for part in self.entries for x in part.ravel())
        return hashlib.sha256(text.encode()).hexdigest()


def _means(rows: DataFrame, books: Codebooks) -> list:
    """Sum and count of the parts that each entry is nearest to, by component: a table of the size of
    the codebooks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros_like(x) for x in books.entries]
        counts = [np.zeros(len(x), np.int64) for x in books.entries]
        for batch in batches:
            if batch.num_rows:
                for k, (part, code, _) in enumerate(books.assign(batch)):
                    np.add.at(sums[k], code, part)
                    counts[k] += np.bincount(code, minlength=len(counts[k]))
        for k, total in enumerate(sums):
            entry, place = np.indices(total.shape).reshape(2, -1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(total.size, k, np.int32)), pa.array(entry), pa.array(place),
                 pa.array(total.ravel()), pa.array(np.repeat(counts[k], total.shape[1]))],
                names=["part", "entry", "place", "total", "n"])

    return (rows.select("vector", "to_pivots")
            .mapInArrow(add, "part int, entry int, place int, total long, n long")
            .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            .where("n > 0").collect())


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                 scale: int = 4096) -> DataFrame:
    """A code for every vector, and how far the vector is from what the code stands for.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``, which is multiplied by ``scale``, rounded
    down and cut into ``parts`` equal parts. The first codebooks are the parts of the ``entries``
    smallest ``vec_id``, or of all if there are fewer. Each of ``rounds`` moves every entry to the
    mean, rounded down, of the parts nearest to it. Returns ``vec_id``, ``label``, ``code`` (two hex
    digits for each part), ``error`` (squared distances, summed), ``label_error`` (errors of the same
    label, summed; null labels together) and ``codebooks_sha256``.

    Rows without a usable vector take no part, nor do vectors of another length than most. Rows that
    repeat an id, or have none, are coded each by its own vector; ids that are null come last. An
    empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = whole_vectors(vectors, scale, _SQUARES)
    size, count = usual_length(usable)
    if not count:
        return spark.createDataFrame([], "vec_id long, label int, code string, error long, "
                                     "label_error long, codebooks_sha256 string")
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    usable = usable.where(F.size("vector") == size)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    books = Codebooks(np.array([r["vector"] for r in first], dtype=np.int64), parts)

    def add_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = lists(books.pivot_distances(matrix(batch["vector"])))
                yield pa.RecordBatch.from_arrays([*batch.columns, near],
                                                 names=[*batch.schema.names, "to_pivots"])

    label = usable.schema["label"].dataType.simpleString()
    rows = stored(usable.mapInArrow(add_pivots, f"vec_id long, label {label}, vector array<long>, "
                                    "to_pivots array<double>"))
    for _ in range(rounds):
        for r in _means(rows, books):
            books.entries[r["part"]][r["entry"], r["place"]] = r["total"] // r["n"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [(code, off) for _, code, off in books.assign(batch)]
                text = ["".join(f"{c:02x}" for c in codes) for codes in zip(*(c for c, _ in found))]
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["label"], pa.array(text), pa.array(sum(o for _, o in found))],
                    names=["vec_id", "label", "code", "error"])

    coded = stored(rows.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, coded["label"].eqNullSafe(totals["of"]), "left").drop("of")
            .withColumn("codebooks_sha256", F.lit(books.digest())))
