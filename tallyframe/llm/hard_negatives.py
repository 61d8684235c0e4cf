"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

The angles of every row to a few reference directions are stored with it. By the triangle inequality
they bound the angle, and so the cosine, between an anchor and a row. Times the norms, and widened by
more than any rounding, this gives bounds of the score. Rows that lie at similar angles are stored
together. A block of them is scored, in whole numbers, only if its bounds overlap a range of scores
that an anchor still needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import new_folder, stored
from tallyframe.llm.whole_vectors import lists, matrix, usual_length, whole_vectors

_DIRECTIONS = 12
_SAMPLE = 2_000
_BLOCK = 512
_TASK_ROWS = 50_000
_LAST_ID = np.iinfo(np.int64).max
#: Squared lengths stay below this, so that every product is exact as a double.
_SQUARES = 2.0**52
_FOUND = "anchor long, positive int, vec_id long, score long"


def spread_directions(sample: np.ndarray, count: int = _DIRECTIONS) -> np.ndarray:
    """Unit vectors of ``sample`` rows that point far from each other: each is the row with the
    smallest largest cosine to those before it."""
    unit = sample / np.linalg.norm(sample, axis=1)[:, None]
    chosen = [unit[0]]
    nearest = unit @ unit[0]
    while len(chosen) < min(count, len(unit)):
        chosen.append(unit[nearest.argmin()])
        nearest = np.maximum(nearest, unit @ chosen[-1])
    return np.array(chosen)


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of every vector to every direction; a zero vector counts as at right angles."""
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)
    return np.arccos(np.clip(vectors @ directions.T / norms[:, None], -1, 1))


def score_bounds(anchor_norms: np.ndarray, anchor_angles: np.ndarray, norms: np.ndarray,
                 angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each anchor can have with any row of a block."""
    low, high = angles.min(axis=0), angles.max(axis=0)
    nearest = np.maximum(np.maximum(anchor_angles - high, low - anchor_angles), 0).max(axis=1)
    farthest = np.minimum(anchor_angles + high, 2 * np.pi - anchor_angles - low).min(axis=1)
    up, down = np.cos(nearest), np.cos(np.minimum(farthest, np.pi))
    short, long = norms.min(), norms.max()
    slack = 1e-5 * long + 1e-5
    return (anchor_norms * (np.where(down > 0, short, long) * down - slack) - 1,
            anchor_norms * (np.where(up > 0, long, short) * up + slack) + 1)


class FirstRows:
    """The first ``count`` rows by score, then by smaller id, for each of several lists."""

    def __init__(self, lists: int, count: int):
        self.count = count
        self.floor = np.full(lists, -np.inf)
        self.last = np.full(lists, _LAST_ID)
        self.held = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))

    def offer(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take what is better from ``scores``, with a row for each of ``lists`` and a column for
        each id; minus infinity marks what a list may not take."""
        floor, last = self.floor[lists], self.last[lists]
        if scores.shape[1] > self.count:
            least = np.partition(scores, -self.count, axis=1)[:, -self.count]
            last = np.where(least > floor, _LAST_ID, last)
            floor = np.maximum(floor, least)
        better = (scores > floor[:, None]) | ((scores == floor[:, None]) & (ids < last[:, None]))
        row, column = np.nonzero(better & (scores > -np.inf))
        if not len(row):
            return
        new = (lists[row], scores[row, column], ids[column])
        of, score, id_ = (np.concatenate(pair) for pair in zip(self.held, new))
        order = np.lexsort((id_, -score, of))
        of, score, id_ = of[order], score[order], id_[order]
        start = np.searchsorted(of, of)
        place = np.arange(len(of)) - start
        full = place == self.count - 1
        self.floor[of[full]], self.last[of[full]] = score[full], id_[full]
        self.held = tuple(x[place < self.count] for x in (of, score, id_))


def _search(anchors: dict, count: int, same: bool, low: np.ndarray, high: np.ndarray):
    """A function of Arrow batches that finds each anchor's first ``count`` rows, of its own label or
    of others, within each of its ranges of scores: ``low`` and ``high`` have a column for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [FirstRows(len(low), count) for _ in range(low.shape[1])]
        for batch in batches:
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            vectors, angles = matrix(batch["vector"], np.float64), matrix(batch["angles"], float)
            for at in range(0, len(ids), _BLOCK):
                part = slice(at, at + _BLOCK)
                one = labels[part].min() == labels[part].max()
                least, most = score_bounds(
                    anchors["norm"], anchors["angles"],
                    np.linalg.norm(vectors[part], axis=1), angles[part])
                open_ = np.stack([(most >= np.maximum(low[:, k], b.floor)) & (least <= high[:, k])
                                  for k, b in enumerate(best)], axis=1)
                if one:
                    open_ &= ((anchors["label"] == labels[at]) == same)[:, None]
                rows = np.nonzero(open_.any(axis=1))[0]
                if not len(rows):
                    continue
                scores = anchors["vector"][rows] @ vectors[part].T
                fits = (((anchors["label"][rows, None] == labels[part]) == same)
                        & (anchors["vec_id"][rows, None] != ids[part]))
                for k, b in enumerate(best):
                    use = open_[rows, k]
                    inside = (fits[use] & (scores[use] >= low[rows[use], k, None])
                              & (scores[use] <= high[rows[use], k, None]))
                    b.offer(rows[use], np.where(inside, scores[use], -np.inf), ids[part])
        for k, b in enumerate(best):
            of, score, id_ = b.held
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors["vec_id"][of]), pa.array(np.full(len(of), k, np.int32)),
                 pa.array(id_), pa.array(score.astype(np.int64))],
                names=["anchor", "positive", "vec_id", "score"])

    return run


def _first(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _stored_by_angle(rows: DataFrame, count: int) -> DataFrame:
    """The rows with their angles, written so that rows of one label at similar angles lie
    together."""
    spark = rows.sparkSession
    sample = (rows.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("vec_id"), "vec_id")
              .select("vector").limit(_SAMPLE).toPandas())
    if sample.empty:
        width = rows.select(F.max(F.size("vector"))).first()[0]
        directions = np.eye(1, width)
    else:
        directions = spread_directions(np.stack(sample["vector"]).astype(float))

    def add_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"], float)
            angles = angles_to(vectors, directions)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, lists(angles),
                 pa.array(angles.argmin(axis=1).astype(np.int32)), pa.array(angles.min(axis=1))],
                names=[*batch.schema.names, "angles", "nearest", "angle"])

    schema = "vec_id long, label long, vector array<long>, angles array<double>, nearest int, angle double"
    parts = min(math.ceil(max(count, 1) / _TASK_ROWS),
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["label", "nearest", "angle", "vec_id"]
    return stored(rows.mapInArrow(add_angles, schema).repartitionByRange(parts, *order)
                  .sortWithinPartitions(*order).drop("nearest", "angle"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256,
                   together: int = 4_000) -> DataFrame:
    """For each anchor and each of its positives, the highest scoring rows of other labels.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on
    ``vec_id``. The score of a row is its inner product with the anchor after both are multiplied by
    ``scale`` and rounded down. An anchor's positives are its first rows of the same label. Its
    negatives score from ``percent[0]`` to ``percent[1]`` hundredths of the positive. Higher scores
    come first, then smaller ids. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a usable vector take no part, nor do vectors of another length
    than most. A row never meets its own id. Rows that repeat an id are candidates of their own; as
    an anchor, the first of them by label and vector counts. An empty table gives no rows.

    ``together`` anchors search the stored rows at once, and only they are sent to the tasks.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, "
                                  "negative_id long, positive_score long, negative_score long")
    usable = (whole_vectors(vectors.where("vec_id is not null and label is not null"), scale,
                            _SQUARES)
              .withColumn("label", F.col("label").cast("long")))
    size, count = usual_length(usable)
    if not count:
        return empty
    rows = _stored_by_angle(usable.where(F.size("vector") == size), count)
    asked = rows.where(is_anchor)
    packs = math.ceil(asked.count() / together)
    folder = new_folder(spark)
    for pack in range(packs):
        chosen = (asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(packs)) == pack).toPandas()
                  .assign(whole=lambda x: x["vector"].map(tuple))
                  .sort_values(["vec_id", "label", "whole"])
                  .drop_duplicates("vec_id"))
        if len(chosen):
            (_search_pack(rows, chosen, positives, negatives, percent)
             .write.parquet(f"{folder}/pack={pack}"))
    if not packs:
        return empty
    return spark.read.schema(empty.schema).parquet(folder).select(*empty.columns)


def _search_pack(rows: DataFrame, chosen: pd.DataFrame, positives: int, negatives: int,
                 percent: tuple[int, int]) -> DataFrame:
    """Search ``rows`` for some anchors."""
    whole = np.stack(chosen["vector"]).astype(float)
    anchors = {"vec_id": chosen["vec_id"].to_numpy(), "label": chosen["label"].to_numpy(),
               "vector": whole, "norm": np.linalg.norm(whole, axis=1),
               "angles": np.stack(chosen["angles"])}
    n = len(chosen)
    anywhere = np.full((n, 1), np.inf)
    near = _first(rows.mapInArrow(_search(anchors, positives, True, -anywhere, anywhere), _FOUND),
                  positives).toPandas()
    low, high = np.full((n, positives), np.inf), np.full((n, positives), -np.inf)
    at = np.searchsorted(anchors["vec_id"], near["anchor"])
    score = near["score"].to_numpy()
    low[at, near["rank"] - 1] = -(-percent[0] * score // 100)
    high[at, near["rank"] - 1] = percent[1] * score // 100
    far = _first(rows.mapInArrow(_search(anchors, negatives, False, low, high), _FOUND), negatives)
    of = rows.sparkSession.createDataFrame(
        pd.DataFrame({"anchor": near["anchor"], "positive": near["rank"] - 1,
                      "positive_id": near["vec_id"], "positive_score": near["score"]}),
        "anchor long, positive int, positive_id long, positive_score long")
    return far.join(of, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank",
        F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
