"""Nearest neighbours by inner product, through few stable random projections.

With one more component, the largest inner product becomes the smallest distance. Projected to a few
Gaussian directions, the squared distance of a pair varies as a chi-square variable. A kd-tree over
the projections yields candidates in the order of their projected distance. Each is compared in
full, until a closer one is unlikely to lie so far off in the projection.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import new_folder, stored

_DIRECTIONS = 8
_LEAF = 48
#: Vectors of one tree and queries that search it together.
_TREE_ROWS = 20_000
_QUERY_ROWS = 2_000
#: Vectors that give every query a first bound.
_SAMPLE = 5_000


def chi_square_bound(probability: float, freedom: int = _DIRECTIONS) -> float:
    """Value that a chi-square variable of even ``freedom`` stays under with ``probability``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        tail = math.exp(-middle / 2) * sum((middle / 2)**i / math.factorial(i)
                                           for i in range(freedom // 2))
        low, high = (middle, high) if 1 - tail < probability else (low, middle)
    return high


class ProjectedTree:
    """A kd-tree over projected vectors: leaves of neighbouring points with their bounds."""

    def __init__(self, points: np.ndarray):
        leaves, stack = [], [np.arange(len(points))]
        while stack:
            rows = stack.pop()
            spread = np.ptp(points[rows], axis=0)
            if len(rows) <= _LEAF or not spread.max():
                leaves.append(rows)
                continue
            half = len(rows) // 2
            order = np.argpartition(points[rows, spread.argmax()], half)
            stack += [rows[order[:half]], rows[order[half:]]]
        self.order = np.concatenate(leaves)
        self.ends = np.cumsum([0, *map(len, leaves)])
        self.low = np.array([points[rows].min(axis=0) for rows in leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in leaves])

    def outward(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves by their squared distance from ``query``, and these distances."""
        off = np.maximum(np.maximum(self.low - query, query - self.high), 0)
        distance = (off**2).sum(axis=1)
        order = np.argsort(distance)
        return order, distance[order]


def _search(data: pd.DataFrame, queries: pd.DataFrame, longest: float, count: int,
            probability: float) -> pd.DataFrame:
    columns = ["query_id", "query_row", "vec_id", "score"]
    if not len(data) or not len(queries):
        return pd.DataFrame({c: [] for c in columns})
    vectors, wanted = np.stack(data["vector"]), np.stack(queries["vector"])
    ids = data["vec_id"].to_numpy()
    directions = np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, _DIRECTIONS))
    last = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    tree = ProjectedTree(vectors @ directions[:-1] + np.outer(last, directions[-1]))
    # a query's length does not change which products are largest
    scaled = wanted * (longest / np.sqrt((wanted**2).sum(axis=1)))[:, None]
    # vectors of a leaf lie side by side
    vectors, ids = vectors[tree.order], ids[tree.order]
    bound, out = chi_square_bound(probability), []
    for own, row, floor, query, long, at in zip(queries["vec_id"], queries["row"], queries["floor"],
                                                wanted, scaled, scaled @ directions[:-1]):
        leaves, off = tree.outward(at)
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        length = np.sqrt(query @ query)
        slack = 1e-9 * length * longest
        done, step = 0, 4
        while done < len(leaves):
            least = scores[-1] if len(found) >= count else floor
            if least > -np.inf and off[done] > bound * max(2 * longest**2 - 2 * least * longest / length, 0):
                break
            parts = [slice(tree.ends[k], tree.ends[k + 1]) for k in leaves[done:done + step]]
            near = np.concatenate([vectors[p] for p in parts])
            rough = near @ query
            if len(rough) > count + 1:  # the query itself may be among them
                least = max(least, np.partition(rough, -count - 1)[-count - 1])
            good = np.flatnonzero(rough >= least - slack)
            more = np.concatenate([ids[p] for p in parts])[good]
            good, more = good[more != own], more[more != own]
            found = np.concatenate([found, more])
            scores = np.concatenate([scores, (near[good] * query).sum(axis=1)])
            best = np.lexsort((found, -scores))[:count]
            found, scores = found[best], scores[best]
            done, step = done + step, min(step * 2, 64)
        out.append(pd.DataFrame({"query_id": own, "query_row": row, "vec_id": found, "score": scores}))
    return pd.concat(out)[columns]


def _floors(sample: pd.DataFrame, queries: pd.DataFrame, count: int) -> np.ndarray:
    """A score that each query's nearest reach at least: what they reach within a sample of the rows."""
    if len(sample) <= count:
        return np.full(len(queries), -np.inf)
    scores = np.stack(queries["vector"]) @ np.stack(sample["vector"]).T
    scores[queries["vec_id"].to_numpy()[:, None] == sample["vec_id"].to_numpy()] = -np.inf
    floor = np.partition(scores, -count, axis=1)[:, -count]
    return floor - 1e-9 * np.abs(floor)


def _in_trees(queries: pd.DataFrame, longest: float, count: int, probability: float):
    """A function of batches of vectors that searches a tree of every ``_TREE_ROWS`` of them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= _TREE_ROWS:
                yield _search(pd.concat(held), queries, longest, count, probability)
                held, rows = [], 0
        if rows:
            yield _search(pd.concat(held), queries, longest, count, probability)

    return run


def nearest_by_product(vectors: DataFrame, queries: DataFrame, count: int = 20,
                       probability: float = 0.97) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product with each of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, ties by smaller ``vec_id``. A query does not find rows with its own ``vec_id``. Rows
    whose id or vector is null, or whose vector is zero, of another length than most, or holds a
    null or a non-finite number, take no part. A query that is given twice is answered once. A neighbour is missed with a probability of at most
    one minus ``probability``.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
        return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
                .where("vec_id is not null and vector is not null")
                .withColumn("norm", norm)
                .where("norm > 0 and norm < double('infinity')").where(~F.isnan("norm"))
                .withColumn("size", F.size("vector")))

    data, asked = usable(vectors), usable(queries)
    facts = (data.groupBy("size").agg(F.count("*").alias("n"), F.max("norm").alias("norm"))
             .orderBy(F.desc("n"), "size").first())
    none = vectors.sparkSession.createDataFrame(
        [], "query_id long, rank int, vec_id long, score double")
    if facts is None:
        return none
    data, asked = (rows.where(F.col("size") == facts["size"]) for rows in (data, asked))
    longest = math.sqrt(facts["norm"]) * (1 + 1e-12)

    # of equal vectors, only those with the smallest ids can be among the nearest
    equal = Window.partitionBy(F.xxhash64("vector"), "vec_id").orderBy("vec_id")
    few = Window.partitionBy(F.xxhash64("vector")).orderBy("vec_id")
    data = stored(data.withColumn("place", F.row_number().over(few)).where(F.col("place") <= count + 1)
                  .select("vec_id", "vector"))
    asked = stored(asked.withColumn("place", F.row_number().over(equal)).where("place = 1")
                   .select("vec_id", "vector", F.xxhash64("vector").alias("row")))
    packs = math.ceil(asked.count() / _QUERY_ROWS)
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(_SAMPLE).toPandas()
    folder, schema = new_folder(vectors.sparkSession), "query_id long, query_row long, vec_id long, score double"
    nearest = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    for pack in range(packs):
        wanted = asked.where(F.pmod(F.xxhash64("vec_id", "row"), F.lit(packs)) == pack).toPandas()
        if wanted.empty:
            continue
        wanted["floor"] = _floors(sample, wanted, count)
        found = data.mapInPandas(_in_trees(wanted, longest, count, probability), schema)
        (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
         .select("query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/pack={pack}"))
    if not packs:
        return none
    return vectors.sparkSession.read.schema(none.schema).parquet(folder).select(*none.columns)
