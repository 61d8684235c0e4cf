"""Clusters of locations with transitively nearby coordinates.

Two locations are linked when their latitudes and their longitudes each differ by at most
``radius`` degrees. Points are bucketed into square cells of side ``radius``: all points of a
cell are linked to each other, so a cell is one node of the graph, and links can only join a
cell to its eight neighbours. A link between two neighbouring cells is decided without
pairing their points:

* side by side (same row or column), the gap between the facing extremes decides it;
* diagonal, a dominance test decides it: a per-slice maximum over thin latitude slices of
  the two cells, plus a running maximum among the points that share a slice.

Connected components of the cell graph are found by iterative minimum-label propagation with
pointer jumping; each round is a join and an aggregate, and the labels are checkpointed so the
lineage stays short however many rounds it takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import province_key
from ..sources.tables import raw_feed
from ..sources.workspace import ensure_checkpoint_dir

_OFFSET = 1 << 20


def _cell_id(row: str, col: str):
    return (F.col(row) + _OFFSET) * (1 << 22) + (F.col(col) + _OFFSET)


def location_points(confirmed: DataFrame) -> DataFrame:
    """Distinct locations with their point: the smallest (lat, long) pair with both
    coordinates present and not both 0. Locations without one are left out."""
    ok = (F.col("lat").isNotNull() & F.col("long").isNotNull() & ~F.isnan("lat")
          & ~F.isnan("long") & ~((F.col("lat") == 0) & (F.col("long") == 0)))
    return (confirmed.filter(ok)
            .groupBy(province_key().alias("province_state"), "country_region")
            .agg(F.min(F.struct("lat", "long")).alias("_p"))
            .select("province_state", "country_region", F.col("_p.lat").alias("lat"),
                    F.col("_p.long").alias("long")))


def _side_links(extremes: DataFrame, d_row: int, d_col: int, low: str, high: str,
                radius: float) -> DataFrame:
    a = extremes.select(F.col("row").alias("ar"), F.col("col").alias("ac"),
                        F.col("cell").alias("src"), F.col(high).alias("a_high"))
    b = extremes.select(F.col("row").alias("br"), F.col("col").alias("bc"),
                        F.col("cell").alias("dst"), F.col(low).alias("b_low"))
    j = a.join(b, (F.col("br") == F.col("ar") + d_row) & (F.col("bc") == F.col("ac") + d_col))
    return j.filter(F.col("b_low") - F.col("a_high") <= radius).select("src", "dst")


def _diagonal_links(points: DataFrame, sign: int, radius: float, buckets: int = 256) -> DataFrame:
    """Links from each cell to its upper neighbour on one diagonal (``sign`` = +1 for up-right,
    -1 for up-left): is there a pair p (lower cell), q (upper cell) with
    q.lat - p.lat <= radius and sign * (q.long - p.long) <= radius?

    With key = p.lat for p and the lowest latitude within ``radius`` of it for q, and x = sign * long, the question is
    whether some p has key >= q's key and x >= q.x - radius. Keys are cut into ``buckets``
    slices of the cell height: the best x of p in every higher slice comes from a per-slice
    maximum table (at most ``buckets`` rows per cell pair), and only points sharing a slice
    are sorted together, so no task holds a whole crowded cell.
    """
    x = F.col("long") * sign
    lower = points.select(
        F.col("cell").alias("src"),
        _cell_id_expr(F.col("row") + 1, F.col("col") + sign).alias("dst"),
        F.col("lat").alias("key"), x.alias("x"), F.lit(0).alias("kind"))
    upper = points.select(
        _cell_id_expr(F.col("row") - 1, F.col("col") - sign).alias("src"),
        F.col("cell").alias("dst"),
        _lowest_within(F.col("lat"), radius).alias("key"), x.alias("x"), F.lit(1).alias("kind"))
    both = lower.unionByName(upper).withColumn(
        "slice", F.floor(F.col("key") * buckets / radius).cast("long"))
    pair = ["src", "dst"]
    slices = (both.groupBy(*pair, "slice")
              .agg(F.max(F.when(F.col("kind") == 0, F.col("x"))).alias("slice_best")))
    higher = F.max("slice_best").over(
        Window.partitionBy(*pair).orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.withColumn("higher_best", higher).drop("slice_best")
    w = (Window.partitionBy(*pair, "slice").orderBy(F.desc("key"), F.asc("kind"))
         .rowsBetween(Window.unboundedPreceding, 0))
    local = F.max(F.when(F.col("kind") == 0, F.col("x"))).over(w)
    q = (both.withColumn("_local", local).filter(F.col("kind") == 1)
         .join(slices, [*pair, "slice"]))
    best = F.greatest(F.col("_local"), F.col("higher_best"))
    return q.filter(F.col("x") - best <= radius).select(*pair).distinct()


def _lowest_within(latitude: Column, radius: float) -> Column:
    """The lowest number whose difference from ``latitude`` comes out as ``radius`` or less.

    ``latitude - radius`` is rounded, so its close neighbours are tried too.
    """
    about = latitude - radius
    step = (F.abs(about) + radius) * 2.0**-54
    near = F.transform(F.sequence(F.lit(-8), F.lit(8)), lambda k: about + k * step)
    return F.array_min(F.filter(near, lambda x: latitude - x <= radius))


def _cell_id_expr(row, col):
    return (row + _OFFSET) * (1 << 22) + (col + _OFFSET)


def components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connected components: ``node, label`` with the smallest node id of each component.

    Labels only ever decrease, so the rounds end; they stop when a round changes no label.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    sym = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    sym = sym.filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    while True:
        # take the smallest label among the node and its neighbours
        offered = (sym.join(labels.withColumnRenamed("node", "src"), "src")
                   .select(F.col("dst").alias("node"), "label"))
        step = (labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")))
        # pointer jumping: adopt the label of the label
        jump = step.select(F.col("node").alias("label"), F.col("label").alias("_ll"))
        new = (step.join(jump, "label", "left")
               .select("node", F.least("label", F.coalesce("_ll", "label")).alias("label"))
               .checkpoint())
        settled = (new.join(labels.withColumnRenamed("label", "_old"), "node")
                   .filter(F.col("label") != F.col("_old")).isEmpty())
        labels = new
        if settled:
            break
    return labels


def location_proximity_clusters(spark: SparkSession, data_dir: str,
                                radius: float = 0.5) -> DataFrame:
    """Clusters of locations of the confirmed feed whose points are transitively within
    ``radius`` degrees in both latitude and longitude (no wrap-around)."""
    pts = location_points(raw_feed(spark, data_dir, "confirmed"))
    cells = (pts.withColumn("row", F.floor(F.col("lat") / radius).cast("long"))
             .withColumn("col", F.floor(F.col("long") / radius).cast("long"))
             .withColumn("cell", _cell_id("row", "col")))
    extremes = cells.groupBy("cell", "row", "col").agg(
        F.min("lat").alias("lat_lo"), F.max("lat").alias("lat_hi"),
        F.min("long").alias("long_lo"), F.max("long").alias("long_hi"))
    edges = (_side_links(extremes, 0, 1, "long_lo", "long_hi", radius)
             .unionByName(_side_links(extremes, 1, 0, "lat_lo", "lat_hi", radius))
             .unionByName(_diagonal_links(cells, 1, radius))
             .unionByName(_diagonal_links(cells, -1, radius)))
    labels = components(edges, extremes.select(F.col("cell").alias("node")))
    # a large cluster is summed up by cell first, and its locations meet the sum by cell
    held = (cells.groupBy("cell").agg(F.min(F.struct("country_region", "province_state")).alias("_first"),
                                      F.count(F.lit(1)).alias("size"))
            .join(labels.withColumnRenamed("node", "cell"), "cell"))
    summary = held.groupBy("label").agg(F.min("_first").alias("_first"), F.sum("size").alias("size"))
    of_cells = held.select("cell", "label").join(summary, "label").drop("label")
    return (cells.join(of_cells, "cell")
            .select("province_state", "country_region", "lat", "long",
                    F.col("_first.country_region").alias("cluster_country"),
                    F.col("_first.province_state").alias("cluster_province"), "size"))


# DuckDB statement of the clusters for small tables: every pair of locations is compared and
# the links are closed transitively with a recursive query.
LOCATION_PROXIMITY_CLUSTERS_SQL = """
WITH RECURSIVE ranked AS (
  SELECT coalesce(province_state, '') AS province_state, country_region, lat, long,
         row_number() OVER (PARTITION BY coalesce(province_state, ''), country_region
                            ORDER BY lat, long) AS rn
  FROM raw_confirmed
  WHERE lat IS NOT NULL AND long IS NOT NULL AND NOT isnan(lat) AND NOT isnan(long)
    AND NOT (lat = 0 AND long = 0)),
pts AS (SELECT province_state, country_region, lat, long, row_number() OVER () AS id
        FROM ranked WHERE rn = 1),
links AS (SELECT a.id AS a, b.id AS b FROM pts a JOIN pts b
          ON abs(a.lat - b.lat) <= 0.5 AND abs(a.long - b.long) <= 0.5),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
member AS (SELECT p.*, (SELECT min(b) FROM reach WHERE reach.a = p.id) AS label FROM pts p),
summary AS (
  SELECT label, first(country_region ORDER BY country_region NULLS FIRST, province_state)
           AS cluster_country,
         first(province_state ORDER BY country_region NULLS FIRST, province_state)
           AS cluster_province,
         COUNT(*)::BIGINT AS size
  FROM member GROUP BY label)
SELECT m.province_state, m.country_region, m.lat, m.long, s.cluster_country, s.cluster_province,
       s.size
FROM member m JOIN summary s ON s.label = m.label
"""
