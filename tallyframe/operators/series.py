"""Operators on cumulative counters keyed by (group, subgroup, day).

Every windowed operator takes a ``partition_by`` argument. Windows are always applied to a
table that has already been reduced to at most one row per key and day (a location series or
a country-day aggregate), so a window partition is bounded by the number of days, never by
the size of a location or country in the raw data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import pct, province_key

LOCATION = ("feed", "province_state", "country_region")

#: A location with its place first, for steps that take all feeds of a place together: rows in the order of
#: these columns are also in the order of their places.
PLACE_FIRST = ("province_state", "country_region", "feed")

#: Rows of the feeds in one partition, about, when many of them are dealt out by location.
ROWS_DEALT = 100_000


def _window(partition_by: Sequence[str], order_by: str):
    w = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    return w.orderBy(order_by)


def previous(value: str, partition_by: Sequence[str] = (), order_by: str = "date") -> Column:
    """Value of the previous row in ``order_by`` order (previous row present, not calendar day)."""
    return F.lag(value).over(_window(partition_by, order_by))


def delta(value: str, partition_by: Sequence[str] = (), order_by: str = "date",
          first_is_total: bool = True) -> Column:
    """Change from the previous row.

    With ``first_is_total`` a missing previous value counts as 0, so the first change is the
    whole total; otherwise the first change is NULL.
    """
    prev = previous(value, partition_by, order_by)
    if first_is_total:
        prev = F.coalesce(prev, F.lit(0))
    return F.col(value) - prev


def growth_pct(value: str, partition_by: Sequence[str] = (), order_by: str = "date") -> Column:
    """Percentage change from the previous row; NULL unless the previous value is above 0."""
    prev = previous(value, partition_by, order_by)
    return F.when(prev > 0, pct(F.col(value) - prev, prev))


def trailing(agg: Column, rows: int, partition_by: Sequence[str] = (),
             order_by: str = "date") -> Column:
    """``agg`` over this row and up to ``rows - 1`` preceding rows (rows, not calendar days)."""
    return agg.over(_window(partition_by, order_by).rowsBetween(-(rows - 1), 0))


def align_feeds(confirmed: DataFrame, deaths: DataFrame, recovered: DataFrame) -> DataFrame:
    """Left-join the deaths and recovered feeds onto the confirmed feed.

    Rows match on equal date, equal country and equal province, where a NULL province equals
    the empty string; a NULL date or country never matches. Repeated keys multiply rows and
    rows found only in deaths or recovered are dropped. The province key is computed once, so
    both joins share one partitioning of the confirmed side. It also carries the province through the
    shuffle, where a second copy of each name would take room.

    The feeds are merged in sorted order: their files compress so well that Spark would take a feed
    of millions of rows for a small table and send all of it to every executor.
    """
    keys = ["date", "country_region", "_province_key"]
    c = confirmed.select(
        "date", "country_region", F.col("province_state").isNotNull().alias("_has_province"),
        F.col("lat").alias("latitude"), F.col("long").alias("longitude"),
        F.col("confirmed").cast("long").alias("confirmed_cases"),
        province_key().alias("_province_key"))
    d = deaths.select("date", "country_region", province_key().alias("_province_key"),
                      F.col("deaths").cast("long").alias("death_count"))
    r = recovered.select("date", "country_region", province_key().alias("_province_key"),
                         F.col("recovered").cast("long").alias("recovered_count"))
    return (c.join(d.hint("merge"), keys, "left").join(r.hint("merge"), keys, "left")
            .withColumn("province_state", F.when(F.col("_has_province"), F.col("_province_key")))
            .drop("_province_key", "_has_province"))


def partitions_for(rows: DataFrame) -> tuple[int, ...]:
    """How many partitions to deal the rows of the feeds out to by location: one for about ``ROWS_DEALT``
    rows. Empty, to leave it to Spark, while these are not more than usual.

    Feeds are stored day by day. The more locations share a partition, the further apart lie the rows of
    one, until its names no longer compress in the shuffle. With this number, neither the room that a row
    takes nor the memory of a task grows with the feeds.
    """
    partitions = rows.count() // ROWS_DEALT
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (partitions,) if partitions > usual else ()


def location_series(long_rows: DataFrame, by: Sequence[str] = LOCATION) -> DataFrame:
    """One row per (feed, location, date): the largest non-NULL value among repeated rows.

    A location is ``coalesce(province_state, '')`` with the country exactly as stored. Keys
    with only NULL values are dropped. Output columns: ``feed, province_state, country_region,
    date, value``, with ``province_state`` '' for none.

    Rows are dealt out by place, also across feeds, and sorted once: by the location columns in the order
    of ``by``, then by day, the largest value of a day first. Windows over ``by`` in date order use this
    order again. So a task keeps its rows once, without a table of all days beside them.
    """
    rows = Window.partitionBy(*by).orderBy("date", F.desc("value"))
    day = F.struct("date")
    places = long_rows.select("feed", province_key().alias("province_state"), "country_region", "date", "value")
    return (places.repartition(*partitions_for(places), "province_state", "country_region")
            .filter(F.col("value").isNotNull())
            .withColumn("_repeat", F.lag(day).over(rows).eqNullSafe(day))
            .filter(~F.col("_repeat")).drop("_repeat"))


def with_location_changes(series: DataFrame, by: Sequence[str] = LOCATION) -> DataFrame:
    """Add ``previous_value`` and ``new_value`` (value minus the previous row's, the value
    itself on a location's first row) to a location series sorted ``by`` these columns."""
    prev = previous("value", by)
    return (series.withColumn("previous_value", prev)
            .withColumn("new_value", F.col("value") - F.coalesce("previous_value", F.lit(0))))


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL (a NULL country is a group of its own).

    Spark plans a null-safe equality as an ordinary hash or sort-merge join key. The key
    columns appear once in the result, taken from the left side.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                       for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])
