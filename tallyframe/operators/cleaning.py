"""Load-time cleaning of long feed rows.

Counts and coordinates are filled, counts are clamped at 0, and country names lose surrounding
white space. The province stays as it is (NULL stays NULL), and coordinates keep their sign.
Each step is a plain column expression, so cleaning runs inside the scan's stage and cleaning
twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import strip_edges


def fill_coordinate(c: Column | str) -> Column:
    """NULL or NaN becomes 0; the sign is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c).cast("double")


def clean_count(c: Column | str) -> Column:
    """NULL becomes 0 and a negative count becomes 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("long")


def clean_long_rows(rows: DataFrame, literal: bool = False) -> DataFrame:
    """Clean rows in the long layout ``feed, province_state, country_region, lat, long, date,
    value``.

    With ``literal`` the cleaning is applied to every column alike, as a fill-everything
    loader does: a missing province becomes the text ``0`` and negative coordinates are
    clamped to 0 like counts. By default the province stays NULL and coordinates keep their
    sign.
    """
    province = F.coalesce("province_state", F.lit("0")) if literal else F.col("province_state")
    return rows.select(
        "feed", province.alias("province_state"),
        strip_edges("country_region").alias("country_region"),
        *[(clamp_coordinate(c) if literal else fill_coordinate(c)).alias(c)
          for c in ("lat", "long")],
        "date", clean_count("value").alias("value"),
    )


def clamp_coordinate(c: Column | str) -> Column:
    """NULL or NaN becomes 0, and so does a negative coordinate."""
    filled = fill_coordinate(c)
    return F.when(filled < 0, F.lit(0.0)).otherwise(filled)
