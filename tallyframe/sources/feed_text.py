"""Landed feed files, stored one text line per row in ``feed_lines``.

A feed file is a wide CSV: the header names ``Province/State``, ``Country/Region``, ``Lat`` and
``Long`` and then one column per day written ``M/D/YY``; each data line is one location. The
lines are split into fields on the executors with one regular expression, and the wide lines are
turned into long cells with a single ``inline`` of the fields zipped with the header's arrays,
so a file of any width costs one narrow stage after a small join with its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import header_day, is_missing_token, is_number_token

ID_COLUMNS = ("Province/State", "Country/Region", "Lat", "Long")

#: Parts of a file that meet its header apart, so that no task of the join gets a whole file.
_FILE_PARTS = 16

# One field after a comma: a double-quoted run (a doubled quote stands for one quote) or
# anything up to the next comma. The line gets a leading comma so every field has one.
# The quantifiers give nothing back, so a field of any length needs no recursion.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def split_fields(line: Column | str) -> Column:
    """Fields of one CSV line, quotes removed (``""`` inside quotes is one quote)."""
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), F.transform(raw, _unquote)).otherwise(raw)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def spread_lines(feed_lines: DataFrame) -> DataFrame:
    """Spread the text lines evenly over all cores before parsing.

    A landed file is a few rows per location, each several kilobytes wide, and one line
    becomes hundreds of cells: the parsing is CPU-bound and the text is small next to what it
    yields. Hash-partitioning the raw lines by (file, line) costs one shuffle of the compact
    text and lets every core parse, however the text table happens to be split into files. The
    number of parts follows ``spark.sql.shuffle.partitions``, which is set to the data's size.
    """
    spark = feed_lines.sparkSession
    n = max(spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    return feed_lines.repartition(n, "file_name", "line_no")


def parsed_lines(feed_lines: DataFrame) -> DataFrame:
    """``file_name, line_no, fields`` for every stored line."""
    return feed_lines.select("file_name", "line_no", split_fields("line").alias("fields"))


def headers(feed_lines: DataFrame) -> DataFrame:
    """One row per file with a header line: ``file_name, header`` (the field array of line 0).
    A file's line numbers are unique, so this is a filter, not an aggregate."""
    return (feed_lines.filter(F.col("line_no") == 0)
            .select("file_name", split_fields("line").alias("header")))


def header_fields(feed_lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """One row per header field: ``file_name, position`` (1-based), ``header``, ``day`` (NULL
    for the identifier columns and for text that is not a real ``M/D/YY`` day)."""
    layouts = file_layouts(feed_lines) if layouts is None else layouts
    zipped = F.arrays_zip(F.col("positions").alias("position"), F.col("header").alias("header"),
                          F.col("day").alias("day"))
    return (layouts.select("file_name", F.inline(zipped))
            .select("file_name", F.col("position").cast("int"), "header", "day"))


def file_layouts(feed_lines: DataFrame) -> DataFrame:
    """One row per file with a header: where its identifier columns are and what each column
    is.

    Columns: ``file_name``, ``width`` (header fields), ``province_pos``, ``country_pos``,
    ``lat_pos``, ``long_pos`` (1-based, 0 if absent), and arrays over all header positions:
    ``positions`` (1..width), ``header`` (the text), ``is_day`` (not an identifier column) and
    ``day`` (the date a day column names, NULL if none).
    """
    h = headers(feed_lines)
    is_day = F.transform("header", lambda c: ~c.isin(*ID_COLUMNS))
    day = F.transform("header", lambda c: F.when(~c.isin(*ID_COLUMNS), header_day(c)))
    return h.select(
        "file_name",
        F.size("header").alias("width"),
        F.array_position("header", "Province/State").cast("int").alias("province_pos"),
        F.array_position("header", "Country/Region").cast("int").alias("country_pos"),
        F.array_position("header", "Lat").cast("int").alias("lat_pos"),
        F.array_position("header", "Long").cast("int").alias("long_pos"),
        F.sequence(F.lit(1), F.size("header")).alias("positions"),
        "header", is_day.alias("is_day"), day.alias("day"))


def _field_at(fields: Column, pos: Column) -> Column:
    """Field at a 1-based position; NULL when the position is 0 or past the end."""
    return F.when(pos > 0, F.get(fields, pos - 1))


def _cell_or_null(c: Column) -> Column:
    return F.when(~is_missing_token(c), c)


def wide_cells(feed_lines: DataFrame, layouts: DataFrame | None = None,
               line_columns=None) -> DataFrame:
    """Every day cell of every data line, as text: one row per (file, line, day column).

    Columns: ``file_name, line_no, province_state, country_region, lat_text, long_text,
    position, header, date, token``. ``province_state`` is the field, NULL when missing;
    ``country_region`` is the field as written (quotes removed, white space kept). ``token`` is
    the cell text, NULL beyond the end of a short line. Cells beyond the header's width are
    ignored.

    Each line's fields are zipped with its file's header arrays and exploded in one
    generator, so no per-cell lambda runs. ``line_columns``, if given, maps the four line
    columns (``province_state, country_region, lat_text, long_text``) to the columns to keep;
    it is applied once per line, before the explode.
    """
    layouts = file_layouts(feed_lines) if layouts is None else layouts
    lines = parsed_lines(spread_lines(feed_lines.filter(F.col("line_no") > 0)))
    part = F.pmod("line_no", F.lit(_FILE_PARTS)).cast("int")
    joined = lines.withColumn("part", part).join(
        layouts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_FILE_PARTS - 1)))),
        ["file_name", "part"])
    fields = F.col("fields")
    ids = {
        "province_state": _cell_or_null(_field_at(fields, F.col("province_pos"))),
        "country_region": _field_at(fields, F.col("country_pos")),
        "lat_text": _field_at(fields, F.col("lat_pos")),
        "long_text": _field_at(fields, F.col("long_pos")),
    }
    kept = line_columns(ids) if line_columns else ids
    per_line = joined.select("file_name", "line_no",
                             *[c.alias(name) for name, c in kept.items()],
                             F.arrays_zip(F.col("positions").alias("position"),
                                          F.col("header").alias("header"),
                                          F.col("is_day").alias("is_day"),
                                          F.col("day").alias("date"),
                                          F.slice(fields, 1, F.col("width")).alias("token"))
                             .alias("_cells"))
    cells = per_line.select("file_name", "line_no", *kept, F.inline("_cells"))
    return (cells.filter(F.col("is_day"))
            .select("file_name", "line_no", *kept, F.col("position").cast("int"), "header",
                    "date", "token"))


def number_or_null(token: Column | str) -> Column:
    """A cell as a double: NULL when missing or not a number."""
    t = F.col(token) if isinstance(token, str) else token
    return F.when(~is_missing_token(t) & is_number_token(t), t.cast("double"))


def count_or_null(token: Column | str) -> Column:
    """A day cell as a whole count: NULL when missing, not a number or out of a long's range.
    Whole numbers keep every digit."""
    t = F.col(token) if isinstance(token, str) else token
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("long")).otherwise(
        number_or_null(t).try_cast("long"))
