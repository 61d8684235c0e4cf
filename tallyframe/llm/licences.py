"""Licences of web pages: stated on the page, or inherited from the nearest directory above it.

Notices may stand anywhere in the text of a page, so templates of notices are laid over it wherever
one of their telling terms stands, and compared with the words there by the cosine of their TF-IDF
vectors. A page is a licence file if a notice fills its title, or if its URL or title has the name of
one (LICENSE, COPYING) and it states a licence. A licence file speaks for its directory and all below.
Other notices speak for their page alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import joined_with_common_keys, stored

_GNU = [("GPL-1.0", "", "1", "February 1989"), ("GPL-2.0", "", "2", "June 1991"), ("GPL-3.0", "", "3", "29 June 2007"),
        ("LGPL-2.1", "Lesser ", "2.1", "February 1999"), ("LGPL-3.0", "Lesser ", "3", "29 June 2007"),
        ("AGPL-3.0", "Affero ", "3", "19 November 2007")]
_CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                     ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]

#: Notices as authors put them, standard headers, and headings or grants by which the full texts are
#: known, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may "
                     "be used to endorse or promote products derived from this software"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *[(name, text) for name, kind, version, date in _GNU for text in (
        f"This work is licensed under the GNU {kind}General Public License, version {version}",
        f"GNU {kind}General Public License Version {version}, {date}",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        f"the GNU {kind}General Public License as published by the Free Software Foundation, either "
        f"version {version} of the License, or (at your option) any later version")],
    *[(f"CC-{short}-{version}", text) for version in ("2.0", "2.5", "3.0", "4.0")
      for short, full in _CREATIVE_COMMONS for text in (
          f"Licensed under CC {short} {version}",
          f"This work is licensed under a Creative Commons {full} {version} International License",
          f"Creative Commons {full} {version} International")],
]

#: Words that turn a notice into its opposite, within it or up to two words before it.
_DENIALS = ("not", "never", "isn", "aren", "wasn", "weren")

#: Names of licence files, such as LICENSE, LICENCE-MIT.txt and COPYING.LESSER.
_LICENCE_FILE = r"(?i)^(un)?licen[cs]es?([._-].*)?$|^(copying|copyright)([._-].*)?$"


def _terms(text: Column) -> Column:
    """Words and numbers of a text, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def _visible(html: Column) -> Column:
    """The text of a page, without tags, scripts, styles and character references."""
    shown = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(shown, r"<[^>]*>|&#?\w+;", " ")


def _weighted(counted: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    """TF-IDF vectors of length 1 (``key``, ``term``, ``value``) from the ``term`` counts ``n``."""
    valued = (counted.join(weights, "term")
              .withColumn("value", (1 + F.log("n")) * F.col("weight")))
    length = valued.groupBy(key).agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    return valued.join(length, key).select(key, "term", (F.col("value") / F.col("length"))
                                           .alias("value"))


def notices(pages: DataFrame, weights: DataFrame, least_cosine: float) -> DataFrame:
    """Where the ``terms`` of ``pages`` state a licence: their other columns with ``notice`` (the
    words there), ``licence`` and ``cosine``, those of the closest template that reaches
    ``least_cosine``. A notice must have the version numbers of the template, and must not be denied."""
    spark = pages.sparkSession
    templates = spark.createDataFrame([(k, name, text) for k, (name, text) in enumerate(TEMPLATES)],
                                      "template int, licence string, text string")
    count = lambda rows, key, text: (rows.select(key, F.explode(_terms(text)).alias("term"))
                                     .groupBy(key, "term").agg(F.count("*").alias("n")))
    known = stored(_weighted(count(templates, "template", F.col("text")), weights, "template"))
    # A cosine of c takes terms whose squared template values sum to c * c. What remains without the
    # terms in ``telling`` sums to less, so a notice must hold one of them.
    squared = F.col("value") * F.col("value")
    common = Window.partitionBy("template").orderBy("value", "term")
    telling = (known.withColumn("upto", F.sum(squared).over(common))
               .where(F.col("upto") >= least_cosine**2).select("template", "term"))
    squares = known.groupBy("template").agg(
        F.collect_list(F.struct("term", squared.alias("square"))).alias("squares"))
    anchors = stored(templates.select("template", F.size(_terms(F.col("text"))).alias("length"),
                                      F.posexplode(_terms(F.col("text"))).alias("offset", "term"))
                     .join(telling, ["template", "term"]).join(squares, "template"))
    listed = [r["term"] for r in anchors.select("term").distinct().collect()]
    reach = anchors.agg(F.max("length")).first()[0]

    terms = F.col("terms")
    places = F.filter(F.transform(terms, lambda t, i: F.when(t.isin(listed), i)),
                      lambda i: i.isNotNull())
    near = F.transform(places, lambda i: F.struct(
        F.get(terms, i).alias("term"), F.least(i, F.lit(reach - 1)).alias("at"),
        F.slice(terms, F.greatest(i - (reach - 1), F.lit(0)) + 1, 2 * reach - 1).alias("around")))
    others = [c for c in pages.columns if c != "terms"]
    first = F.col("at") - F.col("offset")
    laid = (pages.select(*others, F.explode(near).alias("near")).select(*others, "near.*")
            .join(F.broadcast(anchors), "term")
            .select(*others, "squares", "around", F.greatest(first, F.lit(0)).alias("begin"),
                    F.slice("around", F.greatest(first, F.lit(0)) + 1,
                                                F.col("length") + F.least(first, F.lit(0)))
                    .alias("under")))
    held = F.filter("squares", lambda s: F.array_contains("under", s["term"]))
    enough = F.aggregate(held, F.lit(0.0), lambda total, s: total + s["square"])
    # words before the first and after the last that the template has are not part of the notice
    ours = F.filter(F.transform("under", lambda t, i: F.when(
        F.array_contains(F.transform("squares", lambda s: s["term"]), t), i)),
        lambda i: i.isNotNull())
    notice = F.slice("under", F.array_min("ours") + 1, F.array_max("ours") - F.array_min("ours") + 1)
    begin = F.col("begin") + F.array_min("ours")
    ahead = F.slice("around", F.greatest(begin - 2, F.lit(0)) + 1, F.least(begin, F.lit(2)))
    denied = F.arrays_overlap(F.concat(ahead, notice), F.array(*map(F.lit, _DENIALS)))
    likely = stored(laid.where(enough >= least_cosine**2 - 1e-9).withColumn("ours", ours).where(~denied)
                    .select(*others, F.array_join(notice, " ").alias("notice")).distinct()
                    .withColumn("key", F.xxhash64("notice")))
    distinct = likely.select("key", "notice").dropDuplicates(["key"])
    spaced = lambda text: F.concat(F.lit(" "), text, F.lit(" "))
    numbers = F.regexp_extract_all(F.array_join(_terms(F.col("text")), " "),
                                   F.lit(r"\b\d+(?: \d+)*\b"), F.lit(0))
    same_numbers = F.forall("numbers", lambda n: spaced(F.col("notice")).contains(spaced(n)))
    vectors = _weighted(count(distinct, "key", F.col("notice")), weights, "key")
    cosine = (vectors.withColumnRenamed("value", "own").join(known, "term")
              .groupBy("key", "template").agg(F.sum(F.col("own") * F.col("value")).alias("cosine"))
              .where(F.col("cosine") >= least_cosine)
              .join(templates.select("template", "licence", numbers.alias("numbers")), "template")
              .join(distinct, "key").where(same_numbers)
              .groupBy("key").agg(F.max(F.struct("cosine", "licence")).alias("best")))
    return likely.join(cosine, "key").select(*others, "notice", "best.licence", "best.cosine")


def _fills(notice: Column, title: Column, share: float) -> Column:
    """Whether a notice makes up ``share`` of a title."""
    return F.coalesce(title.contains(notice) & (F.length(notice) >= share * F.length(title)),
                      F.lit(False))


def _closest() -> Column:
    """Aggregate: the notice closest to its template. The BSD licence of two clauses is part of that of
    three, so it does not count beside it."""
    one = F.struct("cosine", "licence")
    other = F.max(F.when(F.col("licence") != "BSD-2-Clause", one))
    return F.when(F.bool_or(F.col("licence") == "BSD-3-Clause"), other).otherwise(F.max(one))


def page_licences(pages: DataFrame, least_cosine: float = 0.8) -> DataFrame:
    """The licence of every page of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``path`` (host and directories, without the file), ``licence``, ``found``
    (``page`` if stated on the page, ``directory`` if inherited, else null with a null licence),
    ``from_path`` (the directory it was inherited from) and ``cosine``. Where a page or a directory
    states several, the closest to its template holds, then the last by name. A page without a valid
    URL inherits nothing, one with a null ``html`` states nothing. Repeated rows each give a row.
    """
    plain = F.split("url", "[?#]")[0]
    url = F.regexp_extract(F.lower(plain), r"^[a-z]+://([^/]+)", 1)
    steps = F.split(F.regexp_extract(plain, r"^[A-Za-z]+://[^/]+/?(.*)$", 1), "/")
    folders = F.slice(steps, 1, F.greatest(F.size(steps) - 1, F.lit(0)))
    path = F.when(url != "", F.array_join(F.concat(F.array(url), folders), "/"))
    # /docs/license/ is a page of /docs that is called license
    file, last = F.element_at(steps, -1), F.get(folders, F.size(folders) - 1)
    as_folder = (file == "") & F.coalesce(last.rlike(_LICENCE_FILE), F.lit(False))
    title = F.trim(F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1))
    located = pages.select("page_id", F.xxhash64("page_id", "url", "html").alias("row"),
                           path.alias("path"), F.array_join(_terms(title), " ").alias("title"),
                           F.when(as_folder, F.regexp_replace(path, "/[^/]*$", ""))
                           .otherwise(path).alias("speaks_for"),
                           F.coalesce(as_folder | file.rlike(_LICENCE_FILE), F.lit(False))
                           .alias("named"),
                           F.coalesce(title.rlike(_LICENCE_FILE), F.lit(False)).alias("headed"),
                           _terms(_visible(F.col("html"))).alias("terms"))

    # how rare a term is among the pages; a term that no page has is the rarest
    total = max(located.count(), 1)
    used = (located.select(F.explode(F.array_distinct("terms")).alias("term"))
           .groupBy("term").agg(F.count("*").alias("pages")))
    own = pages.sparkSession.createDataFrame([(t,) for _, t in TEMPLATES], "text string")
    own = own.select(F.explode(_terms(F.col("text"))).alias("term"), F.lit(0).alias("pages"))
    weights = stored(used.unionByName(own).groupBy("term").agg(F.max("pages").alias("pages"))
                     .select("term", (F.log((total + 1.0) / (F.col("pages") + 1)) + 1)
                             .alias("weight")))

    stated = stored(notices(located.select("row", "speaks_for", "title", "named", "headed", "terms"),
                            weights, least_cosine)
                    .withColumn("for_all", F.col("named") | F.col("headed")
                                | _fills(F.col("notice"), F.col("title"), least_cosine)))
    best = _closest().alias("best")
    by_page = stated.groupBy("row").agg(best).select("row", F.col("best").alias("own"))
    by_path = (stated.where("for_all and speaks_for is not null").groupBy("speaks_for").agg(best)
               .select(F.col("speaks_for").alias("above"), F.col("best").alias("inherited")))

    # every distinct directory looks up its ancestors, the longest with a licence wins
    parts = F.split("path", "/")
    ancestors = F.transform(F.sequence(F.lit(1), F.size(parts)),
                            lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (located.where("path is not null").groupBy("path").agg(F.count("*").alias("n"))
               .withColumn("above", F.explode(ancestors)).join(by_path, "above")
               .groupBy("path", "n").agg(F.max(F.struct(F.length("above").alias("depth"), "above",
                                                   "inherited")).alias("nearest")))
    joined = joined_with_common_keys(
        located.select("page_id", "row", "path").join(by_page, "row", "left"), nearest, "path", "left")
    holds = F.coalesce("own", "nearest.inherited")
    return joined.select(
        "page_id", "path", holds["licence"].alias("licence"),
        F.when(F.col("own").isNotNull(), "page")
        .when(F.col("nearest").isNotNull(), "directory").alias("found"),
        F.when(F.col("own").isNull(), F.col("nearest.above")).alias("from_path"),
        holds["cosine"].alias("cosine"))
