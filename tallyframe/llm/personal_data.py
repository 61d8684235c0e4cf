"""Finding personal data: by patterns, and by the words before it.

Mail and network addresses, card numbers and phone numbers have known forms. The other strings with
several digits or an at sign may be identifiers too. The words that stand before the known ones tell:
each pair of words before an identifier is a context. Contexts and strings form a graph. In turns, a
context is trusted for a kind by the share of its strings that are of that kind, and a string by the
mean trust in its other contexts. Strings after well trusted contexts are reported as ``context``.

Everything is built-in column functions, joins and grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import stored

#: Kinds of spans in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "context")
_LOCAL = r"[A-Za-z0-9._%+-]"
_DOMAIN = r"[A-Za-z0-9-]"
# A match starts where its run of characters does, or where the last match ended. Quantifiers that
# give nothing back keep the time in proportion to the text.
_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_DOMAIN}++(?:\.{_DOMAIN}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # a word with five digits or an at sign
    "context": r"(?<!\S)(?=(?:[^\s0-9]*+[0-9]){5}|[^\s@]++@[^\s@])\S++",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EDGES = r"^[^A-Za-z0-9+]++|[^A-Za-z0-9]++$"
#: Characters before a match in which its context is looked for.
_REACH = 80


def _valid(kind: str, found: Column) -> Column:
    """Whether a match of a pattern is of its kind."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    size = F.length(digits)
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(size.between(16, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return size.between(8, 15)
    return F.lit(True)


def _matches(text: Column, kind: str) -> Column:
    """All matches of a pattern, each with the text before it and how long that is."""
    found = F.regexp_extract_all(text, F.lit(_PATTERNS[kind]), F.lit(0))
    between = F.split(text, _PATTERNS[kind], -1)
    listed = F.transform(F.arrays_zip(found.alias("found"), between.alias("gap")), lambda m: F.struct(
        m["found"].alias("found"), F.length(m["gap"]).alias("gap"),
        F.right(m["gap"], F.lit(_REACH)).alias("before")))
    return F.when(F.size(found) > 0, F.slice(listed, 1, F.size(found)))


def _places(texts: DataFrame) -> DataFrame:
    """Every valid match: ``row``, ``kind`` (its number), ``start``, ``end``, ``found``, ``before``."""
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(kind).alias("matches"))
                      for k, kind in enumerate(KINDS)])
    each = (texts.select("row", F.inline(kinds)).where("matches is not null")
            .select("row", "kind", F.posexplode("matches").alias("at", "m")).select("row", "kind", "at", "m.*"))
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    size = F.length("found")
    end = F.sum(F.col("gap") + size).over(so_far)
    # signs around a word are not part of an identifier
    cut = lambda side: F.when(F.col("kind") == len(KINDS) - 1,
                              F.length(F.regexp_extract("found", side, 0))).otherwise(0)
    valid = F.lit(False)
    for k, kind in enumerate(KINDS):
        valid = F.when(F.col("kind") == k, _valid(kind, F.col("found"))).otherwise(valid)
    left, right = cut(_EDGES.split("|")[0]), cut(_EDGES.split("|")[1])
    return (each.withColumn("end", end).where(valid)
            .select("row", "kind", (F.col("end") - size + left).alias("start"),
                    (F.col("end") - right).alias("end"),
                    F.regexp_replace("found", _EDGES, "").alias("found"), "before")
            .where("start < end"))


def _apart(places: DataFrame) -> DataFrame:
    """``places`` without the words that a span of a known form touches."""
    known = F.col("kind") < len(KINDS) - 1
    # spans that start earlier reach to ``reached``; those that start later begin at ``next``
    forward = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    backward = (Window.partitionBy("row").orderBy(F.desc("start"))
                .rangeBetween(Window.unboundedPreceding, 0))
    return (places.withColumn("reached", F.max(F.when(known, F.col("end"))).over(forward))
            .withColumn("next", F.min(F.when(known, F.col("start"))).over(backward))
            .where(known | ((F.coalesce("reached", F.lit(0)) <= F.col("start"))
                            & (F.col("next").isNull() | (F.col("next") >= F.col("end")))))
            .drop("reached", "next"))


def trusted_contexts(edges: DataFrame, min_seeds: int = 3, trust: float = 0.8,
                     rounds: int = 4) -> DataFrame:
    """Contexts whose strings are of one kind: ``context``, ``kind`` and ``trust``.

    ``edges`` has ``context``, ``string`` and ``kind``, the number of a known kind or null, and each
    pair once. Contexts with fewer than ``min_seeds`` strings of a known kind are left out. What a
    string of a known kind is stays fixed.
    """
    seeds = (edges.where("kind is not null").groupBy("context", "kind").agg(F.count("*").alias("seeds"))
             .where(F.col("seeds") >= min_seeds))
    size = edges.groupBy("context").agg(F.count("*").alias("size"))
    start = stored(seeds.join(size, "context").withColumn("trust", F.col("seeds") / F.col("size")))
    # a string says something about a context only through the other contexts that it has
    open_ = edges.where("kind is null").join(start.select("context").distinct(), "context", "left_semi")
    degree = open_.groupBy("string").agg(F.count("*").alias("degree")).where("degree > 1")
    open_ = stored(open_.select("context", "string").join(degree, "string"))
    now = start
    for _ in range(rounds):
        trusted = open_.join(now.select("context", "kind", "trust"), "context")
        total = trusted.groupBy("string", "kind").agg(F.sum("trust").alias("total"))
        others = (F.col("total") - F.col("trust")) / (F.col("degree") - 1)
        gained = (trusted.join(total, ["string", "kind"]).groupBy("context", "kind")
                  .agg(F.sum(others).alias("gained")))
        now = stored(start.join(gained, ["context", "kind"], "left").select(
            "context", "kind", "seeds", "size",
            ((F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("size")).alias("trust")))
    return now.where(F.col("trust") >= trust).select("context", "kind", "trust")


def personal_data(docs: DataFrame, min_seeds: int = 3, trust: float = 0.8,
                  rounds: int = 4) -> DataFrame:
    """The personal data in every text: ``doc_id`` and ``found``, a list of structs of ``kind``,
    ``start`` and ``end`` by kind and place (code points, end exclusive).

    The kinds are those of ``KINDS``. ``context`` marks strings of no known form that follow two words
    after which at least ``min_seeds`` different identifiers of one kind, and few other strings, stand
    in the corpus. See ``trusted_contexts`` for the parameters. A null or empty text has nothing. Each
    row gives a row, repeated and null ids included; copies of a text count once as evidence.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                               *[_matches(text, kind).alias(kind) for kind in KINDS]))
    words = F.regexp_extract(F.lower("before"), r"(\S+)\s+(\S+)\s*$", 0)
    places = stored(_apart(_places(texts)).select(
        "row", "kind", "start", "end", F.xxhash64(F.lower("found")).alias("string"),
        F.when(words != "", F.xxhash64(F.trim(F.regexp_replace(words, r"\s+", " ")))).alias("context")))
    known = F.col("kind") < len(KINDS) - 1
    edges = stored(places.where("context is not null").groupBy("context", "string")
                   .agg(F.min(F.when(known, F.col("kind"))).alias("kind")))
    contexts = trusted_contexts(edges, min_seeds, trust, rounds).select("context").distinct()
    spans = (places.where(known).select("row", "kind", "start", "end")
             .unionByName(places.where(~known).join(contexts, "context", "left_semi")
                          .select("row", "kind", "start", "end"))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end")))
                                 .alias("spans")))
    names = F.array(*[F.lit(k) for k in KINDS])
    named = F.transform(F.coalesce("spans", F.array().cast("array<struct<kind:int,start:long,end:long>>")),
                        lambda s: F.struct(F.get(names, s["kind"]).alias("kind"),
                                           s["start"].alias("start"), s["end"].alias("end")))
    return (texts.select("row", "doc_id").join(spans, "row", "left")
            .select("doc_id", named.alias("found")))
