"""Finding secrets in texts: by known patterns, and by how random a string looks.

Two character Markov models give the likelihood of a string: one of random strings, one of ordinary
identifiers and words. A string whose log-likelihood ratio is high enough counts as a secret.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tables import sampled

#: Kinds of spans in the order in which they are listed at one place.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_MIXED = re.compile(r"\d.*[A-Za-z]|[A-Za-z].*\d")
_CODES = np.zeros(128, dtype=np.int64)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))

SPANS = "array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the known patterns as (start, end, kind)."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text)
             if len(m.group(1)) >= 6]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


@dataclass
class RandomnessModel:
    """Log-likelihood ratios, random over ordinary, of first characters and of followers."""

    first: np.ndarray
    follows: np.ndarray

    @classmethod
    def fit(cls, random: list[str], ordinary: list[str], prior: float = 0.5) -> RandomnessModel:
        """Count the characters of labelled strings; ``prior`` is added to every count."""
        logs = []
        for strings in (random, ordinary):
            first = np.full(len(_ALPHABET), prior)
            pairs = np.full((len(_ALPHABET), len(_ALPHABET)), prior)
            for s in strings:
                codes = _CODES[np.frombuffer(s.encode("ascii"), dtype=np.uint8)]
                first[codes[:1]] += 1
                np.add.at(pairs, (codes[:-1], codes[1:]), 1)
            logs.append((np.log(first / first.sum()),
                         np.log(pairs / pairs.sum(axis=1, keepdims=True))))
        return cls(logs[0][0] - logs[1][0], logs[0][1] - logs[1][1])

    def ratio(self, string: str) -> float:
        """Mean log-likelihood ratio of a character."""
        codes = _CODES[np.frombuffer(string.encode("ascii"), dtype=np.uint8)]
        total = self.first[codes[0]] + self.follows[codes[:-1], codes[1:]].sum()
        return float(total) / len(codes)

    def spans(self, text: Column, threshold: float = 0.5) -> Column:
        """All secrets of a text, by place and kind: ``kind``, ``start`` and ``end`` (code points,
        end exclusive). Known patterns always count. Other strings of 16 characters or more with
        both a letter and a digit count as ``random`` if their ratio reaches ``threshold`` and no
        known pattern touches them. A null text has none."""
        model = self

        @F.pandas_udf(SPANS)
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([model.find(t, threshold) for t in texts], dtype=object)

        return find(text)

    def find(self, text: str | None, threshold: float) -> list[dict]:
        """Secrets of one text, as ``spans`` returns them."""
        if not text:
            return []
        found = pattern_spans(text)
        # known spans in order, each with the farthest end so far: the last that starts before a string
        # ends tells whether any touches it
        starts = sorted(s for s, _, _ in found)
        ends = list(accumulate((e for _, e, _ in sorted(found)), max))
        for m in _CANDIDATE.finditer(text):
            a, b = m.span()
            before = bisect_left(starts, b)
            if ((not before or ends[before - 1] <= a) and _MIXED.search(m.group())
                    and self.ratio(m.group()) >= threshold):
                found.append((a, b, "random"))
        found.sort(key=lambda x: (x[0], KINDS.index(x[2])))
        return [{"kind": k, "start": s, "end": e} for s, e, k in found]


def labelled_strings(docs: DataFrame, max_texts: int = 8_000,
                     most: int = 20_000) -> tuple[list[str], list[str]]:
    """Random and ordinary strings, at most ``most`` of each, from ``max_texts`` documents.

    What follows a password or key pattern is labelled random. Words of letters, also joined by
    signs, are labelled ordinary.
    """
    @F.pandas_udf("array<struct<string:string,random:boolean>>")
    def label(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            text = text or ""
            random = {text[s:e] if kind != "assign" else _ASSIGN.match(text, s).group(1)
                      for s, e, kind in pattern_spans(text)}
            ordinary = set(re.findall(r"(?<![^\s])[A-Za-z]+(?:[_/-][A-Za-z]+)*(?![^\s])", text))
            rows.append([{"string": s, "random": True} for s in random
                         if _CANDIDATE.fullmatch(s)]
                        + [{"string": s, "random": False} for s in ordinary if len(s) >= 8])
        return pd.Series(rows, dtype=object)

    strings = (sampled(docs, max_texts).select(F.explode(label("text")).alias("x"))
               .select("x.*").distinct())
    chosen = [strings.where(F.col("random") == kind).orderBy(F.xxhash64("string"), "string")
              .limit(most) for kind in (True, False)]
    return tuple([row["string"] for row in part.select("string").collect()] for part in chosen)
