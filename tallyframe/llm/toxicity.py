"""Toxicity of texts: gradient-boosted trees over dense features, with calibrated scores.

Labelled texts teach which words and word beginnings mark toxic texts. The features of a text are
the density of such words, how often they cluster or follow a word that addresses someone, and its
rates of capitals, punctuation and disguised spellings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.boosted_trees import BoostedTrees, IsotonicCalibration

#: Letters that digits and signs stand for in disguised words.
_DISGUISES = str.maketrans("013457@$!|", "oieastasil")
#: Words that address a person, in English, German, French and Spanish.
_SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer sie tu te toi ton ta tes "
    "vous votre vos tú ti tus usted ustedes vosotros vuestra vuestro".split())
_NO_LETTER = re.compile(r"[\W\d_]+")
_EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?[]^_`{|}~«»“”„’…"
#: Lengths of the word beginnings that may join the lexicon.
_BEGINNINGS = (4, 5, 6, 7)
#: Parts of the examples; each is described by a lexicon learned from the others.
_FOLDS = 4
#: Words in which hits count as one cluster.
_CLUSTER = 50
#: Distinct words whose meaning a task keeps at hand.
_REMEMBERED = 400_000
_PUNCTUATION, _MARKS = np.zeros(256), np.zeros(256)
_PUNCTUATION[[33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 45, 46, 47, 58, 59, 63, 64]] = 1
_MARKS[[33, 63]] = 1


def plain_word(word: str) -> str:
    """A lower-case word without signs, with letters in place of what disguises them."""
    bare = word.strip(_EDGES)
    if bare.isalpha():
        return bare
    if not any(c.isalpha() for c in bare):
        return ""
    return _NO_LETTER.sub("", bare.translate(_DISGUISES))


def _units(word: str) -> Iterator[str]:
    yield word
    for n in _BEGINNINGS:
        if len(word) > n:
            yield word[:n] + "*"


class _Words(dict):
    """What words say: bit 0 strong lexicon, 1 weak lexicon, 2 addresses someone, 3 disguised."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        plain = plain_word(word)
        weight = max((self.lexicon.get(u, 0.0) for u in _units(plain)), default=0.0)
        value = (int(weight >= 3) + 2 * int(weight > 0) + 4 * (plain in _SECOND_PERSON)
                 + 8 * (plain != "" and plain != word.strip(_EDGES)))
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = value
        return value


def features(texts: pa.Array | pd.Series, words: _Words) -> np.ndarray:
    """Dense features of every text; a null counts as empty."""
    out = np.zeros((len(texts), 12))
    for i, text in enumerate(texts):
        text = text.as_py() if isinstance(text, pa.Scalar) else text
        if not text:
            continue
        said = np.fromiter(map(words.__getitem__, text.lower().split()), dtype=np.uint8)
        count = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8),
                            minlength=256)
        letters = max(count[65:91].sum() + count[97:123].sum(), 1)
        n, size = max(len(said), 1), count.sum()
        strong, weak = np.flatnonzero(said & 1), np.flatnonzero(said & 2)
        out[i, :4] = len(strong), len(strong) / n, len(weak), len(weak) / n
        for column, hits in ((4, strong), (5, weak)):
            if len(hits):
                ends = np.searchsorted(hits, hits + _CLUSTER)
                out[i, column] = (ends - np.arange(len(hits))).max()
        address = np.flatnonzero(said & 4)
        if len(weak) and len(address):
            gap = np.searchsorted(address, weak)
            near = np.minimum(np.abs(weak - address[np.minimum(gap, len(address) - 1)]),
                              np.abs(weak - address[np.maximum(gap - 1, 0)]))
            out[i, 6] = (near <= 4).sum() / n
        out[i, 7] = count[65:91].sum() / letters
        out[i, 8] = count @ _PUNCTUATION / size
        out[i, 9] = count @ _MARKS / size
        out[i, 10] = np.count_nonzero(said & 8) / n
        out[i, 11] = np.log1p(len(said))
    return out


@dataclass
class ToxicityModel:
    """A fitted scorer: word weights, trees and calibration."""

    lexicon: dict[str, float]
    trees: BoostedTrees
    calibration: IsotonicCalibration

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic. Whole texts count; null and empty ones get the score
        of a text without any sign of toxicity."""
        session_model = self

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            words = _Words(session_model.lexicon)
            for batch in batches:
                x = features(batch, words)
                yield pd.Series(session_model.calibration(session_model.trees.score(x)))

        return scores(text)


def learn_lexicons(examples: DataFrame, most: int = 5000,
                   least_texts: int = 4) -> list[dict[str, float]]:
    """Log-odds weights of the words and word beginnings that mark class 1.

    ``examples`` has ``text``, ``label`` and ``fold`` (0 to ``_FOLDS`` - 1). Returns one lexicon for
    each fold, learned from the other folds, and last the one learned from all. Each has the
    ``most`` clearest entries at most, which stand in ``least_texts`` texts of class 1 or more.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text, *where in zip(*(c.to_pylist() for c in batch.columns)):
                plain = {plain_word(w) for w in set((text or "").lower().split())}
                units = {u for w in plain if w for u in _units(w)}
                seen.update((u, *where) for u in units)
        unit, label, fold = zip(*seen) if seen else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(unit, pa.string()), pa.array([int(x) for x in label], pa.int32()),
             pa.array(fold, pa.int32()), pa.array(seen.values(), pa.int64())],
            ["unit", "label", "fold", "n"])

    cells = [(label, fold) for label in (0, 1) for fold in range(_FOLDS)]
    cell = lambda label, fold: (F.col("label") == label) & (F.col("fold") == fold)
    totals = examples.agg(*[F.count_if(cell(*c)).alias(f"n{c[0]}{c[1]}") for c in cells]).first()
    totals = np.array(totals, dtype=float).reshape(2, _FOLDS)
    ones = F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0))
    zeros = F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0))
    clear = ones / (totals[1].sum() + 1) / ((zeros + 1) / (totals[0].sum() + 1))
    found = (examples.select("text", "label", F.col("fold").cast("int").alias("fold"))
             .mapInArrow(count, "unit string, label int, fold int, n long").groupBy("unit")
             .agg(*[F.sum(F.when(cell(*c), F.col("n")).otherwise(0)).alias(f"n{c[0]}{c[1]}")
                    for c in cells], ones.alias("ones"), clear.alias("clear"))
             .where((F.col("ones") >= least_texts) & (F.col("clear") > 3))
             .orderBy(F.desc(F.col("clear") * F.sqrt("ones")), "unit").limit(most)).collect()
    counts = np.array([row[1:1 + len(cells)] for row in found], dtype=float).reshape(
        -1, 2, _FOLDS)
    lexicons = []
    for left_out in range(_FOLDS + 1):
        used = np.arange(_FOLDS) != left_out
        n, of = counts[:, :, used].sum(axis=2), totals[:, used].sum(axis=1)
        weight = np.log((n[:, 1] + 0.1) / (of[1] + 1)) - np.log((n[:, 0] + 0.5) / (of[0] + 1))
        good = (n[:, 1] >= least_texts - 1) & (weight > 1.5)
        lexicons.append({row["unit"]: float(w) for row, w, g in zip(found, weight, good) if g})
    return lexicons


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 max_examples: int = 12_000) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``label`` 0 or 1) marks.

    Uses ``max_examples`` labels at most, chosen by a hash of ``doc_id``; other labels than 0 and 1
    are left out. The trees see each text by a lexicon learned from other texts, as they will when
    they score new ones. The calibration follows scores that trees give to texts they were not
    fitted to. Without examples of both classes, every text gets the rate of class 1 (0.5 without
    any example).
    """
    chosen = (labels.where("label in (0, 1) and doc_id is not null").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_examples)
              .dropDuplicates(["doc_id"]))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("text", "label", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(_FOLDS))
                      .alias("fold")).persist())
    lexicons = learn_lexicons(sample)

    @F.pandas_udf("array<double>")
    def described(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        words = [_Words(lexicon) for lexicon in lexicons]
        for texts, folds in batches:
            yield pd.Series([features([t], words[f])[0] for t, f in zip(texts, folds)],
                            dtype=object)

    rows = sample.select(described("text", "fold").alias("x"), "label", "fold").toPandas()
    sample.unpersist()
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, 12))
    y, fold = rows["label"].to_numpy(dtype=float), rows["fold"].to_numpy()
    order = np.lexsort((*x.T, fold, y))  # rows arrive in any order
    x, y, fold = x[order], y[order], fold[order]
    if len(set(y)) < 2:
        trees = BoostedTrees.fit(np.zeros((1, 12)), np.array([0.5]), trees=1)
        rate = np.array([y.mean() if len(y) else 0.5])
        return ToxicityModel({}, trees, IsotonicCalibration(np.zeros(1), rate))
    score = np.zeros(len(y))
    for k in set(fold):
        if (fold != k).any():
            score[fold == k] = BoostedTrees.fit(x[fold != k], y[fold != k]).score(x[fold == k])
    return ToxicityModel(lexicons[-1], BoostedTrees.fit(x, y), IsotonicCalibration.fit(score, y))
