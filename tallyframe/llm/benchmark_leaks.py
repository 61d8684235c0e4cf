"""Finding passages of benchmark items in documents, small changes included.

Items are cut into overlapping passages, so that a quote from any part of an item holds a whole one.
By the q-gram lemma, a document region within ``k`` edits of a passage of ``m`` bytes shares at
least ``m + 1 - q - k * q`` of its q-grams, all on diagonals at most ``k`` apart. So q-grams shared
with a passage are counted in overlapping bands of diagonals, and only bands that reach the bound are
aligned, within the band. Regions that overlap are one quote.

Texts are compared by their letters and digits in lower case, as UTF-8; edits count bytes of that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.words import mixed, text_slices

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEPT = np.zeros(256, dtype=bool)
_KEPT[48:58] = _KEPT[97:123] = _KEPT[128:] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
#: Item text of one pass over the documents, in bytes. Every task holds its q-grams at once, each in
#: all passages that overlap there.
_PASS_BYTES = 2 << 20
#: Stands beside the letters of a document and equals none.
_OUTSIDE = 256
#: Regions that are aligned side by side.
_SIDE_BY_SIDE = 2048

FOUND = "doc_id long, item_id long, start int, end int, edits int, is_word boolean"


def normalised(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters and digits of UTF-8 bytes, and the place of each in ``data``."""
    low = _LOWER[data]
    accented = np.flatnonzero(low[:-1] == 0xC3) + 1  # capitals of the Latin-1 letters
    capital = accented[(low[accented] >= 0x80) & (low[accented] <= 0x9E)]
    low[capital] += 32
    at = np.flatnonzero(_KEPT[low])
    return low[at], at


def _grams(text: np.ndarray, q: int) -> np.ndarray:
    """Hash of the ``q`` bytes from each place on."""
    n = len(text) - q + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(q):
        h *= _BASE
        h += text[k:n + k]
    return mixed(h)


def _cuts(size: int, length: int, shortest: int, step: int) -> list[tuple[int, int]]:
    """Passages of an item of ``size`` letters: one of ``shortest`` letters every ``step``, and
    one of ``length`` every ``length``, in which more changes may stand close together. A short
    item is one passage. Items that begin alike are cut alike."""
    last = max(size - length, 0)
    cuts = {(a, min(a + length, size)) for a in [*range(0, last, length), last]}
    if size > shortest:
        cuts |= {(a, a + shortest) for a in [*range(0, size - shortest, step), size - shortest]}
    return sorted(cuts)


@dataclass
class PassageIndex:
    """Passages of benchmark items and where each of their q-grams stands.

    Passage ``p`` is ``letters[begin[p]:stop[p]]``. What several items share is a passage of the first
    of them only. Items with fewer than ``q`` letters are in ``words``, by their letters.
    """

    ids: np.ndarray
    letters: np.ndarray
    item: np.ndarray
    begin: np.ndarray
    stop: np.ndarray
    budgets: np.ndarray
    q: int
    grams: np.ndarray
    passage: np.ndarray
    place: np.ndarray
    filter: np.ndarray
    words: dict[bytes, int]

    @classmethod
    def of(cls, items: list[tuple[int, str]], length: int, shortest: int, step: int,
           edit_rate: float, q: int) -> PassageIndex:
        ids, texts, cuts, words, known = [], [], [], {}, set()
        before = 0
        for item, text in sorted(items):
            plain, _ = normalised(np.frombuffer((text or "").encode() + b" ", dtype=np.uint8))
            if len(plain) >= q:
                own = {plain[a:b].tobytes(): (len(ids), before + a, before + b)
                       for a, b in _cuts(len(plain), length, shortest, step)}
                cuts += [cut for passage, cut in own.items() if passage not in known]
                known.update(own)
                ids.append(item)
                texts.append(plain)
                before += len(plain)
            elif len(plain):
                words.setdefault(plain.tobytes(), item)
        letters = np.concatenate(texts or [np.zeros(0, np.uint8)])
        owner, begin, stop = np.array(cuts, dtype=np.int64).reshape(-1, 3).T
        counts = stop - begin + 1 - q
        passage = np.repeat(np.arange(len(cuts), dtype=np.int32), counts)
        place = (np.arange(len(passage))
                 - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
        grams = _grams(letters, q)[begin[passage] + place]
        order = np.argsort(grams, kind="stable")
        grams = grams[order]
        seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        seen[grams >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(np.array(ids, dtype=np.int64), letters, owner, begin, stop,
                   ((stop - begin) * edit_rate).astype(np.int64), q, grams, passage[order],
                   place[order], seen, words)

    def needed(self) -> np.ndarray:
        """Shared q-grams that each passage needs, by the lemma."""
        return np.maximum(self.stop - self.begin + 1 - self.q - self.budgets * self.q, 1)

    def regions(self, text: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Matches in normalised texts laid end to end, text ``t`` from ``first[t]`` on, as
        (text, item, start, end, edits); places count from the start of ``text``."""
        grams = _grams(text, self.q)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.grams, grams[at], side="left")
        times = np.searchsorted(self.grams, grams[at], side="right") - low
        hit = np.repeat(np.arange(len(at)), times)
        if not len(hit):
            return
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(hit))
        passage, where = self.passage[entry], at[hit]
        owner = np.searchsorted(first, where, side="right") - 1
        inside = where + self.q <= first[owner + 1]
        passage, where, entry = passage[inside], where[inside], entry[inside]
        if not len(passage):
            return
        diagonal = where - self.place[entry] + 4096
        width = self.budgets[passage] + 1
        # bands of two widths, each starting one width after the last: any width falls in one
        band = np.concatenate([diagonal // width, diagonal // width - 1])
        passage = np.concatenate([passage, passage])
        order = np.lexsort((band, passage))
        passage, band = passage[order], band[order]
        new = np.flatnonzero(np.concatenate([[True], (passage[1:] != passage[:-1])
                                             | (band[1:] != band[:-1])]))
        shared = np.diff(np.concatenate([new, [len(band)]]))
        enough = shared >= self.needed()[passage[new]]
        passage, band = passage[new][enough], band[new][enough]
        yield from self._quotes(text, first, self._aligned(
            text, first, passage, band * (self.budgets[passage] + 1) - 4096))

    def _aligned(self, text: np.ndarray, first: np.ndarray, passage: np.ndarray,
                 from_: np.ndarray) -> np.ndarray:
        """Rows of (text, item, start, end, edits, passage) for the passages that stand within their
        edits in the band that begins at ``from_``."""
        size = self.stop[passage] - self.begin[passage]
        middle = np.clip(from_ + self.budgets[passage] + size // 2, 0, first[-1] - 1)
        owner = np.searchsorted(first, middle, side="right") - 1
        found = [np.zeros((0, 6), dtype=np.int64)]
        for m in np.unique(size):
            alike = np.flatnonzero(size == m)
            for a in range(0, len(alike), _SIDE_BY_SIDE):
                rows = alike[a:a + _SIDE_BY_SIDE]
                p, t, k = passage[rows], owner[rows], int(self.budgets[passage[rows[0]]])
                region = _letters(text, from_[rows], m + 3 * k + 2, first[t], first[t + 1])
                edits, start, end = banded_alignments(
                    self.letters[self.begin[p][:, None] + np.arange(m)], region)
                found.append(np.stack([t, self.item[p], np.maximum(from_[rows] + start, first[t]),
                                       np.minimum(from_[rows] + end, first[t + 1]), edits, p],
                                      axis=1)[edits <= k])
        return np.concatenate(found)

    def _quotes(self, text: np.ndarray, first: np.ndarray,
                found: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Aligned passages of one item that overlap in a text, joined."""
        if not len(found):
            return
        found = found[np.lexsort((found[:, 3], found[:, 2], found[:, 1], found[:, 0]))]
        quote: list[np.ndarray] = []
        upto = 0
        for row in found:
            if quote and ((row[:2] != quote[0][:2]).any() or row[2] >= upto):
                yield self._joined(text, first, np.array(quote))
                quote = []
            upto = max(upto, row[3]) if quote else row[3]
            quote.append(row)
        yield self._joined(text, first, np.array(quote))

    def _joined(self, text: np.ndarray, first: np.ndarray,
                parts: np.ndarray) -> tuple[int, ...]:
        t, item = parts[0, :2]
        start, end = parts[:, 2].min(), parts[:, 3].max()
        a, b = self.begin[parts[:, 5]].min(), self.stop[parts[:, 5]].max()
        edits = parts[:, 4].max()
        if len(np.unique(parts[:, 5])) > 1 and (edits or b - a != end - start):
            shift = parts[:, 2] - self.begin[parts[:, 5]]
            slack = int(shift.max() - shift.min() + edits)
            region = _letters(text, np.array([start - slack]), b - a + 2 * slack,
                              first[[t]], first[[t + 1]])
            edits = banded_alignments(self.letters[None, a:b], region)[0][0]
        return int(t), int(self.ids[item]), int(start), int(end), int(edits)

    def short_items(self, text: np.ndarray, at: np.ndarray,
                    first: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Places of the items in ``words``, which count only unchanged and as whole words."""
        if not self.words or not len(text):
            return
        opens = np.concatenate([[True], np.diff(at) > 1, [True]])
        opens[first] = True
        for m in sorted({len(word) for word in self.words}):
            known = np.concatenate([_grams(np.frombuffer(w, np.uint8), m) for w in self.words
                                    if len(w) == m])
            place = np.flatnonzero(opens[:-m] & opens[m:])
            place = place[np.isin(_grams(text, m)[place], known)]
            owner = np.searchsorted(first, place, side="right") - 1
            for t, start in zip(owner.tolist(), place.tolist()):
                if start + m <= first[t + 1]:
                    item = self.words.get(text[start:start + m].tobytes())
                    if item is not None:
                        yield t, item, start, start + m, 0


def _covering(quotes: list[tuple[int, ...]]) -> Iterator[tuple[int, ...]]:
    """The quotes (text, item, start, end, edits) that no longer one covers, but for its edits."""
    left = np.array(sorted(quotes, key=lambda q: (q[2] - q[3], q[4], q[1]))).reshape(-1, 5)
    while len(left):
        t, _, start, end, _ = left[0]
        yield tuple(left[0].tolist())
        covered = (left[:, 0] == t) & (left[:, 2] >= start - left[:, 4]) & (left[:, 3] <= end + left[:, 4])
        covered[0] = True
        left = left[~covered]


def _letters(text: np.ndarray, from_: np.ndarray, size: int, low: np.ndarray,
             high: np.ndarray) -> np.ndarray:
    """``size`` letters of ``text`` from each place on, ``_OUTSIDE`` where not in low to high."""
    at = from_[:, None] + np.arange(size)
    inside = (at >= low[:, None]) & (at < high[:, None])
    return np.where(inside, text[np.clip(at, 0, len(text) - 1)].astype(np.int16), _OUTSIDE)


def banded_alignment(passage: np.ndarray, region: np.ndarray, width: int) -> tuple[int, int, int]:
    """Fewest edits between ``passage`` and any part of ``region`` that begins within ``width`` of
    its start, with that part's start and end."""
    padded = _letters(region, np.array([0]), len(passage) + width, np.array([0]),
                      np.array([len(region)]))
    edits, start, end = banded_alignments(passage[None], padded)
    return int(edits[0]), int(start[0]), min(int(end[0]), len(region))


def banded_alignments(passages: np.ndarray,
                      regions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits between each passage and any part of its region, with that part's start and end.

    Letter by letter of all passages at once, over the diagonals from 0 to what a region has more
    letters than its passage."""
    n, m = passages.shape
    width = regions.shape[1] - m
    far = m + width + 1
    steps = np.arange(width + 1)
    cost = np.zeros((n, width + 1), dtype=np.int64)
    begin = np.tile(steps, (n, 1))
    beyond, none = np.full((n, 1), far), np.zeros((n, 1), dtype=np.int64)
    for i in range(m):
        stay = cost + (regions[:, i:i + width + 1] != passages[:, i:i + 1])
        drop = np.concatenate([cost[:, 1:] + 1, beyond], axis=1)
        take_drop = drop < stay
        new = np.where(take_drop, drop, stay)
        from_ = np.where(take_drop, np.concatenate([begin[:, 1:], none], axis=1), begin)
        # letters of the region that the passage lacks: reached from a smaller diagonal
        lead = np.minimum.accumulate((new - steps) * (width + 1) + steps, axis=1)
        source = lead % (width + 1)
        cost = np.take_along_axis(new, source, axis=1) + steps - source
        begin = np.take_along_axis(from_, source, axis=1)
    last = cost.argmin(axis=1)
    each = np.arange(n)
    return cost[each, last], begin[each, last], last + m


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, streamed so that only one is held at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").dropna().toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= _PASS_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaked_passages(docs: DataFrame, benchmark: DataFrame, length: int = 80,
                    edit_rate: float = 0.08, q: int = 9, shortest: int = 50,
                    step: int = 10) -> DataFrame:
    """Where documents hold passages of benchmark items.

    Any ``shortest + step - 1`` bytes of an item in a row are found, within ``edit_rate`` edits per
    byte of a passage; changes that stand close together may take a passage of ``length`` bytes. An
    item of up to ``shortest`` bytes is found as a whole, one of fewer than ``q`` only unchanged and
    as whole words.
    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (code points of the text, end
    exclusive), ``edits`` and ``is_word``, one row per quote. ``is_word`` marks the items of fewer than ``q``
    letters: an answer such as "yes" says little about a document that has the word. A stretch of text
    that quotes several items is reported once, for the longest quote, then the first item by id. Null texts match nothing, repeated
    rows each for themselves. Every pass over the documents takes a block of items, so a benchmark of any
    size fits; what is shared between blocks is reported for each.
    """
    spark = docs.sparkSession
    parts = []
    for block in _item_blocks(benchmark):
        index = spark.sparkContext.broadcast(PassageIndex.of(
                block, length, shortest, step, edit_rate, q))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(1).fill_null("")
                for a, b in text_slices(texts):
                    found = _search(index.value, texts.slice(a, b - a))
                    if found:
                        row, item, start, end, edits, is_word = zip(*found)
                        ids = batch.column(0).take(pa.array([a + r for r in row]))
                        yield pa.RecordBatch.from_arrays(
                            [ids, pa.array(item, pa.int64()), pa.array(start, pa.int32()),
                             pa.array(end, pa.int32()), pa.array(edits, pa.int32()), pa.array(is_word)],
                            ["doc_id", "item_id", "start", "end", "edits", "is_word"])

        parts.append(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                     .mapInArrow(search, FOUND))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], FOUND)


def _search(index: PassageIndex, texts: pa.Array) -> list[tuple[int, ...]]:
    """Matches in a column of texts, with places in code points."""
    raw = [t.as_buffer() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64)
    data = np.frombuffer(b"".join(raw) + b" ", dtype=np.uint8)
    plain, at = normalised(data)
    first = np.searchsorted(at, offsets)
    found = []
    quotes = list(_covering(list(index.regions(plain, first))))
    for k, (t, item, start, end, edits) in enumerate([*quotes, *index.short_items(plain, at, first)]):
        points = np.cumsum((data[offsets[t]:offsets[t + 1]] & 0xC0) != 0x80)
        begins, ends = at[start] - offsets[t], at[end - 1] - offsets[t]
        found.append((t, item, int(points[begins]) - 1, int(points[ends]), edits, k >= len(quotes)))
    return found
