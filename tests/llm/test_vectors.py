"""Hard negatives and vector codes against plain versions, on small rows that hold ties, repeats,
nulls and numbers that are not finite."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm.hard_negatives import FirstRows, hard_negatives, score_bounds
from tallyframe.llm.vector_codes import fixed_pivots, nearest_entries, distances, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, size int, angles string, rank int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(260, 8)).round(2)
    values[40:80] = values[40]  # one vector many times
    values[90] = 0
    rows = [(k, [float(x) for x in v], int(k % 3), 1, "x", 7) for k, v in enumerate(values)]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [3e30] * 8, [1.0, 2.0]]
    rows += [(300 + k, v, 1, 1, "x", 7) for k, v in enumerate(odd)]
    rows += [(200 + k, rows[k][1], None, 1, "x", 7) for k in range(100, 110)]
    return spark.createDataFrame(rows, VECTORS).repartition(3)


def usable(vectors, scale):
    rows = [r for r in vectors.collect() if r.embedding and len(r.embedding) == 8
            and None not in r.embedding and np.isfinite(r.embedding).all()
            and max(r.embedding) < 1e6]
    rows.sort(key=lambda r: (r.vec_id, np.floor(np.array(r.embedding, float) * scale).tolist()))
    return rows, np.floor(np.array([r.embedding for r in rows], float) * scale).astype(np.int64)


def test_hard_negatives_equal_a_full_comparison(vectors):
    rows, whole = usable(vectors.where("label is not null"), 256)
    want = []
    for a, anchor in enumerate(rows):
        if anchor.vec_id % 20:
            continue
        score = whole @ whole[a]
        order = sorted(range(len(rows)), key=lambda k: (-score[k], rows[k].vec_id))
        for p in [k for k in order if k != a and rows[k].label == anchor.label][:5]:
            fits = [k for k in order if rows[k].label != anchor.label
                    and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            want += [(anchor.vec_id, rows[p].vec_id, rank, rows[n].vec_id, score[p], score[n])
                     for rank, n in enumerate(fits[:10], 1)]
    for together in (4_000, 5):
        got = hard_negatives(vectors, F.col("vec_id") % 20 == 0, together=together).collect()
        assert sorted(map(tuple, got)) == sorted(want)


def test_no_vectors(vectors):
    none = vectors.where("vec_id < 0")
    assert hard_negatives(none, F.col("vec_id") % 20 == 0).count() == 0
    assert hard_negatives(vectors, F.col("vec_id") < 0).count() == 0
    assert vector_codes(none).count() == 0


def test_score_bounds_hold():
    rng = np.random.default_rng(1)
    rows, anchors = rng.normal(size=(50, 6)) * 100, rng.normal(size=(9, 6)) * 100
    directions = np.eye(3, 6)
    angle = lambda x: np.arccos(x @ directions.T / np.linalg.norm(x, axis=1)[:, None])
    low, high = score_bounds(np.linalg.norm(anchors, axis=1), angle(anchors),
                             np.linalg.norm(rows, axis=1), angle(rows))
    scores = anchors @ rows.T
    assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()


def test_first_rows_break_ties_by_id():
    best = FirstRows(2, 3)
    for ids in ([9, 8, 7, 6], [1, 2], [5, 4, 3]):
        best.offer(np.array([0, 1]), np.array([[5.0] * len(ids), [-np.inf] * len(ids)]), np.array(ids))
    assert best.held[2].tolist() == [1, 2, 3] and set(best.held[0]) == {0}


def test_codes_equal_plain_clustering(vectors):
    rows, whole = usable(vectors, 4096)
    parts = np.split(whole, 4, axis=1)
    books = [p[:16].copy() for p in parts]
    far = lambda part, book: ((part[:, None] - book) ** 2).sum(axis=2)
    for _ in range(6):
        for part, book in zip(parts, books):
            code = far(part, book).argmin(axis=1)
            for k in set(code):
                book[k] = part[code == k].sum(axis=0) // (code == k).sum()
    off = [far(p, b) for p, b in zip(parts, books)]
    codes = ["".join(f"{c:02x}" for c in x) for x in zip(*(o.argmin(axis=1) for o in off))]
    errors = sum(o.min(axis=1) for o in off)
    of_label = {}
    for r, e in zip(rows, errors):
        of_label[r.label] = of_label.get(r.label, 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    got = vector_codes(vectors, parts=4).select("vec_id", "code", "error", "label_error",
                                                "codebooks_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(
        (r.vec_id, c, e, of_label[r.label], digest) for r, c, e in zip(rows, codes, errors))


def test_bounds_never_lose_the_nearest_entry():
    rng = np.random.default_rng(2)
    parts, entries = rng.integers(-9, 9, (400, 5)), rng.integers(-9, 9, (16, 5))
    pivots = fixed_pivots(entries)
    known = np.stack([distances(parts, p) for p in pivots], axis=1)
    code, best = nearest_entries(parts, known, entries, pivots)
    off = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (code == off.argmin(axis=1)).all() and (best == off.min(axis=1)).all()


def test_parts_must_be_equal(vectors):
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes(vectors, parts=3)
