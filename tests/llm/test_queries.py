"""The corpus operators applied to stored tables: digests, spans and held-out parts, against plain
versions of them. The odd tables hold nulls and repeats."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pandas as pd
import pytest

from tallyframe.llm import queries

from ..conftest import DATA_ROOT

FOLDERS = [os.path.join(DATA_ROOT, "sf0.001"), os.path.join(DATA_ROOT, "odd")]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def part(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


@pytest.mark.parametrize("folder", FOLDERS, ids=["regular", "odd"])
def test_secrets_of_known_forms(spark, folder):
    patterns = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                                      r"([A-Za-z0-9+/_.=-]+)", re.I | re.A), 6),
                ("access", re.compile("(AKIA[A-Z0-9]+)"), 20), ("hex", re.compile("([0-9a-f]+)"), 24)]
    docs = table(folder, "documents").set_index("doc_id")["text"]
    got = queries.secret_spans(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs.index)
    for r in got:
        found = [(m.start(), k, m.end(), kind) for k, (kind, pattern, least) in enumerate(patterns)
                 for m in pattern.finditer(docs[r.doc_id] or "") if len(m.group(m.lastindex)) >= least]
        known = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]
        assert r.base_sha256 == digest(",".join(known))
        assert [r.n_assign, r.n_access, r.n_hex] == [
            sum(f[3] == kind for f in found) for kind, _, _ in patterns]
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == known


@pytest.mark.parametrize("folder", FOLDERS, ids=["regular", "odd"])
def test_kept_words(spark, folder):
    docs = table(folder, "documents").sort_values("doc_id")
    words = {i: WORD.findall(t or "") for i, t in zip(docs["doc_id"], docs["text"])}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    for r in queries.documents_without_repeats(spark, folder).collect():
        w = words[r.doc_id]
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < r.doc_id for j in range(13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), digest(kept))


def test_held_out_documents(spark):
    folder = os.path.join(DATA_ROOT, "sf0.01")
    docs = table(folder, "documents").set_index("doc_id")
    right = []
    for r in queries.predicted_languages(spark, folder).collect():
        assert r.held_out == (part(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        if r.held_out and docs.lang[r.doc_id]:
            right.append(r.lang_pred == docs.lang[r.doc_id])
    assert len(right) > 100 and sum(right) >= 0.95 * len(right)
    toxic = table(folder, "labels").set_index("doc_id")["toxic"]
    caught, alarms = [], []
    for r in queries.toxicity_scores(spark, folder).collect():
        assert r.held_out == (part(r.doc_id, 3) == 1) and r.predicted == (r.score >= 0.7)
        if r.held_out and r.doc_id in toxic.index:
            (caught if toxic[r.doc_id] == 1 else alarms).append(r.predicted)
    assert sum(caught) >= 0.6 * len(caught) and sum(alarms) <= 0.05 * len(alarms)
