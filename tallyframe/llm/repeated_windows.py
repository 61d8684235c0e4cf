"""Removal of passages that repeat in other documents.

Every run of a fixed number of words has a Rabin-Karp hash. A word goes if a run over it also starts
in a document with a smaller id. Documents are split by id into blocks, so that whether an earlier
block has a run needs no ids: a block sends its distinct hashes, packed and dealt out by value, and
gets back those that an earlier block has. Runs that repeat within the block it finds itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.words import run_hashes, split_words

#: Documents of a block, and bytes of their texts, at most.
_BLOCK_ROWS = 2500
_BLOCK_BYTES = 16 << 20
_RESULT = ("doc_id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>, "
           "text string")


def _first_ids(most_rows: int, most_bytes: int):
    """A function of Arrow batches of sorted ids and text sizes that gives the first id of each block.
    Rows of one id stay together."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = size = 0
        last, first = None, []
        for batch in batches:
            for id_, length in zip(batch["doc_id"].to_pylist(), batch["size"].to_pylist()):
                if id_ != last and (last is None or rows >= most_rows or size + length > most_bytes):
                    first.append(id_)
                    rows = size = 0
                rows, size, last = rows + 1, size + length, id_
        yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64())], names=["first"])

    return cut


def _blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id`` and ``text`` with the ``block`` of every row, which rises with ``doc_id``, and how many
    blocks there are.

    Blocks hold a bounded number of rows and bytes, wherever the ids lie; one text may be longer. Only
    the first id of each block comes to the driver. Rows without an id get blocks below 0.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = (known.where("doc_id is not null")
             .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    first = np.array(sorted(r[0] for r in sizes.mapInArrow(
        _first_ids(_BLOCK_ROWS, _BLOCK_BYTES), "first long").collect()), dtype=np.int64)
    count = max(1, len(first))

    @F.pandas_udf("long")
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(first, ids.fillna(0).to_numpy(np.int64), side="right") - 1)

    without = -1 - F.pmod(F.xxhash64("text"), F.lit(count))
    block = F.when(F.col("doc_id").isNull(), without).otherwise(place("doc_id"))
    return known.withColumn("block", block), count


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes by byte place, so that compression finds the leading bytes alike."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    places = np.frombuffer(packed, dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(places.T).view(np.uint64).ravel()


def _packed_table(block: list[int], ranges: list[int], packed: list[bytes]) -> pa.Table:
    return pa.table({"block": pa.array(block, pa.int64()), "range": pa.array(ranges, pa.int64()),
                     "hashes": pa.array(packed, pa.binary())})


def covered(starts: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a run of ``length`` that begins at a marked place of ``starts``."""
    ahead = np.concatenate([[0], np.cumsum(starts)])
    at = np.arange(len(starts))
    return ahead[at + 1] > ahead[np.maximum(at + 1 - length, 0)]


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """``docs`` without the words that lie in a run of ``length`` words found in a document with a
    smaller ``doc_id``.

    Words are compared as they are. Runs are judged on the given texts, not on what is left of them.
    Returns for each row ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the maximal intervals
    of word places that went, end exclusive) and ``text``, the kept words joined by one space. A
    null text has no words and becomes empty. Rows with one ``doc_id`` do not affect each other.
    Rows without one keep all words and affect no other.
    """
    blocked, ranges = _blocks(docs)

    def send(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return _packed_table([], [], [])
        words = split_words(table["text"].combine_chunks())
        hashes = np.unique(run_hashes(words, length)[0])
        part = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        used, first = np.unique(part, return_index=True)
        return _packed_table([key[0].as_py()] * len(used), used,
                             [_packed(h) for h in np.split(hashes, first[1:])] if len(used) else [])

    def answer(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        parts = [_unpacked(b) for b in table["hashes"].to_pylist()]
        blocks = table["block"].to_numpy()
        owner = np.repeat(blocks, [len(p) for p in parts])
        hashes = np.concatenate(parts)
        order = np.lexsort((owner, hashes))
        hashes, owner = hashes[order], owner[order]
        later = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        order = np.argsort(owner[later], kind="stable")
        hashes, owner = hashes[later][order], owner[later][order]
        used, first = np.unique(owner, return_index=True)
        return _packed_table(used, [key[0].as_py()] * len(used),
                             [_packed(h) for h in np.split(hashes, first[1:])] if len(used) else [])

    def clean(texts: pa.Table, earlier: pa.Table) -> pa.Table:
        texts = texts.sort_by("doc_id")
        column = texts["text"].combine_chunks()
        words = split_words(column)
        hashes, first = run_hashes(words, length)
        counts = words.counts()
        ids = texts["doc_id"].to_numpy(zero_copy_only=False)
        marked = np.zeros(len(words.hashes), dtype=bool)
        if len(hashes) and not texts["doc_id"].null_count:
            _, row_of_id = np.unique(ids, return_index=True)
            rank = np.searchsorted(row_of_id, np.arange(len(ids)), side="right")
            owner = np.repeat(rank, np.diff(first))
            _, at, which = np.unique(hashes, return_index=True, return_inverse=True)
            gone = owner[at][which] < owner
            if earlier.num_rows:
                known = np.sort(np.concatenate([_unpacked(b) for b in
                                                earlier["hashes"].to_pylist()]))
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                gone |= known[place] == hashes
            run_at = (np.repeat(words.first[:-1] - first[:-1], np.diff(first))
                      + np.arange(len(hashes)))
            marked[run_at[gone]] = True
        removed, kept, n_removed = [], [], []
        for t, text in enumerate(column):
            raw = text.as_py()
            own = marked[words.first[t]:words.first[t + 1]]
            listed = (raw or "").encode().split()
            if own.any():
                drop = covered(own, length)
                edge = np.flatnonzero(np.diff(np.concatenate([[0], drop.view(np.int8), [0]])))
                removed.append([{"start": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()])
                listed = [w for w, d in zip(listed, drop.tolist()) if not d]
                n_removed.append(int(drop.sum()))
            else:
                removed.append([])
                n_removed.append(0)
            kept.append(b" ".join(listed).decode())
        return pa.table({
            "doc_id": texts["doc_id"], "n_words": pa.array(counts, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int32()),
                                                             ("end", pa.int32())]))),
            "text": pa.array(kept, pa.string())})

    packed = "block long, range long, hashes binary"
    repeats = (blocked.groupBy("block").applyInArrow(send, packed)
               .groupBy("range").applyInArrow(answer, packed))
    return (blocked.groupBy("block").cogroup(repeats.groupBy("block"))
            .applyInArrow(clean, _RESULT))
