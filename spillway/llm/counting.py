"""Counts of hashed passages over a whole corpus, in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spillway.llm.shingles import pieces

CELL_BITS = 24  # 16 MB, one byte for each cell
COUNTED_AT_ONCE = 1_000_000


def packed_hashes(docs: DataFrame, hashes_of: Callable[[pa.Array], Iterator[np.ndarray]], bits: int) -> DataFrame:
    """Hashes of ``docs(text)`` counted within each task: ``range, hashes, counts``.

    A range is the first ``bits`` bits of the hashes; ``hashes`` packs the next 32
    bits of each distinct one and ``counts`` its count, at most 255.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(sets: list[np.ndarray]) -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(sets), return_counts=True)
            edges = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
            short = (hashes >> np.uint64(32 - bits)).astype(np.uint32)
            counts = np.minimum(counts, 255).astype(np.uint8)
            some = np.flatnonzero(np.diff(edges)).tolist()
            return pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int32()), pa.array([short[edges[k]:edges[k + 1]].tobytes() for k in some], pa.binary()),
                 pa.array([counts[edges[k]:edges[k + 1]].tobytes() for k in some], pa.binary())],
                names=["range", "hashes", "counts"])

        sets, held = [], 0
        for batch in pieces(batches):
            for one in hashes_of(batch.column(0)):
                sets.append(one)
                held += len(one)
                if held >= COUNTED_AT_ONCE:
                    yield flush(sets)
                    sets, held = [], 0
        if held:
            yield flush(sets)

    return docs.select("text").mapInArrow(pack, "range int, hashes binary, counts binary")


def total_counts(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of one range, in order, and their counts, at most 255."""
    parts = [(np.frombuffer(h, np.uint32), np.frombuffer(c, np.uint8)) for b in batches
             for h, c in zip(b.column("hashes").to_pylist(), b.column("counts").to_pylist())]
    hashes = np.concatenate([h for h, _ in parts])
    order = np.argsort(hashes, kind="stable")
    hashes, counts = hashes[order], np.concatenate([c for _, c in parts])[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return hashes[first], np.minimum(np.add.reduceat(counts, first), 255)


def range_bits(expected: int) -> int:
    """How many bits of the hash split about ``expected`` hashes into ranges that a task can hold."""
    return max(6, min(16, (expected // COUNTED_AT_ONCE).bit_length()))


def count_table(docs: DataFrame, hashes_of: Callable[[pa.Array], Iterator[np.ndarray]], expected: int) -> np.ndarray:
    """How often hashes of ``docs(text)`` occur, by the first ``CELL_BITS`` bits of the hash.

    ``hashes_of`` gives each text's hashes, about ``expected`` in all.  A cell
    holds the count of its most frequent hash, 0 for hashes that occur once,
    and at most 255.  The table has a fixed size whatever the input, so it can
    be broadcast: a hash may seem more frequent than it is where several share a
    cell, but never less.  Hashes are shuffled as packed arrays, by hash range,
    and counted within each task first.
    """
    bits = range_bits(expected)
    cells = 1 << (CELL_BITS - bits)

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, totals = total_counts(batches)
        table = np.zeros(cells, np.uint8)
        repeated = totals > 1
        np.maximum.at(table, (hashes[repeated] >> np.uint32(32 - CELL_BITS + bits)).astype(np.int64),
                      totals[repeated].astype(np.uint8))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([table.tobytes()], pa.binary())],
                                         names=["range", "table"])

    packed = packed_hashes(docs, hashes_of, bits)
    table = np.zeros((1 << bits, cells), np.uint8)
    for r in packed.groupBy("range").applyInArrow(count, "range int, table binary").collect():
        table[r.range] = np.frombuffer(r.table, np.uint8)
    return table.ravel()
