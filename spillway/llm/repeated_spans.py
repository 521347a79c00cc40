"""Remove passages that repeat within and across documents.

Texts are cut into sentences, and long sentences into parts at their commas.  Every run of
consecutive parts that is long enough is hashed, and runs are matched over the
whole corpus.  The first occurrence of a repeated run stays; parts
covered by any later one are removed.

A text pasted into the middle of a sentence starts with a capital letter, so a
capitalised word also starts a part.  Parts that are still long are cut before the word with the
least hash among any ``PART_WORDS`` words in a row.  Such a cut depends only on
the words around it, so copies of a passage are cut alike wherever they stand,
and any 50 words that repeat hold a whole run.  In scripts written without
blanks, each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm.counting import CELL_BITS, count_table
from spillway.llm.shingles import chunks, mix, pieces, power_tables, text_offsets, word_hashes
from spillway.session import read_table, run_dir

RUN_PARTS = 3
RUN_WORDS = 20
PART_WORDS = 8  # cuts agree from the 8th word of a copied passage to the 8th last; a run between them takes up to 34 words

_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".!?,;:"]] = True


def _least_of_windows(order: np.ndarray) -> np.ndarray:
    """The place of the least value in each ``PART_WORDS`` consecutive ones, the last of equal values."""
    n = max(0, len(order) - PART_WORDS + 1)
    least, place = order[:n].copy(), np.arange(n)
    for k in range(1, PART_WORDS):
        lower = np.flatnonzero(order[k:k + n] <= least)
        least[lower] = order[lower + k]
        place[lower] = lower + k
    return place


def runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, first byte and end byte of every run of each text.

    A run starts at each part and takes the fewest parts that make at least
    ``RUN_PARTS`` parts and ``RUN_WORDS`` words; another such run ends with each part.
    It ends where the next part starts.  Runs of one repeated word are left out.
    """
    for low, high in chunks(texts):
        part = texts.slice(low, high - low)
        words, bounds, starts, ends = word_hashes(part, characters=True)
        offsets = text_offsets(part).astype(np.int64)
        if len(words):
            data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
            lines = np.cumsum(data == 10, dtype=np.int32)
            opens = np.ones(len(words), bool)
            first = data[starts]
            second = data[np.minimum(starts + 1, len(data) - 1)]
            capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
            opens[1:] = _STOPS[data[ends[:-1]]] | (lines[starts[1:]] > lines[ends[:-1]]) | capital[1:]
            opens[bounds[:-1][bounds[:-1] < len(words)]] = True
            opens[_least_of_windows(np.where(opens, np.uint64(0), words | np.uint64(1)))] = True
            heads = np.flatnonzero(opens)
            changes = np.concatenate(([0], np.cumsum(words[1:] != words[:-1])))
            up, down = power_tables(len(words) + 1)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)], dtype=np.uint64)))
        for a, b, offset, size in zip(bounds[:-1].tolist(), bounds[1:].tolist(), (offsets[:-1] - offsets[0]).tolist(),
                                      np.diff(offsets).tolist()):
            if b == a:
                yield (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
                continue
            own = heads[np.searchsorted(heads, a):np.searchsorted(heads, b)]
            stops = np.append(own, b)
            each = np.arange(len(stops))
            to = np.maximum(each + RUN_PARTS, np.searchsorted(stops, stops + RUN_WORDS))
            since = np.minimum(each - RUN_PARTS, np.searchsorted(stops, stops - RUN_WORDS, "right") - 1)
            onward, back = to < len(stops), since >= 0
            pairs = np.unique(np.concatenate((each[onward] * len(stops) + to[onward], since[back] * len(stops) + each[back])))
            head, stop = stops[pairs // len(stops)], stops[pairs % len(stops)]
            varied = changes[head] < changes[stop - 1]
            head, stop = head[varied], stop[varied]
            bytes_after = np.where(stop < b, starts[np.minimum(stop, len(starts) - 1)] - offset, size)
            yield mix((sums[stop] - sums[head]) * down[head]), starts[head] - offset, bytes_after


def repeated_runs(docs: DataFrame, shared: Broadcast, folder: str) -> DataFrame:
    """All but the first occurrence of each repeated run: ``doc_id, first, after``, in bytes.

    The first occurrence is that of the smallest id, and in it the leftmost.  Where a
    later one overlaps it, only what follows the first is returned.
    ``shared`` is the count table of all runs; those that occur once go no further.
    The others and their first occurrences are written below ``folder``: read from there, a
    run that very many documents share can be joined by several tasks.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in pieces(batches):
            found = []
            for doc_id, (run, first, after) in zip(batch.column(0).to_pylist(), runs(batch.column(1))):
                some = table[(run >> np.uint64(64 - CELL_BITS)).astype(np.int64)] > 0
                if some.any():
                    found.append((np.full(int(some.sum()), doc_id), run[some].view(np.int64), first[some], after[some]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)],
                                                 names=["doc_id", "run", "first", "after"])

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    found = stored(docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, run long, first long, after long"), "runs")
    firsts = stored(found.groupBy("run").agg(F.min(F.struct("doc_id", "first", "after")).alias("kept"), F.count("*").alias("n"))
                    .filter("n > 1").select("run", "kept"), "firsts")
    return found.join(firsts, "run").filter("doc_id != kept.doc_id or first != kept.first").select(
        "doc_id", F.when(F.col("doc_id") == F.col("kept.doc_id"), F.greatest("first", "kept.after")).otherwise(F.col("first")).alias("first"),
        "after")


def remove_repeats(docs: DataFrame, folder: str) -> DataFrame:
    """Remove repeated passages from ``docs(doc_id, text)``.

    Returns ``doc_id, text, removed`` for every row: what stays of the text, and
    the removed character ranges (end exclusive), in order and not touching.  A
    copy of an earlier document loses all its text; runs shorter than
    ``RUN_WORDS`` words never count.  A null text stays null.  Rows with the same id are documents of
    their own, and a null id comes after all others.  Further columns are ignored.
    """
    ids = docs.groupBy("doc_id").count().agg(F.max("count").alias("most"), F.count_if(F.col("doc_id").isNull()).alias("nulls")).first()
    if ids.nulls or (ids.most or 0) > 1:  # number the rows in the order of their ids
        order = [F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64("text")]
        (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
         .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows"))
        rows = docs.sparkSession.read.parquet(f"{folder}/rows")
        found = remove_repeats(rows.select(F.col("row").alias("doc_id"), "text"), f"{folder}/numbered")
        return found.withColumnRenamed("doc_id", "row").join(rows.select("row", "doc_id"), "row").select("doc_id", "text", "removed")
    place = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts, removed = [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                ranges = []
                for s in spans or []:
                    if ranges and s["first"] <= ranges[-1][1]:
                        ranges[-1][1] = max(ranges[-1][1], s["after"])
                    else:
                        ranges.append([s["first"], s["after"]])
                if ranges:
                    data, kept, at, places, seen = text.encode(), [], 0, [], 0
                    for first, after in ranges:
                        before, gone = data[at:first].decode(), data[first:after].decode()
                        kept.append(before)
                        seen += len(before)
                        places.append({"start": seen, "end": seen + len(gone)})
                        seen += len(gone)
                        at = after
                    text = "".join([*kept, data[at:].decode()])
                texts.append(text)
                removed.append(places if ranges else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, place)],
                                             names=["doc_id", "text", "removed"])

    hashes = lambda texts: (h for h, _, _ in runs(texts))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = docs.sparkSession.sparkContext.broadcast(count_table(docs, hashes, size // 20))
    repeated_runs(docs, counts, folder).write.parquet(f"{folder}/repeats")
    counts.destroy()
    spans = (docs.sparkSession.read.parquet(f"{folder}/repeats").groupBy("doc_id")
             .agg(F.sort_array(F.collect_set(F.struct("first", "after"))).alias("spans")))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, text string, removed array<struct<start:int,end:int>>")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that they repeat."""
    return remove_repeats(read_table(spark, data_dir, "documents"), run_dir(spark, "repeated_spans"))
