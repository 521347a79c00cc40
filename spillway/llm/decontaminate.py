"""Find passages of test items in training documents, also where they were edited.

Runs of a few consecutive words that are rare in the corpus are the seeds.  A
document that holds a seed of an item is aligned with that item around the seed
by the Smith-Waterman algorithm, which allows for replaced, added and missing
words; the score tells what share of the item the document holds.

A paraphrase scores low, as each replaced word also costs a point, and so does a
quote of a part.  Neither happens by chance, so a lower share is enough where
the score is that of several words, and a long passage is enough by itself.
Seeds also come with a gap of one word, for texts where every third word was replaced.
Items of fewer words than a seed are found where they stand whole.  In scripts written without blanks,
each character counts as a word.

Documents are read where they lie and never shuffled.  Test items travel to them
in blocks of bounded size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm.shingles import PUNCTUATION, chunks, pieces, run_hashes, text_offsets, word_hashes
from spillway.session import read_table

SEED_WORDS = 4
COMMON_SHARE = 1e-7  # a seed is common if chance alone puts it at more than this share of all word positions
BLOCK_BYTES = 8 << 20
LEAST_SCORE = 0.5
EDITED_SCORE, EDITED_WORDS = 0.25, 8  # this share is enough if the score is also that of so many equal words
QUOTED_WORDS = 30  # a score of so many equal words is enough, however long the item
SLACK_WORDS = 8
MATCH_SCHEMA = "doc_id long, item_id long, score double, start int, end int"


def _seeds(words: np.ndarray) -> list[np.ndarray]:
    """Hashes of ``SEED_WORDS`` words from each place on: in a row, and with a gap in the middle."""
    return [run_hashes(words, SEED_WORDS), run_hashes(words, SEED_WORDS + 1, SEED_WORDS // 2)]


def _enough(words: int, least_score: float) -> float:
    """The score from which on a document holds an item of so many words."""
    return min(least_score * words, max(EDITED_SCORE * words, EDITED_WORDS), QUOTED_WORDS)


class Items:
    """The words and seeds of a block of test items."""

    def __init__(self, rows: list[tuple[int, str]], word_shares: dict[int, float]):
        self.ids = [item for item, _ in rows]
        words, bounds, _, _ = word_hashes(pa.array([text for _, text in rows], pa.string()), PUNCTUATION, characters=True)
        self.words = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        self.short: dict[int, dict[int, list[int]]] = {}  # by number of words and hash, the items without seeds
        seeds, owners, places = [], [], []
        for k, own in enumerate(self.words):
            if 0 < len(own) < SEED_WORDS:
                self.short.setdefault(len(own), {}).setdefault(int(run_hashes(own, len(own))[0]), []).append(k)
            chance = np.log([word_shares.get(w, 0) or 1e-12 for w in own.tolist()] or [1.0])
            for runs, counted in zip(_seeds(own), (np.ones(SEED_WORDS), np.insert(np.ones(SEED_WORDS), SEED_WORDS // 2, 0))):
                total = np.convolve(chance, counted, "valid")[:len(runs)] if len(runs) else np.zeros(0)
                rare = np.flatnonzero(total <= np.log(COMMON_SHARE))
                if 2 * len(rare) < len(runs):  # an item of common words only is searched by all its seeds
                    rare = np.arange(len(runs))
                seeds.append(runs[rare])
                owners.append(np.full(len(rare), k))
                places.append(rare)
        seeds, owners, places = map(np.concatenate, (seeds, owners, places))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners, self.places = seeds[order], owners[order], places[order]

    def matches(self, words: np.ndarray, least_score: float) -> Iterator[tuple[int, float, int, int]]:
        """The best alignment with each item in a document: item id, score, first word, last word."""
        for size, items in self.short.items():
            runs = run_hashes(words, size)
            at = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
            for run, first in zip(*(x.tolist() for x in np.unique(runs[at], return_index=True))):
                yield from ((self.ids[k], 1.0, int(at[first]), int(at[first]) + size - 1) for k in items[run])
        shapes = _seeds(words)
        runs, begin = np.concatenate(shapes), len(shapes[0])
        low = np.searchsorted(self.seeds, runs, "left")
        hit = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == runs) if len(self.seeds) else low[:0]
        spots: dict[int, list[int]] = {}
        for at in hit.tolist():
            k, place = int(low[at]), at if at < begin else at - begin
            while k < len(self.seeds) and self.seeds[k] == runs[at]:
                spots.setdefault(int(self.owners[k]), []).append(place - int(self.places[k]))
                k += 1
        for k, begins in spots.items():
            item, best = self.words[k], (0, 0, 0)
            slack = SLACK_WORDS + len(item) // 4
            begins, first = sorted(begins), 0
            for i in range(1, len(begins) + 1):  # seeds that lie close together share one alignment
                if i == len(begins) or begins[i] - begins[i - 1] > slack:
                    start = max(0, begins[first] - slack)
                    found = align(item, words[start:begins[i - 1] + len(item) + slack])
                    best = max(best, (found[0], start + found[1], start + found[2]))
                    first = i
            if best[0] >= _enough(len(item), least_score):
                yield self.ids[k], best[0] / len(item), best[1], best[2]


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment: its score, and the first and last of ``words`` in it.

    An equal word counts 1; a replaced, added or missing one -1.
    """
    n = len(words)
    steps = np.arange(n + 1)
    row, origin = np.zeros(n + 1, np.int64), steps.copy()
    best = (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(words == word, 1, -1)
        above = row[1:] - 1
        score = np.concatenate(([0], np.maximum(np.maximum(diagonal, above), 0)))
        source = np.concatenate(([0], np.where(diagonal >= above, origin[:-1], origin[1:])))
        source = np.where(score > 0, source, steps)
        lifted = score + steps  # a gap costs 1 for each word, so the best start to the left is a running maximum
        top = np.maximum.accumulate(lifted)
        place = np.maximum.accumulate(np.where(lifted == top, steps, 0))
        row, origin = top - steps, source[place]
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), int(origin[end]), end - 1)
    return best


def _word_shares(docs: DataFrame, wanted: np.ndarray) -> dict[int, float]:
    """Share of all words in ``docs`` that each of the ``wanted`` words has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, n = np.zeros(len(wanted) + 1, np.int64), 0
        for batch in pieces(batches):
            for low, high in chunks(batch.column(0)):
                words = word_hashes(batch.column(0).slice(low, high - low), PUNCTUATION, characters=True)[0]
                at = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
                totals += np.bincount(np.where(wanted[at] == words, at, len(wanted)), minlength=len(wanted) + 1)
                n += len(words)
        totals[-1] = n
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["word", "n"])

    if not len(wanted):
        return {}
    counted = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {r.word: r.n for r in counted.collect()}
    return {int(wanted[k]): n / found[len(wanted)] for k, n in found.items() if k < len(wanted)}


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``BLOCK_BYTES`` of text."""
    items = items.select("item_id", "text").filter("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    for k in range(count):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k)
        yield sorted((r.item_id, r.text) for r in block.collect())


def _items(docs: DataFrame, items: DataFrame) -> Iterator[Items]:
    for rows in _blocks(items):
        words = word_hashes(pa.array([text for _, text in rows], pa.string()), PUNCTUATION, characters=True)[0]
        if len(words):
            yield Items(rows, _word_shares(docs, np.unique(words)))


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Pairs of ``docs(doc_id, text)`` and ``items(item_id, text)`` where the document holds the item.

    Returns ``doc_id, item_id, score, start, end``: the share of the item found,
    less edits, and the characters it takes in the document (end exclusive).  A
    share of ``least_score`` is always enough; for edited copies and long quotes, less is.
    Case and punctuation don't count.  Each pair appears once, with its best
    place; equal documents are all reported.  Null texts hold nothing, and items
    without words are held by none.  Further columns are ignored.
    """
    def search(block: Items):
        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                ids, texts, rows = batch.column(0), batch.column(1), []
                for low, high in chunks(texts):
                    part = texts.slice(low, high - low)
                    words, bounds, starts, ends = word_hashes(part, PUNCTUATION, characters=True)
                    offsets = text_offsets(part) - text_offsets(part)[0]
                    for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                        for item, score, first, last in block.matches(words[a:b], least_score):
                            data = part[k].as_py().encode()
                            begin, end = int(starts[a + first] - offsets[k]), int(ends[a + last] - offsets[k]) + 1
                            start = len(data[:begin].decode())
                            rows.append((ids[low + k].as_py(), item, score, start, start + len(data[begin:end].decode())))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else
                                                 [pa.array([], t) for t in types], names=names)
        return apply

    names = [f.split()[0] for f in MATCH_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
    found = [docs.select("doc_id", "text").mapInArrow(search(block), MATCH_SCHEMA) for block in _items(docs, items)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], MATCH_SCHEMA)


def drop_leaks(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text holds none of the items."""
    place = docs.columns.index("text")

    def clean(block: Items):
        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                texts, keep = batch.column(place), []
                for low, high in chunks(texts):
                    words, bounds, _, _ = word_hashes(texts.slice(low, high - low), PUNCTUATION, characters=True)
                    keep += [next(block.matches(words[a:b], least_score), None) is None
                             for a, b in zip(bounds[:-1], bounds[1:])]
                yield batch.filter(pa.array(keep, pa.bool_()))
        return apply

    return reduce(lambda left, block: left.mapInArrow(clean(block), docs.schema), _items(docs, items), docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
