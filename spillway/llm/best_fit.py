"""Pack tokenised documents into as few training sequences as possible, cutting only those that are too long.

Documents are tokenised once; from then on only their lengths move.  Pieces are dealt
out evenly to tasks of bounded size, and each packs its own by best fit: longest first, into the
fullest sequence with room.  Sequences that are nearly full are done.  The others
count as single items of the next round, in which fewer tasks pack what several
left over, until one task holds all or a round saves less than a thousandth of them.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm.packing import Tokenizer, vocabulary_file
from spillway.llm.shingles import pieces
from spillway.session import read_table, run_dir

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 0
GROUP = 20_000  # items that one task packs
SLACK = 2  # a sequence with so little room left is done

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item, and its place there, by best fit of the longest items first.

    No length may exceed ``size``.  Bit ``r`` of an integer tells whether a bin has room ``r``.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, by_room, opened = 0, [[] for _ in range(size + 1)], 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = size, opened, opened + 1
        bins[item], offsets[item] = chosen, size - room
        room -= length
        if not by_room[room]:
            rooms |= 1 << room
        by_room[room].append(chosen)
    return bins, offsets


def cut_documents(docs: DataFrame, vocabulary_path: str, window_tokens: int = WINDOW_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and cut what is longer than a sequence.

    Returns ``item``, a number of its own for each piece, and the columns of ``PIECE_COLUMNS``, with ``ids`` if wanted.
    All pieces of a document but the first are full sequences.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.load(vocabulary_path)
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        item = TaskContext.get().partitionId() << 36
        for batch in pieces(batches):
            rows = []
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % window_tokens or window_tokens, total + 1, window_tokens)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                    own = ids[4 * start:4 * stop]
                    row = (item, document, piece, start, stop - start, zlib.crc32(own))
                    rows.append((*row, np.frombuffer(own, np.uint32).astype(np.int32)) if keep_ids else row)
                    item += 1
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))
        tokenizer.clear()  # the process goes on to other tasks

    fields = [pa.field("item", pa.int64()), *(pa.field(c, pa.int32() if c == "piece" else pa.int64()) for c in PIECE_COLUMNS)]
    schema = "item long, doc_id long, piece int, start long, length long, ids_crc32 long"
    if keep_ids:
        fields.append(pa.field("ids", pa.list_(pa.int32())))
        schema += ", ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _packed(items: DataFrame, groups: int, size: int, round_: int) -> DataFrame:
    """Best fit within each of ``groups`` even shares of ``items(item, length)``.

    Returns ``item, sequence_id, offset, filled``: the item's sequence, its place there, and how full that sequence
    is.  A sequence has the number of its first item.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("item").to_numpy(), b.column("length").to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        numbers, lengths = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(numbers)  # rows come in any order; results must not depend on it
        numbers, lengths = numbers[order], lengths[order]
        bins, offsets = best_fit(lengths, size)
        names = np.zeros(int(bins.max()) + 1, np.int64)
        names[bins[offsets == 0]] = numbers[offsets == 0]
        filled = np.bincount(bins, lengths).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(names[bins]), pa.array(offsets), pa.array(filled[bins])],
                                         names=["item", "sequence_id", "offset", "filled"])

    return (items.select("item", "length").repartition(groups, F.xxhash64("item", F.lit(round_)))
            .mapInArrow(pack, "item long, sequence_id long, offset long, filled long"))


def pack_tightly(docs: DataFrame, vocabulary_path: str, folder: str, window_tokens: int = WINDOW_TOKENS,
                 keep_ids: bool = False, group: int = GROUP) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into few sequences of at most ``window_tokens`` tokens.

    Returns one row per piece of a document: its number, where it starts in its
    document, its length, the CRC-32 of its ids, its sequence and its place there.
    Each document ends with the id 0; a null or empty text is that id alone, and a row with a null id is packed like
    any other.  Only documents longer than a sequence are cut.  Equal texts are packed each for itself, and further
    columns are ignored.  ``keep_ids`` adds the ids.  ``vocabulary_path`` names a file of BPE ranks that every executor
    can read; intermediate tables are written below ``folder``, which all executors share.
    """
    spark = docs.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    cut = stored(cut_documents(docs, vocabulary_path, window_tokens, keep_ids), "pieces")
    full = F.col("length") == window_tokens
    items = cut.filter(~full).select("item", "length")
    places = None
    count, round_ = items.count(), 0
    while count:
        packed = stored(_packed(items, -(-count // group), window_tokens, round_), f"round-{round_}")
        if places is None:
            places = packed.select("item", "sequence_id", "offset", "filled")
        else:
            moved = packed.select(F.col("item").alias("sequence_id"), F.col("sequence_id").alias("to"),
                                  F.col("offset").alias("further"), F.col("filled").alias("now"))
            places = places.join(moved, "sequence_id", "left").select(
                "item", F.coalesce("to", "sequence_id").alias("sequence_id"),
                (F.col("offset") + F.coalesce("further", F.lit(0))).alias("offset"), F.coalesce("now", "filled").alias("filled"))
        items = packed.filter((F.col("offset") == 0) & (F.col("filled") < window_tokens - SLACK)).select(
            F.col("sequence_id").alias("item"), F.col("filled").alias("length"))
        if count <= group:
            break
        left = items.count()
        if round_ and 1000 * (count - left) < count:
            break
        count, round_ = left, round_ + 1
    whole = cut.filter(full).withColumns({"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")})
    if places is None:
        return whole.drop("item")
    return whole.unionByName(cut.join(places.drop("filled"), "item")).drop("item")


def tightly_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of at most 2048 tokens as best fit finds."""
    return pack_tightly(read_table(spark, data_dir, "documents"), vocabulary_file(), run_dir(spark, "best_fit"))
