"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are packed by the online sum-of-squares rule: an array counts the
partly filled windows at each fill level, and every document goes to the level
that leaves the smallest sum of squared counts.  Many different levels then
stay available, so almost every window ends up exactly full.

Each Spark task packs the documents it reads, in one pass and without a
shuffle.  A task keeps at most ``OPEN_WINDOWS`` unfinished windows; when there
are more, and at the end, it joins their contents and cuts them anew into full
windows.  The last remainder of a task is cut into windows of power-of-two
lengths, which need no padding.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from spillway.llm.shingles import pieces
from spillway.session import read_table

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1
OPEN_WINDOWS = 512
CACHED_WORDS = 200_000

#: The vocabulary's one special token, which it also reads in the middle of texts.
CONTROL_TEXT, CONTROL_ID = "<|endoftext|>", 50256

#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A blank before other white space: there, ids depend on both sides.
BLANK_AND_WHITE = re.compile(r" \s")

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
                " sequence_id long, offset long")


class Tokenizer(dict):
    """Byte-level BPE that remembers the ids of words it has seen.

    A word that follows a single blank always gets the same ids, whatever
    surrounds it, so a text is split at its blanks and each part looked up.
    """

    _loaded: dict[str, Tokenizer] = {}

    def __init__(self, vocabulary: bytes):
        import tiktoken

        super().__init__()
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, vocabulary.splitlines())}
        self._encode = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        if path not in cls._loaded:
            with open(path, "rb") as file:
                cls._loaded[path] = cls(file.read())
        return cls._loaded[path]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = array("I", self._encode(" " + word)).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit integers; only a ``CONTROL_TEXT`` in it gives a special one."""
        if CONTROL_TEXT in text:
            return array("I", [CONTROL_ID]).tobytes().join(map(self.encode, text.split(CONTROL_TEXT)))
        first, blank, rest = text.partition(" ")
        if not blank or not first or text[-1] == " " or BLANK_AND_WHITE.search(text):
            return array("I", self._encode(text)).tobytes()
        return array("I", self._encode(first)).tobytes() + b"".join(map(self.__getitem__, rest.split(" ")))


class WindowPacker:
    """Sum-of-squares packing of pieces ``(document, start, ids, document length)``.

    ``add`` and ``finish`` yield finished windows as lists of pieces.
    """

    def __init__(self, size: int = WINDOW_TOKENS, open_windows: int = OPEN_WINDOWS):
        self.size, self.limit, self.open = size, open_windows, 0
        self.counts = np.zeros(size + 1, np.int64)  # windows per fill level; 0 and full stay uncounted
        self.windows: dict[int, list[list[tuple]]] = {}

    def level_for(self, length: int) -> int:
        """The fill level to put a piece into; 0 opens a window.  Ties go to the fullest."""
        stays = self.counts[:self.size - length + 1]
        change = 2 * self.counts[length:] + 1
        change[-1] = 0
        change[1:] -= 2 * stays[1:] - 1
        change[1:][stays[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, document: int, ids: bytes) -> Iterator[list[tuple]]:
        total = len(ids) // 4
        start = 0
        while total - start >= self.size:
            yield [(document, start, ids[4 * start:4 * (start + self.size)], total)]
            start += self.size
        if start < total:
            level = self.level_for(total - start)
            window = self._take(level) if level else []
            window.append((document, start, ids[4 * start:], total))
            yield from self._put(window, level + total - start)
        if self.open > self.limit:
            yield from self._refill()

    def _take(self, level: int) -> list[tuple]:
        self.counts[level] -= 1
        self.open -= 1
        return self.windows[level].pop()

    def _put(self, window: list[tuple], level: int) -> Iterator[list[tuple]]:
        if level == self.size:
            yield window
        else:
            self.counts[level] += 1
            self.open += 1
            self.windows.setdefault(level, []).append(window)

    def _refill(self) -> Iterator[list[tuple]]:
        """Cut the contents of all open windows into full ones; at most one stays open."""
        pieces = [p for level in sorted(self.windows) for window in self.windows[level] for p in window]
        self.counts[:] = 0
        self.windows, self.open = {}, 0
        window, filled = [], 0
        for document, start, ids, total in pieces:
            while ids:
                part = ids[:4 * (self.size - filled)]
                window.append((document, start, part, total))
                filled += len(part) // 4
                start += len(part) // 4
                ids = ids[len(part):]
                if filled == self.size:
                    yield window
                    window, filled = [], 0
        if window:
            yield from self._put(window, filled)

    def finish(self) -> Iterator[list[tuple]]:
        yield from self._refill()
        rest = [p for windows in self.windows.values() for window in windows for p in window]
        self.counts[:] = 0
        self.windows, self.open = {}, 0
        left = sum(len(p[2]) for p in rest) // 4
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                document, start, ids, total = rest.pop(0)
                part = ids[:4 * room]
                window.append((document, start, part, total))
                room -= len(part) // 4
                if len(part) < len(ids):
                    rest.insert(0, (document, start + len(part) // 4, ids[len(part):], total))
            yield window


def pack_documents(docs: DataFrame, vocabulary_path: str, window_tokens: int = WINDOW_TOKENS,
                   keep_ids: bool = False) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``window_tokens`` tokens.

    Returns one row per piece of a document: where it starts in its document,
    its length, the CRC-32 of its ids, its sequence and its place there.  Each
    document ends with the id 1; a null or empty text is that id alone, and a
    row with a null id is packed like any other.  Equal texts are packed each
    for itself.  Further columns are ignored.  ``keep_ids`` adds the ids
    themselves as an array.  ``vocabulary_path`` names a file of BPE ranks that
    every executor can read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.load(vocabulary_path)
        packer = WindowPacker(window_tokens)
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def place(windows: Iterator[list[tuple]]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for document, start, ids, total in window:
                    length = len(ids) // 4
                    row = (document, start, length, zlib.crc32(ids), total, sequence, offset)
                    rows.append((*row, np.frombuffer(ids, np.uint32).astype(np.int32)) if keep_ids else row)
                    offset += length
                sequence += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:7]]
            if keep_ids:
                columns.append(pa.array([r[7] for r in rows], pa.list_(pa.int32())))
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in pieces(batches):
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                place(packer.add(document, tokenizer.encode(text.as_py() or "") + end))
            if rows:
                yield flush()
        place(packer.finish())
        tokenizer.clear()  # the process goes on to other tasks
        if rows:
            yield flush()

    schema = PIECE_SCHEMA + (", ids array<int>" if keep_ids else "")
    names = [field.strip().split(" ")[0] for field in schema.split(",")]
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_file())


def vocabulary_file(folder: str | None = None) -> str:
    """The BPE rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
