"""Vectorised hashing of words and word shingles over Arrow string columns.

Words are runs of characters other than the six ASCII white-space characters,
with A-Z lower-cased.  Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 19

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every bit depends on all others."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]

#: White space and ASCII punctuation, for callers whose words are letters and digits only.
PUNCTUATION = _WHITE.copy()
PUNCTUATION[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True

_BASE = 0x5851F42D4C957F2D
_POSITION = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` text bytes each; a longer text forms a range of its own."""
    ends = text_offsets(texts)[1:]
    row = 0
    while row < len(texts):
        base = int(ends[row - 1]) if row else int(text_offsets(texts)[0])
        upto = max(row + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield row, upto
        row = upto


def pieces(batches: Iterable[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what Python makes of a batch stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if len(texts) == 0:
        return np.zeros(1, kind)
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1]


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of each character of a script written without blanks: Chinese, Japanese, Thai, Lao, Burmese, Khmer."""
    second = np.append(data[1:], np.uint8(0))
    return (((data >= 0xE3) & (data <= 0xE9)) | ((data == 0xE0) & (second >= 0xB8) & (second <= 0xBB))
            | ((data == 0xE1) & (((second >= 0x80) & (second <= 0x82)) | (second == 0x9E) | (second == 0x9F)))
            | ((data == 0xF0) & (second >= 0xA0) & (second <= 0xB3)))


def word_hashes(texts: pa.Array, breaks: np.ndarray = _WHITE,
                characters: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, the first word of each row (and one past the last), and each
    word's first and last byte counted from the start of the first text.

    ``breaks`` marks the bytes that separate words.  With ``characters``, each
    character of a script written without blanks is a word.  A null text has no words.
    """
    offsets = text_offsets(texts).astype(np.int64)
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    word = ~breaks[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = word[edges]
    if characters and (data >= 0xE0).any():
        alone = _unspaced(data)
        after = np.flatnonzero(alone)
        after = after + np.where(data[after] == 0xF0, 4, 3)
        after = after[after < len(data)]
        first |= alone
        first[after] = word[after]
    last = word.copy()
    last[:-1] &= ~word[1:] | first[1:]
    ends = offsets[1:][offsets[1:] > 0] - 1
    last[ends] = word[ends]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), starts, starts
    up, down = power_tables(len(data))
    values = np.where(breaks, np.uint64(0), _BYTE)[data]
    values *= up[:len(data)]
    hashes = mix(np.add.reduceat(values, starts) * down[starts])
    return hashes, np.searchsorted(starts, offsets), starts, np.flatnonzero(last)


def run_hashes(words: np.ndarray, size: int, gap: int = 0) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; the word at place ``gap``, if not 0, may be any."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * _POSITION[0]
    for i in range(1, size):
        if i != gap:
            total += words[i:i + n] * _POSITION[i]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row.

    A text of fewer than ``size`` words has its whole word sequence as one
    shingle; a null, empty or blank text has none.
    """
    for low, high in chunks(texts):
        words, bounds, _, _ = word_hashes(texts.slice(low, high - low))
        runs = run_hashes(words, size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                part = np.sort(runs[a:b - size + 1])
                yield part[np.concatenate(([True], part[1:] != part[:-1]))]
            else:
                yield run_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)
