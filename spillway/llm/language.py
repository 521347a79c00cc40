"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of a window, each keeps its
largest response, and a softmax layer turns these into language probabilities.
The network is trained in numpy on the Spark driver, from a bounded sample of
labelled texts; it is then applied to every window of every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm.shingles import chunks, pieces, text_offsets
from spillway.session import read_table

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
SAMPLES_PER_LANGUAGE = 1500
UNKNOWN = "und"
LEAST_SCORE = 0.35

_SPACE = 0x20


@dataclass
class ByteNetwork:
    """``tables[w][j]`` holds what byte ``j`` of a run adds to each filter of width ``w``."""

    languages: list[str]
    tables: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray
    _pairs: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def train(cls, texts: list[str], languages: list[str], epochs: int = 12, seed: int = 7) -> ByteNetwork | None:
        """Fit on labelled texts by Adam; None without any.  Languages weigh alike, however many texts they have."""
        if not texts:
            return None
        random = np.random.default_rng(seed)
        names = sorted(set(languages))
        answers = np.array([names.index(x) for x in languages])
        share = len(answers) / np.bincount(answers) / len(names)
        windows = np.stack([np.frombuffer(t.encode()[:WINDOW_BYTES].ljust(WINDOW_BYTES), np.uint8) for t in texts])
        n_filters = FILTERS * len(WIDTHS)
        params = [*(random.normal(0, 0.3, (w, 256, FILTERS)) for w in WIDTHS),
                  random.normal(0, 0.1, (n_filters, len(names))), np.zeros(len(names))]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for start in range(0, len(order), 64):
                rows = order[start:start + 64]
                x, step = windows[rows], step + 1
                pooled, places = [], []
                for w, table in zip(WIDTHS, params):
                    n = WINDOW_BYTES - w + 1
                    response = sum(table[j][x[:, j:j + n]] for j in range(w))
                    places.append(response.argmax(1))
                    pooled.append(response.max(1))
                hidden = np.maximum(np.concatenate(pooled, 1), 0)
                scores = hidden @ params[-2] + params[-1]
                error = np.exp(scores - scores.max(1, keepdims=True))
                error /= error.sum(1, keepdims=True)
                error[np.arange(len(rows)), answers[rows]] -= 1
                error *= share[answers[rows]][:, None] / len(rows)
                back = (error @ params[-2].T) * (hidden > 0)
                slopes = []
                for k, w in enumerate(WIDTHS):
                    slope, part = np.zeros_like(params[k]), back[:, k * FILTERS:(k + 1) * FILTERS]
                    for j in range(w):
                        np.add.at(slope[j], (np.take_along_axis(x, places[k] + j, 1), np.arange(FILTERS)), part)
                    slopes.append(slope)
                slopes += [hidden.T @ error, error.sum(0)]
                for p, g, (m, v) in zip(params, slopes, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        tables = {w: params[k].astype(np.float32) for k, w in enumerate(WIDTHS)}
        return cls(names, tables, params[-2].astype(np.float32), params[-1].astype(np.float32))

    def _pair(self, width: int, place: int) -> np.ndarray:
        """What two neighbouring bytes, at ``place`` of a run and after it, add to each filter."""
        if (width, place) not in self._pairs:
            table = self.tables[width]
            self._pairs[width, place] = (table[place][None, :, :] + table[place + 1][:, None, :]).reshape(-1, FILTERS)
        return self._pairs[width, place]

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of rows of ``WINDOW_BYTES`` bytes each."""
        pairs = windows[:, :-1].astype(np.intp) | (windows[:, 1:].astype(np.intp) << 8)
        pooled = []
        for w in WIDTHS:
            n = WINDOW_BYTES - w + 1
            response = self._pair(w, 0).take(pairs[:, :n], 0, mode="clip")
            for j in range(2, w - 1, 2):
                response += self._pair(w, j).take(pairs[:, j:j + n], 0, mode="clip")
            if w % 2:
                response += self.tables[w][w - 1].take(windows[:, w - 1:], 0, mode="clip")
            while (n := response.shape[1]) > 1:  # halves, compared as a whole, are much faster than max(1)
                response = np.maximum(response[:, :n - n // 2], response[:, n // 2:])
            pooled.append(response[:, 0])
        scores = np.maximum(np.concatenate(pooled, 1), 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def text_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Language probabilities of whole texts: the mean over their windows, by bytes."""
        found = [np.zeros((0, len(self.languages)))]
        for low, high in chunks(texts, 1 << 20):
            part = texts.slice(low, high - low)
            offsets = text_offsets(part).astype(np.int64)
            sizes = np.diff(offsets)
            counts = np.maximum(1, -(-sizes // WINDOW_BYTES))
            firsts = np.concatenate(([0], np.cumsum(counts)))
            windows = np.full(firsts[-1] * WINDOW_BYTES, _SPACE, np.uint8)
            if sizes.sum():
                data = np.frombuffer(part.buffers()[2], np.uint8)
                for start, size, first in zip(offsets.tolist(), sizes.tolist(), firsts.tolist()):
                    windows[first * WINDOW_BYTES:first * WINDOW_BYTES + size] = data[start:start + size]
            windows = windows.reshape(-1, WINDOW_BYTES)
            held = np.full(len(windows), WINDOW_BYTES, np.int64)
            held[firsts[1:] - 1] = np.maximum(1, sizes - (counts - 1) * WINDOW_BYTES)
            chances = np.concatenate([self.window_probabilities(windows[i:i + 32]) for i in range(0, len(windows), 32)])
            found.append(np.add.reduceat(chances * held[:, None], firsts[:-1]) / np.add.reduceat(held, firsts[:-1])[:, None])
        return np.concatenate(found)


def train_network(labelled: DataFrame, samples_per_language: int = SAMPLES_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on ``labelled(doc_id, text, lang)``, at most ``samples_per_language`` passages of each language.

    Rows are spread over that many groups by a hash of their id, and one passage
    of each group is taken, at a place that the hash chooses too.  Null texts
    and labels are left out.
    """
    spread = F.xxhash64("doc_id")
    start = F.pmod(F.xxhash64(spread), F.greatest(F.length("text") - WINDOW_BYTES, F.lit(1))).cast("int") + 1
    rows = (labelled.filter(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
            .groupBy("lang", F.pmod(spread, F.lit(samples_per_language)).alias("group"))
            .agg(F.min_by(F.substr("text", start, F.lit(WINDOW_BYTES)), F.struct(spread, "doc_id")).alias("passage"))
            .orderBy("lang", "group").collect())
    return ByteNetwork.train([r.passage for r in rows], [r.lang for r in rows])


def _predict(network: ByteNetwork | None, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; unknown where it is null or has no letter."""
    lettered = np.array([x is not None and _has_letter(x) for x in texts.to_pylist()], bool)
    if network is None or not len(texts):
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    chances = network.text_probabilities(texts)
    names = [network.languages[k] if ok else UNKNOWN for k, ok in zip(chances.argmax(1).tolist(), lettered.tolist())]
    return names, np.where(lettered, chances.max(1), 0.0)


def _has_letter(text: str) -> bool:
    return any(x[0].isalpha() for x in re.finditer(r"[^\W\d_]", text))


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the rows of ``docs``, from ``text`` alone.

    ``lang_pred`` is a language of the network, or ``und`` with score 0 where
    the text is null or has no letter, or the network has learned nothing.  Equal texts
    get equal results.  Other columns are kept, except for the text and columns
    with the names of the results.
    """
    kept = docs.drop("lang_pred", "score")
    others = [c for c in kept.columns if c != "text"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            names, scores = _predict(network, batch.column(0))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores)],
                                             names=[*others, "lang_pred", "score"])

    schema = kept.select(*others).schema.add("lang_pred", "string").add("score", "double")
    return kept.select("text", *others).mapInArrow(apply, schema)


def keep_identified(docs: DataFrame, network: ByteNetwork | None, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text is, with at least ``least_score``, in a language of the network."""
    place = docs.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            names, scores = _predict(network, batch.column(place))
            yield batch.filter(pa.array([n != UNKNOWN and s >= least_score for n, s in zip(names, scores.tolist())],
                                        pa.bool_()))

    return docs.mapInArrow(apply, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    network = train_network(docs.filter(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), network)
