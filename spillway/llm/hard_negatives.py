"""Mine hard negatives: vectors of another label that are almost as similar to an anchor as its positives.

All vectors are rotated alike and stored as one-bit codes: the signs of the components, together with how
far the vector reaches along its code.  What a code leaves over is rotated and coded again, a few times.  Popcounts of
codes estimate inner products, and by the Cauchy-Schwarz inequality the lengths of what
remains uncoded bound the error.  Only vectors whose interval allows a place in the
result are scored, in integers, so results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spillway.llm.vector_search import whole_vectors
from spillway.session import read_table, run_dir

CODES = 4  # one-bit codes of a stored vector; what they leave over is about an eighth of it
ANCHOR_BITS = 6
LEAST_GROUP, MOST_GROUP = 2048, 65_536  # stored vectors in one task
ANCHORS = 8192  # anchors in one task
AT_ONCE = 16  # anchors compared at once


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation for ``width`` components, the same in every process."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows ** 2).sum(1))


def _widened(vectors: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """The vectors with zeros added up to the width of the rotation ``turned``."""
    return np.pad(vectors.astype(np.float64), ((0, 0), (0, len(turned) - vectors.shape[1])))


def _packed(signs: np.ndarray) -> np.ndarray:
    return np.packbits(signs, axis=1).view(np.uint64)


@dataclass
class Codes:
    """Stored vectors as one-bit codes: a vector turned ``k + 1`` times is its signs ``bits[k]`` times ``steps[k]``, plus what the next code holds."""

    bits: np.ndarray  # codes, vectors, 64-bit words
    steps: np.ndarray  # codes, vectors
    rest: np.ndarray  # length of what the last code leaves over

    @classmethod
    def of(cls, vectors: np.ndarray, turned: np.ndarray) -> Codes:
        rest = _widened(vectors, turned)
        bits, steps = [], []
        for _ in range(CODES):
            rest = rest @ turned
            steps.append(np.abs(rest).mean(1))  # how far the vector reaches along its code
            bits.append(_packed(rest >= 0))
            rest = rest - np.where(rest >= 0, 1.0, -1.0) * steps[-1][:, None]
        return cls(np.array(bits), np.array(steps), _lengths(rest))


class Anchors:
    """Anchors turned as often as each code, with components rounded to ``ANCHOR_BITS`` bits, of which each is a sign."""

    def __init__(self, vectors: np.ndarray, turned: np.ndarray):
        rows = _widened(vectors, turned)
        self.lengths, self.width = _lengths(rows), len(turned)
        self.bits, self.steps, self.errors = [], [], []
        for _ in range(CODES):
            rows = rows @ turned
            step = np.maximum(np.abs(rows).max(1), 1e-300) / ((1 << ANCHOR_BITS) - 1)
            levels = np.rint((rows / step[:, None] + (1 << ANCHOR_BITS) - 1) / 2).astype(np.int64)
            self.bits.append([_packed(levels >> k & 1 == 1) for k in range(ANCHOR_BITS)])
            self.steps.append(step)
            self.errors.append(_lengths(rows - (2 * levels - (1 << ANCHOR_BITS) + 1) * step[:, None]))

    def intervals(self, stored: Codes, some: slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner products of ``some`` anchors, by row, with all stored vectors."""
        products = errors = 0.0
        for bits, step, error, codes, reach in zip(self.bits, self.steps, self.errors, stored.bits, stored.steps):
            total = 0.0
            for k, own in enumerate(bits):
                apart = np.bitwise_count(own[some, None] ^ codes[None]).sum(2, dtype=np.int32)
                total = total + (self.width - 2 * apart << k)
            products = products + step[some, None] * reach * total
            errors = errors + error[some, None] * reach * np.sqrt(self.width)
        errors = errors + self.lengths[some, None] * stored.rest
        # and some room for rounding
        errors = errors * (1 + 1e-9) + 1e-9 * (1 + self.lengths[some, None] * stored.steps.sum(0) * np.sqrt(self.width))
        return products - errors, products + errors


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def _floor_of(bounds: np.ndarray, k: int) -> float:
    """What the ``k`` best surely reach, given lower bounds of some scores."""
    return np.partition(bounds, -k)[-k] if len(bounds) >= k else -np.inf


@dataclass
class Stored:
    """Stored vectors of one group, ordered by label."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: Codes

    def positives(self, anchor_id: int, label: int, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple:
        """The ``k`` best others of the anchor's label: ids and scores."""
        first, last = np.searchsorted(self.labels, [label, label + 1])
        low, high = np.where(self.ids[first:last] == anchor_id, -np.inf, low[first:last]), high[first:last]
        some = first + np.flatnonzero((high >= _floor_of(low, k)) & (self.ids[first:last] != anchor_id))
        scores = self.vectors[some] @ anchor
        best = _best(scores, self.ids[some], k)
        return self.ids[some][best], scores[best]

    def negatives(self, label: int, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, tops: list[int], share: int) -> list[tuple]:
        """For each score in ``tops``, the ``k`` best of other labels from ``share`` percent of it up to it."""
        other = self.labels != label
        asked = np.zeros(len(other), bool)
        for top in set(tops):
            sure = low[other & (low >= share * top / 100 + 1) & (high <= top - 1)]
            asked |= (high >= max(share * top / 100 - 1, _floor_of(sure, k))) & (low <= top + 1)
        some = np.flatnonzero(asked & other)
        ids, scores = self.ids[some], self.vectors[some] @ anchor
        found = []
        for top in tops:
            fit = np.flatnonzero((100 * scores >= share * top) & (scores <= top))
            best = fit[_best(scores[fit], ids[fit], k)]
            found.append((ids[best], scores[best]))
        return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def build_codes(vectors: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write ``vectors(vec_id, label, vector)`` with their codes below ``folder``, dealt out evenly by id.

    Returns the table and the number of its parts.  Shorter vectors count as if zeros followed.
    """
    spark = vectors.sparkSession
    facts = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = facts.width or 1
    parts = max(-(-facts.n // MOST_GROUP), min(-(-facts.n // LEAST_GROUP), 2 * spark.sparkContext.defaultParallelism), 1)
    turned = rotation(-(-width // 64) * 64)

    def code(batches):
        for batch in batches:
            if batch.num_rows:
                codes = Codes.of(batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, width), turned)
                bits = [row.tobytes() for row in codes.bits.transpose(1, 0, 2)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(bits, pa.binary()), pa.array(list(codes.steps.T)), pa.array(codes.rest)],
                    names=["vec_id", "label", "part", "vector", "bits", "steps", "rest"])

    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))).alias("vector")
    (vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), padded)
     .mapInArrow(code, "vec_id long, label long, part int, vector array<long>, bits binary, steps array<double>, rest double")
     .write.parquet(f"{folder}/codes"))
    return spark.read.parquet(f"{folder}/codes"), parts


def _search(stored: DataFrame, parts: int, anchors: DataFrame, look, schema: str) -> DataFrame:
    """Bring all ``anchors(anchor_id, label, vector, tops)`` together with all stored vectors, in groups of bounded size.

    ``look(stored, anchor row, low, high)`` yields the rows found for one anchor in one group.
    """
    blocks = 1 + anchors.count() // ANCHORS
    names = [field.split()[0] for field in schema.split(", ")]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            left = left.take(np.lexsort((left["vec_id"].to_numpy(), left["label"].to_numpy())))
            vectors = _matrix(left["vector"])
            turned = rotation(-(-vectors.shape[1] // 64) * 64)
            bits = np.frombuffer(b"".join(left["bits"].to_pylist()), np.uint64).reshape(len(vectors), CODES, -1).transpose(1, 0, 2)
            group = Stored(left["vec_id"].to_numpy(), left["label"].to_numpy(), vectors,
                           Codes(np.ascontiguousarray(bits), _matrix(left["steps"]).T, left["rest"].to_numpy()))
            asking = _matrix(right["vector"])
            codes = Anchors(asking, turned)
            facts = right.select(["anchor_id", "label", "tops"]).to_pylist()
            for first in range(0, len(facts), AT_ONCE):
                low, high = codes.intervals(group.codes, slice(first, first + AT_ONCE))
                for k, fact in enumerate(facts[first:first + AT_ONCE]):
                    rows.extend(look(group, fact, asking[first + k], low[k], high[k]))
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names=names)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = stored.select("*", every(blocks).alias("block"))
    right = anchors.select("*", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int").alias("block")).select("*", every(parts).alias("part"))
    return left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(search, schema)


def hard_negatives(vectors: DataFrame, is_anchor: str, folder: str, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the most similar vectors of other labels that are not more similar than the positive.

    ``vectors(vec_id, label, vector)`` have unique ids and whole components, small enough for inner products within 64
    bits; the SQL condition ``is_anchor`` chooses the anchors among them.  Similarity is the inner product.  An anchor's positives are
    the ``positives`` most similar others of its label.  A negative has from ``share`` percent of the positive's score
    up to all of it.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``
    with up to ``negatives`` ranks; ties go to the smaller id.  Tables are written below ``folder``, which all executors share.
    """
    spark = vectors.sparkSession
    stored, parts = build_codes(vectors, folder)
    anchors = spark.read.parquet(f"{folder}/codes").filter(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")

    def positives_of(group, fact, anchor, low, high):
        for other, score in zip(*group.positives(fact["anchor_id"], fact["label"], anchor, low, high, positives)):
            yield fact["anchor_id"], other, score

    def negatives_of(group, fact, anchor, low, high):
        tops = [top["score"] for top in fact["tops"]]
        for top, found in zip(fact["tops"], group.negatives(fact["label"], anchor, low, high, negatives, tops, share)):
            for other, score in zip(*found):
                yield fact["anchor_id"], top["positive_id"], other, top["score"], score

    def first(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).filter(f"rank <= {k}")

    near = _search(stored, parts, anchors.withColumn("tops", F.lit(None).cast("array<struct<positive_id: long, score: long>>")),
                   positives_of, "anchor_id long, positive_id long, score long")
    first(near, ["anchor_id"], "score", "positive_id", positives).write.parquet(f"{folder}/positives")
    tops = (spark.read.parquet(f"{folder}/positives").filter("score > 0").groupBy("anchor_id")
            .agg(F.collect_list(F.struct("positive_id", "score")).alias("tops")))
    found = _search(stored, parts, anchors.join(tops, "anchor_id"), negatives_of,
                    "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh embedding counts under the next label."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), 256, ("label",))
    moved = vectors.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(moved, "vec_id % 100 = 0", run_dir(spark, "hard_negatives"))
