"""Exact similarity join of documents on their word shingles.

Two documents are linked when their shingle sets have a Jaccard similarity of at
least 0.75.  Shingles are put into one global order, those that occur once
first, frequent ones last.  Similar sets must then share two shingles within
the first quarter or so of their own order (the prefix, extended by one), so
only prefixes are indexed:

* a rare shingle is a key by itself;
* frequent shingles are keys in pairs, which far fewer documents share.  Long
  documents have too many pairs, so they and those of similar length use
  single frequent shingles.

A document with many shingles of its own has no key at all and costs nothing
more.  Documents that share a key are candidates; each candidate pair is
verified on the complete sets, after a bound from small histograms has removed
most wrong ones.

Documents with equal sets are one node.  Around the first few of their frequent
keys, all documents are first compared with one of them.  What is still in
different components after that is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm.components import connected_components, join_spread
from spillway.llm.counting import CELL_BITS, count_table
from spillway.llm.shingles import mix, pieces, shingle_sets
from spillway.session import read_table, run_dir

SIMILARITY = (3, 4)  # 0.75
FREQUENT = 32  # a shingle of more documents is frequent
PAIRED_SIZE = 192  # sets of at most this size use pairs of frequent shingles
HISTOGRAM = 256
FIRST_KEYS = 4  # frequent keys at which all documents meet
BLOCK = 1000  # documents compared with as many others at once
NUMBER = "_row_number"


def _least_overlap(sizes):
    """How many shingles a set must share with any similar one."""
    return -(-sizes * SIMILARITY[0] // SIMILARITY[1])


def similar_sizes(ordered: np.ndarray, size: int) -> slice:
    """Where the sizes of sets that may be similar to one of ``size`` lie among ``ordered`` sizes."""
    least, most = _least_overlap(size), size * SIMILARITY[1] // SIMILARITY[0]
    return slice(int(np.searchsorted(ordered, least)), int(np.searchsorted(ordered, most, side="right")))


def _fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, the size of its shingle set and a 128-bit fingerprint of the set."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [(len(s), int(mix(s).sum().view(np.int64)), int(mix(s ^ np.uint64(0x5BD1E995)).sum().view(np.int64)))
                     if len(s) else (0, 0, 0) for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f[k] for f in found], pa.int64()) for k in range(3))],
                names=["doc_id", "n_shingles", "print_a", "print_b"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, n_shingles long, print_a long, print_b long")


def index_keys(hashes: np.ndarray, counts: np.ndarray, common: int = FREQUENT,
               paired: int = PAIRED_SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Rare and frequent keys of a shingle set, given in how many documents each shingle occurs (0 for one)."""
    n = len(hashes)
    length = n - int(_least_overlap(n)) + 2
    if n == 0 or int((counts == 0).sum()) >= length:
        return hashes[:0], hashes[:0]
    prefix = np.lexsort((hashes, counts))[:length]
    prefix = prefix[counts[prefix] > 0]
    rare, frequent = hashes[prefix[counts[prefix] <= common]], hashes[prefix[counts[prefix] > common]]
    keys = []
    if n <= paired:
        a, b = np.triu_indices(len(frequent), 1)
        keys.append(mix(frequent[a] + np.uint64(3) * mix(frequent[b])))
        if len(prefix) < 2 or n < 2:  # nothing to pair with
            keys.append(frequent)
    if n >= _least_overlap(paired):
        keys.append(frequent)
    return rare, np.concatenate(keys)


def _index(docs: DataFrame, shared: Broadcast, common: int, paired: int) -> DataFrame:
    """``doc_id, size, rare, frequent, histogram, text`` of the documents that have keys."""
    schema = "doc_id long, size long, rare array<long>, frequent array<long>, histogram binary, text string"

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        lists = lambda parts: pa.array([p.view(np.int64) for p in parts], pa.list_(pa.int64()))
        for batch in pieces(batches):
            rows, kept = [], []
            for k, hashes in enumerate(shingle_sets(batch.column(1))):
                rare, frequent = index_keys(hashes, counts[(hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)], common, paired)
                if len(rare) or len(frequent):
                    cells = np.bincount((hashes & np.uint64(HISTOGRAM - 1)).astype(np.int64), minlength=HISTOGRAM)
                    rows.append((len(hashes), rare, frequent, np.minimum(cells, 255).astype(np.uint8).tobytes()))
                    kept.append(k)
            sizes, rare, frequent, histograms = zip(*rows) if rows else ((), (), (), ())
            part = batch.take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), lists(rare), lists(frequent),
                 pa.array(histograms, pa.binary()), part.column(1)],
                names=["doc_id", "size", "rare", "frequent", "histogram", "text"])

    return docs.select("doc_id", "text").mapInArrow(apply, schema)


def _verified(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs(a, b)`` whose documents are similar."""
    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sets differ by at least as much as their histograms, which bounds how much they can share."""
        for batch in pieces(batches):
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, HISTOGRAM)
                           .astype(np.int16) for k in ("histogram_a", "histogram_b"))
            sizes = np.array(batch.column("size_a").to_pylist()) + np.array(batch.column("size_b").to_pylist())
            shared = (sizes - np.abs(left - right).sum(1)) // 2
            possible = SIMILARITY[1] * shared >= SIMILARITY[0] * (sizes - shared)
            yield batch.select(["a", "b"]).filter(pa.array(possible, pa.bool_()))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            similar = []
            for left, right in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
                shared = len(left) + len(right) - len(np.union1d(left, right))
                similar.append(SIMILARITY[1] * shared >= SIMILARITY[0] * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    def ends(pairs: DataFrame, *columns: str) -> DataFrame:
        for end in "ab":
            pairs = pairs.join(index.select(F.col("doc_id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns)), end)
        return pairs

    near = ends(pairs, "size", "histogram").filter(
        f"least(size_a, size_b) * {SIMILARITY[1]} >= greatest(size_a, size_b) * {SIMILARITY[0]}")
    return ends(near.mapInArrow(bounded, "a long, b long"), "text").mapInArrow(compared, "a long, b long")


def _links_across(members: DataFrame, index: DataFrame) -> DataFrame:
    """Links between different components of a cluster, for ``members(doc_id, cluster, component)``.

    Documents outside a cluster's largest component are compared with all others
    of the cluster, in blocks of ``BLOCK`` by ``BLOCK`` documents.  Sizes and then histograms rule out most
    pairs, and pairs that a block has already connected are skipped, so a block
    returns fewer links than it has documents.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        ids, component, texts = rows["doc_id"].to_pylist(), rows["component"].to_pylist(), rows["text"]
        sizes = np.array(rows["size"].to_pylist())
        cells = np.frombuffer(b"".join(rows["histogram"].to_pylist()), np.uint8).reshape(-1, HISTOGRAM)
        asking = np.array(rows["asking"].to_pylist(), bool)
        others, sets, joined, links = np.flatnonzero(~asking), {}, {}, []
        others = others[np.argsort(sizes[others])]
        other_sizes, other_cells = sizes[others], cells[others]

        def root(c: int) -> int:
            while c in joined:
                c = joined[c]
            return c

        def hashes(k: int) -> np.ndarray:
            if k not in sets:
                sets[k] = next(shingle_sets(pa.array([texts[k].as_py()], pa.string())))
            return sets[k]

        for k in np.flatnonzero(asking).tolist():
            near = similar_sizes(other_sizes, sizes[k])
            total = other_sizes[near] + sizes[k]
            apart = np.maximum(other_cells[near], cells[k]) - np.minimum(other_cells[near], cells[k])
            shared = (total - apart.sum(1, dtype=np.int32)) // 2
            for j in others[near][SIMILARITY[1] * shared >= SIMILARITY[0] * (total - shared)].tolist():
                a, b = root(component[k]), root(component[j])
                if a != b:
                    both = len(hashes(k)) + len(hashes(j))
                    overlap = len(np.intersect1d(hashes(k), hashes(j), assume_unique=True))
                    if SIMILARITY[1] * overlap >= SIMILARITY[0] * (both - overlap):
                        joined[a] = b
                        links.append((ids[k], ids[j]))
        yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    parts = members.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    largest = (parts.groupBy("cluster").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"))
               .filter("n > top.n").select("cluster", F.col("top.component").alias("main"), "n", (F.col("n") - F.col("top.n")).alias("m")))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    rows = members.join(largest, "cluster").join(index.select("doc_id", "size", "histogram", "text"), "doc_id")
    columns = ["cluster", "asking", "doc_id", "component", "size", "histogram", "text"]
    asked = rows.withColumn("asking", F.lit(False)).select(*columns, own("n").alias("i"), every("m").alias("j"))
    asking = (rows.filter("component != main").withColumn("asking", F.lit(True))
              .select(*columns, own("m").alias("j"), every("n").alias("i")).select(*columns, "i", "j"))
    return asked.union(asking).groupBy("cluster", "i", "j").applyInArrow(compare, "a long, b long")


def _frequent_meetings(nodes: DataFrame, folder: str) -> DataFrame:
    """Pairs ``a, b`` that connect all documents of ``nodes(doc_id, frequent)`` which share a frequent key, directly or over others.

    Around a key, every document meets one, that with most frequent shingles.  All keys of near copies would bring the same
    documents together again and again.  So documents meet at their first few keys, and at the others only one of each
    group that is connected by then.
    """
    spark = nodes.sparkSession
    # documents with the same keys have the same centres, so each list of keys is looked up once
    listed = ["list_a", "list_b"]
    nodes = nodes.select("doc_id", "frequent", F.xxhash64("frequent").alias("list_a"), F.xxhash64(F.lit(1), "frequent").alias("list_b"))
    (nodes.groupBy(*listed).agg(F.first("frequent").alias("frequent"), F.min("doc_id").alias("x"), F.max("doc_id").alias("y"))
     .write.parquet(f"{folder}/key_lists"))
    lists = spark.read.parquet(f"{folder}/key_lists").withColumn("n", F.size("frequent"))
    pair = [F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")]

    keys = lists.select(*listed, "x", "y", "n", F.explode(F.slice(F.sort_array("frequent"), 1, FIRST_KEYS)).alias("key"))
    centres = (keys.groupBy("key").agg(F.max(F.struct("n", "y"))["y"].alias("a"), F.min("x").alias("x"), F.max("y").alias("y"))
               .filter("x < y").select("key", "a"))
    around = keys.select(*listed, "key").join(centres, "key").select(*listed, "a").distinct()
    (join_spread(nodes.select("doc_id", *listed), around, listed).filter("doc_id != a").select(*pair).distinct()
     .write.parquet(f"{folder}/first_meetings"))
    met = spark.read.parquet(f"{folder}/first_meetings")

    groups = connected_components(met, f"{folder}/groups").select(F.col("node").alias("x"), F.col("component_id").alias("group"))
    (lists.join(groups, "x", "left").select(F.coalesce("group", "x").alias("group"), "n", "y", F.explode("frequent").alias("key"))
     .groupBy("key", "group").agg(F.max(F.struct("n", "y")).alias("top")).write.parquet(f"{folder}/group_keys"))
    keys = spark.read.parquet(f"{folder}/group_keys")
    centres = keys.groupBy("key").agg(F.max("top")["y"].alias("a"), F.count("*").alias("groups")).filter("groups > 1").select("key", "a")
    return met.union(keys.select("key", F.col("top.y").alias("doc_id")).join(centres, "key").filter("doc_id != a").select(*pair)).distinct()


def link_documents(docs: DataFrame, folder: str, common: int = FREQUENT, paired: int = PAIRED_SIZE) -> DataFrame:
    """Components of near duplicates among ``docs(doc_id, text)``.

    Returns ``doc_id, n_shingles, component_id`` for every row: the size of its
    shingle set and the smallest id reachable over links, its own included.  A
    document of fewer than five words has its whole text as one shingle; without
    words it has none and is linked with nothing.  Ids must be unique and not null; ``component_ids`` takes any.
    Further columns are ignored.  Intermediate tables are written below
    ``folder``, which all executors share.  ``common`` and ``paired`` are the bounds
    of frequent shingles and paired sets; they change the work, not the result.
    """
    spark = docs.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    prints = stored(_fingerprints(docs), "fingerprints")
    same = ["n_shingles", "print_a", "print_b"]
    first = prints.filter("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    counts = spark.sparkContext.broadcast(count_table(docs, shingle_sets, prints.agg(F.sum("n_shingles")).first()[0] or 0))
    index = stored(_index(docs, counts, common, paired), "index")
    counts.destroy()
    index = index.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    index = stored(index, "nodes")

    # rare keys have few documents each, so all their pairs are candidates
    members = (index.select("doc_id", F.explode("rare").alias("key")).groupBy("key")
               .agg(F.sort_array(F.collect_list("doc_id")).alias("ids")).filter(F.size("ids") > 1).select("ids").distinct())
    later = lambda a, i: F.transform(F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = members.select(F.explode(F.flatten(F.transform("ids", later))).alias("p")).select("p.*")

    spokes = stored(_frequent_meetings(index.filter(F.size("frequent") > 0), folder), "spokes")
    links = stored(_verified(stored(pairs.union(spokes).distinct(), "candidates"), index), "links")
    known = connected_components(links, f"{folder}/components")
    clusters = connected_components(spokes, f"{folder}/clusters").select(
        F.col("node").alias("doc_id"), F.col("component_id").alias("cluster"))
    members = stored(clusters.join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "cluster", F.coalesce("component_id", "doc_id").alias("component")), "cluster_members")
    late = stored(_links_across(members, index), "late_links")
    if not late.isEmpty():
        known = connected_components(known.select(F.col("node").alias("a"), F.col("component_id").alias("b")).union(late),
                                     f"{folder}/all_components")
    # every document takes the component of the first one with an equal set
    known = stored(known, "known")
    copies = first.filter("n > 1").join(known.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *same, F.coalesce("component_id", "first_id").alias("of_copies"))
    return (join_spread(prints, copies, same, "left").join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("of_copies", "component_id", "doc_id").alias("component_id")))


def _numbered(docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs``, written below ``folder`` with a number of their own, since ids may be null or occur more than once."""
    docs.withColumn(NUMBER, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    return docs.sparkSession.read.parquet(f"{folder}/rows")


def component_ids(docs: DataFrame, folder: str) -> DataFrame:
    """Components of near duplicates by row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id``.

    As ``link_documents``, but ids may be null or repeated: every row is a document by itself, and its component is
    named by the smallest id that is not null among its rows.
    """
    rows = _numbered(docs.select("doc_id", "text"), folder)
    linked = link_documents(rows.select(F.col(NUMBER).alias("doc_id"), "text"), folder).withColumnRenamed("doc_id", NUMBER)
    linked.join(rows.select(NUMBER, "doc_id"), NUMBER).write.parquet(f"{folder}/row_components")
    linked = docs.sparkSession.read.parquet(f"{folder}/row_components").withColumnRenamed("component_id", "component")
    names = linked.groupBy("component").agg(F.min("doc_id").alias("name"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return join_spread(linked, names, ["component"], "left").select(
        "doc_id", "n_shingles", F.coalesce("name", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return component_ids(read_table(spark, data_dir, "documents"), run_dir(spark, "near_duplicates"))


def keep_first_copies(docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the one with the smallest id stays.

    Ids may be null or occur more than once: rows are told apart by a number of
    their own, written with them below ``folder``.  A null id comes after all others.
    Rows without words are nobody's copies and stay, but of those with equal id and text, one does.
    """
    rows = _numbered(docs, folder)
    linked = link_documents(rows.select(F.col(NUMBER).alias("doc_id"), "text"), folder)
    places = linked.withColumnRenamed("doc_id", NUMBER).join(rows.select(NUMBER, "doc_id", F.xxhash64("text").alias("text_hash")), NUMBER)
    blank = F.col("n_shingles") == 0
    order = F.struct(F.col("doc_id").isNull(), "doc_id", NUMBER)
    kept = (places.withColumn("component_id", F.when(~blank, F.col("component_id")))
            .groupBy("component_id", F.when(blank, F.struct("doc_id", "text_hash")).alias("blank"))
            .agg(F.min(order)[NUMBER].alias(NUMBER)))
    return rows.join(kept.select(NUMBER), NUMBER, "left_semi").select(docs.columns)
