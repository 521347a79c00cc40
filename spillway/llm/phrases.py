"""Find phrases of two to four words whose parts belong together (collocations).

A phrase can only be frequent if all phrases inside it are.  So hashes of longer
and longer phrases are counted, each length only where both shorter phrases
inside may be frequent.  What is left are the candidates.  They and their words go into
tries, stored as double arrays of bounded size and broadcast one after the
other.  Each task then moves all places of its texts through a trie at once,
word by word, and counts the states that they reach; the sums over all tasks are
exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spillway.llm.counting import packed_hashes, range_bits, total_counts
from spillway.llm.shingles import chunks, mix, pieces, run_hashes, text_offsets, word_hashes
from spillway.session import read_table, run_dir

LONGEST = 4
LEAST = 30  # a phrase must occur this often
COVERED = 80  # percent of a phrase's occurrences that lie in one longer phrase and make it redundant
TRIE_PHRASES = 500_000  # phrases in one trie; more take further tries and passes
FILTER_BITS = 27  # 16 MB for each length
SEEN = 1_000_000
DIGIT = 1024  # a word is two steps in a trie, so that few children of a node lie far apart

_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BREAKS = _SEPARATORS.copy()
_BREAKS[[0x20, 0x09]] = True


class Words:
    """The words of some texts: hashes, first and last bytes, rows, and which are in one piece with the next."""

    def __init__(self, texts: pa.Array):
        self.hashes, bounds, self.starts, self.ends = word_hashes(texts, _BREAKS)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
        self.joined = np.zeros(len(self.hashes), bool)
        if len(self.hashes):
            offsets = text_offsets(texts)
            self.data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
            piece = np.cumsum(_SEPARATORS[self.data])[self.starts]
            self.joined[:-1] = (piece[1:] == piece[:-1]) & (self.rows[1:] == self.rows[:-1])

    def phrases(self, filters: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, places and hashes of all phrases of two words, then of longer ones as far as ``filters`` allow."""
        places = np.flatnonzero(self.joined)
        for size in range(2, len(filters) + 3):
            hashes = run_hashes(self.hashes, size)[places]
            yield size, places, hashes
            if size - 2 < len(filters):
                good = np.zeros(len(self.hashes) + 1, bool)
                good[places[_has(filters[size - 2], hashes)]] = True
                places = np.flatnonzero(good[:-1] & good[1:])


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1


def _frequent_hashes(docs: DataFrame, filters: list[np.ndarray], bits: int, least: int) -> DataFrame:
    """By hash range, the hashes of phrases one longer than ``filters`` know that may occur ``least`` times: ``range, bitmap, keys``."""
    def hashes_of(texts: pa.Array) -> Iterator[np.ndarray]:
        for low, high in chunks(texts):
            *_, (_, _, hashes) = Words(texts.slice(low, high - low)).phrases(filters)
            yield hashes

    def frequent(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, totals = total_counts(batches)
        hashes = hashes[totals >= min(least, 255)].astype(np.int64)
        marked = np.zeros(1 << (FILTER_BITS - bits), bool)
        marked[hashes >> (32 + bits - FILTER_BITS)] = True
        keys = hashes | key[0].as_py() << 32
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(marked).tobytes()]),
                                          pa.array([keys], pa.list_(pa.int64()))], names=["range", "bitmap", "keys"])

    return (packed_hashes(docs, hashes_of, bits).groupBy("range")
            .applyInArrow(frequent, "range int, bitmap binary, keys array<long>"))


def candidates(docs: DataFrame, folder: str, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang, phrase`` of all phrases that may occur ``least`` times in ``docs(lang, text)``, and of few others.

    Every phrase within a candidate is one too.
    """
    spark = docs.sparkSession
    bits = range_bits((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6)
    filters: list[np.ndarray] = []
    for size in range(2, longest + 1):
        _frequent_hashes(docs, filters, bits, least).write.parquet(f"{folder}/frequent/size={size}")
        found = np.zeros((1 << bits, (1 << FILTER_BITS - bits) // 8), np.uint8)
        for r in spark.read.parquet(f"{folder}/frequent/size={size}").select("range", "bitmap").toLocalIterator():
            found[r.range] = np.frombuffer(r.bitmap, np.uint8)
        filters.append(found.ravel())
    shared = spark.sparkContext.broadcast(filters)

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in pieces(batches):
            langs = batch.column("lang").to_pylist()
            salts = {lang: mix(np.array([hash_of(lang)], np.uint64))[0] for lang in set(langs)}
            by_row = np.array([salts[lang] for lang in langs], np.uint64)
            rows: list[tuple[int, str, str]] = []
            for low, high in chunks(batch.column("text")):
                words = Words(batch.column("text").slice(low, high - low))
                for size, places, hashes in words.phrases(shared.value[:-1]):
                    some = _has(shared.value[size - 2], hashes)
                    places, hashes = places[some], hashes[some]
                    marks, first = np.unique(mix(hashes ^ by_row[low + words.rows[places]]), return_index=True)
                    if len(seen) > SEEN:
                        seen.clear()
                    for mark, i in zip(marks.tolist(), first.tolist()):
                        if mark in seen:
                            continue
                        seen.add(mark)
                        a, b = words.starts[places[i]], words.ends[places[i] + size - 1] + 1
                        phrase = b" ".join(words.data[a:b].tobytes().lower().split()).decode()
                        rows.append((int(hashes[i] >> np.uint64(32 - bits)), langs[low + words.rows[places[i]]], phrase))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["key", "lang", "phrase"])

    # every task spells a phrase once, so they are made distinct before they meet the keys
    (docs.select("lang", "text").mapInArrow(texts_of, "key long, lang string, phrase string").distinct()
     .write.parquet(f"{folder}/spelled"))
    keys = spark.read.parquet(f"{folder}/frequent").select(F.explode("keys").alias("key"))
    (spark.read.parquet(f"{folder}/spelled").join(keys, "key", "left_semi").select("lang", "phrase")
     .write.parquet(f"{folder}/candidates"))
    shared.destroy()
    return spark.read.parquet(f"{folder}/candidates")


def hash_of(text: str) -> int:
    """A 64-bit hash of a whole text, the same in every process."""
    import xxhash

    return xxhash.xxh64_intdigest(text.encode())


class PhraseTrie:
    """A trie of phrases by language as a double array.

    The child of state ``s`` by symbol ``c`` is ``base[s] + c``, if ``check`` names ``s`` there.  State 0 is none.
    The empty phrase is its language's root.
    """

    def __init__(self, langs: pa.Array, phrases: pa.Array):
        hashes, bounds, *_ = word_hashes(phrases, _BREAKS)
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        codes += DIGIT  # the first digit is then above 0
        self.roots = {lang: k + 1 for k, lang in enumerate(sorted(langs.unique().to_pylist()))}
        self.base = np.zeros(1 << 16, np.int32)
        self.check = np.full(1 << 16, -1, np.int32)
        self.check[:len(self.roots) + 1] = np.iinfo(np.int32).max  # taken, but nobody's children
        states = self.roots_of(langs)
        for level in range(int(np.diff(bounds).max(initial=0))):
            some = np.flatnonzero(np.diff(bounds) > level)
            code = codes[bounds[some] + level]
            for symbol in (code // DIGIT, code % DIGIT):
                states[some] = self._children(states[some], symbol)
        used = int(np.flatnonzero(self.check >= 0)[-1]) + 1
        size = used + int(codes.max(initial=0)) // DIGIT + DIGIT  # so that every step stays inside
        self.base, self.check = (np.append(a[:used], np.full(size - used, fill, np.int32)) for a, fill in ((self.base, 0), (self.check, -1)))

    def roots_of(self, langs: pa.Array) -> np.ndarray:
        return np.array([self.roots.get(lang, 0) for lang in langs.to_pylist()], np.int64)

    def _codes(self, hashes: np.ndarray) -> np.ndarray:
        """Codes of words; 0 for others than the trie's."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        codes = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[codes] == hashes, codes + DIGIT, 0)

    def find(self, langs: pa.Array, phrases: pa.Array) -> np.ndarray:
        """The state of each phrase; 0 for those that the trie does not hold."""
        hashes, bounds, *_ = word_hashes(phrases, _BREAKS)
        codes, states = self._codes(hashes), self.roots_of(langs)
        for level in range(int(np.diff(bounds).max(initial=0))):
            some = np.flatnonzero(np.diff(bounds) > level)
            states[some] = self.step(states[some], codes[bounds[some] + level])
        return states

    def _children(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Place the children of all ``parents`` by ``symbols``, which may repeat, and return their states."""
        spread = int(symbols.max()) + 1
        nodes, inverse = np.unique(parents * spread + symbols, return_inverse=True)
        parents, symbols = nodes // spread, nodes % spread
        edges = np.append(np.flatnonzero(np.append(True, parents[1:] != parents[:-1])), len(nodes))
        counts = np.diff(edges)
        states = np.zeros(len(nodes), np.int64)
        low = 0
        for k in np.argsort(-counts, kind="stable")[:int((counts > 1).sum())].tolist():
            own = symbols[edges[k]:edges[k + 1]]
            while True:
                self._reserve(low + 2 * spread + 4096)
                free = np.flatnonzero(self.check[low:low + 2048] < 0) + low
                starts = free[:64] - own[0]
                fits = np.flatnonzero((self.check[starts[:, None] + own] < 0).all(1) & (starts > 0))
                if len(fits):
                    break
                low += 1024 if len(free) > 64 else 2048
            states[edges[k]:edges[k + 1]] = starts[fits[0]] + own
            self.check[states[edges[k]:edges[k + 1]]] = parents[edges[k]]
            self.base[parents[edges[k]]] = starts[fits[0]]
        single = edges[:-1][counts == 1]
        self._reserve(int((self.check >= 0).sum()) + len(single) + 1)
        states[single] = np.flatnonzero(self.check < 0)[:len(single)]
        self.check[states[single]] = parents[single]
        self.base[parents[single]] = states[single] - symbols[single]
        return states[inverse]

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int32))
            self.check = np.append(self.check, np.full(more, -1, np.int32))

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The states after one more word each."""
        for symbols in (codes // DIGIT, codes % DIGIT):
            after = self.base[states] + symbols
            states = np.where(self.check[after] == states, after, 0)
        return states

    def reached(self, words: Words, roots: np.ndarray) -> Iterator[np.ndarray]:
        """The states that phrases from each word on reach, by length from 0; ``roots`` gives each word's first state."""
        codes = self._codes(words.hashes)
        places = np.flatnonzero(roots > 0)
        states = roots[places]
        yield states
        while len(places):
            states = self.step(states, codes[places])
            yield states[states > 0]
            on = (states > 0) & words.joined[places]
            places, states = places[on] + 1, states[on]


def count_phrases(docs: DataFrame, phrases: DataFrame, folder: str, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """How often each of the distinct ``phrases(lang, phrase)`` occurs in ``docs(lang, text)``: ``lang, phrase, f``.

    The empty phrase counts all words.  ``trie_phrases`` is about how many phrases one pass over the texts counts.
    """
    spark = docs.sparkSession
    parts = -(-max(phrases.count(), 1) // trie_phrases)
    for part in range(parts):
        own = phrases.filter(F.pmod(F.xxhash64("lang", "phrase"), F.lit(parts)) == part).select("lang", "phrase")
        shared = spark.sparkContext.broadcast(PhraseTrie(*(c.combine_chunks() for c in own.toArrow().columns)))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie = shared.value
            totals = np.zeros(len(trie.check), np.int64)
            held: list[np.ndarray] = []
            for batch in pieces(batches):
                roots = trie.roots_of(batch.column("lang"))
                for low, high in chunks(batch.column("text")):
                    words = Words(batch.column("text").slice(low, high - low))
                    held.extend(trie.reached(words, roots[low + words.rows]))
                    if sum(map(len, held)) > SEEN:
                        totals += np.bincount(np.concatenate(held), minlength=len(totals))
                        held.clear()
            if held:
                totals += np.bincount(np.concatenate(held), minlength=len(totals))
            some = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["state", "f"])

        sums = docs.select("lang", "text").mapInArrow(count, "state long, f long").groupBy("state").agg(F.sum("f").alias("f")).toArrow()
        totals = spark.sparkContext.broadcast((sums["state"].to_numpy(), sums["f"].to_numpy()))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            by_state = np.zeros(len(shared.value.check), np.int64)
            by_state[totals.value[0]] = totals.value[1]
            for batch in batches:
                counts = by_state[shared.value.find(batch.column("lang"), batch.column("phrase"))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts)], names=["lang", "phrase", "f"])

        own.mapInArrow(look_up, "lang string, phrase string, f long").write.parquet(f"{folder}/counts/part={part}")
        shared.destroy()
        totals.destroy()
    return spark.read.schema("lang string, phrase string, f long").parquet(*(f"{folder}/counts/part={k}" for k in range(parts)))


def collocations(docs: DataFrame, folder: str, longest: int = LONGEST, least: int = LEAST, covered: int = COVERED,
                 trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """Score all phrases of 2 to ``longest`` words that occur ``least`` times in ``docs(lang, text)``.

    Texts are split at punctuation and line ends, then at blanks and tabs, with A-Z lower-cased.  Returns
    ``lang, phrase, a, l, r, n, score``: how often the phrase, its two parts and all words occur in the language, and
    2,000,000 * a / (l + r), rounded down, for the cut with the lowest score (the first of equal ones).  A phrase goes if a
    longer one holds it and has ``covered`` percent of its count.  Null and empty texts have no words, a null language counts
    as ``und``, repeated rows count each time, and further columns are ignored.  Intermediate tables are written
    below ``folder``, which all executors share.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found = candidates(docs, folder, longest, least)
    words = found.select("lang", F.explode(F.split("phrase", " ")).alias("phrase"))
    every = found.union(words.distinct()).union(found.select("lang", F.lit("").alias("phrase")).distinct())
    counts = count_phrases(docs, every, folder, trie_phrases)

    phrases = (counts.filter(F.col("f") >= least).withColumn("words", F.split("phrase", " ")).filter(F.size("words") > 1)
               .withColumnRenamed("f", "a"))
    text = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    size = F.size("words")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", text(F.lit(1), F.col("k")).alias("first"), text(F.col("k") + 1, size).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    cuts = cuts.withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = phrases.filter(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("m")).select(
        "lang", "a", "words", "m", F.explode(F.sequence(F.lit(1), size - F.col("m") + 1)).alias("k")).select(
        "lang", text(F.col("k"), F.col("m")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    n = counts.filter("phrase = ''").select("lang", F.col("f").alias("n"))
    return (scored.join(inside, ["lang", "phrase"], "left").filter(f"longer is null or 100 * longer < {covered} * a")
            .join(F.broadcast(n), "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def best_phrases(phrases: DataFrame, first: int) -> DataFrame:
    """The ``first`` best-scored phrases of each language, with their ``rank`` from 1."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    spread = phrases.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "salt"], ["lang"]):  # a large language is cut down in many tasks first
        spread = spread.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(f"rank <= {first}")
    return spread.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    found = collocations(read_table(spark, data_dir, "documents"), run_dir(spark, "phrases"))
    return best_phrases(found, 2000).withColumn("rank", F.col("rank").cast("long"))
