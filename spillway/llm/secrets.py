"""Find credentials in texts by known forms and by how random a string looks.

Three forms are matched directly: an assignment to a telling name, an access
key id, and a long hexadecimal string.  Other strings are judged by two
first-order Markov models over characters, one of random strings and one of
ordinary identifiers, words and numbers: a string whose likelihood ratio is
high enough is a secret too.  The models are trained from labelled strings: what the direct forms
match and made random strings on one side; words, and names and paths composed of them, on the other.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm.shingles import pieces
from spillway.session import read_table

SAMPLE_DOCUMENTS = 20_000
RANDOM_STRINGS = 20_000
LEAST_RATIO = 20.0  # in nats
MASK = "[secret]"
ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)

_ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_LETTER, _DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")
_WORD = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
_LETTERS = re.compile(r"[A-Za-z]{2,}")
_EVEN = 0.03  # share of an even distribution in each model, so that no pair is impossible

#: What random keys are commonly made of.
_ALPHABETS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_",
              string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, "0123456789abcdef")

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def known_forms(text: str) -> list[Span]:
    """Matches of the three direct forms, leftmost and non-overlapping for each form."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def random_string(source: random.Random) -> str:
    """A string as keys and tokens look."""
    return "".join(source.choices(source.choice(_ALPHABETS), k=source.randint(16, 64)))


def composed_names(words: list[str], source: random.Random) -> Iterator[str]:
    """Identifiers, paths and file names made of consecutive ``words``."""
    at = 0
    while at < len(words):
        own = [w.lower() for w in words[at:at + source.randint(2, 5)]]
        at += len(own)
        if source.random() < 0.5:
            number = source.choice((source.randint(0, 9), source.randint(10, 99), source.randint(1990, 2035)))
            own.insert(source.randint(1, len(own)), f"{source.choice(('', 'v'))}{number}")
        style = source.randrange(5)
        if style == 0:
            yield own[0] + "".join(w.capitalize() for w in own[1:])
        elif style == 1:
            yield "_".join(own).upper()
        else:
            yield "_-/"[style - 2].join(own)


def _labelled_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of texts with a label: ``string, secret``.

    What the direct forms match is secret; words, identifiers and numbers of
    eight characters or more elsewhere are not, nor are names composed of the text's words.
    """
    for batch in pieces(batches):
        strings, labels = [], []
        for text in batch.column(0).to_pylist():
            end = 0
            for start, kind, stop in [*known_forms(text or ""), (len(text or ""), 0, 0)]:
                plain = _WORD.findall(text or "", end, max(start, end))
                strings += plain
                labels += [False] * len(plain)
                if stop:
                    value = _ASSIGN.match(text, start) if kind == 0 else None
                    strings.append(value[1] if value else text[start:stop])
                    labels.append(True)
                end = max(end, stop)
            names = list(composed_names(_LETTERS.findall(text or ""), random.Random(len(text or ""))))
            strings += names
            labels += [False] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(strings, pa.string()), pa.array(labels, pa.bool_())],
                                         names=["string", "secret"])


def _random_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A made random string for each number, labelled as secret; the same in every run."""
    for batch in batches:
        made = [random_string(random.Random(k)) for k in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(made, pa.string()), pa.array([True] * len(made), pa.bool_())], names=["string", "secret"])


def _pair_counts(rows: DataFrame, strings_of: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """Counts of character pairs by task in the strings that ``strings_of`` makes of ``rows``: ``kind, pair, n``.

    Strings are made and counted in one step, as two would keep twice as many Python processes in memory.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 128 * 128), np.int64)
        for batch in pieces(strings_of(batches)):
            secret = np.array(batch.column(1).to_pylist(), bool)
            for kind in (0, 1):
                strings = [s for s, is_secret in zip(batch.column(0).to_pylist(), secret) if is_secret == kind]
                totals[kind] += np.bincount(_pairs("\n".join(["", *strings, ""])), minlength=128 * 128)
        kinds, pairs = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(pairs), pa.array(totals[kinds, pairs])],
                                         names=["kind", "pair", "n"])

    return rows.mapInArrow(count, "kind long, pair long, n long")


def _ratios(counts: DataFrame) -> np.ndarray | None:
    """Log-likelihood ratios from ``counts(kind, pair, n)``."""
    totals = np.zeros((2, 128, 128))
    for r in counts.groupBy("kind", "pair").agg(F.sum("n").alias("n")).collect():
        totals[r.kind].flat[r.pair] = r.n
    totals[:, 10, 10] = 0
    if not totals.sum((1, 2)).all():
        return None
    chances = np.log((1 - _EVEN) * totals / np.maximum(totals.sum(2, keepdims=True), 1) + _EVEN / 128)
    return (chances[1] - chances[0]).ravel()


def train_models(samples: DataFrame) -> np.ndarray | None:
    """Log-likelihood ratios of character pairs, random over ordinary, from ``samples(string, secret)``.

    Null strings and labels are left out.  None if either kind of string is missing.
    """
    return _ratios(_pair_counts(samples.select("string", "secret").dropna()))


def _pairs(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8).astype(np.intp)
    return codes[:-1] * 128 + codes[1:]


def find_secrets(text: str, ratios: np.ndarray | None) -> list[Span]:
    """All secrets of a text by start; a random-looking string counts where no direct form matched."""
    found = known_forms(text)
    if ratios is None:
        return found
    direct = list(found)
    for m in _LONG.finditer(text):
        if _DIGIT.search(m[0]) and _LETTER.search(m[0]) \
                and not any(start < m.end() and m.start() < end for start, _, end in direct) \
                and ratios[_pairs(f"\n{m[0]}\n")].sum() >= LEAST_RATIO:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def scan_documents(docs: DataFrame, ratios: np.ndarray | None) -> DataFrame:
    """The secrets of ``docs(doc_id, text)``: ``doc_id`` and ``secrets``, an array of kind, start and end.

    Places count characters, the end is exclusive.  Every row gives one row; a
    null or empty text has no secrets.  Further columns are ignored.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t or "", ratios)]
                     for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(kind))],
                                             names=["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()},"
              " secrets array<struct<kind:string,start:int,end:int>>")


def mask_secrets(docs: DataFrame, ratios: np.ndarray | None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask; all other columns and rows stay as they are."""
    place = docs.columns.index("text")

    def masked(text: str | None) -> str | None:
        parts, end = [], 0
        for start, _, stop in find_secrets(text or "", ratios):
            if start >= end:
                parts += [text[end:start], MASK]
            end = max(end, stop)
        return "".join([*parts, text[end:]]) if parts else text

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = pa.array([masked(t) for t in batch.column(place).to_pylist()], pa.string())
            yield batch.set_column(place, "text", texts)

    return docs.mapInArrow(apply, docs.schema)


def training_counts(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Counts of character pairs in the strings of about ``sample_documents`` documents, chosen by a hash of their id, and in made ones."""
    share = min(1.0, sample_documents / max(1, docs.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    return _pair_counts(docs.filter(chosen).select("text"), _labelled_strings).union(
        _pair_counts(docs.sparkSession.range(RANDOM_STRINGS), _random_strings))


def train_from_documents(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> np.ndarray | None:
    """Train on the strings of about ``sample_documents`` documents and on made random ones."""
    return _ratios(training_counts(docs, sample_documents))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts of each direct form, and digests and lists of their places."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_documents(docs, train_from_documents(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count(ASSIGN).alias("n_assign"), count(ACCESS).alias("n_access"),
                        count(HEX).alias("n_hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"), count(RANDOM).alias("n_random"))
