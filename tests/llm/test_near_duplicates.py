import random
import re

import numpy as np
import pytest

from spillway.llm import near_duplicates
from spillway.llm.components import connected_components
from spillway.session import run_dir


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def plain_components(rows):
    """Compare every document with every other."""
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def corpus(seed):
    """Made-up texts: unrelated ones, chains of edits, large groups of copies, and a passage that most of them share."""
    source = random.Random(seed)
    words = ["".join(source.choices("abcdefgh", k=source.randint(1, 6))) for _ in range(300)]
    passage = source.choices(words, k=30)
    texts = [None, "", " \n ", "one", "One", "a b c d", "A b\tc d", "a b c d e", "É a b c d", "é a b c d"]
    bases = [source.choices(words, k=source.randint(4, 90)) for _ in range(12)] + [source.choices(words, k=k) for k in (230, 260, 700)]
    for base in bases:
        for _ in range(source.choice([1, 3, 25])):
            own = list(base)
            for _ in range(source.randint(0, 1 + len(own) // 25)):
                own[source.randrange(len(own))] = source.choice(words)
            base = own if source.random() < 0.3 else base
            texts.append(" ".join(own))
    texts += [" ".join(passage + source.choices(words, k=source.randint(0, 12))) for _ in range(60)]
    source.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed, frequent, paired", [(2, 3, 40), (3, 2, 192)])
def test_components_match_a_comparison_of_all_pairs(spark, monkeypatch, seed, frequent, paired):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10 * seed)
    rows = corpus(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = near_duplicates.link_documents(docs, run_dir(spark, "test"), frequent, paired).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_components(rows)
    assert len(found) == len(rows)


def test_similar_sets_always_share_a_key():
    source = np.random.default_rng(4)
    for _ in range(3000):
        n = int(source.integers(1, 120))
        universe = source.integers(1, 1 << 60, 2 * n).astype(np.uint64)
        counts = source.choice([0, 2, 40, 90], 2 * n, p=[.1, .2, .3, .4])
        a = np.arange(n)
        cut = int(source.integers(0, n // 4 + 1))
        b = np.concatenate((a[cut:], n + np.arange(int(source.integers(0, n // 7 + 1)))))
        if len(b) == 0 or 4 * len(np.intersect1d(a, b)) < 3 * len(np.union1d(a, b)):
            continue
        counts[np.intersect1d(a, b)] = np.maximum(counts[np.intersect1d(a, b)], 2)
        keys = [np.concatenate(near_duplicates.index_keys(np.sort(universe[s]), counts[s][np.argsort(universe[s])], paired=60)) for s in (a, b)]
        assert len(np.intersect1d(*keys))


def test_only_sets_of_similar_size_are_compared():
    sizes = np.sort(np.repeat(np.arange(1, 90), 2))
    for size in range(1, 90):
        possible = [n for n in sizes.tolist() if 4 * min(n, size) >= 3 * max(n, size)]
        assert sizes[near_duplicates.similar_sizes(sizes, size)].tolist() == possible


def test_near_copies_meet_at_few_of_their_keys(spark):
    # made-up texts: copies of one text with a word changed in each
    source = random.Random(5)
    words = [f"w{k}" for k in range(120)]
    texts = []
    for k in range(200):
        own = list(words)
        own[source.randrange(len(own))] = f"edit{k}"
        texts.append(" ".join(own))
    folder = run_dir(spark, "test")
    found = near_duplicates.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder)
    assert {r.component_id for r in found.collect()} == {0}
    keys = sum(len(r.frequent) for r in spark.read.parquet(f"{folder}/key_lists").collect())
    shared = spark.read.parquet(f"{folder}/group_keys").groupBy("key").count().filter("count > 1")
    assert 20 * sum(r["count"] for r in shared.collect()) < keys


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100 + i, 100) for i in range(40)] + [(7, 7), (None, 3), (200, 201), (200, 201)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), run_dir(spark, "test")).collect()
    assert {r.node: r.component_id for r in found} == \
        {**{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(40)}, 200: 200, 201: 200}


def test_empty_table_and_kept_copies(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", 1), (1, "a b c d e f", 2), (2, None, 3)], "doc_id long, text string, size int")
    assert near_duplicates.link_documents(docs.limit(0), run_dir(spark, "test")).count() == 0
    assert sorted(r.doc_id for r in near_duplicates.keep_first_copies(docs, run_dir(spark, "test")).collect()) == [1, 2]


def test_null_and_repeated_ids_neither_lose_nor_double_rows(spark):
    rows = [(None, "a clean text without an id of its own"), (None, "some other clean text that has no id"), (5, "this row occurs twice in the table"),
            (5, "this row occurs twice in the table"), (6, "one id for two"), (6, "quite different texts"), (7, None), (7, None), (None, ""),
            (None, "a text with a null id and a copy"), (8, "a text with a null id and a copy")]
    found = near_duplicates.keep_first_copies(spark.createDataFrame(rows, "doc_id long, text string"), run_dir(spark, "test")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(set(rows) - {rows[9]}, key=repr)


def test_each_row_finds_its_component_whatever_its_id(spark):
    text, other = "some text of more than five words", "quite another text of more than five words"
    rows = [(None, text), (4, text), (3, text), (3, other), (9, other), (None, "alone without an id or a copy"), (7, "alone too but with an id"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.component_ids(docs, run_dir(spark, "test")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(None, 3, 3), (4, 3, 3), (3, 3, 3), (3, 4, 3), (9, 4, 3), (None, 3, None), (7, 2, 7), (7, 0, 7)], key=repr)
