"""Phrases are compared with a plain count over all texts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from spillway.llm.phrases import PhraseTrie, best_phrases, collocations


def plain(rows, least, covered, first):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, *found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    kept = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    result = {}
    for (lang, *phrase), a in kept.items():
        inside = any(100 * b >= covered * a and len(q) > len(phrase) + 1 and q[0] == lang
                     and any(list(q[i:i + len(phrase)]) == phrase for i in range(1, len(q))) for q, b in kept.items())
        if not inside:
            cuts = [(counts[lang, *phrase[:k]], counts[lang, *phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            result.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right, words[lang]))
    return {(lang, rank, p.decode(), -a, left, right, n, -s) for lang, found in result.items()
            for rank, (s, a, p, left, right, n) in enumerate(sorted(found)[:first], 1)}


def made_up_texts():
    random = np.random.default_rng(3)
    words = ["new", "York", "NEW", "of", "the", "ice\tcream", "naïve", "Ärger", "x\x1cy", "a b", "語", "end.", "so,", "\n", "?!"]
    rows = [(["en", "de", None, "und"][int(random.integers(4))], " ".join(random.choice(words, int(random.integers(0, 60)))))
            for _ in range(400)]
    return rows + [("en", None), (None, ""), ("fr", "alone"), ("en", " \t "), ("en", "new york of the " * 3000)] + rows[:20]


def test_counts_and_scores_agree_with_a_plain_count(spark, tmp_path):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, a int").repartition(3)
    for trie_phrases in (1_000_000, 150):
        found = collocations(docs, f"{tmp_path}/{trie_phrases}", least=5, trie_phrases=trie_phrases)
        assert {tuple(r) for r in best_phrases(found, 70).collect()} == plain(rows, 5, 80, 70)


def test_a_table_without_phrases_gives_none(spark, tmp_path):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs, f"{tmp_path}/none").count() == 0


def test_the_trie_holds_its_phrases_and_no_others():
    random = np.random.default_rng(5)
    phrases = list({" ".join(f"w{int(random.zipf(1.3)) % 3000}" for _ in range(random.integers(0, 5))) for _ in range(20_000)})
    langs = [f"l{k % 3}" for k in range(len(phrases))]
    trie = PhraseTrie(pa.array(langs), pa.array(phrases))
    assert len(trie.check) < 8 * len(phrases)
    states = trie.find(pa.array(langs), pa.array(phrases))
    assert len(set(states.tolist()) - {0}) == len(phrases)
    others = [f"{p} w1" for p in phrases if p.count(" ") == 3] + ["unknown", "w1 unknown"]
    assert not trie.find(pa.array(["l1"] * len(others)), pa.array(others)).any()
    assert not trie.find(pa.array(["l9"] * len(phrases)), pa.array(phrases)).any()
