import random

import numpy as np

from spillway.llm.decontaminate import align, drop_leaks, find_leaks

SOURCE = random.Random(5)
WORDS = ["".join(SOURCE.choices("abcdefghijklmnopqrstuvwxyz", k=SOURCE.randint(2, 8))) for _ in range(400)]


def prose(n, seed):
    return random.Random(seed).choices(WORDS, k=n)


def plain_alignment(a, b):
    score = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(len(a)):
        for j in range(len(b)):
            score[i + 1, j + 1] = max(0, score[i, j] + (1 if a[i] == b[j] else -1), score[i, j + 1] - 1, score[i + 1, j] - 1)
    return score.max()


def test_alignment_scores_like_the_plain_algorithm():
    source = np.random.default_rng(3)
    for _ in range(60):
        a, b = source.integers(0, 4, source.integers(1, 20)), source.integers(0, 4, source.integers(1, 30))
        score, first, last = align(a, b)
        assert score == plain_alignment(a, b)
        if score:
            assert plain_alignment(a, b[first:last + 1]) == score and a.tolist().count(b[first]) and a.tolist().count(b[last])


def test_exact_and_edited_copies_are_found_and_clean_texts_are_not(spark):
    items = [(k, " ".join(prose(40, 1000 + k)), "extra") for k in range(20)] + [(90, None, ""), (91, "", ""), (92, "two words", "")]
    docs, expected = [(0, None, 1), (1, "", 1), (2, "the two words", 1), (3, "words two", 1)], {(2, 92)}
    for k in range(60):
        words, own = prose(300, k), prose(40, 1000 + k % 20)
        if k < 40:
            if k >= 20:  # an edited copy: a word in nine replaced, some added and some missing
                own = [w if i % 9 else "edited" for i, w in enumerate(own)]
                own[15:15], own[30:31] = ["more"], []
            words[100:100] = [w.upper() + "," for w in own]
            expected.add((10 + k, k % 20))
        docs.append((10 + k, " é ".join(words[:2]) + " " + " ".join(words[2:]), 1))
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    questions = spark.createDataFrame(items, "item_id long, text string, doc_id string")
    found = find_leaks(table, questions).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    texts = {d[0]: d[1] for d in docs}
    for r in found:
        if 10 <= r.doc_id < 30:
            assert r.score == 1 and texts[r.doc_id][r.start:r.end].lower().replace(",", "") == items[r.item_id][1]
    assert {r.doc_id for r in drop_leaks(table, questions).collect()} == {d[0] for d in docs} - {d for d, _ in expected}


def test_items_in_any_script_are_found_like_aligning_every_pair(spark):
    source = random.Random(7)
    chinese = ["".join(chr(source.randint(0x4E00, 0x9FA5)) for _ in range(60)) for _ in range(6)]
    items = list(enumerate(chinese[:3] + [" ".join(prose(30, 5000 + k)) for k in range(5)]))
    docs = [(0, chinese[3] + chinese[0] + chinese[4]), (1, f"before {chinese[1][:50]} after"), (2, chinese[5])]
    docs += [(3 + k, " ".join(prose(60, 6000 + k) + (prose(30, 5000 + k)[5:] if k % 2 else []))) for k in range(8)]
    ids = {}
    split = lambda text: np.array([ids.setdefault(w, len(ids)) for w in (text.split() if text.isascii() else text.replace(" ", ""))])
    scores = {(d, i): plain_alignment(split(item), split(text)) / len(split(item)) for d, text in docs for i, item in items}
    found = {(r.doc_id, r.item_id): r.score for r in find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {pair: score for pair, score in scores.items() if score >= 0.5} and len(found) == 4


def test_paraphrases_and_partial_quotes_are_found(spark):
    source = random.Random(6)
    items = [(k, " ".join(prose(n, 2000 + k))) for k, n in enumerate([25, 40, 80, 200, 400] * 6)]
    docs = []
    for k, text in items:
        own = text.split()
        if k < 10:  # 30% of the words replaced, anywhere
            for i in source.sample(range(len(own)), round(0.3 * len(own))):
                own[i] = "edited"
        elif k < 20:  # every third word replaced
            own[::3] = ["edited"] * len(own[::3])
        else:  # a part of the item, word for word
            own = own[len(own) // 4:][:max(12, min(90, len(own) * 45 // 100))]
        docs.append((k, " ".join(prose(150, 3000 + k) + own + prose(150, 4000 + k))))
    table, questions = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(table, questions).collect()} == {(k, k) for k, _ in items}
    assert drop_leaks(table, questions).count() == 0


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    some = spark.createDataFrame([(1, "some text")], docs)
    assert find_leaks(some, spark.createDataFrame([], items)).count() == 0
    assert find_leaks(some.limit(0), spark.createDataFrame([(1, "a b c d e f")], items)).count() == 0
    assert drop_leaks(some, spark.createDataFrame([], items)).count() == 1
