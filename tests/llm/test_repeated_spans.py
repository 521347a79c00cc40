import random

from spillway.llm.repeated_spans import remove_repeats
from spillway.session import run_dir


def sentences(n, seed):
    source = random.Random(seed)
    return " ".join(" ".join("".join(source.choices("abcdefghié", k=source.randint(2, 7))) for _ in range(source.randint(4, 9)))
                    .capitalize() + "." for _ in range(n))


def test_later_occurrences_go_and_everything_else_stays(spark):
    passage = sentences(12, 0)
    texts = {i: sentences(15, i + 1) for i in range(6)}
    rows = {
        10: texts[0] + " " + passage + " " + texts[1],
        11: texts[2][:-1] + " " + passage + " " + texts[3],  # pasted into the middle of a sentence
        12: passage,
        13: texts[4], 14: texts[4],
        15: texts[5] + "\n" + passage + "\n" + passage,
        16: None, 17: "", 18: "Short. Line.", 19: "Short. Line.", 20: "word " * 60_000,
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, removed string")
    found = {r.doc_id: r for r in remove_repeats(docs, run_dir(spark, "test")).collect()}
    assert set(found) == set(rows)
    for i in (10, 13, 16, 17, 18, 19, 20):
        assert found[i].text == rows[i] and found[i].removed == []
    assert found[12].text == found[14].text == ""
    assert found[11].text.startswith(texts[2][:-1]) and found[11].text.endswith(texts[3])
    assert found[15].text.startswith(texts[5])
    tail = len(" ".join(passage.split(". ")[-3:]))  # a run may end before the last sentences of a passage
    assert len(found[11].text) <= len(texts[2] + texts[3]) + tail
    assert len(found[15].text) <= len(texts[5]) + 2 * tail
    for i, r in found.items():
        gone = set().union(*(range(s.start, s.end) for s in r.removed)) if r.removed else set()
        assert "".join(c for k, c in enumerate(rows[i] or "") if k not in gone) == (r.text or "")


def test_any_fifty_repeated_words_are_found_without_punctuation(spark):
    source = random.Random(8)
    words = ["".join(source.choices("abcdefghi", k=source.randint(2, 7))) for _ in range(2000)]
    prose = lambda n: " ".join(source.choices(words, k=n))
    passages = [prose(50) for _ in range(150)]
    rows = [(i + 150 * k, f"{prose(40 + i % 9)} {p} {prose(45)}") for i, p in enumerate(passages) for k in (0, 1)]
    found = {r.doc_id: r.text for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), run_dir(spark, "test")).collect()}
    for i, text in rows:
        assert found[i] == text if i < 150 else passages[i - 150] not in found[i]
        assert found[i][:150] == text[:150] and found[i][-150:] == text[-150:]


def test_copies_of_one_sentence_and_of_unspaced_scripts_go(spark):
    source = random.Random(9)
    sentence = " ".join("".join(source.choices("abcdefghi", k=5)) for _ in range(25)) + "."
    scripts = ["".join(chr(source.randint(*span)) for _ in range(60)) for span in ((0x4E00, 0x9FA5), (0x3041, 0x3096), (0x0E01, 0x0E2E))]
    refrain = " ".join(["one two three four five six seven"] * 30)
    texts = [sentence, *scripts, sentence, *scripts, f"other 中文 {scripts[0]} end", refrain]
    found = [r.text for r in remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                            run_dir(spark, "test")).orderBy("doc_id").collect()]
    assert found[:4] == texts[:4] and found[4:8] == [""] * 4
    assert len(found[8]) < 45 and found[8].startswith("other 中文 ") and found[8].endswith("end")
    assert refrain.startswith(found[9].strip()) and 20 <= len(found[9].split()) < 40  # the first occurrence stays whole


def test_null_and_repeated_ids(spark):
    one, two, three = sentences(12, 20), sentences(12, 21), sentences(12, 22)
    rows = [(None, one), (5, one), (7, one), (3, two), (3, two), (None, three), (None, three), (8, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), run_dir(spark, "test")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == sorted(
        [(0, ""), (5, one), (7, ""), (3, two), (3, ""), (0, three), (0, ""), (8, "")])


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string"), run_dir(spark, "test")).count() == 0
