import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spillway.llm.best_fit import best_fit, pack_tightly
from spillway.llm.packing import vocabulary_file
from tests.llm.test_packing import TEXTS, reference_ids


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_best_fit_puts_each_item_into_the_fullest_bin_with_room(lengths):
    filled: list[int] = []
    for length in sorted(lengths, reverse=True):
        open_bins = [k for k, f in enumerate(filled) if f + length <= 40]
        if open_bins:
            filled[max(open_bins, key=filled.__getitem__)] += length
        else:
            filled.append(length)
    bins, offsets = best_fit(np.array(lengths, np.int64), 40)
    assert sorted(np.bincount(bins, lengths).tolist() if lengths else []) == sorted(filled)
    places = sorted(zip(bins, offsets, lengths))
    for (a, x, length), (b, y, _) in zip(places, places[1:]):
        assert y == (x + length if a == b else 0)


def test_pieces_rebuild_documents_and_sequences_have_no_gaps(spark, tmp_path):
    texts = TEXTS + ["w " * n for n in range(1, 300)] + ["token " * 63, "token " * 64]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 1)] * 2,
                                 "doc_id long, text string, length int").repartition(5)
    for group in (20_000, 40):  # one round, and several
        found = pack_tightly(docs, vocabulary_file(), f"{tmp_path}/{group}", 64, keep_ids=True, group=group).collect()
        by_document, by_sequence = defaultdict(list), defaultdict(list)
        for p in found:
            assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
            by_document[p.doc_id].append(p)
            by_sequence[p.sequence_id].append(p)
        assert len(by_document.pop(None)) == 2
        for i, text in enumerate(texts):
            parts = sorted(by_document[i], key=lambda p: p.piece)
            assert [p.piece for p in parts] == list(range(len(parts)))
            assert [x for p in parts for x in p.ids] == reference_ids(text)[:-1] + [0]
            assert all(p.length == 64 for p in parts[1:])
            assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        for parts in by_sequence.values():
            end = 0
            for p in sorted(parts, key=lambda p: p.offset):
                assert p.offset == end
                end += p.length
            assert end <= 64
        assert len(by_sequence) <= 1.02 * sum(p.length for p in found) / 64 + 1


def test_a_table_without_documents_gives_no_pieces(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_tightly(docs, vocabulary_file(), str(tmp_path)).count() == 0
