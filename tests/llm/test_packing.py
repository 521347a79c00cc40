import os
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from spillway.llm.packing import OPEN_WINDOWS, WindowPacker, pack_documents, vocabulary_file

TEXTS = [None, "", " ", "a", "two words", "  leading and  double blanks ", "line\n\nbreaks \n and\ttabs", "naïve Größe 12 345!",
         "<|endoftext|> and a<|endoftext|><|endoftext|> b", "it's we'll x  y", "word " * 5000, "same text", "same text"]


@lru_cache(1)
def reference_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def reference_ids(text):
    return reference_tokenizer().encode(text or "", add_special_tokens=False).ids + [1]


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    pieces = pack_documents(docs, vocabulary_file(), window_tokens=64, keep_ids=True).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.length == len(p.ids)
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(TEXTS):
        parts = sorted(by_document[i], key=lambda p: p.start)
        assert [x for p in parts for x in p.ids] == reference_ids(text)
        assert {p.doc_tokens for p in parts} == {len(reference_ids(text))}
    for parts in by_sequence.values():
        end = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end == 64 or end & (end - 1) == 0


def test_level_choice_minimises_the_sum_of_squares():
    random = np.random.default_rng(1)
    packer = WindowPacker(16)
    for _ in range(400):
        length = int(random.integers(1, 17))
        best = None
        for level in range(0, 17 - length):
            if level and not packer.counts[level]:
                continue
            after = packer.counts.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 16
            best = min(best or (1 << 60, 0), (int((after[1:16] ** 2).sum()), -level))
        assert packer.level_for(length) == -best[1]
        list(packer.add(0, bytes(4 * length)))


def test_open_windows_stay_bounded_when_nothing_fits_together():
    packer = WindowPacker(2048)
    windows = [w for i in range(3000) for w in packer.add(i, bytes(4 * 1500))]
    assert packer.open <= OPEN_WINDOWS
    windows += packer.finish()
    assert sum(len(p[2]) for w in windows for p in w) == 3000 * 1500 * 4


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary_file()).count() == 0
