import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from skylane.llm.packing import pack, plan_patterns

FILE = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def test_round_trip(spark):
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdeéßñΣσİ.,'|<>7-日́") for _ in range(pick.randint(1, 9)))
    rows = [(k, " ".join(word() for _ in range(pick.choice([1, 30, 400, 3000])))) for k in range(60)]
    rows += [(70, None), (71, ""), (72, "It's. <|endoftext|> <|ENDOFTEXT|>.,a don't,we'll A.B,C x ́a"), rows[0], (None, "x"), (73, "y" * 20000)]
    docs = spark.createDataFrame([(d, t, "z") for d, t in rows], "doc_id long, text string, length string")
    got = pack(docs.repartition(3), FILE, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(FILE)
    expected = []
    for doc, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected += [(doc, at, ids[at : at + 4096], len(ids)) for at in range(0, len(ids), 4096)]
    assert sorted(((r.doc_id, r.start, r.ids, r.doc_tokens) for r in got), key=repr) == sorted(expected, key=repr)
    sequences = {}
    for r in got:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= sum(r.length for r in got) / 4096 * 1.05 + 2


@pytest.mark.parametrize("seed", range(5))
def test_patterns_use_every_piece_once(seed):
    pick = np.random.default_rng(seed)
    counts = np.zeros(4097, dtype=np.int64)
    sizes = np.clip(pick.lognormal(5 + seed / 2, 1.2, 50_000).astype(int), 1, 4096)
    np.add.at(counts, sizes, 1)
    used = np.zeros_like(counts)
    patterns = plan_patterns(counts)
    for need, n in patterns:
        assert n > 0 and sum(size * m for size, m in need.items()) <= 4096
        for size, m in need.items():
            used[size] += n * m
    assert (used == counts).all()
    assert sum(n for _, n in patterns) <= 1.02 * sizes.sum() / 4096 + 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
