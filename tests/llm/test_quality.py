import itertools
import re

import numpy as np

from skylane.llm import quality

WORD = re.compile("[^\x20\x09-\x0d]+")
COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def counted(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered), failed)


def test_counts(spark):
    texts = [None, "", " \n\t", "é ü\n\né ü\n é ü\r\n", "a b c d e f g h i " * 5, "x" * 3000 + " #*$%&|<> " + "x" * 3000]
    texts += ["\n".join(f"word{k} again $ 日本 {k % 7}" for k in range(40)), "same line here\n" * 9, "a b c d e f g h"]
    docs = spark.createDataFrame([(k, t, True) for k, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    model = quality.LineModel(np.zeros((quality.FEATURES, 2)), np.zeros((2, 2)))
    got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in quality.judge(docs.repartition(2), model).collect()}
    assert got == {k: counted(t) for k, t in enumerate(texts)}
    assert quality.keep_good(docs, model).columns == docs.columns


def test_decoding_finds_the_best_path():
    pick = np.random.default_rng(1)
    model = quality.LineModel(pick.normal(size=(3, 2)), pick.normal(size=(2, 2)))
    counts = np.array([0, 5, 1, 0, 8, 3])
    first = np.concatenate([[0], np.cumsum(counts)])
    features = pick.normal(size=(first[-1], 3))
    labels = model.decode(features, first)
    scores = features @ model.emit
    for a, b in zip(first, first[1:]):
        value = lambda path: sum(scores[a + k, s] for k, s in enumerate(path)) + sum(model.move[s, t] for s, t in zip(path, path[1:]))
        if b > a:
            assert tuple(labels[a:b]) == max(itertools.product((0, 1), repeat=b - a), key=value)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = quality.train(docs.where("doc_id % 2 = 0"), labels)
    got = quality.judge(docs.where("doc_id % 2 = 1"), model).where("NOT base_failed").join(labels, "doc_id").collect()
    good = [r.kept for r in got if r.quality == 1]
    bad = [r.kept for r in got if r.quality == 0]
    print(len(good), np.mean(good), len(bad), np.mean(bad))
    assert np.mean(good) >= 0.97 and np.mean(bad) <= 0.3


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{k}" for k in range(30)))], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge(docs, quality.train(docs, none)).first().kept
    assert quality.judge(docs.limit(0), quality.train(docs.limit(0), none)).collect() == []
