"""Importance resampling against brute force, boosted trees on made-up labels, and their odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from hotboard.llm import boosting, importance, quality, toxicity
from hotboard.llm.shared import labelled_texts

SCHEMA = "doc_id long, text string, n long, score long, rank long, weight long, label long, values string"


def frame(spark, rows):
    return spark.createDataFrame([(doc, text, 1, 2, 3, 4, 5, "v") for doc, text in rows], SCHEMA)


def made_up_texts(size, seed):
    rng = random.Random(seed)
    words = ["The", "é", "cat", "x1", "of", "w" * 70, "v" * 200, "on"]
    marks = [" ", ", ", "-", "\n"]
    return ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 80))) for _ in range(size)]


def buckets(text):
    lower = {k: k + 32 for k in range(65, 91)}
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) % 10000
                        for n in (1, 2, 3) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_draws_equal_brute_force(spark, percent):
    rows = [*enumerate(made_up_texts(300, 1)), (400, None), (401, ""), (None, "the cat " * 20)]
    rows += [rows[7], rows[7]]
    target = made_up_texts(40, 2)
    own = [buckets(text) for _, text in rows]
    corpus = Counter(b for _, found in own for b in found)
    wanted = Counter(b for text in target for b in buckets(text)[1])
    total, other = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (total + 10000) / ((corpus[b] + 1) * (other + 10000))))
            for b in corpus}
    scored = []
    for (doc, _), (words, found) in zip(rows, own):
        name = "" if doc is None else doc
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((words, -score, doc is None, doc or 0, (doc, len(found), weight, score)))
    able = sorted(row[1:] for row in scored if row[0] >= 20)
    drawn = [(*row[-1], rank) for rank, row in enumerate(able[:len(able) * percent // 100], 1)]
    rest = [(*row[-1], None) for row in able[len(drawn):]] + [(*row[-1], None) for row in scored if row[0] < 20]
    found = importance.resampled(frame(spark, rows).repartition(4), frame(spark, enumerate(target)), percent)
    assert Counter(map(tuple, found.collect())) == Counter(drawn + rest)


def test_bracket_widens_until_it_holds_the_cutoff(spark):
    rows = spark.createDataFrame([(k, k // 500) for k in range(2000)], "doc_id long, score long")
    last = importance.cutoff(rows, 1250, 2000, accuracy=3)
    assert (last["score"], last["doc_id"]) == (1, 749)


def test_long_texts_count_like_short_ones():
    from hotboard.llm.arrays import flat, word_spans
    import pyarrow as pa

    data, offsets = flat(pa.array(["ab cde " * 40, "x" * 100, "", "q r"]))
    spans = [(at + int(a), at + int(b)) for at, _, starts, ends in word_spans(data, offsets, size=16)
             for a, b in zip(starts, ends)]
    whole = [(int(a), int(b)) for _, _, starts, ends in word_spans(data, offsets) for a, b in zip(starts, ends)]
    assert spans == whole and len(whole) == 83


def test_statistics_do_not_depend_on_the_batch():
    import pyarrow as pa
    from hotboard.llm.arrays import flat

    texts = [*made_up_texts(30, 3), "", None, "a"]
    together = quality.statistics(*flat(pa.array(texts)))
    alone = np.concatenate([quality.statistics(*flat(pa.array([text], pa.string()))) for text in texts])
    assert np.allclose(together, alone) and np.isfinite(together).all()


def test_trees_learn_a_rule_of_two_features():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(3000, 4))
    label = ((values[:, 0] > 0.3) ^ (values[:, 2] > -0.2)).astype(int)
    trees = boosting.fit(values[:2000], label[:2000], np.ones(2000))
    assert ((trees.scores(values[2000:]) > 0.5) == label[2000:]).mean() > 0.97
    alike = boosting.fit(values[:50], np.ones(50, int), np.ones(50))
    assert (alike.scores(values[:5]) > 0.9).all()


def test_quality_of_unseen_documents(spark):
    rng = random.Random(4)
    good = [" ".join(rng.choices(["the", "house", "stood", "on", "a", "hill."], k=rng.randint(20, 90))) for _ in range(200)]
    poor = [" ".join(f"{w}###" for w in text.split()) for text in good[:80]]
    docs = frame(spark, enumerate([*good, *poor, None, ""]))
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(280) if k % 4], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.scored(docs, quality.train(docs, labels)).collect()}
    assert all(found[k].predicted == (k < 200) for k in range(280))
    assert 0 <= found[280].score <= 1 and found[280].score == found[281].score


def test_labelled_texts_take_each_document_once(spark):
    docs = frame(spark, [(1, "a"), (1, "b"), (2, "c"), (3, None), (4, "d"), (None, "e")])
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, 0), (5, 1), (None, 1), (4, None), (4, 7)],
                                   "doc_id long, toxic int")
    found = [(r.label, r.text) for r in labelled_texts(docs, labels, "toxic", 10).collect()]
    assert len(found) == 3 and {(0, "c"), (0, None)} < set(found) and dict(found)[1] in "ab"
    assert labelled_texts(docs, labels, "toxic", 1).count() == 2


def test_no_rows(spark):
    docs, labels = frame(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert importance.resampled(docs, docs).count() == 0
    some = frame(spark, [(1, "one two"), (2, None)])
    assert quality.scored(docs, quality.train(docs, labels)).count() == 0
    assert [r.score for r in quality.scored(some, quality.train(some, labels)).collect()] == [0.5, 0.5]
    assert toxicity.scored(docs, toxicity.train(docs, labels)).count() == 0
    assert toxicity.scored(some, toxicity.train(some, labels)).count() == 2
