"""Collocations and their counters against brute force, over small rows that the tests make up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hotboard.llm import collocations, quotient_filter

SCHEMA = "doc_id long, text string, lang string, n long, word string, id long, total long"


def made_up_texts(seed=1, size=60):
    rng = random.Random(seed)
    words = ["New", "york", "new", "é", "the", "of", "x" * 90, "city", "\x00a", "a"]
    texts = []
    for _ in range(size):
        parts = []
        for _ in range(rng.randint(0, 60)):
            parts += rng.choice([["new", "york", "city"], ["the", "É"], [rng.choice(words)], [rng.choice(words)]])
            parts.append(rng.choice([" ", " ", " ", "  ", "\t"] * 3 + [". ", ",", "\n", "! "]))
        texts.append(" ".join(parts))
    return [*texts, texts[0], None, "", " . ", "of the " * 300]


def brute_force(rows, least, top, within):
    lower = {k: k + 32 for k in range(65, 91)}
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"].update(
                tuple(words[k:k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1))
    out = set()
    for lang, count in counts.items():
        total = sum(n for phrase, n in count.items() if len(phrase) == 1)
        phrases = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        found = []
        for phrase, a in phrases.items():
            inside = any(100 * b >= within * a and len(other) > len(phrase) and phrase in (other[:2], other[1:])
                         for other, b in phrases.items())
            if not inside:
                score, _, left, right = min(
                    (1000000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                    for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out |= {(lang, rank, phrase.decode(), -a, left, right, total, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("least, top, within", [(10, 2000, 50), (2, 7, 90)])
def test_phrases_equal_brute_force(spark, monkeypatch, least, top, within):
    monkeypatch.setattr(collocations, "HELD", 500)  # several filters per task
    rows = [(text, ["en", "de", None][k % 3]) for k, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame([(k, text, lang, 1, "w", 2, 3) for k, (text, lang) in enumerate(rows)], SCHEMA)
    found = collocations.collocations(docs.repartition(3), least, top, within).collect()
    expected = brute_force(rows, least, top, within)
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_scores_are_exact_beyond_64_bits(spark):
    row = (3_000_000_001, 5_000_000_007, 4_000_000_003)
    frame = spark.createDataFrame([row], "a long, l long, r long")
    found = frame.select(collocations._score(frame.a, frame.l, frame.r)).first()[0]
    assert found == 1000000 * row[0]**2 // (row[1] * row[2])


@pytest.mark.parametrize("dealt", [1, 2])
@pytest.mark.parametrize("keys", [40, 30_000])
def test_filters_are_lossless_and_merge(keys, dealt):
    rng = np.random.default_rng(keys)
    width, words = 6, 3
    ids = [rng.integers(0, 2**48, keys, np.uint64) for _ in range(words)]
    ids[0][:keys // 2] = ids[0][0]  # one frequent word
    times = rng.choice([1, 2, 254, 255, 256, 10**12], keys)
    expected, packed = Counter(), {}
    for _ in range(3):
        chosen = rng.choice(keys, keys // 2)
        columns = [column[chosen] for column in ids]
        for key, n in zip(zip(*(c.tolist() for c in columns)), times[chosen].tolist()):
            expected[key] += n
        parts = quotient_filter.counted([quotient_filter.permuted(columns, width), *columns[1:]], times[chosen])
        for shard, data in quotient_filter.filters(*parts, width, dealt):
            packed.setdefault(shard, []).append(data)
    found = Counter()
    for shard, data in packed.items():
        columns, counts = quotient_filter.merged(data, shard, words, width, dealt, block=1000)
        columns[0] = quotient_filter.permuted(columns, width)
        for key, n in zip(zip(*(c.tolist() for c in columns)), counts.tolist()):
            assert key not in found
            found[key] = n
    assert found == expected


def test_keys_with_equal_first_parts_stay_apart():
    first = np.array([5, 5, 5, 1], np.uint64)
    second = np.array([9, 2, 9, 2], np.uint64)
    columns, counts = quotient_filter.counted([first, second], None)
    assert [c.tolist() for c in columns] == [[1, 5, 5], [2, 2, 9]] and counts.tolist() == [1, 1, 2]


def test_word_ids_widen_until_they_are_unique(spark, monkeypatch):
    monkeypatch.setattr(collocations, "WIDTHS", (1, 2, 6))
    docs = spark.createDataFrame([(" ".join(f"w{k}" for k in range(300)), "en")], "text string, lang string")
    words, _, width = collocations.word_table(docs)
    assert width == 6 and words.select("id").distinct().count() == 300


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
