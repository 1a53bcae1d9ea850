"""Collocations against a brute-force count. All texts are made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from rollfold.llm import phrases
from rollfold.llm.phrases import collocations

SCHEMA = "text string, lang string, n long, phrase string"  # the last two clash with names used inside


def brute_force(rows, min_count, longest, top):
    f, total = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total["und" if lang is None else lang] += len(words)
            for k in range(1, longest + 1):
                f["und" if lang is None else lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * a >= 80 * count[p[i:i + k]]}
        ranked = []
        for p in frequent.keys() - inner:
            score, k = min((2000000 * frequent[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -frequent[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def texts(count):
    random.seed(5)
    words = ["New", "york", "City", "of", "the", "É", "é", "a\x1cb", "a\xa0b", "\x00", " ", "hall", "İ"]
    joints = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\x0b"]
    for _ in range(count):
        yield "".join(random.choice(words[:random.choice([3, 6, 13])]) + random.choice(joints) for _ in range(random.randint(0, 40)))


@pytest.mark.parametrize("block, bits", [(4_000_000, 1 << 28), (300, 1 << 15)])  # small blocks, and a filter that is full
def test_equals_brute_force(spark, monkeypatch, block, bits):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    monkeypatch.setattr(phrases, "FILTER_BITS", bits)
    random.seed(1)
    rows = [(t, random.choice(["en", "en", "en", "und", None, ""])) for t in texts(1500)]
    rows += [(None, "en"), ("", None), ("ha " * 50_000, "de"), ("ha ha", "de")] + [("the same text, again", "en")] * 40
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(6)
    found = sorted(map(tuple, collocations(docs, min_count=12, top=25).collect()))
    assert len(found) > 50
    assert found == brute_force(rows, 12, 4, 25)


def test_repeated_words_are_looked_up_once(monkeypatch):
    asked = []

    class Vocabulary(phrases._Vocabulary):
        def __getitem__(self, word):
            asked.append(word)
            return super().__getitem__(word)

    monkeypatch.setattr(phrases, "_Vocabulary", Vocabulary)
    batch = pa.record_batch([["en"] * 100, ["To be  or not to be"] * 100], ["lang", "text"])
    [(words, langs)] = phrases._blocks([batch], 10_000)
    text = list(words)
    assert b" ".join(text[i] for i in langs["en"]) == b" . ".join([b"to be or not to be"] * 100) + b" ."
    assert sorted(asked) == [b".", b"be", b"not", b"or", b"to"]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
