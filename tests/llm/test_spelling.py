"""Spelling variants against a comparison of all words, on words made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tempora.llm import spelling


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}


def brute_force(counts, ratio):
    letters, found = set("".join(counts)), {}
    for word, n in counts.items():
        near = [w for w in edits(word, letters) if w in counts and w != word]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= ratio * n else None
        found[word] = [form, None, n, len(near), counts[form] if form else None]
    for word, row in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        row[1] = root
    return sorted((w, *row) for w, row in found.items())


def counted_words():
    rng = random.Random(4)
    words = {}
    for _ in range(60):
        word = "".join(rng.choices("abcdeéÿß", k=rng.randrange(3, 12)))
        for _ in range(12):
            words[word] = rng.choice([2, 3, 20, 30, 300, 5000])
            at = rng.randrange(len(word) + 1)
            word = rng.choice([word[:at] + rng.choice("abé") + word[at + 1 :], word[:at] + word[at + 1 :] or "x", word[:at] + rng.choice("abc") + word[at:]])
    words["a" * 300_000] = 2
    words["a" * 300_001] = 40
    return words


def test_variants_equal_brute_force(spark, monkeypatch):
    words = counted_words()
    short = {w: n for w, n in words.items() if len(w) < 1000}
    for cell, leaf in ((20_000, 128), (15, 4)):  # one cell a length, and many
        monkeypatch.setattr(spelling, "CELL", cell)
        monkeypatch.setattr(spelling, "LEAF", leaf)
        found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
        assert sorted(tuple(r) for r in found if len(r["word"]) < 1000) == brute_force(short, 10)
        assert {r["root"] for r in found if len(r["word"]) > 1000} == {"a" * 300_001}


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Straße ABC abc-Abc", "abc_ÀB×c àb" + " xyz" * 50_000, "Abc ŵabc"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("n", F.lit("clash"))
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) > 2)
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs, 3, 2).collect()}
    assert found == {w: n for w, n in expected.items() if n >= 2}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).isEmpty()
