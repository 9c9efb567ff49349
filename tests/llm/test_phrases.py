"""Collocations against a brute-force count on texts made up for the tests."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tempora.llm import phrases


def brute_force(rows, least, longest, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {k: v for k, v in counts.items() if v >= least}
    found = {}
    for (lang, *words), a in frequent.items():
        longer = [k[1:] for k, v in frequent.items() if k[0] == lang and len(k) > len(words) + 1 and v >= a]
        if len(words) < 2 or any(list(x[i : i + len(words)]) == words for x in longer for i in range(len(x))):
            continue
        n, cuts = totals[lang], []
        for k in range(1, len(words)):
            left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right, n))
    return sorted((lang, i, p.decode(), -a, left, right, n, -s) for lang, rows in found.items() for i, (s, a, p, left, right, n) in enumerate(sorted(rows)[:top], 1))


def texts():
    rng = random.Random(5)
    vocabulary = ["the", "of", "New", "YORK", "city", "Éa", "éa", "x\x1cy", "z z", "a", "b"]
    rows = [(None, "en"), ("", None), (" .. ,", "en"), ("a " * 40 + "a", "de"), ("New York city, " * 9, None)] * 2
    for _ in range(300):
        words = rng.choices(vocabulary, k=rng.randrange(30))
        rows.append(("".join(w + rng.choice([" ", " ", "  ", "\t", ". ", "\n", "\r\n"]) for w in words), rng.choice(["en", "en", "de", None, "und"])))
    return rows


def test_collocations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 500)
    docs = spark.createDataFrame(texts(), "text string, lang string").withColumn("phrase", F.lit("clash"))
    for least, longest, top in ((6, 5, 40), (2, 3, 2_000)):
        found = phrases.collocations(docs, least, longest, top).collect()
        assert sorted(map(tuple, found)) == brute_force(texts(), least, longest, top)
    assert phrases.collocations(docs.limit(0)).isEmpty()


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 3_000_000_000_003, 7_000_000_000_000_001, 5_000_000_000_009, 3_000_000_000_011
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long").select(phrases.cut_score().alias("score")).first()
    assert row["score"] == 1000 * a * n // (left * right)


def test_counts_of_phrases_travel_packed(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(2_000)]
    made_up = [(" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(2_000)], k=500)), "en") for _ in range(200)]
    relation = phrases.occurrences(spark.createDataFrame(made_up, "text string, lang string").coalesce(1), "text", "lang").cache()
    relation = phrases._keep_frequent(relation, phrases._frequent_words(relation, 2), extend=False)
    rows = phrases._pairs_of_blocks(relation, 4).collect()
    seen = Counter(word for text, _ in made_up for word in text.split())
    pairs = sum(len(phrases._unpack(pa.scalar(row["n"]), np.int64)) for row in rows)
    assert pairs == len({pair for text, _ in made_up for pair in pairwise(text.split()) if seen[pair[0]] > 1 < seen[pair[1]]})
    assert sum(len(row[c]) for row in rows for c in ("places", "first", "second", "n")) < 6 * pairs  # plain rows take 32 bytes
    assert {row["part"] for row in rows} == {0, 1, 2, 3}
