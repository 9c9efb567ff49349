"""Deduplication operators against brute force on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tempora.llm import exact_dedup, line_dedup, near_dedup
from tempora.llm.components import connected_components


def varied_texts():
    """Families of near copies, exact copies, short and odd texts."""
    rng = random.Random(3)
    texts = [None, "", " \n", "a", "A", "a b", "a b c", "a  b c"]
    for _ in range(8):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([20, 60, 200]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
        texts.append(texts[-1].upper())
    return texts


def test_near_duplicates_equal_brute_force(spark):
    texts = varied_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("hub", F.lit("clash"))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs, 85, 3).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_dedup.near_duplicates(docs.limit(0)).isEmpty()


def test_bands_find_pairs_at_any_threshold():
    assert near_dedup.banding(85) == (21, 6) and near_dedup.banding(80) == (25, 5)
    for percent in range(10, 101):
        bands, rows = near_dedup.banding(percent)
        assert bands * rows <= near_dedup.SAMPLES and (1 - (percent / 100) ** rows) ** bands <= 1 / 20_000


def test_near_copies_among_documents_that_share_half_their_text(spark):
    rng = random.Random(5)
    common, texts = [f"c{i}" for i in range(150)], []
    for i in range(300):
        own = [f"p{i}x{j}" for j in range(100)]
        texts += [" ".join(common + own), " ".join(common + own[:-5] + [f"q{i}x{rng.random()}"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, 85, 3).collect()
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in found)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(1, 20)] + [(40, 41), (41, 40), (7, 7)], "a long, b long")
    assert {r["id"]: r["component"] for r in connected_components(links).collect()} == {i: 1 for i in range(1, 21)} | {40: 40, 41: 40}


def test_exact_copies_equal_brute_force(spark):
    texts = [None, "", "a b", "a\n\tb", "A b", " a b", "a b", "x" * 50_000, "x" * 50_000, "é", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("digest", F.lit(1))
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for arrives in (F.col("doc_id") > 4, F.col("doc_id") < 4, F.lit(True), F.lit(False)):
        for r in exact_dedup.find_copies(docs, arrives).collect():
            same = [i for i, t in enumerate(plain) if t == plain[r["doc_id"]]]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (same[0], len(same), r["doc_id"] == same[0])
            assert r["text_sha256"] == hashlib.sha256(plain[r["doc_id"]].encode()).hexdigest()
    assert exact_dedup.find_copies(docs.limit(0), F.lit(True)).isEmpty()


def test_fuse_filter_has_no_false_negative():
    rng = np.random.default_rng(1)
    for n in (1, 2, 50, 20_000):
        keys = rng.integers(0, 2**63, n).astype(np.uint64)
        built = exact_dedup.build_filter(keys)
        assert exact_dedup.in_filter(keys, *built).all()
        assert exact_dedup.in_filter(rng.integers(0, 2**63, 50_000).astype(np.uint64), *built).mean() < 0.01


def test_repeated_passages_go_once(spark):
    rows = [
        (1, "a\nb\nc\nd"), (2, "x\na\n\nb \nc\ny"), (3, "a\nb\nz"), (4, "r\nr\nr\nr\nr"), (5, None), (6, ""), (7, "a\nb\nc\nd"), (None, "a\nb\nc"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines_removed", F.lit("old")).withColumn("first", F.lit(0))
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert found == {
        1: ("a\nb\nc\nd", 0), 2: ("x\ny", 4), 3: ("a\nb\nz", 0), 4: ("r\nr\nr", 2), 5: (None, 0), 6: ("", 0), 7: ("", 4), None: ("a\nb\nc", 0),
    }


def test_repeated_passage_inside_a_line_goes(spark):
    rng = random.Random(8)
    sentence = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n)).capitalize() + "."
    passage = " ".join(sentence(10) for _ in range(5))
    before, after, other, end = sentence(30), sentence(30), sentence(12), sentence(9)
    rows = [
        (1, f"{other} {passage}"), (2, f"{before} {passage} {after}\nlast line"), (3, f"first line\n{passage}\n{end}"),
        (4, f"{before} By J. R. R. Smith. Yes. No."), (5, f"{after} By J. R. R. Smith. Yes. No."),
    ]
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: (f"{before} {after}\nlast line", 1), 3: (f"first line\n{end}", 1), 4: (rows[3][1], 0), 5: (rows[4][1], 0)}


def test_copies_where_ids_repeat_or_lack(spark):
    rows = [(1, "a"), (1, "b"), (5, "a"), (None, "c"), (None, "c"), (6, "b"), (7, "d")]
    docs = spark.createDataFrame([(i, t, i is not None and i > 3 or t == "c" and n == 4) for n, (i, t) in enumerate(rows)], "doc_id long, text string, new boolean")
    found = exact_dedup.find_copies(docs, F.col("new")).select("doc_id", "keep_id", "group_size", "text_sha256").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(1, 1, 2, "a"), (1, 1, 2, "b"), (5, 1, 2, "a"), (6, 1, 2, "b"), (7, 7, 1, "d"), (None, None, 2, "c"), (None, None, 2, "c")]
    assert Counter(tuple(r) for r in found) == Counter((i, k, n, digest(t)) for i, k, n, t in expected)
