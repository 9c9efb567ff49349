"""All stages of the corpus pipeline on small rows made up for the tests."""

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, folder, rows):
    """The documents after each stage but the last, and the packed pieces."""
    docs, tables = spark.createDataFrame(rows, SCHEMA), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(os.path.join(folder, name))
        docs = spark.read.parquet(os.path.join(folder, name))
        tables.append(docs.collect())
    return tables


def words(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def test_null_and_repeated_ids_pass_all_stages(spark, tmp_path):
    mail = " write to someone@example.org"  # made-up address
    rows = [(i, t, "en", "s", len(t)) for i, t in [(None, words(1) + mail), (None, words(2)), (7, words(3) + mail), (7, words(4) + mail), (7, words(3) + mail), (8, words(2))]]
    *_, redacted, packed = run_stages(spark, str(tmp_path), rows)
    mark = " write to <EMAIL>"
    assert sorted(r["text"] for r in redacted) == sorted([words(1) + mark, words(2), words(3) + mark, words(4) + mark])
    assert sorted(r["doc_id"] or 0 for r in packed if r["piece"] == 0)[-2:] in ([7, 7], [7, 8]) and len(packed) == 4


def test_documents_stay_where_no_language_is_labelled(spark, tmp_path):
    rows = [(1, words(1), None, "s", 1), (2, words(2), None, "s", 1), (3, None, None, "s", 0), (4, "12 $ !", None, "s", 6)]
    first, *_, packed = run_stages(spark, str(tmp_path), rows)
    assert sorted(r["doc_id"] for r in first) == sorted(r["doc_id"] for r in packed) == [1, 2]
