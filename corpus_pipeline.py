"""Corpus pipeline: from raw documents to packed training sequences, one stored table after each stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import language_id, line_dedup, near_dedup, packing, pii
from tempora.llm.jobs import BYTE_BPE, tokenizer_file
from tempora.session import output_dir
from tempora.sources.tables import read_table

#: ``row_id`` is unique, given by the first stage; ``doc_id`` may be null or repeated.
COLUMNS = ["row_id", "doc_id", "text", "lang", "source", "n_chars"]
#: A prediction under this probability is no better than a guess among several languages.
LEAST_SCORE = 0.5


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in COLUMNS])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or of no recognisable language; fill in the language of the others.

    Languages are learned from the labelled documents. Where none is labelled, all with a letter stay.
    """
    model = language_id.train(docs)
    if model.languages:
        found = language_id.predict_language(docs, model, whole_rows=True).where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
        docs = found.select("row.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred"))
    else:
        docs = docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.withColumn("row_id", F.monotonically_increasing_id()).select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds; a document that consisted of them alone goes."""
    cut = line_dedup.remove_repeated_passages(docs, "row_id")
    return _with_length(cut.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 in 100 of its five-word shingles."""
    kept = near_dedup.near_duplicates(docs, id_col="row_id").where("kept").select("row_id")
    return docs.join(kept, "row_id", "left_semi").select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of each piece of personal data."""
    spans = pii.find_personal_data(docs, "row_id").select("row_id", F.concat("base", "added").alias("__spans")).where(F.size("__spans") > 0)
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(pii.redact(F.col("text"), F.col("__spans")))
    return _with_length(docs.join(spans, "row_id", "left").withColumn("text", text))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_BPE))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each writes Parquet that the next one reads.

    Every run has its own folder below the session's output folder. Rows with a null or repeated
    ``doc_id`` are documents of their own in every stage.
    """
    folder = f"{output_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
