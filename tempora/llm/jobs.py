"""The corpus jobs: each applies one operator to the whole ``documents`` table of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import exact_dedup, language_id, line_dedup, near_dedup, packing, phrases, pii, quality, secrets, sentencepiece_codec, warc
from tempora.session import table_path
from tempora.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def span_text(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end``, comma-joined. ``kinds`` names kinds that are stored as numbers."""
    kind = (lambda s: F.get(F.array(*[F.lit(k) for k in kinds]), s["kind"])) if kinds else (lambda s: s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of three lines or more that an earlier document holds."""
    return line_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of those spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != secrets.LEARNED)
    return found.select("doc_id", *[count(k) for k in secrets.KINDS], F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document tokenised and packed into sequences of 1024 tokens, with a checksum of its ids."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_BPE), with_ids=False)


def held_out() -> Column:
    """A third of all documents, by a checksum of the id, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    predicted = language_id.predict_language(docs, language_id.train(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 in 100 or more."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), percent=85, shingle=3)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by pattern, a digest of those spans, and all spans."""
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda i, kind: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}")
    every = F.array_sort(F.concat("base", "added"))
    return found.select("doc_id", *[count(i, k) for i, k in enumerate(pii.KINDS[:4])], F.sha2(span_text(F.col("base"), pii.KINDS), 256).alias("base_sha256"), span_text(every, pii.KINDS).alias("spans"))


def encode_sentencepiece(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked against the original library and by decoding."""
    return sentencepiece_codec.encode_and_verify(read_table(spark, tables_dir, "documents"), tokenizer_file(PIECE_BPE))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, calibrated on the ``labels`` table."""
    judged = quality.judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", "anomaly")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts, the upper half of the ids arriving after a snapshot of the lower half."""
    docs = read_table(spark, tables_dir, "documents")
    ends = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    middle = ((ends["low"] or 0) + (ends["high"] or 0)) // 2
    return exact_dedup.find_copies(docs, F.col("doc_id") > middle)


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, of 2 to 5 words that occur 100 times or more."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"), least=100, longest=5, top=2_000)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record and return what the archives then hold."""
    path = table_path(spark, f"warc/{uuid.uuid4().hex}")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path, revisit_bytes=100)
    found = warc.read_archives(spark, path, with_payload=False)
    return found.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
