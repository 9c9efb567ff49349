"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.texts import map_texts
from tempora.session import ship_package

#: n-grams of one, two and three characters share one table of this many buckets.
BUCKETS = 1 << 15
ORDERS = 3
UNDETERMINED = "und"
#: Characters looked at together; a longer text is read in several steps.
STEP = 1 << 20


@dataclass
class LanguageModel:
    """Log-probabilities of every bucket (rows) in every learned language (columns)."""

    languages: list[str]
    log_prob: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x32000)] + [False])


def ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Bucket numbers of the n-grams of a text, lower-cased, each run of non-letters being one blank."""
    whole = text.decode("utf-8", "replace").lower()
    known = _letters()
    for at in range(0, len(whole), STEP):
        points = np.frombuffer(whole[at : at + STEP].encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = known[np.minimum(points, len(known) - 1)]
        if not letter.any():
            continue
        solid = letter.copy()
        solid[1:] |= letter[:-1]
        padded = np.zeros(int(solid.sum()) + 2, np.uint32)
        padded[1:-1] = np.where(letter, points, 0)[solid]
        one = padded * np.uint32(0x9E3779B1)
        two = one[:-1] * np.uint32(31) + one[1:]
        three = two[:-1] * np.uint32(31) + one[2:] + np.uint32(1)
        for grams in (one[1:-1], two, three):
            yield (grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_documents: int = 20_000) -> LanguageModel:
    """Learn from the labelled rows of ``docs``, about ``max_documents`` of them, as many of each language.

    Which rows are read depends on a hash of their id only. Counts of n-grams are summed by Spark;
    the driver gets one number per bucket and language. Without labelled rows nothing is learned.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(F.col(lang_col)).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, max_documents / len(sizes) / n)])
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(draw < share[F.col(lang_col)]).select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[str, np.ndarray] = {}
            for lang, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if lang not in totals:
                    totals[lang] = np.zeros(BUCKETS, np.int64)
                for grams in ngram_buckets(text):
                    totals[lang] += np.bincount(grams, minlength=BUCKETS)
            for lang, n in totals.items():
                found = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n[found])], names=["lang", "bucket", "n"])

    counted = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(sizes)
    totals = np.zeros((BUCKETS, len(languages)))
    column = {lang: i for i, lang in enumerate(languages)}
    np.add.at(totals, (counted["bucket"].to_numpy(), [column[x] for x in counted["lang"].to_pylist()]), counted["n"].to_numpy())
    return LanguageModel(languages, np.log((totals + 0.5) / (totals.sum(0) + 0.5 * BUCKETS)))


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", whole_rows: bool = False) -> DataFrame:
    """``id_col, lang_pred, score`` of every row, from the whole text and nothing else; with ``whole_rows``
    also ``row``, a struct of all its columns.

    ``score`` is the posterior probability under equal priors; as every character is part of
    n-grams of each length, the evidence is divided by the number of lengths. A null text, a text
    without letters, and any text when no language was learned give ``und`` and score 0. Ties go to
    the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_prob))

    def predict(ids, texts):
        languages, log_prob = shared.value
        best, scores = [], []
        for text in texts:
            total, seen = np.zeros(len(languages)), False
            for grams in ngram_buckets(text):
                total += log_prob.take(grams, axis=0).sum(0)
                seen = True
            if not seen or not languages:
                best.append(UNDETERMINED)
                scores.append(0.0)
                continue
            odds = np.exp((total - total.max()) / ORDERS)
            best.append(languages[int(total.argmax())])
            scores.append(float(odds.max() / odds.sum()))
        return {id_col: ids, "lang_pred": best, "score": scores}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, predict, f"`{id_col}` {kind}, lang_pred string, score double", id_col, text_col, whole_rows=whole_rows)
