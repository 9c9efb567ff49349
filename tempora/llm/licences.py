"""Licence scan of file trees. Built from DataFrame functions only.

The paragraphs and lines of a file that speak of licensing are compared with known notices by the cosine
of their sparse TF-IDF vectors. A file without a notice of its own takes the licence of the nearest
directory above it that holds a licence file. A file whose own notice is not a known one takes none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.licence_notices import LICENCE_NOTICES
from tempora.session import cut_lineage

#: A paragraph without any of these cannot be part of a notice.
NOTICE_CUE = r"(?i)licen[cs]e|copyright|permission|permitted|redistribut|warrant|public domain|free software"
#: Wording that puts the file itself under some licence, known or not.
OWN_NOTICE = r"(?i)\b(?:licen[cs]ed|released|distributed|available|governed)\s+(?:under|by)\b[^.\n]*(?:licen[cs]e|\bcc\b|terms)|\blicen[cs]ed\s+under\b|spdx-license-identifier|permission\s+is\s+hereby\s+granted|redistribution\s+and\s+use\b"
#: Wording that leaves the licence to a licence file.
SEE_FILE = r"\b(?i:see|in)\s+(?:(?i:the|accompanying|root|top-level)\s+)*(?:LICEN[CS]E|COPYING)\b"
#: Lines of nothing but white space and comment marks part paragraphs.
PARAGRAPH_END = r"\n[ \t\r*#/;-]*(?=\n)"
LICENCE_FILE = r"(?i)^(?:licen[cs]e|copying|notice)(?:\.[a-z]+)?$"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?![0-9])"), lambda w: w != "")


def match_notices(files: DataFrame, id_col: str, text_col: str, notices: list[tuple[str, str]], least: float = 0.6) -> DataFrame:
    """``id, licence, score``: the closest notice of each file whose cosine reaches ``least``.

    Compared are all its paragraphs with a cue together, each alone, and each line with a cue alone, so
    that a whole notice counts with the lines between its cues, and a short statement in a long file like
    one in a short file. Term frequencies in documents are counted over the notices of
    the whole corpus; only those of terms in ``notices`` are kept, and any other term weighs as a term
    seen once. Equal scores go to the first licence by name.
    """
    spark = files.sparkSession
    cued = lambda end: F.filter(F.split(F.col(text_col), end), lambda part: part.rlike(NOTICE_CUE))
    marked = files.where(F.col(id_col).isNotNull() & F.col(text_col).rlike(NOTICE_CUE)).select(F.col(id_col).alias("id"), cued("\n").alias("lines"), cued(PARAGRAPH_END).alias("parts"))
    units = marked.select("id", F.posexplode(F.array_distinct(F.concat(F.array(F.array_join("parts", "\n")), "parts", "lines"))).alias("unit", "text"))
    counts = cut_lineage(units.select("id", "unit", F.explode(_terms(F.col("text"))).alias("term")).groupBy("id", "unit", "term").agg(F.count("*").alias("tf")), "notice_terms")

    known = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, licence string, words string")
    known = known.select("notice", "licence", F.explode(_terms(F.col("words"))).alias("term")).groupBy("notice", "licence", "term").agg(F.count("*").alias("times"))
    total = F.lit(float(counts.select("id", "unit").distinct().count() + len(notices)))
    seen = counts.join(F.broadcast(known.select("term").distinct()), "term").groupBy("term").agg(F.count("*").alias("df"))
    weight = 1 + F.log((1 + total) / (1 + F.coalesce("df", F.lit(0))))
    known = known.join(F.broadcast(seen), "term", "left").withColumn("idf", weight)  # as many rows as the notices have terms
    norms = known.groupBy("notice").agg(F.sqrt(F.sum((F.col("times") * F.col("idf")) ** 2)).alias("norm"))
    known = known.join(norms, "notice").select("licence", "notice", "term", "idf", (F.col("times") * F.col("idf") / F.col("norm")).alias("share"))

    weighted = counts.join(F.broadcast(known.select("term", "idf").distinct()), "term", "left").withColumn("w", F.col("tf") * F.coalesce("idf", 1 + F.log((1 + total) / 2)))
    lengths = weighted.groupBy("id", "unit").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    dots = weighted.join(F.broadcast(known.select("term", "notice", "licence", "share")), "term").groupBy("id", "unit", "notice", "licence").agg(F.sum(F.col("w") * F.col("share")).alias("dot"))
    scored = dots.join(lengths, ["id", "unit"]).select("id", "licence", F.round(F.col("dot") / F.col("length"), 6).alias("score")).where(F.col("score") >= least)
    best = scored.groupBy("id").agg(F.min(F.struct((-F.col("score")).alias("low"), "licence")).alias("best"))
    return best.select("id", "best.licence", (-F.col("best.low")).alias("score"))


def scan_licences(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text", notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """``id_col, path, licence, score, found_in`` of every file.

    ``found_in`` is the file's own path, or that of the licence file it inherits from; ``licence`` and
    ``score`` are null where there is neither. A file that states a licence which no notice matches
    inherits nothing: ``found_in`` is its own path, without a licence. So it is for the files below a
    licence file of that kind. Of several licence files in one directory the best match counts, then the
    first path. Null and empty texts can only inherit; a null path inherits nothing.
    """
    named = lambda pattern: F.element_at(F.split(F.col(path_col), "/"), -1).rlike(pattern)
    states = (F.col(text_col).rlike(OWN_NOTICE) & ~F.col(text_col).rlike(SEE_FILE)) | (named(LICENCE_FILE) & ~named("(?i)^notice") & F.col(text_col).rlike(r"\S"))
    own = cut_lineage(match_notices(files, id_col, text_col, notices or LICENCE_NOTICES), "licence_matches")
    name = F.element_at(F.split("path", "/"), -1)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    tree = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.coalesce(states, F.lit(False)).alias("states")).withColumn("folder", folder).join(own, "id", "left")
    holders = tree.where(name.rlike(LICENCE_FILE) & (F.col("licence").isNotNull() | F.col("states"))).groupBy("folder").agg(F.min(F.struct(F.coalesce(-F.col("score"), F.lit(0.0)).alias("low"), "path", "licence")).alias("held"))

    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))
    folders = tree.where("folder IS NOT NULL").select("folder").distinct().select("folder", F.explode(above).alias("a")).select("folder", "a.*")
    nearest = folders.join(holders.withColumnRenamed("folder", "above"), "above").groupBy("folder").agg(F.max_by("held", "depth").alias("held"))
    found = tree.join(nearest, "folder", "left")
    has_own = F.col("licence").isNotNull() | F.col("states")
    return found.select(
        F.col("id").alias(id_col),
        "path",
        F.when(has_own, F.col("licence")).otherwise(F.col("held.licence")).alias("licence"),
        F.when(has_own, F.col("score")).when(F.col("held.licence").isNotNull(), -F.col("held.low")).alias("score"),
        F.when(has_own, F.col("path")).otherwise(F.col("held.path")).alias("found_in"),
    )
