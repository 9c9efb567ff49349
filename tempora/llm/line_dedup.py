"""Removal of passages that repeat across a corpus, found by overlapping windows of three sentences.

Built from DataFrame functions only. Lines are split at sentence ends, so a passage is found wherever it
starts or ends in a line. A window is three consecutive sentences or short lines, compared without
surrounding white space. The first occurrence in the corpus (smallest id, then position) keeps its
text; the sentences of every later occurrence go.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.session import cut_lineage

BLANK = " \t\r\x0b\x0c"


#: Between sentences of a line. Initials and abbreviations with inner stops end none. The first condition looks
#: at one character only, so that most places in a text are passed over at once.
SENTENCE_END = r"(?<=[ 。！？])(?=\S)(?:(?<=[。！？])|(?<=[.!?] )(?<=[^\s.][^\s.][.!?] )|(?<=[\"')\]»”’] )(?<=[^\s.][.!?][\"')\]»”’] ))"
#: Positions number the sentences of a text: line number times this, plus number in the line.
LINE = 1 << 31
#: Characters that a window inside fewer lines than it has sentences must hold, so that no name or phrase goes.
LEAST = 40


def _position(line: Column, sentence: Column) -> Column:
    return line.cast("long") * LINE + sentence


def _sentences(text: Column) -> Column:
    """Array of the sentences and short lines that are not blank, each with its position."""
    split = lambda line, i: F.transform(F.split(line, SENTENCE_END, -1), lambda part, j: F.struct(_position(i, j).alias("i"), F.btrim(part, F.lit(BLANK)).alias("line")))
    return F.filter(F.flatten(F.transform(F.split(text, "\n", -1), split)), lambda x: x.line != "")


def _windows(docs: DataFrame, lines: int) -> DataFrame:
    """``id, first, last, h, g`` of each window of ``docs`` (``id, solid``): first and last position, and 96
    bits of hash of the sentences between. Hashes are made after the windows are rows, in generated code."""
    shifted = [F.slice("solid", F.lit(j + 1), F.greatest(F.size("solid") - (lines - 1), F.lit(0))).alias(f"s{j}") for j in range(lines)]
    parts = [F.col(f"w.s{j}") for j in range(lines)]
    apart = reduce(and_, [F.shiftright(a.i, 31) < F.shiftright(b.i, 31) for a, b in zip(parts, parts[1:], strict=False)], F.lit(True))
    long = sum((F.length(x.line) for x in parts), F.lit(0)) >= LEAST
    rows = docs.select("id", F.explode(F.arrays_zip(*shifted)).alias("w")).where(apart | long)
    return rows.select("id", parts[0].i.alias("first"), parts[-1].i.alias("last"), F.xxhash64(*[x.line for x in parts]).alias("h"), F.hash(*[x.line for x in parts]).alias("g"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lines: int = 3) -> DataFrame:
    """Ranges to remove: ``id, ranges`` with merged ``{from, to}`` positions of sentences.

    Windows are counted per hash before anything is joined, so a passage that a third of all
    documents share is one partial row per task. A later occurrence that overlaps the kept one in
    the same text only loses the sentences beyond it.
    """
    solid = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), _sentences(F.col(text_col)).alias("solid"))
    windows = cut_lineage(_windows(solid, lines), "passage_windows")  # read twice, split once
    kept = (
        windows.groupBy("h", "g")
        .agg(F.min(F.struct("id", "first", "last")).alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
        .select("h", "g", "kept")
    )
    later = windows.join(kept, ["h", "g"]).where(F.struct("id", "first", "last") != F.col("kept"))
    start = F.when(F.col("id") == F.col("kept.id"), F.greatest(F.col("first"), F.col("kept.last") + 1)).otherwise(F.col("first"))
    ranges = later.select("id", start.alias("from"), F.col("last").alias("to")).where(F.col("from") <= F.col("to"))
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("from", "to"))),
        F.array().cast("array<struct<from:bigint,to:bigint>>"),
        lambda done, r: F.when(
            (F.size(done) > 0) & (r["from"] <= F.element_at(done, -1)["to"] + 1),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["from"].alias("from"), F.greatest(F.element_at(done, -1)["to"], r["to"]).alias("to"))),
            ),
        ).otherwise(F.concat(done, F.array(r))),
    )
    return ranges.groupBy("id").agg(merged.alias("ranges"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lines: int = 3) -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages cut out of the text, and ``lines_removed``,
    the number of lines cut in whole or in part.

    Defined results: a null or empty text, a text of fewer than three sentences or non-blank lines, and a
    row with a null id stay as they are. Every line of a text may go (a full copy); the row stays with an
    empty text. Rows that share an id lose the same positions. An input column named
    ``lines_removed`` is replaced; other extra columns pass through.
    """
    cut = repeated_passages(docs, id_col, text_col, lines).select(F.col("id").alias("__cut_id"), F.col("ranges").alias("__cut"))
    joined = docs.drop("lines_removed").join(cut, F.col(id_col) == F.col("__cut_id"), "left")

    def rest(line: Column, i: Column) -> Column:
        """The sentences of a line that stay. A line that no range touches is not split."""
        touched = F.exists("__cut", lambda r: (_position(i, F.lit(0)) <= r["to"]) & (_position(i + 1, F.lit(0)) > r["from"]))
        stay = F.filter(F.split(line, SENTENCE_END, -1), lambda part, j: ~F.exists("__cut", lambda r: _position(i, j).between(r["from"], r["to"])))
        return F.when(touched, stay).otherwise(F.array(line))

    lines_of = F.split(F.col(text_col), "\n", -1)
    marked = joined.withColumn("__kept", F.when(F.col("__cut").isNotNull(), F.transform(lines_of, rest)))
    text = F.array_join(F.transform(F.filter("__kept", lambda parts: F.size(parts) > 0), lambda parts: F.array_join(parts, "")), "\n")
    changed = F.zip_with(lines_of, "__kept", lambda line, parts: (F.size(parts) == 0) | (F.array_join(parts, "") != line))
    return marked.select(
        *[(F.when(F.col("__cut").isNull(), F.col(text_col)).otherwise(text).alias(c) if c == text_col else F.col(f"`{c}`")) for c in docs.columns if c != "lines_removed"],
        F.when(F.col("__kept").isNull(), 0).otherwise(F.size(F.filter(changed, lambda cut: cut))).alias("lines_removed"),
    )
