"""Tokenising documents and packing them into sequences of fixed capacity by best fit.

Documents are tokenised once, in one narrow pass. Packing then works on lengths: documents of equal
length are interchangeable, so each round of the best-fit sweep moves all documents of one length at
once into the gaps that succeed that length, smallest first; where more documents want a gap size
than there are such gaps, the lower ranks get them and the rest go on to the next size. The sweep
knows lengths only, at most ``capacity`` of them, whatever the number of documents. Ranks and places
of the documents themselves are worked out by Spark.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from functools import cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tempora.llm.texts import map_texts
from tempora.session import cut_lineage

#: How byte-level BPE splits text before merging (the pattern published with the vocabulary).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizer.json`` file, run by tiktoken.

    It gives the ids that the tokenizers library gives for the file, several times faster. The file's
    added tokens are single ids wherever a text holds them.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {x["content"]: x["id"] for x in model.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def cut_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut it into pieces of at most ``capacity``.

    Only a document longer than ``capacity`` is cut; then all its pieces are full but the first.
    Returns ``id_col, piece, start, length, ids_crc32`` and, unless ``with_ids`` is false, ``ids``
    (binary, little-endian unsigned 32-bit). A null or empty text is the end token alone.
    """

    def cut(ids, texts):
        encoding = byte_level_encoding(tokenizer_path)
        rows = defaultdict(list)
        for doc, text in zip(ids, texts, strict=True):
            tokens = np.array([*encoding.encode(text.decode("utf-8", "replace"), allowed_special="all"), end_id], np.uint32).tobytes()
            total = len(tokens) // 4
            edges = [0, *range(total % capacity or capacity, total, capacity), total]
            for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                part = tokens[4 * start : 4 * end]
                for name, value in ((id_col, doc), ("piece", piece), ("start", start), ("length", end - start), ("ids_crc32", zlib.crc32(part)), ("ids", part)):
                    rows[name].append(value)
        return rows

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids, id_col, text_col)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over so many pieces of each length.

    Returns runs ``(length, first_rank, n, each, first_sequence, offset)``: the pieces of that length
    with ranks from ``first_rank`` on, ``n`` of them, go to consecutive sequences, ``each`` side by side
    in one sequence, starting at ``offset``. The number of runs depends on ``capacity`` only.
    """
    plan, sequences = [], 0
    gaps: list[int] = []  # sizes of gaps, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # size of gap: runs (first sequence, number of sequences)

    def leave(size: int, first: int, n: int) -> None:
        if size and n:
            if size not in runs:
                insort(gaps, size)
            runs.setdefault(size, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):  # no gap succeeds: open sequences, each filled with as many as go in
                each = capacity // length
                full, rest = divmod(left, each)
                for n, side in ((full, each), (1 if rest else 0, rest)):
                    if n:
                        plan.append((length, rank, n * side, side, sequences, 0))
                        leave(capacity - side * length, sequences, n)
                        rank, sequences = rank + n * side, sequences + n
                break
            size = gaps[at]
            first, n = runs[size].pop()
            if not runs[size]:
                del runs[size], gaps[at]
            each = size // length
            full, rest = divmod(min(left, n * each), each)
            for m, side in ((full, each), (1 if rest else 0, rest)):
                if m:
                    plan.append((length, rank, m * side, side, first, capacity - size))
                    leave(size - side * length, first, m)
                    rank, left, first, n = rank + m * side, left - m * side, first + m, n - m
            leave(size, first, n)
    return plan


PLAN_SCHEMA = "length long, first_rank long, n long, each long, first_sequence long, first_offset long"


def pack(pieces: DataFrame, keys: list[str], capacity: int = 1024) -> DataFrame:
    """Give every piece (``keys``, ``length`` from 1 to ``capacity``) its ``sequence_id`` and ``offset``.

    Ranks among pieces of equal length are counted in chunks drawn by a hash of the keys, because one
    length may hold a third of all pieces. ``pieces`` is read several times: pass a stored table.
    """
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = spark.createDataFrame(best_fit_plan(counts, capacity), PLAN_SCHEMA)
    chunks = max(1, int(sum(counts.values()) ** 0.5 / 8))
    dealt = pieces.withColumn("__chunk", F.pmod(F.xxhash64(*keys), F.lit(chunks)))
    ranked = dealt.withColumn("__in_chunk", F.row_number().over(Window.partitionBy("length", "__chunk").orderBy(*keys)) - 1)
    before = F.sum("count").over(Window.partitionBy("length").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1))
    starts = dealt.groupBy("length", "__chunk").count().select("length", "__chunk", F.coalesce(before, F.lit(0)).alias("__before"))
    rank = F.col("__before") + F.col("__in_chunk")
    placed = ranked.join(starts, ["length", "__chunk"]).withColumn("__rank", rank).join(F.broadcast(plan.withColumnRenamed("length", "__length")), (F.col("length") == F.col("__length")) & (rank >= F.col("first_rank")) & (rank < F.col("first_rank") + F.col("n")))
    nth = F.col("__rank") - F.col("first_rank")
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast(T.LongType()).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("each") * F.col("length")).cast(T.LongType()).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenise, cut and pack: the columns of :func:`cut_documents` with ``sequence_id`` and ``offset``.

    Offsets in a sequence leave no gap from 0 on. Rows with the same id and text are packed each for
    themselves. An empty table gives no sequence.
    """
    pieces = cut_lineage(cut_documents(docs, tokenizer_path, capacity, end_id, id_col, text_col, with_ids), "pieces")
    return pack(pieces, [id_col, "piece"], capacity)
