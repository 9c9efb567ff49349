"""Exact deduplication of arriving documents against immutable snapshots.

A snapshot is a table of digests of the texts it holds, split into buckets by digest; each bucket has
a static binary fuse filter of about nine bits a text. Digests of an incoming batch are grouped among
themselves first, then screened by the filter of their bucket. Only those that pass meet the snapshot's
exact buckets, where the texts themselves are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.session import cut_lineage, ship_package

#: Digests in one bucket: the most that one task holds at a time, about.
BUCKET = 100_000
FILTER_SCHEMA = "bucket long, seed long, segment long, fingerprints binary"


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]++", " ")


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots of each key, in consecutive segments, and its fingerprint."""
    with np.errstate(over="ignore"):
        h = (keys ^ np.uint64(seed)) * np.uint64(0xFF51AFD7ED558CCD)
        h ^= h >> np.uint64(33)
        h *= np.uint64(0xC4CEB9FE1A85EC53)
        h ^= h >> np.uint64(33)
    first = (h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    inside = [(h >> np.uint64(s)) & np.uint64(segment - 1) for s in (0, 11, 22)]
    at = np.stack([(first + np.uint64(i)) * np.uint64(segment) + inside[i] for i in range(3)]).astype(np.int64)
    return at, (h ^ (h >> np.uint64(29))).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Seed, length of a segment and fingerprints of a binary fuse filter over unsigned 64-bit keys."""
    keys = np.unique(keys)
    n = max(2, len(keys))
    segment = 1 << min(11, int(np.log(n) / np.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n)) + 8
    segments = max(1, int(np.ceil(room / segment)) - 2)
    for seed in range(1, 1000):
        if seed % 20 == 0:
            segments += 1
        at, prints = _slots(keys, seed, segment, segments)
        size = (segments + 2) * segment
        left, owners = np.zeros(size, np.int64), np.zeros(size, np.int64)
        numbers = np.arange(len(keys))
        for row in at:
            np.add.at(left, row, 1)
            np.bitwise_xor.at(owners, row, numbers)
        peeled, done = [], 0
        while len(alone := np.flatnonzero(left == 1)):
            who, index = np.unique(owners[alone], return_index=True)
            peeled.append((alone[index], who))
            done += len(who)
            for row in at[:, who]:
                np.subtract.at(left, row, 1)
                np.bitwise_xor.at(owners, row, who)
        if done == len(keys):
            table = np.zeros(size, np.uint8)
            for slot, who in reversed(peeled):
                others = table[at[0, who]] ^ table[at[1, who]] ^ table[at[2, who]]
                table[slot] = prints[who] ^ others
            return seed, segment, table
    raise ValueError("no binary fuse filter found")


def in_filter(keys: np.ndarray, seed: int, segment: int, table: np.ndarray) -> np.ndarray:
    """True for every key that the filter was built from, and for about one of 256 others."""
    at, prints = _slots(keys, seed, segment, len(table) // segment - 2)
    return table[at[0]] ^ table[at[1]] ^ table[at[2]] == prints


def _keys(digests) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)


def snapshot_filters(snapshot: DataFrame) -> DataFrame:
    """One filter for each bucket of a snapshot (``bucket, digest``, digests distinct)."""
    ship_package(snapshot.sparkSession)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        seed, segment, table = build_filter(_keys(group["digest"]))
        return pd.DataFrame({"bucket": group["bucket"][:1], "seed": seed, "segment": segment, "fingerprints": table.tobytes()})

    return snapshot.select("bucket", "digest").groupBy("bucket").applyInPandas(build, FILTER_SCHEMA)


def screen(incoming: DataFrame, filters: DataFrame) -> DataFrame:
    """Rows of ``incoming`` (``bucket, digest``, digests distinct) whose digest may be in the snapshot."""
    ship_package(incoming.sparkSession)

    def test(known: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        if known.empty or new.empty:
            return new[:0]
        f = known.iloc[0]
        return new[in_filter(_keys(new["digest"]), int(f.seed), int(f.segment), np.frombuffer(f.fingerprints, np.uint8))]

    picked = incoming.select("bucket", "digest")
    return filters.groupBy("bucket").cogroup(picked.groupBy("bucket")).applyInPandas(test, "bucket long, digest binary")


def find_copies(docs: DataFrame, arrives: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts when the rows with ``arrives`` true come in after a snapshot of the others.

    Returns ``id_col, keep_id, group_size, kept, text_sha256`` of every row. The smallest id of a
    group stays, whichever side it is on. A null text equals an empty one. Rows that share an id are
    all counted, and all kept or all dropped; rows with a null id count as copies but are never the one
    that stays, unless no other is there.
    """
    digested = docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(normalised(F.col(text_col)), 256)).alias("digest"), F.coalesce(arrives, F.lit(True)).alias("new"))
    digested = cut_lineage(digested, "digests")
    grouped = digested.groupBy("digest", "new").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    sizes = grouped.groupBy("new").count().collect()
    buckets = 1 + max([r["count"] for r in sizes], default=0) // BUCKET
    grouped = cut_lineage(grouped.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets))), "digest_groups")
    snapshot, incoming = grouped.where(~F.col("new")), grouped.where("new")

    positive = screen(incoming, snapshot_filters(snapshot))
    met = (
        positive.join(snapshot.select("bucket", "digest", F.col("first").alias("old_first"), F.col("n").alias("old_n")), ["bucket", "digest"])
        .join(incoming.select("bucket", "digest", "first", "n"), ["bucket", "digest"])
    )
    met = cut_lineage(met, "digests_met")
    same = _same_bytes(docs, met, id_col, text_col)
    known = met.join(same, "digest", "left_semi").select("digest", F.least("old_first", "first").alias("keep_id"), (F.col("old_n") + F.col("n")).alias("group_size"))
    alone = grouped.join(known, "digest", "left_anti").select("digest", "new", F.col("first").alias("keep_id"), F.col("n").alias("group_size"))
    groups = alone.unionByName(known.select("digest", F.explode(F.array(F.lit(False), F.lit(True))).alias("new"), "keep_id", "group_size"))
    return digested.join(groups, ["digest", "new"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _same_bytes(docs: DataFrame, met: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Digests of ``met`` whose oldest text on either side is the same, byte for byte.

    Texts are looked up by id; among rows that share it, and where all copies lack an id, the digest decides.
    """
    ends = met.select("digest", F.explode(F.array("old_first", "first")).alias("__id"))
    texts = docs.select(F.col(id_col).alias("__id"), normalised(F.col(text_col)).alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    named = ends.join(texts, "__id").where(F.col("digest") == digest).select("digest", "text")
    nameless = texts.where("__id IS NULL").select(digest.alias("digest"), "text").join(ends.where("__id IS NULL").select("digest").distinct(), "digest")
    return named.unionByName(nameless).groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a = b").select("digest")
