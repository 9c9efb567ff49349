"""Near-duplicate documents by MinHash banding, odd sketches and exact confirmation.

1. Each text becomes its set of word shingles, MinHash samples of it, band keys made of those samples,
   and an odd sketch: a bitmap of parities into which the samples are folded. Documents with equal sets
   collapse into one representative.
2. Documents that share a band key are candidates. Instead of all pairs of a bucket, each member meets
   the bucket's hub, the member that shares most band keys with others. The population count of the
   exclusive or of two sketches estimates their similarity; all but hopeless pairs are confirmed on the
   full sets. Members foreign to their hub are parted by a few shorter keys and get hubs of their own.
3. Members that their hub does not resemble meet the other members around that hub, in blocks.
4. Components of the confirmed links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.components import connected_components
from tempora.llm.texts import map_texts
from tempora.session import cut_lineage, ship_package

SAMPLES = 126
#: Greatest probability with which a pair at the threshold shares no band key.
MISSED = 1 / 20_000
SKETCH_WORDS = 16
#: Estimates this far below the threshold are hopeless: over four standard errors of the samples.
SLACK = 0.15
#: Members of a hub's surroundings that meet the unresolved ones in one task.
BLOCK = 2_000
#: Keys by which members foreign to their hub are parted, and the greatest probability that a pair at the threshold
#: shares none of them.
SPLITS = 10
SPLITS_MISSED = 1 / 1_000
#: Word hashes remembered by each Python worker.
REMEMBERED = 300_000

_random = np.random.default_rng(20_231)
_FACTORS = _random.integers(0, 2**32, (SAMPLES, 1), np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (SAMPLES, 1), np.uint32)
_SALTS = _random.integers(0, 2**63, SAMPLES, np.uint64) | np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_words = _WordHashes()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles: ``size`` words each, A to Z in lower case, words
    parted by ASCII white space. A shorter text is one shingle; one without words has none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(_words) > REMEMBERED:
        _words.clear()
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = _mixed(rolled) + hashes[i : len(words) - width + 1 + i]
    return np.unique(_mixed(rolled))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles under each of ``SAMPLES`` orders."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(lowest, (short[at : at + 4096] * _FACTORS + _SHIFTS).min(1), out=lowest)
    return lowest


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and samples in each: the longest bands that miss at most ``MISSED`` of the pairs whose
    similarity is ``percent`` in 100."""
    for rows in range(SAMPLES, 1, -1):
        if (1 - (percent / 100) ** rows) ** (SAMPLES // rows) <= MISSED:
            return SAMPLES // rows, rows
    return SAMPLES, 1


def split_width(percent: int) -> int:
    """Samples in each of the ``SPLITS`` keys: as many as miss at most ``SPLITS_MISSED`` of the pairs at ``percent``."""
    return max([w for w in range(1, SAMPLES // SPLITS + 1) if (1 - (percent / 100) ** w) ** SPLITS <= SPLITS_MISSED], default=1)


def _keys_of(samples: np.ndarray, count: int, width: int) -> np.ndarray:
    """``count`` hashes of ``width`` consecutive samples each."""
    rows = samples[: count * width].reshape(count, width).T.astype(np.uint64)
    return _mixed(reduce(lambda h, row: _mixed(h) + row, rows, np.arange(count, dtype=np.uint64))).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bitmap in which each sample flips one bit, so equal samples of two documents cancel out."""
    bit = _mixed(samples.astype(np.uint64) * _SALTS) >> np.uint64(64 - 10)
    odd = np.bincount(bit.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch_similarity(flipped: Column) -> Column:
    """Estimated similarity from the number of bits in which two odd sketches differ."""
    size = 64 * SKETCH_WORDS
    differing = -size / 2 * F.log(F.greatest(1 - 2 * flipped / size, F.lit(1e-6)))
    return 1 - differing / (2 * SAMPLES)


def signatures(docs: DataFrame, percent: int, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``id, n_shingles, print_a, print_b, keys, splits, sketch`` of each whole text."""
    bands, width = banding(percent)

    def sign(ids, texts):
        rows = []
        for text in texts:
            found = shingle_set(text, shingle)
            samples = minhash(found)
            prints = np.array([found.sum(dtype=np.uint64), _mixed(found + np.uint64(1)).sum(dtype=np.uint64)]).view(np.int64)
            rows.append((len(found), *prints.tolist(), _keys_of(samples, bands, width), _keys_of(samples, SPLITS, split_width(percent)), odd_sketch(samples)))
        return dict(zip(("id", "n_shingles", "print_a", "print_b", "keys", "splits", "sketch"), (ids, *zip(*rows, strict=True)), strict=True))

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, sign, f"id {kind}, n_shingles long, print_a long, print_b long, keys array<long>, splits array<long>, sketch array<long>", id_col, text_col)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 times the intersection reaches ``percent`` times the union."""
    both = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _with_hubs(members: DataFrame) -> DataFrame:
    """``key, band, id, hub`` of the members of shared buckets but for the hubs. ``members``: ``key, band, id``."""
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = cut_lineage(members.join(sizes, "key"), "shared_bands")
    company = shared.groupBy("id").agg(F.sum("size").alias("company"))
    hubs = shared.join(company, "id").groupBy("key").agg(F.max_by("id", F.struct("company", "id")).alias("hub"))
    return shared.join(hubs, "key").where("id != hub").select("key", "band", "id", "hub")


def _candidates(signed: DataFrame, least: float) -> DataFrame:
    """``hub, id``: each document with the hubs of its buckets whose sketches promise ``least`` similarity.

    What resembles the hub cannot resemble a member that is foreign to it. The members foreign to a hub are
    therefore parted by the ``SPLITS`` keys, once for each hub however many bands they shared with it, and
    the parts get hubs of their own, until no part has two members. Further keys are taken in ascending
    order, so no combination comes twice.
    """
    flipped = sum((F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("hub_sketch", F.lit(i)))) for i in range(SKETCH_WORDS)), F.lit(0))
    members, found = signed.select("id", F.posexplode("keys").alias("band", "key")), []
    while True:
        first = not found
        pairs = _with_hubs(members).groupBy("hub", "id").agg(F.collect_list(F.struct("key", "band")).alias("places"))
        hub_sketches = signed.select(F.col("id").alias("hub"), F.col("sketch").alias("hub_sketch"))
        judged = pairs.join(signed.select("id", "sketch", "splits"), "id").join(hub_sketches, "hub").withColumn("likely", sketch_similarity(flipped) >= least)
        places = F.array(F.struct(F.xxhash64("hub").alias("key"), F.lit(-1).alias("band"))) if first else F.col("places")
        judged = cut_lineage(judged.withColumn("places", places).select("hub", "id", "likely", *[F.when(~F.col("likely"), F.col(c)).alias(c) for c in ("places", "splits", "sketch")]), "screened")
        found.append(judged.where("likely").select("hub", "id"))
        foreign = judged.where("NOT likely")
        if foreign.isEmpty():
            return reduce(DataFrame.union, found).distinct()
        signed = foreign.select("id", "sketch", "splits").dropDuplicates(["id"])
        placed = foreign.select("id", "splits", F.inline("places").alias("within", "after"))
        company = placed.withColumn("n", F.count("*").over(Window.partitionBy("within"))).where("n > 1")
        further = company.select("id", "within", "after", F.posexplode(F.slice("splits", F.col("after") + 2, SPLITS)).alias("i", "next"))
        band = F.col("after") + 1 + F.col("i")
        members = further.select("id", band.alias("band"), F.xxhash64("within", band, "next").alias("key"))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``hub, id, linked, shingles``: whether the full sets of each pair reach the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch[c]] for c in ("hub_set", "shingles"))
            linked = [similar(x, y, percent) for x, y in zip(a, b, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["hub"], batch["id"], pa.array(linked, pa.bool_())], names=["hub", "id", "linked"])

    kind = pairs.schema["id"].dataType.simpleString()
    joined = pairs.join(sets, "id").join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_set")), "hub")
    return joined.select("hub", "id", "hub_set", "shingles").mapInArrow(compare, f"hub {kind}, id {kind}, linked boolean")


def _links_in_block(base: pd.DataFrame, asked: pd.DataFrame, percent: int) -> list[tuple]:
    """Links of the documents ``asked`` to those of ``base``; of all that the hub holds together, one."""
    sets = [np.frombuffer(x, np.uint64) for x in base["shingles"]]
    sizes = np.array([len(x) for x in sets])
    hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    ids, held, links = base["id"].to_numpy(), base["linked"].to_numpy(bool), []
    for who, shingles in zip(asked["id"], asked["shingles"], strict=True):
        own = np.frombuffer(shingles, np.uint64)
        first, last = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
        n = last - first
        places = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        both = np.bincount(owners[places], minlength=len(sets))
        near = (100 * both >= percent * (len(own) + sizes - both)) & (ids != who)
        links += [(who, x) for x in [*ids[near & ~held], *ids[near & held][:1]]]
    return links


def _around_hubs(confirmed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members around the same hub of which at least one does not resemble the hub."""
    ship_package(sets.sparkSession)
    groups = confirmed.groupBy("hub").agg(F.count("*").alias("n"), F.min("linked").alias("all_linked")).where("n > 1 AND NOT all_linked")
    rows = confirmed.join(groups, "hub").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    base = rows.select("hub", "id", "linked", own.alias("block"), F.lit(False).alias("asks"))
    asks = rows.where("NOT linked").select("hub", "id", "linked", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks"))

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        asked = group["asks"].to_numpy(bool)
        found = _links_in_block(group[~asked], group[asked], percent) if asked.any() and not asked.all() else []
        return pd.DataFrame(found, columns=["a", "b"]).astype(group["id"].dtype)

    kind = confirmed.schema["id"].dataType.simpleString()
    return base.unionByName(asks).join(sets, "id").groupBy("hub", "block").applyInPandas(meet, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, percent: int = 80, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` of every document.

    Documents are linked when their sets of ``shingle``-word shingles have a Jaccard similarity of at
    least ``percent`` in 100; ``component_id`` is the smallest id reachable over links, and that document
    is the one kept. Null and empty texts are linked with nothing. Rows that share an id are one
    document with several texts; rows with a null id are kept, without component.
    """
    signed = cut_lineage(signatures(docs, percent, shingle, id_col, text_col), "signatures")
    full = signed.where("n_shingles > 0 AND id IS NOT NULL")
    prints = ["n_shingles", "print_a", "print_b"]
    classes = full.groupBy(*prints).agg(F.min("id").alias("first"))
    alone = full.join(classes.select(F.col("first").alias("id"), *prints), ["id", *prints], "left_semi")

    near = cut_lineage(_candidates(alone.select("id", "keys", "splits", "sketch"), percent / 100 - SLACK), "candidates")
    wanted = near.select("id").union(near.select("hub")).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(wanted, "id", "left_semi")
    sets = cut_lineage(map_texts(texts, lambda ids, texts: {"id": ids, "shingles": [shingle_set(t, shingle).tobytes() for t in texts]}, f"id {signed.schema['id'].dataType.simpleString()}, shingles binary", "id", "text"), "shingle_sets")

    confirmed = cut_lineage(_confirm(near, sets, percent), "confirmed")
    links = confirmed.where("linked").select(F.col("hub").alias("a"), F.col("id").alias("b")).unionByName(_around_hubs(confirmed, sets, percent))
    components = connected_components(links).select(F.col("id").alias("first"), "component")
    grouped = classes.join(components, "first", "left").select(*prints, F.coalesce("component", "first").alias("component"))
    found = signed.join(grouped, prints, "left").withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
