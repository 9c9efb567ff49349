"""Frequent phrases whose words attract each other, mined by set-oriented joins (SETM).

1. The corpus becomes an occurrence relation, sorted by piece of text and position and persisted in
   blocks: one code for each word, a gap between pieces. A piece ends at punctuation or a line break.
2. A merge join of the relation with itself at the next position extends phrases by one word. Each block
   counts its own distinct phrases, so a phrase that is everywhere is counted once a block.
3. The counts travel packed, dealt by phrase into parts of bounded size, and are added up by phrase; a semi-join with the frequent ones leaves only their occurrences in the
   relation before the next, longer length.
4. Frequent phrases are scored against their parts at every cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.session import cut_lineage, ship_package

#: Positions in one block, about; a single text is never split.
BLOCK = 4_000_000
#: Blocks that one task may number.
BLOCKS_A_TASK = 1 << 12
#: Places within a block: a phrase is known by the first block that holds it and its number there.
PLACES = 1 << 31
ROWS_AT_ONCE = 100_000
#: Parts that the phrases are dealt into for counting, for each block: a part has an eighth of a block's phrases, about.
PARTS_A_BLOCK = 8
#: Phrases whose ids agree but for this many bits are neighbours.
NEIGHBOURS = 10

_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"." * 10)


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers. All their lowest bytes come first, then all second ones and so on: high bytes are mostly alike."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _unpack(packed: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


def _codes(packed: pa.Scalar) -> np.ndarray:
    """Codes of a block, which are packed one higher: 0 instead of -1 is small like most of them."""
    return _unpack(packed, np.int32) - 1


class _Codes(dict):
    """Codes of the words of one language. A new word gets the next number of its block."""

    def __init__(self, block: _Block, language: int):
        super().__init__({b".": -1})
        self.block, self.language = block, language

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self.block.words)
        self.block.words.append(word)
        self.block.languages.append(self.language)
        return code


class _Block:
    def __init__(self):
        self.codes, self.size = [], 0
        self.words, self.languages, self.names, self.by_name = [], [], [], {}

    def add(self, text: bytes, language: str) -> None:
        if language not in self.by_name:
            self.by_name[language] = _Codes(self, len(self.names))
            self.names.append(language)
        words = text.lower().translate(_ENDS).replace(b".", b" . ").split()
        words.append(b".")
        self.codes.append(np.fromiter(map(self.by_name[language].__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def row(self, number: int) -> pa.RecordBatch:
        codes = np.concatenate(self.codes)
        languages = np.array(self.languages, np.int32)
        totals = np.bincount(languages, np.bincount(codes[codes >= 0], minlength=len(languages)), len(self.names))
        row = {"block": number, "codes": _pack(codes + 1), "words": zstandard.compress(b" ".join(self.words), 1), "languages": _pack(languages), "names": self.names, "totals": totals.astype(int).tolist()}
        return pa.RecordBatch.from_pylist([row])


def occurrences(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """The occurrence relation of all texts: a code for each word in order, and -1 where a piece ends."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() * BLOCKS_A_TASK, _Block()
        for batch in batches:
            for text, language in zip(batch["text"], batch["lang"], strict=True):
                block.add(text.as_py(), language.as_py())
                if block.size >= BLOCK:
                    yield block.row(number)
                    number, block = number + 1, _Block()
        if block.words:
            yield block.row(number)

    texts = docs.select(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    return texts.mapInArrow(run, "block long, codes binary, words binary, languages binary, names array<string>, totals array<long>")


def _slices(columns: dict[str, np.ndarray | pa.Array]) -> Iterator[pa.RecordBatch]:
    whole = pa.table(columns)
    yield from whole.to_batches(ROWS_AT_ONCE)


def _words_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``place, lang, word, n`` of the distinct words of each block."""
    for batch in batches:
        for row in range(batch.num_rows):
            codes, languages = _codes(batch["codes"][row]), _unpack(batch["languages"][row], np.int32)
            words = zstandard.decompress(batch["words"][row].as_py()).split()
            if words:
                named = pa.array(batch["names"][row].as_py(), pa.string()).take(pa.array(languages))
                place = batch["block"][row].as_py() * PLACES + np.arange(len(words))
                yield from _slices({"place": place, "lang": named, "word": pa.array(words, pa.binary()).cast(pa.string()), "n": np.bincount(codes[codes >= 0], minlength=len(words))})


def _extended(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge join of a sorted relation with itself at the next position.

    Returns the positions where two phrases start one after the other and the pair there: the first phrase times
    the third value, plus the second.
    """
    at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
    span = int(codes.max(initial=0)) + 1
    return at, codes[at].astype(np.int64) * span + codes[at + 1], span


def _dealt(first: np.ndarray, second: np.ndarray, parts: int) -> np.ndarray:
    """The part that counts each pair, by a hash of both phrases: the pairs of one very frequent word are spread too.

    Neighbours among the second phrases stay together, because runs of them pack well.
    """
    mixed = (first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ ((second >> NEIGHBOURS).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _pairs_of_blocks(relation: DataFrame, parts: int) -> DataFrame:
    """The distinct phrases, one word longer than before, of each block: a row for each part that they are dealt into.

    ``places``, ``first``, ``second`` and ``n`` are packed, the first two as differences.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, pairs, span = _extended(_codes(batch["codes"][row]))
                pairs, n = np.unique(pairs, return_counts=True)
                phrases = _unpack(batch["phrases"][row], np.int64)
                first, second = phrases[pairs // span], phrases[pairs % span]
                part = _dealt(first, second, parts)
                order = np.argsort(part, kind="stable")
                ends = np.flatnonzero(np.diff(part[order], append=-1)) + 1
                packed = [
                    {"part": int(part[at[0]]), "block": batch["block"][row].as_py(), "places": _pack(np.diff(at, prepend=0)),
                     "first": _pack(np.diff(first[at], prepend=0)), "second": _pack(second[at]), "n": _pack(n[at])}
                    for at in np.split(order, ends[:-1]) if len(at)
                ]
                if packed:
                    yield pa.RecordBatch.from_pylist(packed)

    return relation.mapInArrow(run, "part long, block long, places binary, first binary, second binary, n binary")


def _frequent_pairs(relation: DataFrame, parts: int, least: int) -> DataFrame:
    """The phrases one word longer than those of ``relation`` that occur ``least`` times in all blocks.

    A row for each part and block: ``places`` and ``phrases``, packed, say where the block has which of them; ``found`` lists
    those that no earlier block has, with their frequency ``f``.
    """

    def count(packed: pa.Table) -> pa.Table:
        column = lambda name: [_unpack(x, np.int64) for x in packed[name]]
        place = np.concatenate([block.as_py() * PLACES + np.cumsum(x) for block, x in zip(packed["block"], column("places"), strict=True)])
        first, second, n = np.concatenate([np.cumsum(x) for x in column("first")]), np.concatenate(column("second")), np.concatenate(column("n"))
        order = np.lexsort((place, second, first))
        place, first, second = place[order], first[order], second[order]
        starts = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        f, size = np.add.reduceat(n[order], starts), np.diff(starts, append=len(order))
        phrase, kept = np.repeat(place[starts], size), np.repeat(f >= least, size)
        new = starts[f >= least]
        new = new[np.argsort(place[new])]
        found = pa.StructArray.from_arrays([place[new], first[new], second[new], f[np.searchsorted(starts, new)]], ["phrase", "first", "second", "f"])
        by_place = np.argsort(place[kept])
        place, phrase = place[kept][by_place], phrase[kept][by_place]
        blocks, at = np.unique(place // PLACES, return_index=True)
        ends = np.searchsorted(found.field("phrase").to_numpy(), np.append(blocks, blocks[-1:] + 1) * PLACES)
        answers = {
            "block": blocks,
            "places": pa.array([_pack(np.diff(x % PLACES, prepend=0)) for x in np.split(place, at[1:])][: len(blocks)], pa.binary()),
            "phrases": pa.array([_pack(x) for x in np.split(phrase, at[1:])][: len(blocks)], pa.binary()),
            "found": pa.ListArray.from_arrays(pa.array(ends if len(blocks) else [0], pa.int32()), found),
        }
        return pa.table(answers)

    answers = "block long, places binary, phrases binary, found array<struct<phrase: long, first: long, second: long, f: long>>"
    return cut_lineage(_pairs_of_blocks(relation, parts).groupBy("part").applyInArrow(count, answers), "frequent_phrases")


def _frequent_words(relation: DataFrame, least: int) -> DataFrame:
    """The words of each block that occur ``least`` times in all blocks, with their frequency ``f`` and id ``phrase``."""
    same = Window.partitionBy("lang", "word")
    counted = relation.mapInArrow(_words_of_blocks, "place long, lang string, word string, n long")
    summed = counted.select("place", "lang", "word", F.sum("n").over(same).alias("f"), F.min("place").over(same).alias("phrase"))
    return cut_lineage(summed.where(F.col("f") >= least), "frequent_phrases")


def _keep_frequent(relation: DataFrame, frequent: DataFrame, extend: bool) -> DataFrame:
    """Semi-join: the relation with only the occurrences of frequent phrases.

    ``frequent`` comes from ``_frequent_pairs`` where the phrases are to be extended by a word, else from ``_frequent_words``.
    """

    def keep(blocks: pa.Table, found: pa.Table) -> pa.Table:
        rows = []
        if blocks.num_rows and found.num_rows:
            codes = _codes(blocks["codes"][0])
            at, which = np.flatnonzero(codes >= 0), codes[codes >= 0]
            if extend:
                at, pairs, _ = _extended(codes)
                which = np.unique(pairs, return_inverse=True)[1]
            if extend:
                place = np.concatenate([np.cumsum(_unpack(x, np.int64)) for x in found["places"]])
                phrase = np.concatenate([_unpack(x, np.int64) for x in found["phrases"]])
            else:
                place, phrase = found["place"].to_numpy() % PLACES, found["phrase"].to_numpy()
            order = np.argsort(phrase)  # frequent phrases were met early: they get small codes
            new = np.full(which.max(initial=-1) + 1, -1, np.int32)
            new[place[order]] = np.arange(len(order))
            kept = np.full(len(codes), -1, np.int32)
            kept[at] = new[which]
            rows = [{"block": blocks["block"][0].as_py(), "codes": _pack(kept + 1), "phrases": _pack(phrase[order])}]
        return pa.Table.from_pylist(rows, pa.schema({"block": pa.int64(), "codes": pa.binary(), "phrases": pa.binary()}))

    places = frequent.drop("found") if extend else frequent.select(F.expr(f"place div {PLACES}").alias("block"), "place", "phrase")
    met = relation.select("block", "codes").groupBy("block").cogroup(places.groupBy("block")).applyInArrow(keep, "block long, codes binary, phrases binary")
    return cut_lineage(met, "phrase_occurrences")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """``lang, words, f, closed`` of every phrase of 1 to ``longest`` words that occurs ``least`` times in its
    language, and ``lang, n``: the number of words of each language.

    ``closed`` is false where a longer phrase occurs as often, that is, where the phrase never stands outside
    of it. A null text counts as empty, a null language as ``und``; repeated rows count each time.
    """
    relation = cut_lineage(occurrences(docs, text_col, lang_col), "occurrences")
    totals = relation.select(F.explode(F.arrays_zip("names", "totals")).alias("x")).groupBy(F.col("x.names").alias("lang")).agg(F.sum("x.totals").alias("n"))

    parts = PARTS_A_BLOCK * max(relation.count(), 1)
    frequent = _frequent_words(relation, least)
    phrases = [frequent.where("place = phrase").select("phrase", "lang", F.array("word").alias("words"), "f")]
    for size in range(2, longest + 1):
        relation = _keep_frequent(relation, frequent, extend=size > 2)
        frequent = _frequent_pairs(relation, parts, least)
        head, tail = phrases[-1], phrases[-1].select(F.col("phrase").alias("second"), F.element_at("words", -1).alias("word"))
        longer = frequent.select(F.inline("found")).join(head.select(F.col("phrase").alias("first"), "lang", "words"), "first").join(tail, "second")
        longer = cut_lineage(longer.select("phrase", "lang", F.concat("words", F.array("word")).alias("words"), "f", "first", "second"), "phrases")
        around = longer.select(F.explode(F.array("first", "second")).alias("phrase"), "f").groupBy("phrase").agg(F.max("f").alias("outer_f"))
        phrases[-1] = head.join(around, "phrase", "left").withColumn("closed", F.coalesce(F.col("outer_f") < F.col("f"), F.lit(True)))
        phrases.append(longer)
    phrases[-1] = phrases[-1].withColumn("closed", F.lit(True))
    return reduce(DataFrame.union, [p.select("lang", "words", "f", "closed") for p in phrases]), totals


def cut_score() -> Column:
    """``floor(1000 a n / (l r))``, exact where the products pass 64 bits."""
    return F.expr("""
        (CAST(CAST(a AS DECIMAL(19,0)) * CAST(n AS DECIMAL(19,0)) AS DECIMAL(34,0)) * CAST(1000 AS DECIMAL(4,0)))
        div CAST(CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)) AS DECIMAL(38,0))""")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2_000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut in two at each place; with ``l``
    and ``r`` the frequencies of the parts and ``n`` the words of the language, the score of a cut is
    ``floor(1000 a n / (l r))``, a thousand times what independent parts would give. The weakest cut counts,
    the first among equals. Phrases that only occur inside a longer one are left out. Ties in rank go by
    frequency, then by phrase in byte order. A table without text gives no rows.
    """
    phrases, totals = frequent_phrases(docs, least, longest, text_col, lang_col)
    phrases = cut_lineage(phrases.withColumn("phrase", F.array_join("words", " ")), "phrases")
    part = lambda name, f: phrases.where(F.size("words") < longest).select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    cuts = phrases.where("closed AND size(words) > 1").select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("head", F.expr("array_join(slice(words, 1, k), ' ')")).withColumn("tail", F.expr("array_join(slice(words, k + 1, size(words)), ' ')"))
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).join(totals, "lang")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(cut_score().alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "n", "cut.score", "cut.l", "cut.r").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
