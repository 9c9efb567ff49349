"""Spelling variants: groups of words that are one edit apart, found by k-d trees over letter counts.

1. Words are counted over all texts.
2. A word is a point whose coordinates are its letter counts. One replaced letter moves it by two at most
   (sum of absolute differences), one inserted or deleted letter by one.
3. The space of each word length is cut into cells like the upper levels of a k-d tree. A word is sent to
   its own cell and to the cells of its length, and of the next, whose box lies within reach.
4. Inside a cell the tree goes on: boxes out of reach are pruned, and what meets in a leaf is compared
   letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.session import cut_lineage, ship_package

#: Dimensions: one for each of a to z, six shared by all other letters.
LETTERS = 32
#: Counts of a letter beyond this are taken as this, which never raises a distance.
LEVELS = 3
#: Words of which a cell is home, about.
CELL = 20_000
#: Words that the borders of the cells are drawn from. They only balance the work.
BORDER_SAMPLE = 200_000
LEAF = 128
#: Words that are compared with a tree at once, and distinct words counted before they are handed on.
ROWS_AT_ONCE = 20_000
COUNTED_AT_ONCE = 500_000

_DIMENSION = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)])


def word_counts(docs: DataFrame, shortest: int = 7, least: int = 2, text_col: str = "text") -> DataFrame:
    """``word, n`` of the words of ``shortest`` letters that occur ``least`` times in all texts.

    A word is a run of A to Z and U+00C0 to U+00FF, A to Z in lower case. Null texts have none.
    """
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % shortest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(runs.findall(text.as_py().lower().decode()))
                if len(found) >= COUNTED_AT_ONCE:
                    yield from pa.table({"word": list(found), "n": list(found.values())}).to_batches(100_000)
                    found.clear()
        if found:
            yield from pa.table({"word": list(found), "n": list(found.values())}).to_batches(100_000)

    texts = docs.select(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _letters(words: list[str]) -> np.ndarray:
    """One row of character codes for each word; all have the same length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_levels(letters: np.ndarray) -> np.ndarray:
    """Letter counts in unary: column ``level * LETTERS + letter`` says whether the count exceeds ``level``.

    The distance of two words is then the number of columns in which they differ.
    """
    counts = np.zeros((len(letters), LETTERS), np.int32)
    for column in letters.T:
        np.add.at(counts, (np.arange(len(letters)), _DIMENSION[column]), 1)
    return np.concatenate([counts > level for level in range(LEVELS)], axis=1).astype(np.float32)


def _within(asked: np.ndarray, low: np.ndarray, high: np.ndarray, reach: int) -> np.ndarray:
    """Which of ``asked`` lie within reach of the box from ``low`` to ``high``."""
    return asked @ (1 - high - low) + low.sum() <= reach


def _widest(points: np.ndarray) -> int | None:
    """The column that splits the points most evenly, None if all are equal."""
    share = points.mean(0)
    best = int(np.argmin(np.abs(share - 0.5)))
    return best if 0 < share[best] < 1 else None


def cells_of(points: np.ndarray, most: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Boxes that part the whole space, each with ``most`` of the points or fewer if they can be told apart."""
    columns = LEVELS * LETTERS
    todo, done = [(points, np.zeros(columns, np.float32), np.ones(columns, np.float32))], []
    while todo:
        held, low, high = todo.pop()
        at = _widest(held) if len(held) > most else None
        if at is None:
            done.append((low, high))
            continue
        more, fewer = low.copy(), high.copy()
        more[at % LETTERS : at + 1 : LETTERS] = 1  # a count above this level is above the lower ones too
        fewer[at::LETTERS] = 0
        above = held[:, at] > 0
        todo += [(held[above], more, high), (held[~above], low, fewer)]
    return done


def search(points: np.ndarray, asked: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (number in ``asked``, number in ``points``) that lie within ``reach``, by a k-d tree over ``points``."""
    found = [(np.zeros(0, int), np.zeros(0, int))]
    sizes, lengths = points.sum(1), asked.sum(1)
    todo = [(np.arange(len(points)), np.arange(len(asked)))] if len(points) else []
    while todo:
        rows, asks = todo.pop()
        held = points[rows]
        asks = asks[_within(asked[asks], held.min(0), held.max(0), reach)]
        if not len(asks):
            continue
        at = _widest(held) if len(rows) > LEAF else None
        if at is not None:
            above = held[:, at] > 0
            todo += [(rows[above], asks), (rows[~above], asks)]
            continue
        for some in np.array_split(asks, len(asks) * len(rows) // 4_000_000 + 1):
            apart = lengths[some][:, None] + sizes[rows] - 2 * (asked[some] @ held.T)
            a, b = np.nonzero(apart <= reach)
            found.append((some[a], rows[b]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``b`` is that of ``a`` with one letter replaced, or inserted if ``b`` is longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    ahead, behind = a != b[:, :-1], a != b[:, 1:]
    first = np.where(ahead.any(1), ahead.argmax(1), a.shape[1])  # equal before this letter
    last = np.where(behind.any(1), a.shape[1] - behind[:, ::-1].argmax(1), 0)  # equal from this letter on
    return last <= first


def _near_in_cell(length: int, words: list[str], n: np.ndarray, home: np.ndarray) -> dict[str, list]:
    """For each word: how many near words it has among those at home here, or the other way round, and the
    most frequent of them, the first in code-point order among equals."""
    sizes = np.array([len(w) for w in words])
    own = np.flatnonzero(home)
    letters = _letters([words[i] for i in own])
    points, froms, tos = letter_levels(letters), [], []
    for size, reach in ((length, 2), (length - 1, 1)):
        every = np.flatnonzero(sizes == size)
        for some in np.array_split(every, len(every) // ROWS_AT_ONCE + 1):
            if len(some) and len(own):
                asking = _letters([words[i] for i in some])
                a, b = search(points, letter_levels(asking), reach)
                for at in range(0, len(a), 1_000_000):
                    x, y = a[at : at + 1_000_000], b[at : at + 1_000_000]
                    near = one_edit(asking[x], letters[y])
                    froms += [some[x[near]]] + [own[y[near]]] * (size < length)
                    tos += [own[y[near]]] + [some[x[near]]] * (size < length)
    if not froms:
        return {"word": [], "n_near": [], "near_n": [], "near": []}
    source, target = np.concatenate(froms), np.concatenate(tos)
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    rank = np.empty(len(words), int)
    rank[order] = np.arange(len(words))
    by = np.lexsort((rank[target], source))
    who, first, count = np.unique(source[by], return_index=True, return_counts=True)
    best = target[by][first]
    return {"word": [words[i] for i in who], "n_near": count, "near_n": n[best], "near": [words[i] for i in best]}


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n``: the number of words one edit away and the most frequent of them.

    ``words`` has distinct ``word, n``. Words without a near word are not in the result.
    """
    ship_package(words.sparkSession)
    sized = words.select("word", "n", F.length("word").alias("length"))
    sizes = {r["length"]: r["count"] for r in sized.groupBy("length").count().collect()}
    total = sum(sizes.values())
    drawn: dict[int, list[str]] = {}
    for r in sized.where(F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < BORDER_SAMPLE).collect():
        drawn.setdefault(r["length"], []).append(r["word"])
    cells, start = {}, 0
    for length, size in sorted(sizes.items()):
        some = drawn.get(length, [])
        made = cells_of(letter_levels(_letters(some)) if some else np.zeros((0, LEVELS * LETTERS), np.float32), CELL * len(some) / size)
        cells[length] = start, *(np.array(side) for side in zip(*made, strict=True))
        start += len(made)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                levels = letter_levels(_letters(batch["word"].take(pa.array(rows)).to_pylist()))
                for target, reach in ((length, 2), (length + 1, 1)):
                    if target in cells:
                        first, low, high = cells[target]
                        apart = levels @ (1 - high - low).T + low.sum(1)
                        who, cell = np.nonzero(apart <= reach)
                        home = (apart[who, cell] == 0) & (target == length)
                        picked = batch.take(pa.array(rows[who]))
                        yield from pa.table({"cell": first + cell, "size": np.full(len(who), target, np.int64), "home": home, "word": picked["word"], "n": picked["n"]}).to_batches(100_000)

    def meet(group: pa.Table) -> pa.Table:
        found = _near_in_cell(group["size"][0].as_py(), group["word"].to_pylist(), group["n"].to_numpy(), group["home"].to_numpy())
        return pa.table(found, pa.schema({"word": pa.string(), "n_near": pa.int64(), "near_n": pa.int64(), "near": pa.string()}))

    sent = sized.mapInArrow(send, "cell long, size long, home boolean, word string, n long")
    met = sent.groupBy("cell").applyInArrow(meet, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def _follow(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from each ``word`` over ``form``. Each round doubles the way."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of ``words`` (distinct ``word, n``).

    ``form`` is the most frequent word one edit away if it is ``ratio`` times as frequent, else null;
    ``root`` is where the forms of forms end, the word itself if it has none.
    """
    words = cut_lineage(words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    has_form = F.col("near_n") >= ratio * F.col("n")
    judged = near.select("word", F.when(has_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("near_n")).alias("form_n"))
    judged = cut_lineage(judged, "forms")
    roots = _follow(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
