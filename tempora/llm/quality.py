"""Quality rules: plain statistics of a text, two fixed rules, and an isolation forest for the rest.

An isolation forest needs no examples of bad documents: rows that random splits separate early are
unusual. Labelled rows only set how unusual a document may be.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.texts import map_texts
from tempora.session import cut_lineage

BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "word_length", "symbols", "dup_lines", "repeats", "capitals", "digits", "line_words", "variety"]
#: Rows behind each tree and number of trees: the sizes at which isolation forests settle.
SAMPLE, TREES = 256, 100
#: Bytes that continue a character in UTF-8; all others begin one.
INNER_BYTES = bytes(range(0x80, 0xC0))


def repeated_window_words(words: list[bytes], window: int = 5) -> int:
    """Words inside windows of so many words that occur twice or more in the text, the first included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    rank, width = ids, 1
    while width < window:  # number the windows of 2, 3, ... words exactly; no hash can collide
        rank = np.unique(rank[: len(ids) - width] * len(words) + ids[width:], return_inverse=True)[1]
        width += 1
    repeated = np.bincount(rank)[rank] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(repeated), 1)
    np.add.at(edges, np.flatnonzero(repeated) + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def _measure(text: bytes) -> tuple[list[int], list[float]]:
    words = text.split()  # bytes split at ASCII white space only
    chars = len(text.translate(None, BLANKS + INNER_BYTES))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_window_words(words)
    n, c = max(1, len(words)), max(1, chars)
    capitals = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = len(text) - len(text.translate(None, b"0123456789"))
    rates = [np.log1p(len(words)), chars / n, symbols / c, dup_lines / max(1, len(lines)), repeats / n, capitals / c, digits / c, np.log1p(n / max(1, len(lines))), len(set(words)) / n**0.8]
    return [len(words), chars, symbols, dup_lines, repeats], [float(x) for x in rates]


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each whole text, and ``features``: the same and others as rates. A null text is empty."""

    def measure(ids, texts):
        rows = [_measure(t) for t in texts]
        return {id_col: ids, "features": [r[1] for r in rows]} | {c: [r[0][i] for r in rows] for i, c in enumerate(COUNTS)}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, measure, f"`{id_col}` {kind}, {', '.join(f'{c} long' for c in COUNTS)}, features array<double>", id_col, text_col)


class IsolationForest:
    """Trees of random splits, kept as flat arrays so that many rows go down a tree together."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = SAMPLE, seed: int = 7):
        random = np.random.default_rng(seed)
        self.usual = self._expected(min(sample, max(2, len(rows))))
        self.trees = [self._grow(rows[random.permutation(len(rows))[:sample]], random) for _ in range(trees if len(rows) > 1 else 0)]

    @staticmethod
    def _expected(n: int) -> float:
        """Mean depth at which an unsuccessful search ends in a binary tree of ``n`` rows."""
        return 0.0 if n < 2 else 2 * (np.log(max(1, n - 1)) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0

    def _grow(self, rows: np.ndarray, random: np.random.Generator):
        nodes: list[list[float]] = []  # feature or -1, threshold or path length, left child, right child
        limit = int(np.ceil(np.log2(max(2, len(rows)))))

        def grow(part: np.ndarray, depth: int) -> int:
            nodes.append([-1, depth + self._expected(len(part)), 0, 0])
            at, spread = len(nodes) - 1, np.flatnonzero(np.ptp(part, axis=0)) if len(part) > 1 else []
            if depth < limit and len(spread):
                f = int(random.choice(spread))
                cut = random.uniform(part[:, f].min(), part[:, f].max())
                nodes[at] = [f, cut, grow(part[part[:, f] <= cut], depth + 1), grow(part[part[:, f] > cut], depth + 1)]
            return at

        grow(rows, 0)
        return np.array(nodes)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1: how early the trees set a row apart; one half is usual."""
        if not self.trees or not len(rows):
            return np.full(len(rows), 0.5)
        depth = np.zeros(len(rows))
        for tree in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (inner := tree[at, 0] >= 0).any():
                node, who = tree[at[inner]], np.flatnonzero(inner)
                right = rows[who, node[:, 0].astype(np.int64)] > node[:, 1]
                at[who] = np.where(right, node[:, 3], node[:, 2]).astype(np.int64)
            depth += tree[at, 1]
        return 2.0 ** (-depth / len(self.trees) / self.usual)


def _threshold(scored: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> float:
    """The score that separates the labelled documents best: the share of the bad ones from it on, less that
    of the good ones, is largest. Of equal scores the middle one counts. Where no score catches more of
    the bad than of the good, nothing is unusual."""
    step = F.floor(F.col("anomaly") * 1000).cast("int")
    rows = scored.where(~F.col("base_failed")).join(labels.select(F.col(id_col), F.col(label_col).alias("good")), id_col).groupBy(step.alias("step"), "good").count().collect()
    good, bad = np.zeros(1002), np.zeros(1002)
    for r in rows:
        if r["good"] is not None:
            (good if r["good"] else bad)[r["step"]] += r["count"]
    above = lambda n: n[::-1].cumsum()[::-1] / max(1, n.sum())
    gain = above(bad) - above(good)
    best = np.flatnonzero(gain == gain.max())
    return float(best[len(best) // 2] / 1000) if gain.max() > 0 else 2.0


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Counts of every document, whether the fixed rules fail it, its anomaly score and the verdict.

    The fixed rules fail a text of fewer than ten words, or with more than a fifth of its words in
    repeated windows. The forest is grown from at most ``SAMPLE * TREES`` rows of statistics, drawn by a
    hash of the id; every document is scored. ``labels`` (``id_col, label_col``: 1 good, 0 bad) set the
    threshold where it separates good from bad best. Null and empty texts fail.
    Without labels, or in an empty table, only the fixed rules decide.
    """
    measured = cut_lineage(text_statistics(docs, id_col, text_col), "text_statistics")
    total, wanted = measured.count(), SAMPLE * TREES
    draw = F.pmod(F.xxhash64(F.lit("forest"), F.col(id_col)), F.lit(1_000_003)) < 1_000_003 * wanted / max(1, total)
    sample = np.array([r[0] for r in measured.where(draw).select("features").collect()]).reshape(-1, len(FEATURES))
    forest = docs.sparkSession.sparkContext.broadcast(IsolationForest(sample[np.lexsort(sample.T)]))

    kept = [f for f in measured.schema if f.name != "features"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", anomaly double"

    def score(batches):
        for batch in batches:
            rows = np.array(batch["features"].to_pylist()).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*[batch[f.name] for f in kept], pa.array(forest.value.score(rows))], names=[*[f.name for f in kept], "anomaly"])

    rules = [F.col("n_words") < 10, 100 * F.col("n_repeat_words") > 20 * F.col("n_words")]
    scored = measured.mapInArrow(score, schema).withColumn("base_failed", reduce(lambda a, b: a | b, rules))
    scored = cut_lineage(scored, "text_scores")
    limit = _threshold(scored, labels, id_col, label_col)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit))
