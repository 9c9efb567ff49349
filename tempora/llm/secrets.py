"""Secrets in texts: three fixed patterns, and a linear-chain conditional random field for the rest.

The field tags each word as the beginning of a secret, inside one, or outside, from the shape of the
word, its neighbours and the file around it. It learns from what the patterns find in a sample of the
texts, and from made-up credentials and harmless look-alikes put between words of those texts, so that it
knows secrets in forms and sentences for which there is no pattern.
"""

from __future__ import annotations

import random
import re
import string
import uuid
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.texts import map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CUES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex")
LEARNED = "learned"

OUTSIDE, BEGIN, INSIDE = range(3)
PLAIN, CUE, OPERATOR, QUOTED, ADDRESS, MIXED, SWITCHING, RESTLESS, BOTH_CASES, ONLY_HEX, ONLY_DIGITS, CAPITALS, SYMBOLS, SHORT, MEDIUM, LONG, VERY_LONG = range(17)
SHAPES = 17
#: A word sees the shapes of itself, the two words before it and the one after it.
PLACES = (0, -1, -2, 1)
FILE_FEATURES = 3
WIDTH = SHAPES * len(PLACES) + FILE_FEATURES
AROUND = 5
WORD = re.compile(r"\S+")
#: Stretches of one kind of character; random words have many.
RUN = re.compile(r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the fixed patterns find, by start, then kind."""
    found = []
    low = text.lower()
    if any(c in low for c in CUES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def word_shapes(word: str) -> tuple[int, ...]:
    core = word.strip("\"'`,;:!?()[]{}<>#*$%&|.")
    if core.isalpha() and len(core) < 30 and core.lower() not in CUES:
        return (PLAIN,)
    low, size = core.lower(), len(core)
    letters, digits = sum(c.isalpha() for c in core), sum(c.isdigit() for c in core)
    switches = len(RUN.findall(core)) - 1
    tests = {
        CUE: any(c in low for c in CUES),
        OPERATOR: word[-1:] in "=:" or word in ("is", "->", "=>"),
        QUOTED: word[:1] in "\"'`",
        ADDRESS: "@" in core or core.count(".") > 1 or "://" in core,
        MIXED: letters > 0 and digits > 0,
        SWITCHING: switches > 3,
        RESTLESS: size >= 8 and 3 * switches > size,
        BOTH_CASES: core[1:] not in (core[1:].lower(), core[1:].upper()),
        ONLY_HEX: size > 7 and digits > 0 and not low.strip("0123456789abcdef"),
        ONLY_DIGITS: size > 0 and digits == size,
        CAPITALS: letters > 1 and core == core.upper(),
        SYMBOLS: any(c in core for c in "+/_=-"),
        SHORT: size < 8,
        MEDIUM: 8 <= size < 16,
        LONG: 16 <= size < 32,
        VERY_LONG: size >= 32,
    }
    return tuple(k for k, true in tests.items() if true)


def file_features(kinds: np.ndarray, plain: int) -> np.ndarray:
    """Constant; many words are not plain; few words."""
    return np.array([1.0, float((kinds != plain).mean() > 0.3) if len(kinds) else 0.0, float(len(kinds) < 50)])


class _Shapes(dict):
    """Numbers of the sets of shapes, by word."""

    def __init__(self):
        super().__init__()
        self.sets: dict[tuple[int, ...], int] = {(PLAIN,): 0}

    def __missing__(self, word: str) -> int:
        found = self[word] = self.sets.setdefault(word_shapes(word), len(self.sets))
        return found

    def numbers(self, words: list[str]) -> np.ndarray:
        if len(self) > 300_000:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def table(self) -> np.ndarray:
        table = np.zeros((len(self.sets), SHAPES))
        for shapes, i in self.sets.items():
            table[i, list(shapes)] = 1
        return table


_shapes = _Shapes()


@dataclass
class SecretField:
    """Weights of a linear-chain conditional random field over three tags."""

    emit: np.ndarray  # WIDTH x 3
    move: np.ndarray  # 3 x 3, from and to

    def tags(self, kinds: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Best tags by Viterbi. A word whose evidence for "outside" outweighs whatever transitions can
        give is outside in every best path, so only the stretches between such words are decoded."""
        n, scores = len(kinds), np.zeros((len(kinds), 3))
        for i, place in enumerate(PLACES):
            seen = (table @ self.emit[i * SHAPES : (i + 1) * SHAPES])[kinds]
            if place <= 0:
                scores[-place:] += seen[: n + place]
            else:
                scores[:-place] += seen[place:]
        scores += file_features(kinds, 0) @ self.emit[-FILE_FEATURES:]
        sure = scores[:, 0] - scores[:, 1:].max(1) > 2 * np.ptp(self.move)
        tags, open_words = np.zeros(n, np.int64), np.flatnonzero(~sure)
        for stretch in np.split(open_words, np.flatnonzero(np.diff(open_words) > 1) + 1):
            if not len(stretch):
                continue
            best, back = scores[stretch[0]] + (self.move[0] if stretch[0] else 0), []
            for t in stretch[1:]:
                ways = best[:, None] + self.move
                back.append(ways.argmax(0))
                best = ways.max(0) + scores[t]
            at = int((best + (self.move[:, 0] if stretch[-1] < n - 1 else 0)).argmax())
            for t, before in zip(stretch[::-1], [*back[::-1], None], strict=True):
                tags[t] = at
                at = int(before[at]) if before is not None else at
        return tags


def _gold(text: str, words: list[re.Match]) -> np.ndarray:
    """Tags of the words by what the patterns find."""
    tags, starts = np.zeros(len(words), np.int64), np.array([w.start() for w in words])
    for start, _, end in base_spans(text):
        first, last = np.searchsorted(starts, start, "right") - 1, np.searchsorted(starts, end, "left")
        if not tags[first:last].any():
            tags[first] = BEGIN
            tags[first + 1 : last] = INSIDE
    return tags


def _rows(shapes: np.ndarray, around: np.ndarray) -> np.ndarray:
    padded = np.pad(shapes, ((2, 1), (0, 0)))
    n = len(shapes)
    return np.hstack([*[padded[2 + p : 2 + p + n] for p in PLACES], np.tile(around, (n, 1))])


LETTERS, ALL = string.ascii_letters, string.ascii_letters + string.digits


def made_up_words(draw: random.Random) -> tuple[list[str], int | None]:
    """Words for training that contain an invented credential, with its place, or only what looks like one."""
    some = lambda alphabet, least, most: "".join(draw.choices(alphabet, k=draw.randint(least, most)))
    said = [draw.choice(("password", "secret", "token", "api_key", "passwd", "key", "login", "credentials")), *draw.choice((["is"], [], ["="], ["was"], ["->"], [":"]))]
    number = lambda most: str(draw.randint(0, most))
    if draw.random() < 0.5:
        long = draw.choice((some(ALL, 20, 48), some(ALL + "+/", 36, 64), some(string.ascii_lowercase + string.digits, 24, 48), f"{some(string.ascii_lowercase, 2, 5)}{draw.choice('_-')}{some(ALL, 20, 40)}"))
        short = draw.choice((some(ALL, 10, 16) + number(99), some(string.ascii_lowercase, 4, 8) + some(ALL, 3, 8) + number(9), some("0123456789abcdef", 20, 31)))
        words = draw.choice(([*said, long], [*said, short], [long]))
        return words, len(words) - 1
    name = lambda: some(string.ascii_lowercase, 3, 9)
    harmless = draw.choice((
        name(), f"https://{name()}.org/{name()}/{number(9999)}", f"v{number(9)}.{number(20)}.{number(9)}", f"20{number(2)}{number(9)}-0{number(9)}-1{number(9)}",
        f"{name()}_{name()}_{number(99)}.txt", f"{name()}{name().title()}{name().title()}{draw.choice(('', number(9)))}", str(uuid.UUID(int=draw.getrandbits(128))), f"{some(string.ascii_uppercase, 2, 4)}-{number(99999)}", f"{name()}@{name()}.com",
        f"{name()}/{name()}/{name()}.py", number(10**12), f"{number(999)}{draw.choice(('kg', 'px', 'th', 'GB'))}", f"{name()}-{name()}-{name()}", f"({name()})", f"{name()}={number(99)}",
    ))
    return ([*said, harmless] if draw.random() < 0.4 else [harmless]), None


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_documents: int = 20_000, max_examples: int = 1_000) -> SecretField:
    """Learn from about ``max_documents`` documents, drawn by a hash of the id.

    Spark returns at most ``max_examples`` stretches of each kind: with a secret that the patterns find, without
    one, and with made-up words.
    """
    share = max_documents / max(1, docs.count())
    sample = docs.where(F.pmod(F.xxhash64(F.lit("secrets"), F.col(id_col)), F.lit(1_000_003)) < share * 1_000_003)

    def examples(ids, texts):
        rows = {"kind": [], "draw": [], "features": [], "tags": []}

        def add(kind: str, draw: int, features: np.ndarray, tags: np.ndarray) -> None:
            for name, value in zip(rows, (kind, draw, np.packbits(features.astype(bool), axis=1).tobytes(), tags.astype(np.uint8).tobytes()), strict=True):
                rows[name].append(value)

        for raw in texts:
            text, seed = raw.decode("utf-8", "replace"), zlib.crc32(raw)
            words = list(WORD.finditer(text))
            kinds = _shapes.numbers([w[0] for w in words])
            around = file_features(kinds, 0)
            if kinds.any():
                tags, features = _gold(text, words), _rows(_shapes.table()[kinds], around)
                odd = np.flatnonzero(tags == BEGIN)
                quiet = np.flatnonzero((kinds != 0) & (tags == OUTSIDE))
                for at in [*odd, *quiet[:: max(1, len(quiet) // 4)]]:
                    part = slice(max(0, at - AROUND), at + AROUND + 1)
                    add("found" if tags[part].any() else "quiet", seed ^ int(at), features[part], tags[part])
            draw = random.Random(seed)
            made, secret = made_up_words(draw)
            at = draw.randint(0, len(words))
            before, after = ([w[0] for w in part] for part in (words[max(0, at - AROUND) : at], words[at : at + AROUND]))
            tags = np.zeros(len(before) + len(made) + len(after), np.int64)
            if secret is not None:
                tags[len(before) + secret] = BEGIN
            if not base_spans(" ".join([*before, *after])):
                kinds = _shapes.numbers([*before, *made, *after])
                add("made", seed, _rows(_shapes.table()[kinds], around), tags)
        return rows

    found = map_texts(sample, examples, "kind string, draw long, features binary, tags binary", id_col, text_col)
    place = F.row_number().over(Window.partitionBy("kind").orderBy("draw", "features", "tags"))
    rows = found.withColumn("place", place).where(F.col("place") <= max_examples).orderBy("kind", "place").collect()
    if not rows:
        return SecretField(np.zeros((WIDTH, 3)) + np.array([1.0, 0, 0]), np.zeros((3, 3)))
    return fit([(np.unpackbits(np.frombuffer(r["features"], np.uint8).reshape(len(r["tags"]), -1), axis=1)[:, :WIDTH].astype(float), np.frombuffer(r["tags"], np.uint8)) for r in rows])


def fit(examples: list[tuple[np.ndarray, np.ndarray]], steps: int = 100, rate: float = 0.1, decay: float = 1e-3) -> SecretField:
    """Maximum conditional likelihood by forward-backward and Adam, over stretches padded to one length."""
    n, size = len(examples), max(len(t) for _, t in examples)
    x, y, real = np.zeros((n, size, WIDTH)), np.zeros((n, size), np.int64), np.zeros((n, size), bool)
    for i, (features, tags) in enumerate(examples):
        x[i, : len(tags)], y[i, : len(tags)], real[i, : len(tags)] = features, tags, True
    gold = np.eye(3)[y] * real[..., None]
    gold_moves = np.einsum("ntj,ntk->jk", gold[:, :-1], gold[:, 1:])
    weights = np.zeros(WIDTH * 3 + 9)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def log_sum(a: np.ndarray, axis: int) -> np.ndarray:
        top = a.max(axis, keepdims=True)
        return np.log(np.exp(a - top).sum(axis)) + top.squeeze(axis)

    for step in range(1, steps + 1):
        emit, move = weights[:-9].reshape(WIDTH, 3), weights[-9:].reshape(3, 3)
        scores = x @ emit
        ahead, behind = np.zeros((n, size, 3)), np.zeros((n, size, 3))
        ahead[:, 0] = scores[:, 0]
        for t in range(1, size):
            ahead[:, t] = np.where(real[:, t, None], scores[:, t] + log_sum(ahead[:, t - 1, :, None] + move, 1), ahead[:, t - 1])
        for t in range(size - 2, -1, -1):
            behind[:, t] = np.where(real[:, t + 1, None], log_sum(move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2), 0)
        total = log_sum(ahead[:, -1], 1)[:, None, None]
        share = np.exp(ahead + behind - total) * real[..., None]
        pairs = np.exp(ahead[:, :-1, :, None] + move + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - total[..., None]) * real[:, 1:, None, None]
        slope = np.concatenate([np.tensordot(x, share - gold, ((0, 1), (0, 1))).ravel(), (pairs.sum((0, 1)) - gold_moves).ravel()]) / n + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SecretField(weights[:-9].reshape(WIDTH, 3), weights[-9:].reshape(3, 3))


def learned_spans(text: str, field: SecretField, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Spans that the field tags and no pattern has found, without quotes around them."""
    kinds = _shapes.numbers(text.split())
    if not len(kinds):
        return []
    tags = field.tags(kinds, _shapes.table())
    if not tags.any():
        return []
    words, spans = list(WORD.finditer(text)), []
    for at in np.flatnonzero(tags):
        if tags[at] == INSIDE and at and tags[at - 1] and spans:
            spans[-1][1] = words[at].end()
        else:
            spans.append([words[at].start(), words[at].end()])
    trimmed = []
    for start, end in spans:
        part = text[start:end]
        start, end = start + len(part) - len(part.lstrip("\"'`([{<#*$%&|")), end - len(part) + len(part.rstrip("\"'`)]}>,;.#*$%&|"))
        if start < end and not any(s < end and start < e for s, _, e in taken):
            trimmed.append((start, end))
    return trimmed


def find_secrets(docs: DataFrame, field: SecretField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, secrets`` of every whole text: an array of ``{start, end, kind}`` in characters.

    Kinds are those of the patterns, ``assign``, ``access`` and ``hex``, and ``learned``; ordered by
    start, then kind as listed. A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def find(ids, texts):
        rows = []
        for text in (t.decode("utf-8", "replace") for t in texts):
            base = base_spans(text)
            more = [(start, len(KINDS), end) for start, end in learned_spans(text, shared.value, base)]
            rows.append([{"start": s, "end": e, "kind": (*KINDS, LEARNED)[k]} for s, k, e in sorted(base + more)])
        return {id_col: ids, "secrets": rows}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, find, f"`{id_col}` {kind}, secrets array<struct<start:int,end:int,kind:string>>", id_col, text_col)
