"""Encoding and decoding with SentencePiece models, run by the tokenizers library.

The model file is parsed here and rebuilt as a tokenizer: its normaliser, the mark that stands for a
blank, piece scores (unigram) or merges in order of score (BPE), and bytes for characters it lacks.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from tempora.llm.texts import map_texts

MARK = "▁"
#: Words remembered with their ids by each Python worker.
REMEMBERED = 600_000
#: New words that are encoded as one text.
WORDS_AT_ONCE = 500
#: Piece types of the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield tag >> 3, data[at : at + size]
        at += size


def read_model(path: str) -> dict:
    """Pieces ``(text, score, type)`` and the settings that encoding depends on."""
    with open(path, "rb") as file:
        top = list(_fields(file.read()))
    pieces = []
    for number, value in top:
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0, piece.get(3, NORMAL)))
    trainer = dict(_fields(next((v for n, v in top if n == 2), b"")))
    normaliser = dict(_fields(next((v for n, v in top if n == 3), b"")))
    return {
        "pieces": pieces,
        "model_type": trainer.get(3, UNIGRAM),
        "byte_fallback": bool(trainer.get(35, 0)),
        "charsmap": normaliser.get(2, b""),
        "dummy_prefix": bool(normaliser.get(3, 1)),
        "single_blanks": bool(normaliser.get(4, 1)),
    }


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score of the result first."""
    rank = {text: i for i, (text, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED, UNUSED)}
    made = []
    for text, score, kind in pieces:
        if kind == NORMAL:
            made += [(-score, rank[text], rank[text[:i]], rank[text[i:]], text[:i], text[i:]) for i in range(1, len(text)) if text[:i] in rank and text[i:] in rank]
    return [m[4:] for m in sorted(made)]


def build_tokenizer(path: str) -> Tokenizer:
    """The tokenizer that gives the ids of the SentencePiece model at ``path``."""
    model = read_model(path)
    pieces = model["pieces"]
    unknown = next((i for i, p in enumerate(pieces) if p[2] == UNKNOWN), 0)
    if model["model_type"] == BPE:
        vocab = {p[0]: i for i, p in enumerate(pieces)}
        core = models.BPE(vocab=vocab, merges=_merges(pieces), unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=model["byte_fallback"])
    elif model["model_type"] == UNIGRAM:
        core = models.Unigram([(p[0], p[1]) for p in pieces], unk_id=unknown, byte_fallback=model["byte_fallback"])
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model["charsmap"])] if model["charsmap"] else []
    if model["single_blanks"]:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARK)] if model["dummy_prefix"] else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if all(MARK not in p[0].lstrip(MARK) for p in pieces):  # then no piece reaches over the start of a word
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if model["dummy_prefix"] else [])])
    return tokenizer


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class Codec:
    """A rebuilt tokenizer with a memory of the words it has met.

    Where blanks only ever begin a piece, line breaks are bytes and the model leaves text as it is, the
    ids of a text are those of its words one after the other. Only words not met before are then encoded,
    joined to lines, and their ids told apart by the pieces that begin with a blank. Elsewhere whole texts
    are encoded. All ids are compared with those of the SentencePiece library; where they differ, the library's
    count, and the texts concerned are told apart.
    A word that follows a line break keeps the break as its first character and has no blank before it.
    """

    def __init__(self, path: str):
        model = read_model(path)
        self.tokenizer = build_tokenizer(path)
        apart = model["byte_fallback"] and all(MARK not in p[0].lstrip(MARK) and "\n" not in p[0] for p in model["pieces"])
        self.by_word = apart and model["dummy_prefix"] and not model["single_blanks"] and not model["charsmap"]
        self._words: dict[str, bytes] = {}
        self._odd: set[str] = set()
        self._begins = np.array([p[0].startswith(MARK) for p in model["pieces"]])
        self._original = sentencepiece.SentencePieceProcessor(model_file=path)

    def _encode_checked(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """Ids of the SentencePiece library, and whether the rebuilt tokenizer gives the same."""
        made = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        original = self._original.encode(texts, num_threads=1)
        return original, [a == b for a, b in zip(made, original, strict=True)]

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of words. Those with more than one blank before them are encoded alone."""
        wide = [w for w in new if w[0] == " "]
        found, agreed = self._encode_checked(wide)
        self._words.update(zip(wide, map(_packed, found), strict=True))
        self._odd.update(w for w, same in zip(wide, agreed, strict=True) if not same)
        words = list(new.difference(wide))
        if not words:
            return
        lines = [" ".join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        found, agreed = self._encode_checked(lines)
        for i in np.flatnonzero(~np.array(agreed)):
            part = words[i * WORDS_AT_ONCE : (i + 1) * WORDS_AT_ONCE]
            alone = self._encode_checked(part)[1]
            self._odd.update(w for w, same in zip(part, alone, strict=True) if not same or all(alone))
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        starts = np.flatnonzero(self._begins[ids]) * ids.itemsize
        raw, ends = ids.tobytes(), [*starts[1:].tolist(), ids.nbytes]
        for word, start, end in zip(words, starts.tolist(), ends, strict=True):
            self._words[word] = raw[start + ids.itemsize * (word[0] == "\n") : end]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.encode_and_compare(texts)[0]

    def encode_and_compare(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Ids of each text, and whether the rebuilt tokenizer and the SentencePiece library agree on it."""
        if not self.by_word:
            found, agreed = self._encode_checked(texts)
            return [np.array(ids, np.int32) for ids in found], agreed
        if len(self._words) > REMEMBERED or not self._words:
            self._words, self._odd = {"": _packed([self.tokenizer.token_to_id(MARK)])}, set()
        split = []
        for text in texts:
            text = text.replace(MARK, " ")
            words = text.replace("\n", " \n").split(" ") if text else []
            split.append([x.removeprefix(" ") for x in re.findall("\n[^ \n]*| +[^ \n]+| +", " " + text)] if "" in words else words)
        self._learn(set().union(*split).difference(self._words))
        agreed = [self._odd.isdisjoint(words) for words in split] if self._odd else [True] * len(split)
        return [np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32) for words in split], agreed

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)

    def decode_as_original(self, ids: list[list[int]]) -> list[str]:
        return self._original.decode(ids) if ids else []


@cache
def _codec(path: str) -> Codec:
    return Codec(path)


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids`` of each whole text. A null or empty text has no ids."""

    def run(ids, texts):
        return {id_col: ids, "ids": _codec(model_path).encode([t.decode("utf-8", "replace") for t in texts])}

    return map_texts(docs, run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>", id_col, text_col)


def decode(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col, text`` of each row of ids. Null or no ids give an empty text."""
    def run(ids, _, tokens):
        return {id_col: ids, "text": _codec(model_path).decode([t or [] for t in tokens])}

    with_text = encoded.select(F.col(id_col), F.col(ids_col).alias("__ids"), F.lit("").alias("__text"))
    return map_texts(with_text, run, f"`{id_col}` {encoded.schema[id_col].dataType.simpleString()}, text string", id_col, "__text", {"tokens": F.col("__ids")})


def encode_and_verify(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids, n_ids, round_trip, parity`` of each whole text.

    ``parity``: the rebuilt tokenizer gives the same ids as the SentencePiece library; where not, the library's
    ids are returned. ``round_trip``: the SentencePiece library decodes the ids to the same text. A text that contains the
    mark for blanks does not come back. Null counts as empty.
    """

    def run(ids, texts):
        texts = [t.decode("utf-8", "replace") for t in texts]
        codec = _codec(model_path)
        found, agreed = codec.encode_and_compare(texts)
        back = codec.decode_as_original([x.tolist() for x in found])
        return {id_col: ids, "ids": found, "n_ids": [len(x) for x in found], "round_trip": [a == b for a, b in zip(texts, back, strict=True)], "parity": agreed}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, run, f"`{id_col}` {kind}, ids array<int>, n_ids long, round_trip boolean, parity boolean", id_col, text_col)
