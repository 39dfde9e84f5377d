"""Exact byte-pair encoding and decoding of whole texts in linear time.

The encoder walks a word with the longest vocabulary entry that starts at each
position, found by one Aho-Corasick pass.  It accepts an entry only if the pair
with the entry before it is compatible, which means that merging the joined
text would leave the same two entries; otherwise it tries the next shorter
entry, and steps back when none is left.  The result equals applying the merges
by rank.  The decoder copies slices of one byte string by a table of offsets.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidings.llm.common import map_keyed, slices, table

WORD_END = "</w>"
# Pieces that merges never cross: contractions, letter runs, single digits, runs of other marks.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SPACES = regex.compile(r"\s+")
NOT_LATIN = re.compile("[^\x00-\u024f]")
SEPARATORS = re.compile("[\x1c-\x1f]")
CACHED_WORDS = 500_000
_LAST = 0xE000  # private-use code points stand for "this byte, at the end of a word"


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


BYTE_OF = {letter: b for b, letter in enumerate(byte_letters())}


class MergeTable:
    """Vocabulary entries as strings of symbols, with the merge that forms each and the pairs that may adjoin."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        def symbols(entry: str) -> str:
            ends = entry.endswith(WORD_END)
            codes = [BYTE_OF[c] for c in (entry.removesuffix(WORD_END) if ends else entry)]
            return "".join(chr(_LAST + b if ends and i == len(codes) - 1 else b) for i, b in enumerate(codes))

        self.ids = {symbols(entry): number for entry, number in vocabulary.items()}
        self.ranks: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = symbols(left), symbols(right)
            self.ranks.setdefault(pair, rank)
            self.parts.setdefault("".join(pair), pair)
        self.automaton = ahocorasick.Automaton()
        self.usable = {entry for entry in self.ids if len(entry) == 1}
        for entry, pair in self.parts.items():  # in merge order, so both parts are settled before their entry
            if entry in self.ids and self.usable.issuperset(pair) and not self._crossed(*pair, self.ranks[pair]):
                self.usable.add(entry)
        for entry in self.usable:
            self.automaton.add_word(entry, entry)
        self.automaton.make_automaton()
        self.longest = max(map(len, self.usable))
        self.shorter = functools.lru_cache(maxsize=1 << 17)(self._shorter)
        self.compatible = functools.lru_cache(maxsize=1 << 20)(lambda left, right: not self._crossed(left, right, len(self.ranks)))

    def _edge(self, entry: str, side: int, until: int) -> list[tuple[str, int]]:
        """Entries that lie at one edge of ``entry`` while it forms, each with the rank of the merge that ends it."""
        edge = [(entry, until)]
        while entry in self.parts:
            pair = self.parts[entry]
            entry = pair[side]
            edge.append((entry, self.ranks[pair]))
        return edge

    def _crossed(self, left: str, right: str, until: int) -> bool:
        """Whether a merge before rank ``until`` would join the two across their border.

        Of equal merges the leftmost comes first, so a tie keeps the left
        entry's own merge and loses the right entry's.
        """
        starts = self._edge(right, 0, until)
        for a, a_ends in self._edge(left, 1, until):
            for b, b_ends in starts:
                rank = self.ranks.get((a, b), until)
                if rank < until and rank < a_ends and rank <= b_ends:
                    return True
        return False

    def _shorter(self, entry: str) -> str | None:
        """The longest entry that is a proper prefix of ``entry``."""
        return next((entry[:n] for n in range(len(entry) - 1, 0, -1) if entry[:n] in self.usable), None)

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one non-empty piece of text.

        The longest matches from left to right stand up to the first pair that
        is not compatible; from there on the search steps back as needed.
        """
        word = piece[:-1].decode("latin-1") + chr(_LAST + piece[-1])
        chosen = [entry for _, entry in self.automaton.iter_long(word)]
        for i in range(1, len(chosen)):
            if not self.compatible(chosen[i - 1], chosen[i]):
                chosen = self._step_back(word, chosen[:i], chosen[i])
                break
        return [self.ids[entry] for entry in chosen]

    def _step_back(self, word: str, chosen: list[str], entry: str | None) -> list[str]:
        """Complete ``chosen``, which encodes the start of ``word``; ``entry`` is the next one to try."""
        dead: set[int] = set()
        at = sum(map(len, chosen))
        while at < len(word):
            while entry and (at + len(entry) in dead or chosen and not self.compatible(chosen[-1], entry)):
                entry = self.shorter(entry)
            if entry:
                chosen.append(entry)
                at += len(entry)
                reach = word[at:at + self.automaton.longest_prefix(word[at:at + self.longest])]
                entry = reach if reach in self.usable else self.shorter(reach)
            else:
                dead.add(at)
                entry = chosen.pop()
                at -= len(entry)
        return chosen


class Known(dict):
    """Results by key: a missing one is computed and kept; when ``limit`` are held, all are let go."""

    def __init__(self, compute: Callable[[str], bytes], limit: int = CACHED_WORDS):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        value = self.compute(key)
        if len(key) < 64:
            self[key] = value
        return value


class WordEncoder:
    """Encodes whole texts with a word-level byte-pair vocabulary and decodes ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.merges = MergeTable(model["vocab"], [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]])
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.special = {text: np.uint32(number).tobytes() for text, number in special.items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        by_id = sorted((number, entry) for entry, number in (model["vocab"] | special).items())
        written = [f"{entry} ".encode() for _, entry in by_id]
        self.numbers = np.array([number for number, _ in by_id])
        self.letters = np.frombuffer(b"".join(written), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(w) for w in written])])
        library = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.known = Known(self._word)

    def _word(self, word: str) -> bytes:
        """Ids of a run without white space, which neither composition nor merges cross."""
        if NOT_LATIN.search(word):  # newer letters are known to the tokenizer's own tables only
            pieces = [piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(word))]
            ids = [number for piece in pieces for number in self.merges.encode(bytes(map(BYTE_OF.__getitem__, piece)))]
        else:
            pieces = PIECES.findall(unicodedata.normalize("NFC", word).lower())
            ids = [number for piece in pieces for number in self.merges.encode(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of ``text``, special tokens written in it included; none for null or empty text."""
        found = []
        for part in self.marks.split(text or "") if self.marks else [text or ""]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                found.extend(map(self.known.__getitem__, words(part)))
        return np.frombuffer(b"".join(found), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's entries of ``ids``, separated by spaces."""
        if not len(ids):
            return ""
        row = np.searchsorted(self.numbers, ids)
        starts, sizes = self.offsets[row], self.offsets[row + 1] - self.offsets[row]
        moves = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        return self.letters[moves + np.arange(len(moves))].tobytes()[:-1].decode()


def words(text: str) -> list[str]:
    """The parts of ``text`` between white space; the separator controls U+001C to U+001F are not white space."""
    return SPACES.split(text) if SEPARATORS.search(text) else text.split()


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, built once in each Python process."""
    return WordEncoder(path)


def encode_texts(rows: DataFrame, vocabulary: str, id_column: str = "doc_id") -> DataFrame:
    """``(id, ids, decoded)`` of every row's whole ``text``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    Null and empty texts have no ids and decode to an empty string.  Repeated
    rows repeat, null row ids stay null, other columns are ignored.
    ``vocabulary`` is a path that every executor can open.
    """
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(vocabulary)
        for frame in slices(frames, "text"):
            ids = [encoder.encode(text) for text in frame["text"]]
            yield pd.DataFrame({"key": frame["key"], "ids": [i.tobytes() for i in ids], "decoded": [encoder.decode(i) for i in ids]})

    keyed = rows.select(F.col(id_column).alias("key"), "text")
    return map_keyed(keyed, "key", encode, "ids binary, decoded string").withColumnRenamed("key", id_column)


def document_encodings(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to.

    ``tokenizers`` is the folder of vocabulary files, by default the one in TOKENIZER_DIR.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(table(spark, folder, "documents"), vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
