"""Hierarchical packing of tokenised documents into training sequences.

Documents are cut into pieces by context size: whole long windows first, then a
remainder that goes to the tier of the smallest context holding it.  Each tier
fills its windows with its own remainders and closes the gaps with pieces from
shorter tiers, so every window is exactly full.  Windows of one tier are dealt
to steps that hold the same number of tokens.  Each task packs the documents it
reads; no document text or token is shuffled.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.bpe import BYTE_OF, Known
from tidings.llm.common import map_keyed, slices, table

CONTEXTS = (256, 512, 1024)
STEP_TOKENS = 8 * 1024
WAITING_TOKENS = 1 << 18
# How byte-level vocabularies of this family split a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as these patterns take it: Python also counts the separator controls U+001C to U+001F, tokenizers don't.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# A space next to other white space belongs to a run that the tokenizer splits as a whole.
SPACE_RUN = re.compile(f" {SPACE}|{SPACE} ")
CHUNKS = re.compile(f" ?{OTHER}+|{SPACE}+(?!{OTHER})|{SPACE}+")
COLUMNS = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "context", "step_id"]
PACKED = "start long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step_id long"


class ByteEncoder:
    """Ids of whole texts by a byte-level tokenizer, which never merges across a space before a word."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        # In these vocabularies an entry's id is also the rank of the merge that forms it.
        ranks = {bytes(map(BYTE_OF.__getitem__, entry)): number for entry, number in settings["model"]["vocab"].items()
                 if BYTE_OF.keys() >= set(entry)}
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.encoding = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known = Known(self._chunk)
        self.after_space = Known(lambda chunk: self._chunk(f" {chunk}"))

    def _chunk(self, chunk: str) -> bytes:
        ids = self.encoding.encode_ordinary(chunk)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; equal to the tokenizer's own for the whole text."""
        if not text:
            return b""
        if self.special.search(text):
            return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()
        if SPACE_RUN.search(text):
            return b"".join(map(self.known.__getitem__, CHUNKS.findall(text)))
        first, *rest = text.split(" ")
        return (self.known[first] if first else b"") + b"".join(map(self.after_space.__getitem__, rest))


@functools.cache
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of a tokenizer file, built once in each Python process."""
    return ByteEncoder(path)


class Packer:
    """Packs documents as they come; ``rows`` gathers a tuple for each placed piece.

    A waiting piece is ``(doc_id, start, ids, doc_tokens)``.  At most about
    ``limit`` tokens wait for a window, whatever the input's size.
    """

    def __init__(self, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS,
                 limit: int = WAITING_TOKENS, first_id: int = 0):
        self.contexts, self.step_tokens, self.limit = sorted(contexts, reverse=True), step_tokens, limit
        self.tiers: dict[int, deque] = {size: deque() for size in self.contexts}
        self.waiting = dict.fromkeys(self.contexts, 0)
        self.next_sequence = self.next_step = first_id
        self.steps: dict[int, tuple[int, int]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | str | None, ids: bytes) -> None:
        """Take one document's ids, four bytes each: full windows at once, the remainder to its tier."""
        tokens, longest = len(ids) // 4, self.contexts[0]
        whole = tokens - tokens % longest
        for start in range(0, whole, longest):
            self._place([(doc_id, start, ids[4 * start:4 * (start + longest)], tokens)], longest)
        if rest := tokens - whole:
            tier = min(size for size in self.contexts if rest <= size)
            self.tiers[tier].append((doc_id, whole, ids[4 * whole:], tokens))
            self.waiting[tier] += rest
        if sum(self.waiting.values()) > self.limit:
            self._fill_windows()

    def finish(self) -> None:
        """Place what still waits; the last tokens go to ever smaller powers of two, so nothing is padded."""
        self._fill_windows()
        while left := sum(self.waiting.values()):
            self._fill_window(min(self.contexts[0], 1 << (left.bit_length() - 1)), self.contexts)

    def _fill_windows(self) -> None:
        for i, size in enumerate(self.contexts):
            while self.waiting[size] and sum(self.waiting[s] for s in self.contexts[i:]) >= size:
                self._fill_window(size, self.contexts[i:])

    def _fill_window(self, size: int, tiers: list[int]) -> None:
        """One full window: whole pieces from the longest tier whose next one fits, then part of a short one."""
        pieces, gap = [], size
        while gap:
            filled = [tier for tier in tiers if self.tiers[tier]]
            tier = next((t for t in filled if len(self.tiers[t][0][2]) <= 4 * gap), filled[-1])
            doc_id, start, ids, tokens = self.tiers[tier].popleft()
            taken = min(len(ids) // 4, gap)
            if rest := ids[4 * taken:]:
                self.tiers[tier].appendleft((doc_id, start + taken, rest, tokens))
            self.waiting[tier] -= taken
            pieces.append((doc_id, start, ids[:4 * taken], tokens))
            gap -= taken
        self._place(pieces, size)

    def _place(self, pieces: list[tuple], size: int) -> None:
        step, room = self.steps.get(size, (0, 0))
        if room < size:
            step, room = self.next_step, max(self.step_tokens, size)
            self.next_step += 1
        self.steps[size] = step, room - size
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            self.rows.append((doc_id, start, ids, tokens, self.next_sequence, offset, size, step))
            offset += len(ids) // 4
        self.next_sequence += 1


def pack_texts(rows: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Pieces of every document's whole ``text``, placed in sequences.

    A document is its tokens followed by ``end_id``; a null or empty text is
    that id alone.  Each id lies in exactly one piece.  Columns: ``doc_id``,
    ``start`` (the document's ids before the piece), ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, ``context`` (the sequence's length) and ``step_id``.
    Repeated rows and null ids are packed like any others; other columns are
    ignored.  ``tokenizer`` is a path that every executor can open.
    """
    end = np.uint32(end_id).tobytes()

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_encoder(tokenizer)
        packer = Packer(first_id=TaskContext.get().partitionId() << 36)
        for frame in slices(frames, "text"):
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                packer.add(doc_id, encoder.encode(text) + end)
            yield take(packer)
        packer.finish()
        yield take(packer)

    def take(packer: Packer) -> pd.DataFrame:
        placed, packer.rows = packer.rows, []
        return pd.DataFrame(placed, columns=COLUMNS)

    return map_keyed(rows.select(F.col("doc_id").cast("long"), "text"), "doc_id", pack, PACKED)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids.

    ``tokenizers`` is the folder of tokenizer files, by default the one in TOKENIZER_DIR.
    """
    return piece_checksums(pack_texts(table(spark, folder, "documents"), tokenizer_file(tokenizers)))


def tokenizer_file(tokenizers: str | None = None) -> str:
    """The byte-level tokenizer in a folder, by default the one in TOKENIZER_DIR."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the length and CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "context", "step_id")
