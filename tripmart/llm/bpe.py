"""Byte-level BPE: texts to token ids and back.

A piece of text is encoded from left to right with the longest token that
matches, found by an Aho-Corasick automaton (bytes are mapped to Latin-1
characters for it).  A token may only follow another if merging their bytes by
rank gives just these two; that is worked out once for each pair.  Where no
token fits, the last one is taken back and a shorter one tried, and places that
lead nowhere are remembered, so the work stays linear.  The result equals the
merges by rank.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import batches as arrow

#: How texts are split before the merges; no token spans two pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary within the tokenizer folder.
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pieces whose ids are remembered before the rare ones are forgotten, and the longest of them.
KNOWN_PIECES, KNOWN_LENGTH = 100_000, 40
#: Pairs of tokens that are remembered; a pair takes about 100 bytes.
KNOWN_PAIRS = 300_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens in the order of their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class Followers(dict):
    """Whether a token may follow another, by the number of the pair; remembers what it has worked out."""

    def __init__(self, tokens: list[bytes]):
        super().__init__()
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}

    def merged(self, piece: bytes) -> list[int]:
        """The ids by merging the pair of lowest rank again and again (for short pieces)."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def __missing__(self, pair: int) -> bool:
        """``pair``: the token before (-1: the piece begins) times the number of tokens, plus the token."""
        before, token = divmod(pair, len(self.tokens))
        whole = [token] if before < 0 else [before, token]
        fits = self.merged(b"".join(self.tokens[i] for i in whole)) == whole
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        self[pair] = fits
        return fits


class Encoder(dict):
    """Ids of pieces of text, as bytes of 32-bit numbers; remembers what it has encoded.

    When it is full, its pieces are set aside, and those that occur again are taken back
    from there.  So it stays small, and frequent pieces are encoded once.
    """

    def __init__(self, tokens: list[bytes]):
        super().__init__()
        self.aside: dict[str, bytes] = {}
        self.tokens = tokens
        self.fits = Followers(tokens)
        self.ranks = self.fits.ranks
        self.split = regex.compile(PATTERN).findall
        self.matches = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            self.matches.add_word(token.decode("latin-1"), rank)
        self.matches.make_automaton()

    def shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of this one, or -1."""
        whole = self.tokens[token]
        return next((self.ranks[whole[:n]] for n in range(len(whole) - 1, 0, -1)
                     if whole[:n] in self.ranks), -1)

    def ids(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        text, found, at, dead = piece.decode("latin-1"), [], 0, set()
        token = next(self.matches.iter_long(text))[1]
        while True:
            before = (found[-1] if found else -1) * len(self.tokens)
            while token >= 0:
                end = at + len(self.tokens[token])
                if end not in dead and self.fits[before + token]:
                    break
                token = self.shorter(token)
            if token >= 0:
                found.append(token)
                at = end
                if at == len(text):
                    return found
                token = next(self.matches.iter_long(text, at))[1]
            else:
                dead.add(at)
                token = found.pop()
                at -= len(self.tokens[token])

    def __missing__(self, piece: str) -> bytes:
        ids = self.aside.get(piece) or np.array(self.ids(piece.encode()), "<u4").tobytes()
        if len(piece) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_PIECES:
                self.aside = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoded(documents: DataFrame, tokenizer_dir: str, with_ids: bool = True) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256 and, if asked for, the ids.

    ``ids`` are the token ids of the whole text; the digests are of the ids as
    little-endian 32-bit integers and of the bytes decoded from them.  A null
    text counts as empty and has no ids.  Only doc_id and text are read;
    repeated rows are encoded each for itself.
    """
    tokens = documents.sparkSession.sparkContext.broadcast(
        read_ranks(os.path.join(tokenizer_dir, RANKS_FILE)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokens.value)
        for batch in arrow.slices(batches):
            ids = [encoder.encode(text) for text in arrow.texts(batch.column("text"))]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids]}
            if with_ids:
                columns["ids"] = pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in ids],
                                          pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
        + ", ids array<int>" * with_ids)
