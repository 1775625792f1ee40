"""Encoding whole texts with a public tokenizer file, inside Spark tasks.

Tokenizers of the byte-pair kind never merge across the pieces their split
rule cuts a text into, so a piece has the same ids wherever it stands.  Each
worker therefore encodes a piece once and looks it up afterwards, which is
several times faster than encoding every text from scratch.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, functions as F

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Where a long text may be cut: before a single space between two words.
_CUT = re.compile(f"[^{_SPACE}](?= [^{_SPACE}])")
#: Pieces for tokenizers that keep white space and put a space in front of the word after it.
SPACED_WORDS = f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: Pieces for tokenizers that drop white space.
WORDS = "[^ \n]+"

#: All split rules part a letter or digit from these.  The apostrophe is missing: some rules keep it with the letters after it.
_PUNCTUATION = string.punctuation.replace("'", "")

_BLOCK_CHARS = 4_000_000
#: An encoded piece takes about a kilobyte until its ids are copied out, so new pieces are encoded this many at a time.
_PIECES_AT_ONCE = 20_000


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer file (by name in ``folder``, or a full path), the pieces it may be fed, and the id that ends a text.

    ``cached_pieces`` bounds the pieces one worker remembers; rarer ones are
    encoded again for each block of texts.
    """

    file: str
    pieces: str
    end_id: int | None = None
    folder: str | None = None
    cached_pieces: int = 800_000

    @property
    def path(self) -> str:
        return os.path.join(self.folder or os.environ.get("TOKENIZER_DIR", ""), self.file)


class PieceEncoder:
    def __init__(self, spec: TokenizerSpec) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        self.tokenizer = Tokenizer.from_file(spec.path)
        self.tokenizer.encode_special_tokens = True  # control strings inside a text are ordinary text
        # Splitting gives the same words several times faster than the pattern; empty ones have no ids.
        self.pieces = (lambda text: text.replace("\n", " ").split(" ")) if spec.pieces == WORDS else re.compile(spec.pieces).findall
        self.known: dict[str, bytes] = {}
        self.enders: dict[str, bool] = {}
        self.most = spec.cached_pieces
        self.end = b"" if spec.end_id is None else array("I", [spec.end_id]).tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as 32-bit integers, end id included; a null text counts as empty."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            blocks = _blocks(text or "")
            last = blocks.pop()
            if blocks:  # a very long text is encoded by itself, block by block
                yield from self._ids(group)
                group, size = [], 0
                yield b"".join(x for b in blocks for x in self._ids([self.pieces(b)], b"")) + next(
                    self._ids([self.pieces(last)]))
                continue
            group.append(self.pieces(last))
            size += len(last)
            if size >= _BLOCK_CHARS:
                yield from self._ids(group)
                group, size = [], 0
        yield from self._ids(group)

    def _ids(self, texts: list[list[str]], end: bytes | None = None) -> Iterator[bytes]:
        known = self.known
        end = self.end if end is None else end
        found = [list(map(known.get, pieces)) for pieces in texts]
        self._learn({p for pieces, ids in zip(texts, found) if None in ids for p, x in zip(pieces, ids) if x is None})
        out = [b"".join([known[p] if x is None else x for p, x in zip(pieces, ids)] if None in ids else ids) + end
               for pieces, ids in zip(texts, found)]
        while len(known) > self.most:
            known.popitem()  # the newest; frequent pieces came early
        return iter(out)

    def _ends_word(self, character: str) -> bool:
        """Whether punctuation after it is split off: some letters are normalised to a letter and a mark, which stays with punctuation."""
        if (plain := self.enders.get(character)) is None:
            normal = self.tokenizer.normalizer.normalize_str(character) if self.tokenizer.normalizer else character
            plain = self.enders[character] = normal[-1:].isalnum()
        return plain

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces; a word with punctuation after it is put together from the two."""
        known, joined, plain = self.known, [], set()
        for piece in pieces:
            stem = piece.rstrip(_PUNCTUATION)
            if stem and len(stem) < len(piece) and self._ends_word(stem[-1]):
                tail = piece[len(stem):]
                joined.append((piece, stem, tail))
                plain.update((stem, tail))
            else:
                plain.add(piece)
        fresh = list(plain.difference(known))
        for at in range(0, len(fresh), _PIECES_AT_ONCE):
            part = fresh[at:at + _PIECES_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            known.update(zip(part, (array("I", e.ids).tobytes() for e in encoded)))
        for piece, stem, tail in joined:
            known[piece] = known[stem] + known[tail]


def _blocks(text: str) -> list[str]:
    out, start = [], 0
    while len(text) - start > 2 * _BLOCK_CHARS and (cut := _CUT.search(text, start + _BLOCK_CHARS)):
        out.append(text[start:cut.end()])
        start = cut.end()
    return [*out, text[start:]]


@lru_cache(maxsize=4)
def encoder(spec: TokenizerSpec) -> PieceEncoder:
    """One encoder per worker process and tokenizer."""
    return PieceEncoder(spec)


def forget() -> None:
    """Free the pieces that this worker process remembers; operators without a tokenizer call it, for workers are shared."""
    encoder.cache_clear()


def token_ids(text: str | Column, spec: TokenizerSpec) -> Column:
    """Binary column: the ids of each whole text as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(encoder(spec).encode([t if isinstance(t, str) else None for t in texts])), dtype=object)

    return encode(F.col(text) if isinstance(text, str) else text)


def token_counts(text: str | Column, spec: TokenizerSpec) -> Column:
    """Long column: how many ids each whole text has; the ids themselves stay in the worker."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        ids = encoder(spec).encode([t if isinstance(t, str) else None for t in texts])
        return pd.Series([len(x) // 4 for x in ids], dtype="int64")

    return count(F.col(text) if isinstance(text, str) else text)
