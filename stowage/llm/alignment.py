"""Which tokens of two tokenizers stand for the same bytes of a text."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stowage.llm.batches import per_batch, rows, text_batches
from stowage.llm.storage import stored
from stowage.llm.tokens import _SPACE, PieceEncoder, TokenizerSpec, _blocks

_BATCH_BYTES = 4_000_000
#: Cut into words, texts take some twenty times their memory, so the words of a batch are looked up in slices.
_SLICE_CHARS = 500_000
#: New words are encoded this many at a time, joined to one text: cheaper than one by one.
_WORDS_AT_ONCE = 500
#: Words with the white space before them.  A new one begins only at a space after a word, where tokens of both kinds end:
#: byte-level ones part white space from the word before it, and no entry of a piece vocabulary goes on after a word's end.
_OTHER_SPACE = _SPACE.replace(r"\t-\r ", r"\t-\r")
_WORDS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+(?:[{_OTHER_SPACE}][{_SPACE}]*[^{_SPACE}]*)*|[{_SPACE}]+")


class _Spelled:
    """An encoder that knows the bytes of its tokens."""

    spelling: list[bytes]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(s) for s in self.spelling], np.int64)

    def tables(self) -> tuple[np.ndarray, list[bytes]]:
        """Per id: its number of bytes, and its bytes."""
        return self.lengths, self.spelling

    def _ids(self, texts: list[str]) -> list[list[int]]:
        """The ids of texts that begin with a space."""
        raise NotImplementedError

    def encode(self, words: list[str], at_once: int = _WORDS_AT_ONCE) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each word has: none if its tokens do not spell it."""
        lengths, spelling = self.tables()
        ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        starts = range(0, len(words), at_once)
        texts = ["".join(words[i:i + at_once]) for i in starts]
        for start, text, found in zip(starts, texts, self._ids(texts)):
            part = words[start:start + at_once]
            if b"".join([spelling[i] for i in found]) == text.encode():
                ids.append(np.array(found, np.int64))
                word_ends = np.cumsum(pc.binary_length(pa.array(part, pa.string())).to_numpy())
                counts.append(np.diff(np.searchsorted(np.cumsum(lengths[ids[-1]]), word_ends, "right"), prepend=0))
            elif len(part) > 1:
                for all_found, x in zip((ids, counts), self.encode(part, 1)):
                    all_found.append(x)
            else:
                counts.append(np.zeros(1, np.int64))
        return np.concatenate(ids), np.concatenate(counts)


class ByteLevelEncoder(_Spelled):
    """Tokenizers whose entries write each byte as one printable character."""

    def __init__(self, spec: TokenizerSpec) -> None:
        self.tokenizer = PieceEncoder(spec).tokenizer
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.spelling = [bytes(byte[c] for c in n) if all(c in byte for c in n) else n.encode() for n in names]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class SentencePieceEncoder(_Spelled):
    """SentencePiece models that put a space in front of a text; the texts given here have it already."""

    def __init__(self, spec: TokenizerSpec) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=spec.path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.spelling = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode()
                         for i, n in enumerate(names)]
        self.space = self.model.piece_to_id("▁")

    def _ids(self, texts: list[str]) -> list[list[int]]:
        # A text's own space is cut off, for the model adds one; of a single space nothing would be left.
        found = self.model.encode([t[1:] for t in texts], num_threads=1)
        return [ids if text != " " else [self.space] for text, ids in zip(texts, found)]


@lru_cache(maxsize=2)
def _encoder(spec: TokenizerSpec) -> ByteLevelEncoder | SentencePieceEncoder:
    return (SentencePieceEncoder if spec.file.endswith(".model") else ByteLevelEncoder)(spec)


class _Windows:
    """Alignments of words with the white space before them, remembered by the word.

    ``text``, ``links`` and ``sizes`` have an entry for each remembered word: its groups as text, each with a
    semicolon after it; the linked id pairs as 64-bit ``a << 32 | b``; and the numbers of tokens on
    both sides, groups and links, all zero if one side does not spell the word.
    """

    def __init__(self, a_bytes: np.ndarray, b_bytes: np.ndarray) -> None:
        self.a_bytes, self.b_bytes = a_bytes, b_bytes
        self.ids = max(len(a_bytes), len(b_bytes))
        self.names = [b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(self.ids)]
        self.name_lengths = np.array([len(n) for n in self.names], np.int64)
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.text: list[bytes] = []
        self.links: list[bytes] = []
        self.sizes = np.zeros((0, 4), np.int64)

    def find(self, words: list[str]) -> np.ndarray:
        """The number of each word; all have been learned."""
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def learn(self, words: list[str], encoders) -> None:
        """Align the words that are new."""
        new = list(set(words).difference(self.number))
        if not new:
            return
        (a, n_a), (b, n_b) = (e.encode(new) for e in encoders)
        spelled = (n_a > 0) & (n_b > 0)
        a, b = a[np.repeat(spelled, n_a)], b[np.repeat(spelled, n_b)]
        self._align(a, n_a * spelled, b, n_b * spelled)
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))

    def _align(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> None:
        """Lay all words end to end.  Every byte where a token of either side begins starts a link, and where both do, a group."""
        ends = [np.cumsum(lengths[ids]) for lengths, ids in ((self.a_bytes, a), (self.b_bytes, b))]
        begins = np.zeros((2, ends[0][-1] if len(a) else 0), bool)
        for side, ids, lengths, end in zip(begins, (a, b), (self.a_bytes, self.b_bytes), ends):
            side[end - lengths[ids]] = True
        a_at, b_at = np.cumsum(begins, axis=1) - 1
        links, groups = np.flatnonzero(begins.any(axis=0)), np.flatnonzero(begins.all(axis=0))
        pairs = (a[a_at[links]] << 32 | b[b_at[links]]).tobytes()
        # Written out, the tokens of a group on one side are followed by those on the other.
        a_cuts, b_cuts = np.append(a_at[groups], len(a)), np.append(b_at[groups], len(b))
        a_place = np.arange(len(a)) + np.repeat(b_cuts[:-1], np.diff(a_cuts))
        b_place = np.arange(len(b)) + np.repeat(a_cuts[1:], np.diff(b_cuts))
        names = np.zeros(len(a) + len(b), np.int64)
        names[a_place], names[b_place] = a, b
        names[a_place[a_cuts[1:] - 1]] += self.ids
        names[b_place[b_cuts[1:] - 1]] += 2 * self.ids
        text = b"".join([self.names[i] for i in names.tolist()])
        text_cuts = np.append(0, np.cumsum(self.name_lengths[names])[b_place])[np.append(0, np.cumsum(n_b))]
        word_starts = np.append(0, ends[0])[np.append(0, np.cumsum(n_a))]
        link_cuts, group_cuts = (np.searchsorted(x, word_starts) for x in (links, groups))
        self.text += [text[i:j] for i, j in zip(text_cuts.tolist(), text_cuts[1:].tolist())]
        link_bytes = (8 * link_cuts).tolist()
        self.links += [pairs[i:j] for i, j in zip(link_bytes, link_bytes[1:])]
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, np.diff(group_cuts), np.diff(link_cuts)], axis=1)])


@lru_cache(maxsize=1)
def _worker(a: TokenizerSpec, b: TokenizerSpec) -> tuple[tuple, _Windows]:
    """The encoders of a worker process and the words it remembers from task to task."""
    encoders = _encoder(a), _encoder(b)
    return encoders, _Windows(*(e.tables()[0] for e in encoders))


def align_tokens(docs: DataFrame, a: TokenizerSpec, b: TokenizerSpec, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie over each other, one row for each row of ``docs``.

    Both encode a space and the text.  Tokens are linked if they share a byte.  Both sides are cut into groups
    wherever tokens of both end at the same byte.  Columns: ``key``, ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``groups_sha256`` over the groups as ``a1,a2|b1;a3|b2``; ``count_sum`` adds up how many
    links of the whole corpus join the same two ids, and ``n_best`` counts the links whose ids
    are joined as often as any with that id of ``b``.

    Null and empty texts, and texts that one tokenizer cannot spell byte by byte, have no tokens: zeros and an empty
    digest.  Both sides have a shared end before each word and its white space, and equal words are aligned once.
    """
    kind = docs.schema[key].dataType
    made = T.StructType([
        T.StructField("batch", T.LongType()), T.StructField("key", kind), T.StructField("n_a", T.LongType()),
        T.StructField("n_b", T.LongType()), T.StructField("n_groups", T.LongType()), T.StructField("n_links", T.LongType()),
        T.StructField("groups_sha256", T.StringType()), T.StructField("windows", T.BinaryType()),
        T.StructField("pair", T.LongType()), T.StructField("n", T.LongType())])

    def encode(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders, memo = _worker(a, b)
        schema = to_arrow_schema(made)
        for name, batch in text_batches(frames, "text", _BATCH_BYTES):
            if len(memo.text) > min(a.cached_pieces, b.cached_pieces):
                memo.clear()
            yield from _encode_batch(name, batch, encoders, memo, schema)

    found = stored(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(encode, made), "token-links")
    entries = found.filter("pair IS NOT NULL").select("batch", "pair", "n")
    counts = entries.groupBy("pair").agg(F.sum("n").alias("count"))
    # At most as many rows share an id of b as tokenizer a has ids.
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    figures = stored(counts.select("pair", "count", (F.col("count") == most).alias("best")), "link-counts")
    entries = entries.join(figures.hint("merge"), "pair").select("batch", "pair", "count", "best")
    documents = found.filter("pair IS NULL").drop("pair", "n")
    schema = T.StructType([T.StructField(key, kind), *(T.StructField(c, T.LongType()) for c in (
        "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), T.StructField("groups_sha256", T.StringType())])
    return per_batch(documents, entries, _add_counts(key), schema)


def _slices(texts: list[str | None]) -> Iterator[tuple[list[int], list[list[str]]]]:
    """The words of about ``_SLICE_CHARS`` characters at a time, in parts: to which text each belongs, and its words."""
    places, parts, size = [], [], 0
    for place, text in enumerate(texts):
        for block in _blocks(" " + text) if text else []:
            places.append(place)
            parts.append(_WORDS.findall(block))
            size += len(block)
            if size >= _SLICE_CHARS:
                yield places, parts
                places, parts, size = [], [], 0
    yield places, parts


def _find_windows(texts: list[str | None], encoders, memo: _Windows) -> tuple[np.ndarray, np.ndarray]:
    """The remembered number of every word, and where the words of each text begin and end; a text that is not spelled has none."""
    numbers, places = [], []
    for place, parts in _slices(texts):
        words = list(chain.from_iterable(parts))
        memo.learn(words, encoders)
        numbers.append(memo.find(words))
        places.append(np.repeat(np.array(place, np.int64), [len(p) for p in parts]))
    numbers, places = np.concatenate(numbers), np.concatenate(places)
    unlike = np.zeros(len(texts), bool)
    unlike[places[memo.sizes[numbers, 0] == 0]] = True
    kept = ~unlike[places]
    return numbers[kept], np.append(0, np.cumsum(np.bincount(places[kept], minlength=len(texts))))


def _encode_batch(name: int, batch: pa.RecordBatch, encoders, memo: _Windows, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per document, one for the links of each distinct word, and one per linked id pair."""
    numbers, bounds = _find_windows(batch.column("text").to_pylist(), encoders, memo)
    uses = np.bincount(numbers, minlength=len(memo.text))
    used = np.flatnonzero(uses)
    links, n_links = [memo.links[i] for i in used.tolist()], memo.sizes[used, 3]
    pairs, pair_of_link = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, pair_of_link, np.repeat(uses[used], n_links))
    n_a, n_b, n_groups, all_links = (np.diff(np.append(0, np.cumsum(x[numbers]))[bounds]) for x in memo.sizes.T)
    local = (np.cumsum(uses > 0) - 1).astype(np.uint32)[numbers]
    bounds, numbers = bounds.tolist(), numbers.tolist()
    digests = [hashlib.sha256(b"".join([memo.text[w] for w in numbers[i:j]])[:-1]).hexdigest() if i < j else ""
               for i, j in zip(bounds, bounds[1:])]
    yield rows(schema, batch.num_rows, batch=name, key=batch.column("key"), n_a=n_a, n_b=n_b, n_groups=n_groups, n_links=all_links,
               groups_sha256=digests, windows=[local[i:j].tobytes() for i, j in zip(bounds, bounds[1:])])
    if len(pairs):
        # The row without token counts says which pairs each distinct word links.
        yield rows(schema, 1, batch=name, windows=[n_links.astype(np.uint32).tobytes() + pair_of_link.astype(np.uint32).tobytes()], n_links=len(links))
        yield rows(schema, len(pairs), batch=name, pair=pairs, n=times)


def _add_counts(key: str):
    def add(documents: pa.Table, entries: pa.Table) -> pa.Table:
        is_document = documents["n_a"].is_valid()
        docs = documents.filter(is_document).combine_chunks()
        table = documents.filter(pa.compute.invert(is_document))
        best = count = np.zeros(0, np.int64)
        if table.num_rows:
            layout = np.frombuffer(table["windows"][0].as_py(), np.uint32)
            n_links, pair_of_link = np.split(layout, [table["n_links"][0].as_py()])
            entries = entries.sort_by("pair")  # the order in which the pairs were numbered
            starts = np.concatenate(([0], np.cumsum(n_links[:-1], dtype=np.int64)))
            best, count = (np.add.reduceat(entries[c].to_numpy().astype(np.int64)[pair_of_link], starts) for c in ("best", "count"))
        windows = [np.frombuffer(w, np.uint32) for w in docs["windows"].to_pylist()]
        out = {key: docs["key"], **{c: docs[c] for c in ("n_a", "n_b", "n_groups", "n_links")},
               "n_best": pa.array([int(best[w].sum()) for w in windows], pa.int64()),
               "count_sum": pa.array([int(count[w].sum()) for w in windows], pa.int64()), "groups_sha256": docs["groups_sha256"]}
        return pa.table(out)

    return add
