"""Language identification: sparse multinomial logistic regression on character n-grams.

A text becomes the frequencies of its hashed character n-grams, weighted by
inverse document frequency.  The weights are learned with the
follow-the-regularised-leader rule and elastic-net penalties, which leaves
most of them at exactly zero, and the probabilities are calibrated with a
temperature on labelled texts that the fit has not seen.

Document frequencies come from all labelled texts.  The fit itself uses a
bounded sample of them (``texts_per_language``), so its size does not grow with
the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from stowage.llm.tokens import forget

UNDETERMINED = "und"
#: Letters, but also numbers such as ² and ½, which :meth:`str.isalpha` tells apart.
_LETTER = re.compile(r"[^\W\d_]")
_BLOCK_CHARS = 1_000_000
#: ASCII characters by code: letters as they are, all others as a space.
_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


@dataclass(frozen=True)
class LanguageSettings:
    """``buckets`` is a power of two; ``l1`` and ``l2`` are the elastic-net penalties, ``alpha`` the learning rate."""

    sizes: tuple[int, ...] = (1, 2, 3)
    buckets: int = 1 << 14
    texts_per_language: int = 500
    epochs: int = 4
    alpha: float = 0.5
    l1: float = 0.02
    l2: float = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: per bucket and language, document frequency weighting included; ``temperature`` divides the scores."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    settings: LanguageSettings

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; ``und`` and 0 for a text without letters, or if no language was learned."""
        if not self.languages or not text or not any(m[0].isalpha() for m in _LETTER.finditer(text)):
            return UNDETERMINED, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for grams in hashed_grams(text, self.settings):
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
            n += len(grams)
        p = _softmax((self.bias + total / n) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def hashed_grams(text: str, settings: LanguageSettings) -> Iterator[np.ndarray]:
    """Bucket numbers of all character n-grams of a text, block by block."""
    shift = np.uint32(32 - settings.buckets.bit_length() + 1)
    longest = max(settings.sizes)
    for start in range(0, len(text), _BLOCK_CHARS):
        block = text[start:start + _BLOCK_CHARS + longest - 1].lower()
        codes = np.frombuffer(block.encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(codes < 128, _ASCII[codes & 127], codes)
        for size in settings.sizes:
            if len(codes) >= size:
                h = np.full(len(codes) - size + 1, size, np.uint32)
                for i in range(size):
                    h = (h ^ codes[i:len(codes) - size + 1 + i]) * np.uint32(0x9E3779B1)
                    h ^= h >> np.uint32(15)
                yield (h * np.uint32(0x85EBCA6B)) >> shift


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max())
    return e / e.sum()


def _document_frequencies(texts: DataFrame, settings: LanguageSettings) -> tuple[np.ndarray, int]:
    """Texts that hold each bucket, and their number, over all rows of ``texts``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(settings.buckets + 1, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen = np.zeros(settings.buckets, bool)
                for grams in hashed_grams(text, settings):
                    seen[grams] = True
                found[:-1] += seen
                n += 1
        found[-1] = n
        held = found.nonzero()[0]
        yield pd.DataFrame({"bucket": held, "n": found[held]})

    rows = texts.mapInPandas(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(settings.buckets + 1, np.int64)
    found[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return found[:-1], int(found[-1])


def _sample(texts: DataFrame, settings: LanguageSettings) -> DataFrame:
    """At most ``texts_per_language`` texts of each language, spread by hash, as sparse n-gram frequencies.

    Every language has that many slots; the text with the smallest hash takes its slot.
    """
    rank = F.xxhash64("text")
    slot = F.pmod(F.xxhash64(rank), F.lit(settings.texts_per_language))
    hashed = texts.select("lang", "text", rank.alias("rank"), slot.alias("slot"))
    chosen = hashed.groupBy("lang", "slot").agg(F.min("rank").alias("rank"))

    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n = np.zeros(settings.buckets, np.int64)
                for grams in hashed_grams(text, settings):
                    n += np.bincount(grams, minlength=settings.buckets)
                held = n.nonzero()[0]
                rows.append((held.astype("<i4").tobytes(), (n[held] / n.sum()).astype("<f4").tobytes()))
            yield batch[["lang", "slot"]].assign(buckets=[r[0] for r in rows], shares=[r[1] for r in rows])

    picked = hashed.join(F.broadcast(chosen), ["lang", "slot", "rank"]).dropDuplicates(["lang", "slot"])
    return picked.select("lang", "slot", "text").mapInPandas(
        featurize, "lang string, slot bigint, buckets binary, shares binary")


class _Leader:
    """Follow-the-regularised-leader for softmax regression, one learning rate per weight."""

    def __init__(self, languages: int, settings: LanguageSettings) -> None:
        self.s = settings
        self.z = np.zeros((languages, settings.buckets + 1))  # the last column is the bias
        self.n = np.zeros_like(self.z)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n, s = self.z[:, at], self.n[:, at], self.s
        return np.where(np.abs(z) <= s.l1, 0.0, (np.sign(z) * s.l1 - z) / ((1.0 + np.sqrt(n)) / s.alpha + s.l2))

    def learn(self, at: np.ndarray, x: np.ndarray, language: int) -> None:
        w = self.weights(at)
        error = _softmax(w @ x)
        error[language] -= 1.0
        g = np.outer(error, x)
        n = self.n[:, at]
        self.z[:, at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.s.alpha * w
        self.n[:, at] = n + g * g


def train_language_model(labelled: DataFrame, settings: LanguageSettings = LanguageSettings(),
                         text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn the languages named in ``lang`` from ``text``; rows where either is null or empty are left out.

    An empty table gives a model that answers ``und``; with one language, all texts with
    letters are in it.
    """
    texts = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).filter(
        F.col("lang").isNotNull() & (F.length("text") > 0))
    found, n_texts = _document_frequencies(texts.select("text"), settings)
    idf = np.log((1 + n_texts) / (1 + found)) + 1
    sample = _sample(texts, settings).toPandas().sort_values(["slot", "lang"])
    languages = tuple(sorted(sample["lang"].unique()))
    numbers = {name: i for i, name in enumerate(languages)}
    scale = 100.0  # frequencies in percent keep the gradients near one
    rows = []
    for name, buckets, shares in zip(sample["lang"], sample["buckets"], sample["shares"]):
        at = np.frombuffer(buckets, "<i4")
        rows.append((np.append(at, settings.buckets), np.append(np.frombuffer(shares, "<f4") * idf[at] * scale, 1.0),
                     numbers[name]))
    # Every fifth text of each language, so that all languages are fitted and those with five texts calibrated.
    spared = sample.groupby("lang").cumcount() % 5 == 4
    held_back = [r for r, out in zip(rows, spared) if out]
    fitted = [r for r, out in zip(rows, spared) if not out]
    leader = _Leader(len(languages), settings)
    for _ in range(settings.epochs if languages else 0):
        for row in fitted:
            leader.learn(*row)
    w = leader.weights(slice(None))
    return LanguageModel(languages, (w[:, :-1] * idf * scale).T.astype(np.float32), w[:, -1],
                         _temperature([(w[:, at] @ x, y) for at, x, y in held_back]), settings)


def _temperature(scored: list[tuple[np.ndarray, int]]) -> float:
    """The temperature at which texts outside the fit are likeliest."""
    if not scored:
        return 1.0
    loss = lambda t: -sum(np.log(max(_softmax(scores / t)[y], 1e-12)) for scores, y in scored)
    return float(min(np.geomspace(0.1, 10, 41), key=loss))


def predict_language(text: str | Column, model: LanguageModel) -> Column:
    """Struct column ``(lang string, score double)`` from whole texts."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        forget()
        return pd.DataFrame([model.predict(t if isinstance(t, str) else None) for t in texts], columns=["lang", "score"])

    return predict(F.col(text) if isinstance(text, str) else text)
