"""Scoring texts with a class-based bigram model.

Every word that was learned has a class, chosen so that it is well predicted by the class before it.
The probability of a word is that of its class after the last class seen, times that of the
word within its class.  Words never seen share a chance of their own.

Exchange clustering finds the classes with the frequent words.  Only these come to the driver: each is at
least ``min_share`` of all tokens, so there are at most ``1 / min_share`` of them at any size.  Each other word then
joins the class that makes its own occurrences in the whole corpus likeliest.  That, word counts, class
transitions and scores are Spark aggregations.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stowage.llm.batches import per_batch, rows, text_batches
from stowage.llm.storage import stored

#: Counting word pairs takes some fifty bytes for each word, so a task counts about this many at a time.
PAIRS_AT_ONCE = 1_000_000
#: A task finds the classes of about so many entries of batches at a time; each takes a kilobyte or two then.
ENTRIES_AT_ONCE = 50_000


@dataclass(frozen=True)
class ClassSettings:
    """``classes`` are found with frequent words: at least ``min_count`` occurrences and ``min_share`` of all tokens.

    ``discount`` is how many tokens each learned word stands for when the chance of unseen words is estimated;
    ``prior`` is how many transitions the overall class frequencies count for.
    """

    classes: int = 64
    min_share: float = 2e-5
    min_count: int = 5
    rounds: int = 6
    discount: float = 0.7
    prior: float = 20.0


@dataclass(frozen=True)
class ClassModel:
    """Log10 probabilities: ``transitions`` from the last class (or the start) to the next (or to an unseen word), ``words`` within their class."""

    of_word: np.ndarray
    transitions: np.ndarray
    words: np.ndarray

    def score(self, numbers: np.ndarray) -> float:
        """Log10 probability of a text given as word numbers, -1 for unseen ones."""
        if not len(numbers):
            return 0.0
        known = numbers >= 0
        of_word = np.append(self.of_word, self.transitions.shape[1] - 1)
        return float(self.transitions[_last_known(numbers, of_word), of_word[np.where(known, numbers, -1)]].sum() + self.words[numbers[known]].sum())


def _last_known(numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each word the value of the last known word before it; the last value stands for the start of the text."""
    last = np.maximum.accumulate(np.where(numbers >= 0, np.arange(len(numbers)), -1))
    before = np.concatenate(([-1], last[:-1]))
    return values[np.where(before >= 0, numbers[before], -1)]


def score_texts(docs: DataFrame, learn: Column, settings: ClassSettings = ClassSettings(), key: str = "doc_id", text: str = "text"
                ) -> DataFrame:
    """Score every text with a model of the rows where ``learn`` holds, one row for each row of ``docs``.

    Words are runs of characters other than ASCII white space, with A to Z in lower case; each text ends in an end
    token, and a null text is only that.  Columns: ``key``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in
    learning), ``train_tokens``, ``base_score`` by word frequencies with one added to each count,
    and ``score`` by classes; both are log10 probabilities in which all unseen words are one.
    Without rows to learn from, every token is unseen.
    """
    kind, k = docs.schema[key].dataType, settings.classes
    texts = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learned"), F.col(text).cast("string").cast("binary").alias("text"))
    learned = texts.filter("learned").select("text")
    counts = stored(learned.mapInArrow(_count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("count")), "word-counts")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    least = max(settings.min_count, total.tokens * settings.min_share)
    frequent = counts.filter(F.col("count") >= least).orderBy(F.desc("count"), "word").toPandas()
    words = {bytes(w): i for i, w in enumerate(frequent["word"])}
    classes, joint = _fit(learned, words, settings)

    tokens = stored(_number_words(texts, kind, words, classes), "word-numbers", "zstd")
    entries = tokens.filter("word IS NOT NULL").select("batch", "slot", "word", "around")
    groups = entries.count() // ENTRIES_AT_ONCE + 1
    found = entries.groupBy(F.pmod(F.xxhash64("word"), F.lit(groups))).applyInArrow(
        _choose_classes(_log_transitions(joint, settings.prior), joint.sum(axis=0)[:k]), "batch bigint, slot int, count bigint, class int")
    documents = stored(per_batch(
        tokens.filter("word IS NULL").select("batch", "key", "learned", "n", "numbers"), found,
        _look_up(total.tokens, total.words, frequent["count"].to_numpy(np.int64), classes[:-1], k, settings.min_count),
        T.StructType([T.StructField("key", kind), *T.StructType.fromDDL(
            "learned boolean, n_tokens bigint, n_known bigint, base_score double, count_score double, classes binary")])), "text-classes")
    unseen = (settings.discount * total.words + 1) / (total.tokens + 2)
    model = _model(_transitions(documents.filter("learned"), k), unseen, settings.prior)

    @F.pandas_udf("double")
    def score(classes: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([model.score(_unpacked(x, n)) for x, n in zip(classes, sizes)], dtype=float)

    return documents.select(F.col("key").alias(key), "learned", "n_tokens", "n_known", F.lit(total.tokens).cast("bigint").alias("train_tokens"),
                            "base_score", (score("classes", "n_tokens") + F.col("count_score")).alias("score"))


def _words(text: bytes | None) -> tuple[bytes, ...]:
    """Splitting and lower-casing bytes touches ASCII only.  No word is empty, so the empty one ends a text."""
    return (*(text or b"").lower().split(), b"")


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with their first bytes together, then their second ones, and so on."""
    return pa.compress(numbers.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(blob: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(blob, 4 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.int32).ravel()


def _count_words(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, batch in text_batches(frames, "text"):
        times: Counter[bytes] = Counter()
        for text in batch.column("text").to_pylist():
            times.update(_words(text))
        yield pa.RecordBatch.from_pydict({"word": pa.array(times.keys(), pa.binary()), "n": pa.array(times.values(), pa.int64())})


def _number_words(texts: DataFrame, kind: T.DataType, frequent: dict[bytes, int], classes: np.ndarray) -> DataFrame:
    """Texts as word numbers, and a row for each other word of a batch: the classes before and after it, wherever it stands in learned texts.

    Frequent words keep their numbers; the others follow in the order of their slots in the batch.
    """
    made = T.StructType([T.StructField("batch", T.LongType()), T.StructField("key", kind), *T.StructType.fromDDL(
        "learned boolean, numbers binary, slot int, word binary, n bigint, around binary")])
    first, k = len(frequent), int(classes[-1])
    code = np.min_scalar_type(2 * k + 1)

    def number(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(made)
        for name, batch in text_batches(frames, "text"):
            slots: defaultdict[bytes, int] = defaultdict(count(first).__next__)
            slots.update(frequent)
            texts = [np.array([slots[w] for w in _words(t)], np.int32) for t in batch.column("text").to_pylist()]
            others = list(slots)[first:]
            at, around = [np.zeros(0, np.int32)], [np.zeros((0, 2), code)]
            for text, use in zip(texts, batch.column("learned").to_pylist()):
                if use and (places := np.flatnonzero(text >= first)).size:
                    known = np.where(text < first, text, -1)
                    after = np.append(classes[known[1:]], k)
                    at.append(text[places] - first)
                    around.append(np.stack([_last_known(known, classes)[places], k + 1 + after[places]], axis=1).astype(code))
            slot = np.concatenate(at)
            times = np.bincount(slot, minlength=len(others))
            near = np.concatenate(around)[np.argsort(slot, kind="stable")]
            ends = np.concatenate(([0], np.cumsum(times * 2 * code.itemsize))).astype(np.int32)
            yield rows(schema, batch.num_rows, batch=name, key=batch.column("key"), learned=batch.column("learned"),
                       n=np.array([len(t) for t in texts], np.int64), numbers=[_packed(t) for t in texts])
            yield rows(schema, len(others), batch=name, slot=np.arange(len(others)), word=others,
                       around=pa.Array.from_buffers(pa.binary(), len(others), [None, pa.py_buffer(ends), pa.py_buffer(near.tobytes())]))

    return texts.mapInArrow(number, made)


def _choose_classes(transitions: np.ndarray, totals: np.ndarray):
    """For each entry the corpus-wide count of its word, and the class in which all occurrences of the word are likeliest."""
    k = len(totals)
    worth = np.concatenate([transitions[:, :k] - np.log10(np.maximum(totals, 1)), transitions[:k].T])
    code = np.min_scalar_type(len(worth) - 1)

    def choose(entries: pa.Table) -> pa.Table:
        of_word = entries["word"].combine_chunks().dictionary_encode().indices.to_numpy()
        n_words = int(of_word.max()) + 1
        near = entries["around"].to_pylist()
        codes, sizes = np.frombuffer(b"".join(near), code), np.array([len(x) for x in near]) // code.itemsize
        cells = np.repeat(of_word, sizes).astype(np.int64) * len(worth) + codes
        chosen = (np.bincount(cells, minlength=n_words * len(worth)).reshape(n_words, -1) @ worth).argmax(axis=1)
        counts = np.zeros(n_words, np.int64)
        np.add.at(counts, of_word, sizes // 2)
        return pa.table({"batch": entries["batch"], "slot": entries["slot"], "count": counts[of_word], "class": chosen[of_word].astype(np.int32)})

    return choose


def _look_up(tokens: int, words: int, frequent_counts: np.ndarray, frequent_classes: np.ndarray, k: int, min_count: int):
    """Replace word numbers by classes, -1 for unseen words, and settle all that depends on the counts of single words.

    Words with fewer than ``min_count`` occurrences have ``k`` added to their class.
    """

    def look_up(documents: pa.Table, entries: pa.Table) -> pa.Table:
        slot = entries["slot"].to_numpy()
        counts, classes = np.zeros(len(slot), np.int64), np.zeros(len(slot), np.int32)
        counts[slot], classes[slot] = entries["count"].to_numpy(), entries["class"].to_numpy()
        counts, classes = np.concatenate([frequent_counts, counts]), np.concatenate([frequent_classes, classes])
        classes = np.where(counts > 0, np.where(counts < min_count, classes + k, classes), -1)
        base, own = np.log10((counts + 1) / (tokens + words + 1)), np.log10(np.maximum(counts, 1))
        texts = [_unpacked(x, n) for x, n in zip(documents["numbers"].to_pylist(), documents["n"].to_pylist())]
        return pa.table({
            "key": documents["key"], "learned": documents["learned"], "n_tokens": documents["n"],
            "n_known": pa.array([int((counts[t] > 0).sum()) for t in texts], pa.int64()),
            "base_score": pa.array([float(base[t].sum()) for t in texts]), "count_score": pa.array([float(own[t].sum()) for t in texts]),
            "classes": pa.array([_packed(classes[t]) for t in texts], pa.binary())})

    return look_up


def _transitions(documents: DataFrame, k: int) -> np.ndarray:
    """How often each class follows each class, or the start of a text, which is the last row.

    The last ``k`` columns are for words with few occurrences.
    """
    def add(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((k + 1) * 2 * k, np.int64)
        for frame in frames:
            for blob, size in zip(frame["classes"].to_pylist(), frame["n_tokens"].to_pylist()):
                classes = _unpacked(blob, size)  # every word of a learned text is known
                cells += np.bincount(np.append(k, classes[:-1] % k) * 2 * k + classes, minlength=len(cells))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(cells), dtype=np.int32), "n": cells})

    found = documents.select("classes", "n_tokens").mapInArrow(add, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    joint = np.zeros((k + 1) * 2 * k)
    joint[found["cell"]] = found["n"]
    return joint.reshape(k + 1, 2 * k)


def _log_transitions(joint: np.ndarray, prior: float) -> np.ndarray:
    overall = (joint.sum(axis=0) + 1) / (joint.sum() + joint.shape[1])
    return np.log10((joint + prior * overall) / (joint.sum(axis=1, keepdims=True) + prior))


def _model(joint: np.ndarray, unseen: float, prior: float) -> ClassModel:
    """The model of texts given as classes; what tells the words of a class apart is their count.

    A word with few occurrences was put where just these fit, so they would make transitions look surer than they
    are: it takes those of its class and adds none.
    """
    often, seldom = np.hsplit(joint, 2)
    totals = np.maximum((often + seldom).sum(axis=0), 1)
    transitions = np.column_stack([_log_transitions(often, prior) + np.log10(1 - unseen), np.full(len(joint), np.log10(unseen))])
    return ClassModel(np.tile(np.arange(len(totals)), 2), transitions, np.tile(-np.log10(totals), 2))


def _fit(learned: DataFrame, frequent: dict[bytes, int], settings: ClassSettings) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the frequent words by exchange: their classes, and how often one class follows another.

    The start of a text and all other words are one more class each, the last.
    """
    n_words, k = len(frequent), settings.classes

    def pairs(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.arange(n_words + 1)
        for _, batch in text_batches(frames, "text"):
            codes, size = [], 0
            for at, text in enumerate(batch.column("text").to_pylist(), start=1):
                numbers = np.array([frequent.get(w, -1) for w in _words(text)], np.int64)
                last = _last_known(numbers, every)
                codes.append(last * (n_words + 1) + np.where(numbers >= 0, numbers, n_words))
                size += len(numbers)
                if size >= PAIRS_AT_ONCE or at == batch.num_rows:
                    code, n = np.unique(np.concatenate(codes), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"last": (code // (n_words + 1)).astype(np.int32), "next": (code % (n_words + 1)).astype(np.int32), "n": n})
                    codes, size = [], 0

    bigrams = stored(learned.mapInArrow(pairs, "last int, next int, n bigint").groupBy("last", "next").agg(F.sum("n").alias("n")), "bigrams")
    classes = np.append(np.arange(n_words) % k, k)  # by frequency in turn; the last entry is the start, or the other words
    for turn in range(settings.rounds + 1):
        before, after = _contexts(bigrams, classes, k)
        if turn == settings.rounds or not _exchange(classes, before, after, k):
            break
    joint = np.zeros((k + 1, k + 1))
    np.add.at(joint, classes, after)
    return classes, joint


def _contexts(bigrams: DataFrame, classes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each word follows, and is followed by, each class: words x classes."""
    of_word = F.broadcast(bigrams.sparkSession.createDataFrame(pd.DataFrame({"word": np.arange(len(classes)), "class": classes}), "word int, class int"))
    out = []
    for word, other in (("next", "last"), ("last", "next")):
        cells = bigrams.join(of_word, F.col(other) == F.col("word")).groupBy(word, "class").agg(F.sum("n").alias("n")).toPandas()
        table = np.zeros((len(classes), k + 1))
        table[cells[word], cells["class"]] = cells["n"]
        out.append(table)
    return out[0], out[1]


def _exchange(classes: np.ndarray, before: np.ndarray, after: np.ndarray, k: int) -> int:
    """Move each frequent word to the class where the text becomes likeliest; returns how many moved.

    A word's neighbours count as what they were at the start of the round.
    """
    f = lambda x: x * np.log(np.maximum(x, 1))
    around = np.concatenate([before, after], axis=1)
    totals = np.stack([before.sum(axis=1), after.sum(axis=1)], axis=1)
    joint, sums = np.zeros((k, around.shape[1])), np.zeros((k, 2))
    np.add.at(joint, classes[:-1], around[:-1])
    np.add.at(sums, classes[:-1], totals[:-1])
    # How much the sum of x log x over a class's counts exceeds that of its totals is what it adds to the likelihood.
    worth = f(joint).sum(axis=1) - f(sums).sum(axis=1)
    moved = 0
    for word in range(len(classes) - 1):
        old = classes[word]
        joint[old] -= around[word]
        sums[old] -= totals[word]
        worth[old] = f(joint[old]).sum() - f(sums[old]).sum()
        joined = f(joint + around[word]).sum(axis=1) - f(sums + totals[word]).sum(axis=1)
        new = int((joined - worth).argmax())
        classes[word], worth[new] = new, joined[new]
        joint[new] += around[word]
        sums[new] += totals[word]
        moved += new != old
    return moved
