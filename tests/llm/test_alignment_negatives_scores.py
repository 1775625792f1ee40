"""Token alignment, hard negatives and text scores against plain statements of their results, on small made-up rows."""

import hashlib
import math
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stowage.llm import alignment, classes, negatives
from stowage.llm.queries import PIECE_TOKENIZER, PLAIN_BYTE_TOKENIZER

TEXTS = ["The cat sat.", "the  cat\n\tsat , é½ 日本 x", None, "", " ", "a▁b stays out", "<s> <0x0A> <|endoftext|>", "The cat sat.",
         "unbelievable misunderstanding " * 60, "  two  spaces  "]


def _plain_tokens():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, PLAIN_BYTE_TOKENIZER.file))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER.file))
    offsets = alignment.ByteLevelEncoder(PLAIN_BYTE_TOKENIZER).spelling
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    for text in TEXTS:
        if not text:
            yield [], []
            continue
        sides = [(i, offsets[i]) for i in a.encode(" " + text, add_special_tokens=False).ids], [(i, piece(i)) for i in b.encode(text)]
        yield sides if all(b"".join(s for _, s in side) == (" " + text).encode() for side in sides) else ([], [])


def test_alignment_of_two_tokenizers(spark):
    per_text, corpus = [], Counter()
    for sides in _plain_tokens():
        (a, b), (a_ends, b_ends) = sides, [list(accumulate(len(s) for _, s in side)) for side in sides]
        links = [(x, y) for (x, sx), ex in zip(a, a_ends) for (y, sy), ey in zip(b, b_ends) if max(ex - len(sx), ey - len(sy)) < min(ex, ey)]
        cuts = [0, *sorted({*a_ends} & {*b_ends})]
        inside = lambda side, ends, i, j: ",".join(str(x) for (x, _), e in zip(side, ends) if i < e <= j)
        groups = [inside(a, a_ends, i, j) + "|" + inside(b, b_ends, i, j) for i, j in zip(cuts, cuts[1:])]
        per_text.append((len(a), len(b), groups, links))
        corpus.update(links)
    most = lambda y: max(n for (_, other), n in corpus.items() if other == y)
    want = [(i, a, b, len(g), len(links), sum(corpus[x] == most(x[1]) for x in links), sum(corpus[x] for x in links),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for i, (a, b, g, links) in enumerate(per_text)]
    assert sum(w[1] == 0 for w in want) == 3
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, batch string, n int").repartition(3)
    got = alignment.align_tokens(docs, PLAIN_BYTE_TOKENIZER, PIECE_TOKENIZER)
    assert sorted(map(tuple, got.collect())) == want
    assert alignment.align_tokens(docs.limit(0), PLAIN_BYTE_TOKENIZER, PIECE_TOKENIZER).count() == 0


def test_piece_vocabulary_keeps_words_apart():
    model = alignment.SentencePieceEncoder(PIECE_TOKENIZER).model
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    assert not [n for n in names if "▁" in n.lstrip("▁")]


@pytest.mark.parametrize("dtype", [np.int32, np.int64])
def test_scores_equal_inner_products(dtype):
    rng = np.random.default_rng(1)
    a, c = rng.integers(-300, 300, (5, 19)).astype(dtype), rng.integers(-512, 512, (40, 19))
    assert (negatives.scores(negatives.subset_sums(a), negatives.bit_planes(c, 10)) == c @ a.T).all()


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CANDIDATES_AT_ONCE", 40)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 7)
    rng = np.random.default_rng(2)
    made = [(i, rng.integers(-3, 9, 10) / 8 + .01, i % 3) for i in range(150)]
    made += [(150 + i, made[i][1], 1) for i in range(20)]  # the same vectors under another label
    rows = [(i, [float(x) for x in v], label) for i, v, label in made]
    odd = [(200, None, 1), (210, [1.0, None], 1), (220, [float("nan")], 0), (230, [float("inf")], 2), (240, [1.0], None), (None, [1.0], 1), (10, rows[10][1], 9)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int").repartition(3)
    whole = {i: np.floor(256 * v).astype(int) for i, v, _ in made}
    labels = {i: label for i, _, label in made}
    want = set()
    for anchor in range(0, 170, 10):
        score = {i: int(whole[anchor] @ v) for i, v in whole.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[anchor]][:5]:
            hard = [i for i in order if labels[i] != labels[anchor] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            want |= {(anchor, p, n, i, score[p], score[i]) for n, i in enumerate(hard, 1)}
    got = negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(want) > 100 and set(map(tuple, got)) == want
    assert negatives.mine_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_text_scores(spark):
    rng = np.random.default_rng(3)
    tongues = [[f"{t}{i}" for i in range(12)] for t in "ab"]  # words of two made-up languages that never mix
    texts = [" ".join(rng.choice(tongues[i % 2], 30)) for i in range(200)] + ["A1 x\x1cy  \n a1", None, "", "new words only", "a1 a2"]
    docs = spark.createDataFrame([(i, t, i % 5 != 0) for i, t in enumerate(texts)], "doc_id bigint, text string, learn boolean").repartition(3)
    words = [[*(t or "").encode().lower().split(), None] for t in texts]
    seen = Counter(w for i, ws in enumerate(words) if i % 5 for w in ws)
    total = sum(seen.values())
    got = {r.doc_id: r for r in classes.score_texts(docs, F.col("learn"), classes.ClassSettings(classes=6)).collect()}
    assert len(got) == len(texts)
    for i, ws in enumerate(words):
        r = got[i]
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 != 0, len(ws), sum(w in seen for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws))
    unseen = [i for i in range(0, 200, 5)]
    gain = sum(got[i].score - got[i].base_score for i in unseen) / sum(len(words[i]) for i in unseen)
    assert gain > 0.8 * math.log10(2)  # knowing the language halves the words that may follow
    assert classes.score_texts(docs.limit(0), F.col("learn")).count() == 0
    nothing = classes.score_texts(docs.limit(3), F.lit(False)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.score <= 0 for r in nothing)


def test_probabilities_add_up_to_one():
    model = classes.ClassModel(np.array([0, 0, 1]), np.log10(np.array([[.5, .3, .2], [.1, .8, .1], [.4, .4, .2]])), np.log10(np.array([.25, .75, 1.0])))
    for before in ([], [0], [2], [1, -1]):
        first = model.score(np.array(before, int))
        assert math.isclose(sum(10 ** (model.score(np.array([*before, w])) - first) for w in (-1, 0, 1, 2)), 1)


def test_a_batch_is_aligned_in_slices(monkeypatch):
    sizes, find = [], alignment._Windows.find
    monkeypatch.setattr(alignment._Windows, "find", lambda self, runs: sizes.append(len(runs)) or find(self, runs))
    encoders = alignment._encoder(PLAIN_BYTE_TOKENIZER), alignment._encoder(PIECE_TOKENIZER)
    texts = [None, *["one two three " * 10_000] * 12, ""]  # made up for the test
    batch = pa.RecordBatch.from_pydict({"key": list(range(len(texts))), "text": texts})
    schema = pa.schema([("batch", pa.int64()), ("key", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                        ("groups_sha256", pa.string()), ("windows", pa.binary()), ("pair", pa.int64()), ("n", pa.int64())])
    documents = next(alignment._encode_batch(1, batch, encoders, alignment._Windows(*(e.tables()[0] for e in encoders)), schema))
    assert max(sizes) < 150_000 < sum(sizes)
    found = documents.column("groups_sha256").to_pylist()
    assert found[0] == found[-1] == "" and len(set(found[1:-1])) == 1 and found[1]


def test_new_words_are_encoded_together(monkeypatch):
    """Rare words make up most of the work, and a call of its own for each costs more than its tokens."""
    given = []

    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    encoders = alignment.ByteLevelEncoder(PLAIN_BYTE_TOKENIZER), alignment.SentencePieceEncoder(PIECE_TOKENIZER)
    monkeypatch.setattr(encoders[0], "tokenizer", Counted(encoders[0].tokenizer))
    texts = [" ".join(f"word{i}x{j}" for i in range(300)) for j in range(10)]  # made up for the test
    batch = pa.RecordBatch.from_pydict({"key": list(range(10)), "text": texts})
    schema = pa.schema([("batch", pa.int64()), ("key", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                        ("groups_sha256", pa.string()), ("windows", pa.binary()), ("pair", pa.int64()), ("n", pa.int64())])
    memo = alignment._Windows(*(e.tables()[0] for e in encoders))
    first, again = (next(alignment._encode_batch(1, batch, encoders, memo, schema)) for _ in range(2))
    assert first.equals(again) and min(first.column("n_a").to_pylist()) > 300
    assert 0 < len(given) < 100 and sum(map(len, given)) == sum(len(t) + 1 for t in texts)


@pytest.mark.parametrize("text", ["a\n b", "a \n \n b\t c ", "a\r\n  b\r c", "\n\n", "  ", "a\u3000 b \xa0c", "{\r\n\t}\r\n ", "it's  12. "])
def test_words_part_where_whole_texts_do(text):
    encoders = alignment._encoder(PLAIN_BYTE_TOKENIZER), alignment._encoder(PIECE_TOKENIZER)
    words = alignment._WORDS.findall(" " + text)
    assert "".join(words) == " " + text
    assert encoders[0].encode(words)[0].tolist() == encoders[0].tokenizer.encode(" " + text, add_special_tokens=False).ids
    assert encoders[1].encode(words)[0].tolist() == encoders[1].model.encode(text)


def test_scores_do_not_depend_on_how_many_pairs_are_counted_at_once(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a b c{i % 5} a b " * (i % 9)) for i in range(60)], "doc_id long, text string").coalesce(1)
    scores = lambda: {r.doc_id: r.score for r in classes.score_texts(docs, F.lit(True)).collect()}
    whole = scores()
    monkeypatch.setattr(classes, "PAIRS_AT_ONCE", 7)
    assert scores() == pytest.approx(whole)


def test_rare_words_have_classes_of_their_own(spark):
    """Names that are too rare to be clustered follow either "mr" or "in"; a model that knows which scores unseen texts better."""
    people, places = ([f"{kind}{i}" for i in range(40)] for kind in ("person", "place"))
    rng = np.random.default_rng(4)
    texts = [f"mr {rng.choice(people)} lives in {rng.choice(places)}" for _ in range(600)]
    swapped = [f"mr {rng.choice(places)} lives in {rng.choice(people)}" for _ in range(50)]
    docs = spark.createDataFrame([(i, t, i < 500) for i, t in enumerate(texts + swapped)], "doc_id bigint, text string, learn boolean")
    scores = {r.doc_id: r.score for r in classes.score_texts(docs, F.col("learn"), classes.ClassSettings(classes=8, min_share=0.02)).collect()}
    assert np.mean([scores[i] for i in range(500, 600)]) > np.mean([scores[i] for i in range(600, 650)]) + 2
