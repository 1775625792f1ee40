"""Each operator against a plain statement of its result, on small made-up rows with odd ones among them."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from stowage.llm import chat, language, leaks, lengths, lines, packing, planes, radix, simhash, tokens, urls
from stowage.llm.components import connected_components
from stowage.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, conversation_digests

DOCS = "doc_id bigint, text string, lang string, source string"
WORDS = [f"w{i}x" for i in range(400)]


def _text(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), n))


@pytest.fixture(scope="module")
def rows():
    long = _text(1, 9000)
    near = _text(2, 3000)
    return [(0, long, "en", "a"), (1, long, "en", "b"), (2, long.replace(" ", "\n\t"), "en", None), (3, None, None, "a"),
            (4, "", "en", "a"), (5, " \n", None, None), (6, near, "fr", "a"), (7, near + " end", "fr", "c"), (8, "One two.", "en", "a"),
            (9, "don't  stop\r\n it's é 12 <|endoftext|> x", "fr", "b"), (9, "don't  stop\r\n it's é 12 <|endoftext|> x", "fr", "b"),
            (None, "no key", "en", "a"), (None, "no key", "en", "a"), (11, long[:-1], "en", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _ids(name, texts, end):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    t.encode_special_tokens = True
    return [np.array(e.ids + [end], "<u4").tobytes() for e in t.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("spec", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_pieces_encode_like_whole_texts(spec, rows, monkeypatch):
    monkeypatch.setattr(tokens, "_BLOCK_CHARS", 1000)
    texts = [r[1] or "" for r in rows] + ["a \x1c b  c d  \n  e", "éa  'S  x's ΣΣ", "\t\t", "x" * 5000]
    assert list(tokens.PieceEncoder(spec).encode(texts)) == _ids(spec.file, texts, spec.end_id)


@pytest.mark.parametrize("spec", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_punctuation_after_every_letter(spec):
    texts = [f"x{c}, {c}." for c in map(chr, range(0x20000)) if c.isalnum()] + ["GAZETESİ, EVİ."]
    assert list(tokens.PieceEncoder(spec).encode(texts)) == _ids(spec.file, texts, spec.end_id)


def test_equal_texts(docs, rows):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[norm(text)].append(key)
    smallest = lambda keys: min((k for k in keys if k is not None), default=None)
    got = radix.equal_texts(docs).collect()
    want = Counter((k, hashlib.sha256(norm(t).encode()).hexdigest(), smallest(groups[norm(t)]), len(groups[norm(t)]))
                   for k, t, *_ in rows)
    assert Counter((r.doc_id, r.text_sha256, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    left = radix.drop_equal_texts(docs)
    assert left.columns == docs.columns
    assert sorted(norm(r.text) for r in left.collect()) == sorted(groups)


def test_near_duplicates(docs, rows):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for _, text, *_ in rows:
        assert simhash.simhash(text, 3) % 2 ** 64 == plain(text)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3, 6: 6, 7: 6, 8: 8, 9: 9, None: None, 11: 0}
    left = simhash.drop_near_duplicates(docs).collect()
    assert {r.doc_id for r in left} == {0, 3, 6, 8, 9, None}


def test_near_fingerprints_miss_nothing(spark):
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(-2 ** 63, 2 ** 63, 30)]
    signed = lambda x: (x + 2 ** 63) % 2 ** 64 - 2 ** 63
    prints = sorted({signed((x % 2 ** 64) ^ sum({1 << int(b) for b in rng.integers(0, 64, n)})) for x in base for n in range(6)})
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 3}
    got = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), 3)
    assert {tuple(r) for r in got.collect()} == want and want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_packing(spark, docs, rows):
    pieces = packing.token_pieces(docs, BYTE_TOKENIZER, 64)
    packed = packing.pack(pieces, 64, pieces_per_task=100).collect()
    want = Counter((r[0], i) for r, i in zip(rows, _ids(BYTE_TOKENIZER.file, [r[1] or "" for r in rows], 2)))
    by_key = defaultdict(list)
    for r in packed:
        assert r.length * 4 == len(r.ids) and 0 < r.length <= 64 and (r.length == 64 or r.piece == 0)
        by_key[r.doc_id].append(r)
    for key, ids in want:
        if want[key, ids] == 1:
            assert b"".join(bytes(r.ids) for r in sorted(by_key[key], key=lambda r: r.piece)) == ids
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert ends[r.sequence_id] == r.offset
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.05 * sum(ends.values()) / 64 + 10
    assert packing.pack(pieces.limit(0), 64).count() == 0


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, docs, rows, scratch, bits):
    planes.write_token_files(docs, WORD_TOKENIZER, scratch, bits=bits)
    ids = _ids(WORD_TOKENIZER.file, [r[1] or "" for r in rows], 1)
    order = sorted((2 ** 63 - 1 if r[0] is None else r[0], i) for r, i in zip(rows, ids))
    got = sorted((r.start, r.key, bytes(r.ids)) for r in planes.read_token_files(spark, scratch).collect())
    assert [(k, i) for _, k, i in got] == order
    assert [s for s, *_ in got] == [sum(len(i) // 4 for _, i in order[:n]) for n in range(len(order))]


def test_context_limits(docs, rows):
    n = [len(i) // 4 for i in _ids(BYTE_TOKENIZER.file, [r[1] or "" for r in rows], 2)]
    table = lengths.context_limits(lengths.length_histogram(docs, BYTE_TOKENIZER), limits=(5, 5000)).collect()
    assert {r.context_limit for r in table} == {*n, 5, 5000}
    for r in table:
        limit = r.context_limit
        assert (r.docs, r.fitting_docs, r.longer_docs) == (n.count(limit), sum(x <= limit for x in n), sum(x > limit for x in n))
        assert (r.truncated_tokens, r.longer_tokens, r.total_tokens) == (
            sum(min(x, limit) for x in n), sum(x for x in n if x > limit), sum(n))


def test_url_verdicts(spark):
    policy = urls.UrlPolicy(rules=(urls.UrlRule("org", "/", True), urls.UrlRule("a.org", "/x", False)))
    cases = {"http://casino.net/": "block", "http://casinos.net/": "allow", "http://free.net/bets": "block",
             "http://free.net/free": "allow", "HTTP://B.A.ORG/x?porn": "block", "http://porn.org/": "allow",
             "http://ba.org/x": "allow", "": "allow", None: "allow", "porn": "block"}
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, url_verdict string")
    assert {r.url: r.url_verdict.verdict for r in urls.judge_urls(pages, policy).collect()} == cases
    odd = urls.judge_urls(pages, policy).filter("url like 'HTTP%'").first().url_verdict
    assert (odd.host, odd.path, odd.rule) == ("b.a.org", "/x", "a.org/x")


def test_language_model_on_texts_it_has_not_seen(spark):
    sounds = {"aa": "ka lo mi ta nu", "bb": "strin gurk plef dranz", "cc": "été où çaé ëlè"}
    rng = np.random.default_rng(5)
    say = lambda lang, n: "".join(rng.choice(sounds[lang].split()) + (" " if i % 3 else "") for i in range(n))
    known = [(say(lang, 60), lang) for lang in sounds for _ in range(40)] + [(None, "aa"), ("ka lo", None), ("", "bb")]
    model = language.train_language_model(spark.createDataFrame(known, "text string, lang string"))
    fresh = [(say(lang, 30), lang) for lang in sounds for _ in range(30)]
    got = spark.createDataFrame(fresh, "text string, lang string").select(
        "lang", language.predict_language("text", model).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in got) >= 0.95 * len(got)
    assert all(0 <= r.p.score <= 1 for r in got)
    assert (model.weights == 0).mean() > 0.5
    for text in (None, "", "12 !", "_", "12 ² ½"):
        assert model.predict(text) == ("und", 0.0)
    empty = language.train_language_model(spark.createDataFrame([], "text string, lang string"))
    assert empty.predict("ka lo") == ("und", 0.0)


def test_every_language_is_learned_when_the_sample_is_full(spark):
    sounds = {"aa": "ka lo mi ta nu", "bb": "strin gurk plef dranz", "cc": "été où çaé ëlè", "dd": "zzo wux yvy qeq", "ee": "hej bøf åse ræv"}
    rng = np.random.default_rng(6)
    say = lambda lang: " ".join(rng.choice(sounds[lang].split(), 20))
    known = spark.createDataFrame([(say(lang), lang) for lang in sounds for _ in range(400)], "text string, lang string")
    model = language.train_language_model(known, language.LanguageSettings(texts_per_language=20))
    got = [(lang, *model.predict(say(lang))) for lang in sounds for _ in range(10)]
    assert all(lang == found and score >= 0.5 for lang, found, score in got)


def test_boilerplate_lines(spark):
    rows = [(i, f"own {i}\n  Menu \n\nshared {i % 4}", f"s{i % 6}") for i in range(24)] + [(90, None, "s0"), (91, "Menu", None), (91, "Menu", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = Counter((r.doc_id, r.text, r.lines_removed) for r in lines.remove_boilerplate(docs, min_sites=4).collect())
    assert got == Counter([(i, f"own {i}\n\nshared {i % 4}", 1) for i in range(24)] + [(90, None, 0), (91, "", 1), (91, "", 1)])


def test_boilerplate_lines_with_other_white_space(spark):
    ends = ["\r", "\t", "\u00a0", ""]
    rows = [(i, f"own {i}\n\t\n\r\nMenu  bar{ends[i % 4]}", f"s{i}") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in lines.remove_boilerplate(docs, min_sites=8).collect()}
    assert got == {i: (f"own {i}\n\t\n\r", 1) for i in range(8)}


def test_leaks(spark):
    item, other = _text(10, 30), _text(11, 60).split()
    changed = " ".join(other[:30] + ["changed"] + other[31:])
    half = " ".join(other[:30])
    items = spark.createDataFrame([(1, item), (2, " ".join(other)), (3, "too short"), (4, None)], "item_id bigint, text string")
    texts = [_text(20, 50) + ". " + item.upper() + "! " + _text(21, 50), changed, half, _text(22, 400), None, "", item, item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {(r.doc_id, r.item_id): (round(r.similarity, 2), r.word) for r in leaks.find_leaks(docs, items).collect()}
    assert got == {(0, 1): (1.0, 50), (1, 2): (0.84, 0), (6, 1): (1.0, 0), (7, 1): (1.0, 0)}
    assert {r.doc_id for r in leaks.drop_leaked(docs, items).collect()} == {2, 3, 4, 5}
    assert leaks.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_where_a_document_begins_inside_an_item(spark):
    item, more = _text(12, 60).split(), _text(13, 80).split()
    items = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    texts = [item[10:] + more, more + item[:50], item[1:30] + ["two", "more"] + item[30:59] + more, item[20:] + more]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: (round(r.similarity, 2), r.word) for r in leaks.find_leaks(docs, items).collect()}
    assert got == {0: (0.82, 0), 1: (0.82, 80), 2: (0.81, 0)}


def test_reply_tree(spark):
    # Made-up chat turns.
    said = "x</s> [/INST] <\\s> %0A\n"
    rows = [("t", 1, None, "user", said, 1.0), ("t", 2, 1, "assistant", "worse", 0.0), ("t", 3, 1, "assistant", said, 3.0),
            ("t", 4, 3, "user", None, 2.0), ("t", 5, 2, "user", "deep", 1.0), ("u", 1, 9, None, "alone", None), ("v", 1, 1, "user", "loop", 1.0)]
    messages = spark.createDataFrame(rows, "tree string, id bigint, parent bigint, role string, text string, score double")
    read = lambda n: {(r.tree, r.leaf): r for r in chat.format_threads(messages, n).select(
        "*", chat.read_turns("formatted").alias("read"), chat.read_loss_texts("segments").alias("loss")).collect()}
    best = read(1)
    assert set(best) == {("t", 4), ("u", 1)} and set(read(2)) == {("t", 4), ("t", 5), ("u", 1)}
    assert [tuple(x) for x in best["t", 4].read] == [("user", said), ("assistant", said), ("user", "")]
    assert best["t", 4].loss == [said] and best["t", 4].turns == 3
    assert best["t", 4].formatted.count("</s>") == 3


def test_messages_without_a_tree_are_one_tree(spark):
    # Made-up chat turns.
    rows = [(None, 1, None, "user", "hello", 1.0), (None, 2, 1, "assistant", "hi", 1.0), ("t", 1, None, "user", "alone", 1.0)]
    messages = spark.createDataFrame(rows, "tree string, id bigint, parent bigint, role string, text string, score double")
    got = {(r.tree, r.leaf, r.turns, r.formatted) for r in chat.format_threads(messages).collect()}
    assert got == {(None, 2, 2, "<s>user\nhello</s><s>assistant\nhi</s>"), ("t", 1, 1, "<s>user\nalone</s>")}


def test_conversation_digests(spark):
    # Made-up chat turns, among them a long conversation, repeated rows and nulls.
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(70)] + [(2, None, None, None), (2, 0, "user", "é"), (2, 0, "user", "é"), (None, 0, "user", "a"), (None, 1, "assistant", "b")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("".join(f"{r}\n{t}\n" for _, _, r, t in rows[:70]))
    assert got[1].loss_sha256 == sha("".join(t for _, _, r, t in rows[:70] if r == "assistant"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (3, sha("\n\nuser\né\nuser\né\n"), 0)
    assert (got[None].n_turns, got[None].turns_sha256) == (2, sha("user\na\nassistant\nb\n"))


def test_boilerplate_in_a_text_of_many_lines(spark):
    many = [f"shared {i}" for i in range(100_000)]
    texts = ["\n".join([f"own {s}", *many, "", f"end {s}"]) for s in range(4)]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in lines.remove_boilerplate(docs, min_sites=4).collect()}
    assert got == {i: (f"own {i}\n\nend {i}", 100_000) for i in range(4)}


def test_boilerplate_against_brute_force(spark):
    rng = np.random.default_rng(8)
    pool = ["", " ", "a", " a", "b\t", "b", "c", "d", "e", "é", "f"]
    rows = [(i, "\n".join(pool[k] for k in rng.integers(0, len(pool) - 4 * (i % 2), rng.integers(0, 9))), f"s{rng.integers(0, 9)}")
            for i in range(60)]
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in text.split("\n"):
            sites[line.strip()].add(site)
    keep = lambda t: [x for x in t.split("\n") if not x.strip() or len(sites[x.strip()]) < 8]
    got = {r.doc_id: (r.text, r.lines_removed) for r in lines.remove_boilerplate(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string"), min_sites=8).collect()}
    assert got == {i: ("\n".join(keep(t)), len(t.split("\n")) - len(keep(t))) for i, t, _ in rows}
    assert len({n for _, n in got.values()}) > 2


def test_leaks_against_every_window(spark, monkeypatch):
    """Every edited passage that some item-sized window shows at similarity 0.8 is found, in long texts and in copies too."""
    monkeypatch.setattr(leaks, "STRETCH_SHINGLES", 50)
    rng = np.random.default_rng(9)
    items = [_text(100 + i, int(n)).split() for i, n in enumerate(rng.integers(20, 60, 12))]
    texts = []
    for i in range(80):
        passage = list(items[i % 12])
        for at in rng.integers(0, len(passage), i % 4):
            passage[at] = f"edit{at}"
        texts.append(_text(200 + i, int(rng.integers(0, 300))).split() + passage + _text(300 + i, int(rng.integers(0, 300))).split())
    texts += [texts[0]] * 20

    shingles = lambda words: [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    def best(text, item):
        here, there = shingles(text), Counter(shingles(item))
        n, found = sum(there.values()), 0
        for i in range(len(here)):
            window = Counter(here[i:i + n])
            common = sum((window & there).values())
            found = max(found, common / (sum(window.values()) + n - common))
        return found

    want = {(i, j) for i, t in enumerate(texts) for j, item in enumerate(items) if best(t, item) >= 0.8}
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{name} bigint, text string")
    got = {(r.doc_id, r.item_id) for r in leaks.find_leaks(frame(texts, "doc_id"), frame(items, "item_id")).collect()}
    assert got == want and 40 < len(want) < 100
