"""The whole pipeline on made-up documents, among them planted copies, benchmark passages and texts without letters."""

import numpy as np

import corpus_pipeline

SOUNDS = {"aa": "ka lo mi ta nu re so", "bb": "stri gur ple dra bno fru", "cc": "été où çaé ëlè ôn ùx"}


def test_pipeline_drops_what_is_planted_and_keeps_the_rest(spark, scratch):
    rng = np.random.default_rng(4)

    def say(lang: str, words: int) -> str:
        parts = SOUNDS[lang].split()
        return " ".join("".join(rng.choice(parts, 3)) for _ in range(words))

    clean = [(i, say(lang, 120), lang) for i, lang in enumerate(list(SOUNDS) * 30)]
    item = say("aa", 40)
    long = say("bb", 3000)
    planted = [(100, clean[0][1], "aa"), (101, clean[1][1].replace(" ", " \n"), None), (102, long, "bb"), (103, long + " gur", "bb"),
               (104, f"{say('aa', 50)} {item} {say('aa', 50)}", "aa"), (105, "12 ½ !", "aa"), (106, "", None), (107, None, "bb")]
    docs = spark.createDataFrame([(*row, "x", "y") for row in clean + planted], "doc_id bigint, text string, lang string, source string, _language string")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == {i for i, *_ in clean} | {102}
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
