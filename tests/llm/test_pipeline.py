"""The whole pipeline on made-up documents whose fate is known."""

import os
import random
import zlib

import corpus_pipeline
import pytest

WORDS = {
    "en": "the of and was river stone house walked under light when people morning old road between their water".split(),
    "de": "der die und war Fluss Stein Haus ging unter Licht wenn Leute Morgen alte Straße zwischen ihr Wasser".split(),
}


def sentence(rng, lang):
    return " ".join(rng.choices(WORDS[lang], k=9)).capitalize() + "."


@pytest.fixture()
def tables(spark, scratch):
    rng = random.Random(12)
    texts = [(k, " ".join(sentence(rng, lang) for _ in range(12)), lang, 1) for k, lang in enumerate(["en", "de"] * 100)]
    texts += [(1000 + k, "$$$ ### " * 30 + "!!! 0 1 %%%" * 5, "en", 0) for k in range(60)]
    # Copies of the first document, one with another last word, and a credential in the third.
    texts += [(2000, texts[0][1], "en", 1), (2001, texts[0][1] + " end", "en", 1)]
    secret = "".join(rng.choices("0123456789abcdef", k=40))
    texts[2] = (2, texts[2][1] + f' token = "{secret}"', "en", 1)
    docs = [(k, text, lang, "made up", len(text)) for k, text, lang, _ in texts]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    labels = [(k, good, 0) for k, _, _, good in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, secret


def test_stages_take_effect(spark, tables):
    folder, secret = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for at, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage{at}")
        docs = spark.read.parquet(f"{folder}/stage{at}")
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    good, known, single, masked = ids
    assert len(good & set(range(200))) > 190 and not good & set(range(1000, 1060))
    assert known == good
    assert single == known - {2000, 2001} and masked == single
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert not any(secret in t for t in texts.values())


def test_run_packs_what_is_left(spark, tables):
    packed = corpus_pipeline.run(spark, tables[0]).collect()
    assert {r.doc_id for r in packed} <= set(range(200)) and len(packed) > 190
    assert max(r.offset + r.length for r in packed) <= 2048


def test_ids_of_rewritten_letters_before_marks(tokenizer_words):
    for text in ("GİDİ.", "क़.", "Straße!", "İ?!", "ÅNGSTRÖM:"):
        ids = tokenizer_words.tokenizer.encode(text, add_special_tokens=False).ids
        got = tokenizer_words.encode(text)
        assert [int.from_bytes(got[k : k + 4], "little") for k in range(0, len(got), 4)] == ids
        assert zlib.crc32(got)


@pytest.fixture(scope="module")
def tokenizer_words():
    from blotter.llm.packing import VOCABULARY, WordIds

    return WordIds(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
