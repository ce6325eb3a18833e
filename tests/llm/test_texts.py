"""Tokenizing, packing, extraction, filters and classifiers on rows made up here.
The credentials are random characters, not real ones."""

import os
import random

import numpy as np
import pytest
from blotter.llm import html_text, language, packing, secrets, url_filter

ODD = [None, "", " ", "  two  spaces ", "日本語 😀 x", "a" * 700, "thein" * 300, "x\n\ty", "<|endoftext|> Don't. A.B,, c..."]


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def test_packed_ids_and_places(spark, vocabularies):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    encoder = packing.WordIds(path)
    for text in ODD:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
    draw = random.Random(4)
    rows = list(enumerate([*ODD, *(" ".join(["word"] * draw.randint(0, 5_000)) for _ in range(80))]))
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path).toPandas()
    found = found.sort_values(["sequence_id", "offset"])
    filled = found.groupby("sequence_id").length.cumsum()
    assert (filled - found.length == found.offset).all() and filled.max() <= 2_048
    assert found.sequence_id.nunique() <= -(-found.length.sum() // 2_048) + 2
    assert sorted(found.doc_id.unique()) == [i for i, _ in rows]


def test_packing_plan_uses_every_piece():
    draw = random.Random(8)
    for capacity in (7, 40, 300):
        counts = {draw.randint(1, capacity): draw.randint(1, 50) for _ in range(capacity // 2)}
        used = dict.fromkeys(counts, 0)
        for lengths, times in packing.packing_plan(counts, capacity):
            assert sum(lengths) <= capacity and times > 0
            for length in lengths:
                used[length] += times
        assert used == counts


def test_blocks_and_main_text(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<article><h1>News &amp; more</h1><p>First  <b>wo</b>rd of the long story here.<br>Next line. <p>Second part of it.</p>"
        "<script>x='</p>'</script></article><div class='comments'><p>Nice!</p></div><footer>&copy; us</footer></body>"
    )
    texts = [t for t, _ in html_text.page_blocks(page)]
    assert texts[2:5] == ["News & more", "First word of the long story here. Next line.", "Second part of it."]
    model = html_text.fit_labeller(texts, layouts=800)
    rows = [(1, page, "old"), (2, None, None), (3, "", None), (4, "<p", None)]
    found = {r.page_id: r for r in html_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, html string, text string"), model).collect()}
    assert found[1].text == " ".join(texts[2:5]) and found[1].n_chars == len(found[1].text)
    assert found[2].text == found[3].text == ""
    draw, vectors = np.random.default_rng(77), html_text.BlockVectors()
    right = total = 0
    for _ in range(100):
        blocks, labels = html_text.example_layout(texts, draw)
        scores, _ = model.scores(*html_text._padded([vectors.of(blocks)]))
        right += ((scores[0] >= 0.5) == np.array(labels)).sum()
        total += len(labels)
    assert right / total > 0.93


def test_text_after_drawings_and_in_formulas_is_kept():
    page = (
        "<p>One <svg class='a'/>two</p><p>Three <svg><title>logo</title><path d=''/></svg>four</p><svg viewBox='0'><path>"
        "<p>Five <math/>six</p><p>If <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></semantics>"
        "</math> then</p><p><object data='a.pdf'>Read the report</object></p><script>no</script><p>End"
    )
    texts = [t for t, _ in html_text.page_blocks(page)]
    assert texts == ["One two", "Three four", "Five six", "If x=1 then", "Read the report", "End"]


def test_url_rules_equal_a_plain_search(spark):
    rules = [*url_filter.PAGE_RULES, ("block", "a.example.net/en/x"), ("allow", "com"), ("block", "org/fr/")]
    urls = [None, "", "no scheme", "http://", "HTTP://Example.NET/en/x1?q#f", "http://b.a.example.net/en/xy/z",
            "http://example.net?x", "https://myexample.com/de/1", "http://www.example.com/de/", "http://q.org/fr/#a/b"]
    listed = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    for row in url_filter.judge_urls(listed, rules).collect():
        fits = []
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            if ("." + row.host).endswith("." + host) and row.path.startswith(slash + path):
                fits.append((len(rule), rule, verdict))
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (row.rule, row.verdict) == (rule, verdict), row


def test_secrets_are_found_and_masked(spark):
    made_up = "".join(random.Random(3).choices("0123456789abcdef", k=40))
    rows = [(1, f'Set token = "{made_up}" and go.', "z"), (2, None, None), (3, "", None), (4, "pay 4929348385146306 to mail6.example.com", "")]
    model = secrets.fit_forest(secrets.example_findings(spark))
    docs = spark.createDataFrame(rows, "doc_id int, text string, found string")
    found = {r.doc_id: r for r in secrets.scan_secrets(docs, model).collect()}
    assert [(s.found, s.start) for s in found[1].secrets] == [(made_up, 13)]
    assert found[1].clean_text == 'Set token = "<SECRET>" and go.'
    assert all(found[i].secrets == [] and found[i].clean_text == t for i, t, _ in rows[1:])
    examples = secrets.example_findings(spark, 9_000)
    votes = secrets.forest_votes(model, secrets.finding_features(
        secrets.F.struct("found", "before", "after"), secrets.F.col("path")))
    right = examples.select((votes > 0.5).cast("int").alias("said"), "secret").where("said = secret").count()
    assert right / 9_000 > 0.97


def test_assigned_credentials_are_found(spark):
    # All values are made up for this test.
    draw = random.Random(12)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    key, word, short = ("".join(draw.choices(a, k=n)) for a, n in ((letters + "0123456789", 40), (letters, 20), (letters + "0123456789", 10)))
    lines = [
        ("api_key=", key, "\n"), ("https://a.example.com/x?token=", key, "&page=2"), ("AWS_SECRET_ACCESS_KEY=", "w7" + key, "\nA=1"),
        ("export S3_BACKUP_SECRET_ACCESS_KEY=", key, ""), ("API_KEY=", word, " "), ("DB_PASSWORD=", short, "\n"),
        ('{"password": "', short, '"}'), ("token=", key + "==", "\n"),
    ]
    plain = ["note: nothing here", "width=1200", 'He said "certainly" to them.', "password: required", "token = next_token(text)",
             "see https://www.example.org/about"]
    texts = ["".join(line) for line in lines] + plain
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = secrets.scan_secrets(docs, secrets.fit_forest(secrets.example_findings(spark))).orderBy("doc_id").collect()
    assert [r.clean_text for r in found] == [f"{before}<SECRET>{after}" for before, _, after in lines] + plain
    assert [[(s.found, s.start) for s in r.secrets] for r in found] == [[(v, len(b))] for b, v, _ in lines] + [[]] * len(plain)


def test_texts_without_letters_have_no_language(spark):
    model = language.fit_languages(spark.createDataFrame(
        [(k, "one word and another word", "en") for k in range(9)] + [(10 + k, "ein Wort und noch ein Wort", "de") for k in range(9)],
        "id long, text string, lang string",
    ))
    docs = spark.createDataFrame([("12 ½",), ("m²",), ("² ½ 3",), (None,)], "text string")
    assert [r.lang_pred == "und" for r in language.identify_language(docs, model).collect()] == [True, False, True, True]


def test_many_credentials_in_one_text(spark):
    """A log of many assignments, made up: each one found at its place."""
    text = "\n".join(f"password{i}=vAlue{i * 7919}x" for i in range(20_000))
    model = secrets.fit_forest(secrets.example_findings(spark))
    found = secrets.scan_secrets(spark.createDataFrame([(text,), ("a" * 3000 + "1",)], "text string"), model).collect()
    assert len(found[0].secrets) == 20_000
    assert all(text[s.start : s.start + len(s.found)] == s.found for s in found[0].secrets)
