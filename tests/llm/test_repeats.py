"""Periodic runs against a search by definition."""

import random

import numpy as np

from blotter.llm.repeats import Extensions, find_runs, summarize_runs


def runs_by_definition(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if i > start and length >= max(6, 4 * q):
                found.setdefault((start, length), q)
            i += i == start
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(rng):
    """A few different words, often repeating with some period from some place on."""
    words = [rng.choice("abc") for _ in range(rng.randint(0, 70))]
    if words and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randint(1, 7)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
    return words


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(1)
    texts = [made_up_text(rng) for _ in range(400)] + [["x"] * 50_000, ["a", "b", "é"] * 2_000, ["x"] * 5, ["x"] * 6]
    rows = [(k, rng.choice(" \t\n").join(t) + rng.choice(["", " ", "\v"]), "kept") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (-1, None, "kept"), (-2, " \f ", "kept")], "doc_id long, text string, Runs string")
    found = {r.doc_id: r for r in find_runs(docs).collect()}
    assert found[-1].runs == found[-2].runs == [] and found[-1].collapsed == found[-2].collapsed == ""
    assert len(found) == len(texts) + 2
    for k, words in enumerate(texts):
        want = runs_by_definition(words) if len(words) < 40_000 else [(0, len(words), 1)]
        assert [tuple(r) for r in found[k].runs] == want
        repeated = {i for s, n, q in want for i in range(s + q, s + n)}
        assert found[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_summary_names_the_run_with_most_repetitions(spark):
    docs = spark.createDataFrame(
        [(1, "a b " * 4 + "x " + "c " * 7 + "y " + "d " * 7), (2, "nothing twice")], "doc_id long, text string"
    )
    first, second = summarize_runs(find_runs(docs)).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 9, 7, 1, 7000)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)
    assert second.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_extensions_equal_plain_comparison():
    rng = np.random.default_rng(2)
    for size in (2, 9, 60, 300):
        words = np.append(rng.integers(0, 2, size), 9)
        i, j = rng.integers(0, size + 1, (2, 500))
        i, j = i[i != j], j[i != j]
        agree = [next(k for k in range(size + 2) if max(a, b) + k > size or words[a + k] != words[b + k])
                 for a, b in zip(i, j, strict=True)]
        assert Extensions(words)(i, j).tolist() == agree


def test_no_rows(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
