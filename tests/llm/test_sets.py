"""Set joins, components, fingerprints and vectors against brute force, on rows
made up here."""

import hashlib
import random
from collections import Counter

import corpus_pipeline
import numpy as np
from blotter.llm import components, fingerprint, ngram_join, vector_join
from blotter.llm.components import connected_components
from blotter.llm.hot_keys import join_spread
from blotter.llm.shingles import shingle_hashes
from blotter.session import cut_lineage
from pyspark.sql import functions as F


def reachable(links, nodes):
    label = {n: n for n in nodes}
    while True:
        new = dict(label)
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == label:
            return label
        label = new


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 150), (150, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = reachable(links, {n for link in links for n in link})
    assert {r.node: r.label for r in found} == want and len(found) == len(want)


def texts():
    draw = random.Random(5)
    base = [" ".join(draw.choice(["the", "of", "a", *map(str, range(60))]) for _ in range(n)) for n in (3, 5, 9, 20, 60, 300)]
    rows = [None, "", " \t\n", "One two", "one  TWO", "É é", "long " * 30_000, *base, *base]
    for text in base:
        for _ in range(14):
            words = text.split()
            for _ in range(draw.randint(1, 3)):
                words[draw.randrange(len(words))] = f"edit{draw.random()}"
            rows.append(" ".join(words))
    return rows


def test_near_duplicates_equal_all_pairs(spark):
    rows = list(enumerate(texts()))
    sets = {i: set(shingle_hashes(t).tolist()) for i, t in rows}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0
    ]
    want = reachable(links, sets)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, set_id string, size int")
    found = {r.doc_id: r for r in ngram_join.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == want
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    rows = texts()
    ids = [None if i % 3 else i // 12 for i in range(len(rows))]
    sets = {i: set(shingle_hashes(t).tolist()) for i, t in enumerate(rows)}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = reachable(links, sets)
    least = {g: min((ids[i] for i in sets if group[i] == g and ids[i] is not None), default=None) for g in group.values()}
    want = Counter((ids[i], len(sets[i]), least[group[i]] if sets[i] else ids[i]) for i in sets)
    docs = spark.createDataFrame(list(zip(ids, rows, strict=True)), "doc_id long, text string")
    assert Counter(map(tuple, ngram_join.near_duplicates(docs).collect())) == want


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    text = " ".join(map(str, range(40)))
    rows = [(None, "alone without an id"), (3, text), (3, text), (None, text + " end"), (4, "another text"), (3, "under a used id"),
            (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[1], *rows[4:]])


def test_near_duplicates_plan_short_queries(spark, monkeypatch):
    """Planning takes memory of Spark's driver with every exchange of a query."""
    exchanges = []

    def planned(df, name="intermediate"):
        exchanges.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return cut_lineage(df, name)

    for module in (components, ngram_join):
        monkeypatch.setattr(module, "cut_lineage", planned)
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    found = ngram_join.near_duplicates(docs)
    planned(found, "found")
    assert max(exchanges) <= 12, exchanges


def test_near_duplicates_move_only_texts_that_share_a_list(spark, monkeypatch):
    """What is shuffled must not grow with texts that resemble no other."""
    moved, joins = [], []

    def written(df, name="intermediate"):
        if name == "hubs":
            joins.append(df._jdf.queryExecution().executedPlan().toString().count("Join"))
        return cut_lineage(df, name)

    def joined(self, other, *args, **kwargs):
        moved.extend([other.count()] if "text" in other.columns else [])
        return join(self, other, *args, **kwargs)

    join = type(spark.range(1)).join
    monkeypatch.setattr(type(spark.range(1)), "join", joined)
    monkeypatch.setattr(ngram_join, "cut_lineage", written)
    copied = " ".join(map(str, range(60)))
    rows = [copied, copied + " end", *(" ".join(f"{i}-{j}" for j in range(30)) for i in range(500))]
    found = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i if i > 1 else 0 for i in range(len(rows))}
    assert len(moved) == 1 and 2 <= moved[0] <= 5, moved
    # The lists are read as written, not joined again for every step.
    assert joins[0] == 0, joins


def test_near_duplicates_of_nothing(spark):
    assert ngram_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprints_follow_the_next_text(spark):
    rows = [(i * 3, t) for i, t in enumerate(texts())]
    found = {r.doc_id: r for r in fingerprint.fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    for i, (doc_id, text) in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert found[doc_id].n_chars == len(text)
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc_id].fingerprint == fingerprint.as_text(fingerprint.sketch(text))


def test_sketches_estimate_containment_and_merge():
    words = [str(i) for i in range(20_000)]
    whole, part, other = (fingerprint.sketch(" ".join(w)) for w in (words, words[:4_000], words[10_000:]))
    in_whole, in_part = fingerprint.containments(part, whole)
    assert in_whole == 1 and abs(in_part - 0.2) < 0.03
    merged = fingerprint.merge(part, other)
    assert set(merged[1]) == set(part[1]) | set(other[1])
    assert fingerprint.likeness(whole, whole) == 1 and fingerprint.likeness(part, other) == 0
    again = fingerprint.from_text(fingerprint.as_text(part))
    assert again[0] == part[0] and (again[1] == part[1]).all()


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    vectors = [(c + draw.normal(scale=s, size=16)).tolist() for c in centres for s in (0, 0, 0.03, 0.06, 0.1, 0.13) for _ in range(5)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0], None), (904, [1.0], 1)]
    found = {r.vec_id: r for r in vector_join.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = {i: vector_join.unit_vector(v) for i, v, label in rows if label is not None and i < 900}
    links = [(a, b) for a in units for b in units if a < b and (a - b) % 2 == 0 and units[a] @ units[b] >= 0.98]
    want = reachable(links, [r[0] for r in rows])
    assert {i: r.component_id for i, r in found.items()} == want
    assert all(r.n_links == sum(i in link for link in links) and r.kept == (want[i] == i) for i, r in found.items())


def test_vectors_with_missing_and_repeated_ids(spark):
    a, near, b, c = [1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(None, a, 1), (None, near, 1), (7, b, 1), (7, c, 1), (5, c, 1), (None, c, 1), (None, None, 1)]
    found = vector_join.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert Counter(map(tuple, found)) == Counter([
        (None, 1, None, True), (None, 1, None, False), (7, 0, 7, True), (7, 2, 5, False), (5, 2, 5, True),
        (None, 2, 5, False), (None, 0, None, True),
    ])


def test_spread_join_equals_a_plain_one(spark):
    rows = spark.range(5_000).selectExpr("id", "if(id % 3 = 0, 7, id % 100) as key")
    values = rows.groupBy("key").count().where("key <> 5").selectExpr("key", "key * 2 as twice", "count as n")
    found = join_spread(rows, values, "key", 5_000)
    assert found.columns == ["id", "key", "twice"]
    want = Counter(map(tuple, rows.join(values, "key").select("id", "key", "twice").collect()))
    assert Counter(map(tuple, found.collect())) == want
    # Rows of the frequent key are joined in several tasks.
    tasks = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spread = join_spread(rows, values, "key", 5_000).where("key = 7")
        assert spread.select(F.spark_partition_id().alias("task")).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", tasks)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
