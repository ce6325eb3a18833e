"""The source audit against its SQL statement, and term counts by definition."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from blotter.llm.divergence import SOURCE_DIVERGENCE_SQL, audit_sources, count_terms, document_sources


def assert_equals_sql(df, table):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM {table}")
    assert Counter(map(tuple, df.collect())) == Counter(con.sql(SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_equals_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_equals_sql(document_sources(spark, path), f"'{path}/documents.parquet'")


def test_odd_rows(spark, scratch):
    """Missing texts and names, a source without terms, a language without frequent ones."""
    rng = random.Random(1)
    words = ["Uno", "dos", "tres", "ÄÖÜ", "x" * 40, "nine-teen", "3a", "abcdefghi", "abcdefgh"]
    rows = [(rng.choice(["a", "b", None]), rng.choice(["s", "t", "", None]), " ".join(rng.choices(words, k=8)))
            for _ in range(120)]
    rows += [("a", "empty", "1 2 3"), ("a", "empty", None), ("rare", "s", "once"), ("rare", "t", None)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    docs.write.parquet(f"{scratch}/docs")
    assert_equals_sql(audit_sources(docs), f"'{scratch}/docs/*.parquet'")
    assert audit_sources(docs.limit(0)).count() == 0


def test_counts_of_short_and_long_terms():
    rng = random.Random(2)
    made_up = ["".join(rng.choices("abAB", k=k)) for k in (1, 2, 7, 8, 9, 15, 16, 17, 31, 32, 33, 64, 65, 5000) for _ in range(3)]
    texts = ["1".join(rng.choices([*made_up, "ß", "", "\x7f", "日本語" * 6], k=rng.randint(0, 40))) for _ in range(60)]
    groups = np.array([rng.randrange(3) for _ in texts])
    times, held = Counter(), Counter()
    for text, group in zip(texts, groups, strict=True):
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        lower = [(int(group), re.sub("[A-Z]", lambda m: m.group().lower(), w)) for w in found]
        times.update(lower)
        held.update(set(lower))
    # A slice of a longer array begins in the middle of its bytes.
    array = pa.array(["before", *texts])[1:]
    group, terms, n, docs = count_terms(array, groups)
    keys = list(zip(group.tolist(), terms.to_pylist(), strict=True))
    assert len(keys) == len(set(keys))
    assert dict(zip(keys, n.tolist(), strict=True)) == times
    assert dict(zip(keys, docs.tolist(), strict=True)) == held
