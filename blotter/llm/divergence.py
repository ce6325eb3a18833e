"""How the words of each source differ from those of other sources of its language.

Terms are counted in numpy: short ones become one or two 64-bit numbers, which are
sorted by radix and counted run by run; long ones are sorted as bytes, in buckets of
similar length. Spark adds up the counts, and all further steps work on them.

A term's share of a group is its smoothed frequency in billionths. All sums and
shares are whole numbers, so that results don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import cut_lineage

#: Documents of a language that must hold a term for it to count.
LEAST_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
SHARE_UNIT = 1_000_000_000
#: Bytes of text that a task counts at a time; a longer text is counted alone.
BYTES_AT_ONCE = 8_000_000

_BYTES = np.arange(256)
_IS_LETTER = (_BYTES >= 0x80) | ((_BYTES | 0x20 >= 0x61) & (_BYTES | 0x20 <= 0x7A))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES | 0x20, _BYTES).astype(np.uint8)


def _radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """Stable order by unsigned numbers, the last of ``keys`` being the first to decide."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 64, 16):
            digit = (key >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _count_runs(order: np.ndarray, keys: list[np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """First place, length and distinct documents of each run of equal keys. Within
    a run, documents must be in order."""
    new = np.ones(len(order), bool)
    new[1:] = False
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    ordered = docs[order]
    new_doc = new.copy()
    new_doc[1:] |= ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    return order[starts], np.diff(np.append(starts, len(order))), np.add.reduceat(new_doc.astype(np.int64), starts)


def count_terms(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents of each term in each group.

    ``texts`` are strings without NULLs, ``groups`` the number of each one's group.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    low, high = offsets[0], offsets[-1]
    offsets -= low
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[low:high]
    letter = _IS_LETTER[raw]
    # Terms begin and end within their text, even if two texts touch.
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    before, after = np.append(False, letter[:-1]), np.append(letter[1:], False)
    starts = np.flatnonzero(letter & (~before | edge[:-1]))
    sizes = np.flatnonzero(letter & (~after | edge[1:])) + 1 - starts
    docs = np.searchsorted(offsets, starts, "right") - 1
    group = groups[docs].astype(np.uint64)

    longest = int(sizes.max(initial=0))
    data = np.concatenate([_LOWER[raw], np.zeros(2 * longest + 16, np.uint8)])
    eight = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))

    def packed(at: np.ndarray, skip: int) -> np.ndarray:
        """Bytes ``skip`` to ``skip + 8`` of the terms as one number each."""
        unused = (8 * (8 - np.minimum(sizes[at] - skip, 8))).astype(np.uint64)
        return eight[starts[at] + skip].astype(np.uint64) >> unused << unused

    found = []
    for least, most in ((1, 8), (9, 16)):
        if len(at := np.flatnonzero((sizes >= least) & (sizes <= most))):
            keys = [packed(at, skip) for skip in range(least - 1, -1, -8)] + [group[at]]
            first, times, held = _count_runs(_radix_order(keys), keys, docs[at])
            found.append((at[first], times, held))
    width = 32
    while width // 2 < longest:
        if len(at := np.flatnonzero((sizes > width // 2) & (sizes <= width))):
            window = np.lib.stride_tricks.sliding_window_view(data, width)[starts[at]]
            window[np.arange(width) >= sizes[at][:, None]] = 0
            terms = window.view(f"S{width}").ravel()
            by_term = np.argsort(terms, kind="stable")
            order = by_term[np.argsort(group[at][by_term], kind="stable")]
            first, times, held = _count_runs(order, [terms, group[at]], docs[at])
            found.append((at[first], times, held))
        width *= 2
    if not found:
        return np.empty(0, np.int64), pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0, np.int64)
    at, times, held = (np.concatenate(c) for c in zip(*found, strict=True))
    ends = np.cumsum(sizes[at])
    source = np.repeat(starts[at] - ends + sizes[at], sizes[at]) + np.arange(ends[-1])
    bounds = np.append(0, ends).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(data[source]))
    return group[at].astype(np.int64), terms, times, held


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
        yield batch.slice(first, last - first)
        first = last


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in each source, and
    documents that hold it, from ``docs(lang, source, text)`` without NULLs.

    Terms are runs of letters and of characters beyond ASCII, with A-Z lower-cased.
    Each source also has a row without a term, so that none is missing.
    """
    schema = "lang string, source string, term string, n bigint, docs bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _portions(batch):
                pairs = list(zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True))
                numbers = {pair: k for k, pair in enumerate(dict.fromkeys(pairs))}
                group, terms, times, held = count_terms(part.column(2).cast(pa.string()), np.array([numbers[p] for p in pairs]))
                none = np.zeros(len(numbers), np.int64)
                at = np.concatenate([np.arange(len(numbers)), group])
                names = [pa.array([p[k] for p in numbers], pa.string()).take(pa.array(at)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *names, pa.concat_arrays([pa.nulls(len(numbers), pa.string()), terms]),
                        pa.array(np.concatenate([none, times])), pa.array(np.concatenate([none, held])),
                    ],
                    names=["lang", "source", "term", "n", "docs"],
                )

    counted = docs.select("lang", "source", "text").mapInArrow(run, schema)
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term, in billionths: whole-number division of decimals, so
    that no count is too large."""
    return F.expr(f"""1 + cast({n} + 2 as decimal(20,0)) * cast({SHARE_UNIT} as decimal(10,0))
        div cast({total} + 2 * {terms} as decimal(20,0))""")


def _apart(p: str, q: str) -> str:
    """How far two shares are apart."""
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def source_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): each source against each other one of its language.

    Most terms are missing in most sources. So a pair starts from the value it would
    have if neither held any term, is corrected for the terms of either (by how often
    the same count occurs, not term by term), then for the terms that both hold.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("lang", *[F.col(c).alias(f"{c}_{name}") for c in df.columns if c != "lang"])

    terms = shares.select("lang", "source", "term", "share", "absent")
    a, b = side(terms, "a"), side(terms, "b").withColumnRenamed("term_b", "term_a")
    f = _apart
    both = a.join(b, ["lang", "term_a"]).where("source_a < source_b").groupBy("lang", "source_a", "source_b").agg(
        F.expr(f"""sum({f("share_a", "share_b")} - {f("share_a", "absent_b")} - {f("absent_a", "share_b")}
            + {f("absent_a", "absent_b")})""").alias("value")
    )
    mirrored = both.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), "value")
    pairs = side(groups, "a").join(side(groups, "b"), "lang").where("source_a <> source_b")
    neither = pairs.select(
        "lang", "source_a", "source_b", F.expr(f"if(terms_a = 0, 0, terms_a * {f('absent_a', 'absent_b')})").alias("value")
    )
    alike = side(terms.groupBy("lang", "source", "share", "absent").agg(F.count("*").alias("times")), "a")
    either = alike.join(side(groups, "b"), "lang").where("source_a <> source_b").groupBy(
        "lang", "source_a", "source_b"
    ).agg(F.expr(f"sum(times_a * ({f('share_a', 'absent_b')} - {f('absent_a', 'absent_b')}))").alias("value"))
    other = either.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), "value")
    parts = neither.unionByName(either).unionByName(other).unionByName(both).unionByName(mirrored)
    return parts.groupBy("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item")).agg(
        F.sum("value").alias("value")
    )


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart.

    Part ``pair`` ranks the other sources of the language by their distance, part
    ``term`` the source's ``top_terms`` terms that are more frequent than in the
    whole language. Only terms in ``least_documents`` documents of the language count.
    ``docs`` holds (lang, source, text), one row per document; NULLs are read as empty
    texts and names. A source without terms still has distances.
    """
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    in_lang = Window.partitionBy("lang", "term")
    counts = term_counts(filled).select(
        "*", F.sum("n").over(in_lang).alias("lang_n"), F.sum("docs").over(in_lang).alias("lang_docs")
    )
    counts = cut_lineage(counts.where((F.col("lang_docs") >= least_documents) | F.col("term").isNull()), "term-counts")
    kept = counts.where("term is not null")
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total")
    )
    # The row without a term keeps sources in which no term counts.
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang", "left").fillna(
        0, ["terms", "lang_total"]
    )
    empty = F.col("terms") == 0
    groups = cut_lineage(
        groups.withColumn("absent", F.when(empty, 1).otherwise(_share("0", "total", "terms"))), "sources"
    )
    shares = kept.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))
    pairs = source_pairs(shares, groups.select("lang", "source", "terms", "absent"))
    usual = shares.withColumn("usual", _share("lang_n", "lang_total", "terms")).where("share > usual")
    terms = usual.select("lang", "source", F.col("term").alias("item"), F.expr(_apart("share", "usual")).alias("value"))
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(best_first)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.select("*", F.lit("pair").alias("part"), rank.alias("rank")).select(columns)
        .unionByName(
            terms.select("*", F.lit("term").alias("part"), rank.alias("rank")).where(F.col("rank") <= top_terms).select(columns)
        )
    )


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """What sets the sources of the ``documents`` table apart."""
    return audit_sources(spark.read.parquet(f"{tables}/documents.parquet"))


# The same as SQL (DuckDB dialect) over a view named documents.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  coalesce(text, '') AS text FROM documents),
w AS (SELECT id, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{80}-\x{10FFFF}]+')) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS n FROM w GROUP BY ALL HAVING count(DISTINCT id) >= 10),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT g.lang, g.source, kept.term, kept.n AS lang_n, coalesce(x.n, 0) AS n
      FROM g JOIN kept USING (lang) LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM w GROUP BY ALL) x
        ON x.lang = g.lang AND x.source = g.source AND x.term = kept.term),
p AS (SELECT lang, source, term, n,
             1 + 1000000000::HUGEINT * (n + 2) // (sum(n) OVER s + 2 * count(*) OVER s) AS p,
             1 + 1000000000::HUGEINT * (lang_n + 2) // (sum(lang_n) OVER s + 2 * count(*) OVER s) AS q
      FROM c WINDOW s AS (PARTITION BY lang, source)),
v AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) FROM p x JOIN p y USING (lang, term)
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM v QUALIFY part = 'pair' OR rank <= 10
"""
