"""Fingerprints whose size follows the text, comparable between unequal texts.

A fingerprint keeps every shingle hash below one fixed fraction of the hash
range, so the union of two texts has the union of their fingerprints (cut at the
same fraction), and the share of one text found in another can be estimated
however different their lengths are. Short texts, which would keep next to
nothing, keep their smallest hashes down to a fixed number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.shingles import shingle_hashes

#: Share of the hash range that is kept.
FRACTION = 1 / 16
#: Hashes that a text keeps at least, if it has so many.
LEAST_HASHES = 32

_WHOLE = (1 << 64) - 1
_BELOW = np.uint64(int(_WHOLE * FRACTION))

#: The largest hash that would have been kept, and the kept hashes in order.
Sketch = tuple[int, np.ndarray]


def sketch(text: str | None) -> Sketch:
    hashes = shingle_hashes(text)
    kept = int(np.searchsorted(hashes, _BELOW, side="right"))
    if kept >= LEAST_HASHES:
        return int(_BELOW), hashes[:kept]
    if len(hashes) <= LEAST_HASHES:
        return _WHOLE, hashes
    return int(hashes[LEAST_HASHES - 1]), hashes[:LEAST_HASHES]


def as_text(found: Sketch) -> str:
    """Hexadecimal: 16 digits for the limit, then 16 for each hash."""
    return f"{found[0]:016x}" + found[1].astype(">u8").tobytes().hex()


def from_text(fingerprint: str) -> Sketch:
    return int(fingerprint[:16], 16), np.frombuffer(bytes.fromhex(fingerprint[16:]), ">u8").astype(np.uint64)


def merge(a: Sketch, b: Sketch) -> Sketch:
    """The sketch of both texts' shingles together."""
    limit = min(a[0], b[0])
    both = np.union1d(a[1], b[1])
    return limit, both[both <= np.uint64(limit)]


def containments(a: Sketch, b: Sketch) -> tuple[float, float]:
    """Estimated shares of a's shingles found in b, and of b's found in a.

    Texts without words are contained in each other and in nothing else.
    """
    if not len(a[1]) or not len(b[1]):
        return (1.0, 1.0) if len(a[1]) == len(b[1]) else (0.0, 0.0)
    limit = np.uint64(min(a[0], b[0]))
    x, y = a[1][a[1] <= limit], b[1][b[1] <= limit]
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / max(1, len(x)), both / max(1, len(y))


def likeness(a: Sketch, b: Sketch) -> float:
    """Harmonic mean of the two containments: 1 for equal texts, near 0 where a
    short text is a small part of a long one."""
    x, y = containments(a, b)
    return 2 * x * y / (x + y) if x + y else 0.0


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """``docs(doc_id, text)`` in sorted runs, each ended by the row that follows.

    The ids are cut into ``ranges`` ranges. The first row of a range is repeated
    at the end of the range before it (of the last range, for the very first),
    with ``ends`` set, so a task that reads a run in order sees each row's
    successor without any other run.
    """
    cuts = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    cuts = F.array(*(F.lit(int(c)) for c in sorted(set(cuts)))).cast("array<long>")
    ranged = docs.withColumn("range", F.size(F.filter(cuts, lambda c: c <= F.col("doc_id"))))
    # One row per range.
    heads = ranged.groupBy("range").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").orderBy("range")
    heads = heads.collect()
    before = [(h["doc_id"], heads[i - 1]["range"]) for i, h in enumerate(heads)]
    ends = docs.sparkSession.createDataFrame(before, "doc_id long, range int")
    ends = docs.join(F.broadcast(ends), "doc_id").dropDuplicates(["doc_id", "range"])
    return (
        ranged.withColumn("ends", F.lit(False)).unionByName(ends.withColumn("ends", F.lit(True)))
        .repartitionById(ranges, "range")
        .sortWithinPartitions("range", "ends", "doc_id", "text")
    )


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    last = None
    for batch in batches:
        rows = []
        columns = (batch.column(n).to_pylist() for n in ("doc_id", "text", "ends"))
        for doc_id, text, ends in zip(*columns, strict=True):
            text = text or ""
            own = sketch(text)
            if last is not None:
                last_id, last_text, last_sketch = last
                half = len(last_text) // 2
                edited = last_text[: len(last_text) - half] + text[:half]
                changed = sketch(edited)
                rows.append((
                    last_id, len(last_text), hashlib.sha256(edited.encode()).hexdigest(), as_text(last_sketch),
                    as_text(changed), likeness(last_sketch, changed), likeness(last_sketch, own),
                ))
            last = None if ends else (doc_id, text, own)
        kinds = [batch.schema.field("doc_id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        yield pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of ``docs(doc_id, text)`` and an edit of it.

    The edit replaces the last half of the characters by as many of the next
    text in id order (the first follows the last). ``near_edited`` and
    ``near_next`` are the likeness of the fingerprint to that of the edit and of
    the next text. NULL is an empty text. Texts under one id are ordered by text.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_next(docs.select("doc_id", "text").where("doc_id is not null"), ranges).mapInArrow(
        _fingerprints,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every row of the ``documents`` table."""
    return fingerprint_edits(spark.read.parquet(f"{tables}/documents.parquet"))
