"""Pack tokenized documents into training sequences of a fixed length.

Which lengths share a sequence depends only on how many pieces of each length
there are, a table no longer than the sequence length. The plan is made on that
table: a length whose gap is the length of another piece, or the sum of two or
three, is combined with them as often as pieces last; what remains is packed by
best fit. Spark then numbers the pieces of each length and joins them to the plan.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.batches import portions
from blotter.session import cut_lineage

SEQUENCE_TOKENS = 2_048
#: Id put after every document.
END_ID = 0
#: Distinct words whose ids a worker remembers.
REMEMBERED = 300_000
#: Ranges in which the pieces of one length are numbered side by side.
NUMBERED_APART = 64

VOCABULARY = "word_bpe_49k.json"


_CLOSING = ".,;:!?#$%&*"
#: Lower-case Latin letters, which the tokenizer neither rewrites nor splits.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_only_letters = re.compile(f"[{_LETTERS}]+").fullmatch


class WordIds(dict):
    """Little-endian 32-bit ids of every word asked for.

    The vocabulary drops white space and never joins letters across it, so the
    ids of a text are those of its words in order.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        #: How the vocabulary spells the UTF-8 bytes of each letter.
        self.spelling = str.maketrans({c: spelled(c)[0][0] for c in _LETTERS})

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        letters = text.rstrip(_CLOSING)
        if letters != text and letters and self.tokenizer.normalizer.normalize_str(letters[-1])[-1:].isalpha():
            # Letters and the marks after them are never joined either, but for letters
            # that are rewritten as a letter and an accent of its own.
            self[word] = found = self[letters.encode()] + self[text[len(letters) :].encode()]
            return found
        if _only_letters(text):
            ids = [token.id for token in self.merges.tokenize(text.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        raw = (text or "").encode("utf-8", "replace")
        if b"<|" not in raw:  # special tokens are told by their case, ordinary ones are not
            raw = raw.lower()
        return b"".join(map(self.__getitem__, raw.split()))


_ENCODERS: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each row of ``docs(doc_id, text)`` into pieces of ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``. Every document ends with
    ``END_ID``, so a NULL or empty text is one piece of one token.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.setdefault(vocabulary, None) or WordIds(vocabulary)
        _ENCODERS[vocabulary] = encoder
        end, step = np.array([END_ID], "<u4").tobytes(), 4 * capacity
        for batch in portions(batches):
            row, piece, length, crc = [], [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.encode(text) + end
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    row.append(i)
                    piece.append(k)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            pieces = np.array(piece, np.int64)
            yield pa.record_batch(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(pieces.astype(np.int32)),
                 pa.array(pieces * capacity), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )
        encoder.clear()  # the worker stays, also for other work

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths that sum to ``gap``, or none.

    ``left[n]`` counts the pieces of length n. Longer pieces are used first, as
    short ones fit more gaps later.
    """
    if gap < len(left) and left[gap]:
        return (gap,)
    lengths = np.flatnonzero(left[:gap])[::-1]

    def pair(total: int, used: int = 0) -> tuple[int, ...]:
        first = lengths[(lengths < total) & (2 * lengths >= total)]
        rest = left[total - first] - (total - first == used)
        fits = np.flatnonzero((rest > 0) & ((2 * first != total) | (rest > 1)))
        return (int(first[fits[0]]), int(total - first[fits[0]])) if len(fits) else ()

    if found := pair(gap):
        return found
    for longest in lengths[(lengths < gap - 1) & (3 * lengths >= gap)]:
        if (found := pair(gap - longest, longest)) and Counter((longest, *found))[longest] <= left[longest]:
            return (int(longest), *found)
    return ()


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how often each makes a sequence."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    unfilled: list[tuple[int, int]] = []
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            fill = exact_fill(left, capacity - length)
            left[length] += 1
            if not fill:
                unfilled.append((length, int(left[length])))
                left[length] = 0
                break
            need = Counter((length, *fill))
            times = int(min(left[x] // n for x, n in need.items()))
            for x, n in need.items():
                left[x] -= n * times
            plan.append(((length, *fill), times))
    return plan + best_fit(unfilled, capacity)


def best_fit(pieces: list[tuple[int, int]], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Put (length, count) groups, longest first, each where least room remains."""
    rooms: dict[int, Counter] = {}
    for length, count in pieces:
        while count:
            room = min((r for r in rooms if r >= length), default=None)
            if room is None:
                held, times = (), max(1, count // (capacity // length))
                room = capacity
            else:
                held, open_times = rooms[room].popitem()
                times = min(count, open_times)
                if open_times > times:
                    rooms[room][held] = open_times - times
                if not rooms[room]:
                    del rooms[room]
            count -= times
            rooms.setdefault(room - length, Counter())[(*held, length)] += times
    return [(held, times) for room in sorted(rooms) for held, times in rooms[room].items()]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece`` and ``length`` of 1 to ``capacity``)
    with ``sequence_id`` and ``offset`` added.

    The sequences are filled without gaps from offset 0. ``pieces`` should be a
    stored table, as it is read twice.
    """
    spark = pieces.sparkSession
    apart = pieces.withColumn("range", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERED_APART)))
    counts = apart.groupBy("length", "range").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, sequence, ranked = [], 0, Counter()
    for lengths, times in packing_plan(totals, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, ranked[length], ranked[length] + times, sequence, offset))
            ranked[length] += times
            offset += length
        sequence += times
    before = Window.partitionBy("length").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    in_range = Window.partitionBy("length", "range").orderBy("doc_id", "piece")
    numbered = apart.withColumn("rank", F.row_number().over(in_range) - 1).join(starts, ["length", "range"])
    # The plan has a few rows for each length, however many pieces there are.
    plan = spark.createDataFrame(slots, "slot_length long, first long, last long, sequence long, offset long")
    rank = F.col("rank") + F.col("before")
    return numbered.join(
        F.broadcast(plan),
        (F.col("length") == F.col("slot_length")) & (rank >= F.col("first")) & (rank < F.col("last")),
    ).select(*pieces.columns, (F.col("sequence") + rank - F.col("first")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of ``docs(doc_id, text)`` lies in the packed sequences."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(cut_lineage(token_pieces(docs, path), "pieces"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Packing of every row of the ``documents`` table."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
