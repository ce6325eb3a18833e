"""Language of a text by known words first, letters of unknown words second.

A word seen in training scores by its frequency in each language. An unseen word
falls back to its character n-grams: the longest length of which some are known
decides, so rare inflections and names still carry their language.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import portions

UNKNOWN = "und"
#: Most labelled documents that a fit reads.
FIT_ROWS = 4_000
#: Times a word must occur in them to be known.
LEAST_COUNT = 3
LONGEST_GRAM = 4
#: Scored words that a worker remembers.
REMEMBERED = 200_000

_LETTERS = re.compile(r"[^\W\d_]+")


def grams_of(word: str, size: int) -> list[str]:
    """Character n-grams of a word between boundary marks."""
    if size == 1:
        return list(word)
    marked = f"<{word}>"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: Log frequency per language of each known word and n-gram.
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]

    def word_scores(self, word: str) -> np.ndarray:
        """Log-likelihood per language of one lower-case word of letters."""
        if (known := self.words.get(word)) is not None:
            return known
        for size in range(LONGEST_GRAM, 0, -1):
            if found := [self.grams[g] for g in grams_of(word, size) if g in self.grams]:
                return sum(found) / len(found)
        return np.zeros(len(self.languages))


class _Remembered(dict):
    """Row of a growing score table for every distinct raw word."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.model = model
        self.rows = np.zeros((1_024, len(model.languages)), np.float32)

    def __missing__(self, raw: str) -> int:
        parts = _LETTERS.findall(raw)
        self[raw] = at = len(self)
        if at == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[at] = sum(map(self.model.word_scores, parts)) if parts else 0
        return at

    def total(self, text: str) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        times = Counter(map(self.__getitem__, text.lower().split()))
        at = np.fromiter(times, np.int64, len(times))
        return np.fromiter(times.values(), float, len(times)) @ self.rows[at]


def _log_frequencies(counts: dict[str, Counter], languages: tuple[str, ...]) -> dict[str, np.ndarray]:
    """Smoothed log share of each entry among a language's entries, relative to
    the mean over languages, so that an entry seen equally often is neutral."""
    totals = np.array([sum(c[x] for c in counts.values()) for x in languages], float) + len(counts) * 0.5
    logs = {w: np.log((np.array([c[x] for x in languages]) + 0.5) / totals) for w, c in counts.items()}
    return {w: v - v.mean() for w, v in logs.items()}


def fit_languages(docs: DataFrame, rows: int = FIT_ROWS) -> LanguageModel:
    """Learn from ``docs(id, text, lang)``.

    Uses all rows with a language up to ``rows``, beyond that the ``rows`` with the
    smallest id hash, and the words that occur ``LEAST_COUNT`` times in them.
    """
    labelled = docs.where("lang is not null and text is not null and id is not null")
    used = labelled.select("id").orderBy(F.xxhash64("id"), "id").limit(rows)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            times = Counter((g, w) for t, g in zip(frame["text"], frame["lang"], strict=True)
                            for w in _LETTERS.findall(t.lower()))
            yield pd.DataFrame([(*k, n) for k, n in times.items()], columns=["lang", "word", "n"])

    # At most ``rows`` ids: small enough to send to every task.
    found = (
        labelled.join(F.broadcast(used), "id").select("text", "lang")
        .mapInPandas(counted, "lang string, word string, n long")
        .groupBy("word", "lang").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
        .toPandas()
    )
    languages = tuple(sorted(found["lang"].unique()))
    words: dict[str, Counter] = defaultdict(Counter)
    grams: list[dict[str, Counter]] = [defaultdict(Counter) for _ in range(LONGEST_GRAM)]
    for word, lang, n in found.sort_values(["word", "lang"]).itertuples(index=False):
        words[word][lang] += n
        for size, counts in enumerate(grams, 1):
            for gram in grams_of(word, size):
                counts[gram][lang] += n
    known: dict[str, np.ndarray] = {}
    for counts in grams:
        known |= _log_frequencies(counts, languages)
    return LanguageModel(languages, _log_frequencies(words, languages), known)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` added.

    The score is the posterior probability of the predicted language, all being
    equally likely before. A text that is NULL or has no letter, and any text
    under a model that learnt no language, is ``und`` with score 0. Equal scores
    go to the language that sorts first.
    """
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema
    schema["lang_pred"].nullable = True
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the rows of the fit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _Remembered(shared.value)
        languages = memory.model.languages
        for batch in portions(batches):
            names, scores = [], []
            for text in batch.column(at).to_pylist():
                if not languages or text is None or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = memory.total(text)
                names.append(languages[best := int(np.argmax(total))])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=schema.names
            )

    return docs.mapInArrow(run, schema)


def _fold():
    return F.crc32(F.col("doc_id").cast("string")) % 4


def _labelled(spark: SparkSession, tables: str) -> DataFrame:
    """Documents of three quarters of the ids; the rest is held out."""
    return spark.read.parquet(f"{tables}/documents.parquet").where(_fold() != 2).select(
        F.col("doc_id").alias("id"), "text", "lang"
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every row of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return identify_language(docs, fit_languages(_labelled(spark, tables))).select(
        "doc_id", F.coalesce(_fold() == 2, F.lit(False)).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"),
    )


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` in a learnt language, with their columns."""
    model = fit_languages(_labelled(spark, tables))
    return identify_language(docs, model).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= least_score)
    ).select(docs.columns)
