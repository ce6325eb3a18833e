"""Prepare the ``documents`` table for language-model training.

Each stage works on what the one before it kept. ``run`` writes every stage's
result to the shared checkpoint folder and reads it back, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.language import keep_known_languages
from blotter.llm.ngram_join import near_duplicates
from blotter.llm.packing import pack_documents
from blotter.llm.quality import keep_good_documents
from blotter.llm.secrets import mask_secrets
from blotter.session import cut_lineage


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a key of its own for every row.

    Rows read from files are told by file and place in it, which stays the same however
    often they are read. Others are written with a number first, as it could change.
    """
    try:
        return docs.withColumn("_row", F.concat_ws(":", F.xxhash64("_metadata.file_path"), "_metadata.row_index"))
    except AnalysisException:
        return cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Ids may be missing or repeated, so rows are told by :func:`with_row_key`.
    """
    keyed = with_row_key(docs)
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row"))
    kept = (
        near_duplicates(keyed, "_row").join(keyed.select("_row", "doc_id"), "_row")
        .groupBy("component_id").agg(first.alias("first")).select("first._row")
    )
    return keyed.join(kept, "_row", "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences: where each piece of each document lies."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables), "stage")
    return docs
