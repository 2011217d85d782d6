"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, in
the columns it got; the last returns token ids.  ``run`` applies them in turn and
stores what each keeps, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludorank.llm import byte_tokens, decontamination, jaccard_join, language_id, line_chunks
from ludorank.llm.buffers import free_name
from ludorank.llm.queries import BYTE_RANKS
from ludorank.workspace import materialize


def _recounted(before: DataFrame, after: DataFrame) -> DataFrame:
    """The columns of ``before``, with the character count of the new text."""
    if "n_chars" in before.columns:
        after = after.withColumn("n_chars", F.length("text").cast(before.schema["n_chars"].dataType))
    return after.select(*before.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told because they have no letters."""
    return language_id.keep_determined(docs, language_id.fit(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut multi-line passages that an earlier document has; drop documents of which nothing is left."""
    removed = free_name(docs.columns, "removed")
    cut = line_chunks.remove_repeats(docs, output=removed)
    return _recounted(docs, cut.where((F.col(removed) == 0) | F.col("text").rlike(r"\S")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id; documents without an id stay.

    Texts that share an id go only if each of them is a copy.
    """
    copies = jaccard_join.link_similar(docs).groupBy("doc_id").agg(F.min(F.col("doc_id") != F.col("component_id")).alias("copied")).where("copied").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark; drop documents that consist of them."""
    tests = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _recounted(docs, decontamination.cut_phrases(docs, tests))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' ids and byte-level token ids."""
    return byte_tokens.encode(docs, byte_tokens.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)))


STAGES = [
    ("language identification", keep_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_passages),
    ("byte-level tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
