"""Jobs over a folder of tables: each applies one operator to its whole table.

Results are one row per document, page or query vector, with long values reduced
to digests so that two runs can be compared row by row.  Token jobs read their
vocabulary from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludorank.llm import (
    byte_tokens, collision_search, decontamination, exact_copies, infilling, jaccard_join, language_id, line_chunks,
    periodic_runs, repeated_text, token_files, toxicity, warc,
)
from ludorank.workspace import scratch_path

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
INFILLING_SEED = 42


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _remainder(parts: int) -> Column:
    """A document's part in a repeatable division of all documents."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def run_find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are in benchmark passages, and of which items."""
    found = decontamination.find_phrases(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def run_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    ranks = byte_tokens.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS))
    tokens = byte_tokens.encode(_documents(spark, data_dir), ranks)
    digests = tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"), "token_ids")
    return byte_tokens.decode(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85% equal four-word shingles."""
    return jaccard_join.link_similar(_documents(spark, data_dir), shingle_words=4, similarity=85)


def run_repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without multi-line passages that an earlier document has."""
    return line_chunks.remove_repeats(_documents(spark, data_dir))


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return collision_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def run_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing 50-byte repeats of earlier documents takes from each document."""
    found = repeated_text.remove_repeated_text(_documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list the records read back."""
    warc.register(spark)
    folder = scratch_path(spark, "archive")
    warc.write_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), folder, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    records = spark.read.format("warc").load(folder)
    # What a record holds is measured; a revisit only states what its first record has.
    length, digest = F.coalesce(F.length("payload").cast("long"), "payload_length"), F.coalesce(warc.payload_digests("payload"), "payload_digest")
    return records.select(
        warc.record_numbers("record_id").alias("page_id"), length.alias("payload_bytes"),
        F.regexp_replace(digest, "^sha1:", "").alias("payload_digest"), "record_type", warc.record_numbers("refers_to").alias("refers_to"),
    )


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from four fifths of the labels."""
    docs, held_out = _documents(spark, data_dir), _remainder(5) == 0
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged")


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them."""
    docs, held_out = _documents(spark, data_dir), _remainder(4) == 2
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"))


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to packed files and summarise what is read back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        tokenizer = file.read()
    files = token_files.write_tokens(_documents(spark, data_dir), tokenizer, scratch_path(spark, "tokens"), end_id=END_OF_DOCUMENT)
    return token_files.read_tokens(files).select(F.col("id").alias("doc_id"), "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the longest of them, and digests of all runs
    and of the text without their repetitions."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def run_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when texts that differ in white space only are reduced to one."""
    marked = exact_copies.mark_copies(_documents(spark, data_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def run_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrange half of the documents for filling in their middle, and rebuild all of them from that."""
    arranged = infilling.rearrange(_documents(spark, data_dir), seed=INFILLING_SEED)
    return infilling.restore(arranged).select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
