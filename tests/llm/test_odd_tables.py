"""Operators and the corpus pipeline on empty tables, null ids and columns with clashing names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ludorank.llm import byte_tokens, collision_search, decontamination, jaccard_join, language_id, line_chunks, repeated_text, token_files, toxicity, warc

#: Names that operators use for columns of their own.
CLASHING = ["id", "key", "start", "end", "items", "spans", "repeats", "token_ids", "component_id", "language", "score", "n_words", "kept", "_repeats", "_removed"]
PASSAGE = "\n".join(f"line {k} of a passage made up for the test" for k in range(30))
TEXTS = [None, "", "...", PASSAGE, PASSAGE, "intro of its own\n" + PASSAGE, "a short clean text", "a short clean text"]


def word_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def byte_ranks(spark):
    return byte_tokens.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture()
def docs(spark):
    rows = [*enumerate(TEXTS), (None, "a text without an id")]
    table = spark.createDataFrame([(k, t, "aa") for k, t in rows], "doc_id long, text string, lang string").repartition(3)
    return table.withColumns({name: F.lit("extra") for name in CLASHING})


def test_empty_tables_give_empty_results(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    ranks = byte_ranks(spark)
    assert byte_tokens.decode(byte_tokens.encode(docs, ranks), ranks).count() == 0
    assert token_files.read_tokens(token_files.write_tokens(docs, word_tokenizer(), f"file://{scratch_dir}/tokens", end_id=2)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert collision_search.nearest(vectors, vectors, 5).count() == 0
    warc.register(spark)
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{scratch_dir}/archive", "2026-01-01T00:00:00Z")
    assert spark.read.format("warc").load(f"file://{scratch_dir}/archive").count() == 0


def test_null_ids_and_clashing_columns(spark, docs):
    n = len(TEXTS) + 1
    tests = spark.createDataFrame([(1, None, "x"), (None, "a text without an id", "x"), (3, "", "x")], "item_id long, text string, doc_id string")
    assert decontamination.find_phrases(docs, tests).count() == n
    assert byte_tokens.encode(docs, byte_ranks(spark)).count() == n
    assert jaccard_join.link_similar(docs).count() == n
    cut = line_chunks.remove_repeats(docs)
    assert cut.columns == [*docs.columns, "removed_bytes"]
    assert cut.count() == n
    assert repeated_text.remove_repeated_text(docs).count() == n
    assert language_id.identify(docs, language_id.fit(docs)).count() == n
    model = toxicity.fit(docs, spark.createDataFrame([(6, 1), (3, 0), (None, 1), (5, None)], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).count() == n


def test_documents_without_any_language_label_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_languages(spark, unlabelled, "")
    assert {r["doc_id"] for r in kept.collect()} == {None, *range(3, len(TEXTS))}


def test_pipeline_keeps_clean_documents_once(spark, docs, scratch_dir):
    phrase = "twelve words that only a test set has and no document at all"
    leaked = F.when(F.col("doc_id").isNull(), F.concat("text", F.lit(f": {phrase}"))).otherwise(F.col("text"))
    docs.union(docs.where("doc_id in (3, 6)")).withColumn("text", leaked).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, phrase)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    tokens = corpus_pipeline.run(spark, scratch_dir)
    rows = byte_tokens.decode(tokens, byte_ranks(spark)).collect()
    kept = {r["doc_id"]: bytes(r["decoded"]).decode() for r in rows}
    assert len(rows) == len(kept)
    assert kept[None] == "a text without an id: "
    assert {3, 6} <= kept.keys()
    assert (kept[3], kept[6]) == (PASSAGE, TEXTS[6])
    assert not kept.keys() & {0, 1, 2, 4, 7}
