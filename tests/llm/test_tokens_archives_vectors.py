"""Exact round trips of tokens and archives, and vector search against brute force."""

import base64
import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ludorank.llm import byte_tokens, collision_search, token_files, warc

TEXTS = [None, "", " ", "\n\n  x", "It's 12 o'clock, isn't it?", "Straße ΑΣ İ 字字 é a̸≠", "<|endoftext|> a<|endoftext|>b", "ab12!? " * 20_000, "x" * 70_000, "Word\x1cword word", "a,'s b.'ll"]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(3 * k, t, "kept") for k, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)


def test_byte_tokens_equal_whole_text_encoding(spark, docs):
    ranks = byte_tokens.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = byte_tokens._encoding(ranks, byte_tokens.SPLIT_PATTERN)
    tokens = byte_tokens.encode(docs, ranks)
    assert {r["doc_id"]: r["token_ids"] for r in tokens.collect()} == {3 * k: whole.encode_ordinary(t or "") for k, t in enumerate(TEXTS)}
    decoded = {r["doc_id"]: bytes(r["decoded"]) for r in byte_tokens.decode(tokens, ranks).collect()}
    assert decoded == {3 * k: (t or "").encode() for k, t in enumerate(TEXTS)}
    assert len(list(byte_tokens.cut_safely(TEXTS[7]))) > 1


def test_very_long_white_space_is_encoded(spark):
    ranks = byte_tokens.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole, long = byte_tokens._encoding(ranks, byte_tokens.SPLIT_PATTERN), byte_tokens.LONG_TEXT
    spaces = [" " * (long + 5), "a" + "\n" * (long + 1) + " b c", "\t" * long + "7" + " \u3000" * long]
    huge = [" " * 1_200_000 + "end", "\n" * 1_200_000]
    docs = spark.createDataFrame(list(enumerate(spaces + huge)), "doc_id long, text string")
    found = {r["doc_id"]: r["token_ids"] for r in byte_tokens.encode(docs, ranks).collect()}
    assert [found[k] for k in range(3)] == [whole.encode_ordinary(t) for t in spaces]
    assert [whole.decode_bytes(found[k]).decode() for k in (3, 4)] == huge
    assert found[3][-1] == whole.encode_ordinary(" end")[-1]


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), len(ids), bits) == ids).all()


def test_token_files_hold_whole_text_encoding(spark, docs, scratch_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    files = token_files.write_tokens(docs, definition, f"file://{scratch_dir}/tokens", end_id=2)
    whole, start = Tokenizer.from_str(definition), 0
    for row, text in zip(token_files.read_tokens(files).orderBy("id").collect(), TEXTS, strict=True):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_archive_round_trip(spark, scratch_dir):
    html = [None, "", "<p>a</p>", "<p>é</p>" * 4000, "<p>a</p>", "\r\n\r\nWARC/1.1\r\n", None]
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://example.com/{k}", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    warc.register(spark)
    folder = f"file://{scratch_dir}/archive"
    warc.write_pages(pages.repartition(3), folder, "2026-01-01T00:00:00Z")
    records = spark.read.format("warc").load(folder)
    found = {r["page"]: r for r in records.withColumns({"page": warc.record_numbers("record_id"), "first": warc.record_numbers("refers_to")}).collect()}
    seen = {}
    for k, text in enumerate(html):
        payload = (text or "").encode()
        first = seen.setdefault(payload, k)
        row = found[k]
        assert row["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["payload_length"], row["first"]) == (len(payload), None if first == k else first)
        assert row["payload"] == (payload if first == k else None)
    assert records.where("record_type = 'revisit'").count() == 3
    assert records.where("target_uri = 'http://example.com/3'").count() == 1


def test_plain_archives_and_damaged_payloads(spark, scratch_dir):
    warc.register(spark)
    records = [warc.format_record(f"urn:test:{k}", None, "2026-01-01T00:00:00Z", b"x" * k, None) for k in (0, 10, 100_000)]
    note = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 7\r\n\r\nsoftwar\r\n\r\n"
    with open(f"{scratch_dir}/plain.warc", "wb") as file:
        file.write(b"".join([note, *records]).replace(b"x" * 10 + b"\r", b"x" * 9 + b"y\r", 1))
    table = spark.read.format("warc").load(f"file://{scratch_dir}/plain.warc").withColumn("own", warc.payload_digests("payload"))
    found = {r["record_id"]: r for r in table.where("record_type = 'response'").collect()}
    assert [found[f"urn:test:{k}"]["payload_length"] for k in (0, 10, 100_000)] == [0, 10, 100_000]
    assert [found[f"urn:test:{k}"]["own"] == found[f"urn:test:{k}"]["payload_digest"] for k in (0, 10, 100_000)] == [True, False, True]
    headers = spark.read.format("warc").option("payloads", "false").load(f"file://{scratch_dir}/plain.warc").collect()
    assert sorted((r["payload_length"], r["payload"]) for r in headers) == [(0, None), (7, None), (10, None), (100_000, None)]


def test_rows_without_an_id(spark, scratch_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.createDataFrame([(5, "five"), (None, "none"), (-3, None)], "doc_id long, text string")
    rows = token_files.read_tokens(token_files.write_tokens(docs, definition, f"file://{scratch_dir}/tokens", end_id=2)).orderBy("start").collect()
    assert [r["id"] for r in rows] == [None, -3, 5]
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (None, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [r["vec_id"] for r in collision_search.nearest(vectors, vectors, 5).orderBy("query_id").collect()] == [2, 0]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 24)).round(3)
    vectors[700] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(2000, None), (2050, [0.0] * 24), (2100, [float("nan")] * 24), (2150, [None] * 24), (2200, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in collision_search.nearest(table, table.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for k in range(0, 1500, 50):
        cosines = unit @ unit[k]
        cosines[k] = -2
        hits += len(set(np.argsort(-cosines)[:5]) & {i for i, _ in found[k]})
        assert all(s == pytest.approx(cosines[i], abs=1e-12) for i, s in found[k])
    assert found.keys() == set(range(0, 1500, 50))
    assert hits >= 0.9 * 5 * 30
    few = table.where("vec_id < 3")
    assert collision_search.nearest(few, few.where("vec_id = 0"), 5).count() == 2
