"""What the jobs of the subpackage return for a small folder of tables, against plain Python."""

import base64
import hashlib
import os
import re
import zlib

import pytest
import tiktoken
from tokenizers import Tokenizer

from ludorank.llm import queries
from ludorank.llm.byte_tokens import SPLIT_PATTERN

#: Sentences made up for the test, in two languages.
ENGLISH = "the quick brown fox jumps over the lazy dog and runs away into the dark forest near the river"
GERMAN = "der schnelle braune fuchs springt über den faulen hund und läuft fort in den dunklen wald am fluss"
TEXTS = [None, "", *(f"{(ENGLISH, GERMAN)[k % 2]} {k * 7919} and {k * 104729}" for k in range(40)), ENGLISH.upper(), f"{ENGLISH}\n"]


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = f"file://{tmp_path_factory.mktemp('tables')}"
    spark.createDataFrame([(3 * k, t, ("en", "de")[k % 2]) for k, t in enumerate(TEXTS)], "doc_id long, text string, lang string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("b", ENGLISH), ("a", " ".join(ENGLISH.split()[:11])), ("c", "dog")], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(3 * k, k % 2) for k in range(len(TEXTS))], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(k, None, t) for k, t in enumerate([None, "", "<p>ä</p>", "<p>ä</p>"])], "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


def by_id(df, key="doc_id"):
    rows = {r[key]: tuple(r)[1:] for r in df.collect()}
    assert df.columns[0] == key
    return rows


def test_benchmark_passages(spark, folder):
    found = by_id(queries.run_find_benchmark_passages(spark, folder))
    for k, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        english = "quick" in words
        items = ["a", "b", "c"] if english else []
        hit = len(ENGLISH.split()) if english else 0
        assert found[3 * k] == (len(words), hit, len(items), sha(",".join(items)), english)


def test_token_jobs(spark, folder):
    vocabulary = os.environ["TOKENIZER_DIR"]
    with open(f"{vocabulary}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file.read().splitlines())}
    whole = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    words, start = Tokenizer.from_file(f"{vocabulary}/word_bpe_49k.json"), 0
    encoded, stored = by_id(queries.run_byte_tokens(spark, folder)), by_id(queries.run_token_files(spark, folder))
    for k, text in enumerate(TEXTS):
        ids = whole.encode_ordinary(text or "")
        assert encoded[3 * k] == (len(ids), sha(",".join(map(str, ids))), sha(text or ""))
        ids = [*words.encode(text or "", add_special_tokens=False).ids, 2]
        assert stored[3 * k] == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)


def test_copies_and_repeats(spark, folder):
    similar, copies, cut = by_id(queries.run_similar_documents(spark, folder)), by_id(queries.run_exact_copies(spark, folder)), by_id(queries.run_repeated_text(spark, folder))
    seen = set()
    for k, text in enumerate(TEXTS):
        words = (text or "").lower().split()
        assert similar[3 * k][0] == len({tuple(words[i : i + 4]) for i in range(len(words) - 3)})
        assert copies[3 * k] == (0 if k < 2 else 3 * k, 2 if k < 2 else 1, k != 1, sha("".join((text or "").split())))
        data = (text or "").encode()
        gone = {b for i in range(len(data) - 49) if data[i : i + 50] in seen for b in range(i, i + 50)}
        seen |= {data[i : i + 50] for i in range(len(data) - 49)}
        spans = sum(b - 1 not in gone for b in gone)
        assert cut[3 * k] == (len(data), len(gone), spans, sha(bytes(c for b, c in enumerate(data) if b not in gone)))
    assert similar[3 * (len(TEXTS) - 1)][1] == similar[3 * (len(TEXTS) - 2)][1]


def test_page_archive(spark, folder):
    found = by_id(queries.run_page_archive(spark, folder), "page_id")
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    page = "<p>ä</p>".encode()
    assert found == {
        0: (0, digest(b""), "response", None), 1: (0, digest(b""), "revisit", 0),
        2: (len(page), digest(page), "response", None), 3: (len(page), digest(page), "revisit", 2),
    }


def test_classifiers_hold_out_their_part(spark, folder):
    toxic, languages = by_id(queries.run_toxicity(spark, folder)), by_id(queries.run_languages(spark, folder))
    for k, text in enumerate(TEXTS):
        part = zlib.crc32(str(3 * k).encode())
        held_out, score, predicted = toxic[3 * k][:3]
        assert held_out == (part % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.5)
        held_out, language, score = languages[3 * k]
        assert held_out == (part % 4 == 2) and 0 <= score <= 1
        assert language == ("und" if not text else "de" if "fuchs" in text else "en")
