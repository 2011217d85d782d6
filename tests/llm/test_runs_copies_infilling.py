"""Periodic runs, exact copies and fill-in-the-middle against plain Python on made-up rows."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludorank.llm import exact_copies, infilling, periodic_runs, queries

ODD = [None, "", " \n\t", "é", "word", "x" * 5000, "a b " * 3000, "a " * 4097, "  \xa0", "<P> left", "ends in white space \n"]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)


def literal_runs(words, least=12):
    """Every maximal stretch of each period, without those of a multiple of a smaller one."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def run_like_words(rng, letters):
    words = []
    while len(words) < 150:
        part = [rng.choice(letters) for _ in range(rng.randint(1, 25))]
        words += part * rng.choice([1, 1, 2, 3, 9]) + part[: rng.randrange(len(part))]
    return words


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgh", "abcdefghijklmnopqrstuvwxyz"])
@pytest.mark.parametrize("least", [2, 12, 13])
def test_runs_equal_those_of_a_literal_search(letters, least, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_PAIRS_AT_ONCE", 50)
    rng = random.Random(len(letters) + least)
    rows = [run_like_words(rng, letters) for _ in range(40)] + [[], ["a"], list("a" * 12), list("a" * 11)]
    bounds = np.cumsum([0, *map(len, rows)])
    codes = np.array([ord(w) for row in rows for w in row])
    start, end, period = periodic_runs.find_runs(codes, bounds, least)
    for row, low, high in zip(rows, bounds[:-1], bounds[1:], strict=True):
        here = (start >= low) & (start < high)
        assert list(zip(start[here] - low, (end - start)[here], period[here], strict=True)) == literal_runs(row, least)


def test_runs_are_summarized_and_collapsed(spark):
    rng = random.Random(3)
    texts = [*ODD, *("\n".join(run_like_words(rng, ["one", "two", "é", "4"])) + rng.choice(["", " "]) for _ in range(60))]
    docs = frame(spark, [*enumerate_rows(texts), (None, "b " * 20, None)])
    found = {r["doc_id"]: r for r in queries.summarize_runs(docs).collect()}
    assert len(found) == len(texts) + 1 and found[None]["n_runs"] == 1
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 6000, 2)] if text == "a b " * 3000 else [(0, 4097, 1)] if text == "a " * 4097 else literal_runs(words)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        top = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        expected = [
            k, len(runs), *(top or [None] * 3), 1000 * top[1] // top[2] if top else None,
            sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
            sha256(" ".join(w for i, w in enumerate(words) if i not in again).encode()).hexdigest(),
        ]
        assert list(found[k]) == expected


def enumerate_rows(texts):
    return [(k, text, "extra") for k, text in enumerate(texts)]


@pytest.mark.parametrize("frequent", [1, 10_000])
def test_copies_are_reduced_to_the_longest(spark, monkeypatch, frequent):
    monkeypatch.setattr(exact_copies, "MOST_FREQUENT", frequent)
    rng = random.Random(5)
    texts = [*ODD, *("".join(w + rng.choice([" ", "\n", "  "]) for w in rng.choice(["a b c", "one two", "é è"]).split()) for _ in range(200))]
    rows = enumerate_rows(texts)
    rows += [rows[-1], rows[-1], (None, "a b c", None), (None, None, None), (None, "alone", None), (None, "alone", None)]
    docs = frame(spark, rows)
    groups = {}
    for row in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", row[1] or ""), []).append(row)
    stays = {key: min(group, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0)) for key, group in groups.items()}
    marked = exact_copies.mark_copies(docs).select("doc_id", "keep_id", "group_size", F.lower(F.hex("digest")), "kept").collect()
    expected = [(r[0], stays[key][0], len(group), sha256(key.encode()).hexdigest()) for key, group in groups.items() for r in group]
    assert sorted(map(repr, (tuple(r)[:4] for r in marked))) == sorted(map(repr, expected))
    kept = [r for r in marked if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)
    left = exact_copies.remove_copies(docs)
    assert left.columns == docs.columns
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, stays.values()))


def test_copies_stay_in_the_engine(spark, capsys):
    exact_copies.mark_copies(frame(spark, enumerate_rows(ODD))).explain()
    assert not re.search("Python|Arrow|Pandas|ExternalRDD", capsys.readouterr().out)


def literal_infilling(name, text, seed=42):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = sha256(f"{seed}:{name}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_rearranged_and_restored(spark):
    rng = random.Random(8)
    prose = lambda: "".join(rng.choice(["the", "é", "<", ">", "<S", "P>", " ", "\n", "\t ", "💡"]) for _ in range(rng.randrange(40)))
    texts = [*ODD, *(prose() for _ in range(300))] + ODD
    arranged = infilling.rearrange(frame(spark, enumerate_rows(texts)), seed=42)
    restored = infilling.restore(arranged.withColumn("copy", F.col("output")))
    forms = set()
    for r in restored.collect():
        text = texts[r["doc_id"]]
        expected = literal_infilling(r["doc_id"], text)
        assert (r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["copy"]) == expected
        assert r["restored"] == (text or "")
        assert r["output_sha256"] == sha256(r["copy"].encode()).hexdigest() and r["restored_sha256"] == sha256((text or "").encode()).hexdigest()
        forms.add(r["form"])
    assert forms == {"plain", "psm", "spm"}


def test_pieces_are_cut_and_permuted_back():
    pieces = infilling.cut([(0, 0, 4), (0, 6, 9)], 0, 4, 5)
    assert [p for p in pieces if p[1] < p[2]] == [(0, 0, 4), (0, 6, 7), (0, 7, 9)]
    thirds = infilling.cut([(0, 0, 9)], 2, 5)
    for form in infilling.ARRANGEMENTS:
        assert infilling.disarrange(infilling.arrange(thirds, form), form) == thirds


def test_empty_tables(spark):
    none = frame(spark, [(1, "text", None)]).where("doc_id > 1")
    assert queries.summarize_runs(none).count() == exact_copies.mark_copies(none).count() == exact_copies.remove_copies(none).count() == 0
    assert infilling.restore(infilling.rearrange(none, seed=1)).count() == 0
