"""Text operators against brute force on rows made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from ludorank.llm import decontamination, jaccard_join, language_id, line_chunks, repeated_text, toxicity
from ludorank.llm.fm_index import FMIndex, suffix_order

ODD = [None, "", " \n\t", "\n\n", "é", "word", "x" * 5000, "...", "a b " * 3000]


def frame(spark, texts, partitions=3):
    """Documents with ids from 0, spread out, and a column that operators do not know."""
    rows = [(k, t, "kept") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, items string").repartition(partitions)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("n, symbols", [(1, 1), (50, 2), (2000, 1), (3000, 40)])
def test_index_finds_every_occurrence(n, symbols):
    rng = np.random.default_rng(n)
    text = rng.integers(1, symbols + 1, n)
    ended = [*text.tolist(), 0]
    assert suffix_order(np.array(ended)).tolist() == sorted(range(n + 1), key=lambda i: ended[i:])
    index, phrases = FMIndex(text), rng.integers(1, symbols + 2, (30, 3))
    for phrase, low, high in zip(phrases, *index.search(phrases), strict=True):
        assert sorted(index.locate(np.arange(low, high))) == [i for i in range(n - 2) if (text[i : i + 3] == phrase).all()]


def test_phrases_of_tests_are_found_and_cut(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choice("the a Of in blue red house tree".split()) + rng.choice(["", "", ",", "7"]) for _ in range(n))
    tests = [prose(25), prose(10), "Short one", None, "", prose(12)]
    texts = [*ODD, *(f"{prose(9)}\n{rng.choice(tests[:3])} {prose(9)}" for _ in range(40)), tests[1], tests[1]]
    items = spark.createDataFrame([(k, t) for k, t in enumerate(tests)], "item_id long, text string")
    docs = frame(spark, texts)
    spans = decontamination.find_phrases(docs, items)
    found = {r["doc_id"]: r for r in spans.collect()}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    for k, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for name, test in enumerate(tests):
            whole = words(test)
            size = min(10, len(whole))
            for start in range(len(whole) - size + 1 if size else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == whole[start : start + size]:
                        hit.update(range(at, at + size))
                        names.add(str(name))
        assert found[k]["n_words"] == len(own)
        assert {w for s in found[k]["spans"] for w in range(s["start"], s["end"])} == hit
        assert found[k]["items"] == sorted(names)
    cut = decontamination.cut_phrases(docs, items)
    assert cut.columns == docs.columns
    assert decontamination.find_phrases(cut, items).where("size(spans) > 0").count() == 0
    left = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert all(left[k] == t for k, t in enumerate(texts) if not found[k]["spans"])
    assert len(texts) - 1 not in left


def test_several_searches_give_the_result_of_one(spark, monkeypatch):
    tests = [" ".join(f"w{k * 7 + j}" for j in range(14)) for k in range(6)]
    items = spark.createDataFrame([(k, t) for k, t in enumerate(tests)], "item_id long, text string")
    docs = frame(spark, [f"{tests[k % 6]} {tests[(k + 1) % 6]}" for k in range(9)])
    whole = sorted(decontamination.find_phrases(docs, items).collect())
    mixed = docs.union(spark.createDataFrame([(k, f"before {tests[0]} after", "kept") for k in (None, None, 0, 0)], docs.schema))
    left = sorted(decontamination.cut_phrases(mixed, items).collect(), key=str)
    assert [r["text"] for r in left] == ["before  after"] * 4
    monkeypatch.setattr(decontamination, "PHRASE_BYTES", 150)
    assert sorted(decontamination.find_phrases(docs, items).collect()) == whole
    assert sorted(decontamination.cut_phrases(mixed, items).collect(), key=str) == left


def components(texts, size, percent):
    """Every pair compared."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_long_texts_with_a_few_common_phrases_are_not_compared_as_one_group(spark, monkeypatch):
    rng = random.Random(8)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    phrases = {(i, i + k): prose(16) for i in range(60) for k in range(1, 5)}
    texts = [" ".join([prose(180), *(p for pair, p in phrases.items() if i in pair)]) for i in range(60)]
    texts.append(texts[7] + " end")
    compared, verify = [], jaccard_join._verify

    def watch(docs, members, *rest):
        compared.extend(members.groupBy("component").count().collect())
        return verify(docs, members, *rest)

    monkeypatch.setattr(jaccard_join, "_verify", watch)
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 3000)
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.link_similar(frame(spark, texts), shingle_words=4, similarity=85).collect()}
    assert found == {k: k if k < 60 else 7 for k in range(61)}
    assert max(r["count"] for r in compared) < 10


@pytest.mark.parametrize("part", [jaccard_join.PART_SHINGLES, 60])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", part)
    rng = random.Random(4)
    texts = list(ODD)
    for _ in range(25):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 5, 8, 9, 12, 20, 24, 30, 60, 90]))]
        for _ in range(9):
            words = list(base)
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.randrange(len(words) + 1)
                words[at : at + rng.choice([0, 1])] = [f"w{rng.randrange(300)}"]
            texts.append(" ".join(words).title())
    found = jaccard_join.link_similar(frame(spark, texts), shingle_words=4, similarity=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components(texts, 4, 85)


@pytest.mark.parametrize("partitions", [1, 4])
def test_passages_with_equal_digests_stay_unless_their_bytes_are_equal(spark, monkeypatch, partitions):
    passage = lambda letter: "\n".join(f"{letter}{k} " * 20 for k in range(10, 14))
    texts = [passage("a"), passage("b"), passage("a") + "\nown end"]
    monkeypatch.setattr(line_chunks, "sha256", lambda part: hashlib.sha256(bytes(part).translate(None, b"ab")))
    kept = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeats(frame(spark, texts, partitions)).collect()}
    assert kept == {0: texts[0], 1: texts[1], 2: "own end"}


def without_repeated_passages(texts):
    """Every stretch of lines with just over 50 words compared, in the order of the texts."""
    seen, kept = set(), []
    for text in texts:
        lines = [(m.start(), m.end()) for m in re.finditer(r"[^\n]+", text or "")]
        words = [len(text[a:b].split()) for a, b in lines]
        enough = [(i, j) for i in range(len(lines)) for j in range(i, len(lines)) if sum(words[i : j + 1]) > 50]
        shortest = {(i, j) for i, j in enough if (i, j - 1) not in enough or (i + 1, j) not in enough}
        gone = set()
        for i, j in sorted(shortest):
            passage = text[lines[i][0] : lines[j][1]]
            if passage in seen:
                gone.update(range(lines[i][0], lines[j + 1][0] if j + 1 < len(lines) else len(text)))
            seen.add(passage)
        kept.append(None if text is None else "".join(c for k, c in enumerate(text) if k not in gone))
    return kept


def test_repeated_passages_keep_the_first(spark):
    rng = random.Random(5)
    line = lambda words: " ".join(f"é{rng.randrange(10**6)}" for _ in range(words))
    passages = ["\n".join(line(60 // n + 1) for _ in range(n)) for n in [1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 60]]
    own = lambda: "\n".join(line(rng.randrange(1, 60)) for _ in range(rng.randrange(1, 6)))
    texts = [*ODD, *("\n".join([own(), passages[k % 11], own(), passages[k * 7 % 11], own()]) for k in range(44)), passages[0], passages[4] + "\n\n"]
    found = {r["doc_id"]: r for r in line_chunks.remove_repeats(frame(spark, texts)).collect()}
    for k, kept in enumerate(without_repeated_passages(texts)):
        assert found[k]["text"] == kept
        assert found[k]["removed_bytes"] == len((texts[k] or "").encode()) - len((kept or "").encode())
    assert all(sum(p in (r["text"] or "") for r in found.values()) == 1 for p in passages)


def test_chunks_of_short_lines_are_removed_and_fragments_stay(spark):
    rng = random.Random(15)
    line = lambda: f"{rng.randrange(10**9)} item"
    menu = [line() for _ in range(20)]  # 40 words: only its chunks can be found
    texts = ["\n".join([line(), *menu, line()]) for _ in range(5)] + ["\n".join([line(), *menu[k : k + 2], line()]) for k in range(19)]
    found = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeats(frame(spark, texts)).collect()}
    assert found[0] == texts[0]
    for k in range(1, 5):
        left = found[k].split("\n")
        assert left[0] == texts[k].split("\n")[0] and left[-1] == texts[k].split("\n")[-1]
        assert len(left) <= 2 + 10
    assert [found[k] for k in range(5, len(texts))] == texts[5:]


def test_repeated_rows_keep_their_text_once(spark):
    passage = "\n".join(f"line {k} of a passage that two documents have in common, with thirteen words" for k in range(4))
    text, other = f"{passage}\na last line", f"a title\n{passage}"
    rows = [(1, text), (1, text), (2, other), (2, other), (1, "another text\nof the same id"), (None, "no id\nat all"), (None, "no id\nat all"), (3, None), (3, None)]
    for partitions in (1, 9):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
        found = [tuple(r) for r in line_chunks.remove_repeats(docs).select("doc_id", "text").collect()]
        assert sorted(found, key=str) == sorted([(1, text), (2, "a title\n"), rows[4], rows[5], rows[7]], key=str)


def test_repeated_text_equals_every_string_compared(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 5000)
    rng = random.Random(3)
    pool = ["".join(rng.choice("abcde ") for _ in range(rng.choice([49, 50, 51, 60, 80, 200]))) for _ in range(20)]
    piece = lambda: rng.choice([rng.choice(pool)[rng.randrange(5) :], "".join(rng.choice("xyz é") for _ in range(rng.randrange(30)))])
    texts = [*ODD, *("".join(piece() for _ in range(rng.randrange(5))) for _ in range(200)), *("a" * (40 + 5 * k) for k in range(8))]
    found = {r["doc_id"]: r for r in repeated_text.remove_repeated_text(frame(spark, texts)).collect()}
    first = {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], k) < k:
                gone[at : at + 50] = True
        spans = np.count_nonzero(gone[:-1] & ~np.concatenate([[False], gone[:-2]])) if len(data) else 0
        assert tuple(found[k])[1:4] == (len(data), gone.sum(), spans)
        assert bytes(found[k]["kept"]) == bytes(b for b, g in zip(data, gone, strict=False) if not g)


def test_languages_of_held_out_text(spark):
    words = {"aa": "kato milu sena pori", "bb": "xeth wrox yagg quez"}  # two made-up languages
    rng = random.Random(6)
    rows = [(k, " ".join("".join(rng.choice(words[lang].split()) for _ in range(2)) for _ in range(30)), lang) for k in range(80) for lang in [("aa", "bb")[k % 2]]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(labelled.where("doc_id < 40"))
    found = {r["doc_id"]: r["language"] for r in language_id.identify(labelled, model).collect()}
    assert found == {k: lang for k, _, lang in rows}
    odd = frame(spark, ODD)
    assert [r["language"] == "und" for r in language_id.identify(odd, model).orderBy("doc_id").collect()] == [not any(map(str.isalpha, t or "")) for t in ODD]
    assert language_id.keep_determined(odd, model).columns == odd.columns
    und = {r["doc_id"] for r in language_id.identify(odd, model).where("language = 'und'").collect()}
    assert {r["doc_id"] for r in language_id.keep_determined(odd, model).collect()} == set(range(len(ODD))) - und
    nothing = language_id.fit(labelled.limit(0))
    assert {r["language"] for r in language_id.identify(labelled, nothing).collect()} == {"und"}


def test_kept_documents_are_those_identified(spark, monkeypatch):
    labelled = spark.createDataFrame([(0, "kato milu", "aa"), (1, "xeth wrox", "bb")], "doc_id long, text string, lang string")
    model = language_id.fit(labelled)
    # A parse that finds no language for any text: what is kept must follow it.
    monkeypatch.setattr(language_id, "_classify", lambda m, texts: (np.full(len(texts), len(m.languages)), np.zeros(len(texts)), np.zeros(len(texts))))
    assert language_id.keep_determined(labelled, model).count() == 0


def test_toxicity_learns_signal_words(spark):
    rng = random.Random(7)
    rows = []
    for k in range(1500):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 60))]
        if k % 5 == 0:  # made-up insults
            words[rng.randrange(len(words))] = rng.choice(["grumf", "snorb"])
        rows.append((k, " ".join(words), "aa", int(k % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 1000"))
    found = {r["doc_id"]: r["score"] >= 0.5 for r in toxicity.score(docs, model).collect()}
    assert sum(found[k] == bool(t) for k, _, _, t in rows[1000:]) >= 480
    odd = spark.createDataFrame([(k, t, None) for k, t in enumerate(ODD)], "doc_id long, text string, lang string")
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(odd, model).collect())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    tests = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_phrases(docs, tests).count() == 0
    assert jaccard_join.link_similar(docs).count() == 0
    assert line_chunks.remove_repeats(docs).count() == 0
    assert repeated_text.remove_repeated_text(docs).count() == 0
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).count() == 0
