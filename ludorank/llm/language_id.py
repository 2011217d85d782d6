"""Language identification by cross-parsing entropy.

For each language a suffix automaton recognises every substring of a sample of
its labelled text.  A text is parsed against it greedily: each phrase is the
longest match from where the last one ended.  Text in the automaton's language
needs few, long phrases.  Phrase counts are divided by the count that held-back
text of the language itself needs, and the language with the fewest normalised
phrases wins.

Parsing runs on all bytes of all texts.  Texts are cut into pieces that advance
through the automaton side by side, one NumPy step per byte position.

A text that is null or has no letter gets the language ``und`` and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludorank.llm.buffers import LOWER, releasing, row_blocks, text_bytes

UNDETERMINED = "und"
#: Distinct texts per language, and characters of each, that a model is learned from.
SAMPLE_ROWS = 200
SAMPLE_CHARACTERS = 400
#: Text parsed at once; parsing takes some twenty times as much memory.
PARSED_BYTES = 1 << 20
_BREAK = np.int32(1 << 30)
_PIECE = 512
_SAMPLE_PARTS = 16
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Per language a parsing table and the phrases per byte of its own text."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol; 0 stands for anything that is not part of a word
    width: int
    tables: list[np.ndarray]
    phrase_rates: np.ndarray


def _symbols(texts: list[bytes]) -> np.ndarray:
    """Number the word bytes that occur in the samples; the rest share symbol 0 or the last one."""
    seen = np.zeros(256, bool)
    for text in texts:
        seen[LOWER[np.frombuffer(text, np.uint8)]] = True
    word = np.zeros(256, bool)
    word[0x61:0x7B] = word[0x80:] = True
    table = np.zeros(256, np.int32)
    known = np.flatnonzero(seen & word)
    table[known] = np.arange(1, len(known) + 1)
    table[word & ~seen] = len(known) + 1
    return table[LOWER]


def _word_symbols(data: np.ndarray, offsets: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the texts with every run of other bytes reduced to one gap."""
    coded = symbols[data]
    keep = coded > 0
    keep[1:] |= coded[:-1] > 0
    ends = np.concatenate([[0], np.cumsum(keep)])
    return coded[keep], ends[offsets]


def _automaton(text: np.ndarray, width: int) -> np.ndarray:
    """Parsing table of the text's suffix automaton.

    Entry ``state * width + symbol`` is the next state's row start.  Where no
    substring continues with the symbol, it is the state after the symbol alone,
    marked as a phrase break.
    """
    links, lengths, edges = [-1], [0], [{}]
    last = 0
    for symbol in text.tolist():
        state, p = len(edges), last
        links.append(0)
        lengths.append(lengths[last] + 1)
        edges.append({})
        while p >= 0 and symbol not in edges[p]:
            edges[p][symbol] = state
            p = links[p]
        if p >= 0:
            q = edges[p][symbol]
            if lengths[q] == lengths[p] + 1:
                links[state] = q
            else:
                copy = len(edges)
                links.append(links[q])
                lengths.append(lengths[p] + 1)
                edges.append(dict(edges[q]))
                while p >= 0 and edges[p].get(symbol) == q:
                    edges[p][symbol] = copy
                    p = links[p]
                links[q] = links[state] = copy
        last = state
    root = np.full(width, _BREAK, np.int32)
    for symbol, target in edges[0].items():
        root[symbol] = _BREAK | np.int32(target * width)
    table = np.tile(root, (len(edges), 1))
    for state, out in enumerate(edges):
        for symbol, target in out.items():
            table[state, symbol] = target * width
    return table.ravel()


def count_phrases(coded: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases that each row needs; long rows are parsed in pieces of a fixed length."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // _PIECE)
    row = np.repeat(np.arange(len(sizes)), pieces)
    within = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = offsets[row] + within * _PIECE
    length = np.minimum(_PIECE, offsets[row + 1] - start)
    order = np.argsort(-length, kind="stable")
    start, length, row = start[order], length[order], row[order]
    state = np.zeros(len(row), np.int32)
    count = np.ones(len(row), np.int32)
    alive = np.searchsorted(-length, -np.arange(_PIECE), "left")
    for step in range(int(length[0]) if len(length) else 0):
        n = alive[step]
        following = table[state[:n] + coded[start[:n] + step]]
        count[:n] += following >> 30
        state[:n] = following & (_BREAK - 1)
    return np.bincount(row, count, len(sizes))


def _sample(labelled: DataFrame, language_column: str, text_column: str, rows: int, characters: int) -> dict[str, list[bytes]]:
    """Beginnings of up to ``rows`` distinct texts per language: those with the smallest hashes."""
    language, place = F.col(language_column).alias("language"), F.xxhash64(text_column).alias("place")
    lettered = labelled.where(F.col(language_column).isNotNull() & F.col(text_column).rlike(_LETTER))
    smallest = Window.partitionBy("language").orderBy("place")
    # The smallest of each part first, so that no task ranks all texts of a language.
    smallest_of_part = Window.partitionBy("language", F.pmod("place", F.lit(_SAMPLE_PARTS))).orderBy("place")
    limits = (
        lettered.select(language, place).distinct()
        .withColumn("position", F.row_number().over(smallest_of_part)).where(F.col("position") <= rows)
        .withColumn("position", F.row_number().over(smallest)).where(F.col("position") <= rows)
        .groupBy("language").agg(F.max("place").alias("limit")).collect()
    )
    if not limits:
        return {}
    wanted = F.lit(False)
    for r in limits:
        wanted |= (F.col(language_column) == r["language"]) & (F.xxhash64(text_column) <= r["limit"])
    words = F.substring(F.regexp_replace(F.substring(text_column, 1, 4 * characters), r"[^\p{L}]+", " "), 1, characters)
    found = lettered.where(wanted).select(language, place, words.alias("text")).groupBy("language", "place").agg(F.max("text").alias("text"))
    samples: dict[str, list[bytes]] = {}
    for r in sorted(found.collect(), key=lambda r: (r["language"], r["place"])):
        samples.setdefault(r["language"], []).append(r["text"].encode())
    return samples


def fit(labelled: DataFrame, *, text_column: str = "text", language_column: str = "lang", sample_rows: int = SAMPLE_ROWS, sample_characters: int = SAMPLE_CHARACTERS) -> LanguageModel:
    """Learn the languages of the labelled texts from a bounded sample of each.

    Rows without a label or without letters teach nothing.  The sample does not
    depend on the order of the rows.
    """
    samples = _sample(labelled, language_column, text_column, sample_rows, sample_characters)
    languages = sorted(samples)
    symbols = _symbols([t for texts in samples.values() for t in texts])
    width = int(symbols.max()) + 1
    tables, rates = [], []
    for language in languages:
        texts = samples[language]
        learn, held = (texts[::2], texts[1::2]) if len(texts) > 1 else (texts, texts)
        coded, _ = _join_coded(learn, symbols)
        tables.append(_automaton(coded, width))
        coded, ends = _join_coded(held, symbols)
        rates.append(count_phrases(coded, ends, tables[-1])[0] / max(1, len(coded)))
    return LanguageModel(languages, symbols, width, tables, np.array(rates))


def _join_coded(texts: list[bytes], symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    joined = np.frombuffer(b" ".join(texts), np.uint8)
    return _word_symbols(joined, np.array([0, len(joined)]), symbols)


def _has_letter(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ascii_letters = np.concatenate([[0], np.cumsum((LOWER[data] >= 0x61) & (LOWER[data] <= 0x7A))])
    found = np.diff(ascii_letters[offsets]) > 0
    for row in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[row] = any(map(str.isalpha, texts[int(row)].as_py()))
    return found


def _classify(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's place in the languages, or their number if undetermined, confidence and strangeness."""
    data, offsets = text_bytes(texts)
    known = _has_letter(texts, data, offsets) & bool(model.languages)
    coded, ends = _word_symbols(data, offsets, model.symbols)
    best, score, strange = np.full(len(texts), len(model.languages)), np.zeros(len(texts)), np.full(len(texts), np.nan)
    if known.any():
        needed = np.stack([count_phrases(coded, ends, t) / r for t, r in zip(model.tables, model.phrase_rates, strict=True)])
        least = np.sort(needed, axis=0)
        second = least[1] if len(model.languages) > 1 else np.full(len(texts), np.inf)
        best = np.where(known, needed.argmin(axis=0), best)
        with np.errstate(all="ignore"):
            score = np.where(known, 1 / (1 + least[0] / second), 0.0)
            strange = np.where(known, least[0] / np.diff(ends), np.nan)
    return best, score, strange


def identify(docs: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``language``, ``confidence`` and ``strangeness``.

    ``confidence`` is 0.5 when two languages need equally few normalised phrases
    (the first by name wins) and nears 1 as the second needs more.
    ``strangeness`` is the winner's normalised phrase count per byte: about 1 for
    text of that language, higher for text unlike any learned language, null
    without a language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # plain values: executors need no installed package
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("language", T.StringType()),
        T.StructField("confidence", T.DoubleType()), T.StructField("strangeness", T.DoubleType()),
    ])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = LanguageModel(**shared.value)
        names = np.array([*m.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for block in row_blocks(batch, text_column, PARSED_BYTES):
                best, score, strange = _classify(m, block.column(text_column))
                yield pa.record_batch([block.column(id_column), pa.array(names[best], pa.string()), pa.array(score), pa.array(strange, from_pandas=True)], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(releasing(tasks), schema)


def keep_determined(docs: DataFrame, model: LanguageModel, *, text_column: str = "text") -> DataFrame:
    """The documents, unchanged, without those whose language is ``und``.

    A model without languages says that of every text; then only those without a letter go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = LanguageModel(**shared.value)
        for batch in batches:
            for block in row_blocks(batch, text_column, PARSED_BYTES):
                texts = block.column(text_column)
                keep = _classify(m, texts)[0] < len(m.languages) if m.languages else _has_letter(texts, *text_bytes(texts))
                yield block.filter(pa.array(keep))

    return docs.mapInArrow(releasing(tasks), docs.schema)
