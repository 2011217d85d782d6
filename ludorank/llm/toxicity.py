"""Toxicity scores from a small convolutional text classifier, trained with NumPy.

Words are hashed to rows of an embedding table.  Filters over one, two and three
neighbouring words slide along the whole text, the strongest response of each is
kept, and a logistic layer turns these into a score.  The classifier learns from
a bounded sample of labelled documents on the driver; Spark tasks then score all
documents.

Part of the sample is held back.  It sets the scale, so that 0.5 is the best
general threshold, and a threshold for each language that has enough toxic
examples there.

Null and empty texts have a score as well: that of a text without any sign.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludorank.llm.buffers import LOWER, NOT_ALPHANUMERIC, row_blocks, span_hashes, text_bytes, word_spans

#: Labelled documents that are learned from, and the longest text (in bytes) among them.
SAMPLE_ROWS = 20_000
SAMPLE_TEXT_BYTES = 20_000
WORD_BITS = 17
WIDTHS = (1, 2, 3)
_SIZE, _FILTERS, _EPOCHS, _BATCH, _RATE = 8, 8, 6, 64, 0.05
_PAD = 1 << WORD_BITS
_LEAST_EXAMPLES = 25


@dataclass
class ToxicityModel:
    words: np.ndarray  # one row per hash, then a row of zeros that parts documents
    filters: list[np.ndarray]  # by width: (width, word size, filters)
    offsets: np.ndarray
    weights: np.ndarray
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word rows of all texts in turn, each text followed by padding, and where each text begins."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, NOT_ALPHANUMERIC)
    rows = (span_hashes(data, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int32)
    gap = len(WIDTHS)
    out = np.full(len(rows) + gap * len(column), _PAD, np.int32)
    out[np.arange(len(rows)) + gap * np.repeat(np.arange(len(column)), np.diff(bounds))] = rows
    return out, bounds + gap * np.arange(len(column) + 1)


def _responses(model: ToxicityModel, rows: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """By width, every filter's response at every word."""
    words = model.words[rows]
    found = []
    for filters in model.filters:
        total = words @ filters[0]
        for k in range(1, len(filters)):
            total[:-k] += words[k:] @ filters[k]
        for k in range(1, len(WIDTHS)):  # windows that would reach into the next text
            total[bounds[1:] - k] = -np.inf
        found.append(total)
    return found


def score_texts(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    rows, bounds = hashed_words(column)
    if not len(column):
        return np.zeros(0)
    strongest = np.concatenate([np.maximum.reduceat(r, bounds[:-1], axis=0) for r in _responses(model, rows, bounds)], axis=1)
    signal = np.maximum(strongest + model.offsets, 0) @ model.weights[:-1] + model.weights[-1]
    return 1 / (1 + np.exp(-np.clip(signal.astype(np.float64) - model.shift, -30, 30)))


def train(texts: pa.Array, labels: np.ndarray, seed: int = 5) -> ToxicityModel:
    """Fit the classifier with AdaGrad; only the windows that win the pooling are updated."""
    rng = np.random.default_rng(seed)
    n = len(WIDTHS) * _FILTERS
    model = ToxicityModel(
        rng.normal(0, 0.1, (_PAD + 1, _SIZE)).astype(np.float32),
        [rng.normal(0, (w * _SIZE) ** -0.5, (w, _SIZE, _FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(n, np.float32), np.append(rng.normal(0, 0.3, n), np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3))).astype(np.float32),
    )
    model.words[_PAD] = 0
    rows, bounds = hashed_words(texts)
    squares = [np.full_like(p, 0.01) for p in (model.words, *model.filters, model.offsets, model.weights)]

    def update(parameter: np.ndarray, square: np.ndarray, gradient: np.ndarray) -> None:
        square += gradient**2
        parameter -= _RATE * gradient / np.sqrt(square)

    for _ in range(_EPOCHS):
        order = rng.permutation(len(labels))
        for low in range(0, len(order), _BATCH):
            batch = order[low : low + _BATCH]
            sizes = bounds[batch + 1] - bounds[batch]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            own = rows[np.repeat(bounds[batch] - ends[:-1], sizes) + np.arange(ends[-1])]
            responses = _responses(model, own, ends)
            at = [np.stack([r[a:b].argmax(axis=0) + a for a, b in zip(ends[:-1], ends[1:], strict=True)]) for r in responses]
            strongest = np.concatenate([np.take_along_axis(r, p, axis=0) for r, p in zip(responses, at, strict=True)], axis=1) + model.offsets
            hidden = np.maximum(strongest, 0)
            error = 1 / (1 + np.exp(-np.clip(hidden @ model.weights[:-1] + model.weights[-1], -30, 30))) - labels[batch]
            back = (error[:, None] * model.weights[:-1] * (strongest > 0)).astype(np.float32)
            update(model.weights, squares[-1], np.append(error @ hidden, error.sum()).astype(np.float32))
            update(model.offsets, squares[-2], back.sum(axis=0))
            touched, changes = [], []
            for j, (width, positions) in enumerate(zip(WIDTHS, at, strict=True)):
                part = back[:, j * _FILTERS : (j + 1) * _FILTERS]
                gradient = np.zeros_like(model.filters[j])
                for k in range(width):
                    used = own[positions + k]
                    gradient[k] = np.einsum("bfs,bf->sf", model.words[used], part)
                    touched.append(used.ravel())
                    changes.append((part[:, :, None] * model.filters[j][k].T).reshape(-1, _SIZE))
                update(model.filters[j], squares[1 + j], gradient)
            which, place = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(which), _SIZE), np.float32)
            np.add.at(total, place, np.concatenate(changes))
            total[which == _PAD] = 0
            square = squares[0][which] + total**2
            squares[0][which] = square
            model.words[which] -= _RATE * total / np.sqrt(square)
    return model


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score with the best F1 above it, half-way to the next lower one."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    best = int(np.argmax(f1))
    lower = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((scores[order[best]] + lower) / 2)


def fit(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", language_column: str | None = "lang", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the documents that have a label of 0 or 1.

    Without examples of both kinds every score is the share of toxic labels.
    """
    chosen = labels.where(F.col(label_column).isin(0, 1)).select(id_column, F.col(label_column).alias("label")).orderBy(F.xxhash64(id_column), id_column).limit(sample_rows)
    language = F.col(language_column) if language_column else F.lit(None).cast("string")
    texts = docs.select(id_column, F.col(text_column).alias("text"), language.alias("language")).where(F.coalesce(F.octet_length("text"), F.lit(0)) <= SAMPLE_TEXT_BYTES)
    sample = texts.join(chosen, id_column).select("text", "language", "label", F.xxhash64(id_column).alias("place")).toArrow().sort_by("place")
    truth = sample["label"].to_numpy().astype(np.float32)
    if not 0 < truth.sum() < len(truth):
        share = float(truth.mean()) if len(truth) else 0.0
        n = len(WIDTHS) * _FILTERS
        return ToxicityModel(np.zeros((_PAD + 1, _SIZE), np.float32), [np.zeros((w, _SIZE, _FILTERS), np.float32) for w in WIDTHS], np.zeros(n, np.float32), np.append(np.zeros(n), 30 * (2 * share - 1)).astype(np.float32))
    text = sample["text"].combine_chunks()
    held = np.arange(len(truth)) % 5 == 0
    model = train(text.filter(pa.array(~held)), truth[~held])
    if truth[held].sum():
        scores = np.concatenate([score_texts(model, text.filter(pa.array(held)).slice(k, 500)) for k in range(0, int(held.sum()), 500)])
        middle = np.clip(_best_threshold(scores, truth[held]), 0.02, 0.98)
        model.shift = float(np.log(middle / (1 - middle)))
        scores = 1 / (1 + np.exp(-(np.log(scores / (1 - scores)) - model.shift)))
        languages = np.array(sample["language"].to_pylist(), dtype=object)[held]
        for name in {x for x in languages if x is not None}:
            own = languages == name
            if truth[held][own].sum() >= _LEAST_EXAMPLES:
                model.thresholds[name] = _best_threshold(scores[own], truth[held][own])
    return model


def score(docs: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id", text_column: str = "text", language_column: str | None = "lang") -> DataFrame:
    """One row per document: id, ``score`` and ``flagged`` (by its language's threshold, else 0.5).

    The score depends on the text alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("score", T.DoubleType()), T.StructField("flagged", T.BooleanType())])
    language = F.col(language_column).cast("string") if language_column else F.lit(None).cast("string")

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = ToxicityModel(**shared.value)
        for batch in batches:
            for block in row_blocks(batch, "text", 1 << 20):
                scores = score_texts(m, block.column("text"))
                limits = np.array([m.thresholds.get(x, 0.5) for x in block.column("language").to_pylist()])
                yield pa.record_batch([block.column("id"), pa.array(scores), pa.array(scores >= limits)], names=schema.names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), language.alias("language"))
    return rows.mapInArrow(tasks, schema).withColumnRenamed("id", id_column)
