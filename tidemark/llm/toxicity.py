"""Toxicity by multiple-instance learning: labels of documents, scores of sentences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_columns import add_text_columns
from tidemark.llm.shingles import BYTE_VALUES, chunks, run_hashes

#: Hashed features; each word counts as a whole and by its first 4 and 5 bytes.
FEATURES = 2**18
PREFIXES = (4, 5)
SENTENCE_ENDS = b".!?\n"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = True
_ENDS = np.zeros(256, bool)
_ENDS[list(SENTENCE_ENDS)] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a sentence: a base and a weight for every feature of its words."""

    base: float
    weights: np.ndarray


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where every sentence starts, and for every word its sentence and its features."""
    opens = np.zeros(len(data) + 1, bool)
    opens[1:] = _ENDS[data]
    opens[offsets[:-1]] = True
    opens = opens[:-1]
    letter = _LETTER[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1] | opens[1:]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return np.flatnonzero(opens), starts, np.empty((0, len(PREFIXES) + 1), np.int64)
    places = np.arange(len(data))
    places -= np.maximum.accumulate(np.where(begins, places, 0))
    values = np.where(letter, BYTE_VALUES[data], np.uint64(0))
    hashes = [run_hashes(np.where(places < size, values, np.uint64(0)), starts) + np.uint64(size) for size in PREFIXES]
    features = np.stack([*hashes, run_hashes(values, starts)], 1) % np.uint64(FEATURES)
    return np.flatnonzero(opens), (np.cumsum(opens) - 1)[starts], features.astype(np.int64)


def train(examples: DataFrame, text: str = "text", toxic: str = "toxic", steps: int = 300) -> ToxicityModel:
    """Learn sentence weights from texts labelled 0 or 1 as a whole.

    All examples go to the driver: pass a sample of bounded size (see
    :func:`bounded_sample`). A document is toxic if at least one of its
    sentences is, so its probability is the noisy-or of its sentences'. Only
    features that are clearly more frequent in toxic documents can raise a
    sentence's odds; no feature lowers them. Rows without a label are left out;
    without toxic examples no text is toxic.
    """
    table = examples.select(F.col(text).alias("text"), F.col(toxic).cast("double").alias("toxic")).where("toxic is not null").toArrow()
    labels = table.column("toxic").to_numpy()
    nothing = ToxicityModel(-20.0, np.zeros(FEATURES, np.float32))
    if not labels.any():
        return nothing
    telling = _telling_features(table.column("text"), labels)
    number = np.cumsum(telling) - 1
    places, features, documents, plain = [], [], [], np.ones(len(labels))  # a text without bytes is one plain sentence
    used = 0
    for document, sentence, found in _runs(table.column("text")):
        word, kind = np.nonzero(telling[found])
        own, place = np.unique(sentence[word], return_inverse=True)
        places.append(place + used)
        features.append(number[found[word, kind]])
        documents.append(document[own])
        present, counts = np.unique(document, return_counts=True)
        plain[present] = counts
        used += len(own)
    place, feature, document_of = np.concatenate(places), np.concatenate(features), np.concatenate(documents)
    if used == 0:
        return nothing
    plain -= np.bincount(document_of, minlength=len(labels))

    weights, base = np.full(int(telling.sum()), 2.0), -8.0
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        odds = base + np.bincount(place, weights[feature], minlength=used)
        clean = np.bincount(document_of, -np.logaddexp(0, odds), minlength=len(labels)) - plain * np.logaddexp(0, base)
        pull = 1 - labels / np.maximum(-np.expm1(clean), 1e-9)
        by_sentence = pull[document_of] * np.exp(odds - np.logaddexp(0, odds))
        slopes = np.bincount(feature, by_sentence[place], minlength=len(weights)) + 0.02
        base_slope = by_sentence.sum() + (pull * plain).sum() * np.exp(base - np.logaddexp(0, base))
        gradient = np.append(slopes, base_slope) / len(labels)
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        move = 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        weights, base = np.maximum(weights - move[:-1], 0), min(base - move[-1], -1.0)
    table = np.zeros(FEATURES, np.float32)
    table[telling] = weights
    return ToxicityModel(float(base), table)


def _runs(texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: the document of every sentence, and the sentence and features of every word."""
    row = 0
    for part in texts.chunks:
        for _, data, offsets in chunks(part):
            starts, sentence, features = _sentences(data, offsets)
            yield np.searchsorted(offsets, starts, "right") - 1 + row, sentence, features
            row += len(offsets) - 1


def _telling_features(texts: pa.ChunkedArray, labels: np.ndarray) -> np.ndarray:
    """Features in at least 3 toxic documents and at a rate far above that in the others."""
    inside, outside = np.zeros(FEATURES), np.zeros(FEATURES)
    for document, sentence, features in _runs(texts):
        pairs = np.unique(np.repeat(document[sentence], features.shape[1]) * FEATURES + features.ravel())
        toxic = labels[pairs // FEATURES] > 0
        inside += np.bincount(pairs[toxic] % FEATURES, minlength=FEATURES)
        outside += np.bincount(pairs[~toxic] % FEATURES, minlength=FEATURES)
    share = labels.mean()
    expected = (inside + outside) * share
    return (inside >= 3) & (inside - expected > 4 * np.sqrt(expected * (1 - share))) & (inside * (1 - share) > 5 * outside * share)


def bounded_sample(labels: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, all if there are fewer, drawn by a hash of the key."""
    share = most / max(1, labels.count())
    return labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", offending: float = 0.5) -> DataFrame:
    """Add ``toxicity`` (0 to 1) of every whole text and its ``toxic_sentences``.

    The score is the chance that at least one sentence is toxic; the sentences
    whose own score reaches ``offending`` are listed in order. Null and empty
    texts score as one sentence without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        model = shared.value
        clean = np.full(len(texts), -np.logaddexp(0, model.base))
        listed: list[list[str]] = [[] for _ in range(len(texts))]
        if len(data):
            starts, sentence, features = _sentences(data, offsets)
            odds = model.base + np.bincount(sentence, model.weights[features].sum(1), minlength=len(starts))
            document = np.searchsorted(offsets, starts, "right") - 1
            filled = np.diff(offsets) > 0
            clean[filled] = np.bincount(document, -np.logaddexp(0, odds), minlength=len(texts))[filled]
            ends = np.append(starts[1:], len(data))
            for place in np.flatnonzero(odds >= np.log(offending / (1 - offending))):
                listed[document[place]].append(data[starts[place] : ends[place]].tobytes().decode("utf-8", "replace").strip())
        return [pa.array(-np.expm1(clean)), pa.array(listed, pa.list_(pa.string()))]

    return add_text_columns(docs, text, {"toxicity": "double", "toxic_sentences": "array<string>"}, run)
