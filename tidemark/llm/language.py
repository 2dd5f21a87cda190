"""Language identification by prediction by partial matching (PPM)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_columns import add_text_columns
from tidemark.llm.shingles import chunks

#: Language of texts without letters.
UNDETERMINED = "und"
#: Bytes before a byte that its longest context holds.
ORDER = 3
#: Different symbols: the most frequent bytes, A-Z read as a-z; all rarer bytes share symbol 0.
SYMBOLS = 32


@dataclass(frozen=True)
class LanguageModel:
    """Frozen code lengths: bits of every symbol after every context, per language."""

    languages: list[str]
    symbol_of: np.ndarray
    bits: np.ndarray


def train(examples: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 400) -> LanguageModel:
    """Learn one context tree per language from about ``per_language`` of its texts.

    The examples are drawn evenly by a hash of the text; rows without text or
    language are left out. Their whole texts go to the driver, so keep
    ``per_language`` times the number of languages small.
    """
    examples = examples.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text != '' and lang is not null")
    counts = {row["lang"]: row["count"] for row in examples.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros(256, np.int64), np.zeros((0, SYMBOLS ** (ORDER + 1)), np.float32))
    share = F.create_map(*(F.lit(part) for name, count in counts.items() for part in (name, min(1.0, per_language / count))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = examples.where(draw < share[F.col("lang")]).toArrow()
    languages = sorted(set(sample.column("lang").to_pylist()))
    texts = {name: sample.filter(pa.compute.equal(sample.column("lang"), name)).column("text") for name in languages}

    frequency = np.zeros(256)
    for column in texts.values():
        own = sum(np.bincount(data, minlength=256) for part in column.chunks for _, data, _ in chunks(part))
        frequency += own / own.sum()
    for upper in range(ord("A"), ord("Z") + 1):
        frequency[upper + 32] += frequency[upper]
        frequency[upper] = 0
    symbol_of = np.zeros(256, np.int64)
    symbol_of[np.argsort(-frequency, kind="stable")[: SYMBOLS - 1]] = np.arange(1, SYMBOLS)
    symbol_of[ord("A") : ord("Z") + 1] = symbol_of[ord("a") : ord("z") + 1]

    bits = []
    for column in texts.values():
        counts = np.zeros(SYMBOLS ** (ORDER + 1))
        for part in column.chunks:
            for _, data, offsets in chunks(part):
                counts += np.bincount(_contexts(data, offsets, symbol_of), minlength=len(counts))
        bits.append(-np.log2(_probabilities(counts)))
    return LanguageModel(languages, symbol_of, np.array(bits, np.float32))


def _contexts(data: np.ndarray, offsets: np.ndarray, symbol_of: np.ndarray) -> np.ndarray:
    """For every byte, the number that its context and its own symbol form; texts begin after blanks."""
    lengths = np.diff(offsets)
    places = np.arange(len(data)) + ORDER * (np.repeat(np.arange(len(lengths)), lengths) + 1)
    stream = np.full(len(data) + ORDER * len(lengths), symbol_of[ord(" ")])
    stream[places] = symbol_of[data]
    joined = stream[places]
    for back in range(1, ORDER + 1):
        joined += stream[places - back] * SYMBOLS**back
    return joined


def _probabilities(counts: np.ndarray) -> np.ndarray:
    """Probability of every symbol after every longest context.

    A context predicts the symbols it has seen by their counts and escapes to
    the next shorter one with the weight of its number of different symbols;
    the shorter context then shares out only what the longer one has not seen.
    """
    shorter = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(ORDER + 1):
        seen = counts.reshape(-1, SYMBOLS ** (order + 1)).sum(0).reshape(-1, SYMBOLS)
        below = np.broadcast_to(shorter.reshape(1, -1), (len(seen) * SYMBOLS // shorter.size, shorter.size)).reshape(-1, SYMBOLS)
        total = seen.sum(1, keepdims=True)
        unseen = np.where(seen == 0, below, 0)
        left = unseen.sum(1, keepdims=True)
        escape = np.where(left > 0, (seen > 0).sum(1, keepdims=True), 0)
        scale = np.maximum(total + escape, 1)
        known = seen / scale + np.divide(unseen * escape, left * scale, out=np.zeros_like(seen), where=left > 0)
        shorter = np.where(total > 0, known, below)
    return shorter.ravel()


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``language`` and ``language_score`` from every whole text.

    The language is the one whose model codes the text in the fewest bits, ties
    to the first by name; the score is its share of the probability that all
    models give the text. A null text, one without letters, and any text under
    a model without languages is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        model, rows = shared.value, len(texts)
        if not model.languages:
            return [pa.array([UNDETERMINED] * rows), pa.array(np.zeros(rows))]
        contexts = _contexts(data, offsets, model.symbol_of)
        filled = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(model.languages), rows))
        if len(filled):
            for own, table in zip(bits, model.bits, strict=True):
                own[filled] = np.add.reduceat(table[contexts], offsets[filled], dtype=np.float64)
        shares = np.exp2(bits.min(0) - bits)
        best = bits.argmin(0)
        letters = pa.compute.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        names = np.where(letters, np.array(model.languages, object)[best], UNDETERMINED)
        return [pa.array(names, pa.string()), pa.array(np.where(letters, shares.max(0) / shares.sum(0), 0.0))]

    return add_text_columns(docs, text, {"language": "string", "language_score": "double"}, run)
