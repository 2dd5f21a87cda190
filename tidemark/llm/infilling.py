"""Texts rearranged for infilling: the part between two line ends moves behind the rest."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: A chunk ends where the hash of the last 32 bytes has its upper bits clear, on average every 2,048 bytes.
_CUT_BITS = 11
_LEAST, _MOST = 256, 65_536
_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
#: Bytes of chunks that a task remembers before it starts afresh.
CACHE_BYTES = 32_000_000


class Summary(NamedTuple):
    """What a chunk adds to its text: code points, where its lines end in them, and whether a line stays open."""

    chars: int
    line_ends: np.ndarray
    is_open: bool


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100, percent_spm: int = 50) -> DataFrame:
    """Cut texts at two random line ends and put the middle last, so that a model learns to fill gaps.

    Adds ``n_lines``; ``fim_form`` (``psm``: prefix, suffix, middle; ``spm``:
    suffix, prefix, middle; ``plain``: unchanged); ``prefix_chars`` and
    ``middle_chars`` (code points, null if plain); and ``fim_text``. Columns of
    these names are replaced. About ``percent`` of the texts are rearranged.
    Texts that are empty or hold one of the marks stay plain; a null text counts
    as empty. Chance depends on ``seed`` and ``key`` alone, so rows with equal
    keys are cut alike and reruns agree; a null key counts as an empty one.
    """
    added = ("n_lines", "fim_form", "prefix_chars", "middle_chars", "fim_text")
    own = [F.col(f"row.`{name}`") for name in docs.columns if name not in added]
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substr(digest, F.lit(1 + 8 * place), F.lit(8)), 16, 10).cast("long") for place in range(4)]
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = (
        F.when((whole == "") | marked | (draws[2] % 100 >= percent), "plain").when(draws[3] % 100 < percent_spm, "spm").otherwise("psm")
    )
    cut = docs.select(F.struct("*").alias("row"), whole.alias("text"), form.alias("form"), _cuts()(whole, draws[0], draws[1]).alias("cuts"))

    first, second = F.col("cuts.first"), F.col("cuts.second")
    prefix = F.substr("text", F.lit(1), first)
    middle = F.substr("text", first + 1, second - first)
    suffix = F.substr("text", second + 1)
    return cut.select(
        *own,
        F.col("cuts.lines").alias("n_lines"),
        F.col("form").alias("fim_form"),
        F.when(F.col("form") != "plain", first).cast("long").alias("prefix_chars"),
        F.when(F.col("form") != "plain", second - first).cast("long").alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
        .alias("fim_text"),
    )


def restored(text: str = "fim_text", form: str = "fim_form") -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    piece = [F.get(parts, F.lit(place)) for place in range(4)]
    return (
        F.when(F.col(form) == "psm", F.concat(piece[1], piece[3], piece[2]))
        .when(F.col(form) == "spm", F.concat(piece[2], piece[3], piece[1]))
        .otherwise(F.col(text))
    )


def _cuts() -> Column:
    """Function of a text and two numbers: its lines, and the places after (number modulo lines + 1) lines, in order."""

    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        memo = ChunkMemo()
        for texts, one, other in batches:
            lines, low, high = [], [], []
            draws = zip(one.to_pylist(), other.to_pylist(), strict=True)
            for _, data, offsets in chunks(texts):
                for summaries in memo.summaries(data, offsets):
                    count, ends = line_ends(summaries)
                    after = sorted(draw % (count + 1) for draw in next(draws))
                    lines.append(count)
                    low.append(ends(after[0]))
                    high.append(ends(after[1]))
            yield pa.StructArray.from_arrays([pa.array(lines, pa.int64()), pa.array(low, pa.int32()), pa.array(high, pa.int32())], ["lines", "first", "second"])

    return F.arrow_udf(cut, "lines long, first int, second int")


class ChunkMemo:
    """Summaries of text chunks; a chunk that many texts share is read once per task.

    Chunks are cut by content, so a passage yields the same chunks wherever it
    stands. They are looked up by their bytes, which are compared in full.
    """

    def __init__(self, most: int = CACHE_BYTES) -> None:
        self.most, self.held, self.known = most, 0, {}

    def summaries(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[list[Summary]]:
        """Chunk summaries of each text in a run of texts."""
        marks, whole = chunk_marks(data), data.tobytes()
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            found = []
            while start < end:
                place = np.searchsorted(marks, start + _LEAST)
                stop = min(end, start + _MOST, int(marks[place]) if place < len(marks) else end)
                found.append(self._summary(whole[start:stop]))
                start = stop
            yield found

    def _summary(self, chunk: bytes) -> Summary:
        summary = self.known.get(chunk)
        if summary is None:
            if self.held > self.most:
                self.known, self.held = {}, 0
            summary = self.known[chunk] = summarize(chunk)
            self.held += len(chunk) + 4 * len(summary.line_ends) + 300
        return summary


def chunk_marks(data: np.ndarray) -> np.ndarray:
    """Places where the rolling hash of the 32 bytes before allows a chunk to end."""
    hashes = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        hashes[step:] = hashes[step:] + (hashes[:-step] << np.uint32(step))
    return np.flatnonzero(hashes >> np.uint32(32 - _CUT_BITS) == 0) + 1


def summarize(chunk: bytes) -> Summary:
    """Read one chunk. Its ends may split a character, which counts where it begins."""
    data = np.frombuffer(chunk, np.uint8)
    ends = np.flatnonzero(data == ord("\n"))
    if chunk.isascii():
        return Summary(len(data), (ends + 1).astype(np.int32), data[-1] != ord("\n"))
    chars = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
    return Summary(int(chars[-1]), chars[ends], data[-1] != ord("\n"))


def line_ends(summaries: list[Summary]):
    """Number of lines of a text, and a function from a number of lines to the code points they take."""
    if not summaries:
        return 0, lambda lines: 0
    lines = list(accumulate(len(chunk.line_ends) for chunk in summaries))
    chars = list(accumulate((chunk.chars for chunk in summaries), initial=0))
    count = lines[-1] + bool(summaries[-1].is_open)

    def place(after: int) -> int:
        if after == 0:
            return 0
        if after > lines[-1]:
            return chars[-1]
        chunk = bisect_left(lines, after)
        return chars[chunk] + int(summaries[chunk].line_ends[after - lines[chunk] - 1])

    return count, place
