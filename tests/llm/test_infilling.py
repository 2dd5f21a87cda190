"""Texts rearranged for infilling against plain Python, on small made-up texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tidemark.llm import infilling

PASSAGE = "".join(f"line {n} of a passage that many texts share, with an é\n" for n in range(400))
TEXTS = [None, "", "\n", "one line", "a\nb\nc", "a\r\n\r\nb\n", "has <S> in it\nand more\n", "é😀\nﬀ\n\n", "x" * 200_000, "\n" * 3000, PASSAGE, "start\n" + PASSAGE, PASSAGE + "end <"]


def _rearranged(key: object, text: str, percent: int = 100, percent_spm: int = 50) -> tuple:
    lines = re.findall("[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[place : place + 8], 16) for place in (0, 8, 16, 24)]
    low, high = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if draws[3] % 100 < percent_spm:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 60])
def test_equals_plain_python_and_can_be_restored(spark, percent):
    rows = [(None if n % 50 == 49 else n, TEXTS[n % len(TEXTS)], "old", n) for n in range(130)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim_text string, form long")
    found = infilling.fill_in_middle(docs, percent=percent).withColumn("back", infilling.restored())
    assert found.columns == ["doc_id", "text", "form", "n_lines", "fim_form", "prefix_chars", "middle_chars", "fim_text", "back"]
    for row in found.collect():
        assert tuple(row)[3:8] == _rearranged(row["doc_id"], row["text"] or "", percent)
        assert row["back"] == (row["text"] or "")
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_shared_passages_yield_shared_chunks():
    memo = infilling.ChunkMemo()

    def chunks_of(text: str) -> int:
        data = np.frombuffer(text.encode(), np.uint8)
        (summaries,) = memo.summaries(data, np.array([0, len(data)]))
        assert infilling.line_ends(summaries)[0] == len(re.findall("[^\n]*\n|[^\n]+", text))
        return len(summaries)

    first = chunks_of(PASSAGE)
    known = len(memo.known)
    assert first == known > 3
    chunks_of("another beginning\n" + PASSAGE)
    assert len(memo.known) <= known + 2


def test_memory_of_chunks_is_bounded():
    memo = infilling.ChunkMemo(most=20_000)
    data = np.random.default_rng(1).integers(32, 127, 500_000).astype(np.uint8)
    assert sum(len(summaries) for summaries in memo.summaries(data, np.array([0, len(data)]))) > 100
    assert sum(map(len, memo.known)) < 20_000 + 65_536
