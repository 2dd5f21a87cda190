"""Benchmark passages against plain Python, on small made-up texts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import decontamination

WORDS = [f"w{n}" for n in range(40)]
ITEMS = [
    (1, " ".join(WORDS[:14])),
    (2, "The " + ", ".join(WORDS[4:16]) + "!"),
    (2, "The " + ", ".join(WORDS[4:16]) + "!"),
    (10, "Short one"),
    (None, " ".join(WORDS[20:31])),
    (5, None),
    (6, "?! ..."),
    (7, "naïve É words"),
]
TEXTS = [
    None,
    "",
    "...",
    "nothing of the kind",
    "before " + " ".join(WORDS[:10]).upper() + " after",
    "W3-w4 w5;w6\nw7 w8 w9 w10 w11 w12 w13 w14 w15 w16",
    "a short   ONE, and a short one. again: Naïve É words, naïve é words",
    " ".join(WORDS * 30),
    " ".join(WORDS[:9]),
    "kept, " + " ".join(WORDS[20:31]) + "; kept too, with more and more and more and more and more words.",
]


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(text: str | None, width: int) -> tuple[int, set[int], list[str]]:
    words, hit, items = _words(text), set(), set()
    for item, item_text in ITEMS:
        known = _words(item_text)
        size = min(width, len(known))
        for first in range(len(known) - size + 1 if size else 0):
            for start in range(len(words) - size + 1):
                if words[start : start + size] == known[first : first + size]:
                    hit.update(range(start, start + size))
                    items.add(item)
    return len(words), hit, sorted(str(item) for item in items if item is not None)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(None if n == 4 else n % 17, TEXTS[n % len(TEXTS)], n) for n in range(3 * len(TEXTS))]
    docs = spark.createDataFrame([*rows, *rows[:6]], "doc_id long, text string, window long")
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize(("width", "most"), [(10, 64_000_000), (3, 700)])
def test_equals_plain_python(tables, monkeypatch, width, most):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", most)  # the small one takes several scans
    docs, benchmark = tables
    found = decontamination.find_benchmark_passages(docs, benchmark, width=width).collect()
    expected = [(row["doc_id"], *_expected(row["text"], width)) for row in docs.collect()]
    key = str
    assert sorted(((row["doc_id"], row["n_words"], set(row["hit_words"]), row["items"]) for row in found), key=key) == sorted(expected, key=key)


def test_passages_are_cut_out(tables):
    docs, benchmark = tables
    cleaned = decontamination.remove_benchmark_passages(docs, benchmark)
    assert cleaned.columns == docs.columns
    texts = {row["text"] for row in cleaned.collect()}
    assert "kept, kept too, with more and more and more and more and more words." in texts
    assert {None, "", "...", TEXTS[3], TEXTS[8]} <= texts
    assert not any(text and "W0" in text for text in texts)
    assert decontamination.find_benchmark_passages(cleaned, benchmark).where(F.size("hit_words") > 0).count() == 0


def test_empty_tables(tables):
    docs, benchmark = tables
    assert decontamination.find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    clean = decontamination.find_benchmark_passages(docs, benchmark.limit(0))
    assert clean.count() == docs.count()
    assert clean.where(F.size("hit_words") > 0).count() == 0
