"""Word shares of sources against plain Python, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidemark.llm import source_divergence

COLUMNS = "text string, lang string, source string, term string, rank string"


def _expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    found, counts, documents = [], {}, {}
    for text, lang, source, *_ in rows:
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        terms = Counter(re.findall(r"[^\x00-\x60\x7B-\x7F]+", lowered))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(terms.keys())
    for lang, known in documents.items():
        kept = [term for term, count in known.items() if count >= least]
        sources = {source: found for (own, source), found in counts.items() if own == lang}

        def shares(count: Counter, kept: list = kept) -> dict:
            total = sum(count[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 5) // total for term in kept}

        whole = shares(sum(sources.values(), Counter()))
        of = {source: shares(count) for source, count in sources.items()}
        for source, own in of.items():
            pairs = [(-sum(abs(own[term] - other[term]) for term in kept), name) for name, other in of.items() if name != source]
            terms = [(whole[term] - own[term], term) for term in kept if sources[source][term] and own[term] > whole[term]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda item: (item[0], item[1].encode()))[:top])):
                found += [(lang, source, part, item, -value, rank + 1) for rank, (value, item) in enumerate(items)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["The", "the", "the,", "(the-end)", "end.", "ha-ha", "naïve", "Élan", "élan", "x1y", "12", "http://a.b/c?d", "😀", "--", "don't", "tail tail"]
    texts = [draw.choice(" \t\n").join(draw.choices(words, k=draw.randint(0, 30))) for _ in range(300)]
    named = [(text, draw.choice(["en", "fr", None]), draw.choice(["a", "a", "b", "", None, "ç"]), "x", "y") for text in texts]
    return [*named, *named[:40], (None, "en", "silent", None, None), ("...", "none", "only", None, None), ("one", "none", "other", None, None)]


@pytest.mark.parametrize("least", [30, 60])
def test_equals_plain_python(spark, rows, monkeypatch, least):
    monkeypatch.setattr(source_divergence, "SLICE_TERMS", 5)
    docs = spark.createDataFrame(rows, COLUMNS)
    found = source_divergence.source_divergence(docs, min_documents=least, top=4)
    assert sorted(map(tuple, found.collect())) == _expected(rows, least, 4)


def test_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0
