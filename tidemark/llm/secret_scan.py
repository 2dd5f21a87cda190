"""Secrets in texts: fixed formats, and values whose guess cost gives them away."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.arrow_columns import add_text_columns

#: Fixed formats and the least length of what they find, in the order in which equal starts are listed.
FORMATS = {
    "assign": (
        re.compile(
            r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]+)"), 24),
}
#: Words that announce a credential, and the value that follows them.
CONTEXT = re.compile(
    r"""(?i:\b(?:pass(?:word|phrase|code|wd)?|pwd|secret|token|credentials?|auth|bearer|login|(?:api|access|private|secret)[\x20_-]?key))"""
    r"""["']?\x20*(?:[:=]+>?|\bis\b|\x20)\x20*["'`]?([^\s"'`,;<>()]{6,})""",
    re.ASCII,
)
#: Texts without any of these hold nothing to look at more closely.
TRIGGERS = r"(?i)pass|pwd|secret|token|credential|auth|bearer|login|key|AKIA|[0-9a-f]{24}"

#: Words that people use in passwords, most frequent first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "letmein", "secret", "master", "dragon", "monkey", "shadow", "sunshine",
    "princess", "football", "baseball", "superman", "batman", "iloveyou", "love", "hello", "freedom", "whatever", "trustno",
    "user", "test", "guest", "root", "default", "changeme", "example", "sample", "demo", "temp", "pass", "token", "value",
    "your", "here", "none", "null", "true", "false", "public", "private", "summer", "winter", "spring", "autumn", "monday",
    "friday", "january", "june", "july", "august", "december", "computer", "internet", "server", "service", "database",
    "access", "system", "the", "and", "for", "with", "this", "that", "from", "flower", "cookie", "orange", "silver",
    "golden", "secure", "company", "office", "money", "star", "blue", "red", "green", "black", "white", "king", "queen",
)
#: Rows of keys and letters that walks run along, in either direction.
WALKS = ("abcdefghijklmnopqrstuvwxyz", "01234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "1qaz2wsx3edc4rfv5tgb", "qwertzuiop", "azertyuiop")
_RANKS = {word: rank for rank, word in enumerate(dict.fromkeys(COMMON_WORDS), 2)}
_LONGEST = 16
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")
_PLAIN_SWAPS = str.maketrans("4301$5@7", "aeoissat")


def guess_cost(value: str, most: float = 40.0) -> float:
    """Decimal logarithm of the guesses that a patient attacker needs for a value, ``most`` at most.

    The value is cut into words, dates, repeats, keyboard walks and stretches
    of single characters so that their guesses multiply to the least number.
    """
    costs = [0.0]
    for end in range(1, len(value) + 1):
        best = costs[end - 1] + _character_cost(value, end - 1)
        for start in range(max(0, end - _LONGEST), end - 1):
            if costs[start] + 0.3 < best:
                best = min(best, costs[start] + _part_cost(value[start:end]))
        costs.append(best)
        if min(costs[-_LONGEST:]) >= most:  # no later part can start before these
            return most
    return costs[-1]


def _character_cost(value: str, place: int) -> float:
    """Guesses for one character alone; letters among letters are easier, as in unknown words."""
    around = value[max(0, place - 2) : place + 3]
    return 0.7 if around.isalpha() and (around.islower() or around.isupper()) else 1.0


def _part_cost(part: str) -> float:
    lower = part.lower()
    shifted = 0.0 if part == lower else 0.3 if part[1:] == lower[1:] or part.isupper() else 1.0
    found = [math.inf]
    for word, swaps in ((lower, 0.0), (lower.translate(_PLAIN_SWAPS), 0.5)):
        if word in _RANKS:
            found.append(math.log10(_RANKS[word]) + shifted + swaps)
    if len(part) >= 4 and _DATE.fullmatch(part):
        found.append(math.log10(366 * 150) if len(part) > 4 else math.log10(150))
    if len(part) >= 3:
        unit = (lower + lower).find(lower, 1)
        if unit < len(part) and len(part) // unit >= 2:
            found.append(unit + math.log10(len(part) // unit) + shifted)
        if any(lower in walk or lower[::-1] in walk for walk in WALKS):
            found.append(math.log10(len(WALKS) * 20 * len(part)) + shifted)
    return min(found)


def _scan(text: str, least_cost: float) -> tuple[list[tuple], list[tuple]]:
    """Spans of the fixed formats, and further values in a credential context that are hard to guess."""
    fixed = [
        (match.start(), order, kind, match.end(), guess_cost(match[1]))
        for order, (kind, (pattern, least)) in enumerate(FORMATS.items())
        for match in pattern.finditer(text)
        if len(match[1]) >= least
    ]
    fixed.sort()
    taken = np.zeros(len(text) + 1, bool) if fixed else None
    for start, _, _, end, _ in fixed:
        taken[start:end] = True
    guessed = []
    for match in CONTEXT.finditer(text):
        value = match[1].rstrip(".!?:")
        start, end = match.start(1), match.start(1) + len(value)
        varied = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
        if varied and (taken is None or not taken[start:end].any()) and (cost := guess_cost(value)) >= least_cost:
            guessed.append((start, len(FORMATS), "guess", end, cost))
    return fixed, guessed


def find_secrets(docs: DataFrame, text: str = "text", least_cost: float = 10.0) -> DataFrame:
    """Add ``secrets`` and ``guessed_secrets`` of every whole text.

    ``secrets`` are the matches of the fixed formats, by start, then in the
    order of :data:`FORMATS`; ``guessed_secrets`` are other values after words
    like "password is" that mix letters and digits and take at least
    ``10 ** least_cost`` guesses. Each span has its ``kind``, ``start``, ``end``
    (code points, end exclusive) and ``guess_cost``. Null texts have none.
    """

    def run(texts: pa.Array, _data: np.ndarray, _offsets: np.ndarray) -> list[pa.Array]:
        lists: tuple[list, list] = ([], [])
        worth = pc.match_substring_regex(texts, TRIGGERS).to_pylist()
        for place, hit in enumerate(worth):
            for target, spans in zip(lists, _scan(texts[place].as_py(), least_cost) if hit else ([], []), strict=True):
                target.append([{"kind": k, "start": s, "end": e, "guess_cost": cost} for s, _, k, e, cost in spans])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("guess_cost", pa.float64())]))
        return [pa.array(values, kind) for values in lists]

    spans = "array<struct<kind:string,start:int,end:int,guess_cost:double>>"
    return add_text_columns(docs, text, {"secrets": spans, "guessed_secrets": spans}, run)
