"""Byte-level BPE encoding and decoding of text columns."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidemark.llm.arrow_columns import add_text_columns

#: How texts are split before encoding: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others take the
    characters from code point 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a rank file: a base64 token and its id on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """Tokenizer definition that merges like the ranks do: the pair whose joint token ranks lowest first."""
    letters = byte_letters()
    name = {token: "".join(letters[byte] for byte in token) for token in ranks}
    merges = [
        [name[token[:cut]], name[token[cut:]]]
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    return json.dumps(
        {
            "version": "1.0",
            "added_tokens": [],
            "normalizer": None,
            "pre_tokenizer": {
                "type": "Sequence",
                "pretokenizers": [
                    {"type": "Split", "pattern": {"Regex": SPLIT_PATTERN}, "behavior": "Isolated", "invert": False},
                    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False},
                ],
            },
            "post_processor": None,
            "decoder": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False},
            "model": {
                "type": "BPE",
                "vocab": {name[token]: rank for token, rank in ranks.items()},
                "merges": merges,
                "ignore_merges": True,
            },
        }
    )


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core; more threads only take memory
    return Tokenizer.from_str(definition)


def _token_bytes(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, by id, and where each starts."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, number in ranks.items():
        tokens[number] = token
    starts = np.concatenate([[0], np.cumsum([len(token) for token in tokens])]).astype(np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), starts


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", offsets: bool = False) -> DataFrame:
    """Add ``token_ids`` of every whole text, and with ``offsets`` also ``token_starts``.

    A token's start is the code point it begins in; tokens that share a split
    character share its place. No special tokens are read or written. A null or
    empty text has no tokens. Columns of these names are replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(ranks))

    def run(texts: pa.Array, _data: np.ndarray, _offsets: np.ndarray) -> list[pa.Array]:
        tokenizer = _tokenizer(definition.value)
        encode_all = tokenizer.encode_batch if offsets else tokenizer.encode_batch_fast
        found = encode_all([value or "" for value in texts.to_pylist()], add_special_tokens=False)
        ids = _lists([one.ids for one in found])
        return [ids, _lists([[start for start, _ in one.offsets] for one in found])] if offsets else [ids]

    added = {"token_ids": "array<int>"} | ({"token_starts": "array<int>"} if offsets else {})
    return add_text_columns(docs, text, added, run)


def _lists(values: list[list[int]]) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(value) for value in values])])
    flat = np.fromiter(chain.from_iterable(values), np.int32, int(bounds[-1]))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for.

    Bytes, not text: a list of ids may begin or end inside a character. Cast
    whole documents to string. A null list gives null; an unknown id fails.
    """
    table = docs.sparkSession.sparkContext.broadcast(_token_bytes(ranks))
    docs = docs.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts = table.value
        for batch in batches:
            decoded = pa.array([_decode_one(value, data, starts) for value in batch.column(ids)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    return docs.mapInArrow(run, f"{kept}, decoded binary")


def _decode_one(ids: pa.ListScalar, data: np.ndarray, starts: np.ndarray) -> bytes | None:
    if not ids.is_valid:
        return None
    numbers = ids.values.to_numpy(zero_copy_only=False)
    lengths = starts[numbers + 1] - starts[numbers]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return data[np.repeat(starts[numbers] - (ends - lengths), lengths) + np.arange(total)].tobytes()
