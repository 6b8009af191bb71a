"""Byte-pair encoding and decoding of whole texts with local rank files."""

from __future__ import annotations

import base64
import functools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import append_columns

# The pattern that these vocabularies were trained with: a token never crosses a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same matches in texts without two white spaces in a row, found faster for want of a look-ahead.
PLAIN_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")
WIDE_SPACE = re.compile(r"\s\s")
# A blank after a character that isn't white space always starts a match, so long texts can be cut there.
SAFE_CUT = re.compile(r"(?<=\S)(?= )")
LONG_TEXT = 1 << 16


@functools.lru_cache(maxsize=4)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file: a line for each token, its bytes in base 64 and its id."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters that can be encoded apart."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, rank_file: str) -> bytes:
    """The ids of a whole text, as little-endian unsigned 32-bit integers."""
    encoding = load_encoding(rank_file, SPLIT_PATTERN if WIDE_SPACE.search(text) else PLAIN_PATTERN)
    return array("I", [i for part in safe_parts(text) for i in encoding.encode_ordinary(part)]
                 if len(text) > LONG_TEXT else encoding.encode_ordinary(text)).tobytes()


def encode_texts(docs: DataFrame, rank_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids`` of each whole text.

    ``token_ids`` is binary: little-endian unsigned 32-bit ids. NULL and empty texts have no ids.
    Special tokens in a text are ordinary text. Repeated rows stay. ``rank_file`` must be readable
    under that path on every executor.
    """

    def ids(rows: pa.StructArray) -> list:
        return [pa.array([encode(text or "", rank_file) for text in rows.field(text_column).to_pylist()], pa.binary())]

    return append_columns(docs, ids, token_ids="binary").withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_tokens(tokens: DataFrame, rank_file: str, ids_column: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the raw bytes that the ids stand for; NULL ids give no bytes.

    Bytes rather than text, as a cut through the ids of a text may part a character.
    """

    def decode(rows: pa.StructArray) -> list:
        encoding = load_encoding(rank_file)
        return [pa.array([encoding.decode_bytes(np.frombuffer(ids or b"", dtype="<u4").tolist())
                          for ids in rows.field(ids_column).to_pylist()], pa.binary())]

    return append_columns(tokens, decode, decoded="binary")
