"""Word-piece counts of texts in one pass over their bytes, without building the pieces."""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tideline.llm.common import append_columns

STATE_BITS = 20
BLANKS = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


class PieceCounter:
    """Counts the pieces that greedy longest-match-first cuts words into.

    ``vocabulary`` holds pieces as bytes, every single byte among them, and pieces that start a word
    begin with a blank. They form a trie. Where a node has no child for the next byte, the longest
    pieces of what was read are settled: the node's failure link leads to what is left of it, and the
    number of settled pieces is known in advance. ``table`` has the state after each state and byte
    with the pieces settled on the way (above ``STATE_BITS``), so every byte costs one look-up.
    """

    def __init__(self, vocabulary: list[bytes]):
        children: list[dict[int, int]] = [{}]
        is_piece = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_piece.append(False)
                node = children[node][byte]
            is_piece[node] = True
        if len(children[0]) < 256 or not all(is_piece[x] for x in children[0].values()):
            raise ValueError("the vocabulary must hold every single byte")
        if len(children) >= 1 << STATE_BITS:
            raise ValueError("the vocabulary is too large")
        table = np.zeros((len(children), 256), dtype=np.int32)
        rest = np.zeros(len(children), dtype=np.int32)  # pieces settled when a word ends in the state
        for byte, child in children[0].items():
            table[0, byte] = child
        level = [(child, 0, 1) for child in children[0].values()]
        while level:
            below = []
            for node, link, settled in level:
                table[node] = table[link] + (settled << STATE_BITS)
                rest[node] = rest[link] + settled
                for byte, child in children[node].items():
                    onward = int(table[node, byte])
                    below.append((child, 0, 1) if is_piece[child] else
                                 (child, onward & ((1 << STATE_BITS) - 1), onward >> STATE_BITS))
                    # set after the link was read: from here on the node has this child
                    table[node, byte] = child
            level = below
        self.table, self.rest = table.ravel(), rest

    def count(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words and pieces of each text; the texts' bytes lie in ``data`` between ``offsets``."""
        n = len(offsets) - 1
        if not len(data):
            return np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        blank = BLANKS[data]
        first = np.ones(len(data), dtype=bool)
        first[1:] = blank[:-1]
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(first & ~blank)
        last = np.ones(len(data), dtype=bool)
        last[:-1] = first[1:] | blank[1:]
        lengths = np.flatnonzero(last & ~blank) + 1 - starts
        order = np.argsort(-lengths, kind="stable")
        at, lengths = starts[order], lengths[order]
        state = np.full(len(at), int(self.table[ord(" ")]), dtype=np.int64)
        pieces = np.zeros(len(at), dtype=np.int64)
        open_words = len(lengths) - np.cumsum(np.bincount(lengths))
        for step, still in enumerate(open_words[:-1].tolist()):
            onward = self.table[(state[:still] << 8) | data[at[:still] + step]]
            state[:still] = onward & ((1 << STATE_BITS) - 1)
            pieces[:still] += onward >> STATE_BITS
        pieces += self.rest[state]
        text = np.searchsorted(offsets, at, side="right") - 1
        return np.bincount(text, minlength=n), np.bincount(text, weights=pieces, minlength=n).astype(np.int64)


@functools.lru_cache(maxsize=1)
def piece_counter(vocabulary_file: str) -> PieceCounter:
    """The counter for a file that has a piece in base 64 first on each line; one for each Python worker."""
    with open(vocabulary_file, "rb") as lines:
        return PieceCounter([base64.b64decode(line.split()[0]) for line in lines])


def count_pieces(docs: DataFrame, vocabulary_file: str, text_column: str = "text", block: int = 1 << 23) -> DataFrame:
    """``docs`` with ``n_words`` and ``n_pieces`` of each whole text.

    Words stand between ASCII white space and count as if one blank stood before each. NULL, empty
    and blank texts have 0 of both. Repeated rows stay. About ``block`` bytes are worked on at once.
    """

    def count(rows: pa.StructArray) -> list:
        counter = piece_counter(vocabulary_file)
        texts = pa.array(rows.field(text_column)).fill_null("").cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        counted = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + block, side="right")) - 1)
            counted.append(counter.count(data[ends[start]:ends[end]], ends[start:end + 1] - ends[start]))
            start = end
        return [pa.array(np.concatenate(x), pa.int64()) for x in zip(*counted)]

    return append_columns(docs, count, n_words="long", n_pieces="long")
