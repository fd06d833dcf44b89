"""Byte-level BPE of many texts at once.

The tokenizer cuts a text into pieces, words with their leading blank for the
most part, and merges byte pairs within each piece. The pieces of a whole slice
of texts are found with array operations, and each distinct piece is merged
once, so the work grows with the vocabulary rather than with the text.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from encore.llm.words import hash_spans, text_bytes

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Pieces remembered between slices; the frequent ones are met early.
_MOST = 100_000


def _character_kinds() -> np.ndarray:
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            first = ord(run[0][0])
            kinds[first : first + len(run[0])] = kind
    kinds[_SPACES] = _SPACE
    return kinds


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes like `Tokenizer.from_file(path)` without added special tokens, for byte-level BPE files."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = _byte_symbols()
        special = [x["content"] for x in spec["added_tokens"]]
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.pairs = tiktoken.Encoding("byte pairs", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.special = [x.encode() for x in special]
        self.kinds = _character_kinds()
        self.known: dict[int, np.ndarray] = {}

    @cached_property
    def plain(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The first byte of each piece."""
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        n, kind = len(chars), self.kinds[chars]
        edges = np.zeros(n + 4, bool)
        edges[np.searchsorted(at, offsets)] = True
        begins = np.ones(n + 4, bool)
        begins[1:n] = (kind[1:] != kind[:-1]) | edges[1:n]
        # The last blank before other text goes with that text if it is a space, and else stands alone.
        last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~edges[1:n])
        begins[last] = True
        begins[last + 1] = chars[last] != 0x20
        # English contractions are pieces of their own.
        marks = np.flatnonzero((chars == 0x27) & begins[:n])
        if len(marks):
            padded = np.concatenate([chars, np.zeros(3, np.uint32)])
            one = np.isin(padded[marks + 1], [ord(c) for c in "stmd"]) & ~edges[marks + 1]
            two = np.isin((padded[marks + 1] << 8) | padded[marks + 2], [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
            two &= (padded[marks + 1] < 256) & ~edges[marks + 1] & ~edges[marks + 2]
            for found, length in ((one, 2), (two, 3)):
                begins[marks[found] + 1] = False
                begins[marks[found] + length] = True
        return at[np.flatnonzero(begins[:n])]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's begin (one more entry than texts)."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = self._cut(data, offsets)
        hashes = hash_spans(data, starts, ends := np.append(starts[1:], len(data)))
        codes, distinct = pd.factorize(hashes)
        first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
        raw, ids = data.tobytes(), []
        for key, a, b in zip(distinct.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True):
            found = self.known.get(key)
            if found is None:
                found = self.pairs._encode_single_piece(raw[a:b])
                if len(self.known) < _MOST:
                    self.known[key] = found
            ids.append(found)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((x for piece in ids for x in piece), np.uint32, int(lengths.sum()))
        begin = np.cumsum(lengths) - lengths
        many = lengths[codes]
        ends = np.cumsum(many)
        out = flat[np.arange(int(ends[-1])) - np.repeat(ends - many - begin[codes], many)]
        bounds = np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]
        # The names of special tokens stand for those tokens; the plain tokenizer knows how.
        if any(x in raw for x in self.special):
            parts = []
            for i in range(len(texts)):
                text = raw[offsets[i] : offsets[i + 1]]
                if any(x in text for x in self.special):
                    parts.append(np.array(self.plain.encode(text.decode(), add_special_tokens=False).ids, np.uint32))
                else:
                    parts.append(out[bounds[i] : bounds[i + 1]])
            return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        return out, bounds
