"""SentencePiece encoding that knows which source bytes each piece stands for, and decoding.

A model's normaliser replaces, at every place of a text, the longest prefix that
its compiled character map knows. Here that is done for a whole slice of texts
with array operations, which also record the source position of every byte that
comes out. Pieces cover the normalised bytes without gaps, so their lengths and
these positions give their spans in the source. Merging is left to the
sentencepiece library, once for each distinct blank-separated part.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from encore.llm.joins import map_batches
from encore.llm.words import gather, hash_spans, slices, text_bytes
from encore.session import table_path

BLANK = 0x20
#: The character that stands for a blank inside pieces, U+2581.
_MARK = "▁"
#: Parts remembered between slices; the frequent ones are met early.
_MOST = 500_000
#: Parts that are merged in one go, as each call to the library has its cost.
_TOGETHER = 256

_ENCODED = "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string"
_encoders: dict = {}


class Normalized(NamedTuple):
    """Normalised texts end to end, with blanks for U+2581, and the source position of every byte."""

    data: np.ndarray
    offsets: np.ndarray
    source: np.ndarray


class Normalizer:
    """The normalisation that a model's specification describes."""

    def __init__(self, spec: NormalizerSpec):
        self.spec = spec
        compiled = spec.precompiled_charsmap
        size = int.from_bytes(compiled[:4], "little")
        #: A double-array trie of character sequences, and the null-ended strings that its leaves point to.
        self.trie = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
        self.strings = np.frombuffer(compiled[4 + size :], np.uint8)
        self.string_ends = np.flatnonzero(self.strings == 0)

    def _longest(self, data: np.ndarray, at: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length and string of the longest known prefix at each position; length 0 where there is none."""
        length, string = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        rows, node = np.arange(len(at)), np.full(len(at), step(self.trie[0]))
        depth = 0
        while len(rows := rows[(inside := at[rows] + depth < stops[rows])]):
            byte = data[at[rows] + depth].astype(np.int64)
            node = node[inside] ^ byte
            unit = self.trie[node]
            known = unit & 0x800000FF == byte
            rows, unit, node = rows[known], unit[known], node[known] ^ step(unit[known])
            depth += 1
            leaf = unit & 256 != 0
            length[rows[leaf]] = depth
            string[rows[leaf]] = self.trie[node[leaf]] & 0x7FFFFFFF
        return length, string

    def _mapped(self, data: np.ndarray, offsets: np.ndarray) -> Normalized:
        at = np.flatnonzero(data & 0xC0 != 0x80)
        chars = np.diff(at, append=len(data))
        length, string = self._longest(data, at, offsets[np.searchsorted(offsets, at, "right")])
        # Where a known sequence spans several characters, those inside it are not looked up on their own.
        covered, taken = 0, np.ones(len(at), bool)
        for i in np.flatnonzero(length > chars).tolist():
            if at[i] >= covered:
                covered = int(at[i] + length[i])
                taken[i + 1 : np.searchsorted(at, covered)] = False
        at, chars, length, string = at[taken], chars[taken], length[taken], string[taken]
        found = length > 0
        begins = np.where(found, len(data) + string, at)
        lengths = np.where(found, self.string_ends[np.searchsorted(self.string_ends, string)] - string, chars)
        out = np.concatenate([data, self.strings])[gather(begins, lengths)]
        source = np.repeat(at, lengths) + np.where(np.repeat(found, lengths), 0, gather(np.zeros_like(at), lengths))
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return Normalized(out, ends[np.searchsorted(at, offsets)], source)

    @staticmethod
    def _keep(text: Normalized, kept: np.ndarray) -> Normalized:
        before = np.concatenate([[0], np.cumsum(kept)])
        return Normalized(text.data[kept], before[text.offsets], text.source[kept])

    def normalize(self, texts: pa.Array) -> Normalized:
        data, offsets = text_bytes(texts)
        text = self._mapped(data, offsets) if len(self.trie) and len(data) else Normalized(data, offsets, np.arange(len(data)))
        if self.spec.remove_extra_whitespaces and len(text.data):
            blank = text.data == BLANK
            first = np.zeros(len(blank) + 1, bool)
            first[text.offsets] = True
            text = self._keep(text, ~(blank & (np.append(True, blank[:-1]) | first[:-1])))
        if (text.data == 0xE2).any():
            mark = np.flatnonzero((text.data[:-2] == 0xE2) & (text.data[1:-1] == 0x96) & (text.data[2:] == 0x81))
            kept = np.ones(len(text.data), bool)
            kept[mark + 1] = kept[mark + 2] = False
            out = text.data.copy()
            out[mark] = BLANK
            text = self._keep(text._replace(data=out), kept)
        if self.spec.remove_extra_whitespaces:
            last = text.offsets[1:][np.diff(text.offsets) > 0] - 1
            while len(last := last[text.data[last] == BLANK]):
                kept = np.ones(len(text.data), bool)
                kept[last] = False
                text = self._keep(text, kept)
                last = text.offsets[1:][np.diff(text.offsets) > 0] - 1
        if self.spec.add_dummy_prefix:
            full = np.diff(text.offsets) > 0
            at = text.offsets[:-1][full]
            text = Normalized(
                np.insert(text.data, at, BLANK),
                text.offsets + np.concatenate([[0], np.cumsum(full)]),
                np.insert(text.source, at, text.source[at]),
            )
        return text


class Encoder:
    """Encodes and decodes like the model's own processor, and projects pieces to source bytes.

    Takes models with byte fallback, blanks marked before words and no
    user-defined pieces; others are refused.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = ModelProto.FromString(file.read())
        kinds = np.array([p.type for p in model.pieces])
        kind = ModelProto.SentencePiece
        spec = model.normalizer_spec
        if not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces or (kinds == kind.USER_DEFINED).any():
            raise ValueError("the model needs byte fallback, marked blanks before words and no user-defined pieces")
        self.normalizer = Normalizer(NormalizerSpec.FromString(spec.SerializeToString()))
        # The processor gets normalised text, so it must leave that as it is.
        spec.Clear()
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.merger = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.end = self.merger.eos_id()
        names = [p.piece.replace(_MARK, " ") for p in model.pieces]
        shown = [
            bytes([int(name[3:5], 16)]) if k == kind.BYTE else b"" if k in (kind.CONTROL, kind.UNKNOWN) else name.encode()
            for name, k in zip(names, kinds, strict=True)
        ]
        self.surfaces = np.frombuffer(b"".join(shown), np.uint8)
        self.lengths = np.array([len(x) for x in shown], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        #: True if no piece holds a blank behind other text: then nothing merges across the start of a word.
        self.parts = not any(" " in name.lstrip(" ") for name in names)
        #: Known parts: sorted hashes, each part's first id and number of ids, and all ids.
        self.known = np.zeros(0, np.uint64), np.zeros((2, 0), np.int64), np.zeros(0, np.int32)

    def _cut(self, text: Normalized) -> np.ndarray:
        begins = np.zeros(len(text.data) + 1, bool)
        if self.parts:
            blank = text.data == BLANK
            begins[1:-1] = blank[1:] & ~blank[:-1]
        begins[text.offsets] = True
        return np.flatnonzero(begins[:-1])

    def _look_up(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First id and number of ids of distinct parts, and the ids that these refer to."""
        known, place, ids = self.known
        at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
        new = known[at] != keys if len(known) else np.ones(len(keys), bool)
        lengths = (ends - starts)[new]
        raw, stops = data[gather(starts[new], lengths)].tobytes(), np.cumsum(lengths)
        # Many parts go at once, cut where a blank doesn't follow other text, as only there pieces could merge.
        apart = np.ones(len(stops), bool)
        if self.parts:
            apart[:-1] = (data[starts[new]][1:] != BLANK) | (data[ends[new] - 1][:-1] == BLANK)
            apart[_TOGETHER - 1 :: _TOGETHER] = True
        cuts = [0, *stops[apart].tolist()]
        found = self.merger.encode([raw[a:b] for a, b in pairwise(cuts)], num_threads=1)
        fresh = np.fromiter(chain.from_iterable(found), np.int32)
        bounds = np.searchsorted(np.cumsum(self.lengths[fresh]), np.append(0, stops), "right")
        added = np.stack([bounds[:-1] + len(ids), np.diff(bounds)])
        ids = np.concatenate([ids, fresh])
        part = np.zeros((2, len(keys)), np.int64)
        part[:, ~new] = place[:, at[~new]]
        part[:, new] = added
        if len(known) < _MOST:
            known = np.concatenate([known, keys[new]])
            order = np.argsort(known, kind="stable")
            self.known = known[order], np.concatenate([place, added], axis=1)[:, order], ids
        return part, ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text's first (one more entry than texts), and the ids' first and last source bytes.

        Bytes count from the start of their own text; every text ends with the end id.
        """
        text = self.normalizer.normalize(texts)
        size = text_bytes(texts)[1]
        flat, many = np.zeros(0, np.int64), np.zeros(0, np.int64)
        starts = self._cut(text) if len(text.data) else np.zeros(0, np.int64)
        if len(starts):
            ends = np.append(starts[1:], len(text.data))
            codes, keys = pd.factorize(hash_spans(text.data, starts, ends))
            first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
            part, ids = self._look_up(text.data, keys, starts[first], ends[first])
            many = part[1][codes]
            flat = ids[gather(part[0][codes], many)]
        bounds = np.concatenate([[0], np.cumsum(many)])[np.searchsorted(starts, text.offsets)]
        at = np.cumsum(self.lengths[flat]) - self.lengths[flat]
        begins = text.source[at]
        # The end id stands behind each text, at its last byte's end, where the last piece ends too.
        flat, begins = np.insert(flat, bounds[1:], self.end), np.insert(begins, bounds[1:], size[1:])
        bounds = bounds + np.arange(len(bounds))
        stops = np.append(begins[1:], 0)
        stops[bounds[1:] - 1] = size[1:]
        shift = np.repeat(size[:-1], np.diff(bounds))
        return flat, bounds, begins - shift, stops - shift

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts of ids in UTF-8 end to end, and where each begins."""
        lengths = self.lengths[ids]
        data = self.surfaces[gather(self.begins[ids], lengths)]
        offsets = np.concatenate([[0], np.cumsum(lengths)])[bounds]
        if self.normalizer.spec.add_dummy_prefix and len(data):
            at = offsets[:-1][np.diff(offsets) > 0]
            at = at[data[at] == BLANK]
            data = np.delete(data, at)
            offsets = offsets - np.searchsorted(at, offsets)
        return data, offsets


def _encode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    if model not in _encoders:
        _encoders[model] = Encoder(model)
    encoder = _encoders[model]
    for batch in slices(batches):
        ids, bounds, starts, ends = encoder.encode(batch["text"])
        data, offsets = encoder.decode(ids, bounds)
        lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x, pa.int32())) for x in (ids, starts, ends)]
        decoded = pa.Array.from_buffers(pa.large_string(), len(batch), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists, decoded.cast(pa.string())], [c.split()[0] for c in _ENCODED.split(", ")])


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode each text to ids with their source spans, and decode the ids again.

    Takes `doc_id` and `text`; other columns are ignored. `model` is the path of
    a SentencePiece model that every executor can read. Returns per row doc_id,
    ids (the end id last), starts and ends (the first byte of each id in the
    UTF-8 text and the one behind its last; the end id spans nothing) and
    decoded, the text that the ids stand for. A null or empty text has the end
    id alone and decodes to an empty text. An empty table gives an empty one.
    """
    return map_batches(docs.select("doc_id", "text"), partial(_encode, model=model), _ENCODED)


def default_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ids every document has, with checksums of its ids and of the text decoded from them."""
    encoded = encode_documents(spark.read.parquet(table_path(tables_dir, "documents")), default_model())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
