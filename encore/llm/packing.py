"""Cost-balanced packing of documents into training sequences.

A document of n tokens costs n for the linear layers plus a share of n squared
for attention within the document. Every few megabytes of text are packed on
their own: what exceeds a sequence is cut off in full sequences, and the rest,
longest first, goes to the sequence with the lowest cost that has room. When
nothing has room, the document is cut to fill the emptiest sequence. The last
tokens of a group form sequences whose lengths are powers of two, so no
padding is needed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.joins import map_batches
from encore.llm.words import slices
from encore.session import table_path

LENGTH = 2048
END = 1
#: Attention's cost for each pair of tokens of a document, next to 1 for each token: about even at 2,048 tokens.
PAIR_COST = 1 / 2048

_PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_encoders: dict = {}


def _encoder(path: str):
    """The process's encoder; loading one takes a second."""
    if path not in _encoders:
        from encore.llm.byte_pairs import Encoder

        _encoders[path] = Encoder(path)
    return _encoders[path]


def pack(lengths: np.ndarray, size: int = LENGTH, pair_cost: float = PAIR_COST) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given lengths: (document, start, length, sequence, offset) of each piece."""
    pieces, sequence = [], 0
    for doc in np.flatnonzero(lengths >= size).tolist():
        for start in range(0, int(lengths[doc]) // size * size, size):
            pieces.append((doc, start, size, sequence, 0))
            sequence += 1
    rest = lengths % size
    total = int(rest.sum())
    capacity = [size] * (total // size) + [1 << k for k in range(size.bit_length() - 1, -1, -1) if total % size & 1 << k]
    room, cost, used = np.array(capacity, np.int64), np.zeros(len(capacity)), np.zeros(len(capacity), np.int64)
    for doc in np.argsort(-rest, kind="stable").tolist():
        start, left = int(lengths[doc] - rest[doc]), int(rest[doc])
        while left:
            fits = np.where(room >= left, cost, np.inf)
            to = int(fits.argmin())
            if fits[to] == np.inf:
                to = int(room.argmax())
            length = min(left, int(room[to]))
            pieces.append((doc, start, length, sequence + to, int(used[to])))
            room[to] -= length
            used[to] += length
            cost[to] += length + pair_cost * length * length
            start, left = start + length, left - length
    return pieces


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int, size: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer)
    first = TaskContext.get().partitionId() << 36
    for batch in slices(batches):
        ids, bounds = encoder.encode(batch["text"])
        lengths = np.diff(bounds) + 1
        with_end = np.insert(ids, bounds[1:], end).astype("<u4").tobytes()
        begins = np.cumsum(lengths) - lengths
        doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pack(lengths, size), strict=True))
        at = ((begins[doc] + start) * 4).tolist()
        parts = [with_end[a : a + n] for a, n in zip(at, (length * 4).tolist(), strict=True)]
        columns = [batch["doc_id"].take(pa.array(doc)), start, length, pa.array(parts, pa.binary()), lengths[doc], sequence + first, offset]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [c.split()[0] for c in _PIECE.split(", ")])
        first += int(sequence.max()) + 1


def pack_documents(docs: DataFrame, tokenizer: str, end: int = END, size: int = LENGTH) -> DataFrame:
    """Cut and pack all documents into sequences of at most `size` tokens, a power of two.

    Takes `doc_id` and `text`; other columns are ignored. `tokenizer` is the
    path of a byte-level BPE file that every executor can read. A document's
    tokens are its text's ids and then `end`; a null or empty text is `end`
    alone. Returns one row per piece: doc_id, start and length within the
    document, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset within the sequence. Every token lies in exactly one piece, and
    every sequence is filled without gaps to a power of two.
    """
    return map_batches(docs.select("doc_id", "text"), partial(_pack, tokenizer=tokenizer, end=end, size=size), _PIECE)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences, with a checksum of each piece."""
    pieces = pack_documents(spark.read.parquet(table_path(tables_dir, "documents")), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
