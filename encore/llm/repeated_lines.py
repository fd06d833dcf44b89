"""Removal of lines that repeat earlier text, by overlapping three-line windows.

Three consecutive lines form a window. A window that occurs more than once in
the whole corpus stays where it occurs first, by document id and then by
position; every later occurrence is removed, overlapping ones merged. Long
lines, such as whole paragraphs, are first wrapped at points that depend only
on the words around them, so a passage is cut in the same places wherever it
stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.llm.cells import frequent_cells, is_frequent
from encore.llm.joins import map_batches
from encore.llm.words import Words, mix, slices, split_words
from encore.session import checkpointed, table_path

#: A line of at least so many words is wrapped, and no wrapped line is longer.
WRAP_WORDS = 12
WINDOW = 3


def _rolling(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """`pick` over each run of `size` values, at the run's first value; shorter by size - 1."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def split_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each line, and which lines begin after a line break or at a text's start."""
    n = len(words.hashes)
    breaks = np.cumsum(words.data == 10, dtype=np.int64)[words.starts] if n else np.zeros(0, np.int64)
    fresh = np.ones(n, bool)
    fresh[1:] = breaks[1:] != breaks[:-1]
    fresh[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    begins = fresh.copy()
    if n >= WRAP_WORDS:
        # A word ends a wrapped line if it has the lowest hash of some run of WRAP_WORDS words in its line.
        line = np.cumsum(fresh)
        lowest = _rolling(words.hashes, WRAP_WORDS, np.minimum)
        lowest[line[WRAP_WORDS - 1 :] != line[: len(lowest)]] = 0
        edge = np.zeros(WRAP_WORDS - 1, np.uint64)
        cut = _rolling(np.concatenate([edge, lowest, edge]), WRAP_WORDS, np.maximum) == words.hashes
        begins[1:] |= cut[:-1]
    begins = np.flatnonzero(begins)
    return begins, fresh[begins]


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first line (counted within the text) of each window."""
    begins, _ = split_lines(words)
    if len(begins) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    lengths = np.diff(np.append(begins, len(words.hashes)))
    place = (np.arange(len(words.hashes)) - np.repeat(begins, lengths)).astype(np.uint64)
    lines = mix(np.add.reduceat(mix(words.hashes + place * np.uint64(0x9E3779B97F4A7C15)), begins) + lengths.astype(np.uint64))
    text = np.searchsorted(words.bounds, begins, "right") - 1
    number = np.arange(len(begins)) - np.searchsorted(begins, words.bounds)[text]
    out = lines[: 1 - WINDOW]
    for k in range(1, WINDOW):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + lines[k : len(lines) - WINDOW + 1 + k])
    keep = text[: 1 - WINDOW] == text[WINDOW - 1 :]
    return out[keep], text[: 1 - WINDOW][keep], number[: 1 - WINDOW][keep]


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in slices(batches):
        yield _windows(split_words(batch["text"]))[0]


def _candidates(batches: Iterator[pa.RecordBatch], repeated) -> Iterator[pa.RecordBatch]:
    """The windows that may occur more than once."""
    for batch in slices(batches):
        hashes, text, line = _windows(split_words(batch["text"]))
        kept = is_frequent(repeated.value, hashes)
        yield pa.RecordBatch.from_arrays([pa.array(hashes[kept].view(np.int64)), batch["doc_id"].take(pa.array(text[kept])), pa.array(line[kept].astype(np.int32))], ["hash", "doc_id", "line"])


def _cut(batches: Iterator[pa.RecordBatch], column: str, counted: str) -> Iterator[pa.RecordBatch]:
    """Drop the lines covered by windows that begin at the lines in `column`, each with the space up to the next line."""
    for batch in slices(batches):
        words = split_words(batch["text"])
        begins, fresh = split_lines(words)
        first = np.searchsorted(begins, words.bounds)
        texts, removed = [], []
        for i, repeats in enumerate(batch[column].to_pylist()):
            raw = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes()
            if not repeats:
                texts.append(batch["text"][i].as_py())
                removed.append(0)
                continue
            lines, new = begins[first[i] : first[i + 1]], fresh[first[i] : first[i + 1]]
            gone = np.zeros(len(lines) + WINDOW, bool)
            for k in range(WINDOW):
                gone[np.array(repeats) + k] = True
            gone = gone[: len(lines)]
            lengths = np.diff(np.append(lines, words.bounds[i + 1]))
            at = np.append(words.starts[lines] - words.offsets[i], len(raw))
            parts = [raw[: at[0]]]
            for k in range(len(lines)):
                piece = raw[at[k] : at[k + 1]]
                parts.append(piece if not gone[k] else b"\n" if b"\n" in piece and not new[k] and not gone[k - 1] else b"")
            texts.append(b"".join(parts).decode())
            removed.append(int(lengths[gone].sum()))
        others = {c: batch[c] for c in batch.schema.names if c != column}
        columns = others | {"text": pa.array(texts, pa.string()), counted: pa.array(removed, pa.int64())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Return (doc_id, repeats): the lines where a window begins that occurred before, for documents with any.

    A first pass over the texts finds the windows that may be repeated, and only those are compared.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    repeated = docs.sparkSession.sparkContext.broadcast(frequent_cells(texts, _hashes, 2))
    windows = checkpointed(map_batches(texts, partial(_candidates, repeated=repeated), "hash long, doc_id long, line int"))
    first = windows.groupBy("hash").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "line")).alias("first"))
    later = windows.join(first.where("times > 1").select("hash", "first"), "hash").where(F.struct("doc_id", "line") != F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_list("line").alias("repeats"))


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield _id_keys(batch["doc_id"].to_numpy(zero_copy_only=False))


def _id_keys(ids: np.ndarray) -> np.ndarray:
    return mix(ids.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def without_repeated_lines(docs: DataFrame, counted: str = "removed_words") -> DataFrame:
    """Remove repeated lines from every text, and add how many words that removed in the column `counted`.

    Takes `doc_id` (unique) and `text`; other columns stay as they are, but for
    one that already has this name, which is replaced. Words are
    runs of non-blank characters compared without regard to A-Z or a-z; lines
    without words are not counted. Texts without repeated windows, null and
    empty ones included, come back exactly as they were. A text that repeats
    earlier text as a whole comes back without words. A text without doc_id is
    left alone and makes no other a repeat, and an empty table gives an empty one.
    """
    docs = docs.drop(counted)
    column = "_" + max([*docs.columns, counted], key=len)
    repeats = checkpointed(repeated_windows(docs).withColumnRenamed("repeats", column))
    known = docs.sparkSession.sparkContext.broadcast(frequent_cells(repeats.select("doc_id").where("doc_id is not null"), _ids, 1))

    @F.pandas_udf("boolean")
    def repeats_text(ids: pd.Series) -> pd.Series:
        return pd.Series(is_frequent(known.value, _id_keys(ids.to_numpy())))

    repeated = repeats_text(F.coalesce("doc_id", F.lit(0).cast("long")))
    # Only texts with repeats are shuffled to their lines, and so at every size; the others stay where they are.
    touched = docs.where(repeated).join(repeats.hint("merge"), "doc_id", "left")
    cut = map_batches(touched, partial(_cut, column=column, counted=counted), StructType([*docs.schema.fields]).add(counted, "long"))
    others = docs.where(~repeated).withColumn(counted, F.lit(0).cast("long"))
    return others.unionByName(cut.select(*docs.columns, counted))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier text, and how many words that removed."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return without_repeated_lines(docs.select("doc_id", "text"))
