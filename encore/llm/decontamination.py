"""Passages of benchmark items in documents, found in a positional inverted index.

The index holds, for every shard of documents, the positions of each word. A
passage is looked up from its rarest word in the shard: that word's positions,
shifted to where the passage would begin, are intersected with the shifted
positions of the next rarest word, and so on. What remains is an exact match;
with some slack per word it is a match by proximity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.joins import join_facts, map_batches
from encore.llm.words import ALPHANUMERIC, slices, split_words
from encore.session import checkpointed, table_path

#: Characters of items that are looked up in one pass over the index.
BLOCK_CHARS = 16 << 20

_INDEX = "terms binary, ends binary, positions binary, doc_ids binary, bounds binary"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        order = np.argsort(words.hashes, kind="stable")
        terms = words.hashes[order]
        last = np.flatnonzero(np.append(terms[1:] != terms[:-1], True)) if len(terms) else np.zeros(0, np.int64)
        parts = terms[last], last + 1, order.astype(np.int32), batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64), words.bounds
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], [x.split()[0] for x in _INDEX.split(", ")])


def index_positions(docs: DataFrame) -> DataFrame:
    """The positional inverted index of `docs` (doc_id, text): one row per shard of a few megabytes of text."""
    return map_batches(docs.select("doc_id", "text"), _index, _INDEX)


def _windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of `size` words as rows, their lengths, and the text of each; a shorter text is one window."""
    words = split_words(texts, ALPHANUMERIC)
    counts = np.diff(words.bounds)
    whole = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), whole)
    first = np.arange(len(text)) - np.repeat(np.cumsum(whole) - whole, whole) + words.bounds[:-1][text]
    at = np.minimum(first[:, None] + np.arange(size), max(len(words.hashes) - 1, 0))
    return words.hashes[at] if len(text) else np.zeros((0, size), np.uint64), np.minimum(counts[text], size), text


def _find(terms, ends, order, bounds, windows, lengths, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows occur at which word positions of a shard."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(terms) or not len(windows):
        return nothing
    size = windows.shape[1]
    term = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
    used = np.arange(size) < lengths[:, None]
    begins = np.concatenate([[0], ends[:-1]])
    count = np.where(terms[term] == windows, ends[term] - begins[term], 0)
    alive = np.flatnonzero((count > 0).all(1, where=used))
    if not len(alive):
        return nothing
    rarest = np.argsort(np.where(used, count, np.iinfo(np.int64).max)[alive], axis=1, kind="stable")
    # A posting is one number: the word's own number, then its position in the shard.
    postings = (np.repeat(np.arange(len(terms)), ends - begins) << 32) | order
    offset = rarest[:, 0]
    word = term[alive, offset]
    many = ends[word] - begins[word]
    row = np.repeat(np.arange(len(alive)), many)
    start = order[np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + begins[word][row]].astype(np.int64) - offset[row]
    row, start = row[start >= 0], start[start >= 0]
    for k in range(1, size):
        offset = rarest[row, k]
        wanted = (term[alive[row], offset] << 32) + start + offset
        near = np.minimum(np.searchsorted(postings, wanted - np.minimum(slack, start + offset)), len(postings) - 1)
        held = (postings[near] <= wanted + slack) & (postings[near] >= wanted - slack) | (k >= lengths[alive[row]])
        row, start = row[held], start[held]
    text = np.searchsorted(bounds, start, "right")
    inside = start + lengths[alive[row]] <= bounds[np.minimum(text, len(bounds) - 1)]
    return alive[row[inside]], start[inside]


def _search(batches: Iterator[pa.RecordBatch], items: pa.Table, size: int, slack: int) -> Iterator[pa.RecordBatch]:
    windows, lengths, item = _windows(items["text"].combine_chunks(), size)
    names = np.array(items["item_id"].to_pylist(), object)
    for batch in batches:
        for terms, ends, order, ids, bounds in zip(*(batch[i].to_pylist() for i in range(5)), strict=True):
            terms, ends, order = np.frombuffer(terms, np.uint64), np.frombuffer(ends, np.int64), np.frombuffer(order, np.int32)
            ids, bounds = np.frombuffer(ids, np.int64), np.frombuffer(bounds, np.int64)
            row, start = _find(terms, ends, order, bounds, windows, lengths, 0)
            change = np.zeros(len(order) + 1, np.int32)
            np.add.at(change, start, 1)
            np.add.at(change, start + lengths[row], -1)
            hit = np.flatnonzero(np.cumsum(change) > 0)
            cuts = np.searchsorted(hit, bounds)
            hits = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), (hit - np.repeat(bounds[:-1], np.diff(cuts))).astype(np.int32))

            def found(row, start, bounds=bounds):
                pairs = np.unique(((np.searchsorted(bounds, start, "right") - 1) << 32) | item[row])
                cuts = np.searchsorted(pairs >> 32, np.arange(len(bounds)))
                return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(names[pairs & 0xFFFFFFFF].tolist(), pa.string()))

            near = _find(terms, ends, order, bounds, windows, lengths, slack) if slack else (row, start)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.diff(bounds)), hits, found(row, start), found(*near)], ["doc_id", "n_words", "hits", "items", "near_items"])


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 2) -> DataFrame:
    """Find every run of `window` consecutive words of an item that a document holds.

    Takes documents (doc_id unique, text) and items (item_id of any type,
    text); other columns are ignored. Words are runs of letters and digits with
    A-Z as a-z. Returns per document: doc_id, n_words, hits (word positions
    inside such runs), items (ids as strings of the items with an exact match)
    and near_items (ids where each word of a run lies within `slack` words of
    its place). An item of fewer words, but not none, is one run; null and
    empty texts match nothing, and items sharing an id count as one.

    Items are looked up in blocks of bounded size. With several blocks, the
    index is kept in the shared checkpoint folder and read once per block.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null and item_id is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    items = items.withColumn("block", F.expr(f"pmod(xxhash64(item_id, text), {blocks})"))
    index = checkpointed(index_positions(docs)) if blocks > 1 else None
    schema = "doc_id long, n_words long, hits array<int>, items array<string>, near_items array<string>"
    found = None
    for k in range(blocks):
        block = items.where(F.col("block") == k).select("item_id", "text").toArrow()
        search = partial(_search, items=block, size=window, slack=slack)
        # A single block is looked up in each shard's index as soon as that is built, by the same worker.
        part = map_batches(index, search, schema) if index is not None else map_batches(docs.select("doc_id", "text"), lambda rows, search=search: search(_index(rows)), schema)
        found = part if found is None else found.union(part)
    if blocks > 1:
        merged = [F.array_distinct(F.flatten(F.collect_list(x))).alias(x) for x in ("hits", "items", "near_items")]
        found = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), *merged)
    return found


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no run of `window` words of any item, with their columns unchanged."""
    found = find_passages(docs, items, window, slack=0).where(F.size("hits") > 0)
    return join_facts(docs, found.select("doc_id"), "left_anti")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many words lie inside 10-word runs of benchmark items, and which items those are."""
    docs, items = (spark.read.parquet(table_path(tables_dir, x)) for x in ("documents", "benchmark"))
    found = find_passages(docs, items)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
