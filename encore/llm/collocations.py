"""Phrases whose words stand together more often than their parts do apart.

Every word opens one window of the longest phrase length, padded where its
piece of text ends. Only these windows are counted; the counts of all shorter
phrases are sums over them, which one ROLLUP forms prefix by prefix.

Most windows of a text are seen once or twice and hold no phrase that is
frequent enough. Earlier passes count single words, then pairs of frequent
words, and so on, in a fixed number of cells. A window is padded from where its
cell stays below the threshold. Phrases can share a
cell, so that keeps some needless words but never loses a frequent phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.cells import CELLS, frequent_cells, is_frequent
from encore.llm.joins import map_batches
from encore.llm.words import NOT_BLANK, Words, gather, hash_spans, mix, slices, split_words, text_bytes
from encore.session import checkpointed, table_path

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = NOT_BLANK & ~_BREAKS


class _Phrases(NamedTuple):
    """The words of a slice and, by number of words from 0 on, the keys of the phrases that begin at them and which are frequent."""

    words: Words
    keys: list[np.ndarray]
    frequent: list[np.ndarray]


def _phrases(batch: pa.RecordBatch, bits: np.ndarray, longest: int, known: int) -> _Phrases:
    """Phrases of up to `longest` words whose parts are frequent by the cells, as are those of up to `known` words themselves."""
    words = split_words(batch["text"], _WORD)
    piece, text = np.concatenate([[0], np.cumsum(_BREAKS[words.data])])[words.starts], words.text_of_word()
    together = np.append((piece[1:] == piece[:-1]) & (text[1:] == text[:-1]), False)[: len(text)]
    later = lambda x, by: np.append(x[by:], np.zeros(min(by, len(x)), x.dtype))
    names, offsets = text_bytes(batch["lang"])
    # Scrambled once more, as the language's name can be a word too.
    language = mix(hash_spans(names, offsets[:-1], offsets[1:]))[text]
    keys, frequent = [language], [np.ones(len(text), bool)]
    for size in range(1, longest + 1):
        keys.append(mix(keys[-1] * np.uint64(0x9E3779B97F4A7C15) + later(words.hashes, size - 1)))
        found = frequent[-1] & later(frequent[-1], 1) & together if size > 1 else frequent[0]
        if size <= known:
            found = found & is_frequent(bits, keys[-1])
        frequent.append(found)
    return _Phrases(words, keys, frequent)


def _keys(batches: Iterator[pa.RecordBatch], frequent, size: int) -> Iterator[np.ndarray]:
    """The keys of all phrases of `size` words whose parts are frequent."""
    for batch in slices(batches):
        phrases = _phrases(batch, frequent.value, size, size - 1)
        yield phrases.keys[-1][phrases.frequent[-1]]


def _windows(batches: Iterator[pa.RecordBatch], frequent, longest: int) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each slice with their counts; null words are padding."""
    for batch in slices(batches):
        words, keys, found = _phrases(batch, frequent.value, longest, longest)
        codes, distinct = pd.factorize(words.hashes)
        first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
        lengths = (words.ends - words.starts)[first]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        spelled = pa.Array.from_buffers(pa.string(), len(distinct), [None, pa.py_buffer(offsets), pa.py_buffer(words.data[gather(words.starts[first], lengths)])])
        spelled = pc.ascii_lower(spelled)
        # A window is as long as the longest frequent phrase that begins with it.
        size = np.sum(found[1:], axis=0)
        _, at, counts = np.unique(np.choose(size, keys), return_index=True, return_counts=True)
        columns = [np.where(size[at] > k, codes[np.minimum(at + k, len(codes) - 1)], -1) for k in range(longest)] if len(codes) else [codes] * longest
        taken = [spelled.take(pa.array(c, mask=c < 0)) for c in columns]
        yield pa.RecordBatch.from_arrays(
            [batch["lang"].take(pa.array(words.text_of_word()[at])), *taken, pa.array(counts, pa.int64())],
            ["lang", *(f"w{k}" for k in range(1, longest + 1)), "n"],
        )


def phrase_counts(docs: DataFrame, least: int = 30, longest: int = 4, cells: int = CELLS) -> DataFrame:
    """How often each phrase of up to `longest` words occurs in each language, if `least` times or more.

    Takes `text` and `lang`. A phrase lies within a piece of text between the
    characters . , ; : ! ? and line ends; A-Z count as a-z. Returns lang, size
    (number of words), phrase (joined by one blank) and n; the row of size 0
    holds the number of all words of the language.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    frequent = np.zeros(cells // 8, np.uint8)
    for size in range(1, longest + 1):
        sent = spark.sparkContext.broadcast(frequent)
        frequent = frequent | frequent_cells(texts, partial(_keys, frequent=sent, size=size), least, cells)
        sent.destroy()
    names = [f"w{k}" for k in range(1, longest + 1)]
    sent = spark.sparkContext.broadcast(frequent)
    windows = map_batches(texts, partial(_windows, frequent=sent, longest=longest), f"lang string, {', '.join(f'{c} string' for c in names)}, n long")
    # The grouping id has one bit for each column that was summed over, the last column's lowest.
    counted = windows.groupBy("lang", *names).agg(F.sum("n").alias("n"))
    summed = counted.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    size = F.lit(longest) - F.length(F.regexp_replace(F.bin("summed"), "0", ""))
    whole = F.expr(f"element_at(array('', {', '.join(names)}), cast(size + 1 as int))").isNotNull()
    return (
        summed.withColumn("size", size)
        .where((F.col("size") >= 0) & whole & ((F.col("n") >= least) | (F.col("size") == 0)))
        .select("lang", "size", F.concat_ws(" ", *names).alias("phrase"), "n")
    )


def _part(begin: str, length: str) -> str:
    return f"array_join(slice(words, cast({begin} as int), cast({length} as int)), ' ')"


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80) -> DataFrame:
    """Score the phrases of two words or more by how rarely their parts occur without each other.

    Takes `text` and `lang`; other columns are ignored, a null text is empty and
    a null language is `und`. A phrase with a occurrences, cut in two parts with
    l and r, scores a millionth part of 2 a / (l + r), rounded down, at its
    lowest-scoring cut, the first of equals. Phrases of which a longer frequent
    phrase holds `covered` percent of the occurrences are left out. Returns lang,
    phrase, a, l, r, n (words of the language) and score; an empty table gives
    an empty one.
    """
    counts = checkpointed(phrase_counts(docs, least, longest))
    known = counts.where("size > 0").select("lang", "phrase", "n")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr(_part("1", "cut")).alias("first"), F.expr(_part("cut + 1", "size - cut")).alias("rest"))
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        # Decimals, as the product can pass 64 bits.
        .withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    )
    spans = "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), b -> {})))".format(_part("b", "m"))
    longer = phrases.where("size > 2").select("lang", F.explode(F.expr(spans)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(
        f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {covered}"
    )
    totals = counts.where("size = 0").select("lang", "n")
    return free.join(totals, "lang").select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def document_phrases(spark: SparkSession, tables_dir: str, top: int = 2000) -> DataFrame:
    """The `top` collocations of each language in the documents."""
    found = collocations(spark.read.parquet(table_path(tables_dir, "documents")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
