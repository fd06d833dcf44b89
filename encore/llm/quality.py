"""Quality rules: documents whose statistics are robust outliers of their language and source.

Every document becomes a short vector of transformed statistics. For each
language and source, a minimum-covariance-determinant estimate finds the centre
and spread of the regular half: starting from medians, it repeatedly keeps the
closest half of the documents and estimates anew from them, over all documents
of the group. A document is rejected by its Mahalanobis distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.joins import join_facts, map_batches
from encore.llm.words import mix, shingles, slices, split_words
from encore.session import checkpointed, table_path

#: The statistics, and for each the least standard deviation worth noticing: groups without any spread would
#: otherwise reject the slightest difference.
STATISTICS = {"symbols": 0.06, "capitals": 0.06, "marks": 0.08, "word_length": 0.12, "repeated": 0.1, "same_lines": 0.1}
#: Imaginary regular words added to each text, so that a few odd words in a short text are no outlier.
EXTRA_WORDS = 20
#: Sources with fewer documents in a language are judged together, and so are small languages.
LEAST_DOCS = 200
STEPS = 4
#: Greatest squared distance, in units where half of a group's documents lie within the median of a
#: chi-squared distribution with six degrees of freedom.
MEDIAN, CUTOFF = 5.35, 57.0

_N = len(STATISTICS)
_COUNTS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, x array<double>"
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARK = np.array([0x20 < b < 0x80 and not chr(b).isalnum() for b in range(256)])
_CAPITAL = np.array([0x41 <= b <= 0x5A for b in range(256)])


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many entries are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _repeats(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which entries equal another entry of the same text, the first one included."""
    keys = mix(keys + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order] = same[1:] | same[:-1]
    return found


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch["text"], lower=False)
        counts = np.diff(words.bounds)
        symbols = _per_text(_SYMBOL[words.data], words.offsets)
        letters = _per_text((words.data & 0xC0) != 0x80, words.offsets)
        blank = _per_text((words.data == 32) | ((words.data >= 9) & (words.data <= 13)), words.offsets)
        chars = letters - blank

        triples, bounds = shingles(words, 3)
        text = np.repeat(np.arange(len(counts)), np.diff(bounds))
        begin = np.flatnonzero(_repeats(triples, text) & (counts[text] >= 3))
        begin += (words.bounds[:-1] - bounds[:-1])[text[begin]]
        inside = np.zeros(len(words.hashes), bool)
        for k in range(3):
            inside[begin + k] = True
        repeated = _per_text(inside, words.bounds)

        same_lines = np.zeros(len(counts), np.int64)
        for i in np.flatnonzero(_per_text(words.data == 10, words.offsets) > 0).tolist():
            lines = [x for x in words.data[words.offsets[i] : words.offsets[i + 1]].tobytes().split(b"\n") if x.strip(b" \t\n\v\f\r")]
            same_lines[i] = len(lines) - len(set(lines))

        n = counts + EXTRA_WORDS
        x = np.stack(
            [
                np.sqrt(symbols / n), np.sqrt(_per_text(_CAPITAL[words.data], words.offsets) / (chars + 5 * EXTRA_WORDS)),
                np.sqrt(_per_text(_MARK[words.data], words.offsets) / n), np.log((chars + 5 * EXTRA_WORDS) / n),
                np.sqrt(repeated / n), np.sqrt(same_lines / (n / 10)),
            ],
            1,
        )
        columns = [batch["doc_id"], *map(pa.array, (counts, chars, symbols, same_lines, repeated))]
        x = pa.ListArray.from_arrays(np.arange(0, x.size + 1, _N, dtype=np.int32), x.ravel())
        yield pa.RecordBatch.from_arrays([*columns, x], [c.split()[0] for c in _COUNTS.split(", ")])


def _distance(x: str, centre: str, inverse: str) -> Column:
    """The squared Mahalanobis distance, of arrays."""
    terms = [f"({x}[{i}] - {centre}[{i}]) * ({x}[{j}] - {centre}[{j}]) * {inverse}[{i * _N + j}]" for i in range(_N) for j in range(_N)]
    return F.expr(" + ".join(terms))


def _invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from its sums."""
    least = np.diag(np.square(list(STATISTICS.values())))
    for batch in batches:
        rows = []
        for cell, n, sums, products in batch.itertuples(index=False):
            centre = np.array(sums) / n
            spread = np.array(products).reshape(_N, _N) / n - np.outer(centre, centre)
            rows.append((cell, centre, np.linalg.inv(spread + least).ravel()))
        yield pd.DataFrame(rows, columns=["cell", "centre", "inverse"])


def _estimate(rows: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of each cell: (cell, centre, inverse, scale)."""
    medians = [F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(_N)]
    start = [1 / s**2 if i == j else 0.0 for i, s in enumerate(STATISTICS.values()) for j in range(_N)]
    now = rows.groupBy("cell").agg(F.array(*medians).alias("centre")).withColumn("inverse", F.array(*map(F.lit, start)))
    for step in range(STEPS + 1):
        far = checkpointed(rows.join(now, "cell").select("cell", "x", _distance("x", "centre", "inverse").alias("far")))
        half = far.groupBy("cell").agg(F.percentile_approx("far", 0.5, 1000).alias("half"))
        if step == STEPS:
            return now.join(half, "cell").withColumn("scale", F.lit(MEDIAN) / F.greatest("half", F.lit(MEDIAN)))
        near = far.join(half, "cell").where("far <= half")
        sums = [F.sum(F.col("x")[i]) for i in range(_N)]
        products = [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(_N) for j in range(_N)]
        sums = near.groupBy("cell").agg(F.count("*").alias("n"), F.array(*sums).alias("sums"), F.array(*products).alias("products"))
        now = checkpointed(sums.mapInPandas(_invert, "cell string, centre array<double>, inverse array<double>"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every document and decide which to keep.

    Takes `doc_id` (unique), `text`, `lang` and `source` (either may be null,
    which counts as a value); other columns are ignored. Returns doc_id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    distance and kept. A text fails outright with under 50 words or when over
    half of its words lie in three-word runs it repeats; null and empty texts
    have no words and fail. The others are kept unless they are outliers.
    """
    counts = checkpointed(map_batches(docs.select("doc_id", "text"), _measure, _COUNTS))
    counts = counts.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    labels = docs.select("doc_id", F.to_json(F.array("lang")).alias("lang"), F.to_json(F.array("lang", "source")).alias("both"))
    rows = counts.where("not base_failed").select("doc_id", "x").join(labels, "doc_id")
    groups = rows.groupBy("lang", "both").agg(F.count("*").alias("n_both"))
    groups = groups.join(groups.groupBy("lang").agg(F.sum("n_both").alias("n_lang")), "lang")
    cell = F.when(F.col("n_both") >= LEAST_DOCS, F.col("both")).when(F.col("n_lang") >= LEAST_DOCS, F.col("lang")).otherwise("")
    groups = checkpointed(groups.select("both", cell.alias("cell")))
    rows = checkpointed(rows.join(groups, "both").select("doc_id", "x", "cell"))
    judged = rows.join(_estimate(rows), "cell").select("doc_id", (_distance("x", "centre", "inverse") * F.col("scale")).alias("distance"))
    out = counts.drop("x").join(judged, "doc_id", "left")
    return out.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF))


def without_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their columns unchanged."""
    return join_facts(docs, judge_quality(docs).where("not kept").select("doc_id"), "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return judge_quality(spark.read.parquet(table_path(tables_dir, "documents")))
