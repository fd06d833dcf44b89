"""Language identification by averaged subword embeddings and a linear softmax.

Words with their edges marked are cut into runs of three and four bytes, and
each run is hashed to one of a fixed number of embeddings. A text is the mean
of its embeddings; a linear layer and a softmax turn it into probabilities.
Both layers are trained by stochastic gradient descent on a bounded sample of
labelled texts. Scoring needs only their product, one number per hash and
language, so the model that is sent to the executors has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.joins import map_batches
from encore.llm.words import slices, text_bytes
from encore.session import table_path

HASHES, WIDTH = 1 << 15, 16
#: Labelled texts to learn from, drawn by the hash of their id.
SAMPLE_TEXTS = 4_000
STEPS, RATE, BATCH = 2_000, 0.5, 32
#: Share of correct answers that the accepted predictions reach on the calibration texts.
PRECISION = 0.99

_BLANK = np.ones(256, bool)
_BLANK[[b for b in range(256) if b >= 0x80 or chr(b).isalpha()]] = False
_FOLD = np.where(_BLANK, 32, np.arange(256)).astype(np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32


class Model(NamedTuple):
    """Scores per hash and language, the softmax's temperature, and the least score to accept."""

    languages: list[str]
    scores: np.ndarray
    temperature: float
    least: float


def _subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the three- and four-byte runs that begin at each byte; runs across a blank hash to 0."""
    folded = np.concatenate([_FOLD[data], np.full(3, 32, np.uint32)])
    three = (folded[:-3] << 16) | (folded[1:-2] << 8) | folded[2:-1]
    four = (three << 8) | folded[3:]
    shift = np.uint32(32 - HASHES.bit_length() + 1)
    a, b = (three * np.uint32(0x9E3779B1)) >> shift, (four * np.uint32(0x85EBCA6B)) >> shift
    inner = folded[1:-2] == 32
    a[inner] = 0
    b[inner | (folded[2:-1] == 32)] = 0
    return a, b


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each whole text's subwords and the share of each: at most HASHES of both, however long the text."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch["text"])
        columns: tuple[list, list] = [], []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            hashes = np.concatenate(_subwords(data[a:b]))
            hashes, found = np.unique(hashes[hashes > 0], return_counts=True)
            columns[0].append(hashes.astype(np.uint16).tobytes())
            columns[1].append((found / max(found.sum(), 1)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.binary()) for x in columns), batch["lang"]], ["hashes", "shares", "lang"])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(seen: list[tuple[np.ndarray, np.ndarray]], labels: list[str], seed: int = 1) -> Model:
    """Fit embeddings and the linear layer on four fifths of the texts, and calibrate on the rest.

    `seen` holds the subword hashes of each text and their shares.
    """
    languages, rng = sorted(set(labels)), np.random.default_rng(seed)
    target = np.array([languages.index(x) for x in labels])
    order = rng.permutation(len(seen))
    held, used = np.split(order, [len(order) // 5])
    used = used if len(used) else order
    embeddings = rng.normal(0, 1 / WIDTH, (HASHES, WIDTH)).astype(np.float32)
    layer = np.zeros((WIDTH, len(languages)), np.float32)
    for step in range(STEPS if seen else 0):
        rows = rng.choice(used, BATCH)
        rate = RATE * (1 - step / STEPS)
        hashes, column = np.unique(np.concatenate([seen[i][0] for i in rows]), return_inverse=True)
        shares = np.zeros((BATCH, len(hashes)), np.float32)
        shares[np.repeat(np.arange(BATCH), [len(seen[i][0]) for i in rows]), column] = np.concatenate([seen[i][1] for i in rows])
        hidden = shares @ embeddings[hashes]
        error = _softmax(hidden @ layer)
        error[np.arange(BATCH), target[rows]] -= 1
        embeddings[hashes] -= rate * shares.T @ (error @ layer.T)
        layer -= rate * hidden.T @ error
    scores = embeddings @ layer
    if not len(held):
        return Model(languages, scores, 1.0, 0.0)
    raw, truth = np.array([seen[i][1] @ scores[seen[i][0]] for i in held]), target[held]
    # The temperature that makes the held-out texts most likely; then the least score that keeps the precision.
    options = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(raw / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in options]
    temperature = float(options[int(np.argmin(loss))])
    sure = _softmax(raw / temperature)
    best, right = sure.max(1), sure.argmax(1) == truth
    order = np.argsort(-best, kind="stable")
    good = np.flatnonzero(np.cumsum(right[order]) >= PRECISION * np.arange(1, len(order) + 1))
    return Model(languages, scores, temperature, float(best[order[good[-1]]]) if len(good) else 1.0)


def _has_letter(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ascii_letter = np.concatenate([[0], np.cumsum(~_BLANK[data] & (data < 0x80))])[offsets]
    found = np.diff(ascii_letter) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)).tolist():
        found[i] = any(map(str.isalpha, texts[i].as_py()))
    return found


def _predict(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, "und"], object)
    scores = model.scores.copy()
    scores[0] = 0
    for batch in slices(batches):
        data, offsets = text_bytes(batch["text"])
        a, b = _subwords(data)
        total, count = np.zeros((len(batch), len(model.languages))), np.zeros(len(batch))
        full = np.flatnonzero(np.diff(offsets) > 0)
        for hashes, over in ((a, 2), (b, 3)):
            for k in range(1, over + 1):  # no run reaches into the next text
                hashes[offsets[1:][np.diff(offsets) >= k] - k] = 0
            if len(full):
                starts = offsets[:-1][full]
                count[full] += np.add.reduceat((hashes > 0).astype(np.int64), starts)
                for j in range(total.shape[1]):
                    total[full, j] += np.add.reduceat(scores[:, j][hashes], starts, dtype=np.float64)
        chances = _softmax(total / np.maximum(count, 1)[:, None] / model.temperature) if total.size else np.zeros((len(batch), 1))
        letters = _has_letter(batch["text"], data, offsets) & bool(model.languages)
        best, score = np.where(letters, chances.argmax(1), len(model.languages)), np.where(letters, chances.max(1), 0.0)
        columns = [batch["doc_id"], pa.array(names[best].tolist(), pa.string()), pa.array(score), pa.array(letters & (score >= model.least))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "accepted"])


def train_on(labelled: DataFrame) -> Model:
    """Train on at most SAMPLE_TEXTS whole texts of `labelled` (doc_id, text, lang), the first by the hash of their id.

    The greatest hash among them is found first, on ids alone. Tasks then count
    the subwords of the texts up to it, and only these counts reach the driver.
    """
    place = F.xxhash64("doc_id")
    rows = labelled.where("text is not null and lang is not null")
    last = rows.select(place.alias("place")).orderBy("place").limit(SAMPLE_TEXTS).agg(F.max("place")).first()[0]
    chosen = rows.where(place <= F.lit(last)).select("text", "lang")
    counted = map_batches(chosen, _features, "hashes binary, shares binary, lang string").limit(SAMPLE_TEXTS).toPandas()
    counted = counted.sort_values(["hashes", "lang"])  # tasks may answer in any order
    seen = [(np.frombuffer(x, np.uint16), np.frombuffer(y, np.float32)) for x, y in zip(counted["hashes"], counted["shares"], strict=True)]
    return train(seen, counted["lang"].tolist())


def predict_language(docs: DataFrame, model: Model) -> DataFrame:
    """Return (doc_id, lang_pred, score, accepted) for whole texts.

    Takes `doc_id` and `text`; other columns are ignored. `score` is the
    calibrated probability of the language. `accepted` is false for texts too
    uncertain to reach the model's precision. A null text or one without any
    letter is `und` with score 0.
    """
    return map_batches(docs.select("doc_id", "text"), partial(_predict, model=model), "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = predict_language(docs, train_on(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
