"""Secrets in documents, found through a trigram index.

Each rule is a regular expression. From its literal parts follows which letter
triples a text must hold to match at all, as alternatives of sets. The index
maps each such triple to the texts of a slice that hold it; intersecting the
postings leaves few candidates, and only those are searched with the rule
itself. A rule without any required triple searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.joins import map_batches
from encore.llm.words import slices, text_bytes
from encore.session import table_path


class Rule(NamedTuple):
    """A kind of secret: a match counts when group `value` has at least `least` characters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Published token formats of common services, and credentials inside a URL. A URL's scheme is short; without a
#: bound on it, every letter of a long run would start a search to the end of the run.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("google", r"AIza[0-9A-Za-z_-]+", 0, 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    Rule("url_login", r"[a-z][a-z0-9+.-]{0,30}://[^/\s:@]+:([^/\s:@]+)@", 1, 3),
)
RULES = BASE_RULES + SERVICE_RULES

_GAP = "\n\n"  # stands for text of any kind; no rule's literals hold a line break
_MOST = 256


def _literals(tree) -> set[str]:
    """What a match can look like, with a gap wherever the text is open."""
    found = {""}
    for op, arg in tree:
        name = str(op)
        if name == "LITERAL":
            part = {chr(arg).lower()}
        elif name == "SUBPATTERN":
            part = _literals(arg[3])
        elif name == "BRANCH":
            part = set().union(*map(_literals, arg[1]))
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            low, high, inner = arg
            part = _literals(inner)
            part = part | {""} if (low, high) == (0, 1) else {x + _GAP for x in part} if low else {_GAP}
        else:
            part = {_GAP}
        found = {a + b for a in found for b in part}
        if len(found) > _MOST:
            found = {_GAP}
    return found


def required_trigrams(pattern: str) -> list[set[bytes]]:
    """Alternatives of lower-case byte triples; a matching text holds all of one alternative. Empty: no condition."""
    found = []
    for text in _literals(re._parser.parse(pattern)):
        runs = [run.encode() for run in text.split(_GAP)]
        found.append({run[i : i + 3] for run in runs for i in range(len(run) - 2)})
    return found if all(found) else []


def _postings(texts: pa.Array, numbers: np.ndarray) -> np.ndarray:
    """For each numbered triple, which texts hold it."""
    data, offsets = text_bytes(texts)
    holds = np.zeros((int(numbers.max()) + 1, len(texts)), bool)
    if len(data) > 2:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int32)
        found = numbers[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
        at = np.flatnonzero(found)
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + 3 <= offsets[text + 1]
        holds[found[at[inside]], text[inside]] = True
    return holds


def _scan(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    queries = [required_trigrams(rule.pattern) for rule in rules]
    triples = sorted(set().union(*(x for query in queries for x in query)))
    number = {x: i for i, x in enumerate(triples, 1)}
    numbers = np.zeros(1 << 24, np.uint16)
    for x, i in number.items():
        numbers[int.from_bytes(x, "big")] = i
    compiled = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    for batch in slices(batches):
        holds = _postings(batch["text"], numbers)
        texts = batch["text"]
        spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(batch))]
        decoded: dict[int, str] = {}
        for k, (rule, query) in enumerate(zip(rules, queries, strict=True)):
            which = np.ones(len(batch), bool)
            if query:
                which = np.logical_or.reduce([np.logical_and.reduce([holds[number[x]] for x in every]) for every in query])
            for i in np.flatnonzero(which).tolist():
                if i not in decoded:
                    decoded[i] = texts[i].as_py() or ""
                for match in compiled[k].finditer(decoded[i]):
                    if len(match[rule.value]) >= rule.least:
                        spans[i].append((match.start(), k, match.end()))
        found = [[{"kind": rules[k].kind, "start": start, "end": end} for start, k, end in sorted(x)] for x in spans]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Return (doc_id, spans), where spans holds kind, start and end of every match.

    Takes `doc_id` and `text`; other columns are ignored. Positions count code
    points, `end` is exclusive, and spans are ordered by start and then by the
    rules' order. Matches of one kind never overlap. Null and empty texts have
    no spans; repeated rows each get their own result; an empty table gives no
    rows.
    """
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_batches(docs.select("doc_id", "text"), partial(_scan, rules=rules), schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each base kind, where all of them are, and a digest of the base ones."""
    found = find_secrets(spark.read.parquet(table_path(tables_dir, "documents")))
    kinds = [rule.kind for rule in BASE_RULES]

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"].isin(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
