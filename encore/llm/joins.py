"""Reading whole texts, and joining them with facts about some of them."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.session import checkpointed

#: Numbers that may be sent to every executor, 8 bytes each; beyond that the texts are shuffled.
BROADCAST_NUMBERS = 4_000_000


#: Rows that pass to Python at a time. Texts are long, and a worker's and the executor's buffers hold whole batches.
BATCH_ROWS = 1_000
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _run(batches: Iterator[pa.RecordBatch], function: Callable) -> Iterator[pa.RecordBatch]:
    yield from function(batches)
    # A Python worker lives on after its task, and what it holds in reserve adds up over several stages.
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """`mapInArrow` in small batches, by workers that give their memory back.

    From then on the session passes at most BATCH_ROWS of any table at a time.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_CONF, "10000")) <= BATCH_ROWS:
        conf.set(_BATCH_CONF, str(BATCH_ROWS))
    return df.mapInArrow(partial(_run, function=function), schema)


def join_facts(docs: DataFrame, facts: DataFrame, how: str, numbers: str = "1") -> DataFrame:
    """Join `docs` with `facts` on doc_id, without moving the texts while the facts are few.

    The facts are computed once and measured first: `numbers` is an SQL
    expression for how many numbers a row of theirs holds besides its id.
    """
    facts = checkpointed(facts)
    size = facts.agg(F.sum(F.expr(f"1 + {numbers}"))).first()[0] or 0
    return docs.join(F.broadcast(facts) if size <= BROADCAST_NUMBERS else facts, "doc_id", how)
