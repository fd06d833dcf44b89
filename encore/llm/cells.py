"""Which of many keys occur often, in a fixed amount of memory.

Keys are counted in cells, a power of two of them, by their lowest bits. One bit
per cell, whether it was hit often enough, goes to every task. A key in a cell
that was not is rare for certain. Keys can share a cell, so some rare ones pass
too; what follows must count the keys themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm.joins import map_batches

#: One bit each is sent to every executor, 32 MB in all.
CELLS = 1 << 28
#: Cells that are counted together; a place among them fits 16 bits.
_GROUP = 1 << 16
#: Keys that a task collects before it passes them on.
_COLLECTED = 1 << 22


def is_frequent(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are certainly rare."""
    cell = (keys & np.uint64(len(bits) * 8 - 1)).astype(np.int64)
    return (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1


def _places(batches: Iterator[pa.RecordBatch], keys: Callable, least: int, cells: int) -> Iterator[pa.RecordBatch]:
    def rows(found: list[np.ndarray]) -> pa.RecordBatch:
        cell = np.sort(np.concatenate(found))
        # More than `least` of a cell say no more than `least` do.
        cell = cell[np.append(np.ones(min(least, len(cell)), bool), cell[least:] != cell[:-least])]
        group, first = np.unique(cell // _GROUP, return_index=True)
        offsets = pa.py_buffer((np.append(first, len(cell)) * 2).astype(np.int32))
        places = pa.Array.from_buffers(pa.binary(), len(group), [None, offsets, pa.py_buffer((cell % _GROUP).astype("<u2"))])
        return pa.RecordBatch.from_arrays([pa.array(group, pa.int32()), places], ["group", "places"])

    found, collected = [], 0
    for some in keys(batches):
        found.append((some & np.uint64(cells - 1)).astype(np.int64))
        collected += len(some)
        if collected >= _COLLECTED:
            yield rows(found)
            found, collected = [], 0
    if collected:
        yield rows(found)


def _sums(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Count each cell; the rows come sorted by group, so one group's counts are held at a time."""
    current, counts = None, None
    row = lambda: pa.RecordBatch.from_pydict({"group": pa.array([current], pa.int32()), "frequent": [np.packbits(counts >= least).tobytes()]})
    for batch in batches:
        groups, places = batch["group"].to_numpy(), batch["places"].to_pylist()
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a < b:
                if groups[a] != current:
                    if current is not None:
                        yield row()
                    current, counts = int(groups[a]), np.zeros(_GROUP, np.int64)
                counts += np.bincount(np.frombuffer(b"".join(places[a:b]), "<u2"), minlength=_GROUP)
    if current is not None:
        yield row()


def frequent_cells(df: DataFrame, keys: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], least: int, cells: int = CELLS) -> np.ndarray:
    """The bits of all cells that the keys of `df` hit `least` times or more.

    `keys` turns Arrow batches into arrays of unsigned 64-bit keys.
    """
    places = map_batches(df, partial(_places, keys=keys, least=least, cells=cells), "group int, places binary")
    sums = map_batches(places.repartition("group").sortWithinPartitions("group"), partial(_sums, least=least), "group int, frequent binary")
    bits = np.zeros((cells // _GROUP, _GROUP // 8), np.uint8)
    for group, found in sums.collect():
        bits[group] = np.frombuffer(found, np.uint8)
    return bits.reshape(-1)
