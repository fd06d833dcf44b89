"""Stretches of text that repeat the same words over and over.

A run has a shortest period and ends where a neighbouring word breaks it. The
root of a run is a Lyndon word, a word sequence smaller than all its other
ends, under the order of words or under the reverse one. Grouping the places of
a text by their longest Lyndon word, the first phase of a suffix sorter that
never needs the second, finds all roots under both orders. Equal roots that
follow each other are a run's core, which common extensions complete.

Few texts hold such stretches. Four consecutive words of a run stand again one
period away, so the grouping gets only places where that can be true.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm.joins import map_batches
from encore.llm.words import Words, gather, mix, shingles, slices, split_words

_FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_SHINGLE = 4


def lyndon_groups(ranks: list[int]) -> tuple[list[int], list[int]]:
    """Group places by the longest Lyndon word that begins there: each place's group, and each group's word length.

    `ranks` begins with 0 and holds numbers from 0 on; a 0 ends a text.

    Groups start with equal first words and are taken from the greatest down.
    The word of the group at hand is appended to those of the nearest places
    before it that are still to come, once for each member that has this place
    before it; such places form new groups just above their old one.
    """
    top = max(ranks)
    group, length = list(ranks), [1] * (top + 1)
    above, below = [*range(1, top + 1), 0], [*range(-1, top)]
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    #: The nearest place, itself included, whose group is still to come; shortened when followed.
    open_before = list(range(len(ranks)))
    current = top
    while current > 0:
        placed = [x for x in members[current] if group[x] == current]
        members[current] = []
        for x in placed:
            open_before[x] = x - 1
        followers: dict[int, int] = {}
        for x in placed:
            found = x
            while open_before[found] != found:
                open_before[found] = open_before[open_before[found]]
                found = open_before[found]
            if ranks[found]:
                followers[found] = followers.get(found, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for x, times in followers.items():
            moved.setdefault((group[x], times), []).append(x)
        # A word with more repeats appended is greater, so it comes to stand higher.
        for old, times in sorted(moved, reverse=True):
            new = len(length)
            length.append(length[old] + times * length[current])
            members.append(moved[old, times])
            for x in moved[old, times]:
                group[x] = new
            # Directly above the old group, so below those with more repeats, which were placed before.
            above.append(above[old])
            below.append(old)
            below[above[old]] = new
            above[old] = new
        current = below[current]
    return group, length


def find_runs(codes: np.ndarray, least: int, times: int) -> set[tuple[int, int, int]]:
    """The runs of at least `least` words and `times` periods: start, length and period.

    `codes` holds numbers from 1 on, and a 0 before, between and behind texts.
    """
    words, found = codes.tolist(), set()
    top = int(codes.max(initial=0)) + 1
    for ranks in (words, np.where(codes > 0, top - codes, 0).tolist()):
        group, length = lyndon_groups(ranks)
        groups, periods = np.array(group), np.array(length)[group]
        following = np.minimum(np.arange(len(codes)) + periods, len(codes) - 1)
        repeated = (codes > 0) & (groups[following] == groups)
        first = repeated.copy()
        first[following[repeated]] = False
        for begin in np.flatnonzero(first).tolist():
            period, end = length[group[begin]], begin
            while group[end] == group[begin]:
                end += period
            start = begin
            while words[start - 1] and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while words[end] and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, times * period):
                found.add((start, end - start, period))
    return found


def _possible(words: Words, least: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and lengths of stretches in which every four consecutive words recur close enough for a run."""
    hashes, bounds = shingles(words, _SHINGLE)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) + np.repeat(words.bounds[:-1] - bounds[:-1], counts)
    key = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    gap = np.where(np.diff(key[order]) == 0, np.diff(place[order]), len(words.hashes) + 1)
    nearest = np.full(len(hashes), len(words.hashes) + 1)
    nearest[order[1:]] = gap
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
    kept = np.flatnonzero(nearest <= len(words.hashes))
    while True:
        edges = np.flatnonzero((np.diff(kept, prepend=-2) > 1) | (np.diff(text[kept], prepend=-1) > 0))
        lengths = np.diff(edges, append=len(kept)) + _SHINGLE - 1
        # A run in a stretch has a period of at most its length over `times`.
        good = (np.repeat(lengths, lengths - _SHINGLE + 1) >= np.maximum(least, times * nearest[kept]))
        if good.all():
            return place[kept[edges]], lengths
        kept = kept[good]


def _collapse(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts' words, joined by single blanks, without those behind the first period of a run."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    text = words.text_of_word()[kept]
    blank = np.append(text[1:] == text[:-1], False)[: len(kept)]
    lengths = (words.ends - words.starts)[kept] + blank
    data = np.append(words.data, np.uint8(0x20))[gather(words.starts[kept], lengths)]
    ends = np.cumsum(lengths)
    data[ends[blank] - 1] = 0x20
    offsets = np.concatenate([[0], ends])[np.searchsorted(text, np.arange(len(words.bounds)))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def _runs(batches: Iterator[pa.RecordBatch], least: int, times: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch["text"], lower=False)
        begins, lengths = _possible(words, least, times)
        found = np.zeros((0, 3), np.int64)
        if len(begins):
            codes = np.zeros(int(lengths.sum()) + len(begins) + 1, np.int64)
            at = np.cumsum(lengths + 1) - lengths
            codes[gather(at, lengths)] = pd.factorize(words.hashes[gather(begins, lengths)])[0] + 1
            found = np.array(sorted((s, p, n) for s, n, p in find_runs(codes, least, times)), np.int64).reshape(-1, 3)[:, [0, 2, 1]]
            stretch = np.searchsorted(at, found[:, 0], "right") - 1
            found[:, 0] += begins[stretch] - at[stretch]
        collapsed = _collapse(words, found)
        bounds = np.searchsorted(found[:, 0], words.bounds)
        found[:, 0] -= np.repeat(words.bounds[:-1], np.diff(bounds))
        runs = pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), collapsed], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """Find every run of at least `least` words and `times` periods, and the texts without their repeats.

    Takes `doc_id` and `text`; other columns are ignored. Words are what stands
    between ASCII white space and compare exactly. Returns per row doc_id, runs
    (start, the number of the first word from 0 on; length and period in words;
    by start, then period) and collapsed, the words that are not behind the
    first period of any run, joined by single blanks. A text without words or a
    null has no runs and collapses to an empty text. An empty table gives an
    empty one. `least` must be 6 or more and `times` 4 or more.
    """
    if times < 4 or least < 6:
        raise ValueError("runs need at least 4 periods and 6 words")
    return map_batches(docs.select("doc_id", "text"), partial(_runs, least=least, times=times), _FOUND)
