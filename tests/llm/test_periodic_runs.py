"""Periodic runs against a plain search. All texts are made up for these tests."""

from __future__ import annotations

import random

import pytest

from encore.llm.periodic_runs import lyndon_groups, periodic_runs


def runs_of(words, least=6, times=4):
    """Every period is tried at every place."""
    out = []
    for period in range(1, len(words) // times + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        begin = 0
        for i, x in enumerate(same):
            if not x:
                length = i - begin + period
                inner = words[begin : begin + length]
                shorter = any(inner[q:] == inner[:-q] for q in range(1, period))
                if i > begin and length >= max(least, times * period) and not shorter:
                    out.append((begin, length, period))
                begin = i + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_lyndon_words():
    rng = random.Random(2)
    for _ in range(500):
        ranks = [0, *(rng.choice([0, 1, 1, 2, 2, 3]) for _ in range(rng.randint(0, 25))), 0]
        group, length = lyndon_groups(ranks)
        for i, rank in enumerate(ranks):
            if rank:
                rest = ranks[i : ranks.index(0, i)]
                assert length[group[i]] == next((k for k in range(1, len(rest)) if rest[k:] < rest), len(rest))


def test_runs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "x " * 5, "x " * 6, "X x " * 4, "a b c " * 50_000 + "x " * 10_000]
    for _ in range(1_500):
        parts = []
        for _ in range(rng.randint(1, 6)):
            root = rng.choices("abcé"[: rng.randint(2, 4)], k=rng.randint(1, 6))
            parts += (root * 9)[: rng.randint(1, len(root) * 8)]
        texts.append(rng.choice([" ", "  ", "\n", "\x0b"]).join(parts))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = runs_of(words) if len(words) < 1_000 else [(0, 150_000, 3), (150_000, 10_000, 1)]
        assert [tuple(r) for r in got[i].runs] == want
        dropped = {w for start, length, period in want for w in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for n, w in enumerate(words) if n not in dropped)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs(docs).collect() == []
    with pytest.raises(ValueError):
        periodic_runs(docs, times=2)
