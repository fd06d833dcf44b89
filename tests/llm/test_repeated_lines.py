"""Removal of repeated lines against a plain version. All texts are made up for these tests."""

from __future__ import annotations

import random

import pyarrow as pa

from encore.llm.repeated_lines import split_lines, without_repeated_lines
from encore.llm.words import split_words


def without_repeats(texts):
    """Each text's words that are in no window of three lines seen before."""
    seen, out = set(), []
    for text in texts:
        words = split_words(pa.array([text], pa.string()))
        begins = [*split_lines(words)[0].tolist(), len(words.hashes)]
        plain = (text or "").split()
        lines = [tuple(w.lower() for w in plain[a:b]) for a, b in zip(begins, begins[1:], strict=False)]
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if window in seen:
                gone |= {i, i + 1, i + 2}
            seen.add(window)
        out.append([w for i, line in enumerate(zip(begins, begins[1:], strict=False)) if i not in gone for w in plain[line[0] : line[1]]])
    return out


def test_repeats_match_a_plain_search(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(rng.randint(20, 90)) for _ in range(12)] + ["Home\nNews\nAbout us\nContact", "a\nb\nc"]
    texts = [None, "", " \n ", "one\ntwo\nthree", "One\nTWO\nthree", "x\n" * 50, prose(60_000)]
    for _ in range(250):
        parts = [rng.choice(shared) if rng.random() < 0.4 else prose(rng.randint(1, 60)) for _ in range(rng.randint(1, 5))]
        texts.append(rng.choice(["\n", " ", "\n\n"]).join(parts))
    texts += texts[7:17]
    rows = [(i, text, i, "kept") for i, text in enumerate(texts)] + [(None, texts[7], -1, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int, _repeats string").repartition(4)
    found = without_repeated_lines(docs).collect()
    got = {r.doc_id: r for r in found if r.doc_id is not None}
    assert len(found) == len(rows) and all(r._repeats == "kept" for r in found)
    assert next(r.text for r in found if r.doc_id is None) == texts[7]
    for i, want in enumerate(without_repeats(texts)):
        assert (got[i].text or "").split() == want
        assert got[i].removed_words == len((texts[i] or "").split()) - len(want)
        if not got[i].removed_words:
            assert got[i].text == texts[i]
