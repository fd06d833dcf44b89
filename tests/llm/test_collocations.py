"""Collocations against plain counting. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from encore.llm.collocations import collocations, phrase_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts, totals


def scored(rows, least):
    out, (counts, totals) = set(), counted(rows)
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[b:e] for p, a in phrases.items() for b in range(len(p)) for e in range(b + 2, len(p) + 1) if e - b < len(p) and 100 * a >= 80 * found[p[b:e]]}
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                out.add((lang, " ".join(p), a, found[p[:k]], found[p[k:]], totals[lang], score))
    return out


def test_collocations(spark):
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "new", "york", "São", "Paulo", "ÉCOLE", "a", "b.c", "\x00", "x" * 300, "en", "fr"]
    rows = [("".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", ", ", "\n", "  "]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None, "und"])) for _ in range(300)]
    rows += [(None, "en"), ("", "en"), (" , ", "de"), ("one", "de"), ("new york " * 20_000, "en"), ("only once here", "es")]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "text string, lang string, phrase string, n string").repartition(5)
    assert {tuple(r) for r in collocations(docs, least=9).collect()} == scored(rows, 9)


def test_counts_do_not_depend_on_the_number_of_cells(spark):
    rows = [("a b c d. a b c e", "en")] * 7 + [("a b x", None)] * 3
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = [{tuple(r) for r in phrase_counts(docs, least=5, cells=cells).collect()} for cells in (1 << 16, 1 << 20)]
    assert found[0] == found[1]
    counts, totals = counted(rows)
    want = {(lang, len(p), " ".join(p), n) for lang in counts for p, n in counts[lang].items() if n >= 5}
    assert found[0] == want | {(lang, 0, "", n) for lang, n in totals.items()}


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
