"""Text corpus operators against plain Python on small rows. All texts, keys and passwords are made up for these tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    """Random prose with exact and near copies, nulls, blanks, a very long text and non-ASCII letters."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgößéñ", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    found = [prose(rng.randint(1, 200)) for _ in range(60)]
    for base in found[:15]:
        near = base.split()
        near[len(near) // 2] = "Changed"
        found += [base, base.upper() if base.isascii() else base, " ".join(near), " ".join([*near, "and", "more"])]
    found += [None, "", " \n\t ", "one", "ONE", prose(30_000), "", None]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 11 == 0 else "en", None if i % 7 == 0 else "web", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, texts, empty, size):
    from encore.llm.near_duplicates import near_duplicates

    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:  # the smallest id spreads along the links
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: r for r in near_duplicates(docs, size).collect()}
    assert {i: (got[i].n_shingles, got[i].component_id, got[i].kept) for i in got} == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates(empty, size).count() == 0


def test_all_classes_of_a_node_are_compared():
    import numpy as np
    import pyarrow as pa

    from encore.llm.near_duplicates import TOKENS, _node_links

    tokens = np.random.default_rng(3).integers(0, 256, (1000, TOKENS), np.uint8)
    tokens[-1] = tokens[0]
    columns = [pa.array([7] * 1000), pa.array(range(1000)), pa.array([50] * 1000), pa.array([x.tobytes() for x in tokens])]
    node = pa.RecordBatch.from_arrays(columns, ["node", "doc_id", "n_shingles", "tokens"])
    assert [x.to_pylist() for x in _node_links(iter([node]), 0.8)] == [[{"a": 0, "b": 999}]]


def test_every_two_classes_of_a_large_node_meet_in_a_part(spark, monkeypatch):
    from encore.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "RUN", 20)
    nodes = spark.createDataFrame([(1, i) for i in range(100)] + [(2, i) for i in range(20)], "node long, doc_id long")
    parts = {}
    for r in near_duplicates._in_parts(nodes).collect():
        parts.setdefault(r.node, set()).add(r.doc_id)
    assert parts.pop(2) == set(range(20))
    assert {(a, b) for x in parts.values() for a in x for b in x} == {(a, b) for a in range(100) for b in range(100)}
    assert max(map(len, parts.values())) < 50


def test_secrets(spark, empty):
    from encore.llm.secrets import find_secrets, required_trigrams

    rows = [(1, 'ü PassWord = "abcdef1" token:short'), (2, "AKIA" + "X" * 16 + " " + "0a" * 13), (3, None), (4, ""), (5, "apikey=123456 api_key:'1234567'"), (6, "paſſword=abcdefg")]
    got = {r.doc_id: [(x.kind, x.start, x.end) for x in r.spans] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("assign", 2, 21)], 2: [("access", 0, 20), ("hex", 21, 47)], 3: [], 4: [], 5: [("assign", 0, 13), ("assign", 14, 30)], 6: []}
    assert required_trigrams("[0-9a-f]{24,}") == []
    assert required_trigrams("(?i:API_key)") == [{b"api", b"pi_", b"i_k", b"_ke", b"key"}]
    assert find_secrets(empty).count() == 0


def test_quality_counts(docs, texts, empty):
    from encore.llm.quality import judge_quality

    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        inside = {k + j for k in range(len(w) - 2) if triples[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(inside))
        assert got[i].base_failed == (len(w) < 50 or 2 * len(inside) > len(w))
        assert not (got[i].kept and got[i].base_failed)
    assert judge_quality(empty).count() == 0


def test_passages(spark, docs, texts, empty, monkeypatch):
    from encore.llm import decontamination

    long = (texts[3] * 3).split()
    items = [(1, " ".join(long[2:14])), (2, "one"), (3, None), (4, "..."), (5, "not to be found anywhere"), (6, " ".join((texts[5] or "").split()[:40]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = {}
    for i, text in enumerate(texts):
        own, hits, found = words(text, pattern), set(), set()
        for item, passage in items:
            w = words(passage, pattern)
            for window in [w[k : k + 10] for k in range(max(len(w) - 9, 1))] if w else []:
                for k in range(len(own) - len(window) + 1):
                    if own[k : k + len(window)] == window:
                        hits |= set(range(k, k + len(window)))
                        found.add(str(item))
        expected[i] = (len(own), hits, found)
    for block in (1 << 24, 40):  # in one block, and in several over a stored index
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        got = {r.doc_id: (r.n_words, set(r.hits), set(r["items"])) for r in decontamination.find_passages(docs, table).collect()}
        assert got == expected
    assert decontamination.find_passages(empty, table).count() == 0
    assert decontamination.without_benchmark(docs, table.limit(0)).count() == len(texts)


def test_packing_round_trip(docs, texts):
    import numpy as np
    from tokenizers import Tokenizer

    from encore.llm.packing import default_tokenizer, pack_documents

    plain = Tokenizer.from_file(default_tokenizer())
    rows = pack_documents(docs, default_tokenizer()).collect()
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found.get(r.doc_id, []))
        found[r.doc_id] = found.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
    assert found == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())


def test_byte_pairs_equal_the_tokenizer():
    import pyarrow as pa

    from encore.llm.byte_pairs import Encoder
    from encore.llm.packing import default_tokenizer

    rng, encoder = random.Random(5), Encoder(default_tokenizer())
    parts = [*"ab'stredvlm  \n\t 019.,!?éß日 　²½Ω😀_-", "'re", "'ll", "\n\n", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    ids, bounds = encoder.encode(pa.array([*texts, None]))
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == encoder.plain.encode(text, add_special_tokens=False).ids


def test_repeated_lines(spark, docs, empty):
    from encore.llm.repeated_lines import without_repeated_lines

    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    passage, own = prose(60), [prose(40) for _ in range(5)]
    rows = [(1, f"{own[0]}\n{passage}\n{own[1]}", "x"), (2, f"{own[2]} {passage} {own[3]}", None), (3, own[4], "x"), (4, None, "x"), (5, "", "x"), (6, own[4], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, removed_words string")
    got = {r.doc_id: r for r in without_repeated_lines(table).collect()}
    assert [got[i].text for i in (1, 3, 4, 5)] == [rows[0][1], own[4], None, ""]
    middle = " ".join(passage.split()[12:48])
    assert middle not in got[2].text and own[2] in got[2].text and own[3] in got[2].text
    assert 36 <= got[2].removed_words <= 60 and not got[6].text.strip()
    assert without_repeated_lines(empty).count() == 0


def test_short_repeated_lines(spark):
    from encore.llm.repeated_lines import without_repeated_lines

    menu = "Home\nAbout us\nContact\n"
    rows = [(1, f"{menu}first page"), (2, f"{menu}second page"), (3, f"third page\n{menu}"), (4, f"{menu}{menu}")]
    got = {r.doc_id: (r.text, r.removed_words) for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("second page", 4), 3: ("third page\n", 4), 4: ("", 8)}


def test_url_filter(spark):
    from encore.llm.url_filter import filter_urls

    link = '<a href="https://Bad.example/x">'
    rows = [
        (1, "https://www.Example.NET/en/1?q", ""), (2, "http://a.example.net/de/", None), (3, "http://example.com/de/x#y", ""), (4, None, None), (5, "no host", ""),
        (6, "http://friend.example/a", link), (7, "http://sub.bad.example/", ""), (8, "http://calm.example/", ""), (9, "http://net", ""),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), blocked=("bad.example",)).collect()}
    assert got == {
        1: ("www.example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.example.net", "/de/", "net/", "block"), 3: ("example.com", "/de/x", "example.com/de/", "block"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("friend.example", "/a", None, "block"), 7: ("sub.bad.example", "/", None, "block"),
        8: ("calm.example", "/", None, "allow"), 9: ("net", "", None, got[9][3]),
    }


def test_blocked_sites_under_any_suffix(spark):
    from encore.llm.url_filter import filter_urls

    bad = ["casino-win.shop", "www.casino-win.co.uk", "free-bets.example.com:8080", "m.cheap-pills.example.org", "spam-farm.example.org", "ads-track.example.org", "x.adult-x.example.org"]
    good = ["calm.example.org", "not-casino-win.example.com", "casino-winner.shop", "example.org"]
    rows = [(i, f"https://{host}/a", "") for i, host in enumerate(bad + good)]
    got = {r.host: r.verdict for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict.fromkeys(bad, "block") | dict.fromkeys(good, "allow")


def test_licenses(spark, empty):
    from encore.llm.licenses import NOTICES, find_licenses

    rows = [(i, f"some words before it {text}. And after", name) for i, (name, text) in enumerate((n, t) for n, ts in NOTICES.items() for t in ts)]
    rows += [(100, None, None), (101, "", None), (102, "the license of this work is free", None)]
    got = {r.doc_id: {x.license for x in r.found} for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string, name string")).collect()}
    assert all(name in got[i] if name else not got[i] for i, _, name in rows)
    assert find_licenses(empty).count() == 0


def test_license_headers(spark):
    from encore.llm.licenses import NOTICES, find_licenses

    gnu = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n"
    rows = [
        ("GPL-2.0", gnu.format("General Public License", "2")), ("GPL-3.0", gnu.format("General Public License", "3")), ("LGPL-2.1", gnu.format("Lesser General Public License", "2.1")),
        ("LGPL-3.0", gnu.format("Lesser General Public License", "3")), ("AGPL-3.0", gnu.format("Affero General Public License", "3")),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
        ("Unlicense", "This is free and unencumbered software released into the public domain."), ("CC0-1.0", "Creative Commons Legal Code\n\nCC0 1.0 Universal"),
    ]
    rows += [(name, text) for name, texts in NOTICES.items() for text in texts]
    table = spark.createDataFrame([(i, f"{'import os ' * (i % 40)}\n{text}\nimport sys", name) for i, (name, text) in enumerate(rows)], "doc_id long, text string, name string")
    got = {r.doc_id: {x.license for x in r.found} for r in find_licenses(table).collect()}
    assert [got[i] for i in range(len(rows))] == [{name} for name, _ in rows]


def test_language(spark, sf01, empty):
    from pyspark.sql import functions as F

    from encore.llm.language import document_languages, predict_language, train_on

    table = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, sf01).where("held_out").join(table, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    unknown = predict_language(spark.createDataFrame([(1, None), (2, "12 -!"), (3, "")], "doc_id long, text string"), train_on(empty))
    assert {(r.lang_pred, r.score) for r in unknown.collect()} == {("und", 0.0)}
