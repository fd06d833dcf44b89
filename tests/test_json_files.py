"""Raw feed files on disk read back exactly (round trip)."""

from __future__ import annotations

import gzip
import os
import tempfile

from encore.sources import feeds, json_files, tables
from tests.conftest import rows


def test_log_files_round_trip(spark, sf001):
    lines = tables.log_lines(spark, sf001).dropDuplicates(["file_name", "line_no"])
    root = tempfile.mkdtemp(prefix="encore-json-")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, {})[r.line_no] = r.body
    for name, numbered in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(numbered[i] + "\n" for i in range(1, max(numbered) + 1)))
    back = json_files.read_log_files(spark, root)
    prefix = "file:" + root + "/"
    got = [(f[len(prefix):], n, b) for f, n, b in rows(back)]
    assert sorted(got) == sorted(rows(lines))
    assert feeds.staged_events(back).count() == feeds.staged_events(lines).count()


def test_song_files_round_trip(spark, sf001):
    songs = tables.song_files(spark, sf001).dropDuplicates(["file_name"])
    root = tempfile.mkdtemp(prefix="encore-json-")
    for r in songs.collect():
        path = os.path.join(root, r.file_name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(r.body)
    back = json_files.read_song_files(spark, root)
    prefix = "file:" + root + "/"
    got = sorted((f[len(prefix):], b) for f, b in rows(back))
    assert got == sorted(rows(songs))


def test_lines_of_split_and_compressed_files_are_numbered(spark):
    root = tempfile.mkdtemp(prefix="encore-json-")
    lines = [f'{{"ts": {i}}}' + " " * (i % 90) for i in range(3000)]
    lines[7] = ""
    with open(f"{root}/day.log", "w", encoding="utf-8") as plain:
        plain.write("\n".join(lines) + "\n")
    with gzip.open(f"{root}/day.json.gz", "wt", encoding="utf-8") as packed:
        packed.write("\r\n".join(lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = json_files.read_log_files(spark, root)
        found = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.body) for r in read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == [(name, i, line) for name in ("day.json.gz", "day.log") for i, line in enumerate(lines, 1)]
