"""License notices in documents, found by MinHash over overlapping windows.

Windows a little longer than a notice slide over each text, close enough that
one of them always covers the whole notice. A window and a notice become a
candidate pair if the window has enough shingles of any notices, and they share any of the minwise shingles: each is a band of
one row, so a window that covers a notice is missed with a probability below
0.6 ** 20, under one in 25,000. Candidates are decided by exact containment:
the share of the notice's shingles that stand in the window. Some notices differ
in a word or two, such as a version: of those found in one place, the one with
the most shingles there counts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.joins import map_batches
from encore.llm.words import ALPHANUMERIC, shingles, slices, split_words
from encore.session import table_path


def _gnu(name: str, version: str, date: str) -> tuple[str, ...]:
    """File headers for a GNU license, with and without later versions, and the license's own title."""
    free = "is free software; you can redistribute it and/or modify it under the terms of"
    return (
        f"{free} the GNU {name} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version",
        f"{free} the GNU {name} version {version} as published by the Free Software Foundation",
        f"{free} version {version} of the GNU {name} as published by the Free Software Foundation",
        f"licensed under the GNU {name}, version {version}",
        f"GNU {name} Version {version}, {date}",
    )


#: Short notices as authors write them, file headers, and the first sentences of the full licenses.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at", "Apache License Version 2.0, January 2004"),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "0BSD": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies", "Licensed under the ISC License"),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "EPL-1.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution",),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at", "Eclipse Public License - v 2.0"),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    "Zlib": ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "CC0-1.0": ("CC0 1.0 Universal", "Licensed under CC0 1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide", "has waived all copyright and related or neighboring rights to"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("Licensed under CC BY-ND 4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC-BY-NC-SA-4.0": ("Licensed under CC BY-NC-SA 4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    "CC-BY-NC-ND-4.0": ("Licensed under CC BY-NC-ND 4.0", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    "All-rights-reserved": ("All rights reserved",),
}
SHINGLE, BANDS = 2, 20
MULTIPLIERS = np.random.default_rng(11).integers(0, 2**32, BANDS, dtype=np.uint32) | np.uint32(1)
#: Share of a notice's shingles that must stand in a window.
CONTAINED = 0.9

_FOUND = "array<struct<license: string, containment: double, first_word: long, last_word: long>>"


def _closest(hits: dict[tuple[int, int], tuple[int, int]], alike: list[set[int]], reach: int) -> list[tuple[int, int, int, int]]:
    """Drop a notice where one much like it has more shingles: (first word, notice, last word, shingles) of the others.

    `hits` has the last word and the number of shingles by notice and first word; none is longer than `reach` words.
    """
    rows = sorted((first, i, last, n) for (i, first), (n, last) in hits.items())
    firsts = [row[0] for row in rows]
    kept = []
    for first, i, last, n in rows:
        near = rows[bisect_left(firsts, first - reach) : bisect_right(firsts, last)]
        # Of equal finds that end in the same place, the shortest is the notice itself.
        if not any(j in alike[i] and end >= first and (more > n or (j, end, more) == (i, last, n) and start > first) for start, j, end, more in near):
            kept.append((first, i, last, n))
    return kept


def _scan(batches: Iterator[pa.RecordBatch], notices: dict[str, tuple[str, ...]]) -> Iterator[pa.RecordBatch]:
    names, texts = zip(*((name, text) for name, all_texts in notices.items() for text in all_texts), strict=True)
    hashes, bounds = shingles(split_words(pa.array(texts), ALPHANUMERIC), SHINGLE)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    alike = [{j for j, y in enumerate(sets) if len(np.intersect1d(x, y)) >= CONTAINED * len(x)} for i, x in enumerate(sets)]
    # Notices of similar length share their windows: up to twice as many shingles as the shortest of them.
    sizes = [1 << (len(x) - 1).bit_length() for x in sets]
    least = np.array([((x >> np.uint64(32)).astype(np.uint32)[:, None] * MULTIPLIERS).min(0) for x in sets])
    known = np.unique(np.concatenate(sets))
    endings = np.zeros(1 << 16, bool)
    endings[known.astype(np.uint16)] = True
    for batch in slices(batches):
        hashes, bounds = shingles(split_words(batch["text"], ALPHANUMERIC), SHINGLE)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        # How many shingles of any notice stand before each place: most windows have too few to hold a notice.
        at = np.flatnonzero(endings[hashes.astype(np.uint16)])
        before = np.zeros(len(hashes) + 1, np.int64)
        before[at[np.isin(hashes[at], known)] + 1] = 1
        before = np.cumsum(before)
        found: dict[int, dict[tuple[int, int], tuple[int, int]]] = {}
        for size in sorted(set(sizes)):
            step = size // 4 + 1
            window = size + step - 1
            group = [i for i, x in enumerate(sizes) if x == size]
            pairs = set()
            starts = np.arange(0, len(hashes), step)
            inside = before[np.minimum(starts + window, len(hashes))] - before[starts]
            enough = inside >= CONTAINED * min(len(sets[i]) for i in group)
            starts, inside = starts[enough], inside[enough]
            if not len(starts):
                continue
            windows = short[np.minimum(starts[:, None] + np.arange(window), len(short) - 1)]
            for band, by in enumerate(MULTIPLIERS):
                lowest = (windows * by).min(1)
                for i in group:
                    pairs.update((i, at) for at in starts[(lowest == least[i, band]) & (inside >= CONTAINED * len(sets[i]))].tolist())
            for i, at in pairs:
                inside = np.flatnonzero(np.isin(hashes[at : at + window], sets[i])) + at
                of = np.searchsorted(bounds, inside, "right") - 1
                for text in np.unique(of).tolist():
                    own = inside[of == text]
                    n = len(np.unique(hashes[own]))
                    if n / len(sets[i]) >= CONTAINED:
                        first, last = int(own[0] - bounds[text]), int(own[-1] - bounds[text]) + SHINGLE - 1
                        best = found.setdefault(text, {})
                        old = best.get((i, first), (0, last))
                        best[i, first] = (n, last) if n > old[0] else (n, min(last, old[1])) if n == old[0] else old
        rows = []
        for text in range(len(batch)):
            best = {}
            for first, i, last, n in _closest(found.get(text, {}), alike, 4 * max(sizes)):
                best[first, names[i]] = max(best.get((first, names[i]), (0.0, 0)), (n / len(sets[i]), -last))
            rows.append([{"license": name, "containment": share, "first_word": first, "last_word": -last} for (first, name), (share, last) in sorted(best.items())])
        kind = pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "found"])


def find_licenses(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Return (doc_id, found): every license notice in each whole text, with its containment and place in words.

    Takes `doc_id` and `text`; other columns are ignored. Words are runs of
    letters and digits with A-Z as a-z. Null and empty texts hold no notice;
    repeated rows each get their own result.
    """
    return map_batches(docs.select("doc_id", "text"), partial(_scan, notices=notices or NOTICES), f"doc_id long, found {_FOUND}")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices of every document."""
    found = find_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", F.array_distinct(F.transform("found", lambda x: x["license"])).alias("licenses"), F.size("found").cast("long").alias("n_notices"), "found")
