"""The corpus pipeline's line stage on planted copies. All texts are made up for these tests."""

from __future__ import annotations

import random


def test_copies_leave_no_fragments(spark):
    import corpus_pipeline

    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    first, passage = prose(300), prose(80)
    near = first.split()
    near[150] = "changed"
    texts = [first, first, " ".join(near), f"{passage}\n{prose(200)}", f"{prose(200)}\n{passage}", "short but whole", None]
    rows = [(i, text, len(text or ""), f"mine {i}") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, removed_words string")
    left = {r.doc_id: r for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    # Both copies go; the repeated passage goes from the later document, which stays.
    assert sorted(left) == [0, 3, 4, 5, 6]
    assert all(left[i].text == texts[i] for i in (0, 3, 5, 6))
    assert 200 <= len(left[4].text.split()) < 280 and left[4].n_chars == len(left[4].text)
    assert all(r.removed_words == f"mine {i}" for i, r in left.items())
    assert corpus_pipeline.drop_repeated_lines(spark, docs.limit(0), "").count() == 0
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "line dedup", "near-duplicates", "benchmark decontamination", "packing"]
