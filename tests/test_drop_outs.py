"""Skipped songs on hand-worked rows. All plays are made up for these tests."""

from __future__ import annotations

from encore.plans.drop_outs import skip_rates
from tests.conftest import rows


def test_skips_are_judged_by_the_next_play_of_the_session(spark):
    plays = [
        ("1", "7", "1000", 200, "A"), ("1", "7", "1000", 200, "A"),  # one play, delivered twice
        ("1", "7", "1000", 100, "B"),  # at the same moment; both are followed by C
        ("1", "7", "101999", 50, "C"),  # 100 seconds later: A is skipped, B is not
        ("1", "7", "90000000", 50, "A"),  # on the next day: C ran to its end; the last play has no known end
        ("1", None, "5000", 60, "C"), ("1", None, "6000", 60, "C"),  # a missing session id is a group of its own
        ("2", "7", "1500", 200, "A"), (None, "7", "1600", 200, "A"), ("2", "7", "1.5", 200, "A"), ("2", "7", "1700", 0, "A"),
    ]
    table = spark.createDataFrame([(*p, "X", "NextSong") for p in plays], "userid string, sessionid string, ts string, ev_length int, song_title string, artist_name string, page string")
    assert rows(skip_rates(table)) == [("A", "X", 1, 1, 1.0), ("B", "X", 1, 0, 0.0), ("C", "X", 2, 1, 0.5)]
    assert skip_rates(table.limit(0)).count() == 0
